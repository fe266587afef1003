"""Encoding requests for, and decoding responses from, external model
services, for desks that keep a fitting or projection service next to the
Spark jobs.  All built-in JSON functions; no Python.

* Curve request ``{"par_rates": [...], "par_maturities": [...]}`` and response
  ``{"alpha": a, "rfr": [...], "price": [...]}`` with one element per month.
* Cashflow request: the contract model input as a JSON object; response
  ``[{"month": m, "benefit": b}, ...]``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CURVE_RESPONSE = "struct<alpha: double, rfr: array<double>, price: array<double>>"
CASHFLOW_RESPONSE = "array<struct<month: int, benefit: double>>"
HORIZON_MONTHS = 1800


def cashflow_request_json(model_inputs: DataFrame) -> DataFrame:
    """One JSON request per contract from the model-input shape."""
    return model_inputs.select("contractNo", F.to_json(F.struct(*model_inputs.columns)).alias("request"))


def curve_points_from_response(responses: DataFrame, keys: list[str], response: str = "response",
                               horizon: int = HORIZON_MONTHS) -> DataFrame:
    """(keys..., month, maturity, spot, price) from curve responses.

    Element i is month i; the grid stops at the shorter of the two arrays
    and at ``horizon``.  Responses that are not such JSON give no rows."""
    r = F.from_json(F.col(response), CURVE_RESPONSE)
    parsed = responses.select(*keys, r.alias("r")).where(F.col("r.rfr").isNotNull() & F.col("r.price").isNotNull())
    n = F.least(F.size("r.rfr"), F.size("r.price"), F.lit(horizon + 1))
    z = F.slice(F.arrays_zip(F.col("r.rfr").alias("spot"), F.col("r.price").alias("price")), 1, n)
    rows = parsed.where(n > 0).select(*keys, F.col("r.alpha").alias("alpha"), F.posexplode(z).alias("month", "p"))
    return rows.select(*keys, "alpha", F.col("month").cast("int").alias("month"),
                       (F.col("month") / F.lit(12.0)).alias("maturity"),
                       F.col("p.spot").alias("spot"), F.col("p.price").alias("price"))


def cashflows_from_response(responses: DataFrame, keys: list[str], response: str = "response") -> DataFrame:
    """(keys..., month, benefit) rows from cashflow responses."""
    parsed = responses.select(*keys, F.from_json(F.col(response), CASHFLOW_RESPONSE).alias("r"))
    return parsed.where(F.col("r").isNotNull()).select(*keys, F.inline("r"))


def curve_response_json(points: DataFrame, keys: list[str]) -> DataFrame:
    """The response shape from stored points (month-ordered arrays), for
    comparing a service's answer with a curve this engine fitted."""
    ordered = F.sort_array(F.collect_list(F.struct("month", "spot", "price")))
    agg = points.groupBy(*keys).agg(F.first("alpha").alias("alpha"), ordered.alias("s"))
    return agg.select(*keys, F.to_json(F.struct("alpha", F.col("s.spot").alias("rfr"),
                                                F.col("s.price").alias("price"))).alias("response"))
