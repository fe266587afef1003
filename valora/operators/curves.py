"""Curve operators: find quoted curves without a stored curve, gather their
liquid par swaps, fit Smith-Wilson curves and check stored curves.

The fit is the only Python in the engine.  Pending curves are gathered into
one row each with built-in aggregation (bounded by the number of liquid
tenors), hash-partitioned, and handed to NumPy in Arrow batches with
``mapInPandas``.  Calibration returns one small row per curve; evaluation returns
one row per curve and month.
"""

from __future__ import annotations

from typing import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from valora.functions import smith_wilson as sw
from valora.operators.common import broadcast_if_small, dense_ids, spread
from valora.operators.quotes import liquid_tenors, with_liquid_tenors
from valora.session import ship_package

PUBLISHED_PREFIX = "EIOPA_"
HORIZON_MONTHS = 1800
# Fitting parameters of curve ids without a settings row.
DEFAULTS = {"coupon_freq": 1, "llp": 10, "convergence": 10, "ufr_pct": 3.45, "cra_bps": 10.0}
REQUEST_SCHEMA = "struct<par_rates: array<double>, par_maturities: array<int>>"


def is_fitted(swap_id_col="swap_id"):
    return ~F.col(swap_id_col).startswith(PUBLISHED_PREFIX)


def fitted_headers(headers: DataFrame) -> DataFrame:
    return headers.where(is_fitted())


def distinct_points(points: DataFrame) -> DataFrame:
    """Stored points with repeated copies removed (key: projection_id, maturity)."""
    return points.dropDuplicates(["projection_id", "maturity"])


def pending_pairs(keyed: DataFrame, headers: DataFrame) -> DataFrame:
    """Quoted (value_date, swap_id) pairs with no stored curve of any kind."""
    pairs = keyed.select("value_date", "swap_id").distinct()
    return pairs.join(headers.select("value_date", "swap_id"), ["value_date", "swap_id"], "left_anti")


def curve_inputs(keyed: DataFrame, pairs: DataFrame, settings: DataFrame) -> DataFrame:
    """One row per pair with liquid quotes: par_rates/par_maturities by tenor."""
    quoted = keyed.groupBy("value_date", "swap_id").agg(
        F.collect_list(F.struct("tenor", F.col("value").cast("double").alias("rate"))).alias("s"))
    wanted = with_liquid_tenors(quoted.join(pairs, ["value_date", "swap_id"], "left_semi"), settings)
    agg = wanted.select("value_date", "swap_id", F.sort_array(F.filter(
        "s", lambda q: F.array_contains("liquid", q["tenor"]))).alias("s")).where(F.size("s") > 0)
    return agg.select("value_date", "swap_id",
                      F.col("s.rate").alias("par_rates"), F.col("s.tenor").alias("par_maturities"),
                      F.size("s").alias("n_tenors"))


def request_json(inputs: DataFrame) -> DataFrame:
    return inputs.select("value_date", "swap_id",
                         F.to_json(F.struct("par_rates", "par_maturities")).alias("request"))


def with_parameters(inputs: DataFrame, settings: DataFrame) -> DataFrame:
    s = broadcast_if_small(settings.select("swap_id", "coupon_freq", "llp", "convergence", "ufr_pct", "cra_bps"))
    j = inputs.join(s, "swap_id", "left")
    return j.select(*inputs.columns, *[F.coalesce(F.col(k), F.lit(v)).alias(k) for k, v in DEFAULTS.items()])


CALIBRATED = T.StructType([
    T.StructField("value_date", T.DateType()), T.StructField("swap_id", T.StringType()),
    T.StructField("alpha", T.DoubleType()), T.StructField("status", T.StringType())])


def _calibrate_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Calibrate alpha for a batch of curves; curves sharing cash-flow dates
    and tenor count are bisected together with stacked solves."""
    for pdf in batches:
        alphas = np.full(len(pdf), np.nan)
        status = np.full(len(pdf), "NO_TENORS", dtype=object)
        groups: dict = {}
        for i, row in enumerate(pdf.itertuples(index=False)):
            mats = np.asarray(row.par_maturities, dtype=float)
            if mats.size == 0:
                continue
            r = np.asarray(row.par_rates, dtype=float) - row.cra_bps / 10_000.0
            u, c = sw.cash_flows(mats, r, row.coupon_freq)
            key = (u.size, float(u[0]), mats.size)
            groups.setdefault(key, (u, []))[1].append(
                (i, c, np.log1p(row.ufr_pct / 100.0), float(row.llp + row.convergence)))
        for u, members in groups.values():
            idx = np.array([m[0] for m in members])
            a = sw.calibrate_alpha_batch(u, np.stack([m[1] for m in members]), np.array([m[2] for m in members]),
                                         np.array([m[3] for m in members]))
            alphas[idx] = a
            status[idx] = np.where(np.isnan(a), "NO_ALPHA", "OK")
        yield pd.DataFrame({"value_date": pdf["value_date"], "swap_id": pdf["swap_id"],
                            "alpha": pd.array(np.where(np.isnan(alphas), None, alphas), dtype="Float64"),
                            "status": status.astype(str)})


def calibrate(inputs: DataFrame, settings: DataFrame) -> DataFrame:
    """Per pending curve: the calibrated alpha (NULL with a status when none)."""
    cols = ["value_date", "swap_id", "par_rates", "par_maturities", *DEFAULTS]
    ship_package(inputs.sparkSession)
    return spread(with_parameters(inputs, settings), "value_date", "swap_id").select(*cols).mapInPandas(_calibrate_batches, CALIBRATED)


POINT = T.StructType([T.StructField("month", T.IntegerType()), T.StructField("spot", T.DoubleType()), T.StructField("price", T.DoubleType())])
# Curves per emitted batch: bounds it to about 1.8 M grid rows (~60 MB).
CURVES_PER_FRAME = 1024


def _evaluate_batches(keys: tuple[str, ...], horizon: int, step: int, annuity: bool):
    months = np.arange(0, horizon + 1, step, dtype=np.int32)
    pays = (months > 0) & (months % 12 == 0)

    def points(batch: pa.RecordBatch, curves: list[int], prices: list[np.ndarray], spots: list[np.ndarray]) -> pa.RecordBatch:
        own = pa.array(np.repeat(curves, months.size))
        sums = [pa.array(np.cumsum(np.where(pays, prices, 0.0), axis=1).ravel())] if annuity else []
        return pa.RecordBatch.from_arrays(
            [*(batch[k].take(own) for k in keys), pa.array(np.tile(months, len(curves))),
             pa.array(np.concatenate(spots), from_pandas=True), pa.array(np.concatenate(prices)), *sums],
            [*keys, "month", "spot", "price", *["annuity"][:len(sums)]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            curves, prices, spots = [], [], []
            for i, row in enumerate(batch.select(["alpha", "par_rates", "par_maturities", *DEFAULTS]).to_pandas().itertuples(index=False)):
                if pd.isna(row.alpha):
                    continue
                _, p, s, st = sw.fit_curve(row.par_maturities, row.par_rates, float(row.alpha), row.ufr_pct,
                                           row.cra_bps, row.llp, row.convergence, row.coupon_freq, months)
                if p is None:
                    continue
                curves.append(i)
                prices.append(p)
                spots.append(s)
                if len(curves) == CURVES_PER_FRAME:
                    yield points(batch, curves, prices, spots)
                    curves, prices, spots = [], [], []
            if curves:
                yield points(batch, curves, prices, spots)
    return run


def evaluate(inputs_with_alpha: DataFrame, settings: DataFrame, *keys: str,
             horizon: int = HORIZON_MONTHS, step: int = 1, annuity: bool = False) -> DataFrame:
    """Discount prices and spots on every ``step``-th month of 0..horizon, one row per curve and
    month with the input's columns ``keys``.  The points come out complete, so they
    never have to be joined or moved.  Curves whose system is singular give no
    rows; the spot at month 0 is NULL.  With ``annuity`` each row also has the price
    of 1 paid at the end of every year up to its month (for steps of whole years or parts of one)."""
    ship_package(inputs_with_alpha.sparkSession)
    prepared = spread(with_parameters(inputs_with_alpha, settings), "value_date", "swap_id").select(*keys, *[
        c for c in ("alpha", "par_rates", "par_maturities", *DEFAULTS) if c not in keys])
    sums = [T.StructField("annuity", T.DoubleType())] if annuity else []
    schema = T.StructType([*(prepared.schema[k] for k in keys), *POINT, *sums])
    return prepared.mapInArrow(_evaluate_batches(keys, horizon, step, annuity), schema)


def fit_given_alpha(inputs: DataFrame, settings: DataFrame, alpha: float = 0.1,
                    horizon: int = HORIZON_MONTHS, step: int = 1, annuity: bool = False) -> DataFrame:
    """Spot and price on the monthly grid for every curve with a fixed alpha."""
    # One small row per curve; cut here so that the fits are dealt out over all cores.
    inputs = inputs.checkpoint(eager=True)
    return evaluate(inputs.withColumn("alpha", F.lit(float(alpha))), settings, "value_date", "swap_id",
                    horizon=horizon, step=step, annuity=annuity)


def curves_as_of(keyed: DataFrame, settings: DataFrame, dates: DataFrame, swap_ids: list[str]) -> DataFrame:
    """The liquid-tenor quotes behind each curve on each date: those of the curve
    id's latest quoted date up to it.

    One row per ``value_date`` of ``dates`` and curve id, with ``quote_date`` and
    the quotes as arrays.  Dates before a curve's first quotes give no row."""
    quotes = keyed.where(F.col("swap_id").isin(swap_ids))
    quoted = curve_inputs(quotes, quotes.select("value_date", "swap_id").distinct(), settings).checkpoint(eager=True)
    # Both sides are distinct dates per curve id, so the window stays small at any data size.
    known = quoted.select("swap_id", F.col("value_date").alias("quote_date"), F.lit(None).cast("date").alias("value_date"))
    wanted = dates.select("value_date").distinct().withColumn("swap_id", F.explode(F.array(*map(F.lit, swap_ids))))
    line = known.unionByName(wanted, allowMissingColumns=True)
    up_to = Window.partitionBy("swap_id").orderBy(F.coalesce("quote_date", "value_date"), F.col("quote_date").isNull())
    latest = line.withColumn("quote_date", F.last("quote_date", ignorenulls=True).over(up_to))
    pairs = latest.where(F.col("value_date").isNotNull() & F.col("quote_date").isNotNull())
    return pairs.join(quoted.withColumnRenamed("value_date", "quote_date"), ["swap_id", "quote_date"])


def build_curves(inputs: DataFrame, settings: DataFrame, stored_headers: DataFrame, run_date,
                 horizon: int = HORIZON_MONTHS) -> tuple[DataFrame, DataFrame]:
    """New fitted curves for ``inputs``: (headers, points) ready to store.

    Calibration runs once per curve and is checkpointed (one small row per
    curve) so that id allocation and grid evaluation do not repeat it.  Ids
    follow the largest stored id in (value_date, swap_id) order.  A pair
    without an alpha gets a header whose status says why, and no points."""
    cal = calibrate(inputs, settings).checkpoint(eager=True)
    first = stored_headers.agg(F.coalesce(F.max("projection_id"), F.lit(-1)) + 1).scalar()
    ids = dense_ids(cal, ["value_date", "swap_id"], first)
    fitted = inputs.join(ids, ["value_date", "swap_id"])
    headers = fitted.select(
        "projection_id", "value_date", "swap_id", F.col("alpha").cast("decimal(20,12)").alias("alpha"),
        F.to_json(F.struct("par_rates", "par_maturities")).alias("request_parameters"),
        F.lit(run_date).cast("date").alias("last_updated"), F.when(F.col("status") != "OK", F.col("status")).alias("verified_by"))
    return headers, stored_form(evaluate(fitted.where(F.col("alpha").isNotNull()), settings, "projection_id", horizon=horizon))


def stored_form(points: DataFrame) -> DataFrame:
    """Evaluated points as the curve store keeps them."""
    return points.select(
        "projection_id", "month", (F.col("month") / F.lit(12.0)).alias("maturity"),
        F.col("spot").cast("decimal(20,12)").alias("spot_value"), F.col("price").cast("decimal(20,12)").alias("price"))


def recorded_inputs(headers: DataFrame) -> DataFrame:
    """What each stored fitted curve was fitted from: its alpha and its request's
    pairs as arrays; ``reason`` says why a curve cannot be fitted from them."""
    pairs = decode_request_parameters(headers).groupBy("projection_id").agg(
        F.sort_array(F.collect_list(F.struct("position", "tenor", "par_rate"))).alias("p"))
    heads = fitted_headers(headers).select("projection_id", "value_date", "swap_id", F.col("alpha").cast("double").alias("alpha"))
    incomplete = F.exists("p", lambda q: q.tenor.isNull() | q.par_rate.isNull() | (q.tenor < 1))
    reason = (F.when(F.col("alpha").isNull() | (F.col("alpha") <= 0), "NO_ALPHA")
              .when(F.col("p").isNull() | incomplete, "NO_REQUEST"))
    return heads.join(pairs, "projection_id", "left").select(
        "projection_id", "value_date", "swap_id", "alpha", F.col("p.par_rate").alias("par_rates"),
        F.col("p.tenor").alias("par_maturities"), reason.alias("reason"))


def decode_request_parameters(headers: DataFrame) -> DataFrame:
    req = F.from_json(F.col("request_parameters"), REQUEST_SCHEMA)
    dec = fitted_headers(headers).select("projection_id", req.alias("r"))
    n = F.least(F.size("r.par_rates"), F.size("r.par_maturities"))
    z = F.slice(F.arrays_zip(F.col("r.par_maturities").alias("tenor"), F.col("r.par_rates").alias("par_rate")),
                1, n)
    ok = dec.where(F.col("r.par_rates").isNotNull() & F.col("r.par_maturities").isNotNull() & (n > 0))
    return ok.select("projection_id", F.posexplode(z).alias("pos", "e")).select(
        "projection_id", (F.col("pos") + 1).cast("int").alias("position"),
        F.col("e.tenor").alias("tenor"), F.col("e.par_rate").alias("par_rate"))


def latest_fitted_curves(headers: DataFrame) -> DataFrame:
    return fitted_headers(headers).groupBy("value_date", "swap_id").agg(
        F.max("projection_id").alias("projection_id"), F.count(F.lit(1)).cast("bigint").alias("n_fits"))


def curve_point_gaps(headers: DataFrame, points: DataFrame) -> DataFrame:
    """Headers whose points miss or exceed the expected monthly grid."""
    kinds = headers.select("projection_id", is_fitted().alias("fitted"))
    pts = distinct_points(points).select("projection_id", "month", "spot_value")
    j = pts.join(kinds, "projection_id")
    m = F.col("month")
    expected = F.when(F.col("fitted"), m.between(0, HORIZON_MONTHS)).otherwise(
        m.between(12, HORIZON_MONTHS) & (m % 12 == 0))
    per = j.groupBy("projection_id").agg(
        F.count_distinct("month").alias("n_points"),
        F.count_distinct(F.when(expected, m)).alias("n_expected_present"),
        F.count(F.when(F.col("spot_value").isNull() & (m != 0), 1)).alias("n_null_spot"))
    full = kinds.join(per, "projection_id", "left")
    n_exp = F.when(F.col("fitted"), F.lit(HORIZON_MONTHS + 1)).otherwise(F.lit(HORIZON_MONTHS // 12))
    present = F.coalesce(F.col("n_expected_present"), F.lit(0))
    n_points = F.coalesce(F.col("n_points"), F.lit(0))
    out = full.select("projection_id", n_points.cast("bigint").alias("n_points"),
                      (n_exp - present).cast("bigint").alias("n_missing"),
                      (n_points - present).cast("bigint").alias("n_extra"),
                      F.coalesce(F.col("n_null_spot"), F.lit(0)).cast("bigint").alias("n_null_spot"))
    return out.where((F.col("n_missing") > 0) | (F.col("n_extra") > 0))


def orphan_curve_points(headers: DataFrame, points: DataFrame) -> DataFrame:
    orphans = points.join(headers.select("projection_id"), "projection_id", "left_anti")
    return orphans.groupBy("projection_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_points"), F.max("month").alias("max_month"))


def remove_orphan_points(headers: DataFrame, points: DataFrame) -> DataFrame:
    """Points whose header exists.  An interrupted write leaves points without
    a header; their ids would be handed out again, so they go before a retry."""
    return points.join(headers.select("projection_id"), "projection_id", "left_semi")


def curve_key_violations(headers: DataFrame, points: DataFrame) -> DataFrame:
    rep = points.groupBy("projection_id", "maturity").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    rep = rep.select(F.lit("point_repeat").alias("kind"), "projection_id", "maturity", F.col("n").cast("bigint"))
    nul = headers.where(F.col("alpha").isNull()).select(
        F.lit("null_alpha").alias("kind"), "projection_id", F.lit(None).cast("double").alias("maturity"),
        F.lit(1).cast("bigint").alias("n"))
    return rep.unionByName(nul)


def curve_reprice_check(headers: DataFrame, points: DataFrame, settings: DataFrame) -> DataFrame:
    """Implied par rates of each stored fitted curve at its input tenors."""
    inputs = decode_request_parameters(headers)
    heads = fitted_headers(headers).select("projection_id", "swap_id")
    annual = points.where((F.col("month") % 12 == 0) & (F.col("month") > 0) & F.col("price").isNotNull())
    yearly = (distinct_points(annual.join(heads.select("projection_id"), "projection_id", "left_semi"))
              .select("projection_id", (F.col("month") / 12).cast("int").alias("year"),
                      F.col("price").cast("double").alias("p")))
    w = Window.partitionBy("projection_id").orderBy("year").rowsBetween(Window.unboundedPreceding, 0)
    annuity = yearly.select("projection_id", "year", "p", F.sum("p").over(w).alias("annuity"),
                            F.count(F.lit(1)).over(w).alias("n_years"))
    cra = broadcast_if_small(settings.select("swap_id", "cra_bps"))
    j = (inputs.join(heads, "projection_id").join(cra, "swap_id", "left")
         .join(annuity, (inputs["projection_id"] == annuity["projection_id"]) & (F.col("tenor") == F.col("year")))
         .where(F.col("n_years") == F.col("tenor")))
    quoted = F.col("par_rate") - F.coalesce(F.col("cra_bps"), F.lit(DEFAULTS["cra_bps"])) / 10_000.0
    implied = (F.lit(1.0) - F.col("p")) / F.col("annuity")
    return j.select(inputs["projection_id"], F.col("tenor"), quoted.alias("quoted"), implied.alias("implied"),
                    ((implied - quoted) * 10_000.0).alias("error_bps"))


def stale_curves_after_revision(keyed: DataFrame, headers: DataFrame, settings: DataFrame) -> DataFrame:
    fitted = fitted_headers(headers).select("projection_id", "value_date", "swap_id",
                                            F.col("last_updated").alias("curve_updated"))
    pairs = fitted.select("value_date", "swap_id").distinct()
    liquid = liquid_tenors(pairs, settings)
    q = keyed.join(liquid, ["value_date", "swap_id", "tenor"]).select(
        "value_date", "swap_id", "tenor", F.to_date("last_updated").alias("quote_day"))
    j = fitted.join(q, ["value_date", "swap_id"]).where(F.col("quote_day") > F.col("curve_updated"))
    return j.groupBy("projection_id", "value_date", "swap_id").agg(
        F.count_distinct("tenor").cast("bigint").alias("n_revised"))


def errors_on_unused_quotes(keyed: DataFrame, settings: DataFrame, alpha: float = 0.1) -> DataFrame:
    """How far curves fitted through their liquid tenors are from the other quotes of
    the same day, in basis points per curve id and tenor (1 to 150 years)."""
    pair = ["value_date", "swap_id"]
    inputs = curve_inputs(keyed, keyed.select(*pair).distinct(), settings)
    used = F.coalesce(F.array_contains("liquid", F.col("tenor")), F.lit(False))
    unused = with_parameters(with_liquid_tenors(keyed, settings).where(~used & F.col("tenor").between(1, HORIZON_MONTHS // 12)), settings)
    yearly = fit_given_alpha(inputs, settings, alpha, step=12, annuity=True).where("month > 0")
    implied = yearly.select(*pair, (F.col("month") / 12).cast("int").alias("tenor"), ((1 - F.col("price")) / F.col("annuity")).alias("implied"))
    # Of a curve's 150 years only those that some curve can be tested on are moved.
    implied = implied.join(F.broadcast(unused.select("tenor").distinct()), "tenor", "left_semi")
    error = (F.col("implied") - (F.col("value").cast("double") - F.col("cra_bps") / 10_000)) * 10_000
    tested = unused.join(implied, [*pair, "tenor"]).select("swap_id", "tenor", error.alias("error"))
    return tested.groupBy("swap_id", "tenor").agg(
        F.count(F.lit(1)).alias("n_curves"), F.avg("error").alias("mean_bps"),
        F.sqrt(F.avg(F.col("error") * F.col("error"))).alias("rms_bps"), F.max(F.abs("error")).alias("max_abs_bps"))
