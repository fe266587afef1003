"""Reconciliation of fitted curves with published ones.

Pairs come from the settings table (quote curve id -> published curve id).
Per value date the newest fitted curve is compared month by month with the
newest published curve of that date; residuals are exact decimal differences
in basis points.  A curve passes when every shared residual is known and at
most 1.2 bp in size (exactly 1.2 passes).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valora.operators.common import broadcast_if_small
from valora.operators.curves import distinct_points, fitted_headers

TOLERANCE_BPS = "1.2"
RESIDUAL = "decimal(38,8)"


def pair_curves(headers: DataFrame, settings: DataFrame) -> DataFrame:
    """(value_date, swap_id, fitted_id, published_id) per date where both exist."""
    mapping = broadcast_if_small(settings.select("swap_id", F.col("published_id").alias("pub_swap_id")))
    fitted = (fitted_headers(headers).join(mapping, "swap_id")
              .groupBy("value_date", "swap_id", "pub_swap_id")
              .agg(F.max("projection_id").alias("fitted_id")))
    published = (headers.groupBy("value_date", F.col("swap_id").alias("pub_swap_id"))
                 .agg(F.max("projection_id").alias("published_id")))
    return fitted.join(published, ["value_date", "pub_swap_id"]).select(
        "value_date", "swap_id", "fitted_id", "published_id")


def paired_curves(pairs: DataFrame) -> DataFrame:
    """The id of every curve in a pair."""
    return (pairs.select(F.col("fitted_id").alias("projection_id"))
            .unionByName(pairs.select(F.col("published_id").alias("projection_id"))).distinct())


def curve_residuals(pairs: DataFrame, points: DataFrame) -> DataFrame:
    """One row per pair and month present in both curves.

    Points are first narrowed to the paired curves (a semi join with the small
    pair list) and only then freed of repeated copies, so the rest of the
    point table is never shuffled."""
    pts = distinct_points(points.join(paired_curves(pairs), "projection_id", "left_semi")).select("projection_id", "month",
                                                                                 "spot_value")
    f = pairs.join(pts.withColumnRenamed("projection_id", "fitted_id"), "fitted_id").select(
        "fitted_id", "published_id", "swap_id", "value_date", "month", F.col("spot_value").alias("f_spot"))
    p = pts.select(F.col("projection_id").alias("published_id"), "month", F.col("spot_value").alias("p_spot"))
    j = f.join(p, ["published_id", "month"])
    bps = ((F.col("f_spot") - F.col("p_spot")) * F.lit(10000)).cast(RESIDUAL)
    return j.select("fitted_id", "published_id", "swap_id", "value_date", "month", bps.alias("residual_bps"))


def curve_verdicts(pairs: DataFrame, residuals: DataFrame) -> DataFrame:
    """One row per pair: shared months, months over tolerance, worst residual, verdict."""
    tol = F.lit(TOLERANCE_BPS).cast(RESIDUAL)
    r = F.abs(F.col("residual_bps"))
    per = residuals.groupBy("fitted_id").agg(
        F.count(F.lit(1)).alias("n_shared"),
        F.count(F.when(r > tol, 1)).alias("n_over"),
        F.max(r).alias("max_abs_bps"),
        F.bool_and(F.coalesce(r <= tol, F.lit(False))).alias("all_ok"))
    j = pairs.join(per, "fitted_id", "left")
    n_shared = F.coalesce(F.col("n_shared"), F.lit(0)).cast("bigint")
    verdict = (F.when(n_shared == 0, "NO_OVERLAP").when(F.col("all_ok"), "PASSED").otherwise("FAILED"))
    return j.select("fitted_id", "published_id", "swap_id", "value_date", n_shared.alias("n_shared"),
                    F.coalesce(F.col("n_over"), F.lit(0)).cast("bigint").alias("n_over"),
                    F.col("max_abs_bps").cast(RESIDUAL).alias("max_abs_bps"), verdict.alias("verdict"))


def write_residuals(points: DataFrame, residuals: DataFrame) -> DataFrame:
    """Every stored point; published points of reconciled pairs carry their residual."""
    r = residuals.select(F.col("published_id").alias("projection_id"), "month", "residual_bps")
    r = r.groupBy("projection_id", "month").agg(F.max("residual_bps").alias("residual_bps"))
    return points.drop("residual_bps").join(r, ["projection_id", "month"], "left").select(
        "projection_id", "month", "maturity", "spot_value", "price", "residual_bps")


def write_verdicts(headers: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Every stored header; fitted curves with PASSED/FAILED take that status."""
    v = verdicts.where(F.col("verdict").isin("PASSED", "FAILED")).select(
        F.col("fitted_id").alias("projection_id"), F.col("verdict"))
    j = headers.join(v, "projection_id", "left")
    return j.select(*[F.coalesce(F.col("verdict"), F.col("verified_by")).alias("verified_by")
                      if c == "verified_by" else F.col(c) for c in headers.columns])


def curves_without_published(headers: DataFrame, settings: DataFrame) -> DataFrame:
    mapping = broadcast_if_small(settings.select("swap_id", F.col("published_id").alias("pub_swap_id")))
    fitted = fitted_headers(headers).join(mapping, "swap_id")
    pub = headers.select("value_date", F.col("swap_id").alias("pub_swap_id")).distinct()
    return fitted.join(pub, ["value_date", "pub_swap_id"], "left_anti").select("projection_id", "value_date",
                                                                             "swap_id")


def residual_quantiles_approx(residuals: DataFrame, accuracy: int = 10_000) -> DataFrame:
    a = F.abs(F.col("residual_bps")).cast("double")
    q = F.percentile_approx(a, [0.5, 0.9, 0.99], accuracy)
    return residuals.where(F.col("residual_bps").isNotNull()).groupBy("swap_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"), q.alias("q")).select(
        "swap_id", "n", F.col("q")[0].alias("q50"), F.col("q")[1].alias("q90"), F.col("q")[2].alias("q99"))


def reconcile_history(verdicts: DataFrame) -> DataFrame:
    v = F.col("verdict")
    return verdicts.groupBy("swap_id", F.year("value_date").alias("year")).agg(
        F.count(F.when(v == "PASSED", 1)).cast("bigint").alias("n_passed"),
        F.count(F.when(v == "FAILED", 1)).cast("bigint").alias("n_failed"),
        F.count(F.when(v == "NO_OVERLAP", 1)).cast("bigint").alias("n_no_overlap"),
        F.max("max_abs_bps").alias("worst_bps"))
