"""Curve-building jobs and curve-store queries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from valora.operators import curves as CV
from valora.operators import quotes as Q
from valora.operators.curve_grids import pack_points
from valora.plans.context import data_run_date, fresh_store, inputs
from valora.plans.curve_store import FITTED, GRIDS, PUBLISHED, add_fitted, prepare_for_new_curves, take_over
from valora.store import TableStore

SPOT_MONTHS = (12, 60, 120, 240, 600)


def build_pending(keyed: DataFrame, settings: DataFrame, store: TableStore, seed_headers: DataFrame,
                  seed_points: DataFrame, run_date: Column) -> DataFrame:
    """Fit and store a curve for every quoted pair with no stored curve.

    Only the new curves' points are written.  A pair that cannot be fitted gets
    a header without points, whose status gives the reason.  Returns the new
    headers."""
    stored_h = store.read("curve_headers", seed_headers)
    prepare_for_new_curves(store, stored_h, seed_points)
    pending = CV.pending_pairs(keyed, stored_h)
    # One small row per pending curve; cut here so the keyed quotes are built once.
    inputs_ = CV.curve_inputs(keyed, pending, settings).checkpoint(eager=True)
    return add_fitted(store, stored_h, *CV.build_curves(inputs_, settings, stored_h, run_date))


def refit_stale(keyed: DataFrame, settings: DataFrame, store: TableStore, seed_headers: DataFrame,
                seed_points: DataFrame, run_date: Column) -> DataFrame:
    """Fit a new curve (next ids) for every (date, curve id) whose newest fit
    used liquid quotes that were revised after it was written.  Old fits stay
    in the store; readers take the highest id of a pair as the newest.
    Returns the new headers."""
    stored_h = store.read("curve_headers", seed_headers)
    prepare_for_new_curves(store, stored_h, seed_points)
    newest = CV.latest_fitted_curves(stored_h).select("projection_id")
    stale = (CV.stale_curves_after_revision(keyed, stored_h.join(newest, "projection_id", "left_semi"), settings)
             .select("value_date", "swap_id").distinct())
    inputs_ = CV.curve_inputs(keyed, stale, settings).checkpoint(eager=True)
    return add_fitted(store, stored_h, *CV.build_curves(inputs_, settings, stored_h, run_date))


def repair_points(store: TableStore, headers: DataFrame, seed_points: DataFrame, settings: DataFrame) -> DataFrame:
    """Rebuild the points of every stored fitted curve from its recorded request and alpha.

    Points without a header go; published curves keep theirs.  A fitted curve
    that cannot be rebuilt also keeps its points and is listed in
    ``curves_not_rebuilt`` with the reason.  A second repair changes nothing.
    Returns all points as stored."""
    take_over(store, headers, seed_points)
    requests = CV.recorded_inputs(headers).checkpoint(eager=True)
    usable = requests.where(F.col("reason").isNull())
    # A fit at month 0 alone tells cheaply which systems have a solution.
    solved = CV.evaluate(usable, settings, "projection_id", horizon=0).select("projection_id").checkpoint(eager=True)
    not_rebuilt = requests.join(solved, "projection_id", "left_anti")
    store.write("curves_not_rebuilt", not_rebuilt.select("projection_id", F.coalesce("reason", F.lit("SINGULAR")).alias("reason")))
    rebuilt = CV.stored_form(CV.evaluate(usable.join(solved, "projection_id", "left_semi"), settings, "projection_id"))
    for part in (PUBLISHED, FITTED):
        points = CV.distinct_points(CV.remove_orphan_points(headers, store.read(part)))
        store.write(part, points if part == PUBLISHED else points.join(solved, "projection_id", "left_anti"))
    grids, old = pack_points(rebuilt), store.read(GRIDS)
    if old is not None:
        grids = grids.unionByName(CV.remove_orphan_points(headers, old).join(solved, "projection_id", "left_anti"))
    store.write(GRIDS, grids)
    return store.read("curve_points")


def repair_curve_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stored curve points after rebuilding those of the fitted curves."""
    inp = inputs(spark, base_dir)
    points = repair_points(fresh_store(spark, "repair"), inp.curve_headers, inp.curve_points, inp.curve_settings)
    return points.select("projection_id", "month", "maturity", F.col("spot_value").cast("double").alias("spot_value"),
                         F.col("price").cast("double").alias("price"))


def refit_stale_curves(spark: SparkSession, base_dir: str) -> DataFrame:
    """Refit, with the current keyed quotes, the newest fitted curves whose
    liquid inputs were revised after they were written."""
    inp = inputs(spark, base_dir)
    keyed = Q.keyed_quotes(inp.quote_lines)
    return refit_stale(keyed, inp.curve_settings, fresh_store(spark, "refit"), inp.curve_headers,
                       inp.curve_points, data_run_date(inp.quote_lines))


def build_pending_curves(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fit and store a curve for every pending pair (fresh store seeded with the stored curves)."""
    inp = inputs(spark, base_dir)
    keyed = Q.keyed_quotes(inp.quote_lines)
    return build_pending(keyed, inp.curve_settings, fresh_store(spark, "curves"), inp.curve_headers,
                         inp.curve_points, data_run_date(inp.quote_lines))


def _pending_inputs(spark, base_dir):
    inp = inputs(spark, base_dir)
    keyed = Q.keyed_quotes(inp.quote_lines)
    return inp, CV.curve_inputs(keyed, CV.pending_pairs(keyed, inp.curve_headers), inp.curve_settings)


def curves_pending(spark, base_dir):
    """Quoted (value_date, curve id) pairs without any stored curve."""
    inp = inputs(spark, base_dir)
    return CV.pending_pairs(Q.keyed_quotes(inp.quote_lines), inp.curve_headers)


def first_pending_curves(spark, base_dir, n: int = 1):
    """The first ``n`` pending pairs in key order, as a bounded run takes them."""
    return curves_pending(spark, base_dir).orderBy("value_date", "swap_id").limit(n)


def curve_inputs(spark, base_dir):
    """Each pending curve's liquid par swaps as arrays ordered by tenor."""
    return _pending_inputs(spark, base_dir)[1]


def curve_request_json(spark, base_dir):
    """Each pending curve's inputs as the JSON request a fitting service takes."""
    return CV.request_json(_pending_inputs(spark, base_dir)[1])


def curve_fit_given_alpha(spark, base_dir, alpha: float = 0.1):
    """Smith-Wilson spot rates and prices on months 0..1800 for every pending curve at a fixed alpha."""
    inp, pending = _pending_inputs(spark, base_dir)
    return CV.fit_given_alpha(pending, inp.curve_settings, alpha)


def calibrate_curve_alpha(spark, base_dir):
    """The calibrated convergence speed alpha of every pending curve."""
    inp, pending = _pending_inputs(spark, base_dir)
    return CV.calibrate(pending, inp.curve_settings)


def decode_request_parameters(spark, base_dir):
    """The stored JSON requests of fitted curves, one row per input tenor."""
    return CV.decode_request_parameters(inputs(spark, base_dir).curve_headers)


def latest_fitted_curves(spark, base_dir):
    """The newest fitted curve and the number of fits per date and curve id."""
    return CV.latest_fitted_curves(inputs(spark, base_dir).curve_headers)


def curve_point_gaps(spark, base_dir):
    """Stored curves whose points miss or exceed their expected monthly grid."""
    inp = inputs(spark, base_dir)
    return CV.curve_point_gaps(inp.curve_headers, inp.curve_points)


def orphan_curve_points(spark, base_dir):
    """Points without a header (left by interrupted writes)."""
    inp = inputs(spark, base_dir)
    return CV.orphan_curve_points(inp.curve_headers, inp.curve_points)


def curve_key_violations(spark, base_dir):
    """Repeated stored point keys and headers without alpha."""
    inp = inputs(spark, base_dir)
    return CV.curve_key_violations(inp.curve_headers, inp.curve_points)


def curve_reprice_check(spark, base_dir):
    """Par rates implied by each stored fitted curve at its input tenors, against the quotes."""
    inp = inputs(spark, base_dir)
    return CV.curve_reprice_check(inp.curve_headers, inp.curve_points, inp.curve_settings)


def stale_curves_after_revision(spark, base_dir):
    """Fitted curves whose liquid input quotes were revised after they were written."""
    inp = inputs(spark, base_dir)
    return CV.stale_curves_after_revision(Q.keyed_quotes(inp.quote_lines), inp.curve_headers, inp.curve_settings)


def curve_spot_history(spark, base_dir, months=SPOT_MONTHS):
    """Spot rates of the newest fitted curves at chosen months, for monitoring."""
    inp = inputs(spark, base_dir)
    newest = CV.latest_fitted_curves(inp.curve_headers).select("value_date", "swap_id", "projection_id")
    pts = CV.distinct_points(inp.curve_points.where(F.col("month").isin(list(months))))
    return newest.join(pts, "projection_id").select("value_date", "swap_id", "month", "spot_value")


def published_spot_history(spark, base_dir, months=SPOT_MONTHS):
    """Spot rates of the newest stored published curve per date and region at
    chosen months: the published counterpart of ``curve_spot_history``."""
    inp = inputs(spark, base_dir)
    pub = inp.curve_headers.where(~CV.is_fitted())
    newest = pub.groupBy("value_date", "swap_id").agg(F.max("projection_id").alias("projection_id"))
    pts = CV.distinct_points(inp.curve_points.where(F.col("month").isin(list(months))))
    return newest.join(pts, "projection_id").select("value_date", "swap_id", "month", "spot_value")


def check_fits_on_unused_quotes(spark: SparkSession, base_dir: str, alpha: float = 0.1) -> DataFrame:
    """How well curves fitted through liquid tenors predict the quotes that the fit didn't use."""
    inp = inputs(spark, base_dir)
    return CV.errors_on_unused_quotes(Q.keyed_quotes(inp.quote_lines).checkpoint(eager=True), inp.curve_settings, alpha)
