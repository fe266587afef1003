"""Valuation jobs: what the portfolio is worth, under stress, after corrections,
between snapshots, and how it reacts to the rates behind its curve."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valora.operators import contracts as C
from valora.operators import curves as CV
from valora.operators import quotes as Q
from valora.operators import valuation as V
from valora.plans.context import inputs

# Name, parallel shift of the spot rates in basis points, factor on the force of mortality.
SCENARIOS = [("base", 0.0, 1.0), ("rates_up", 100.0, 1.0), ("rates_down", -100.0, 1.0),
             ("long_life", 0.0, 0.8), ("short_life", 0.0, 1.15)]
ONE_BASIS_POINT = 0.0001


def _curves(inp, dates: DataFrame, swap_ids: list[str]) -> DataFrame:
    return CV.curves_as_of(Q.keyed_quotes(inp.quote_lines), inp.curve_settings, dates, swap_ids)


def stress_liabilities(spark: SparkSession, base_dir: str, swap_id: str = "NVSW", scenarios=SCENARIOS) -> DataFrame:
    """The portfolio's present value at every snapshot date under rate and mortality scenarios."""
    inp = inputs(spark, base_dir)
    cells = V.benefit_cells(C.keyed_contracts(inp.contract_lines), inp.mortality_bases, ["value_date"]).checkpoint(eager=True)
    counts = cells.groupBy("value_date").agg(F.sum("n_contracts").alias("n_contracts"))
    points = V.fitted_points(_curves(inp, counts, [swap_id]), inp.curve_settings, ["value_date"])
    known = F.array(*[F.struct(F.lit(name).alias("scenario"), F.lit(float(shift) / 10_000).alias("shift"),
                               F.lit(float(factor)).alias("factor")) for name, shift, factor in scenarios])
    # Scenarios that share a mortality factor share its benefits.
    factors = cells.withColumn("factor", F.explode(F.array_distinct(F.transform(known, lambda s: s.factor))))
    benefits = V.monthly_benefits(factors, ["value_date", "factor"], F.col("factor"))
    cases = benefits.withColumn("s", F.explode(F.filter(known, lambda s: s.factor == F.col("factor")))).select(
        "value_date", "month", "benefit", "s.scenario", "s.shift")
    valued = V.total_value(cases, points, ["value_date"], ["value_date", "scenario"], F.col("shift"))
    fitted = points.where("month = 0").select("value_date")
    return valued.join(fitted, "value_date", "left_semi").join(counts, "value_date").select(
        "value_date", "scenario", "n_contracts", "pv")


def hedge_sensitivities(spark: SparkSession, base_dir: str, swap_ids: list[str] | None = None) -> DataFrame:
    """The change of the latest portfolio value when one swap rate behind the curve rises by a
    basis point and the curve is fitted again, for each curve id of the settings and each tenor."""
    inp = inputs(spark, base_dir)
    latest = C.latest_snapshot(C.keyed_contracts(inp.contract_lines))
    benefits = V.monthly_benefits(V.benefit_cells(latest, inp.mortality_bases, ["value_date"]), ["value_date"]).checkpoint(eager=True)
    ids = [r.swap_id for r in inp.curve_settings.select("swap_id").distinct().collect()] if swap_ids is None else swap_ids
    base = _curves(inp, benefits, ids)
    # Case -1 is the curve as quoted, case i the curve with its i-th rate raised.
    cases = base.withColumn("case", F.explode(F.sequence(F.lit(-1), F.size("par_rates") - 1)))
    raised = F.transform("par_rates", lambda rate, i: F.when(i == F.col("case"), rate + ONE_BASIS_POINT).otherwise(rate))
    points = V.fitted_points(cases.withColumn("par_rates", raised), inp.curve_settings, ["value_date", "swap_id", "case"])
    priced = points.join(benefits, ["value_date", "month"])
    values = priced.groupBy("swap_id", "case").agg(F.sum(F.col("benefit") * F.col("price")).alias("value"))
    quoted = base.select("swap_id", F.posexplode(F.arrays_zip("par_maturities", "par_rates")).alias("case", "q"))
    unchanged = values.where("case = -1").select("swap_id", F.col("value").alias("pv"))
    return quoted.join(values, ["swap_id", "case"]).join(unchanged, "swap_id").select(
        "swap_id", F.col("q.par_maturities").alias("tenor"), F.col("q.par_rates").alias("par_rate"), "pv",
        (F.col("value") - F.col("pv")).alias("pv_change"))


def restate_past_valuations(spark: SparkSession, base_dir: str, swap_id: str = "NVSW") -> DataFrame:
    """Each snapshot's value as first reported and after the correction files that came later."""
    inp = inputs(spark, base_dir)
    versions = C.first_and_final_versions(inp.contract_lines).checkpoint(eager=True)
    dates = versions.groupBy("value_date").agg(
        F.count(F.lit(1)).alias("n_contracts"),
        F.count_if(~F.col("first").eqNullSafe(F.col("final"))).alias("n_corrected"))
    stacked = versions.select(*C.KEY, F.explode(F.create_map(F.lit("first"), "first", F.lit("final"), "final"))).select(
        *C.KEY, F.col("key").alias("version"), "value.*")
    by = ["value_date", "version"]
    benefits = V.monthly_benefits(V.benefit_cells(stacked, inp.mortality_bases, by), by)
    points = V.fitted_points(_curves(inp, dates, [swap_id]), inp.curve_settings, ["value_date"]).checkpoint(eager=True)
    values = V.total_value(benefits, points, ["value_date"], by).groupBy("value_date").agg(
        *[F.max(F.when(F.col("version") == v, F.col("pv"))).alias(v) for v in ("first", "final")])
    valued = dates.join(values, "value_date", "left").join(
        points.where("month = 0").select("value_date", F.lit(0.0).alias("nothing")), "value_date", "left")
    first = F.coalesce("first", "nothing") + F.col("nothing")
    final = F.when(F.col("n_corrected") == 0, first).otherwise(F.coalesce("final", "nothing") + F.col("nothing"))
    return valued.select("value_date", "n_contracts", "n_corrected", first.alias("first_pv"), final.alias("final_pv"))


# Step, name, whose contracts (snapshot 1 or 2), only those in both, valued on which date, on which date's curve.
MOVEMENTS = [(1, "opening", 1, False, 1, 1), (2, "left", 1, True, 1, 1), (3, "time", 1, True, 2, 1),
             (4, "rates", 1, True, 2, 2), (5, "changed", 2, True, 2, 2), (6, "new", 2, False, 2, 2)]


def explain_liability_movement(spark: SparkSession, base_dir: str, swap_id: str = "NVSW") -> DataFrame:
    """How the portfolio's value moved between the two latest snapshots, one change after another."""
    inp = inputs(spark, base_dir)
    keyed = C.keyed_contracts(inp.contract_lines).checkpoint(eager=True)
    last = keyed.select("value_date").where(F.col("value_date").isNotNull()).distinct().orderBy(F.desc("value_date")).limit(2)
    dates = [r.value_date for r in last.collect()][::-1]
    steps = spark.createDataFrame(MOVEMENTS, "step int, name string, snapshot int, staying boolean, day int, curve int")
    if len(dates) < 2:
        dates = [None, None]
    day = F.array(*[F.lit(d).cast("date") for d in dates])
    steps = F.broadcast(steps.select("step", "name", "staying", F.get(day, F.col("snapshot") - 1).alias("value_date"),
                                     F.get(day, F.col("day") - 1).alias("valued_on"),
                                     F.get(day, F.col("curve") - 1).alias("curve_date")))
    both = keyed.where(F.col("value_date").isin(dates))
    staying = both.groupBy("contract_no").agg(F.count(F.lit(1)).alias("n_dates"))
    cases = both.join(staying, "contract_no").join(steps, "value_date").where(~F.col("staying") | (F.col("n_dates") == 2))
    benefits = V.monthly_benefits(V.benefit_cells(cases, inp.mortality_bases, ["step", "curve_date"], at="valued_on"),
                                  ["step", "curve_date"])
    points = V.fitted_points(_curves(inp, both.select("value_date").distinct(), [swap_id]), inp.curve_settings,
                             ["value_date"]).withColumnRenamed("value_date", "curve_date").checkpoint(eager=True)
    values = V.total_value(benefits, points, ["curve_date"], ["step"])
    opening = points.where((F.col("month") == 0) & (F.col("curve_date") == F.lit(dates[0]).cast("date")))
    has_curve = opening.agg(F.count(F.lit(1))).scalar() > 0
    rows = steps.join(values, "step", "left").where(has_curve).select(
        "step", "name", F.coalesce("pv", F.lit(0.0)).alias("total"))
    before = rows.select((F.col("step") + 1).alias("step"), F.col("total").alias("before"))
    return rows.join(before, "step", "left").select("step", "name", "total", (F.col("total") - F.col("before")).alias("movement"))
