"""Solvency reports: the loss that only one yearly rate move in 200 exceeds, the
risk margin, and values on the regulator's published curves."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from valora.operators import contracts as C
from valora.operators import curves as CV
from valora.operators import quotes as Q
from valora.operators import sheets as S
from valora.operators import solvency as R
from valora.operators import valuation as V
from valora.plans.context import inputs

ONE_IN = 200
COST_OF_CAPITAL = 0.06
LONGER_LIFE = 0.8


def measure_rate_risk(spark: SparkSession, base_dir: str, swap_id: str = "NVSW") -> DataFrame:
    """The latest portfolio's value after every one-year rate move in the quote history, worst first."""
    inp = inputs(spark, base_dir)
    latest = C.latest_snapshot(C.keyed_contracts(inp.contract_lines)).checkpoint(eager=True)
    benefits = V.monthly_benefits(V.benefit_cells(latest, inp.mortality_bases, []), []).checkpoint(eager=True)
    quotes = Q.keyed_quotes(inp.quote_lines).where(F.col("swap_id") == swap_id).checkpoint(eager=True)
    quoted = CV.curve_inputs(quotes, quotes.select("value_date", "swap_id").distinct(), inp.curve_settings)
    points = V.fitted_points(quoted.withColumnRenamed("value_date", "quote_date"), inp.curve_settings, ["quote_date"]).select(
        F.col("quote_date").alias("curve_date"), "month", "spot").checkpoint(eager=True)
    days = points.where("month = 0").select("curve_date")
    base_day = R.latest_up_to(latest.select("value_date").distinct(), "value_date", days, "curve_date").select("curve_date")
    base = points.join(base_day, "curve_date", "left_semi").select("month", F.col("spot").alias("base"))
    values = R.values_after_moves(benefits, base, points, R.yearly_moves(days)).withColumn("pv_change", F.col("pv") - F.col("base_pv"))
    # One row per quoted day.
    ranked = values.withColumn("loss_rank", F.row_number().over(Window.orderBy(F.desc("pv_change"), "from_date")))
    n_moves = F.count(F.lit(1)).over(Window.partitionBy())
    return ranked.select("from_date", "to_date", "pv", "pv_change", "loss_rank",
                         (F.col("loss_rank") == F.floor(n_moves / ONE_IN) + 1).alias("is_capital"))


def calculate_risk_margin(spark: SparkSession, base_dir: str, swap_id: str = "NVSW") -> DataFrame:
    """Per future year, the capital needed in case people live longer than expected, and the cost of holding it."""
    inp = inputs(spark, base_dir)
    latest = C.latest_snapshot(C.keyed_contracts(inp.contract_lines)).checkpoint(eager=True)
    curve = CV.curves_as_of(Q.keyed_quotes(inp.quote_lines), inp.curve_settings, latest.select("value_date").distinct(), [swap_id])
    prices = V.fitted_points(curve, inp.curve_settings, []).select(
        "month", V.discount(F.col("month"), F.col("spot")).alias("price")).checkpoint(eager=True)
    years = R.values_by_future_year(V.benefit_cells(latest, inp.mortality_bases, []), prices, LONGER_LIFE)
    later = prices.select((F.col("month") / 12 - 1).alias("year"), F.col("price").alias("next_price")).where("year >= 0")
    capital = F.col("stressed") - F.col("best_estimate")
    return years.join(later, "year", "left").select(
        "year", "best_estimate", "stressed", capital.alias("capital"), (COST_OF_CAPITAL * capital * F.col("next_price")).alias("cost"))


def value_on_published_curves(spark: SparkSession, base_dir: str, swap_id: str = "NVSW") -> DataFrame:
    """The portfolio's value at every snapshot date on the published curve and on the desk's own."""
    inp = inputs(spark, base_dir)
    by = ["value_date"]
    benefits = V.monthly_benefits(V.benefit_cells(C.keyed_contracts(inp.contract_lines), inp.mortality_bases, by), by).checkpoint(eager=True)
    dates = benefits.select("value_date").distinct()
    own_points = V.fitted_points(CV.curves_as_of(Q.keyed_quotes(inp.quote_lines), inp.curve_settings, dates, [swap_id]),
                                 inp.curve_settings, by).checkpoint(eager=True)
    own = V.total_value(benefits, own_points, by, by).join(own_points.where("month = 0"), by, "left_semi")
    wanted = inp.curve_settings.where(F.col("swap_id") == swap_id).select(F.col("published_id").alias("swap_id")).distinct()
    _, sheet_points = S.latest_published(inp.sheet_lines)
    published = sheet_points.join(wanted, "swap_id", "left_semi").select(
        F.col("value_date").alias("curve_date"), "month", "spot_value").checkpoint(eager=True)
    used = R.latest_up_to(dates, "value_date", published.select("curve_date").distinct(), "curve_date")
    prices = R.monthly_prices(published.join(used, "curve_date", "left_semi"))
    valued = benefits.join(used, "value_date").join(prices, ["curve_date", "month"], "left").groupBy("value_date", "curve_date").agg(
        F.coalesce(F.sum(F.col("benefit") * F.col("price")), F.lit(0.0)).alias("published_pv"))
    return valued.join(own, "value_date").select(
        "value_date", "curve_date", F.col("pv").alias("own_pv"), "published_pv", (F.col("published_pv") - F.col("pv")).alias("difference"))
