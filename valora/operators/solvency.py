"""Building blocks of solvency reports: dates matched to the latest curve, rate
moves over a year, liabilities as they will stand in future years, and monthly
prices between yearly published spots."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from valora.functions.mortality import survival
from valora.operators.curves import HORIZON_MONTHS
from valora.operators.valuation import discount

CELL = ["a", "b", "c", "age", "m_start", "m_end"]


def latest_up_to(wanted: DataFrame, day: str, known: DataFrame, found: str) -> DataFrame:
    """``wanted`` with the latest date of ``known`` up to its ``day``, as column ``found``;
    rows before the first such date drop out.  For calendars: both sides hold a row a day at most."""
    marks = known.select(F.col(found).alias(day), F.col(found), F.lit(0).alias("_kind"))
    line = wanted.withColumn("_kind", F.lit(1)).unionByName(marks, allowMissingColumns=True)
    latest = F.last(found, ignorenulls=True).over(Window.orderBy(day, "_kind"))
    return line.withColumn(found, latest).where((F.col("_kind") == 1) & F.col(found).isNotNull()).drop("_kind")


def yearly_moves(days: DataFrame) -> DataFrame:
    """For each curve date (``from_date``), the latest curve date within a year after it (``to_date``);
    dates less than a year before the last one drop out."""
    last = days.agg(F.max("curve_date")).scalar()
    ahead = days.select(F.col("curve_date").alias("from_date"), F.add_months("curve_date", 12).alias("year_later"))
    moves = latest_up_to(ahead.where(F.col("year_later") <= last), "year_later", days, "curve_date")
    return moves.where(F.col("curve_date") > F.col("from_date")).select("from_date", F.col("curve_date").alias("to_date"))


def values_after_moves(benefits: DataFrame, base: DataFrame, points: DataFrame, moves: DataFrame) -> DataFrame:
    """``pv`` of monthly benefits for each move, whose change of the spot rates is added to
    the base curve, and ``base_pv`` without it.  No rows without a base curve."""
    due = base.join(benefits, "month", "left").select("month", "base", F.coalesce("benefit", F.lit(0.0)).alias("benefit"))
    before = points.select(F.col("curve_date").alias("from_date"), "month", F.col("spot").alias("before"))
    after = points.select(F.col("curve_date").alias("to_date"), "month", F.col("spot").alias("after"))
    cases = moves.join(before, "from_date").join(after, ["to_date", "month"]).join(due, "month")
    month, base_spot = F.col("month"), F.col("base")
    return cases.groupBy("from_date", "to_date").agg(
        F.sum(F.col("benefit") * discount(month, base_spot + F.col("after") - F.col("before"))).alias("pv"),
        F.sum(F.col("benefit") * discount(month, base_spot)).alias("base_pv"))


def values_by_future_year(cells: DataFrame, prices: DataFrame, factor: float) -> DataFrame:
    """Liabilities as they will stand at the start of each future year: as expected now
    (``best_estimate``), and if the force of mortality is ``factor`` times as high from then on (``stressed``).

    Survival to month m under a change at month s is S(m)^factor * S(s)^(1 - factor).  So each
    cell is summed by year once, and years x months never exist as rows."""
    months = cells.withColumn("month", F.explode(F.sequence(F.lit(0), F.least("m_end", F.lit(HORIZON_MONTHS)))))

    def alive(month):
        return survival(F.col("a"), F.col("b"), F.col("c"), F.col("age") / F.lit(12.0), month / F.lit(12.0))
    due = F.when(F.col("month") >= F.col("m_start"), F.col("guarantee") * F.col("price")).otherwise(0.0)
    yearly = months.join(prices, "month").groupBy(*CELL, F.floor(F.col("month") / 12).alias("year")).agg(
        F.sum(due * alive(F.col("month"))).alias("expected"), F.sum(due * F.pow(alive(F.col("month")), F.lit(factor))).alias("changed"))
    from_then_on = Window.partitionBy(*CELL).orderBy(F.desc("year"))
    stressed = F.sum("changed").over(from_then_on) * F.pow(alive(F.col("year") * 12), F.lit(1 - factor))
    totals = yearly.withColumn("stressed", stressed).groupBy("year").agg(
        F.sum("expected").alias("expected"), F.sum("stressed").alias("stressed"))
    start = prices.where("month % 12 = 0").select((F.col("month") / 12).cast("bigint").alias("year"), "price")
    remaining = F.sum("expected").over(Window.orderBy(F.desc("year")))  # one row per future year
    return totals.withColumn("remaining", remaining).join(start, "year").select(
        F.col("year").cast("int"), (F.col("remaining") / F.col("price")).alias("best_estimate"),
        (F.col("stressed") / F.col("price")).alias("stressed"))


def monthly_prices(yearly: DataFrame) -> DataFrame:
    """Prices per ``curve_date`` and month from yearly spots: 1 at month 0, and between
    years with a spot the logarithm of the price is linear in the month."""
    log_price = -F.col("month") / 12 * F.ln(1 + F.col("spot_value").cast("double"))
    knots = yearly.where(F.col("spot_value").isNotNull()).select("curve_date", "month", log_price.alias("log"))
    own = Window.partitionBy("curve_date").orderBy("month")
    spans = knots.select("curve_date", "month", "log", F.lag("month", 1, 0).over(own).alias("m0"), F.lag("log", 1, 0.0).over(own).alias("log0"))
    months = spans.withColumn("at", F.explode(F.sequence(F.col("m0") + 1, "month")))
    share = (F.col("at") - F.col("m0")) / (F.col("month") - F.col("m0"))
    between = months.select("curve_date", F.col("at").alias("month"), F.exp(F.col("log0") + share * (F.col("log") - F.col("log0"))).alias("price"))
    return between.unionByName(yearly.select("curve_date", F.lit(0).alias("month"), F.lit(1.0).alias("price")).distinct())
