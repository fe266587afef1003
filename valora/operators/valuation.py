"""Present values of whole portfolios.

Benefits are proportional to the guarantee, so contracts that share date,
survival law, age and payment months form one cell, and cells instead of
contracts are spread over months.  Monthly sums are then discounted: the join
with a curve sees a few hundred rows a date, whatever the portfolio's size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from valora.functions.mortality import survival
from valora.operators.cashflows import payable
from valora.operators.curves import evaluate


def benefit_cells(contracts: DataFrame, bases: DataFrame, by: list[str], at: str = "value_date") -> DataFrame:
    """Contracts in cells of equal ``by`` columns, survival law, age and payment
    months: the sum of their guarantees and their number."""
    same = [*by, "a", "b", "c", "age", "m_start", "m_end"]
    return payable(contracts, bases, at).groupBy(*same).agg(
        F.sum("guarantee").cast("double").alias("guarantee"), F.count(F.lit(1)).alias("n_contracts"))


def monthly_benefits(cells: DataFrame, by: list[str], mortality: Column | None = None) -> DataFrame:
    """Expected benefits per ``by`` and month; ``mortality`` multiplies the force of mortality."""
    factor = F.lit(1.0) if mortality is None else mortality
    months = cells.withColumn("month", F.explode(F.sequence("m_start", "m_end")))
    alive = survival(F.col("a") * factor, F.col("b") * factor, F.col("c"), F.col("age") / F.lit(12.0),
                     F.col("month") / F.lit(12.0))
    return months.groupBy(*by, "month").agg(F.sum(F.col("guarantee") * alive).alias("benefit"))


def fitted_points(inputs: DataFrame, settings: DataFrame, keep: list[str], alpha: float = 0.1) -> DataFrame:
    """Spot and price by month of one curve per row of ``inputs``, beside its ``keep`` columns."""
    fits = inputs.checkpoint(eager=True).withColumn("alpha", F.lit(float(alpha)))
    return evaluate(fits if "value_date" in fits.columns else fits.withColumn("value_date", F.col("quote_date")), settings, *keep)


def discount(month: Column, spot: Column) -> Column:
    """The price of 1 paid after ``month`` months; payments at once are not discounted."""
    return F.when(month == 0, F.lit(1.0)).otherwise(F.pow(F.lit(1.0) + spot, -month / F.lit(12.0)))


def total_value(benefits: DataFrame, points: DataFrame, on: list[str], by: list[str], shift: Column | None = None) -> DataFrame:
    """``pv`` per ``by``: monthly benefits times their price on the curve that ``on``
    joins them to.  Months past the curve's end add nothing."""
    spot = F.col("spot") if shift is None else F.col("spot") + shift
    priced = benefits.join(points, [*on, "month"], "left")
    value = F.when(F.col("price").isNotNull(), F.col("benefit") * discount(F.col("month"), spot))
    return priced.groupBy(*by).agg(F.coalesce(F.sum(value), F.lit(0.0)).alias("pv"))
