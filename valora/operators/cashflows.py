"""Cashflow projection for whole portfolios.

Model (an assumption of this library; the benefit basis is configurable
through the mortality table): a deferred temporary life annuity paying the
guaranteed amount monthly for ``pay_period`` years from whole vesting age
``z``, weighted by Gompertz-Makeham survival from the valuation date::

    age   = whole months from birth_date to value_date      x = age / 12
    month = max(0, 12*z - age) .. 12*(z + pay_period) - age - 1,   t = month / 12
    benefit = guarantee * exp(-a*t - (b/c) * exp(c*x) * (exp(c*t) - 1))

Everything is built-in column arithmetic: a broadcast join to the (checked
small) mortality table, one ``explode(sequence(...))`` per contract and no
Python in the hot path.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valora.functions.dates import whole_months
from valora.functions.mortality import survival
from valora.operators.common import broadcast_if_small

USED = ["contract_no", "value_date", "birth_date", "sex", "vesting_age", "guarantee", "pay_period", "table_code"]


def bases_table(bases: DataFrame) -> DataFrame:
    """One row per (table_code, sex); repeated rows are copies."""
    return bases.dropDuplicates(["table_code", "sex"])


def payable(contracts: DataFrame, bases: DataFrame, at: str = "value_date") -> DataFrame:
    """Contracts that can still pay on the date ``at``, with their survival law (a, b, c),
    ``age`` in whole months and first and last payment month, counted from that date.
    Contracts with a NULL used field or no basis drop out."""
    usable = contracts.where(reduce(lambda acc, c: acc & F.col(c).isNotNull(), [*USED, at], F.lit(True)))
    b = broadcast_if_small(bases_table(bases))
    j = usable.join(b, ["table_code", "sex"], "inner").withColumn("age", whole_months(F.col(at), F.col("birth_date")))
    z = F.col("vesting_age").cast("int")
    return (j.withColumn("m_start", F.greatest(F.lit(0), z * 12 - F.col("age")))
            .withColumn("m_end", (z + F.col("pay_period")) * 12 - F.col("age") - 1)
            .where(F.col("m_end") >= F.col("m_start")))


def project_cashflows(contracts: DataFrame, bases: DataFrame) -> DataFrame:
    """One row per contract and projection month: contract_no, value_date,
    table_code, sex, month, benefit.  Contracts with a NULL used field or no
    basis give no rows."""
    months = payable(contracts, bases).select(
        "contract_no", "value_date", "table_code", "sex", "age", "guarantee", "a", "b", "c",
        F.explode(F.sequence("m_start", "m_end")).alias("month"))
    t = F.col("month") / F.lit(12.0)
    x = F.col("age") / F.lit(12.0)
    benefit = F.col("guarantee").cast("double") * survival(F.col("a"), F.col("b"), F.col("c"), x, t)
    return months.select("contract_no", "value_date", "table_code", "sex", "month", benefit.alias("benefit"))


def contracts_without_basis(latest: DataFrame, bases: DataFrame) -> DataFrame:
    b = broadcast_if_small(bases_table(bases).select("table_code", "sex", F.lit(True).alias("_has")))
    j = latest.join(b, ["table_code", "sex"], "left")
    null_field = F.col("birth_date").isNull() | F.col("vesting_age").isNull() | F.col("guarantee").isNull()
    reason = F.when(null_field, "null_field").when(F.col("_has").isNull(), "no_basis")
    return (j.select("contract_no", "table_code", "sex", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def totals_by_month(cashflows: DataFrame) -> DataFrame:
    """Each (contract, month) appears once, so the count is the number of
    contracts paying that month; the aggregation combines map-side."""
    return cashflows.groupBy("month").agg(
        F.sum("benefit").alias("total"), F.count(F.lit(1)).cast("bigint").alias("n_contracts"))


def totals_by_basis(cashflows: DataFrame) -> DataFrame:
    per_contract = cashflows.groupBy("contract_no", "table_code", "sex").agg(
        F.sum("benefit").alias("total"), F.max("month").alias("last_month"))
    return per_contract.groupBy("table_code", "sex").agg(
        F.sum("total").alias("total"),
        F.count(F.lit(1)).cast("bigint").alias("n_contracts"),
        F.max("last_month").alias("last_month"))


def present_value(cashflows: DataFrame, curve_prices: DataFrame) -> DataFrame:
    """Discount cashflows with one curve's monthly prices (month, price).

    The curve holds at most one price per month, so it is broadcast after a
    size check; months without a price add nothing and are counted."""
    prices = broadcast_if_small(curve_prices.select("month", F.col("price").cast("double").alias("price")))
    j = cashflows.join(prices, "month", "left")
    return j.groupBy("contract_no").agg(
        F.coalesce(F.sum(F.col("benefit") * F.col("price")), F.lit(0.0)).alias("pv"),
        F.count(F.when(F.col("price").isNull(), 1)).cast("bigint").alias("n_missing"))


def survival_table(bases: DataFrame, max_age: int = 120, max_year: int = 60) -> DataFrame:
    """Survival probability per basis, sex, whole age and whole year."""
    b = bases_table(bases)
    grid = b.select("table_code", "sex", "a", "b", "c",
                    F.explode(F.sequence(F.lit(0), F.lit(max_age))).alias("age"))
    grid = grid.select("*", F.explode(F.sequence(F.lit(0), F.lit(max_year))).alias("year"))
    s = survival(F.col("a"), F.col("b"), F.col("c"), F.col("age").cast("double"), F.col("year").cast("double"))
    return grid.select("table_code", "sex", "age", "year", s.alias("survival"))


def benefit_movements(old: DataFrame, new: DataFrame) -> DataFrame:
    """Per contract, total projected benefits under two snapshots' cashflows and
    the movement between them; contracts in only one snapshot count 0 in the other."""
    o = old.groupBy("contract_no").agg(F.sum("benefit").alias("old_total"))
    n = new.groupBy("contract_no").agg(F.sum("benefit").alias("new_total"))
    j = o.join(n, "contract_no", "full")
    old_t = F.coalesce(F.col("old_total"), F.lit(0.0))
    new_t = F.coalesce(F.col("new_total"), F.lit(0.0))
    return j.select("contract_no", old_t.alias("old_total"), new_t.alias("new_total"),
                    (new_t - old_t).alias("movement"))
