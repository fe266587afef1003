"""What lifetimes do to a portfolio: exits compared with expected deaths, and
payments under simulated lifetimes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from valora.functions.dates import whole_months
from valora.functions.mortality import survival
from valora.operators.cashflows import bases_table, payable
from valora.operators.common import broadcast_if_small
from valora.session import ship_package

# Simulated lifetimes held at once in a task.
DRAWS_AT_ONCE = 1 << 20


def exposures(keyed: DataFrame, bases: DataFrame) -> DataFrame:
    """Each contract row before the latest snapshot, observed until the contract's own
    next snapshot, or until the table's next one if it never comes back (``is_gone``).

    ``years`` is the observed time in whole calendar months / 12, ``age`` the whole
    months of life at its start.  Rows without a birth date or basis drop out."""
    dates = keyed.select("value_date").distinct()
    following = F.lead("value_date").over(Window.orderBy("value_date"))  # one row per snapshot date
    calendar = broadcast_if_small(dates.select("value_date", following.alias("next_date")))
    own_next = F.lead("value_date").over(Window.partitionBy("contract_no").orderBy("value_date"))
    rows = keyed.withColumn("own_next", own_next).join(calendar, "value_date").where(F.col("next_date").isNotNull())
    until = F.coalesce("own_next", "next_date")
    months = (F.year(until) - F.year("value_date")) * 12 + F.month(until) - F.month("value_date")
    known = rows.where(F.col("birth_date").isNotNull()).join(broadcast_if_small(bases_table(bases)), ["table_code", "sex"])
    return known.select("contract_no", "value_date", "table_code", "sex", "a", "b", "c",
                        whole_months(F.col("value_date"), F.col("birth_date")).alias("age"),
                        (months / F.lit(12.0)).alias("years"), F.col("own_next").isNull().alias("is_gone"))


def exits_by_age(observed: DataFrame) -> DataFrame:
    """Observed years, exits and expected deaths per basis, sex and whole age."""
    alive = survival(F.col("a"), F.col("b"), F.col("c"), F.col("age") / F.lit(12.0), F.col("years"))
    return observed.groupBy("table_code", "sex", F.floor(F.col("age") / 12).cast("int").alias("age")).agg(
        F.sum("years").alias("exposure_years"), F.count_if("is_gone").alias("n_left"),
        F.sum(1 - alive).alias("expected_deaths"))


def uniform(keys: np.ndarray, runs: np.ndarray, stream: int) -> np.ndarray:
    """A number in (0, 1) for each key and run, always the same for the same three:
    a retried task draws the same lifetimes.  Mixes bits as splitmix64 does."""
    with np.errstate(over="ignore"):
        z = keys.astype(np.uint64)[:, None] * np.uint64(0x9E3779B97F4A7C15) + np.uint64(stream)
        for salt in (np.uint64(0), runs.astype(np.uint64)[None, :]):
            z = z + salt * np.uint64(0xD1342543DE82EF95) + np.uint64(0x9E3779B97F4A7C15)
            z = (z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
            z = (z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
            z = z ^ (z >> np.uint64(31))
    return ((z >> np.uint64(11)).astype(float) + 0.5) / 2.0**53


def lifetimes(a, b, c, age_years, keys: np.ndarray, runs: np.ndarray) -> np.ndarray:
    """Remaining years of life per contract and run.  The force of mortality a + b*exp(c*y)
    is that of two independent causes; the earlier of their times has a closed form."""
    a, b, c, x = (np.asarray(v, float)[:, None] for v in (a, b, c, age_years))
    first, second = (-np.log(uniform(keys, runs, stream)) for stream in (1, 2))
    with np.errstate(divide="ignore"):
        return np.minimum(first / a, np.log1p(c * second / (b * np.exp(c * x))) / c)


def _missed_payments(n_runs: int):
    """Sums, over a task's contracts, what each run doesn't pay because of deaths."""
    runs = np.arange(n_runs)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        change = np.zeros((n_runs, 0))
        for pdf in batches:
            if pdf.empty:
                continue
            width = (int(pdf.m_end.max()) // 12 + 2) * 12
            if width > change.shape[1]:
                change = np.pad(change, ((0, 0), (0, width - change.shape[1])))
            width = change.shape[1]
            for at in range(0, len(pdf), max(1, DRAWS_AT_ONCE // n_runs)):
                part = pdf.iloc[at:at + max(1, DRAWS_AT_ONCE // n_runs)]
                months = 12 * lifetimes(part.a, part.b, part.c, part.age / 12, part.contract_no.to_numpy(), runs)
                end = part.m_end.to_numpy()[:, None]
                # Alive at month m if m <= months, so the first missed payment is the month after.
                missed = np.maximum(np.minimum(np.floor(months), end) + 1, part.m_start.to_numpy()[:, None]).astype(np.int64)
                row, col = np.nonzero(missed <= end)
                amount = part.guarantee.to_numpy()[row]
                for month, sign in ((missed[row, col], 1), (end[row, 0] + 1, -1)):
                    change += sign * np.bincount(col * width + month, amount, n_runs * width).reshape(n_runs, width)
        if change.size:
            yearly = change.cumsum(axis=1).reshape(n_runs, -1, 12).sum(axis=2)
            yield pd.DataFrame({"run": np.repeat(runs, yearly.shape[1]), "year": np.tile(np.arange(yearly.shape[1]), n_runs),
                                "missed": yearly.ravel()})
    return run


def simulated_payments(contracts: DataFrame, bases: DataFrame, n_runs: int) -> DataFrame:
    """Total payments per run and year, each contract living one random lifetime a run.

    Each task adds its contracts up by run and year, so contracts x runs never exist as rows."""
    ship_package(contracts.sparkSession)
    paying = payable(contracts, bases).select("contract_no", "a", "b", "c", "age", "m_start", "m_end",
                                              F.col("guarantee").cast("double").alias("guarantee"))
    missed = paying.mapInPandas(_missed_payments(n_runs), "run long, year int, missed double")
    due = paying.groupBy("m_start", "m_end").agg(F.sum("guarantee").alias("guarantee")).select(
        "guarantee", F.explode(F.sequence("m_start", "m_end")).alias("month")).groupBy(
        F.floor(F.col("month") / 12).cast("int").alias("year")).agg(F.sum("guarantee").alias("due"))
    return missed.groupBy("run", "year").agg(F.sum("missed").alias("missed")).join(due, "year").select(
        "run", "year", F.round(F.col("due") - F.col("missed"), 6).alias("paid"))  # guarantees have six decimals
