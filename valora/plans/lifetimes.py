"""Studies of lifetimes: exits against expected deaths, predicted exits, and simulated payments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valora.functions.dates import whole_months
from valora.operators import contracts as C
from valora.operators import exits as E
from valora.operators import lifetimes as L
from valora.operators import valuation as V
from valora.operators.cashflows import bases_table
from valora.operators.common import broadcast_if_small
from valora.plans.context import inputs


def study_contract_exits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Contracts that left against the deaths that the mortality bases expect, by basis, sex and age."""
    inp = inputs(spark, base_dir)
    return L.exits_by_age(L.exposures(C.keyed_contracts(inp.contract_lines), inp.mortality_bases))


def simulate_benefit_payments(spark: SparkSession, base_dir: str, n_runs: int = 1000) -> DataFrame:
    """How far yearly payments of the latest portfolio may stray from their expectation."""
    inp = inputs(spark, base_dir)
    latest = C.latest_snapshot(C.keyed_contracts(inp.contract_lines)).checkpoint(eager=True)
    monthly = V.monthly_benefits(V.benefit_cells(latest, inp.mortality_bases, []), [])
    expected = monthly.groupBy(F.floor(F.col("month") / 12).cast("int").alias("year")).agg(F.sum("benefit").alias("expected"))
    runs = L.simulated_payments(latest, inp.mortality_bases, n_runs).groupBy("year").agg(
        F.mean("paid").alias("mean"), F.stddev("paid").alias("sd"), F.percentile("paid", F.array(F.lit(0.05), F.lit(0.95))).alias("p"))
    return expected.join(runs, "year").select("year", "expected", "mean", "sd", F.col("p")[0].alias("p05"), F.col("p")[1].alias("p95"))


def predict_contract_exits(spark: SparkSession, base_dir: str) -> DataFrame:
    """How likely each contract of the latest snapshot is to leave within a year, learned from all past snapshots."""
    inp = inputs(spark, base_dir)
    keyed = C.keyed_contracts(inp.contract_lines).checkpoint(eager=True)
    codes = sorted(r.table_code for r in inp.mortality_bases.select("table_code").distinct().collect())
    model = E.learn_exits(L.exposures(keyed, inp.mortality_bases), codes)
    known = broadcast_if_small(bases_table(inp.mortality_bases).select("table_code", "sex"))
    current = C.latest_snapshot(keyed).where(F.col("birth_date").isNotNull()).join(known, ["table_code", "sex"], "left_semi")
    aged = current.withColumn("age", whole_months(F.col("value_date"), F.col("birth_date")))
    rate = F.lit(None).cast("double") if model is None else model.rate()
    return aged.select("contract_no", rate.alias("exit_rate")).where("exit_rate IS NOT NULL").select(
        "contract_no", "exit_rate", (-F.expm1(-F.col("exit_rate"))).alias("p_year"))
