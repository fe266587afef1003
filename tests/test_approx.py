"""Approximate reports checked against exact brute-force answers."""

import bisect

from pyspark.sql import functions as F

from tests.conftest import data_dir
from valora.plans import contracts as PC
from valora.plans.context import inputs


def _rank_ok(sorted_vals, value, q, tol=0.01):
    n = len(sorted_vals)
    lo = bisect.bisect_left(sorted_vals, value)
    hi = bisect.bisect_right(sorted_vals, value)
    target = q * n
    return lo - tol * n <= target <= hi + tol * n


def test_distinct_contracts_within_five_percent(spark):
    base = data_dir("sf0.01")
    got = {r.value_date: (r.n, r.n_lines) for r in PC.distinct_contracts_approx(spark, base).collect()}
    lines = inputs(spark, base).contract_lines.where(F.col("value_date").isNotNull())
    exact = {r.value_date: (r.n, r.m) for r in lines.groupBy("value_date").agg(
        F.count_distinct("contract_no").alias("n"), F.count(F.lit(1)).alias("m")).collect()}
    assert got.keys() == exact.keys()
    for d, (n, m) in exact.items():
        assert abs(got[d][0] - n) <= 0.05 * n and got[d][1] == m


def test_guarantee_quantiles_rank_within_one_percent(spark):
    base = data_dir("sf0.01")
    got = PC.guarantee_quantiles_approx(spark, base).collect()
    latest = PC.latest_contract_snapshot(spark, base).where(F.col("guarantee").isNotNull())
    groups = {}
    for r in latest.select("table_code", F.col("guarantee").cast("double").alias("g")).collect():
        groups.setdefault(r.table_code, []).append(r.g)
    assert {r.table_code for r in got} == set(groups)
    for r in got:
        vals = sorted(groups[r.table_code])
        assert r.n == len(vals)
        for q, v in ((0.5, r.q50), (0.9, r.q90), (0.99, r.q99)):
            assert _rank_ok(vals, v, q)
