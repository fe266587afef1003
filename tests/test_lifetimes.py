"""Exits and simulated lifetimes on made-up contracts, and repaired curve points."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from tests.compare import fingerprint
from tests.conftest import data_dir
from valora.operators import curves as CV
from valora.operators import lifetimes as L
from valora.plans.context import fresh_store, inputs
from valora.plans.curves import repair_points

CONTRACT = ("contract_no long, value_date date, birth_date date, sex string, vesting_age double, guarantee double, "
            "pay_period int, table_code string")


def _bases(spark):
    return spark.createDataFrame([("T", "F", 0.01, 1e-5, 0.1)], "table_code string, sex string, a double, b double, c double")


def test_a_contract_missing_from_one_snapshot_has_not_left(spark):
    days = [dt.date(2024, 1, 31), dt.date(2024, 2, 29), dt.date(2024, 4, 30)]
    seen = [(1, 0), (1, 1), (1, 2), (2, 0), (2, 2), (3, 0), (4, 1)]
    rows = [(no, days[d], dt.date(1964, 1, 31), "F", 65.0, 1.0, 5, "T") for no, d in seen]
    rows += [(5, days[0], None, "F", 65.0, 1.0, 5, "T"), (6, days[0], dt.date(1964, 1, 31), "M", 65.0, 1.0, 5, "T")]
    found = L.exits_by_age(L.exposures(spark.createDataFrame(rows, CONTRACT), _bases(spark))).collect()
    exposures = [(720, 1), (721, 2), (720, 3), (720, 1), (721, 2)]  # age and observed time in months
    deaths = sum(1 - math.exp(-0.01 * t / 12 - 1e-4 * math.exp(0.1 * x / 12) * math.expm1(0.1 * t / 12)) for x, t in exposures)
    assert [(r.age, r.n_left) for r in found] == [(60, 2)]
    assert found[0].exposure_years == pytest.approx(9 / 12) and found[0].expected_deaths == pytest.approx(deaths)


def test_simulated_payments_spread_as_the_survival_law_says(spark):
    n_runs, n = 1000, 200
    rows = [(i, dt.date(2024, 1, 31), dt.date(1954, 1, 31), "F", 65.0, 10.0, 30, "T") for i in range(n)]
    paid = L.simulated_payments(spark.createDataFrame(rows, CONTRACT), _bases(spark), n_runs)
    found = {r.year: r for r in paid.groupBy("year").agg(F.mean("paid").alias("mean"), F.stddev("paid").alias("sd"), F.count("*").alias("n")).collect()}
    assert set(found) == set(range(25))  # five of thirty years are over

    def alive(m):
        return math.exp(-0.01 * m / 12 - 1e-4 * math.exp(7.0) * math.expm1(0.1 * m / 12))
    for year, r in found.items():
        months = range(12 * year, 12 * year + 12)
        mean = sum(alive(m) for m in months)
        square = sum(alive(max(m, k)) for m in months for k in months)
        sd = 10 * math.sqrt(n * (square - mean ** 2))
        assert r.n == n_runs and abs(r["mean"] - 10 * n * mean) <= 5 * sd / math.sqrt(n_runs)
        assert r.sd == pytest.approx(sd, rel=0.2)


def test_repaired_curves_price_their_swaps_and_stay(spark):
    inp, store = inputs(spark, data_dir("sf0.001")), fresh_store(spark, "test-repair")
    headers = inp.curve_headers
    broken = headers.where(CV.is_fitted()).agg(F.min("projection_id")).first()[0]
    headers = headers.withColumn("request_parameters", F.when(F.col("projection_id") != broken, F.col("request_parameters")))
    once = repair_points(store, headers, inp.curve_points, inp.curve_settings)
    checked = CV.curve_reprice_check(headers, once, inp.curve_settings)
    assert checked.count() > 0 and checked.where("abs(error_bps) > 1e-5").count() == 0
    stored = CV.distinct_points(CV.remove_orphan_points(headers, inp.curve_points))
    kept = headers.where(~CV.is_fitted() | (F.col("projection_id") == broken)).select("projection_id")
    cols = inp.curve_points.columns
    before, after = (fingerprint(x.join(kept, "projection_id", "left_semi").select(cols)) for x in (stored, once))
    assert before == after and before[0] > 0
    assert once.join(headers, "projection_id", "left_anti").isEmpty()
    assert [(r.projection_id, r.reason) for r in store.read("curves_not_rebuilt").collect()] == [(broken, "NO_REQUEST")]
    assert fingerprint(repair_points(store, headers, inp.curve_points, inp.curve_settings)) == fingerprint(once)
