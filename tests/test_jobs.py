"""Writing jobs: idempotent reloads, dense ids, survival and the store."""

import datetime as dt

from pyspark.sql import functions as F

from tests.conftest import data_dir
from valora.operators import cashflows as CF
from valora.operators.common import dense_ids
from valora.plans import contracts as PC
from valora.plans import quotes as PQ
from valora.plans.context import fresh_store, inputs


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_reloading_quotes_changes_nothing(spark):
    inp = inputs(spark, data_dir("odd"))
    store = fresh_store(spark, "test-quotes")
    first = _rows(PQ.ingest_quote_lines(inp.quote_lines, store))
    second = _rows(PQ.ingest_quote_lines(inp.quote_lines, store))
    assert first == second
    assert store.read("quote_rejects").count() > 0
    assert store.read("file_ledger").select("file_name").distinct().count() == \
        inp.quote_lines.select("file_name").distinct().count()


def test_reloading_contracts_changes_nothing(spark):
    inp = inputs(spark, data_dir("odd"))
    store = fresh_store(spark, "test-contracts")
    first = _rows(PC.ingest_contract_lines(inp.contract_lines, store))
    assert first == _rows(PC.ingest_contract_lines(inp.contract_lines, store))


def test_dense_ids_follow_key_order(spark):
    df = spark.range(0, 500).select((F.col("id") * 7 % 500).alias("k"))
    out = dense_ids(df, ["k"], F.lit(10), partitions=6).orderBy("k").collect()
    assert [r.projection_id for r in out] == list(range(10, 510))


def test_survival_never_rises(spark):
    bases = spark.createDataFrame([("T", "F", 0.0003, 3e-5, 0.1)],
                                  "table_code string, sex string, a double, b double, c double")
    rows = CF.survival_table(bases).collect()
    by_age = {}
    for r in rows:
        by_age.setdefault(r.age, []).append((r.year, r.survival))
    for series in by_age.values():
        vals = [s for _, s in sorted(series)]
        assert vals[0] == 1.0 and all(b <= a for a, b in zip(vals, vals[1:]))


def test_expired_and_unknown_contracts_give_no_cashflows(spark):
    # Made-up contracts: one in deferral, one in payment, one expired, one with an unknown basis.
    contracts = spark.createDataFrame([
        (1, dt.date(2023, 4, 30), dt.date(1973, 4, 30), "F", 65.5, 1000.0, 25, "AP"),
        (2, dt.date(2023, 4, 30), dt.date(1953, 4, 30), "M", 65.0, 1000.0, 15, "AP"),
        (3, dt.date(2023, 4, 30), dt.date(1933, 4, 30), "M", 65.0, 1000.0, 5, "AP"),
        (4, dt.date(2023, 4, 30), dt.date(1973, 4, 30), "M", 65.0, 1000.0, 5, "ZZ"),
    ], "contract_no long, value_date date, birth_date date, sex string, vesting_age double, guarantee double, "
       "pay_period int, table_code string")
    bases = spark.createDataFrame([("AP", "F", 0.0003, 3e-5, 0.1), ("AP", "M", 0.0004, 4e-5, 0.1)],
                                  "table_code string, sex string, a double, b double, c double")
    flows = CF.project_cashflows(contracts, bases).groupBy("contract_no").agg(
        F.min("month").alias("first"), F.max("month").alias("last"), F.count(F.lit(1)).alias("n")).collect()
    got = {r.contract_no: (r.first, r.last, r.n) for r in flows}
    assert got == {1: (180, 479, 300), 2: (0, 119, 120)}


def test_retry_after_interrupted_curve_build(spark):
    from valora.operators import quotes as Q
    from valora.plans.curves import build_pending

    inp = inputs(spark, data_dir("sf0.001"))
    keyed = Q.keyed_quotes(inp.quote_lines)
    store = fresh_store(spark, "test-retry")
    run_date = F.lit("2025-01-01").cast("date")
    first = build_pending(keyed, inp.curve_settings, store, inp.curve_headers, inp.curve_points, run_date)
    n_new = first.count()
    # simulate a run that wrote points and died before its headers
    store.write("curve_headers", inp.curve_headers)
    again = build_pending(keyed, inp.curve_settings, store, inp.curve_headers, inp.curve_points, run_date)
    assert again.count() == n_new
    points = store.read("curve_points")
    assert points.groupBy("projection_id", "maturity").count().where("count > 1").count() == 0
    heads = store.read("curve_headers")
    assert points.join(heads, "projection_id", "left_anti").count() == 0


def test_refit_covers_exactly_the_stale_curves(spark):
    from valora.operators import curves as CV
    from valora.operators import quotes as Q
    from valora.plans.curves import refit_stale

    inp = inputs(spark, data_dir("sf0.1"))
    keyed = Q.keyed_quotes(inp.quote_lines)
    newest = CV.latest_fitted_curves(inp.curve_headers).select("projection_id")
    stale = CV.stale_curves_after_revision(keyed, inp.curve_headers.join(newest, "projection_id", "left_semi"),
                                           inp.curve_settings)
    expected = {(r.value_date, r.swap_id) for r in stale.collect()}
    assert expected
    store = fresh_store(spark, "test-refit")
    new = refit_stale(keyed, inp.curve_settings, store, inp.curve_headers, inp.curve_points,
                      F.lit("2025-01-01").cast("date")).collect()
    assert {(r.value_date, r.swap_id) for r in new} == expected
    first_new = inp.curve_headers.agg(F.max("projection_id")).first()[0] + 1
    assert sorted(r.projection_id for r in new) == list(range(first_new, first_new + len(new)))


def test_merging_a_day_twice_gives_the_same_table(spark):
    from valora.operators import contracts as C
    from valora.operators import quotes as Q
    from valora.operators.common import upsert

    inp = inputs(spark, data_dir("odd"))
    for lines, keyed, keys in ((inp.quote_lines, Q.keyed_quotes, ["value_date", "swap_id", "tenor"]),
                               (inp.contract_lines, C.keyed_contracts, C.KEY)):
        day = lines.agg(F.max(F.to_date("received_at"))).scalar()
        target = keyed(lines.where(F.to_date("received_at") < day))
        batch = keyed(lines.where(F.to_date("received_at") == day))
        once = upsert(target, batch, keys)
        twice = upsert(once, batch, keys)
        assert _rows(once) == _rows(twice)
        assert once.count() == once.select(*keys).distinct().count()
