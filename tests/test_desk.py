"""The whole desk on one store: from nothing, over two rounds, and repeated."""

import os

import numpy as np
from pyspark.sql import functions as F
from tests.conftest import data_dir
from valora.plans import quotes as PQ
from valora.plans.context import fresh_store, inputs
from valora.plans.curves import build_pending


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def _files(store, table):
    """Every data file of a table with its time of writing."""
    found = {}
    for folder, _, names in os.walk(os.path.join(store.root, table)):
        found.update({os.path.join(folder, n): os.stat(os.path.join(folder, n)).st_mtime_ns for n in names})
    return found


def test_a_small_batch_leaves_stored_files_alone(spark):
    inp, store = inputs(spark, data_dir("sf0.001")), fresh_store(spark, "test-additions")
    names = sorted(r.file_name for r in inp.quote_lines.select("file_name").distinct().collect())
    seeds = spark.createDataFrame([], inp.curve_headers.schema), spark.createDataFrame([], inp.curve_points.schema)
    before = {}
    for batch in (names[:-2], names[-2:]):
        keyed = PQ.ingest_quote_lines(inp.quote_lines.where(F.col("file_name").isin(batch)), store)
        build_pending(keyed, inp.curve_settings, store, *seeds, F.lit("2025-01-01").cast("date"))
        for table in ("quotes", "fitted_points", "fitted_grids"):
            after = _files(store, table)
            assert before.get(table, {}).items() <= after.items()
            before[table] = after
    assert _rows(store.read("quotes").drop("source_file")) == _rows(PQ.keyed_quotes(spark, data_dir("sf0.001")))


def test_rejected_file_that_arrives_in_parts_keeps_all_its_lines(spark):
    # Made-up lines: one file with a bad price in each of its two deliveries.
    rows = "file_name string, line_no int, value_date date, identifier string, px_last string, received_at timestamp_ntz"
    lines = spark.sql("""SELECT 'swaps_2024_01_02_000000_1.csv' file_name, CAST(id AS int) line_no, DATE'2024-01-02' value_date,
        concat('NVSW', id) identifier, 'bad' px_last, TIMESTAMP_NTZ'2024-01-02 00:00:00' + make_dt_interval(id) received_at
        FROM range(2, 4)""").to(spark.createDataFrame([], rows).schema)
    store = fresh_store(spark, "test-parts")
    for line in (2, 3, 3):
        PQ.ingest_quote_lines(lines.where(F.col("line_no") == line), store)
    assert sorted(r.line_no for r in store.read("quote_quarantine").collect()) == [2, 3]
    assert [(r.n_bad, r.reason) for r in store.read("quote_rejects").collect()] == [(2, "bad_line")]
    assert [(r.n_lines, r.accepted) for r in store.read("file_ledger").collect()] == [(2, False)]


def test_a_pair_that_cannot_be_fitted_is_recorded_once(spark):
    # Made-up quotes and settings: the second curve's only swap never pays anything, so no curve prices it at par.
    keyed = spark.sql("""SELECT DATE'2024-01-02' value_date, id swap_id, tenor, 1 settlement_freq,
        CAST(rate AS decimal(20,12)) value, TIMESTAMP_NTZ'2024-01-02 00:00:00' last_updated
        FROM VALUES ('GOOD', 2, 0.03), ('GOOD', 10, 0.031), ('ODD', 1, -0.999) AS t(id, tenor, rate)""")
    inp, store = inputs(spark, data_dir("sf0.001")), fresh_store(spark, "test-unfitted")
    seeds = spark.createDataFrame([], inp.curve_headers.schema), spark.createDataFrame([], inp.curve_points.schema)
    settings = inp.curve_settings.limit(1).withColumns({"swap_id": F.lit("ODD"), "tenors": F.array(F.lit(1)), "cra_bps": F.lit(10.0)})
    found = [build_pending(keyed, settings, store, *seeds, F.lit("2025-01-01").cast("date")).collect()
             for _ in range(2)]
    assert sorted((h.projection_id, h.swap_id, h.verified_by) for h in found[0]) == [(0, "GOOD", None), (1, "ODD", "NO_ALPHA")]
    assert found[1] == []
    assert [r.projection_id for r in store.read("curve_points").select("projection_id").distinct().collect()] == [0]
