"""Hand-built quote lines covering the parsing and file-acceptance rules.
The identifiers and prices below are made up for the tests."""

import datetime as dt

from valora.operators import quotes as Q
from valora.sources.tables import CURVE_SETTINGS, QUOTE_LINES

D = dt.date(2023, 6, 30)
T0 = dt.datetime(2023, 7, 1, 9, 0)
T1 = dt.datetime(2023, 7, 2, 9, 0)


def lines(spark, rows):
    return spark.createDataFrame(rows, QUOTE_LINES)


def test_parse_rules(spark):
    df = lines(spark, [
        ("a.csv", 2, D, "NVSW10 ICPL Curncy", " 0.03075 ", T0),
        ("a.csv", 3, D, "NVSW6M ICPL Curncy", "0.01 ", T0),
        ("a.csv", 4, D, "nvsw2 ICPL Curncy", "0.02", T0),
        ("a.csv", 5, D, "NVSW ICPL Curncy", "0.02", T0),
        ("a.csv", 6, D, "NVSW3 ICPL Curncy", "0,02", T0),
        ("a.csv", 7, D, "NVSW4 ICPL Curncy", "#N/A N/A", T0),
        ("a.csv", 8, None, "NVSW5 ICPL Curncy", "0.02", T0),
        ("a.csv", 9, D, "NVSW" + "9" * 40, "0.02", T0),
        ("a.csv", 10, D, "NVSW7", "-0.000000000001", T0),
    ])
    got = {r.line_no: r for r in Q.load_quote_lines(df).collect()}
    assert (got[2].curve_id, got[2].tenor, float(got[2].value), got[2].bad) == ("NVSW", 10, 0.03075, False)
    assert (got[3].tenor, got[3].bad) == (6, False)
    assert got[4].curve_id == "ICPL" and got[4].tenor == 2
    assert got[5].tenor is None and got[5].bad
    assert got[6].value is None and got[6].bad
    assert got[7].value is None and got[7].bad
    assert got[8].bad
    assert got[9].tenor is None and got[9].bad
    assert float(got[10].value) == -1e-12 and not got[10].bad


def test_file_acceptance_and_last_wins(spark):
    df = lines(spark, [
        # good file, with an identical repeat and a whole-line copy
        ("a.csv", 2, D, "NVSW2 X", "0.01", T0),
        ("a.csv", 3, D, "NVSW2 X", "0.01", T0),
        ("a.csv", 3, D, "NVSW2 X", "0.01", T0),
        ("a.csv", 4, D, "NVSW3 X", "0.02", T0),
        # later file revises tenor 2
        ("b.csv", 2, D, "NVSW2 X", "0.015", T1),
        # conflicting repeat: whole file rejected
        ("c.csv", 2, D, "NVSW3 X", "0.05", T1),
        ("c.csv", 3, D, "NVSW3 X", "0.06", T1),
        # a bad line: whole file rejected
        ("d.csv", 2, D, "NVSW5 X", "0.05", T1),
        ("d.csv", 3, D, "NVSW5 X", "", T1),
        # same arrival as b.csv: the greater file name wins
        ("e.csv", 2, D, "NVSW2 X", "0.016", T1),
    ])
    keyed = {(r.swap_id, r.tenor): float(r.value) for r in Q.keyed_quotes(df).collect()}
    assert keyed == {("NVSW", 2): 0.016, ("NVSW", 3): 0.02}
    rejects = {r.file_name: (r.n_bad, r.n_conflict, r.reason) for r in Q.quote_file_rejects(df).collect()}
    assert rejects == {"c.csv": (0, 1, "conflict"), "d.csv": (1, 0, "bad_line")}


def test_merge_is_idempotent_and_order_free(spark):
    a = lines(spark, [("a.csv", 2, D, "NVSW2 X", "0.01", T0)])
    b = lines(spark, [("b.csv", 2, D, "NVSW2 X", "0.02", T1)])
    ka, kb = Q.keyed_quotes(a, with_source=True), Q.keyed_quotes(b, with_source=True)
    ab = Q.merge_keyed_quotes(ka, kb)
    ba = Q.merge_keyed_quotes(kb, ka)
    abb = Q.merge_keyed_quotes(ab, kb)
    rows = [sorted(map(tuple, x.collect())) for x in (ab, ba, abb)]
    assert rows[0] == rows[1] == rows[2]
    assert float(rows[0][0][4]) == 0.02


def _shuffles(df):
    """How often rows are dealt out by key, in the plan before it runs."""
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_quotes_are_dealt_out_once_by_curve_and_date(spark):
    df = lines(spark, [("a.csv", i, D, f"NVSW{i} ICPL Curncy", "0.02", T0) for i in range(2, 12)])
    keyed = Q.keyed_quotes(df)
    assert _shuffles(keyed) == 1
    assert _shuffles(keyed.groupBy("value_date", "swap_id").count()) == 1


def test_coverage_needs_no_second_look_at_the_quotes(spark):
    df = lines(spark, [("a.csv", i, D, f"NVSW{i} ICPL Curncy", "0.02", T0) for i in (2, 4, 10)])
    coverage = Q.quote_tenor_coverage(Q.keyed_quotes(df), spark.createDataFrame([], CURVE_SETTINGS))
    assert _shuffles(coverage) == 1
    assert [(r.n_tenors, r.missing) for r in coverage.collect()] == [(2, [3, 5])]


def test_copies_and_conflicts_are_found_with_one_exchange(spark):
    df = lines(spark, [("a.csv", 2, D, "NVSW2 ICPL Curncy", "0.02", T0)] * 2 + [("a.csv", 3, D, "NVSW2 ICPL Curncy", "0.03", T0)])
    assert _shuffles(Q.quote_key_violations(df)) == 1
    assert [(r.n_lines, r.n_values) for r in Q.quote_key_violations(df).collect()] == [(2, 2)]
    assert Q.distinct_quote_lines(df).count() == 2


def test_revisions_need_one_exchange(spark):
    df = lines(spark, [("a.csv", 2, D, "NVSW2 ICPL Curncy", "0.02", T0), ("b.csv", 2, D, "NVSW2 ICPL Curncy", "0.03", T1)])
    revisions = Q.quote_revisions(df)
    assert _shuffles(revisions) == 1
    assert [(r.n_versions, float(r.first_value), float(r.last_value)) for r in revisions.collect()] == [(2, 0.02, 0.03)]
