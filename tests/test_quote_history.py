"""Quote versions loaded day by day, and exact medians."""

import datetime as dt
from decimal import Decimal

from valora.operators import quote_history as H
from valora.plans.context import fresh_store
from valora.plans.quotes import load_quote_versions
from valora.sources.tables import QUOTE_LINES


def _lines(spark, rows):
    """Made-up quote files: name, day received, price of the ten-year NVSW swap."""
    return spark.createDataFrame([(f, 2, dt.date(2024, 1, 2), "NVSW10 ICPL Curncy", px, dt.datetime(2024, 1, day)) for f, day, px in rows], QUOTE_LINES)


def test_versions_loaded_day_by_day(spark):
    store = fresh_store(spark, "test-versions")
    days = [[("a", 3, "0.01")], [("b", 4, "0.01"), ("c", 4, "0.02")], [("d", 5, "oops")], [("e", 6, "0.01")]]
    kept = []
    for rows in days:
        load_quote_versions(_lines(spark, rows), store)
        assert store.paths("quote_arrivals")[:len(kept)] == kept
        kept = store.paths("quote_arrivals")
    versions = load_quote_versions(_lines(spark, [r for rows in days for r in rows]), store)
    assert store.paths("quote_arrivals") == kept
    found = [(r.version, float(r.value), r.file_name, r.valid_from.day, r.valid_to and r.valid_to.day) for r in versions.orderBy("version").collect()]
    assert found == [(1, 0.01, "a", 3, 4), (2, 0.02, "c", 4, 6), (3, 0.01, "e", 6, None)]
    arrivals = store.read("quote_arrivals")
    for day, value in ((3, "0.01"), (5, "0.02"), (7, "0.01")):
        assert [r.value for r in H.quotes_known_at(arrivals, dt.datetime(2024, 1, day)).collect()] == [Decimal(value)]
    assert H.quotes_known_at(arrivals, dt.datetime(2024, 1, 2)).isEmpty()


def test_exact_median(spark):
    rows = spark.sql("SELECT g, CAST(x AS DECIMAL(20,8)) x FROM VALUES (1, 3), (1, 1), (1, 1), (2, 1), (2, 2), (2, 2.00000001), (2, 9), (3, NULL) AS t(g, x)")
    assert {r.g: r.m for r in H.exact_median(rows, ["g"], "x", "m").collect()} == {1: 1, 2: Decimal("2.000000005")}
