"""Verdict rules on hand-built curves, and empty inputs."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from valora.operators import reconcile as R
from valora.operators.common import dense_ids
from valora.sources.tables import CURVE_HEADERS, CURVE_POINTS, CURVE_SETTINGS

D1, D2, D3, D4, D5 = (dt.date(2023, m, 28) for m in range(1, 6))


def _setup(spark):
    settings = spark.createDataFrame([("SKSW", "EIOPA_SE", 1, 10, 10, 3.45, 10.0, [2, 3, 5, 10])], CURVE_SETTINGS)
    h = [  # fitted (1-5) and published (11-14) headers; D5 has no published curve
        (1, D1, "SKSW", None, "{}", D1, None), (2, D2, "SKSW", None, "{}", D2, None),
        (3, D3, "SKSW", None, "{}", D3, None), (4, D4, "SKSW", None, "{}", D4, None),
        (5, D5, "SKSW", None, "{}", D5, None),
        (11, D1, "EIOPA_SE", None, "p", D1, "PUBLISHED"), (12, D2, "EIOPA_SE", None, "p", D2, "PUBLISHED"),
        (13, D3, "EIOPA_SE", None, "p", D3, "PUBLISHED"), (14, D4, "EIOPA_SE", None, "p", D4, "PUBLISHED")]
    heads = spark.createDataFrame([(a, b, c, None, e, f, g) for a, b, c, _, e, f, g in h], CURVE_HEADERS)

    def pt(pid, month, spot):
        return (pid, month, month / 12.0, None if spot is None else Decimal(spot), Decimal("1"))

    pts = [pt(1, 12, "0.030120000000"), pt(11, 12, "0.030000000000"),   # exactly 1.2 bp: passes
           pt(2, 12, "0.030120000001"), pt(12, 12, "0.030000000000"),   # just over: fails
           pt(3, 12, None), pt(13, 12, "0.030000000000"),               # unknown spot: fails
           pt(4, 12, "0.03"), pt(14, 24, "0.03")]                       # no shared month
    return heads, spark.createDataFrame(pts, CURVE_POINTS), settings


def test_verdict_rules(spark):
    heads, pts, settings = _setup(spark)
    pairs = R.pair_curves(heads, settings)
    verdicts = {r.fitted_id: (r.verdict, r.n_shared, r.n_over)
                for r in R.curve_verdicts(pairs, R.curve_residuals(pairs, pts)).collect()}
    assert verdicts == {1: ("PASSED", 1, 0), 2: ("FAILED", 1, 1), 3: ("FAILED", 1, 0), 4: ("NO_OVERLAP", 0, 0)}
    written = {r.projection_id: r.verified_by for r in R.write_verdicts(
        heads, R.curve_verdicts(pairs, R.curve_residuals(pairs, pts))).collect()}
    assert written[1] == "PASSED" and written[2] == "FAILED" and written[4] is None and written[5] is None
    assert written[11] == "PUBLISHED"
    assert [r.projection_id for r in R.curves_without_published(heads, settings).collect()] == [5]


def test_first_id_on_empty_store_is_zero(spark):
    empty = spark.createDataFrame([], CURVE_HEADERS)
    first = empty.agg(F.coalesce(F.max("projection_id"), F.lit(-1)) + 1).scalar()
    keys = spark.createDataFrame([(D2, "B"), (D1, "A")], "value_date date, swap_id string")
    got = [(r.swap_id, r.projection_id) for r in dense_ids(keys, ["value_date", "swap_id"], first).orderBy(
        "projection_id").collect()]
    assert got == [("A", 0), ("B", 1)]
