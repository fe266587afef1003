"""Valuations against a plain Python version that takes contracts one by one."""

import calendar
import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from valora.operators import contracts as C
from valora.operators import valuation as V
from valora.plans.context import inputs

BASE = "sf0.001"


def _months(later, earlier):
    ends = [d.day == calendar.monthrange(d.year, d.month)[1] for d in (later, earlier)]
    return (later.year - earlier.year) * 12 + later.month - earlier.month - (later.day < earlier.day and not all(ends))


def test_present_value_by_hand(spark):
    # Made-up benefits: 100 at once, 100 in a year, 100 past the curve's end; one spot rate of 5 %.
    benefits = spark.sql("SELECT 1 k, month, 100D benefit FROM VALUES (0), (12), (1812) AS t(month)")
    points = spark.sql("SELECT 1 k, month, IF(month = 0, NULL, 0.05D) spot, 1D price FROM VALUES (0), (12) AS t(month)")
    assert V.total_value(benefits, points, ["k"], ["k"]).first().pv == pytest.approx(100 + 100 / 1.05)
    assert V.total_value(benefits, points, ["k"], ["k"], F.lit(0.01)).first().pv == pytest.approx(100 + 100 / 1.06)


def test_first_and_final_versions(spark):
    # Made-up lines: a contract corrected by a later file, whose first file arrived on two days.
    rows = [("b.csv", 2, 7, 100, 3), ("a.csv", 2, 7, 90, 1), ("a.csv", 2, 7, 90, 5), ("c.csv", 3, 8, 50, 2)]
    lines = spark.createDataFrame([(f, n, no, dt.date(2024, 1, 31), None, "F", None, g, 10, "T", dt.datetime(2024, 2, d)) for f, n, no, g, d in rows],
                                  "file_name string, line_no int, contract_no long, value_date date, birth_date date, sex string, vesting_age int, "
                                  "guarantee int, pay_period int, table_code string, received_at timestamp_ntz")
    found = {r.contract_no: (r.first.guarantee, r.final.guarantee) for r in C.first_and_final_versions(lines).collect()}
    assert found == {7: (90, 90), 8: (50, 50)}
