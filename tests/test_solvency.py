"""Solvency reports, exit rates and curve errors against a plain Python version."""

import datetime as dt
import math

import numpy as np
import pytest
from valora.operators import exits as E
from valora.operators import solvency as R
from valora.plans.context import inputs


def _year_later(day):
    return day.replace(year=day.year + 1, day=28 if (day.month, day.day) == (2, 29) else day.day)


def test_prices_between_published_years(spark):
    # Made-up spots: year 2 is missing, so months 13 to 36 lie on one line of log prices.
    yearly = spark.sql("SELECT DATE'2024-01-31' curve_date, month, spot_value FROM VALUES (12, 0.02BD), (24, NULL), (36, 0.04BD) AS t(month, spot_value)")
    found = {r.month: r.price for r in R.monthly_prices(yearly).collect()}
    assert set(found) == set(range(37)) and found[0] == 1.0
    assert found[6] == pytest.approx(1.02 ** -0.5) and found[36] == pytest.approx(1.04 ** -3)
    assert found[24] == pytest.approx(math.sqrt(1.02 ** -1 * 1.04 ** -3))


def test_no_exit_rates_without_exits(spark):
    # Made-up exposures: nobody left.
    observed = spark.createDataFrame([(600, "F", "T", 1.0, False)], "age int, sex string, table_code string, years double, is_gone boolean")
    assert E.learn_exits(observed, ["T"]) is None
    assert E.learn_exits(observed.limit(0), ["T"]) is None


def test_latest_date_up_to(spark):
    known = spark.createDataFrame([(dt.date(2024, 1, d),) for d in (3, 5)], "found date")
    wanted = spark.createDataFrame([(dt.date(2024, 1, d),) for d in (2, 3, 4, 9)], "day date")
    rows = R.latest_up_to(wanted, "day", known, "found").collect()
    assert sorted((r.day.day, r.found.day) for r in rows) == [(3, 3), (4, 3), (9, 5)]
