"""Date helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def whole_months(later: Column, earlier: Column) -> Column:
    """Whole months from ``earlier`` to ``later``: the floor of Spark's
    ``months_between`` (two month ends count as whole months)."""
    return F.floor(F.months_between(later, earlier, roundOff=False)).cast("int")


def iso_date(c: Column) -> Column:
    return F.date_format(c, "yyyy-MM-dd")
