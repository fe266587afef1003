"""Parsing of swap-quote lines into curve id, tenor and value.

All rules are built-in column expressions, so they run inside whole-stage
code generation next to the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped around a price: plain blank and no-break space.
PRICE_PADDING = " \u00a0"
# A valid price: optional minus, digits, optionally a point and digits.
PRICE_PATTERN = r"^-?[0-9]+(\.[0-9]+)?$"


def curve_id(identifier: Column | str) -> Column:
    """First run of capitals A-Z (case-sensitive); NULL when there is none."""
    return F.regexp_substr(_col(identifier), F.lit("[A-Z]+"))


def tenor(identifier: Column | str) -> Column:
    """First run of digits as an int; units are ignored (``NVSW6M`` is 6)."""
    return F.regexp_substr(_col(identifier), F.lit("[0-9]+")).try_cast("int")


def quote_value(px_last: Column | str) -> Column:
    """The price as decimal(20,12) when its trimmed text is a plain number, else NULL."""
    text = F.trim(_col(px_last), F.lit(PRICE_PADDING))
    return F.when(text.rlike(PRICE_PATTERN), text.try_cast("decimal(20,12)"))


def parsed_quote_columns(lines) -> list[Column]:
    """Columns of a parsed quote line; ``bad`` marks a line that cannot load."""
    cid, ten, val = curve_id("identifier"), tenor("identifier"), quote_value("px_last")
    bad = F.col("value_date").isNull() | cid.isNull() | ten.isNull() | val.isNull()
    return [cid.alias("curve_id"), ten.alias("tenor"), val.alias("value"), bad.alias("bad")]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
