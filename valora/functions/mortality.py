"""Gompertz-Makeham survival.

The force of mortality at age ``y`` years is ``a + b * exp(c * y)``.  The
probability that a life aged ``x`` survives ``t`` more years is then
``exp(-a*t - (b/c) * exp(c*x) * (exp(c*t) - 1))``.  Survival never rises with
``t`` when ``a, b, c >= 0``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def survival(a: Column, b: Column, c: Column, x: Column, t: Column) -> Column:
    return F.exp(-a * t - (b / c) * F.exp(c * x) * (F.exp(c * t) - F.lit(1.0)))
