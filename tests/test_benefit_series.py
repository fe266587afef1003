"""Packed benefits: less room, the same cashflows."""

from pathlib import Path

from pyspark.sql import functions as F
from valora.operators.benefit_series import pack_benefits, series_cashflows
from valora.plans.context import inputs


def test_packed_benefits_come_back_exactly(spark):
    # Made-up values: smooth, missing, negative, infinite and not a number; contracts differ in first month and length.
    flows = spark.range(0, 30_000, 1, 2).select(
        F.expr("id div 701").alias("contract_no"), F.lit("2024-01-31").cast("date").alias("value_date"),
        F.expr("CAST(id % 701 + id div 701 AS int)").alias("month"),
        F.expr("CASE id % 977 WHEN 5 THEN NULL WHEN 6 THEN -1e300 WHEN 7 THEN double('Infinity') WHEN 8 THEN double('NaN') "
               "ELSE 900 * exp(-0.002 * (id % 701)) END").alias("benefit")).repartition(3, "contract_no").sortWithinPartitions("contract_no", "month").checkpoint()
    packed = pack_benefits(flows).checkpoint()
    back = series_cashflows(packed)
    assert packed.count() == 43
    assert back.count() == 30_000 and back.exceptAll(flows).isEmpty()
