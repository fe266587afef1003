"""Packed curves: less room, the same points."""

from pathlib import Path

from pyspark.sql import functions as F

from tests.conftest import data_dir
from valora.operators import curves as CV
from valora.operators import quotes as Q
from valora.operators.curve_grids import grid_points, pack_points
from valora.plans.context import fresh_store, inputs
from valora.plans.curves import build_pending


def test_packed_points_come_back_exactly(spark):
    # Made-up values: smooth, missing, negative and beyond 64 bits; the curves differ in length.
    points = spark.range(0, 30_000, 1, 2).select(
        F.expr("id div 1801").alias("projection_id"), F.expr("CAST(id % 1801 AS int)").alias("month"),
        F.expr("IF(id % 1801 = 0, NULL, CAST(sin(id) AS decimal(20,12)))").alias("spot_value"),
        F.expr("CASE id % 977 WHEN 5 THEN 99999999.999999999999 WHEN 6 THEN -99999999.500000000000 "
               "ELSE CAST(exp(-0.002 * (id % 1801)) AS decimal(20,12)) END").alias("price")).repartition(3, "projection_id").sortWithinPartitions("projection_id", "month").checkpoint()
    packed = pack_points(points).checkpoint()
    back = grid_points(packed).select(points.columns)
    assert packed.count() == 17
    assert back.count() == 30_000 and back.exceptAll(points).isEmpty()


def test_a_stored_curve_takes_far_less_room_than_its_points(spark):
    inp, store = inputs(spark, data_dir("sf0.001")), fresh_store(spark, "test-room")
    new = build_pending(Q.keyed_quotes(inp.quote_lines), inp.curve_settings, store, inp.curve_headers, inp.curve_points.limit(0),
                        F.lit("2025-01-01").cast("date"))
    n = new.where("verified_by IS NULL").count()
    points = store.read("curve_points").join(new, "projection_id", "left_semi")
    assert n > 0 and points.count() == n * (CV.HORIZON_MONTHS + 1)
    room = sum(f.stat().st_size for f in Path(store.root.removeprefix("file:")).glob("fitted_*/*/*.parquet"))
    assert room < 8_000 * n
