"""Curves kept whole: one row per curve instead of one per month.

The points of a fitted curve lie on a smooth line, so the differences between
their differences are tiny and take a fraction of the room of the points
themselves.  Points come back exactly as they went in.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valora.session import ship_package

VALUES = ("spot_value", "price")
# Differences are taken so many times: of fewer the line itself is left, of more only their rounding grows.
TIMES = 4
GRIDS = "projection_id long, " + ", ".join(f"{v} array<long>, {v}_top array<tinyint>" for v in VALUES)
POINTS = "projection_id long, month int, spot_value decimal(20,12), price decimal(20,12)"


def group_starts(keys: np.ndarray) -> np.ndarray:
    """Where runs of equal keys begin."""
    return np.flatnonzero(np.diff(keys, prepend=keys[0] - 1))


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.RecordBatch]:
    """The same rows in batches that never part neighbouring rows with one ``key``."""
    rest: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = pa.Table.from_batches([*rest, batch]).combine_chunks().to_batches()[0]
        last = int(group_starts(rows[key].to_numpy())[-1])  # this group may go on in the next batch
        if last:
            yield rows.slice(0, last)
        rest = [rows.slice(last)]
    yield from rest


def _pack_curves(batch: pa.RecordBatch) -> pa.RecordBatch:
    ids = batch["projection_id"].to_numpy()
    starts = group_starts(ids)
    offsets = pa.array(np.append(starts, len(ids)), pa.int32())
    columns = [pa.array(ids[starts])]
    for name in VALUES:
        column = batch[name]
        missing = column.is_null().to_numpy(zero_copy_only=False)
        low, high = np.frombuffer(column.buffers()[1], np.int64).reshape(-1, 2)[column.offset:column.offset + len(column)].T
        steps = low = np.where(missing, 0, low)
        for _ in range(TIMES):
            before, steps = steps, np.diff(steps, prepend=0)
            steps[starts] = before[starts]
        # The upper half of a decimal only says something new if the value passes 64 bits.
        top = pa.array(np.where(missing, 0, high - (low >> 63)).astype(np.int8), mask=missing)
        columns += [pa.ListArray.from_arrays(offsets, x) for x in (pa.array(steps), top)]
    return pa.RecordBatch.from_arrays(columns, ["projection_id", *(n for v in VALUES for n in (v, f"{v}_top"))])


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in whole_groups(batches, "projection_id"):
        yield _pack_curves(rows)


def pack_points(points: DataFrame) -> DataFrame:
    """One row per curve.  The points of a curve must follow one another, month by month from 0."""
    ship_package(points.sparkSession)
    return points.select("projection_id", *VALUES).mapInArrow(_pack, GRIDS)


def _unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for first in range(0, whole.num_rows, 256):
            batch = whole.slice(first, 256)
            lengths = batch["price"].value_lengths().to_numpy()
            starts, values = np.cumsum(lengths) - lengths, []
            for name in VALUES:
                low, top = batch[name].flatten().to_numpy(), batch[f"{name}_top"].flatten()
                for _ in range(TIMES):
                    sums = np.cumsum(low)
                    low = sums - np.repeat(sums[starts] - low[starts], lengths)
                words = np.stack([low, (low >> 63) + top.fill_null(0).to_numpy()], axis=1)
                values.append(pa.Array.from_buffers(pa.decimal128(20, 12), len(low), [top.is_valid().buffers()[1], pa.py_buffer(words)]))
            month = np.arange(lengths.sum()) - np.repeat(starts, lengths)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(batch["projection_id"].to_numpy(), lengths)), pa.array(month, pa.int32()), *values],
                ["projection_id", "month", *VALUES])


def grid_points(grids: DataFrame) -> DataFrame:
    """The points of packed curves, one row per curve and month."""
    ship_package(grids.sparkSession)
    return grids.mapInArrow(_unpack, POINTS).select("projection_id", "month", (F.col("month") / F.lit(12.0)).alias("maturity"), *VALUES)
