"""Projected benefits kept whole: one row per contract instead of one per month.

A contract's benefits change smoothly from month to month, so the repeated
differences between the bits of neighbouring values are small.  Benefits come
back exactly as they went in.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from valora.operators.curve_grids import group_starts, whole_groups
from valora.session import ship_package

# Differences are taken so many times: of more the rounding of the benefits grows.
TIMES = 7
# Stands for a missing benefit: the bits of a NaN that no calculation gives.
MISSING = -1
SERIES = "contract_no long, value_date date, first_month int, benefits binary"
CASHFLOWS = "contract_no long, value_date date, month int, benefit double"


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in whole_groups(batches, "contract_no"):
        starts, benefit = group_starts(rows["contract_no"].to_numpy()), rows["benefit"]
        missing = benefit.is_null().to_numpy(zero_copy_only=False)
        steps = np.where(missing, MISSING, benefit.fill_null(0.0).to_numpy().view(np.int64))
        for _ in range(TIMES):
            before, steps = steps, np.diff(steps, prepend=0)
            steps[starts] = before[starts]
        # All lowest bytes of a contract come first, the highest last: these are zeros, as signs move to the lowest bit.
        octets = ((steps << 1) ^ (steps >> 63)).view(np.uint8).reshape(-1, 8)
        benefits = [octets[a:b].T.tobytes() for a, b in zip(starts, [*starts[1:], len(octets)])]
        first = rows.take(pa.array(starts))
        yield pa.RecordBatch.from_arrays([first["contract_no"], first["value_date"], first["month"], pa.array(benefits, pa.binary())],
                                         ["contract_no", "value_date", "first_month", "benefits"])


def pack_benefits(cashflows: DataFrame) -> DataFrame:
    """One row per contract.  The months of a contract must follow one another without gaps."""
    ship_package(cashflows.sparkSession)
    return cashflows.select("contract_no", "value_date", "month", "benefit").mapInArrow(_pack, SERIES)


def _unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for first in range(0, whole.num_rows, 256):
            batch = whole.slice(first, 256)
            lengths = pc.binary_length(batch["benefits"]).to_numpy() // 8
            starts = np.cumsum(lengths) - lengths
            octets = np.concatenate([np.frombuffer(b, np.uint8).reshape(8, -1).T for b in batch["benefits"].to_pylist()])
            steps = np.ascontiguousarray(octets).view(np.uint64).ravel()
            bits = (steps >> 1).astype(np.int64) ^ -(steps & 1).astype(np.int64)
            for _ in range(TIMES):
                sums = np.cumsum(bits)
                bits = sums - np.repeat(sums[starts] - bits[starts], lengths)
            own = pa.array(np.repeat(np.arange(len(lengths)), lengths))
            month = np.arange(len(bits)) + np.repeat(batch["first_month"].to_numpy() - starts, lengths)
            yield pa.RecordBatch.from_arrays(
                [batch["contract_no"].take(own), batch["value_date"].take(own), pa.array(month, pa.int32()),
                 pa.array(bits.view(np.float64), mask=bits == MISSING)], ["contract_no", "value_date", "month", "benefit"])


def series_cashflows(series: DataFrame) -> DataFrame:
    """The cashflows of packed contracts, one row per contract and month."""
    ship_package(series.sparkSession)
    return series.mapInArrow(_unpack, CASHFLOWS)
