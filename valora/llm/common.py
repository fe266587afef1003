"""Small helpers that the corpus operators share."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from valora.session import checkpoint_root


def checkpointed(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder.

    Later reads survive the loss of an executor, and Spark's cleaner may
    remove the files once nothing refers to the frame any more.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def id_remainder(doc_id: str, modulus: int) -> Column:
    """``crc32`` of the id's text modulo ``modulus``: a fold that never changes.  A null id counts as 0."""
    return F.coalesce(F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(modulus)), F.lit(0))


def schema_with(df: DataFrame, more: str, drop: str = "_text") -> T.StructType:
    """The columns of ``df`` but ``drop``, then those of the DDL string ``more``: what a batch function returns."""
    return T.StructType([f for f in df.schema if f.name != drop] + T.StructType.fromDDL(more).fields)


def sorted_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """The rows of each key as one table, from batches that are sorted by ``key``.

    For groups with a known bound on their rows; many small groups cost little.
    """
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch[key].to_numpy(zero_copy_only=False)
        edges = [0, *((keys[1:] != keys[:-1]).nonzero()[0] + 1).tolist(), len(keys)]
        if held and held[-1][key][-1].as_py() != keys[0]:
            yield pa.Table.from_batches(held)
            held = []
        for begin, end in zip(edges[:-1], edges[1:]):
            if begin:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(begin, end - begin))
    if held:
        yield pa.Table.from_batches(held)
