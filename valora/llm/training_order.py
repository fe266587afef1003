"""Token ids written in training order, as binary shards with a fixed stride.

Tasks cut their documents' ids into sequences and number them in places of
their own.  A keyed permutation of all places puts the sequences in random
order; ranges of permuted places are the shards.  A reader walks the shards from
the first to the last, and resumes at slot s by seeking to a multiple of the
stride.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valora.llm.tokens import encode, tokenizer_folder
from valora.session import checkpoint_root

#: Sequences that one task can number, and all tasks together.
TASK_PLACES = 10**12
PLACES = 10**18
END_OF_DOCUMENT = 0
NO_ID = np.iinfo(np.int64).min


def record_type(size: int) -> np.dtype:
    """One sequence: the document of its first id, that id's place there, used ids, ids, and a line feed."""
    return np.dtype([("doc_id", "<i8"), ("start", "<i8"), ("tokens", "<i4"), ("ids", "<u2", (size,)), ("end", "u1")])


def permute(numbers: np.ndarray, n: int, key: int, rounds: int = 6) -> np.ndarray:
    """A keyed permutation of 0 .. n - 1: a Feistel network over the next even power of two.

    Values that fall outside are put through it again until they fall inside
    (cycle-walking), which keeps the map one-to-one.
    """
    half = max(1, (max(n - 1, 1).bit_length() + 1) // 2)
    mask, shift = np.uint64((1 << half) - 1), np.uint64(half)
    keys = np.random.default_rng(key).integers(0, 2**64, rounds, dtype=np.uint64)
    out = np.asarray(numbers).astype(np.uint64)
    outside = np.arange(len(out))
    while len(outside):
        left, right = out[outside] >> shift, out[outside] & mask
        for k in keys:
            mixed = (right ^ k) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ ((mixed ^ (mixed >> np.uint64(32))) & mask)
        out[outside] = (left << shift) | right
        outside = outside[out[outside] >= n]
    return out.astype(np.int64)


def _sequences(size: int, key: int, folder: str):
    record = record_type(size)

    def sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made, room, first = 0, size, TaskContext.get().partitionId() * TASK_PLACES
        full: list[np.ndarray] = []
        current = np.zeros((), record)

        def batch() -> pa.RecordBatch:
            nonlocal made
            place = permute(np.arange(first + made, first + made + len(full)), PLACES, key)
            made += len(full)
            rows = pa.RecordBatch.from_arrays([pa.array(place), pa.array([r.tobytes() for r in full])], ["_place", "_record"])
            full.clear()
            return rows

        for rows in batches:
            for doc_id, text in zip(rows["_id"].to_pylist(), rows["_text"]):
                ids = np.append(encode(text.as_py(), folder), END_OF_DOCUMENT)
                at = 0
                while at < len(ids):
                    if room == size:
                        current = np.zeros((), record)
                        current["doc_id"], current["start"], current["end"] = NO_ID if doc_id is None else doc_id, at, 10
                    used = min(room, len(ids) - at)
                    current["ids"][size - room:size - room + used] = ids[at:at + used]
                    current["tokens"] += used
                    at, room = at + used, room - used
                    if not room:
                        full.append(current)
                        room = size
                if len(full) >= 1000:
                    yield batch()
        if room < size:
            full.append(current)
        if full:
            yield batch()
    return sequences


def write_training_order(docs: DataFrame, path: str, doc_id: str = "doc_id", text: str = "text", size: int = 1024, n_shards: int | None = None,
                         key: int = 1, tokenizer_dir: str | None = None) -> None:
    """Write all documents' ids as sequences of ``size`` to new shards in the folder ``path``.

    Documents follow each other, each with id 0 after it; the last sequence of a
    task is filled up with 0.  ``n_shards`` defaults to the session's shuffle
    partitions.  A null text has no ids, a null id is written as the smallest
    64-bit number; repeated rows are separate documents.  The same input files,
    settings and ``key`` give the same order.
    """
    n_shards = n_shards or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sequences = docs.select(F.col(doc_id).cast("long").alias("_id"), F.col(text).alias("_text")).mapInArrow(
        _sequences(size, key, tokenizer_folder(tokenizer_dir)), "_place long, _record binary")
    shard = F.floor(F.col("_place") / F.lit(-(-PLACES // n_shards))).cast("int")
    (sequences.withColumn("shard", shard).repartition(n_shards, "shard").sortWithinPartitions("shard", "_place")
     # A record's last byte is the line feed that the text writer adds.
     .select("shard", F.expr(f"cast(substring(_record, 1, {record_type(size).itemsize - 1}) as string)").alias("value"))
     .write.partitionBy("shard").option("compression", "none").text(path))


def _read_shards(size: int):
    record = record_type(size)

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, first, content in zip(batch["shard"].to_pylist(), batch["_first"].to_pylist(), batch["content"]):
                rows = np.frombuffer(content.as_buffer(), record)
                for begin in range(0, len(rows), 1000):
                    part = rows[begin:begin + 1000]
                    ids = [r["ids"][:r["tokens"]].tobytes() for r in part]
                    n = np.arange(begin, begin + len(part))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(first + n), pa.array(np.full(len(n), shard, np.int32)), pa.array(n * record.itemsize),
                         pa.array(part["doc_id"].copy(), mask=part["doc_id"] == NO_ID), pa.array(part["start"].copy()),
                         pa.array(part["tokens"].astype(np.int64)), pa.array([zlib.crc32(i) for i in ids], pa.int64()), pa.array(ids)],
                        ["slot", "shard", "byte_offset", "doc_id", "start", "n_tokens", "ids_crc32", "ids"])
    return read_shards


def read_training_order(spark: SparkSession, path: str, size: int = 1024) -> DataFrame:
    """The sequences under ``path``: ``slot`` (0 on, in training order), ``shard``, ``byte_offset``, ``doc_id`` and
    ``start`` of the first id, ``n_tokens``, ``ids_crc32`` and ``ids`` (little-endian unsigned 16-bit numbers)."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "part-*").load(path)
    files = files.withColumn("shard", F.regexp_extract("path", r"/shard=(\d+)/", 1).cast("int"))
    # One row for each shard, as many as a reader opens.
    counts = sorted((r["shard"], r["length"] // record_type(size).itemsize) for r in files.select("shard", "length").toLocalIterator())
    firsts, before = [], 0
    for shard, n in counts:
        firsts.append((shard, before))
        before += n
    firsts = spark.createDataFrame(firsts, "shard int, _first long")
    return files.select("shard", "content").join(F.broadcast(firsts), "shard").select("shard", "_first", "content").mapInArrow(
        _read_shards(size), "slot long, shard int, byte_offset long, doc_id long, start long, n_tokens long, ids_crc32 long, ids binary")


def training_order(docs: DataFrame, **options) -> DataFrame:
    """Write the shards to a new folder under the shared checkpoint folder and return what they hold."""
    path = f"{checkpoint_root(docs.sparkSession)}/training-order-{uuid.uuid4().hex}"
    write_training_order(docs, path, **options)
    return read_training_order(docs.sparkSession, path, options.get("size", 1024))
