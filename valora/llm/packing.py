"""Packing of tokenised documents into training windows, online by sum of squares.

Each task packs the documents that it reads.  Whole windows are cut off long
documents; what is left goes to the fill level that keeps the squared counts of
partly filled windows smallest, after Csirik et al., "On the Sum-of-Squares
Algorithm for Bin Packing" (2006).
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valora.llm.common import schema_with
from valora.llm.tokens import encode, tokenizer_folder

END_OF_DOCUMENT = 0


class SumOfSquaresPacker:
    """Places pieces into windows of ``size`` tokens; knows levels and pieces, not tokens."""

    def __init__(self, size: int):
        self.size = size
        #: How many open windows are filled to each level.  Empty and full ones do not count.
        self.counts = np.zeros(size + 1, np.int64)
        self.open: list[list[list[tuple]]] = [[] for _ in range(size + 1)]

    def add(self, piece: tuple, length: int) -> list[tuple] | None:
        """Place a piece of ``length`` < ``size``; returns the window's pieces if that fills it."""
        c, last = self.counts, self.size - length
        # Moving a window from level h to h + length changes the sum by 2 * (c[h + length] - c[h]) + 2; a new one starts at 0.
        change = c[length:] - c[:last + 1]
        change[0] = 2 * c[length] + 1
        change[1:] = np.where(c[1:last + 1] > 0, 2 * change[1:] + 2, np.iinfo(np.int64).max)
        if last:
            change[last] = 1 - 2 * c[last] if c[last] else change[last]
        level = int(change.argmin())
        window = self.open[level].pop() if level else []
        self.counts[level] -= level > 0
        window.append((piece, length))
        if level + length == self.size:
            return window
        self.open[level + length].append(window)
        self.counts[level + length] += 1
        return None

    def close(self) -> Iterator[list[tuple]]:
        """The open windows, fullest first."""
        for level in range(self.size - 1, 0, -1):
            yield from self.open[level]
        self.__init__(self.size)


def fill_up(windows: list[list[tuple]], size: int) -> Iterator[list[tuple]]:
    """Cut the pieces of the emptiest windows to fill the others, so that one at most stays partly filled.

    ``windows`` come fullest first; pieces are ((document, start), length).
    """
    total = sum(n for window in windows for _, n in window)
    kept = windows[:total // size]
    spare = [piece for window in windows[len(kept):] for piece in window]
    for window in [*kept, []] if total % size else kept:
        free = size - sum(n for _, n in window)
        while free and spare:
            (document, start), n = spare.pop()
            used = min(free, n)
            window.append(((document, start), used))
            if used < n:
                spare.append(((document, start + used), n - used))
            free -= used
        yield window


def _pack(size: int, folder: str):
    names = ["_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "ids"]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer, first, made = SumOfSquaresPacker(size), TaskContext.get().partitionId() << 40, 0
        rest: dict[int, tuple] = {}  # ids of pieces in open windows: fewer than size windows for most inputs
        out: list[tuple] = []

        def write(window: list[tuple]) -> None:
            nonlocal made
            offset = 0
            for (document, start), n in window:
                doc_id, ids, total, begin, left = rest[document]
                piece = ids[start - begin:start - begin + n].tobytes()
                out.append((doc_id, start, n, zlib.crc32(piece), total, first + made, offset, piece))
                offset += n
                if left == n:
                    del rest[document]
                else:
                    rest[document] = doc_id, ids, total, begin, left - n
            made += 1

        def batch() -> pa.RecordBatch:
            columns = [pa.array(c, t) for c, t in zip(zip(*out), types)]
            out.clear()
            return pa.RecordBatch.from_arrays(columns, names)

        types, number = None, 0
        for rows in batches:
            types = types or [rows.schema.field("_id").type, *[pa.int64()] * 6, pa.binary()]
            for doc_id, text in zip(rows["_id"].to_pylist(), rows["_text"]):
                ids = np.append(encode(text.as_py(), folder), END_OF_DOCUMENT).astype("<u4")
                whole = len(ids) // size * size
                rest[number] = doc_id, ids, len(ids), 0, len(ids)
                for start in range(0, whole, size):
                    write([((number, start), size)])
                if whole < len(ids):
                    rest[number] = doc_id, ids[whole:], len(ids), whole, len(ids) - whole
                    if window := packer.add((number, whole), len(ids) - whole):
                        write(window)
                number += 1
                if len(out) >= 2000:
                    yield batch()
        for window in fill_up(list(packer.close()), size):
            write(window)
        if out:
            yield batch()
    return pack


def pack_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", size: int = 1024,
                   tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenise whole texts and pack them into sequences of at most ``size`` tokens.

    A document is the ids of its text (none for null) and then id 0.  Returns a
    row for each piece: ``doc_id``, ``start`` (its document's ids before it),
    ``length``, ``ids_crc32``, ``doc_tokens``, ``sequence_id``, ``offset`` in the
    sequence and ``ids``, little-endian unsigned 32-bit numbers.  Documents of
    more than ``size`` tokens are cut; shorter ones only when a task's last
    windows fill each other up, so each task leaves one window partly filled at
    most.  Repeated and null ids are separate documents.  Other columns are
    ignored; an empty frame gives no rows.

    Sequence numbers depend on how the rows lie in partitions: write the result
    before using it in more than one place.
    """
    rows = docs.select(F.col(doc_id).alias("_id"), F.col(text).alias("_text"))
    packed = rows.mapInArrow(_pack(size, tokenizer_folder(tokenizer_dir)), schema_with(
        rows, "start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, ids binary"))
    return packed.withColumnRenamed("_id", doc_id)
