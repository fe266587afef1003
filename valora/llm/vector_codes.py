"""Short codes for vectors: each part of a vector becomes the number of its nearest entry in a codebook.

Codebooks are learned with ball k-means in whole numbers.  An entry and the parts
nearest to it are a ball.  If a part's distance to its entry is less than half the
distance to another entry, that one cannot be nearer: parts in a ball's core keep
their entry without a look at any other, and parts in the rings around it are
compared only with the entries that their ring can reach.

No task keeps assignments: it repeats them from the codebooks so far, which are a
few kilobytes, so a lost executor costs its running tasks and nothing else.

Rows without a vector, or with a null or non-finite component, and vectors of
another length than the first one have no code and are left out.  Equal vectors get
equal codes.  An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valora.llm.common import checkpointed

SCALE = 4096
PARTS = 8
ENTRIES = 16
ROUNDS = 6
#: Components up to here have squared distances that fit in 64 bits; larger ones are computed with Python's integers.
LARGEST_FAST = 1 << 24

Codebooks = list[np.ndarray]  # for each part: entries x components, as exact integers


def whole_numbers(values: np.ndarray) -> np.ndarray:
    """``floor(SCALE * x)`` of every component, exactly."""
    scaled = np.floor(values.astype(np.float64) * SCALE)
    if scaled.size and np.abs(scaled).max() >= LARGEST_FAST:
        return np.array([int(v) for v in scaled.ravel()], dtype=object).reshape(scaled.shape)
    return scaled.astype(np.int64)


def _distances(parts: np.ndarray, entries: np.ndarray) -> np.ndarray:
    return ((parts - entries) ** 2).sum(axis=-1)


def reassign(parts: np.ndarray, codes: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(number of the nearest entry, squared distance) of every part; ties go to the lower number.

    ``codes`` is any earlier assignment: the better it fits, the fewer distances are computed."""
    codes, errors = codes.copy(), _distances(parts, entries[codes])
    gaps = _distances(entries[:, None], entries[None])
    for ball in np.unique(codes):
        members = np.flatnonzero(codes == ball)
        reach = 4 * errors[members]
        others = np.flatnonzero((gaps[ball] <= reach.max()) & (np.arange(len(entries)) != ball))
        others = others[np.argsort(gaps[ball][others], kind="stable")]
        rings = np.searchsorted(gaps[ball][others], reach, side="right")
        inner = 0
        while inner < len(others):  # rings of 1, 2, 4, ... neighbours; ring 0 is the core
            outer = min(max(1, 2 * inner), len(others))
            ring = members[(rings > inner) & (rings <= outer)]
            if len(ring):
                near = np.sort(np.append(others[:outer], ball))
                distances = _distances(parts[ring][:, None], entries[near][None])
                best = distances.argmin(axis=1)
                codes[ring], errors[ring] = near[best], distances[np.arange(len(ring)), best]
            inner = outer
    return codes, errors


def encode(vectors: np.ndarray, history: list[Codebooks]) -> tuple[np.ndarray, np.ndarray]:
    """Codes (rows x parts) and squared distances under the last codebooks, by way of all before."""
    codes, errors = [], []
    for part, values in enumerate(np.split(vectors, len(history[0]), axis=1)):
        code = np.zeros(len(vectors), np.int64)
        for codebooks in history:
            entries = codebooks[part]
            if values.dtype == object or entries.dtype == object:
                values, entries = values.astype(object), entries.astype(object)
            code, error = reassign(values, code, entries)
        codes.append(code)
        errors.append(error)
    return np.stack(codes, axis=1), np.stack(errors, axis=1)


def _batches_of_vectors(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        if batch.num_rows:
            yield batch, whole_numbers(batch["_vector"].flatten().to_numpy(zero_copy_only=False).reshape(-1, width))


def _sum_parts(history: list[Codebooks], width: int) -> Callable:
    """Sums and numbers of the parts of each entry, one row per entry and component of a task's input."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, step = len(history[0]), width // len(history[0])
        sums = np.zeros((parts, len(history[0][0]), step + 1), dtype=object)  # the last component is the number
        for _, vectors in _batches_of_vectors(batches, width):
            codes, _ = encode(vectors, history)
            for part in range(parts):
                order = np.argsort(codes[:, part], kind="stable")
                entries, first = np.unique(codes[order, part], return_index=True)
                sums[part, entries, :step] += np.add.reduceat(vectors[order, part * step:(part + 1) * step], first, axis=0)
                sums[part, entries, step] += np.diff(np.append(first, len(order)))
        place = np.indices(sums.shape).reshape(3, -1).astype(np.int32)
        yield pa.RecordBatch.from_arrays([pa.array(p) for p in place] + [pa.array([str(v) for v in sums.ravel()])],
                                         names=["part", "entry", "position", "total"])
    return run


def usable_vectors(table: DataFrame, vector: str, keep: tuple[str, ...]) -> DataFrame:
    """Rows whose vector has only finite components, as ``keep`` and ``_vector``."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return table.where(F.col(vector).isNotNull() & (F.size(vector) > 0) & finite).select(*keep, F.col(vector).alias("_vector"))


def learn_codebooks(vectors: DataFrame, first: np.ndarray, rounds: int = ROUNDS, parts: int = PARTS) -> list[Codebooks]:
    """The codebooks of every round, from those that the rows of ``first`` begin with to the final ones."""
    width = first.shape[1]
    history = [np.split(first, parts, axis=1)]
    for _ in range(rounds):
        rows = vectors.select("_vector").mapInArrow(_sum_parts(history, width), "part int, entry int, position int, total string")
        totals = rows.groupBy("part", "entry", "position").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"))
        found = {(r.part, r.entry, r.position): int(r.total) for r in totals.collect()}
        new, step = [], width // parts
        for part, entries in enumerate(history[-1]):
            moved = [[found[part, e, i] // n for i in range(step)] if (n := found.get((part, e, step), 0)) else list(entries[e])
                     for e in range(len(entries))]
            exact = np.array(moved, dtype=object)
            new.append(exact if max(map(abs, exact.ravel())) >= LARGEST_FAST else exact.astype(np.int64))
        history.append(new)
    return history


def encode_vectors(table: DataFrame, vector: str = "embedding", key: str = "vec_id", label: str = "label",
                   entries: int = ENTRIES, rounds: int = ROUNDS, parts: int = PARTS) -> DataFrame:
    """Every vector's code as hex digits and its squared error, beside its label's total error.

    Codebooks begin with the vectors of the smallest keys.  ``codebooks_sha256`` tells
    whether two tables were coded alike."""
    known = usable_vectors(table, vector, (key, label))
    start = [r._vector for r in known.orderBy(key).limit(entries).collect()]
    start = [v for v in start if len(v) == len(start[0])]
    width = len(start[0]) if start else parts
    known = known.where(F.size("_vector") == width)
    first = whole_numbers(np.array(start if start else [[0.0] * parts]))
    history = learn_codebooks(known, first, rounds, parts)
    digest = hashlib.sha256(",".join(str(int(v)) for book in history[-1] for v in book.ravel()).encode()).hexdigest()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, vectors in _batches_of_vectors(batches, width):
            codes, errors = encode(vectors, history)
            total = [int(e) if e < 2**63 else None for e in errors.sum(axis=1).tolist()]  # null: past a long
            yield pa.RecordBatch.from_arrays([batch[key], batch[label], pa.array(["".join(f"{c:02x}" for c in row) for row in codes.tolist()]),
                                              pa.array(total, pa.int64())], names=[key, label, "code", "error"])

    kinds = {f.name: f.dataType.simpleString() for f in table.schema}
    coded = checkpointed(known.mapInArrow(run, f"`{key}` {kinds[key]}, `{label}` {kinds[label]}, code string, error long"))
    by_label = coded.groupBy(F.col(label).alias("_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(by_label, F.col(label).eqNullSafe(F.col("_label"))).select(
        key, "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
