"""Collocations: phrases of two to four words that occur together more than their parts suggest.

All windows of up to four words are counted in weighted acyclic automata.  A task
sorts the windows of its shard and lays them out as a transducer: states by level, arcs
with word numbers, counts on the last arcs.  Shards cut their transducers by ranges of
the first two words; for each range one task unites them, adds the counts and walks
every path to sum the counts of its beginnings.  Only phrases that are frequent
enough leave the automata; their other parts are looked up by a join.

Counts are exact and cover whole texts.  Words are told apart by 64-bit hashes that
include the language.  A null text has no words and a null language counts as ``und``.
An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from valora.llm.common import checkpointed, sorted_groups
from valora.llm.words import _BYTES, Words, hash_words, mix

LONGEST = 4
LEAST_COUNT = 30
#: A phrase goes if this percentage of its occurrences lie inside one longer phrase.
COVERED = 80
MOST_PHRASES = 2000
UNDETERMINED = "und"
#: Windows that a task sorts at once, and that a range holds about.
WINDOWS = 1_500_000

ENDS_PIECE = np.isin(_BYTES, [ord(c) for c in ".,;:!?\n\v\f\r"])
IN_WORD = ~(ENDS_PIECE | np.isin(_BYTES, [ord(" "), ord("\t")]))


def _labels(words: Words, langs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The label of every word (its hash and its text's language in one) and the text it is in."""
    text = np.searchsorted(words.offsets, np.arange(len(words.starts)), "right") - 1
    return mix(words.hashes ^ langs[words.first_row + text]), text


def _language_hashes(langs: list[str | None]) -> np.ndarray:
    codes = {lang: int.from_bytes(hashlib.blake2b((lang or UNDETERMINED).encode(), digest_size=8).digest(), "little") for lang in set(langs)}
    return np.array([codes[lang] for lang in langs], np.uint64)


def chain(key: np.ndarray, label: np.ndarray) -> np.ndarray:
    """The key of a phrase that goes on with ``label``; a word's key is its label."""
    return mix(key * np.uint64(3) + label)


@dataclass
class Transducer:
    """Counted windows of two to four words as an acyclic automaton.

    ``arcs`` has one array for each step of a path: numbers of the first and second word
    (which are one step), of the third and of the fourth; number 0 ends a shorter window.
    ``fans`` tells how many arcs follow each of the first two steps."""

    vocabulary: np.ndarray
    arcs: list[np.ndarray]
    fans: list[np.ndarray]
    counts: np.ndarray

    def pack(self) -> bytes:
        arrays = [self.vocabulary, *(a.astype(np.uint32) for a in [*self.arcs, *self.fans, self.counts])]
        # Bytes of one weight lie together, as the high ones are mostly zero.
        planes = [a.view(np.uint8).reshape(-1, a.itemsize).T.tobytes() for a in arrays]
        sizes = np.array([len(a) for a in arrays], np.int64).tobytes()
        return zstandard.ZstdCompressor(level=1).compress(sizes + b"".join(planes))

    @staticmethod
    def unpack(data: bytes) -> Transducer:
        raw = zstandard.ZstdDecompressor().decompress(data)
        sizes, at, arrays = np.frombuffer(raw, np.int64, 8), 64, []
        for i, size in enumerate(sizes.tolist()):
            kind = np.dtype(np.uint32 if i else np.uint64)
            plane = np.frombuffer(raw, np.uint8, size * kind.itemsize, at).reshape(kind.itemsize, size)
            arrays.append(np.ascontiguousarray(plane.T).view(kind).ravel())
            at += size * kind.itemsize
        return Transducer(arrays[0], arrays[1:5], arrays[5:7], arrays[7])

    def windows(self) -> tuple[np.ndarray, np.ndarray]:
        """Labels (4 x windows, 0 past the end) and counts of all paths."""
        pairs = np.repeat(np.arange(len(self.fans[0])), self.fans[0])
        last = np.repeat(np.arange(len(self.fans[1])), self.fans[1])
        numbers = [self.arcs[0][pairs][last], self.arcs[1][pairs][last], self.arcs[2][last], self.arcs[3]]
        return self.vocabulary[np.stack(numbers)], self.counts.astype(np.int64)


def _starts(*keys: np.ndarray) -> np.ndarray:
    """Where any of the sorted ``keys`` changes."""
    changed = np.ones(len(keys[0]), bool)
    changed[1:] = np.logical_or.reduce([k[1:] != k[:-1] for k in keys])
    return np.flatnonzero(changed)


def unite(windows: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort windows into path order and add up the counts of equal ones; also returns the first pairs' keys."""
    pairs = chain(windows[0], windows[1])
    order = np.lexsort((windows[3], windows[2], pairs))
    windows, pairs = windows[:, order], pairs[order]
    first = _starts(pairs, windows[2], windows[3])
    return windows[:, first], np.add.reduceat(counts[order], first), pairs[first]


def build(windows: np.ndarray, counts: np.ndarray) -> Transducer:
    """The transducer of united windows."""
    vocabulary, numbers = np.unique(np.append(windows, np.uint64(0)), return_inverse=True)  # label 0 is number 0
    numbers = numbers[:-1].reshape(windows.shape)
    pairs, triples = _starts(*numbers[:2]), _starts(*numbers[:3])
    fans = [np.diff(np.append(np.searchsorted(triples, pairs), len(triples))), np.diff(np.append(triples, len(counts)))]
    return Transducer(vocabulary, [numbers[0][pairs], numbers[1][pairs], numbers[2][triples], numbers[3]], fans, counts)


def _windows_of(labels: np.ndarray, pieces: np.ndarray) -> np.ndarray:
    """For each word with another one after it in its piece: the window of up to four words that it begins."""
    found = np.zeros((LONGEST, len(labels)), np.uint64)
    for step in range(LONGEST):
        inside = pieces[step:] == pieces[:len(pieces) - step]
        found[step, :len(inside)][inside] = labels[step:][inside]
    return found[:, found[1] != 0]


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Label, language, spelling and count of the words of each slice of texts."""
    for batch in batches:
        langs = batch["lang"].to_pylist()
        for words in hash_words(batch["text"], IN_WORD):
            labels, text = _labels(words, _language_hashes(langs))
            _, first, counts = np.unique(labels, return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(labels[first].view(np.int64)), pa.array([langs[words.first_row + t] or UNDETERMINED for t in text[first].tolist()], pa.string()),
                 pa.array(words.spell(first), pa.string()), pa.array(counts)], names=["label", "lang", "word", "n"])


def _shard_transducers(ranges: int):
    """The windows of a task's texts as one transducer for each range, whenever enough are gathered."""
    def emit(held: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        windows = np.concatenate(held, axis=1)
        if windows.shape[1]:
            windows, counts, pairs = unite(windows, np.ones(windows.shape[1], np.int64))
            place = ((pairs >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)).astype(np.int64)
            edges = np.searchsorted(place, np.arange(ranges + 1))
            for number, (a, b) in enumerate(zip(edges[:-1].tolist(), edges[1:].tolist())):
                if a < b:
                    yield pa.RecordBatch.from_arrays([pa.array([number], pa.int32()), pa.array([build(windows[:, a:b], counts[a:b]).pack()])],
                                                     names=["range", "transducer"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for batch in batches:
            langs = _language_hashes(batch["lang"].to_pylist())
            for words in hash_words(batch["text"], IN_WORD):
                labels, text = _labels(words, langs)
                pieces = np.cumsum(ENDS_PIECE[words.raw])[words.starts] + text
                held.append(_windows_of(labels, pieces))
                if sum(w.shape[1] for w in held) >= WINDOWS:
                    yield from emit(held)
                    held = []
        if held:
            yield from emit(held)
    return run


PHRASE = ("key long, labels array<long>, a long, heads array<long>, rests array<long>, inner array<long>")


def _frequent(least: int):
    """Unite each range's transducers and walk their paths: every phrase with at least ``least`` occurrences."""
    def phrases(windows: np.ndarray, counts: np.ndarray) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((LONGEST + 1, len(counts)), np.int64)  # of a path's first 2, 3, 4 words, at the path's window
        for size in range(2, LONGEST + 1):
            first = _starts(*windows[:size])
            totals = np.add.reduceat(counts, first)
            sums[size] = np.repeat(totals, np.diff(np.append(first, len(counts))))
            chosen = first[(totals >= least) & (windows[size - 1][first] != 0)]
            labels = windows[:size, chosen]
            spans = {(i, i + 1): labels[i] for i in range(size)}
            for length in range(2, size + 1):
                for i in range(size - length + 1):
                    spans[i, i + length] = chain(spans[i, i + length - 1], labels[i + length - 1])

            def lists(rows: list[np.ndarray]) -> pa.Array:
                flat = np.array(rows, dtype=np.uint64 if rows else np.int64).reshape(len(rows), len(chosen))
                return pa.array(flat.T.astype(np.int64).tolist(), pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(spans[0, size].view(np.int64)), lists(list(labels)), pa.array(sums[size, chosen]), lists([sums[k, chosen] for k in range(2, size)]),
                 lists([spans[k, size] for k in range(1, size)]), lists([key for (i, j), key in spans.items() if 2 <= j - i < size])],
                names=["key", "labels", "a", "heads", "rests", "inner"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, "range"):
            total: tuple[np.ndarray, np.ndarray] | None = None
            held, size = [], 0
            for data in group["transducer"]:
                held.append(Transducer.unpack(data.as_py()).windows())
                size += len(held[-1][1])
                if size >= WINDOWS:  # what is united already counts again only once it has doubled
                    total = unite(*(np.concatenate(x, axis=-1) for x in zip(*held)))[:2]
                    held, size = [total], min(0, WINDOWS - len(total[1]))
            total = unite(*(np.concatenate(x, axis=-1) for x in zip(*held)))[:2]
            yield from phrases(*total)
    return run


def find_phrases(docs: DataFrame, least: int = LEAST_COUNT, covered: int = COVERED, most: int = MOST_PHRASES) -> DataFrame:
    """The ``most`` strongest phrases of every language.

    A phrase with ``a`` occurrences scores ``2000000 * a / (l + r)`` at the cut where that is
    lowest; ``l`` and ``r`` are the occurrences of the words before and after it."""
    texts = docs.select("text", "lang")
    words = checkpointed(texts.mapInArrow(_count_words, "label long, lang string, word string, n long")
                         .groupBy("label", "lang", "word").agg(F.sum("n").alias("n")))
    sizes = words.groupBy("lang").agg(F.sum("n").alias("n"))
    ranges = 1 + (sizes.agg(F.sum("n")).first()[0] or 0) // WINDOWS
    shards = texts.mapInArrow(_shard_transducers(ranges), "range int, transducer binary")
    phrases = checkpointed(shards.repartitionById(ranges, F.col("range")).sortWithinPartitions("range").mapInArrow(_frequent(least), PHRASE))

    known = words.where(F.col("n") >= least)
    counted = known.select(F.col("label").alias("part"), F.col("n").alias("f")).unionByName(phrases.select(F.col("key").alias("part"), F.col("a").alias("f")))
    longer = phrases.select(F.explode("inner").alias("key"), F.col("a").alias("longer")).groupBy("key").agg(F.max("longer").alias("longer"))
    kept = phrases.join(longer, "key", "left").where(F.col("longer").isNull() | (100 * F.col("longer") < covered * F.col("a")))

    cuts = kept.select("key", "labels", "a", "heads", F.posexplode("rests").alias("before", "part")).join(counted.withColumnRenamed("f", "r"), "part")
    single = known.select(F.col("label").alias("first"), F.col("n").alias("f"))
    cuts = cuts.withColumn("first", F.col("labels")[0]).join(single, "first").withColumn(
        "l", F.when(F.col("before") == 0, F.col("f")).otherwise(F.get("heads", F.col("before") - 1)))
    score = F.expr("CAST(2000000 * CAST(a AS DECIMAL(20,0)) DIV (CAST(l AS DECIMAL(20,0)) + r) AS BIGINT)")
    weakest = cuts.groupBy("key", "labels", "a").agg(F.min(F.struct(score.alias("score"), "before", "l", "r")).alias("cut"))

    spelled = weakest.select("key", "a", "cut", F.posexplode("labels").alias("at", "label")).join(known.select("label", "lang", "word"), "label")
    texts_of = spelled.groupBy("key", "a", "cut", "lang").agg(F.sort_array(F.collect_list(F.struct("at", "word"))).alias("w"))
    rows = texts_of.select("lang", F.concat_ws(" ", "w.word").alias("phrase"), "a", "cut.l", "cut.r", "cut.score")
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = rows.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most)
    return ranked.join(F.broadcast(sizes) if sizes.limit(10_001).count() <= 10_000 else sizes, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
