"""Benchmark passages in training texts, found with suffix arrays of the training texts.

Each task sorts the word positions of its texts by the words that follow them
and searches that array for every suffix of the benchmark items.  This gives the
longest verbatim match of each suffix and the places of all matches; no text
leaves its task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from valora.llm.common import checkpointed, schema_with
from valora.llm.words import ALPHANUMERIC, hash_words, mix

#: Benchmark words that are sent to the executors at once; larger benchmarks take more passes.
BLOCK_WORDS = 2_000_000


@dataclass
class Benchmark:
    """A block of items: their words one after another, with 0 after each item."""

    words: np.ndarray
    #: For each suffix, the words up to its item's end.
    left: np.ndarray
    item: np.ndarray
    names: list[str | None]
    #: For each suffix, the words that must match; 0 if it starts no window.
    needed: np.ndarray


def benchmark_block(names: list[str | None], items: list[np.ndarray], window: int) -> Benchmark:
    """Suffixes of the items; those with ``window`` words left, or a whole shorter item, start a window."""
    left = np.concatenate([np.arange(len(w), -1, -1) for w in items])
    item = np.repeat(np.arange(len(items)), [len(w) + 1 for w in items])
    length = np.array([len(w) for w in items])[item]
    needed = np.where(left >= window, window, np.where((left == length) & (left > 0), left, 0))
    return Benchmark(np.concatenate([np.append(w, np.uint64(0)) for w in items]), left, item, names, needed)


def suffix_array(words: np.ndarray, depth: int) -> np.ndarray:
    """Positions of ``words`` sorted by the ``depth`` words that start there, at least.

    Prefix doubling: positions sorted by k words are sorted by 2k words with the
    ranks of the positions k further on; only positions that are still equal to
    others are sorted again.
    """
    n = len(words)
    order = np.argsort(words)
    new = np.append(True, words[order[1:]] != words[order[:-1]])
    rank = np.empty(n + 1, np.int64)
    rank[n] = -1
    rank[order] = np.flatnonzero(new)[np.cumsum(new) - 1]
    k = 1
    while k < depth:
        tied = np.flatnonzero(~(new & np.append(new[1:], True)))
        if not len(tied):
            break
        at = order[tied]
        # Ranks name the first place of their group, so sorting by (rank, next rank) keeps every group in its place.
        keys = rank[at] * (n + 1) + rank[np.minimum(at + k, n)] + 1
        by = np.argsort(keys)
        keys, at = keys[by], at[by]
        order[tied] = at
        fresh = np.append(True, keys[1:] != keys[:-1])
        new[tied] |= fresh
        rank[at] = tied[np.flatnonzero(fresh)[np.cumsum(fresh) - 1]]
        k *= 2
    return order


def _places(begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """All whole numbers from each ``begin`` to before its ``end``, one range after another."""
    counts = end - begin
    return np.arange(counts.sum()) + np.repeat(begin - np.cumsum(counts) + counts, counts)


@dataclass
class Matches:
    """Windows of the benchmark that stand in the texts, each once however many items share it."""

    #: The part of the suffix array that starts with each window, and the window's words.
    begin: np.ndarray
    end: np.ndarray
    length: np.ndarray
    #: Numbers of windows and of items that hold them, sorted.
    window: np.ndarray
    item: np.ndarray
    #: For each place in the suffix array, the most words of an item that stand there.
    longest: np.ndarray


def match_suffixes(words: np.ndarray, order: np.ndarray, benchmark: Benchmark) -> Matches:
    """Search the suffix array ``order`` of ``words`` for every benchmark suffix that starts a window."""
    total, n = len(benchmark.words), len(words)
    padded = np.append(words, np.uint64(0))
    low, high = np.zeros(total, np.int64), np.full(total, n, np.int64)
    longest, windows = np.zeros(n, np.int64), [np.empty((0, 4), np.int64)]
    active, depth = np.flatnonzero(benchmark.needed > 0), 0

    def note_longest(suffixes: np.ndarray) -> None:
        ranges = np.unique(np.stack([low[suffixes], high[suffixes]], 1), axis=0)
        longest[_places(ranges[:, 0], ranges[:, 1])] = depth
    while len(active):
        word = benchmark.words[active + depth]
        edges = []
        for right in (False, True):
            lo, hi = low[active].copy(), high[active].copy()
            while (open_ := lo < hi).any():
                middle = (lo + hi) // 2
                there = padded[np.minimum(order[np.minimum(middle, n - 1)] + depth, n)]
                before = open_ & ((there <= word) if right else (there < word))
                lo, hi = np.where(before, middle + 1, lo), np.where(open_ & ~before, middle, hi)
            edges.append(lo)
        # Where only some places go on, this was the longest match of the others.
        fewer = (edges[0] > low[active]) | (edges[1] < high[active])
        note_longest(active[fewer & (benchmark.needed[active] <= depth)])
        found = edges[0] < edges[1]
        active = active[found]
        low[active], high[active] = edges[0][found], edges[1][found]
        depth += 1
        full = active[benchmark.needed[active] == depth]
        windows.append(np.stack([low[full], high[full], np.full(len(full), depth), benchmark.item[full]], 1))
        note_longest(active[benchmark.left[active] == depth])
        active = active[benchmark.left[active] > depth]
    rows = np.unique(np.concatenate(windows), axis=0)
    new = np.append(True, (rows[1:, :3] != rows[:-1, :3]).any(axis=1))[:len(rows)]
    return Matches(*rows[new, :3].T, np.cumsum(new) - 1, rows[:, 3], longest)


def _items_of_texts(found: Matches, text: np.ndarray, window: np.ndarray, n_items: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct pairs of text and item behind pairs of text and window, sorted.

    The windows of a passage that many items share have the same items; these are listed once a text."""
    first = np.searchsorted(found.window, np.arange(len(found.begin) + 1))
    name = np.zeros(len(found.begin), np.uint64)
    np.add.at(name, found.window, mix(found.item.astype(np.uint64) + np.uint64(1)))
    _, example, same = np.unique(name, return_index=True, return_inverse=True)
    text, group = np.divmod(np.unique(text * len(example) + same[window]), max(1, len(example)))
    begin, end = first[example[group]], first[example[group] + 1]
    return np.divmod(np.unique(np.repeat(text, end - begin) * n_items + found.item[_places(begin, end)]), n_items)


def _lists(owner: np.ndarray, values: pa.Array, n: int) -> pa.ListArray:
    """One list for each of ``n`` owners, from values sorted by owner."""
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(n + 1)), pa.int32()), values)


def _scan(broadcast, slice_bytes: int):
    names = ["_row", "_id", "n_words", "spans", "item_ids", "longest_match"]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        benchmark = broadcast.value
        item_names = pa.array(benchmark.names, pa.string())
        deepest = int(benchmark.left.max(initial=0))
        for batch in batches:
            for part in hash_words(batch["_text"], ALPHANUMERIC, slice_bytes):
                n_docs = len(part.offsets) - 1
                # A 0 after every text keeps matches from running on into the next one.
                text = np.insert(np.maximum(part.hashes, np.uint64(1)), part.offsets[1:], np.uint64(0))
                order = suffix_array(text, deepest)
                found = match_suffixes(text, order, benchmark)
                at = _places(found.begin, found.end)
                window = np.repeat(np.arange(len(found.begin)), found.end - found.begin)
                starts = part.offsets + np.arange(n_docs + 1)
                doc = np.searchsorted(starts, order[at], "right") - 1
                best = np.zeros(n_docs, np.int64)
                np.maximum.at(best, doc, found.longest[at])
                # Windows that overlap or touch make one span.
                by = np.argsort(order[at])
                begin = order[at][by]
                reached = np.maximum.accumulate(begin + found.length[window][by])
                new = np.append(True, begin[1:] > reached[:-1])[:len(begin)]
                begin, stop = begin[new], reached[np.append(new[1:], True)[:len(new)]]
                owner = np.searchsorted(starts, begin, "right") - 1
                spans = pa.StructArray.from_arrays([pa.array(begin - starts[owner]), pa.array(stop - starts[owner])], ["start", "stop"])
                holder, item = _items_of_texts(found, doc, window, len(item_names))
                own = slice(part.first_row, part.first_row + n_docs)
                yield pa.RecordBatch.from_arrays(
                    [batch["_row"][own], batch["_id"][own], pa.array(np.diff(part.offsets), pa.int64()), _lists(owner, spans, n_docs),
                     _lists(holder, item_names.take(pa.array(item)), n_docs), pa.array(best)], names)
    return scan


def _blocks(benchmark: DataFrame, item_id: str, text: str, window: int) -> Iterator[Benchmark]:
    """The benchmark in blocks of bounded size."""
    names, items, held = [], [], 0
    for row in benchmark.select(F.col(item_id).cast("string").alias("i"), F.col(text).alias("t")).toLocalIterator():
        for part in hash_words(pa.array([row["t"]], pa.string()), ALPHANUMERIC):
            if len(part.hashes):
                names.append(row["i"])
                items.append(np.maximum(part.hashes, np.uint64(1)))
                held += len(part.hashes)
        if held >= BLOCK_WORDS:
            yield benchmark_block(names, items, window)
            names, items, held = [], [], 0
    if items:
        yield benchmark_block(names, items, window)


def hit_words(spans: str) -> Column:
    """How many words lie inside any of the spans."""
    start = F.struct(F.lit(0).cast("long").alias("hit"), F.lit(0).cast("long").alias("reached"))

    def add(seen: Column, span: Column) -> Column:
        fresh = F.greatest(F.lit(0), span["stop"] - F.greatest(span["start"], seen["reached"]))
        return F.struct((seen["hit"] + fresh).alias("hit"), F.greatest(span["stop"], seen["reached"]).alias("reached"))
    return F.aggregate(F.array_sort(spans), start, add, lambda seen: seen["hit"])


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id",
                            item_text: str = "text", window: int = 10, slice_bytes: int = 4 << 20) -> DataFrame:
    """Every place where ``window`` consecutive words of a benchmark item stand in a text.

    Words are runs of digits, letters A-Z of either case and characters beyond
    ASCII.  An item of fewer words is searched whole, one without words not at
    all; items with a null id are searched like others.  Returns for every row ``doc_id``, ``n_words``,
    ``spans`` (first word and word after the last of each stretch that such places
    cover), ``item_ids`` (the items found, as sorted distinct strings without null
    ids) and ``longest_match``, the most consecutive words of an item in the text.
    What is kept of a passage doesn't grow with the items that share it.  Null and
    empty texts have no words.  Repeated ids stay separate rows; other columns are
    ignored.
    """
    rows = docs.select(F.monotonically_increasing_id().alias("_row"), F.col(doc_id).alias("_id"), F.col(text).alias("_text"))
    schema = schema_with(rows, "n_words long, spans array<struct<start: long, stop: long>>, item_ids array<string>, longest_match long")
    blocks = _blocks(benchmark, item_id, item_text, window)
    first, second = next(blocks, benchmark_block([""], [np.empty(0, np.uint64)], window)), next(blocks, None)
    if second is None:
        result = rows.mapInArrow(_scan(docs.sparkSession.sparkContext.broadcast(first), slice_bytes), schema)
    else:  # rows must keep their numbers from pass to pass
        rows = checkpointed(rows)
        passes = [rows.mapInArrow(_scan(docs.sparkSession.sparkContext.broadcast(block), slice_bytes), schema)
                  for block in chain([first, second], blocks)]
        result = reduce(DataFrame.union, passes).groupBy("_row").agg(
            F.first("_id").alias("_id"), F.first("n_words").alias("n_words"),
            F.flatten(F.collect_list("spans")).alias("spans"),
            F.flatten(F.collect_list("item_ids")).alias("item_ids"), F.max("longest_match").alias("longest_match"))
    items = F.array_sort(F.array_distinct(F.array_compact("item_ids")))
    return result.select(F.col("_id").alias(doc_id), "n_words", "spans", items.alias("item_ids"), "longest_match")
