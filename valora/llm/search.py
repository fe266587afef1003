"""Exact nearest neighbours by inner product over integer vectors.

Vectors are packed into matrices: tiles of candidates and blocks of queries.
Every block meets every tile in some task.  A task keeps only the best
candidates of each query over all its tiles, and a candidate goes further only
if it can still be among them.  The tasks' short lists are merged in a tree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from valora.llm.common import checkpointed

TILE_ROWS = 4096
#: Queries whose scores over a tile are held at once.
QUERY_ROWS = 512
#: Lists of a query that one merging step takes together.
FAN_IN = 32
_TILE = "_dim int, _ids binary, _rows binary, _values binary"


def _smallest(values: np.ndarray) -> np.ndarray:
    """``values`` in the shortest integers of 2, 4 or 8 bytes that hold them all."""
    low, high = int(values.min(initial=0)), int(values.max(initial=0))
    return values.astype(next(t for t in (np.int16, np.int32, np.int64) if np.iinfo(t).min <= low and high <= np.iinfo(t).max))


class _Tiles:
    """Collects vectors, gives out matrices of at most TILE_ROWS vectors of the same length, ordered by id."""

    def __init__(self):
        self.held: dict[int, list[tuple[np.ndarray, ...]]] = {}

    def tile(self, dim: int) -> pa.RecordBatch:
        ids, rows, values = (np.concatenate(x) for x in zip(*self.held.pop(dim)))
        order = np.lexsort((rows, ids))
        return pa.RecordBatch.from_arrays(
            [pa.array([dim], pa.int32()), *(pa.array([x[order].tobytes()], pa.binary()) for x in (ids, rows, _smallest(values)))],
            ["_dim", "_ids", "_rows", "_values"])

    def add(self, dim: int, *arrays: np.ndarray) -> Iterator[pa.RecordBatch]:
        for begin in range(0, len(arrays[0]), TILE_ROWS):
            piece = tuple(a[begin:begin + TILE_ROWS] for a in arrays)
            if dim in self.held and sum(len(x[0]) for x in self.held[dim]) + len(piece[0]) > TILE_ROWS:
                yield self.tile(dim)
            self.held.setdefault(dim, []).append(piece)

    def rest(self) -> Iterator[pa.RecordBatch]:
        for dim in list(self.held):
            yield self.tile(dim)


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    tiles = _Tiles()
    for batch in batches:
        dims = batch["_dim"].to_numpy()
        for dim in np.unique(dims).tolist():
            part = batch.filter(pa.array(dims == dim))
            yield from tiles.add(dim, part["_vec"].to_numpy(), part["_row"].to_numpy(), part["_vector"].flatten().to_numpy().reshape(-1, dim))
    yield from tiles.rest()


def _unpack(batch: pa.RecordBatch, at: int, names: tuple[str, str, str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, row numbers and vectors of the matrix in row ``at``."""
    ids, rows, values = (batch[c][at].as_buffer() for c in names)
    ids, rows, size = np.frombuffer(ids, np.int64), np.frombuffer(rows, np.int64), len(values)
    return ids, rows, np.frombuffer(values, f"i{size // (len(ids) * batch['_dim'][at].as_py())}").reshape(len(ids), -1)


def _pick_queries(query_every: int):
    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Blocks of the vectors whose ids are divisible by ``query_every``, from tiles of all."""
        blocks = _Tiles()
        for batch in batches:
            for at, dim in enumerate(batch["_dim"].to_pylist()):
                ids, rows, values = _unpack(batch, at, ("_ids", "_rows", "_values"))
                own = ids % query_every == 0
                yield from blocks.add(dim, ids[own], rows[own], values[own].astype(np.int64))
        yield from blocks.rest()
    return pick


def exact_type(queries: np.ndarray, tile: np.ndarray) -> type:
    """The fastest number type in which all partial sums of the inner products are exact."""
    longest = np.prod([np.sqrt(np.square(x.astype(float)).sum(axis=1).max(initial=1)) for x in (queries, tile)])
    return np.float32 if longest < 2**23 else np.float64 if longest < 2**52 else np.int64


class Best:
    """The ``k`` best candidates so far of each query of a block; equal scores go to the smaller id, then row."""

    def __init__(self, n: int, k: int):
        self.k, self.found = k, tuple(np.empty(0, np.int64) for _ in range(4))  # query, score, id, row
        self.least = np.full(n, np.iinfo(np.int64).min)  # what a candidate must score to be looked at

    def add(self, queries: np.ndarray, query_rows: np.ndarray, tile: np.ndarray, ids: np.ndarray, rows: np.ndarray) -> None:
        """Look at all products of the block's queries and a tile but those of a row with itself."""
        kind, n, order = exact_type(queries, tile), len(tile), np.argsort(rows)
        right, lowest = tile.astype(kind).T, np.iinfo(np.int64).min if kind is np.int64 else -np.inf
        own = np.minimum(np.searchsorted(rows[order], query_rows), n - 1)
        mine = rows[order][own] == query_rows
        more = [self.found]
        for begin in range(0, len(queries), QUERY_ROWS):
            part = slice(begin, begin + QUERY_ROWS)
            scores = queries[part].astype(kind) @ right
            itself = np.flatnonzero(mine[part])
            scores[itself, order[own[part][itself]]] = lowest
            least = self.least[part]
            if n > self.k and (least == np.iinfo(np.int64).min).any():
                least = np.partition(scores, n - self.k, axis=1)[:, n - self.k]
            query, at = np.nonzero(scores >= least.astype(kind)[:, None])
            score = scores[query, at]
            fits = score > lowest
            query, at = query[fits], at[fits]
            more.append((query + begin, score[fits].astype(np.int64), ids[at], rows[at]))
        query, score, found, row = (np.concatenate(x) for x in zip(*more))
        by = np.lexsort((row, found, ~score, query))
        query = query[by]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        by, query, place = by[place < self.k], query[place < self.k], place[place < self.k]
        self.found = query, score[by], found[by], row[by]
        full = place == self.k - 1
        self.least[query[full]] = self.found[1][full]


def _search(k: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The best candidates of each query in all tiles of this task."""
        blocks: dict[tuple, tuple[np.ndarray, np.ndarray, Best]] = {}
        shard = 0
        for batch in batches:
            for at, (dim, shard) in enumerate(zip(batch["_dim"].to_pylist(), batch["_list"].to_pylist())):
                query_ids, query_rows, queries = _unpack(batch, at, ("_query_ids", "_query_rows", "_query_values"))
                key = dim, int(query_rows[0])
                if key not in blocks:
                    blocks[key] = query_ids.copy(), query_rows.copy(), Best(len(queries), k)
                ids, rows, tile = _unpack(batch, at, ("_ids", "_rows", "_values"))
                blocks[key][2].add(queries, query_rows, tile, ids, rows)
        for query_ids, query_rows, best in blocks.values():
            query, score, ids, rows = best.found
            yield pa.RecordBatch.from_arrays(
                [pa.array(x) for x in (query_rows[query], query_ids[query], ids, rows, score, np.full(len(query), shard, np.int64))],
                ["_query", "query_id", "vec_id", "_row", "score", "_list"])
    return search


def top_inner_products(vectors: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding", query_every: int = 100,
                       k: int = 10, scale: int = 1024) -> DataFrame:
    """The ``k`` rows with the highest inner product for each query row.

    Components become ``floor(scale * x)``.  Queries are the rows whose id is
    divisible by ``query_every``; candidates are all rows but the query's own.
    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; equal scores
    go to the smaller id.  Rows with a null id, and vectors that are null, empty
    or hold null or non-finite components, take no part; vectors only meet
    others of their length.  Repeated ids are separate rows, so a repeated query
    has a list for each of its rows.  Other columns are ignored.
    """
    x = F.transform(embedding, lambda v: v.cast("double"))
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    usable = (vectors.where(F.col(vec_id).isNotNull() & (F.size(embedding) > 0) & F.coalesce(finite, F.lit(False)))
              .select(F.col(vec_id).cast("long").alias("_vec"), F.monotonically_increasing_id().alias("_row"), F.size(embedding).alias("_dim"),
                      F.transform(x, lambda v: F.floor(v * scale)).alias("_vector")))
    packed = checkpointed(usable.mapInArrow(_pack, _TILE))
    # Each list costs k rows a query, so there are only as many as keep all cores busy.
    spark = vectors.sparkSession
    spread = max(1, min(int(spark.conf.get("spark.sql.shuffle.partitions")), 4 * spark.sparkContext.defaultParallelism))
    blocks = (packed.mapInArrow(_pick_queries(query_every), _TILE).toDF("_dim", "_query_ids", "_query_rows", "_query_values")
              .withColumn("_list", F.explode(F.sequence(F.lit(0), F.lit(spread - 1)))))
    tiles = packed.withColumn("_list", F.pmod(F.xxhash64("_rows"), F.lit(spread)).cast("int"))
    lists = (tiles.join(blocks, ["_dim", "_list"])
             .mapInArrow(_search(k), "_query long, query_id long, vec_id long, _row long, score long, _list long"))
    while True:
        best = Window.partitionBy("_query", "_list").orderBy(F.desc("score"), "vec_id", "_row")
        spread = -(-spread // FAN_IN)
        lists = lists.withColumn("_list", F.floor(F.col("_list") / FAN_IN)).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
        if spread == 1:
            return lists.select("query_id", "rank", "vec_id", "score")
