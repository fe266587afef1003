"""Shards of near-equal bytes by a histogram sort.

Rows get a sort key.  Exact bytes and rows below candidate boundaries are
counted across all partitions, and only the key ranges that a shard boundary
still has to cut, or that are too heavy for one task, are counted again with
finer boundaries.  Once every boundary is within the tolerance, one exchange
puts the rows in their places.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from valora.llm.common import checkpointed

KEY_BITS = 62
#: Bits of the key that equal groups share; the others tell the rows of a group apart.
GROUP_BITS = 36
FIRST_BITS, NEXT_BITS = 14, 6
_ROOM = KEY_BITS - FIRST_BITS


def _sort_key(group: Column, row: Column) -> Column:
    """Group hash, then row hash, then a few bits of the row's place that only matter for identical rows."""
    bits = KEY_BITS - GROUP_BITS
    rows = F.shiftleft(F.shiftrightunsigned(F.xxhash64(row), 64 - bits + 10), 10)
    place = F.shiftrightunsigned(F.xxhash64(F.monotonically_increasing_id()), 54)
    return (F.shiftleft(F.shiftrightunsigned(F.xxhash64(group), 64 - GROUP_BITS), bits)
            .bitwiseOR(rows).bitwiseOR(place))


def _count_ranges(keyed: DataFrame, ranges: list[tuple[int, int]], finer: int) -> list[tuple[int, int, int, int]]:
    """(start, bits, bytes, rows) of the filled ranges of ``finer`` more bits inside ``ranges`` (start, bits)."""
    found = []
    for bits in sorted({b for _, b in ranges}):
        rest = bits - finer if bits > finer else 0
        prefixes = [s >> bits for s, b in ranges if b == bits]
        inside = keyed if bits == KEY_BITS else keyed.where(F.shiftright("_key", bits).isin(prefixes))
        found += [(r["cell"] << rest, rest, r["b"], r["n"]) for r in inside.groupBy(F.shiftright("_key", rest).alias("cell"))
                  .agg(F.sum("_bytes").alias("b"), F.count(F.lit(1)).alias("n")).toLocalIterator()]
    return found


def find_boundaries(keyed: DataFrame, n_shards: int, n_pieces: int, tolerance: float) -> list[tuple[int, int, int]]:
    """Pieces (first key, shard, rows before it in its shard) from exact counts.

    Keeps at most 2**FIRST_BITS ranges and those that boundaries or heavy keys
    split further, so the driver's share does not grow with the rows.
    """
    ranges = sorted(_count_ranges(keyed, [(0, KEY_BITS)], FIRST_BITS))
    total = sum(r[2] for r in ranges)
    slack, heavy = tolerance * total / n_shards, max(1, total // n_pieces)
    while True:
        below, open_ranges = 0, []
        for start, bits, size, _ in ranges:
            cut = below * n_shards // total != (below + size) * n_shards // total
            if bits and (size > heavy or cut and size > slack):
                open_ranges.append((start, bits))
            below += size
        if not open_ranges:
            break
        closed = set(open_ranges)
        ranges = sorted([r for r in ranges if r[:2] not in closed] + _count_ranges(keyed, open_ranges, NEXT_BITS))
    pieces, below, filled, before, shard = [], 0, 0, 0, -1
    for start, _, size, rows in ranges:
        # A range belongs to the shard that holds its middle, so a boundary is at most half a range off.
        own = min(n_shards - 1, (2 * below + size) * n_shards // (2 * total))
        if own != shard or filled + size > heavy:
            before = 0 if own != shard else before
            pieces.append((start, own, before))
            shard, filled = own, 0
        below, filled, before = below + size, filled + size, before + rows
    return pieces


def shard_by_bytes(rows: DataFrame, size: Column, group: Column, row: Column, n_shards: int,
                   tolerance: float = 0.001) -> DataFrame:
    """Add ``shard`` and ``slot`` to every row so that shards hold near-equal bytes.

    ``size`` is a row's bytes (at least 1), ``group`` what should stay together
    (a boundary cuts a group only if no edge between groups is within
    ``tolerance`` of a shard's bytes), ``row`` tells the rows of a group apart.
    ``slot`` runs from 0 without gaps in each shard.  All of ``rows`` is written
    once to the checkpoint folder, so pass only the columns that shards should
    hold; columns named ``shard`` or ``slot`` are replaced.  Nulls in ``group``
    or ``row`` are values like others.  An empty frame stays empty.
    """
    columns = [c for c in rows.columns if c not in ("shard", "slot")]
    keyed = checkpointed(rows.select(*columns, size.cast("long").alias("_bytes"), _sort_key(group, row).alias("_key")))
    spark = rows.sparkSession
    per_shard = -(-4 * int(spark.conf.get("spark.sql.shuffle.partitions")) // n_shards)
    pieces = [] if keyed.isEmpty() else find_boundaries(keyed, n_shards, n_shards * per_shard, tolerance)

    # One row for each of the 2**FIRST_BITS cells: the piece that runs on into it and those that start in it.
    cells, at = [], 0
    for cell in range(2**FIRST_BITS if pieces else 0):
        begin = at
        while at < len(pieces) and pieces[at][0] >> _ROOM == cell:
            at += 1
        cells.append((cell, [(-1, *pieces[max(0, begin - 1)][1:], max(0, begin - 1))]
                      + [(*p, begin + k) for k, p in enumerate(pieces[begin:at])]))
    piece = T.StructType([T.StructField(n, T.LongType()) for n in ("start", "shard", "before", "piece")])
    lookup = spark.createDataFrame(cells, T.StructType([T.StructField("_cell", T.LongType()), T.StructField("_starts", T.ArrayType(piece))]))
    placed = (keyed.withColumn("_cell", F.shiftright("_key", _ROOM)).join(F.broadcast(lookup), "_cell")
              .withColumn("_piece", F.element_at(F.filter("_starts", lambda p: p["start"] <= F.col("_key")), -1)))
    place = F.row_number().over(Window.partitionBy("_piece.piece").orderBy("_key"))
    return placed.select(*columns, F.col("_piece.shard").cast("int").alias("shard"), (F.col("_piece.before") + place - 1).alias("slot"))
