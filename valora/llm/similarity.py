"""Similarity join of whole texts on the Jaccard similarity of their word shingles.

Texts with equal shingle sets are one set from the start.  Two other sets can
only be similar if each has few shingles that the other lacks, so a set with
more shingles of its own than that has no partner at all and leaves early.  The
others are looked up by their rarest shingles: in any order of all
shingles, similar sets meet within the first few, and with rare ones first, a
passage that many texts share does not bring them together.  Sets that meet form
clusters, clusters are cut into size-banded tiles of bounded rows, and pairs of
tiles are compared: hashed bitmaps first, whose differing bits bound the overlap
from above, then the sorted shingles.

Shingles take more room than the text that they come from, so texts are kept and
moved, and each step makes the shingles anew.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from valora.llm.common import checkpointed, sorted_groups
from valora.llm.components import connected_components
from valora.llm.words import hash_words, mix
from valora.operators.common import broadcast_if_small
from valora.session import checkpoint_root

#: Shingles that are counted first, as a multiple of those that similar sets may lack.
#: A set with more unique shingles among them than it may lack in all is done; more would find more of these sets.
FIRST_COUNTED = 1.5
BITMAP_WORDS = 16
#: Lists of at most so many rows (16 to 24 bytes each) are sent to every executor.
LIST_ROWS = 1_000_000
#: Counters that tell rare shingles from frequent ones, and the parts in which they are added up.
BUCKETS, SLICES = 1 << 20, 64
#: Shingles that are counted exactly to find the rarest, as a multiple of those that similar sets may lack.
COUNTED_AGAIN = 2.5
#: Rows of a tile; a task compares two tiles at a time.
TILE_ROWS = 128


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of every text; shorter texts are one shingle, empty ones none."""
    for words in hash_words(texts):
        h = words.hashes
        for begin, end in zip(words.offsets[:-1], words.offsets[1:]):
            n = max(1, end - begin - width + 1) if end > begin else 0
            s = np.full(n, min(width, end - begin), np.uint64)
            for k in range(min(width, end - begin)):
                s = mix(s * np.uint64(0x9E3779B97F4A7C15) + h[begin + k:begin + k + n])
            yield np.unique(s)


def set_key(shingles: np.ndarray) -> int:
    """A signed 64-bit name of the set."""
    return int(mix(mix(shingles).sum(keepdims=True, dtype=np.uint64) + np.uint64(len(shingles))).view(np.int64)[0])


def _long_lists(arrays: list[np.ndarray]) -> pa.ListArray:
    offsets = np.cumsum([0, *map(len, arrays)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([*arrays, np.empty(0, np.uint64)]).view(np.int64)))


def _profiles(width: int):
    def profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, names = [], []
            for shingles in shingle_sets(batch["_text"], width):
                sizes.append(len(shingles))
                names.append(set_key(shingles) if len(shingles) else None)
            yield pa.RecordBatch.from_arrays([batch["_id"], batch["_hash"], pa.array(sizes, pa.int64()), pa.array(names, pa.int64())],
                                             ["_id", "_hash", "n_shingles", "_set"])
    return profiles


def _first_counted(width: int, percent: int):
    last = np.uint64(min(2**64 - 1, int(min(1.0, FIRST_COUNTED * (100 - percent) / 100) * 2**64)))

    def first_counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each set's shingles up to ``last``, once a task."""
        seen: set[int] = set()
        for batch in batches:
            names, values = [], []
            for shingles in shingle_sets(batch["_text"], width):
                if len(shingles) and (name := set_key(shingles)) not in seen:
                    seen.add(name)
                    names.append(name)
                    values.append(shingles[:np.searchsorted(shingles, last, "right")])
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.int64()), _long_lists(values)], ["_set", "_counted"])
    return first_counted


def link_tile(names: np.ndarray, sides: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect all similar sets of two tiles (side 0 and 1) or of one tile (side 0 alone).

    Pairs that earlier links already connect are not compared again.
    """
    order = np.argsort([len(s) for s in sets], kind="stable")
    names, sides, sets = names[order], sides[order], [sets[i] for i in order]
    sizes = np.array([len(s) for s in sets])
    bitmaps = np.zeros((len(sets), BITMAP_WORDS * 64), np.uint8)
    for row, s in zip(bitmaps, sets):
        row[:] = np.bincount((s >> np.uint64(7)).astype(np.int64) % len(row), minlength=len(row)) & 1
    bitmaps = np.packbits(bitmaps, axis=1).view(np.uint64)
    two, group, links = bool(sides.any()), np.arange(len(sets)), []
    for i in range(len(sets) - 1):
        last = int(np.searchsorted(sizes, sizes[i] * 100 // percent, "right"))
        rest = np.arange(i + 1, last)
        rest = rest[(group[rest] != group[i]) & ((sides[rest] != sides[i]) | (not two))]
        # Every shingle of one set alone flips one bit, so the differing bits are at most the differing shingles.
        both = sizes[rest] + sizes[i]
        common = (both - np.bitwise_count(bitmaps[rest] ^ bitmaps[i]).sum(axis=1, dtype=np.int64)) // 2
        for j in rest[common * (100 + percent) >= percent * both].tolist():
            if group[j] == group[i]:
                continue
            at = np.minimum(np.searchsorted(sets[j], sets[i]), len(sets[j]) - 1)
            shared = int((sets[j][at] == sets[i]).sum())
            if 100 * shared >= percent * (sizes[i] + sizes[j] - shared):
                links.append((int(names[i]), int(names[j])))
                group[group == group[j]] = group[i]
    return links


def _tile_links(width: int, percent: int):
    def tile_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in sorted_groups(batches, "_tiles"):
            sets = list(shingle_sets(rows["_text"], width))
            links = link_tile(rows["_set"].to_numpy(), rows["_side"].to_numpy(), sets, percent)
            if links:
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*links)], ["a", "b"])
    return tile_links


def _tile_pairs(members: DataFrame, percent: int) -> DataFrame:
    """A row for each member and pair of tiles it is in: ``_set``, ``_tiles`` and ``_side``.

    A cluster that fits a tile is one tile.  Larger ones are cut by bands of
    sizes that only meet their neighbours, and then by hash.
    """
    step = 1.001 * float(np.log(100 / percent)) or 1e-9  # a little wider than the largest ratio of similar sizes
    counts = members.groupBy("_cluster").agg(F.count(F.lit(1)).alias("_all"))
    members = members.join(counts, "_cluster").withColumn(
        "_band", F.when(F.col("_all") <= TILE_ROWS, 0).otherwise(F.floor(F.log(F.col("n_shingles").cast("double")) / step)))
    members = checkpointed(members)
    bands = members.groupBy("_cluster", "_band").agg(F.ceil(F.count(F.lit(1)) / TILE_ROWS).alias("_cuts"))
    near = bands.alias("x").join(bands.alias("y"), (F.col("x._cluster") == F.col("y._cluster"))
                                 & (F.abs(F.col("x._band") - F.col("y._band")) <= 1))
    near = near.groupBy("x._cluster", "x._band").agg(
        F.max("x._cuts").alias("_cuts"), F.collect_list(F.struct("y._band", "y._cuts")).alias("_near"))
    rows = members.join(near, ["_cluster", "_band"])
    own = F.pmod(F.xxhash64("_set"), F.col("_cuts"))
    rows = rows.withColumn("_own", own).withColumn("_other", F.explode("_near")).withColumn(
        "_cut", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_other._cuts") - 1)))
    mine, other = (F.array(F.col(b).cast("long"), F.col(c)) for b, c in (("_band", "_own"), ("_other._band", "_cut")))
    return rows.select("_set", F.when(mine <= other, 0).otherwise(1).alias("_side"),
                       F.xxhash64("_cluster", F.least(mine, other), F.greatest(mine, other)).alias("_tiles"))


def _may_lack(percent: int) -> Column:
    """Shingles that a set may have and a similar one lack."""
    return F.floor(F.col("n_shingles") * (100 - percent) / 100)


def _without_loners(sets: DataFrame, shingles: DataFrame, percent: int) -> DataFrame:
    """The rows of ``sets`` but those with too many shingles of their own to be similar to any other set.

    ``shingles`` has for each ``_set`` a list of shingles, ``_counted``.  It may be
    a part of them: a set with too many unique ones in a part has too many in all.
    """
    owners = (shingles.select("_set", F.explode("_counted").alias("_shingle")).groupBy("_shingle")
              .agg(F.min("_set").alias("_set"), F.max("_set").alias("_last")).where("_set = _last"))
    own = owners.groupBy("_set").agg(F.count(F.lit(1)).alias("_own"))
    return sets.join(own, "_set", "left").where(F.coalesce("_own", F.lit(0)) <= _may_lack(percent)).drop("_own")


def _slices(counts: np.ndarray, numbers: range) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(numbers, pa.int32()), pa.array([x.tobytes() for x in np.split(counts, len(numbers))])],
                                      ["_slice", "_counts"])


def _count_shingles(width: int):
    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A task's number of shingles in each bucket, in slices."""
        counts = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for shingles in shingle_sets(batch["_text"], width):
                np.add.at(counts, _buckets(shingles), 1)
        yield _slices(counts, range(SLICES))
    return count_shingles


def _add_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in sorted_groups(batches, "_slice"):
        number = rows["_slice"][0].as_py()
        yield _slices(sum(np.frombuffer(x.as_py(), np.int64) for x in rows["_counts"]), range(number, number + 1))


def _buckets(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - BUCKETS.bit_length() + 1)).astype(np.int64)


def _seldom_buckets(texts: DataFrame, width: int, share: float) -> np.ndarray:
    """Which buckets of shingles hold the fewest, together at most ``share`` of all."""
    slices = (texts.select("_text").mapInArrow(_count_shingles(width), "_slice int, _counts binary")
              .repartition("_slice").sortWithinPartitions("_slice").mapInArrow(_add_slices, "_slice int, _counts binary"))
    counts = np.zeros((SLICES, BUCKETS // SLICES), np.int64)
    for row in slices.collect():
        counts[row._slice] = np.frombuffer(row._counts, np.int64)
    counts = counts.ravel()
    order = np.argsort(counts, kind="stable")
    seldom = np.zeros(BUCKETS, bool)
    seldom[order[np.cumsum(counts[order]) <= share * counts.sum()]] = True
    return seldom


def _rarest(texts: DataFrame, width: int, percent: int) -> DataFrame:
    """``_set`` and ``_key``, the shingles of which similar sets have at least one in common.

    With all shingles in one order, two similar sets meet within the first ones,
    one more than a set may lack.  Any order is right; with rare shingles first, few
    other sets meet.  Here shingles of seldom buckets come first, by the number of sets
    that have them, and then the others by their hash.  So only the first kind is moved
    to be counted, and a set's unique shingles among them take places but meet nothing.
    """
    seldom = _seldom_buckets(texts, width, COUNTED_AGAIN * (100 - percent) / 100)

    def firsts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first, others, places = [], [], []
            for own in shingle_sets(batch["_text"], width):
                rare = seldom[_buckets(own)]
                places.append(len(own) * (100 - percent) // 100 + 1)
                first.append(own[rare])
                others.append(own[~rare][:max(0, places[-1] - int(rare.sum()))])
            yield pa.RecordBatch.from_arrays([batch["_set"], _long_lists(first), _long_lists(others), pa.array(places, pa.int32())],
                                             ["_set", "_rare", "_others", "_places"])
    chosen = checkpointed(texts.select("_set", "_text").mapInArrow(firsts, "_set long, _rare array<long>, _others array<long>, _places int"))
    rows = chosen.select("_set", F.explode("_rare").alias("_key"))
    shared = rows.groupBy("_key").agg(F.count(F.lit(1)).alias("_sets")).where("_sets > 1")
    ordered = rows.join(shared, "_key").groupBy("_set").agg(F.sort_array(F.collect_set(F.struct("_sets", "_key"))).alias("_shared"))
    room = chosen.select("_set", (F.col("_places") - F.size("_rare")).alias("_room"))
    counted = (ordered.join(room, "_set").withColumn("_left", F.col("_room") + F.size("_shared")).where("_left > 0")
               .select("_set", F.explode(F.slice("_shared", F.lit(1), F.col("_left"))).alias("_first")).select("_set", "_first._key"))
    return counted.unionByName(chosen.select("_set", F.explode("_others").alias("_key")))


def _written(df: DataFrame) -> DataFrame:
    """``df`` from a new table in the shared checkpoint folder, which unlike a checkpoint is compressed."""
    path = f"{checkpoint_root(df.sparkSession)}/similar-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.parquet(path)


def link_similar_texts(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", width: int = 5,
                       percent: int = 80) -> DataFrame:
    """Link texts whose shingle sets have a Jaccard similarity of at least ``percent`` / 100.

    Returns for every row ``doc_id``, ``n_shingles`` (distinct shingles of
    ``width`` words; a shorter text is one shingle) and ``component_id``, the
    smallest ``doc_id`` that links lead to.  Texts without words (null, empty
    or blank) have no shingles and are linked with nothing.  Rows with a null
    id take part and get the smallest id of their component, null if it has
    none; repeated rows and ids stay separate rows.  Other columns are ignored.

    Sets are told apart by 64-bit hashes.  ``docs`` is read three times and
    must give the same rows each time.
    """
    docs = docs.select(F.col(doc_id).alias("_id"), F.col(text).alias("_text"), F.xxhash64(text).alias("_hash"))
    id_type = docs.schema["_id"].dataType.simpleString()
    sets = checkpointed(docs.mapInArrow(_profiles(width), f"_id {id_type}, _hash long, n_shingles long, _set long"))
    counted = docs.select("_text").mapInArrow(_first_counted(width, percent), "_set long, _counted array<long>")

    distinct = sets.where("_set is not null").groupBy("_set").agg(F.min(F.struct("_hash", "_id")).alias("_row"), F.max("n_shingles").alias("n_shingles"))
    partners = checkpointed(_without_loners(distinct, counted, percent))
    # Texts are large and the lists that they meet are short: these move if their size allows.
    wanted = broadcast_if_small(partners.select("_set", F.col("_row._hash").alias("_hash"), F.col("_row._id").alias("_own")), LIST_ROWS)
    texts = _written(docs.join(wanted, (docs["_hash"] == wanted["_hash"]) & docs["_id"].eqNullSafe(wanted["_own"])).select("_set", "_text"))
    looked_up = checkpointed(_rarest(texts, width, percent))
    firsts = looked_up.groupBy("_key").agg(F.min("_set").alias("_first"), F.max("_set").alias("_last")).where("_first < _last")
    met = looked_up.join(firsts.drop("_last"), "_key").where("_set <> _first").select("_set", "_first").distinct()
    clusters = connected_components(met, "_set", "_first")
    clusters = clusters.union(clusters.select("root", "root").distinct()).toDF("_set", "_cluster")
    members = checkpointed(clusters.join(partners, "_set"))
    tiles = checkpointed(_tile_pairs(members.select("_set", "_cluster", "n_shingles"), percent))
    # Rows that repeat with their id bring their text more than once.
    tiles = texts.join(broadcast_if_small(tiles, LIST_ROWS), "_set").repartition("_tiles").dropDuplicates(["_tiles", "_side", "_set"])
    links = tiles.sortWithinPartitions("_tiles").mapInArrow(_tile_links(width, percent), "a long, b long")

    roots = connected_components(links, "a", "b")
    smallest = sets.where("_set is not null").groupBy("_set").agg(F.min("_id").alias("_least"))
    rooted = checkpointed(smallest.join(roots, smallest["_set"] == roots["node"], "left")
                          .select("_set", "_least", F.coalesce("root", "_set").alias("_root")))
    least = rooted.groupBy("_root").agg(F.min("_least").alias("component_id"))
    rooted = checkpointed(rooted.join(least, "_root").select("_set", "component_id"))
    return sets.join(rooted, "_set", "left").select(
        F.col("_id").alias(doc_id), "n_shingles", F.when(F.col("_set").isNull(), F.col("_id")).otherwise(F.col("component_id")).alias("component_id"))
