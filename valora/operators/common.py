"""Generic keyed-table operators: size-checked broadcast, last-wins merge,
dense id allocation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Largest parameter table that is shipped whole to every executor.
BROADCAST_ROW_LIMIT = 100_000


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Hint a broadcast only after checking that ``df`` has at most ``limit`` rows.

    Mapping tables (curve settings, mortality bases) are small by nature, but
    their size is not promised; above the limit the join is left to the planner
    (sort-merge or adaptive broadcast).
    """
    n = df.limit(limit + 1).count()
    return F.broadcast(df) if n <= limit else df


def spread(df: DataFrame, *by: str) -> DataFrame:
    """Bring rows that are equal in ``by`` together before they are grouped.

    Worth it where grouping within a task first would merge few rows but hold
    them all.  The number of parts is fixed: well compressed rows would
    otherwise be put together into parts that are too large to group in memory."""
    spark = df.sparkSession
    n = max(spark.sparkContext.defaultParallelism * 2, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return df.repartition(n, *by)


def last_wins(df: DataFrame, keys: list[str], order: list[str], payload: list[str]) -> DataFrame:
    """One row per key: the row with the greatest ``order`` tuple.

    Expressed as ``max(struct(order..., payload...))``, which Spark aggregates
    partially before the shuffle, so a hot key costs one row per map task.
    """
    w = F.max(F.struct(*[F.col(c) for c in order + payload])).alias("_w")
    return df.groupBy(*keys).agg(w).select(*keys, *[F.col(f"_w.{c}").alias(c) for c in order + payload])


def upsert(target: DataFrame, batch: DataFrame, keys: list[str]) -> DataFrame:
    """Keyed merge: batch rows replace target rows with equal keys (all
    non-key columns, NULLs included); other target rows stay.  Merging the
    same batch twice gives the same table."""
    cols = target.columns
    kept = target.join(batch.select(*keys), on=keys, how="left_anti")
    return kept.unionByName(batch.select(*cols))


def dense_ids(df: DataFrame, order: list[str], first_id: Column, id_col: str = "projection_id",
              partitions: int | None = None) -> DataFrame:
    """Number the rows of ``df`` ``first_id, first_id + 1, ...`` in ``order``.

    A global ``row_number`` would pull every row into one task.  Instead the
    rows are range-partitioned on ``order`` and checkpointed (so partition
    membership is fixed), each partition numbers its rows locally, and a
    running sum over the per-partition counts (one row per partition) gives
    each partition its offset.  ``first_id`` may be a scalar subquery column.
    """
    n_parts = partitions or max(1, df.sparkSession.sparkContext.defaultParallelism)
    ranged = (df.repartitionByRange(n_parts, *[F.col(c).asc_nulls_first() for c in order])
              .withColumn("_part", F.spark_partition_id())
              .checkpoint(eager=True))
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"))
    local = F.row_number().over(Window.partitionBy("_part").orderBy(*order))
    numbered = (ranged.withColumn("_local", local)
                .join(F.broadcast(offsets), "_part")
                .withColumn(id_col, (first_id + F.coalesce(F.col("_off"), F.lit(0)) + F.col("_local") - 1)
                            .cast("bigint")))
    return numbered.drop("_part", "_local", "_off")
