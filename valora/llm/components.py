"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valora.llm.common import checkpointed


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """``node`` and ``root`` (the smallest node it is connected with) of every linked node but the roots' own rows.

    Alternates the large-star and small-star steps of Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (2014): each round ties
    nodes closer to the smallest one near them, and nodes with very many links
    only meet partial minima and joins that Spark can split.
    """
    links = checkpointed(edges.where(F.col(a) != F.col(b))
                         .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).distinct())
    before = None
    while True:
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return links
        before = state
        both = links.union(links.select("root", "node")).toDF("x", "y")
        least = both.groupBy("x").agg(F.min("y").alias("m")).select("x", F.least("x", "m").alias("m"))
        large = checkpointed(both.where("y > x").join(least, "x").select(F.col("y").alias("node"), F.col("m").alias("root"))
                             .distinct())
        least = large.groupBy("node").agg(F.min("root").alias("m"))
        links = checkpointed(large.join(least, "node").where("root <> m").select(F.col("root").alias("node"), "m")
                             .union(least).toDF("node", "root").distinct())
