"""Connected components of a graph that is a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def connected_components(spark: SparkSession, links: DataFrame, where: str) -> DataFrame:
    """``node`` and ``component`` (its smallest node) of every node in ``links`` (``a``, ``b``).

    In every round each node joins its first neighbour in a random order, and what has
    joined becomes one node; the number of nodes falls by a constant factor.  Rounds are
    written under ``where``, so the plan stays short and lost executors cost no rounds.
    """

    def kept(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{where}/{name}")
        return spark.read.parquet(f"{where}/{name}")

    edges = kept(links.select("a", "b").filter("a <> b").distinct(), "links-0")
    labels = kept(edges.select(F.col("a").alias("node")).union(edges.select("b")).distinct()
                  .withColumn("label", F.col("node")), "labels-0")
    step = 0
    while not edges.isEmpty():
        rank = lambda c: F.struct(F.xxhash64(F.col(c), F.lit(step)).alias("order"), F.col(c).alias("id"))
        both = edges.union(edges.select("b", "a"))
        joined = both.groupBy(F.col("a").alias("label")).agg(F.min(rank("b")).alias("first")) \
            .select("label", F.least(rank("label"), "first")["id"].alias("into"))
        joined = kept(joined, f"joined-{step}")
        step += 1
        labels = kept(labels.join(joined, "label", "left")
                      .select("node", F.coalesce("into", "label").alias("label")), f"labels-{step}")
        edges = kept(edges.join(joined.select(F.col("label").alias("a"), F.col("into").alias("c")), "a")
                     .join(joined.select(F.col("label").alias("b"), F.col("into").alias("d")), "b")
                     .filter("c <> d").select(F.least("c", "d").alias("a"), F.greatest("c", "d").alias("b"))
                     .distinct(), f"links-{step}")
    names = labels.groupBy("label").agg(F.min("node").alias("component"))
    return labels.join(names, "label").select("node", "component")
