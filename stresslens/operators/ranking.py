"""Sorting, top-k, repeatable samples and global row numbering.

Top-k and head are ``orderBy().limit(k)``, which Spark runs as a bounded top-k in every
task followed by a merge of k rows per task: no full sort, no shuffle of the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F



def head(df: DataFrame, n: int, order: Sequence[str | Column]) -> DataFrame:
    """The first ``n`` rows in ``order``."""
    return df.orderBy(*order).limit(n)


def top_k(df: DataFrame, k: int, order: Sequence[str | Column], rank_name: str | None = "rank") -> DataFrame:
    """The first ``k`` rows in ``order``, numbered 1..k in that order when ``rank_name`` is given."""
    top = df.orderBy(*order).limit(k)
    if rank_name is None:
        return top
    # The window runs over at most k rows.
    return top.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def sample_n(df: DataFrame, n: int, seed: int, key: Sequence[str | Column]) -> DataFrame:
    """Up to ``n`` rows without replacement, the same rows for the same seed and input.

    Rows are ranked by a seeded 64-bit hash of ``key`` and the lowest ``n`` kept, so every
    row can be drawn, the result does not depend on partitioning, and the cost is a
    bounded top-n per task.
    """
    h = F.xxhash64(F.lit(seed), *[F.col(k) if isinstance(k, str) else k for k in key])
    return df.withColumn("_draw", h).orderBy("_draw").limit(n).drop("_draw")


def number_rows(df: DataFrame, order: Sequence[str | Column], name: str = "position",
                partitions: int | None = None) -> DataFrame:
    """Number all rows 1..n in ``order`` without funnelling them through one task.

    The rows are range-partitioned and sorted (balanced even when one order key is hot, as
    long as ``order`` ends in a unique column), written to the checkpoint folder so both
    passes see the same partitions, then each row gets the count of rows in earlier
    partitions plus its place in its own partition.  Only one row per partition goes into
    the small offsets table.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = df.repartitionByRange(n, *order).sortWithinPartitions(*order).checkpoint(eager=True)
    tagged = ordered.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_local", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("bigint"), 33)
    )
    sizes = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_before"),
    )
    # One row per partition: bounded by ``n``, so broadcasting it is safe.
    numbered = tagged.join(F.broadcast(offsets), "_pid", "left")
    pos = (F.coalesce(F.col("_before"), F.lit(0)) + F.col("_local") + F.lit(1)).cast("bigint")
    return numbered.select(pos.alias(name), *[F.col(c) for c in df.columns])
