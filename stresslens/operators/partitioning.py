"""Partitioning helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin ``df`` over at least ``min_partitions`` parts (default: the cluster's cores)
    when it arrives in fewer, so that costly per-row work (parsing, regular expressions)
    runs on every core.

    A large table already arrives in many more parts than there are cores and is returned
    unchanged, so this adds a shuffle only for inputs small enough for it to be cheap.
    """
    want = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= want:
        return df
    return df.repartition(want)


def bounded_parts(df: DataFrame, most_rows: int = 250_000) -> DataFrame:
    """``df`` in parts of about ``most_rows`` at most, for jobs that hold a whole part in memory.

    Parts of files grow with the table, and a filter can leave some of them full and others
    empty.  A table whose parts are all small enough is returned unchanged.
    """
    parts = df.groupBy(F.spark_partition_id()).agg(F.count(F.lit(1)).alias("rows"))
    largest, rows = parts.agg(F.max("rows"), F.sum("rows")).first()
    if (largest or 0) <= most_rows:
        return df
    return df.repartition(max(-(-rows // most_rows), df.sparkSession.sparkContext.defaultParallelism))
