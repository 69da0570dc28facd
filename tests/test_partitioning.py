"""Parts that a job holds in memory stay small however large or uneven the table is."""

from __future__ import annotations

from pyspark.sql import functions as F

from stresslens.operators.partitioning import bounded_parts


def test_full_parts_are_divided(spark):
    """Made-up rows of which a filter leaves two full parts and ten empty ones."""
    rows = spark.range(0, 12_000, numPartitions=12).filter("id < 2000")
    parts = bounded_parts(rows, most_rows=300)
    sizes = parts.groupBy(F.spark_partition_id()).count().agg(F.max("count"), F.sum("count")).first()
    assert sizes[0] <= 330 and sizes[1] == 2000
    assert bounded_parts(rows, most_rows=1000) is rows
    assert bounded_parts(rows.filter("id < 0")).count() == 0
