"""Filters, conditional counts, group means, frequencies and whole-row arg-max.

Every aggregate here is decomposable (count, sum, avg, min_by, max_by), so Spark combines
rows inside each task before any shuffle and a hot group costs one partial row per task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def cohort(df: DataFrame, *predicates: Column) -> DataFrame:
    """Rows passing every predicate; a NULL predicate drops the row."""
    out = df
    for p in predicates:
        out = out.filter(p)
    return out


def count_where(df: DataFrame, predicates: Mapping[str, Column]) -> DataFrame:
    """One row with one count per named predicate, in a single pass."""
    return df.agg(*[F.count_if(F.coalesce(p, F.lit(False))).cast("bigint").alias(n) for n, p in predicates.items()])


def mean_where(df: DataFrame, value: str | Column, predicates: Mapping[str, Column]) -> DataFrame:
    """One row with the mean of ``value`` over the rows passing each named predicate."""
    v = F.col(value) if isinstance(value, str) else value
    return df.agg(*[F.avg(F.when(p, v)).alias(n) for n, p in predicates.items()])


def group_mean(df: DataFrame, keys: Sequence[str | Column], value: str | Column,
               mean_name: str = "mean", count_name: str | None = None) -> DataFrame:
    """Mean of ``value`` per group (NULL keys form a group), with an optional row count."""
    v = F.col(value) if isinstance(value, str) else value
    aggs = []
    if count_name:
        aggs.append(F.count(F.lit(1)).alias(count_name))
    aggs.append(F.avg(v).alias(mean_name))
    return df.groupBy(*keys).agg(*aggs)


def frequencies(df: DataFrame, keys: Sequence[str | Column], count_name: str = "count") -> DataFrame:
    """Rows per distinct key combination (NULL is a value of its own)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name))


def arg_max(df: DataFrame, by: Sequence[str | Column], columns: Sequence[str] | None = None) -> DataFrame:
    """The whole row with the greatest ``by`` tuple; no row on empty input.

    Put a unique column last in ``by`` to make ties deterministic (the later row wins).
    """
    cols = list(columns or df.columns)
    best = df.agg(F.max_by(F.struct(*cols), F.struct(*by)).alias("_best"))
    return best.filter(F.col("_best").isNotNull()).select("_best.*")


def arg_min(df: DataFrame, by: Sequence[str | Column], columns: Sequence[str] | None = None) -> DataFrame:
    """The whole row with the smallest ``by`` tuple; no row on empty input."""
    cols = list(columns or df.columns)
    best = df.agg(F.min_by(F.struct(*cols), F.struct(*by)).alias("_best"))
    return best.filter(F.col("_best").isNotNull()).select("_best.*")
