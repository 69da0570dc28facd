"""Column profiling: shape, types, summary statistics, histograms and duplicates.

Statistics and histograms start from value counts: one pass counts every distinct value of
every column with partial aggregation, and the rest works on those few rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from stresslens.operators.reshape import stack_measures

QUARTILES = (0.25, 0.5, 0.75)
QUARTILE_NAMES = ("q25", "q50", "q75")
# Size of a quantile sketch: its ranks are off by less than 0.4% of the count in 99 of 100 cases
SKETCH_K = 800


def shape(df: DataFrame) -> DataFrame:
    """One row: row count, column count and column names."""
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        "row_count",
        F.lit(len(df.columns)).cast("int").alias("column_count"),
        F.array(*[F.lit(c) for c in df.columns]).alias("column_names"),
    )


def info(df: DataFrame) -> DataFrame:
    """One row per column: name, position, Spark SQL type and non-NULL count."""
    wide = df.agg(*[F.count(F.col(c)).alias(f"n{i}") for i, c in enumerate(df.columns)])
    types = dict(df.dtypes)
    return stack_measures(wide, {
        c: {"position": F.lit(i).cast("int"), "data_type": F.lit(types[c].lower()), "non_null_count": f"n{i}"}
        for i, c in enumerate(df.columns)
    })


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``column_name``, ``value`` and ``n``: how often every distinct value of each column occurs.

    Columns of answers hold few distinct values, so whatever has to be parsed, compared or
    ranked afterwards is done once per value instead of once per cell.  Every column has a
    NULL row, with 0 for ``n`` if nothing is missing.
    """
    return total_counts(group_counts(df, columns), columns)


def group_counts(df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """How often every value of each column occurs in each group of rows with equal ``by``."""
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns])
    return df.select(*by, F.inline(cells)).groupBy(*by, "column_name", "value").agg(F.count(F.lit(1)).alias("n"))


def total_counts(counts: DataFrame, columns: Sequence[str]) -> DataFrame:
    """:func:`value_counts` of all rows together, from the :func:`group_counts` of their groups."""
    none = counts.sparkSession.createDataFrame([(c,) for c in columns], "column_name string").select(
        "column_name", F.lit(None).cast(counts.schema["value"].dataType).alias("value"), F.lit(0).cast("bigint").alias("n"))
    return counts.select("column_name", "value", "n").union(none).groupBy("column_name", "value").agg(F.sum("n").alias("n"))


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per column: count, mean, sample deviation, min, quartiles and max of the non-NULL values."""
    return describe_counts(value_counts(df.select(*[F.col(c).cast("double").alias(c) for c in columns]), columns))


def _deviation(squares: Column, count: Column) -> Column:
    return F.when(count > 1, F.sqrt(squares / (count - 1)))


def describe_counts(counts: DataFrame) -> DataFrame:
    """As :func:`describe`, from ``column_name``, ``value`` (a double) and ``n``.

    Quartiles interpolate linearly between order statistics (1, 2, 3, 4 gives a first quartile of 1.75).
    """
    column = Window.partitionBy("column_name")
    held = counts.withColumn("n", F.when(F.col("value").isNotNull(), F.col("n")).otherwise(0)) \
        .withColumn("total", F.sum("n").over(column)) \
        .withColumn("centre", F.sum(F.col("value") * F.col("n")).over(column) / F.nullif(F.col("total"), F.lit(0)))
    quartiles = F.percentile("value", F.array(*[F.lit(p) for p in QUARTILES]), F.col("n"))
    squares = F.sum(F.col("n") * (F.col("value") - F.col("centre")) * (F.col("value") - F.col("centre")))
    return held.groupBy("column_name").agg(
        F.sum("n").alias("count"), F.max("centre").alias("mean"), squares.alias("squares"),
        F.min("value").alias("min"), quartiles.alias("q"), F.max("value").alias("max"),
    ).select("column_name", "count", "mean", _deviation(F.col("squares"), F.col("count")).alias("std"), "min",
             *[F.col("q")[i].alias(name) for i, name in enumerate(QUARTILE_NAMES)], "max")


def describe_approx(df: DataFrame, columns: Sequence[str], k: int = SKETCH_K, parts: int = 64) -> DataFrame:
    """As :func:`describe`, with quartiles that are values of the column within 1% of their rank.

    One pass keeps a small quantile sketch per column and task, so a column may hold any number of
    different values.  Sketches are merged in ``parts`` groups first, then in one.
    """
    x = {c: F.col(c).cast("double") for c in columns}
    parts_of = df.groupBy((F.spark_partition_id() % parts).alias("part")).agg(*[F.struct(
        F.lit(c).alias("column_name"), F.count(v).alias("n"), F.avg(v).alias("mean"), F.var_pop(v).alias("variance"),
        F.min(v).alias("min"), F.max(v).alias("max"), F.kll_sketch_agg_double(v, k).alias("sketch")).alias(c) for c, v in x.items()])
    cells = parts_of.select(F.inline(F.array(*[F.col(c) for c in columns])))
    column = Window.partitionBy("column_name")
    n, centre = F.col("n"), F.sum(F.col("mean") * F.col("n")).over(column) / F.nullif(F.sum("n").over(column), F.lit(0))
    squares = F.sum(n * (F.col("variance") + (F.col("mean") - F.col("centre")) * (F.col("mean") - F.col("centre"))))
    merged = cells.withColumn("centre", centre).groupBy("column_name").agg(
        F.sum("n").alias("count"), F.max("centre").alias("mean"), squares.alias("squares"), F.min("min").alias("min"),
        F.max("max").alias("max"), F.kll_merge_agg_double("sketch", k).alias("sketch"))
    quartiles = [F.when(F.col("count") > 0, F.kll_sketch_get_quantile_double("sketch", F.lit(p))).alias(name) for p, name in zip(QUARTILES, QUARTILE_NAMES)]
    return merged.select("column_name", "count", "mean", _deviation(F.col("squares"), F.col("count")).alias("std"), "min", *quartiles, "max")


def histogram(df: DataFrame, columns: Sequence[str], bins: int = 20) -> DataFrame:
    """Rows per equal-width bin of each column between its least and greatest value."""
    return histogram_counts(value_counts(df.select(*[F.col(c).cast("double").alias(c) for c in columns]), columns), bins)


def histogram_counts(counts: DataFrame, bins: int = 20) -> DataFrame:
    """As :func:`histogram`, from ``column_name``, ``value`` (a double) and ``n``.

    Bin b holds values in [lower, upper); the last bin also holds the maximum.  Empty bins are
    listed, a column without values is not.  A constant column is widened by 0.5 each way.
    """
    column = Window.partitionBy("column_name")
    wider = F.when(F.min("value").over(column) == F.max("value").over(column), 0.5).otherwise(0.0)
    held = counts.filter("value is not null").withColumn("lo", F.min("value").over(column) - wider) \
        .withColumn("width", (F.max("value").over(column) + wider - F.col("lo")) / F.lit(bins))
    edge = lambda b: F.col("lo") + b.cast("double") * F.col("width")
    guess = F.least(F.greatest(F.floor((F.col("value") - F.col("lo")) / F.col("width")), F.lit(0)), F.lit(bins - 1)).cast("int")
    # The division can round to a neighbour; the edges themselves decide
    exact = F.when((F.col("guess") > 0) & (F.col("value") < edge(F.col("guess"))), F.col("guess") - 1) \
        .when((F.col("guess") < bins - 1) & (F.col("value") >= edge(F.col("guess") + 1)), F.col("guess") + 1).otherwise(F.col("guess"))
    sums = F.array(*[F.coalesce(F.sum(F.when(F.col("bin") == b, F.col("n"))), F.lit(0)) for b in range(bins)])
    return held.withColumn("guess", guess).withColumn("bin", exact) \
        .groupBy("column_name", "lo", "width").agg(sums.alias("counts")) \
        .select("column_name", "lo", "width", F.posexplode("counts").alias("bin", "count")) \
        .select("column_name", "bin", edge(F.col("bin")).alias("lower"), edge(F.col("bin") + 1).alias("upper"), "count")


def row_digest(df: DataFrame, columns: Sequence[str] | None = None) -> Column:
    """SHA-256 of a row's values, each written with its length in front; two NULLs are equal.

    Timestamps count as instants, so the session's time zone makes no difference.
    """
    def value(c: str) -> Column:
        known = F.unix_micros(c) if isinstance(df.schema[c].dataType, TimestampType) else F.col(c)
        text = known.cast("string")
        return F.coalesce(F.concat(F.length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*[value(c) for c in columns or df.columns]), 256)


def duplicate_counts(df: DataFrame, subsets: Mapping[str, Sequence[str]]) -> DataFrame:
    """One row: for each named column subset, rows minus distinct rows over that subset.

    Distinct rows treat two NULLs as equal.  Rows are compared by their digests, so long texts
    are never shuffled.  Each distinct count is a scalar subquery that deduplicates inside
    every task before the shuffle.
    """
    total = df.agg(F.count(F.lit(1)).alias("_rows"))
    out = []
    for name, cols in subsets.items():
        distinct = df.select(row_digest(df, cols)).distinct().agg(F.count(F.lit(1))).scalar()
        out.append((F.col("_rows") - distinct).cast("bigint").alias(name))
    return total.select(*out)
