"""Writers and the read-back check that a written table holds exactly the computed rows.

A writer never replaces what is already at its path: it fails, so no output is lost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV with a header line."""
    df.write.option("header", True).csv(path)


def read_csv_back(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV written by :func:`write_csv` with the schema it was written with."""
    return spark.read.option("header", True).option("mode", "FAILFAST").schema(schema).csv(path)


def write_parquet(df: DataFrame, path: str, append: bool = False) -> None:
    """Write ``df`` as a Parquet table, or ``append`` it to the one at ``path``."""
    df.write.mode("append" if append else "error").parquet(path)


def write_split(df: DataFrame, path: str, by: str) -> StructType:
    """Write ``df`` as Parquet under ``path`` split into one folder per value of ``by``.

    One pass over the data produces every part.  Returns the schema to read parts back with
    :func:`read_part`, which also works for parts that received no rows.
    """
    df.write.partitionBy(by).parquet(path)
    return StructType([f for f in df.schema.fields if f.name != by] + [df.schema[by]])


def read_part(spark: SparkSession, path: str, schema: StructType, by: str, value: str) -> DataFrame:
    """The rows of one part written by :func:`write_split` (only that part's files are read)."""
    return spark.read.schema(schema).parquet(path).filter(F.col(by) == F.lit(value)).drop(by)


def _row_hash(df: DataFrame) -> Column:
    # NULLs leave a hash as it is, so where they stand is hashed as well
    return F.xxhash64(*[F.col(c) for c in df.columns], *[F.col(c).isNull() for c in df.columns])


def _totals(row_hash: Column) -> list[Column]:
    return [F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum(row_hash.cast("decimal(38,0)")), F.lit(0)).cast("decimal(38,0)").alias("checksum")]


def fingerprint(df: DataFrame) -> DataFrame:
    """One row: the row count and an order-free checksum of all rows.

    Each row hashes to 64 bits; the checksum is the sum of those hashes as a decimal, so it
    does not overflow and does not depend on order or partitioning.  One pass, no shuffle.
    """
    return df.agg(*_totals(_row_hash(df)))


def fingerprinted(df: DataFrame) -> tuple[DataFrame, Observation]:
    """``df`` to be written, and its :func:`fingerprint`, taken while it is written: no further pass is needed.

    Rows are hashed in a column of their own, which is compiled with the rest of the query.
    """
    seen = Observation()
    return df.withColumn("_row_hash", _row_hash(df)).observe(seen, *_totals(F.col("_row_hash"))).drop("_row_hash"), seen


def same_rows(a: DataFrame | Observation, b: DataFrame) -> bool:
    """Whether two tables hold the same multiset of rows (by count and checksum).

    ``a`` may be what :func:`fingerprinted` took of a table with the columns of ``b``.
    """
    if isinstance(a, Observation):
        fa = a.get
    else:
        fa, b = fingerprint(a).first(), b.select(*a.columns)
    fb = fingerprint(b).first()
    return fa["rows"] == fb["rows"] and fa["checksum"] == fb["checksum"]
