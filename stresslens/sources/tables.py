"""Readers: Parquet tables, text lines, CSV files, literal rows and SQL over named views."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` in ``folder`` (``<folder>/<name>.parquet``)."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of the text file(s) at ``path``: ``value STRING``."""
    return spark.read.text(path)


def drop_header(lines: DataFrame, header: str, column: str = "value") -> DataFrame:
    """Drop every line equal to ``header``, wherever it repeats, not only the first line."""
    return lines.filter(F.col(column) != F.lit(header))


def read_csv(spark: SparkSession, path: str, schema: StructType | str | None = None,
             header: bool = True, infer: bool = False, strict: bool = False,
             trim: bool = False) -> DataFrame:
    """Read CSV.

    With no schema and ``infer`` off every column is a string; ``infer`` costs an extra
    pass, so prefer an explicit ``schema``.  ``strict`` fails the job on a malformed
    record, ``trim`` drops spaces around each field.
    """
    reader = spark.read.option("header", header)
    if schema is not None:
        reader = reader.schema(schema)
    elif infer:
        reader = reader.option("inferSchema", True)
    if strict:
        reader = reader.option("mode", "FAILFAST")
    if trim:
        reader = reader.option("ignoreLeadingWhiteSpace", True).option("ignoreTrailingWhiteSpace", True)
    return reader.csv(path)


def from_rows(spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str) -> DataFrame:
    """A small table from literal records with a fixed schema."""
    return spark.createDataFrame(list(rows), schema=schema)


def run_sql(spark: SparkSession, text: str, **tables: DataFrame) -> DataFrame:
    """Run SQL text with each keyword argument registered as a temporary view of that name."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(text)
