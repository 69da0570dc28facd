"""CSV files whose types or column orders are not known beforehand.

Every file names its own columns in its first line; a field belongs to the column that its own
file's header names.  Fields are split on commas, without quoting, and trimmed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stresslens.functions.parsing import PLAIN_DECIMAL, PLAIN_INTEGER
from stresslens.functions.text import split_fields, trim_all
from stresslens.plans.uploads import with_headers
from stresslens.session import new_run_dir
from stresslens.sources.sinks import write_parquet
from stresslens.sources.tables import read_table, run_sql

# From the narrowest type to the one that holds any text
TYPES = ("int", "bigint", "double", "string")


def _fields(line: Column) -> Column:
    return trim_all(split_fields(F.regexp_replace(line, r"\r\z", "")))


def _type_of(text: Column) -> Column:
    """Place in TYPES of the narrowest type that holds a text; NULL for an empty one."""
    return F.when(text == "", F.lit(None)) \
        .when(text.rlike(PLAIN_INTEGER) & text.try_cast("int").isNotNull(), 0) \
        .when(text.rlike(PLAIN_INTEGER) & text.try_cast("bigint").isNotNull(), 1) \
        .when(text.rlike(PLAIN_DECIMAL), 2).otherwise(3)


def column_types(lines: DataFrame) -> DataFrame:
    """Per file and header field: its ``inferred_type`` and the ``common_type`` of all columns of
    that name in all files.

    A type is the narrowest in TYPES that holds all fields; NULL if all are missing.  Every line is
    typed where it is read and only one small row per task, file and field is shuffled.
    """
    names = lines.filter("line_no = 1").select("file_name", F.posexplode(_fields(F.col("value"))).alias("position", "column_name"), F.lit(None).cast("int").alias("type"))
    data = with_headers(lines).filter("value <> _header").select("file_name", F.posexplode(_fields(F.col("value"))).alias("position", "text")) \
        .select("file_name", "position", F.lit(None).cast("string").alias("column_name"), _type_of(F.col("text")).alias("type"))
    columns = names.union(data).groupBy("file_name", "position").agg(F.max("column_name").alias("column_name"), F.max("type").alias("type")) \
        .filter(F.col("column_name").isNotNull())  # surplus fields have no name
    common = columns.groupBy("column_name").agg(F.max("type").alias("common"))
    name = lambda place: F.get(F.array(*[F.lit(t) for t in TYPES]), F.col(place))
    return columns.join(common, "column_name").select("file_name", "position", "column_name", name("type").alias("inferred_type"), name("common").alias("common_type"))


def load_columns(lines: DataFrame, types: dict[str, str | None]) -> DataFrame:
    """The data lines of all files as one table: ``file_name``, ``line_no`` and a column per name in
    ``types``, with that type (text if it is None).

    A file without such a column has NULL there.  Names that a table cannot hold side by side,
    because they are empty or differ in case only, get a number at their end.
    """
    out, taken = [], {"file_name", "line_no", ""}
    for number, (name, kind) in enumerate(types.items()):
        label = name if name.lower() not in taken else f"{name}_{number}"
        taken.add(label.lower())
        text = F.get("_fields", F.array_position("_names", F.lit(name)).cast("int") - 1)
        out.append(F.nullif(text, F.lit("")).try_cast(kind or "string").alias(label))
    data = with_headers(lines).filter("value <> _header").select(
        "file_name", "line_no", _fields(F.col("value")).alias("_fields"), _fields(F.col("_header")).alias("_names"))
    return data.select("file_name", "line_no", *out)


def load_untyped_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Find the column types of every upload file, load all files as one table with the types they
    have in common, and report the types."""
    run, lines = new_run_dir(spark, "load_untyped_uploads"), read_table(spark, folder, "survey_lines")
    write_parquet(column_types(lines), f"{run}/types")
    types = spark.read.parquet(f"{run}/types")
    common = dict(types.select("column_name", "common_type").distinct().orderBy("column_name").collect())  # a row per column of the table
    write_parquet(load_columns(lines, common), f"{run}/rows")
    return types


def read_named_fields(spark: SparkSession, path: str) -> DataFrame:
    """All CSV files at ``path`` as text: per data line its ``fields`` and the ``names`` that its
    file's first line gives them."""
    lines = spark.read.text(path).select("value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"))
    # One task reads a file's first block, in order
    headers = lines.filter("block = 0").withColumn("at", F.monotonically_increasing_id()).groupBy("file").agg(F.min_by("value", "at").alias("header")) \
        .select("file", "header", _fields(F.col("header")).alias("names"))
    return lines.join(headers, "file").filter("value <> header").select("names", _fields(F.col("value")).alias("fields"))


STRESS_BY_ANSWER = """
WITH given AS (
  SELECT cell.names AS factor, cell.fields AS answer, get(fields, CAST(array_position(names, 'stress_level') AS INT) - 1) AS stress, count(*) AS students
  FROM answers LATERAL VIEW explode(arrays_zip(names, fields)) AS cell GROUP BY ALL),
valid AS (
  SELECT factor, CAST(try_cast(answer AS DOUBLE) AS INT) AS answer, students,
         CASE WHEN stress RLIKE '^[+-]?[0-9]+([.]0+)?$' THEN try_cast(stress AS DOUBLE) END AS stress
  FROM given JOIN survey_codebook ON factor = column_name
  WHERE factor <> 'stress_level' AND answer RLIKE '^[+-]?[0-9]+([.]0+)?$' AND try_cast(answer AS DOUBLE) BETWEEN min_value AND max_value)
SELECT factor, answer, sum(students) AS student_count,
       sum(stress * students) FILTER (WHERE stress BETWEEN low AND high) / sum(students) FILTER (WHERE stress BETWEEN low AND high) AS mean_stress
FROM (SELECT *, (SELECT max(min_value) FROM survey_codebook WHERE column_name = 'stress_level') AS low,
             (SELECT max(max_value) FROM survey_codebook WHERE column_name = 'stress_level') AS high FROM valid)
GROUP BY factor, answer
"""


def stress_by_answer(spark: SparkSession, csv_path: str, codebook: DataFrame) -> DataFrame:
    """For every valid answer to every factor: the students who gave it and their mean stress level,
    from CSV files whose columns may stand in any order."""
    return run_sql(spark, STRESS_BY_ANSWER, answers=read_named_fields(spark, csv_path), survey_codebook=codebook)


# ---- Expected-result SQL (DuckDB dialect) --------------------------------------------

LOAD_UNTYPED_UPLOADS_SQL = r"""
WITH headers AS (SELECT file_name, max(value) AS header FROM survey_lines WHERE line_no = 1 GROUP BY 1),
names AS (SELECT file_name, header, string_split(regexp_replace(header, '\r$', ''), ',') AS f FROM headers),
columns AS (SELECT file_name, unnest(range(len(f))) AS position, trim(unnest(f), ' ') AS column_name FROM names),
data AS (SELECT file_name, string_split(regexp_replace(value, '\r$', ''), ',') AS f FROM survey_lines JOIN headers USING (file_name) WHERE value <> header),
texts AS (SELECT file_name, unnest(range(len(f))) AS position, nullif(trim(unnest(f), ' '), '') AS t FROM data),
typed AS (SELECT file_name, position, max(CASE WHEN t IS NULL THEN NULL WHEN regexp_full_match(t, '-?[0-9]+') AND TRY_CAST(t AS INTEGER) IS NOT NULL THEN 1
                 WHEN regexp_full_match(t, '-?[0-9]+') AND TRY_CAST(t AS BIGINT) IS NOT NULL THEN 2
                 WHEN regexp_full_match(t, '[+-]?[0-9]+([.][0-9]+)?') THEN 3 ELSE 4 END) AS type FROM texts GROUP BY ALL)
SELECT file_name, CAST(position AS INTEGER) AS position, column_name, ['int', 'bigint', 'double', 'string'][type] AS inferred_type,
       ['int', 'bigint', 'double', 'string'][max(type) OVER (PARTITION BY column_name)] AS common_type
FROM columns LEFT JOIN typed USING (file_name, position)
"""
