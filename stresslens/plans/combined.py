"""One clean survey table from both sources: the export and the schools' CSV uploads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stresslens.functions.parsing import valid_whole
from stresslens.operators.profile import row_digest
from stresslens.plans.prepared import survey_inputs, valid_answer_sql
from stresslens.plans.uploads import LINES_SQL, accepted_rows, classify_lines, school_of_upload
from stresslens.recipes import RESPONSE_KEY, SURVEY_COLUMNS
from stresslens.session import new_run_dir
from stresslens.sources.sinks import write_parquet
from stresslens.sources.tables import read_table


def combine(responses: DataFrame, lines: DataFrame, ranges: dict[str, tuple[int, int]]) -> DataFrame:
    """Rows of both sources with ``source``, ``source_id``, ``school_id`` and the valid answers.

    Export rows equal in every column are one submission.  They are matched by a digest, so
    comments are never shuffled; rows with one digest agree in all other columns too, so they are
    distinct rows and nothing has to be aggregated.  Every accepted upload line is a row.  An answer outside its
    codebook range, or not a whole number, becomes NULL; the row stays.
    """
    answers = [valid_whole(c, *ranges[c]).cast("int").alias(c) for c in SURVEY_COLUMNS]
    exported = responses.select(
        F.col(RESPONSE_KEY).alias("source_id"), F.col("school_id").cast("bigint").alias("school_id"), *answers,
        row_digest(responses).alias("row")).distinct().select(F.lit("export").alias("source"), "*").drop("row")
    uploaded = accepted_rows(classify_lines(lines)).select(
        F.lit("upload").alias("source"), F.col("line_id").alias("source_id"), school_of_upload(F.col("file_name")).alias("school_id"),
        *[F.when(F.col(c).between(*ranges[c]), F.col(c)).alias(c) for c in SURVEY_COLUMNS])
    return exported.unionByName(uploaded)


def combined_survey(spark: SparkSession, folder: str) -> DataFrame:
    """Write the combined survey to a fresh folder under the shared folder and return it."""
    responses, ranges = survey_inputs(spark, folder)
    path = new_run_dir(spark, "combined_survey")
    write_parquet(combine(responses, read_table(spark, folder, "survey_lines"), ranges), path)
    return spark.read.parquet(path)


# ---- Expected-result SQL (DuckDB dialect) --------------------------------------------

_IN_RANGE = "CASE WHEN {x} BETWEEN (SELECT min_value FROM survey_codebook WHERE column_name = '{c}') " \
            "AND (SELECT max_value FROM survey_codebook WHERE column_name = '{c}') THEN {x} END AS {c}"
COMBINED_SURVEY_SQL = LINES_SQL + f"""
, export AS (SELECT response_id, school_id, {", ".join(valid_answer_sql(c) for c in SURVEY_COLUMNS)}
             FROM (SELECT DISTINCT * FROM survey_responses))
SELECT 'export' AS source, response_id AS source_id, school_id, {", ".join(f"CAST({c} AS INTEGER) AS {c}" for c in SURVEY_COLUMNS)}
FROM export UNION ALL
SELECT 'upload', line_id, CAST(NULLIF(regexp_extract(file_name, '^uploads/school-([0-9]+)/', 1), '') AS BIGINT),
       {", ".join(_IN_RANGE.format(x=f"CAST(trim(f[{i + 1}], ' ') AS INTEGER)", c=c) for i, c in enumerate(SURVEY_COLUMNS))}
FROM k WHERE accepted
"""
