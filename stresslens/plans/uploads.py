"""Ingest raw CSV upload lines (one row per physical line) into typed survey rows.

A file's header is its line 1; every line equal to it is a header, wherever it appears.
Other lines lose one trailing carriage return and any trailing commas, then must split
into exactly 21 integer fields.

Plans: per-file headers are a partial-then-final aggregate (one row per file), joined
back on ``file_name`` and a salt taken from the line number, with the header repeated for
every salt.  A file of any size is therefore spread over several tasks, and its counts are
partial sums by the time they meet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stresslens.functions.parsing import PLAIN_INTEGER
from stresslens.functions.text import fields_at, split_fields, strip_line_end
from stresslens.recipes import SURVEY_COLUMNS
from stresslens.session import new_run_dir
from stresslens.sources.sinks import read_part, write_split
from stresslens.sources.tables import drop_header, read_table

_KEYS = ["line_id", "file_name", "line_no"]
SALTS = 16


def _fields(value: F.Column) -> F.Column:
    return split_fields(strip_line_end(value), ",")


def _integer(field: F.Column) -> F.Column:
    """The integer in a field, NULL if there is none."""
    return F.when(F.trim(field).rlike(PLAIN_INTEGER), F.trim(field).try_cast("int"))


def file_headers(lines: DataFrame) -> DataFrame:
    """One row per file: its line-1 text.

    Lines other than line 1 are dropped before grouping, so the aggregate (a sort-based one,
    as its buffer is a string) only ever sees about one row per file.
    """
    return lines.filter(F.col("line_no") == 1).groupBy("file_name").agg(F.max("value").alias("_header"))


def with_headers(lines: DataFrame) -> DataFrame:
    """Each line with the ``_header`` of its file, NULL if the file has no line 1."""
    headers = file_headers(lines).withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    salted = lines.withColumn("_salt", F.pmod(F.col("line_no"), F.lit(SALTS)))
    return salted.join(headers, ["file_name", "_salt"], "left")


def classify_lines(lines: DataFrame, columns: tuple[str, ...] = SURVEY_COLUMNS) -> DataFrame:
    """Each line with ``is_header``, ``accepted``, ``field_count`` and the parsed integers.

    A line is split and its fields are parsed in columns of their own, not once more per answer.
    """
    is_header = F.coalesce(F.col("value") == F.col("_header"), F.lit(False))
    parsed = with_headers(lines).select(*_KEYS, "value", is_header.alias("is_header"), _fields(F.col("value")).alias("_fields")) \
        .withColumn("_integers", F.transform("_fields", _integer))
    complete = (F.size("_fields") == len(columns)) & F.forall("_integers", lambda x: x.isNotNull())
    return parsed.withColumn("accepted", ~F.col("is_header") & complete).select(
        *_KEYS, "value", "is_header", "accepted",
        F.size("_fields").cast("int").alias("field_count"),
        *[F.when(F.col("accepted"), F.get("_integers", F.lit(i))).alias(c) for i, c in enumerate(columns)],
    )


def accepted_rows(classified: DataFrame, columns: tuple[str, ...] = SURVEY_COLUMNS) -> DataFrame:
    return classified.filter("accepted").select(*_KEYS, *columns)


def rejected_lines(classified: DataFrame) -> DataFrame:
    return classified.filter(~F.col("is_header") & ~F.col("accepted")).select(*_KEYS, "value", "field_count")


def upload_counts(lines: DataFrame, columns: tuple[str, ...] = SURVEY_COLUMNS) -> DataFrame:
    """Per file: total, header, accepted and rejected line counts.

    Lines are classified exactly as for ingest (header join, then parsing), and the flags
    are summed per file with partial aggregation, so only one small row per file and task
    reaches the shuffle.
    """
    c = classify_lines(lines, columns)
    per_file = c.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("total_lines"),
        F.count_if(F.col("is_header")).alias("header_lines"),
        F.count_if(F.col("accepted")).alias("data_lines"),
    )
    return per_file.select(
        "file_name",
        F.col("total_lines").cast("bigint"),
        F.col("header_lines").cast("bigint"),
        F.col("data_lines").cast("bigint"),
        (F.col("total_lines") - F.col("header_lines") - F.col("data_lines")).cast("bigint").alias("rejected_lines"),
    )


def load_survey_lines_to(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """Classify the upload lines in one pass and write them under ``out_dir/lines`` split by
    outcome (``rows``, ``rejects``, ``headers``); return the typed rows.

    One scan, one header join and one write produce both the typed table and the
    quarantine of rejected lines with their field counts.
    """
    classified = classify_lines(read_table(spark, folder, "survey_lines"))
    outcome = F.when(F.col("accepted"), F.lit("rows")).when(F.col("is_header"), F.lit("headers")).otherwise(
        F.lit("rejects"))
    schema = write_split(classified.withColumn("outcome", outcome), f"{out_dir}/lines", "outcome")
    return read_part(spark, f"{out_dir}/lines", schema, "outcome", "rows").select(*_KEYS, *SURVEY_COLUMNS)


def load_survey_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Typed survey rows from the upload lines, written to a fresh folder under the shared folder."""
    return load_survey_lines_to(spark, folder, new_run_dir(spark, "load_survey_lines"))


def survey_line_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Upload lines that are neither headers nor well-formed data lines, with their field count."""
    return rejected_lines(classify_lines(read_table(spark, folder, "survey_lines")))


def survey_upload_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per uploaded file: total, header, accepted and rejected lines."""
    return upload_counts(read_table(spark, folder, "survey_lines"))


def upload_stress_labels(spark: SparkSession, folder: str) -> DataFrame:
    """What schools upload as stress level: every text that stands last in a line, and how often.

    Malformed lines count too, so misplaced columns and foreign codes show up here.  Lines
    that repeat the standard header are left out.
    """
    lines = read_table(spark, folder, "survey_lines").select(strip_line_end("value").alias("value"))
    answers = drop_header(lines, ",".join(SURVEY_COLUMNS))
    return answers.select(*fields_at(split_fields("value"), {"stress_label": -1})) \
        .groupBy("stress_label").agg(F.count(F.lit(1)).alias("lines"))


def school_of_upload(file_name: F.Column) -> F.Column:
    """The school code in an upload path ``uploads/school-<code>/...`` (NULL if absent)."""
    code = F.regexp_extract(file_name, r"^uploads/school-([0-9]+)/", 1)
    return F.when(code != "", code.try_cast("bigint"))


def upload_vs_export(spark: SparkSession, folder: str) -> DataFrame:
    """Per school: rows accepted from its CSV uploads against rows in the survey export.

    Both sides are aggregated to one row per school first (partial aggregation, so a hot
    school costs one row per task), then joined null-safely with a full outer join; the join
    inputs are one row per school on each side.
    """
    rows = accepted_rows(classify_lines(read_table(spark, folder, "survey_lines")))
    uploaded = rows.groupBy(school_of_upload(F.col("file_name")).alias("school_id")).agg(
        F.count(F.lit(1)).alias("uploaded_rows"))
    exported = read_table(spark, folder, "survey_responses").groupBy("school_id").agg(
        F.count(F.lit(1)).alias("exported_rows"))
    u, e = uploaded.alias("u"), exported.alias("e")
    joined = u.join(e, F.col("u.school_id").eqNullSafe(F.col("e.school_id")), "full")
    return joined.select(
        F.coalesce(F.col("u.school_id"), F.col("e.school_id")).alias("school_id"),
        F.coalesce(F.col("uploaded_rows"), F.lit(0)).cast("bigint").alias("uploaded_rows"),
        F.coalesce(F.col("exported_rows"), F.lit(0)).cast("bigint").alias("exported_rows"),
    )


# ---- Expected-result SQL (DuckDB dialect) --------------------------------------------

_INT = "regexp_full_match(trim(x, ' '), '-?[0-9]+') AND TRY_CAST(trim(x, ' ') AS INTEGER) IS NOT NULL"
LINES_SQL = f"""WITH h AS (SELECT file_name, max(value) FILTER (WHERE line_no = 1) AS header FROM survey_lines GROUP BY 1),
c AS (SELECT l.*, coalesce(l.value = h.header, false) AS is_header,
             string_split(regexp_replace(regexp_replace(l.value, '\\r$', ''), ',+$', ''), ',') AS f
      FROM survey_lines l LEFT JOIN h USING (file_name)),
k AS (SELECT *, NOT is_header AND len(f) = 21 AND list_bool_and(list_transform(f, lambda x: {_INT})) AS accepted FROM c)
"""
LOAD_SURVEY_LINES_SQL = LINES_SQL + "SELECT line_id, file_name, line_no, " + ", ".join(
    f"CAST(trim(f[{i + 1}], ' ') AS INTEGER) AS {c}" for i, c in enumerate(SURVEY_COLUMNS)
) + " FROM k WHERE accepted"
SURVEY_LINE_REJECTS_SQL = LINES_SQL + """
SELECT line_id, file_name, line_no, value, CAST(len(f) AS INTEGER) AS field_count FROM k WHERE NOT is_header AND NOT accepted
"""
SURVEY_UPLOAD_COUNTS_SQL = LINES_SQL + """
SELECT file_name, CAST(count(*) AS BIGINT) AS total_lines, CAST(count(*) FILTER (WHERE is_header) AS BIGINT) AS header_lines,
       CAST(count(*) FILTER (WHERE accepted) AS BIGINT) AS data_lines,
       CAST(count(*) FILTER (WHERE NOT is_header AND NOT accepted) AS BIGINT) AS rejected_lines
FROM k GROUP BY file_name
"""
UPLOAD_STRESS_LABELS_SQL = f"""
WITH v AS (SELECT regexp_replace(regexp_replace(value, '\\r$', ''), ',+$', '') AS value FROM survey_lines)
SELECT string_split(value, ',')[-1] AS stress_label, count(*) AS lines
FROM v WHERE value <> '{",".join(SURVEY_COLUMNS)}' GROUP BY 1
"""
UPLOAD_VS_EXPORT_SQL = LINES_SQL + """
, u AS (SELECT CAST(NULLIF(regexp_extract(file_name, '^uploads/school-([0-9]+)/', 1), '') AS BIGINT) AS school_id,
               count(*) AS n FROM k WHERE accepted GROUP BY 1),
e AS (SELECT school_id, count(*) AS n FROM survey_responses GROUP BY 1)
SELECT coalesce(u.school_id, e.school_id) AS school_id, CAST(coalesce(u.n, 0) AS BIGINT) AS uploaded_rows,
       CAST(coalesce(e.n, 0) AS BIGINT) AS exported_rows
FROM u FULL OUTER JOIN e ON u.school_id IS NOT DISTINCT FROM e.school_id
"""
