"""Per-school and per-day views of the raw survey export.

Schools are heavily skewed (one school sends about a tenth of all rows), so both queries
are single partial-then-final aggregates: a hot school or day costs one partial row per
task, never a task holding the whole group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stresslens.functions.banding import format_fields, round_half_up
from stresslens.functions.dates import utc_day
from stresslens.functions.parsing import valid_whole
from stresslens.operators.profile import row_digest
from stresslens.plans.prepared import PREPARED_SURVEY_SQL, answer_columns, survey_inputs, valid_answer_sql, valid_answers
from stresslens.recipes import LABEL, SURVEY_COLUMNS, TREND_WEEKS
from stresslens.session import new_run_dir
from stresslens.sources.tables import read_lines, read_table, run_sql

# A submission whose export arrives more than this many seconds after it was sent is late.
LATE_AFTER_SECONDS = 3600

SCHOOL_FIGURES = """
SELECT coalesce(CAST(school_id AS STRING), 'unknown') AS school, mean_stress, stress_answers
FROM school_stress WHERE stress_answers > 0
"""


def stress_by_school(spark: SparkSession, folder: str) -> DataFrame:
    """Per school (NULL is a group): rows, rows with every answer valid, valid stress answers
    and their mean stress level."""
    responses, ranges = survey_inputs(spark, folder)
    cols = answer_columns(responses, ranges)
    valid = valid_answers(responses, ranges, keep=["school_id"])
    complete = F.lit(True)
    for c in cols:
        complete = complete & F.col(c).isNotNull()
    return valid.groupBy("school_id").agg(
        F.count(F.lit(1)).alias("responses"),
        F.count_if(complete).cast("bigint").alias("complete_responses"),
        F.count(LABEL).alias("stress_answers"),
        F.avg(LABEL).alias("mean_stress"),
    )


def school_report_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The schools' stress as a plain text report, written as text files and read back: a line
    per school with its mean stress to two decimals and its valid stress answers, in columns."""
    schools = run_sql(spark, SCHOOL_FIGURES, school_stress=stress_by_school(spark, folder))
    mean = format_fields([round_half_up("mean_stress")], places=2, width=6)
    path = new_run_dir(spark, "school_report_lines")
    schools.select(F.concat_ws(" ", F.format_string("%-10s", "school"), mean, F.col("stress_answers"))).write.text(path)
    return read_lines(spark, path)


def late_submissions(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day of submission: rows, rows whose export arrived more than an hour late,
    and the longest delay in hours."""
    raw = read_table(spark, folder, "survey_responses").select("submitted_at", "received_at")
    delay = F.unix_micros("received_at") - F.unix_micros("submitted_at")
    return raw.groupBy(utc_day("submitted_at").alias("submitted_on")).agg(
        F.count(F.lit(1)).alias("responses"),
        F.count_if(delay > F.lit(LATE_AFTER_SECONDS * 1_000_000)).cast("bigint").alias("late_responses"),
        (F.max(delay) / F.lit(3_600_000_000.0)).alias("max_delay_hours"),
    )


def school_stress_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Each school's mean stress per week (from Monday, UTC) against its four weeks before.

    Submissions equal in every column count once.  They are reduced to one row per school and week
    before weeks are compared, so a large school is no large group.
    """
    responses, ranges = survey_inputs(spark, folder)
    monday = F.next_day(F.date_sub(utc_day("submitted_at"), 7), "Mon")
    submissions = responses.select("school_id", monday.alias("week"), valid_whole(LABEL, *ranges[LABEL]).alias("stress"), row_digest(responses).alias("digest")) \
        .dropna(subset=["school_id", "stress"]).distinct()
    weeks = submissions.groupBy("school_id", "week").agg(F.count(F.lit(1)).alias("student_count"), F.sum("stress").alias("stress"))
    before = Window.partitionBy("school_id").orderBy(F.unix_date("week")).rangeBetween(-7 * TREND_WEEKS, -1)
    mean, previous = F.col("stress") / F.col("student_count"), F.sum("stress").over(before) / F.sum("student_count").over(before)
    return weeks.select("school_id", "week", "student_count", mean.alias("mean_stress"), previous.alias("previous_mean")) \
        .withColumn("change", F.col("mean_stress") - F.col("previous_mean"))


# ---- Expected-result SQL (DuckDB dialect) --------------------------------------------

_COMPLETE = " AND ".join(f"v.{c} IS NOT NULL" for c in SURVEY_COLUMNS)
STRESS_BY_SCHOOL_SQL = PREPARED_SURVEY_SQL.split("bounds AS")[0].rstrip().rstrip(",").replace(
    "SELECT response_id,", "SELECT response_id, school_id,", 1) + f"""
SELECT v.school_id, CAST(count(*) AS BIGINT) AS responses,
       CAST(count(*) FILTER (WHERE {_COMPLETE}) AS BIGINT) AS complete_responses,
       CAST(count(v.stress_level) AS BIGINT) AS stress_answers, avg(v.stress_level) AS mean_stress
FROM valid v GROUP BY v.school_id
"""
SCHOOL_REPORT_LINES_SQL = f"""
WITH s AS (SELECT coalesce(CAST(school_id AS VARCHAR), 'unknown') AS school, stress_answers,
                  CAST(CAST(round(CAST(mean_stress AS DECIMAL(38, 12)), 2) AS DECIMAL(10, 2)) AS VARCHAR) AS mean
           FROM ({STRESS_BY_SCHOOL_SQL}) WHERE stress_answers > 0)
SELECT format('{{:<10}} {{:<6}} {{}}', school, mean, stress_answers) AS value FROM s
"""
LATE_SUBMISSIONS_SQL = f"""
SELECT CAST(timezone('UTC', submitted_at) AS DATE) AS submitted_on, CAST(count(*) AS BIGINT) AS responses,
       CAST(count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(submitted_at) > {LATE_AFTER_SECONDS * 1_000_000})
            AS BIGINT) AS late_responses,
       CAST(max(epoch_us(received_at) - epoch_us(submitted_at)) AS DOUBLE) / 3600000000.0::DOUBLE AS max_delay_hours
FROM survey_responses GROUP BY 1
"""
SCHOOL_STRESS_TREND_SQL = f"""
WITH valid AS (SELECT school_id, CAST(date_trunc('week', timezone('UTC', submitted_at)) AS DATE) AS week, {valid_answer_sql(LABEL)}
               FROM (SELECT DISTINCT * FROM survey_responses)),
weeks AS (SELECT school_id, week, count(*) AS n, sum(stress_level) AS s FROM valid
          WHERE school_id IS NOT NULL AND stress_level IS NOT NULL GROUP BY 1, 2),
trend AS (SELECT w.school_id, w.week, w.n, w.s, sum(p.s) / sum(p.n) AS previous_mean
          FROM weeks w LEFT JOIN weeks p ON p.school_id = w.school_id AND p.week < w.week AND p.week >= w.week - INTERVAL 28 DAY GROUP BY ALL)
SELECT school_id, week, n AS student_count, s / n AS mean_stress, previous_mean, s / n - previous_mean AS change FROM trend
"""
