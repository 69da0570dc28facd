"""Banded reports: label one scaled score with a band, average other scores per band.

Each report is one partial-and-final aggregate over at most seven groups, so the shuffle
carries a handful of rows per task whatever the input size, and the sort runs on the
final few rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stresslens.functions.banding import band, round_half_up
from stresslens.plans.prepared import PREPARED_SURVEY_SQL, prepared_survey
from stresslens.plans.quality import prepare_survey_to
from stresslens.recipes import ACTIVITY, PERFORMANCE6, SLEEP, SUPPORT, Scale
from stresslens.session import new_run_dir


@dataclass(frozen=True)
class BandReport:
    """A report: band ``column`` on ``scale`` as ``label``, average ``measures``, sort on one."""

    column: str
    scale: Scale
    label: str
    measures: tuple[tuple[str, str], ...]  # (output name, input column)
    order_by: str
    count_name: str | None = None  # non-NULL count of ``column`` per band


def banded_report(df: DataFrame, report: BandReport) -> DataFrame:
    """One row per band that occurs (NULL is a band), means rounded half up to 2 places.

    Rows are sorted by the rounded ``order_by`` mean, ties by band label.
    """
    labelled = df.select(band(report.column, report.scale).alias(report.label), *[F.col(c) for c in _inputs(report)])
    aggs = []
    if report.count_name:
        aggs.append(F.count(report.column).alias(report.count_name))
    aggs += [round_half_up(F.avg(src), 2).alias(name) for name, src in report.measures]
    return labelled.groupBy(report.label).agg(*aggs).orderBy(report.order_by, report.label)


def _inputs(report: BandReport) -> list[str]:
    cols = [report.column] + [src for _, src in report.measures]
    return list(dict.fromkeys(cols))


ACTIVITY_REPORT = BandReport(
    "extracurricular_activities", ACTIVITY, "Activity_level",
    (("AVG_Study_Load", "study_load"), ("AVG_Stress", "stress_level"),
     ("AVG_Academic_Performance", "academic_performance")),
    order_by="AVG_Stress",
)
CAREER_REPORT = BandReport(
    "academic_performance", PERFORMANCE6, "Performance",
    (("AVG_Future_Career_Concerns", "future_career_concerns"), ("AVG_Stress", "stress_level")),
    order_by="AVG_Stress", count_name="Number_of_Students",
)
TEACHER_REPORT = BandReport(
    "academic_performance", PERFORMANCE6, "Performance",
    (("AVG_Study_Load", "study_load"), ("AVG_Teacher_Student_Relationship", "teacher_student_relationship"),
     ("AVG_Stress", "stress_level")),
    order_by="AVG_Teacher_Student_Relationship", count_name="Number_of_Students",
)
SUPPORT_REPORT = BandReport(
    "social_support", SUPPORT, "Friend_Support_Level",
    (("AVG_Stress", "stress_level"), ("AVG_Performance", "academic_performance"),
     ("AVG_Mental_Health_Issues", "mental_health_history")),
    order_by="AVG_Stress",
)
SLEEP_REPORT = BandReport(
    "sleep_quality", SLEEP, "Sleep_Quality_Level",
    (("AVG_Stress", "stress_level"), ("AVG_Performance", "academic_performance"),
     ("AVG_Mental_Health_Issues", "mental_health_history")),
    order_by="AVG_Stress",
)

REPORTS: dict[str, BandReport] = {
    "activity": ACTIVITY_REPORT,
    "career_concerns": CAREER_REPORT,
    "teacher_relationship": TEACHER_REPORT,
    "social_support": SUPPORT_REPORT,
    "sleep_quality": SLEEP_REPORT,
}


def report_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Study load, stress and academic performance averages per extracurricular activity band."""
    return banded_report(prepared_survey(spark, folder, _inputs(ACTIVITY_REPORT)), ACTIVITY_REPORT)


def report_career_concerns(spark: SparkSession, folder: str) -> DataFrame:
    """Student count, career concern and stress averages per academic performance band."""
    return banded_report(prepared_survey(spark, folder, _inputs(CAREER_REPORT)), CAREER_REPORT)


def report_teacher_relationship(spark: SparkSession, folder: str) -> DataFrame:
    """Student count, study load, teacher relationship and stress averages per performance band."""
    return banded_report(prepared_survey(spark, folder, _inputs(TEACHER_REPORT)), TEACHER_REPORT)


def report_social_support(spark: SparkSession, folder: str) -> DataFrame:
    """Stress, performance and mental health history averages per social support band."""
    return banded_report(prepared_survey(spark, folder, _inputs(SUPPORT_REPORT)), SUPPORT_REPORT)


def report_sleep_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Stress, performance and mental health history averages per sleep quality band."""
    return banded_report(prepared_survey(spark, folder, _inputs(SLEEP_REPORT)), SLEEP_REPORT)


def stacked_reports(prepared: DataFrame) -> DataFrame:
    """All five reports as one table of ``report``, ``band``, ``measure`` and ``value``.

    One pass over the prepared survey serves them all: every row counts in one band of each
    report, and all measures are averaged per report and band before the shuffle.
    """
    inputs = sorted({src for r in REPORTS.values() for _, src in r.measures})
    bands = F.array(*[F.struct(F.lit(f"report_{name}").alias("report"), band(r.column, r.scale).alias("band"),
                               F.col(r.column).isNotNull().alias("known")) for name, r in REPORTS.items()])
    grouped = prepared.select(F.explode(bands).alias("at"), *inputs).groupBy("at.report", "at.band").agg(
        F.count_if(F.col("at.known")).alias("known"), *[round_half_up(F.avg(c), 2).alias(c) for c in inputs])
    cells = []
    for name, r in REPORTS.items():
        columns = [(r.count_name, "known")] * bool(r.count_name) + list(r.measures)
        values = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(c).cast("double").alias("value")) for m, c in columns])
        cells.append(F.when(F.col("report") == f"report_{name}", values))
    return grouped.select("report", "band", F.inline(F.coalesce(*cells)))


def reports_from_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Write the prepared survey as CSV, read it back and produce all five reports from it."""
    return stacked_reports(prepare_survey_to(spark, folder, new_run_dir(spark, "reports_from_csv")))


# ---- Expected-result SQL (DuckDB dialect) for each report ---------------------------

def _band_sql(column: str, scale: Scale) -> str:
    parts = []
    for edge, label in scale.steps:
        cond = f"{column} {scale.op} {edge}"
        if scale.lower is not None:
            cond = f"{column} >= {scale.lower} AND {cond}"
        parts.append(f"WHEN {cond} THEN '{label}'")
    if scale.last_equal is not None:
        parts.append(f"WHEN {column} = {scale.last_equal[0]} THEN '{scale.last_equal[1]}'")
    if scale.otherwise is not None:
        parts.append(f"WHEN {column} IS NOT NULL THEN '{scale.otherwise}'")
    return "CASE " + " ".join(parts) + " END"


def _round_sql(expr: str) -> str:
    return f"CAST(round(CAST({expr} AS DECIMAL(38,12)), 2) AS DOUBLE)"


def _report_sql(r: BandReport) -> str:
    sel = [f"{_band_sql(r.column, r.scale)} AS {r.label}"]
    if r.count_name:
        sel.append(f"CAST(count({r.column}) AS BIGINT) AS {r.count_name}")
    sel += [f"{_round_sql(f'avg({src})')} AS {name}" for name, src in r.measures]
    return (PREPARED_SURVEY_SQL + "SELECT " + ", ".join(sel) + " FROM prepared GROUP BY 1 "
            f"ORDER BY {r.order_by} NULLS FIRST, {r.label} NULLS FIRST")


ACTIVITY_REPORT_SQL = _report_sql(ACTIVITY_REPORT)
CAREER_CONCERNS_REPORT_SQL = _report_sql(CAREER_REPORT)
TEACHER_RELATIONSHIP_REPORT_SQL = _report_sql(TEACHER_REPORT)
SOCIAL_SUPPORT_REPORT_SQL = _report_sql(SUPPORT_REPORT)
SLEEP_QUALITY_REPORT_SQL = _report_sql(SLEEP_REPORT)


def _stacked_sql(name: str, r: BandReport) -> str:
    measures = [r.count_name] * bool(r.count_name) + [m for m, _ in r.measures]
    return (f"SELECT 'report_{name}' AS report, {r.label} AS band, unnest([{', '.join(f"'{m}'" for m in measures)}]) AS measure, "
            f"unnest([{', '.join(f'CAST({m} AS DOUBLE)' for m in measures)}]) AS value FROM ({_report_sql(r)})")


REPORTS_FROM_CSV_SQL = " UNION ALL ".join(_stacked_sql(name, r) for name, r in REPORTS.items())
