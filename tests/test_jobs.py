"""Whole jobs write the same tables the single queries return."""

from __future__ import annotations

from conftest import same_rows
from stresslens.plans import cohorts, grades, jobs, reports


def _outputs(manifest):
    return {r["output"]: r for r in manifest.collect()}


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_grade_lab_report(spark, sf0001):
    out = _outputs(jobs.grade_lab_report(spark, sf0001))
    same_rows(_rows(spark.read.parquet(out["grade_means_by_outcome"]["path"])),
              _rows(grades.grade_means_by_outcome(spark, sf0001)))
    assert out["top_grades"]["rows"] == grades.top_grades(spark, sf0001).count()


def test_survey_band_reports(spark, sf0001):
    out = _outputs(jobs.survey_band_reports(spark, sf0001))
    assert len(out) == 5
    same_rows(_rows(spark.read.parquet(out["report_activity"]["path"])), _rows(reports.report_activity(spark, sf0001)))
    same_rows(_rows(spark.read.parquet(out["report_sleep_quality"]["path"])),
              _rows(reports.report_sleep_quality(spark, sf0001)))


def test_survey_cohort_analysis(spark, sf0001):
    out = _outputs(jobs.survey_cohort_analysis(spark, sf0001))
    assert len(out) == 7
    same_rows(_rows(spark.read.parquet(out["archetype_counts"]["path"])), _rows(cohorts.archetype_counts(spark, sf0001)))
    same_rows(_rows(spark.read.parquet(out["first_vulnerable_record"]["path"])),
              _rows(cohorts.first_vulnerable_record(spark, sf0001)))
    same_rows(_rows(spark.read.parquet(out["top_study_loads"]["path"])), _rows(cohorts.top_study_loads(spark, sf0001)))
