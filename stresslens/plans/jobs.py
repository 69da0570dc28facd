"""Whole jobs: each prepares its input once, writes every result table, and returns a manifest.

The shared input (parsed films, prepared survey) is written to the job's folder under the
shared folder and read back, so every result reads one materialized table instead of
repeating the parsing or the scaling, and an executor loss costs a re-read.  The manifest
has one row per written table: its name, row count and path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stresslens.functions.banding import ceil_double
from stresslens.operators.aggregates import arg_max, arg_min, cohort, count_where, group_mean, mean_where
from stresslens.operators.ranking import number_rows
from stresslens.plans import cohorts
from stresslens.plans.films import load_films_to
from stresslens.plans.prepared import prepare, survey_inputs
from stresslens.plans.reports import REPORTS, banded_report
from stresslens.recipes import FILM_YEAR_CUTOFF, TOP_GRADE
from stresslens.session import new_run_dir
from stresslens.sources.sinks import write_parquet
from stresslens.sources.tables import read_table

MANIFEST_SCHEMA = "output string, rows bigint, path string"


def write_outputs(spark: SparkSession, out_dir: str, outputs: dict[str, DataFrame]) -> DataFrame:
    """Write each named result as Parquet under ``out_dir`` and return the manifest."""
    entries = []
    for name, df in outputs.items():
        path = f"{out_dir}/{name}"
        write_parquet(df, path)
        entries.append((name, spark.read.parquet(path).count(), path))
    return spark.createDataFrame(entries, MANIFEST_SCHEMA)


def film_lab_job(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """Parse the film lines once, then count, round up, find newest and lowest rated, and sort."""
    films = load_films_to(spark, folder, out_dir)
    return write_outputs(spark, out_dir, {
        "films_before_2000": count_where(films, {"film_count": F.col("year") < FILM_YEAR_CUTOFF}),
        "films_ceiling_ratings": films.withColumn("rating", ceil_double("rating")),
        "newest_film": arg_max(films, ["year", "line_no"]),
        "lowest_rated_film": arg_min(films, [F.col("rating"), -F.col("line_no")]),
        "films_by_year": number_rows(films, ["year", "line_no"], "position"),
    })


def film_lab_report(spark: SparkSession, folder: str) -> DataFrame:
    """The whole film job in a fresh folder under the shared folder."""
    return film_lab_job(spark, folder, new_run_dir(spark, "film_lab_report"))


def grade_lab_job(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """Failed and passed means, means per flag and the records above 90."""
    grades = read_table(spark, folder, "grade_records")
    return write_outputs(spark, out_dir, {
        "grade_means_by_outcome": mean_where(grades, "TotalGrades", {
            "Avg_Failed": F.col("isPass") == F.lit(False), "Avg_Passed": F.col("isPass") == F.lit(True)}),
        "grade_mean_by_pass": group_mean(grades, ["isPass"], "TotalGrades", mean_name="Average_Grade"),
        "top_grades": cohort(grades, F.col("TotalGrades") > TOP_GRADE),
    })


def grade_lab_report(spark: SparkSession, folder: str) -> DataFrame:
    """The whole grades job in a fresh folder under the shared folder."""
    return grade_lab_job(spark, folder, new_run_dir(spark, "grade_lab_report"))


def _prepared_once(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    responses, ranges = survey_inputs(spark, folder, spread_rows=True)
    write_parquet(prepare(responses, ranges), f"{out_dir}/prepared")
    return spark.read.parquet(f"{out_dir}/prepared")


def survey_band_job(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """Prepare the survey once and write the five banded reports."""
    prepared = _prepared_once(spark, folder, out_dir)
    return write_outputs(spark, out_dir, {f"report_{k}": banded_report(prepared, r) for k, r in REPORTS.items()})


def survey_band_reports(spark: SparkSession, folder: str) -> DataFrame:
    """The whole reporting job in a fresh folder under the shared folder."""
    return survey_band_job(spark, folder, new_run_dir(spark, "survey_band_reports"))


def survey_cohort_job(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """Prepare the survey once and write the cohort, segment and top-five tables."""
    prepared = _prepared_once(spark, folder, out_dir)
    raw, ranges = survey_inputs(spark, folder)
    return write_outputs(spark, out_dir, {
        "stress_category_counts": cohorts.stress_category_counts_of(raw),
        "first_vulnerable_record": cohorts.first_vulnerable_record_of(prepared, raw, ranges),
        "top_performance_levels": cohorts.top_performance_levels_of(prepared),
        "archetype_counts": cohorts.archetype_counts_of(prepared),
        "ratio_histogram": cohorts.ratio_histogram_of(prepared),
        "balanced_sample": cohorts.balanced_sample_of(prepared),
        "top_study_loads": cohorts.top_study_loads_of(prepared),
    })


def survey_cohort_analysis(spark: SparkSession, folder: str) -> DataFrame:
    """The whole cohort job in a fresh folder under the shared folder."""
    return survey_cohort_job(spark, folder, new_run_dir(spark, "survey_cohort_analysis"))
