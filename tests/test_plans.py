"""Plan shape: no row-pair joins, pruned scans and partial aggregation before shuffles."""

from __future__ import annotations

import pytest

from stresslens.plans import cohorts, grades, quality, reports, schools, uploads, words

BATCH_QUERIES = [
    reports.report_activity, reports.report_career_concerns, cohorts.stress_category_counts,
    cohorts.vulnerable_students, cohorts.first_vulnerable_record, cohorts.top_performance_levels,
    cohorts.archetype_counts, cohorts.combination_counts, cohorts.stress_summary, cohorts.ratio_histogram,
    quality.validation_report, quality.invalid_survey_cells, quality.check_ranges, quality.check_missing,
    quality.survey_describe, quality.survey_histogram, quality.duplicate_count, quality.survey_head,
    uploads.survey_line_rejects, uploads.survey_upload_counts,
    grades.grade_mean_by_pass, words.word_totals, words.tokenize_lines, schools.stress_by_school,
]


def _plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


@pytest.mark.parametrize("query", BATCH_QUERIES, ids=[q.__name__ for q in BATCH_QUERIES])
def test_no_row_pair_joins(spark, sf0001, capsys, query):
    plan = _plan(query(spark, sf0001), capsys)
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan


def test_report_scan_reads_only_used_columns(spark, sf0001, capsys):
    plan = _plan(reports.report_activity(spark, sf0001), capsys)
    scans = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert scans
    for line in scans:
        schema = line.split("ReadSchema:")[1]
        assert "comment" not in schema and "school_id" not in schema and "anxiety_level" not in schema


@pytest.mark.parametrize("query", [reports.report_activity, words.word_totals, uploads.survey_upload_counts,
                                   schools.stress_by_school, cohorts.archetype_counts])
def test_grouping_is_partial_before_the_shuffle(spark, sf0001, capsys, query):
    plan = _plan(query(spark, sf0001), capsys)
    assert "partial_" in plan


def test_typed_filters_reach_the_parquet_scan(spark, sf0001, capsys):
    plan = _plan(grades.top_grades(spark, sf0001), capsys)
    assert "PushedFilters: [IsNotNull(TotalGrades), GreaterThan(TotalGrades,90.0)]" in plan
    plan = _plan(grades.passed_students(spark, sf0001), capsys)
    assert "EqualTo(isPass,true)" in plan


def test_a_large_upload_file_is_not_one_task(spark, sf0001, capsys):
    """Without a broadcast, lines meet their header by file and salt, and counts meet by file later."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(uploads.survey_upload_counts(spark, sf0001), capsys)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    top = plan[: plan.index("Join")]
    assert "Exchange hashpartitioning(file_name" in top and "_salt" in plan[plan.index("Join"):]


def test_upload_lines_are_split_once_not_per_answer(spark, sf0001, capsys):
    plan = _plan(uploads.accepted_rows(uploads.classify_lines(uploads.read_table(spark, sf0001, "survey_lines"))), capsys)
    assert plan.count("split(") <= 10  # there are 21 answers


def test_invalid_cells_are_told_by_one_test_for_all_answers(spark, sf0001, capsys):
    plan = _plan(quality.invalid_survey_cells(spark, sf0001), capsys)
    assert "lambda" not in plan and plan.count("RLIKE(") <= 10  # there are 21 answers


def test_a_folder_of_many_folders_is_listed_in_few_tasks(spark, tmp_path):
    for i in range(80):
        (tmp_path / f"file_name={i}").mkdir()
        (tmp_path / f"file_name={i}" / "part.txt").write_text("made up for the test\n")
    jobs = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("listing", "")
    try:
        assert len(spark.read.schema("value string, file_name string").text(str(tmp_path)).inputFiles()) == 80
    finally:
        spark.sparkContext.setJobGroup("", "")
    stages = [jobs.getStageInfo(s) for j in jobs.getJobIdsForGroup("listing") for s in jobs.getJobInfo(j).stageIds]
    assert stages and all(s.numTasks <= 64 for s in stages)
