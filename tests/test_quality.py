"""Profiling and validation queries against their expected-result SQL, plus properties."""

from __future__ import annotations

import math
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from conftest import duck, same_rows
from stresslens.operators.profile import describe_approx, group_counts, total_counts
from stresslens.operators.validation import invalid_cells
from stresslens.plans import quality as q
from stresslens.plans.prepared import valid_answers
from stresslens.session import new_run_dir

CASES = [
    (q.validation_report, q.VALIDATION_REPORT_SQL),
    (q.invalid_survey_cells, q.INVALID_SURVEY_CELLS_SQL),
    (q.check_non_numeric, q.CHECK_NON_NUMERIC_SQL),
    (q.check_ranges, q.CHECK_RANGES_SQL),
    (q.check_missing, q.CHECK_MISSING_SQL),
    (q.survey_shape, q.SURVEY_SHAPE_SQL),
    (q.survey_column_info, q.SURVEY_COLUMN_INFO_SQL),
    (q.survey_describe, q.SURVEY_DESCRIBE_SQL),
    (q.survey_histogram, q.SURVEY_HISTOGRAM_SQL),
    (q.duplicate_count, q.DUPLICATE_COUNT_SQL),
    (q.survey_head, q.SURVEY_HEAD_SQL),
    (q.prepare_survey, q.PREPARE_SURVEY_SQL),
    (q.republish_survey, q.REPUBLISH_SURVEY_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, query, sql):
    got = [tuple(r) for r in query(spark, sf001).collect()]
    same_rows(got, duck(sql, sf001))


def test_invalid_cells_of_odd_rows(spark):
    """Made-up answers: no key, a row that comes twice, and texts at the edge of what is valid."""
    survey = spark.createDataFrame([(None, None, "2"), (1, "x", "3"), (1, "x", "3"), (2, " 5 ", "+2.0"), (3, "NaN", "1.5"), (4, "3\t", "9" * 400)],
                                   "response_id long, safety string, stress_level string")
    found = lambda df: sorted((tuple(r) for r in invalid_cells(df, "response_id", {"safety": (0, 5), "stress_level": (0, 2)}, ["safety", "stress_level"]).collect()), key=str)
    twice = [(1, "safety", "x", "non_numeric"), (1, "stress_level", "3", "out_of_range")] * 2
    assert found(survey) == sorted([
        (None, "safety", None, "missing"), *twice, (3, "safety", "NaN", "missing"), (3, "stress_level", "1.5", "not_whole"),
        (4, "safety", "3\t", "non_numeric"), (4, "stress_level", "9" * 400, "out_of_range")], key=str)
    assert found(survey.limit(0)) == []


def test_describe_approx_quartiles_have_their_rank(spark, sf001):
    from stresslens.plans.prepared import survey_inputs, valid_answers
    valid = valid_answers(*survey_inputs(spark, sf001))
    exact = {r["column_name"]: r for r in q.survey_describe(spark, sf001).collect()}
    for r in q.survey_describe_approx(spark, sf001).collect():
        e = exact[r["column_name"]]
        for k in ("count", "min", "max"):
            assert r[k] == e[k]
        assert abs(r["mean"] - e["mean"]) < 1e-9 and abs(r["std"] - e["std"]) < 1e-9
        x = F.col(r["column_name"])
        for share, k in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
            below, up_to = valid.agg(F.count_if(x < r[k]), F.count_if(x <= r[k])).first()
            assert below - 0.01 * r["count"] < share * r["count"] <= up_to + 0.01 * r["count"]


def test_sketched_quartiles_of_a_million_different_values(spark):
    """Squares of 0 to 999,999 in a mixed order, beside a column without values."""
    n = 1_000_000
    df = spark.range(0, n, 1, 12).select((F.col("id") * 7919 % n).alias("root"), F.lit(None).cast("double").alias("none")) \
        .select((F.col("root") * F.col("root")).alias("square"), "none")
    found = {r["column_name"]: r for r in describe_approx(df, ["square", "none"]).collect()}
    r = found["square"]
    for share, k in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
        root = math.isqrt(int(r[k]))
        assert root * root == r[k] and abs(root - share * n) <= 0.01 * n
    mean, std = df.agg(F.avg("square"), F.stddev("square")).first()
    assert (r["count"], r["min"], r["max"]) == (n, 0, (n - 1) ** 2)
    assert abs(r["mean"] / mean - 1) < 1e-9 and abs(r["std"] / std - 1) < 1e-9
    assert tuple(found["none"])[1:] == (0, *[None] * 7)


def test_histogram_counts_sum_to_valid_counts(spark, sf001):
    counts = {r["column_name"]: r["count"] for r in q.survey_describe(spark, sf001).collect()}
    sums = {}
    for r in q.survey_histogram(spark, sf001).collect():
        sums[r["column_name"]] = sums.get(r["column_name"], 0) + r["count"]
    assert sums == counts


def test_prepared_values_in_unit_range(spark, sf001):
    df = q.prepare_survey(spark, sf001)
    for c in ("anxiety_level", "depression", "sleep_quality"):
        lo, hi = df.agg(F.min(c), F.max(c)).first()
        assert lo == 0.0 and hi == 1.0


def test_correlation_matrix_matches_sql(spark, sf001):
    got = [tuple(r) for r in q.correlation_matrix(spark, sf001).collect()]
    assert len(got) == 441
    same_rows(got, duck(q.CORRELATION_MATRIX_SQL, sf001))
    pairs = [tuple(r) for r in q.correlated_pairs(spark, sf001).collect()]
    same_rows(pairs, duck(q.CORRELATED_PAIRS_SQL, sf001))
    r = {(a, b): v for a, b, v in got}
    for (a, b), v in r.items():
        assert v == r[(b, a)]


def test_correlation_of_constant_column_is_null(spark):
    from stresslens.operators.correlation import correlation_matrix
    df = spark.createDataFrame([(1, 5, 2), (2, 5, 4), (3, 5, None), (None, 5, 1)], "a int, c int, b int")
    got = {(r["column_a"], r["column_b"]): r["r"] for r in correlation_matrix(df, ["a", "c", "b"]).collect()}
    assert got[("a", "c")] is None and got[("c", "c")] is None
    assert got[("a", "a")] == 1.0
    assert abs(got[("a", "b")] - 1.0) < 1e-12


def test_a_new_survey_replaces_the_published_one_unless_it_fails(spark, monkeypatch):
    """Made-up answers: readers find the last complete run's rows only."""
    output, ranges = new_run_dir(spark, "test-published"), {"anxiety_level": (0, 21), "stress_level": (0, 2)}
    answers = lambda *rows: spark.createDataFrame(rows, "response_id long, anxiety_level string, stress_level string")
    monkeypatch.setattr(q, "PREPARED_SCHEMA", StructType([f for f in q.PREPARED_SCHEMA if f.name in ("response_id", *ranges)]))
    read = lambda: sorted(tuple(r) for r in q.published_survey(spark, output).collect())
    q.publish_survey(answers((1, "3", "2"), (2, "13", "x")), ranges, output)
    assert read() == [(1, 0.0, 2), (2, 1.0, None)]
    with monkeypatch.context() as broken:  # what was written does not read back
        broken.setattr(q, "same_rows", lambda a, b: False)
        with pytest.raises(RuntimeError):
            q.publish_survey(answers((3, "1", "1")), ranges, output)
    assert read() == [(1, 0.0, 2), (2, 1.0, None)]
    q.publish_survey(answers((4, "7", "0")), ranges, output)
    assert read() == [(4, 0.0, 0)]


def test_preparing_again_replaces_the_output(spark, sf0001, monkeypatch):
    monkeypatch.setattr(q, "shared_dir", lambda _: new_run)
    new_run = new_run_dir(spark, "test-prepare")
    first, second = (q.prepare_survey(spark, sf0001) for _ in range(2))
    assert set(first.inputFiles()).isdisjoint(second.inputFiles())
    assert set(q.published_survey(spark, f"{new_run}/stresslens/prepared-survey").inputFiles()) == set(second.inputFiles())


def test_a_survey_parsed_before_is_published_without_parsing_it_again(spark):
    ranges = {"anxiety_level": (0, 21), "stress_level": (0, 2)}
    survey = spark.createDataFrame([(1, 1, "3", "2"), (2, 1, "13", "x"), (3, 2, "21", "1")], "response_id long, part int, anxiety_level string, stress_level string")
    unread = survey.withColumn("anxiety_level", F.raise_error(F.lit("parsed again")).cast("string"))
    counts, valid = group_counts(survey, [*ranges], by=["part"]), valid_answers(survey, ranges, keep=["part"])
    found = q.publish_survey(unread, ranges, new_run_dir(spark, "test-parsed"), total_counts(counts.filter("part = 1"), [*ranges]), valid.filter("part = 1"))
    assert sorted((r["response_id"], r["anxiety_level"]) for r in found.select("response_id", "anxiety_level").collect()) == [(1, 0.0), (2, 1.0)]


def test_a_published_survey_is_stored_once(spark):
    """Made-up answers, one row without a key and one that comes twice; no answer to the last question is valid."""
    ranges = {"anxiety_level": (0, 21), "stress_level": (0, 2)}
    survey = spark.createDataFrame([(None, "3", None), (1, "13", "x"), (1, "13", "x")], "response_id long, anxiety_level string, stress_level string")
    for rows, expected in ((survey, [(1, 1.0, None, None), (1, 1.0, None, None), (None, 0.0, None, None)]), (survey.limit(0), [])):
        output = new_run_dir(spark, "test-once")
        found = q.publish_survey(rows, ranges, output).select("response_id", "anxiety_level", "safety", "stress_level")
        assert sorted((tuple(r) for r in found.collect()), key=str) == expected
        assert {f.name for f in Path(q.current_version(spark, output).removeprefix("file:")).iterdir()} == {"value_counts", "validation", "prepared"}
