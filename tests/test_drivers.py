"""Areas, factors, words, weeks and months against hand-made cases, plain NumPy and SQL."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from conftest import duck, same_rows
from stresslens.plans import comments, drivers, early_warning, schools
from stresslens.recipes import FACTOR_AREAS, FACTOR_GROUPS, FACTORS, LABEL, SURVEY_COLUMNS

CASES = [
    (drivers.burden_by_area, drivers.BURDEN_BY_AREA_SQL),
    (comments.comment_words_by_stress, comments.COMMENT_WORDS_BY_STRESS_SQL),
    (schools.school_stress_trend, schools.SCHOOL_STRESS_TREND_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, query, sql):
    same_rows([tuple(r) for r in query(spark, sf001).collect()], duck(sql, sf001))


def test_every_factor_has_its_area(spark, sf0001, capsys):
    assert tuple(f for f, _, _ in FACTOR_AREAS) == FACTORS
    assert [len(g) for g in FACTOR_GROUPS.values()] == [4] * 5
    drivers.burden_by_area(spark, sf0001).explain()
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan


def test_least_squares_equals_numpy(spark):
    rng = np.random.default_rng(3)
    x = rng.integers(0, 6, (400, 3))
    x[:, 2] += x[:, 0]
    y = 2 * x[:, 0] - x[:, 1] + rng.integers(0, 3, 400)
    df = spark.createDataFrame(np.column_stack([x, y]).tolist(), "a int, b int, c int, y int")
    found = drivers.least_squares(df, ["a", "b", "c"], "y")
    design = np.column_stack([x, np.ones(400)])
    expected = np.linalg.lstsq(design, y, rcond=None)[0]
    inflation = np.diag(np.linalg.inv(np.corrcoef(x.T)))
    for i, f in enumerate("abc"):
        assert found[f] == (pytest.approx(expected[i], rel=1e-9), pytest.approx(inflation[i], rel=1e-9))


@pytest.mark.parametrize("rows", [[], [(1, 2, 3)], [(i, 5, i) for i in range(9)], [(i, 3 * i + 1, i * i) for i in range(9)]],
                         ids=["none", "one", "constant", "one follows from another"])
def test_fits_without_a_single_solution_are_null(spark, rows):
    df = spark.createDataFrame(rows, "a int, b int, y int")
    assert drivers.least_squares(df, ["a", "b"], "y") == {"a": (None, None), "b": (None, None)}


def test_words_count_once_per_comment(spark):
    """Made-up comments: case makes no difference, commas and double spaces are kept apart."""
    rows = [("Ja ja  nein,", 2.0), ("ja nein", 0.0), ("", 0.0), ("nein,", 2.0)]
    found = {r["word"]: tuple(r)[1:] for r in comments.words_by_stress(spark.createDataFrame(rows, "comment string, stress double")).collect()}
    assert found == {"ja": (2, 1, 1.0), "nein,": (2, 2, 2.0), "nein": (1, 0, 0.0)}
    calm = comments.words_by_stress(spark.createDataFrame([("ja", 1.0)], "comment string, stress double"))
    assert [tuple(r) for r in calm.collect()] == [("ja", 1, 0, None)]


def _survey(spark, path, rows):
    """A made-up survey: per row a school, when it was sent, the stress answer and a comment."""
    answers = ", ".join(f"{c} string" for c in SURVEY_COLUMNS)
    full = [(i, school, at, at, *["1"] * len(FACTORS), stress, comment) for i, (school, at, stress, comment) in enumerate(rows)]
    spark.createDataFrame(full, f"response_id long, school_id long, submitted_at timestamp, received_at timestamp, {answers}, comment string") \
        .write.parquet(f"{path}/survey_responses.parquet")
    spark.createDataFrame([(c, 0, 2) for c in SURVEY_COLUMNS], "column_name string, min_value int, max_value int") \
        .write.parquet(f"{path}/survey_codebook.parquet")


def test_weeks_begin_on_monday_and_look_back_four(spark, tmp_path):
    at = lambda month, day, hour=12: dt.datetime(2026, month, day, hour, 59, tzinfo=dt.timezone.utc)
    _survey(spark, tmp_path, [
        (1, at(3, 1, 23), "2", None),  # a Sunday
        (1, at(3, 2, 0), "0", None), (1, at(3, 8, 23), "1", None), (1, at(3, 30), "2", None), (1, at(4, 6), "1", None),
        (None, at(3, 2), "1", None), (2, at(3, 2), "x", None), (2, at(3, 3), "1", None)])
    found = {(r["school_id"], r["week"].isoformat()): tuple(r)[2:] for r in schools.school_stress_trend(spark, str(tmp_path)).collect()}
    assert found == {
        (1, "2026-02-23"): (1, 2.0, None, None), (1, "2026-03-02"): (2, 0.5, 2.0, -1.5), (1, "2026-03-30"): (1, 2.0, 0.5, 1.5),
        (1, "2026-04-06"): (1, 1.0, 2.0, -1.0), (2, "2026-03-02"): (1, 1.0, None, None)}


def test_backtest_learns_from_earlier_rows_only(spark):
    """A made-up sign of stress that turns round: a model of the first months is wrong ever after."""
    at = lambda month, day=1, hour=0: dt.datetime(2026, month, day, hour, tzinfo=dt.timezone.utc)
    rows = [(at(1 + i % 6, 5), 2 * (i % 2), *[float(i % 2)] * len(FACTORS)) for i in range(60)]
    rows += [(at(7), 2, *[1.0] * len(FACTORS)), (at(7, 31, 23), 2, *[0.0] * len(FACTORS)), (at(9), 0, *[1.0] * len(FACTORS))]
    df = spark.createDataFrame(rows, "submitted_at timestamp, label int, " + ", ".join(f"{f} double" for f in FACTORS))
    found = {r["month"].isoformat(): tuple(r)[1:] for r in early_warning.backtest(df).collect()}
    assert found == {"2026-07-01": (2, 2, 0.5, 0.5), "2026-09-01": (1, 0, 0.0, None)}
    assert [tuple(r)[1:] for r in early_warning.backtest(df.filter("submitted_at >= '2026-09-01'")).collect()] == [(1, 0, None, None)]


def test_backtest_beats_the_most_common_level(spark, sf001):
    months = early_warning.backtest_stress_model(spark, sf001).collect()
    right = sum(r["accuracy"] * r["student_count"] for r in months)
    assert right / sum(r["student_count"] for r in months) > 0.6
    assert LABEL not in months[0].asDict()
