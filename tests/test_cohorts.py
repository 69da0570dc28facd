"""Survey cohort, group and top-k queries against their expected-result SQL."""

from __future__ import annotations

import pytest

from conftest import duck, same_rows
from stresslens.plans import cohorts as q

CASES = [
    (q.stress_category_counts, q.STRESS_CATEGORY_COUNTS_SQL, False),
    (q.mean_stress, q.MEAN_STRESS_SQL, False),
    (q.high_anxiety_count, q.HIGH_ANXIETY_COUNT_SQL, False),
    (q.vulnerable_students, q.VULNERABLE_STUDENTS_SQL, False),
    (q.first_vulnerable_record, q.FIRST_VULNERABLE_RECORD_SQL, False),
    (q.balanced_students, q.BALANCED_STUDENTS_SQL, False),
    (q.anxious_stressed_students, q.ANXIOUS_STRESSED_STUDENTS_SQL, False),
    (q.extreme_students, q.EXTREME_STUDENTS_SQL, False),
    (q.extreme_count, q.EXTREME_COUNT_SQL, False),
    (q.extreme_head, q.EXTREME_HEAD_SQL, True),
    (q.stress_by_performance, q.STRESS_BY_PERFORMANCE_SQL, False),
    (q.top_performance_levels, q.TOP_PERFORMANCE_LEVELS_SQL, True),
    (q.sleep_by_stress, q.SLEEP_BY_STRESS_SQL, False),
    (q.stress_by_study_load, q.STRESS_BY_STUDY_LOAD_SQL, False),
    (q.top_study_loads, q.TOP_STUDY_LOADS_SQL, True),
    (q.stress_by_support, q.STRESS_BY_SUPPORT_SQL, False),
    (q.stress_by_performance_strict, q.STRESS_BY_PERFORMANCE_STRICT_SQL, False),
    (q.archetype_counts, q.ARCHETYPE_COUNTS_SQL, False),
    (q.top_archetypes, q.TOP_ARCHETYPES_SQL, True),
    (q.combination_counts, q.COMBINATION_COUNTS_SQL, False),
    (q.most_common_combination, q.MOST_COMMON_COMBINATION_SQL, True),
    (q.ratio_histogram, q.RATIO_HISTOGRAM_SQL, False),
    (q.stress_summary, q.STRESS_SUMMARY_SQL, True),
]


@pytest.mark.parametrize("query,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, query, sql, ordered):
    got = [tuple(r) for r in query(spark, sf001).collect()]
    same_rows(got, duck(sql, sf001), ordered=ordered)


def test_combination_counts_sorted(spark, sf001):
    counts = [r["student_count"] for r in q.combination_counts(spark, sf001).collect()]
    assert counts == sorted(counts, reverse=True)


def test_balanced_sample_is_repeatable_subset(spark, sf001):
    balanced = {tuple(r) for r in q.balanced_students(spark, sf001).collect()}
    a = [tuple(r) for r in q.balanced_sample(spark, sf001).collect()]
    b = [tuple(r) for r in q.balanced_sample(spark, sf001).collect()]
    assert len(a) == min(5, len(balanced)) or len(a) == 5
    assert set(a) <= balanced
    assert sorted(a) == sorted(b)
    other = [tuple(r) for r in q.balanced_sample(spark, sf001, seed=7).collect()]
    assert set(other) <= balanced
