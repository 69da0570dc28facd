"""Per-school and per-day survey views against their expected-result SQL."""

from __future__ import annotations

import pytest

from conftest import duck, same_rows
from stresslens.plans import schools, uploads

CASES = [
    (schools.stress_by_school, schools.STRESS_BY_SCHOOL_SQL),
    (schools.late_submissions, schools.LATE_SUBMISSIONS_SQL),
    (schools.school_report_lines, schools.SCHOOL_REPORT_LINES_SQL),
    (uploads.upload_stress_labels, uploads.UPLOAD_STRESS_LABELS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, query, sql):
    got = [tuple(r) for r in query(spark, sf001).collect()]
    same_rows(got, duck(sql, sf001))


def test_hot_school_is_one_row(spark, sf001):
    rows = schools.stress_by_school(spark, sf001).orderBy("responses", ascending=False).collect()
    total = sum(r["responses"] for r in rows)
    assert rows[0]["responses"] / total > 0.05
    assert len({r["school_id"] for r in rows}) == len(rows)
