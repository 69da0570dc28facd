"""Banded reports against their expected-result SQL."""

from __future__ import annotations

import pytest

from conftest import duck, same_rows
from stresslens.plans import reports

CASES = [
    (reports.report_activity, reports.ACTIVITY_REPORT_SQL),
    (reports.report_career_concerns, reports.CAREER_CONCERNS_REPORT_SQL),
    (reports.report_teacher_relationship, reports.TEACHER_RELATIONSHIP_REPORT_SQL),
    (reports.report_social_support, reports.SOCIAL_SUPPORT_REPORT_SQL),
    (reports.report_sleep_quality, reports.SLEEP_QUALITY_REPORT_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, sf001, query, sql):
    got = [tuple(r) for r in query(spark, sf001).collect()]
    same_rows(got, duck(sql, sf001), ordered=True)


def test_report_survives_repartitioning(spark, sf001):
    from stresslens.plans.prepared import prepare, survey_inputs

    responses, ranges = survey_inputs(spark, sf001)
    a = [tuple(r) for r in reports.banded_report(prepare(responses, ranges), reports.SUPPORT_REPORT).collect()]
    b = [tuple(r) for r in reports.banded_report(
        prepare(responses.repartition(7, "school_id"), ranges), reports.SUPPORT_REPORT).collect()]
    same_rows(a, b, ordered=True)
