"""Jobs over both survey sources: their expected-result SQL, and laws where no SQL states the result."""

from __future__ import annotations

import collections
import datetime as dt
import os
import tempfile

import pytest
from stresslens.plans import clusters, early_warning, reports
from stresslens.session import new_run_dir
from stresslens.sources.tables import read_table


def test_stacked_reports_equal_each_report(spark, sf0001):
    found = collections.defaultdict(dict)
    for r in reports.reports_from_csv(spark, sf0001).collect():
        found[r["report"], r["band"]][r["measure"]] = r["value"]
    single = reports.report_career_concerns(spark, sf0001).collect()
    assert {b: v for (name, b), v in found.items() if name == "report_career_concerns"} == {
        r["Performance"]: {m: v for m, v in r.asDict().items() if m != "Performance"} for r in single}


def test_uploads_are_scored_by_their_factors_alone(spark, sf0001):
    scored = early_warning.score_uploads(spark, sf0001)
    rows = [r for r in scored.collect() if r["predicted_stress"] is not None and r["reported_stress"] in (0, 1, 2)]
    common = collections.Counter(r["reported_stress"] for r in rows).most_common(1)[0][1]
    assert sum(r["reported_stress"] == r["predicted_stress"] for r in rows) > common


def test_clusters_hold_every_student(spark, sf0001):
    found = clusters.lifestyle_clusters(spark, sf0001).collect()
    assert len(found) == 5 and all(r["student_count"] > 0 for r in found)
    assert sum(r["student_count"] for r in found) == read_table(spark, sf0001, "survey_responses").count()


def test_no_more_clusters_than_points(spark):
    points = spark.createDataFrame([(*[k / 2] * 6, float(k + 1)) for k in range(3)],
                                   ", ".join(f"{c} double" for c in clusters.POINT) + ", students double")
    assert sorted(clusters.find_clusters(points, 5)) == [(x,) * 6 for x in (0.0, 0.5, 1.0)]


def test_reports_read_the_only_copy_of_the_prepared_survey(spark, sf0001, monkeypatch, tmp_path):
    monkeypatch.setattr(reports, "new_run_dir", lambda *_: str(tmp_path / "run"))
    assert reports.reports_from_csv(spark, sf0001).count() > 0
    assert {f.name for f in (tmp_path / "run").iterdir()} == {"value_counts", "validation", "prepared"}
