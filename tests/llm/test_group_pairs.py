"""Pairs of documents from different groups: none is lost and none inside a group arises."""

from __future__ import annotations

import itertools
import random

from stresslens.llm import jaccard_join
from stresslens.llm.jaccard_join import _pairs_between_groups


def test_pairs_between_groups(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "MEETING", 7)
    rng = random.Random(1)
    rows = [(token, node, 10, 0, rng.choice([1, 1, 1, 1, 2, 3]) if token else node) for token in range(4) for node in range(40)]
    expected = {(t, *sorted((a, b))) for (t, a, _, _, x), (u, b, _, _, y) in itertools.combinations(rows, 2) if t == u and x != y}
    found = [(r["token"], *sorted((r["node_a"], r["node_b"]))) for r in
             _pairs_between_groups(spark.createDataFrame(rows, "token long, node long, n long, at long, component long")).collect()]
    assert len(found) == len(set(found)) and set(found) == expected
