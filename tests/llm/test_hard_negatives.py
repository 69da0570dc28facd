"""Hard negatives against brute force, over several blocks, with ties, short vectors and odd rows."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from stresslens.llm import hard_negatives
from stresslens.llm.hard_negatives import mine_hard_negatives, strassen

SCHEMA = "vec_id long, label int, embedding array<float>, score string, a string"


@pytest.mark.parametrize("shape", [(1, 1, 1), (70, 65, 33), (129, 64, 100), (200, 130, 77)])
def test_strassen_is_exact(shape):
    m, k, n = shape
    rng = np.random.default_rng(m)
    a, b = rng.integers(-(2**20), 2**20, (m, k)), rng.integers(-(2**20), 2**20, (n, k)).T
    assert (strassen(a, b) == a @ b).all()


def brute_force(rows, positives, negatives):
    fit = [(v, l, [math.floor(256 * x) for x in e]) for v, l, e, *_ in rows
           if None not in (v, l, e) and all(x is not None and math.isfinite(x) for x in e)]
    out = []
    for anchor, label, vector in fit:
        if anchor % 10:
            continue
        scored = sorted((-sum(map(int.__mul__, vector, e)), v, l) for v, l, e in fit if v != anchor)
        for best, positive, _ in [s for s in scored if s[2] == label][:positives]:
            hard = [s for s in scored if s[2] != label and -30 * best <= -100 * s[0] <= -90 * best][:negatives]
            out += [(anchor, positive, k + 1, s[1], -best, -s[0]) for k, s in enumerate(hard)]
    return sorted(out)


@pytest.mark.parametrize("block", [65_536, 40])
def test_equal_to_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", block)
    monkeypatch.setattr(hard_negatives, "CANDIDATE_TILE", 16)
    rng = random.Random(2)
    rows = [(i, rng.choice([0, 0, 0, 1, 2]), [rng.randint(-3, 9) / 4 for _ in range(rng.choice([6, 6, 4]))], "x", None) for i in range(300)]
    rows += [(310, 0, None, "x", None), (320, None, [1.0] * 6, "x", None), (330, 0, [1.0, None], "x", None),
             (340, 0, [float("nan")] * 6, "x", None), (350, 1, [float("inf")] * 6, "x", None), (None, 1, [1.0] * 6, "x", None), (360, 3, [], "x", None)]
    found = mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0, positives=3, negatives=4)
    assert sorted(tuple(r) for r in found.collect()) == brute_force(rows, 3, 4)


def test_repeated_rows_and_empty_tables(spark):
    rows = [(0, 1, [1.0], "x", None)] * 2 + [(1, 1, [1.0], "x", None), (2, 2, [0.5], "x", None), (2, 2, [0.5], "x", None)]
    found = mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") == 0)
    assert [tuple(r)[:4] for r in found.orderBy("rank").collect()] == [(0, 1, 1, 2), (0, 1, 2, 2)]
    assert mine_hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") == 0).count() == 0
    assert mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") == 9).count() == 0
