"""Whitening against plain NumPy, over several blocks, with odd rows and vectors that do not vary."""

from __future__ import annotations

import numpy as np
import pytest

from stresslens.llm import whitening
from stresslens.llm.whitening import whiten

SCHEMA = "vec_id long, vector array<long>, block string, cells string"


def _table(spark, vectors, parts=5):
    return spark.createDataFrame([(i, v, "x", None) for i, v in vectors], SCHEMA).repartition(parts)


@pytest.fixture
def small_blocks(monkeypatch):
    monkeypatch.setattr(whitening, "BLOCK_ROWS", 16)


def test_equal_to_numpy(spark, small_blocks):
    rng = np.random.default_rng(4)
    x = np.floor(rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6)) * 50).astype(int) + 1_000_000
    odd = [(900, None), (901, [1, None, 3, 4, 5, 6]), (902, [1, 2]), (903, []), (None, x[0].tolist())]
    rows = whiten(spark, _table(spark, [*enumerate(x.tolist()), *odd]), components=4).toPandas()
    x = np.vstack([x, x[:1]])
    n, centred = len(x), x - x.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    expected = (centred @ vectors[:, ::-1] / np.sqrt(values[::-1]))[:, :4]
    rows = rows.sort_values(["vec_id", "component"])  # the missing id comes last
    found = rows.whitened.to_numpy().reshape(n, 4)
    assert np.abs(found * np.sign((found * expected).sum(axis=0)) - expected).max() < 1e-8
    assert (rows.deviation.to_numpy()[::4] == ((n * x - x.sum(axis=0)) ** 2).sum(axis=1)).all()
    assert np.allclose(rows.explained[:4], values[::-1][:4] / values.sum())
    assert set(rows.n) == {n} and set(rows.component) == {1, 2, 3, 4} and rows.identity_error.max() < 1e-8


def test_components_that_do_not_vary_are_null(spark, small_blocks):
    rows = whiten(spark, _table(spark, [(i, [i, 2 * i, 7]) for i in range(40)])).orderBy("vec_id", "component").collect()
    assert len(rows) == 120
    assert [r.whitened is None for r in rows[:3]] == [False, True, True] and rows[0].identity_error < 1e-9
    assert [round(r.explained, 9) for r in rows[:3]] == [1, 0, 0]


def test_one_vector_and_none(spark):
    rows = whiten(spark, _table(spark, [(1, [5, 6])])).collect()
    assert [tuple(r) for r in rows] == [(1, 1, 1, 0, None, None, None), (1, 2, 1, 0, None, None, None)]
    assert whiten(spark, _table(spark, [(1, None)])).count() == 0
    assert whiten(spark, _table(spark, [])).columns == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]


def test_deviations_beyond_64_bits_are_null(spark):
    rows = whiten(spark, _table(spark, [(1, [0, 0]), (2, [2**40, 1])])).collect()
    assert {r.deviation for r in rows} == {None}
