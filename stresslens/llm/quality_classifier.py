"""A quality classifier for whole texts: naive Bayes support vectors.

Texts are sets of hashed byte n-grams.  Each n-gram is scaled by the log ratio of how often
it occurs in good and in bad texts (the naive Bayes part); a linear model with hinge loss
is then fitted on the scaled indicators by dual coordinate descent.  Margins become
probabilities by a logistic curve fitted on texts that the model did not see.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stresslens.llm.arrow_text import IN_WORD, Fingerprints, Texts, byte_class, runs, slices

FEATURE_BITS = 16
NGRAMS = (2, 3, 4)
REPEAT_LEVELS = (0.0, 0.02, 0.1, 0.3)
FEATURES = (1 << FEATURE_BITS) + 2 * len(REPEAT_LEVELS)
TRAINING_TEXTS = 6_000
IN_LINE = ~byte_class(b"\n")
_SPREAD = np.uint32(0x9E3779B1)


def text_features(texts: Texts) -> Iterator[np.ndarray]:
    """Per row, the set of features as a table of True and False.

    Byte n-grams cannot say that a word or line repeats the one before it, whatever it is.
    Such pairs are features of their own, one for every level of their share of the text.
    """
    data = texts.data.astype(np.uint32)
    codes = []
    for n in NGRAMS:
        size = max(len(data) - n + 1, 0)
        code = np.full(size, n, dtype=np.uint32)
        for k in range(n):
            code = code * np.uint32(0x01000193) ^ data[k : k + size]
        codes.append(((code * _SPREAD) >> np.uint32(32 - FEATURE_BITS)).astype(np.uint16))
    prints = Fingerprints(texts.data)
    repeats = np.concatenate([_repeats(texts, prints, table) for table in (IN_WORD, IN_LINE)], axis=1)
    for row, (start, end) in enumerate(zip(texts.bounds[:-1].tolist(), texts.bounds[1:].tolist())):
        present = np.zeros(FEATURES, dtype=bool)
        for n, code in zip(NGRAMS, codes):
            present[code[start : max(end - n + 1, start)]] = True
        present[1 << FEATURE_BITS :] = repeats[row]
        yield present


def _repeats(texts: Texts, prints: Fingerprints, inside: np.ndarray) -> np.ndarray:
    """Per row, which levels the share of units that equal the unit before them exceeds."""
    starts, ends = runs(inside[texts.data], texts.bounds)
    units, bounds = prints.of(starts, ends), np.searchsorted(starts, texts.bounds)
    again = np.zeros(len(units) + 1, dtype=np.int64)
    again[2:] = units[1:] == units[:-1]
    again[bounds[:-1] + 1 - (bounds[:-1] == len(units))] = 0  # the first unit of a row repeats nothing
    sums = np.cumsum(again)[bounds]
    return np.diff(sums)[:, None] > np.array(REPEAT_LEVELS) * np.maximum(np.diff(bounds), 1)[:, None]


@dataclass(frozen=True)
class QualityModel:
    """``weights`` already carry the log-count ratios; ``squares`` are the squared ratios,
    which give a text's length in the scaled space."""

    weights: np.ndarray
    squares: np.ndarray
    bias: float
    slope: float = 1.0
    shift: float = 0.0

    def margins(self, texts: Texts) -> np.ndarray:
        table = np.column_stack([self.weights, self.squares]).astype(np.float32)
        sums = np.array([present.astype(np.float32) @ table for present in text_features(texts)]).reshape(-1, 2)
        return sums[:, 0] / np.sqrt(np.maximum(sums[:, 1], 1e-9)) + self.bias

    def scores(self, texts: Texts) -> np.ndarray:
        """Probability that each text is of good quality; an empty text gets the one of its bias."""
        return 1 / (1 + np.exp(-np.clip(self.slope * self.margins(texts) + self.shift, -30, 30)))


def fit_margin(rows: list[np.ndarray], good: np.ndarray, cost: float = 10.0, epochs: int = 20,
               seed: int = 1) -> QualityModel:
    """Fit on sets of feature numbers: log-count ratios, then hinge loss by dual coordinate
    descent (one text's dual variable at a time, texts in random order in every epoch)."""
    counts = np.ones((2, FEATURES))
    for row, y in zip(rows, good):
        counts[int(y), row] += 1
    ratios = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())
    lengths = [np.sqrt(max((ratios[row] ** 2).sum(), 1e-9)) for row in rows]
    signs = np.where(good, 1.0, -1.0)
    weights, bias, duals = np.zeros(FEATURES), 0.0, np.zeros(len(rows))
    order = np.random.default_rng(seed)
    for _ in range(epochs):
        for i in order.permutation(len(rows)):
            values = ratios[rows[i]] / lengths[i]
            slack = 1 - signs[i] * (weights[rows[i]] @ values + bias)
            dual = min(max(duals[i] + slack / 2, 0.0), cost)  # each text and the bias have length 1
            if dual != duals[i]:
                step = signs[i] * (dual - duals[i])
                weights[rows[i]] += step * values
                bias += step
                duals[i] = dual
    return QualityModel(weights * ratios, ratios**2, bias)


def fit_curve(margins: np.ndarray, good: np.ndarray, importance: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the logistic curve from margins to probabilities, by Newton steps."""
    slope, shift = 1.0, 0.0
    target = np.where(good, 0.98, 0.02)
    inputs = np.column_stack([margins, np.ones(len(margins))])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(inputs @ [slope, shift], -30, 30)))
        gradient = inputs.T @ (importance * (p - target)) + 1e-3 * np.array([slope, shift])
        curve = (inputs * (importance * np.maximum(p * (1 - p), 1e-4))[:, None]).T @ inputs + 1e-3 * np.eye(2)
        step = np.linalg.solve(curve, gradient)
        slope, shift = slope - np.clip(step[0], -5, 5), shift - np.clip(step[1], -5, 5)
    return max(slope, 1e-3), shift


def train_quality_model(documents: DataFrame, labels: DataFrame, max_texts: int = TRAINING_TEXTS) -> QualityModel | None:
    """Learn from labelled texts (``quality`` 1 or 0); None when there is not one of each.

    At most ``max_texts`` texts are read, up to half of each label, chosen by a hash of
    doc_id.  A quarter of them sets the probability curve, weighted so that both labels have
    the share they have among all ``labels``.  One task does the fitting.
    """
    known = labels.filter("quality in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    shares = dict(known.groupBy("quality").count().collect())
    if len(shares) < 2:
        return None
    mixed = lambda q: known.filter(F.col("quality") == q).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_texts // 2)
    chosen = F.broadcast(mixed(0).unionByName(mixed(1)))  # at most max_texts ids
    sample = documents.select("doc_id", "text").join(chosen, "doc_id") \
        .select("doc_id", "quality", (F.xxhash64("doc_id", F.lit(7)) % 4 == 0).alias("aside"), "text")

    def fit(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, good, aside = [], [], []
        for batch, texts in slices(batches, "text"):
            rows.extend(np.flatnonzero(present).astype(np.int32) for present in text_features(texts))
            good.extend(q == 1 for q in batch.column("quality").to_pylist())
            aside.extend(batch.column("aside").to_pylist())
        good, aside = np.array(good, dtype=bool), np.array(aside, dtype=bool)
        if len(set(good[~aside])) < 2:
            aside[:] = False
        held = np.flatnonzero(aside) if len(set(good[aside])) == 2 else np.arange(len(rows))
        first = fit_margin([r for r, a in zip(rows, aside) if not a], good[~aside])
        margins = np.array([first.weights[rows[i]].sum() / np.sqrt(max(first.squares[rows[i]].sum(), 1e-9)) for i in held])
        share = np.array([shares[int(g)] for g in good[held]]) / sum(shares.values())
        rate = np.where(good[held], good[held].mean(), 1 - good[held].mean())
        slope, shift = fit_curve(margins + first.bias, good[held], share / rate)
        yield pa.RecordBatch.from_arrays([pa.array([x]) for x in (
            first.weights.tolist(), first.squares.tolist(), [first.bias, slope, shift])], ["weights", "squares", "curve"])

    found = sample.repartition(1).sortWithinPartitions("doc_id").mapInArrow(fit, "weights array<double>, squares array<double>, curve array<double>").first()
    return QualityModel(np.array(found["weights"]), np.array(found["squares"]), *found["curve"])


def score_quality(documents: DataFrame, model: QualityModel | None) -> DataFrame:
    """``doc_id`` and ``score`` of every document, from its whole text alone; without a model
    every score is 1.  A NULL text scores as an empty one."""

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in slices(batches, "text"):
            scores = model.scores(texts) if model else np.ones(texts.rows)
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(scores.astype(np.float64))], ["doc_id", "score"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(score, "doc_id long, score double")


def keep_good_texts(documents: DataFrame, model: QualityModel | None, least: float) -> DataFrame:
    """The documents that score ``least`` or more, with all their columns; all, without a model."""
    if model is None:
        return documents

    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in slices(batches, "text"):
            yield rows.filter(pa.array(model.scores(texts) >= least))

    return documents.mapInArrow(keep, documents.schema)
