"""The numeric cores of the corpus operators against trying everything."""

from __future__ import annotations

import itertools
import random
import re

import numpy as np

from stresslens.llm.packing import slot_ranks
from stresslens.llm.quality_classifier import fit_margin
from stresslens.llm.quality_rules import N_FEATURES, ChainModel, Lines
from stresslens.llm.token_counts import WORD_START, count_tokens, piece_model_path, piece_vocabulary


def test_viterbi_finds_the_best_of_all_label_sequences():
    rng = np.random.default_rng(7)
    for _ in range(30):
        counts = rng.integers(0, 7, 5)
        bounds = np.concatenate([[0], np.cumsum(counts)])
        features = rng.integers(0, 2, (bounds[-1], N_FEATURES)).astype(float)
        model = ChainModel(rng.normal(size=(N_FEATURES, 2)), 2 * rng.normal(size=(2, 2)))
        labels = model.decode(Lines(bounds, np.ones(bounds[-1]), features, np.zeros(bounds[-1], dtype=bool)))
        scores = features @ model.weights
        for start, end in zip(bounds[:-1], bounds[1:]):
            total = lambda path: sum(scores[start + k, x] for k, x in enumerate(path)) + sum(model.steps[x, y] for x, y in zip(path, path[1:]))
            best = max(itertools.product((0, 1), repeat=int(end - start)), key=total)
            assert tuple(labels[start:end]) == best


def test_slots_are_served_like_a_round_robin_by_credit():
    """Slot by slot, the queue whose next slot is due first is served; the first of equals goes first."""
    rng = random.Random(3)
    for _ in range(30):
        shares = np.array([rng.randint(1, 9) for _ in range(4)])
        counts = np.array([rng.randint(0, 25) for _ in range(4)])
        served, places = [0] * 4, {}
        for place in range(counts.sum()):
            queue = min((q for q in range(4) if served[q] < counts[q]), key=lambda q: ((2 * served[q] + 1) / shares[q], q))
            places[queue, served[queue]] = place
            served[queue] += 1
        for queue in range(4):
            assert slot_ranks(queue, np.arange(counts[queue]), shares, counts).tolist() == [places[queue, k] for k in range(counts[queue])]


def test_coordinate_descent_reaches_the_least_loss():
    """The loss is convex, so a point from which no small step leads down is the best one."""
    rng = np.random.default_rng(5)
    rows = [np.unique(np.concatenate([rng.choice(30, 8), rng.choice(15, 3) + 15 * (k % 2)])) for k in range(40)]
    good = np.arange(40) % 2 == 0
    good[:4] = ~good[:4]
    model = fit_margin(rows, good, cost=1.0, epochs=3000)
    ratios = np.sqrt(model.squares[:30])
    used = np.where(ratios > 1e-9, model.weights[:30] / np.maximum(ratios, 1e-9), 0)  # signs go into the inputs
    inputs = np.zeros((40, 30))
    for i, row in enumerate(rows):
        inputs[i, row] = ratios[row] / np.sqrt((ratios[row] ** 2).sum())
    signs = np.where(good, 1, -1)
    loss = lambda w, b: (w @ w + b * b) / 2 + np.maximum(0, 1 - signs * (inputs @ w + b)).sum()
    least = loss(used, model.bias)
    for size in (1e-1, 1e-2, 1e-3):
        for _ in range(300):
            step = rng.normal(size=31) * size
            assert loss(used + step[:30], model.bias + step[30]) >= least - 1e-6


def test_token_counts_equal_greedy_matching(spark):
    pieces = set(piece_vocabulary(piece_model_path()))
    rng = random.Random(6)
    texts = [" ".join("".join(rng.choices("theringaouéß1,%", k=rng.randint(1, 14))) for _ in range(rng.randint(0, 30))) for _ in range(40)]

    def greedy(word: str) -> int:
        data, at, count = (WORD_START + word).encode(), 0, 0
        while at < len(data):
            at = next((end for end in range(len(data), at + 1, -1) if data[at:end].decode("utf-8", "replace") in pieces), at + 1)
            count += 1
        return count

    rows = count_tokens(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), piece_model_path()).collect()
    for r in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[r["doc_id"]])
        assert (r["n_words"], r["n_tokens"]) == (len(words), sum(map(greedy, words)))
