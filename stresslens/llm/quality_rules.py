"""Quality rules for whole texts: plain counts, and the share of lines that are real content.

A linear-chain conditional random field labels every line of a text as content or
boilerplate: each line is described by a few yes/no features, and neighbouring lines
influence each other.  Viterbi decoding finds the best label sequence; a text is kept when
enough of its words lie in content lines.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stresslens.llm.arrow_text import (
    IN_WORD, Fingerprints, Texts, byte_class, mix, slices, word_windows, words_of,
)

SYMBOLS = byte_class(b"#*$%&|<>")
_UPPER, _LOWER_CASE = byte_class(bytes(range(65, 91))), byte_class(bytes(range(97, 123)))
_DIGITS, _SHOUTS = byte_class(b"0123456789"), byte_class(b"!?")
_CONTENT, _BOILERPLATE = 0, 1
N_FEATURES = 16
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MIN_CONTENT_SHARE = 0.5
TRAINING_TEXTS = 4_000
RULES_SCHEMA = ("doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
                "n_repeat_words long, base_failed boolean, kept boolean, content_share double")


@dataclass
class Lines:
    """Lines that hold a word, in buffer order, with the number of words in each."""

    bounds: np.ndarray  # of each row's lines
    words: np.ndarray
    features: np.ndarray  # (lines, N_FEATURES) of 0 and 1
    repeats: np.ndarray  # equal to an earlier line of the row


def lines_of(texts: Texts, prints: Fingerprints, word_starts: np.ndarray) -> Lines:
    """Split every row at line feeds and describe each line that has a word."""
    data = texts.data
    breaks = np.flatnonzero(data == 10)
    starts = np.unique(np.concatenate([texts.bounds[:-1], breaks + 1]))
    starts = starts[starts < len(data)]
    row = np.searchsorted(texts.bounds, starts, side="right") - 1
    ends = np.minimum(np.append(starts[1:], len(data)), texts.bounds[row + 1])
    ends -= (ends > starts) & (data[ends - 1] == 10)
    words = np.searchsorted(word_starts, ends) - np.searchsorted(word_starts, starts)
    filled = words > 0
    starts, ends, row, words = starts[filled], ends[filled], row[filled], words[filled]

    key = mix(prints.of(starts, ends) ^ mix(row.astype(np.uint64)))
    repeats = np.ones(len(key), dtype=bool)
    repeats[np.unique(key, return_index=True)[1]] = False

    def count(table: np.ndarray) -> np.ndarray:
        sums = np.zeros(len(data) + 1, dtype=np.int32)
        np.cumsum(table[data], out=sums[1:])
        return sums[ends] - sums[starts]

    size = np.maximum(count(IN_WORD), 1)
    symbols, upper, lower = count(SYMBOLS), count(_UPPER), count(_LOWER_CASE)
    digits, shouts = count(_DIGITS), count(_SHOUTS)
    features = np.column_stack([
        np.ones(len(words), dtype=bool),
        words <= 2, (words > 2) & (words <= 8), words > 30,
        symbols > 0, symbols * 20 > size, symbols * 7 > size, symbols * 3 > words,
        upper > lower, upper * 4 > size,
        digits * 10 > size, digits * 3 > size,
        shouts * 4 > words, shouts * 2 > words,
        repeats, size > 12 * words,
    ]).astype(np.float64)
    return Lines(np.searchsorted(row, np.arange(texts.rows + 1)), words, features, repeats)


@dataclass(frozen=True)
class ChainModel:
    """Line scores per label, and scores of each label following another."""

    weights: np.ndarray  # (N_FEATURES, 2)
    steps: np.ndarray  # (from, to)

    def decode(self, lines: Lines) -> np.ndarray:
        """Viterbi: the best label of every line, for all rows at once, position by position."""
        scores = lines.features @ self.weights
        counts = np.diff(lines.bounds)
        order = np.argsort(-counts, kind="stable")
        first, counts = lines.bounds[:-1][order], counts[order]
        came_from = np.zeros((len(scores), 2), dtype=np.int8)
        best = np.zeros((len(order), 2))
        active = [int(np.searchsorted(-counts, -k, side="left")) for k in range(int(counts.max(initial=0)) + 1)]
        for k in range(len(active) - 1):
            n = int(np.searchsorted(-counts, -k, side="left"))  # rows with more than k lines
            at = first[:n] + k
            if k:
                options = best[:n, :, None] + self.steps
                came_from[at] = options.argmax(axis=1)
                best[:n] = options.max(axis=1)
            best[:n] += scores[at]
        labels = np.zeros(len(scores), dtype=np.int8)
        now = best.argmax(axis=1)
        for k in range(len(active) - 2, -1, -1):
            n = int(np.searchsorted(-counts, -k, side="left"))
            at = first[:n] + k
            labels[at] = now[:n]
            now[:n] = np.where(k > 0, came_from[at, now[:n]], now[:n])
        return labels


def fit_chain(features: np.ndarray, bounds: np.ndarray, bad_text: np.ndarray,
              rounds: int = 3, steps: int = 150, rate: float = 0.5, decay: float = 1e-3) -> ChainModel:
    """Fit the field by maximum likelihood where only whole texts are labelled.

    Lines of good texts are content.  Lines of bad texts start as boilerplate; after each
    round those that the line scores alone call content are relabelled, since a bad text
    also has ordinary lines.  Gradients come from the forward-backward recursion.
    """
    counts = np.diff(bounds)
    texts = np.flatnonzero(counts)
    of_text = np.repeat(np.arange(len(counts)), counts)
    labels = bad_text[of_text].astype(np.int64)
    weights, moves = np.zeros((features.shape[1], 2)), np.zeros((2, 2))
    order = texts[np.argsort(-counts[texts], kind="stable")]
    first, size = bounds[:-1][order], counts[order]
    with_line = [first[: int(np.searchsorted(-size, -k, side="left"))] + k for k in range(int(size.max(initial=0)))]
    for _ in range(rounds):
        inner = np.flatnonzero(of_text[1:] == of_text[:-1])
        seen_moves = np.zeros((2, 2))
        np.add.at(seen_moves, (labels[inner], labels[inner + 1]), 1)
        target = np.eye(2)[labels]
        for _ in range(steps):
            scores = features @ weights
            forward, backward = scores.copy(), np.zeros_like(scores)
            for k in range(1, len(with_line)):
                at = with_line[k]
                forward[at] += np.logaddexp.reduce(forward[at - 1][:, :, None] + moves, axis=1)
            for k in range(len(with_line) - 1, 0, -1):
                at = with_line[k]
                backward[at - 1] = np.logaddexp.reduce(moves + (scores[at] + backward[at])[:, None, :], axis=2)
            joint = forward + backward
            norm = np.logaddexp(joint[:, 0], joint[:, 1])
            marginal = np.exp(joint - norm[:, None])
            pairs = np.exp(forward[inner][:, :, None] + moves + (scores + backward)[inner + 1][:, None, :]
                           - norm[inner][:, None, None]).sum(axis=0)
            weights += rate * (features.T @ (target - marginal) / len(features) - decay * weights)
            moves += rate * ((seen_moves - pairs) / len(features) - decay * moves)
        alone = features @ weights
        labels = np.where(bad_text[of_text], (alone[:, 1] > alone[:, 0]).astype(np.int64), _CONTENT)
    return ChainModel(weights, moves)


def train_line_model(documents: DataFrame, labels: DataFrame, max_texts: int = TRAINING_TEXTS) -> ChainModel:
    """Fit the line model on a bounded sample of labelled texts: at most ``max_texts``, half of
    them good (``quality`` 1) and half bad (0), chosen by a hash of doc_id.  One task fits it."""
    known = labels.filter("quality in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    mixed = lambda q: known.filter(F.col("quality") == q).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_texts // 2)
    chosen = F.broadcast(mixed(0).unionByName(mixed(1)))  # at most max_texts ids
    sample = documents.select("doc_id", "text").join(chosen, "doc_id").select("doc_id", "quality", "text")

    def fit(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features, counts, bad = [np.zeros((0, N_FEATURES))], [], []
        for rows, texts in slices(batches, "text"):
            prints = Fingerprints(texts.data)
            lines = lines_of(texts, prints, words_of(texts, prints).starts)
            features.append(lines.features)
            counts.extend(np.diff(lines.bounds))
            bad.extend(q == 0 for q in rows.column("quality").to_pylist())
        bounds = np.concatenate([[0], np.cumsum(counts)]).astype(np.int64)
        joined = np.concatenate(features)
        if not len(joined):
            return
        model = fit_chain(joined, bounds, np.array(bad, dtype=bool))
        yield pa.RecordBatch.from_arrays(
            [pa.array([model.weights.ravel().tolist()]), pa.array([model.steps.ravel().tolist()])], ["weights", "steps"])

    found = sample.repartition(1).sortWithinPartitions("doc_id").mapInArrow(fit, "weights array<double>, steps array<double>").first()
    if found is None:  # nothing to learn from: every line counts as content
        return ChainModel(np.zeros((N_FEATURES, 2)), np.zeros((2, 2)))
    return ChainModel(np.array(found["weights"]).reshape(-1, 2), np.array(found["steps"]).reshape(2, 2))


def apply_rules(documents: DataFrame, model: ChainModel) -> DataFrame:
    """Counts and verdict of every document; other columns are ignored.

    A NULL text has no words, as an empty one.  A text fails the base rules with fewer than
    50 words, or with more than half of its words in three-word windows that recur in it.
    """

    def judge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in slices(batches, "text"):
            prints = Fingerprints(texts.data)
            words = words_of(texts, prints)
            lines = lines_of(texts, prints, words.starts)
            n_words = words.counts
            repeated = repeated_words(words)
            failed = (n_words < MIN_WORDS) | (100 * repeated > MAX_REPEAT_PERCENT * n_words)
            labels = model.decode(lines)
            total = lambda values: np.diff(np.concatenate([[0], np.cumsum(values)])[lines.bounds])
            share = total(lines.words * (labels == _CONTENT)) / np.maximum(n_words, 1)
            chars = texts.per_row(IN_WORD[texts.data] & ((texts.data & 0xC0) != 0x80))
            columns = [n_words, chars, texts.per_row(SYMBOLS[texts.data]), total(lines.repeats), repeated]
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), *(pa.array(c.astype(np.int64)) for c in columns), pa.array(failed),
                 pa.array(~failed & (share >= MIN_CONTENT_SHARE)), pa.array(share)],
                ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                 "base_failed", "kept", "content_share"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(judge, RULES_SCHEMA)


def repeated_words(words) -> np.ndarray:
    """Per row, the words that lie in a three-word window found more than once in the row."""
    first, prints = word_windows(words, 3)
    covered = np.zeros(len(words.prints), dtype=bool)
    if len(first):
        key = mix(prints ^ mix(words.row[first].astype(np.uint64)))
        order = np.argsort(key)
        same = key[order[1:]] == key[order[:-1]]
        again = np.zeros(len(key), dtype=bool)
        again[order[1:][same]] = True
        again[order[:-1][same]] = True
        for k in range(3):
            covered[first[again] + k] = True
    return np.diff(np.concatenate([[0], np.cumsum(covered)])[words.bounds])
