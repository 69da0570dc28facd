"""Token ids of whole texts by a public tokenizer, with every distinct word encoded once.

A word-level BPE treats each word by itself, so a text's ids are its words' ids in a row.
Each Python worker keeps the ids of the words it has met; only new words reach the
tokenizers library.  The cache restarts when it is full, which changes speed, not ids.
"""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
from tokenizers import Tokenizer

from stresslens.llm.arrow_text import IN_WORD, Fingerprints, Texts, byte_class, runs

CACHED_WORDS = 3_000_000
_LETTERS = byte_class(bytes([*range(48, 58), *range(65, 91), *range(97, 123)]))
_MARKS = byte_class(bytes(c for c in range(33, 127) if not chr(c).isalnum() and c != 39))
_encoders: dict[str, "WordEncoder"] = {}


def tokenizer_path(name: str = "word_bpe_49k.json", folder: str | None = None) -> str:
    """A tokenizer file in ``folder``, by default the one the environment names in TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def encoder(path: str) -> "WordEncoder":
    """This worker's encoder for the tokenizer file."""
    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    return _encoders[path]


class WordEncoder:
    """Encodes texts with a tokenizer that lower-cases, drops white space and marks word ends."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_file(path)
        size = self._tokenizer.get_vocab_size(with_added_tokens=True)
        self.vocabulary = size
        self._ends_word = np.zeros(size, dtype=bool)
        for token, i in self._tokenizer.get_vocab().items():
            self._ends_word[i] = token.endswith("</w>")
        self._added = [t.content.encode() for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._forget()

    def _forget(self) -> None:
        self._known = np.empty(0, dtype=np.uint64)  # sorted fingerprints
        self._from = np.empty(0, dtype=np.int64)
        self._count = np.empty(0, dtype=np.int32)
        self._ids = np.empty(0, dtype=np.uint32)

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """All ids in order, and the bounds of each row's ids."""
        starts, ends = self._pieces(texts)
        of_row = np.searchsorted(starts, texts.bounds)
        codes, distinct = pd.factorize(Fingerprints(texts.data).of(starts, ends))
        if len(self._known) + len(distinct) > CACHED_WORDS:
            self._forget()
        at = np.searchsorted(self._known, distinct)
        new = at == len(self._known)
        new[~new] = self._known[at[~new]] != distinct[~new]
        if new.any():
            first = np.zeros(len(distinct), dtype=np.int64)
            first[codes[::-1]] = np.arange(len(codes) - 1, -1, -1)
            spans = first[new]
            self._learn(distinct[new], [texts.data[s:e].tobytes() for s, e in zip(starts[spans], ends[spans])])
            at = np.searchsorted(self._known, distinct)
        counts = self._count[at][codes].astype(np.int64)
        bounds = np.zeros(len(codes) + 1, dtype=np.int64)
        np.cumsum(counts, out=bounds[1:])
        source = np.repeat(self._from[at][codes] - bounds[:-1], counts)
        source += np.arange(bounds[-1])
        return self._with_added_tokens(texts, self._ids[source], bounds[of_row])

    def _with_added_tokens(self, texts: Texts, ids: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows that spell out one of the tokenizer's own control tokens are encoded whole."""
        blob = texts.data.tobytes()
        if not any(token in blob for token in self._added):
            return ids, bounds
        rows = []
        for i in range(texts.rows):
            text = blob[texts.bounds[i] : texts.bounds[i + 1]]
            if any(token in text for token in self._added):
                rows.append(np.array(self._encode([text.decode("utf-8", "replace")])[0], dtype=np.uint32))
            else:
                rows.append(ids[bounds[i] : bounds[i + 1]])
        return np.concatenate(rows), np.cumsum([0, *map(len, rows)])

    @staticmethod
    def _pieces(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Words, cut also between a letter or digit and an ASCII mark, where every such
        tokenizer cuts; an apostrophe stays, since it can begin a piece such as 's."""
        data = texts.data
        starts, ends = runs(IN_WORD[data], texts.bounds)
        letters, marks = _LETTERS[data], _MARKS[data]
        letters[1:] |= (data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7)  # accented Latin letters
        cuts = np.flatnonzero((letters[:-1] & marks[1:]) | (marks[:-1] & letters[1:])) + 1
        row_starts = texts.bounds[1:-1]
        cuts = cuts[~np.isin(cuts, row_starts)] if len(row_starts) else cuts
        return np.sort(np.concatenate([starts, cuts])), np.sort(np.concatenate([ends, cuts]))

    def _learn(self, prints: np.ndarray, words: list[bytes]) -> None:
        strings = [w.decode("utf-8", "replace") for w in words]
        plain = np.array([s.isalpha() and s.lower().isalpha() for s in strings], dtype=bool)
        many, single = np.flatnonzero(plain), np.flatnonzero(~plain)
        order, counts, rows = [], [], []
        for k in range(0, len(many), 2000):  # words of letters only: each ends with one end mark
            part = many[k : k + 2000]
            row = np.array(self._encode([" ".join([strings[i] for i in part])])[0], dtype=np.uint32)
            stops = np.flatnonzero(self._ends_word[row]) + 1
            if len(stops) == len(part):
                order.append(part)
                counts.append(np.diff(stops, prepend=0))
                rows.append(row)
            else:
                single = np.concatenate([single, part])
        found = self._encode([strings[i] for i in single])
        order = np.concatenate([*order, single])
        counts = np.concatenate([*counts, np.array([len(x) for x in found], dtype=np.int64)]).astype(np.int32)
        begin = len(self._ids) + np.cumsum(counts, dtype=np.int64) - counts
        self._ids = np.concatenate([self._ids, *rows, np.array([i for x in found for i in x], dtype=np.uint32)])
        known = np.concatenate([self._known, prints[order]])
        place = np.argsort(known, kind="stable")
        self._known = known[place]
        self._from = np.concatenate([self._from, begin])[place]
        self._count = np.concatenate([self._count, counts])[place]

    def _encode(self, strings: list[str]) -> list[list[int]]:
        return [e.ids for e in self._tokenizer.encode_batch_fast(strings, add_special_tokens=False)]
