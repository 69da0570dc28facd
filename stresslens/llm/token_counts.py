"""Token counts of greedy longest-match word pieces, without building the pieces.

The vocabulary is a trie over UTF-8 bytes.  Every node also knows where to go on when the
next byte does not fit (its failure link) and how many pieces are complete by then.  One
walk over a word's bytes therefore counts its pieces in linear time.  The walk runs for all
distinct words of a batch at once, one byte position at a time.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stresslens.llm.arrow_text import slices, words_of

WORD_START = "▁"
_automata: dict[str, "PieceAutomaton"] = {}


def piece_vocabulary(path: str) -> list[str]:
    """The text pieces of a SentencePiece model, without its control and single-byte pieces."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    return [model.id_to_piece(i) for i in range(model.get_piece_size())
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]


class PieceAutomaton:
    """Counts the pieces of words; a word is matched with the word-start mark before it.

    All 256 single bytes count as pieces of last resort, so every word can be matched.
    """

    def __init__(self, pieces: Iterable[str]):
        edges: list[dict[int, int]] = [{}]
        complete = [False]
        for piece in [*(bytes([b]) for b in range(256)), *(p.encode() for p in pieces)]:
            node = 0
            for byte in piece:
                if byte not in edges[node]:
                    edges[node][byte] = len(edges)
                    edges.append({})
                    complete.append(False)
                node = edges[node][byte]
            complete[node] = complete[node] or node > 0
        fail, popped = [0] * len(edges), [0] * len(edges)
        queue = [0]
        for node in queue:  # by depth: links of shorter prefixes are known
            for byte, child in edges[node].items():
                queue.append(child)
                if complete[child]:
                    popped[child] = 1
                    continue
                count, back = popped[node], fail[node]
                while byte not in edges[back]:
                    count, back = count + popped[back], fail[back]
                popped[child], fail[child] = count, edges[back][byte]
        keys = [(node << 8 | byte, child) for node, out in enumerate(edges) for byte, child in out.items()]
        keys.sort()
        self._keys = np.array([k for k, _ in keys], dtype=np.int64)
        self._children = np.array([c for _, c in keys], dtype=np.int32)
        self._fail, self._popped = np.array(fail, dtype=np.int32), np.array(popped, dtype=np.int64)
        node, self._prefix_count = 0, 0
        for byte in WORD_START.encode():
            while byte not in edges[node]:
                self._prefix_count += popped[node]
                node = fail[node]
            node = edges[node][byte]
        self._start = node

    def _step(self, nodes: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The next node after a byte each, and the pieces completed on the way."""
        counts = np.zeros(len(nodes), dtype=np.int64)
        out = np.empty(len(nodes), dtype=np.int32)
        left = np.arange(len(nodes))
        while len(left):
            key = nodes[left].astype(np.int64) << 8 | data[left]
            at = np.minimum(np.searchsorted(self._keys, key), len(self._keys) - 1)
            found = self._keys[at] == key
            out[left[found]] = self._children[at[found]]
            left = left[~found]
            counts[left] += self._popped[nodes[left]]
            nodes[left] = self._fail[nodes[left]]
        return out, counts

    def count(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Pieces of each word ``data[start:end]``."""
        order = np.argsort(starts - ends, kind="stable")  # longest first: the active words stay in front
        at, left = starts[order], (ends - starts)[order]
        nodes = np.full(len(order), self._start, dtype=np.int32)
        counts = np.full(len(order), self._prefix_count, dtype=np.int64)
        for k in range(int(left.max(initial=0))):
            n = int(np.searchsorted(-left, -k, side="left"))
            nodes[:n], more = self._step(nodes[:n].copy(), data[at[:n] + k])
            counts[:n] += more
        while nodes.any():
            counts += self._popped[nodes]
            nodes = self._fail[nodes]
        out = np.empty(len(order), dtype=np.int64)
        out[order] = counts
        return out


def count_tokens(documents: DataFrame, vocabulary: str) -> DataFrame:
    """Words and greedy word pieces of every whole text, by a SentencePiece model file.

    Words are runs of anything but ASCII white space.  A NULL or empty text has none.
    Other columns are ignored.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if vocabulary not in _automata:
            _automata[vocabulary] = PieceAutomaton(piece_vocabulary(vocabulary))
        for rows, texts in slices(batches, "text"):
            words = words_of(texts)
            codes, distinct = pd.factorize(words.prints)
            first = np.zeros(len(distinct), dtype=np.int64)
            first[codes[::-1]] = np.arange(len(codes) - 1, -1, -1)
            pieces = _automata[vocabulary].count(texts.data, words.starts[first], words.ends[first])[codes]
            sums = np.concatenate([[0], np.cumsum(pieces)])
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(words.counts), pa.array(np.diff(sums[words.bounds]))],
                ["doc_id", "n_words", "n_tokens"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text") \
        .mapInArrow(count, "doc_id long, n_words long, n_tokens long")


def piece_model_path(folder: str | None = None) -> str:
    """The public piece vocabulary in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
