"""Words, fingerprints and token ids on byte buffers, against plain Python."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from stresslens.llm.arrow_text import Fingerprints, slices, texts_of, word_windows, words_of
from stresslens.llm.packed_ids import pack, unpack
from stresslens.llm.token_counts import WORD_START, PieceAutomaton
from stresslens.llm.tokenizing import encoder, tokenizer_path

WORD = re.compile(r"[^\x20\x09-\x0D]+")
TEXT = st.text(alphabet="abA é\n\t .'—1İ́", max_size=40)


@settings(max_examples=60, deadline=None)
@given(st.lists(st.one_of(st.none(), TEXT), min_size=1, max_size=6))
def test_words_stay_in_their_row(rows):
    texts = texts_of(pa.array(rows, pa.string()))
    words = words_of(texts)
    found = [[texts.data[s:e].tobytes().decode() for s, e in zip(words.starts[a:b], words.ends[a:b])]
             for a, b in zip(words.bounds[:-1], words.bounds[1:])]
    assert found == [WORD.findall(t or "") for t in rows]
    flat = [w for row in found for w in row]
    assert len(set(flat)) == len(set(words.prints.tolist()))
    first, _ = word_windows(words, 3)
    assert len(first) == sum(max(0, len(row) - 2) for row in found)


def test_slices_lose_no_row_and_keep_long_texts_whole():
    rows = ["a" * 10, None, "", "b" * 500, "c"]
    batch = pa.RecordBatch.from_arrays([pa.array(rows), pa.array(range(5))], ["text", "n"])
    parts = [(part.column("n").to_pylist(), texts.data.tobytes().decode()) for part, texts in slices([batch], "text", 20)]
    assert [n for ns, _ in parts for n in ns] == list(range(5))
    assert "".join(t for _, t in parts) == "".join(t or "" for t in rows)
    assert list(slices([batch.slice(0, 0)], "text")) == []


def test_fingerprints_do_not_depend_on_the_place():
    data = np.frombuffer(b"xxhello yhello", dtype=np.uint8)
    prints = Fingerprints(data)
    a, b, c = prints.of(np.array([2, 9, 8]), np.array([7, 14, 13]))
    assert a == b != c


@settings(max_examples=40, deadline=None)
@given(st.lists(TEXT, min_size=1, max_size=5))
def test_ids_equal_the_library(rows):
    rows = rows + ["it's ''s qu'on 12,5 ¿qué? don't.", "a <|endoftext|> b", ""]
    own = encoder(tokenizer_path())
    ids, bounds = own.encode(texts_of(pa.array(rows)))
    library = Tokenizer.from_file(tokenizer_path())
    expected = [e.ids for e in library.encode_batch(rows, add_special_tokens=False)]
    assert [ids[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:])] == expected


@settings(max_examples=60, deadline=None)
@given(st.integers(1, 32), st.integers(0, 300), st.randoms(use_true_random=False))
def test_packed_bits_round_trip(width, size, random):
    ids = np.array([random.randrange(1 << width) for _ in range(size)], dtype=np.uint32)
    bits = pack(ids, width)
    assert len(bits) == -(-size // 64) * width * 8
    start = random.randint(0, size)
    stop = random.randint(start, size)
    assert unpack(bits, width, start, stop).tolist() == ids[start:stop].tolist()


@settings(max_examples=60, deadline=None)
@given(st.sets(st.text(alphabet=WORD_START + "abcé", min_size=1, max_size=5), max_size=25),
       st.lists(st.text(alphabet="abcéz", min_size=1, max_size=12), min_size=1, max_size=8))
def test_piece_counts_equal_greedy_matching(pieces, words):
    known = {p.encode() for p in pieces}

    def greedy(word: str) -> int:
        rest, n = (WORD_START + word).encode(), 0
        while rest:
            size = next((k for k in range(len(rest), 1, -1) if rest[:k] in known), 1)
            rest, n = rest[size:], n + 1
        return n

    texts = texts_of(pa.array(words))
    counts = PieceAutomaton(pieces).count(texts.data, texts.bounds[:-1], texts.bounds[1:])
    assert counts.tolist() == [greedy(w) for w in words]
