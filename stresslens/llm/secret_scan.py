"""Find secrets in texts: by how they are written, and by how random they look.

Passwords and keys next to a telling name, access key ids and long hexadecimal strings are
found by their form.  Other keys have none, but their characters are spread more evenly than
those of words: in every long run of one character class a window slides along, and its
Shannon entropy follows from character counts that change by one character in and one out.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from math import log2

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stresslens.llm.arrow_text import LOWER, byte_class, runs, slices

# Searched in lower-cased text
ASSIGNMENT = re.compile(rb"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([a-z0-9+/_.=-]+)""")
ASSIGNED_LENGTH = 6
ACCESS_KEY = re.compile(rb"AKIA[A-Z0-9]+")
ACCESS_KEY_LENGTH = 20
HEX_DIGITS = byte_class(b"0123456789abcdef")
HEX_LENGTH = 24
# Kinds in the order in which spans with the same start are listed
KINDS = ("assign", "access", "hex", "entropy")
SPANS = "array<struct<kind string, start bigint, end bigint>>"


@dataclass(frozen=True)
class CharacterClass:
    """Strings of these characters are secrets where a window of ``window`` characters has
    ``bits`` of entropy or more and a character of every group in ``mixed``."""

    characters: bytes
    window: int
    bits: float
    mixed: tuple[bytes, ...] = ()


_DIGITS, _UPPER, _LOWER = b"0123456789", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz"
CLASSES = (
    CharacterClass(_DIGITS + b"ABCDEF", 24, 3.0, (_DIGITS, b"ABCDEF")),
    CharacterClass(_DIGITS + _UPPER + _LOWER + b"+/_-", 24, 3.9, (_DIGITS, _UPPER, _LOWER)),
)
# Random-looking strings that are no secrets: names made of words, digests of packages, examples
ALLOWED = (
    rb"(?:[A-Z]*+[a-z]{2,}+[0-9]{0,4}+[+/_-]*+)++",
    rb"sha(?:1|256|384|512)-.*",
    rb"(?i:.*example.*)",
)


def random_spans(run: bytes, kind: CharacterClass) -> Iterator[tuple[int, int]]:
    """Where the windows of a run that look random begin and end, overlapping ones merged."""
    size = kind.window
    terms = [0.0] + [n * log2(n) for n in range(1, size + 1)]
    groups = [next((i for i, group in enumerate(kind.mixed) if c in group), -1) for c in range(256)]
    counts, present, total = [0] * 256, [0] * (len(kind.mixed) + 1), 0.0
    most = size * (log2(size) - kind.bits) + 1e-9  # entropy = log2(size) - total / size
    begin = end = -1
    for i, char in enumerate(run):
        total += terms[counts[char] + 1] - terms[counts[char]]
        counts[char] += 1
        present[groups[char]] += 1
        if i >= size:
            gone = run[i - size]
            total += terms[counts[gone] - 1] - terms[counts[gone]]
            counts[gone] -= 1
            present[groups[gone]] -= 1
        if i >= size - 1 and total <= most and all(present[:-1]):
            if i - size + 1 > end:
                if end > 0:
                    yield begin, end
                begin = i - size + 1
            end = i + 1
    if end > 0:
        yield begin, end


class SecretFinder:
    """Finds the secrets of some rows at once."""

    def __init__(self, classes: Sequence[CharacterClass], allowed: Sequence[bytes]):
        self._classes = [(kind, byte_class(kind.characters)) for kind in classes]
        self._allowed = re.compile(b"|".join(b"(?:%s)" % a for a in allowed), re.DOTALL) if allowed else None

    def find(self, data: np.ndarray, bounds: np.ndarray) -> list[list[tuple[int, int, int]]]:
        """Per row, (start, place in KINDS, end) of its secrets in order, in code points."""
        blob, lower = data.tobytes(), LOWER[data].tobytes()
        found: list[list[tuple[int, int, int]]] = []
        for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            row = [(m.start(), 0, m.end()) for m in ASSIGNMENT.finditer(lower, start, end) if m.end(1) - m.start(1) >= ASSIGNED_LENGTH]
            row += [(m.start(), 1, m.end()) for m in ACCESS_KEY.finditer(blob, start, end) if m.end() - m.start() >= ACCESS_KEY_LENGTH]
            found.append(row)
        for row, start, end in self._long_runs(data, bounds, HEX_DIGITS, HEX_LENGTH):
            found[row].append((start, 2, end))
        for kind, table in self._classes:
            for row, start, end in self._long_runs(data, bounds, table, kind.window):
                known = found[row]
                if self._allowed and self._allowed.fullmatch(blob, start, end):
                    continue
                found[row] = known + [(start + a, 3, start + b) for a, b in random_spans(blob[start:end], kind)
                                      if not any(s < start + b and start + a < e for s, _, e in known)]
        points = np.zeros(len(data) + 1, dtype=np.int64)
        np.cumsum((data & 0xC0) != 0x80, out=points[1:])
        return [sorted((int(points[s] - points[first]), kind, int(points[e] - points[first])) for s, kind, e in row)
                for row, first in zip(found, bounds[:-1])]

    @staticmethod
    def _long_runs(data: np.ndarray, bounds: np.ndarray, table: np.ndarray, least: int) -> Iterator[tuple[int, int, int]]:
        starts, ends = runs(table[data], bounds)
        long = ends - starts >= least
        rows = np.searchsorted(bounds, starts[long], side="right") - 1
        return zip(rows.tolist(), starts[long].tolist(), ends[long].tolist())


def find_secrets(documents: DataFrame, classes: Sequence[CharacterClass] = CLASSES,
                 allowed: Sequence[bytes] = ALLOWED) -> DataFrame:
    """``doc_id`` and ``secrets`` of every document: kind, start and end (in characters, end
    exclusive) of each, by start.

    Kinds: ``assign`` (a value of 6 or more characters after a name such as password or token),
    ``access`` (an access key id), ``hex`` (24 or more hexadecimal digits) and ``entropy``
    (random-looking strings that overlap none of these).  A run of characters that one of the
    ``allowed`` patterns matches as a whole is never ``entropy``.  A NULL or empty text has no
    secrets; repeated rows are answered each; other columns are ignored.
    """

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = SecretFinder(classes, allowed)
        for rows, texts in slices(batches, "text"):
            found = [[{"kind": KINDS[kind], "start": start, "end": end} for start, kind, end in row]
                     for row in finder.find(texts.data, texts.bounds)]
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(found, kind)], ["doc_id", "secrets"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(scan, f"doc_id long, secrets {SPANS}")
