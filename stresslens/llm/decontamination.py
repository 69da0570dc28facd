"""Find benchmark items that leaked into documents, exactly or with small edits.

An item may differ from the text by an error budget of k edits.  Cut into k + 2 pieces, at
least two pieces must then occur unchanged and almost as far apart as in the item (the
pigeonhole principle).  One automaton finds all pieces of all items in a single pass over a
text; every place that two pieces point to is verified with Myers' bit-parallel edit distance.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import islice

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stresslens.llm.arrow_text import slices

ERROR_RATE = 0.1
ITEMS_PER_PASS = 20_000
MATCHES = "doc_id long, item_id long, distance int, budget int"


def normalise(text: str) -> str:
    """Lower case, with every run of white space as one space."""
    return " ".join(text.lower().split())


class Pattern:
    """A benchmark item ready for bit-parallel matching."""

    def __init__(self, text: str, error_rate: float):
        self.text, self.size = text, len(text)
        self.budget = int(self.size * error_rate)
        self.masks: dict[str, int] = {}
        for i, char in enumerate(text):
            self.masks[char] = self.masks.get(char, 0) | 1 << i

    def pieces(self) -> Iterator[tuple[int, str]]:
        """``budget + 2`` pieces of nearly equal length and where each starts; one if no edit is allowed."""
        n = self.budget + 2 if self.budget else 1
        for k in range(n):
            start, end = self.size * k // n, self.size * (k + 1) // n
            yield start, self.text[start:end]

    def distance(self, text: str) -> int:
        """The least edit distance between the item and any part of ``text`` (Myers 1999)."""
        full, top = (1 << self.size) - 1, 1 << (self.size - 1)
        up, down, score = full, 0, self.size
        best = score
        for char in text:
            same = self.masks.get(char, 0)
            vertical = same | down
            across = (((same & up) + up) ^ up) | same
            plus, minus = down | ~(across | up), up & across
            if plus & top:
                score += 1
            elif minus & top:
                score -= 1
                best = min(best, score)
            plus, minus = plus << 1, minus << 1
            up, down = (minus | ~(vertical | plus)) & full, plus & vertical & full
        return best


class LeakFinder:
    """Matches texts against a set of benchmark items."""

    def __init__(self, items: Iterable[tuple[int, str]], error_rate: float):
        self._patterns: list[tuple[int, Pattern]] = []
        places: dict[str, list[tuple[int, int]]] = {}
        for item_id, text in items:
            if text := normalise(text or ""):
                for start, piece in (pattern := Pattern(text, error_rate)).pieces():
                    places.setdefault(piece, []).append((len(self._patterns), start))
                self._patterns.append((item_id, pattern))
        self._automaton = ahocorasick.Automaton()
        for piece, where in places.items():
            self._automaton.add_word(piece, (len(piece), where))
        if places:
            self._automaton.make_automaton()

    def find(self, text: str) -> dict[int, tuple[int, int]]:
        """Per leaked item its least distance to the text and its budget."""
        found: dict[int, tuple[int, int]] = {}
        if not self._patterns:
            return found
        text = normalise(text)
        hits: dict[int, list[tuple[int, int]]] = {}  # per pattern, where it would start and which piece says so
        for end, (size, places) in self._automaton.iter(text):
            for number, offset in places:
                hits.setdefault(number, []).append((end + 1 - size - offset, offset))
        for number, starts in hits.items():
            item_id, pattern = self._patterns[number]
            budget, size = pattern.budget, pattern.size
            if not budget:
                distances = [0 for start, _ in starts if _is_apart(text, start, start + size)]
            else:
                distances = [pattern.distance(text[max(0, low) : low + size + 3 * budget + 1]) for low in _agreed(starts, budget)]
            best = min(distances, default=size)
            if best <= budget and (best, budget) < found.get(item_id, (size, 0)):
                found[item_id] = (best, budget)
        return found


def _is_apart(text: str, start: int, end: int) -> bool:
    """Whether no word runs on across either end of a range."""
    return not any(text[i - 1 : i].isalnum() and text[i : i + 1].isalnum() for i in (start, end) if i > 0)


def _agreed(starts: list[tuple[int, int]], budget: int) -> set[int]:
    """Where to verify: places to which two different pieces point, up to ``budget`` apart.  Starts
    that are close together share one place."""
    starts.sort()
    lows = set()
    for i, (start, offset) in enumerate(starts):
        for other, piece in islice(starts, i + 1, None):
            if other - start > budget:
                break
            if piece != offset:
                lows.add(start // (budget + 1) * (budget + 1) - budget)
                break
    return lows


def find_leaks(documents: DataFrame, benchmark: DataFrame, error_rate: float = ERROR_RATE,
               items_per_pass: int = ITEMS_PER_PASS) -> DataFrame:
    """One row per document and benchmark item found in it with at most
    ``error_rate`` edits per character of the item; ``distance`` is the least number of edits.

    Case and the kind and amount of white space make no difference.  Items are read in
    blocks of ``items_per_pass``, and every block is matched against all whole texts, so a
    benchmark of any size works; the driver holds one block at a time.  An item too short for any edit
    matches whole words only.  Items that share an ``item_id`` are one item with several wordings.  A
    NULL or empty text or item matches nothing; repeated rows are answered each; other columns are ignored.
    """

    def matcher(items: list[tuple[int, str]]):
        def match(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            finder = LeakFinder(items, error_rate)
            for rows, _ in slices(batches, "text"):
                out = [(doc, item, *what)
                       for doc, text in zip(rows.column("doc_id").to_pylist(), rows.column("text").to_pylist())
                       for item, what in finder.find(text or "").items()]
                kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int32())
                columns = list(zip(*out)) or [(), (), (), ()]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                                 ["doc_id", "item_id", "distance", "budget"])
        return match

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").toLocalIterator()
    passes = []
    while block := [tuple(row) for row in islice(items, items_per_pass)]:
        passes.append(texts.mapInArrow(matcher(block), MATCHES))
    return reduce(DataFrame.unionByName, passes) if passes else texts.limit(0).mapInArrow(matcher([]), MATCHES)
