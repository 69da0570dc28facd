"""The search for leaked items against trying every place, and what short items match."""

from __future__ import annotations

import random

from stresslens.llm.decontamination import ERROR_RATE, LeakFinder, normalise


def _least_distance(item: str, text: str) -> int:
    """Edits between an item and the part of a text closest to it, by the full table."""
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        last, row = row, [i]
        for j, b in enumerate(text, 1):
            row.append(min(last[j] + 1, row[j - 1] + 1, last[j - 1] + (a != b)))
    return min(row)


def _edited(rng: random.Random, text: str, edits: int) -> str:
    chars = list(text)
    for _ in range(edits):
        at = rng.randrange(len(chars))
        rng.choice([lambda: chars.insert(at, rng.choice("abc")), lambda: chars.pop(at), lambda: chars.__setitem__(at, rng.choice("abc"))])()
    return "".join(chars)


def test_search_equals_trying_every_place():
    rng = random.Random(11)
    for _ in range(150):
        letters = rng.choice(["ab ", "abcdefgh "])
        word = lambda n: "".join(rng.choices(letters, k=n))
        items = [(k, f"x{word(rng.randint(12, 60))}xxxxxxxx") for k in range(4)]
        text = "".join(word(rng.randint(0, 40)) + _edited(rng, item, rng.randint(0, 7)) for _, item in items)
        expected = {}
        for k, item in items:
            item = normalise(item)
            distance = _least_distance(item, normalise(text))
            if distance <= int(len(item) * ERROR_RATE):
                expected[k] = distance
        assert {k: d for k, (d, _) in LeakFinder(items, ERROR_RATE).find(text).items()} == expected


def test_a_replaced_word_is_found_and_another_text_is_not():
    item = "the seventeen sailors carried their heavy baskets along the frozen river until the evening bells rang"
    finder = LeakFinder([(1, item)], ERROR_RATE)
    assert finder.find("Before. " + item.replace("baskets", "luggage") + " After.")[1][0] <= 8
    assert finder.find(" ".join(reversed(item.split()))) == {}


def test_short_items_match_whole_words():
    finder = LeakFinder([(1, "cat"), (2, "a dog")], ERROR_RATE)
    assert finder.find("concatenate a dogma") == {}
    assert set(finder.find("A dog, a cat!")) == {1, 2}
