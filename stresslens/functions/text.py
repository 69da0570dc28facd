"""Column expressions that split lines into fields and words."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_words(c: Column | str) -> Column:
    """Split a line on the single space character, dropping trailing empty tokens.

    Leading and inner empty tokens are kept ('a  b' gives a, '', b), an empty line gives
    one empty token and a line of spaces gives none.  Case, punctuation, tabs and Unicode
    forms are untouched, so tokens compare by exact code points.
    """
    line = _col(c)
    kept = F.rtrim(line)
    return F.when((kept == F.lit("")) & (line != F.lit("")), F.array().cast("array<string>")).otherwise(
        F.split(kept, " ")
    )


def strip_line_end(c: Column | str) -> Column:
    """Drop one trailing carriage return, then every trailing comma."""
    line = _col(c)
    return F.rtrim(F.when(F.endswith(line, F.lit("\r")), F.left(line, F.length(line) - 1)).otherwise(line), F.lit(","))


def split_fields(c: Column | str, sep: str = ",") -> Column:
    """Split on a literal separator with no quoting, keeping every field."""
    return F.split(_col(c), _regex_literal(sep))


def fields_at(arr: Column | str, positions: dict[str, int]) -> list[Column]:
    """Named fields of a split line by 0-based position; -1 is the last field.

    A position past the end gives NULL instead of failing the job.
    """
    a = _col(arr)
    return [(F.try_element_at(a, F.lit(i + 1 if i >= 0 else i))).alias(name) for name, i in positions.items()]


def trim_all(arr: Column | str) -> Column:
    """Trim spaces from every element of a string array."""
    return F.transform(_col(arr), lambda x: F.trim(x))


def _regex_literal(sep: str) -> str:
    special = set(r"\^$.|?*+()[]{}")
    return "".join("\\" + ch if ch in special else ch for ch in sep)
