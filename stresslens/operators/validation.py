"""Cell-level checks of text answers against numeric ranges.

All checks but the list of invalid cells read value counts (``column_name``, ``value``,
``n``), so each distinct text is parsed once, however often it occurs.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stresslens.functions.parsing import cell_reason, is_missing_text, is_plain_decimal, parse_decimal, valid_whole
from stresslens.operators.reshape import stack_measures

CHECKS = ("non_numeric", "out_of_range", "missing")


def bounds(ranges: Mapping[str, tuple[int, int]]) -> tuple[Column, Column]:
    """Least and greatest valid value of the row's ``column_name``."""
    sides = []
    for side in (0, 1):
        known = F.create_map(*[F.lit(x) for c, r in ranges.items() for x in (c, float(r[side]))])
        sides.append(known[F.col("column_name")])
    return sides[0], sides[1]


def validation_report(counts: DataFrame, ranges: Mapping[str, tuple[int, int]]) -> DataFrame:
    """Three rows (non_numeric, out_of_range, missing): offending cell count and pass flag."""
    lo, hi = bounds(ranges)
    number, missing = parse_decimal("value"), is_missing_text("value")
    flags = {"non_numeric": ~missing & number.isNull(), "out_of_range": (number < lo) | (number > hi), "missing": missing}
    wide = counts.agg(*[F.coalesce(F.sum(F.when(flags[k], F.col("n"))), F.lit(0)).cast("bigint").alias(k) for k in CHECKS])
    return stack_measures(wide, {k: {"offending_cells": k, "passed": F.col(k) == 0} for k in CHECKS}, name="check")


def invalid_cells(df: DataFrame, key: str, ranges: Mapping[str, tuple[int, int]], columns: Sequence[str]) -> DataFrame:
    """One row per cell that is not valid: key, column_name, raw_value and the first reason.

    Most cells are valid and are dropped by a single test; only the others are searched for a reason.
    """
    cells = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value"), F.lit(ranges[c][0]).alias("lo"), F.lit(ranges[c][1]).alias("hi"))
        for c in columns
    ])
    lo, hi = F.col("lo"), F.col("hi")
    return df.select(key, F.inline(cells)).filter(valid_whole("raw_value", lo, hi).isNull()) \
        .select(key, "column_name", "raw_value", cell_reason("raw_value", lo, hi).alias("reason"))


def non_numeric_values(counts: DataFrame) -> DataFrame:
    """Distinct raw texts per column that are present, not 'NaN' and not a plain decimal, with counts."""
    return counts.filter(~is_missing_text("value") & ~is_plain_decimal("value")) \
        .select("column_name", "value", F.col("n").alias("occurrences"))


def out_of_range_values(counts: DataFrame, ranges: Mapping[str, tuple[int, int]]) -> DataFrame:
    """Distinct numeric values outside each column's range, plus a NULL row for missing cells."""
    lo, hi = bounds(ranges)
    return counts.filter("n > 0").select("column_name", parse_decimal("value").alias("value"), "n") \
        .filter(F.col("value").isNull() | (F.col("value") < lo) | (F.col("value") > hi)) \
        .groupBy("column_name", "value").agg(F.sum("n").alias("occurrences"))


def missing_counts(counts: DataFrame) -> DataFrame:
    """Cells per column that do not read as a plain decimal (only columns with any)."""
    return counts.filter(~is_plain_decimal("value")).groupBy("column_name") \
        .agg(F.sum("n").alias("missing_count")).filter("missing_count > 0")
