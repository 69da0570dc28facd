"""Min-max scaling by the observed range of each column.

Scaling is fit-then-transform, as with Spark ML's ``MinMaxScaler``: one aggregate pass
computes every column's minimum and maximum (partial aggregates in each task, a single
row at the end, no shuffle of the data), the row comes back to the driver (its size is
fixed by the number of columns), and the transform inlines the bounds as literals.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fit_ranges(df: DataFrame, columns: Iterable[str]) -> dict[str, tuple[float | None, float | None]]:
    """{column: (min, max)} over the non-NULL values of each column, in one pass."""
    cols = list(columns)
    if not cols:
        return {}
    aggs = []
    for i, c in enumerate(cols):
        x = F.col(c).cast("double")
        aggs += [F.min(x).alias(f"lo{i}"), F.max(x).alias(f"hi{i}")]
    row = df.agg(*aggs).first()
    return {c: (row[f"lo{i}"], row[f"hi{i}"]) for i, c in enumerate(cols)}


def scaled(column: str | Column, lo: float | None, hi: float | None, formula: str = "divide") -> Column:
    """``(x - min) / (max - min)``; 0.0 for a constant column; NULL stays NULL.

    ``formula="multiply"`` multiplies by the reciprocal of the range instead, which is what
    some libraries do and lands 3/5 on 0.6000000000000001 rather than 0.6.
    """
    x = (F.col(column) if isinstance(column, str) else column).cast("double")
    if lo is None or hi is None:
        return F.lit(None).cast("double")
    if hi == lo:
        value = F.lit(0.0)
    elif formula == "divide":
        value = (x - F.lit(float(lo))) / F.lit(float(hi) - float(lo))
    elif formula == "multiply":
        value = (x - F.lit(float(lo))) * F.lit(1.0 / (float(hi) - float(lo)))
    else:
        raise ValueError(f"unknown formula {formula!r}")
    return F.when(x.isNotNull(), value)


def min_max_scale(df: DataFrame, columns: Iterable[str], formula: str = "divide",
                  ranges: Mapping[str, tuple[float | None, float | None]] | None = None) -> DataFrame:
    """Replace each named column by its min-max scaled value; other columns are unchanged."""
    cols = list(columns)
    fitted = dict(ranges) if ranges is not None else fit_ranges(df, cols)
    return df.select(*[scaled(c, *fitted[c], formula).alias(c) if c in fitted else F.col(c) for c in df.columns])
