"""Pearson correlation of every column pair over pairwise-complete rows, in one pass.

Every pairwise-complete statistic is an entry of one Gram matrix.  With x the values
(0 where missing), q = x*x and m the 0/1 presence flags of the k columns, the k-by-k
blocks of G = [x q m]^T [x q m] give, for a pair (a, b) over rows where both are present:
n = m_a.m_b, sum a = x_a.m_b, sum a*a = q_a.m_b and sum a*b = x_a.x_b.

Each task adds up the Gram matrices of its Arrow batches with NumPy (a 3k-by-3k block
per batch, so the work per row is a few hundred multiply-adds in BLAS), Spark sums the
per-task matrices entry by entry (3k*3k rows per task, combined before the shuffle), and
the (3k)^2 totals, bounded by the number of columns rather than the data, give r.  With
whole-number inputs the sums are exact integers and r is computed from exact integer
numerator and variances; only the final division and square root are floating point.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Whole-number sums per Arrow batch stay exact in float64 while below 2**53.
_EXACT = float(2 ** 53)


def _gram_batches(columns: Sequence[str], integers: bool):
    k = len(columns)

    def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = None
        for pdf in batches:
            x = pdf[list(columns)].to_numpy(dtype="float64", na_value=np.nan)
            present = ~np.isnan(x)
            x = np.where(present, x, 0.0)
            present = present.astype("float64")
            g = np.zeros((3 * k, 3 * k))  # only the blocks that the statistics read
            g[:, 2 * k :] = np.hstack([x, x * x, present]).T @ present
            g[:k, :k] = x.T @ x
            if integers:
                if np.abs(g).max(initial=0.0) >= _EXACT:
                    raise ValueError("batch sums too large for exact whole-number correlation")
                g = np.rint(g).astype("int64")
            total = g if total is None else total + g
        if total is not None:
            yield pd.DataFrame({"cell": np.arange(9 * k * k, dtype="int32"), "value": total.ravel()})

    return fold


def gram_totals(df: DataFrame, columns: Sequence[str], integers: bool = True) -> DataFrame:
    """(cell, value) for the 3k-by-3k Gram matrix of [x, x*x, present] summed over all rows."""
    value_type = "bigint" if integers else "double"
    parts = df.select(*[F.col(c).cast("double").alias(c) for c in columns]).mapInPandas(
        _gram_batches(columns, integers), f"cell int, value {value_type}"
    )
    return parts.groupBy("cell").agg(F.sum("value").alias("value"))


def pearson_from_gram(gram: dict[int, float | int], columns: Sequence[str]) -> list[tuple[str, str, float | None]]:
    """r for every ordered pair from the summed Gram entries (NULL: < 2 rows or a constant side)."""
    k = len(columns)
    dim = 3 * k

    def g(i: int, j: int):
        return gram.get(i * dim + j, 0)

    out = []
    for a in range(k):
        for b in range(k):
            n = g(2 * k + a, 2 * k + b)
            sa, sb = g(a, 2 * k + b), g(b, 2 * k + a)
            saa, sbb = g(k + a, 2 * k + b), g(k + b, 2 * k + a)
            sab = g(a, b)
            va, vb = n * saa - sa * sa, n * sbb - sb * sb
            r = None
            if n >= 2 and va > 0 and vb > 0:
                if a == b:
                    r = 1.0
                else:
                    num = n * sab - sa * sb
                    r = max(-1.0, min(1.0, float(num) / math.sqrt(float(va) * float(vb))))
            out.append((columns[a], columns[b], r))
    return out


def correlation_matrix(df: DataFrame, columns: Sequence[str], integers: bool = True) -> DataFrame:
    """Long form: (column_a, column_b, r) for every ordered pair, both orders and the diagonal.

    ``integers`` asks for exact arithmetic and requires whole-number values.
    """
    totals = {int(r["cell"]): (int(r["value"]) if integers else float(r["value"]))
              for r in gram_totals(df, columns, integers).collect()}
    rows = pearson_from_gram(totals, columns)
    return df.sparkSession.createDataFrame(rows, "column_a string, column_b string, r double")


def correlated_pairs(matrix: DataFrame, columns: Sequence[str], threshold: float) -> DataFrame:
    """Each unordered pair of distinct columns once, later column first, with abs(r) above ``threshold``."""
    order = {c: i for i, c in enumerate(columns)}
    rank = F.create_map(*[x for c, i in order.items() for x in (F.lit(c), F.lit(i))])
    return matrix.filter(
        (rank[F.col("column_a")] > rank[F.col("column_b")]) & (F.abs(F.col("r")) > F.lit(threshold))
    )
