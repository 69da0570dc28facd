"""Mine hard negatives: rows of another label that score nearly as high as an anchor's positives.

Scores are inner products of whole numbers, so they are exact and ties are real ties.  Anchors
and candidates are dealt into blocks of bounded size; every pair of blocks is one task, which
multiplies tile by tile (Strassen's recursion on zero-padded 64-bit integers) and keeps only
the best rows of each anchor.  Such short lists merge across tiles and then across tasks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 65_536
ANCHOR_TILE, CANDIDATE_TILE = 512, 2048
LEAF = 32
# Components are scaled by this and rounded down
STEP = 256
# Longer vectors could have scores whose percentages do not fit 64 bits
LARGEST_SQUARE = 2.0**56
NEAREST = "anchor_id long, positive_id long, positive_score long, found_id long, score long"


def strassen(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The product of two 64-bit integer matrices, with seven products of their quarters instead of eight."""
    m, k, n = *a.shape, b.shape[1]
    if min(m, k, n) <= LEAF:
        return a @ b
    if (m | k | n) & 1:
        return strassen(np.pad(a, ((0, m & 1), (0, k & 1))), np.pad(b, ((0, k & 1), (0, n & 1))))[:m, :n]
    a11, a12, a21, a22 = a[: m // 2, : k // 2], a[: m // 2, k // 2 :], a[m // 2 :, : k // 2], a[m // 2 :, k // 2 :]
    b11, b12, b21, b22 = b[: k // 2, : n // 2], b[: k // 2, n // 2 :], b[k // 2 :, : n // 2], b[k // 2 :, n // 2 :]
    p1, p2, p3 = strassen(a11 + a22, b11 + b22), strassen(a21 + a22, b11), strassen(a11, b12 - b22)
    p4, p5 = strassen(a22, b21 - b11), strassen(a11 + a12, b22)
    p6, p7 = strassen(a21 - a11, b11 + b12), strassen(a12 - a22, b21 + b22)
    return np.block([[p1 + p4 - p5 + p7, p3 + p5], [p2 + p4, p1 - p2 + p3 + p6]])


class BestRows:
    """For each of some owners its ``size`` best rows so far: highest score first, then smallest id."""

    def __init__(self, owners: int, size: int):
        self._size = size
        self.owner, self.score, self.row = (np.empty(0, dtype=np.int64) for _ in range(3))
        self.floor = np.full(owners, np.iinfo(np.int64).min)  # the least score that can still enter

    def merge(self, owner: np.ndarray, score: np.ndarray, row: np.ndarray) -> None:
        if not len(owner):
            return
        owner, score, row = (np.concatenate(x) for x in ((self.owner, owner), (self.score, score), (self.row, row)))
        order = np.lexsort((row, -score, owner))
        rank = np.arange(len(order)) - np.searchsorted(owner[order], owner[order])
        best = order[rank < self._size]
        self.owner, self.score, self.row = owner[best], score[best], row[best]
        last = order[rank == self._size - 1]
        self.floor[owner[last]] = score[last]


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones end in zeros."""
    lengths = pc.list_value_length(vectors).to_numpy()
    out = np.zeros((len(lengths), width), dtype=np.int64)
    out[np.arange(width) < lengths[:, None]] = pc.list_flatten(vectors).to_numpy()
    return out


def _search(anchors: pa.Table, rows: pa.Table, size: int, same_label: bool) -> pa.Table:
    """The ``size`` best rows of one block for every window of every anchor of another."""
    width = max(pc.max(pc.list_value_length(t["vector"])).as_py() or 0 for t in (anchors, rows))
    a, b = _matrix(anchors["vector"], width), _matrix(rows["vector"], width)
    a_id, b_id, a_label, b_label = (t[c].to_numpy() for c in ("vec_id", "label") for t in (anchors, rows))
    windows = pc.list_flatten(anchors["windows"]).combine_chunks()
    positive, low, high = (windows.field(i) for i in range(3))
    low, high = low.to_numpy(), high.to_numpy()
    counts = pc.list_value_length(anchors["windows"]).to_numpy()
    first = np.cumsum(counts) - counts
    best = BestRows(len(windows), size)
    for label in np.unique(a_label) if same_label else [None]:
        mine, theirs = (np.flatnonzero(x == label) if same_label else np.arange(len(x)) for x in (a_label, b_label))
        for i in range(0, len(mine), ANCHOR_TILE):
            these = mine[i : i + ANCHOR_TILE]
            for j in range(0, len(theirs), CANDIDATE_TILE):
                those = theirs[j : j + CANDIDATE_TILE]
                scores = strassen(a[these], b[those].T)
                fits = a_id[these][:, None] != b_id[those]
                if not same_label:
                    fits &= a_label[these][:, None] != b_label[those]
                for k in range(counts[these].max(initial=0)):
                    has = np.flatnonzero(counts[these] > k)
                    owner = first[these[has]] + k
                    least = np.maximum(low[owner], best.floor[owner])[:, None]
                    x, y = np.nonzero(fits[has] & (scores[has] >= least) & (scores[has] <= high[owner][:, None]))
                    best.merge(owner[x], scores[has[x], y], b_id[those[y]])
    of = np.repeat(np.arange(len(a_id)), counts)[best.owner]
    taken = windows.take(pa.array(best.owner))
    return pa.table({"anchor_id": pa.array(a_id[of]), "positive_id": taken.field(0), "positive_score": taken.field(3),
                     "found_id": pa.array(best.row), "score": pa.array(best.score)})


def _nearest(anchors: DataFrame, rows: DataFrame, cells: tuple[int, int], size: int, same_label: bool) -> DataFrame:
    """Each anchor block meets each candidate block once; the short lists of all blocks are then ranked."""
    block = lambda count: F.pmod(F.xxhash64("vec_id"), F.lit(count))
    every = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long")))
    left = anchors.select("*", block(cells[0]).alias("a"), every(cells[1]).alias("b")).groupBy("a", "b")
    right = rows.toDF(*rows.columns).select("*", every(cells[0]).alias("a"), block(cells[1]).alias("b")).groupBy("a", "b")

    def search(these: pa.Table, those: pa.Table) -> pa.Table:
        return _search(these, those, size, same_label)

    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "found_id")
    return left.cogroup(right).applyInArrow(search, NEAREST).withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= size)


def mine_hard_negatives(embeddings: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                        percent: tuple[int, int] = (30, 90)) -> DataFrame:
    """For every anchor and each of its best ``positives`` of the same label, the best ``negatives``
    of other labels whose score lies between these percentages of the positive's.

    ``embeddings`` has ``vec_id``, ``label`` and ``embedding``; other columns are ignored.  Rows
    without an id or label, with a missing or non-finite component, or too long for exact scores
    take no part.  Shorter vectors count as if they ended in zeros.  Rows that share an id are never
    each other's positives; as candidates each counts, and as an anchor the first by label
    and vector does.  Without anchors or fitting rows the result is empty.
    """
    squares = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + F.pow(x.cast("double") * STEP, F.lit(2)))
    rows = embeddings.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (squares < LARGEST_SQUARE)).select(
        "vec_id", F.col("label").cast("long").alias("label"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * STEP)).alias("vector"))
    n_anchors, n_rows = rows.agg(F.count_if(is_anchor), F.count(F.lit(1))).first()
    blocks = (-(-n_anchors // BLOCK_ROWS) or 1, max(-(-n_rows // BLOCK_ROWS), embeddings.sparkSession.sparkContext.defaultParallelism))

    def window(positive_id: Column, low: Column, high: Column, score: Column) -> Column:
        return F.struct(*[c.cast("long").alias(n) for c, n in zip((positive_id, low, high, score), ("positive_id", "low", "high", "score"))])

    anchors = rows.filter(is_anchor).groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row")).select("vec_id", "row.*")
    anything = window(F.lit(None), F.lit(-(2**62)), F.lit(2**62), F.lit(None))
    found = _nearest(anchors.withColumn("windows", F.array(anything)), rows, blocks, positives, same_label=True)
    hundredths = lambda x: F.call_function("div", x - F.pmod(x, F.lit(100)), F.lit(100))  # rounded down
    score = F.col("score")
    windows = found.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(window(
        F.col("found_id"), -hundredths(-score * percent[0]), hundredths(score * percent[1]), score)).alias("windows"))
    return _nearest(anchors.join(windows, "vec_id"), rows, blocks, negatives, same_label=False).select(
        "anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
