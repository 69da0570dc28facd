"""Whiten embeddings: rotate and scale them so that all components are uncorrelated and vary by 1.

Centred vectors are packed into blocks of a distributed block matrix.  Its transpose times
itself is the scatter, whose eigenvectors fit on one machine; the blocks times those, scaled, are
the whitened vectors.  Multiplying deals blocks to tasks by their place in the result, so
the blocks stand on a grid as wide as it is long: every task then gets an equal, bounded share.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stresslens.session import new_run_dir

BLOCK_ROWS = 1024
# Components that vary less than this share of the first are rounding errors
LEAST_VARIANCE = 1e-11
BLOCKS = "part int, number int, vec_ids array<long>, deviations array<long>, cells binary"
WHITENED = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


def _pack(n: int, sums: np.ndarray) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Rows as blocks of centred vectors, with each row's id and exact squared distance from the mean times n."""

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number = TaskContext.get().partitionId(), 0
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_ROWS):
                rows = batch.slice(start, BLOCK_ROWS)
                moved = n * rows.column("vector").flatten().to_numpy().reshape(-1, len(sums)) - sums
                fits = (moved.astype(float) ** 2).sum(axis=1) < 2.0**63
                columns = ([part], [number], [rows.column("vec_id")], [pa.array((moved**2).sum(axis=1), mask=~fits)], [(moved / n).tobytes()])
                kinds = (pa.int32(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array([c[0].to_pylist()] if isinstance(c[0], pa.Array) else c, k) for c, k in zip(columns, kinds)],
                                                 ["part", "number", "vec_ids", "deviations", "cells"])
                number += 1

    return pack


class Blocks:
    """A table of numbered row blocks (``block``, ``cells``) as block matrices of ``width`` columns."""

    def __init__(self, table: DataFrame, width: int, centre: np.ndarray | None = None):
        self._spark, self._width = table.sparkSession, width
        centre = np.zeros(width) if centre is None else centre
        self._rows = table.select("block", "cells").rdd.map(
            lambda row: (row[0], np.frombuffer(row[1]).reshape(-1, width) - centre))
        self.side = isqrt(self._rows.getNumPartitions()) + 1
        self._height = BLOCK_ROWS * (table.agg(F.max("block")).first()[0] + 1)

    def on_grid(self, column: Callable[[int], int]) -> BlockMatrix:
        """Every block in a row of its own and in the ``column`` that its number gives."""
        width = self._width
        blocks = self._rows.map(lambda b: ((b[0], column(b[0])), DenseMatrix(*b[1].shape, b[1].ravel(), isTransposed=True)))
        return BlockMatrix(blocks, BLOCK_ROWS, width, self._height, self.side * width)

    def scatter(self) -> np.ndarray:
        """The sum over all rows of each row's products with itself."""
        side = self.side
        products = self.on_grid(lambda b: b % side).transpose().multiply(self.on_grid(lambda b: b // side % side))
        return products.blocks.map(lambda b: b[1].toArray()).treeReduce(np.add)

    def times(self, matrix: np.ndarray) -> DataFrame:
        """``block`` and ``cells`` of all rows times ``matrix``."""
        side, (height, width) = self.side, matrix.shape
        factor = DenseMatrix(height, width, matrix.ravel(order="F"))
        spark = self._spark
        factors = BlockMatrix(spark.sparkContext.parallelize([((i, i), factor) for i in range(side)]), height, width, side * height, side * width)
        products = self.on_grid(lambda b: b % side).multiply(factors)
        return spark.createDataFrame(products.blocks.map(lambda b: (b[0][0], bytearray(b[1].toArray().tobytes()))), "block long, cells binary")


def _column_sums(table: DataFrame, width: int) -> np.ndarray:
    return table.select("cells").rdd.map(lambda row: np.frombuffer(row[0]).reshape(-1, width).sum(axis=0)).treeReduce(np.add)


def whiten(spark: SparkSession, vectors: DataFrame, components: int = 32) -> DataFrame:
    """One row per vector and component, at most ``components`` of them, the one that varies most first.

    ``vectors`` has ``vec_id`` and ``vector``, whole numbers, so that sums are exact however rows are
    dealt.  Rows whose vector is missing, has a missing entry or another length than most take no
    part; repeated rows each count; other columns are ignored.

    ``whitened`` is the centred vector's component over its standard deviation, NULL if the component
    does not vary.  ``explained`` is the component's share of all variance, ``n`` the number of
    vectors, ``deviation`` the sum of squares of n times the vector minus the sum of all (NULL beyond
    64 bits).  ``identity_error`` tells how far the covariance of ``whitened`` is from the
    identity: the largest difference of an entry, over the components that vary.
    """
    usable = vectors.filter(F.size("vector") > 0).filter(F.forall("vector", lambda x: x.isNotNull())) \
        .select(F.col("vec_id").cast("long").alias("vec_id"), F.col("vector").cast("array<long>").alias("vector"))
    sums = usable.select(F.size("vector").alias("size"), F.posexplode("vector")).groupBy("size", "pos") \
        .agg(F.count(F.lit(1)).alias("n"), F.sum("col").alias("sum")) \
        .groupBy("size", "n").agg(F.sort_array(F.collect_list(F.struct("pos", "sum"))).alias("sums")).orderBy(F.desc("n"), F.desc("size")).first()
    if sums is None:
        return spark.createDataFrame([], WHITENED)
    n, size = sums["n"], sums["size"]
    where = new_run_dir(spark, "whitening")
    usable.filter(F.size("vector") == size).mapInArrow(_pack(n, np.array([s["sum"] for s in sums["sums"]])), BLOCKS).write.parquet(f"{where}/blocks")
    packed = spark.read.parquet(f"{where}/blocks")
    most = packed.agg(F.max("number")).first()[0] + 1
    packed = packed.withColumn("block", F.col("part").cast("long") * most + F.col("number"))

    centred = Blocks(packed, size)
    covariance = centred.scatter() / n
    variances, directions = np.linalg.eigh((covariance + covariance.T) / 2)
    variances, directions = variances[::-1][:components], directions[:, ::-1][:, :components]
    varying = int((variances > LEAST_VARIANCE * max(variances[0], 0)).sum())
    explained = variances / (np.trace(covariance) or np.nan)
    error = None
    if varying:
        centred.times(directions[:, :varying] / np.sqrt(variances[:varying])).write.parquet(f"{where}/whitened")
        whitened = spark.read.parquet(f"{where}/whitened")
        identity = Blocks(whitened, varying, _column_sums(whitened, varying) / n).scatter() / n
        error = float(np.abs(identity - np.eye(varying)).max())
        packed = packed.drop("cells").join(whitened, "block")

    def unpack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = len(variances)
        for batch in batches:
            for ids, deviations, cells in zip(*(batch.column(c) for c in ("vec_ids", "deviations", "cells"))):
                rows = len(ids)
                values = np.full((rows, count), np.nan)
                if varying:
                    values[:, :varying] = np.frombuffer(cells.as_py()).reshape(rows, varying)
                each = np.repeat(np.arange(rows), count)
                yield pa.RecordBatch.from_arrays([
                    ids.values.take(pa.array(each)), pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), rows)),
                    pa.array(np.full(len(each), n)), deviations.values.take(pa.array(each)), pa.array(values.ravel(), from_pandas=True),
                    pa.array(np.tile(explained, rows), from_pandas=True), pa.array([error] * len(each), pa.float64())],
                    [c.split()[0] for c in WHITENED.split(", ")])

    return packed.select("vec_ids", "deviations", "cells").mapInArrow(unpack, WHITENED)
