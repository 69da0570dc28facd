"""Token ids on disk in as few bits as the vocabulary needs.

A table of packed ids has one row per block of whole documents.  ``bits`` holds the ids,
``width`` bits each; ``doc_ids`` and ``ends`` say which documents the block holds and where
each one's ids end.  64 ids fill ``width`` 64-bit words exactly, so a reader can start at
any id without decoding what comes before it, and decodes whole arrays at a time.  Blocks
are in ascending order of doc_id: by ``part``, then by ``block``.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stresslens.llm.arrow_text import slices
from stresslens.llm.tokenizing import encoder

BLOCK_SCHEMA = "part int, block int, width int, n_ids long, doc_ids array<long>, ends array<int>, bits binary"


def bits_needed(vocabulary: int) -> int:
    """Bits that hold every id below ``vocabulary``."""
    return max(1, int(vocabulary - 1).bit_length())


def pack(ids: np.ndarray, width: int) -> bytes:
    """Ids below ``2**width`` as a bit string, padded with zero ids to a multiple of 64 ids."""
    groups = np.zeros((-(-len(ids) // 64), 64), dtype=np.uint64)
    groups.reshape(-1)[: len(ids)] = ids
    words = np.zeros((len(groups), width), dtype="<u8")
    for k in range(64):
        at, shift = divmod(k * width, 64)
        words[:, at] |= groups[:, k] << np.uint64(shift)
        if shift + width > 64:
            words[:, at + 1] |= groups[:, k] >> np.uint64(64 - shift)
    return words.tobytes()


def unpack(bits: bytes, width: int, start: int, stop: int) -> np.ndarray:
    """Ids ``start`` to ``stop`` of a bit string; only the groups that hold them are read."""
    first, last = start // 64, -(-stop // 64)
    words = np.frombuffer(bits, dtype="<u8")[first * width : last * width].reshape(-1, width)
    groups = np.empty((len(words), 64), dtype=np.uint32)
    mask = np.uint64((1 << width) - 1)
    for k in range(64):
        at, shift = divmod(k * width, 64)
        value = words[:, at] >> np.uint64(shift)
        if shift + width > 64:
            value |= words[:, at + 1] << np.uint64(64 - shift)
        groups[:, k] = value & mask
    return groups.reshape(-1)[start - first * 64 : stop - first * 64]


def write_packed_ids(documents: DataFrame, path: str, tokenizer: str, end_id: int,
                     vocabulary: int | None = None) -> None:
    """Encode ``text`` of every document, append ``end_id`` and write the table at ``path``.

    A NULL or empty text has the end id only.  Rows are ordered by doc_id over the whole
    table; other columns are ignored.
    """

    def blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(tokenizer)
        width = bits_needed(vocabulary or words.vocabulary)
        part = TaskContext.get().partitionId()
        for block, (rows, texts) in enumerate(slices(batches, "text")):
            ids, bounds = words.encode(texts)
            ids = np.insert(ids, bounds[1:], end_id)
            ends = bounds[1:] + np.arange(1, len(bounds))
            yield pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), pa.array([block], pa.int32()), pa.array([width], pa.int32()),
                 pa.array([len(ids)], pa.int64()), pa.array([rows.column("doc_id").to_pylist()], pa.list_(pa.int64())),
                 pa.array([ends], pa.list_(pa.int32())), pa.array([pack(ids, width)], pa.binary())],
                ["part", "block", "width", "n_ids", "doc_ids", "ends", "bits"])

    ordered = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text") \
        .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(blocks, BLOCK_SCHEMA).write.option("compression", "zstd").parquet(path)


def document_digests(spark: SparkSession, path: str) -> DataFrame:
    """Read a packed table back: per document its first id's place in the whole table, its
    number of ids and the CRC-32 of those ids as little-endian unsigned 32-bit integers."""

    def digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                part, block, width, n, docs, ends, bits = (batch.column(k)[row] for k in range(7))
                ids = unpack(bits.as_py(), width.as_py(), 0, n.as_py()).astype("<u4")
                ends = ends.values.to_numpy(zero_copy_only=False).astype(np.int64)
                starts = np.concatenate([[0], ends[:-1]])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part.as_py()] * len(ends), pa.int32()), pa.array([block.as_py()] * len(ends), pa.int32()),
                     docs.values, pa.array(starts), pa.array(ends - starts),
                     pa.array([zlib.crc32(ids[s:e]) for s, e in zip(starts, ends)], pa.int64())],
                    ["part", "block", "doc_id", "inside", "n_tokens", "ids_crc32"])

    table = spark.read.parquet(path)
    rows = table.select("part", "block", "width", "n_ids", "doc_ids", "ends", "bits").mapInArrow(
        digests, "part int, block int, doc_id long, inside long, n_tokens long, ids_crc32 long")
    before = lambda w: F.coalesce(F.sum("n_ids").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = table.groupBy("part").agg(F.sum("n_ids").alias("n_ids")) \
        .select("part", before(Window.orderBy("part")).alias("part_start"))
    starts = table.select("part", "block", before(Window.partitionBy("part").orderBy("block")).alias("block_start"))
    return rows.join(starts, ["part", "block"]).join(parts, "part").select(
        "doc_id", (F.col("part_start") + F.col("block_start") + F.col("inside")).alias("start"),
        "n_tokens", "ids_crc32")
