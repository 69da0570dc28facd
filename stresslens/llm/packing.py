"""Pack token streams into fixed-length training sequences with a controlled source mixture.

Every source is a queue of tokens: its documents in a row.  Queues are served a slot of
tokens at a time, ``slots`` slots to a sequence, and each queue earns credit in proportion
to its target share; the queue that is owed most goes next, and what it is still owed
carries over to the next slot, sequence and partition.  Slot j of a queue with share w is
due at time (j + 1/2) / w, so its place in the global order is the number of slots due
before it.  That number has a closed form: any task can place its own documents without
the state of the tasks before it, and every queue stays within one slot of its target.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stresslens.llm.arrow_text import slices
from stresslens.llm.tokenizing import encoder
from stresslens.session import new_run_dir

LEAST_SHARE = 1 / 256
_SHARE_UNITS = 1 << 20
PIECES = ("doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")


def slot_ranks(queue: int, slots: np.ndarray, shares: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Places of a queue's slots in the order by due time, over all queues.

    ``shares`` are whole-number weights, ``counts`` the slots each queue has in all.  On
    equal due times the lower queue number goes first.
    """
    ranks = slots.astype(np.int64).copy()
    for other in range(len(shares)):
        if other != queue:
            due = (2 * slots + 1) * shares[other]
            whole, rest = np.divmod(due, shares[queue])
            before = (whole + 1) // 2 if other < queue else (whole + (rest > 0)) // 2
            ranks += np.minimum(before, counts[other])
    return ranks


def _token_table(documents: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Write each document's ids and where they start among its source's ids of that task."""

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, so_far = encoder(tokenizer), {}
        part = TaskContext.get().partitionId()
        for rows, texts in slices(batches, "text"):
            ids, bounds = words.encode(texts)
            ids = np.insert(ids, bounds[1:], end_id).astype("<u4")
            counts = np.diff(bounds) + 1
            ends = np.cumsum(counts)
            starts = []
            for source, n in zip(rows.column("source").to_pylist(), counts.tolist()):
                starts.append(so_far.get(source, 0))
                so_far[source] = starts[-1] + n
            offsets = pa.array(np.concatenate([[0], ends * 4]), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), rows.column("source"), pa.array([part] * len(counts), pa.int32()),
                 pa.array(starts, pa.int64()), pa.array(counts, pa.int64()),
                 pa.Array.from_buffers(pa.binary(), len(counts), [None, offsets.buffers()[1], pa.py_buffer(ids)])],
                ["doc_id", "source", "part", "source_start", "doc_tokens", "ids"])

    documents.select(F.col("doc_id").cast("long").alias("doc_id"),
                     F.coalesce(F.col("source").cast("string"), F.lit("")).alias("source"), "text") \
        .mapInArrow(encode, "doc_id long, source string, part int, source_start long, doc_tokens long, ids binary") \
        .write.option("compression", "zstd").parquet(path)


def pack_documents(spark: SparkSession, documents: DataFrame, tokenizer: str, end_id: int,
                   sequence_length: int = 2048, slots: int = 8,
                   shares: dict[str, float] | None = None) -> DataFrame:
    """Pieces of documents and their places in the sequences; every token lies in one piece.

    ``shares`` gives target shares by source; without it each source's share of all tokens
    is its target.  Sources with less than ``LEAST_SHARE`` of all tokens, or with no target,
    share one queue, so there are at most ``1 / LEAST_SHARE + 1`` queues besides the named
    ones.  When a queue runs out, the others go on in proportion.  Only the last sequence is
    not full.  ``ids`` holds little-endian unsigned 32-bit integers.  A NULL or empty text
    has the end id only; a NULL source counts as the source named ''.
    """
    slot = sequence_length // slots
    sequence_length = slot * slots
    where = new_run_dir(spark, "packing")
    _token_table(documents, f"{where}/tokens", tokenizer, end_id)
    tokens = spark.read.parquet(f"{where}/tokens")

    by_part = tokens.groupBy("source", "part").agg(F.sum("doc_tokens").alias("n"))
    by_part.write.parquet(f"{where}/sums")
    by_part = spark.read.parquet(f"{where}/sums")
    total = by_part.agg(F.sum("n")).first()[0] or 0
    by_source = by_part.groupBy("source").agg(F.sum("n").alias("n"))
    own = F.col("source").isin(list(shares)) if shares else F.col("n") >= LEAST_SHARE * total
    named = sorted((r["source"], r["n"]) for r in by_source.filter(own).collect())
    rest = total - sum(n for _, n in named)
    names = [source for source, _ in named]
    totals = np.array([n for _, n in named] + [rest], dtype=np.int64)
    wanted = np.array([shares[s] for s in names] + [max(0.0, 1 - sum(shares.values()))]) if shares else totals
    weights = np.maximum(1, np.round(wanted / max(wanted.sum(), 1e-9) * _SHARE_UNITS)).astype(np.int64)
    counts = totals // slot
    tails = int(counts.sum()) * slot + np.concatenate([[0], np.cumsum(totals % slot)])

    queue = F.lit(len(names))
    for k, name in enumerate(names):
        queue = F.when(F.col("source") == name, k).otherwise(queue)
    before = lambda w: F.coalesce(F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    inside = by_part.withColumn("queue", queue.cast("int")) \
        .withColumn("inside", before(Window.partitionBy("queue", "part").orderBy("source")))
    outside = inside.groupBy("queue", "part").agg(F.sum("n").alias("n")) \
        .select("queue", "part", before(Window.partitionBy("queue").orderBy("part")).alias("outside"))
    inside.join(outside, ["queue", "part"]) \
        .select("source", "part", "queue", (F.col("inside") + F.col("outside")).alias("base")) \
        .write.parquet(f"{where}/bases")  # read back with a known size, so Spark can broadcast it if small

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs, queues, starts, lengths = (batch.column(k).to_numpy(zero_copy_only=False) for k in range(4))
            if not len(docs):
                continue
            for part in np.array_split(np.arange(len(docs)), -(-int(lengths.sum()) // (1 << 20))):
                if len(part):
                    yield _pieces(docs[part], queues[part], starts[part], lengths[part],
                                  batch.column(4).slice(part[0], len(part)))

    def _pieces(docs, queues, starts, lengths, ids) -> pa.RecordBatch:
        n_cuts = (starts + lengths - 1) // slot - starts // slot + 1
        doc = np.repeat(np.arange(len(docs)), n_cuts)
        step = np.arange(len(doc)) - np.repeat(np.cumsum(n_cuts) - n_cuts, n_cuts)
        at = (starts // slot)[doc] + step  # the slot of each piece in its queue
        begin = np.maximum(at * slot, starts[doc])
        end = np.minimum((at + 1) * slot, (starts + lengths)[doc])
        place = np.empty(len(doc), dtype=np.int64)
        for q in np.unique(queues):
            mine = queues[doc] == q
            slots_of = at[mine]
            full = slots_of < counts[q]
            ranks = slot_ranks(q, np.minimum(slots_of, max(counts[q] - 1, 0)), weights, counts)
            place[mine] = np.where(full, ranks * slot, tails[q]) + begin[mine] - slots_of * slot
        left = np.minimum(end - begin, sequence_length - place % sequence_length)
        over = left < end - begin  # pieces of the unfilled last slots can cross into another sequence
        doc = np.concatenate([doc, doc[over]])
        place = np.concatenate([place, (place + left)[over]])
        length = np.concatenate([left, (end - begin - left)[over]])
        start = np.concatenate([begin, (begin + left)[over]]) - starts[doc]
        order = np.lexsort([start, doc])
        doc, place, length, start = doc[order], place[order], length[order], start[order]
        raw = np.frombuffer(ids.buffers()[2], dtype=np.uint8)
        bounds = np.frombuffer(ids.buffers()[1], dtype=np.int32)[ids.offset : ids.offset + len(ids) + 1]
        offsets = np.concatenate([[0], np.cumsum(length * 4)]).astype(np.int32)
        return pa.RecordBatch.from_arrays(
            [pa.array(docs[doc]), pa.array(start), pa.array(length),
             pa.Array.from_buffers(pa.binary(), len(doc), [None, pa.py_buffer(offsets),
                                                           pa.py_buffer(raw[bounds[0] : bounds[-1]])]),
             pa.array(lengths[doc]), pa.array(place // sequence_length), pa.array(place % sequence_length)],
            ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

    return tokens.join(spark.read.parquet(f"{where}/bases"), ["source", "part"]).select(
        "doc_id", "queue", (F.col("base") + F.col("source_start")).alias("queue_start"), "doc_tokens", "ids") \
        .mapInArrow(place, PIECES)
