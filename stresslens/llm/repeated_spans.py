"""Remove every byte that lies in a long string which also starts earlier in the corpus.

This is what a suffix array of the whole corpus shows: suffixes that share their first
``length`` bytes stand together, and all but the earliest are repeats.  The suffixes are
never sorted all at once.  They are dealt into buckets and each bucket is sorted on its own:

* Every string of ``length`` bytes contains a sampled position, chosen by the bytes alone
  (the smallest fingerprint of ``SEED`` bytes in it).  Two equal strings therefore have a
  sampled position at the same distance from their start.  That is the property a
  difference cover provides, with far fewer positions.
* Consecutive strings with the same sampled position form a stretch.  Stretches are sorted
  by the rank of their sampled position.  Where all stretches of a rank are equal or alone,
  nothing more has to be read; this settles nearly all of the text.
* Only the bytes of the other stretches are read again.  A bucket holds those of some ranks;
  its strings are sorted by fingerprints, and the earliest of equal ones stays.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stresslens.llm.arrow_text import Fingerprints, Texts, mix, runs, slices, texts_of
from stresslens.operators.ranking import number_rows
from stresslens.session import new_run_dir

LENGTH = 100
SEED = 25
_PLACE_BITS = np.uint64(28)
_REPEATED, _OPEN = 1, 2


def stretches(texts: Texts, length: int) -> tuple[np.ndarray, ...]:
    """Start, number of strings, rank of the sampled position and fingerprint of every stretch."""
    prints = Fingerprints(texts.data)
    seeds = mix(prints.windows(SEED))
    width = length - SEED + 1
    if len(seeds) < width:
        return tuple(np.empty(0, dtype=t) for t in (np.int64, np.int64, np.uint64, np.uint64))
    place_mask = (np.uint64(1) << _PLACE_BITS) - np.uint64(1)
    least = (seeds & ~place_mask) | np.arange(len(seeds), dtype=np.uint64)
    span = 1
    while 2 * span <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if span < width:
        least = np.minimum(least[: len(least) - (width - span)], least[width - span :])
    sampled = (least & place_mask).astype(np.int64)
    inside = np.zeros(len(sampled), dtype=bool)
    for start, end in zip(texts.bounds[:-1], texts.bounds[1:]):
        inside[start : max(end - length + 1, start)] = True
    begins = inside.copy()
    begins[1:] &= ~(inside[:-1] & (sampled[1:] == sampled[:-1]))
    starts = np.flatnonzero(begins)
    bounds = np.append(starts, len(sampled))
    counts = np.diff(np.concatenate([[0], np.cumsum(inside)])[bounds])
    whole = prints.of(starts, starts + counts + length - 1) + mix((sampled[starts] - starts).astype(np.uint64))
    return starts, counts, seeds[sampled[starts]], whole


def _sampled_stretches(documents: DataFrame, length: int) -> DataFrame:
    """Stretches of all documents: ``rank``, ``whole``, ``doc_id``, ``at``, ``n`` and ``state``.

    What a task can settle by itself it does: of equal stretches only the first asks on, and
    of a rank with different stretches only two ask on, since all of them stay open.  So a
    passage in very many documents sends two rows per task.  Settled rows get a rank of their own.
    """

    def sample(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in slices(batches, "text"):
            starts, counts, ranks, whole = stretches(texts, length)
            row = np.searchsorted(texts.bounds, starts, side="right") - 1
            docs = rows.column("doc_id").fill_null(0).to_numpy(zero_copy_only=False)[row]
            at = starts - texts.bounds[row]
            order = np.lexsort((at, docs, whole, ranks))
            starts, counts, ranks, whole, docs, at = (x[order] for x in (starts, counts, ranks, whole, docs, at))
            same_rank = np.zeros(len(order) + 1, dtype=bool)
            same_rank[1:-1] = ranks[1:] == ranks[:-1]
            same_whole = same_rank.copy()
            same_whole[1:-1] &= whole[1:] == whole[:-1]
            state = np.where(same_whole[:-1], _REPEATED, 0)
            group = np.cumsum(~same_rank[:-1]) - 1
            first = np.flatnonzero(~same_rank[:-1])
            last = np.append(first[1:], len(order)) - 1
            varied = (whole[first] != whole[last])[group] if len(order) else np.empty(0, dtype=bool)
            distinct = ~same_whole[:-1]
            last_distinct = np.maximum.accumulate(np.where(distinct, np.arange(len(order)), 0))[last] if len(order) else last
            asks = np.zeros(len(order), dtype=bool)
            asks[first] = asks[last_distinct] = True
            state[varied & distinct & ~asks] = _OPEN
            own = mix(docs.astype(np.uint64) ^ mix(at.astype(np.uint64)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.where(state > 0, own, ranks).view(np.int64)), pa.array(whole.view(np.int64)), pa.array(docs),
                 pa.array(at.astype(np.int32)), pa.array((counts * 4 + state).astype(np.int32)),
                 pa.array(np.where(state > 0, ranks.view(np.int64), 0))],
                ["rank", "whole", "doc_id", "at", "n", "bucket"])

    return documents.mapInArrow(sample, "rank long, whole long, doc_id long, at int, n int, bucket long")


def repeated_strings(spark: SparkSession, documents: DataFrame, length: int, where: str) -> DataFrame:
    """Per document (``doc_id``) the runs ``cuts`` (``at``, ``n``): strings that start in them repeat."""
    by_rank = Window.partitionBy("rank")
    state = F.col("n") % 4
    found = _sampled_stretches(documents, length) \
        .withColumn("place", F.row_number().over(Window.partitionBy("rank", "whole").orderBy("doc_id", "at"))) \
        .withColumn("varied", F.min("whole").over(by_rank) != F.max("whole").over(by_rank)) \
        .withColumn("state", F.when(state > 0, state).when(F.col("place") > 1, _REPEATED).when(F.col("varied"), _OPEN)) \
        .filter("state is not null") \
        .select("doc_id", "at", F.expr("n div 4").cast("int").alias("n"), "state",
                F.when(state > 0, F.col("bucket")).otherwise(F.col("rank")).alias("bucket"))
    found.write.parquet(f"{where}/stretches")
    found = spark.read.parquet(f"{where}/stretches")

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = texts_of(batch.column("text"))
            lists = batch.column("open")
            items = lists.flatten()
            sizes = np.diff(lists.offsets.to_numpy(zero_copy_only=False)) if len(lists) else np.empty(0, dtype=np.int64)
            row = np.repeat(np.arange(len(lists)), sizes)
            at, n, bucket = (items.field(k).to_numpy(zero_copy_only=False) for k in range(3))
            begin = texts.bounds[row] + at
            data = texts.data.tobytes()
            yield pa.RecordBatch.from_arrays(
                [pa.array(bucket), batch.column("doc_id").take(pa.array(row)), pa.array(at.astype(np.int32)),
                 pa.array([data[b : b + k + length - 1] for b, k in zip(begin.tolist(), n.tolist())], pa.binary())],
                ["bucket", "doc_id", "at", "bytes"])

    def sort_bucket(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = np.empty(0, dtype=np.uint64)
        for rows, texts in slices(batches, "bytes"):
            starts_n = np.diff(texts.bounds) - length + 1
            strings = Fingerprints(texts.data).windows(length)
            row = np.repeat(np.arange(texts.rows), starts_n)
            offset = np.arange(len(row)) - np.repeat(np.cumsum(starts_n) - starts_n, starts_n)
            values = mix(strings[texts.bounds[:-1][row] + offset])
            again = np.ones(len(values), dtype=bool)
            distinct, first = np.unique(values, return_index=True)  # rows come in corpus order
            again[first] = False
            seen = np.isin(distinct, known, assume_unique=True) if len(known) else np.zeros(len(distinct), dtype=bool)
            again[first[seen]] = True
            buckets = rows.column("bucket").to_numpy(zero_copy_only=False)
            goes_on = distinct[(buckets == buckets[-1])[row[first]]]  # the last bucket may have more rows
            known = np.union1d(known, goes_on) if buckets[0] == buckets[-1] else goes_on
            begins, ends = runs(again, np.concatenate([[0], np.cumsum(starts_n)]))
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id").take(pa.array(row[begins])),
                 pa.array((rows.column("at").to_numpy(zero_copy_only=False)[row[begins]] + offset[begins]).astype(np.int32)),
                 pa.array((ends - begins).astype(np.int32))], ["doc_id", "at", "n"])

    open_ = found.filter(F.col("state") == _OPEN).groupBy("doc_id") \
        .agg(F.collect_list(F.struct("at", "n", "bucket")).alias("open"))
    resolved = documents.join(open_, "doc_id").select("doc_id", "text", "open") \
        .mapInArrow(read, "bucket long, doc_id long, at int, bytes binary") \
        .repartition("bucket").sortWithinPartitions("bucket", "doc_id", "at") \
        .mapInArrow(sort_bucket, "doc_id long, at int, n int")
    return found.filter(F.col("state") == _REPEATED).select("doc_id", "at", "n").union(resolved) \
        .groupBy("doc_id").agg(F.collect_list(F.struct("at", "n")).alias("cuts"))


def _keyed(spark: SparkSession, documents: DataFrame, where: str) -> tuple[DataFrame, DataFrame]:
    """The documents with a unique ``key`` in the order of doc_id, and each key's text once.

    Usually doc_id is the key.  Where it is missing or shared by rows, all distinct pairs of
    doc_id and text are numbered instead; for that only their fingerprints are sorted.
    """
    if documents.groupBy("doc_id").count().filter("count > 1 or doc_id is null").isEmpty():
        return documents.withColumn("key", F.col("doc_id")), documents
    rows = documents.withColumn("print", F.xxhash64("text"))
    numbers = number_rows(rows.select("doc_id", "print").distinct(), ["doc_id", "print"], "key") \
        .select("key", F.col("doc_id").alias("id"), F.col("print").alias("text_print"))
    rows.join(numbers, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("print") == F.col("text_print"))) \
        .select("doc_id", "text", "key").write.parquet(f"{where}/keyed")
    rows = spark.read.parquet(f"{where}/keyed")
    rows.dropDuplicates(["key"]).select(F.col("key").alias("doc_id"), "text").write.parquet(f"{where}/distinct")
    return rows, spark.read.parquet(f"{where}/distinct")


def cut_repeats(spark: SparkSession, documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """Per document the bytes left (``kept``) without those in a repeated string.

    A byte goes when a string of ``length`` bytes over it also starts earlier: in a document
    with a smaller doc_id, or earlier in the same one.  Strings never cross documents and are
    judged on the input.  ``n_bytes``, ``n_removed`` and ``n_spans`` (removed runs) come with
    it.  A NULL text counts as empty, a NULL doc_id as the smallest.  Rows with the same doc_id
    and text are one document and all get its result; rows that share a doc_id but not the
    text are documents next to each other.
    """
    where = new_run_dir(spark, "repeated-spans")
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    documents, distinct = _keyed(spark, documents, where)
    cuts = repeated_strings(spark, distinct, length, where).withColumnRenamed("doc_id", "key")

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in slices(batches, "text"):
            gone = np.zeros(len(texts.data) + 1, dtype=np.int32)
            for start, spans in zip(texts.bounds.tolist(), rows.column("cuts")):
                if spans.is_valid:
                    at = start + spans.values.field(0).to_numpy(zero_copy_only=False).astype(np.int64)
                    np.add.at(gone, at, 1)
                    np.add.at(gone, at + spans.values.field(1).to_numpy(zero_copy_only=False) + length - 1, -1)
            removed = np.cumsum(gone[:-1]) > 0
            begins, _ = runs(removed, texts.bounds)
            kept = [texts.data[s:e][~removed[s:e]].tobytes() for s, e in zip(texts.bounds[:-1], texts.bounds[1:])]
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(np.diff(texts.bounds)), pa.array(texts.per_row(removed)),
                 pa.array(np.diff(np.searchsorted(begins, texts.bounds))), pa.array(kept, pa.binary())],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return documents.join(cuts, "key", "left") \
        .mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
