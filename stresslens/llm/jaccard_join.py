"""Link documents whose word n-gram sets are similar, and name the groups that links form.

Two sets with a Jaccard similarity of at least t must share one of their rarest n-grams: a
prefix of about (1 - t) of each set, when all sets are sorted rare-first.  Documents meet on
prefix n-grams only.  Set sizes, the place of the shared n-gram, and the sizes of the parts
that both sets fall into when cut at the same values rule out most pairs; the rest are
verified exactly, each pair once.

A group of near copies would meet in every pair.  So documents of one n-gram are first
compared with the one that has the fewest rare n-grams before it, the likely original.
Groups form from these links, and only pairs that still lie in different groups are compared
after that.  The groups are the same as if every pair had been compared.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stresslens.llm.arrow_text import LOWER, Texts, mix, slices, word_windows, words_of
from stresslens.llm.components import connected_components
from stresslens.session import new_run_dir

COUNT_BITS = 20
PARTS = 64
HOT = 50_000
# Texts are handled in small slices: several workers of an executor hold sets of n-grams at a time
SLICE_BYTES = 1 << 19
# About so many documents of one n-gram look for partners under one key
MEETING = 1_000
_BLOCK = 1 << 14
_DOC_BITS = 20


def ngram_sets(texts: Texts, size: int) -> list[np.ndarray]:
    """Per row, the sorted distinct fingerprints of its word n-grams in lower case (A-Z only).

    A text with fewer words has one n-gram, all of its words; a text without words has none.
    """
    words = words_of(Texts(LOWER[texts.data], texts.bounds))
    first, prints = word_windows(words, size)
    bounds = np.searchsorted(first, words.bounds)
    out = []
    for row, count in enumerate(words.counts.tolist()):
        if count >= size:
            out.append(np.unique(prints[bounds[row] : bounds[row + 1]]))
        elif count:
            whole = np.uint64(count)
            for value in words.prints[words.bounds[row] : words.bounds[row + 1]]:
                whole = mix(np.array([whole ^ value]))[0]
            out.append(np.array([whole], dtype=np.uint64))
        else:
            out.append(np.empty(0, dtype=np.uint64))
    return out


def set_key(values: np.ndarray) -> int:
    """A signed 64-bit fingerprint of a whole set: equal sets are one node of the graph."""
    return int(mix(np.array([mix(values).sum(dtype=np.uint64) + np.uint64(len(values))])).view(np.int64)[0])


@dataclass(frozen=True)
class Similarity:
    """Word n-grams of ``size`` words, similar from ``percent`` of the union on."""

    size: int
    percent: int

    def prefix(self, n: int) -> int:
        """How many of a set's rarest n-grams must hold one that any similar set shares."""
        return n - -(-self.percent * n // 100) + 1

    def overlap(self) -> Column:
        """The least number of shared n-grams that makes sets of ``n_a`` and ``n_b`` similar."""
        return F.ceil(self.percent * (F.col("n_a") + F.col("n_b")) / F.lit(100 + self.percent))

    def can_match(self) -> Column:
        """Length and positional filters for sets that share the n-gram at ``at_a`` and ``at_b``."""
        return (100 * F.least("n_a", "n_b") >= self.percent * F.greatest("n_a", "n_b")) \
            & (F.least(F.col("n_a") - F.col("at_a"), F.col("n_b") - F.col("at_b")) >= self.overlap())


def _summaries(documents: DataFrame, similarity: Similarity) -> DataFrame:
    """Per document its set's size, key and part sizes; and per task how often n-grams occur."""

    def summarise(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << COUNT_BITS, dtype=np.int64)
        for rows, texts in slices(batches, "text", SLICE_BYTES):
            sets = ngram_sets(texts, similarity.size)
            joined = np.concatenate(sets)
            counts += np.bincount(joined >> np.uint64(64 - COUNT_BITS), minlength=len(counts))
            row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
            parts = np.bincount(row * PARTS + (joined & np.uint64(PARTS - 1)).astype(np.int64), minlength=len(sets) * PARTS)
            yield _batch(rows.column("doc_id"), [len(s) for s in sets], [set_key(s) for s in sets],
                         pa.ListArray.from_arrays(pa.array(np.arange(len(sets) + 1) * PARTS, pa.int32()), pa.array(parts, pa.int32())),
                         [None] * len(sets), [None] * len(sets))
        blocks = counts.astype("<i8").reshape(-1, _BLOCK)
        n = len(blocks)
        yield _batch(*[[None] * n] * 4, list(range(n)), [b.tobytes() for b in blocks])

    kinds = (pa.int64(), pa.int32(), pa.int64(), pa.list_(pa.int32()), pa.int32(), pa.binary())
    names = ["doc_id", "n_shingles", "node", "parts", "block", "counts"]

    def _batch(*columns) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [c if isinstance(c, pa.Array) else pa.array(c, k) for c, k in zip(columns, kinds)], names)

    return documents.mapInArrow(
        summarise, "doc_id long, n_shingles int, node long, parts array<int>, block int, counts binary")


def _ngram_counts(blocks: DataFrame) -> np.ndarray:
    """Occurrences over all documents by the first bits of an n-gram: a table of fixed size."""

    def add(key: tuple, table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(x, dtype="<i8") for x in table.column("counts").to_pylist())
        return pa.table({"block": pa.array([key[0].as_py()], pa.int32()), "counts": pa.array([total.tobytes()], pa.binary())})

    found = blocks.groupBy("block").applyInArrow(add, "block int, counts binary").collect()
    counts = np.zeros((1 << COUNT_BITS) // _BLOCK * _BLOCK, dtype=np.int64).reshape(-1, _BLOCK)
    for row in found:
        counts[row["block"]] = np.frombuffer(row["counts"], dtype="<i8")
    return counts.reshape(-1)


def _prefixes(spark: SparkSession, documents: DataFrame, similarity: Similarity, counts: np.ndarray) -> DataFrame:
    """The rarest n-grams of every distinct set: ``token``, ``node``, ``n``, ``at`` and ``salt``.

    Rarity is a count shared by n-grams with the same first bits, then the n-gram itself: all
    sets are sorted alike, which is all that correctness needs.  A very common n-gram is
    dealt over several salts.
    """
    table = spark.sparkContext.broadcast(counts)
    usual = int(counts.mean())

    def prefixes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()  # copies within a task send their n-grams once
        for _, texts in slices(batches, "text", SLICE_BYTES):
            out = [np.empty((5, 0), dtype=np.int64)]
            for values in ngram_sets(texts, similarity.size):
                key = set_key(values)
                if not len(values) or key in seen:
                    continue
                seen.add(key)
                often = table.value[values >> np.uint64(64 - COUNT_BITS)]
                length = similarity.prefix(len(values))
                order = np.lexsort((values, often))[:length]
                salts = 1 + np.maximum(often[order] - 4 * usual, 0) // HOT
                out.append(np.stack([values[order].view(np.int64), np.full(length, key), np.full(length, len(values)),
                                     np.arange(length), abs(key) % salts + np.where(salts > 1, 1, 0)]))
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in np.concatenate(out, axis=1)], ["token", "node", "n", "at", "salt"])

    return documents.mapInArrow(prefixes, "token long, node long, n long, at long, salt long")


def _verified(documents: DataFrame, pairs: DataFrame, nodes: DataFrame, similarity: Similarity,
              spark: SparkSession, where: str) -> DataFrame:
    """Links (``a``, ``b``: document ids) among pairs of nodes, by the suffix filter and then exactly."""
    side = lambda s: nodes.select(F.col("node").alias(s), F.col("doc").alias(f"doc_{s}"), F.col("n").alias(f"n_{s}"),
                                  F.col("parts").alias(f"parts_{s}"))
    differ = F.aggregate(F.zip_with("parts_a", "parts_b", lambda x, y: F.abs(x - y)), F.lit(0), lambda s, x: s + x)
    pairs.join(side("a"), "a").join(side("b"), "b").withColumn("overlap", similarity.overlap()) \
        .filter(differ <= F.col("n_a") + F.col("n_b") - 2 * F.col("overlap")) \
        .select(F.col("doc_a").alias("a"), F.col("doc_b").alias("b"), "overlap").write.parquet(f"{where}/pairs")
    pairs = spark.read.parquet(f"{where}/pairs")
    slots = 1 << _DOC_BITS  # so many numbers at most reach the driver
    wanted = np.zeros(slots, dtype=bool)
    ids = pairs.select(F.col("a").alias("doc")).union(pairs.select("b"))
    wanted[[row[0] for row in ids.select(F.pmod("doc", F.lit(slots))).distinct().collect()]] = True
    if not wanted.any():
        return pairs.select("a", "b")

    def sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def chosen() -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ids = batch.column("doc_id").fill_null(0).to_numpy(zero_copy_only=False)
                yield batch.filter(pa.array(wanted[ids % slots]))

        for rows, texts in slices(chosen(), "text", SLICE_BYTES):
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array([s.tobytes() for s in ngram_sets(texts, similarity.size)], pa.binary())],
                ["doc_id", "ngrams"])

    def verify(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = batch.column("left"), batch.column("right")
            shared = [len(np.intersect1d(np.frombuffer(x.as_buffer(), dtype=np.uint64), np.frombuffer(y.as_buffer(), dtype=np.uint64),
                                         assume_unique=True)) for x, y in zip(left, right)]
            linked = pa.array(np.array(shared, dtype=np.int64) >= batch.column("overlap").to_numpy(zero_copy_only=False))
            yield batch.select(["a", "b"]).filter(linked)

    found = documents.mapInArrow(sets, "doc_id long, ngrams binary")
    pairs.join(found.select(F.col("doc_id").alias("a"), F.col("ngrams").alias("left")), "a") \
        .join(found.select(F.col("doc_id").alias("b"), F.col("ngrams").alias("right")), "b") \
        .select("a", "b", "overlap", "left", "right").mapInArrow(verify, "a long, b long").write.parquet(f"{where}/links")
    return spark.read.parquet(f"{where}/links")


def _pairs_between_groups(meetings: DataFrame) -> DataFrame:
    """All pairs of documents that meet on an n-gram and lie in different groups.

    Only documents outside an n-gram's largest group look for partners, so the pairs inside that
    group never arise; partners of a common n-gram are dealt over several keys.
    """
    largest = meetings.groupBy("token", "component").agg(F.count(F.lit(1)).alias("size")).groupBy("token") \
        .agg(F.max(F.struct("size", "component"))["component"].alias("largest"), (1 + F.floor(F.sum("size") / MEETING)).alias("keys"))
    meetings = meetings.join(largest, "token").withColumn("outside", F.col("component") != F.col("largest"))
    side = lambda s, key: meetings.select("token", key.alias("key"), *(F.col(c).alias(f"{c}_{s}") for c in ("node", "n", "at", "component", "outside")))
    seekers = side("a", F.explode(F.sequence(F.lit(0).cast("long"), F.col("keys") - 1))).filter("outside_a")
    return seekers.join(side("b", F.pmod(F.xxhash64("node"), F.col("keys"))), ["token", "key"]) \
        .filter("component_a <> component_b and (node_a < node_b or not outside_b)")


def similar_groups(spark: SparkSession, documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document.

    Documents link when their sets of ``words``-word n-grams share at least ``percent`` of
    their union.  ``component_id`` is the smallest doc_id that links lead to, the document's
    own included.  A text without words, or NULL, links with nothing.  Rows that share a doc_id are
    answered each, by their own text.  Other columns are ignored.
    """
    similarity, where = Similarity(words, percent), new_run_dir(spark, "similar-groups")
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    _summaries(documents, similarity).write.parquet(f"{where}/summaries")
    summaries = spark.read.parquet(f"{where}/summaries")
    counts = _ngram_counts(summaries.filter("block is not null").select("block", "counts"))
    summaries = summaries.filter("block is null").select("doc_id", "n_shingles", "node", "parts")
    nodes = summaries.filter("n_shingles > 0").groupBy("node") \
        .agg(F.min("doc_id").alias("doc"), F.first("n_shingles").alias("n"), F.first("parts").alias("parts"))
    nodes.write.parquet(f"{where}/nodes")
    nodes = spark.read.parquet(f"{where}/nodes")

    # Round 1: everyone on an n-gram against the likely original
    by_token = Window.partitionBy("token", "salt")
    first = F.first(F.struct("node", "n", "at")).over(by_token.orderBy("at", "n", "node"))
    _prefixes(spark, documents, similarity, counts).withColumn("hub", first) \
        .withColumn("last", F.max("node").over(by_token)).withColumn("least", F.min("node").over(by_token)) \
        .filter("last <> least or salt > 0").select("token", "salt", "node", "n", "at", "hub") \
        .distinct().write.parquet(f"{where}/meetings")
    meetings = spark.read.parquet(f"{where}/meetings")
    hubs = meetings.filter("salt > 0").select("token", "hub.*").distinct() \
        .withColumn("hub", F.first(F.struct("node", "n", "at")).over(Window.partitionBy("token").orderBy("at", "n", "node")))
    pair = lambda df, x, y: df.filter(f"{x}node <> {y}node").select(
        *(F.col(f"{p}{c}").alias(f"{c}_{s}") for p, s in ((x, "a"), (y, "b")) for c in ("node", "n", "at")))
    ordered = lambda df: df.filter(similarity.can_match()) \
        .select(F.least("node_a", "node_b").alias("a"), F.greatest("node_a", "node_b").alias("b")).distinct()
    columns = ("token", "node", "n", "at", "hub")
    ordered(pair(meetings.select(*columns).union(hubs.select(*columns)), "", "hub.")).write.parquet(f"{where}/compared")
    compared = spark.read.parquet(f"{where}/compared")
    links = _verified(documents, compared, nodes, similarity, spark, f"{where}/first")

    def named(groups: DataFrame) -> DataFrame:
        """The group of every node; a node without links is its own."""
        return nodes.select("node", "doc").join(groups.withColumnRenamed("node", "doc"), "doc", "left") \
            .select("node", F.coalesce("component", "doc").alias("component"))

    # Round 2: every other pair on an n-gram whose documents lie in different groups
    groups = named(connected_components(spark, links, f"{where}/groups"))
    open_ = meetings.select("token", "node", "n", "at").distinct().join(groups, "node")
    mixed = open_.groupBy("token").agg(F.min("component").alias("low"), F.max("component").alias("high")) \
        .filter("low <> high").select("token")
    open_.join(mixed, "token").write.parquet(f"{where}/open")
    open_ = spark.read.parquet(f"{where}/open")
    rest = _pairs_between_groups(open_)
    rest = ordered(rest).join(compared, ["a", "b"], "left_anti")
    more = _verified(documents, rest, nodes, similarity, spark, f"{where}/second")

    groups = named(connected_components(spark, links.union(more), f"{where}/all-groups"))
    return summaries.join(groups, "node", "left").select(
        "doc_id", F.col("n_shingles").cast("long").alias("n_shingles"),
        F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id")).alias("component_id"))
