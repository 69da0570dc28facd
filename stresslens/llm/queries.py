"""Each corpus operator over its whole table, with the parameters used in production."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stresslens.llm.decontamination import find_leaks
from stresslens.llm.jaccard_join import similar_groups
from stresslens.llm.line_dedup import drop_recurring_lines
from stresslens.llm.packed_ids import document_digests, write_packed_ids
from stresslens.llm.packing import pack_documents
from stresslens.llm.page_text import extract_pages
from stresslens.llm.quality_classifier import score_quality, train_quality_model
from stresslens.llm.quality_rules import apply_rules, train_line_model
from stresslens.llm.repeated_spans import cut_repeats
from stresslens.llm.secret_scan import KINDS, find_secrets
from stresslens.llm.token_counts import count_tokens, piece_model_path
from stresslens.llm.tokenizing import tokenizer_path
from stresslens.session import new_run_dir
from stresslens.sources.tables import read_table


KEEP_SCORE = 0.3


def held_out(doc_id: str = "doc_id") -> Column:
    """A fifth of all documents, whose labels no model may learn."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, by a model that learns from the labels not held out."""
    documents = read_table(spark, folder, "documents")
    model = train_quality_model(documents, read_table(spark, folder, "labels").filter(~held_out()))
    return score_quality(documents, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= KEEP_SCORE).cast("int").alias("predicted"))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Words and greedy word pieces of every document."""
    return count_tokens(read_table(spark, folder, "documents"), piece_model_path())


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Rule counts of every document and whether it is kept, by its share of content lines."""
    documents = read_table(spark, folder, "documents")
    return apply_rules(documents, train_line_model(documents, read_table(spark, folder, "labels").filter(~held_out())))


def documents_without_recurring_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that recur across documents."""
    return drop_recurring_lines(spark, read_table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return extract_pages(spark, read_table(spark, folder, "pages"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that contains a benchmark item, exactly or with few edits."""
    return find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the 100-byte strings that also start earlier."""
    return cut_repeats(spark, read_table(spark, folder, "documents")) \
        .select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 90% of their three-word n-grams."""
    return similar_groups(spark, read_table(spark, folder, "documents"), words=3, percent=90)


def store_packed_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document's token ids bit-packed, read them back and report where each lies."""
    path = new_run_dir(spark, "packed-ids")
    write_packed_ids(read_table(spark, folder, "documents"), path, tokenizer_path(), end_id=2)
    return document_digests(spark, path)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack every document into 2048-token sequences and report where each piece lies."""
    pieces = pack_documents(spark, read_table(spark, folder, "documents"), tokenizer_path(), end_id=1)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: how many of each kind and where, as ``kind:start:end`` in one line."""
    found = find_secrets(read_table(spark, folder, "documents"))
    by_form, secrets = KINDS[:3], F.col("secrets")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(
        "doc_id", *[F.size(F.filter(secrets, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}") for kind in by_form],
        F.sha2(listed(F.filter(secrets, lambda s: s["kind"].isin(*by_form))), 256).alias("base_sha256"),
        listed(secrets).alias("spans"))
