"""From raw documents to packed training sequences, in five stages.

Every stage takes the documents that its predecessor kept and returns those it keeps, with
the same columns; the last one returns the packed pieces.  Between stages the documents are
written and read back, so a lost executor never costs more than the running stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stresslens.llm.decontamination import find_leaks
from stresslens.llm.jaccard_join import similar_groups
from stresslens.llm.line_dedup import drop_recurring_lines
from stresslens.llm.packing import pack_documents
from stresslens.llm.quality_classifier import keep_good_texts, train_quality_model
from stresslens.llm.queries import KEEP_SCORE, held_out
from stresslens.llm.tokenizing import tokenizer_path
from stresslens.session import new_run_dir
from stresslens.sources.tables import read_table


def keep_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    model = train_quality_model(docs, read_table(spark, folder, "labels").filter(~held_out()))
    return keep_good_texts(docs, model, KEEP_SCORE)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without the lines that recur across them."""
    return drop_recurring_lines(spark, docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document, that with the smallest doc_id, of every group of near copies."""
    groups = similar_groups(spark, docs, words=5, percent=80)
    return docs.join(groups.filter("component_id <> doc_id").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    leaks = find_leaks(docs, read_table(spark, folder, "benchmark")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of all documents and their places in 2048-token sequences."""
    return pack_documents(spark, docs, tokenizer_path(), end_id=1)


STAGES = [
    ("quality classifier", keep_quality),
    ("line dedup", drop_boilerplate),
    ("near copies", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table of ``folder`` and return the packed pieces."""
    where = new_run_dir(spark, "corpus-pipeline")
    docs = read_table(spark, folder, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{where}/{number}")
        docs = spark.read.parquet(f"{where}/{number}")
    return docs
