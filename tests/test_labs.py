"""Film, grade, upload-line and word queries against their expected-result SQL, plus edge cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from stresslens.functions.text import split_words
from stresslens.plans import uploads, words


def test_split_words_edge_cases(spark):
    df = spark.createDataFrame([("a  b ",), (" a",), ("",), (" ",), ("x\ty,",)], "value string")
    got = [r[0] for r in df.select(split_words("value")).collect()]
    assert got == [["a", "", "b"], ["", "a"], [""], [], ["x\ty,"]]


def test_upload_counts_add_up(spark, sf001):
    bad = uploads.survey_upload_counts(spark, sf001).filter(
        F.col("header_lines") + F.col("data_lines") + F.col("rejected_lines") != F.col("total_lines")
    )
    assert bad.count() == 0


def test_word_totals_sum_to_tokens(spark, sf001):
    total = words.word_totals(spark, sf001).agg(F.sum("count")).first()[0]
    assert total == words.tokenize_lines(spark, sf001).count()
