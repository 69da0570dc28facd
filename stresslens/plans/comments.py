"""Words of the survey's free-text comments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stresslens.functions.parsing import valid_whole
from stresslens.operators.profile import row_digest
from stresslens.plans.prepared import survey_inputs, valid_answer_sql
from stresslens.recipes import HIGH_STRESS, LABEL


def words_by_stress(comments: DataFrame) -> DataFrame:
    """Per word of ``comment``: the comments that have it, those of them with high ``stress`` and how
    much more often that is than among all comments (``lift``)."""
    high = F.count_if(F.col("stress") == HIGH_STRESS)
    words = F.array_distinct(F.filter(F.split(F.lower("comment"), " "), lambda w: w != ""))
    counts = comments.select("stress", F.explode(words).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("comment_count"), high.alias("high_stress_count"))
    share = comments.agg(F.nullif(high, F.lit(0)) / F.count(F.lit(1))).scalar()
    return counts.select("*", (F.col("high_stress_count") / F.col("comment_count") / share).alias("lift"))


def comment_words_by_stress(spark: SparkSession, folder: str) -> DataFrame:
    """What highly stressed students write about, over all comments with a valid stress level.

    Submissions equal in every column count once; they are told apart by digests.
    """
    responses, ranges = survey_inputs(spark, folder)
    comments = responses.select("comment", valid_whole(LABEL, *ranges[LABEL]).alias("stress"), row_digest(responses).alias("digest")) \
        .filter("comment IS NOT NULL AND stress IS NOT NULL")
    return words_by_stress(comments.dropDuplicates(["digest"]))


# ---- Expected-result SQL (DuckDB dialect) --------------------------------------------

COMMENT_WORDS_BY_STRESS_SQL = f"""
WITH valid AS (SELECT comment, {valid_answer_sql(LABEL)} FROM (SELECT DISTINCT * FROM survey_responses)),
comments AS (SELECT comment, stress_level = 2 AS high FROM valid WHERE comment IS NOT NULL AND stress_level IS NOT NULL),
words AS (SELECT high, unnest(list_distinct(string_split(lower(comment), ' '))) AS word FROM comments)
SELECT word, count(*) AS comment_count, count(*) FILTER (WHERE high) AS high_stress_count,
       count(*) FILTER (WHERE high) / count(*) / (SELECT nullif(count(*) FILTER (WHERE high), 0) / count(*) FROM comments) AS lift
FROM words WHERE word <> '' GROUP BY word
"""
