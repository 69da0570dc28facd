"""Word tokens and totals over text lines (batch).

Tokens are split on the single space character; see :func:`stresslens.functions.split_words`.
Totals are a partial-then-final count per word, so a word that makes up a third of all
tokens still sends one partial row per task to the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stresslens.functions.text import split_words
from stresslens.sources.tables import read_table


def tokenize(lines: DataFrame, text: str = "value", keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """One row per token: the ``keep`` columns, its 0-based position and the word."""
    return lines.select(*keep, F.posexplode(split_words(text)).alias("position", "word")).select(
        *keep, F.col("position").cast("int"), "word"
    )


def word_counts(tokens: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Occurrences of every word (per ``keys`` when given)."""
    return tokens.groupBy(*keys, "word").agg(F.count(F.lit(1)).alias("count"))


def tokenize_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every token of every feed line with its line and position."""
    return tokenize(read_table(spark, folder, "feed_lines"))


def word_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Total occurrences of every word over all feed lines."""
    lines = read_table(spark, folder, "feed_lines").select("value")
    return word_counts(lines.select(F.explode(split_words("value")).alias("word")))


# ---- Expected-result SQL (DuckDB dialect) --------------------------------------------

# Tokens: split on ' ', then drop trailing empty tokens (an all-space line has none, an
# empty line keeps its one empty token).
TOKENS_SQL = """WITH t AS (
  SELECT line_id, arrived_at,
         CASE WHEN value <> '' AND rtrim(value, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(value, ' '), ' ') END AS words
  FROM feed_lines),
tokens AS (SELECT line_id, arrived_at, unnest(words) AS word, unnest(range(len(words))) AS position FROM t)
"""
TOKENIZE_LINES_SQL = TOKENS_SQL + "SELECT line_id, CAST(position AS INTEGER) AS position, word FROM tokens"
WORD_TOTALS_SQL = TOKENS_SQL + "SELECT word, CAST(count(*) AS BIGINT) AS count FROM tokens GROUP BY word"
