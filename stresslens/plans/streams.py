"""Streaming jobs over the feed of text lines dropped into a watched folder.

Every job reads the feed as a stream with a fixed schema, writes to a Parquet sink with a
checkpoint in a fresh folder under the shared folder, and returns the committed result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stresslens.functions.dates import utc_day
from stresslens.operators.profile import row_digest
from stresslens.plans.cohorts import STRESS_CATEGORY_COUNTS_SQL, stress_category
from stresslens.recipes import FILE_STREAM_INTERVAL, FILES_PER_TRIGGER, SOCKET_STREAM_INTERVAL
from stresslens.session import new_run_dir
from stresslens.streaming.sources import FEED_SCHEMA, feed_stream, socket_stream, table_stream
from stresslens.streaming.word_count import WordBoard, final_counts, run_interrupted, run_once, start, windowed_table


def _feed(spark: SparkSession, folder: str, max_files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    return feed_stream(spark, f"{folder.rstrip('/')}/feed_lines.parquet", max_files_per_trigger)


def stream_word_count(spark: SparkSession, source: DataFrame, interval: str, name: str) -> DataFrame:
    """Run a windowed word count over ``source`` to completion and return the final counts."""
    run = new_run_dir(spark, name)
    counts = windowed_table(spark, f"{run}/counts", interval)
    run_once(source, counts, f"{run}/checkpoint")
    return final_counts(counts.read())


def file_stream_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts per 10-second arrival window of the feed, read from its folder as a stream."""
    return stream_word_count(spark, _feed(spark, folder),
                             FILE_STREAM_INTERVAL, "file_stream_word_count")


def socket_stream_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts per 5-second window; the feed table stands in for lines from a socket."""
    return stream_word_count(spark, _feed(spark, folder),
                             SOCKET_STREAM_INTERVAL, "socket_stream_word_count")


def restarted_word_count(spark: SparkSession, folder: str, interval: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Stop the folder word count after its first micro-batch, restart it from the checkpoint,
    finish, and return the final counts (equal to an uninterrupted run)."""
    run = new_run_dir(spark, "file_stream_restart")
    counts = lambda: windowed_table(spark, f"{run}/counts", interval)
    run_interrupted(_feed(spark, folder, max_files_per_trigger), counts(), f"{run}/checkpoint", after_batches=1)
    run_once(_feed(spark, folder, max_files_per_trigger), counts(), f"{run}/checkpoint")
    return final_counts(counts().read())


def live_top_words(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most frequent words of every 10-second arrival window, shown on the console while
    files arrive and kept in a table.

    A late file counts in its own window, whose ten words are then found anew.  The job stops after
    its first batch and resumes from the checkpoint, as it would after a failure.
    """
    run = new_run_dir(spark, "live_top_words")
    board = lambda: WordBoard(spark, f"{run}/board", FILE_STREAM_INTERVAL)
    run_interrupted(_feed(spark, folder), board(), f"{run}/checkpoint")
    run_once(_feed(spark, folder), board(), f"{run}/checkpoint")
    return board().read()


def start_socket_word_count(spark: SparkSession, host: str, port: int, table: str, checkpoint_dir: str,
                            interval: str = SOCKET_STREAM_INTERVAL) -> StreamingQuery:
    """Count words per ``interval`` window of lines read from a TCP server, every ``interval``.

    Lines are stamped with their micro-batch time on arrival, so each window's counts cover
    the lines received in it.  Returns the running query; stop it with ``query.stop()``.
    """
    counts = windowed_table(spark, table, interval)
    return start(socket_stream(spark, host, port), counts, checkpoint_dir, {"processingTime": interval})


def file_stream_restart(spark: SparkSession, folder: str) -> DataFrame:
    """The folder word count stopped mid-stream and restarted from its checkpoint."""
    return restarted_word_count(spark, folder, FILE_STREAM_INTERVAL)


def ingest_lines(spark: SparkSession, source: DataFrame, name: str) -> DataFrame:
    """Append every streamed line to a Parquet table, exactly once, and return the table."""
    run = new_run_dir(spark, name)
    run_once(source.select(*FEED_SCHEMA.fieldNames()), f"{run}/table", f"{run}/checkpoint")
    return spark.read.schema(FEED_SCHEMA).parquet(f"{run}/table")


def stream_lines_to_table(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of the feed folder ingested into a table, each delivered line once."""
    return ingest_lines(spark, _feed(spark, folder), "stream_lines_to_table")


def stress_feed(submissions: DataFrame) -> DataFrame:
    """Per submission its UTC day, stress category and a digest of the whole row."""
    return submissions.select(utc_day("submitted_at").alias("day"), stress_category(F.col("stress_level")).alias("stress_category"),
                              row_digest(submissions).alias("submission"))


def stress_counts(feed: DataFrame) -> DataFrame:
    """Students per day and category; rows equal in every column are one submission."""
    return feed.groupBy("day", "stress_category").agg(F.count_distinct("submission").alias("student_count"))


def live_stress_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Students per day of submission and stress category, while submissions arrive.

    Each micro-batch appends its submissions' digests to a table, and the counts are read from
    it.  So a repeat is recognised however late it comes, no state grows with the stream and
    nothing is dropped for lateness.  The job stops after its first batch and resumes from the
    checkpoint, as it would after a failure.
    """
    run = new_run_dir(spark, "live_stress_counts")

    def feed() -> DataFrame:
        return stress_feed(table_stream(spark, f"{folder.rstrip('/')}/survey_responses.parquet", FILES_PER_TRIGGER))

    run_interrupted(feed(), f"{run}/feed", f"{run}/checkpoint")
    run_once(feed(), f"{run}/feed", f"{run}/checkpoint")
    return stress_counts(spark.read.schema("day date, stress_category string, submission string").parquet(f"{run}/feed"))


# ---- Expected-result SQL (DuckDB dialect) --------------------------------------------

def _window_counts_sql(seconds: int) -> str:
    from stresslens.plans.words import TOKENS_SQL
    return TOKENS_SQL + f"""
SELECT make_timestamp(CAST(floor(epoch_us(arrived_at) / {seconds * 1_000_000}) * {seconds * 1_000_000} AS BIGINT))
         AS batch_start, word,
       CAST(count(*) AS BIGINT) AS count
FROM tokens GROUP BY ALL
"""


FILE_STREAM_WORD_COUNT_SQL = _window_counts_sql(10)
SOCKET_STREAM_WORD_COUNT_SQL = _window_counts_sql(5)
LIVE_STRESS_COUNTS_SQL = STRESS_CATEGORY_COUNTS_SQL.replace(
    "SELECT CASE", "SELECT CAST(timezone('UTC', submitted_at) AS DATE) AS day, CASE", 1).replace(
    "FROM survey_responses GROUP BY 1", "FROM (SELECT DISTINCT * FROM survey_responses) GROUP BY 1, 2")
FILE_STREAM_RESTART_SQL = FILE_STREAM_WORD_COUNT_SQL
STREAM_LINES_TO_TABLE_SQL = "SELECT line_id, file_name, timezone('UTC', arrived_at) AS arrived_at, value FROM feed_lines"
LIVE_TOP_WORDS_SQL = f"""
SELECT batch_start, CAST(rank AS INTEGER) AS rank, word, count
FROM (SELECT *, row_number() OVER (PARTITION BY batch_start ORDER BY count DESC, word) AS rank FROM ({FILE_STREAM_WORD_COUNT_SQL}))
WHERE rank <= 10
"""
