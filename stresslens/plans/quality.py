"""Profiling, validation and preparation jobs over the raw survey table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StructField, StructType

from stresslens.functions.dates import utc_day
from stresslens.operators import correlation, profile, validation
from stresslens.operators.ranking import head
from stresslens.plans.prepared import (
    PREPARED_SURVEY_SQL,
    answer_columns,
    prepare,
    survey_inputs,
    valid_answer_sql,
    valid_answers,
    valid_counts,
)
from stresslens.recipes import CORRELATION_THRESHOLD, RESPONSE_KEY, SURVEY_COLUMNS, UNSCALED
from stresslens.session import new_run_dir, shared_dir
from stresslens.sources.sinks import fingerprinted, read_csv_back, same_rows, write_csv, write_parquet
from stresslens.sources.tables import read_table
from stresslens.sources.versions import current_version, make_current, new_version


def _raw(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "survey_responses")


def _answers(df: DataFrame) -> list[str]:
    return [c for c in SURVEY_COLUMNS if c in df.columns]


def survey_shape(spark: SparkSession, folder: str) -> DataFrame:
    """Row count, column count and column names of the raw survey."""
    return profile.shape(_raw(spark, folder))


def survey_column_info(spark: SparkSession, folder: str) -> DataFrame:
    """Stored type and non-NULL count of every raw survey column."""
    return profile.info(_raw(spark, folder))


def survey_head(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """The first ``n`` raw rows by response_id, unchanged."""
    return head(_raw(spark, folder), n, [RESPONSE_KEY])


def _valid_counts(spark: SparkSession, folder: str) -> DataFrame:
    responses, ranges = survey_inputs(spark, folder)
    return valid_counts(responses, ranges, answer_columns(responses, ranges))


def survey_describe(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, sample deviation, min, exact quartiles and max of each column's valid answers."""
    return profile.describe_counts(_valid_counts(spark, folder))


def survey_describe_approx(spark: SparkSession, folder: str) -> DataFrame:
    """As :func:`survey_describe`, in one pass, with quartiles that are answers within 1% of their rank."""
    responses, ranges = survey_inputs(spark, folder, spread_rows=True)
    return profile.describe_approx(valid_answers(responses, ranges), answer_columns(responses, ranges))


def survey_histogram(spark: SparkSession, folder: str, bins: int = 20) -> DataFrame:
    """Equal-width bins of each column's valid raw answers, empty bins included."""
    return profile.histogram_counts(_valid_counts(spark, folder), bins)


def duplicate_count(spark: SparkSession, folder: str) -> DataFrame:
    """Rows repeating an earlier row, by the 21 answers alone and by the whole row."""
    raw = _raw(spark, folder)
    return profile.duplicate_counts(raw, {"duplicate_answers": _answers(raw), "duplicate_rows": raw.columns})


def correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson r of every ordered pair of answer columns over pairwise-complete valid rows.

    Min-max scaling does not change r, so it is computed exactly on the valid whole-number
    answers.
    """
    responses, ranges = survey_inputs(spark, folder, spread_rows=True)
    cols = answer_columns(responses, ranges)
    return correlation.correlation_matrix(valid_answers(responses, ranges), cols, integers=True)


def correlated_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of distinct answer columns with abs(r) above 0.80, later column first."""
    responses, ranges = survey_inputs(spark, folder, spread_rows=True)
    return correlated_answers(valid_answers(responses, ranges), answer_columns(responses, ranges))


def correlated_answers(valid: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pairs of distinct ``columns`` of valid answers with abs(r) above 0.80, later column first."""
    return correlation.correlated_pairs(correlation.correlation_matrix(valid, columns, integers=True), columns, CORRELATION_THRESHOLD)


def validation_report(spark: SparkSession, folder: str) -> DataFrame:
    """Pass or fail with offending cell counts for the non-numeric, out-of-range and missing checks."""
    responses, ranges = survey_inputs(spark, folder)
    return validation.validation_report(profile.value_counts(responses, answer_columns(responses, ranges)), ranges)


def invalid_survey_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Every answer cell that is not valid, with its row, column, raw text and reason."""
    responses, ranges = survey_inputs(spark, folder, spread_rows=True)
    return validation.invalid_cells(responses, RESPONSE_KEY, ranges, answer_columns(responses, ranges))


def check_non_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct non-numeric raw values per answer column with their counts."""
    raw = _raw(spark, folder)
    return validation.non_numeric_values(profile.value_counts(raw, _answers(raw)))


def check_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct out-of-range numeric values per column, plus missing cells, against the codebook."""
    responses, ranges = survey_inputs(spark, folder)
    return validation.out_of_range_values(profile.value_counts(responses, answer_columns(responses, ranges)), ranges)


def check_missing(spark: SparkSession, folder: str) -> DataFrame:
    """Missing cells per answer column after numeric coercion, for columns that have any."""
    raw = _raw(spark, folder)
    return validation.missing_counts(profile.value_counts(raw, _answers(raw)))


PREPARED_SCHEMA = StructType(
    [StructField(RESPONSE_KEY, LongType())]
    + [StructField(c, IntegerType() if c in UNSCALED else DoubleType()) for c in SURVEY_COLUMNS]
)


def write_prepared(responses: DataFrame, ranges: dict[str, tuple[int, int]], out_dir: str,
                   counts: DataFrame | None = None, valid: DataFrame | None = None, from_copy: bool = False) -> DataFrame:
    """Validate, prepare and write survey answers under ``out_dir``; return the table read back.

    Writes ``value_counts`` (every distinct answer of each column, which the checks and the
    scaling read), ``validation`` (the three-check report) and ``prepared`` (CSV with a header),
    then reads the CSV back with its schema and checks that it holds exactly the prepared rows, by
    a checksum taken while they were written.  ``counts`` and ``valid`` are the responses' value
    counts and valid answers, if they are at hand.

    ``from_copy`` writes the rows as Parquet (``prepared_rows``) first and the CSV from there.  The
    CSV then has the parts and order of that copy, on which samples drawn from it depend.
    """
    spark = responses.sparkSession
    cols = answer_columns(responses, ranges)
    write_parquet(profile.value_counts(responses, cols) if counts is None else counts, f"{out_dir}/value_counts")
    counts = spark.read.parquet(f"{out_dir}/value_counts")
    write_parquet(validation.validation_report(counts, ranges), f"{out_dir}/validation")
    prepared = prepare(responses, ranges, counts=counts, valid=valid)
    if from_copy:
        write_parquet(prepared, f"{out_dir}/prepared_rows")
        prepared = spark.read.schema(PREPARED_SCHEMA).parquet(f"{out_dir}/prepared_rows")
    prepared, written = fingerprinted(prepared.to(PREPARED_SCHEMA))
    csv_path = f"{out_dir}/prepared"
    write_csv(prepared, csv_path)
    back = read_csv_back(spark, csv_path, PREPARED_SCHEMA)
    if not same_rows(written, back):
        raise RuntimeError(f"the CSV written to {csv_path} does not read back as the prepared survey")
    return back


def prepare_survey_to(spark: SparkSession, folder: str, out_dir: str, from_copy: bool = False) -> DataFrame:
    """:func:`write_prepared` for the whole survey of ``folder``."""
    return write_prepared(*survey_inputs(spark, folder, spread_rows=True), out_dir, from_copy=from_copy)


def publish_survey(responses: DataFrame, ranges: dict[str, tuple[int, int]], output: str,
                   counts: DataFrame | None = None, valid: DataFrame | None = None) -> DataFrame:
    """Prepare survey answers and let them replace what ``output`` held; return the published table.

    Readers (:func:`published_survey`) keep finding the earlier version until the new one is
    written and checked, also if that fails.  ``counts`` and ``valid`` as for :func:`write_prepared`.
    """
    version = new_version(output)
    write_prepared(responses, ranges, version, counts, valid)
    make_current(responses.sparkSession, output, version)
    return published_survey(responses.sparkSession, output)


def published_survey(spark: SparkSession, output: str) -> DataFrame:
    """The prepared survey that ``output`` holds now, read from its CSV."""
    return read_csv_back(spark, f"{current_version(spark, output)}/prepared", PREPARED_SCHEMA)


def prepare_survey(spark: SparkSession, folder: str) -> DataFrame:
    """Prepare the survey and publish it under the shared folder in place of the last run's."""
    return publish_survey(*survey_inputs(spark, folder, spread_rows=True), f"{shared_dir(spark)}/stresslens/prepared-survey")


def republish_survey(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the survey anew for every quarter (UTC) in which answers came in, each time with all
    answers received until its end; one row per run, read from the published CSV right after it.

    Answers are parsed and counted once, by quarter; every run scales and publishes its share.
    """
    responses, ranges = survey_inputs(spark, folder, spread_rows=True)
    output, cols = new_run_dir(spark, "republish_survey"), answer_columns(responses, ranges)
    responses = responses.withColumn("quarter", F.trunc(utc_day("received_at"), "quarter"))
    write_parquet(valid_answers(responses, ranges, keep=["quarter"]), f"{output}/valid_answers")
    write_parquet(profile.group_counts(responses, cols, by=["quarter"]), f"{output}/quarter_counts")
    valid, counts = (spark.read.parquet(f"{output}/{name}") for name in ("valid_answers", "quarter_counts"))
    runs = []
    for (day,) in counts.select("quarter").distinct().dropna().orderBy("quarter").collect():
        received = F.col("quarter") <= F.lit(day)
        published = publish_survey(responses.filter(received), ranges, output, profile.total_counts(counts.filter(received), cols), valid.filter(received))
        runs.append((day, *published.agg(F.count(F.lit(1)), F.avg("anxiety_level"), F.avg("stress_level")).first()))
    return spark.createDataFrame(runs, "quarter date, row_count bigint, mean_anxiety_level double, mean_stress_level double")


# ---- Expected-result SQL (DuckDB dialect) --------------------------------------------

_NAMES = ", ".join(f"'{c}'" for c in SURVEY_COLUMNS)
_COLS = ", ".join(SURVEY_COLUMNS)
_LONG = f"""long AS (
  SELECT response_id, unnest([{_NAMES}]) AS column_name, unnest([{_COLS}]) AS raw,
         unnest(range(21)) AS position FROM survey_responses),
cells AS (
  SELECT l.*, cb.min_value AS lo, cb.max_value AS hi, trim(raw, ' ') AS t,
         raw IS NULL OR trim(raw, ' ') = '' OR lower(trim(raw, ' ')) = 'nan' AS missing,
         coalesce(regexp_full_match(trim(raw, ' '), '[+-]?[0-9]+([.][0-9]+)?'), false) AS is_num,
         CASE WHEN coalesce(regexp_full_match(trim(raw, ' '), '[+-]?[0-9]+([.][0-9]+)?'), false)
              THEN TRY_CAST(trim(raw, ' ') AS DOUBLE) END AS num
  FROM long l JOIN survey_codebook cb USING (column_name))"""

VALIDATION_REPORT_SQL = f"""WITH {_LONG},
c AS (SELECT count(*) FILTER (WHERE NOT missing AND NOT is_num) AS non_numeric,
             count(*) FILTER (WHERE is_num AND (num < lo OR num > hi)) AS out_of_range,
             count(*) FILTER (WHERE missing) AS missing FROM cells)
SELECT 'non_numeric' AS "check", CAST(non_numeric AS BIGINT) AS offending_cells, non_numeric = 0 AS passed FROM c
UNION ALL SELECT 'out_of_range', CAST(out_of_range AS BIGINT), out_of_range = 0 FROM c
UNION ALL SELECT 'missing', CAST(missing AS BIGINT), missing = 0 FROM c
"""
INVALID_SURVEY_CELLS_SQL = f"""WITH {_LONG}
SELECT response_id, column_name, raw AS raw_value,
       CASE WHEN missing THEN 'missing' WHEN NOT is_num THEN 'non_numeric'
            WHEN NOT regexp_full_match(t, '[+-]?[0-9]+([.]0+)?') THEN 'not_whole' WHEN num < lo OR num > hi THEN 'out_of_range' END AS reason
FROM cells WHERE missing OR NOT is_num OR NOT regexp_full_match(t, '[+-]?[0-9]+([.]0+)?') OR num < lo OR num > hi
"""
CHECK_NON_NUMERIC_SQL = f"""WITH {_LONG}
SELECT column_name, raw AS value, CAST(count(*) AS BIGINT) AS occurrences
FROM cells WHERE NOT missing AND NOT is_num GROUP BY ALL
"""
CHECK_RANGES_SQL = f"""WITH {_LONG}
SELECT column_name, num AS value, CAST(count(*) AS BIGINT) AS occurrences
FROM cells WHERE num IS NULL OR num < lo OR num > hi GROUP BY ALL
"""
CHECK_MISSING_SQL = f"""WITH {_LONG}
SELECT column_name, CAST(count(*) AS BIGINT) AS missing_count FROM cells WHERE num IS NULL GROUP BY ALL
"""
SURVEY_SHAPE_SQL = """
SELECT CAST(count(*) AS BIGINT) AS row_count, 26 AS column_count,
       ['response_id', 'school_id', 'submitted_at', 'received_at', """ + _NAMES + """, 'comment'] AS column_names
FROM survey_responses
"""
_ALL = ["response_id", "school_id", "submitted_at", "received_at", *SURVEY_COLUMNS, "comment"]
_TYPES = {"response_id": "bigint", "school_id": "bigint", "submitted_at": "timestamp", "received_at": "timestamp"}
SURVEY_COLUMN_INFO_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {i} AS position, '{_TYPES.get(c, 'string')}' AS data_type, "
    f"CAST(count({c}) AS BIGINT) AS non_null_count FROM survey_responses"
    for i, c in enumerate(_ALL)
)
_VALID_LONG = PREPARED_SURVEY_SQL.split("bounds AS")[0].rstrip().rstrip(",") + f"""
, vlong AS (SELECT unnest([{_NAMES}]) AS column_name, unnest([{_COLS}]) AS v, unnest(range(21)) AS position FROM valid)
"""
SURVEY_DESCRIBE_SQL = _VALID_LONG + """
SELECT column_name, CAST(count(v) AS BIGINT) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS max
FROM vlong GROUP BY column_name
"""
SURVEY_HISTOGRAM_SQL = _VALID_LONG + """
, b AS (SELECT column_name, min(v) AS lo0, max(v) AS hi0 FROM vlong GROUP BY column_name HAVING count(v) > 0),
e AS (SELECT column_name,
             CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo,
             CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi FROM b),
g AS (SELECT column_name, lo, hi, (hi - lo) / 20 AS w, unnest(range(20)) AS bin FROM e),
edges AS (SELECT column_name, CAST(bin AS INTEGER) AS bin, lo + bin * w AS lower, lo + (bin + 1) * w AS upper, hi FROM g)
SELECT e.column_name, e.bin, e.lower, e.upper,
       CAST(count(v.v) FILTER (WHERE v.v >= e.lower AND (v.v < e.upper OR (e.bin = 19 AND v.v = e.hi))) AS BIGINT) AS count
FROM edges e LEFT JOIN vlong v ON v.column_name = e.column_name GROUP BY ALL
"""
DUPLICATE_COUNT_SQL = f"""
SELECT CAST((SELECT count(*) FROM survey_responses) - (SELECT count(*) FROM (SELECT DISTINCT {_COLS} FROM survey_responses)) AS BIGINT) AS duplicate_answers,
       CAST((SELECT count(*) FROM survey_responses) - (SELECT count(*) FROM (SELECT DISTINCT * FROM survey_responses)) AS BIGINT) AS duplicate_rows
"""
SURVEY_HEAD_SQL = """
SELECT * REPLACE (timezone('UTC', submitted_at) AS submitted_at, timezone('UTC', received_at) AS received_at)
FROM survey_responses ORDER BY response_id LIMIT 5
"""
PREPARE_SURVEY_SQL = PREPARED_SURVEY_SQL + "SELECT * FROM prepared"
_PAIRS = PREPARED_SURVEY_SQL + f"""
, plong AS (SELECT unnest([{_NAMES}]) AS column_name, unnest([{_COLS}]) AS v, unnest(range(21)) AS position,
                   row_number() OVER () AS rid FROM prepared),
pairs AS (SELECT a.column_name AS column_a, b.column_name AS column_b, a.position AS pa, b.position AS pb,
                 count(*) AS n, var_pop(a.v) AS va, var_pop(b.v) AS vb, corr(a.v, b.v) AS c
          FROM plong a JOIN plong b ON a.rid = b.rid
          WHERE a.v IS NOT NULL AND b.v IS NOT NULL GROUP BY ALL)
"""
CORRELATION_MATRIX_SQL = _PAIRS + f"""
, names AS (SELECT unnest([{_NAMES}]) AS column_name)
SELECT x.column_name AS column_a, y.column_name AS column_b,
       CASE WHEN p.n >= 2 AND p.va > 0 AND p.vb > 0 THEN (CASE WHEN x.column_name = y.column_name THEN 1.0 ELSE p.c END) END AS r
FROM names x CROSS JOIN names y LEFT JOIN pairs p ON p.column_a = x.column_name AND p.column_b = y.column_name
"""
CORRELATED_PAIRS_SQL = _PAIRS + """
SELECT column_a, column_b, c AS r FROM pairs
WHERE pa > pb AND n >= 2 AND va > 0 AND vb > 0 AND abs(c) > 0.8
"""
# Every quarter's run scales by the answers received until then
REPUBLISH_SURVEY_SQL = f"""
WITH quarters AS (SELECT DISTINCT CAST(date_trunc('quarter', timezone('UTC', received_at)) AS DATE) AS quarter FROM survey_responses),
valid AS (SELECT received_at, {valid_answer_sql("anxiety_level")}, {valid_answer_sql("stress_level")} FROM survey_responses),
runs AS (SELECT quarter, v.* FROM quarters JOIN valid v ON timezone('UTC', received_at) < quarter + INTERVAL 3 MONTH)
SELECT quarter, count(*) AS row_count,
       CASE WHEN max(anxiety_level) = min(anxiety_level) THEN 0.0
            ELSE (avg(anxiety_level) - min(anxiety_level)) / (max(anxiety_level) - min(anxiety_level)) END AS mean_anxiety_level,
       avg(stress_level) AS mean_stress_level
FROM runs GROUP BY quarter
"""
