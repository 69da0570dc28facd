"""The prepared survey: valid answers only, factors min-max scaled, label kept an integer.

An answer cell is valid when, trimmed of spaces, it is a plain decimal number equal to a
whole number inside its codebook range; any other cell becomes NULL.  Every input row is
kept (repeats too).  Factors other than ``mental_health_history`` are scaled by the
observed minimum and maximum of their valid values over the whole table.

Most survey queries start here.  The plan is two scans of ``survey_responses``: one
single-row aggregate that fits the column ranges and the projection itself, both pruned
to the columns a query uses, with no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stresslens.functions.parsing import valid_whole
from stresslens.operators.partitioning import spread
from stresslens.operators.profile import value_counts
from stresslens.operators.scaling import fit_ranges, scaled
from stresslens.operators.validation import bounds
from stresslens.recipes import RESPONSE_KEY, SCALED, SURVEY_COLUMNS, UNSCALED
from stresslens.sources.tables import read_table

# Up to so many columns are cheaper to parse once more than to count and shuffle
FEW_COLUMNS = 6


def codebook_ranges(codebook: DataFrame) -> dict[str, tuple[int, int]]:
    """{column_name: (min_value, max_value)} from the survey codebook (one row per question)."""
    known = codebook.filter(F.col("column_name").isin(list(SURVEY_COLUMNS)))
    rows = known.groupBy("column_name").agg(F.first("min_value").alias("min_value"), F.first("max_value").alias("max_value")).collect()
    return {r["column_name"]: (int(r["min_value"]), int(r["max_value"])) for r in rows}


def survey_inputs(spark: SparkSession, folder: str, spread_rows: bool = False
                  ) -> tuple[DataFrame, dict[str, tuple[int, int]]]:
    """The raw responses table and the codebook ranges from ``folder``.

    ``spread_rows`` spreads a table that arrives in fewer parts than there are cores, for
    jobs that parse every cell of every row.
    """
    responses = read_table(spark, folder, "survey_responses")
    if spread_rows:
        responses = spread(responses)
    return responses, codebook_ranges(read_table(spark, folder, "survey_codebook"))


def answer_columns(responses: DataFrame, ranges: Mapping[str, tuple[int, int]],
                   wanted: Iterable[str] | None = None) -> list[str]:
    """Survey answer columns present in the table and the codebook (and ``wanted``), in survey order."""
    present = set(responses.columns)
    want = set(wanted) if wanted is not None else set(SURVEY_COLUMNS)
    return [c for c in SURVEY_COLUMNS if c in present and c in ranges and c in want]


def valid_answers(responses: DataFrame, ranges: Mapping[str, tuple[int, int]],
                  keep: Iterable[str] = (), raw_prefix: str | None = None,
                  columns: Iterable[str] | None = None) -> DataFrame:
    """``response_id``, the ``keep`` columns and each answer as a valid whole number (double) or NULL."""
    cols = answer_columns(responses, ranges, columns)
    out = [F.col(RESPONSE_KEY), *[F.col(k) for k in keep]]
    if raw_prefix is not None:
        out += [F.col(c).alias(raw_prefix + c) for c in answer_columns(responses, ranges)]
    out += [valid_whole(c, *ranges[c]).alias(c) for c in cols]
    return responses.select(*out)


@contextmanager
def parsed_answers(spark: SparkSession, folder: str) -> Iterator[tuple[DataFrame, DataFrame, dict[str, tuple[int, int]]]]:
    """The raw responses, their valid answers as integers and the codebook ranges, for jobs that read
    the answers several times: the text is parsed once, and the answers stay on the executors'
    disks until the block ends."""
    responses, ranges = survey_inputs(spark, folder, spread_rows=True)
    valid = valid_answers(responses, ranges)
    answers = valid.select(RESPONSE_KEY, *[F.col(c).cast("int").alias(c) for c in answer_columns(responses, ranges)])
    answers.persist(StorageLevel.DISK_ONLY)
    try:
        yield responses, answers, ranges
    finally:
        answers.unpersist()


def valid_counts(responses: DataFrame, ranges: Mapping[str, tuple[int, int]], columns: Iterable[str],
                 counts: DataFrame | None = None) -> DataFrame:
    """How often each valid answer of each column occurs: ``column_name``, ``value``, ``n``; one
    NULL row counts all that are not valid.

    ``counts`` are the value counts of the raw answers, if they are at hand.
    """
    columns = list(columns)
    counts = value_counts(responses, columns) if counts is None else counts.filter(F.col("column_name").isin(columns))
    return counts.select("column_name", valid_whole("value", *bounds(ranges)).alias("value"), "n") \
        .groupBy("column_name", "value").agg(F.sum("n").alias("n"))


def scaling_bounds(responses: DataFrame, ranges: Mapping[str, tuple[int, int]], factors: Iterable[str],
                   counts: DataFrame | None = None) -> dict[str, tuple[float | None, float | None]]:
    """Least and greatest valid answer of each factor: of few factors in one aggregate, of many from
    the counts of their distinct answers."""
    factors = list(factors)
    if counts is None and len(factors) <= FEW_COLUMNS:
        return fit_ranges(valid_answers(responses, ranges, columns=factors), factors)
    fitted: dict[str, tuple[float | None, float | None]] = dict.fromkeys(factors, (None, None))
    if fitted:
        seen = valid_counts(responses, ranges, fitted, counts).groupBy("column_name").agg(F.min("value"), F.max("value"))
        fitted |= {c: (lo, hi) for c, lo, hi in seen.collect()}
    return fitted


def prepare(responses: DataFrame, ranges: Mapping[str, tuple[int, int]], formula: str = "divide",
            keep: Iterable[str] = (), columns: Iterable[str] | None = None,
            counts: DataFrame | None = None, valid: DataFrame | None = None) -> DataFrame:
    """The prepared survey: scaled factors as doubles, the flag and the label as integers.

    ``columns`` limits the answers carried (and scanned) to those a query needs; the scaling
    bounds of those columns come from the counts of their distinct answers.  ``valid`` are the
    :func:`valid_answers` of the responses, if they are at hand; without ``counts``, the bounds
    then come from them.
    """
    keep = list(keep)
    cols = answer_columns(responses, ranges, columns)
    factors = [c for c in cols if c in SCALED]
    fitted = fit_ranges(valid, factors) if valid is not None and counts is None else scaling_bounds(responses, ranges, factors, counts)
    if valid is None:
        valid = valid_answers(responses, ranges, keep, columns=columns)
    out = [F.col(RESPONSE_KEY), *[F.col(k) for k in keep]]
    for c in cols:
        if c in UNSCALED:
            out.append(F.col(c).cast("int").alias(c))
        else:
            out.append(scaled(c, *fitted[c], formula).alias(c))
    return valid.select(*out)


def prepared_survey(spark: SparkSession, folder: str, columns: Iterable[str] | None = None,
                    keep: Iterable[str] = (), spread_rows: bool | None = None) -> DataFrame:
    """The prepared survey of the tables in ``folder`` (all answers, or just ``columns``).

    Rows are spread over the cores before parsing when all answers are prepared, unless
    ``spread_rows`` says otherwise.
    """
    if spread_rows is None:
        spread_rows = columns is None
    responses, ranges = survey_inputs(spark, folder, spread_rows=spread_rows)
    return prepare(responses, ranges, keep=keep, columns=columns)


def valid_answer_sql(c: str) -> str:
    t = f"trim({c}, ' ')"
    num = f"TRY_CAST({t} AS DOUBLE)"
    lo = f"(SELECT min_value FROM survey_codebook WHERE column_name = '{c}')"
    hi = f"(SELECT max_value FROM survey_codebook WHERE column_name = '{c}')"
    return (
        f"CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+([.]0+)?') "
        f"AND {num} >= {lo} AND {num} <= {hi} THEN {num} END AS {c}"
    )


def _scaled_sql(c: str) -> str:
    lo, hi = f"b.{c}_lo", f"b.{c}_hi"
    return (
        f"CASE WHEN v.{c} IS NULL THEN NULL WHEN {hi} = {lo} THEN 0.0 "
        f"ELSE (v.{c} - {lo}) / ({hi} - {lo}) END AS {c}"
    )


def _prepared_cte() -> str:
    valid = ",\n    ".join(valid_answer_sql(c) for c in SURVEY_COLUMNS)
    bounds = ", ".join(f"min({c}) AS {c}_lo, max({c}) AS {c}_hi" for c in SCALED)
    cols = ",\n    ".join(
        f"CAST(v.{c} AS INTEGER) AS {c}" if c in UNSCALED else _scaled_sql(c) for c in SURVEY_COLUMNS
    )
    return (
        "WITH valid AS (\n  SELECT response_id,\n    " + valid + "\n  FROM survey_responses\n),\n"
        "bounds AS (SELECT " + bounds + " FROM valid),\n"
        "prepared AS (\n  SELECT v.response_id,\n    " + cols + "\n  FROM valid v, bounds b\n)\n"
    )


# Standard SQL (DuckDB dialect) for the prepared survey as a common table expression named
# ``prepared``, over views ``survey_responses`` and ``survey_codebook``.  Survey queries
# append their SELECT to it to state what they return.
PREPARED_SURVEY_SQL = _prepared_cte()
