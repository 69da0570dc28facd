"""Cohorts, group means, segments and top-k listings over the prepared survey.

Every grouped query here groups by a scaled score (a handful of levels), a stress level or
a 64-value tag: Spark combines rows inside each task before the shuffle, so a level that
holds a third of the rows still sends one partial row per task.  Listings of "the first"
or "the top" rows are bounded top-k merges, never a global sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stresslens.functions.banding import band, round_half_up, safe_ratio, segment_tag
from stresslens.functions.parsing import is_plain_integer, trim_spaces
from stresslens.operators.aggregates import cohort, count_where, frequencies
from stresslens.operators.ranking import sample_n, top_k
from stresslens.plans.prepared import PREPARED_SURVEY_SQL, prepared_survey, survey_inputs, valid_answers
from stresslens.recipes import (
    ARCHETYPE_RULES,
    EXTREME,
    GOOD_SLEEP,
    HIGH_ANXIETY,
    HIGH_STRESS,
    LOW_SUPPORT,
    PERFORMANCE5,
    RATIO,
    RESPONSE_KEY,
    SPLIT_SEED,
    STUDY_BAND,
    SURVEY_COLUMNS,
)
from stresslens.sources.tables import read_table

_c = F.col


# ---- Predicates ----------------------------------------------------------------------

def vulnerable() -> "F.Column":
    """High stress and low social support; NULL stress reads as 0 and NULL support as 1.0."""
    return (F.coalesce(_c("stress_level"), F.lit(0)) == HIGH_STRESS) & (
        F.coalesce(_c("social_support"), F.lit(1.0)) < LOW_SUPPORT
    )


def balanced() -> "F.Column":
    """Good sleep, moderate study load and no stress, each NULL read as 0."""
    lo, hi = STUDY_BAND
    return (
        (F.coalesce(_c("sleep_quality"), F.lit(0.0)) >= GOOD_SLEEP)
        & F.coalesce(_c("study_load"), F.lit(0.0)).between(lo, hi)
        & (F.coalesce(_c("stress_level"), F.lit(0)) <= 0)
    )


def anxious_stressed() -> "F.Column":
    return (_c("anxiety_level") >= HIGH_ANXIETY) & (_c("stress_level") >= HIGH_STRESS)


def extreme() -> "F.Column":
    return (_c("anxiety_level") > EXTREME) & (_c("depression") > EXTREME)


def stress_category(raw: "F.Column") -> "F.Column":
    """'Low' for 0 or text that is not an integer, 'Moderate' for 1, 'High' for any other integer."""
    n = trim_spaces(raw).try_cast("decimal(38,0)")
    return (
        F.when(~is_plain_integer(raw), F.lit("Low"))
        .when(n == 0, F.lit("Low"))
        .when(n == 1, F.lit("Moderate"))
        .otherwise(F.lit("High"))
    )


# ---- Queries -------------------------------------------------------------------------

def stress_category_counts_of(raw: DataFrame) -> DataFrame:
    """Rows per stress category of the raw label text of ``raw``."""
    return frequencies(raw.select(stress_category(_c("stress_level")).alias("stress_category")),
                       ["stress_category"], "student_count")


def stress_category_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per stress category of the raw label text."""
    return stress_category_counts_of(read_table(spark, folder, "survey_responses"))


def mean_stress(spark: SparkSession, folder: str) -> DataFrame:
    """Count and mean of the valid stress levels."""
    p = prepared_survey(spark, folder, ["stress_level"])
    return p.agg(F.count("stress_level").alias("student_count"), F.avg("stress_level").alias("mean_stress"))


def high_anxiety_count(spark: SparkSession, folder: str) -> DataFrame:
    """Rows with scaled anxiety of at least 0.7."""
    p = prepared_survey(spark, folder, ["anxiety_level"])
    return count_where(p, {"high_anxiety_count": _c("anxiety_level") >= HIGH_ANXIETY})


def vulnerable_students(spark: SparkSession, folder: str) -> DataFrame:
    """Rows with stress level 2 and scaled social support below 0.5."""
    p = prepared_survey(spark, folder, ["stress_level", "social_support"])
    return cohort(p, vulnerable()).select(RESPONSE_KEY, "stress_level", "social_support")


def first_vulnerable_record(spark: SparkSession, folder: str) -> DataFrame:
    """The vulnerable row with the smallest response_id as (position, field, raw text) rows."""
    columns = ["stress_level", "social_support"]
    return first_vulnerable_record_of(prepared_survey(spark, folder, columns), *survey_inputs(spark, folder))


def first_vulnerable_record_of(p: DataFrame, responses: DataFrame, ranges: dict[str, tuple[int, int]]) -> DataFrame:
    """As :func:`first_vulnerable_record`, from a prepared survey and its raw table.

    The response_id is found first, so the raw answers are read for that id only.  Should
    several rows share it, the one with high stress and the least support is the vulnerable one.
    """
    first = cohort(p, vulnerable()).agg(F.min(RESPONSE_KEY)).first()[0]
    same_id = responses.filter(_c(RESPONSE_KEY) == F.lit(first).cast("bigint"))
    row = valid_answers(same_id, ranges, raw_prefix="raw_", columns=["stress_level", "social_support"]) \
        .filter(_c("stress_level") == HIGH_STRESS).orderBy(_c("social_support").asc_nulls_last()).limit(1)
    fields = F.array(*[
        F.struct(F.lit(i).alias("position"), F.lit(c).alias("field_name"), _c("raw_" + c).alias("value"))
        for i, c in enumerate(SURVEY_COLUMNS)
    ])
    return row.select(RESPONSE_KEY, F.explode(fields).alias("f")).select(
        RESPONSE_KEY, "f.position", "f.field_name", "f.value"
    )


def balanced_students(spark: SparkSession, folder: str) -> DataFrame:
    """Rows with good sleep, moderate study load and no stress."""
    p = prepared_survey(spark, folder, ["sleep_quality", "study_load", "stress_level"])
    return cohort(p, balanced()).select(RESPONSE_KEY, "sleep_quality", "study_load", "stress_level")


def balanced_sample(spark: SparkSession, folder: str, n: int = 5, seed: int = SPLIT_SEED) -> DataFrame:
    """Up to ``n`` balanced rows drawn without replacement, repeatable for a seed."""
    return sample_n(balanced_students(spark, folder), n, seed, [RESPONSE_KEY])


def balanced_sample_of(p: DataFrame, n: int = 5, seed: int = SPLIT_SEED) -> DataFrame:
    """As :func:`balanced_sample` over a prepared survey."""
    rows = cohort(p, balanced()).select(RESPONSE_KEY, "sleep_quality", "study_load", "stress_level")
    return sample_n(rows, n, seed, [RESPONSE_KEY])


def anxious_stressed_students(spark: SparkSession, folder: str) -> DataFrame:
    """Rows with scaled anxiety at least 0.7 and stress level at least 2."""
    p = prepared_survey(spark, folder, ["anxiety_level", "stress_level"])
    return cohort(p, anxious_stressed()).select(RESPONSE_KEY, "anxiety_level", "stress_level")


def _extreme_rows(spark: SparkSession, folder: str) -> DataFrame:
    p = prepared_survey(spark, folder, ["anxiety_level", "depression", "stress_level"])
    return cohort(p, extreme()).select(RESPONSE_KEY, "anxiety_level", "depression", "stress_level")


def extreme_students(spark: SparkSession, folder: str) -> DataFrame:
    """Rows with scaled anxiety and scaled depression both above 0.8."""
    return _extreme_rows(spark, folder)


def extreme_count(spark: SparkSession, folder: str) -> DataFrame:
    """Number of extreme rows."""
    p = prepared_survey(spark, folder, ["anxiety_level", "depression"])
    return count_where(p, {"extreme_count": extreme()})


def extreme_head(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """The first ``n`` extreme rows by response_id, ranked 1..n."""
    top = top_k(_extreme_rows(spark, folder), n, [RESPONSE_KEY])
    return top.select("rank", RESPONSE_KEY, "anxiety_level", "depression", "stress_level")


def _stress_or_zero() -> "F.Column":
    return F.coalesce(_c("stress_level"), F.lit(0))


def stress_by_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Per scaled academic performance: rows and mean stress with unusable stress as 0."""
    p = prepared_survey(spark, folder, ["academic_performance", "stress_level"])
    return p.groupBy("academic_performance").agg(
        F.count(F.lit(1)).alias("student_count"), F.avg(_stress_or_zero()).alias("mean_stress")
    )


def top_performance_levels(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """The ``k`` highest performance levels with a label, rounded score and rounded mean stress."""
    return top_performance_levels_of(prepared_survey(spark, folder, ["academic_performance", "stress_level"]), k)


def top_performance_levels_of(p: DataFrame, k: int = 5) -> DataFrame:
    """As :func:`top_performance_levels` over a prepared survey."""
    groups = p.filter(_c("academic_performance").isNotNull()).groupBy("academic_performance").agg(
        F.avg(_stress_or_zero()).alias("mean")
    )
    top = top_k(groups, k, [F.desc("academic_performance")])
    return top.select(
        "rank",
        band("academic_performance", PERFORMANCE5).alias("label"),
        round_half_up("academic_performance", 2).alias("score"),
        round_half_up("mean", 2).alias("mean_stress"),
    )


def sleep_by_stress(spark: SparkSession, folder: str) -> DataFrame:
    """Per stress level: rows and mean scaled sleep quality."""
    p = prepared_survey(spark, folder, ["sleep_quality", "stress_level"])
    return p.groupBy("stress_level").agg(
        F.count(F.lit(1)).alias("student_count"), F.avg("sleep_quality").alias("mean_sleep_quality")
    )


def _stress_by(spark: SparkSession, folder: str, key: str) -> DataFrame:
    return _stress_by_of(prepared_survey(spark, folder, [key, "stress_level"]), key)


def _stress_by_of(p: DataFrame, key: str) -> DataFrame:
    return p.filter(_c("stress_level").isNotNull()).groupBy(key).agg(
        F.count(F.lit(1)).alias("student_count"), F.avg("stress_level").alias("mean_stress")
    )


def stress_by_study_load(spark: SparkSession, folder: str) -> DataFrame:
    """Per scaled study load: rows with a valid stress answer and their mean stress."""
    return _stress_by(spark, folder, "study_load")


def stress_by_support(spark: SparkSession, folder: str) -> DataFrame:
    """Per scaled social support: rows with a valid stress answer and their mean stress."""
    return _stress_by(spark, folder, "social_support")


def stress_by_performance_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Per scaled academic performance: rows where both values are valid, and their mean stress."""
    p = prepared_survey(spark, folder, ["academic_performance", "stress_level"])
    return p.filter(_c("academic_performance").isNotNull() & _c("stress_level").isNotNull()).groupBy(
        "academic_performance"
    ).agg(F.count(F.lit(1)).alias("student_count"), F.avg("stress_level").alias("mean_stress"))


def top_study_loads(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """The ``k`` study load levels with the highest mean stress (ties: smaller load first)."""
    return top_study_loads_of(prepared_survey(spark, folder, ["study_load", "stress_level"]), k)


def top_study_loads_of(p: DataFrame, k: int = 5) -> DataFrame:
    """As :func:`top_study_loads` over a prepared survey."""
    groups = _stress_by_of(p, "study_load").filter(_c("study_load").isNotNull())
    top = top_k(groups, k, [F.desc("mean_stress"), F.asc("study_load")])
    return top.select("rank", "study_load", "mean_stress")


_ARCHETYPE_INPUTS = [r.column for r in ARCHETYPE_RULES]


def archetype_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per lifestyle archetype tag."""
    return archetype_counts_of(prepared_survey(spark, folder, _ARCHETYPE_INPUTS))


def archetype_counts_of(p: DataFrame) -> DataFrame:
    """As :func:`archetype_counts` over a prepared survey."""
    return frequencies(p.select(segment_tag(ARCHETYPE_RULES).alias("archetype")), ["archetype"], "student_count")


def top_archetypes(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """The ``k`` most common archetypes (ties by tag)."""
    top = top_k(archetype_counts(spark, folder), k, [F.desc("student_count"), F.asc("archetype")])
    return top.select("rank", "archetype", "student_count")


_COMBO = ["anxiety_level", "depression", "stress_level"]


def combination_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per (anxiety, depression, stress) combination, most common first."""
    p = prepared_survey(spark, folder, _COMBO)
    return frequencies(p, _COMBO, "student_count").orderBy(
        F.desc("student_count"), *[F.asc_nulls_first(c) for c in _COMBO]
    )


def _most_common(p: DataFrame) -> DataFrame:
    return frequencies(p, _COMBO, "student_count").orderBy(
        F.desc("student_count"), *[F.asc_nulls_first(c) for c in _COMBO]
    ).limit(1)


def most_common_combination(spark: SparkSession, folder: str) -> DataFrame:
    """The most common combination with its count (ties: smallest values, NULL first)."""
    return _most_common(prepared_survey(spark, folder, _COMBO))


def ratio_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per bucket of sleep over study load (NULL sleep as 0.0, NULL study as 1.0)."""
    return ratio_histogram_of(prepared_survey(spark, folder, ["sleep_quality", "study_load"]))


def ratio_histogram_of(p: DataFrame) -> DataFrame:
    """As :func:`ratio_histogram` over a prepared survey."""
    ratio = safe_ratio(F.coalesce(_c("sleep_quality"), F.lit(0.0)), F.coalesce(_c("study_load"), F.lit(1.0)))
    return frequencies(p.select(band(ratio, RATIO).alias("bucket")), ["bucket"], "student_count")


def stress_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One row: high-anxiety count, mean stress, extreme count and the most common combination."""
    p = prepared_survey(spark, folder, _COMBO)
    top = _most_common(p).select(F.struct(*_COMBO, "student_count").alias("t")).scalar()
    return p.agg(
        F.count_if(F.coalesce(_c("anxiety_level") >= HIGH_ANXIETY, F.lit(False))).cast("bigint").alias("high_anxiety_count"),
        F.avg("stress_level").alias("mean_stress"),
        F.count_if(F.coalesce(extreme(), F.lit(False))).cast("bigint").alias("extreme_count"),
    ).select(
        "high_anxiety_count", "mean_stress", "extreme_count",
        top["anxiety_level"].alias("top_anxiety_level"),
        top["depression"].alias("top_depression"),
        top["stress_level"].alias("top_stress_level"),
        top["student_count"].alias("top_count"),
    )


# ---- Expected-result SQL (DuckDB dialect) --------------------------------------------

_P = PREPARED_SURVEY_SQL
_VULNERABLE = "coalesce(stress_level, 0) = 2 AND coalesce(social_support, 1.0) < 0.5"
_BALANCED = ("coalesce(sleep_quality, 0.0) >= 0.7 AND coalesce(study_load, 0.0) BETWEEN 0.2 AND 0.4 "
             "AND coalesce(stress_level, 0) <= 0")
_EXTREME = "anxiety_level > 0.8 AND depression > 0.8"

STRESS_CATEGORY_COUNTS_SQL = """
SELECT CASE WHEN NOT coalesce(regexp_full_match(trim(stress_level, ' '), '-?[0-9]+'), false) THEN 'Low'
            WHEN TRY_CAST(trim(stress_level, ' ') AS DECIMAL(38,0)) = 0 THEN 'Low'
            WHEN TRY_CAST(trim(stress_level, ' ') AS DECIMAL(38,0)) = 1 THEN 'Moderate'
            ELSE 'High' END AS stress_category,
       CAST(count(*) AS BIGINT) AS student_count
FROM survey_responses GROUP BY 1
"""
MEAN_STRESS_SQL = _P + "SELECT CAST(count(stress_level) AS BIGINT) AS student_count, avg(stress_level) AS mean_stress FROM prepared"
HIGH_ANXIETY_COUNT_SQL = _P + "SELECT CAST(count(*) FILTER (WHERE anxiety_level >= 0.7) AS BIGINT) AS high_anxiety_count FROM prepared"
VULNERABLE_STUDENTS_SQL = _P + f"SELECT response_id, stress_level, social_support FROM prepared WHERE {_VULNERABLE}"
FIRST_VULNERABLE_RECORD_SQL = _P + f"""
, first AS (SELECT min(response_id) AS rid FROM prepared WHERE {_VULNERABLE}),
raw AS (SELECT DISTINCT r.* EXCLUDE (school_id, submitted_at, received_at, comment)
        FROM survey_responses r, first f WHERE r.response_id = f.rid)
SELECT response_id, CAST(position AS INTEGER) AS position, field_name, value FROM (
  SELECT response_id, unnest(range(21)) AS position,
         unnest([{", ".join(f"'{c}'" for c in SURVEY_COLUMNS)}]) AS field_name,
         unnest([{", ".join(SURVEY_COLUMNS)}]) AS value
  FROM raw)
"""
BALANCED_STUDENTS_SQL = _P + f"SELECT response_id, sleep_quality, study_load, stress_level FROM prepared WHERE {_BALANCED}"
ANXIOUS_STRESSED_STUDENTS_SQL = _P + "SELECT response_id, anxiety_level, stress_level FROM prepared WHERE anxiety_level >= 0.7 AND stress_level >= 2"
EXTREME_STUDENTS_SQL = _P + f"SELECT response_id, anxiety_level, depression, stress_level FROM prepared WHERE {_EXTREME}"
EXTREME_COUNT_SQL = _P + f"SELECT CAST(count(*) FILTER (WHERE {_EXTREME}) AS BIGINT) AS extreme_count FROM prepared"
EXTREME_HEAD_SQL = _P + f"""
SELECT CAST(row_number() OVER (ORDER BY response_id) AS INTEGER) AS rank, response_id, anxiety_level, depression, stress_level
FROM prepared WHERE {_EXTREME} ORDER BY response_id LIMIT 5
"""
STRESS_BY_PERFORMANCE_SQL = _P + """
SELECT academic_performance, CAST(count(*) AS BIGINT) AS student_count, avg(coalesce(stress_level, 0)) AS mean_stress
FROM prepared GROUP BY academic_performance
"""
TOP_PERFORMANCE_LEVELS_SQL = _P + """
, g AS (SELECT academic_performance AS ap, avg(coalesce(stress_level, 0)) AS m FROM prepared
        WHERE academic_performance IS NOT NULL GROUP BY 1 ORDER BY 1 DESC LIMIT 5)
SELECT CAST(row_number() OVER (ORDER BY ap DESC) AS INTEGER) AS rank,
       CASE WHEN ap < 0.2 THEN 'Very Poor' WHEN ap < 0.4 THEN 'Poor' WHEN ap < 0.6 THEN 'Average'
            WHEN ap < 0.8 THEN 'Good' ELSE 'Excellent' END AS label,
       CAST(round(CAST(ap AS DECIMAL(38,12)), 2) AS DOUBLE) AS score,
       CAST(round(CAST(m AS DECIMAL(38,12)), 2) AS DOUBLE) AS mean_stress
FROM g
"""
SLEEP_BY_STRESS_SQL = _P + """
SELECT stress_level, CAST(count(*) AS BIGINT) AS student_count, avg(sleep_quality) AS mean_sleep_quality
FROM prepared GROUP BY stress_level
"""
STRESS_BY_STUDY_LOAD_SQL = _P + """
SELECT study_load, CAST(count(*) AS BIGINT) AS student_count, avg(stress_level) AS mean_stress
FROM prepared WHERE stress_level IS NOT NULL GROUP BY study_load
"""
TOP_STUDY_LOADS_SQL = _P + """
, g AS (SELECT study_load, avg(stress_level) AS mean_stress FROM prepared
        WHERE stress_level IS NOT NULL AND study_load IS NOT NULL GROUP BY study_load)
SELECT CAST(row_number() OVER (ORDER BY mean_stress DESC, study_load) AS INTEGER) AS rank, study_load, mean_stress
FROM g ORDER BY mean_stress DESC, study_load LIMIT 5
"""
STRESS_BY_SUPPORT_SQL = _P + """
SELECT social_support, CAST(count(*) AS BIGINT) AS student_count, avg(stress_level) AS mean_stress
FROM prepared WHERE stress_level IS NOT NULL GROUP BY social_support
"""
STRESS_BY_PERFORMANCE_STRICT_SQL = _P + """
SELECT academic_performance, CAST(count(*) AS BIGINT) AS student_count, avg(stress_level) AS mean_stress
FROM prepared WHERE academic_performance IS NOT NULL AND stress_level IS NOT NULL GROUP BY academic_performance
"""
_ARCHETYPE_SQL = " || '_' || ".join(
    f"(CASE WHEN coalesce({r.column}, {r.default}) {r.op} {r.threshold} THEN '{r.if_true}' ELSE '{r.if_false}' END)"
    for r in ARCHETYPE_RULES
)
ARCHETYPE_COUNTS_SQL = _P + f"SELECT {_ARCHETYPE_SQL} AS archetype, CAST(count(*) AS BIGINT) AS student_count FROM prepared GROUP BY 1"
TOP_ARCHETYPES_SQL = _P + f"""
, g AS (SELECT {_ARCHETYPE_SQL} AS archetype, CAST(count(*) AS BIGINT) AS student_count FROM prepared GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY student_count DESC, archetype) AS INTEGER) AS rank, archetype, student_count
FROM g ORDER BY student_count DESC, archetype LIMIT 5
"""
COMBINATION_COUNTS_SQL = _P + """
SELECT anxiety_level, depression, stress_level, CAST(count(*) AS BIGINT) AS student_count
FROM prepared GROUP BY ALL
ORDER BY student_count DESC, anxiety_level NULLS FIRST, depression NULLS FIRST, stress_level NULLS FIRST
"""
MOST_COMMON_COMBINATION_SQL = COMBINATION_COUNTS_SQL + " LIMIT 1"
RATIO_HISTOGRAM_SQL = _P + """
, r AS (SELECT CASE WHEN coalesce(study_load, 1.0) = 0 THEN 0.0
                    ELSE round(coalesce(sleep_quality, 0.0) / coalesce(study_load, 1.0), 9) END AS ratio FROM prepared)
SELECT CASE WHEN ratio < 0.5 THEN '[0.0 - 0.5)' WHEN ratio < 1.0 THEN '[0.5 - 1.0)' WHEN ratio < 1.5 THEN '[1.0 - 1.5)'
            WHEN ratio < 2.0 THEN '[1.5 - 2.0)' ELSE '2.0+' END AS bucket,
       CAST(count(*) AS BIGINT) AS student_count
FROM r GROUP BY 1
"""
STRESS_SUMMARY_SQL = _P + f"""
, top AS (SELECT anxiety_level, depression, stress_level, count(*) AS n FROM prepared GROUP BY ALL
          ORDER BY n DESC, anxiety_level NULLS FIRST, depression NULLS FIRST, stress_level NULLS FIRST LIMIT 1),
s AS (SELECT CAST(count(*) FILTER (WHERE anxiety_level >= 0.7) AS BIGINT) AS high_anxiety_count,
             avg(stress_level) AS mean_stress,
             CAST(count(*) FILTER (WHERE {_EXTREME}) AS BIGINT) AS extreme_count FROM prepared)
SELECT s.*, t.anxiety_level AS top_anxiety_level, t.depression AS top_depression,
       t.stress_level AS top_stress_level, CAST(t.n AS BIGINT) AS top_count
FROM s LEFT JOIN top t ON true
"""
