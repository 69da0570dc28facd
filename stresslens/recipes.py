"""Survey-specific constants: column order, thresholds, band scales and tag rules.

Everything that names a survey question or a cut-off lives here as data, so the
operators stay generic and a new survey only needs a new recipe.
"""

from __future__ import annotations

from dataclasses import dataclass

# The 21 answer columns of the student stress survey, in questionnaire order.
# The first 20 are factors; the last, stress_level, is the label (0 low, 1 moderate, 2 high).
SURVEY_COLUMNS: tuple[str, ...] = (
    "anxiety_level",
    "self_esteem",
    "mental_health_history",
    "depression",
    "headache",
    "blood_pressure",
    "sleep_quality",
    "breathing_problem",
    "noise_level",
    "living_conditions",
    "safety",
    "basic_needs",
    "academic_performance",
    "study_load",
    "teacher_student_relationship",
    "future_career_concerns",
    "social_support",
    "peer_pressure",
    "extracurricular_activities",
    "bullying",
    "stress_level",
)

LABEL = "stress_level"
FACTORS: tuple[str, ...] = SURVEY_COLUMNS[:-1]

# Lookup table of the factors: the area of life that each belongs to, and whether more of it is better.
FACTOR_AREAS: tuple[tuple[str, str, bool], ...] = (
    ("anxiety_level", "psychological", False),
    ("self_esteem", "psychological", True),
    ("mental_health_history", "psychological", False),
    ("depression", "psychological", False),
    ("headache", "physiological", False),
    ("blood_pressure", "physiological", False),
    ("sleep_quality", "physiological", True),
    ("breathing_problem", "physiological", False),
    ("noise_level", "environmental", False),
    ("living_conditions", "environmental", True),
    ("safety", "environmental", True),
    ("basic_needs", "environmental", True),
    ("academic_performance", "academic", True),
    ("study_load", "academic", False),
    ("teacher_student_relationship", "academic", True),
    ("future_career_concerns", "academic", False),
    ("social_support", "social", True),
    ("peer_pressure", "social", False),
    ("extracurricular_activities", "social", True),
    ("bullying", "social", False),
)

# The factors of each area, in questionnaire order.
FACTOR_GROUPS: dict[str, tuple[str, ...]] = {
    area: tuple(f for f, a, _ in FACTOR_AREAS if a == area) for area in dict.fromkeys(a for _, a, _ in FACTOR_AREAS)
}

# Columns kept as integers when the survey is prepared: a binary flag and the label.
UNSCALED: tuple[str, ...] = ("mental_health_history", "stress_level")
SCALED: tuple[str, ...] = tuple(c for c in SURVEY_COLUMNS if c not in UNSCALED)

# Key of a survey submission.
RESPONSE_KEY = "response_id"


@dataclass(frozen=True)
class Scale:
    """An ordered list of (upper edge, label) steps.

    ``op`` is the comparison a value must pass against each edge, tried in order;
    the first step that passes gives the label.  ``lower`` optionally excludes values
    below a floor, ``last_equal`` adds a final step matched by equality, and
    ``otherwise`` is the label when nothing matched (None gives NULL).
    """

    steps: tuple[tuple[float, str], ...]
    op: str = "<="
    lower: float | None = None
    last_equal: tuple[float, str] | None = None
    otherwise: str | None = None


def _five(suffix: str, names: tuple[str, ...]) -> Scale:
    edges = (0.2, 0.4, 0.6, 0.8, 1.0)
    return Scale(tuple((e, f"{n} {suffix}".strip()) for e, n in zip(edges, names)), op="<=")


_LEVELS = ("Very Low", "Low", "Moderate", "High", "Very High")

# Scaled extracurricular activity, social support and sleep quality bands (<= each edge).
ACTIVITY = _five("Activity", _LEVELS)
SUPPORT = _five("Support", _LEVELS)
SLEEP = _five("Sleep", ("Very Poor", "Poor", "Moderate", "Good", "Excellent"))

# Six academic performance bands: from 0, below 0.2 .. below 1.0, then exactly 1.0.
PERFORMANCE6 = Scale(
    ((0.2, "Failing"), (0.4, "Low"), (0.6, "Moderate"), (0.8, "Good"), (1.0, "High")),
    op="<",
    lower=0.0,
    last_equal=(1.0, "Excellent"),
)

# Five performance labels for the top-level listing; anything from 0.8 up is Excellent.
PERFORMANCE5 = Scale(
    ((0.2, "Very Poor"), (0.4, "Poor"), (0.6, "Average"), (0.8, "Good")),
    op="<",
    otherwise="Excellent",
)

# Buckets of the sleep-to-study ratio.
RATIO = Scale(
    ((0.5, "[0.0 - 0.5)"), (1.0, "[0.5 - 1.0)"), (1.5, "[1.0 - 1.5)"), (2.0, "[1.5 - 2.0)")),
    op="<",
    otherwise="2.0+",
)


@dataclass(frozen=True)
class TagRule:
    """One part of a segment tag: ``column op threshold`` picks ``if_true`` else ``if_false``.

    A NULL value is read as ``default`` first.
    """

    column: str
    default: float
    op: str
    threshold: float
    if_true: str
    if_false: str


# Lifestyle archetype: six two-way flags joined with "_", in this order.
ARCHETYPE_RULES: tuple[TagRule, ...] = (
    TagRule("sleep_quality", 0.0, "<", 0.5, "low_sleep", "high_sleep"),
    TagRule("study_load", 0.0, ">", 0.5, "high_study", "low_study"),
    TagRule("social_support", 0.5, "<", 0.5, "low_support", "high_support"),
    TagRule("academic_performance", 0.5, ">=", 0.6, "good_perf", "poor_perf"),
    TagRule("teacher_student_relationship", 0.5, "<", 0.4, "poor_teacher", "good_teacher"),
    TagRule("peer_pressure", 0.5, ">", 0.6, "high_pressure", "low_pressure"),
)

# Number of lifestyle clusters learned from the same six factors.
LIFESTYLE_CLUSTERS = 5

# Cohort thresholds on the prepared (scaled) survey.
HIGH_ANXIETY = 0.7
EXTREME = 0.8
HIGH_STRESS = 2
LOW_SUPPORT = 0.5
GOOD_SLEEP = 0.7
STUDY_BAND = (0.2, 0.4)
CORRELATION_THRESHOLD = 0.80

# A school's mean stress is compared with this many weeks before.
TREND_WEEKS = 4

# Random forest settings of the stress classifier.
SPLIT_SEED = 1234
FOLD_SEED = 4321
MODEL_SEED = 42
TRAIN_SHARE = 0.7
FOREST_TREES = 10
FOREST_DEPTH = 5
FOREST_BINS = 32
GRID_TREES = (10, 20, 30)
GRID_DEPTHS = (3, 5, 7)
CV_FOLDS = 5
# The backtest learns from what was submitted before this instant (UTC).
BACKTEST_FROM = "2026-07-01T00:00:00Z"

# Film lab: films released before this year are counted.
FILM_YEAR_CUTOFF = 2000
# Grade lab: records strictly above this total are listed.
TOP_GRADE = 90.0

# Most files one micro-batch of a folder stream takes, so a backlog is worked off in bounded
# batches (and the word count's per-batch state stays bounded) instead of one huge batch.
FILES_PER_TRIGGER = 1000

# Batch intervals of the folder and socket word counts.
FILE_STREAM_INTERVAL = "10 seconds"
SOCKET_STREAM_INTERVAL = "5 seconds"
