"""What goes with stress: areas of life by a lookup table of the factors, and factors held equal."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stresslens.operators.correlation import gram_totals
from stresslens.plans.prepared import PREPARED_SURVEY_SQL, prepared_survey, scaling_bounds, survey_inputs, valid_answers
from stresslens.recipes import FACTOR_AREAS, FACTORS, LABEL, SCALED
from stresslens.sources.tables import from_rows


def burden_by_area(spark: SparkSession, folder: str) -> DataFrame:
    """Mean burden per area of life and stress level: a factor's scaled answer, or 1 minus it
    where more is better.

    Answers are counted before they meet the lookup table, which has a row per factor and is
    therefore always small enough to broadcast.
    """
    areas = from_rows(spark, FACTOR_AREAS, "factor string, area string, more_is_better boolean")
    cells = F.array(*[F.struct(F.lit(c).alias("factor"), F.col(c).cast("double").alias("value")) for c in FACTORS])
    counts = prepared_survey(spark, folder).select(LABEL, F.inline(cells)).groupBy(LABEL, "factor", "value").agg(F.count(F.lit(1)).alias("n"))
    burden = F.when(F.col("more_is_better"), 1 - F.col("value")).otherwise(F.col("value"))
    known = F.when(burden.isNotNull(), F.col("n"))
    return counts.join(F.broadcast(areas), "factor").groupBy("area", LABEL).agg(
        F.coalesce(F.sum(known), F.lit(0)).alias("answer_count"), (F.sum(burden * F.col("n")) / F.sum(known)).alias("mean_burden"))


def inverse(matrix: Sequence[Sequence[int]]) -> list[list[Fraction]] | None:
    """The exact inverse of a whole-number matrix; None if it has none."""
    size = len(matrix)
    rows = [[Fraction(x) for x in row] + [Fraction(i == j) for j in range(size)] for i, row in enumerate(matrix)]
    for i in range(size):
        pivot = next((r for r in range(i, size) if rows[r][i]), None)
        if pivot is None:
            return None
        rows[i], rows[pivot] = rows[pivot], rows[i]
        rows[i] = [x / rows[i][i] for x in rows[i]]
        for r in range(size):
            if r != i and rows[r][i]:
                rows[r] = [x - rows[r][i] * y for x, y in zip(rows[r], rows[i])]
    return [row[size:] for row in rows]


def least_squares(answers: DataFrame, factors: Sequence[str], target: str) -> dict[str, tuple[float | None, float | None]]:
    """Coefficient and variance inflation factor of every factor in a linear fit of ``target`` on all
    of them with an intercept; None where the fit has no single solution.

    ``answers`` are whole numbers without gaps.  Spark adds up their products, one small matrix per
    task; sums and solution are exact, so a factor that follows from others is always noticed.
    """
    columns = [*factors, target]
    k = len(columns)
    totals = {r["cell"]: int(r["value"]) for r in gram_totals(answers, columns).collect()}  # a row per pair of columns
    cell = lambda i, j: totals.get(3 * k * i + j, 0)
    n, sums = cell(2 * k, 2 * k), [cell(i, 2 * k) for i in range(k)]
    centred = [[n * cell(i, j) - sums[i] * sums[j] for j in range(k)] for i in range(k)]
    solved = inverse([row[:-1] for row in centred[:-1]])
    if solved is None:
        return dict.fromkeys(factors, (None, None))
    return {f: (float(sum(x * row[-1] for x, row in zip(solved[i], centred))), float(solved[i][i] * centred[i][i])) for i, f in enumerate(factors)}


def stress_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Per factor the change in stress from its lowest to its highest answer, all others unchanged, and
    how much its overlap with the others blurs that figure (``vif``)."""
    responses, ranges = survey_inputs(spark, folder, spread_rows=True)
    complete = valid_answers(responses, ranges).dropna(subset=[*FACTORS, LABEL])
    bounds = scaling_bounds(responses, ranges, [f for f in FACTORS if f in SCALED])
    width = lambda f: bounds[f][1] - bounds[f][0] if f in bounds else 1
    fit = least_squares(complete, FACTORS, LABEL)
    return spark.createDataFrame([(f, None if c is None else c * width(f), vif) for f, (c, vif) in fit.items()],
                                 "factor string, coefficient double, vif double")


# ---- Expected-result SQL (DuckDB dialect) --------------------------------------------

BURDEN_BY_AREA_SQL = PREPARED_SURVEY_SQL + f"""
, areas AS (SELECT unnest({[f for f, _, _ in FACTOR_AREAS]}) AS factor, unnest({[a for _, a, _ in FACTOR_AREAS]}) AS area,
                   unnest({[int(b) for _, _, b in FACTOR_AREAS]}) AS better),
cells AS (SELECT stress_level, unnest({list(FACTORS)}) AS factor, unnest([{", ".join(f"CAST({f} AS DOUBLE)" for f in FACTORS)}]) AS value FROM prepared)
SELECT area, stress_level, count(value) AS answer_count, avg(CASE WHEN better = 1 THEN 1 - value ELSE value END) AS mean_burden
FROM cells JOIN areas USING (factor) GROUP BY 1, 2
"""
