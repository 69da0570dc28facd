"""Lifestyle clusters: groups of students learned from six factors of the prepared survey.

Answers are whole numbers on short scales, so students share a bounded number of distinct
points, whatever their number.  The search for centres runs on these points, weighted by
their students; the students themselves are only read to count points and to be assigned.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stresslens.plans.prepared import prepared_survey
from stresslens.recipes import ARCHETYPE_RULES, LABEL, LIFESTYLE_CLUSTERS, RESPONSE_KEY
from stresslens.session import new_run_dir
from stresslens.sources.sinks import write_parquet

POINT = [rule.column for rule in ARCHETYPE_RULES]
STARTS = 2
MOST_SEEDS = 20
MOST_DRIFT = 0.001


Centres = list[tuple[float, ...]]


def nearest(centres: Centres) -> Column:
    """The number of the centre closest to a row's point; the first of equally close ones."""
    distance = lambda centre: reduce(add, [(F.col(c) - F.lit(x)) * (F.col(c) - F.lit(x)) for c, x in zip(POINT, centre)])
    return F.array_min(F.array(*[F.struct(distance(centre).alias("distance"), F.lit(k).alias("cluster"))
                                 for k, centre in enumerate(centres)]))["cluster"]


def _is_settled(centres: Centres, points: DataFrame) -> bool:
    """Whether every cluster has students and lies at their mean."""
    means = [(F.sum(F.col(c) * F.col("students")) / F.sum("students")).alias(c) for c in POINT]
    rows = points.groupBy(nearest(centres).alias("cluster")).agg(*means).collect()
    return len(rows) == len(centres) and all(
        abs(row[c] - x) <= MOST_DRIFT for row in rows for c, x in zip(POINT, centres[row["cluster"]]))


def find_clusters(points: DataFrame, clusters: int, starts: int = STARTS) -> Centres:
    """Centres of the tightest of ``starts`` k-means runs over distinct ``points``, weighted by
    ``students``; with no more points than ``clusters``, the points themselves.

    A run that loses a cluster, or stops before its centres settle, is replaced by another.
    """
    few = points.select(*POINT).limit(clusters + 1).collect()
    if len(few) <= clusters:
        return [tuple(row) for row in few]
    vectors = VectorAssembler(inputCols=POINT, outputCol="features").transform(points)
    found = []
    for seed in range(MOST_SEEDS):
        model = KMeans(k=clusters, seed=seed, maxIter=200, tol=1e-4, weightCol="students").fit(vectors)
        centres = [tuple(map(float, centre)) for centre in model.clusterCenters()]
        if len(centres) == clusters and _is_settled(centres, points):
            found.append((model.summary.trainingCost, centres))
        if len(found) == starts:
            break
    if not found:
        raise RuntimeError(f"none of {MOST_SEEDS} k-means runs settled on {clusters} clusters")
    return min(found)[1]


def lifestyle_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Size, centre and mean stress of each cluster; every student's cluster is written to
    ``students`` in a fresh folder under the shared folder."""
    run = new_run_dir(spark, "lifestyle_clusters")
    filled = [F.coalesce(F.col(r.column), F.lit(r.default)).alias(r.column) for r in ARCHETYPE_RULES]
    students = prepared_survey(spark, folder, [*POINT, LABEL]).select(RESPONSE_KEY, LABEL, *filled)
    write_parquet(students.groupBy(*POINT).agg(F.count(F.lit(1)).cast("double").alias("students")), f"{run}/points")
    points = spark.read.parquet(f"{run}/points")
    columns = ["cluster", "student_count", *POINT, "mean_stress"]
    if points.isEmpty():
        return spark.createDataFrame([], ", ".join(
            f"{c} {dict(cluster='int', student_count='bigint').get(c, 'double')}" for c in columns))
    found = find_clusters(points, LIFESTYLE_CLUSTERS)
    write_parquet(students.select(RESPONSE_KEY, LABEL, nearest(found).alias("cluster")), f"{run}/students")
    centres = spark.createDataFrame([(k, *centre) for k, centre in enumerate(found)],
                                    "cluster int, " + ", ".join(f"{c} double" for c in POINT))
    sizes = spark.read.parquet(f"{run}/students").groupBy("cluster").agg(
        F.count(F.lit(1)).alias("student_count"), F.avg(LABEL).alias("mean_stress"))
    return sizes.join(centres, "cluster").select(*columns)
