"""Early warning: learn stress levels from the export, predict them for the schools' uploads."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stresslens.functions.dates import utc_day
from stresslens.operators.partitioning import bounded_parts
from stresslens.operators.scaling import scaled
from stresslens.plans.forest import forest_pipeline, labelled_rows
from stresslens.plans.prepared import scaling_bounds, survey_inputs, valid_answers
from stresslens.plans.quality import prepare_survey_to
from stresslens.plans.uploads import accepted_rows, classify_lines
from stresslens.recipes import BACKTEST_FROM, FACTORS, HIGH_STRESS, LABEL, SCALED
from stresslens.session import new_run_dir
from stresslens.sources.sinks import write_parquet
from stresslens.sources.tables import read_table


def predict_stress(uploads: DataFrame, model: PipelineModel, ranges: dict[str, tuple[int, int]],
                   bounds: dict[str, tuple[float | None, float | None]]) -> DataFrame:
    """The stress level each uploaded row reports and the one that ``model`` predicts.

    ``bounds`` are those by which the training factors were scaled.  A row with a factor
    outside its codebook range gets no prediction.
    """
    known = F.lit(True)
    for c in FACTORS:
        known = known & F.col(c).between(*ranges[c])
    factors = [scaled(c, *bounds[c]).alias(c) if c in SCALED else F.col(c).cast("double").alias(c) for c in FACTORS]
    rows = uploads.select("line_id", "file_name", F.col(LABEL).alias("reported_stress"), known.alias("known"), *factors)
    return model.transform(rows).select(
        "line_id", "file_name", "reported_stress", F.when(F.col("known"), F.col("prediction").cast("int")).alias("predicted_stress"))


def score_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Train on the prepared survey's CSV, save the model, and score every accepted upload
    line with the saved model.

    A fit reads its rows several times, so they are kept on disk as parsed, in the CSV's parts and
    order, on which the trees' samples depend.
    """
    run = new_run_dir(spark, "score_uploads")
    train = labelled_rows(prepare_survey_to(spark, folder, run, from_copy=True)).persist(StorageLevel.DISK_ONLY)
    forest_pipeline().fit(train).write().save(f"{run}/model")
    train.unpersist()
    responses, ranges = survey_inputs(spark, folder)
    bounds = scaling_bounds(responses, ranges, SCALED, spark.read.parquet(f"{run}/value_counts"))
    uploads = accepted_rows(classify_lines(read_table(spark, folder, "survey_lines")))
    return predict_stress(uploads, PipelineModel.load(f"{run}/model"), ranges, bounds)


def backtest(rows: DataFrame, start: str = BACKTEST_FROM) -> DataFrame:
    """Learn from the rows submitted before ``start``; show per later month how well the model does.

    ``rows`` have ``submitted_at``, a ``label`` and all factors as answered: trees need no scaling, so
    nothing else is learned.  ``found_share`` is the share of highly stressed students that the model
    finds.  Without earlier rows there is no model, and its figures are NULL.
    """
    began = F.lit(start).cast("timestamp")
    train, later = rows.filter(F.col("submitted_at") < began), rows.filter(F.col("submitted_at") >= began)
    scored = later.withColumn("prediction", F.lit(None).cast("double")) if train.isEmpty() else forest_pipeline().fit(bounded_parts(train)).transform(later)
    high = F.col("label") == HIGH_STRESS
    right = (F.col("prediction") == F.col("label")).cast("double")
    return scored.groupBy(F.trunc(utc_day("submitted_at"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("student_count"), F.count_if(high).alias("high_stress_count"),
        F.avg(right).alias("accuracy"), F.avg(F.when(high, right)).alias("found_share"))


def backtest_stress_model(spark: SparkSession, folder: str) -> DataFrame:
    """How well a model of the first half-year's submissions finds stressed students afterwards."""
    responses, ranges = survey_inputs(spark, folder, spread_rows=True)
    path = f"{new_run_dir(spark, 'backtest_stress_model')}/rows"
    write_parquet(valid_answers(responses, ranges, keep=["submitted_at"]).dropna(subset=[*FACTORS, LABEL]).withColumnRenamed(LABEL, "label"), path)
    return backtest(spark.read.parquet(path))
