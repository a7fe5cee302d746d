"""Forecast a submission's probability of failure, and its duration if it succeeds."""

from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, expm1, greatest, lit, log1p

from fleetlens.models import track_records
from fleetlens.operators.runs import (
    DECIDED_OUTCOMES,
    FAILURE_OUTCOMES,
    SUCCEEDED,
    outcome_is,
)
from fleetlens.operators.submissions import valid_submissions
from fleetlens.sources.files import read_table
from fleetlens.sources.output import Output
from fleetlens.sources.scratch import materialize, staged

REGULARIZATION = 0.001

_FEATURE_STATS_SCHEMA = (
    "trait int, trait_value bigint, week date, runs bigint, total double"
)
_SUMMARY_SCHEMA = "examples bigint, average double, varies boolean"


def train(examples: DataFrame, family: str, model: Output) -> None:
    """Fit a generalized linear model on target-encoded features; save it and the encoding stats.

    If ``target`` is constant there is nothing to fit, so only the summary with its mean is saved.
    """
    target = col("target")
    summary = examples.agg(
        count("*").alias("examples"),
        avg(target).alias("average"),
        (F.min(target) < F.max(target)).alias("varies"),
    )
    _, global_mean, has_variance = model.publish("summary", summary).first()
    if not has_variance:
        return
    weekly_stats = model.publish(
        "track_records", track_records.weekly_target_stats(examples)
    )
    stages = [
        VectorAssembler(
            inputCols=list(track_records.categorical_features()), outputCol="features"
        ),
        GeneralizedLinearRegression(
            family=family, labelCol="target", regParam=REGULARIZATION, tol=1e-4
        ),
    ]
    encoded = track_records.with_out_of_fold_encoding(
        examples, weekly_stats, global_mean
    )
    with staged(model.spark, encoded) as train_df:
        Pipeline(stages=stages).fit(train_df).write().overwrite().save(
            model.path("regression")
        )


def score(submissions: DataFrame, model: Output, *keep_cols: str) -> DataFrame:
    """Score validated submissions with a saved model; ``prediction`` is null if it had no data."""
    _, global_mean, has_variance = read_table(
        model.spark, model.path("summary"), schema=_SUMMARY_SCHEMA
    ).first()
    if not has_variance:
        constant = lit(global_mean).cast("double").alias("prediction")
        return submissions.select("submission_id", *keep_cols, constant)
    weekly_stats = read_table(
        model.spark, model.path("track_records"), schema=_FEATURE_STATS_SCHEMA
    )
    encoded = track_records.with_target_encoding(
        submissions, weekly_stats, global_mean, *keep_cols
    )
    scored = PipelineModel.load(model.path("regression")).transform(encoded)
    # Round for reproducibility: the last digits depend on the summation order across tasks.
    return scored.select(
        "submission_id", *keep_cols, F.round("prediction", 6).alias("prediction")
    )


def _train_and_predict(
    submissions: DataFrame,
    results: DataFrame,
    target: Column,
    family: str,
    cutoff: datetime,
    model: Output,
) -> DataFrame:
    """Train on outcomes known before the cutoff, and score submissions made at or after it."""
    validated = valid_submissions(submissions).drop(
        "user_labels", "module_path", "class_name"
    )
    labels = results.withColumnRenamed("run_id", "submission_id")
    history = materialize(validated.join(labels, "submission_id", "left"))
    before_cutoff = col("submitted_at") < cutoff
    examples = history.filter(before_cutoff & (col("decided_at") < cutoff))
    train(examples.withColumn("target", target), family, model)
    return score(history.filter(~before_cutoff), model, "actual")


def forecast_failure(
    submissions: DataFrame, runs: DataFrame, cutoff: datetime, model: Output
) -> DataFrame:
    """Predict failure ``risk`` for submissions from the cutoff on, with ``failed`` if known."""
    results = runs.filter(outcome_is(*DECIDED_OUTCOMES)).select(
        "run_id", "decided_at", outcome_is(*FAILURE_OUTCOMES).alias("actual")
    )
    actual = col("actual")
    scored = _train_and_predict(
        submissions, results, actual.cast("double"), "binomial", cutoff, model
    )
    risk = coalesce("prediction", lit(0.5))
    return scored.select("submission_id", actual.alias("failed"), risk.alias("risk"))


def forecast_duration(
    submissions: DataFrame, runs: DataFrame, cutoff: datetime, model: Output
) -> DataFrame:
    """Predict the time to success, ``predicted_s``, for submissions from the cutoff on.

    ``actual_s`` is set for those that succeeded. Durations span orders of magnitude, so the target
    is log-transformed.
    """
    results = runs.filter(outcome_is(SUCCEEDED)).select(
        "run_id", "decided_at", col("elapsed_s").alias("actual")
    )
    target = log1p(greatest("actual", lit(0)))
    scored = _train_and_predict(submissions, results, target, "gaussian", cutoff, model)
    seconds = greatest(expm1("prediction"), lit(1.0))
    return scored.select(
        "submission_id", col("actual").alias("actual_s"), seconds.alias("predicted_s")
    )
