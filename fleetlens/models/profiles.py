"""Cluster applications into workload types by run frequency, duration and failure rate."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    count,
    greatest,
    lit,
    log,
    log1p,
    stddev_pop,
    struct,
)

from fleetlens.operators.keys import POD_KEY
from fleetlens.operators.runs import DECIDED_OUTCOMES, FAILURE_OUTCOMES, outcome_is
from fleetlens.sources.scratch import materialize


def application_profiles(runs: DataFrame) -> DataFrame:
    """Aggregate decided runs into a run count, mean duration and failure rate per application."""
    return (
        runs.filter(outcome_is(*DECIDED_OUTCOMES))
        .groupBy(*POD_KEY)
        .agg(
            count("*").alias("run_count"),
            avg(greatest("elapsed_s", lit(0))).alias("mean_elapsed_s"),
            avg(outcome_is(*FAILURE_OUTCOMES).cast("int")).alias("failure_share"),
        )
    )


def cluster_profiles(
    profiles: DataFrame, clusters: int = 5, seed: int = 1
) -> DataFrame:
    """Add a k-means ``cluster`` over standardized features; counts and durations are log-scaled."""
    profiles = materialize(profiles)
    features = [log("run_count"), log1p("mean_elapsed_s"), F.col("failure_share")]
    stats = [
        struct(avg(col), stddev_pop(col), F.min(col) < F.max(col)) for col in features
    ]
    standardized = [
        (feature - mean) / stddev
        for feature, (mean, stddev, has_variance) in zip(
            features, profiles.agg(*stats).first()
        )
        if has_variance
    ]
    if not standardized:
        return profiles.withColumn("cluster", lit(0))
    points = profiles.withColumn("point", array_to_vector(array(*standardized)))
    k_means = KMeans(
        k=clusters, seed=seed, featuresCol="point", predictionCol="cluster", tol=1e-3
    )
    return k_means.setMaxIter(50).fit(points).transform(points).drop("point")
