"""Target encoding of a submission's categorical features.

Applications, images and classes have too high a cardinality for one model coefficient each, and it
grows with the fleet. Their target statistics are stored in tables instead, and the model gets one
number per feature.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    lit,
    lower,
    pmod,
    posexplode,
    regexp_replace,
    substring_index,
    unix_micros,
    when,
    xxhash64,
)

from fleetlens.functions.times import HOUR_US, int_divide, utc_week
from fleetlens.operators.joins import skew_join

# Additive smoothing: each category gets this many pseudo-observations at the global mean.
SMOOTHING_RUNS = 2.0

_FEATURE_KEY = ["trait", "trait_value"]


def categorical_features() -> dict[str, list[Column | str]]:
    """Map each categorical feature of a validated submission to the columns that define it.

    The image and secret list formats generalize to unseen names: a release candidate tag, an
    uppercase letter or a stray space carries the same signal in any name.
    """
    image = col("image")
    secrets = col("secrets_csv")
    tag_format = regexp_replace(
        substring_index(image, ":", -1), "[0-9a-f]{32,}|[0-9.]+", "#"
    )
    return {
        "application": ["namespace", "application_name"],
        "sizing": ["namespace", "application_name", "memory_request", "cpu_request"],
        "namespace": ["namespace"],
        "class": ["classpath"],
        "image": [image],
        "image_form": [tag_format, image != lower(image)],
        "secrets": ["namespace", secrets],
        "secrets_form": [regexp_replace(secrets, r"[^,\s]+", "x")],
        "memory": ["memory_request"],
        "hour": [pmod(int_divide(unix_micros("submitted_at"), HOUR_US), lit(24))],
    }


def _explode_features(submissions: DataFrame, *keep_cols: Column | str) -> DataFrame:
    hashes = array(*(xxhash64(*columns) for columns in categorical_features().values()))
    return submissions.select(
        "submission_id", *keep_cols, posexplode(hashes).alias(*_FEATURE_KEY)
    )


def weekly_target_stats(examples: DataFrame) -> DataFrame:
    """Count ``runs`` and sum their ``target`` into ``total`` per feature value and week."""
    return (
        _explode_features(examples, utc_week("submitted_at").alias("week"), "target")
        .groupBy(*_FEATURE_KEY, "week")
        .agg(count("*").alias("runs"), F.sum("target").alias("total"))
    )


def with_target_encoding(
    submissions: DataFrame, weekly_stats: DataFrame, global_mean: float, *keep_cols: str
) -> DataFrame:
    """Encode each feature of a submission as its smoothed target mean minus ``global_mean``."""
    stats = weekly_stats.groupBy(*_FEATURE_KEY).agg(
        *(F.sum(n).alias(n) for n in ("runs", "total"))
    )
    joined = skew_join(
        _explode_features(submissions, *keep_cols), stats, _FEATURE_KEY, "left"
    )
    return _pivot_encoded_features(joined, global_mean, *keep_cols)


def with_out_of_fold_encoding(
    examples: DataFrame, weekly_stats: DataFrame, global_mean: float
) -> DataFrame:
    """Encode training examples like ``with_target_encoding``, holding out each example's own week.

    This prevents target leakage from the example's own outcome and from the incident it was part
    of, neither of which is available for a new submission.
    """
    window = Window.partitionBy(*_FEATURE_KEY)
    oof_stats = weekly_stats.withColumns(
        {n: F.sum(n).over(window) - col(n) for n in ("runs", "total")}
    )
    exploded = _explode_features(
        examples, utc_week("submitted_at").alias("week"), "target"
    )
    return _pivot_encoded_features(
        skew_join(exploded, oof_stats, [*_FEATURE_KEY, "week"]), global_mean, "target"
    )


def _pivot_encoded_features(
    joined: DataFrame, global_mean: float, *keep_cols: str
) -> DataFrame:
    encoding = (col("total") - col("runs") * global_mean) / (
        col("runs") + SMOOTHING_RUNS
    )
    columns = [
        coalesce(F.max(when(col("trait") == index, encoding)), lit(0.0)).alias(name)
        for index, name in enumerate(categorical_features())
    ]
    return joined.groupBy("submission_id", *keep_cols).agg(*columns)
