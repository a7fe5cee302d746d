"""Reports on effective settings. ``config`` is the result of ``build_layered_config``."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_union,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    map_entries,
    map_filter,
    min_by,
    regexp_substr,
    split,
    struct,
    substring_index,
    transform,
    trim,
    when,
)

from fleetlens.functions.maps import has_key, merge_layers, top_value
from fleetlens.functions.times import HOUR_US, micros_between
from fleetlens.operators import settings
from fleetlens.operators.intervals import split_at_midnight
from fleetlens.operators.joins import skew_join
from fleetlens.operators.keys import POD_KEY
from fleetlens.operators.ordering import Ordering, with_previous_row
from fleetlens.operators.runs import FAILED, FINISHED_OUTCOMES, SUCCEEDED, outcome_is
from fleetlens.operators.settings import LayeredConfig
from fleetlens.sources.scratch import materialize

COMMIT_ALGORITHM_KEY = "spark.hadoop.mapreduce.fileoutputcommitter.algorithm.version"
COMMITTER_KEY = "spark.hadoop.fs.s3a.committer.name"
VOLATILE_KEYS = (settings.DRIVER_HOST_KEY, settings.TEMPLATE_FILE_KEY)


def override_report(config: LayeredConfig) -> DataFrame:
    """Count how often each user-set key is shadowed, added, redundant or changed."""
    *lower_layers, user_layer, packages_layer = settings.layer_columns()
    key, value = col("conf_key"), col("value")
    effect = (
        when(has_key([packages_layer], key), "shadowed")
        .when(~has_key(lower_layers, key), "added")
        .when(value.eqNullSafe(top_value(lower_layers, key)), "redundant")
        .otherwise("changed")
    )
    effects = ["shadowed", "added", "redundant", "changed"]
    frequency_order = when(value.isNotNull(), struct(-col("sessions"), value))
    return (
        config.sessions.select("*", explode(user_layer).alias("conf_key", "value"))
        .transform(config.with_defaults)
        .withColumn("effect", effect)
        .groupBy(key, value)
        .agg(
            count("*").alias("sessions"),
            *(count_if(col("effect") == name).alias(name) for name in effects),
        )
        .groupBy(key)
        .agg(
            F.sum("sessions").alias("session_count"),
            *(F.sum(name).alias(name) for name in effects),
            min_by(value, frequency_order).alias("top_value"),
        )
    )


def config_drift(config: LayeredConfig) -> DataFrame:
    """Return the settings that differ between consecutive sessions of each application.

    All sessions share the defaults, so those are looked up only for keys that differ in another
    layer.
    """
    built_layer, defaults, *upper_layers = settings.layer_columns()

    def drop_volatile(layer: Column) -> Column:
        return map_filter(layer, lambda name, _: ~name.isin(*VOLATILE_KEYS))

    def diff_keys(layer: str) -> Column:
        current = map_entries(layer)
        previous = map_entries(f"previous.{layer}")
        return concat(array_except(current, previous), array_except(previous, current))[
            "key"
        ]

    ordering = Ordering.by_time(["namespace", "app_name"], "opened_at", "session_id")
    layer_cols = drop_volatile(built_layer).alias("below"), drop_volatile(
        merge_layers(*upper_layers)
    ).alias("above")
    sessions = config.sessions.select(*ordering.keys, *ordering.order, *layer_cols)
    key = col("conf_key")
    old = [col("previous.below"), defaults, col("previous.above")]
    new = [col("below"), defaults, col("above")]
    change_type = (
        when(~has_key(old, key), "ADDED")
        .when(~has_key(new, key), "REMOVED")
        .when(~col("old_value").eqNullSafe(col("new_value")), "CHANGED")
    )
    return (
        with_previous_row(sessions, ordering, ["session_id", "below", "above"])
        .withColumn(
            "conf_key", explode(array_union(diff_keys("below"), diff_keys("above")))
        )
        .transform(config.with_defaults)
        .withColumns(
            {"old_value": top_value(old, key), "new_value": top_value(new, key)}
        )
        .select(
            "session_id",
            key,
            col("previous.session_id").alias("previous_session_id"),
            change_type.alias("change"),
            "old_value",
            "new_value",
        )
        .filter(col("change").isNotNull())
    )


def executor_core_hours(config: LayeredConfig) -> DataFrame:
    """Sum executor core-hours per namespace and day for sessions with parsable executor sizing."""

    def parse_count(key: str) -> Column:
        return regexp_substr(config.setting(key), lit(r"\A[0-9]{1,6}\z")).cast("long")

    cores = parse_count(settings.EXECUTOR_INSTANCES_KEY) * parse_count(
        settings.EXECUTOR_CORES_KEY
    )
    sessions = config.sessions.select(
        "namespace", "opened_at", "closed_at", cores.alias("cores")
    )
    hours = micros_between("opened_at", "closed_at") / HOUR_US
    return (
        split_at_midnight(sessions, "opened_at", "closed_at")
        .groupBy("namespace", "day")
        .agg(
            count("*").alias("session_count"),
            count_if(col("cores").isNull()).alias("unsized_sessions"),
            F.sum(coalesce("cores", lit(0)) * hours).alias("core_hours"),
        )
    )


def package_usage(config: LayeredConfig) -> DataFrame:
    """Summarize usage per package version, counting sessions that also load another version."""
    coordinates = transform(split("loaded", ","), lambda coordinate: trim(coordinate))
    version_count = count("*").over(Window.partitionBy("session_id", "package"))
    return (
        config.sessions.withColumn("loaded", config.setting(settings.PACKAGES_KEY))
        .withColumn("coordinate", explode(array_distinct(coordinates)))
        .filter(col("coordinate").rlike(r"\A[^:]+:[^:]+:[^:]+\z"))
        .withColumn("package", substring_index("coordinate", ":", 2))
        .withColumn("clashes", version_count > 1)
        .groupBy("package", substring_index("coordinate", ":", -1).alias("version"))
        .agg(
            count("*").alias("session_count"),
            count_distinct("namespace", "app_name").alias("application_count"),
            F.max("opened_at").alias("last_used_at"),
            count_if("clashes").alias("clashing_sessions"),
        )
    )


def partial_output_risks(config: LayeredConfig, runs: DataFrame) -> DataFrame:
    """Return the sessions of failed runs, flagging partial output risk and successful reruns.

    Under commit algorithm 2, finished tasks publish their files before the job commits.
    """
    finished_runs = runs.filter(outcome_is(*FINISHED_OUTCOMES))
    finished_runs = materialize(
        finished_runs.select(
            "run_id", *POD_KEY, "outcome", "wait_started_at", "decided_at"
        )
    )
    last_success = (
        finished_runs.filter(outcome_is(SUCCEEDED))
        .groupBy(*POD_KEY)
        .agg(F.max("wait_started_at").alias("rerun_at"))
    )
    failed_runs = skew_join(
        finished_runs.filter(outcome_is(FAILED)), last_success, POD_KEY, "left"
    )
    sessions = config.sessions.select(
        "session_id",
        col("submission_id").alias("run_id"),
        config.setting(COMMIT_ALGORITHM_KEY).alias("commit_algorithm"),
        config.setting(COMMITTER_KEY).alias("committer"),
    )
    return skew_join(sessions, failed_runs, ["run_id"]).select(
        *sessions.columns,
        col("commit_algorithm").eqNullSafe("2").alias("at_risk"),
        (col("rerun_at") > col("decided_at")).eqNullSafe(True).alias("rerun_ok"),
    )
