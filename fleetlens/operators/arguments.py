"""Validation of submitted arguments against the options declared by job classes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    translate,
    when,
)

from fleetlens.functions.text import extract_module_name
from fleetlens.operators.joins import has_hot_key, skew_join
from fleetlens.operators.spelling import find_closest_matches
from fleetlens.sources.scratch import materialize

BOUND = "BOUND"
UNSET = "UNSET"
MISSING = "MISSING"
UNKNOWN = "UNKNOWN"
READY = "READY"

# Maximum number of argument rows per submission sent to a task without pre-aggregation.
ARGS_PER_TASK = 10_000

# Option requirement levels. A submission whose class declares no options gets a placeholder row.
_NO_OPTIONS, _OPTIONAL, _REQUIRED = range(3)


def resolve_declarations(arg_declarations: DataFrame) -> DataFrame:
    """Resolve each class's effective arguments, used as ``declarations`` by other operators.

    The nearest declaration in the class hierarchy takes precedence. A plain attribute does not
    shadow an inherited argument.
    """
    return (
        arg_declarations.filter("is_argument")
        .groupBy("job_class", "name")
        .agg(F.min(struct("depth", "required", "tooltip")).alias("nearest"))
        .select(
            "job_class",
            "name",
            concat(lit("--"), translate("name", "_", "-")).alias("option"),
            coalesce("nearest.required", lit(False)).alias("required"),
            "nearest.tooltip",
            "nearest.depth",
        )
    )


def _select_submissions(
    submissions: DataFrame, *extra_cols: str, copies: bool = True
) -> DataFrame:
    jobs = submissions.select(
        "submission_id", col("classpath").alias("job_class"), *extra_cols
    )
    return jobs.dropDuplicates(["submission_id"]) if copies else jobs


def _declared_options(declarations: DataFrame) -> DataFrame:
    """Return each class's options. An option appears once per argument name that maps to it."""
    return declarations.select("job_class", "option", "required")


def _collapse_repeated_args(supplied_args: DataFrame) -> DataFrame:
    """Keep only the first and last occurrence of each option, both with the last value."""
    boundary_positions = array(F.min("pos"), F.max("pos")).alias("pos")
    return (
        supplied_args.groupBy("submission_id", "option")
        .agg(boundary_positions, max_by("value", "pos").alias("value"))
        .withColumn("pos", explode(array_distinct("pos")))
    )


def bind_arguments(
    submissions: DataFrame,
    declarations: DataFrame,
    supplied_args: DataFrame,
    *,
    copies: bool = True,
) -> DataFrame:
    """Return one row per submission and declared or supplied option, with its binding ``status``.

    If two argument names map to the same option, it is required when either of them is.
    A repeated option takes its ``value`` from the last occurrence and ``first_pos`` from the first.
    Declared and supplied options are combined in one shuffle, which leaves the result sorted by
    submission. Pass ``copies=False`` if the submissions are already deduplicated, for example by
    ``resolve_job_classes``.
    """
    jobs = _select_submissions(submissions, copies=copies)
    keys = ["submission_id", "option"]
    is_required = col("required")
    requirement = col("need")
    declared = skew_join(
        jobs, _declared_options(declarations), ["job_class"], "left"
    ).select(
        *keys,
        when(is_required, _REQUIRED)
        .when(~is_required, _OPTIONAL)
        .otherwise(_NO_OPTIONS)
        .alias("need"),
    )
    supplied = supplied_args.filter(isnotnull("submission_id")).select(
        *keys, "pos", "value"
    )
    if has_hot_key(supplied, ["submission_id"], ARGS_PER_TASK):
        supplied = _collapse_repeated_args(supplied)
    # Null option names must not match, so this key groups declared and supplied nulls separately.
    null_option_key = when(isnull("option"), requirement)
    # An explicit count stops AQE from coalescing partitions by compressed size before the sort.
    num_partitions = int(supplied.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bindings = (
        declared.unionByName(supplied, allowMissingColumns=True)
        .repartition(num_partitions, "submission_id")
        .groupBy(*keys, null_option_key)
        .agg(
            F.max(requirement).alias("need"),
            max_by("value", "pos").alias("value"),
            F.min("pos").alias("first_pos"),
        )
        .withColumn(
            "submitted",
            count(requirement).over(Window.partitionBy("submission_id")) > 0,
        )
        .filter(col("submitted") & ~requirement.eqNullSafe(_NO_OPTIONS))
    )
    status = (
        when(requirement.isNull(), UNKNOWN)
        .when(col("value").isNotNull(), BOUND)
        .when((requirement == _REQUIRED) | col("first_pos").isNotNull(), MISSING)
        .otherwise(UNSET)
    )
    return bindings.select(*keys, "value", status.alias("status"), "first_pos")


def resolve_job_classes(submissions: DataFrame, job_classes: DataFrame) -> DataFrame:
    """Resolve each submission's ``classpath`` to a ``load_error`` or an ``is_abstract`` flag.

    Duplicate entries in ``job_classes`` produce extra rows, which are flagged as ``relisted``.
    """
    module = extract_module_name(col("job_class")).alias("module")
    classes = job_classes.select(
        "job_class", "is_abstract", lit(True).alias("has_class")
    )
    class_window = Window.partitionBy("job_class").orderBy("is_abstract")
    classes = classes.withColumn("relisted", row_number().over(class_window) > 1)
    modules = job_classes.select(module, lit(True).alias("has_module")).distinct()
    jobs = skew_join(
        _select_submissions(submissions), classes, ["job_class"], "left"
    ).select("*", module)
    load_error = (
        when(isnull("module"), "BAD_CLASSPATH")
        .when(isnull("has_module"), "NO_MODULE")
        .when(isnull("has_class"), "NO_CLASS")
    )
    return skew_join(jobs, modules, ["module"], "left").select(
        "submission_id",
        col("job_class").alias("classpath"),
        load_error.alias("load_error"),
        "is_abstract",
        "relisted",
    )


def launch_verdicts(resolved_jobs: DataFrame, bindings: DataFrame) -> DataFrame:
    """Return ``READY`` or the first launch error for each submission.

    Checks follow launch order: import the module, find the class, parse the options, instantiate
    the class. The inputs are the results of ``resolve_job_classes`` and ``bind_arguments``. Ready
    jobs include their bound ``arguments``, at most one per declared option.
    """
    status = col("status")
    option = col("option")
    load_error = col("load_error")
    binding_summary = bindings.groupBy("submission_id").agg(
        min_by(option, when(status == UNKNOWN, col("first_pos"))).alias("unknown"),
        F.min(when(status == MISSING, option)).alias("missing"),
        count_if(status == BOUND).alias("bound"),
        collect_list(when(status == BOUND, struct(option, "value"))).alias("arguments"),
    )
    verdict = (
        when(load_error.isNotNull(), load_error)
        .when(isnotnull("unknown"), "UNKNOWN_OPTION")
        .when(isnotnull("missing"), "MISSING_OPTION")
        .when(col("is_abstract"), "ABSTRACT")
        .otherwise(READY)
    )
    verdicts = resolved_jobs.join(binding_summary, "submission_id", "left").withColumn(
        "verdict", verdict
    )
    is_ready = col("verdict") == READY
    return verdicts.select(
        "submission_id",
        "verdict",
        when(load_error.isNull(), coalesce("unknown", "missing")).alias("culprit"),
        when(is_ready, coalesce("bound", lit(0))).alias("bound_options"),
        when(is_ready & ~col("relisted"), col("arguments")).alias("arguments"),
    )


def option_suggestions(
    submissions: DataFrame,
    declarations: DataFrame,
    supplied_args: DataFrame,
    max_distance: int = 2,
) -> DataFrame:
    """Return the unknown options passed to each class, with the closest declared option.

    Classes that declare no arguments are excluded.
    """
    keys = ["job_class", "option"]
    declared = _declared_options(declarations).select(*keys).distinct()
    supplied = supplied_args.select("submission_id", "option").distinct()
    usage = (
        skew_join(
            supplied,
            _select_submissions(submissions, "submitted_at"),
            ["submission_id"],
        )
        .groupBy(*keys)
        .agg(
            count("*").alias("submission_count"),
            F.max("submitted_at").alias("last_seen_at"),
        )
    )
    classes_with_options = declared.select("job_class").distinct()
    unknown = usage.join(declared, keys, "left_anti")
    unknown = materialize(
        skew_join(unknown, classes_with_options, ["job_class"], "left_semi")
    )
    suggestions = find_closest_matches(
        unknown.withColumnRenamed("option", "word"),
        declared.withColumnRenamed("option", "candidate"),
        ["job_class"],
        max_distance,
    ).withColumnsRenamed({"word": "option", "candidate": "suggestion"})
    return unknown.join(suggestions, keys, "left")
