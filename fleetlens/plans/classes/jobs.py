"""Resolve inheritance and declared options, and check that submissions can be launched."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline

from fleetlens.operators import arguments, classes
from fleetlens.session import overridden
from fleetlens.sources.fleet import Fleet
from fleetlens.sources.output import Output
from fleetlens.sources.scratch import materialize, staged

# Bindings are already sorted by submission. Object hash aggregation of lists would re-sort them.
_SORT_AGGREGATE_CONF = {"spark.sql.execution.useObjectHashAggregateExec": "false"}


def _load_binding_inputs(fleet: Fleet) -> tuple[DataFrame, DataFrame, DataFrame]:
    declarations = arguments.resolve_declarations(fleet["arg_declarations"])
    return fleet["submissions"], declarations, fleet["supplied_args"]


def class_ancestors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the direct and transitive ancestors of each job class."""
    return classes.class_ancestors(Fleet(spark, data_dir)["job_classes"])


def base_class_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the classes and submissions that a change to each base class would affect."""
    fleet = Fleet(spark, data_dir)
    return classes.base_class_impact(fleet["job_classes"], fleet["submissions"])


def class_resolution_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each class's declaration resolution order, flagging classes that cannot be loaded."""
    return classes.resolution_orders(Fleet(spark, data_dir)["job_classes"])


def resolve_declarations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each job class's effective arguments; the nearest declaration takes precedence."""
    return arguments.resolve_declarations(Fleet(spark, data_dir)["arg_declarations"])


def bind_arguments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match submission options to declarations, marking each bound, unset, missing or unknown."""
    return arguments.bind_arguments(*_load_binding_inputs(Fleet(spark, data_dir))).drop(
        "first_pos"
    )


def unknown_option_suggestions(
    spark: SparkSession, data_dir: str, *, max_distance: int = 2
) -> DataFrame:
    """Suggest the closest declared option for each unknown option passed to a class."""
    return arguments.option_suggestions(
        *_load_binding_inputs(Fleet(spark, data_dir)), max_distance
    )


def launch_entry_points(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate that each submission's job class exists and that its options bind.

    Writes ``launch_verdicts``, ``bound_arguments`` for submissions that are ready to launch, and
    ``quarantine/launches`` for the rest.
    """
    fleet = Fleet(spark, data_dir)
    output = Output(spark, output_dir)
    submissions, declarations, supplied_args = _load_binding_inputs(fleet)
    resolved = materialize(
        arguments.resolve_job_classes(submissions, fleet["job_classes"])
    )
    bindings = arguments.bind_arguments(
        resolved, declarations, supplied_args, copies=False
    )
    validated = arguments.launch_verdicts(resolved, bindings)
    with overridden(spark, _SORT_AGGREGATE_CONF), staged(spark, validated) as launches:
        results = output.publish("launch_verdicts", launches.drop("arguments"))
        output.publish(
            "bound_arguments", launches.select("submission_id", inline("arguments"))
        )
    output.quarantine("launches", results.filter(col("verdict") != arguments.READY))
    return results
