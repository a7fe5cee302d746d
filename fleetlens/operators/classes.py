"""The inheritance graph of job classes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    isnotnull,
    lit,
    struct,
)

from fleetlens.functions.linearization import linearization
from fleetlens.operators.graphs import shortest_paths
from fleetlens.operators.joins import skew_join


def _ancestor_paths(job_classes: DataFrame) -> DataFrame:
    edges = job_classes.select("job_class", explode("bases")).toDF("source", "target")
    paths = shortest_paths(edges.dropna())
    return paths.withColumnsRenamed({"source": "job_class", "target": "ancestor"})


def class_ancestors(job_classes: DataFrame) -> DataFrame:
    """Return each class's ancestors, their shortest distance and whether they are known classes."""
    known = job_classes.select(
        col("job_class").alias("ancestor"), lit(True).alias("known")
    )
    return skew_join(_ancestor_paths(job_classes), known, ["ancestor"], "left").select(
        "job_class", "ancestor", "distance", isnotnull("known").alias("known")
    )


def base_class_impact(job_classes: DataFrame, submissions: DataFrame) -> DataFrame:
    """Count each base class's descendants and the submissions of the class or any descendant."""
    usage = (
        submissions.select(
            "submission_id", "submitted_at", col("classpath").alias("job_class")
        )
        .distinct()
        .groupBy("job_class")
        .agg(count("*").alias("submissions"), F.max("submitted_at").alias("last_at"))
    )
    ancestor = col("ancestor")
    is_descendant = col("job_class") != col("base_class")
    affected_class = explode(array("job_class", ancestor)).alias("job_class")
    return (
        _ancestor_paths(job_classes)
        .select(ancestor.alias("base_class"), affected_class)
        .distinct()
        .join(usage, "job_class", "left")
        .groupBy("base_class")
        .agg(
            count_if(is_descendant).alias("descendants"),
            count_if(is_descendant & isnotnull("submissions")).alias(
                "submitted_descendants"
            ),
            coalesce(F.sum("submissions"), lit(0)).alias("submission_count"),
            F.max("last_at").alias("last_submitted_at"),
        )
    )


def resolution_orders(job_classes: DataFrame) -> DataFrame:
    """Compute each class's method resolution order (MRO), or flag the class as not loadable.

    The transitive closure is used to collect each class's lineage into one row. The lineage is the
    same length as the resulting MRO, so no task loads more of the graph than it has to output.
    """
    ancestor = col("job_class").alias("ancestor")
    lineage = (
        _ancestor_paths(job_classes)
        .drop("distance")
        .union(job_classes.select("job_class", ancestor))
    )
    bases = job_classes.select(ancestor, coalesce("bases", array()).alias("bases"))
    return (
        skew_join(lineage, bases, ["ancestor"])
        .groupBy("job_class")
        .agg(
            collect_list(struct(col("ancestor").alias("name"), "bases")).alias(
                "lineage"
            )
        )
        .withColumn("order", linearization(col("job_class"), col("lineage")))
        .select(
            "job_class",
            isnotnull("order").alias("loadable"),
            array_join("order", ",").alias("resolution_order"),
            array_size("order").alias("order_length"),
        )
    )
