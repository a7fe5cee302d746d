"""Validate raw submissions and convert them to pod requests with an identity key."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    coalesce,
    col,
    count,
    explode,
    lit,
    map_contains_key,
    posexplode,
    when,
)

from fleetlens.functions import labels
from fleetlens.functions.maps import map_or_empty
from fleetlens.functions.text import (
    extract_class_name,
    split_commas,
    is_non_empty,
    extract_module_name,
    concat_matching_names,
)

# Defaults that the submit command applies to omitted options.
OPTION_DEFAULTS = {
    "application_name": "spark-app",
    "memory_request": "1G",
    "cpu_request": "1",
}


def validate_submissions(submissions: DataFrame) -> DataFrame:
    """Fill in defaults, split the class path, and add ``errors`` and ``is_valid``.

    This is a row-level transform with no deduplication, so it is stateless in a streaming query.
    """
    classpath = col("classpath")
    error_conditions = {
        "missing_image": col("image").isNull(),
        "missing_namespace": ~is_non_empty(col("namespace")),
        "missing_classpath": classpath.isNull(),
        "bad_classpath": ~classpath.contains("."),
    }
    return submissions.withColumns(
        {
            **{
                name: coalesce(name, lit(value))
                for name, value in OPTION_DEFAULTS.items()
            },
            "module_path": extract_module_name(classpath),
            "class_name": extract_class_name(classpath),
            "errors": concat_matching_names(error_conditions),
        }
    ).withColumn("is_valid", col("errors") == "")


def _deduplicate_submissions(submissions: DataFrame) -> DataFrame:
    return submissions.dropDuplicates(["submission_id"])


def normalize_submissions(submissions: DataFrame) -> DataFrame:
    """Validate and deduplicate submissions, keeping both valid and invalid ones."""
    return _deduplicate_submissions(validate_submissions(submissions))


def valid_submissions(submissions: DataFrame) -> DataFrame:
    """Return the deduplicated submissions that pass validation."""
    return _deduplicate_submissions(
        validate_submissions(submissions).filter("is_valid")
    )


def rejected_submissions(submissions: DataFrame) -> DataFrame:
    """Return the deduplicated submissions that fail validation, with their ``errors``."""
    rejected = validate_submissions(submissions).filter("NOT is_valid")
    return _deduplicate_submissions(rejected.select(*submissions.columns, "errors"))


def _with_labels(requests: DataFrame) -> DataFrame:
    merged = labels.merge_labels(
        col("pod_name"), col("namespace"), lit(labels.DRIVER), col("user_labels")
    )
    labels_col = col("labels")
    return (
        requests.withColumn("labels", merged)
        .withColumn("hashed_text", labels.fingerprint_text(labels_col))
        .withColumn("fingerprint", labels.label_fingerprint(labels_col))
        .withColumn("labels", labels.with_fingerprint(labels_col, col("fingerprint")))
        .withColumn("selector", labels.selector_string(labels_col))
    )


def to_pod_requests(validated_submissions: DataFrame) -> DataFrame:
    """Map each submission that passed validation to its driver pod request, row by row.

    ``labels`` is the final label map, including the ``fingerprint``; ``selector`` is its string
    form. Neither is a safe key, since the fingerprint has only 32 bits and the selector is not
    escaped, so ``identity`` is a full digest of all the label inputs.
    """
    identity = labels.label_digest(
        col("user_labels"), col("namespace"), col("pod_name")
    )
    return (
        validated_submissions.filter("is_valid")
        .drop("module_path", "class_name", "errors", "is_valid")
        .withColumnRenamed("application_name", "pod_name")
        .withColumn("identity", identity)
        .transform(_with_labels)
        .drop("hashed_text")
    )


def build_requests(submissions: DataFrame) -> DataFrame:
    """Build one pod request per valid submission. Other operators take this as ``requests``."""
    return to_pod_requests(valid_submissions(submissions))


def distinct_identities(requests: DataFrame) -> DataFrame:
    """Return one row per identity, with its labels, request count and first submission ID.

    Jobs are resubmitted often and labels are expensive to compute, so they are computed after
    aggregation. Spark then prunes the per-request label expressions from the plan.
    """
    inputs = [
        any_value(name).alias(name) for name in ("namespace", "pod_name", "user_labels")
    ]
    stats = count("*").alias("request_count"), F.min("submission_id").alias(
        "first_submission_id"
    )
    return _with_labels(requests.groupBy("identity").agg(*inputs, *stats))


def role_labels(submissions: DataFrame) -> DataFrame:
    """Return each valid submission's driver and executor labels, with their ``origin``."""
    role, key = col("role"), col("label_key")
    user_labels = map_or_empty(when(role == labels.DRIVER, col("user_labels")))
    merged = labels.merge_labels(
        col("application_name"), col("namespace"), role, user_labels
    )
    origin = (
        when(~key.isin(*labels.SYSTEM_LABELS), "USER")
        .when(map_contains_key(user_labels, key), "OVERRIDE")
        .otherwise("SYSTEM")
    )
    return (
        valid_submissions(submissions)
        .withColumn("role", explode(lit(list(labels.ROLES))))
        .select("*", explode(merged).alias("label_key", "label_value"))
        .select(
            "submission_id", "role", "label_key", "label_value", origin.alias("origin")
        )
    )


def secret_bindings(submissions: DataFrame) -> DataFrame:
    """Return the secret names bound to each role. Executors inherit the driver's list unchanged."""
    secret_names = posexplode(split_commas(col("secrets_csv"))).alias(
        "pos", "secret_name"
    )
    return (
        submissions.filter(is_non_empty(col("secrets_csv")))
        .select("submission_id", "secrets_csv")
        .distinct()
        .withColumn("role", explode(lit(list(labels.ROLES))))
        .select("submission_id", "role", secret_names)
    )
