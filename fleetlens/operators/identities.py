"""Uniqueness, integrity and cardinality checks for job labels and fingerprints."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnull,
    lit,
    map_contains_key,
    map_from_entries,
    sequence,
    when,
    xxhash64,
)

from fleetlens.functions import labels
from fleetlens.functions.maps import map_or_empty
from fleetlens.functions.times import utc_day
from fleetlens.operators.joins import skew_join
from fleetlens.operators.submissions import distinct_identities

# 2^14 registers give a standard error below one percent in at most 16 KiB.
SKETCH_BITS = 14


def _distinct_sketch(*columns: str) -> Column:
    """Build an HLL sketch of the column combinations, hashing first so empty strings count."""
    return hll_sketch_agg(xxhash64(*columns), SKETCH_BITS)


def fingerprint_collisions(requests: DataFrame) -> DataFrame:
    """Find fingerprints shared by multiple selectors.

    ``cause`` distinguishes identical hash inputs from true hash collisions.
    """
    same_hash_input = F.min("hashed_text") == F.max("hashed_text")
    return (
        distinct_identities(requests)
        .groupBy("fingerprint")
        .agg(
            count_distinct("selector").alias("selector_count"),
            F.sum("request_count").alias("request_count"),
            count_distinct("namespace").alias("namespace_count"),
            F.min("first_submission_id").alias("first_submission_id"),
            when(same_hash_input, "SAME_TEXT").otherwise("HASH").alias("cause"),
        )
        .filter(col("selector_count") > 1)
    )


def verify_fingerprints(pods: DataFrame, requests: DataFrame) -> DataFrame:
    """Classify each driver pod's labels as ``INTACT``, ``EDITED`` or ``FINGERPRINT_REMOVED``.

    A driver is any pod with the driver role or a fingerprint. It is intact if its other labels hash
    to the stored fingerprint, or if its labels exactly match a request's. The second check is
    needed because a user-supplied fingerprint is included in the hash and then overwritten, so it
    cannot be recovered from the pod.
    """
    pod_labels = col("labels")
    stored_fingerprint = pod_labels[labels.FINGERPRINT_LABEL]
    digest = labels.label_digest(pod_labels).alias("digest")
    drivers = pods.filter(
        stored_fingerprint.isNotNull()
        | (pod_labels[labels.ROLE_LABEL] == labels.DRIVER)
    ).select(
        "pod_id",
        "namespace",
        "pod_name",
        stored_fingerprint.alias("stored_fingerprint"),
        labels.label_fingerprint(labels.without_fingerprint(pod_labels)).alias(
            "fingerprint"
        ),
        digest,
    )
    overwritten = requests.filter(
        map_contains_key("user_labels", labels.FINGERPRINT_LABEL)
    )
    request_digests = distinct_identities(overwritten).select(
        digest, lit(True).alias("requested")
    )
    status = (
        when(isnull("stored_fingerprint"), "FINGERPRINT_REMOVED")
        .when(
            (col("stored_fingerprint") == col("fingerprint")) | col("requested"),
            "INTACT",
        )
        .otherwise("EDITED")
    )
    joined = skew_join(drivers, request_digests.distinct(), ["digest"], "left")
    return joined.select(*drivers.drop("digest").columns, status.alias("status"))


def label_sets(pods: DataFrame) -> DataFrame:
    """Count pods per namespace and distinct label set, formatted as a ``selector`` string.

    Selectors are not escaped, so different label sets can produce the same string. They are still
    returned as separate rows.
    """
    entries = labels.sorted_labels(map_or_empty(col("labels"))).alias("entries")
    agg_exprs = count("*").alias("pod_count"), F.min("pod_id").alias("first_pod_id")
    selector = labels.selector_string(map_from_entries("entries")).alias("selector")
    pod_counts = pods.groupBy("namespace", entries).agg(*agg_exprs)
    return pod_counts.select("namespace", selector, "pod_count", "first_pod_id")


def label_cardinality(requests: DataFrame) -> DataFrame:
    """Count requests and estimate distinct values and applications per label key."""
    return (
        distinct_identities(requests)
        .select("*", explode("labels").alias("label_key", "value"))
        .groupBy("label_key")
        .agg(
            F.sum("request_count").alias("request_count"),
            hll_sketch_estimate(_distinct_sketch("value")).alias("approx_values"),
            hll_sketch_estimate(_distinct_sketch("namespace", "pod_name")).alias(
                "approx_applications"
            ),
        )
    )


def daily_identity_sketches(requests: DataFrame) -> DataFrame:
    """Compute a request count and a mergeable, bounded-size HLL sketch of identities per day."""
    return requests.groupBy(utc_day("submitted_at").alias("day")).agg(
        count("*").alias("request_count"),
        _distinct_sketch("namespace", "selector").alias("sketch"),
    )


def rolling_distinct_identities(
    sketches: DataFrame, window_days: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Estimate distinct identities over rolling windows ending on each day that has requests."""
    age = col("age")
    estimates = [
        hll_sketch_estimate(hll_union_agg(when(age < days, col("sketch")))).alias(
            f"identities_{days}d"
        )
        for days in window_days
    ]
    return (
        sketches.withColumn("age", explode(sequence(lit(0), lit(max(window_days) - 1))))
        .groupBy(date_add("day", age).alias("day"))
        .agg(
            F.max(when(age == 0, col("request_count"))).alias("request_count"),
            *estimates,
        )
        .filter(col("request_count").isNotNull())
    )
