"""Parse pod documents from the cluster's watch feed and apply them to an inventory.

An inventory row has ``namespace``, ``pod_name``, ``POD_STATE_COLUMNS``, the ``last_change_id``
applied and ``removed``. Deleted pods are kept as tombstones so an older change cannot restore them.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    from_json,
    get,
    isnotnull,
    isnull,
    lit,
    max_by,
    size,
    struct,
    when,
    xxhash64,
)

from fleetlens.functions.text import is_non_empty
from fleetlens.operators.keys import POD_KEY, get_latest_pods
from fleetlens.sources.schemas import POD_DOCUMENT_SCHEMA

DELETED = "DELETED"
POD_CHANGE_TYPES = ("ADDED", "MODIFIED", DELETED)
OK = "OK"
SKIPPED = "SKIPPED"
MALFORMED = "MALFORMED"
NO_KEY = "NO_KEY"
POD_STATE_COLUMNS = ["created_at", "phase", "image", "labels"]

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}


def _parse_pod_document(changes: DataFrame) -> DataFrame:
    """Add ``pod``, which is null unless the document is exactly one valid JSON object.

    ``from_json`` ignores anything after the first value, so the document is parsed in an array
    between two sentinels. They are named after the document's hash, which the document itself
    cannot contain. Both keep their positions only if there is no trailing or unclosed content.
    """
    digest = col("digest")
    items = col("parsed.items")
    sentinel = concat(lit('{"metadata":{"name":"'), digest, lit('"}}'))
    items_json = concat(sentinel, lit(","), "document", lit(","), sentinel)
    wrapped_json = concat(lit('{"items":['), items_json, lit("]}"))
    parsed = from_json(
        wrapped_json,
        f"items array<{POD_DOCUMENT_SCHEMA}>, broken string",
        _STRICT_JSON_OPTIONS,
    )
    has_start_sentinel, has_end_sentinel = (
        get(items, index)["metadata"]["name"] == digest for index in (0, 2)
    )
    return (
        changes.withColumn("digest", F.hex(xxhash64("document")))
        .withColumn("parsed", parsed)
        .withColumn(
            "pod",
            when(
                isnull("parsed.broken") & has_start_sentinel & has_end_sentinel,
                get(items, 1),
            ),
        )
    )


def parse_changes(changes: DataFrame) -> DataFrame:
    """Parse each change into a ``status``, plus typed columns if OK or the raw text if invalid.

    This is a row-level transformation with no deduplication, so it is stateless in a stream.
    """
    metadata = col("pod.metadata")
    status = (
        when(~col("change_type").isin(*POD_CHANGE_TYPES), SKIPPED)
        .when(isnull("pod"), MALFORMED)
        .when(is_non_empty(metadata["namespace"]) & is_non_empty(metadata["name"]), OK)
        .otherwise(NO_KEY)
    )
    exit_codes = coalesce(
        "pod.status.containerStatuses.state.terminated.exitCode", array()
    )
    fields = {
        "namespace": metadata["namespace"],
        "pod_name": metadata["name"],
        "created_at": metadata["creationTimestamp"].try_cast("timestamp"),
        "phase": col("pod.status.phase"),
        "image": get("pod.spec.containers", 0)["image"],
        "labels": metadata["labels"],
        "failed_containers": size(F.filter(exit_codes, lambda code: code != 0)),
    }
    is_valid = col("status") == OK
    is_invalid = col("status").isin(MALFORMED, NO_KEY)
    return (
        _parse_pod_document(changes)
        .withColumn("status", status)
        .select(
            "change_id",
            "change_type",
            "status",
            *(when(is_valid, value).alias(name) for name, value in fields.items()),
            when(is_invalid, col("document")).alias("document"),
        )
    )


def invalid_changes(parsed: DataFrame) -> DataFrame:
    """Return the pod changes that are malformed or missing a key, with their raw text."""
    invalid = parsed.filter(col("status").isin(MALFORMED, NO_KEY))
    return invalid.select("change_id", "change_type", "status", "document").distinct()


def skipped_changes(changes: DataFrame) -> DataFrame:
    """Return the feed's bookmark and error events, identified without parsing their documents."""
    skipped = changes.filter(~col("change_type").isin(*POD_CHANGE_TYPES))
    return skipped.select("change_id", lit(SKIPPED).alias("status")).distinct()


def inventory_from_listing(pods: DataFrame) -> DataFrame:
    """Build the initial inventory from a pod listing, with no changes applied."""
    defaults = {"last_change_id": lit(None).cast("long"), "removed": lit(False)}
    return (
        get_latest_pods(pods).select(*POD_KEY, *POD_STATE_COLUMNS).withColumns(defaults)
    )


def inventory_updates(parsed: DataFrame, inventory: DataFrame) -> DataFrame:
    """Return the rows to upsert: each pod's latest valid change, if newer than the stored row."""
    change_id = col("change_id")
    is_removed = col("change_type") == DELETED
    state = struct(
        *POD_STATE_COLUMNS,
        change_id.alias("last_change_id"),
        is_removed.alias("removed"),
    )
    stored = inventory.select(*POD_KEY, col("last_change_id").alias("applied")).dropna()
    return (
        parsed.filter(col("status") == OK)
        .groupBy(*POD_KEY)
        .agg(max_by(state, change_id).alias("state"))
        .select(*POD_KEY, "state.*")
        .join(stored, POD_KEY, "left")
        .filter("applied IS NULL OR applied < last_change_id")
        .drop("applied")
    )


def _signed_pod_counts(inventory: DataFrame, sign: int) -> DataFrame:
    changed = isnotnull("last_change_id").cast("long")
    return inventory.filter("NOT removed").select(
        "namespace",
        "phase",
        lit(sign).alias("pod_count"),
        (sign * changed).alias("changed_pods"),
    )


def _sum_pod_counts(counts: DataFrame) -> DataFrame:
    sums = [F.sum(name).alias(name) for name in ("pod_count", "changed_pods")]
    return counts.groupBy("namespace", "phase").agg(*sums).filter(col("pod_count") > 0)


def count_pods_by_phase(inventory: DataFrame) -> DataFrame:
    """Count pods per namespace and phase, and how many of them have had a change applied."""
    return _sum_pod_counts(_signed_pod_counts(inventory, 1))


def update_pod_counts(
    counts: DataFrame, inventory: DataFrame, updates: DataFrame
) -> DataFrame:
    """Update counts incrementally: retract each updated pod's old state and add its new one."""
    retractions = _signed_pod_counts(inventory.join(updates, POD_KEY, "left_semi"), -1)
    return _sum_pod_counts(
        counts.unionByName(retractions).unionByName(_signed_pod_counts(updates, 1))
    )
