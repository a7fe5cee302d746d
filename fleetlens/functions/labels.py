"""Column expressions for pod labels and the job identifiers derived from them."""

import uuid

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    concat_ws,
    lit,
    map_concat,
    map_entries,
    map_filter,
    sha1,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    to_json,
    transform,
    transform_values,
    unhex,
)

from fleetlens.functions.maps import map_or_empty, merge_layers, string_map

# Label keys that the launcher sets, and the values of the role label.
APPLICATION_LABEL = "application_name"
NAMESPACE_LABEL = "namespace"
ROLE_LABEL = "spark-role"
FINGERPRINT_LABEL = "deterministic_pod_id"
DRIVER = "driver"
EXECUTOR = "executor"

SYSTEM_LABELS = (APPLICATION_LABEL, NAMESPACE_LABEL, ROLE_LABEL)
ROLES = (DRIVER, EXECUTOR)
FINGERPRINT_DIGITS = 8


def format_nullable(value: Column) -> Column:
    """Replace null with the string ``None``, matching the launcher's formatting."""
    return coalesce(value, lit("None"))


def merge_labels(
    application_name: Column,
    namespace: Column,
    role: Column,
    user_labels: Column | None = None,
) -> Column:
    """Merge the three system labels with the user labels, which take precedence."""
    system_labels = string_map(
        dict(zip(SYSTEM_LABELS, (application_name, namespace, role)))
    )
    if user_labels is None:
        return system_labels
    merged = merge_layers(system_labels, map_or_empty(user_labels))
    return transform_values(merged, lambda _, value: format_nullable(value))


def sorted_labels(labels: Column) -> Column:
    """Return the entries sorted by key in code-point order. Unlike a map, this is comparable."""
    return sort_array(map_entries(labels))


def _format_labels(labels: Column, key_value_sep: str, pair_sep: str) -> Column:
    pairs = transform(
        sorted_labels(labels),
        lambda label: concat_ws(
            key_value_sep, label["key"], format_nullable(label["value"])
        ),
    )
    return concat_ws(pair_sep, pairs)


def selector_string(labels: Column) -> Column:
    """Format labels as unescaped ``key=value,key=value`` in key order; empty if there are none."""
    return _format_labels(labels, "=", ",")


def fingerprint_text(labels: Column) -> Column:
    """Return the fingerprint's hash input. It is ambiguous because pairs are not delimited."""
    return _format_labels(labels, "-", "")


def label_fingerprint(labels: Column) -> Column:
    """Return the leading hex digits of the labels' version-5 UUID in the DNS namespace.

    The UUID version bits come after this prefix, so a plain SHA-1 gives the same digits.
    """
    payload = concat(
        lit(uuid.NAMESPACE_DNS.bytes), fingerprint_text(labels).cast("binary")
    )
    return substring(sha1(payload), 1, FINGERPRINT_DIGITS)


def label_digest(labels: Column, *scope: Column) -> Column:
    """Return a 32-byte hash key that uniquely identifies the labels and ``scope`` strings."""
    canonical_json = to_json(struct(array(*scope), sorted_labels(labels)))
    # Make the key non-nullable so a join does not recompute it for an inferred null filter.
    return coalesce(unhex(sha2(canonical_json, 256)), lit(b""))


def without_fingerprint(labels: Column) -> Column:
    """Remove the fingerprint label."""
    return map_filter(labels, lambda key, _: key != FINGERPRINT_LABEL)


def with_fingerprint(labels: Column, fingerprint: Column) -> Column:
    """Add the fingerprint label, overwriting any user-supplied value."""
    return map_concat(
        without_fingerprint(labels), string_map({FINGERPRINT_LABEL: fingerprint})
    )


def unmatched_labels(selector: Column, pod_labels: Column) -> Column:
    """Return the selector entries that have no exact match in ``pod_labels``."""
    return map_filter(selector, lambda key, value: ~pod_labels[key].eqNullSafe(value))


def matches_selector(selector: Column, pod_labels: Column) -> Column:
    """Check whether ``pod_labels`` satisfies an equality selector; extra labels are allowed."""
    return size(unmatched_labels(selector, pod_labels)) == 0
