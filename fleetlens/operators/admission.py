"""Find the pod request fields that the Kubernetes API would reject.

The submit command forwards names, labels and secrets without validating them, so such a request
passes submission but fails when its pod is created.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    explode,
    inline,
    lit,
    map_keys,
    map_values,
    size,
    sort_array,
    struct,
)

from fleetlens.functions.text import split_commas

# Kubernetes syntax of object names (RFC 1123), labels and non-negative quantities.
_DNS_LABEL_PATTERN = "[a-z0-9](?:[a-z0-9-]*[a-z0-9])?"
_DNS_SUBDOMAIN_PATTERN = (
    rf"(?![^/]{{254}}){_DNS_LABEL_PATTERN}(?:\.{_DNS_LABEL_PATTERN})*"
)
_LABEL_NAME_PATTERN = "[A-Za-z0-9](?:[A-Za-z0-9_.-]{0,61}[A-Za-z0-9])?"
_QUANTITY_PATTERN = r"\+?(?:\d+(?:\.\d*)?|\.\d+)(?:[numkMGTPE]|[KMGTPE]i|[eE][+-]?\d+)?"
FIELD_PATTERNS = {
    "namespace": f"(?!.{{64}}){_DNS_LABEL_PATTERN}",
    "pod_name": _DNS_SUBDOMAIN_PATTERN,
    "memory_request": _QUANTITY_PATTERN,
    "cpu_request": _QUANTITY_PATTERN,
    "secret_name": _DNS_SUBDOMAIN_PATTERN,
    "label_key": f"(?:{_DNS_SUBDOMAIN_PATTERN}/)?{_LABEL_NAME_PATTERN}",
    "label_value": f"(?:{_LABEL_NAME_PATTERN})?",
}


def _invalid_values(field: str, values: Column) -> Column:
    pattern = rf"\A{FIELD_PATTERNS[field]}\z"
    invalid = array_distinct(F.filter(values, lambda value: ~value.rlike(pattern)))
    return struct(lit(field).alias("field"), invalid.alias("values"))


def _validate_fields() -> Column:
    """Build an array with one struct per request field, holding its invalid ``values``."""
    scalar_fields = ("namespace", "pod_name", "memory_request", "cpu_request")
    fields = {name: array(name) for name in scalar_fields} | {
        "secret_name": split_commas(col("secrets_csv")),
        "label_key": map_keys("labels"),
        "label_value": map_values("labels"),
    }
    return array(*(_invalid_values(field, values) for field, values in fields.items()))


def invalid_field_names() -> Column:
    """Return the sorted names of a request's fields that have an invalid value."""
    invalid = F.filter(_validate_fields(), lambda result: size(result["values"]) > 0)
    return sort_array(invalid["field"])


def admission_errors(requests: DataFrame) -> DataFrame:
    """Return one row per request, ``field`` and ``value`` that violates the field's syntax."""
    by_field = requests.select("submission_id", inline(_validate_fields()))
    return by_field.select("submission_id", "field", explode("values").alias("value"))
