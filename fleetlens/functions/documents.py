"""Build nested documents as columns and serialize them to and from YAML."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    concat,
    format_string,
    from_json,
    lit,
    regexp_extract_all,
    replace,
    struct,
    substr,
    to_json,
)

YAML_DOCUMENT_START = "--- "

# Characters that JSON leaves unescaped but YAML forbids or treats as line breaks.
_YAML_UNSAFE_CHARS = r"[\x7F-\x9F\u2028\u2029\uFEFF\uFFFE\uFFFF]"


def document(template) -> Column:
    """Recursively convert dicts to structs and lists to arrays; leaves are literals or columns."""
    if isinstance(template, dict):
        return struct(
            *(document(value).alias(name) for name, value in template.items())
        )
    if isinstance(template, list):
        return array(*map(document, template))
    return lit(template)


def to_yaml_line(value: Column) -> Column:
    """Serialize a struct as a one-line YAML document in JSON syntax, for use in a YAML stream."""
    json_text = to_json(value, {"ignoreNullFields": "true"})

    def escape(acc: Column, char: Column) -> Column:
        return replace(acc, char, format_string(r"\u%04x", F.ascii(char)))

    unsafe_chars = array_distinct(
        regexp_extract_all(json_text, lit(_YAML_UNSAFE_CHARS), 0)
    )
    return concat(lit(YAML_DOCUMENT_START), aggregate(unsafe_chars, json_text, escape))


def from_yaml_line(line: Column, schema) -> Column:
    """Parse a line written by ``to_yaml_line`` back into a struct."""
    json_text = substr(line, lit(len(YAML_DOCUMENT_START) + 1))
    return from_json(json_text, schema, {"mode": "FAILFAST"})
