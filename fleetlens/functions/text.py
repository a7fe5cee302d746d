"""String helpers for options, messages and class names."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    concat_ws,
    length,
    lit,
    regexp_replace,
    sha2,
    split,
    substring,
    substring_index,
    when,
)

# All characters that Python's str.strip removes; U+3000 is the highest such code point.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))


def is_non_empty(text: Column) -> Column:
    """Check whether the text is neither null nor empty. The result is never null."""
    return text.isNotNull() & (text != "")


def string_or_empty(text: Column) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def stripped(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace; null becomes an empty string."""
    return btrim(string_or_empty(text), lit(WHITE_SPACE))


def split_commas(text: Column) -> Column:
    """Split on commas without trimming or deduplicating; null or empty text gives ``[]``."""
    return when(text != "", split(text, ",")).otherwise(array())


def extract_module_name(dotted_name: Column) -> Column:
    """Return the part before the last dot, or null if there is no dot."""
    module_length = length(dotted_name) - length(extract_class_name(dotted_name)) - 1
    return substring(dotted_name, lit(1), module_length)


def extract_class_name(dotted_name: Column) -> Column:
    """Return the part after the last dot, or null if there is no dot."""
    return when(dotted_name.contains("."), substring_index(dotted_name, ".", -1))


def message_pattern(message: Column) -> Column:
    """Return a message's first line with numbers masked, so recurring errors group together."""
    return regexp_replace(substring_index(stripped(message), "\n", 1), "[0-9]+", "#")


def concat_matching_names(conditions: dict[str, Column]) -> Column:
    """Join the names whose condition is true with commas, preserving order."""
    return concat_ws(
        ",", *(when(condition, name) for name, condition in conditions.items())
    )


def safe_folder_name(text: Column) -> Column:
    """Return the text if it is a safe directory name on any filesystem, else its SHA-256 digest."""
    is_safe = text.rlike(r"\A[a-z0-9][a-z0-9.-]{0,62}\z")
    return when(is_safe, text).otherwise(sha2(text, 256))
