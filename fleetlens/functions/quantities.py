"""Parse Kubernetes resource quantities such as ``500m``, ``1.5Gi`` and ``2e9``."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    concat,
    length,
    lit,
    map_from_arrays,
    regexp_extract,
    regexp_extract_all,
    reverse,
    rpad,
    substr,
    substring,
    try_add,
    try_multiply,
    when,
)

from fleetlens.functions.times import int_divide

# Decimal suffixes map to base-10 exponents, binary suffixes to multipliers.
DECIMAL_SUFFIXES = {"m": -3, "k": 3, "M": 6, "G": 9, "T": 12}
BINARY_SUFFIXES = {"Ki": 2**10, "Mi": 2**20, "Gi": 2**30, "Ti": 2**40}

_SUFFIX = "|".join([*BINARY_SUFFIXES, *DECIMAL_SUFFIXES, "e[0-9]{1,2}"])
_QUANTITY_PATTERN = rf"\A([0-9]+)(?:\.([0-9]+))?({_SUFFIX})?\z"


def is_quantity(text: Column) -> Column:
    """Check whether the text is a number with an optional suffix; case and whitespace matter."""
    return text.rlike(_QUANTITY_PATTERN)


def _parts(text: Column) -> tuple[Column, Column, Column, Column]:
    """Split a quantity into integer digits, fraction digits, exponent and binary multiplier."""
    integer, fraction, suffix = (
        regexp_extract(text, _QUANTITY_PATTERN, group) for group in (1, 2, 3)
    )

    def lookup_suffix(mapping: dict[str, int]) -> Column:
        return map_from_arrays(lit(list(mapping)), lit(list(mapping.values())))[suffix]

    explicit_exponent = substring(suffix, 2, 2).try_cast("int")
    exponent = coalesce(lookup_suffix(DECIMAL_SUFFIXES), explicit_exponent, lit(0))
    return integer, fraction, exponent, coalesce(lookup_suffix(BINARY_SUFFIXES), lit(1))


def parse_quantity(text: Column) -> Column:
    """Parse a quantity as a double; null if it is malformed."""
    integer, fraction, exponent, multiplier = _parts(text)
    scientific = concat(integer, lit("."), fraction, lit("e"), exponent.cast("string"))
    return when(is_quantity(text), scientific.try_cast("double") * multiplier)


def parse_quantity_bytes(text: Column) -> Column:
    """Parse a quantity as bytes, rounded up; null if it is malformed or overflows a long.

    Floating point would round ``1.1G`` up by one byte too many, so this uses exact arithmetic: it
    shifts the decimal point, then applies long multiplication to the fraction, right to left.
    """
    integer, fraction, exponent, multiplier = _parts(text)
    padding = "0" * -min(DECIMAL_SUFFIXES.values())
    digits = concat(lit(padding), integer, fraction)
    point_pos = len(padding) + length(integer) + exponent
    integer_bytes = try_multiply(
        rpad(digits, point_pos, "0").try_cast("long"), multiplier
    )
    fraction_bytes = aggregate(
        reverse(regexp_extract_all(substr(digits, point_pos + 1), lit("[0-9]"), 0)),
        lit(0).cast("long"),
        lambda carry, digit: int_divide(
            digit.cast("long") * multiplier + carry + 9, 10
        ),
    )
    return when(is_quantity(text), try_add(integer_bytes, fraction_bytes))
