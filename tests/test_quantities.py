import math
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from fleetlens.functions.quantities import parse_quantity, parse_quantity_bytes

NUMBERS = [
    "0",
    "1",
    "007",
    "1.1",
    "0.3",
    "1.000000000000000000000000000000000000000001",
    "9" * 25,
]
SUFFIX_MULTIPLIERS = {
    "": 1,
    "m": Fraction(1, 1000),
    "k": 10**3,
    "G": 10**9,
    "Ki": 2**10,
    "Ti": 2**40,
}
SUFFIX_MULTIPLIERS |= {"e0": 1, "e09": 10**9, "e99": 10**99}
INVALID_QUANTITIES = [
    "",
    "4g",
    "1K",
    "1ki",
    " 1",
    "1\n",
    ".5",
    "1.",
    "-1",
    "1e100",
    "1GiB",
    "٣",
    None,
]


def parse(spark, quantities) -> dict:
    df = spark.createDataFrame([(text,) for text in quantities], "text string")
    col = F.col("text")
    return {
        r[0]: r[1:]
        for r in df.select(
            col, parse_quantity(col), parse_quantity_bytes(col)
        ).collect()
    }


def test_parsed_quantities_match_exact_arithmetic(spark):
    exact_values = {
        n + unit: Fraction(n) * factor
        for n in NUMBERS
        for unit, factor in SUFFIX_MULTIPLIERS.items()
    }
    assert parse(spark, exact_values) == {
        text: (pytest.approx(float(value)), math.ceil(value) if value < 2**63 else None)
        for text, value in exact_values.items()
    }


def test_invalid_quantities_parse_to_null(spark):
    assert parse(spark, INVALID_QUANTITIES) == dict.fromkeys(
        INVALID_QUANTITIES, (None, None)
    )
