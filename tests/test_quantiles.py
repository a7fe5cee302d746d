from random import Random

from pyspark.sql.functions import lit

from fleetlens.functions.times import int_divide
from fleetlens.operators.quantiles import VALUES_PER_SLICE, values_at_ranks


def test_ranks_are_exact_across_slices_with_ties_nulls_and_negative_values(spark):
    rng, bound = Random(3), 5 * VALUES_PER_SLICE
    groups = {
        "wide": [rng.randint(-bound, bound) for _ in range(500)],
        "tied": [VALUES_PER_SLICE - 1] * 3 + [VALUES_PER_SLICE] * 4,
        None: [7, -bound, bound],
        "unmeasured": [],
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    result_df = values_at_ranks(
        spark.createDataFrame(rows, "key string, value long"),
        ["key"],
        "value",
        least=lambda count: lit(1),
        middle=lambda count: int_divide(count + 1, 2),
        greatest=lambda count: count,
    )
    expected = {
        (
            key,
            len(values),
            min(values),
            sorted(values)[(len(values) - 1) // 2],
            max(values),
        )
        for key, values in groups.items()
        if values
    }
    assert set(map(tuple, result_df.collect())) == expected | {
        ("unmeasured", 0, None, None, None)
    }
