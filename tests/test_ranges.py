from random import Random

import pytest

from fleetlens.operators.ranges import count_events_in_periods
from tests.builders import at
from tests.comparing import to_sorted_rows


@pytest.mark.parametrize("few_periods", [0, 16, 1000])
def test_event_counts_match_range_join(spark, few_periods):
    rng = Random(9)
    timestamps = [at(25 * n) for n in range(-5, 40)]
    period_keys = ["crowded"] * 130 + ["few"] * 3 + ["one", "eventless"]
    periods = [
        (n, key, rng.choice(timestamps), rng.choice([*timestamps, None, None]))
        for n, key in enumerate(period_keys)
    ]
    event_keys = ["crowded", "crowded", "few", "one", "periodless"]
    events = [
        (n, rng.choice(event_keys), rng.choice(timestamps), rng.randrange(25))
        for n in range(300)
    ]
    expected = []
    for period_id, key, start, end in periods:
        matches = [
            e
            for e in events
            if e[1] == key and start <= e[2] and (not end or e[2] < end)
        ]
        if matches:
            _, _, event_times, members = zip(*matches)
            expected.append(
                (period_id, len(matches), len(set(members)), max(event_times))
            )
    counts_df = count_events_in_periods(
        spark.createDataFrame(
            periods, "id int, key string, start timestamp, end timestamp"
        ),
        spark.createDataFrame(events, "id int, key string, at timestamp, member int"),
        ["key"],
        few_periods,
    )
    assert (
        sorted(
            to_sorted_rows(counts_df, "id", "event_count", "member_count", "last_at")
        )
        == expected
    )
