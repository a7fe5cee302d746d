from fleetlens.operators import api_calls
from tests.builders import at, attempt, make_df
from tests.comparing import to_sorted_rows

ATTEMPT_OUTCOMES = {
    1: [True, False],
    2: [False, False, True],
    3: [False, False, False, True],
    4: [False],
}


def create_attempts_df():
    rows = [
        attempt(
            call_id, attempt_number, ok, error=None if ok else f"error {attempt_number}"
        )
        for call_id, outcomes in ATTEMPT_OUTCOMES.items()
        for attempt_number, ok in enumerate(outcomes, 1)
    ]
    return make_df("attempts", rows * 2)


def test_defaults_to_three_attempts_with_exponential_backoff():
    assert to_sorted_rows(api_calls.retry_outcomes(create_attempts_df())) == [
        (1, "OK", 1, 0, None),
        (2, "OK", 3, 3, None),
        (3, "EXHAUSTED", 3, 3, "error 3"),
        (4, "INCOMPLETE", 1, 0, "error 1"),
    ]


def test_max_attempts_is_configurable():
    assert (3, "OK", 4, 7, None) in to_sorted_rows(
        api_calls.retry_outcomes(create_attempts_df(), max_attempts=4)
    )


def test_p95_latency_uses_nearest_rank():
    rows = [
        attempt(100 * size + n, 1, True, verb=f"of {size}", latency_ms=n)
        for size in (1, 20, 21)
        for n in range(1, size + 1)
    ]
    health_df = api_calls.hourly_health(
        make_df("attempts", [*rows, attempt(0, 1, False)])
    )
    assert to_sorted_rows(health_df, "verb", "p95_latency_ms") == [
        ("of 1", 1),
        ("of 20", 19),
        ("of 21", 20),
        ("read", None),
    ]


def test_outage_spans_midnight_but_excludes_half_successful_and_low_volume_buckets():
    counts_by_bucket = {-300: (5, 0), 0: (3, 2), 300: (3, 3), 600: (5, 0), 900: (4, 0)}
    rows = [
        attempt(start + n, 1, n >= failures, start, submission_id=n)
        for start, (failures, successes) in counts_by_bucket.items()
        for n in range(failures + successes)
    ]
    assert to_sorted_rows(api_calls.outage_windows(make_df("attempts", rows * 2))) == [
        (at(-300), at(300), 10, 8, 5),
        (at(600), at(900), 5, 5, 5),
    ]
