import uuid

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from fleetlens.functions import labels
from fleetlens.operators import identities, submissions
from tests.builders import make_df, pod, submission
from tests.comparing import to_sorted_rows
from tests.odd_fleet import build_driver_labels


def evaluate_on_labels(spark, column_fn, label_sets: list[dict | None]) -> list:
    df = spark.createDataFrame(
        [(label_set,) for label_set in label_sets], "m map<string,string>"
    )
    return [value for (value,) in df.select(column_fn(col("m"))).collect()]


def create_requests_df(*rows: dict):
    return submissions.build_requests(make_df("submissions", list(rows)))


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.dictionaries(st.text(max_size=3), st.text(max_size=3), max_size=4),
        min_size=20,
    )
)
def test_fingerprint_matches_uuid5_prefix(spark, label_sets):
    hash_inputs = [
        "".join(map("-".join, sorted(label_set.items()))) for label_set in label_sets
    ]
    expected = [uuid.uuid5(uuid.NAMESPACE_DNS, text).hex[:8] for text in hash_inputs]
    assert evaluate_on_labels(spark, labels.label_fingerprint, label_sets) == expected


def test_selector_sorts_keys_rather_than_rendered_pairs(spark):
    label_sets = [{"a-b": "c", "a": "z"}, {"a": None}, {}, None]
    assert evaluate_on_labels(spark, labels.selector_string, label_sets) == [
        "a=z,a-b=c",
        "a=None",
        "",
        "",
    ]


def test_digest_distinguishes_labels_with_colliding_selectors_or_fingerprints(spark):
    label_sets = [
        {"a": "b", "c": "d"},
        {"c": "d", "a": "b"},
        {"a": "bc-d"},
        {"a": "b,c=d"},
    ]
    digests = evaluate_on_labels(
        spark, lambda m: F.hex(labels.label_digest(m, lit("prod"))), label_sets
    )
    assert digests[0] == digests[1]
    assert len(set(digests)) == 3


def test_fingerprint_depends_only_on_labels():
    requests_df = create_requests_df(
        submission(1),
        submission(2, image="other", memory_request="9G", secrets_csv="db"),
        submission(3, user_labels={"team": "data"}),
        submission(4, user_labels={"spark-role": "custom"}),
    )
    assert to_sorted_rows(requests_df, "submission_id", "fingerprint") == [
        (1, "87ec48c1"),
        (2, "87ec48c1"),
        (3, "c8700f9e"),
        (4, "8f792e60"),
    ]


def test_user_labels_override_system_labels_but_not_pod_key_or_fingerprint():
    user_labels = {
        "namespace": "legacy",
        "application_name": None,
        "deterministic_pod_id": "mine",
    }
    request = create_requests_df(submission(1, user_labels=user_labels)).first()
    assert (request.namespace, request.pod_name) == ("prod", "etl")
    assert request.labels == build_driver_labels("etl", "prod", user_labels)
    assert request.labels["deterministic_pod_id"] != "mine"


def test_distinguishes_serialization_collisions_from_hash_collisions():
    first_value_by_fingerprint, label_value = {}, 0
    while True:
        fingerprint = build_driver_labels("etl", "prod", {"n": label_value})[
            "deterministic_pod_id"
        ]
        if (
            first_value_by_fingerprint.setdefault(fingerprint, label_value)
            != label_value
        ):
            break
        label_value += 1
    requests_df = create_requests_df(
        submission(1, user_labels={"u": "b", "v": "d"}),
        submission(2, user_labels={"v": "d", "u": "b"}),
        submission(3, user_labels={"u": "bv-d"}),
        submission(4, user_labels={"n": str(first_value_by_fingerprint[fingerprint])}),
        submission(5, user_labels={"n": str(label_value)}),
        submission(6),
    )
    collisions_df = identities.fingerprint_collisions(requests_df)
    assert to_sorted_rows(
        collisions_df, "first_submission_id", "selector_count", "request_count", "cause"
    ) == [
        (1, 2, 3, "SAME_TEXT"),
        (4, 2, 2, "HASH"),
    ]


def test_manually_added_label_invalidates_pod_fingerprint():
    original_labels = build_driver_labels("etl", "prod", None)
    pods = [
        pod(1, "etl", original_labels),
        pod(2, "edited", original_labels | {"debug": "1"}),
        pod(3, "other"),
    ]
    result_df = identities.verify_fingerprints(
        make_df("pods", pods), create_requests_df()
    )
    assert to_sorted_rows(result_df, "pod_id", "status") == [
        (1, "INTACT"),
        (2, "EDITED"),
    ]
