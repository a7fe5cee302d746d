"""Tests for the secret reports. All secret names are fictitious and have no values."""

from itertools import pairwise

from fleetlens.operators import secrets
from tests.builders import DAY, at, make_df, submission
from tests.comparing import to_sorted_rows


def create_secret_catalog_df(*lifetimes: tuple):
    rows = [
        {
            "secret_id": secret_id,
            "namespace": "prod",
            "secret_name": name,
            "created_at": at(created_s),
            "deleted_at": None if deleted_s is None else at(deleted_s),
        }
        for secret_id, (name, created_s, deleted_s) in enumerate(lifetimes)
    ]
    return make_df("secret_catalog", rows)


def test_secret_lifetime_includes_creation_time_and_excludes_deletion_time():
    rows = [
        submission(n, time, secrets_csv="db")
        for n, time in enumerate([9, 10, 40, 90, DAY])
    ]
    rows.append(submission(5, 10, secrets_csv="db, db,"))
    catalog_df = create_secret_catalog_df(
        ("db", 10, 90), ("db", 20, 30), ("db", DAY, None)
    )
    missing_df = secrets.missing_secrets(make_df("submissions", rows), catalog_df)
    assert to_sorted_rows(
        missing_df, "submission_id", "secret_name", "reason", "deleted_at"
    ) == [
        (0, "db", "NOT_YET_CREATED", None),
        (3, "db", "DELETED", at(90)),
        (5, " db", "UNKNOWN", None),
        (5, "", "UNKNOWN", None),
    ]


def test_usage_counts_each_overlapping_lifetime_and_flags_only_active_secrets_as_unused():
    rows = [
        submission(1, 10, secrets_csv="db,db"),
        submission(2, 90, secrets_csv="db", application_name=None),
        submission(3, 2 * DAY, secrets_csv="db"),
    ]
    catalog_df = create_secret_catalog_df(
        ("db", 10, 90),
        ("db", -5, None),
        ("db", -9, None),
        ("db", 20, 30),
        ("idle", 0, None),
    )
    usage_df = secrets.secret_usage(make_df("submissions", rows * 2), catalog_df)
    assert to_sorted_rows(usage_df.drop("namespace", "secret_name")) == [
        (0, 1, 1, at(10), False),
        (1, 3, 2, at(2 * DAY), False),
        (2, 3, 2, at(2 * DAY), False),
        (3, 0, 0, None, False),
        (4, 0, 0, None, True),
    ]


def test_sharing_groups_are_transitive_within_namespace():
    chained_rows = [
        submission(
            n, application_name=f"app-{n * 7 % 20:02}", secrets_csv=f"s{n},s{next_n}"
        )
        for n, next_n in pairwise(range(21))
    ]
    isolated_rows = [
        submission(
            30, application_name="elsewhere", namespace="test", secrets_csv="s1"
        ),
        submission(31, application_name="blank", secrets_csv=","),
        submission(32, application_name="blank too", secrets_csv=","),
    ]
    groups_df = secrets.sharing_groups(
        make_df("submissions", chained_rows + isolated_rows)
    )
    assert to_sorted_rows(groups_df, "group_name", "group_size", "group_secrets") == [
        *[("app-00", 20, 21)] * 20,
        ("blank too", 1, 0),
        ("blank", 1, 0),
        ("elsewhere", 1, 1),
    ]
