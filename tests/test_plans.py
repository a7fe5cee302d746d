"""Tests for the physical plan properties that determine whether the jobs scale."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, md5, struct, when
from pyspark.sql.classic.dataframe import DataFrame

from fleetlens.operators.joins import skew_join
from fleetlens.operators.runs import run_outcomes
from fleetlens.plans.catalog import JOBS
from fleetlens.sources.fleet import Fleet


@pytest.fixture
def plans_of(spark, odd_dir, plan_of, monkeypatch):
    """Provide a function that runs a job and returns its write plans, then its result plan."""
    plans, original_write = [], DataFrame.write

    def capture_write_plan(df: DataFrame):
        plans.append(plan_of(df))
        return original_write.fget(df)

    def run_job(name: str) -> list[str]:
        monkeypatch.setattr(DataFrame, "write", property(capture_write_plan))
        result_df = JOBS[name](spark, odd_dir)
        return [*plans, plan_of(result_df)]

    return run_job


def test_run_outcomes_shuffle_once_and_read_messages_only_for_details(
    spark, odd_dir, plan_of
):
    runs_df = run_outcomes(Fleet(spark, odd_dir)["observations"])
    assert plan_of(runs_df).count("Exchange") == 1
    assert "message" in plan_of(runs_df.select("detail"))
    assert "message" not in plan_of(runs_df.select("namespace", "outcome", "elapsed_s"))


def test_package_version_usage_pushes_down_conf_key_filter_and_avoids_joins(plans_of):
    (plan,) = plans_of("package_version_usage")
    assert "EqualTo(conf_key,spark.jars.packages)" in plan and "Join" not in plan


@pytest.mark.parametrize(
    ("name", "pushed"),
    [("retry_outcomes", "EqualTo(verb,read)"), ("completion_snapshots", "In(phase")],
)
def test_filters_are_pushed_down(spark, odd_dir, plan_of, name, pushed):
    assert pushed in plan_of(JOBS[name](spark, odd_dir)).partition("PushedFilters")[2]


@pytest.mark.parametrize(
    "name",
    [
        "match_selectors",
        "lookup_unique",
        "overlapping_runs",
        "peak_concurrent_runs",
        "changes_since_last_success",
        "missing_secret_refs",
        "secret_usage",
        "config_drift",
        "contested_settings",
        "api_outage_windows",
        "unknown_option_suggestions",
        "execute_submissions",
        "placement_failures",
        "run_time_breakdown",
        "failure_cause_clusters",
    ],
)
def test_plans_avoid_nested_loop_joins_single_partitions_and_python_udfs(
    plans_of, name
):
    for plan in plans_of(name):
        assert not re.search(
            "CartesianProduct|NestedLoop|SinglePartition|EvalPython", plan
        )


@pytest.mark.parametrize(
    ("name", "in_one_plan", "in_all"),
    [
        ("execute_submissions", 14, 28),
        ("sync_pod_inventory", 9, 28),
        ("secret_usage", 7, 7),
    ],
)
def test_shuffle_counts_stay_within_limits(plans_of, name, in_one_plan, in_all):
    exchanges = [plan.count("Exchange") for plan in plans_of(name)]
    assert max(exchanges) <= in_one_plan and sum(exchanges) <= in_all, exchanges


@pytest.mark.parametrize(
    "name",
    [
        "archive_observations",
        "backfill_late_observations",
        "object_store_commit",
        "store_attempts",
    ],
)
def test_log_writes_shuffle_once(plans_of, name):
    assert {plan.count("Exchange") for plan in plans_of(name)[:-1]} == {1}


def test_reconcile_builds_requests_once_and_bloom_filters_submissions(plans_of):
    plans = plans_of("reconcile_requests")
    submission_plans = [plan for plan in plans if "submissions.parquet" in plan]
    assert ["might_contain" in plan for plan in submission_plans] == [False, True]
    assert submission_plans[1].partition("might_contain")[0].count("Exchange") == 1
    (decision_plan,) = (plan for plan in plans if "creator#" in plan)
    assert not re.search(r"\blabels#", decision_plan)


def test_argument_binding_shuffles_supplied_values_once(plans_of):
    plans = plans_of("launch_entry_points")
    (binding_plan,) = (plan for plan in plans if "supplied_args.parquet" in plan)
    assert not re.search(
        r"hashpartitioning\(submission_id#\w+, option|ObjectHash", binding_plan
    )
    assert not any(
        "Exchange" in plan for plan in plans[plans.index(binding_plan) + 1 :]
    )


def test_default_session_does_not_broadcast_based_on_size_estimates(
    spark, odd_dir, plan_of
):
    assert "Broadcast" not in plan_of(
        JOBS["lookup_unique"](spark.newSession(), odd_dir)
    )


def test_user_broadcast_threshold_is_preserved(spark, odd_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "1k")
    JOBS["lookup_unique"](session, odd_dir)
    assert session.conf.get("spark.sql.autoBroadcastJoinThreshold") == "1k"
    assert (
        session.conf.get("spark.sql.adaptive.autoBroadcastJoinThreshold", None) is None
    )


def test_matching_computes_each_fingerprint_once(spark, odd_dir, plan_of):
    assert plan_of(JOBS["lookup_unique"](spark, odd_dir)).count("sha1(") == 1


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_splits_hot_key_between_aggregations_on_join_key(
    spark, configure, plan_of, how
):
    configure(
        {
            "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        }
    )
    join_key = when(col("id") % 3 == 0, 0).otherwise(col("id")).alias("key")
    df = spark.range(60_000, numPartitions=8).select(
        join_key, md5(F.hex("id")).alias("load")
    )
    lookup_df = df.groupBy("key").count().filter("count > 0")
    joined_df = skew_join(df, lookup_df, ["key"], how)
    result_df = joined_df.groupBy("key").agg(F.max(struct(*joined_df.columns)))
    result_df.collect()
    assert "skew=true" in plan_of(result_df)
