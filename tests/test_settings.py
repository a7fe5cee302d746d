import pytest
from pyspark.sql.functions import col

from fleetlens.operators import setting_reports, settings
from fleetlens.sources.fleet import Fleet
from tests.builders import make_df, session
from tests.comparing import to_sorted_rows

PARALLELISM_KEY = "spark.default.parallelism"


def create_layered_sessions_df(*sessions: dict):
    defaults_df = make_df(
        "conf_defaults", [{"conf_key": PARALLELISM_KEY, "conf_value": "4"}]
    )
    return settings.build_layered_config(
        make_df("spark_sessions", list(sessions)), defaults_df
    )


def test_highest_layer_takes_precedence_even_if_null_but_empty_package_list_is_ignored():
    user_conf = {settings.PACKAGES_KEY: "g:user:1", PARALLELISM_KEY: None}
    sessions_df = create_layered_sessions_df(
        session(1, extra_conf=user_conf, jars_packages=""),
        session(2, extra_conf=user_conf, jars_packages="g:a:2"),
    )
    effective = {
        row[:2]: row[2:]
        for row in to_sorted_rows(settings.effective_settings(sessions_df))
    }
    assert effective[1, settings.PACKAGES_KEY] == ("g:user:1", 2)
    assert effective[2, settings.PACKAGES_KEY] == ("g:a:2", 3)
    assert effective[1, PARALLELISM_KEY] == (None, 2)
    assert effective[1, settings.MASTER_KEY] == ("k8s://https://None:None", 0)


def test_row_based_and_map_based_config_resolution_match(spark, odd_dir):
    tables = Fleet(spark, odd_dir)
    sessions_df = settings.build_layered_config(
        tables["spark_sessions"], tables["conf_defaults"]
    )
    map_based_df = settings.effective_settings(sessions_df)
    row_based_df = settings.resolve_config(settings.config_entries(sessions_df))
    assert to_sorted_rows(row_based_df, *map_based_df.columns) == to_sorted_rows(
        map_based_df
    )


def test_config_drift_ignores_unchanged_value_moving_between_layers():
    sessions_df = create_layered_sessions_df(
        session(1, 0, driver_host="a"),
        session(
            2, 100, driver_host="b", extra_conf={PARALLELISM_KEY: "4", "custom": None}
        ),
        session(3, 200, extra_conf={PARALLELISM_KEY: "8"}),
    )
    assert to_sorted_rows(setting_reports.config_drift(sessions_df)) == [
        (2, "custom", 1, "ADDED", None, None),
        (3, "custom", 2, "REMOVED", None, None),
        (3, PARALLELISM_KEY, 2, "CHANGED", "4", "8"),
    ]


@pytest.mark.parametrize(("count", "is_joined"), [(20_000, False), (200_000, True)])
def test_all_defaults_apply_and_only_large_sets_use_shuffle_join(
    spark, plan_of, count, is_joined
):
    id_str = col("id").cast("string")
    defaults_df = spark.range(count).select(
        id_str.alias("conf_key"), id_str.alias("conf_value")
    )
    sessions_df = make_df("spark_sessions", [session(1, extra_conf={"7": "own"})])
    result_df = settings.effective_settings(
        settings.build_layered_config(sessions_df, defaults_df)
    )
    assert to_sorted_rows(result_df.groupBy("layer").count()) == [
        (0, 9),
        (1, count - 1),
        (2, 1),
    ]
    plan = plan_of(result_df)
    assert ("SortMergeJoin" in plan) == is_joined
    assert "Cartesian" not in plan and "NestedLoop" not in plan


def test_empty_defaults_yield_only_session_settings():
    sessions_df = make_df("spark_sessions", [session(1)])
    layered_df = settings.build_layered_config(
        sessions_df, make_df("conf_defaults", [])
    )
    assert to_sorted_rows(
        settings.effective_settings(layered_df).groupBy("layer").count()
    ) == [(0, 9)]
