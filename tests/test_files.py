"""Tests for reading external files and writing logs partitioned by day."""

import pytest
from pyspark.sql.functions import count, count_distinct, spark_partition_id

from fleetlens.plans.storage import jobs
from fleetlens.sources.days import DailyLog
from fleetlens.sources.exports import FORMATS
from fleetlens.sources.files import read_table, write_table
from fleetlens.sources.schemas import TABLES
from tests.builders import DAY, at, attempt, submission
from tests.comparing import to_sorted_rows


def test_json_reader_parses_iso_timestamp_variants(spark, tmp_path):
    timestamps = [
        "2025-03-24T00:05:38Z",
        "2025-03-24T01:00:00.000001+01:00",
        "2025-03-24T00:00:09",
    ]
    (tmp_path / "a.json").write_text(
        "".join(f'{{"at": "{timestamp}"}}\n' for timestamp in timestamps)
    )
    actual = to_sorted_rows(read_table(spark, str(tmp_path), "json", "at timestamp"))
    assert sorted(actual) == [(at(0.000001),), (at(9),), (at(338),)]


def test_csv_reader_handles_mixed_line_endings_and_splits_into_partitions(
    spark, configure, tmp_path
):
    configure({"spark.sql.files.maxPartitionBytes": "64k"})
    (tmp_path / "a.csv").write_bytes(
        b"n,text\r\n" + b'1,x\r\n2,"a ""b"", c"\n' * 20_000
    )
    df = read_table(spark, str(tmp_path), "csv", "n int, text string")
    assert to_sorted_rows(df.groupBy("n", "text").count()) == [
        (1, "x", 20_000),
        (2, 'a "b", c', 20_000),
    ]
    assert df.select(spark_partition_id()).distinct().count() > 4


@pytest.mark.parametrize("file_format", ["json", "csv"])
def test_timestamps_are_written_with_microsecond_precision(
    spark, tmp_path, file_format
):
    df = spark.createDataFrame([(at(0.000001),)], "at timestamp")
    uri = str(tmp_path / "times")
    write_table(df, uri, file_format)
    assert to_sorted_rows(read_table(spark, uri, file_format, df.schema)) == [
        (at(0.000001),)
    ]


def test_input_table_counts_report_rows_and_distinct_keys(result_of):
    tables = dict.fromkeys(TABLES, []) | {
        "submissions": list(map(submission, [1, 1, 1, 2]))
    }
    counts = {
        name: tuple(metrics)
        for name, *metrics in result_of(jobs.input_table_counts, **tables)
    }
    assert counts == dict.fromkeys(TABLES, (0, 0, 0)) | {"submissions": (4, 2, 2)}


@pytest.mark.parametrize("file_format", FORMATS)
def test_store_attempts_deduplicates_and_preserves_values_in_each_format(
    result_of, file_format
):
    errors = ["\\N", None, "", ' a,"\r\n']
    seconds = [0, DAY - 0.000001, DAY, DAY]
    attempts = [attempt(n, 1, False, seconds[n], error=errors[n]) for n in range(4)]
    actual = result_of(
        jobs.store_attempts, {"file_format": file_format}, attempts=attempts * 2
    )
    assert actual == [
        (
            n,
            1,
            n,
            "read",
            at(seconds[n]),
            None,
            False,
            None,
            errors[n],
            at(seconds[n]).date(),
        )
        for n in range(4)
    ]


def create_keyed_log_df(spark, key_expr: str):
    day_expr = f"date_from_unix_date(int({key_expr} % 2)) AS day"
    return spark.range(30_000).selectExpr(
        f"{key_expr} AS key", f"array({key_expr}) AS load", day_expr
    )


def test_daily_log_deduplicates_and_splits_large_days_in_one_shuffle(
    spark, configure, plan_of
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    log = DailyLog(create_keyed_log_df(spark, "id DIV 2"), ["key"], rows_per_file=2000)
    deduplicated_df = log.without_copies(
        stored=create_keyed_log_df(spark, "id").filter("key < 100")
    )
    assert plan_of(deduplicated_df).count("Exchange") == 1
    grouped_by_day = deduplicated_df.withColumn("task", spark_partition_id()).groupBy(
        "day"
    )
    distribution_df = grouped_by_day.agg(count("*"), count_distinct("task") > 2).drop(
        "day"
    )
    assert to_sorted_rows(distribution_df) == [(7450, True)] * 2


def test_daily_log_deduplicates_skewed_key_before_shuffle(spark, plan_of):
    log = DailyLog(
        create_keyed_log_df(spark, "IF(id % 3 = 0, 0, id)"), ["key"], rows_per_file=2000
    )
    assert "Exchange hashpartitioning(key" in plan_of(log.without_copies())
    assert log.without_copies().count() == 20_001
