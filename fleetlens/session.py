"""Spark session configuration and lifecycle management."""

import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Broadcast based on AQE runtime statistics only; estimates from compressed files are far too low.
ADAPTIVE_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "32m",
}

# Logs compress more than tenfold, and each task sorts all its observations before aggregating them
# by run. With Spark's default 128 MB scan partitions, that sort would need gigabytes.
SCAN_SIZE_CONF = {"spark.sql.files.maxPartitionBytes": "16m"}

# Spark can prefilter the input of a selective join with a Bloom filter on the join keys, reducing
# the shuffle. These settings lift the size thresholds on both sides of the join. The filter size
# stays fixed, and the join result is still exact.
BLOOM_FILTER_JOIN_CONF = {
    "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold": "0",
    "spark.sql.optimizer.runtime.bloomFilter.creationSideThreshold": "1p",
}

# Unlike Spark's default INT96 timestamps, this type has statistics that enable data skipping.
PARQUET_TIMESTAMP_CONF = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}


def session_settings(
    app_name: str,
    *,
    executor_instances: int | None = None,
    executor_cores: int | None = None,
    executor_memory: str | None = None,
    extra_conf: Mapping[str, str] | None = None,
    packages: str | None = None,
) -> dict[str, str]:
    """Build a job's Spark config. Precedence is ``packages``, then ``extra_conf``, then sizing.

    The Spark UI is disabled unless ``extra_conf`` enables it.
    """
    base_conf = {
        "spark.app.name": app_name,
        "spark.executor.instances": executor_instances,
        "spark.executor.cores": executor_cores,
        "spark.executor.memory": executor_memory,
        "spark.ui.enabled": "false",
    }
    merged_conf = base_conf | dict(extra_conf or {})
    if packages:
        merged_conf["spark.jars.packages"] = packages
    return {key: str(value) for key, value in merged_conf.items() if value is not None}


def _set_conf_if_unset(spark: SparkSession, settings: Mapping[str, str]) -> None:
    if all(spark.conf.get(key, None) is None for key in settings):
        for key, value in settings.items():
            spark.conf.set(key, value)


def configure(spark: SparkSession) -> SparkSession:
    """Base broadcast joins on runtime statistics only, unless a threshold is already configured.

    Every job calls this when opening its input, so it is only needed when using operators directly.
    """
    _set_conf_if_unset(spark, ADAPTIVE_BROADCAST_CONF)
    return spark


def limit_scan_partition_size(spark: SparkSession) -> SparkSession:
    """Cap the scan partition size so larger logs get more tasks, unless it is already set."""
    _set_conf_if_unset(spark, SCAN_SIZE_CONF)
    return spark


def _parse_bytes(size: str) -> int:
    number, unit = re.match(r"\s*(-?\d+)([kmgtp]?)", size.lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")


def scan_partitions_within_limit(spark: SparkSession, file_bytes: int = 0) -> bool:
    """Check that scan partitions cannot exceed ``SCAN_SIZE_CONF`` for files of the given size.

    Spark cannot split a Parquet row group, and a single row group may span an entire file.
    """
    ((key, size_limit),) = SCAN_SIZE_CONF.items()
    return max(_parse_bytes(spark.conf.get(key)), file_bytes) <= _parse_bytes(
        size_limit
    )


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override SQL settings, restoring the previous values on exit."""
    previous_conf = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def open_session(job_settings: Mapping[str, str]) -> Iterator[SparkSession]:
    """Start a session on the master set by ``spark-submit`` and always stop it on exit."""
    with SparkSession.builder.config(map=dict(job_settings)).getOrCreate() as spark:
        _set_conf_if_unset(spark, {"spark.sql.session.timeZone": "UTC"})
        _set_conf_if_unset(spark, PARQUET_TIMESTAMP_CONF)
        yield configure(spark)
