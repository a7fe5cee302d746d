"""Long-term archive of the status log, deduplicated and partitioned by UTC day."""

import secrets
from collections.abc import Mapping

from pyspark.sql import DataFrame

from fleetlens.functions.times import utc_day
from fleetlens.sources.days import DailyLog
from fleetlens.sources.files import exists, read_table, write_table
from fleetlens.sources.object_store import require_safe_commits
from fleetlens.sources.output import Output
from fleetlens.sources.schemas import TABLES

_LOG_TABLE = TABLES["observations"]


class StatusArchive:
    """Status archive in an output directory; ``options`` are Hadoop (e.g. committer) settings."""

    def __init__(
        self, output: Output, options: Mapping[str, str] | None = None
    ) -> None:
        self.spark = output.spark
        self.uri = output.path("status_archive")
        self.options = dict(options or {})
        require_safe_commits(self.spark, self.uri)

    def read(self) -> DataFrame:
        """Read the archived observations. Filter on the ``day`` column to prune partitions."""
        return read_table(
            self.spark,
            self.uri,
            schema=f"{_LOG_TABLE.schema}, day date",
            **self.options,
        )

    def replace(self, observations: DataFrame) -> None:
        """Overwrite the entire archive with the deduplicated observations."""
        deduplicated_df = _to_daily_log(observations).without_copies()
        self._write(deduplicated_df, "overwrite", {"partitionOverwriteMode": "static"})

    def add(self, observations: DataFrame) -> None:
        """Append observations not yet archived, reading and writing only their day partitions.

        Existing files are never rewritten, so a failure loses no data and retries are idempotent.
        """
        existing_df = self.read() if exists(self.spark, self.uri) else None
        new_df = _to_daily_log(observations).without_copies(existing_df)
        # By default, appends share a staging directory and would commit a killed job's stale files.
        unique_staging_options = {
            "mapreduce.job.application.attempt.id": str(1 + secrets.randbits(30))
        }
        self._write(new_df, "append", unique_staging_options)

    def _write(self, df: DataFrame, mode: str, extra_options: dict[str, str]) -> None:
        options = self.options | extra_options
        write_table(df, self.uri, "parquet", mode, ["day"], rebalance=False, **options)


def _to_daily_log(observations: DataFrame) -> DailyLog:
    return DailyLog(
        observations.withColumn("day", utc_day("observed_at")), _LOG_TABLE.key
    )
