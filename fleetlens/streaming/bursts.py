"""Deduplicate requests by job identity, keeping only the first request of each burst."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, lit

from fleetlens.functions.times import HOUR_US, slot_start
from fleetlens.operators.intervals import sessionize_periods
from fleetlens.operators.submissions import to_pod_requests, validate_submissions
from fleetlens.sources.output import Output
from fleetlens.sources.scratch import staged
from fleetlens.streaming.submissions import DeduplicatedSubmissionStream

IDENTITY_KEY = ["namespace", "selector"]
BURST_SCHEMA = """namespace string, selector string, first_submitted_at timestamp,
    fingerprint string, suppressed bigint, last_submitted_at timestamp"""


def _merge_bursts(bursts: DataFrame, group_col: str) -> DataFrame:
    """Merge bursts by identity and ``group_col``, setting ``changed`` if any input changed."""
    return bursts.groupBy(*IDENTITY_KEY, group_col).agg(
        F.min("first_submitted_at").alias("first_submitted_at"),
        F.min("fingerprint").alias("fingerprint"),
        (F.sum("suppressed") + count("*") - 1).alias("suppressed"),
        F.max("last_submitted_at").alias("last_submitted_at"),
        bool_or("changed").alias("changed"),
    )


def _aggregate_bursts_by_slot(submissions: DataFrame, gap_us: int) -> DataFrame:
    """Pre-aggregate by time slots of ``gap_us``; requests in one slot always share a burst."""
    submitted_at = col("submitted_at")
    single_request_bursts = to_pod_requests(
        validate_submissions(submissions)
    ).withColumns(
        {
            "slot": slot_start(submitted_at, gap_us),
            "first_submitted_at": submitted_at,
            "last_submitted_at": submitted_at,
            "suppressed": lit(0),
            "changed": lit(True),
        }
    )
    return _merge_bursts(single_request_bursts, "slot").drop("slot")


class BurstStream(DeduplicatedSubmissionStream):
    """Maintains ``request_bursts`` by sessionizing a stream of submissions.

    A request at most ``gap_us`` after the previous one belongs to the same burst. A late request
    may move a burst's start or merge two bursts, in which case the superseded rows are deleted.
    """

    name = "request_bursts"

    def __init__(
        self, submissions: DataFrame, output: Output, gap_us: int = HOUR_US
    ) -> None:
        super().__init__(submissions, output)
        self.gap_us = gap_us
        keys = [*IDENTITY_KEY, "first_submitted_at"]
        self.bursts = self.table(self.name, BURST_SCHEMA, keys, bucket_by=IDENTITY_KEY)

    def apply_new(self, submissions: DataFrame, version: int) -> None:
        with staged(
            self.output.spark, _aggregate_bursts_by_slot(submissions, self.gap_us)
        ) as new_bursts:
            self._merge(new_bursts, version)

    def _merge(self, new_bursts: DataFrame, version: int) -> None:
        existing_bursts = self.bursts.read(before=version, among=new_bursts)
        all_bursts = new_bursts.unionByName(
            existing_bursts.withColumn("changed", lit(False))
        )
        sessionized = sessionize_periods(
            all_bursts,
            IDENTITY_KEY,
            "first_submitted_at",
            "last_submitted_at",
            self.gap_us,
        )
        obsolete = sessionized.filter(
            "NOT changed AND first_submitted_at > episode_start"
        )
        self.bursts.change(
            _merge_bursts(sessionized, "episode_start").filter("changed"),
            obsolete,
            version,
        )

    def read(self) -> DataFrame:
        return self.bursts.read().drop("last_submitted_at")
