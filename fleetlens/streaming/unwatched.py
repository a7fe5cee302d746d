"""Flag submissions whose pod was not observed within the watch timeout.

A stream-stream outer join keeps every observation in state and needs a watermark, which would drop
late rows and delay the latest submissions. Instead, a submission is stored as unwatched immediately
and updated as observations arrive. Only those that arrive before their submission are buffered.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, least, when

from fleetlens.functions.times import SECOND_US, micros_between
from fleetlens.operators.joins import skew_join
from fleetlens.operators.submissions import validate_submissions
from fleetlens.sources.output import Output
from fleetlens.streaming.runner import StreamJob

WATCH_TIMEOUT_S = 300
WATCH_SCHEMA = """submission_id bigint, namespace string, status string, first_seen_at timestamp,
    delay_us bigint, submitted_at timestamp"""
EARLY_READ_SCHEMA = "submission_id bigint, observed_at timestamp"

_SUBMISSION_KEY = ["submission_id"]


class WatchStream(StreamJob):
    """Maintains ``submission_watch``.

    Observations are buffered in ``state/early_reads`` until their submission arrives, valid or not.
    ``state/invalid_submissions`` tracks invalid ones so their later observations are not buffered.
    """

    name = "submission_watch"

    def __init__(
        self,
        submissions: DataFrame,
        observations: DataFrame,
        output: Output,
        within_s: int = WATCH_TIMEOUT_S,
    ) -> None:
        validated = validate_submissions(submissions)
        submission_events = validated.select(
            *_SUBMISSION_KEY, "namespace", "submitted_at", "is_valid"
        )
        observation_events = observations.select(
            col("run_id").alias("submission_id"), "observed_at"
        )
        super().__init__(
            submission_events.unionByName(observation_events, allowMissingColumns=True),
            output,
        )
        self.within_us = within_s * SECOND_US
        self.watch = self.table(self.name, WATCH_SCHEMA, _SUBMISSION_KEY)
        self.early_reads = self.table(
            "state/early_reads",
            EARLY_READ_SCHEMA,
            observation_events.columns,
            _SUBMISSION_KEY,
        )
        self.invalid = self.table(
            "state/invalid_submissions", "submission_id bigint", _SUBMISSION_KEY
        )

    def apply_batch(self, batch: DataFrame, version: int) -> None:
        batch_submissions = batch.filter(isnotnull("is_valid")).drop("observed_at")
        observations = batch.filter(isnull("is_valid")).select(
            *_SUBMISSION_KEY, "observed_at"
        )
        existing_submissions = self.watch.read(before=version, among=batch)
        new_submissions = (
            batch_submissions.filter("is_valid")
            .distinct()
            .join(existing_submissions, _SUBMISSION_KEY, "left_anti")
        )
        submissions = existing_submissions.unionByName(
            new_submissions, allowMissingColumns=True
        )
        buffered_observations = self.early_reads.read(
            before=version, among=batch_submissions
        )
        self.watch.write(
            self._revised(submissions, observations.union(buffered_observations)),
            version,
        )
        self.invalid.write(
            batch_submissions.filter("NOT is_valid")
            .select(*_SUBMISSION_KEY)
            .distinct(),
            version,
        )
        received_ids = submissions.select(*_SUBMISSION_KEY).union(
            self.invalid.read(among=observations)
        )
        unmatched_observations = skew_join(
            observations, received_ids, _SUBMISSION_KEY, "left_anti"
        ).distinct()
        self.early_reads.change(unmatched_observations, buffered_observations, version)

    def read(self) -> DataFrame:
        return self.watch.read().drop("submitted_at")

    def _revised(self, submissions: DataFrame, observations: DataFrame) -> DataFrame:
        """Return rows to upsert: new submissions and those whose ``first_seen_at`` changes."""
        earliest_observations = (
            skew_join(observations, submissions, _SUBMISSION_KEY)
            .filter(
                micros_between("submitted_at", "observed_at").between(0, self.within_us)
            )
            .groupBy(*_SUBMISSION_KEY)
            .agg(F.min("observed_at").alias("earliest"))
        )
        seen_at = least("first_seen_at", "earliest")
        return (
            submissions.join(earliest_observations, _SUBMISSION_KEY, "left")
            .filter(isnull("status") | ~seen_at.eqNullSafe(col("first_seen_at")))
            .withColumns(
                {
                    "status": when(seen_at.isNull(), "UNWATCHED").otherwise("WATCHED"),
                    "first_seen_at": seen_at,
                    "delay_us": micros_between("submitted_at", seen_at),
                }
            )
        )
