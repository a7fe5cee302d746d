"""Process each submission exactly once, regardless of duplicate or late delivery."""

from abc import abstractmethod

from pyspark.sql import DataFrame

from fleetlens.sources.output import Output
from fleetlens.streaming.runner import StreamJob

_SUBMISSION_KEY = ["submission_id"]


class DeduplicatedSubmissionStream(StreamJob):
    """Base class for jobs that process only submissions not seen in an earlier batch.

    Deduplicating the stream itself would send all duplicates of a row to one task. Instead, each
    batch drops duplicates before the shuffle and is anti-joined with a state table of seen IDs.
    """

    def __init__(self, submissions: DataFrame, output: Output) -> None:
        super().__init__(submissions, output)
        self.seen = self.table(
            f"state/{self.name}_seen", "submission_id bigint", bucket_by=_SUBMISSION_KEY
        )

    @abstractmethod
    def apply_new(self, submissions: DataFrame, version: int) -> None:
        """Merge deduplicated submissions into the tables; see ``apply_batch`` for replay rules."""

    def reduce_batch(self, batch: DataFrame) -> DataFrame:
        return batch.dropDuplicates(_SUBMISSION_KEY)

    def apply_batch(self, batch: DataFrame, version: int) -> None:
        new_submissions = batch.join(
            self.seen.read(before=version, among=batch), _SUBMISSION_KEY, "left_anti"
        )
        self.seen.write(new_submissions, version)
        self.apply_new(new_submissions, version)
