"""Write a stream to versioned tables with exactly-once semantics."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from fleetlens.sources.files import exists
from fleetlens.sources.output import Output
from fleetlens.sources.scratch import staged
from fleetlens.sources.versioned import VersionedTable

INITIAL_VERSION = 0


class StreamJob(ABC):
    """Base class for streaming jobs that write each micro-batch as one version of their tables.

    The checkpoint is stored alongside the tables because neither is valid without the other.
    Fragmented buckets are compacted before each batch to limit the number of directories it reads.
    """

    name: str

    def __init__(self, stream: DataFrame, output: Output) -> None:
        self.stream = stream
        self.output = output
        self._tables: list[VersionedTable] = []

    def table(
        self,
        name: str,
        schema: StructType | str,
        keys: Sequence[str] = (),
        bucket_by: Sequence[str] = (),
    ) -> VersionedTable:
        """Register and return a versioned table for this job."""
        self._tables.append(self.output.table(name, schema, keys, bucket_by))
        return self._tables[-1]

    def reduce_batch(self, batch: DataFrame) -> DataFrame:
        """Apply a stateless reduction to a micro-batch before it is staged for ``apply_batch``."""
        return batch

    @abstractmethod
    def apply_batch(self, batch: DataFrame, version: int) -> None:
        """Merge a batch into the tables.

        After a restart, Spark may replay the last batch with the same version. To stay idempotent,
        read tables as they were before ``version`` and write them at ``version``.
        """

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result stored so far."""

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the query, triggering every ``interval`` or with ``availableNow`` if omitted."""
        checkpoint = self.output.path(f"checkpoints/{self.name}")
        has_batches = any(
            v > INITIAL_VERSION for table in self._tables for v in table.versions()
        )
        if has_batches and not exists(self.output.spark, checkpoint):
            raise ValueError(
                f"{checkpoint} is gone, so new batches would pass for finished ones"
            )
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.stream.writeStream.foreachBatch(self._handle)
            .option("checkpointLocation", checkpoint)
            .trigger(**trigger)
            .start()
        )

    def run(self, interval: str | None = None) -> DataFrame:
        """Start the query, wait for it to terminate and return the result."""
        self.start(interval).awaitTermination()
        return self.read()

    def _handle(self, batch: DataFrame, batch_id: int) -> None:
        version = INITIAL_VERSION + 1 + batch_id
        # Compact only earlier versions, so a replay of this batch reads the same state.
        for table in self._tables:
            table.compact(before=version)
        # Staging evaluates the batch once and reloads it in the caller's session, where
        # adaptive query execution is enabled and can split skewed partitions.
        with staged(self.output.spark, self.reduce_batch(batch)) as staged_batch:
            self.apply_batch(staged_batch, version)
