"""Sliding-window counts of observations and runs with a fatal waiting reason.

Duplicates can arrive arbitrarily late, so counted observations must be kept as deduplication state.
Each takes one bit in a bitmap keyed by run, reason, slide interval and block of sequence numbers.
Each micro-batch recounts only the affected runs and adds the deltas to the totals.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    col,
    explode,
    expr,
    lit,
    shiftright,
)

from fleetlens.functions.status import has_fatal_waiting_reason, fatal_reasons
from fleetlens.functions.times import HOUR_US, MINUTE_US, add_micros, slot_start
from fleetlens.sources.output import Output
from fleetlens.sources.scratch import staged
from fleetlens.streaming.runner import StreamJob

WINDOW_US, SLIDE_US = HOUR_US, 15 * MINUTE_US
ALERT_SCHEMA = """window_start timestamp, namespace string, reason string, read_count bigint,
    run_count bigint, first_seen_at timestamp"""

_WINDOW_KEY = ["window_start", "namespace", "reason"]
_BLOCK_KEY = ["run_id", "namespace", "reason", "slot", "block"]


def _to_fatal_read_blocks(observations: DataFrame) -> DataFrame:
    """Return a bitmap block with a single bit set for each fatal reason of each observation."""
    status_cols = col("container_statuses"), col("init_container_statuses")
    return observations.filter(has_fatal_waiting_reason(*status_cols)).select(
        "run_id",
        "namespace",
        explode(fatal_reasons(*status_cols)).alias("reason"),
        slot_start("observed_at", SLIDE_US).alias("slot"),
        shiftright("seq", 6).alias("block"),
        expr("shiftleft(1L, seq & 63)").alias("reads"),
        col("observed_at").alias("first_seen_at"),
    )


def _merge_blocks(blocks_df: DataFrame) -> DataFrame:
    first_seen_at = F.min("first_seen_at").alias("first_seen_at")
    return blocks_df.groupBy(*_BLOCK_KEY).agg(
        bit_or("reads").alias("reads"), first_seen_at
    )


def _signed_run_counts(blocks_df: DataFrame, sign: int) -> DataFrame:
    """Return each run's contribution to each window, or its retraction if ``sign`` is -1."""
    window_starts = array(
        *(add_micros("slot", -offset_us) for offset_us in range(0, WINDOW_US, SLIDE_US))
    )
    return (
        blocks_df.withColumn("window_start", explode(window_starts))
        .groupBy(*_WINDOW_KEY, "run_id")
        .agg(
            (sign * F.sum(bit_count("reads"))).alias("read_count"),
            lit(sign).alias("run_count"),
            F.min("first_seen_at").alias("first_seen_at"),
        )
    )


def _sum_window_counts(counts_df: DataFrame) -> DataFrame:
    sums = [F.sum(name).alias(name) for name in ("read_count", "run_count")]
    return counts_df.groupBy(*_WINDOW_KEY).agg(
        *sums, F.min("first_seen_at").alias("first_seen_at")
    )


class AlertStream(StreamJob):
    """Maintains ``fatal_alerts``, including open windows, with state in ``state/fatal_reads``."""

    name = "fatal_alerts"

    def __init__(self, observations: DataFrame, output: Output) -> None:
        super().__init__(_to_fatal_read_blocks(observations), output)
        self.blocks = self.table(
            "state/fatal_reads", self.stream.schema, _BLOCK_KEY, ["run_id"]
        )
        self.alerts = self.table(self.name, ALERT_SCHEMA, _WINDOW_KEY)

    def reduce_batch(self, batch_df: DataFrame) -> DataFrame:
        return _merge_blocks(batch_df)

    def apply_batch(self, batch_df: DataFrame, version: int) -> None:
        existing_blocks_df = self.blocks.read(before=version, among=batch_df)
        self.blocks.write(
            _merge_blocks(batch_df.unionByName(existing_blocks_df)), version
        )
        signed_counts_df = _signed_run_counts(self.blocks.written_by(version), 1).union(
            _signed_run_counts(existing_blocks_df, -1)
        )
        with staged(
            self.output.spark,
            _sum_window_counts(signed_counts_df).filter("read_count > 0"),
        ) as deltas_df:
            existing_alerts_df = self.alerts.read(before=version, among=deltas_df)
            self.alerts.write(
                _sum_window_counts(deltas_df.unionByName(existing_alerts_df)), version
            )

    def read(self) -> DataFrame:
        return self.alerts.read()
