"""Emit each run's outcome exactly once, as soon as it is final.

An outcome is final when every observation up to the deciding one has arrived. Arrivals are tracked
in a bitmask per block of sequence numbers, alongside the block's milestones. Both aggregates are
idempotent and order-independent, so a run's observations never need to be shuffled to one task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    call_function,
    col,
    explode,
    lit,
    when,
)

from fleetlens.functions.times import int_divide
from fleetlens.operators import runs
from fleetlens.operators.joins import skew_join
from fleetlens.sources.output import Output
from fleetlens.sources.scratch import staged
from fleetlens.streaming.runner import StreamJob

READS_PER_BLOCK = 60
OUTCOME_SCHEMA = """run_id bigint, namespace string, pod_name string, outcome string,
    elapsed_s bigint, detail string, cleanup boolean"""

_BLOCK_KEY = ["run_id", "block"]


def _merge_blocks(blocks: DataFrame) -> DataFrame:
    arrival_mask = bit_or("arrived").alias("arrived")
    return blocks.groupBy(*_BLOCK_KEY).agg(arrival_mask, *runs.earliest_milestones())


def _to_read_blocks(observations: DataFrame, timeout_s: int) -> DataFrame:
    """Convert each observation to a block row with only its own bit set.

    A block's last observation also creates the next block, so the first gap always has a block row.
    """
    seq = col("seq")
    block_id = int_divide(seq, READS_PER_BLOCK)
    next_seq_block_id = int_divide(seq.cast("long") + 1, READS_PER_BLOCK)
    block_ids = when(block_id == next_seq_block_id, array(block_id)).otherwise(
        array(block_id, next_seq_block_id)
    )
    seq_bit = call_function("shiftleft", lit(1).cast("long"), seq % READS_PER_BLOCK)
    return (
        runs.with_milestones(observations.filter(seq >= 0), timeout_s)
        .withColumn("block", explode(block_ids))
        .withColumn("arrived", when(col("block") == block_id, seq_bit).otherwise(0))
        .select(*_BLOCK_KEY, "arrived", *runs.MILESTONES)
    )


def _finalized_outcomes(blocks: DataFrame) -> DataFrame:
    """Return outcomes for runs decided before their first missing sequence number."""
    arrival_mask = col("arrived")
    trailing_ones = bit_count(arrival_mask.bitwiseXOR(arrival_mask + 1)) - 1
    gap_seq = when(
        trailing_ones < READS_PER_BLOCK, col("block") * READS_PER_BLOCK + trailing_ones
    )
    summaries = blocks.groupBy("run_id").agg(
        *runs.earliest_milestones(), F.min(gap_seq).alias("gap")
    )
    is_final = (col("first_read.seq") == 0) & (col("decided_seq") < col("gap"))
    return runs.with_outcome(summaries).filter(is_final)


class OutcomeStream(StreamJob):
    """Appends to ``streamed_outcomes``; ``state/read_blocks`` tracks runs not yet finalized."""

    name = "streamed_outcomes"

    def __init__(
        self,
        observations: DataFrame,
        output: Output,
        timeout_s: int = runs.STARTUP_TIMEOUT_S,
    ) -> None:
        super().__init__(_to_read_blocks(observations, timeout_s), output)
        self.blocks = self.table(
            "state/read_blocks", self.stream.schema, _BLOCK_KEY, ["run_id"]
        )
        self.outcomes = self.table(self.name, OUTCOME_SCHEMA, bucket_by=["run_id"])

    def reduce_batch(self, batch: DataFrame) -> DataFrame:
        return runs.summarize_reads(
            batch, _BLOCK_KEY, bit_or("arrived").alias("arrived")
        )

    def apply_batch(self, batch: DataFrame, version: int) -> None:
        emitted_outcomes = self.outcomes.read(before=version, among=batch)
        existing_blocks = self.blocks.read(before=version, among=batch)
        active_blocks = skew_join(
            batch.unionByName(existing_blocks),
            emitted_outcomes,
            ["run_id"],
            "left_anti",
        )
        with staged(self.output.spark, _merge_blocks(active_blocks)) as merged_blocks:
            self.outcomes.write(_finalized_outcomes(merged_blocks), version)
            new_outcomes = self.outcomes.written_by(version)
            pending_blocks = skew_join(
                merged_blocks, new_outcomes, ["run_id"], "left_anti"
            )
            obsolete_blocks = skew_join(
                existing_blocks, new_outcomes, ["run_id"], "left_semi"
            )
            self.blocks.change(pending_blocks, obsolete_blocks, version)

    def read(self) -> DataFrame:
        return self.outcomes.read()
