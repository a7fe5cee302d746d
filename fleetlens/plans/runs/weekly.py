"""Incrementally maintain run outcomes from weekly batches of status observations.

Each stored row holds a run's overall and first-week milestones. Merges use only min and max, so
they are idempotent and order-independent, even for weeks that were processed long ago. The only
input skipped is files that have already been applied.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    isnotnull,
    isnull,
    lag,
    sort_array,
    struct,
)

from fleetlens.functions.times import utc_week
from fleetlens.operators import runs
from fleetlens.sources.fleet import FILE_SCHEMA, Fleet
from fleetlens.sources.output import Output
from fleetlens.sources.scratch import staged

RESULT_COLUMNS = (
    "run_id",
    "outcome",
    "elapsed_s",
    "detail",
    "cleanup",
    "first_batch",
    "last_batch",
    "first_outcome",
)

_LOG_TABLE = "observations"
_FIRST_WEEK_MILESTONES = {
    "first_startup": "startup_read",
    "first_terminal": "terminal_read",
}
_MIN_AGG_COLUMNS = (*runs.MILESTONES, *_FIRST_WEEK_MILESTONES, "first_batch")

# A version is a sequence number followed by the week's Monday as YYYYMMDD.
_DATE_MULTIPLIER = 10**8


def _deliveries(observations: DataFrame) -> DataFrame:
    """Aggregate observations by run and ``week`` into the layout of the stored rows."""
    week = col("week")
    milestone_columns = {
        name: struct(
            week, isnull(milestone).alias("absent"), col(milestone).alias("read")
        )
        for name, milestone in _FIRST_WEEK_MILESTONES.items()
    }
    summaries = runs.summarize_reads(
        observations.withColumn("week", utc_week("received_at")), ["run_id", "week"]
    )
    return summaries.withColumns(
        {**milestone_columns, "first_batch": week, "last_batch": week}
    )


def _weekly_run_states(summaries: DataFrame) -> DataFrame:
    """Return each run's state after every week that changes it.

    A run's stored row has a null week, so it sorts first and provides the initial state.
    """
    window = Window.partitionBy("run_id").orderBy("week")
    merged = summaries.withColumns(
        {name: F.min(name).over(window) for name in _MIN_AGG_COLUMNS}
    )
    merged = merged.withColumn("last_batch", F.max("last_batch").over(window))
    state = struct(*_MIN_AGG_COLUMNS, "last_batch")
    changed = merged.withColumn(
        "new", ~state.eqNullSafe(lag(state).over(window))
    ).filter("new")
    first_outcome = runs.derive_outcome(
        col("first_startup.read"), col("first_terminal.read")
    )
    return (
        runs.with_outcome(changed.filter(isnotnull("week")))
        .withColumn("first_outcome", first_outcome)
        .select(*RESULT_COLUMNS, *runs.MILESTONES, *_FIRST_WEEK_MILESTONES, "week")
    )


class WeeklyOutcomeTable:
    """A run outcome table with one version per applied week and a checkpoint of processed files."""

    def __init__(self, fleet: Fleet, output: Output, timeout_s: int) -> None:
        self._fleet, self._timeout_s = fleet, timeout_s
        schema = (
            _weekly_run_states(self._deliveries(fleet[_LOG_TABLE])).drop("week").schema
        )
        self.table = output.table("weekly_run_outcomes", schema, ["run_id"])
        self.applied_files = output.table(
            "state/applied_status_files", FILE_SCHEMA, ["path"]
        )

    def finished_weeks(self) -> list[date]:
        """Return the start date (Monday) of each week applied to the table."""
        week_starts = sorted(
            {version % _DATE_MULTIPLIER for version in self.table.versions()}
        )
        return [date.fromisoformat(f"{week_start:08}") for week_start in week_starts]

    def catch_up(self) -> None:
        """Scan new or modified files once and upsert their weekly batches, oldest first.

        Files are checkpointed last. After an interruption they are read again, and completed
        weeks are skipped because they produce no changes.
        """
        files = self._fleet.files(_LOG_TABLE)
        new_files = files.join(
            self.applied_files.read(), files.columns, "left_anti"
        ).toArrow()
        if new_files.num_rows:
            observations = self._fleet.read_files(
                _LOG_TABLE, new_files["path"].to_pylist()
            )
            with staged(self._fleet.spark, self._deliveries(observations)) as summaries:
                self._apply(summaries)
            self.applied_files.write(self._fleet.spark.createDataFrame(new_files))

    def read(self) -> DataFrame:
        """Return the stored run outcomes."""
        return self.table.read().select(*RESULT_COLUMNS)

    def _deliveries(self, observations: DataFrame) -> DataFrame:
        return _deliveries(runs.with_milestones(observations, self._timeout_s))

    def _apply(self, summaries: DataFrame) -> None:
        self.table.compact()
        existing = self.table.read(among=summaries).select(
            *summaries.drop("week").columns
        )
        merged = _weekly_run_states(
            summaries.unionByName(existing, allowMissingColumns=True)
        )
        last_sequence = max(self.table.versions(), default=0) // _DATE_MULTIPLIER
        with staged(self._fleet.spark, merged, partition_by=["week"]) as states:
            weeks = states.agg(sort_array(collect_set("week"))).first()[0]
            for sequence, week in enumerate(weeks, last_sequence + 1):
                version = sequence * _DATE_MULTIPLIER + int(f"{week:%Y%m%d}")
                self.table.write(states.filter(col("week") == week), version)
