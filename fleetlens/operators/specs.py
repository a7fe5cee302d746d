"""Track changes to an application's spec (image, class, resources and secrets) over time."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct, when

from fleetlens.functions.text import concat_matching_names
from fleetlens.operators.keys import APPLICATION, POD_KEY
from fleetlens.operators.ordering import Ordering, stretches, with_running_aggregates
from fleetlens.operators.runs import DECIDED_OUTCOMES, FAILURE_OUTCOMES, outcome_is
from fleetlens.operators.submissions import normalize_submissions, valid_submissions

SPEC_COLUMNS = ["image", "classpath", "memory_request", "cpu_request", "secrets_csv"]
_SECRETS_FILL_VALUES = {"secrets_csv": ""}


def spec_history(submissions: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history per application, with a new numbered version per spec change."""
    ordering = Ordering.by_time(APPLICATION, "submitted_at", "submission_id")
    specs = valid_submissions(submissions).select(
        *APPLICATION, *ordering.order, *SPEC_COLUMNS
    )
    versions = stretches(
        specs.fillna(_SECRETS_FILL_VALUES), ordering, SPEC_COLUMNS, ["submitted_at"]
    )
    return with_running_aggregates(versions, ordering, sums={"version": lit(1)}).select(
        *APPLICATION,
        col("version").cast("int"),
        *SPEC_COLUMNS,
        col("submitted_at").alias("valid_from"),
        col("next.submitted_at").alias("valid_to"),
        col("length").alias("submission_count"),
    )


def changes_since_last_success(runs: DataFrame, submissions: DataFrame) -> DataFrame:
    """For each failed run, list the spec fields changed since the last success as of its start.

    This is an as-of join that avoids generating row pairs. Each application's timeline orders
    successes by ``decided_at`` and failures by ``wait_started_at``; the running maximum over the
    successes is then the baseline.
    """
    specs = normalize_submissions(submissions).fillna(_SECRETS_FILL_VALUES)
    failed = outcome_is(*FAILURE_OUTCOMES)
    timeline = (
        runs.filter(outcome_is(*DECIDED_OUTCOMES))
        .select(
            "run_id",
            *POD_KEY,
            "outcome",
            failed.alias("bad"),
            when(failed, col("wait_started_at"))
            .otherwise(col("decided_at"))
            .alias("at"),
        )
        .join(
            specs.select(col("submission_id").alias("run_id"), *SPEC_COLUMNS), "run_id"
        )
    )
    ordering = Ordering.by_time(POD_KEY, "at", "bad", "run_id")
    successful_spec = when(~col("bad"), struct("at", "run_id", *SPEC_COLUMNS))
    baseline = col("baseline")
    changed_fields = concat_matching_names(
        {field: ~baseline[field].eqNullSafe(col(field)) for field in SPEC_COLUMNS}
    )
    return (
        with_running_aggregates(
            timeline, ordering, maxima={"baseline": successful_spec}
        )
        .filter("bad")
        .select(
            "run_id",
            "outcome",
            baseline["run_id"].alias("baseline_run_id"),
            when(baseline.isNotNull(), changed_fields).alias("changed"),
        )
    )
