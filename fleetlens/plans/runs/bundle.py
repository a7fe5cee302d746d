"""Build the main run reports from a shared runs table, which is far smaller than the status log."""

from pyspark.sql import DataFrame

from fleetlens.operators import (
    api_calls,
    failures,
    inventory,
    resources,
    run_reports,
    specs,
)
from fleetlens.operators.runs import OUTCOME_COLUMNS, run_outcomes
from fleetlens.sources.fleet import Fleet
from fleetlens.sources.output import Output

RUN_COLUMNS = (*OUTCOME_COLUMNS, "age_s", "stuck", "crashed", "decided_seq")


def publish_bundle(
    fleet: Fleet, output: Output, timeout_s: int
) -> dict[str, DataFrame]:
    """Write the ``runs`` table and its derived reports, and return the stored reports by name."""
    outcomes = run_outcomes(fleet["observations"], timeout_s)
    runs = output.publish("runs", outcomes.select(*RUN_COLUMNS))
    submissions = fleet["submissions"]
    reports = {
        "namespace_outcome_report": run_reports.namespace_outcomes(runs),
        "daily_run_health": run_reports.daily_health(runs),
        "overdue_runs": run_reports.overdue_runs(runs),
        "abandoned_startups": failures.abandoned_startups(runs, fleet["observations"]),
        "top_failure_signatures": failures.top_failure_signatures(runs),
        "failure_streaks": failures.failure_streaks(runs),
        "startup_failures_by_image": failures.startup_failures_by_image(
            runs, submissions
        ),
        "changes_since_last_success": specs.changes_since_last_success(
            runs, submissions
        ),
        "driver_resource_hours": resources.driver_resource_hours(runs, submissions),
        "oom_memory_advice": resources.memory_recommendations(runs, submissions),
        "leaked_pods": inventory.leaked_pods(fleet["pods"], runs, submissions),
        "cleanup_audit": api_calls.cleanup_audit(runs, fleet["attempts"]),
    }
    return {name: output.publish(name, report) for name, report in reports.items()}
