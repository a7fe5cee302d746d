"""Group failed runs into incidents, each with one likely root cause.

A run's *symptom* is derived from its messages. Its *candidate causes* are the attributes it shares
with other runs: its image, each of its secrets, its application, its namespace and the hour in
which it ended. A candidate is selected if the failure message names it, or otherwise if the symptom
is significantly overrepresented among all runs with that candidate, including successful ones. Runs
with the same symptom and cause are sessionized into incidents by an inactivity gap.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat,
    concat_ws,
    contains,
    count,
    count_distinct,
    format_string,
    inline,
    isnotnull,
    lit,
    log,
    pmod,
    struct,
    transform,
    unix_micros,
    when,
)

from fleetlens.functions.text import split_commas
from fleetlens.functions.times import HOUR_US, int_divide, slot_start, utc_day
from fleetlens.models.symptoms import (
    impute_symptom_details,
    generalize_symptoms,
    symptom,
)
from fleetlens.operators.intervals import sessionize_periods
from fleetlens.operators.joins import skew_join
from fleetlens.operators.runs import DECIDED_OUTCOMES, FAILURE_OUTCOMES, outcome_is
from fleetlens.sources.scratch import materialize

# Minimum log-likelihood ratio to accept a candidate cause: a p-value of about 1 in 100,000.
EVIDENCE_THRESHOLD = 10.0

# Long enough for the incident of a weekday-only job to span a weekend.
INCIDENT_GAP_HOURS = 80

_CAUSE_KEY = ["cause_kind", "cause"]
_FAULT_KEY = ["symptom", *_CAUSE_KEY]


def _candidate_causes() -> Column:
    """Build an array of structs: ``cause_kind``, ``cause`` and whether a message ``named`` it."""

    def candidate(kind: str, cause: Column, name: Column | None = None) -> Column:
        named = lit(False)
        if name is not None:
            named = contains("message", format_string('"%s"', name)).eqNullSafe(True)
        return struct(
            lit(kind).alias("cause_kind"), cause.alias("cause"), named.alias("named")
        )

    def qualify_name(name: Column) -> Column:
        return concat_ws("/", "namespace", name)

    hour = pmod(int_divide(unix_micros("decided_at"), HOUR_US), lit(24))
    base_causes = array(
        candidate("APPLICATION", qualify_name(col("pod_name"))),
        candidate("IMAGE", col("image"), col("image")),
        candidate("NAMESPACE", col("namespace")),
        candidate(
            "HOUR",
            format_string("%s %02d:00", utc_day("decided_at").cast("string"), hour),
        ),
    )
    secrets = array_distinct(split_commas(col("secrets_csv")))
    secret_causes = transform(
        secrets, lambda name: candidate("SECRET", qualify_name(name), name)
    )
    return concat(base_causes, secret_causes)


def _build_run_cases(runs: DataFrame, submissions: DataFrame) -> DataFrame:
    """Return every decided run with its candidate causes and, if it failed, its symptom."""
    messages = concat_ws(
        "\n", "stuck.state.waiting.message", "crashed.state.terminated.message"
    )
    specs = submissions.select(
        col("submission_id").alias("run_id"), "image", "secrets_csv"
    )
    return (
        runs.filter(outcome_is(*DECIDED_OUTCOMES))
        .withColumn("message", messages)
        .join(specs.dropDuplicates(["run_id"]), "run_id", "left")
        .select(
            "run_id",
            "namespace",
            "pod_name",
            "outcome",
            "decided_at",
            when(outcome_is(*FAILURE_OUTCOMES), symptom()).alias("symptom"),
            when(outcome_is(*FAILURE_OUTCOMES), symptom(outline=True)).alias("outline"),
            _candidate_causes().alias("suspects"),
        )
    )


def _assign_likely_cause(cases: DataFrame) -> DataFrame:
    """Assign each failed run its most likely cause, defaulting to its own application."""
    causes = (
        cases.select("*", inline("suspects"))
        .filter(isnotnull("cause"))
        .drop("suspects")
    )
    failure_causes = causes.filter(isnotnull("symptom"))
    exposure = causes.groupBy(*_CAUSE_KEY).agg(count("*").alias("exposed"))
    base_rates = cases.groupBy("symptom").agg(
        (count("*") / max(cases.count(), 1)).alias("rate")
    )
    counts = failure_causes.groupBy(*_FAULT_KEY).agg(count("*").alias("seen"))
    counts = skew_join(skew_join(counts, exposure, _CAUSE_KEY), base_rates, ["symptom"])
    # Leave one out: the run itself supplied the candidates, so only other runs count as evidence.
    observed = col("seen") - 1
    expected = (col("exposed") - 1) * col("rate")
    llr = when(
        observed > expected, observed * log(observed / expected) - (observed - expected)
    )
    evidence = counts.select(*_FAULT_KEY, llr.alias("surprise")).filter(
        f"surprise >= {EVIDENCE_THRESHOLD}"
    )
    rank = struct("named", "surprise", col("cause_kind") == "APPLICATION", *_CAUSE_KEY)
    return (
        skew_join(failure_causes, evidence, _FAULT_KEY, "left")
        .groupBy(*cases.drop("suspects").columns)
        .agg(F.max(rank).alias("blame"))
        .select("*", "blame.cause_kind", "blame.cause")
        .drop("blame")
    )


def assign_incidents(
    runs: DataFrame, submissions: DataFrame, quiet_hours: int = INCIDENT_GAP_HOURS
) -> DataFrame:
    """Return each failed run with its symptom, likely cause and ``incident_id``.

    An incident's id is its minimum ``run_id``. It ends after ``quiet_hours`` without a failure.
    """
    gap_us = quiet_hours * HOUR_US
    cases = generalize_symptoms(materialize(_build_run_cases(runs, submissions)))
    failures = _assign_likely_cause(
        materialize(impute_symptom_details(materialize(cases)))
    )
    slotted = materialize(failures.withColumn("slot", slot_start("decided_at", gap_us)))
    slots = slotted.groupBy(*_FAULT_KEY, "slot").agg(
        F.min("decided_at").alias("first_at"),
        F.max("decided_at").alias("last_at"),
        F.min("run_id").alias("lowest_run"),
    )
    min_run_id = F.min("lowest_run").over(
        Window.partitionBy(*_FAULT_KEY, "episode_start")
    )
    incidents = sessionize_periods(
        slots, _FAULT_KEY, "first_at", "last_at", gap_us
    ).select(*_FAULT_KEY, "slot", min_run_id.alias("incident_id"))
    return skew_join(slotted, incidents, [*_FAULT_KEY, "slot"]).select(
        "incident_id", *failures.columns
    )


def summarize_incidents(incident_runs: DataFrame) -> DataFrame:
    """Return one row per incident, with its time span and its run and application counts."""
    return incident_runs.groupBy("incident_id", *_FAULT_KEY).agg(
        F.min("decided_at").alias("began_at"),
        F.max("decided_at").alias("last_seen_at"),
        count("*").alias("run_count"),
        count_distinct("namespace", "pod_name").alias("application_count"),
    )
