"""Reports on run outcomes and durations. ``runs`` is the result of ``run_outcomes``."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    lit,
    percentile_approx,
    try_divide,
    unix_date,
    when,
)

from fleetlens.functions.times import int_divide, utc_day
from fleetlens.operators.joins import skew_join
from fleetlens.operators.keys import POD_KEY
from fleetlens.operators.quantiles import values_at_ranks
from fleetlens.operators.runs import (
    DECIDED_OUTCOMES,
    STARTUP_FAILURE_OUTCOMES,
    RUNNING,
    STARTED,
    SUCCEEDED,
    outcome_is,
)
from fleetlens.sources.scratch import materialize

LATENCY_QUANTILES = {"p50_s": 0.5, "p90_s": 0.9, "p99_s": 0.99}


def namespace_outcomes(runs: DataFrame) -> DataFrame:
    """Report run count, elapsed time, leftover pods and share of runs per namespace and outcome."""
    namespace_runs = F.sum("run_count").over(Window.partitionBy("namespace"))
    return (
        runs.groupBy("namespace", "outcome")
        .agg(
            F.count("*").alias("run_count"),
            F.sum("elapsed_s").alias("total_elapsed_s"),
            count_if(~col("cleanup")).alias("pods_left"),
        )
        .withColumn("share", col("run_count") / namespace_runs)
    )


def daily_health(runs: DataFrame) -> DataFrame:
    """Compute the daily and rolling seven-day success rates of decided runs per namespace."""
    window_7d = (
        Window.partitionBy("namespace").orderBy(unix_date("day")).rangeBetween(-6, 0)
    )
    success_rate_7d = try_divide(
        F.sum("succeeded_runs").over(window_7d), F.sum("decided_runs").over(window_7d)
    )
    return (
        runs.groupBy("namespace", utc_day("wait_started_at").alias("day"))
        .agg(
            F.count("*").alias("run_count"),
            count_if(outcome_is(*DECIDED_OUTCOMES)).alias("decided_runs"),
            count_if(outcome_is(SUCCEEDED)).alias("succeeded_runs"),
            count_if(outcome_is(*STARTUP_FAILURE_OUTCOMES)).alias("startup_failures"),
        )
        .withColumn("success_rate", try_divide("succeeded_runs", "decided_runs"))
        .withColumn("success_rate_7d", success_rate_7d)
    )


def latency_quantiles(runs: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Compute startup and successful completion latency quantiles per namespace and fleet-wide.

    Fleet-wide rows have a null namespace. Quantiles are approximated with mergeable sketches whose
    relative rank error is ``1 / accuracy``.
    """
    latencies = runs.select(
        "namespace",
        when(col("startup") == STARTED, col("startup_read.elapsed_s")).alias("startup"),
        when(outcome_is(SUCCEEDED), col("elapsed_s")).alias("completion"),
    )
    quantiles = percentile_approx("seconds", list(LATENCY_QUANTILES.values()), accuracy)
    return (
        latencies.unpivot("namespace", ["startup", "completion"], "measure", "seconds")
        .filter(col("seconds").isNotNull())
        .groupingSets([["measure", "namespace"], ["measure"]], "measure", "namespace")
        .agg(
            F.count("*").alias("run_count"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(LATENCY_QUANTILES)
            ),
        )
    )


def overdue_runs(runs: DataFrame, factor: float = 3) -> DataFrame:
    """Compare each active run's age to the median duration of its application's successful runs."""
    running_or_succeeded = runs.filter(outcome_is(RUNNING, SUCCEEDED))
    runs = materialize(
        running_or_succeeded.select("run_id", *POD_KEY, "outcome", "elapsed_s", "age_s")
    )
    median_bounds = values_at_ranks(
        runs.filter(outcome_is(SUCCEEDED)),
        POD_KEY,
        "elapsed_s",
        lower=lambda count: int_divide(count + 1, 2),
        upper=lambda count: int_divide(count + 2, 2),
    )
    return (
        skew_join(runs.filter(outcome_is(RUNNING)), median_bounds, POD_KEY, "left")
        .select(
            "run_id",
            *POD_KEY,
            "age_s",
            coalesce("value_count", lit(0)).alias("successes"),
            ((col("lower") + col("upper")) / 2).alias("typical_s"),
        )
        .withColumn("overdue", col("age_s") > factor * col("typical_s"))
    )
