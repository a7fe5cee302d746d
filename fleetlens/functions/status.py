"""Column expressions over the phase and container states of a pod status snapshot.

The container predicates reference only waiting reasons and exit codes, so the message columns
are pruned from queries that do not need descriptions.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_join,
    array_max,
    array_remove,
    arrays_overlap,
    coalesce,
    concat,
    concat_ws,
    format_string,
    lit,
    transform,
)

from fleetlens.functions.text import string_or_empty, stripped

# Kubernetes pod phases.
PENDING_PHASE = "Pending"
FAILED_PHASE = "Failed"
SUCCEEDED_PHASE = "Succeeded"

# Waiting reasons from which a container does not recover without intervention.
FATAL_WAITING_REASONS = (
    "CreateContainerConfigError",
    "CreateContainerError",
    "ImagePullBackOff",
    "ErrImagePull",
    "InvalidImageName",
    "CrashLoopBackOff",
)

# Termination reason of a container that ran out of memory.
OUT_OF_MEMORY = "OOMKilled"


def has_started(phase: Column) -> Column:
    """Check whether the phase is not Pending; an unknown or null phase counts as started."""
    return ~phase.eqNullSafe(PENDING_PHASE)


def is_terminal(phase: Column) -> Column:
    """Check whether the phase is Failed or Succeeded."""
    return phase.isNotNull() & phase.isin(FAILED_PHASE, SUCCEEDED_PHASE)


def all_containers(containers: Column, init_containers: Column) -> Column:
    """Concatenate regular containers and init containers, treating null arrays as empty."""
    return concat(coalesce(containers, array()), coalesce(init_containers, array()))


def _waiting_reasons(containers: Column) -> Column:
    return containers["state"]["waiting"]["reason"]


def fatal_reasons(containers: Column, init_containers: Column) -> Column:
    """Return the distinct fatal waiting reasons across all containers."""
    reasons = all_containers(
        _waiting_reasons(containers), _waiting_reasons(init_containers)
    )
    return array_intersect(lit(list(FATAL_WAITING_REASONS)), reasons)


def has_fatal_waiting_reason(containers: Column, init_containers: Column) -> Column:
    """Check whether any container has a fatal waiting reason."""
    fatal = lit(list(FATAL_WAITING_REASONS))

    def any_fatal(reasons: Column) -> Column:
        # Most containers are not waiting, so short-circuit on the much cheaper null check.
        return array_max(reasons).isNotNull() & arrays_overlap(
            reasons, fatal
        ).eqNullSafe(True)

    return any_fatal(_waiting_reasons(containers)) | any_fatal(
        _waiting_reasons(init_containers)
    )


def has_failed(phase: Column, containers: Column) -> Column:
    """Check whether the pod failed or any container exited non-zero, even in phase Succeeded."""
    exit_codes = containers["state"]["terminated"]["exit_code"]
    return (
        phase.eqNullSafe(FAILED_PHASE)
        | array_max(array_remove(exit_codes, 0)).isNotNull()
    )


def stuck_containers(containers: Column) -> Column:
    """Return the containers with a fatal waiting reason, preserving order."""
    return F.filter(
        containers,
        lambda status: status["state"]["waiting"]["reason"].isin(
            *FATAL_WAITING_REASONS
        ),
    )


def crashed_containers(containers: Column) -> Column:
    """Return the containers with a non-zero exit code, preserving order."""
    return F.filter(
        containers, lambda status: status["state"]["terminated"]["exit_code"] != 0
    )


def _container_name(status: Column) -> Column:
    return coalesce(status["name"], lit("<unknown>"))


def describe_stuck(containers: Column) -> Column:
    """Summarize the waiting reason and message of each stuck container in one line."""

    def describe(status: Column) -> Column:
        waiting = status["state"]["waiting"]
        return format_string(
            "%s reason=%s message=%s",
            _container_name(status),
            waiting["reason"],
            stripped(waiting["message"]),
        )

    return array_join(transform(containers, describe), "; ")


def describe_crashed(containers: Column) -> Column:
    """Summarize how each crashed container terminated in one line; empty if there are none."""

    def describe(status: Column) -> Column:
        terminated = status["state"]["terminated"]
        return format_string(
            "%s=exit_code:%s reason:%s message:%s",
            _container_name(status),
            terminated["exit_code"],
            string_or_empty(terminated["reason"]),
            stripped(terminated["message"]),
        )

    return concat_ws("; ", transform(containers, describe))
