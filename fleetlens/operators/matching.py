"""Get-or-create logic: match requests to pods by label selector and choose an action.

A busy application repeats the same identity across many requests, and many pods may match it. To
avoid a many-to-many join, pods are matched once per identity and the result is joined back.
Request-pod pairs are only produced when the caller needs the pairs themselves.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    any_value,
    coalesce,
    col,
    count,
    explode,
    lit,
    min_by,
    struct,
    when,
)

from fleetlens.functions.labels import (
    DRIVER,
    FINGERPRINT_LABEL,
    merge_labels,
    matches_selector,
    unmatched_labels,
    without_fingerprint,
)
from fleetlens.functions.status import is_terminal
from fleetlens.operators.joins import skew_join
from fleetlens.operators.keys import POD_KEY, get_latest_pods
from fleetlens.operators.submissions import build_requests, distinct_identities
from fleetlens.sources.scratch import materialize

ABSENT = "ABSENT"
FOUND = "FOUND"
AMBIGUOUS = "AMBIGUOUS"
CREATE = "CREATE"
REUSE = "REUSE"
CONFLICT = "CONFLICT"

MATCH_KEY = ["namespace", "fingerprint"]

# The only request columns needed by ``reconcile_requests``, which scans the requests twice.
REQUEST_COLUMNS = ["submission_id", "identity", *POD_KEY, "user_labels"]


def pod_match_key() -> list[Column]:
    """Return a listed pod's ``MATCH_KEY`` columns. Only requests with the same key can match it."""
    return [col("namespace"), col("labels")[FINGERPRINT_LABEL].alias("fingerprint")]


def _join_matching_pods(identities: DataFrame, pods: DataFrame) -> DataFrame:
    """Join each ``identity`` to every ``pod`` that matches its selector.

    Every selector includes the fingerprint, which turns label containment into an equi-join.
    """
    candidates = pods.select(
        *pod_match_key(),
        col("labels").alias("carried"),
        struct(*pods.drop("labels").columns).alias("pod"),
    )
    joined = skew_join(candidates, identities, MATCH_KEY)
    return joined.filter(matches_selector(col("labels"), col("carried"))).select(
        "identity", "pod"
    )


def _with_match_status(
    df: DataFrame, identities: DataFrame, pods: DataFrame
) -> DataFrame:
    identity_matches = (
        _join_matching_pods(identities, pods)
        .groupBy("identity")
        .agg(count("*").alias("match_count"), any_value("pod").alias("pod"))
    )
    match_count = coalesce("match_count", lit(0))
    return skew_join(df, identity_matches, ["identity"], "left").withColumns(
        {
            "match_count": match_count,
            "status": when(match_count == 0, ABSENT)
            .when(match_count == 1, FOUND)
            .otherwise(AMBIGUOUS),
            "pod": when(match_count == 1, col("pod")),
        }
    )


def match_selectors(requests: DataFrame, pods: DataFrame) -> DataFrame:
    """Pair each request with every pod in its namespace that has all of its labels."""
    pairs = skew_join(
        requests, _join_matching_pods(distinct_identities(requests), pods), ["identity"]
    )
    return pairs.select("submission_id", "pod.pod_id", "pod.namespace", "pod.pod_name")


def lookup_unique(requests: DataFrame, pods: DataFrame) -> DataFrame:
    """Add ``match_count``, ``status`` and, if there is exactly one match, the matching ``pod``."""
    return _with_match_status(requests, distinct_identities(requests), pods)


def with_name_taken(
    requests: DataFrame, pods: DataFrame, *, hot_names: bool = True
) -> DataFrame:
    """Add ``name_taken``: whether a listed pod already has the requested pod name.

    Set ``hot_names=False`` if the requests are already grouped by name. They have no key skew, so
    a plain join can reuse their partitioning.
    """
    existing_names = (
        pods.select(*POD_KEY).distinct().withColumn("name_taken", lit(True))
    )
    if hot_names:
        joined = skew_join(requests, existing_names, POD_KEY, "left")
    else:
        joined = requests.join(existing_names, POD_KEY, "left")
    return joined.fillna({"name_taken": False})


def _selects_pod_of(creator: Column) -> Column:
    """Check whether an identity's selector matches the same-named pod created by ``creator``."""
    selector, pod_labels = (
        merge_labels(col("pod_name"), col("namespace"), lit(DRIVER), user_labels)
        for user_labels in (col("user_labels"), creator["user_labels"])
    )
    is_creator = col("first_submission_id") == creator["first_submission_id"]
    same_fingerprint = col("fingerprint") == creator["fingerprint"]
    return same_fingerprint & (
        is_creator | matches_selector(without_fingerprint(selector), pod_labels)
    )


def reconcile_requests(requests: DataFrame, pods: DataFrame) -> DataFrame:
    """Determine the get-or-create ``action`` and target ``pod_name`` for each request.

    Among requests for the same unused name, the lowest submission ID creates the pod. The others
    reuse that pod if their selector matches it, and conflict otherwise. Merged labels mostly
    duplicate the name, so they are shuffled only for the join with the listed pods.
    """
    status = col("status")
    creator_cols = ["first_submission_id", "fingerprint", "user_labels"]
    required_cols = ["identity", *POD_KEY, *creator_cols]
    identities = materialize(
        distinct_identities(requests).select(*required_cols, "labels")
    )
    match_results = _with_match_status(identities, identities, pods)
    match_results = materialize(
        match_results.select(*required_cols, status, col("pod.pod_name").alias("match"))
    )
    candidate_creators = (
        match_results.filter(status == ABSENT)
        .groupBy(*POD_KEY)
        .agg(min_by(struct(*creator_cols), "first_submission_id").alias("creator"))
    )
    creators = with_name_taken(candidate_creators, pods, hot_names=False).filter(
        ~col("name_taken")
    )
    non_creator_action = (
        when(status == AMBIGUOUS, AMBIGUOUS)
        .when(status == FOUND, REUSE)
        .when(_selects_pod_of(col("creator")), REUSE)
        .otherwise(CONFLICT)
    )
    decisions = skew_join(match_results, creators, POD_KEY, "left").select(
        "identity",
        "namespace",
        non_creator_action.alias("action"),
        col("creator.first_submission_id").alias("creator_id"),
        when(status != AMBIGUOUS, coalesce("match", "pod_name")).alias("pod_name"),
    )
    action = coalesce(when(col("submission_id") == col("creator_id"), CREATE), "action")
    return skew_join(
        requests.select("submission_id", "identity"), decisions, ["identity"]
    ).select("submission_id", "namespace", action.alias("action"), "pod_name")


def pods_to_create(submissions: DataFrame, placements: DataFrame) -> DataFrame:
    """Return the requests that ``reconcile_requests`` assigned the CREATE action.

    Deduplicating first removes any skew on ``submission_id``, and the join reuses that shuffle.
    """
    creators = placements.filter(col("action") == CREATE)
    return build_requests(submissions).join(creators, "submission_id", "left_semi")


def name_conflict_labels(requests: DataFrame, pods: DataFrame) -> DataFrame:
    """Return each unmatched request's labels that are missing or differ on the same-named pod."""
    matched = (
        _join_matching_pods(distinct_identities(requests), pods)
        .select("identity")
        .distinct()
    )
    unmatched = skew_join(requests, matched, ["identity"], "left_anti")
    latest_pods = get_latest_pods(pods).select(
        *POD_KEY, "pod_id", col("labels").alias("carried")
    )
    label_mismatches = explode(unmatched_labels(col("labels"), col("carried")))
    pod_value = col("carried")[col("label_key")]
    return (
        skew_join(unmatched, latest_pods, POD_KEY)
        .select(
            "submission_id",
            "pod_id",
            "carried",
            label_mismatches.alias("label_key", "wanted_value"),
        )
        .select(
            "submission_id",
            "label_key",
            "pod_id",
            "wanted_value",
            pod_value.alias("pod_value"),
            when(pod_value.isNull(), "MISSING")
            .otherwise("DIFFERENT")
            .alias("difference"),
        )
    )


def stale_pod_reuse(requests: DataFrame, pods: DataFrame) -> DataFrame:
    """Find requests whose only matching pod has finished or was created with a different spec."""
    pod = col("pod")
    flags = {
        "image_differs": ~pod["image"].eqNullSafe(col("image")),
        "memory_differs": ~pod["memory_request"].eqNullSafe(col("memory_request")),
        "cpu_differs": ~pod["cpu_request"].eqNullSafe(col("cpu_request")),
        "already_finished": is_terminal(pod["phase"]),
    }
    return (
        lookup_unique(requests, pods)
        .filter(col("status") == FOUND)
        .withColumns(flags)
        .filter(" OR ".join(flags))
        .select("submission_id", "pod.pod_id", *flags)
    )
