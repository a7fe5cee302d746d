"""Kubernetes pod manifests for drivers and executors, built as nested columns.

Null fields are omitted when a manifest is serialized to JSON.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    lit,
    transform,
    when,
)

from fleetlens.functions.documents import document
from fleetlens.functions.labels import EXECUTOR, merge_labels
from fleetlens.functions.maps import string_map
from fleetlens.functions.text import split_commas, is_non_empty

# Pod settings shared across the fleet.
DRIVER_CONTAINER_NAME = "spark-driver"
EXECUTOR_CONTAINER_NAME = "spark-executor"
SERVICE_ACCOUNT = "spark"
IMAGE_PULL_SECRET = "docker-registry-creds"
NODE_SELECTOR = {"dedicated": "spark"}
EXECUTOR_ENVIRONMENT = {"HOME": "/tmp", "PYSPARK_PYTHON": "python3"}

LAUNCH_COMMAND = ("python3", "-m", "fleetlens")
NAMESPACE_ENV_VAR = "FLEET_NAMESPACE"
SECRETS_ENV_VAR = "FLEET_SECRETS"
SOURCE_ANNOTATION = "fleetlens/source-id"


def _build_pod_manifest(
    source_id_col: str, metadata: dict, container: dict, spec: dict, in_cluster: bool
) -> Column:
    """Build a single-container pod manifest that loads the row's secrets.

    If ``in_cluster`` is set, the pod is scheduled on the dedicated Spark nodes.
    """
    secrets = col("secrets_csv")
    secret_refs = transform(
        split_commas(secrets), lambda name: document({"secretRef": {"name": name}})
    )
    scheduling = {
        "nodeSelector": string_map(NODE_SELECTOR),
        "tolerations": [
            {"key": key, "operator": "Equal", "value": value, "effect": "NoSchedule"}
            for key, value in NODE_SELECTOR.items()
        ],
    }
    annotations = string_map({SOURCE_ANNOTATION: col(source_id_col).cast("string")})
    containers = [container | {"envFrom": when(is_non_empty(secrets), secret_refs)}]
    return document(
        {
            "apiVersion": "v1",
            "kind": "Pod",
            "metadata": metadata | {"annotations": annotations},
            "spec": {"containers": containers}
            | spec
            | (scheduling if in_cluster else {}),
        }
    )


def driver_manifests(
    requests: DataFrame,
    command: Sequence[str] = LAUNCH_COMMAND,
    in_cluster: bool = True,
) -> DataFrame:
    """Build one driver pod manifest per request, with a column per top-level field."""
    secrets = col("secrets_csv")
    namespace = col("namespace")
    name = col("pod_name")
    env_vars = [
        {"name": NAMESPACE_ENV_VAR, "value": namespace},
        when(
            is_non_empty(secrets), document({"name": SECRETS_ENV_VAR, "value": secrets})
        ),
    ]
    container = {
        "name": DRIVER_CONTAINER_NAME,
        "image": col("image"),
        "imagePullPolicy": "Always",
        "command": [*command, col("classpath"), "--application-name", name],
        "resources": {
            "requests": {"memory": col("memory_request"), "cpu": col("cpu_request")}
        },
        "env": array_compact(document(env_vars)),
    }
    spec = {
        "restartPolicy": "Never",
        "serviceAccountName": SERVICE_ACCOUNT,
        "imagePullSecrets": [{"name": IMAGE_PULL_SECRET}],
    }
    metadata = {"name": name, "namespace": namespace, "labels": col("labels")}
    pod = _build_pod_manifest("submission_id", metadata, container, spec, in_cluster)
    return requests.select(pod.alias("pod")).select("pod.*")


def executor_templates(sessions: DataFrame, in_cluster: bool = True) -> DataFrame:
    """Build one executor pod template per accepted session, with a column per top-level field."""
    container = {
        "name": EXECUTOR_CONTAINER_NAME,
        "env": [
            {"name": name, "value": value}
            for name, value in EXECUTOR_ENVIRONMENT.items()
        ],
    }
    metadata = {
        "labels": merge_labels(col("app_name"), col("namespace"), lit(EXECUTOR))
    }
    pod = _build_pod_manifest("session_id", metadata, container, {}, in_cluster)
    return sessions.select(pod.alias("pod")).select("pod.*")


def source_id() -> Column:
    """Return the ID of the submission or session that a pod manifest was built for."""
    return col("metadata.annotations")[SOURCE_ANNOTATION].cast("long")


def pod_container() -> Column:
    """Return the single container of a pod manifest."""
    return col("spec.containers")[0]


def pod_secret_names() -> Column:
    """Return the names of the secrets that a pod manifest references, in order."""
    return coalesce(pod_container()["envFrom"]["secretRef"]["name"], array())
