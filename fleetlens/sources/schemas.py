"""Explicit schemas for the input tables; schemas are never inferred from files."""

from typing import NamedTuple


class TableSpec(NamedTuple):
    """An input table's schema and deduplication ``key``; logs have at-least-once delivery."""

    schema: str
    key: tuple[str, ...]


CONTAINER_STATUSES_SCHEMA = """array<struct<
    name: string,
    state: struct<
        waiting: struct<reason: string, message: string>,
        terminated: struct<exit_code: int, reason: string, message: string>>>>"""

TABLES = {
    "submissions": TableSpec(
        """submission_id bigint, submitted_at timestamp, application_name string, namespace string,
        image string, classpath string, memory_request string, cpu_request string,
        secrets_csv string, user_labels map<string,string>""",
        ("submission_id",),
    ),
    "supplied_args": TableSpec(
        "submission_id bigint, pos int, option string, value string",
        ("submission_id", "pos"),
    ),
    "observations": TableSpec(
        f"""run_id bigint, seq int, namespace string, pod_name string, wait_started_at timestamp,
        observed_at timestamp, received_at timestamp, phase string,
        container_statuses {CONTAINER_STATUSES_SCHEMA}, init_container_statuses {CONTAINER_STATUSES_SCHEMA}""",
        ("run_id", "seq"),
    ),
    "attempts": TableSpec(
        """call_id bigint, attempt int, submission_id bigint, verb string, attempted_at timestamp,
        latency_ms int, ok boolean, http_status int, error string""",
        ("call_id", "attempt"),
    ),
    "spark_sessions": TableSpec(
        """session_id bigint, submission_id bigint, opened_at timestamp, closed_at timestamp,
        app_name string, namespace string, api_host string, api_port string, driver_host string,
        executor_image string, template_file string, executor_instances int, executor_cores int,
        executor_memory string, jars_packages string, secrets_csv string,
        extra_conf map<string,string>""",
        ("session_id",),
    ),
    "conf_defaults": TableSpec(
        "conf_key string, conf_value string",
        ("conf_key",),
    ),
    "pods": TableSpec(
        """pod_id bigint, namespace string, pod_name string, created_at timestamp, phase string,
        image string, memory_request string, cpu_request string, labels map<string,string>""",
        ("pod_id",),
    ),
    "pod_changes": TableSpec(
        "change_id bigint, received_at timestamp, change_type string, document string",
        ("change_id",),
    ),
    "secret_catalog": TableSpec(
        """secret_id bigint, namespace string, secret_name string, created_at timestamp,
        deleted_at timestamp""",
        ("secret_id",),
    ),
    "job_classes": TableSpec(
        "job_class string, bases array<string>, is_abstract boolean",
        ("job_class",),
    ),
    "arg_declarations": TableSpec(
        """job_class string, depth int, name string, is_argument boolean, required boolean,
        tooltip string""",
        ("job_class", "depth", "name"),
    ),
}

# The subset of Kubernetes pod document fields stored in the inventory.
POD_DOCUMENT_SCHEMA = """struct<
    metadata: struct<
        name: string, namespace: string, creationTimestamp: string, labels: map<string,string>>,
    spec: struct<containers: array<struct<image: string>>>,
    status: struct<
        phase: string,
        containerStatuses: array<struct<state: struct<terminated: struct<exitCode: double>>>>>>"""

LINE_ITEMS_SCHEMA = """l_orderkey bigint, l_partkey bigint, l_suppkey bigint, l_linenumber int,
    l_quantity double, l_extendedprice double, l_discount double, l_tax double,
    l_returnflag string, l_linestatus string, l_shipdate timestamp_ntz"""
