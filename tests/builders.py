"""Test row builders with sensible defaults. All names, including secret names, are fictitious."""

import json
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fleetlens.sources.schemas import LINE_ITEMS_SCHEMA, TABLES

MONDAY = datetime(2025, 3, 24, tzinfo=UTC)
HOUR, DAY = 3600, 86_400

SCHEMAS = {name: table.schema for name, table in TABLES.items()} | {
    "lineitem": LINE_ITEMS_SCHEMA
}


def at(seconds: float) -> datetime:
    return MONDAY + timedelta(seconds=seconds)


def _to_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    )


def make_df(table_name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with the table's schema, filling missing columns with null."""
    return SparkSession.active().createDataFrame(_to_arrow_table(table_name, rows))


def write_input_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Append one Parquet file to each given table in ``data_dir`` and return the directory."""
    for table_name, rows in tables.items():
        path = data_dir / f"{table_name}.parquet"
        path.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            _to_arrow_table(table_name, rows),
            path / f"part-{len(list(path.iterdir()))}.parquet",
        )
    return str(data_dir)


def submission(submission_id: int, seconds: float = 0, **columns) -> dict:
    return {
        "submission_id": submission_id,
        "submitted_at": at(seconds),
        "application_name": "etl",
        "namespace": "prod",
        "image": "etl:1",
        "classpath": "jobs.Etl",
    } | columns


def waiting(
    reason: str | None, message: str | None = None, name: str | None = "main"
) -> dict:
    return {"name": name, "state": {"waiting": {"reason": reason, "message": message}}}


def exited(
    code: int | None, reason=None, message=None, name: str | None = "main"
) -> dict:
    terminated_state = {"exit_code": code, "reason": reason, "message": message}
    return {"name": name, "state": {"terminated": terminated_state}}


def read(
    run_id: int, seq: int, phase: str | None, seconds: float, *containers, **columns
) -> dict:
    return {
        "run_id": run_id,
        "seq": seq,
        "namespace": "prod",
        "pod_name": "etl",
        "wait_started_at": at(0),
        "observed_at": at(seconds),
        "received_at": at(seconds),
        "phase": phase,
        "container_statuses": list(containers) or None,
    } | columns


def run(
    run_id: int, phase: str, start: float, end: float, *containers, **columns
) -> dict:
    """Build a run that consists of a single observation."""
    return read(
        run_id, 0, phase, end, *containers, wait_started_at=at(start), **columns
    )


def pod(pod_id: int, pod_name: str, labels: dict | None = None, **columns) -> dict:
    return {
        "pod_id": pod_id,
        "namespace": "prod",
        "pod_name": pod_name,
        "created_at": at(0),
        "phase": "Running",
        "labels": labels,
    } | columns


def pod_document(name: str, phase: str | None = "Running") -> str:
    return json.dumps(
        {"metadata": {"namespace": "prod", "name": name}, "status": {"phase": phase}}
    )


def change(change_id: int, change_type: str, document: str | None) -> dict:
    return {
        "change_id": change_id,
        "received_at": at(0),
        "change_type": change_type,
        "document": document,
    }


def attempt(
    call_id: int, attempt_number: int, ok: bool, seconds: float = 0, **columns
) -> dict:
    return {
        "call_id": call_id,
        "attempt": attempt_number,
        "submission_id": call_id,
        "verb": "read",
        "attempted_at": at(seconds),
        "ok": ok,
    } | columns


def session(session_id: int, seconds: float = 0, **columns) -> dict:
    return {
        "session_id": session_id,
        "submission_id": session_id,
        "opened_at": at(seconds),
        "app_name": "etl",
        "namespace": "prod",
    } | columns
