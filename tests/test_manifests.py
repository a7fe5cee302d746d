import json

import pytest
import yaml

from fleetlens.plans.sessions.jobs import executor_templates
from fleetlens.plans.submissions.jobs import driver_manifests
from tests.builders import write_input_tables, session, submission
from tests.odd_fleet import build_driver_labels

PLACEMENT = {
    "nodeSelector": {"dedicated": "spark"},
    "tolerations": [
        {
            "key": "dedicated",
            "operator": "Equal",
            "value": "spark",
            "effect": "NoSchedule",
        }
    ],
}


def read_part_files(directory) -> str:
    return "".join(
        path.read_text(encoding="utf-8") for path in directory.glob("part-*")
    )


def test_driver_manifests_are_complete_and_partitioned_by_namespace(spark, tmp_path):
    rows = [submission(1, secrets_csv="db, s3"), submission(2, namespace="test")]
    driver_manifests(
        spark, write_input_tables(tmp_path, submissions=rows), str(tmp_path)
    )
    manifest = json.loads(read_part_files(tmp_path / "driver_manifests/namespace=prod"))
    (container,) = manifest["spec"].pop("containers")
    assert manifest == {
        "apiVersion": "v1",
        "kind": "Pod",
        "metadata": {
            "name": "etl",
            "namespace": "prod",
            "labels": build_driver_labels("etl", "prod", None),
            "annotations": {"fleetlens/source-id": "1"},
        },
        "spec": {
            "restartPolicy": "Never",
            "serviceAccountName": "spark",
            "imagePullSecrets": [{"name": "docker-registry-creds"}],
            **PLACEMENT,
        },
    }
    assert container == {
        "name": "spark-driver",
        "image": "etl:1",
        "imagePullPolicy": "Always",
        "command": [
            "python3",
            "-m",
            "fleetlens",
            "jobs.Etl",
            "--application-name",
            "etl",
        ],
        "resources": {"requests": {"memory": "1G", "cpu": "1"}},
        "env": [
            {"name": "FLEET_NAMESPACE", "value": "prod"},
            {"name": "FLEET_SECRETS", "value": "db, s3"},
        ],
        "envFrom": [{"secretRef": {"name": "db"}}, {"secretRef": {"name": " s3"}}],
    }
    manifest_without_secrets = json.loads(
        read_part_files(tmp_path / "driver_manifests/namespace=test")
    )
    assert "envFrom" not in manifest_without_secrets["spec"]["containers"][0]
    assert len(manifest_without_secrets["spec"]["containers"][0]["env"]) == 1


@pytest.mark.parametrize("in_cluster", [True, False])
def test_executor_templates_are_written_as_yaml_stream(spark, tmp_path, in_cluster):
    special_chars_name = 'yes: "no"\n\x7f\x85\u2028\ufffe \U0001f600 \\'
    rows = [
        session(1, secrets_csv="db"),
        session(2, app_name=special_chars_name),
        session(3, namespace=""),
    ]
    data_dir = write_input_tables(tmp_path, spark_sessions=rows)
    result_df = executor_templates(
        spark, data_dir, str(tmp_path), in_cluster=in_cluster
    )
    assert result_df.first().node_selector == (
        "dedicated=spark" if in_cluster else None
    )
    documents = yaml.safe_load_all(read_part_files(tmp_path / "executor_templates"))
    specs = {
        pod["metadata"]["labels"]["application_name"]: pod["spec"] for pod in documents
    }
    container = {
        "name": "spark-executor",
        "env": [
            {"name": "HOME", "value": "/tmp"},
            {"name": "PYSPARK_PYTHON", "value": "python3"},
        ],
    }
    container_with_secret = container | {"envFrom": [{"secretRef": {"name": "db"}}]}
    placement = PLACEMENT if in_cluster else {}
    assert specs == {
        "etl": {"containers": [container_with_secret], **placement},
        special_chars_name: {"containers": [container], **placement},
    }
    assert (
        spark.read.parquet(str(tmp_path / "quarantine/sessions")).first().session_id
        == 3
    )
