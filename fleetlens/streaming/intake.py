"""Validate incoming submissions and match them against the pod listing."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from fleetlens.operators.matching import MATCH_KEY, pod_match_key, lookup_unique
from fleetlens.operators.submissions import (
    to_pod_requests,
    validate_submissions,
    rejected_submissions,
)
from fleetlens.sources.output import Output
from fleetlens.sources.schemas import TABLES
from fleetlens.sources.scratch import staged
from fleetlens.streaming.submissions import DeduplicatedSubmissionStream

REQUEST_SCHEMA = """submission_id bigint, submitted_at timestamp, namespace string,
    pod_name string, image string, classpath string, memory_request string, cpu_request string,
    secrets_csv string, labels map<string,string>, fingerprint string, status string,
    matched_pod string"""
REJECT_SCHEMA = f"{TABLES['submissions'].schema}, errors string"


class IntakeStream(DeduplicatedSubmissionStream):
    """Routes each submission to ``accepted_requests`` or ``quarantine/intake``.

    On the first run, pods are stored in ``state/selectable_pods``, bucketed by fingerprint, so each
    batch reads only the candidate pods for its requests.
    """

    name = "accepted_requests"

    def __init__(self, submissions: DataFrame, pods: DataFrame, output: Output) -> None:
        super().__init__(submissions, output)
        selectable_pods = pods.select("pod_name", "labels", *pod_match_key()).dropna(
            subset=MATCH_KEY
        )
        self.pods = self.table(
            "state/selectable_pods", selectable_pods.schema, bucket_by=MATCH_KEY
        )
        self.pods.start_with(selectable_pods)
        self.requests = self.table(self.name, REQUEST_SCHEMA)
        self.rejects = self.table("quarantine/intake", REJECT_SCHEMA)

    def apply_new(self, submissions: DataFrame, version: int) -> None:
        with staged(
            self.output.spark, to_pod_requests(validate_submissions(submissions))
        ) as requests:
            lookups = lookup_unique(requests, self.pods.read(among=requests))
            self.requests.write(
                lookups.withColumn("matched_pod", col("pod.pod_name")), version
            )
        self.rejects.write(rejected_submissions(submissions), version)

    def read(self) -> DataFrame:
        accepted = self.requests.read().select(
            "submission_id",
            "status",
            lit("").alias("errors"),
            "fingerprint",
            "matched_pod",
        )
        rejected = self.rejects.read().select(
            "submission_id", lit("REJECTED").alias("status"), "errors"
        )
        return accepted.unionByName(rejected, allowMissingColumns=True)
