"""Live pod counts per namespace and phase."""

from pyspark.sql import DataFrame

from fleetlens.operators import pod_feed
from fleetlens.operators.keys import POD_KEY
from fleetlens.sources.output import Output
from fleetlens.streaming.runner import StreamJob


class PodCountStream(StreamJob):
    """Maintains ``pod_census`` from an initial pod listing and a stream of pod changes.

    ``state/pods`` stores the latest change for each pod. Invalid documents are written to
    ``quarantine/pod_changes``.
    """

    name = "pod_census"

    def __init__(self, changes: DataFrame, pods: DataFrame, output: Output) -> None:
        super().__init__(pod_feed.parse_changes(changes), output)
        initial_inventory = pod_feed.inventory_from_listing(pods)
        invalid_changes = pod_feed.invalid_changes(self.stream)
        self.pods = self.table("state/pods", initial_inventory.schema, POD_KEY)
        self.counts = self.table(
            self.name, pod_feed.count_pods_by_phase(initial_inventory).schema
        )
        self.rejects = self.table(
            "quarantine/pod_changes", invalid_changes.schema, ["change_id"]
        )
        self.pods.start_with(initial_inventory)
        self.counts.start_with(pod_feed.count_pods_by_phase(self.pods.read()))

    def apply_batch(self, batch: DataFrame, version: int) -> None:
        self.rejects.write(pod_feed.invalid_changes(batch), version)
        existing_pods = self.pods.read(
            before=version, among=batch.dropna(subset=POD_KEY)
        )
        self.pods.write(pod_feed.inventory_updates(batch, existing_pods), version)
        counts = self.counts.read(before=version)
        updated_counts = pod_feed.update_pod_counts(
            counts, existing_pods, self.pods.written_by(version)
        )
        self.counts.replace(updated_counts, version)

    def read(self) -> DataFrame:
        return self.counts.read()
