"""Key columns that identify a pod, an application, a status read and a secret."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import max_by, struct

POD_KEY = ["namespace", "pod_name"]
APPLICATION = ["namespace", "application_name"]
READ_KEY = ["run_id", "seq"]
SECRET = ["namespace", "secret_name"]


def get_latest_pods(pods: DataFrame) -> DataFrame:
    """Return the latest pod per key, since a listing can include both a pod and its replacement."""
    latest_pod = max_by(
        struct(*pods.drop(*POD_KEY).columns), struct("created_at", "pod_id")
    )
    return pods.groupBy(*POD_KEY).agg(latest_pod.alias("pod")).select(*POD_KEY, "pod.*")
