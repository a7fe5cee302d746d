"""Settings for S3-compatible storage through Hadoop's S3A connector.

The cluster needs the ``hadoop-aws`` and ``spark-hadoop-cloud`` JARs that match its Spark build.
"""

from dataclasses import dataclass

from pyspark.sql import SparkSession

# Spark only uses an S3A committer if both of these classes are set on the session.
COMMIT_PROTOCOL_CONF = {
    "spark.sql.sources.commitProtocolClass": (
        "org.apache.spark.internal.io.cloud.PathOutputCommitProtocol"
    ),
    "spark.sql.parquet.output.committer.class": (
        "org.apache.spark.internal.io.cloud.BindingParquetOutputCommitter"
    ),
}

POD_CREDENTIALS_PROVIDER = (
    "software.amazon.awssdk.auth.credentials.ContainerCredentialsProvider"
)


@dataclass(frozen=True)
class ObjectStore:
    """Object store configuration that authenticates with pod identity instead of access keys.

    Tasks upload their files and the directory committer completes the uploads when the job
    commits, so nothing is renamed and the tasks of a failed job publish nothing.
    """

    endpoint: str | None = None
    region: str | None = None
    credentials_provider: str = POD_CREDENTIALS_PROVIDER

    def hadoop_options(self) -> dict[str, str]:
        """Return the S3A settings as options for a single read or write."""
        options = {
            "fs.s3a.aws.credentials.provider": self.credentials_provider,
            "fs.s3a.committer.name": "directory",
            "fs.s3a.committer.magic.enabled": "false",
            "fs.s3a.committer.staging.conflict-mode": "append",
        }
        if self.endpoint:
            options |= {
                "fs.s3a.endpoint": self.endpoint,
                "fs.s3a.path.style.access": "true",
            }
        if self.region:
            options["fs.s3a.endpoint.region"] = self.region
        return options

    def session_settings(self, use_committer: bool = True) -> dict[str, str]:
        """Return the S3A config for a new session, with fallback to node credentials disabled.

        If ``use_committer`` is false, the config is safe on a cluster that lacks the JARs.
        """
        return {
            **{
                f"spark.hadoop.{key}": value
                for key, value in self.hadoop_options().items()
            },
            **(COMMIT_PROTOCOL_CONF if use_committer else {}),
            "spark.executorEnv.AWS_EC2_METADATA_DISABLED": "true",
            "spark.kubernetes.driverEnv.AWS_EC2_METADATA_DISABLED": "true",
        }


def is_object_store(uri: object) -> bool:
    """Return whether the value is an S3A URI."""
    return str(uri).startswith("s3a://")


def object_store_options(spark: SparkSession, uri: str) -> dict[str, str]:
    """For an object store URI, return the default S3A options not already set on the session."""
    defaults = ObjectStore().hadoop_options() if is_object_store(uri) else {}
    return {
        key: value
        for key, value in defaults.items()
        if not (
            spark.conf.get(key, None) or spark.conf.get(f"spark.hadoop.{key}", None)
        )
    }


def require_safe_commits(spark: SparkSession, uri: str) -> None:
    """Raise ``ValueError`` if an object store write would silently use a rename-based committer."""
    misconfigured_keys = [
        key
        for key, value in COMMIT_PROTOCOL_CONF.items()
        if spark.conf.get(key, None) != value
    ]
    if is_object_store(uri) and misconfigured_keys:
        raise ValueError(
            f"writing to {uri} needs {', '.join(misconfigured_keys)}; see ObjectStore"
        )
