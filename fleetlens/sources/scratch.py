"""Intermediate tables in the cluster's shared checkpoint directory.

A materialized table survives executor loss, truncates lineage and gives the optimizer actual sizes.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from fleetlens.session import overridden
from fleetlens.sources.files import join_path, hadoop_path, read_table, write_table

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Once a table is written, its upstream shuffle files are no longer needed. Spark would keep them
# until the next garbage collection, so a job with many steps would fill the executors' disks.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def get_shared_dir(spark: SparkSession) -> str:
    """Return a path shared by all executors: the checkpoint directory, or one in the warehouse."""
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    warehouse_dir = spark.conf.get("spark.sql.warehouse.dir")
    if warehouse_dir.startswith("file:") and sc.master.partition("[")[0] != "local":
        raise ValueError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    return join_path(warehouse_dir, "checkpoints")


def create_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Create a unique subdirectory of the shared directory, deleted on application exit."""
    scratch_dir = join_path(get_shared_dir(spark), f"{prefix}-{uuid.uuid4().hex}")
    fs, path = hadoop_path(spark, scratch_dir)
    fs.mkdirs(path)
    fs.deleteOnExit(path)
    return scratch_dir


def _write_and_reload(
    spark: SparkSession,
    rows: DataFrame,
    scratch_dir: str,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    with overridden(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
        write_table(rows, scratch_dir, mode="append", partition_by=partition_by)
    return read_table(spark, scratch_dir, schema=rows.schema)


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame for reuse. The files are deleted on application exit."""
    return _write_and_reload(
        rows.sparkSession, rows, create_scratch_dir(rows.sparkSession, "scratch")
    )


@contextmanager
def staged(
    spark: SparkSession, rows: DataFrame, partition_by: Sequence[str] = ()
) -> Iterator[DataFrame]:
    """Materialize a DataFrame for use by ``spark``, deleting the files when the context exits."""
    scratch_dir = create_scratch_dir(spark, "scratch")
    fs, path = hadoop_path(spark, scratch_dir)
    try:
        yield _write_and_reload(spark, rows, scratch_dir, partition_by)
    finally:
        fs.delete(path, True)
        fs.cancelDeleteOnExit(path)
