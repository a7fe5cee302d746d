"""The output directory where a job publishes its tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fleetlens.sources.exports import export_table, import_table
from fleetlens.sources.files import join_path
from fleetlens.sources.scratch import create_scratch_dir
from fleetlens.sources.versioned import VersionedTable


class Output:
    """Named tables under a base path, by default a scratch directory deleted on application exit."""

    def __init__(self, spark: SparkSession, base_path: str | None = None) -> None:
        self.spark = spark
        self.folder = base_path or create_scratch_dir(spark, "output")

    def path(self, name: str) -> str:
        """Return the path of the named table."""
        return join_path(self.folder, name)

    def below(self, name: str) -> "Output":
        """Return an ``Output`` for a subdirectory of related tables."""
        return Output(self.spark, self.path(name))

    def publish(
        self,
        name: str,
        df: DataFrame,
        file_format: str = "parquet",
        partition_by: Sequence[str] = (),
        rebalance: bool = True,
        **options: str,
    ) -> DataFrame:
        """Write a table, overwriting any previous output, and read it back."""
        uri = self.path(name)
        write_options = {
            "partitionOverwriteMode": "static",
            "rebalance": rebalance,
            **options,
        }
        export_table(df, uri, file_format, "overwrite", partition_by, **write_options)
        return import_table(self.spark, uri, file_format, df.schema, **options)

    def quarantine(self, name: str, df: DataFrame) -> DataFrame:
        """Write rows that need review to a quarantine table instead of failing the job."""
        return self.publish(f"quarantine/{name}", df)

    def table(
        self,
        name: str,
        schema: StructType | str,
        keys: Sequence[str] = (),
        bucket_by: Sequence[str] = (),
    ) -> VersionedTable:
        """Return a versioned table for incremental updates, bucketed by its keys by default."""
        table_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        return VersionedTable(
            self.spark, self.path(name), table_schema, keys, bucket_by or keys
        )
