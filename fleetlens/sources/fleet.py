"""Batch and streaming readers for a fleet's history tables."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from fleetlens.session import configure, limit_scan_partition_size
from fleetlens.sources.files import join_path, literal_path, read_table
from fleetlens.sources.object_store import object_store_options
from fleetlens.sources.schemas import TABLES

FILE_SCHEMA = "path string, length bigint, modified_us bigint"


@dataclass(frozen=True)
class Fleet:
    """Input tables under one path, each a Parquet file or directory named ``<table>.parquet``."""

    spark: SparkSession
    folder: str

    def __post_init__(self) -> None:
        limit_scan_partition_size(configure(self.spark))

    def __getitem__(self, table: str) -> DataFrame:
        """Read a raw table, including duplicates."""
        return read_table(self.spark, self._uri(table), schema=TABLES[table].schema)

    def files(self, table: str) -> DataFrame:
        """List a table's files as ``FILE_SCHEMA`` rows without opening them."""
        files_df = read_table(
            self.spark, self._uri(table), "binaryFile", recursiveFileLookup="true"
        )
        return files_df.selectExpr(
            "path", "length", "unix_micros(modificationTime) AS modified_us"
        )

    def read_files(self, table: str, paths: Sequence[str]) -> DataFrame:
        """Read a subset of a table's files, given paths returned by ``files``."""
        reader = self.spark.read.options(
            **object_store_options(self.spark, self.folder)
        )
        return reader.schema(TABLES[table].schema).parquet(*map(literal_path, paths))

    def stream(self, table: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table as a stream that picks up new files."""
        reader = self.spark.readStream.schema(TABLES[table].schema)
        reader = reader.options(**object_store_options(self.spark, self.folder))
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The file stream source rejects a single-file path but accepts a glob that matches it.
        return reader.parquet(join_path(self.folder, f"{{{table}.parquet}}"))

    def _uri(self, table: str) -> str:
        return join_path(self.folder, f"{table}.parquet")
