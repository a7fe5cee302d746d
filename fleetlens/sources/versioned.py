"""Crash-safe, versioned Parquet tables with incremental updates and merge-on-read.

Each batch is a regular Spark write to its own version directory, and is committed once Spark
writes the ``_SUCCESS`` marker. Rows are bucketed into directories by a hash of their key::

    changes/version=7/bucket=3of8/      inserts, updates and deletes from batch 7 in bucket 3
    snapshots/version=5/bucket=3of8/    full contents of that bucket as of batch 5

A batch therefore writes only its own rows and reads only the affected buckets: the latest snapshot
of each, plus subsequent changes. Concurrent writers are not supported.
"""

import re
from collections import Counter
from collections.abc import Collection, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    concat,
    explode,
    lit,
    map_entries,
    max_by,
    pmod,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import MapType, StructField, StructType

from fleetlens.sources.files import join_path, hadoop_path, glob_paths, write_table

NUM_BUCKETS_KEY = "spark.fleetlens.table.buckets"
MAX_CHANGES_KEY = "spark.fleetlens.table.maxChanges"

_DEFAULT_CONF = {NUM_BUCKETS_KEY: "8", MAX_CHANGES_KEY: "16"}
_CHANGES, _SNAPSHOTS = "changes", "snapshots"
_VERSION = "version"
_BUCKET = "bucket"
_DELETED = "_deleted"


class _BucketVersion(NamedTuple):
    """The partition directory for one bucket of one version."""

    kind: str
    version: int
    bucket: str


def _active_parts(parts: Sequence[_BucketVersion]) -> list[_BucketVersion]:
    """Return the partitions that have not been superseded by a snapshot."""
    latest_snapshots = {
        part.bucket: part for part in sorted(parts) if part.kind == _SNAPSHOTS
    }
    return [
        part
        for part in parts
        if (base := latest_snapshots.get(part.bucket, part)) == part
        or part.version > base.version
    ]


def _to_comparable(column: StructField) -> Column:
    is_map = isinstance(column.dataType, MapType)
    return sort_array(map_entries(column.name)) if is_map else col(column.name)


@dataclass(frozen=True)
class VersionedTable:
    """A table that keeps the latest row per ``keys``, or is append-only if it has no keys.

    Rows can be looked up by the ``bucket_by`` columns. Writers with their own batch IDs pass
    ``version``; rewriting a committed version is a no-op, which makes batch replay
    idempotent. If ``version`` is omitted, each write first compacts the table as needed.
    """

    spark: SparkSession
    folder: str
    schema: StructType
    keys: Sequence[str] = ()
    bucket_by: Sequence[str] = ()
    _written: set[tuple[str, int]] = field(default_factory=set, init=False, repr=False)

    def versions(self) -> list[int]:
        """Return the committed versions, oldest first."""
        return sorted({version for _, version in self._finished()})

    def write(self, df: DataFrame, version: int | None = None) -> None:
        """Upsert rows by key, or append them if the table has no keys."""
        self._commit(_CHANGES, self._live(df), version)

    def write_differences(self, df: DataFrame, delete_others: bool = False) -> None:
        """Upsert only new or changed rows, optionally deleting keys that are absent from ``df``."""
        self.compact()
        existing_df = self.read()
        row_struct = struct(*map(_to_comparable, self.schema))
        upserts_df = df.join(
            existing_df.select(row_struct.alias("stored")),
            row_struct == col("stored"),
            "left_anti",
        )
        deletes_df = (
            existing_df.join(df, list(self.keys), "left_anti")
            if delete_others
            else existing_df.limit(0)
        )
        self.change(upserts_df, deletes_df, self._next_version())

    def change(
        self, df: DataFrame, deleted_keys: DataFrame, version: int | None = None
    ) -> None:
        """Apply deletes and then upserts as a single version. Deleted keys need not exist."""
        tombstones_df = deleted_keys.select(*self.keys, lit(True).alias(_DELETED))
        changes_df = self._live(df).unionByName(tombstones_df, allowMissingColumns=True)
        self._commit(_CHANGES, changes_df, version)

    def replace(self, df: DataFrame, version: int | None = None) -> None:
        """Overwrite the entire table with ``df``."""
        self._commit(_SNAPSHOTS, self._live(df), version, self._bucket_names())

    def start_with(self, df: DataFrame) -> None:
        """Initialize the table with ``df`` as version 0 if it has no committed versions."""
        if not self.versions():
            self.replace(df, 0)

    def compact(self, before: int | None = None) -> None:
        """Compact only the buckets that have reached the change threshold into a snapshot.

        Deletes versions written by this instance that earlier snapshots have superseded, so readers
        have until the next call to finish. See ``superseded`` for versions from previous runs.
        """
        for key in self._written & self._superseded(before):
            fs, path = hadoop_path(self.spark, self._path(*key))
            fs.delete(path, True)
            self._written.remove(key)
        parts = _active_parts(self._parts(before))
        change_counts = Counter(part.bucket for part in parts if part.kind == _CHANGES)
        max_changes = self._setting(MAX_CHANGES_KEY)
        buckets_to_compact = {
            bucket for bucket, count in change_counts.items() if count >= max_changes
        }
        if buckets_to_compact and self.bucket_by:
            df = self._resolved(
                [part for part in parts if part.bucket in buckets_to_compact]
            )
            self._commit(
                _SNAPSHOTS,
                self._live(df),
                max(part.version for part in parts),
                buckets_to_compact,
            )

    def superseded(self) -> list[str]:
        """List the directories no longer needed for reads or recovery, which are safe to delete."""
        return sorted(
            self._path(*key) for key in self._superseded(self._next_version() - 1)
        )

    def read(
        self, before: int | None = None, among: DataFrame | None = None
    ) -> DataFrame:
        """Read the current table, or its state prior to version ``before``.

        ``among`` filters the result to the ``bucket_by`` values in that DataFrame. Other buckets
        are pruned, and files are skipped using min/max statistics of the first such column.
        """
        parts = _active_parts(self._parts(before))
        if among is None or not parts:
            return self._resolved(parts)
        among = among.select(*self.bucket_by)
        leading_col = self.bucket_by[0]
        pruning_aggs = (
            F.min(leading_col),
            F.max(leading_col),
            collect_set(self._bucket(parts)),
        )
        min_value, max_value, buckets = among.agg(*pruning_aggs).first()
        in_range = col(leading_col).between(lit(min_value), lit(max_value))
        return self._resolved(
            [part for part in parts if part.bucket in buckets], in_range, among
        )

    def written_by(self, version: int) -> DataFrame:
        """Return the rows that ``write`` or ``change`` stored in the given version."""
        return self._resolved(
            [part for part in self._parts() if part[:2] == (_CHANGES, version)]
        )

    def _resolved(
        self,
        parts: Sequence[_BucketVersion],
        where: Column | None = None,
        among: DataFrame | None = None,
    ) -> DataFrame:
        schema = (
            StructType(list(self.schema)).add(_DELETED, "boolean").add(_VERSION, "long")
        )
        null_cols = [
            lit(None).cast(column.dataType).alias(column.name) for column in schema
        ]
        df = self.spark.range(1).select(*null_cols).limit(0)
        for kind in {part.kind for part in parts}:
            reader = self.spark.read.schema(schema).option(
                "basePath", join_path(self.folder, kind)
            )
            parts_df = reader.parquet(
                *(self._path(*part) for part in parts if part.kind == kind)
            )
            df = df.unionByName(parts_df.drop(_BUCKET))
        if among is not None:
            df = df.filter(where).join(among.distinct(), among.columns, "left_semi")
        if self.keys and len(parts) > len({part.bucket for part in parts}):
            value_cols = [
                name for name in df.columns if name not in (*self.keys, _VERSION)
            ]
            merge_order = 2 * col(_VERSION) - col(_DELETED).cast("int")
            latest_record = max_by(struct(*value_cols), merge_order).alias("newest")
            df = (
                df.groupBy(*self.keys).agg(latest_record).select(*self.keys, "newest.*")
            )
        return df.filter(~col(_DELETED)).select(*self.schema.names)

    def _live(self, df: DataFrame) -> DataFrame:
        return df.select(*self.schema.names, lit(False).alias(_DELETED))

    def _setting(self, key: str) -> int:
        return int(self.spark.conf.get(key, _DEFAULT_CONF[key]))

    def _bucket_count(self, parts: Sequence[_BucketVersion]) -> int:
        """Return the number of buckets, which is fixed by the table's first write."""
        if parts:
            return int(parts[0].bucket.partition("of")[2])
        return self._setting(NUM_BUCKETS_KEY) if self.bucket_by else 1

    def _bucket_names(self) -> list[str]:
        num_buckets = self._bucket_count(self._parts())
        return [f"{bucket_id}of{num_buckets}" for bucket_id in range(num_buckets)]

    def _bucket(self, parts: Sequence[_BucketVersion]) -> Column:
        num_buckets = self._bucket_count(parts)
        bucket_cols = [
            col(name).cast(self.schema[name].dataType) for name in self.bucket_by
        ]
        return concat(
            pmod(xxhash64(lit(0), *bucket_cols), lit(num_buckets)),
            lit(f"of{num_buckets}"),
        )

    def _path(self, kind: str, version: int, bucket: str | None = None) -> str:
        version_dir = join_path(self.folder, kind, f"{_VERSION}={version}")
        return join_path(version_dir, f"{_BUCKET}={bucket}") if bucket else version_dir

    def _finished(self, before: int | None = None) -> dict[tuple[str, int], list[str]]:
        """Return the buckets of each committed version, keyed by ``(kind, version)``."""
        entries_by_version: dict[tuple[str, int], list[str]] = {}
        for path in glob_paths(self.spark, self.folder, f"*/{_VERSION}=*/*"):
            kind, version, name = path.split("/")
            if name.endswith(".parquet"):
                raise ValueError(
                    f"{self.folder} was written without buckets; use a new folder"
                )
            entries_by_version.setdefault(
                (kind, int(version.partition("=")[2])), []
            ).append(name)
        return {
            key: re.findall(rf"\b{_BUCKET}=(\w+)", " ".join(entries))
            for key, entries in entries_by_version.items()
            if "_SUCCESS" in entries and (before is None or key[1] < before)
        }

    def _parts(self, before: int | None = None) -> list[_BucketVersion]:
        committed = self._finished(before)
        return [
            _BucketVersion(*key, bucket)
            for key in committed
            for bucket in committed[key]
        ]

    def _superseded(self, before: int | None) -> set[tuple[str, int]]:
        """Return obsolete versions. The latest is kept even if empty, to derive the next number."""
        committed = self._finished(before)
        active_parts = _active_parts(self._parts(before))
        latest_version = max((version for _, version in committed), default=0)
        return {key for key in committed if key[1] < latest_version} - {
            part[:2] for part in active_parts
        }

    def _next_version(self) -> int:
        return max(self.versions(), default=-1) + 1

    def _commit(
        self,
        kind: str,
        df: DataFrame,
        version: int | None,
        replaced: Collection[str] = (),
    ) -> None:
        if version is None:
            self.compact()
            version = self._next_version()
        elif (kind, version) in self._finished():
            return
        df = df.withColumn(_BUCKET, self._bucket(self._parts()))
        if replaced:
            # Add a tombstone per bucket so even empty buckets get a directory in the snapshot.
            bucket_col = explode(lit(list(replaced))).alias(_BUCKET)
            tombstones_df = self.spark.range(0, 1, 1, 1).select(
                bucket_col, lit(True).alias(_DELETED)
            )
            df = df.unionByName(tombstones_df, allowMissingColumns=True)
        if self.bucket_by:
            df = df.hint("rebalance", _BUCKET).sortWithinPartitions(
                _BUCKET, *self.bucket_by
            )
        success_marker_options = {
            "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"
        }
        options = {"partitionOverwriteMode": "static", **success_marker_options}
        uri = self._path(kind, version)
        write_table(
            df,
            uri,
            mode="overwrite",
            partition_by=[_BUCKET],
            rebalance=False,
            **options,
        )
        self._written.add((kind, version))
