"""Prepare logs for day-partitioned writes, deduplicating and sizing files in a single shuffle."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    col,
    create_map,
    every,
    isnotnull,
    lit,
    pmod,
    struct,
    xxhash64,
)

ROWS_PER_FILE = 2_000_000

_NUM_HASH_BUCKETS = 1024
_FILE_COLUMN = "_file"


class DailyLog:
    """A log with a ``day`` column, in which rows with the same ``key`` are duplicates.

    An initial scan of only those columns counts rows per day and per hash bucket of the key.
    The collected result is bounded by the number of days plus the fixed number of buckets.
    """

    def __init__(
        self, df: DataFrame, key: Sequence[str], rows_per_file: int = ROWS_PER_FILE
    ) -> None:
        self._key = list(key)
        bucket = pmod(xxhash64(*key), lit(_NUM_HASH_BUCKETS))
        bucketed_df = df.select("day", bucket.alias("cell"))
        counts = (
            bucketed_df.groupingSets([["day"], ["cell"]], "day", "cell")
            .count()
            .collect()
        )
        self._files = {
            day: math.ceil(count / rows_per_file) for day, _, count in counts if day
        }
        avg_bucket_size = (
            sum(count for day, _, count in counts if day) / _NUM_HASH_BUCKETS
        )
        # Heavily duplicated rows would overload one task, so deduplicate them map-side first.
        skewed_buckets = [
            n
            for day, n, count in counts
            if not day and count > 2 * avg_bucket_size + rows_per_file / 100
        ]
        if skewed_buckets:
            df = df.filter(~bucket.isin(skewed_buckets)).union(
                df.filter(bucket.isin(skewed_buckets)).distinct()
            )
        self._rows = df

    @property
    def days(self) -> list:
        """The days present in the log, in ascending order."""
        return sorted(self._files)

    def without_copies(self, stored: DataFrame | None = None) -> DataFrame:
        """Deduplicate by key, exclude keys already in ``stored`` and partition by day and file."""
        key_cols = ["day", *self._key]
        value_struct = struct(*self._rows.drop(*key_cols).columns).alias("values")
        df = self._rows.select(*key_cols, value_struct)
        if stored is not None:
            existing_keys_df = stored.filter(col("day").isin(self.days)).select(
                *key_cols
            )
            df = df.unionByName(existing_keys_df, allowMissingColumns=True)
        files_per_day = create_map(
            *(lit(item) for pair in self._files.items() for item in pair)
        )
        num_files = files_per_day.cast("map<date,long>")[col("day")]
        return (
            df.withColumn(_FILE_COLUMN, pmod(F.hash(*self._key), num_files))
            .repartition("day", _FILE_COLUMN)
            .groupBy("day", _FILE_COLUMN, *self._key)
            .agg(
                any_value("values").alias("values"),
                every(isnotnull("values")).alias("new"),
            )
            .filter("new")
            .select(*key_cols, "values.*")
            .select(*self._rows.columns)
        )
