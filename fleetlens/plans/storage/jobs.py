"""Copy tables between locations and formats, and read them back to check for data loss."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from fleetlens.entrypoints import load_job_class
from fleetlens.functions.labels import selector_string
from fleetlens.functions.times import utc_day
from fleetlens.operators import archive_reports
from fleetlens.sources.archive import StatusArchive
from fleetlens.sources.days import DailyLog
from fleetlens.sources.exports import FORMATS, export_table, import_table
from fleetlens.sources.files import join_path
from fleetlens.sources.fleet import Fleet
from fleetlens.sources.object_store import ObjectStore
from fleetlens.sources.output import Output
from fleetlens.sources.schemas import TABLES


def input_table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each input table with its declared schema and count its rows, keys and duplicates."""
    fleet = Fleet(spark, data_dir)

    def compute_counts(name: str) -> DataFrame:
        row_count = coalesce(F.sum("count"), lit(0))
        return (
            fleet[name]
            .groupBy(*TABLES[name].key)
            .count()
            .agg(
                lit(name).alias("table_name"),
                row_count.alias("row_count"),
                count("*").alias("key_count"),
                (row_count - count("*")).alias("repeated_rows"),
            )
        )

    return reduce(DataFrame.unionByName, map(compute_counts, TABLES))


def store_attempts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    file_format: str = "orc",
) -> DataFrame:
    """Deduplicate the API attempt log and write it in the given format, partitioned by day.

    Writes ``attempts``.
    """
    attempts = Fleet(spark, data_dir)["attempts"].withColumn(
        "day", utc_day("attempted_at")
    )
    deduplicated = DailyLog(attempts, TABLES["attempts"].key).without_copies()
    output = Output(spark, output_dir)
    return output.publish(
        "attempts", deduplicated, file_format, ["day"], rebalance=False
    )


def archive_observations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    **committer_settings: str,
) -> DataFrame:
    """Deduplicate the status log, archive it in daily partitions, and summarize the archive.

    Overwrites ``status_archive``. Extra keyword arguments are Hadoop settings for the write.
    """
    archive = StatusArchive(Output(spark, output_dir), committer_settings)
    archive.replace(Fleet(spark, data_dir)["observations"])
    return archive_reports.summarize_archive(archive.read())


def backfill_late_observations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    **committer_settings: str,
) -> DataFrame:
    """Archive on-time observations, then merge late ones into only the affected daily partitions.

    Inserts only rows missing from ``status_archive``, so the job is idempotent and can be restarted
    at any point. Extra keyword arguments are Hadoop settings for the writes.
    """
    observations = Fleet(spark, data_dir)["observations"]
    archive = StatusArchive(Output(spark, output_dir), committer_settings)
    archive.add(observations.filter(~archive_reports.is_late()))
    archive.add(observations.filter(archive_reports.is_late()))
    return archive_reports.lateness_by_day(archive.read())


def object_store_commit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    endpoint: str | None = None,
    region: str | None = None,
) -> DataFrame:
    """Commit the status archive to S3-compatible storage, and verify each day by checksum.

    Overwrites ``status_archive``. Writes to ``s3a://`` paths use the pod's own credentials and
    the directory committer; other filesystems ignore those settings and use their own committer.
    """
    observations = Fleet(spark, data_dir)["observations"]
    store = ObjectStore(endpoint, region)
    archive = StatusArchive(Output(spark, output_dir), store.hadoop_options())
    archive.replace(observations)
    return archive_reports.verify_archive(archive.read(), observations)


def submission_format_roundtrip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the submission log as Parquet, ORC, JSON and CSV, and read each export back.

    Writes one directory per format under ``submission_exports``.
    """
    submissions = Fleet(spark, data_dir)["submissions"].dropDuplicates(
        ["submission_id"]
    )
    export_dir = Output(spark, output_dir).path("submission_exports")

    def round_trip(df: DataFrame, file_format: str) -> DataFrame:
        export_table(df, join_path(export_dir, file_format), file_format, "overwrite")
        return import_table(
            spark, join_path(export_dir, file_format), file_format, df.schema
        )

    # Use the first export as the source for the rest to avoid repeating the deduplication.
    first_format, *other_formats = FORMATS
    exports = {first_format: round_trip(submissions, first_format)}
    exports |= {name: round_trip(exports[first_format], name) for name in other_formats}
    tagged = (
        df.select(lit(name).alias("file_format"), "*") for name, df in exports.items()
    )
    labels = col("user_labels")
    serialized_labels = when(labels.isNotNull(), selector_string(labels))
    return reduce(DataFrame.unionByName, tagged).withColumn(
        "user_labels", serialized_labels
    )


def entry_point_table_copy(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load a job class by its dotted name and run it to copy line items, partitioned by year.

    Writes ``line_items``.
    """
    job_class = load_job_class("fleetlens.plans.storage.line_items.CopyLineItems")
    arguments = [
        "--application-name=line-item-copy",
        f"--input-path={join_path(data_dir, 'lineitem.parquet')}",
        f"--output-path={Output(spark, output_dir).folder}",
    ]
    return job_class.from_arguments(arguments).run(spark)
