"""Read and write file-based tables on any Hadoop filesystem."""

import re
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from fleetlens.sources.object_store import require_safe_commits, object_store_options

# By default, text formats truncate timestamps to milliseconds and read malformed records as nulls.
_TIMESTAMP_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
_STRICT_READ_OPTIONS = {"timeZone": "UTC", "mode": "FAILFAST"}
_RFC_4180_OPTIONS = {"header": "true", "escape": '"'}
_READ_OPTIONS = {
    "json": _STRICT_READ_OPTIONS,
    "csv": _STRICT_READ_OPTIONS | _RFC_4180_OPTIONS,
}
_WRITE_OPTIONS = {
    "json": _TIMESTAMP_OPTIONS,
    "csv": _TIMESTAMP_OPTIONS | _RFC_4180_OPTIONS,
}
_SMALL_FILE_COUNT = 32


def join_path(base_path: str, *segments: str) -> str:
    """Append path segments to a base path or URI."""
    return "/".join([str(base_path).rstrip("/"), *segments])


def read_table(
    spark: SparkSession,
    uri: str,
    file_format: str = "parquet",
    schema=None,
    **options: str,
) -> DataFrame:
    """Read a file or directory. Pass ``schema`` to avoid a schema inference job.

    Text formats accept any ISO timestamps (UTC unless a zone is given) and any line endings. CSV
    files need a header and are split across tasks; set ``multiLine`` if fields contain line breaks.
    """
    read_options = (
        _READ_OPTIONS.get(file_format, {}) | object_store_options(spark, uri) | options
    )
    return spark.read.load(uri, format=file_format, schema=schema, **read_options)


def write_table(
    df: DataFrame,
    uri: str,
    file_format: str = "parquet",
    mode: str = "errorifexists",
    partition_by: Sequence[str] = (),
    rebalance: bool = True,
    **options: str,
) -> None:
    """Write a DataFrame to a directory. Pass committer settings through ``options``.

    Partitioned output is rebalanced first, so a small partition becomes one file and a large one
    is split across tasks. Disable ``rebalance`` if the data is already distributed that way.
    Raises ``ValueError`` if the session would use a rename-based committer on an object store.
    """
    require_safe_commits(df.sparkSession, uri)
    if partition_by and rebalance:
        df = df.hint("rebalance", *partition_by)
    write_options = (
        _WRITE_OPTIONS.get(file_format, {})
        | object_store_options(df.sparkSession, uri)
        | options
    )
    df.write.options(**write_options).save(uri, file_format, mode, list(partition_by))


def hadoop_path(spark: SparkSession, uri: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a URI."""
    path = spark._jvm.org.apache.hadoop.fs.Path(uri)
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    for key, value in object_store_options(spark, uri).items():
        hadoop_conf.set(key, value)
    return path.getFileSystem(hadoop_conf), path


def exists(spark: SparkSession, uri: str) -> bool:
    """Return whether a file or directory exists at the URI."""
    fs, path = hadoop_path(spark, uri)
    return fs.exists(path)


def literal_path(uri: str) -> str:
    """Escape glob metacharacters so the URI is matched literally."""
    return re.sub(r"([*?\[\]{}\\])", r"\\\1", uri)


def max_file_bytes(df: DataFrame) -> int:
    """Return the largest input file size in bytes, or 0. Runs a job if there are many files."""
    spark = df.sparkSession
    uris = [unquote(uri) for uri in df.inputFiles()]
    if len(uris) <= _SMALL_FILE_COUNT:
        files = (hadoop_path(spark, uri) for uri in uris)
        return max((fs.getFileStatus(path).getLen() for fs, path in files), default=0)
    reader = spark.read.options(**object_store_options(spark, uris[0]))
    files_df = reader.load(list(map(literal_path, uris)), "binaryFile")
    return files_df.selectExpr("max(length)").first()[0] or 0


def glob_paths(spark: SparkSession, base_path: str, pattern: str) -> list[str]:
    """List the paths matching a glob pattern, relative to ``base_path``."""
    fs, path = hadoop_path(spark, join_path(literal_path(base_path), pattern))
    matched_uris = (status.getPath().toString() for status in fs.globStatus(path) or [])
    return ["/".join(uri.split("/")[-1 - pattern.count("/") :]) for uri in matched_uris]
