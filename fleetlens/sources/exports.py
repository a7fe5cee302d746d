"""Lossless table export and import for all supported file formats.

CSV needs two conventions to round-trip. Nested columns are serialized as JSON. The NUL character,
which Spark's CSV data source drops, is hex-escaped, as is any backslash that would otherwise be
parsed as such an escape or as the null marker.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, lit, regexp_replace, replace, to_json
from pyspark.sql.types import AtomicType, StringType, StructField, StructType

from fleetlens.sources.files import read_table, write_table

FORMATS = ("parquet", "orc", "json", "csv")

# By default, Spark trims CSV fields, ends a record at any line break and conflates nulls with empty
# strings. Using these options for both reads and writes prevents that.
_LOSSLESS_CSV_OPTIONS = {
    "multiLine": "true",
    "lineSep": "\n",
    "quoteAll": "true",
    "nullValue": r"\N",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def _is_nested(field: StructField) -> bool:
    return not isinstance(field.dataType, AtomicType)


def _encode_csv_column(field: StructField) -> Column:
    if _is_nested(field):
        return to_json(field.name)
    if isinstance(field.dataType, StringType):
        backslash_escaped = regexp_replace(field.name, r"\\(?=N\z|x00|x5C)", r"\\x5C")
        return replace(backslash_escaped, lit("\0"), lit(r"\x00"))
    return col(field.name)


def _decode_csv_column(field: StructField) -> Column:
    if _is_nested(field):
        return from_json(field.name, field.dataType, {"mode": "FAILFAST"})
    if isinstance(field.dataType, StringType):
        backslash_escaped = replace(field.name, lit(r"\x00"), lit("\0"))
        return replace(backslash_escaped, lit(r"\x5C"), lit("\\"))
    return col(field.name)


def export_table(
    df: DataFrame,
    uri: str,
    file_format: str,
    mode: str = "errorifexists",
    partition_by: Sequence[str] = (),
    **options,
) -> None:
    """Write like ``write_table``, encoding rows so ``import_table`` can restore them exactly."""
    if file_format == "csv":
        encoded_cols = {f.name: _encode_csv_column(f) for f in df.schema}
        df, options = df.withColumns(encoded_cols), _LOSSLESS_CSV_OPTIONS | options
    write_table(df, uri, file_format, mode, partition_by, **options)


def import_table(
    spark: SparkSession, uri: str, file_format: str, schema: StructType, **options: str
) -> DataFrame:
    """Read an exported table using the schema of the original DataFrame."""
    if file_format != "csv":
        return read_table(spark, uri, file_format, schema, **options).select(
            *schema.names
        )
    csv_fields = [
        StructField(f.name, StringType()) if _is_nested(f) else f for f in schema
    ]
    df = read_table(
        spark,
        uri,
        file_format,
        StructType(csv_fields),
        **(_LOSSLESS_CSV_OPTIONS | options),
    )
    return df.select(*(_decode_csv_column(field).alias(field.name) for field in schema))
