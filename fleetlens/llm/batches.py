"""Utilities for running NumPy code on size-bounded Arrow batches inside Spark tasks."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fleetlens.llm.arrays import split_by_weight, runs

Columns = Mapping[str, Sequence]

SLICE_SIZE = 1 << 20

_BLOCK_ROWS = 4096
_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches sent to Python at a few megabytes, unless a limit is already configured.

    Both the JVM and the Python workers keep buffers as large as the largest batch they have seen.
    """
    if spark.conf.get(_MAX_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_KEY, "4m")


def _release_memory() -> None:
    """Release unused memory, since reused workers would otherwise retain each allocator's peak."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def columns_to_numpy(batch: pa.RecordBatch, *names: str) -> list[np.ndarray]:
    """Convert the named columns to NumPy arrays. The columns must not contain nulls."""
    return [batch[name].to_numpy(zero_copy_only=False) for name in names]


def value_lengths(values: pa.Array) -> np.ndarray:
    """Return the element count of each list or the byte length of each string; 0 for null."""
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    return length_fn(values).fill_null(0).to_numpy().astype(np.int64)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and their offsets, treating null as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, values.offset * 8
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_padded_matrix(lists: pa.Array, width: int | None = None) -> np.ndarray:
    """Convert numeric lists to matrix rows, zero-padded to ``width`` or to the longest list."""
    lengths = value_lengths(lists)
    values = lists.flatten().to_numpy(zero_copy_only=False)
    matrix = np.zeros((len(lists), width or lengths.max(initial=1)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix


def slices(values: pa.Array, size: int = SLICE_SIZE) -> Iterator[pa.Array]:
    """Split an array into slices of about ``size`` bytes or list elements, keeping values whole."""
    return (
        values[start:end]
        for start, end in split_by_weight(value_lengths(values) + 1, size)
    )


def sliced_udf(
    compute: Callable[[pa.Array], pa.Array], returns: str, size: int = SLICE_SIZE
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``compute`` to its input in chunks; see ``slices``."""

    def apply_in_slices(values: pa.Array) -> pa.Array:
        results = pa.concat_arrays([compute(chunk) for chunk in slices(values, size)])
        _release_memory()
        return results

    limit_arrow_batch_size(SparkSession.active())
    return arrow_udf(apply_in_slices, returns)


def map_partitions(
    rows: DataFrame,
    compute: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    returns: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields mappings of column name to values."""
    schema = to_arrow_schema(StructType.fromDDL(returns))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in compute(batches):
            yield pa.RecordBatch.from_pydict(columns, schema)
        _release_memory()

    limit_arrow_batch_size(rows.sparkSession)
    return rows.mapInArrow(process_partition, returns)


def map_batches(
    rows: DataFrame,
    compute: Callable[[pa.RecordBatch], Iterable[Columns]],
    returns: str,
) -> DataFrame:
    """Map each input batch to zero or more output batches."""
    return map_partitions(
        rows, lambda batches: (c for b in batches for c in compute(b)), returns
    )


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    compute: Callable[[pa.RecordBatch], Iterable[Columns]],
    returns: str,
    order: Sequence[str] = (),
) -> DataFrame:
    """Apply ``compute`` to sorted batches of complete groups. Each group must be bounded in size.

    Unlike ``applyInArrow``, this has no per-group overhead. Keys must be numeric and non-null.
    """

    def process_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        pending = []
        chunks = (
            b.slice(n, _BLOCK_ROWS)
            for b in batches
            for n in range(0, len(b), _BLOCK_ROWS)
        )
        for chunk in chunks:
            block = pa.concat_batches([*pending, chunk])
            last_group_start = runs(*columns_to_numpy(block, *keys))[0][-1]
            if last_group_start:
                yield from compute(block[:last_group_start])
            pending = [block[last_group_start:]]
        for block in pending:
            yield from compute(block)

    sorted_df = rows.repartition(*keys).sortWithinPartitions(*keys, *order)
    return map_partitions(sorted_df, process_groups, returns)
