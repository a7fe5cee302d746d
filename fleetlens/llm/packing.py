"""Pack many small entries into one row per bucket, which is far cheaper to shuffle."""

import numpy as np
import pyarrow as pa

from fleetlens.llm.arrays import runs
from fleetlens.llm.batches import Columns


def pack_by_bucket(bucket: np.ndarray, *columns: np.ndarray) -> Columns:
    """Pack columns into one row per bucket, split into byte planes so high bytes compress well."""
    sorted_keys = np.sort(bucket.astype(np.int64) << 32 | np.arange(len(bucket)))
    bucket = sorted_keys >> 32
    order = sorted_keys & 0xFFFFFFFF
    byte_planes = [
        column[order].view(np.uint8).reshape(-1, column.itemsize).T
        for column in columns
    ]
    starts, counts = runs(bucket)
    spans = map(slice, starts.tolist(), (starts + counts).tolist())
    entries = [
        b"".join(planes[:, span].copy() for planes in byte_planes) for span in spans
    ]
    return {"bucket": bucket[starts], "entries": entries}


def unpack_columns(batch: pa.RecordBatch, *dtypes: str) -> list[np.ndarray]:
    """Unpack rows produced by ``pack_by_bucket`` into columns of the given dtypes."""
    ends = np.cumsum([np.dtype(dtype).itemsize for dtype in dtypes])
    buffers = (
        np.frombuffer(entries.as_buffer(), np.uint8) for entries in batch["entries"]
    )
    byte_planes = np.split(
        np.hstack([buffer.reshape(ends[-1], -1) for buffer in buffers]), ends[:-1]
    )
    return [
        np.column_stack(list(planes)).view(dtype).ravel()
        for planes, dtype in zip(byte_planes, dtypes)
    ]
