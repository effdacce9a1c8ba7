"""Helpers for slicing a task's Arrow batches to limit memory use during NumPy processing."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from ruckmart.llm.arrays import lengths_to_offsets, find_runs

Batches = Iterable[pa.RecordBatch]

SLICE_BYTES = 1 << 19
# Fixed overhead added to each row's size, which caps a slice at 2,048 rows.
_ROW_BYTES = 256
_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def use_small_batches(spark: SparkSession) -> None:
    """Limit the session's Arrow batches to a few megabytes, unless the user has already configured a size.

    Spark and Python each hold several copies of a batch, and Spark's default allows batches of up to 64 MB.
    """
    if spark.conf.get(_BATCH_BYTES, None) is None:
        spark.conf.set(_BATCH_BYTES, str(4 * SLICE_BYTES))


def slice_bounds(*texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Return the start and length of row slices with about `SLICE_BYTES` of text. Oversized rows are never split."""
    sizes = (
        sum(pc.binary_length(column).fill_null(0).to_numpy() for column in texts)
        + _ROW_BYTES
    )
    starts, lengths = find_runs(lengths_to_offsets(sizes)[:-1] // SLICE_BYTES)
    return zip(starts.tolist(), lengths.tolist())


def slice_batches(batches: Batches, *text_columns: str) -> Iterator[pa.RecordBatch]:
    """Split batches into slices that hold about `SLICE_BYTES` across `text_columns`."""
    for batch in batches:
        for start, length in slice_bounds(*(batch[name] for name in text_columns)):
            yield batch.slice(start, length)


def rebatch_by_key(batches: Batches, key: str) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that no group spans two batches. Input must be sorted by `key`, with bounded group sizes."""
    buffer: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start or (buffer and buffer[-1][key][0].as_py() != keys[0]):
            yield pa.concat_batches([*buffer, batch.slice(0, last_group_start)])
            buffer = []
        buffer.append(batch.slice(last_group_start))
    if buffer:
        yield pa.concat_batches(buffer)


def columns(batch: pa.RecordBatch, *names: str) -> list[np.ndarray]:
    return [batch[name].to_numpy(zero_copy_only=False) for name in names]


def list_fields(lists: pa.ListArray, *names: str) -> list[np.ndarray]:
    """Flatten a list-of-structs column and return the named fields as NumPy arrays."""
    return columns(pa.RecordBatch.from_struct_array(lists.flatten()), *names)


def list_lengths(lists: pa.ListArray) -> np.ndarray:
    return pc.list_value_length(lists).fill_null(0).to_numpy()


def to_list_array(
    values: np.ndarray | pa.Array, lengths: np.ndarray | list[int]
) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values
    )
