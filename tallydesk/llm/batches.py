"""Helpers for processing Arrow batches of text in size-bounded slices within a Spark task."""

import pickle
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, make_valid_utf8
from pyspark.sql.types import StructType

SLICE_BYTES = 1 << 20


def map_column(
    df: DataFrame,
    column: str,
    func: Callable[[pa.Array], Sequence[pa.Array]],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Replace a string or array column with the columns that ``func`` computes from it, described by ``schema``.

    ``func`` receives about ``slice_bytes`` bytes or array elements per call. Values are never split.
    """
    output_schema = StructType([*df.drop(column).schema, *StructType.fromDDL(schema)])
    column_names = output_schema.names

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, column, slice_bytes):
            yield pa.record_batch(
                [*batch.drop_columns([column]).columns, *func(batch[column])],
                column_names,
            )

    return df.mapInArrow(map_batches, output_schema)


def map_text(
    df: DataFrame,
    func: Callable[[pa.Array], Sequence[pa.Array]],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply `map_column` to the ``text`` column after cleaning it with `sanitized_text`."""
    return map_column(
        df.withColumn("text", sanitized_text()), "text", func, schema, slice_bytes
    )


def sanitized_text() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return make_valid_utf8(coalesce("text", lit("")))


def broadcast_with_code(spark: SparkSession, value: Any) -> Broadcast:
    """Broadcast an object so each Python worker reuses its copy, including any cached state, across tasks."""
    return spark.sparkContext.broadcast(_PickleByValue(value))


class _PickleByValue:
    """Wrapper that unpickles as the wrapped value. A plain broadcast would pickle the value's class by reference."""

    def __init__(self, value: Any) -> None:
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)


def slices(
    batches: Iterator[pa.RecordBatch], column: str, target_size: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices containing about ``target_size`` bytes or array elements of ``column``."""
    for batch in batches:
        values = batch[column]
        offsets = (
            values.offsets.to_numpy()
            if pa.types.is_nested(values.type)
            else to_byte_buffer(values)[1]
        )
        for start, end in find_run_bounds(offsets[:-1] // target_size):
            yield batch[start:end]


def find_run_bounds(keys: np.ndarray) -> list[tuple[int, int]]:
    """Return the start and exclusive end index of each run of equal keys."""
    return list(pairwise([*np.flatnonzero(run_start_mask(keys)).tolist(), len(keys)]))


def run_start_mask(keys: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first key and every key that differs from the previous one."""
    is_run_start = np.ones(len(keys), bool)
    is_run_start[1:] = keys[1:] != keys[:-1]
    return is_run_start


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the values' contiguous bytes, and their start offsets plus the end offset."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, values.offset + len(values) + 1)[
        values.offset :
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array by splitting ``data`` at element offsets. Inverse of `to_byte_buffer`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the prefix sums of ``sizes``: each item's start offset, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_ranges(
    starts: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand integer ranges into parallel arrays of range indices and values."""
    range_idx = np.repeat(np.arange(len(counts)), counts)
    return (
        range_idx,
        np.arange(len(range_idx)) + (starts - sizes_to_offsets(counts)[:-1])[range_idx],
    )
