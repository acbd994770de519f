"""Exact distributed selection of the n-th smallest key without a global sort (Saukas and Song, 1998).

Each partition reports the median and count of its remaining keys. The pivot is the median of those medians,
weighted by count. Regardless of partition skew, at least a quarter of the remaining keys are at or below the pivot
and at least a quarter are at or above it, so counting the keys on each side eliminates at least a quarter.
A single scan computes both the counts and each side's medians for the next iteration.
"""

from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct

from tallydesk.sources.folders import materialize

# Larger partitions report one median per block of this many keys, which bounds task memory.
BLOCK_ROWS = 1 << 20
# Rematerialize the remaining keys once they shrink by this factor, so total scan time stays linear.
REMATERIALIZE_FACTOR = 16

_BELOW, _ABOVE = 0, 1

Key = tuple[int, ...]


class Median(NamedTuple):
    """A median key and the number of keys it represents."""

    key: Key
    size: int


def nth_smallest(keys: DataFrame, n: int, block_rows: int = BLOCK_ROWS) -> Key:
    """Return the n-th smallest row (1-based), ordering by all columns. All values must be non-null integers."""
    *_, last_pivot = iter_pivots(keys, n, block_rows)
    return last_pivot.key


def iter_pivots(
    keys: DataFrame, n: int, block_rows: int = BLOCK_ROWS
) -> Iterator[Median]:
    """Yield each iteration's pivot and remaining key count. The last pivot is the n-th smallest key.

    ``keys`` is rescanned on every iteration, so it must be deterministic, such as a materialized table.
    """
    medians = _compute_block_medians(keys, lit(_BELOW), block_rows)[_BELOW]
    stored_count = _size(medians)
    bounds = [lit(True)] * 2
    if not 1 <= n <= stored_count:
        raise ValueError(f"There is no key number {n} among {stored_count}.")
    while True:
        pivot = weighted_median(medians)
        yield pivot
        key = struct(*keys.columns)
        pivot_key = key_literal(keys.columns, pivot.key)
        side_medians = _compute_block_medians(
            keys.filter(bounds[_BELOW] & bounds[_ABOVE] & (key != pivot_key)),
            (key > pivot_key).cast("int"),
            block_rows,
        )
        max_pivot_rank = pivot.size - _size(side_medians[_ABOVE])
        if n <= _size(side_medians[_BELOW]):
            medians, bounds[_BELOW] = side_medians[_BELOW], key < pivot_key
        elif n > max_pivot_rank:
            medians, bounds[_ABOVE], n = (
                side_medians[_ABOVE],
                key > pivot_key,
                n - max_pivot_rank,
            )
        else:
            return
        if _size(medians) * REMATERIALIZE_FACTOR <= stored_count:
            keys = materialize(keys.filter(bounds[_BELOW] & bounds[_ABOVE]))
            stored_count = _size(medians)


def key_literal(columns: list[str], key: Key) -> Column:
    """Convert a key to a struct literal that can be compared with a struct of ``columns``."""
    return struct(
        *[
            lit(value).cast("bigint").alias(name)
            for name, value in zip(columns, key, strict=True)
        ]
    )


def weighted_median(medians: list[Median]) -> Median:
    """Return the first median in key order whose cumulative size reaches half the total, along with that total."""
    ordered, total = sorted(medians), _size(medians)
    cum_sizes = accumulate(median.size for median in ordered)
    return Median(
        next(
            median.key
            for median, cum_size in zip(ordered, cum_sizes)
            if 2 * cum_size >= total
        ),
        total,
    )


def _size(medians: list[Median]) -> int:
    return sum(median.size for median in medians)


def _compute_block_medians(
    keys: DataFrame, side: Column, block_rows: int
) -> tuple[list[Median], list[Median]]:
    """Compute per-block medians for each side of the pivot. At most two rows per block are collected to the driver."""
    columns = ["side", *keys.columns, "size"]

    def summarize_block(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        block = pa.concat_batches(batches)
        order = np.lexsort([column.to_numpy() for column in reversed(block.columns)])
        sizes = np.unique(block[0], return_counts=True)[1]
        median_rows = block.take(order[np.cumsum(sizes) - sizes + (sizes - 1) // 2])
        return pa.record_batch([*median_rows.columns, pa.array(sizes)], columns)

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, num_rows = [], 0
        for batch in batches:
            buffer = [*buffer, batch]
            num_rows = num_rows + len(batch)
            if num_rows >= block_rows:
                yield summarize_block(buffer)
                buffer, num_rows = [], 0
        if num_rows:
            yield summarize_block(buffer)

    side_medians = ([], [])
    with_side = keys.select(
        side.cast("bigint").alias("side"),
        *[col(name).cast("bigint") for name in keys.columns],
    )
    for side_idx, *key, size in with_side.mapInArrow(
        summarize_partition, ", ".join(f"{name} bigint" for name in columns)
    ).collect():
        side_medians[side_idx].append(Median(tuple(key), size))
    return side_medians
