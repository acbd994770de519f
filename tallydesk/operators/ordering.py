"""Skew-resistant row numbers and running aggregates.

A window function sends all rows of a key to a single task, regardless of their number. This module
range-partitions rows by key *and* sort order instead, which splits a hot key into normal-sized blocks.
Windows run within each block, and one summary row per block carries results across block boundaries.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    col,
    count,
    desc,
    greatest,
    least,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    zeroifnull,
)

from tallydesk.operators.joins import join_null_safe
from tallydesk.sources.folders import materialize

_BLOCK_COLUMN = "_block"
_ROW_COLUMN = "_row"


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of ``value`` whose partial results for two row ranges can be combined."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def total(value: Column) -> RunningAggregate:
    """Return a running sum that is 0 when there are no rows."""
    return RunningAggregate(
        value, F.sum, lambda left, right: zeroifnull(left) + zeroifnull(right)
    )


def running_max(value: Column) -> RunningAggregate:
    return RunningAggregate(value, F.max, greatest)


def running_min(value: Column) -> RunningAggregate:
    return RunningAggregate(value, F.min, least)


def previous_value(value: Column) -> RunningAggregate:
    """Return an aggregate for `with_preceding_aggregates` that gives the previous row's value, like ``lag``."""
    return RunningAggregate(
        struct(_ROW_COLUMN, value.alias("value")),
        F.max,
        lambda left, right: greatest(left, right)["value"],
    )


def sort_into_blocks(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Sort rows into blocks for `with_preceding_aggregates` and `with_following_aggregates`.

    The result is safe to filter. It is materialized because range boundaries are sampled: every
    downstream step, and every retry after executor loss, must see the same blocks.
    """
    position_columns = {
        _BLOCK_COLUMN: spark_partition_id(),
        _ROW_COLUMN: monotonically_increasing_id(),
    }
    return materialize(df.orderBy(*keys, *order).withColumns(position_columns))


def with_preceding_aggregates(
    blocks: DataFrame, keys: Sequence[str], **aggregates: RunningAggregate
) -> DataFrame:
    """Add aggregates over the preceding rows with the same key, excluding the current row."""
    return _with_running_aggregates(blocks, keys, aggregates, asc)


def with_following_aggregates(
    blocks: DataFrame, keys: Sequence[str], **aggregates: RunningAggregate
) -> DataFrame:
    """Add aggregates over the following rows with the same key, excluding the current row."""
    return _with_running_aggregates(blocks, keys, aggregates, desc)


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    output_column: str,
) -> DataFrame:
    """Add a 1-based row number per key, or globally if there are no keys. Intended for a few keys with many rows each."""
    blocks = sort_into_blocks(df, keys, order)
    preceding_row_count = zeroifnull(
        F.sum("_size").over(_preceding_window(keys, asc(_BLOCK_COLUMN)))
    )
    offsets = (
        blocks.groupBy(_BLOCK_COLUMN, *keys)
        .agg(count("*").alias("_size"), F.min(_ROW_COLUMN).alias("_first"))
        .select(
            _BLOCK_COLUMN,
            *keys,
            (preceding_row_count + 1 - col("_first")).alias("_offset"),
        )
    )
    # Without keys there is one offset per block, so broadcast them. With keys, Spark decides from their measured size.
    joined = join_null_safe(
        blocks, offsets if keys else broadcast(offsets), [_BLOCK_COLUMN, *keys]
    )
    return joined.select(
        *df.columns, (col(_ROW_COLUMN) + col("_offset")).alias(output_column)
    )


def _with_running_aggregates(
    blocks: DataFrame,
    keys: Sequence[str],
    aggregates: dict[str, RunningAggregate],
    direction: Callable[[str], Column],
) -> DataFrame:
    in_block_window = _preceding_window([_BLOCK_COLUMN, *keys], direction(_ROW_COLUMN))
    in_block_results = {
        name: spec.aggregate(spec.value).over(in_block_window)
        for name, spec in aggregates.items()
    }
    cross_block_window = _preceding_window(keys, direction(_BLOCK_COLUMN))
    carry_specs = {f"_carried_{name}": spec for name, spec in aggregates.items()}
    carryover = (
        blocks.groupBy(_BLOCK_COLUMN, *keys)
        .agg(
            *[
                spec.aggregate(spec.value).alias(carry_column)
                for carry_column, spec in carry_specs.items()
            ]
        )
        .select(
            _BLOCK_COLUMN,
            *keys,
            count("*").over(cross_block_window).alias("_blocks_passed"),
            *[
                spec.aggregate(col(carry_column))
                .over(cross_block_window)
                .alias(carry_column)
                for carry_column, spec in carry_specs.items()
            ],
        )
        .filter(col("_blocks_passed") > 0)
    )
    results = {
        name: aggregates[name].combine(col(carry_column), in_block_results[name])
        for name, carry_column in zip(aggregates, carry_specs)
    }
    # Safe to broadcast: at most one key spans each block boundary, so `carryover` has fewer rows than there are blocks.
    joined = join_null_safe(
        blocks, broadcast(carryover), [_BLOCK_COLUMN, *keys], "left"
    )
    return joined.withColumns(results).drop("_blocks_passed", *carry_specs)


def _preceding_window(keys: Sequence[str], order: Column) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
