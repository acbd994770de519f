"""Strategies for merging new rows into existing ones, used by `SlicedTable.merge` and `MergeOnReadTable`."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]


def aggregate_by(keys: Sequence[str], *aggregates: Column) -> MergeFunction:
    """Return a merge function that aggregates existing and new rows by key, for example by summing counts."""
    return (
        lambda existing, delta: existing.unionByName(delta)
        .groupBy(*keys)
        .agg(*aggregates)
    )


def latest_rows(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by ``order``. Partial aggregation reduces hot keys before the shuffle."""
    value_cols = [name for name in rows.columns if name not in (*keys, *order)]
    latest = rows.groupBy(*keys).agg(
        F.max(struct(*order, *value_cols)).alias("_latest")
    )
    return latest.select(*keys, "_latest.*").select(*rows.columns)
