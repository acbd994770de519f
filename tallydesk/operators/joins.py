"""Joins for nullable and skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, inline, struct


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner or left join on key columns that have the same names on both sides."""
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def join_skewed_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a DataFrame with potentially skewed keys to a per-key lookup table.

    Adaptive query execution splits a skewed partition across tasks, unless the join shares its partitioning with
    an upstream operator, such as the aggregation that built the lookup table, or a downstream one. This join
    shares it with neither. The lookup table is broadcast only if Spark finds it small enough.
    """
    return _clear_key_partitioning(
        df.join(_clear_key_partitioning(lookup_df, keys), list(keys), how), keys
    )


def _clear_key_partitioning(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Pass the keys through a generator to hide their partitioning from the planner. Key columns come first."""
    return df.select(
        inline(array(struct(*keys))), *[name for name in df.columns if name not in keys]
    )
