"""Approximate aggregations using fixed-size sketches."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    inline,
    lit,
    percentile_approx,
    pmod,
    spark_partition_id,
)

# Per-partition sketches are first merged into this many groups, so no single task has to merge them all.
_MERGE_GROUPS = 256


def find_frequent_values(df: DataFrame, column: str, min_support: float) -> DataFrame:
    """Find values with a relative frequency of at least ``min_support``. Return the column, ``estimate`` and ``total``.

    Uses a single-pass frequent-items sketch whose count error is below ``min_support / 4`` of the total.
    Every value that meets ``min_support`` is therefore reported, and none below half of it.
    """
    max_items_tracked = math.ceil(12 / min_support)
    top_k = math.ceil(2 / min_support)
    sketches = df.groupBy(pmod(spark_partition_id(), _MERGE_GROUPS)).agg(
        call_function(
            "approx_top_k_accumulate", col(column), lit(max_items_tracked)
        ).alias("sketch"),
        count(column).alias("total"),
    )
    # Group by a constant so that empty input, which has no sketch to combine, produces no rows.
    combined = sketches.groupBy(lit(True)).agg(
        call_function(
            "approx_top_k_combine", col("sketch"), lit(max_items_tracked)
        ).alias("sketch"),
        F.sum("total").alias("total"),
    )
    estimates = call_function("approx_top_k_estimate", col("sketch"), lit(top_k))
    top_values = combined.select(inline(estimates).alias(column, "estimate"), "total")
    return top_values.filter(col("estimate") >= 0.75 * min_support * col("total"))


def approx_quantiles(
    column: str, rank_error: float, **quantiles: float
) -> list[Column]:
    """Return one aggregate expression per named quantile, with a rank accurate to within ``rank_error``.

    All estimates come from the same sketch, so a higher quantile never has a lower value.
    """
    estimates = percentile_approx(
        column, list(quantiles.values()), math.ceil(4 / rank_error)
    )
    return [estimates[index].alias(name) for index, name in enumerate(quantiles)]
