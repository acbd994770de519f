"""Detect JSON objects whose keys are data, such as ids, rather than field names.

Paths are checked top-down. A path is *map-like* if its objects have more than ``max_keys`` distinct keys across all
documents. Its keys are then merged, and the objects nested under them are evaluated together. A merged path is an
array of keys with null as the wildcard for each merged key, so a wildcard cannot collide with a real key.

Keys are only counted and joined as rows, so no schema or single task has to hold all the keys of a map-like path.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat,
    count,
    count_distinct,
    desc,
    get,
    isnull,
    lit,
    size,
    when,
)

from tallydesk.operators.joins import join_skewed_lookup
from tallydesk.operators.json_paths import ELEMENT, keyed_values
from tallydesk.sources.folders import materialize

MAX_KEYS = 100
WILDCARD_KEY = "*"


@dataclass(frozen=True)
class MergedPaths:
    """Rows with their merged ``path``, and the map-like ``paths`` with their ``distinct_keys`` counts."""

    rows: DataFrame
    paths: DataFrame


def merge_keyed_paths(leaves: DataFrame, max_keys: int = MAX_KEYS) -> MergedPaths:
    """Add the merged ``path`` to rows whose ``keys`` column holds the path from the document root to a value.

    Array element markers are not keys, so they are neither counted nor merged. This runs one aggregation over
    ``keys`` per depth, so materialize ``leaves`` first.
    """
    if max_keys < 0:
        raise ValueError("An object cannot be allowed fewer than no keys")
    df = leaves.withColumn("path", col("keys"))
    map_path_dfs = [
        leaves.sparkSession.createDataFrame(
            [], "path array<string>, distinct_keys bigint"
        ).limit(0)
    ]
    for depth in range(_max_candidate_depth(leaves, max_keys)):
        has_key = get("keys", depth) != ELEMENT
        parent = when(has_key, F.slice("path", 1, depth)).alias("_parent")
        counts = (
            df.filter(has_key)
            .groupBy(parent)
            .agg(count_distinct(get("keys", depth)).alias("_count"))
        )
        map_like = materialize(counts.filter(col("_count") > max_keys))
        if not map_like.isEmpty():
            suffix = F.slice("path", depth + 2, size("path"))
            merged_path = concat("_parent", array(lit(None).cast("string")), suffix)
            joined = join_skewed_lookup(
                df.select("*", parent), map_like, ["_parent"], "left"
            )
            path = when(isnull("_count"), col("path")).otherwise(merged_path)
            df = joined.select(*leaves.columns, path.alias("path"))
            map_path_dfs.append(map_like)
    return MergedPaths(df, reduce(DataFrame.union, map_path_dfs))


def _max_candidate_depth(leaves: DataFrame, max_keys: int) -> int:
    """Return the greatest depth reached by more than ``max_keys`` distinct paths. Deeper keys never need merging."""
    lengths = leaves.select("keys").distinct().select(size("keys").alias("length"))
    longest = lengths.orderBy(desc("length")).limit(max_keys + 1)
    n_paths, min_length = longest.agg(count("*"), F.min("length")).first()
    return min_length if n_paths > max_keys else 0


def explode_json_leaves(
    documents: DataFrame, json_col: str, max_keys: int = MAX_KEYS
) -> MergedPaths:
    """Explode a JSON string column into one row per leaf: ``path``, ``map_keys``, ``value_type`` and ``value``.

    ``map_keys`` holds the original key for each wildcard, outermost first. Objects are traversed, but arrays are not.
    An empty object produces no row, though its key is counted. Input that is not a valid JSON object produces no rows.
    """
    merged = merge_keyed_paths(materialize(keyed_values(documents, json_col)), max_keys)
    map_keys = F.filter("keys", lambda key, i: get("path", i).isNull()).alias(
        "map_keys"
    )
    leaves = merged.rows.filter(col("value_type") != "object")
    result_df = leaves.select(
        *documents.drop(json_col).columns, "path", map_keys, "value_type", "value"
    )
    return MergedPaths(result_df, merged.paths)


def format_dotted_path(path: Column | str) -> Column:
    """Format a merged path in dot notation, such as ``offers.*.price``."""
    return array_join(path, ".", WILDCARD_KEY)
