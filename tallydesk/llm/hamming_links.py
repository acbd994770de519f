"""Find edges between fingerprints within a Hamming radius using sharded BK-trees.

When split into ``radius + k`` bit blocks, two fingerprints within the radius match on at least ``k`` blocks
(Manku, Jain and Das Sarma, 2007). Each shard holds the fingerprints that match on one combination of
blocks, so shards can be searched independently without missing an edge.

An oversized shard is split into several trees of bounded size, using a different hash for each mask. Such a
shard is usually dominated by one cluster of near-duplicates, which searches within the overlapping trees already
connect. Any missing edge has an endpoint outside that cluster, so only those outliers are probed against all of
the shard's trees. The trees are broadcast if their measured size is within the limit, and shuffled otherwise.
"""

from collections.abc import Iterator
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    xxhash64,
)

from tallydesk.llm.batches import map_column, slices
from tallydesk.llm.bk_trees import build_trees, search_trees
from tallydesk.operators.components import connected_components
from tallydesk.operators.joins import join_skewed_lookup
from tallydesk.sources.folders import materialize

TREE_SIZE = 2048
MAX_BROADCAST_BYTES = 64 << 20

# A node is stored as its fingerprint and its parent index.
_NODE_BYTES = 12
_NODES_PER_BATCH = 1 << 17
_SHARD_KEY = ["mask", "bits"]
_TREE_KEY = [*_SHARD_KEY, "tree"]


def find_hamming_edges(
    fingerprints: DataFrame,
    radius: int,
    tree_size: int = TREE_SIZE,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return edges ``(a, b)`` with the same components as all distinct ``fingerprint`` pairs within the radius.

    Each search reduces its matches to one edge per fingerprint, avoiding quadratic output for dense clusters.
    """
    trees = materialize(_build_shard_trees(fingerprints, radius, tree_size))
    local_edges = _search_edges(trees.withColumn("probes", col("nodes")), radius)
    split_trees = trees.filter("trees > 1")
    n_split_trees, n_nodes = split_trees.agg(count("*"), F.sum(size("nodes"))).first()
    if not n_split_trees:
        return local_edges

    local_edges = materialize(local_edges)
    outliers = _batch_outlier_probes(
        split_trees, connected_components(local_edges), tree_size
    ).repartition(n_split_trees, *_SHARD_KEY, "lot")
    tree_lookup = split_trees.select(*_TREE_KEY, "nodes", "parents")
    if n_nodes * _NODE_BYTES <= max_broadcast_bytes:
        tree_lookup = broadcast(tree_lookup)
    searches = outliers.withColumn(
        "tree", explode(sequence(lit(0), col("trees") - 1))
    ).join(tree_lookup, _TREE_KEY)
    return local_edges.union(_search_edges(searches, radius))


def compute_shard_masks(radius: int, n_fingerprints: int, tree_size: int) -> list[int]:
    """Return signed ``k``-block masks for the smallest ``k`` (up to 4) where an average shard fits in half a tree."""
    valid_block_counts = (
        k
        for k in range(1, 4)
        if n_fingerprints <= tree_size / 2 * 2 ** (64 * k / (radius + k))
    )
    n_key_blocks = next(valid_block_counts, 4)
    boundaries = [
        64 * i // (radius + n_key_blocks) for i in range(radius + n_key_blocks + 1)
    ]
    blocks = [(1 << end) - (1 << start) for start, end in pairwise(boundaries)]
    return (
        np.array(
            [sum(subset) for subset in combinations(blocks, n_key_blocks)], np.uint64
        )
        .view(np.int64)
        .tolist()
    )


def _build_shard_trees(
    fingerprints: DataFrame, radius: int, tree_size: int
) -> DataFrame:
    """Return one row per BK-tree: shard key, tree index, shard tree count (``trees``), ``nodes`` and ``parents``."""
    masks = lit(compute_shard_masks(radius, fingerprints.count(), tree_size)).cast(
        "array<bigint>"
    )
    members = fingerprints.select("fingerprint", explode(masks).alias("mask"))
    members = members.withColumn("bits", col("fingerprint").bitwiseAND(col("mask")))
    shards = members.groupBy(*_SHARD_KEY).count().filter("count > 1")
    shards = shards.select(*_SHARD_KEY, ceil(col("count") / tree_size).alias("trees"))
    grouped = (
        join_skewed_lookup(members, shards, _SHARD_KEY)
        .groupBy(
            *_SHARD_KEY,
            "trees",
            pmod(xxhash64("mask", "fingerprint"), "trees").alias("tree"),
        )
        .agg(sort_array(collect_list("fingerprint")).alias("nodes"))
    )

    def build_tree_batch(nodes: pa.Array) -> list[pa.Array]:
        values, offsets = _flatten_lists(nodes)
        parents = np.maximum(
            build_trees(values.view(np.uint64), offsets)
            - _repeat_tree_offsets(offsets, offsets),
            -1,
        )
        return [nodes, pa.ListArray.from_arrays(offsets, parents.astype(np.int32))]

    return map_column(
        grouped,
        "nodes",
        build_tree_batch,
        "nodes array<bigint>, parents array<int>",
        _NODES_PER_BATCH,
    )


def _batch_outlier_probes(
    split_trees: DataFrame, components: DataFrame, batch_size: int
) -> DataFrame:
    """Group the fingerprints outside each shard's largest component into numbered batches of ``probes``."""
    members = split_trees.select(
        *_SHARD_KEY, "trees", explode("nodes").alias("node")
    ).join(components, "node", "left")
    members = materialize(
        members.withColumn("component", coalesce("component", "node"))
    )
    component_sizes = members.groupBy(*_SHARD_KEY, "component").count()
    shards = component_sizes.groupBy(*_SHARD_KEY).agg(
        F.max(struct("count", "component"))["component"].alias("largest"),
        ceil((F.sum("count") - F.max("count")) / batch_size).alias("lots"),
    )
    return (
        join_skewed_lookup(members, shards, _SHARD_KEY)
        .filter("component != largest")
        .groupBy(*_SHARD_KEY, "trees", pmod(xxhash64("node"), "lots").alias("lot"))
        .agg(sort_array(collect_list("node")).alias("probes"))
    )


def _search_edges(searches: DataFrame, radius: int) -> DataFrame:
    """Search each row's tree for its ``probes`` and return the resulting edges."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tree_batch in slices(batches, "nodes", _NODES_PER_BATCH):
            for batch in slices([tree_batch], "probes", _NODES_PER_BATCH):
                yield _find_spanning_edges(batch, radius)

    return searches.select("nodes", "parents", "probes").mapInArrow(
        search_partition, "a bigint, b bigint"
    )


def _find_spanning_edges(searches: pa.RecordBatch, radius: int) -> pa.RecordBatch:
    """Run a batch of searches and link each fingerprint to the first node of its component within that search.

    Searches are independent, so a retried task produces the same edges regardless of row order.
    """
    (nodes, offsets), (parents, _), (probes, probe_offsets) = map(
        _flatten_lists, searches.columns
    )
    parents = np.where(
        parents < 0, -1, parents + _repeat_tree_offsets(offsets, offsets)
    )
    roots = _repeat_tree_offsets(offsets, probe_offsets)
    values = np.concatenate([nodes, probes])
    labels = np.arange(len(values))
    for probe_idx, node_idx in search_trees(
        nodes.view(np.uint64), parents, probes.view(np.uint64), roots, radius
    ):
        _union_components(labels, node_idx, len(nodes) + probe_idx)
    needs_edge = values != values[labels]
    return pa.record_batch({"a": values[needs_edge], "b": values[labels[needs_edge]]})


def _union_components(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    while (is_disjoint := labels[a] != labels[b]).any():
        a = labels[a[is_disjoint]]
        b = labels[b[is_disjoint]]
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while (labels != labels[labels]).any():
            labels[:] = labels[labels]


def _flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    offsets = lists.offsets.to_numpy().astype(np.int64)
    return lists.flatten().to_numpy(), offsets - offsets[0]


def _repeat_tree_offsets(
    tree_offsets: np.ndarray, list_offsets: np.ndarray
) -> np.ndarray:
    """Repeat each row's tree start offset once per element of that row's list."""
    return np.repeat(tree_offsets[:-1], np.diff(list_offsets))
