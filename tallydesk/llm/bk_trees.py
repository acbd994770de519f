"""Vectorized construction and search of multiple Burkhard-Keller (BK) trees over 64-bit fingerprints.

Each edge is labeled with the Hamming distance between parent and child, and every node in the child's
subtree is at that same distance from the parent. A query at distance ``d`` from a node therefore only
needs to follow the edges from ``d - radius`` to ``d + radius``.
"""

from collections.abc import Iterator

import numpy as np

from tallydesk.llm.batches import expand_ranges, sizes_to_offsets

# Maximum number of (query, node) pairs processed per search batch.
MAX_VISITS = 1 << 16
_EDGE_MASKS = np.array([(1 << distance) - 1 for distance in range(65)], np.uint64)


def build_trees(fingerprints: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return each node's parent index, or -1 for roots. ``offsets`` delimits each tree's distinct fingerprints.

    All nodes are inserted together, one level at a time. Among nodes at the same distance from a parent,
    the first becomes its child and the rest descend into that child's subtree.
    """
    parent = np.repeat(offsets[:-1], np.diff(offsets))
    parent[offsets[:-1]] = -1
    pending = np.flatnonzero(parent >= 0)
    while len(pending):
        edge_keys = parent[pending] * 65 + np.bitwise_count(
            fingerprints[pending] ^ fingerprints[parent[pending]]
        )
        _, first_idx, inverse_idx = np.unique(
            edge_keys, return_index=True, return_inverse=True
        )
        child = pending[first_idx][inverse_idx]
        pending, child = pending[pending != child], child[pending != child]
        parent[pending] = child
    return parent


def search_trees(
    fingerprints: np.ndarray,
    parent: np.ndarray,
    queries: np.ndarray,
    roots: np.ndarray,
    radius: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of (query indices, node indices) for matches within ``radius`` in each query's tree."""
    children = np.flatnonzero(parent >= 0)
    edge_distances = np.bitwise_count(
        fingerprints[children] ^ fingerprints[parent[children]]
    )
    # Bit d - 1 of a node's mask marks an edge at distance d, so popcounts locate a range of its sorted children.
    edge_masks = np.zeros(len(parent), np.uint64)
    np.bitwise_or.at(
        edge_masks,
        parent[children],
        np.uint64(1) << (edge_distances - 1).astype(np.uint64),
    )
    child_offsets = sizes_to_offsets(np.bitwise_count(edge_masks))
    children = children[np.lexsort((edge_distances, parent[children]))]

    stack = [(np.arange(len(queries)), roots)]
    while stack:
        query_idx, node_idx = stack.pop()
        if len(query_idx) > MAX_VISITS:
            stack.append((query_idx[MAX_VISITS:], node_idx[MAX_VISITS:]))
            query_idx = query_idx[:MAX_VISITS]
            node_idx = node_idx[:MAX_VISITS]
        distance = np.bitwise_count(queries[query_idx] ^ fingerprints[node_idx]).astype(
            np.int64
        )
        yield query_idx[distance <= radius], node_idx[distance <= radius]

        masks = edge_masks[node_idx]
        edge_start = np.bitwise_count(
            masks & _EDGE_MASKS.take(distance - radius - 1, mode="clip")
        )
        edge_end = np.bitwise_count(
            masks & _EDGE_MASKS.take(distance + radius, mode="clip")
        )
        pair_idx, child_idx = expand_ranges(
            child_offsets[node_idx] + edge_start, edge_end - edge_start
        )
        if len(pair_idx):
            stack.append((query_idx[pair_idx], children[child_idx]))
