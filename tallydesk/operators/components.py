"""Connected components by iterative graph contraction."""

import sys
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, greatest, least, lit, struct, xxhash64

from tallydesk.operators.joins import join_skewed_lookup
from tallydesk.sources.folders import materialize

# Pickle this module's functions by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Number of Arrow batches a task buffers at once: a million edges at the default batch size.
BATCHES_IN_MEMORY = 100


def connected_components(
    edges: DataFrame, batches_in_memory: int = BATCHES_IN_MEMORY
) -> DataFrame:
    """Return ``(node, component)`` labels for the undirected graph with edges ``(a, b)``.

    Each component is labelled with an arbitrary member. Nodes with no edge to another node are omitted.

    Uses randomised contraction (Bögeholz, Brand and Todor, ICDE 2020): each node merges into the reachable
    node with the lowest hash, and the smaller graph is contracted again with a new hash seed. Even if nodes
    only merged with direct neighbours, a long chain would converge in a logarithmic number of iterations.
    Here merges follow all the edges that a task buffers together, so a few iterations usually suffice.
    """
    mappings = []
    edges = materialize(_deduplicate_edges(edges))
    while not edges.isEmpty():
        mapping = materialize(
            _label_partition_components(edges, len(mappings), batches_in_memory)
        )
        mappings.append(mapping)
        for column in ("a", "b"):
            edges = (
                edges.join(mapping.toDF(column, "merged"), column)
                .drop(column)
                .withColumnRenamed("merged", column)
            )
        edges = materialize(_deduplicate_edges(edges))

    labels = mappings.pop() if mappings else edges.toDF("node", "component")
    for mapping in reversed(mappings):
        relabelled = join_skewed_lookup(
            mapping, labels.toDF("component", "final"), ["component"], "left"
        )
        labels = relabelled.select(
            "node", coalesce("final", "component").alias("component")
        )
    return labels


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges and drop self-loops."""
    return (
        edges.where("a != b")
        .select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
        .distinct()
    )


def _label_partition_components(
    edges: DataFrame, seed: int, batches_in_memory: int
) -> DataFrame:
    def label_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        while buffered := list(islice(batches, batches_in_memory)):
            yield _find_local_components(pd.concat(buffered))

    node_type = edges.schema["a"].dataType.simpleString()
    return (
        edges.withColumns(
            {f"{column}_rank": xxhash64(lit(seed), column) for column in ("a", "b")}
        )
        .mapInPandas(
            label_partition, f"node {node_type}, rank bigint, component {node_type}"
        )
        .groupBy("node")
        .agg(F.min(struct("rank", "component"))["component"].alias("component"))
    )


def _find_local_components(edges: pd.DataFrame) -> pd.DataFrame:
    """Label each node with the lowest-ranked node reachable through the given edges."""
    endpoints = np.concatenate([edges.a, edges.b])
    ranks = np.concatenate([edges.a_rank, edges.b_rank])
    by_rank = pd.Series(ranks, index=endpoints)[
        ~pd.Index(endpoints).duplicated()
    ].sort_values()
    a, b = by_rank.index.get_indexer(endpoints).reshape(2, -1)
    parent = np.arange(len(by_rank))
    while (parent[a] != parent[b]).any():
        np.minimum.at(
            parent, np.maximum(parent[a], parent[b]), np.minimum(parent[a], parent[b])
        )
        while (parent != parent[parent]).any():
            parent = parent[parent]
    return pd.DataFrame(
        {
            "node": by_rank.index,
            "rank": by_rank.to_numpy()[parent],
            "component": by_rank.index[parent],
        }
    )
