"""Check SimHash fingerprints, BK-trees and near-duplicate clusters against brute-force references."""

import random
import re

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tallydesk.llm import bk_trees
from tallydesk.llm.hamming_links import find_hamming_edges, compute_shard_masks
from tallydesk.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicates,
    fingerprint,
    simhash_components,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_text, read_sample_table
from tests.support import configured, executed_plan, make_df, collect_sorted, sample_dir

ALL_BITS = 2**64 - 1


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components |= dict.fromkeys(
                merged := components[src] | components[dst], merged
            )
    return {node: min(component) for node, component in components.items()}


def brute_force_clusters(fingerprints: dict) -> dict:
    edges = [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if a < b and ((fingerprints[a] ^ fingerprints[b]) & ALL_BITS).bit_count() <= 4
    ]
    return reference_components(fingerprints, edges)


def clustered_fingerprints(count: int) -> np.ndarray:
    """Generate distinct fingerprints, most at Hamming distance 1 to 6 from an earlier one."""
    rng = random.Random(1)
    values = [0, ALL_BITS, *(rng.getrandbits(64) for _ in range(4))]
    while len(values) < count:
        values.append(
            rng.choice(values)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
        )
    return np.array(list(dict.fromkeys(values)), np.uint64)


@pytest.mark.parametrize("number", range(len(EDGE_CASE_TEXTS) + 2))
def test_fingerprint_matches_reference_for_edge_cases_and_bit_ties(number):
    text = [*EDGE_CASE_TEXTS, "one two three four five", "A b a B a b a b"][number]
    assert fingerprint((text or "").encode()) & ALL_BITS == reference_fingerprint(text)


@pytest.mark.parametrize("radius", [0, 4, 64])
def test_bk_tree_search_finds_exact_neighbour_set_within_each_tree(monkeypatch, radius):
    monkeypatch.setattr(bk_trees, "MAX_VISITS", 500)
    values = clustered_fingerprints(300)
    offsets = np.array([0, 200, 201, len(values)])
    roots = np.repeat(offsets[:-1], np.diff(offsets))
    batches = bk_trees.search_trees(
        values, bk_trees.build_trees(values, offsets), values, roots, radius
    )
    is_neighbour = (np.bitwise_count(values[:, None] ^ values) <= radius) & (
        roots[:, None] == roots
    )
    assert sorted(pair for batch in batches for pair in zip(*batch)) == list(
        zip(*np.nonzero(is_neighbour))
    )


@pytest.mark.parametrize("fingerprints, masks", [(1000, 5), (10**8, 15), (10**11, 35)])
def test_shard_masks_scale_with_corpus_size_without_missing_pairs(fingerprints, masks):
    rng = random.Random(2)
    shard_masks = compute_shard_masks(4, fingerprints, 2048)
    differences = [
        sum(1 << bit for bit in rng.sample(range(64), 4)) for _ in range(2000)
    ]
    assert len(shard_masks) == masks and all(
        any(mask & bits == 0 for mask in shard_masks) for bits in differences
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_split_shards_preserve_components_with_and_without_broadcast(
    scattered, broadcast_bytes
):
    values = clustered_fingerprints(900).view(np.int64).tolist()
    with configured(scattered, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        edges_df = find_hamming_edges(
            make_df(scattered, "fingerprint bigint", zip(values)), 4, 8, broadcast_bytes
        )
        assert ("Broadcast" in executed_plan(edges_df)) == (broadcast_bytes > 0)
        assert reference_components(values, edges_df.collect()) == brute_force_clusters(
            dict(zip(values, values))
        )


def test_dense_cluster_has_linear_edge_count_and_includes_border_points(spark):
    cluster = list(range(1024))
    # Each border point is at Hamming distance 4 from one cluster member and further from all the others.
    border_points = [
        member | 15 << shift for member, shift in zip(cluster[::80], range(10, 60, 4))
    ]
    values = [*cluster, *border_points, 0b10101010101 << 30]
    edges = find_hamming_edges(
        make_df(spark, "fingerprint bigint", zip(values)), 4, tree_size=32
    ).collect()
    assert reference_components(values, edges) == brute_force_clusters(
        dict(zip(values, values))
    )
    assert len(edges) < 2 * len(compute_shard_masks(4, len(values), 32)) * len(values)


def test_clusters_of_edited_copies_and_edge_cases_match_brute_force(scattered):
    rng = random.Random(3)
    words = random_text(rng, 1500).split()
    versions = []
    for step in range(25):
        words[rng.randrange(len(words))] = f"edit{step}"
        versions.append(" ".join(words))
    texts = dict(enumerate([*versions[::-1], *EDGE_CASE_TEXTS]))
    expected = brute_force_clusters(
        {doc_id: reference_fingerprint(text) for doc_id, text in texts.items()}
    )
    assert len(set(expected.values())) < len(texts) - 15
    components_df = find_near_duplicates(documents(scattered, list(texts.items())))
    assert dict(collect_sorted(components_df, "doc_id", "component_id")) == expected


def test_deduplication_handles_repeated_rows_and_null_ids(spark):
    docs = documents(
        spark,
        [
            (None, "a"),
            (7, "a"),
            (7, "a"),
            (9, "A"),
            (None, "b"),
            (None, "b"),
            (7, "c"),
            (3, None),
        ],
    )
    assert collect_sorted(drop_near_duplicates(docs)) == collect_sorted(
        documents(spark, [(7, "a"), (None, "b"), (7, "c"), (3, None)])
    )


def test_shuffles_only_duplicate_candidates_and_only_once(spark):
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = executed_plan(
            drop_near_duplicates(
                spark.read.parquet(f"{sample_dir('sf0.001')}/documents.parquet")
            )
        )
    non_candidate_plan, candidate_plan, *_ = plan.split("FileScan")
    assert (non_candidate_plan.count("Exchange"), candidate_plan.count("Exchange")) == (
        0,
        1,
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        find_near_duplicates(documents(spark, [])).count()
        == drop_near_duplicates(documents(spark, [])).count()
        == 0
    )


def test_sample_components_match_brute_force(spark):
    fingerprints = {
        row["doc_id"]: reference_fingerprint(row["text"])
        for row in read_sample_table("documents", "sf0.001")
    }
    expected = sorted(
        (doc_id, f"{fingerprints[doc_id]:016x}", component_id)
        for doc_id, component_id in brute_force_clusters(fingerprints).items()
    )
    assert collect_sorted(simhash_components(spark, sample_dir("sf0.001"))) == expected
