"""Test importance weighting and sampling against a Python reference, and selection against a full sort."""

import math
import random
import re
from collections import Counter
from hashlib import sha256
from itertools import pairwise
from zlib import crc32

import numpy as np
import pytest
from hypothesis import given, settings, strategies
from pyspark.sql.functions import lit, raise_error

from tallydesk.llm.importance import (
    HashedNgrams,
    sample_documents,
    gumbel_noise,
    importance_ranks,
    resample,
    compute_importance_weights,
)
from tallydesk.llm.selection import nth_smallest, iter_pivots
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    random_text,
    read_sample_table,
    tricky_texts,
)
from tests.support import (
    configured,
    executed_plan,
    make_df,
    sort_rows,
    collect_sorted,
    sample_dir,
)

RESULT_COLUMNS = ["doc_id", "n_features", "weight", "score", "rank"]


def reference_words(text: str | None) -> list[str]:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)


def reference_buckets(text: str | None) -> list[int]:
    words = reference_words(text)
    ngrams = [
        words[start : start + n]
        for n in (1, 2, 3)
        for start in range(len(words) - n + 1)
    ]
    return [crc32(" ".join(ngram).encode()) % 10_000 for ngram in ngrams]


def reference_selection(
    docs: list[tuple], target_texts: list[str | None], percent: int, min_words: int
) -> list[tuple]:
    source_counts = Counter(
        bucket for _, text, *_ in docs for bucket in reference_buckets(text)
    )
    target_counts = Counter(
        bucket for text in target_texts for bucket in reference_buckets(text)
    )
    source_total = source_counts.total() + 10_000
    target_total = target_counts.total() + 10_000
    log_ratios = [
        math.floor(
            1000
            * math.log(
                (target_counts[b] + 1)
                * source_total
                / ((source_counts[b] + 1) * target_total)
            )
        )
        for b in range(10_000)
    ]
    rows, eligible = [], []
    for doc_id, text, *_ in docs:
        weight = sum(log_ratios[bucket] for bucket in reference_buckets(text))
        id_hash = int(
            sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8],
            16,
        )
        score = weight + math.floor(
            -1000 * math.log(-math.log((id_hash + 0.5) / 2**32))
        )
        rows.append([doc_id, len(reference_buckets(text)), weight, score, None])
        eligible += rows[-1:] * (len(reference_words(text)) >= min_words)
    eligible.sort(key=lambda row: (-row[3], row[0] is None, row[0]))
    for rank, row in enumerate(eligible[: len(eligible) * percent // 100], start=1):
        row[4] = rank
    return sort_rows(map(tuple, rows))


@settings(max_examples=300, deadline=None, database=None)
@given(tricky_texts, strategies.integers(1, 40))
def test_features_are_independent_of_chunk_size(text, chunk_bytes):
    chunks = list(HashedNgrams().of_text(text.encode(), chunk_bytes))
    assert sum(n_words for n_words, _ in chunks) == len(reference_words(text))
    assert sorted(bucket for _, buckets in chunks for bucket in buckets) == sorted(
        reference_buckets(text)
    )


@pytest.mark.parametrize("n", [1, 1234, 3000])
def test_each_pivot_discards_at_least_a_quarter_of_keys_with_skewed_partitions(
    spark, n
):
    large_partition_df = spark.range(0, 2700, 1, 1).selectExpr(
        "id % 40 AS high", "id % 7 AS low"
    )
    small_partitions_df = spark.range(0, 300, 1, 6).selectExpr(
        "id + 30 AS high", "-id AS low"
    )
    keys_df = large_partition_df.union(small_partitions_df)
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "400"}):
        pivots = list(iter_pivots(keys_df, n, block_rows=1000))
    assert pivots[-1].key == collect_sorted(keys_df)[n - 1] and pivots[0].size == 3000
    assert all(
        4 * current.size <= 3 * previous.size for previous, current in pairwise(pivots)
    )


def test_nth_smallest_handles_int64_limits_and_rejects_out_of_range_rank(spark):
    limits = np.iinfo(np.int64)
    keys_df = make_df(
        spark, "key bigint", zip([limits.max, limits.max - 1, limits.min])
    )
    assert nth_smallest(keys_df, 2) == (limits.max - 1,)
    with pytest.raises(ValueError, match="no key number 4"):
        nth_smallest(keys_df, 4)


def test_edge_case_weights_and_ranks_match_reference(scattered):
    target_texts = [None, "twice over", "W1 w2, w3!"]
    weighted_df = compute_importance_weights(
        documents(scattered, edge_case_rows()),
        documents(scattered, list(enumerate(target_texts))),
    )
    ranked_df = sample_documents(weighted_df, percent=60, min_words=1)
    assert collect_sorted(ranked_df, *RESULT_COLUMNS) == reference_selection(
        edge_case_rows(), target_texts, 60, 1
    )


def test_breaks_ties_by_lowest_id_and_splits_duplicates_at_cutoff(spark):
    tied_df = make_df(spark, "doc_id bigint", zip([9, None, 4, 4, -2, 7, 4, 8]))
    weighted_df = tied_df.withColumns({"n_words": lit(20), "weight": -gumbel_noise(42)})
    ranked_df = sample_documents(weighted_df, percent=37.5)
    assert collect_sorted(
        ranked_df.filter("rank IS NOT NULL"), "rank", "doc_id", "score"
    ) == [(1, -2, 0), (2, 4, 0), (3, 4, 0)]
    assert ranked_df.count() == 8


def test_handles_empty_source_or_target(spark):
    empty_df = documents(spark, [])
    single_doc_df = documents(spark, [(1, "a b")])
    assert (
        sample_documents(compute_importance_weights(empty_df, single_doc_df)).count()
        == 0
    )
    ranked_df = sample_documents(compute_importance_weights(single_doc_df, empty_df))
    assert collect_sorted(ranked_df, *RESULT_COLUMNS) == reference_selection(
        [(1, "a b")], [], 5, 20
    )


def test_resample_selects_documents_similar_to_target(spark):
    rng = random.Random(1)
    topic_words = random_text(rng, 30).split()
    on_topic_texts = [" ".join(rng.choices(topic_words, k=40)) for _ in range(55)]
    rows = list(
        enumerate(on_topic_texts[:5] + [random_text(rng, 40) for _ in range(95)])
    )
    sampled_df = resample(
        documents(spark, rows), documents(spark, list(enumerate(on_topic_texts[5:])))
    )
    assert collect_sorted(sampled_df, "doc_id", "text") == rows[:5]


def test_batches_weighted_with_saved_model_match_full_corpus_selection(spark, tmp_path):
    rng, model_dir = random.Random(2), str(tmp_path)
    rows = [(doc_id, random_text(rng, 25)) for doc_id in range(60)]
    target_texts = [text for _, text in rows[::20]]
    compute_importance_weights(
        documents(spark, rows),
        documents(spark, list(enumerate(target_texts))),
        model_dir=model_dir,
    )

    unreadable_df = spark.range(1).select(
        raise_error("The target is read again").cast("string").alias("text")
    )
    first_df, second_df = (
        compute_importance_weights(
            documents(spark, rows[offset::2]), unreadable_df, model_dir=model_dir
        )
        for offset in (0, 1)
    )
    assert collect_sorted(
        sample_documents(first_df.union(second_df), 10), *RESULT_COLUMNS
    ) == reference_selection(rows, target_texts, 10, 20)
    with pytest.raises(ValueError, match="max_words=2"):
        compute_importance_weights(
            documents(spark, rows), unreadable_df, HashedNgrams(max_words=2), model_dir
        )


def test_computing_weights_does_not_shuffle(spark):
    docs_df = spark.read.parquet(f"{sample_dir('sf0.001')}/documents.parquet")
    assert "Exchange" not in executed_plan(compute_importance_weights(docs_df, docs_df))


def test_sample_data_ranks_match_reference(spark):
    docs = [
        (row["doc_id"], row["text"])
        for row in read_sample_table("documents", "sf0.001")
    ]
    target_texts = [row["text"] for row in read_sample_table("benchmark", "sf0.001")]
    ranked_df = importance_ranks(spark, sample_dir("sf0.001"))
    assert ranked_df.dtypes == [(name, "bigint") for name in RESULT_COLUMNS]
    assert collect_sorted(ranked_df) == reference_selection(docs, target_texts, 5, 20)
