"""Test source targets against iterative redistribution, and sampling against a Python loop and expected frequencies."""

import random
import re
from collections import Counter
from fractions import Fraction

import duckdb
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tallydesk.llm.mixing import (
    SOURCE_TARGETS_SQL,
    compute_text_metrics,
    summarize_mix,
    materialize_mix,
    plan_mix,
    sampling_key,
    source_mix,
    compute_source_targets,
    assign_cyclic_weights,
)
from tallydesk.sources.folders import materialize
from tests.llm.corpus import documents, edge_case_rows, random_text
from tests.support import assert_same_rows, make_df, collect_sorted, sample_dir

MEASURED_SCHEMA = (
    "doc_id bigint, source string, text_hash bigint, size bigint, quality double"
)
WEIGHTS_SCHEMA = "source string, weight double"
TARGETS_SCHEMA = "source string, source_size bigint, target double"


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def reference_targets(sizes: dict, weights: dict, budget: float) -> dict:
    targets, remaining_budget = dict.fromkeys(sizes, 0), Fraction(budget) * sum(
        sizes.values()
    )
    uncapped = {source for source in sizes if weights.get(source)}
    while uncapped:
        targets |= {
            source: remaining_budget * weights[source] / sum(map(weights.get, uncapped))
            for source in uncapped
        }
        if not (
            over_cap := {
                source for source in uncapped if targets[source] > 2 * sizes[source]
            }
        ):
            break
        targets |= {source: 2 * sizes[source] for source in over_cap}
        remaining_budget, uncapped = (
            remaining_budget - sum(map(targets.get, over_cap)),
            uncapped - over_cap,
        )
    return {source: float(target) for source, target in targets.items()}


def example_plan(docs_df):
    metrics_df = materialize(compute_text_metrics(docs_df))
    return plan_mix(
        metrics_df,
        compute_source_targets(
            metrics_df, assign_cyclic_weights(metrics_df, (3, 1, 2))
        ),
    )


@pytest.mark.parametrize("budget", [0.1, 1.5, 9.0])
def test_targets_for_many_sources_match_iterative_redistribution(scattered, budget):
    rng = random.Random(1)
    sizes = {
        source: rng.choice([0, 1, 40, 900, 70_000])
        for source in [None, "", *map(str, range(400))]
    }
    weights = {
        source: rng.choice([0, 1, 2, 7]) for source in [*list(sizes)[:-5], "absent"]
    }
    metrics_df = make_df(
        scattered,
        MEASURED_SCHEMA,
        [(1, source, 0, size, 1.0) for source, size in sizes.items()],
    )
    targets_df = compute_source_targets(
        metrics_df, make_df(scattered, WEIGHTS_SCHEMA, weights.items()), budget
    )
    assert {row.source: row.target for row in targets_df.collect()} == pytest.approx(
        reference_targets(sizes, weights, budget)
    )


@pytest.mark.parametrize("whole_documents", [False, True])
def test_allocates_full_epochs_then_fills_remainder_by_sampling_key(
    scattered, whole_documents
):
    rng = random.Random(2)
    sources = ["hot"] * 300 + ["twice", "rare", None] * 20
    qualities = [None, 0.0, float("nan"), 0.2, 1.0, 1.0, 5.0]
    rows = [
        (i, source, i, rng.randint(0, 50), rng.choice(qualities))
        for i, source in enumerate(sources)
    ]
    sizes = {
        source: sum(row[3] for row in rows if row[1] == source)
        for source in set(sources)
    }
    epochs = {"hot": 1.4, "twice": 2, "rare": 0.9, None: 0}
    targets = {source: n_epochs * sizes[source] for source, n_epochs in epochs.items()}
    metrics_df = make_df(scattered, MEASURED_SCHEMA, rows)

    expected = {}
    remainders = {
        source: round(target) % sizes[source] for source, target in targets.items()
    }
    for _, doc_id, source, size in collect_sorted(
        metrics_df.select(sampling_key(42), "doc_id", "source", "size")
    ):
        extra_words = min(size, remainders[source])
        remainders[source] -= extra_words
        extra_words = (
            size * (extra_words > size / 2) if whole_documents else extra_words
        )
        expected[doc_id] = (
            size * (round(targets[source]) // sizes[source]) + extra_words
        )
    targets_df = make_df(
        scattered,
        TARGETS_SCHEMA,
        [(source, sizes[source], target) for source, target in targets.items()],
    )
    assert (
        dict(
            collect_sorted(
                plan_mix(metrics_df, targets_df, whole_documents=whole_documents),
                "doc_id",
                "taken",
            )
        )
        == expected
    )


def test_first_document_per_source_is_sampled_in_proportion_to_quality(spark):
    metrics_df = spark.range(8000).selectExpr(
        "id AS doc_id",
        "string(id div 2) AS source",
        "0L AS text_hash",
        "1L AS size",
        "1D + 2 * (id % 2) AS quality",
    )
    targets_df = metrics_df.groupBy("source").agg(
        F.sum("size").alias("source_size"), lit(1.0).alias("target")
    )
    counts_by_quality = dict(
        collect_sorted(plan_mix(metrics_df, targets_df).groupBy("quality").sum("taken"))
    )
    assert sum(counts_by_quality.values()) == 4000 and counts_by_quality[
        3.0
    ] == pytest.approx(3000, abs=100)


def test_symbols_and_repetition_lower_quality_score(spark):
    text = random_text(random.Random(3), 200)
    metrics_df = compute_text_metrics(
        documents(
            spark, list(enumerate([text, text.replace(" ", " ### "), "buy now " * 100]))
        )
    )
    plain_score, symbols_score, repetitive_score = (
        quality for _, quality in collect_sorted(metrics_df, "doc_id", "quality")
    )
    assert 1 >= plain_score > 0.95 > symbols_score > repetitive_score > 0


def test_custom_quality_score_is_used_in_sampling_and_summary(spark):
    rows = [
        (1, "web", 0.8),
        (2, "web", None),
        (3, "web", float("nan")),
        (4, "web", 0.0),
        (5, None, 0.5),
    ]
    docs_df = make_df(
        spark, "doc_id bigint, source string, given double", [*rows, (6, "empty", 1.0)]
    )
    docs_df = docs_df.withColumn("text", when(col("doc_id") < 6, "one two"))
    metrics_df = materialize(compute_text_metrics(docs_df, col("given")))
    assert metrics_df.columns == compute_text_metrics(docs_df).columns

    targets_df = make_df(
        spark, TARGETS_SCHEMA, [("web", 8, 2.0), (None, 2, 3.0), ("empty", 0, 0.0)]
    )
    assert collect_sorted(summarize_mix(plan_mix(metrics_df, targets_df))) == [
        (None, 2, 3.0, 3, 1, 0, 1, 0.5, 0.5),
        ("empty", 0, 0.0, 0, 1, 0, 0, None, None),
        ("web", 8, 2.0, 2, 4, 3, 0, 0.2, 0.8),
    ]


def test_edge_case_word_counts_match_plan_regardless_of_partitioning(spark, scattered):
    docs_df = documents(scattered, [*edge_case_rows(), (60, None, None, "no words")])
    plan_df = materialize(example_plan(docs_df))
    expected = (
        duckdb.from_arrow(docs_df.toArrow())
        .query("documents", SOURCE_TARGETS_SQL)
        .fetchall()
    )
    assert_same_rows(
        collect_sorted(plan_df, "doc_id", "size", "source_size", "target"), expected
    )
    assert collect_sorted(plan_df) == collect_sorted(
        example_plan(
            documents(
                spark, collect_sorted(docs_df, "doc_id", "text", "lang", "source")
            )
        )
    )

    actual_counts = Counter()
    planned_counts = Counter()
    for sampled_doc in materialize_mix(plan_df, docs_df).collect():
        assert any(
            doc_id == sampled_doc.doc_id and text.startswith(sampled_doc.text)
            for doc_id, text, *_ in edge_case_rows()
            if text
        )
        actual_counts[sampled_doc.source, sampled_doc.doc_id] += len(
            split_on_whitespace(sampled_doc.text)
        )
    for row in plan_df.collect():
        planned_counts[row.source, row.doc_id] += row.taken
    assert actual_counts == +planned_counts


def test_empty_input_returns_no_rows(spark):
    assert (
        materialize_mix(
            example_plan(documents(spark, [])), documents(spark, [])
        ).count()
        == 0
    )


def test_sample_data_mix_meets_target_word_counts(spark):
    mix_df = materialize(source_mix(spark, sample_dir("sf0.01")))
    table = duckdb.read_parquet(f"{sample_dir('sf0.01')}/documents.parquet")
    expected = table.query("documents", SOURCE_TARGETS_SQL).fetchall()
    assert_same_rows(
        collect_sorted(mix_df, "doc_id", "size", "source_size", "target"), expected
    )
    source_totals = mix_df.groupBy("source", "target").sum("taken").collect()
    assert all(abs(n_words - target) <= 0.5 for _, target, n_words in source_totals)
    assert mix_df.filter("taken NOT BETWEEN 0 AND 2 * size").isEmpty()
