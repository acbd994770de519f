"""Test the corpus pipeline stages on synthetic cases. The password is a dummy value."""

import random

import pytest

import corpus_pipeline
from tallydesk.llm.tables import SCHEMAS, read_corpus
from tallydesk.sources.folders import materialize
from tests.llm.corpus import (
    edge_case_rows,
    random_text,
    count_shuffled_rows,
    unpack_token_ids,
    reference_token_ids,
    with_conflicting_columns,
)
from tests.support import make_df, sort_rows, collect_sorted, sample_dir


def write_corpus(spark, corpus_dir, **tables: list[tuple]) -> str:
    for name in ("documents", "labels"):
        make_df(spark, SCHEMAS[name], tables.get(name, [])).write.parquet(
            f"{corpus_dir}/{name}.parquet"
        )
    return str(corpus_dir)


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    rng = random.Random(1)
    labelled = {
        doc_id: random_text(rng, 30).replace(" ", " " if doc_id % 5 else "$$$ ")
        for doc_id in range(500)
    }
    long_text = random_text(rng, 20_000)
    text_with_secret = f"{random_text(rng, 30)} password=0a1b2c3d"
    special_cases = [
        None,
        "",
        labelled[1].replace(" ", "\t "),
        long_text,
        f"{long_text} more",
        text_with_secret,
    ]
    return labelled | dict(enumerate(special_cases, start=1000))


def test_each_stage_removes_only_expected_documents(spark, tmp_path, texts):
    corpus_dir = write_corpus(
        spark, tmp_path, labels=[(i, min(i % 5, 1), 0) for i in range(500)]
    )
    rows = [
        (doc_id, text, None, None, len(text) if text else None)
        for doc_id, text in texts.items()
    ]
    docs = with_conflicting_columns(
        make_df(spark, SCHEMAS["documents"], [*rows, rows[2]])
    )
    input_dtypes, remaining_ids = docs.dtypes, set(texts)
    for (_, stage), removed_ids in zip(
        corpus_pipeline.PIPELINE_STAGES,
        [{*range(0, 500, 5), 1000, 1001}, {1002}, {1004}, set()],
    ):
        docs, remaining_ids = (
            materialize(stage(spark, docs, corpus_dir)),
            remaining_ids - removed_ids,
        )
        assert (
            docs.dtypes == input_dtypes
            and {doc_id for (doc_id,) in collect_sorted(docs, "doc_id")}
            == remaining_ids
        )

    expected = {
        doc_id: texts[doc_id].replace("0a1b2c3d", "[REDACTED]")
        for doc_id in sorted(remaining_ids)
    }
    assert collect_sorted(docs, "doc_id", "text", "n_chars") == [
        (doc_id, text, len(text)) for doc_id, text in expected.items()
    ]
    pieces = (
        corpus_pipeline.PIPELINE_STAGES[-1][1](spark, docs, corpus_dir)
        .orderBy("doc_id", "start")
        .collect()
    )
    packed_tokens = unpack_token_ids(b"".join(piece.ids for piece in pieces))
    assert packed_tokens == [
        token for text in expected.values() for token in reference_token_ids(text, 0)
    ]


@pytest.mark.parametrize(
    "name, going",
    [
        ("exact_dedup", {1, 3}),
        ("simhash_near_dedup", {1, 2, 3}),
        ("secret_scans", set()),
        ("packing", set()),
    ],
)
def test_downstream_stages_handle_unfiltered_edge_case_rows(
    spark, tmp_path, name, going
):
    """The input starts with one null, one empty and two whitespace-only texts. Every other ``n_chars`` is null."""
    rows = [(*row, 7 if (row[0] or 0) % 2 else None) for row in edge_case_rows()]
    docs = with_conflicting_columns(make_df(spark, SCHEMAS["documents"], rows))
    result = materialize(
        dict(corpus_pipeline.PIPELINE_STAGES)[name](
            spark, docs, write_corpus(spark, tmp_path)
        )
    )
    if name == "packing":
        assert sum(piece.length for piece in result.collect()) == sum(
            len(reference_token_ids(row[1], 0)) for row in rows
        )
    else:
        expected = {row for row in rows if row[0] not in going} if going else rows
        assert result.dtypes == docs.dtypes and collect_sorted(
            result, *docs.columns[:5]
        ) == sort_rows(expected)


def test_quality_filter_and_near_dedup_shuffle_few_documents(spark):
    corpus_dir = sample_dir("sf0.01")
    docs = read_corpus(spark, corpus_dir)
    stages = dict(corpus_pipeline.PIPELINE_STAGES)
    assert count_shuffled_rows(stages["quality_rules"](spark, docs, corpus_dir)) == 0
    assert (
        count_shuffled_rows(stages["simhash_near_dedup"](spark, docs, corpus_dir))
        < 0.15 * docs.count()
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    corpus_pipeline.main([write_corpus(spark, tmp_path), f"{tmp_path}/sequences"])
    assert spark.read.parquet(f"{tmp_path}/sequences").count() == 0
