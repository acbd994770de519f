"""Test exact deduplication against reference SQL, and the Bloom filter that lets most rows skip the shuffle."""

import re
from collections import defaultdict
from hashlib import sha256

import duckdb
import pytest
from pyspark.sql.functions import col, count_if, xxhash64

from tallydesk.llm.bloom import build_duplicate_condition
from tallydesk.llm.exact_dedup import (
    EXACT_DUPLICATES_SQL,
    drop_exact_duplicates,
    exact_copies,
    find_exact_duplicates,
)
from tallydesk.llm.tables import READERS_PER_SPLIT, read_corpus
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    count_shuffled_rows,
    read_sample_table,
)
from tests.support import (
    configured,
    executed_plan,
    sort_rows,
    collect_sorted,
    sample_dir,
)

WHITESPACE_VARIANTS = [
    "a b",
    "a  b",
    "a\tb",
    "a \r\n\x0b\x0cb",
    "a\xa0b",
    " a b",
    "\na b",
    "a b ",
    "A b",
]


def test_sample_data_matches_reference_sql(spark):
    table = duckdb.read_parquet(f"{sample_dir('sf0.01')}/documents.parquet")
    expected = table.query("documents", EXACT_DUPLICATES_SQL).fetchall()
    assert collect_sorted(exact_copies(spark, sample_dir("sf0.01"))) == sort_rows(
        expected
    )


@pytest.mark.parametrize("filter_bytes", [1, 1 << 20])
def test_edge_cases_match_reference_sql_even_with_saturated_bloom_filter(
    scattered, filter_bytes
):
    docs_df = documents(
        scattered,
        list(
            enumerate(
                [
                    *EDGE_CASE_TEXTS,
                    *WHITESPACE_VARIANTS,
                    *[f"{i // 2}" for i in range(600)],
                ]
            )
        ),
    )
    expected = sort_rows(
        duckdb.from_arrow(docs_df.toArrow())
        .query("documents", EXACT_DUPLICATES_SQL)
        .fetchall()
    )
    assert collect_sorted(find_exact_duplicates(docs_df, filter_bytes)) == expected
    assert collect_sorted(drop_exact_duplicates(docs_df, filter_bytes), "doc_id") == [
        (row[0],) for row in expected if row[3]
    ]


def test_keeps_one_row_per_group_with_duplicate_rows_and_null_ids(spark):
    docs_df = documents(
        spark, [(None, "a"), (7, "a"), (7, "a"), (None, "b"), (None, "b"), (7, "c")]
    )
    assert collect_sorted(
        find_exact_duplicates(docs_df).filter("kept"), "doc_id", "keep_id", "group_size"
    ) == [
        (None, None, 2),
        (7, 7, 1),
        (7, 7, 3),
    ]
    assert collect_sorted(drop_exact_duplicates(docs_df)) == collect_sorted(
        documents(spark, [(7, "a"), (None, "b"), (7, "c")])
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        find_exact_duplicates(documents(spark, [])).count()
        == drop_exact_duplicates(documents(spark, [])).count()
        == 0
    )


def test_bloom_filter_matches_all_duplicates_with_few_false_positives(spark):
    df = spark.range(0, 90_000, 1, 6).selectExpr(
        "CASE WHEN id % 3 = 0 THEN -1 ELSE id % 87000 END AS value"
    )
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "200"}):
        counts_df = (
            df.filter(build_duplicate_condition(df, xxhash64("value")))
            .groupBy("value")
            .count()
        )
    n_duplicate_keys, n_false_positives = counts_df.agg(
        count_if(col("count") > 1), count_if(col("count") == 1)
    ).first()
    assert n_duplicate_keys == 2001 and n_false_positives < 0.015 * 56_000


def test_duplicate_groups_match_python_reference(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *WHITESPACE_VARIANTS,
        *(row["text"] for row in read_sample_table("documents")),
    ]
    ids_by_digest = defaultdict(list)
    for doc_id, text in enumerate(texts):
        ids_by_digest[
            sha256(re.sub("[ \t-\r]+", " ", text or "").encode()).hexdigest()
        ].append(doc_id)
    expected = [
        (member_id, ids[0], len(ids), member_id == ids[0], digest)
        for digest, ids in ids_by_digest.items()
        for member_id in ids
    ]
    assert collect_sorted(
        find_exact_duplicates(documents(spark, list(enumerate(texts))))
    ) == sorted(expected)


@pytest.mark.parametrize("readers", ["1", "3"])
def test_rows_not_in_bloom_filter_skip_shuffle(spark, readers):
    with configured(spark, {READERS_PER_SPLIT: readers}):
        docs_df = read_corpus(spark, sample_dir("sf0.01"))
        result_df = exact_copies(spark, sample_dir("sf0.01"))
    assert "Exchange" not in executed_plan(docs_df)
    assert collect_sorted(docs_df) == sort_rows(
        tuple(row.values()) for row in read_sample_table("documents")
    )
    n_duplicate_rows = result_df.filter("group_size > 1").count()
    assert (
        0
        < count_shuffled_rows(drop_exact_duplicates(docs_df))
        <= n_duplicate_rows + 20
        < 0.2 * docs_df.count()
    )
    assert count_shuffled_rows(result_df) <= 2 * (n_duplicate_rows + 20)
