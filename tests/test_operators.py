"""Tests comparing generic operators with brute-force results, using a hot key that spans several partitions."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lag, lead, row_number, zeroifnull

from tallydesk.operators import components, ordering, page_rank, similarity, sketches
from tallydesk.operators.joins import join_skewed_lookup
from tests.support import (
    assert_same_rows,
    configured,
    executed_plan,
    make_df,
    collect_sorted,
)


@pytest.fixture(scope="module")
def events(scattered):
    choice = random.Random(1).choice
    rows = [
        (choice(["hot"] * 12 + ["a", "z", None]), step, choice([1, 5, -2, None]))
        for step in range(300)
    ]
    return make_df(scattered, "key string, step int, value int", rows)


def test_hot_key_is_split_into_multiple_blocks(events):
    blocks_df = ordering.sort_into_blocks(events, ["key"], ["step"])
    assert blocks_df.filter("key = 'hot'").select("_block").distinct().count() == 3


def test_running_aggregates_match_window_functions(events):
    value = col("value")
    blocks_df = ordering.sort_into_blocks(events, ["key"], ["step"])
    preceding_df = ordering.with_preceding_aggregates(
        blocks_df,
        ["key"],
        sum=ordering.total(value),
        lag=ordering.previous_value(value),
    )
    result_df = ordering.with_following_aggregates(
        preceding_df,
        ["key"],
        max=ordering.running_max(value),
        next=ordering.running_min(col("step")),
    )

    window = Window.partitionBy("key").orderBy("step")
    expected_df = events.select(
        "step",
        zeroifnull(
            F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, -1))
        ),
        lag(value).over(window),
        F.max(value).over(window.rowsBetween(1, Window.unboundedFollowing)),
        lead("step").over(window),
    )
    assert collect_sorted(
        result_df, "step", "sum", "lag", "max", "next"
    ) == collect_sorted(expected_df)


@pytest.mark.parametrize("keys", [["key"], []])
def test_row_numbers_match_window_function(events, keys):
    order_by = [desc("value"), "step"]
    expected_df = events.withColumn(
        "place", row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    assert collect_sorted(
        ordering.with_row_number(events, keys, order_by, "place")
    ) == collect_sorted(expected_df)


def test_skewed_lookup_allows_aqe_skew_join(scattered):
    skewed_df = scattered.range(0, 30_000, 1, 6).selectExpr(
        "if(id < 27000, 0, id) AS key", "id"
    )
    counts_df = skewed_df.groupBy("key").count()
    skew_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with configured(scattered, skew_conf):
        result_df = (
            join_skewed_lookup(skewed_df, counts_df, ["key"])
            .distinct()
            .agg(F.sum("count"), F.max("id"))
        )
        assert collect_sorted(result_df) == [(27_000**2 + 3000, 29_999)]
        assert "skew=true" in executed_plan(result_df)


@pytest.mark.parametrize("batches_in_memory", [1, 100])
def test_connected_components_of_long_chain_star_and_self_loop(
    spark, batches_in_memory
):
    chain = [(node, node + 1) for node in range(60)]
    star = [(100, leaf) for leaf in range(101, 140)]
    edges_df = make_df(
        spark, "a int, b int", [*chain, *star, *star, (200, 200), (301, 300)]
    )
    nodes_by_component = defaultdict(set)
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "8"}):
        for node, component in components.connected_components(
            edges_df, batches_in_memory
        ).collect():
            nodes_by_component[component].add(node)
    assert sorted(nodes_by_component.values(), key=min) == [
        set(range(61)),
        set(range(100, 140)),
        {300, 301},
    ]
    assert all(label in nodes for label, nodes in nodes_by_component.items())


def test_salted_page_rank_matches_brute_force(spark):
    rng = random.Random(2)
    edges = sorted(
        {(rng.choice([0, rng.randrange(8)]), rng.randrange(12)) for _ in range(40)}
    )
    base_scores = {page: 1.0 + page for page, _ in edges}
    page_degrees = Counter(page for page, _ in edges)
    product_degrees = Counter(product for _, product in edges)
    page_scores = base_scores
    for _ in range(3):
        product_scores = Counter()
        for page, product in edges:
            product_scores[product] += page_scores[page] / page_degrees[page]
        page_scores = {
            page: 0.2 * base_score for page, base_score in base_scores.items()
        }
        for page, product in edges:
            page_scores[page] += (
                0.8 * product_scores[product] / product_degrees[product]
            )

    input_dfs = make_df(spark, "page int, product int", edges), make_df(
        spark, "page int, base double", base_scores.items()
    )
    result_df = page_rank.compute_page_rank(
        *input_dfs, ["page"], ["product"], iterations=3, damping=0.8, edges_per_part=2
    )
    assert_same_rows(
        collect_sorted(result_df),
        [
            (product, product_degrees[product], score)
            for product, score in product_scores.items()
        ],
    )


def test_find_best_matches_agrees_with_brute_force(spark):
    rng = random.Random(3)

    def generate_names(count: int) -> list[tuple[int, str]]:
        return [
            (rng.randrange(2), "".join(rng.choices("a😀\n", k=rng.randrange(16))))
            for _ in range(count)
        ]

    def jaccard(*pair: str) -> float:
        left_trigrams, right_trigrams = [
            {name[start : start + 3] for start in range(len(name) - 2)} for name in pair
        ]
        return len(left_trigrams & right_trigrams) / (
            len(left_trigrams | right_trigrams) or 1
        )

    queries = generate_names(150)
    candidates = generate_names(200)
    best_scores = {
        (group, name): max(
            jaccard(name, candidate)
            for candidate_group, candidate in candidates
            if candidate_group == group
        )
        for group, name in queries
    }
    input_dfs = [
        make_df(spark, "range int, name string", rows) for rows in (queries, candidates)
    ]
    matches = similarity.find_best_matches(*input_dfs, ["range"], 0.5).collect()
    assert len(matches) > 30
    assert {(row.range, row.name): row.similarity for row in matches} == {
        k: v for k, v in best_scores.items() if v >= 0.5
    }
    assert all(jaccard(row.name, row.candidate) == row.similarity for row in matches)


def test_finds_frequent_values_when_sketch_overflows(spark):
    value_expr = "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 90 = 1 THEN 'common' WHEN id % 210 = 2 THEN 'rare' END"
    input_df = spark.range(0, 63_000, 1, 4).selectExpr(
        f"coalesce({value_expr}, string(id)) AS value"
    )
    frequent_values = {
        row.value: row
        for row in sketches.find_frequent_values(input_df, "value", 0.01).collect()
    }
    assert frequent_values.keys() == {"hot", "common"}
    assert frequent_values["hot"].total == 63_000
    assert (
        abs(frequent_values["hot"].estimate - 21_000) <= 157
        and abs(frequent_values["common"].estimate - 700) <= 157
    )
    assert (
        sketches.find_frequent_values(
            input_df.filter("value = 'absent'"), "value", 0.01
        ).collect()
        == []
    )
