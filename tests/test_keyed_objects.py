"""Tests for JSON objects with dynamic keys, checked against a recursive reference implementation."""

import json
import random
from collections import defaultdict
from collections.abc import Iterator

import pytest
from pyspark.sql.functions import (
    array,
    col,
    explode,
    inline,
    map_from_arrays,
    sequence,
    size,
    struct,
    to_json,
    transform,
)

from tallydesk.operators.keyed_objects import explode_json_leaves
from tallydesk.operators.nested import flatten_objects, with_parsed_json
from tests.support import make_df, sort_rows, collect_sorted

DOCUMENTS_SCHEMA = "id bigint, text string"


def reference_leaves(
    objects: list[tuple[int, list, dict]], path: list, max_keys: int, map_paths: list
) -> Iterator[tuple]:
    """Yield the leaves under the objects at one normalized path, appending detected maps to `map_paths`.

    Each object is a (document ID, map keys, entries) tuple.
    """
    distinct_key_count = len({key for *_, entries in objects for key in entries})
    is_map = distinct_key_count > max_keys
    children = defaultdict(list)
    map_paths += [(path, distinct_key_count)] if is_map else []
    for document_id, parent_map_keys, entries in objects:
        for key, value in entries.items():
            segment, map_keys = (
                (None, [*parent_map_keys, key]) if is_map else (key, parent_map_keys)
            )
            if isinstance(value, dict):
                children[segment].append((document_id, map_keys, value))
            else:
                yield document_id, [*path, segment], map_keys, str(value)
    for segment, child_objects in children.items():
        yield from reference_leaves(
            child_objects, [*path, segment], max_keys, map_paths
        )


def random_object(rng: random.Random, depth: int) -> dict:
    keys = rng.sample(["a", "A", "*", "", "a.b", "c/d"][: 2 + 2 * (depth % 3)], 2)[
        : rng.randint(0, 2)
    ]
    return {
        key: random_object(rng, depth + 1) if rng.random() < 1 - depth / 5 else depth
        for key in keys
    }


@pytest.mark.parametrize("max_keys", [0, 2, 4, 6])
def test_map_paths_are_detected_top_down(scattered, max_keys):
    rng, map_paths = random.Random(max_keys), []
    documents = [random_object(rng, 0) for _ in range(300)]
    expected = sort_rows(
        reference_leaves(
            [(n, [], entries) for n, entries in enumerate(documents)],
            [],
            max_keys,
            map_paths,
        )
    )
    json_rows = [
        *enumerate(map(json.dumps, documents)),
        (None, None),
        (50, "[1]"),
        (51, '{"z": 1'),
    ]
    result = explode_json_leaves(
        make_df(scattered, DOCUMENTS_SCHEMA, json_rows), "text", max_keys
    )
    assert collect_sorted(result.rows, "id", "path", "map_keys", "value") == expected
    assert collect_sorted(result.paths) == sort_rows(map_paths) and bool(map_paths) == (
        max_keys < 6
    )


def test_deeply_nested_document_needs_no_extra_passes(spark):
    nested_json = '{"a":' * 5000 + "1" + "}" * 5000
    result = explode_json_leaves(
        make_df(
            spark,
            DOCUMENTS_SCHEMA,
            [(1, nested_json), (2, '{"x": 1.50, "y": [1], "z": {}}')],
        ),
        "text",
        3,
    )
    assert collect_sorted(result.paths) == [([], 4)]
    assert collect_sorted(
        result.rows.select("map_keys", size("path"), "value_type", "value")
    ) == [
        (["a"], 5000, "number", "1"),
        (["x"], 1, "number", "1.50"),
        (["y"], 1, "array", None),
    ]
    assert (
        explode_json_leaves(make_df(spark, DOCUMENTS_SCHEMA, []), "text").rows.count()
        == 0
    )


def test_high_cardinality_keys_become_rows_or_map_instead_of_columns(spark):
    ids = sequence(col("id") * 1000, col("id") * 1000 + 999)
    offers = map_from_arrays(
        ids.cast("array<string>"),
        transform(ids, lambda offer_id: struct(offer_id.alias("cents"))),
    )
    document = struct(
        struct(offers.alias("offers"), col("id").alias("page")).alias("body")
    )
    json_df = spark.range(1000, numPartitions=8).withColumn("text", to_json(document))

    flattened_df = flatten_objects(
        with_parsed_json(json_df, "text").drop("text"), "document"
    )
    assert flattened_df.dtypes == [
        ("id", "bigint"),
        ("body.offers.*", "map<string,string>"),
        ("body.page", "bigint"),
    ]
    entries_df = flattened_df.toDF("id", "offers", "page").select(explode("offers"))
    assert (
        entries_df.filter("value = concat('{\"cents\":', key, '}')").count()
        == 1_000_000
    )

    result = explode_json_leaves(json_df, "text")
    assert collect_sorted(result.paths) == [(["body", "offers"], 1_000_000)]
    assert result.rows.filter("value = get(map_keys, 0)").count() == 1_000_000


def test_sibling_fields_of_map_remain_columns(spark):
    json_strings = [
        '{"in": {"m": {"k1": 1, "k2": "two"}, "M": {"x": 1}, "none": null}, "top": {"y": true}}',
        '{"in": {"m": {"k3": null, "k4": [4]}, "M": 7}}',
        '{"in": {"m": "unknown"}}',
        '{"in": 5}',
    ]
    parsed_df = with_parsed_json(
        make_df(spark, DOCUMENTS_SCHEMA, enumerate(json_strings)), "text"
    ).drop("text")
    flattened_df = flatten_objects(parsed_df, "document", max_keys=3)
    assert flattened_df.columns == [
        "id",
        "in",
        "in.M",
        "in.M.x",
        "in.m_",
        "in.m.*",
        "in.none",
        "top.y",
    ]
    assert [tuple(row) for row in flattened_df.orderBy("id").collect()] == [
        (0, None, None, 1, None, {"k1": "1", "k2": "two"}, None, True),
        (1, None, 7, None, None, {"k3": None, "k4": "[4]"}, None, None),
        (2, None, None, None, "unknown", None, None, None),
        (3, 5, None, None, None, None, None, None),
    ]


def test_high_cardinality_keys_inside_arrays_become_maps(spark):
    ids = sequence(col("id") * 1000, col("id") * 1000 + 999)
    offer = struct(
        map_from_arrays(ids.cast("array<string>"), ids).alias("prices"),
        col("id").alias("plan"),
    )
    json_df = spark.range(200, numPartitions=8).withColumn(
        "text", to_json(struct(array(offer).alias("offers")))
    )

    flattened_df = flatten_objects(
        with_parsed_json(json_df, "text").drop("text"), "document"
    )
    assert flattened_df.dtypes == [
        ("id", "bigint"),
        ("offers", "array<struct<plan:bigint,prices:map<string,string>>>"),
    ]
    assert (
        flattened_df.select(inline("offers"))
        .select(explode("prices"))
        .filter("key = value")
        .count()
        == 200_000
    )


def test_maps_are_detected_in_nested_arrays_and_alongside_other_values(spark):
    id_map = {f"k{number}": number for number in range(5)}
    string_map = {key: str(number) for key, number in id_map.items()}
    documents = [
        {
            "grid": [[id_map, None], []],
            "lone": [{"m": id_map, "M": 1}],
            "mixed": [id_map, 7],
            "in": {"deep": [{"a": [id_map]}]},
        },
        {
            "grid": [[{}]],
            "lone": {"m": 1},
            "mixed": None,
            "in": {"deep": [{"b": [{"c": True}]}, None], "n": 2},
        },
    ]
    json_df = make_df(spark, DOCUMENTS_SCHEMA, enumerate(map(json.dumps, documents)))
    flattened_df = flatten_objects(
        with_parsed_json(json_df, "text").drop("text"), "document", max_keys=4
    )
    assert flattened_df.dtypes[1:] == [
        ("grid", "array<array<map<string,string>>>"),
        (
            "in.deep",
            "array<struct<a:array<map<string,string>>,b:array<struct<c:boolean>>>>",
        ),
        ("in.n", "bigint"),
        ("lone", "array<struct<M:bigint,m:map<string,string>>>"),
        ("lone.m", "bigint"),
        ("mixed", "array<string>"),
    ]
    compact_json = json.dumps(id_map, separators=",:")
    assert [tuple(row) for row in flattened_df.orderBy("id").collect()] == [
        (
            0,
            [[string_map, None], []],
            [([string_map], None)],
            None,
            [(1, string_map)],
            None,
            [compact_json, "7"],
        ),
        (1, [[{}]], [(None, [(True,)]), None], 2, None, 1, None),
    ]
