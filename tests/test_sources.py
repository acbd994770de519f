"""Tests for reading inputs and storing reports."""

import csv
import json
from datetime import date, datetime
from unittest.mock import patch

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lit, raise_error

from tallydesk.functions.product_types import BASE_TYPES, table_name
from tallydesk.operators.merging import aggregate_by
from tallydesk.plans.catalog.products import TYPE_TABLE_SCHEMA, publish_catalog
from tallydesk.plans.changes.change_log import extract_changes
from tallydesk.sources import sliced_table
from tallydesk.sources.database import Database
from tallydesk.sources.folders import materialize
from tallydesk.sources.journal import CommitLog
from tallydesk.sources.keyed_table import MergeOnReadTable
from tallydesk.sources.run_log import RunLog
from tallydesk.sources.sliced_table import PartitionedTable, collect_partition_keys
from tallydesk.sources.tables import SchemaError, check_schema
from tests.support import (
    Stop,
    configured,
    embedded_database,
    executed_plan,
    make_df,
    machine_zone,
    read_parquet_rows,
    collect_sorted,
    table,
)

SCHEMA = "month string, clicks long"


@pytest.fixture
def months(spark, tmp_path):
    target_table = PartitionedTable(spark, str(tmp_path), ["month"])
    target_table.write(
        make_df(spark, SCHEMA, [("March", 1), ("March", 2), ("April", 3)])
    )
    return target_table


def test_write_overwrites_entire_partition_even_with_empty_input(spark, months):
    snapshot_df = months.read()
    april_location = months.locations()["April",]
    months.write(make_df(spark, SCHEMA, [("March", 9)]))
    assert collect_sorted(months.read()) == [("April", 3), ("March", 9)]

    months.write(make_df(spark, SCHEMA, []), replacing=[("March",)])
    assert months.locations() == {("March",): None, ("April",): april_location}
    assert collect_sorted(months.read()) == [("April", 3)]
    assert collect_sorted(months.read([("March",), ("May",)])) == []
    assert snapshot_df.count() == 3
    assert len(months.superseded_folders()) == 2


def test_failed_write_leaves_table_unchanged(spark, months):
    failing_df = make_df(spark, SCHEMA, [("March", 9)]).withColumn(
        "clicks", raise_error("lost").cast("long")
    )
    with pytest.raises(PySparkException, match="lost"):
        months.write(failing_df, replacing=[("April",)], label="second")
    assert collect_sorted(months.read()) == [("April", 3), ("March", 1), ("March", 2)]
    assert not months.has_applied("second")


def test_labelled_merge_is_idempotent_and_preserves_other_partitions(spark, months):
    april_location = months.locations()["April",]
    for _ in range(2):
        delta_df = make_df(spark, SCHEMA, [("March", 4), ("May", 5)])
        months.merge(
            delta_df,
            aggregate_by(["month"], F.sum("clicks").alias("clicks")),
            label="load 1",
        )
    assert collect_sorted(months.read()) == [("April", 3), ("March", 7), ("May", 5)]
    assert months.locations()["April",] == april_location


def added_up(rows):
    return rows.groupBy("month").agg(F.sum("clicks").alias("clicks"))


def test_upsert_writes_only_changed_rows(spark, tmp_path):
    target_table = MergeOnReadTable(spark, str(tmp_path), added_up)
    target_table.upsert(
        make_df(spark, SCHEMA, [(f"{key:04d}", 1) for key in range(2000)])
    )
    for _ in range(2):
        target_table.upsert(
            make_df(spark, SCHEMA, [(f"{key:04d}", 1) for key in range(40)]),
            label="second",
        )
    assert collect_sorted(target_table.read()) == [
        (f"{key:04d}", 1 + (key < 40)) for key in range(2000)
    ]
    assert sorted(
        len(read_parquet_rows(load_dir))
        for load_dir in tmp_path.glob("data/*/last_load=*")
    ) == [40, 2000]


def test_merge_on_read_table_compacts_periodically(spark, tmp_path):
    partition_counts = []
    for load_index in range(7):
        target_table = MergeOnReadTable(spark, str(tmp_path), added_up, fold_every=2)
        target_table.upsert(make_df(spark, SCHEMA, [("all", 1), (str(load_index), 1)]))
        partition_counts.append(
            len(list(filter(None, target_table.table.locations().values())))
        )
    assert partition_counts == [1, 1, 2, 1, 2, 2, 3]
    assert collect_sorted(
        target_table.read(make_df(spark, "month string", [("all",), ("0",)]))
    ) == [("0", 1), ("all", 7)]


def test_incremental_commit_size_does_not_grow_with_log(spark, tmp_path):
    run_log = RunLog(spark, str(tmp_path))
    empty_df = spark.range(0)
    with patch("pyspark.sql.DataFrameWriter.save"):
        for batch_id in range(200):
            run_log.append(f"{batch_id:03d}", empty_df)
    commit_sizes = [
        len(json.loads(commit_file.read_text())["slices"])
        for commit_file in sorted(tmp_path.glob("journal/*.json"))
    ]
    assert commit_sizes[::2] == [1] * 100 and sum(commit_sizes) < 5 * 200
    assert RunLog(spark, str(tmp_path)).runs() == {
        f"{batch_id:03d}" for batch_id in range(200)
    }


def test_commit_log_ignores_label_of_failed_commit(spark, tmp_path):
    commit_log = CommitLog(spark, str(tmp_path))
    with patch(
        "tallydesk.sources.journal.rename_path", side_effect=Stop
    ), pytest.raises(Stop):
        commit_log.append({}, label="stopped")
    assert not commit_log.has("stopped")
    commit_log.append({}, label="next")
    assert commit_log.has("next") and not commit_log.has("stopped")


def test_special_partition_values_round_trip(spark, tmp_path):
    partition_values = ["", "007", "a/b=c", "100%", "x [1]*", "{a,b}"]
    target_table = PartitionedTable(spark, str(tmp_path / "with space"), ["month"])
    target_table.write(
        make_df(spark, SCHEMA, [(value, 1) for value in partition_values])
    )
    assert (
        sorted(target_table.locations())
        == collect_sorted(target_table.read(), "month")
        == sorted((value,) for value in partition_values)
    )


def test_large_skewed_partition_is_written_by_multiple_tasks(spark, tmp_path):
    target_table = PartitionedTable(spark, str(tmp_path), ["month"])
    skewed_df = spark.range(0, 3_000_000, 1, 6).selectExpr(
        "if(id % 1000 = 0, 'quiet', 'hot') AS month", "id"
    )
    with configured(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "1m"}):
        target_table.write(skewed_df)
    assert len(target_table.read([("hot",)]).inputFiles()) > 1
    assert target_table.read().count() == 3_000_000


def test_exceeding_partition_limit_raises(spark, monkeypatch):
    monkeypatch.setattr(sliced_table, "MAX_SLICES", 3)
    with pytest.raises(ValueError, match="too many"):
        collect_partition_keys(spark.range(4), ["id"])


def test_run_log_append_is_idempotent_and_sorted_across_files(scattered, tmp_path):
    run_log = RunLog(scattered, str(tmp_path))
    for _ in range(2):
        run_log.append("first", scattered.range(0, 100, 1, 2), order=[desc("id")])
    run_log.append("second", scattered.range(0))
    assert [
        row["id"] for row in read_parquet_rows(run_log.table.locations()["first",])
    ] == list(range(99, -1, -1))
    assert run_log.read().count() == 100
    assert run_log.runs() == {"first", "second"} and run_log.runs_with_rows() == [
        "first"
    ]


def test_commit_log_preserves_record_order(spark, tmp_path):
    commit_log = CommitLog(spark, str(tmp_path / "journal"))
    assert commit_log.latest() is None and commit_log.read("step int").count() == 0
    for step in range(11):
        commit_log.append(
            {"step": step, "day": date(2024, 4, 1)}, label=f"step/{10 - step}"
        )
    assert commit_log.latest() == {"step": 10, "day": "2024-04-01"}
    assert (
        commit_log.has("step/1")
        and not commit_log.has("1")
        and not commit_log.has("step/*")
    )
    assert commit_log.read("step int").count() == 11


def test_materialize_writes_to_checkpoint_dir(scattered, tmp_path):
    checkpoint_conf = {
        "spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false",
        "spark.checkpoint.dir": str(tmp_path),
    }
    with configured(scattered, checkpoint_conf):
        assert all(
            str(tmp_path) in file
            for file in materialize(scattered.range(0, 3, 1, 1)).inputFiles()
        )
    assert list(tmp_path.rglob("*.parquet"))


def test_schema_error_lists_missing_and_mistyped_columns(spark):
    links_df = table(spark, "links")
    check_schema(links_df.withColumn("extra", lit(1)), "links")
    with pytest.raises(
        SchemaError,
        match="id should be bigint but is string; active should be int but is missing",
    ):
        check_schema(links_df.drop("active").withColumn("id", lit("1")), "links")


@pytest.fixture(params=["UTC", "America/New_York"])
def any_machine_zone(request, spark):
    with machine_zone(spark, request.param):
        yield


def test_extract_changes_reads_over_parallel_jdbc_connections(spark, any_machine_zone):
    cursor = datetime(2024, 4, 1)
    after_cursor = datetime(2024, 4, 1, 0, 0, 0, 1)
    base_change = {
        "product_type": "HomeLoan",
        "field_name": "rate",
        "state": "updated",
        "updated_at": after_cursor,
    }
    base_change["scheduled_at"] = new_york_dst_gap_time = datetime(2024, 3, 10, 2, 30)
    expected_rows = [
        {**base_change, "id": change_id, "field_value": "é \r\n" * change_id * 40}
        for change_id in range(1, 60)
    ]
    excluded_rows = [
        {**base_change, "id": 60, "updated_at": cursor},
        {**base_change, "id": 61, "state": "updated "},
    ]
    changes_df = table(spark, "field_changes", *expected_rows, *excluded_rows)
    database = Database(embedded_database(changes_df, "field_changes"), connections=3)

    extracted_df = extract_changes(spark, database, cursor)
    assert collect_sorted(extracted_df, "change_id", "field_value") == [
        (row["id"], row["field_value"]) for row in expected_rows
    ]
    assert collect_sorted(
        extracted_df.select("updated_at", "scheduled_at").distinct()
    ) == [(after_cursor, new_york_dst_gap_time)]
    assert (
        extracted_df.rdd.getNumPartitions() == 3
        and "WHERE updated_at >" in executed_plan(extracted_df)
    )
    assert extract_changes(spark, database, after_cursor).count() == 0


def test_shared_product_tables_appear_under_both_types(spark, tmp_path):
    for product_type in BASE_TYPES:
        (tmp_path / table_name(product_type)).mkdir()
    make_df(spark, TYPE_TABLE_SCHEMA, [(8, "Saver", None, 2)]).write.parquet(
        str(tmp_path / "bank_accounts"), "append"
    )
    product = (8, "bank_accounts", "bank_account_versions", "Saver", None, 2)
    catalog_df = publish_catalog(spark, f"{tmp_path}/{{table}}", str(tmp_path))
    assert collect_sorted(catalog_df) == [
        ("BankAccount", *product),
        ("DebitCard", *product),
    ]
