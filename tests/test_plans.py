"""Tests for the physical plan properties that determine how reports scale."""

import re

import pytest

from tallydesk.cli import discover_queries
from tallydesk.functions.dates import month_to_date
from tallydesk.plans.listings.report import current_listings
from tallydesk.plans.quotes.responses import read_responses
from tallydesk.settings import DEFAULTS
from tallydesk.sources.tables import read_table
from tests.support import configured, executed_plan


@pytest.fixture(autouse=True)
def large_tables(spark):
    """Disable automatic broadcast joins to simulate large tables, and avoid truncating scan metadata."""
    with configured(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "2000",
        },
    ):
        yield


@pytest.fixture
def plan_of(spark, odd_dir):
    return lambda name: executed_plan(discover_queries()[name](spark, odd_dir))


def find_file_scans(plan: str, table_name: str) -> list[str]:
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and f"/{table_name}.parquet" in line
    ]


def test_listings_push_down_property_filter_without_forcing_broadcast(spark, odd_dir):
    plan = executed_plan(current_listings(spark, odd_dir, DEFAULTS))
    assert [
        "In(cms_component_prop_id" in scan
        for scan in find_file_scans(plan, "cms_entities")
    ] == [True, True]
    assert "Broadcast" not in plan


@pytest.mark.parametrize("name", ["product_field_history", "product_monetised_periods"])
def test_chained_running_aggregates_do_not_duplicate_scans(plan_of, name):
    assert plan_of(name).count("FileScan") == 2


def test_lookup_pushes_down_id_filter(plan_of):
    assert "In(id, [27,28,29])" in plan_of("quote_response_lookup")


def test_top_products_apply_group_limit_before_shuffle(plan_of):
    assert re.search("WindowGroupLimit .* Partial", plan_of("top_products_by_spend"))


@pytest.mark.parametrize("name", ["quote_premiums_with_trip", "envelope_products"])
def test_multi_split_responses_are_parsed_once_in_jvm_without_shuffle(
    spark, plan_of, name
):
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "64"}):
        plan = plan_of(name)
    assert plan.count("parseJson") == 1
    assert "Exchange" not in plan and "Python" not in plan


def test_single_split_responses_are_repartitioned_to_default_parallelism(
    spark, odd_dir
):
    assert (
        read_responses(spark, odd_dir).rdd.getNumPartitions()
        == spark.sparkContext.defaultParallelism
    )
