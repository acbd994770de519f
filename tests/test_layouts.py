"""Tests for read-optimized storage layouts: bucketed CMS tables, responses indexed by ID and daily snapshots."""

import random
from dataclasses import replace
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from tallydesk.plans.changes.report import change_worklist
from tallydesk.plans.listings.cms import Cms
from tallydesk.plans.listings.differences import listing_differences
from tallydesk.plans.listings.landed import LandedCmsStore
from tallydesk.plans.listings.report import (
    ListingStore,
    current_listings,
    page_listings_report,
)
from tallydesk.plans.operations.activity_load import activity_partitioned_load
from tallydesk.plans.operations.daily_run import scheduled_reports_run
from tallydesk.plans.quotes.archive import ResponseArchive
from tallydesk.plans.quotes.responses import quote_response_lookup
from tallydesk.settings import Settings
from tallydesk.sources.tables import read_table, table_path
from tallydesk.sql_definitions import load_definition
from tests.small_site import april
from tests.support import (
    EARLIER_SUFFIX,
    assert_matches_sql,
    executed_plan,
    collect_sorted,
    sample_dir,
    table,
)


def test_landed_cms_sibling_joins_need_no_shuffle(spark, scattered, tmp_path):
    data_dir = sample_dir("sf0.001")
    cms_dir = str(tmp_path / "it's landed")
    source_cms = Cms.read(spark, data_dir)
    LandedCmsStore(spark, cms_dir).land(source_cms, buckets=5)
    assert not spark.catalog.listTables()

    references_df = LandedCmsStore(scattered, cms_dir).read().visible_references()
    assert collect_sorted(references_df) == collect_sorted(
        source_cms.visible_references()
    )
    plan = executed_plan(references_df).partition("Initial Plan")[0]
    assert (
        "Exchange" not in plan
        and plan.count("SortMergeJoin") == 2
        and plan.count("Bucketed: true") == 3
    )
    listings_df = current_listings(scattered, data_dir, Settings(cms_dir=cms_dir))
    assert_matches_sql(listings_df, data_dir, load_definition("page_listings_report"))


def test_skewed_components_are_not_bucketed_but_appear_in_listings(
    spark, odd_dir, tmp_path
):
    store = LandedCmsStore(spark, str(tmp_path))
    source_cms = Cms.read(spark, odd_dir)
    store.land(replace(source_cms, entities=source_cms.entities.limit(0)))
    assert store.read().visible_references().count() == 0

    store.land(source_cms, buckets=2, crowded_rows=3)
    cms = store.read()
    component_sizes = collect_sorted(
        cms.bucketed.groupBy("cms_component_entity_id").count(), "count"
    )
    assert (
        max(component_sizes) <= (3,)
        and cms.crowded.count() > 3
        and collect_sorted(cms.entities) == collect_sorted(source_cms.entities)
    )
    listings_df = current_listings(spark, odd_dir, Settings(cms_dir=str(tmp_path)))
    assert_matches_sql(listings_df, odd_dir, load_definition("page_listings_report"))


def test_scheduled_run_needs_no_source_files_for_landed_tables(
    spark, odd_dir, tmp_path
):
    landed_dir = str(tmp_path / "landed")
    data_dir = str(tmp_path / "data")
    activity_partitioned_load(spark, odd_dir, Settings(output_dir=landed_dir))
    LandedCmsStore(spark, landed_dir).land(Cms.read(spark, odd_dir), buckets=2)
    for name in ("report_rules", "products", "field_changes"):
        read_table(spark, odd_dir, name).write.parquet(table_path(data_dir, name))
    summary_df = scheduled_reports_run(
        spark, data_dir, Settings(activity_dir=landed_dir, cms_dir=landed_dir)
    )
    assert_matches_sql(summary_df, odd_dir, load_definition("scheduled_reports_run"))


def test_change_report_reads_latest_published_listings_regardless_of_write_order(
    spark, small_dir, tmp_path
):
    current_settings = Settings(output_dir=str(tmp_path))
    earlier_settings = replace(
        current_settings, as_of=date(2024, 4, 12), cms_suffix=EARLIER_SUFFIX
    )
    published_rows = collect_sorted(
        page_listings_report(spark, small_dir, current_settings)
    )
    listing_differences(
        spark, small_dir, replace(earlier_settings, as_of=date(2024, 5, 1))
    )
    listing_differences(spark, small_dir, earlier_settings)
    assert (
        collect_sorted(page_listings_report(spark, small_dir, earlier_settings))
        != published_rows
    )

    store = ListingStore(spark, str(tmp_path))
    assert (
        collect_sorted(store.latest())
        == collect_sorted(store.by_type.read())
        == published_rows
        and len(store.days()) == 3
    )
    assert_matches_sql(
        change_worklist(spark, small_dir, current_settings),
        small_dir,
        load_definition("change_worklist"),
    )


def count_scanned_rows(df: DataFrame) -> int:
    """Execute the DataFrame and return the number of rows decoded by the Parquet reader."""
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def test_lookup_scans_only_row_groups_containing_requested_ids(scattered, tmp_path):
    rng, archive_dir = random.Random(1), str(tmp_path)
    archive = ResponseArchive(scattered, archive_dir, row_group_bytes=1 << 14)
    responses = [
        (n, None, rng.randbytes(40).hex(), april(1))
        for n in rng.sample(range(0, 24_000, 2), 12_000)
    ]
    for load_index in range(3):
        archive.load(
            table(scattered, "quote_responses", *responses[load_index::3]),
            f"load: {load_index}%",
        )

    ids = [4000, 19_998]
    files = archive.files_for(ids)
    assert len(files) == 6 < archive.index.read().count()
    parquet_files = [pq.ParquetFile(file) for file in files]
    row_groups = [
        file.read_row_group(group)["id"].to_pylist()
        for file in parquet_files
        for group in range(file.num_row_groups)
    ]
    matching_groups = [group for group in row_groups if set(ids).intersection(group)]
    assert len(row_groups) > 20 and len(ids) <= count_scanned_rows(
        archive.fetch(ids)
    ) <= sum(map(len, matching_groups))
    assert count_scanned_rows(archive.fetch([4001])) == 0

    result_df = quote_response_lookup(
        scattered,
        "nowhere",
        Settings(responses_dir=archive_dir),
        (*ids, 4000, 4001, -5),
    )
    assert collect_sorted(result_df) == sorted(
        response[:3] for response in responses if response[0] in ids
    )


def test_reload_overwrites_previous_batch_even_when_empty(spark, tmp_path):
    archive = ResponseArchive(spark, str(tmp_path))
    for batch_rows in ([(1, "old", None, april(1))], [(1, "new", None, april(1))], []):
        archive.load(table(spark, "quote_responses", *batch_rows), "only")
        assert collect_sorted(archive.fetch([1])) == batch_rows
    assert archive.fetch([]).count() == 0
    with pytest.raises(FileNotFoundError):
        ResponseArchive(spark, str(tmp_path / "none")).fetch([1])
