"""Tests that every streaming job matches its batch equivalent after a failure and a micro-batch replay."""

import random
from collections import Counter
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import date
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, split

from tallydesk.cli import STREAM_JOBS
from tallydesk.functions.dates import previous_month
from tallydesk.functions.product_types import PRODUCT_KEY
from tallydesk.plans.changes.logs import NOTIFICATION_SCHEMA
from tallydesk.settings import Settings
from tallydesk.sources.tables import read_table_stream, read_table, table_path
from tallydesk.sql_definitions import load_definition, expand_references
from tallydesk.streaming.job import StreamJob
from tests.support import Stop, assert_matches_sql, collect_sorted, run_sql

RECENT_PAGES_SQL = """(
    SELECT DISTINCT product_type, product_id, page_link, page_last_updated
    FROM ${page_listings_report} WHERE recency = 3
)"""


def run_with_a_stop(
    spark, data_dir: str, folder: Path, job_type: type[StreamJob]
) -> StreamJob:
    """Stream rows in random order in three batches, fail between the second's write and commit, then resume."""
    source_table = pq.read_table(table_path(data_dir, job_type.source_table))
    shuffled_indices = random.Random(5).sample(
        range(len(source_table)), len(source_table)
    )
    (folder / "feed").mkdir()
    for file_index in range(3):
        pq.write_table(
            source_table.take(shuffled_indices[file_index::3]),
            folder / "feed" / f"{file_index}.parquet",
        )
    stream_df = read_table_stream(
        spark, str(folder / "feed"), job_type.source_table, files_per_batch=1
    )
    settings = Settings(output_dir=str(folder))

    def process_then_fail(batch_df, batch_id):
        job_type.process(failed_job, batch_df, batch_id)
        if batch_id == 1:
            raise Stop

    failed_job = job_type.from_settings(spark, data_dir, settings)
    with patch.object(failed_job, "process", process_then_fail), pytest.raises(
        StreamingQueryException, match="Stop"
    ):
        failed_job.catch_up(stream_df)
    resumed_job = job_type.from_settings(spark, data_dir, settings)
    query = resumed_job.start(stream_df)
    query.awaitTermination()
    assert [progress.batchId for progress in query.recentProgress] == [1, 2]
    return resumed_job


@pytest.fixture(scope="module")
def jobs(spark, odd_dir, tmp_path_factory) -> Iterator[dict[str, Future]]:
    """Yield a `run_with_a_stop` future for each job. Jobs run concurrently because each uses only one core."""
    with ThreadPoolExecutor(len(STREAM_JOBS)) as pool:
        yield {
            name: pool.submit(
                run_with_a_stop, spark, odd_dir, tmp_path_factory.mktemp(name), job_type
            )
            for name, job_type in STREAM_JOBS.items()
        }


@pytest.mark.parametrize(
    "name, batch_query",
    [
        ("daily_metrics", "daily_product_metrics"),
        ("quote_records", "flatten_quote_responses"),
    ],
)
def test_output_table_matches_batch_query(jobs, odd_dir, name, batch_query):
    assert_matches_sql(
        jobs[name].result().result(), odd_dir, load_definition(batch_query)
    )


def test_invalid_responses_are_quarantined_once(jobs, odd_dir):
    quarantine_df = (
        jobs["quote_records"]
        .result()
        .exports.quarantine.read()
        .select("response_id", "status")
    )
    expected_sql = "SELECT response_id, status FROM ${classified_responses} WHERE first_shape IS NULL"
    assert_matches_sql(quarantine_df, odd_dir, expand_references(expected_sql))


def test_billable_clicks_are_deduplicated_across_batches(jobs, odd_dir):
    clicks_df = (
        jobs["billable_clicks"].result().clicks.read().drop("loaded_on", "batch")
    )
    expected_sql = "SELECT DISTINCT * FROM activity WHERE source = 'gts' AND activity_date IS NOT NULL"
    assert_matches_sql(clicks_df, odd_dir, expected_sql)


def test_each_pageview_is_counted_in_seven_sliding_windows(jobs, odd_dir):
    windows_df = jobs["rolling_pageviews"].result().result()
    expected_sql = """
        SELECT page, activity_date - back::INT AS window_start,
               count(*) FILTER (channel = 'search') AS pageviews_search,
               count(*) FILTER (channel = 'unpaid') AS pageviews_organic_direct,
               count(*) FILTER (channel = 'paid') AS pageviews_other_paid, count(*) AS pageviews_7_days
        FROM (SELECT *, unnest(range(7)) AS back FROM ${page_views} WHERE activity_date IS NOT NULL) GROUP BY ALL"""
    assert_matches_sql(windows_df, odd_dir, expand_references(expected_sql))


def test_late_arriving_older_link_version_is_ignored(jobs, odd_dir):
    link_states_df = jobs["live_products"].result().states.read()
    latest_sql = "SELECT DISTINCT ON (link_id) * FROM link_versions ORDER BY created_at DESC, id DESC"
    assert_matches_sql(link_states_df, odd_dir, latest_sql)
    counts_sql = f"""
        SELECT product_type, product_id, count(*) AS link_count, count(*) FILTER (active = 1) AS active_links,
               if(active_links > 0, 'yes', 'no') AS gts_live, max(created_at) AS last_saved_at
        FROM ({latest_sql}) WHERE product_type IS NOT NULL AND product_id IS NOT NULL GROUP BY product_type, product_id"""
    assert_matches_sql(jobs["live_products"].result().result(), odd_dir, counts_sql)


def test_each_change_is_logged_once_per_page(jobs, odd_dir):
    job = jobs["change_report"].result()
    details_sql = f"""
        SELECT * EXCLUDE (run_timestamp, changed_at, due_at)
        FROM ${{described_changes}} SEMI JOIN {RECENT_PAGES_SQL} USING (product_type, product_id)"""
    assert_matches_sql(job.result(), odd_dir, expand_references(details_sql))

    worklist_df = job.logs.worklist.read()
    page_changes_df = worklist_df.select(
        "page_link", explode(split("changed_fields", ", "))
    )
    changes_sql = f"""
        SELECT page_link, field_name
        FROM ${{committed_changes}} JOIN {RECENT_PAGES_SQL} USING (product_type, product_id)"""
    assert Counter(collect_sorted(page_changes_df)) == Counter(
        run_sql(odd_dir, expand_references(changes_sql))[1]
    )
    notification_totals_df = job.logs.notifications.read(NOTIFICATION_SCHEMA).agg(
        F.sum("changes"), F.sum("pages")
    )
    assert collect_sorted(notification_totals_df) == [
        (job.result().count(), worklist_df.count())
    ]


def test_open_worklist_orders_late_changes_by_update_date(jobs, odd_dir):
    entries_df = jobs["open_worklist"].result().result()
    expected_sql = f"""
        SELECT shown.*, string_agg(field_name, ', ' ORDER BY updated_at::DATE, field_name) AS changed_fields
        FROM {RECENT_PAGES_SQL} shown JOIN ${{committed_changes}} USING (product_type, product_id) GROUP BY ALL"""
    columns = [*PRODUCT_KEY, "page_link", "page_last_updated", "changed_fields"]
    assert_matches_sql(
        entries_df.select(*columns), odd_dir, expand_references(expected_sql)
    )
