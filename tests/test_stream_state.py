"""Tests for the input snapshots used by each micro-batch and for incremental state updates."""

from dataclasses import replace
from datetime import date, datetime
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, lit

from tallydesk.plans.catalog.products import master_list_release
from tallydesk.plans.listings.report import run_listings_job
from tallydesk.settings import Settings
from tallydesk.sources.snapshots import DailySnapshotStore
from tallydesk.sources.tables import read_table_stream
from tallydesk.streaming.activity import DailyMetricsStream, RollingPageviewsStream
from tallydesk.streaming.changes import ChangeReportStream, OpenWorklistStream
from tallydesk.streaming.job import STATE_CONFIG, StreamJob
from tests.small_site import GONE, HOME, A, B, april
from tests.support import EARLIER_SUFFIX, Stop, make_df, collect_sorted, table

THEN, NOW = date(2024, 4, 12), date(2024, 4, 24)


class StreamInput:
    """A file-based streaming source for a job's source table."""

    def __init__(self, job: StreamJob, base_dir: Path):
        self._job, self._folder = job, base_dir / "feed"
        self._folder.mkdir()
        self.stream = read_table_stream(job.spark, str(self._folder), job.source_table)

    def land(self, *rows: dict) -> None:
        table(self._job.spark, self._job.source_table, *rows).coalesce(1).write.parquet(
            str(self._folder), "append"
        )

    def state_after(self, *rows: dict):
        """Append rows, run the job to completion and return its state operator metrics."""
        self.land(*rows)
        query = self._job.start(self.stream)
        query.awaitTermination()
        return query.lastProgress.stateOperators[0]


def change(
    change_id: int, product_id: int, field_name: str = "rate", day: int = 20
) -> dict:
    metadata = {"state": "updated", "updated_at": april(day), "loaded_at": april(20)}
    return {
        "id": change_id,
        "product_type": HOME,
        "product_id": product_id,
        "field_name": field_name,
        **metadata,
    }


@pytest.fixture
def now(tmp_path) -> Settings:
    return Settings(output_dir=str(tmp_path))


@pytest.fixture
def then(now) -> Settings:
    """Earlier settings, with product 1 on three pages and product 2 on none. With `now`, each is on one page."""
    return replace(now, as_of=THEN, cms_suffix=EARLIER_SUFFIX)


def test_running_job_reports_product_listed_between_batches(
    spark, small_dir, tmp_path, then, now
):
    job = ChangeReportStream.from_settings(spark, small_dir, then)
    source = StreamInput(job, tmp_path)
    query = job.start(source.stream, every="50 milliseconds")
    try:
        source.land(change(1, 1), change(2, 2))
        query.processAllAvailable()
        run_listings_job(spark, small_dir, now)
        job.products.publish(
            job.products.latest().withColumn("product_name", lit("Renamed")), NOW
        )
        run_listings_job(spark, small_dir, then)
        master_list_release(spark, small_dir, then)
        source.land(change(3, 1), change(4, 2))
        query.processAllAvailable()
    finally:
        query.stop()
    logged_rows = collect_sorted(
        job.traced_details(), "change_id", "listings_as_of", "product_name", "pages"
    )
    assert logged_rows == [
        (1, THEN, "Basic", 3),
        (3, NOW, "Renamed", 1),
        (4, NOW, "Renamed", 1),
    ]


def test_replayed_batch_reuses_inputs_from_first_attempt(
    spark, small_dir, tmp_path, then, now
):
    failed_job = ChangeReportStream.from_settings(spark, small_dir, then)
    source = StreamInput(failed_job, tmp_path)
    source.land(change(1, 1), change(2, 2))
    with patch.object(
        failed_job.logs.details, "append", side_effect=Stop
    ), pytest.raises(StreamingQueryException):
        failed_job.catch_up(source.stream)

    # The replay must use its original inputs even if that day's snapshot is overwritten before the restart.
    failed_job.listings.publish(failed_job.listings.latest().limit(0), THEN)
    resumed_job = ChangeReportStream.from_settings(spark, small_dir, now)
    resumed_job.catch_up(source.stream)
    assert collect_sorted(resumed_job.logs.worklist.read(), "page_link") == [
        (A,),
        (B,),
        (GONE,),
    ]
    source.land(change(3, 2))
    resumed_job.catch_up(source.stream)
    assert collect_sorted(
        resumed_job.traced_details(), "change_id", "listings_as_of"
    ) == [(1, THEN), (3, NOW)]


def test_batch_writes_only_changed_keys_and_counts_late_clicks_after_state_eviction(
    scattered, tmp_path
):
    def make_click(product: int, loaded_at: datetime) -> dict:
        return {
            "source": "gts",
            "activity_date": date(2024, 1, 1),
            "product_name": f"{product}",
            "loaded_at": loaded_at,
        }

    job = DailyMetricsStream(
        scattered, str(tmp_path), processed_at=col("loaded_at").cast("timestamp")
    )
    source = StreamInput(job, tmp_path)
    january = datetime(2024, 1, 2)
    february = datetime(2024, 2, 20)
    state = source.state_after(*[make_click(product, january) for product in range(40)])
    assert state.numRowsTotal == 40 and "rocksdbGetCount" in state.customMetrics
    state = source.state_after(make_click(0, january), make_click(0, january))
    assert (state.numRowsUpdated, state.numRowsTotal) == (1, 40)
    assert collect_sorted(
        job.metrics.table.read([("2",)]), "product_name", "clicks"
    ) == [("0", 3)]

    source.state_after(make_click(1, february))
    state = source.state_after(make_click(0, february))
    assert (state.numRowsTotal, state.numRowsDroppedByWatermark) == (2, 0)
    clicks = dict(
        collect_sorted(
            job.result().filter("activity_date = '2024-01-01'"),
            "product_name",
            "clicks",
        )
    )
    assert clicks == {**dict.fromkeys(map(str, range(40)), 1), "0": 4, "1": 2}
    assert [scattered.conf.get(key, None) for key in STATE_CONFIG] == [None] * len(
        STATE_CONFIG
    )


def test_open_worklist_accesses_state_only_for_products_in_batch(
    scattered, small_dir, tmp_path, now
):
    job = OpenWorklistStream.from_settings(scattered, small_dir, now)
    source = StreamInput(job, tmp_path)
    source.state_after(*[change(product_id, product_id) for product_id in range(200)])
    state = source.state_after(
        change(200, 3, "term", day=2), change(201, 3), change(202, 3)
    )
    assert (state.numRowsUpdated, state.numRowsTotal) == (1, 200)
    assert state.customMetrics["rocksdbTotalBytesReadThroughIterator"] == 0
    entries = collect_sorted(job.result(), "product_id", "changed_fields")
    assert entries == [(1, "rate"), (2, "rate"), (3, "term, rate, rate, rate")]


def test_late_pageview_updates_only_its_seven_windows(scattered, tmp_path):
    def make_pageview(
        page: str, day: int, loaded_at: datetime, sub_channel: str | None = None
    ) -> dict:
        event_fields = {
            "activity_date": date(2024, 3, day),
            "page": page,
            "sub_channel": sub_channel,
        }
        return {"source": "ga", "loaded_at": loaded_at, **event_fields}

    job = RollingPageviewsStream(
        scattered, str(tmp_path), processed_at=col("loaded_at").cast("timestamp")
    )
    source = StreamInput(job, tmp_path)
    march = datetime(2024, 3, 12)
    assert (
        source.state_after(
            *[make_pageview(f"/{page}", 10, march) for page in range(30)]
        ).numRowsTotal
        == 210
    )
    assert (
        source.state_after(
            make_pageview("/0?ref=mail", 12, april(20), "Direct")
        ).numRowsUpdated
        == 7
    )
    assert collect_sorted(job.metrics.table.read([("2",)]), "page") == [("/0",)] * 7

    state = source.state_after(make_pageview("/1", 10, april(20)))
    assert (state.numRowsTotal, state.numRowsDroppedByWatermark) == (14, 0)
    windows_df = job.result().filter("page = '/0'")
    assert collect_sorted(
        windows_df, "window_start", "pageviews_organic_direct", "pageviews_7_days"
    ) == [
        (date(2024, 3, day), day >= 6, (day <= 10) + (day >= 6)) for day in range(4, 13)
    ]


def publish(
    listings: DailySnapshotStore, *placements: tuple[int, str | None, str | None, int]
) -> None:
    """Publish a snapshot of home loan listings from (product_id, page_link, page_author, recency) tuples."""
    schema = """product_id bigint, page_link string, page_author string, recency int,
        product_type string, page_last_updated timestamp_ntz"""
    listings.publish(
        make_df(
            listings.spark,
            schema,
            [(*placement, HOME, None) for placement in placements],
        ),
        NOW,
    )


def test_new_listings_rewrite_open_entries_only_for_changed_products(
    scattered, tmp_path
):
    listings = DailySnapshotStore(scattered, str(tmp_path / "listings"))
    unchanged_rows = [(1, A, "Ann", 3), (1, None, None, 3)]
    publish(
        listings, *unchanged_rows, (2, A, "Ann", 3), (3, B, "Bo", 3), (5, A, "Ann", 3)
    )
    job = OpenWorklistStream(scattered, str(tmp_path / "job"), listings)
    source = StreamInput(job, tmp_path)
    query = job.start(source.stream, every="50 milliseconds")
    try:
        source.land(*[change(product_id, product_id) for product_id in range(1, 6)])
        query.processAllAvailable()
        page_b_rows = [(3, B, "Bo", 3), (3, B, "Cy", 3), (4, B, "Bo", 3)]
        publish(
            listings, *unchanged_rows, *page_b_rows, (5, A, "Ann", 1), (6, A, "Ann", 3)
        )
        source.land(change(6, 4, "fee"))
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted(
        job.result(), "product_id", "page_link", "page_author", "changed_fields"
    ) == [
        (1, None, None, "rate"),
        (1, A, "Ann", "rate"),
        (3, B, "Bo,Cy", "rate"),
        (4, B, "Bo", "fee, rate"),
    ]
    assert set(collect_sorted(job.entries.table.read([("2",)]), "product_id")) == {
        (2,),
        (3,),
        (4,),
        (5,),
    }
    assert job.entries.table.write_count() == 3


def test_open_entries_sync_with_listings_without_new_changes_and_after_partial_failure(
    scattered, tmp_path
):
    listings = DailySnapshotStore(scattered, str(tmp_path / "listings"))
    publish(listings, (1, A, "Ann", 3))
    failed_job = OpenWorklistStream(scattered, str(tmp_path / "job"), listings)
    source = StreamInput(failed_job, tmp_path)
    source.state_after(change(1, 1))

    publish(listings, (1, B, "Ann", 3))
    with patch.object(failed_job.followed, "append", side_effect=Stop), pytest.raises(
        Stop
    ):
        failed_job.catch_up(source.stream)
    assert collect_sorted(failed_job.result(), "page_link") == [(B,)]

    # The next snapshot is identical to the last one the job recorded as processed.
    publish(listings, (1, A, "Ann", 3))
    resumed_job = OpenWorklistStream(scattered, failed_job.folder, listings)
    assert collect_sorted(
        resumed_job.catch_up(source.stream), "page_link", "changed_fields"
    ) == [(A, "rate")]
