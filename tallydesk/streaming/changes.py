"""Streaming jobs for product changes. They track source offsets instead of a cursor, so late changes are not lost."""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from datetime import date, datetime
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, to_date
from pyspark.sql.streaming import StreamingQuery

from tallydesk.functions.product_types import PRODUCT_KEY
from tallydesk.operators.joins import join_skewed_lookup
from tallydesk.operators.merging import latest_rows
from tallydesk.plans.catalog.products import master_list_release, master_list_snapshots
from tallydesk.plans.changes.change_log import (
    FIELD_DAY_KEY,
    changed_fields,
    committed_changes,
)
from tallydesk.plans.changes.logs import ChangeLogs
from tallydesk.plans.changes.worklist import (
    BY_ID,
    TIMESTAMP_COLUMNS,
    build_change_details,
    merge_authors,
    clean_changes,
    worklist,
)
from tallydesk.plans.listings.report import (
    ListingStore,
    current_listings,
    filter_recent_listings,
)
from tallydesk.settings import Settings
from tallydesk.sources.folders import materialize, get_output_dir, stored_meanwhile
from tallydesk.sources.journal import CommitLog
from tallydesk.sources.keyed_table import MergeOnReadTable
from tallydesk.sources.snapshots import DailySnapshotStore
from tallydesk.streaming.job import StatefulStreamJob, StreamJob, batch_name


@dataclass(frozen=True)
class _BatchInputs:
    """A daily listings snapshot and the products on its recent pages, each with a ``pages`` count."""

    listings_as_of: date
    listings: DataFrame
    products: DataFrame


class ChangeReportStream(StreamJob):
    """Logs each micro-batch as a change report run: worklist, details and notification.

    Each batch uses the latest published listings and products, so new versions need no restart. Their version
    numbers are recorded in ``pinned_inputs`` before any output is written, and reused on replay. The run time
    is the batch's maximum ``loaded_at``, so it is also deterministic on replay.
    """

    name = "change_report"
    source_table = "field_changes"

    def __init__(
        self,
        spark: SparkSession,
        job_dir: str,
        products: DailySnapshotStore,
        listings: DailySnapshotStore,
        host: str,
    ):
        super().__init__(spark, job_dir)
        self.products = products
        self.listings = listings
        self.product_url = BY_ID.product_url(host)
        self.logs = ChangeLogs(spark, job_dir)
        self.pinned_inputs = CommitLog(spark, f"{job_dir}/pinned_inputs")
        # New versions are much rarer than batches, so cache the join across batches that use the same versions.
        self._prepared = lru_cache(maxsize=1)(self._prepare)

    @classmethod
    def fixed_inputs(
        cls, spark: SparkSession, data_dir: str, settings: Settings
    ) -> dict:
        """Use the snapshots in the output directory, first refreshing any that predate the reporting date."""
        settings = replace(settings, output_dir=get_output_dir(spark, settings))
        products = master_list_snapshots(spark, settings.output_dir)
        if (products.latest_day() or date.min) < settings.as_of:
            master_list_release(spark, data_dir, settings)
        listings = _ensure_listings_published(spark, data_dir, settings)
        return {"products": products, "listings": listings, "host": settings.host}

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        run_id = batch_name(batch_id)
        run_time = batch_df.agg(F.max("loaded_at")).first()[0] or datetime.min
        if not self.logs.details.has(run_id):
            changes_df = committed_changes(batch_df)
            inputs = self._inputs_of(run_id)
            details_df = build_change_details(
                clean_changes(changes_df), inputs.products, run_time, self.product_url
            )
            self.logs.append(
                run_id,
                worklist(changes_df, inputs.products, inputs.listings, run_time),
                details_df.withColumn("listings_as_of", lit(inputs.listings_as_of)),
            )
        self.logs.announce(run_id, run_time)

    def result(self) -> DataFrame:
        """Return the change details from all batches, one row per change."""
        return self.traced_details().drop("listings_as_of", "pages")

    def traced_details(self) -> DataFrame:
        """Return `result` with each change's listings snapshot date and its page count in that snapshot."""
        details_df = self.logs.details.read().drop(
            "run_id", "run_timestamp", *TIMESTAMP_COLUMNS
        )
        return details_df.select(
            *dict.fromkeys(["change_id", "listings_as_of", *details_df.columns])
        )

    def _inputs_of(self, run_id: str) -> _BatchInputs:
        if self.pinned_inputs.latest_label() != run_id:
            latest_versions = {
                "products": self.products.latest_number(),
                "listings": self.listings.latest_number(),
            }
            self.pinned_inputs.append(
                {"run_id": run_id, **latest_versions}, label=run_id
            )
        pinned_versions = self.pinned_inputs.latest()
        return self._prepared(pinned_versions["products"], pinned_versions["listings"])

    def _prepare(self, products_version: int, listings_version: int) -> _BatchInputs:
        products = self.products.release(products_version)
        listings = self.listings.release(listings_version)
        pages_df = (
            filter_recent_listings(listings.rows)
            .select(*PRODUCT_KEY, "page_link", "page_last_updated")
            .distinct()
        )
        page_counts_df = pages_df.groupBy(*PRODUCT_KEY).agg(count("*").alias("pages"))
        return _BatchInputs(
            listings.day,
            listings.rows,
            materialize(products.rows.join(page_counts_df, PRODUCT_KEY)),
        )


class OpenWorklistStream(StatefulStreamJob):
    """Maintains one entry per changed product and recent page, updating it as more fields change.

    The state store holds each product's change counts by day and field, so late changes are ordered correctly
    in the list. Each batch reads and writes state only for the products it contains.

    Entries are also synced with the published listings on startup and before each batch. A page that starts listing
    a product gets an entry with all its earlier changes; a page that drops the product or goes stale loses its entry.
    """

    name = "open_worklist"
    source_table = "field_changes"

    def __init__(self, spark: SparkSession, job_dir: str, listings: DailySnapshotStore):
        super().__init__(spark, job_dir)
        self.listings = listings
        self.entries = MergeOnReadTable(
            spark, f"{job_dir}/entries", _filter_to_latest_write
        )
        self.followed = CommitLog(spark, f"{job_dir}/followed_listings")
        self._pages = lru_cache(maxsize=1)(self._recent_pages)

    @classmethod
    def fixed_inputs(
        cls, spark: SparkSession, data_dir: str, settings: Settings
    ) -> dict:
        return {"listings": _ensure_listings_published(spark, data_dir, settings)}

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        self._follow_listings()
        return super().start(stream_df, every)

    def narrow(self, stream_df: DataFrame) -> DataFrame:
        return (
            committed_changes(stream_df)
            .select(*PRODUCT_KEY, "field_name", "updated_at")
            .dropna()
        )

    def aggregate(self, filtered_df: DataFrame) -> DataFrame:
        return changed_fields(_preaggregate_field_counts(filtered_df), PRODUCT_KEY)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self._replace_entries(batch_df, self._follow_listings(), batch_name(batch_id))

    def result(self) -> DataFrame:
        return self.entries.read().filter("on_page").drop("on_page", "write")

    def _follow_listings(self) -> int:
        """Rewrite entries for products whose pages differ in the latest listings version, and return its number.

        The listings are compared with the stored entries rather than the previous version, so it is safe
        to skip versions or to fail before this one is recorded.
        """
        latest_version = self.listings.latest_number()
        if self.followed.latest() != {"listings": latest_version}:
            if self.entries.table.exists():
                with stored_meanwhile(self.entries.read()) as existing_df:
                    self._replace_entries(
                        _get_changes_with_stale_pages(
                            existing_df, self._pages(latest_version)
                        ),
                        latest_version,
                    )
            self.followed.append({"listings": latest_version})
        return latest_version

    def _replace_entries(
        self, changes_df: DataFrame, listings_version: int, label: str = ""
    ) -> None:
        """Upsert the page entries for each changed product.

        An extra row with ``on_page=False`` retains the product's changes for future listings and supersedes
        its old entries.
        """
        entries_df = join_skewed_lookup(
            self._pages(listings_version), changes_df, PRODUCT_KEY
        ).withColumn("on_page", lit(True))
        updates_df = entries_df.unionByName(
            changes_df.withColumn("on_page", lit(False)), allowMissingColumns=True
        )
        self.entries.upsert(
            updates_df.withColumn("write", lit(self.entries.table.write_count())), label
        )

    def _recent_pages(self, listings_version: int) -> DataFrame:
        return materialize(
            merge_authors(self.listings.release(listings_version).rows, PRODUCT_KEY)
        )


def _ensure_listings_published(
    spark: SparkSession, data_dir: str, settings: Settings
) -> ListingStore:
    """Return the listing store, first publishing a snapshot if the latest is missing or predates the reporting date."""
    listings = ListingStore(spark, get_output_dir(spark, settings))
    if (listings.latest_day() or date.min) < settings.as_of:
        listings.publish(current_listings(spark, data_dir, settings), settings.as_of)
    return listings


def _get_changes_with_stale_pages(
    existing_df: DataFrame, pages_df: DataFrame
) -> DataFrame:
    """Return the stored changes for products whose page entries differ from their rows in ``pages_df``."""
    changes_df = existing_df.filter("NOT on_page").select(
        *PRODUCT_KEY, "changed_fields", "last_change_at"
    )
    expected_df = join_skewed_lookup(
        pages_df, changes_df.select(*PRODUCT_KEY), PRODUCT_KEY, "left_semi"
    )
    combined_df = expected_df.unionByName(
        existing_df.filter("on_page").select(*pages_df.columns)
    )
    mismatched_df = combined_df.groupBy(*pages_df.columns).count().filter("count = 1")
    return changes_df.join(
        mismatched_df.select(*PRODUCT_KEY).distinct(), PRODUCT_KEY, "left_semi"
    )


def _preaggregate_field_counts(changes_df: DataFrame) -> DataFrame:
    """Compute partial `count_field_changes` results within each Arrow batch.

    The stream supports only one aggregation, so this map-side step reduces skew from hot product keys before it.
    """
    keys = [*PRODUCT_KEY, *FIELD_DAY_KEY]
    unit_counts_df = changes_df.withColumns(
        {"change_date": to_date("updated_at"), "changes": lit(1).cast("bigint")}
    )
    unit_counts_df = unit_counts_df.select(
        *keys, "changes", col("updated_at").alias("last_change_at")
    )
    column_names = unit_counts_df.columns

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(keys, use_threads=False)
            counts = groups.aggregate([("changes", "sum"), ("last_change_at", "max")])
            yield from counts.select(
                [*keys, "changes_sum", "last_change_at_max"]
            ).rename_columns(column_names).to_batches()

    return unit_counts_df.mapInArrow(aggregate_batches, unit_counts_df.schema)


def _filter_to_latest_write(entries: DataFrame) -> DataFrame:
    latest_writes_df = latest_rows(
        entries.select(*PRODUCT_KEY, "write"), PRODUCT_KEY, ["write"]
    )
    return join_skewed_lookup(
        entries, latest_writes_df, latest_writes_df.columns, "left_semi"
    )
