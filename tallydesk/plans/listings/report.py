"""The page listings report: the products visible on each published page."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit

from tallydesk.functions.dates import run_stamp
from tallydesk.functions.product_types import LISTABLE_TYPES
from tallydesk.operators.joins import join_skewed_lookup
from tallydesk.plans.listings.cms import (
    RECENT,
    Cms,
    published_pages,
    with_author_details,
    with_product,
)
from tallydesk.plans.listings.database import fetch_cms, fetch_named_products
from tallydesk.plans.listings.landed import LandedCmsStore
from tallydesk.settings import DEFAULTS, Settings
from tallydesk.sources.folders import get_output_dir
from tallydesk.sources.journal import CommitLog
from tallydesk.sources.sliced_table import PartitionedTable
from tallydesk.sources.snapshots import DailySnapshotStore
from tallydesk.sources.tables import read_table

LISTING_COLUMNS = [
    "product_id",
    "provider",
    "product_name",
    "page_last_updated",
    "recency",
    "page_link",
    "page_author",
    "last_updater",
    "template_name",
    "product_type",
]


class ListingStore(DailySnapshotStore):
    """Daily listings snapshots under one output directory. The change report reads the latest published one.

    Attributes:
        by_type: The latest listings in display order, with one partition per listable type.
        refreshes: A log of refresh timestamps.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, f"{output_dir}/listings_snapshots")
        self.by_type = PartitionedTable(
            spark, f"{output_dir}/listings", ["product_type"]
        )
        self.refreshes = CommitLog(spark, f"{output_dir}/listings_refreshes")


def join_page_products(pages: DataFrame, cms: Cms, products: DataFrame) -> DataFrame:
    """Join each page to every product referenced by its visible components, across all product types.

    Unmatched ids are kept with null product columns, so that editors can find them.
    A product listed under an alias keeps that alias as its type.
    """
    # Deduplicate while the rows are narrow, before the joins fan them out by author and add name columns.
    references = (
        cms.visible_references()
        .select("page_id", "product_type", "wanted_id")
        .distinct()
    )
    return join_skewed_lookup(with_product(references, products), pages, ["page_id"])


def build_page_listings(
    cms: Cms, products: DataFrame, as_of: date, base_url: str
) -> DataFrame:
    """Return the distinct combinations of published page, author and visible product."""
    pages = with_author_details(published_pages(cms, as_of, base_url), cms)
    return join_page_products(pages, cms, products).select(*LISTING_COLUMNS).distinct()


def filter_recent_listings(listings: DataFrame) -> DataFrame:
    """Return the listings on recently updated pages."""
    return listings.filter(col("recency") == RECENT)


def write_by_type(table: PartitionedTable, listings: DataFrame) -> None:
    """Overwrite the partition of every listable type, sorting recent pages first."""
    sort_order = [desc("recency"), "provider", "product_name"]
    table.write(
        listings, [(product_type,) for product_type in LISTABLE_TYPES], sort_order
    )


def publish_listings(
    store: ListingStore, listings: DataFrame, day: date, refreshed_at: str
) -> None:
    """Store a day's listings. Editors and the change report read them unless a later snapshot has been published."""
    store.publish(listings, day)
    write_by_type(store.by_type, store.latest())
    store.refreshes.append({"refreshed_at": refreshed_at})


def read_listing_sources(
    spark: SparkSession, data_dir: str, settings: Settings
) -> tuple[Cms, DataFrame]:
    """Read the CMS and products, using the database or landed CMS if configured and the input tables otherwise."""
    if settings.cms_database:
        return fetch_cms(spark, settings.cms_database), fetch_named_products(
            spark, settings.cms_database
        )
    if settings.cms_dir:
        return LandedCmsStore(spark, settings.cms_dir).read(), read_table(
            spark, data_dir, "products"
        )
    return Cms.read(spark, data_dir, settings.cms_suffix), read_table(
        spark, data_dir, "products"
    )


def current_listings(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    """Build the listings from the current source data without storing them."""
    return build_page_listings(
        *read_listing_sources(spark, data_dir, settings),
        settings.as_of,
        settings.base_url,
    )


def current_placements(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    """Return product placements only. Cheaper than `current_listings`: no author details, and may have duplicates."""
    cms, products = read_listing_sources(spark, data_dir, settings)
    placements = join_page_products(
        published_pages(cms, settings.as_of, settings.base_url), cms, products
    )
    return placements.select(
        *[name for name in LISTING_COLUMNS if name in placements.columns]
    )


def run_listings_job(
    spark: SparkSession, data_dir: str, settings: Settings
) -> ListingStore:
    """Publish the reporting day's listings to the output directory."""
    store = ListingStore(spark, get_output_dir(spark, settings))
    run_timestamp = run_stamp(settings.run_time, settings.time_zone)
    publish_listings(
        store,
        current_listings(spark, data_dir, settings),
        settings.as_of,
        run_timestamp,
    )
    return store


def page_listings_report(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish and return the pages each product appears on, for editors and the change report."""
    store = run_listings_job(spark, data_dir, settings)
    return (
        store.by_type.read()
        if store.latest_day() == settings.as_of
        else store.snapshot(settings.as_of)
    )


def database_page_listings(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run the listings job directly against the CMS database; return the latest snapshot with its date."""
    if not settings.cms_database:
        raise ValueError(
            "These listings need the connection settings of the CMS database"
        )
    store = run_listings_job(spark, data_dir, settings)
    return store.latest().select(
        lit(store.latest_day()).alias("as_of"), *LISTING_COLUMNS
    )


def bucketed_page_listings(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    buckets: int | None = None,
) -> DataFrame:
    """Write the CMS bucketed by component id, then publish the listings from it without reshuffling its entities."""
    output_dir = get_output_dir(spark, settings)
    LandedCmsStore(spark, output_dir).land(
        Cms.read(spark, data_dir, settings.cms_suffix), buckets
    )
    bucketed_settings = replace(
        settings, output_dir=output_dir, cms_dir=output_dir, cms_database=None
    )
    return page_listings_report(spark, data_dir, bucketed_settings)
