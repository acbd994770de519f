"""Compare the products on each page between two stored listings snapshots."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, bool_or, col, lit, struct, when

from tallydesk.functions.product_types import PRODUCT_KEY
from tallydesk.operators.joins import join_skewed_lookup
from tallydesk.plans.listings.report import ListingStore, current_listings
from tallydesk.settings import DEFAULTS, Settings
from tallydesk.sources.folders import get_output_dir

PLACEMENT_KEY = ["page_link", *PRODUCT_KEY]


def diff_placements(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Return the products ``added`` to or ``removed`` from each page, with the page status (new, gone or kept).

    The snapshots are compared in one aggregation, which also deduplicates rows that differ only in author or time.
    """
    combined = previous.withColumn("is_later", lit(False)).unionByName(
        current.withColumn("is_later", lit(True))
    )
    placements = combined.dropna(subset=PLACEMENT_KEY)
    presence_flags = [
        bool_and("is_later").alias("new"),
        bool_or("is_later").alias("now"),
    ]
    changed = (
        placements.groupBy(*PLACEMENT_KEY)
        .agg(*presence_flags, F.min(struct("provider", "product_name")).alias("names"))
        .filter("new OR NOT now")
        .select(
            *PLACEMENT_KEY,
            when(col("new"), "added").otherwise("removed").alias("change"),
            "names.*"
        )
    )
    status = when(col("new"), "new").when(col("now"), "kept").otherwise("gone")
    pages = (
        placements.groupBy("page_link")
        .agg(*presence_flags)
        .select("page_link", status.alias("page_status"))
    )
    return join_skewed_lookup(changed, pages, ["page_link"])


def listing_differences(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    since: date | None = None,
) -> DataFrame:
    """Return the products added to or removed from each page between an earlier snapshot and the reporting day.

    The reporting day's snapshot is created if it is missing. ``since`` defaults to the date of the previous
    snapshot; if there is none, every product is reported as added.
    """
    store = ListingStore(spark, get_output_dir(spark, settings))
    if settings.as_of not in store.days():
        store.keep(current_listings(spark, data_dir, settings), settings.as_of)
    since = since or max(
        (day for day in store.days() if day < settings.as_of), default=None
    )
    current = store.snapshot(settings.as_of)
    return diff_placements(
        store.snapshot(since) if since else current.limit(0), current
    )
