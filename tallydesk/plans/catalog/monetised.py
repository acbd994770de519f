"""Monetised products: those with a paid link that is active, or was saved as active recently."""

from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    count,
    count_distinct,
    flatten,
    lit,
    shiftright,
    size,
    sort_array,
    zeroifnull,
)

from tallydesk.functions.dates import timestamp_ntz_literal
from tallydesk.functions.product_types import BASE_TYPES, PRODUCT_KEY, base_type
from tallydesk.plans.catalog.products import master_list
from tallydesk.plans.listings.cms import RECENT
from tallydesk.plans.listings.report import current_placements
from tallydesk.settings import DEFAULTS, Settings
from tallydesk.sources.tables import read_table

LOOKBACK_DAYS = 40
# Product types that have paid links but no editorial pages.
UNEDITED_TYPES = ["Electricity"]
# A link whose type has this suffix points to a saved version, not to a product.
VERSION_SUFFIX = "Version"


def link_cutoff(cursor: datetime) -> date:
    """Return the start date of the lookback window for links saved as active. The window opens at midnight."""
    return cursor.date() - timedelta(days=LOOKBACK_DAYS)


def count_live_links(links: DataFrame) -> DataFrame:
    """Count active links per product key as ``live_links``, omitting products that have none."""
    return (
        links.filter("active = 1")
        .groupBy(*PRODUCT_KEY)
        .agg(count("*").alias("live_links"))
    )


def get_monetised_keys(
    links: DataFrame, link_versions: DataFrame, cursor: datetime
) -> DataFrame:
    """Return the distinct monetised product keys, including any missing from the catalogue.

    ``live_now`` indicates whether the product still has an active link.
    """
    cutoff = timestamp_ntz_literal(datetime.combine(link_cutoff(cursor), time.min))
    recent_versions = link_versions.filter(col("created_at") > cutoff).withColumn(
        "live_now", lit(False)
    )
    current_links = links.filter(
        ~col("product_type").endswith(VERSION_SUFFIX)
    ).withColumn("live_now", lit(True))
    return (
        current_links.unionByName(recent_versions, allowMissingColumns=True)
        .filter("active = 1 AND product_id IS NOT NULL")
        .filter(~col("product_type").isin(UNEDITED_TYPES))
        .groupBy(*PRODUCT_KEY)
        .agg(bool_or("live_now").alias("live_now"))
    )


def collect_ids_by_type(keys: DataFrame) -> DataFrame:
    """Collect each product type's ids into a sorted array. For lookups within Spark, join to the keys instead.

    An array is a single value, so one task has to build it. Ids are first bucketed into ranges of
    65,536 and sorted in parallel, so the final task only has to concatenate the buckets.
    """
    id_buckets = keys.groupBy(
        "product_type", shiftright("product_id", 16).alias("range")
    ).agg(sort_array(collect_list("product_id")).alias("ids"))
    product_ids = flatten(sort_array(collect_list("ids")))
    return id_buckets.groupBy("product_type").agg(
        product_ids.alias("product_ids"), F.sum(size("ids")).alias("id_count")
    )


def find_products_without_recent_page(
    products: DataFrame, links: DataFrame, listings: DataFrame
) -> DataFrame:
    """Find listable products that have an active link but no recent page under their own type or an alias."""
    page_coverage = (
        listings.filter("page_link IS NOT NULL AND product_id IS NOT NULL")
        .groupBy(base_type("product_type").alias("product_type"), "product_id")
        .agg(
            bool_or(col("recency") == RECENT).alias("is_shown"),
            count_distinct("page_link").alias("pages"),
        )
    )
    return (
        master_list(products)
        .filter(col("product_type").isin(*BASE_TYPES))
        .join(count_live_links(links), PRODUCT_KEY)
        .join(page_coverage, PRODUCT_KEY, "left")
        .filter("is_shown IS NOT TRUE")
        .select(
            *PRODUCT_KEY,
            "provider",
            "product_name",
            "live_links",
            zeroifnull("pages").alias("stale_pages")
        )
    )


def unlisted_monetised_products(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report missed revenue opportunities: products with an active paid link that appear on no recently updated page."""
    products = read_table(spark, data_dir, "products")
    links = read_table(spark, data_dir, "links")
    return find_products_without_recent_page(
        products, links, current_placements(spark, data_dir, settings)
    )
