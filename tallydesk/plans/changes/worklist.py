"""The change report's two output tables: the worklist of pages to edit and the change details."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from tallydesk.functions.dates import (
    timestamp_ntz_literal,
    day_text,
    format_to_minute,
    second_text,
)
from tallydesk.functions.product_types import PRODUCT_KEY
from tallydesk.functions.text import clean_serialized, concat_distinct_names
from tallydesk.functions.urls import deep_product_url, provider_page_url
from tallydesk.operators.joins import join_skewed_lookup
from tallydesk.plans.changes.change_log import (
    FIELD_DAY_KEY,
    changed_fields,
    field_count_totals,
    count_field_changes,
)
from tallydesk.plans.listings.report import filter_recent_listings

PRODUCT_NAME_KEY = ["product_type", "provider", "product_name"]
WORKLIST_COLUMNS = [
    *PRODUCT_NAME_KEY,
    "changed_fields",
    "page_link",
    "page_author",
    "gts_live",
    "page_last_updated",
    "run_time",
]
# The first and last columns (change_id and pages) appear only in the streaming details.
DETAIL_COLUMNS = [
    "change_id",
    "updated_at",
    *PRODUCT_NAME_KEY,
    "changes",
    "new_value",
    "previous_value",
    "scheduled_at",
    "added_to_admin",
    "run_timestamp",
    "provider_id",
    "product_group_id",
    "product_group_name",
    "product_id",
    "product_page_link",
    "pages",
]
# The logs also store these unformatted timestamps for the cursor and for later reconciliation.
TIMESTAMP_COLUMNS = ["changed_at", "due_at"]


@dataclass(frozen=True)
class ReportVariant:
    """Configuration for one variant of the change report.

    Attributes:
        name: The name of its log directory.
        match_on: The join keys between changed products and listings.
        monetised_only: Whether to exclude products without a recent paid link.
        shows_previous_value: Whether the details include the previous value.
        product_url: Builds the product link for the details from the site's host.
    """

    name: str
    match_on: list[str]
    monetised_only: bool = False
    shows_previous_value: bool = True
    product_url: Callable[[str], Column] = provider_page_url


BY_ID = ReportVariant("changes", PRODUCT_KEY)
BY_NAME = ReportVariant("changes_by_name", PRODUCT_NAME_KEY)
MONETISED = ReportVariant(
    "monetised_changes",
    PRODUCT_NAME_KEY,
    monetised_only=True,
    shows_previous_value=False,
    product_url=deep_product_url,
)


def merge_authors(listings: DataFrame, product_columns: Iterable[str]) -> DataFrame:
    """Group recent listings by ``product_columns`` and page, concatenating distinct authors into ``page_author``."""
    by_page = filter_recent_listings(listings).groupBy(
        *product_columns, "page_link", "page_last_updated"
    )
    return by_page.agg(concat_distinct_names("page_author", ",").alias("page_author"))


def build_worklist(
    changes: DataFrame,
    products: DataFrame,
    listings: DataFrame,
    variant: ReportVariant = BY_ID,
) -> DataFrame:
    """Return one row per changed product and recent page listing it. Matching by name merges same-named products.

    The list of changed fields can be long, so it is joined last to keep it out of any grouping.
    """
    counts = count_field_changes(changes).join(products, PRODUCT_KEY)
    if variant.match_on != PRODUCT_KEY:
        counts = counts.groupBy(*variant.match_on, *FIELD_DAY_KEY).agg(
            *field_count_totals()
        )
    pages = merge_authors(
        listings, dict.fromkeys([*variant.match_on, *PRODUCT_NAME_KEY])
    )
    return join_skewed_lookup(
        pages, changed_fields(counts, variant.match_on), variant.match_on
    )


def worklist(
    changes: DataFrame,
    products: DataFrame,
    listings: DataFrame,
    run_time: datetime,
    variant: ReportVariant = BY_ID,
) -> DataFrame:
    """Format `build_worklist` output for the log: `WORKLIST_COLUMNS` for editors, then the follow-up columns.

    Editors do not see the product id, so products with the same name can look like duplicate rows.
    """
    run_metadata = {
        "gts_live": lit("yes" if variant.monetised_only else "tbc"),
        "run_time": format_to_minute(timestamp_ntz_literal(run_time)),
    }
    columns = dict.fromkeys([*WORKLIST_COLUMNS, *variant.match_on, "last_change_at"])
    return (
        build_worklist(changes, products, listings, variant)
        .withColumns(run_metadata)
        .select(*columns)
    )


def filter_listed_products(
    products: DataFrame, listings: DataFrame, variant: ReportVariant = BY_ID
) -> DataFrame:
    """Keep the products listed on a recent page. Only their changes appear in the worklist."""
    listed_keys = filter_recent_listings(listings).select(*variant.match_on).distinct()
    return join_skewed_lookup(products, listed_keys, variant.match_on, "left_semi")


def clean_changes(changes: DataFrame) -> DataFrame:
    """Return changes with cleaned values and their `TIMESTAMP_COLUMNS`."""
    return changes.select(
        col("id").alias("change_id"),
        *PRODUCT_KEY,
        col("field_name").alias("changes"),
        clean_serialized("field_value").alias("new_value"),
        clean_serialized("previous_field_value").alias("previous_value"),
        col("scheduled_at").alias("due_at"),
        col("updated_at").alias("changed_at"),
    )


def build_change_details(
    cleaned_changes: DataFrame,
    products: DataFrame,
    run_time: datetime,
    product_url: Column,
) -> DataFrame:
    """Join `clean_changes` output to ``products`` and format it as detail rows, dropping unmatched changes."""
    enriched = join_skewed_lookup(cleaned_changes, products, PRODUCT_KEY).withColumns(
        {
            "updated_at": day_text(col("changed_at")),
            "scheduled_at": coalesce(format_to_minute(col("due_at")), lit("")),
            "added_to_admin": second_text(col("changed_at")),
            "run_timestamp": format_to_minute(timestamp_ntz_literal(run_time)),
            "product_page_link": product_url,
        }
    )
    return enriched.select(
        *[name for name in DETAIL_COLUMNS if name in enriched.columns],
        *TIMESTAMP_COLUMNS,
    )


def details(
    changes: DataFrame,
    listed_products: DataFrame,
    run_time: datetime,
    host: str,
    variant: ReportVariant,
) -> DataFrame:
    """Return deduplicated change details for the products from `filter_listed_products`."""
    excluded_columns = (
        ["change_id"]
        if variant.shows_previous_value
        else ["change_id", "previous_value"]
    )
    distinct_changes = clean_changes(changes).drop(*excluded_columns).distinct()
    return build_change_details(
        distinct_changes, listed_products, run_time, variant.product_url(host)
    )
