"""Audits for changes and pages that the change report misses."""

from datetime import date, time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, date_add, lit, to_date, when

from tallydesk.functions.dates import age_in_days, combine_date_time
from tallydesk.functions.product_types import PRODUCT_KEY
from tallydesk.operators.joins import join_skewed_lookup
from tallydesk.operators.ordering import (
    sort_into_blocks,
    with_following_aggregates,
    running_min,
    total,
)
from tallydesk.plans.catalog.products import master_list
from tallydesk.plans.changes.change_log import committed_changes
from tallydesk.plans.changes.report import incremental_changes
from tallydesk.plans.changes.worklist import PRODUCT_NAME_KEY
from tallydesk.plans.listings.report import current_placements, filter_recent_listings
from tallydesk.settings import DEFAULTS, Settings
from tallydesk.sources.folders import materialize
from tallydesk.sources.tables import read_table


def find_changes_since_page_edit(
    field_changes: DataFrame, listings: DataFrame, as_of: date
) -> DataFrame:
    """Summarise the committed changes made after each page's last edit, per page and product.

    Joining pages to changes would fan out for popular products. Instead, both are unioned into one timeline
    per product, and each page edit aggregates the events that follow it. A field has changed since an edit
    if its latest change follows that edit, so the distinct field count is also a running sum.
    """
    changes = (
        committed_changes(field_changes)
        .filter("product_id IS NOT NULL")
        .withColumnRenamed("updated_at", "at")
    )
    change_counts = changes.groupBy(*PRODUCT_KEY, "at").agg(count("*").alias("changed"))
    latest_field_changes = changes.groupBy(*PRODUCT_KEY, "field_name").agg(
        F.max("at").alias("at"), lit(1).alias("last")
    )
    page_edits = (
        listings.select("page_link", *PRODUCT_KEY, col("page_last_updated").alias("at"))
        .dropna()
        .distinct()
    )
    events = change_counts.unionByName(
        latest_field_changes.drop("field_name"), allowMissingColumns=True
    )
    events = events.unionByName(page_edits, allowMissingColumns=True)

    # Changes have a null page_link and nulls sort first, so a change with the same timestamp as an edit is not counted.
    events_with_totals = with_following_aggregates(
        sort_into_blocks(events, PRODUCT_KEY, ["at", "page_link"]),
        PRODUCT_KEY,
        changes=total(col("changed")),
        fields=total(col("last")),
        first_change_at=running_min(when(col("changed") > 0, col("at"))),
    )
    return events_with_totals.filter("page_link IS NOT NULL AND changes > 0").select(
        "page_link",
        col("at").alias("page_last_updated"),
        *PRODUCT_KEY,
        "changes",
        "fields",
        "first_change_at",
        age_in_days("first_change_at", as_of).alias("days_behind"),
    )


def find_missed_changes(
    field_changes: DataFrame, listings: DataFrame, daily_run_time: time
) -> DataFrame:
    """Find late-arriving reportable changes, loaded after the daily report's cursor had advanced past them."""
    listed_keys = filter_recent_listings(listings).select(*PRODUCT_KEY).distinct()
    load_date = to_date("loaded_at")
    run_date = when(
        col("loaded_at") <= combine_date_time(load_date, daily_run_time), load_date
    ).otherwise(date_add(load_date, 1))
    reportable_changes = materialize(
        join_skewed_lookup(
            committed_changes(field_changes), listed_keys, PRODUCT_KEY, "left_semi"
        ).select(
            col("id").alias("change_id"),
            *PRODUCT_KEY,
            "field_name",
            "updated_at",
            combine_date_time(run_date, daily_run_time).alias("first_run"),
        )
    )
    # There is one row per calendar day, so the unpartitioned window and the broadcast stay small at any data volume.
    previous_runs_window = Window.orderBy("first_run").rowsBetween(
        Window.unboundedPreceding, -1
    )
    cursors = (
        reportable_changes.groupBy("first_run")
        .agg(F.max("updated_at").alias("latest"))
        .select(
            "first_run", F.max("latest").over(previous_runs_window).alias("cursor_time")
        )
    )
    missed_changes = reportable_changes.join(broadcast(cursors), "first_run").filter(
        "updated_at <= cursor_time"
    )
    return missed_changes.select(*reportable_changes.columns, "cursor_time")


def compare_id_and_name_matching(
    changes: DataFrame, products: DataFrame, listings: DataFrame
) -> DataFrame:
    """Return the product names and pages sent to editors when matching by id or by name, but not both."""
    changed_products = products.join(
        changes.select(*PRODUCT_KEY).distinct(), PRODUCT_KEY, "left_semi"
    )
    id_keys = changed_products.select(*PRODUCT_KEY, lit(True).alias("by_id"))
    name_keys = changed_products.select(
        *PRODUCT_NAME_KEY, lit(True).alias("by_name")
    ).distinct()
    return (
        join_skewed_lookup(
            join_skewed_lookup(
                filter_recent_listings(listings), id_keys, PRODUCT_KEY, "left"
            ),
            name_keys,
            PRODUCT_NAME_KEY,
            "left",
        )
        .filter("by_id OR by_name")
        .groupBy(*PRODUCT_NAME_KEY, "page_link")
        .agg(
            when(count("by_name") == 0, "id_only")
            .when(count("by_id") == 0, "name_only")
            .alias("found_by")
        )
        .filter("found_by IS NOT NULL")
    )


def outdated_pages(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the full backlog of pages, stale or not, that have not been edited since one of their products changed."""
    listings = current_placements(spark, data_dir, settings)
    return find_changes_since_page_edit(
        read_table(spark, data_dir, "field_changes"), listings, settings.as_of
    )


def changes_missed_by_cursor(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the late-arriving changes that the daily report missed because its cursor had already advanced."""
    listings = current_placements(spark, data_dir, settings)
    return find_missed_changes(
        read_table(spark, data_dir, "field_changes"), listings, settings.scheduled_time
    )


def worklist_matching_differences(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the worklist entries that would be added or dropped by matching products to pages by name instead of id."""
    changes = incremental_changes(spark, data_dir, settings)
    products = master_list(read_table(spark, data_dir, "products"))
    return compare_id_and_name_matching(
        changes, products, current_placements(spark, data_dir, settings)
    )
