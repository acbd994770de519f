"""Follow-up checks on logged entries: worklist completion status and retracted changes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, sha2, struct, when

from tallydesk.functions.product_types import PRODUCT_KEY
from tallydesk.functions.text import concat_distinct_names
from tallydesk.operators.joins import join_skewed_lookup
from tallydesk.plans.changes.change_log import committed_changes
from tallydesk.plans.changes.logs import ChangeLogs
from tallydesk.plans.changes.report import open_logs, run_id
from tallydesk.plans.changes.worklist import clean_changes
from tallydesk.plans.listings.cms import Cms, published_pages
from tallydesk.plans.listings.report import current_listings
from tallydesk.settings import DEFAULTS, Settings
from tallydesk.sources.folders import materialize
from tallydesk.sources.tables import read_table

ENTRY_KEY = [*PRODUCT_KEY, "page_link"]
RETRACTION_COLUMNS = [
    *PRODUCT_KEY,
    "changes",
    "new_value",
    "previous_value",
    "scheduled_at",
    "added_to_admin",
]


def classify_worklist_entries(
    worklist: DataFrame, listings: DataFrame, published: DataFrame
) -> DataFrame:
    """Classify each entry as ``page_gone``, ``product_removed``, ``updated`` (since the change) or ``open``."""
    entries = (
        worklist.dropna(subset=ENTRY_KEY)
        .groupBy(*ENTRY_KEY)
        .agg(F.max("last_change_at").alias("last_change_at"))
    )
    listed_entries = listings.groupBy(*ENTRY_KEY).agg(
        F.max("page_last_updated").alias("page_last_updated"),
        concat_distinct_names("page_author", ",").alias("page_author"),
        lit(True).alias("is_shown"),
    )
    page_links = published.select(
        "page_link", lit(True).alias("is_published")
    ).distinct()
    status = (
        when(isnull("is_published"), "page_gone")
        .when(isnull("is_shown"), "product_removed")
        .when(col("page_last_updated") > col("last_change_at"), "updated")
        .otherwise("open")
    )
    joined = join_skewed_lookup(
        entries.join(listed_entries, ENTRY_KEY, "left"),
        page_links,
        ["page_link"],
        "left",
    )
    return joined.select(
        *ENTRY_KEY,
        "last_change_at",
        "page_last_updated",
        "page_author",
        status.alias("status")
    )


def retractions(
    details: DataFrame, worklist: DataFrame, field_changes: DataFrame
) -> DataFrame:
    """Return logged details that no longer match a committed change, each with a ``detail_key``.

    ``action`` applies to the product's worklist entries: ``amend`` if the product still has valid details,
    otherwise ``withdraw``.
    """
    valid_keys = clean_changes(committed_changes(field_changes)).select(
        _detail_key(), lit(True).alias("stands")
    )
    flagged = materialize(
        details.select(*RETRACTION_COLUMNS, _detail_key()).join(
            valid_keys.distinct(), "detail_key", "left"
        )
    )
    counts = (
        flagged.select(*PRODUCT_KEY, "stands")
        .unionByName(
            worklist.select(*PRODUCT_KEY, lit(True).alias("is_page")),
            allowMissingColumns=True,
        )
        .groupBy(*PRODUCT_KEY)
        .agg(count("is_page").alias("pages"), count("stands").alias("standing_details"))
        .withColumn(
            "action", when(col("standing_details") > 0, "amend").otherwise("withdraw")
        )
    )
    return join_skewed_lookup(
        flagged.filter("stands IS NULL").drop("stands"), counts, PRODUCT_KEY
    )


def log_retractions(logs: ChangeLogs, field_changes: DataFrame, run: str) -> DataFrame:
    """Append `retractions` not logged by another run and return the full retractions log. Other logs are unchanged."""
    retracted = retractions(logs.details.read(), logs.worklist.read(), field_changes)
    if logs.retractions.last_run():
        retracted = retracted.join(
            logs.retractions.read().filter(col("run_id") != run),
            "detail_key",
            "left_anti",
        )
    logs.retractions.append(run, retracted)
    return logs.retractions.read().drop("run_id", "detail_key")


def _detail_key() -> Column:
    """Build the join key between details and changes. Values are hashed because they can be long."""
    digests = [sha2(name, 256).alias(name) for name in ("new_value", "previous_value")]
    return struct(*PRODUCT_KEY, "changes", "changed_at", "due_at", *digests).alias(
        "detail_key"
    )


def worklist_follow_up(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare logged worklists with the current pages to find which entries are done, obsolete or still open."""
    published = published_pages(
        Cms.read(spark, data_dir, settings.cms_suffix),
        settings.as_of,
        settings.base_url,
    )
    listings = current_listings(spark, data_dir, settings)
    return classify_worklist_entries(
        open_logs(spark, settings).worklist.read(), listings, published
    )


def change_report_retractions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Log reported changes that were later cancelled, with the action to take on their worklist entries."""
    changes = read_table(spark, data_dir, "field_changes")
    return log_retractions(
        open_logs(spark, settings), changes, run_id(settings.run_time)
    )
