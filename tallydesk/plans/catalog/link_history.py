"""Active intervals of paid links, derived from their version history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    struct,
    when,
)

from tallydesk.functions.product_types import PRODUCT_KEY
from tallydesk.functions.text import yes_or_no
from tallydesk.operators.ordering import (
    running_max,
    sort_into_blocks,
    with_following_aggregates,
    with_preceding_aggregates,
    running_min,
)
from tallydesk.settings import DEFAULTS, Settings
from tallydesk.sources.folders import materialize
from tallydesk.sources.tables import read_table

VERSION_ORDER = ["created_at", "id"]


def build_active_intervals(link_versions: DataFrame) -> DataFrame:
    """Return the intervals ``[active_from, active_to)`` in which a link was active for a product; null means open-ended."""
    history = sort_into_blocks(link_versions, ["link_id"], VERSION_ORDER)
    return (
        with_following_aggregates(
            history, ["link_id"], active_to=running_min(col("created_at"))
        )
        .filter("active = 1 AND (active_to IS NULL OR active_to > created_at)")
        .dropna(subset=PRODUCT_KEY)
        .select(
            *PRODUCT_KEY, "link_id", col("created_at").alias("active_from"), "active_to"
        )
    )


def merge_overlapping_intervals(intervals: DataFrame) -> DataFrame:
    """Merge each product's overlapping or adjacent intervals and count the distinct links in each merged interval."""
    # A null (open) end must sort after every other end time.
    interval_end = struct(col("active_to").isNull().alias("is_open"), "active_to")
    with_max_end = with_preceding_aggregates(
        sort_into_blocks(intervals, PRODUCT_KEY, ["active_from", "link_id"]),
        PRODUCT_KEY,
        reach=running_max(interval_end),
    )
    continues_previous = expr(
        "(reach.is_open OR reach.active_to >= active_from) IS TRUE"
    )
    with_starts = materialize(
        with_max_end.withColumn(
            "start", when(~continues_previous, col("active_from"))
        ).drop("reach")
    )
    return (
        with_preceding_aggregates(
            with_starts, PRODUCT_KEY, last_start=running_max(col("start"))
        )
        .groupBy(*PRODUCT_KEY, coalesce("start", "last_start").alias("active_from"))
        .agg(
            F.max(interval_end)["active_to"].alias("active_to"),
            count_distinct("link_id").alias("link_count"),
        )
    )


def live_products(link_states: DataFrame) -> DataFrame:
    """Count each product's links and flag whether any is active, given the latest version of every link."""
    active_link_count = count_if(col("active") == 1)
    return (
        link_states.dropna(subset=PRODUCT_KEY)
        .groupBy(*PRODUCT_KEY)
        .agg(
            count("*").alias("link_count"),
            active_link_count.alias("active_links"),
            yes_or_no(active_link_count > 0).alias("gts_live"),
            F.max("created_at").alias("last_saved_at"),
        )
    )


def product_monetised_periods(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the periods in which each product had at least one active paid link."""
    return merge_overlapping_intervals(
        materialize(
            build_active_intervals(read_table(spark, data_dir, "link_versions"))
        )
    )
