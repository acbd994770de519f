"""Attribution of clicks, which identify products only by name, to catalogue products, paid links and changes."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    sequence,
    to_date,
    unix_date,
    when,
    zeroifnull,
)

from tallydesk.functions.dates import month_start
from tallydesk.functions.product_types import PRODUCT_KEY, base_type
from tallydesk.functions.text import normalize_provider_name
from tallydesk.operators.joins import join_skewed_lookup
from tallydesk.operators.similarity import find_best_matches, normalize_name
from tallydesk.plans.catalog.link_history import (
    build_active_intervals,
    merge_overlapping_intervals,
)
from tallydesk.plans.changes.change_log import committed_changes
from tallydesk.plans.clicks.metrics import (
    CLICKED_PRODUCT_KEY,
    click_rows,
    daily_metrics,
    totals,
)
from tallydesk.settings import DEFAULTS, Settings
from tallydesk.sources.folders import materialize
from tallydesk.sources.tables import read_table

MIN_NAME_SIMILARITY = 0.7
COMPARISON_DAYS = 7

_PROVIDER_TYPE_KEY = ["provider", "catalog_type"]
_CATALOG_NAME_KEY = [*_PROVIDER_TYPE_KEY, "product_name"]
_CATALOG_KEY = ["catalog_type", "product_id"]


def _prepare_product_names(products: DataFrame) -> DataFrame:
    """Select products that have a provider and a name, with join keys normalized to match clicks."""
    return products.filter(
        "provider_name IS NOT NULL AND product_name IS NOT NULL"
    ).select(
        normalize_provider_name("provider_name").alias("provider"),
        col("product_type").alias("catalog_type"),
        "product_name",
        "product_id",
    )


def _count_candidates_by_name(products: DataFrame) -> DataFrame:
    """Return the product count and lowest product id for each provider, type and name."""
    by_name = _prepare_product_names(products).groupBy(*_CATALOG_NAME_KEY)
    return by_name.agg(
        count("*").alias("candidates"), F.min("product_id").alias("product_id")
    )


def _with_candidates(clicks: DataFrame, products: DataFrame) -> DataFrame:
    with_catalog_type = clicks.withColumn("catalog_type", base_type("product_type"))
    return join_skewed_lookup(
        with_catalog_type,
        _count_candidates_by_name(products),
        _CATALOG_NAME_KEY,
        "left",
    )


def match_clicked_names(activity: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate clicks and spend per clicked name and classify it as ``matched``, ``ambiguous`` or ``unknown``."""
    click_totals = (
        click_rows(activity)
        .groupBy(*CLICKED_PRODUCT_KEY)
        .agg(*totals("clicks", "spend"))
    )
    match_count = zeroifnull("candidates")
    return _with_candidates(click_totals, products).select(
        *CLICKED_PRODUCT_KEY,
        when(match_count == 0, "unknown")
        .when(match_count == 1, "matched")
        .otherwise("ambiguous")
        .alias("status"),
        match_count.alias("candidates"),
        *[
            when(match_count == 1, col(name)).alias(name)
            for name in ("catalog_type", "product_id")
        ],
        "clicks",
        "spend",
    )


def with_product_key(clicks: DataFrame, products: DataFrame) -> DataFrame:
    """Keep rows whose clicked name matches exactly one product, and attach that product's type and id."""
    matched = _with_candidates(clicks, products).filter("candidates = 1")
    return matched.withColumn("product_type", col("catalog_type"))


def suggest_products(
    activity: DataFrame, products: DataFrame, threshold: float = MIN_NAME_SIMILARITY
) -> DataFrame:
    """Fuzzy-match each unknown clicked name to the closest product with the same provider and type."""
    unmatched = materialize(
        match_clicked_names(activity, products)
        .filter("status = 'unknown'")
        .dropna(subset=CLICKED_PRODUCT_KEY)
        .select(*CLICKED_PRODUCT_KEY)
        .withColumns(
            {
                "catalog_type": base_type("product_type"),
                "name": normalize_name("product_name"),
            }
        )
    )
    catalog_names = materialize(
        _prepare_product_names(products)
        .groupBy(*_PROVIDER_TYPE_KEY, normalize_name("product_name").alias("name"))
        .agg(F.min("product_id").alias("suggested_id"))
    )
    best_matches = find_best_matches(
        unmatched, catalog_names, _PROVIDER_TYPE_KEY, threshold
    )
    suggestions = best_matches.join(
        catalog_names.withColumnRenamed("name", "candidate"),
        [*_PROVIDER_TYPE_KEY, "candidate"],
    )
    return unmatched.join(suggestions, [*_PROVIDER_TYPE_KEY, "name"], "left").select(
        *CLICKED_PRODUCT_KEY, "suggested_id", "similarity"
    )


def count_clicks_without_active_link(
    activity: DataFrame, products: DataFrame, link_versions: DataFrame
) -> DataFrame:
    """Count each product's clicks that occurred while none of its links was active.

    Each product's active link intervals are merged first, and the range join to clicks is bucketed by month. An
    open-ended interval has no last month, so its start is joined through the product lookup instead.
    """
    intervals = materialize(
        merge_overlapping_intervals(materialize(build_active_intervals(link_versions)))
    )
    open_intervals = intervals.filter("active_to IS NULL").select(
        *PRODUCT_KEY, "active_from"
    )
    product_lookup = _count_candidates_by_name(products).filter("candidates = 1")
    product_lookup = product_lookup.join(
        open_intervals.toDF(*_CATALOG_KEY, "open_since"), _CATALOG_KEY, "left"
    )
    clicks = (
        click_rows(activity)
        .filter("occurred_at IS NOT NULL")
        .withColumn("catalog_type", base_type("product_type"))
    )
    candidate_clicks = join_skewed_lookup(
        clicks, product_lookup, _CATALOG_NAME_KEY
    ).filter("open_since IS NULL OR occurred_at < open_since")

    def truncate_to_month(column: str) -> Column:
        return month_start(to_date(column))

    months = sequence(
        truncate_to_month("active_from"),
        truncate_to_month("active_to"),
        expr("INTERVAL 1 MONTH"),
    )
    closed_intervals = intervals.filter("active_to IS NOT NULL").select(
        *PRODUCT_KEY, explode(months), "active_from", "active_to"
    )
    join_condition = expr(
        "type = catalog_type AND id = product_id AND occurred_at >= begins AND occurred_at < ends"
    )
    join_condition &= col("month") == truncate_to_month("occurred_at")
    return (
        candidate_clicks.join(
            closed_intervals.toDF("type", "id", "month", "begins", "ends"),
            join_condition,
            "left_anti",
        )
        .withColumn("product_type", col("catalog_type"))
        .groupBy(*PRODUCT_KEY)
        .agg(
            *totals("clicks", "spend"),
            F.min("occurred_at").alias("first_at"),
            F.max("occurred_at").alias("last_at"),
        )
    )


def aggregate_clicks_around_changes(
    activity: DataFrame, products: DataFrame, field_changes: DataFrame
) -> DataFrame:
    """Sum each product's clicks and applications for the week before and the week after each change date.

    Inputs are pre-aggregated, so the windows process only a few rows per day regardless of click volume.
    """
    product_day_key = [*PRODUCT_KEY, "change_date"]
    changes = (
        committed_changes(field_changes)
        .groupBy(*PRODUCT_KEY, to_date("updated_at").alias("change_date"))
        .agg(count("*").alias("changes"))
        .join(products, PRODUCT_KEY, "left_semi")
    )
    clicks = with_product_key(daily_metrics(activity), products).withColumnRenamed(
        "activity_date", "change_date"
    )
    by_day = Window.partitionBy(*PRODUCT_KEY).orderBy(unix_date("change_date"))
    windows = {
        "before": by_day.rangeBetween(-COMPARISON_DAYS, -1),
        "after": by_day.rangeBetween(1, COMPARISON_DAYS),
    }
    window_totals = [
        zeroifnull(F.sum(measure).over(window)).alias(f"{measure}_{suffix}")
        for measure in ("clicks", "apps")
        for suffix, window in windows.items()
    ]
    return (
        changes.unionByName(clicks, allowMissingColumns=True)
        .select(*product_day_key, "changes", *window_totals)
        .filter("changes > 0")
    )


def clicks_matched_to_catalog(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Resolve each clicked name to a catalogue product where the match is unique."""
    return match_clicked_names(
        read_table(spark, data_dir, "activity"), read_table(spark, data_dir, "products")
    )


def approx_product_name_matches(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Suggest corrections for clicked names that match no product."""
    return suggest_products(
        read_table(spark, data_dir, "activity"), read_table(spark, data_dir, "products")
    )


def clicks_without_live_link(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report charges that a provider could dispute because the product had no active link at click time."""
    tables = [
        read_table(spark, data_dir, name)
        for name in ("activity", "products", "link_versions")
    ]
    return count_clicks_without_active_link(*tables)


def clicks_around_changes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare product demand in the week before and the week after each change."""
    tables = [
        read_table(spark, data_dir, name)
        for name in ("activity", "products", "field_changes")
    ]
    return aggregate_clicks_around_changes(*tables)
