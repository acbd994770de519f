"""Click rankings, trends and anomalies across providers, products and channels."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    collect_list,
    date_sub,
    desc,
    get,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lag,
    lead,
    lit,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from tallydesk.functions.urls import strip_query_string
from tallydesk.operators.joins import join_null_safe
from tallydesk.plans.clicks.metrics import (
    CLICKED_PRODUCT_KEY,
    click_rows,
    filter_dated_clicks,
    totals,
)
from tallydesk.plans.clicks.summary import monthly_provider_clicks
from tallydesk.settings import DEFAULTS, Settings
from tallydesk.sources.folders import get_output_dir
from tallydesk.sources.sliced_table import PartitionedTable
from tallydesk.sources.tables import read_table

# A day is anomalous if it differs from its rolling baseline by both an absolute and a relative threshold.
BASELINE_DAYS = 14
MIN_DIFFERENCE = 5
SPIKE_FACTOR = 2
DROP_FACTOR = 3

# 2^14 registers: at most 8 KB per sketch, for a standard error of 0.8%.
SKETCH_PRECISION = 14


def compute_provider_trends(activity: DataFrame) -> DataFrame:
    """Compute each provider's monthly clicks, share, rank and month-over-month growth per product type."""
    market_key = ["month_start", "product_type"]
    monthly_clicks = monthly_provider_clicks(filter_dated_clicks(activity))
    # Rank distinct click counts to bound the window size: n clicks yield at most sqrt(2n) distinct counts.
    market_window = Window.partitionBy(*market_key)
    preceding_window = market_window.orderBy(desc("clicks")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    ranks = (
        monthly_clicks.groupBy(*market_key, "clicks")
        .agg(F.count("*").alias("providers"))
        .select(
            *market_key,
            "clicks",
            (
                col("clicks")
                / F.sum(col("clicks") * col("providers")).over(market_window)
            ).alias("type_share"),
            (zeroifnull(F.sum("providers").over(preceding_window)) + 1)
            .cast("int")
            .alias("type_rank"),
        )
    )
    provider_window = Window.partitionBy("product_type", "provider").orderBy(
        "month_start"
    )
    has_prior_month = lag("month_start").over(provider_window) == add_months(
        "month_start", -1
    )
    return (
        join_null_safe(monthly_clicks, ranks, [*market_key, "clicks"])
        .withColumn(
            "prior_clicks",
            when(has_prior_month, lag("clicks").over(provider_window)).otherwise(0),
        )
        .withColumn("growth", try_divide("clicks", "prior_clicks") - 1)
    )


def top_earners(activity: DataFrame, count: int) -> DataFrame:
    """Return the top ``count`` products by spend per month and type. Spark applies the limit before the shuffle."""
    rank_window = Window.partitionBy("month_start", "product_type").orderBy(
        desc("spend"), desc("clicks"), "provider", "product_name"
    )
    return (
        filter_dated_clicks(activity)
        .dropna(subset=CLICKED_PRODUCT_KEY)
        .groupBy("month_start", *CLICKED_PRODUCT_KEY)
        .agg(*totals("clicks", "spend"))
        .withColumn("position", row_number().over(rank_window))
        .filter(col("position") <= count)
        .select(
            "month_start",
            "product_type",
            "position",
            "provider",
            "product_name",
            "clicks",
            "spend",
        )
    )


def conversion_by_channel(activity: DataFrame) -> DataFrame:
    """Compute conversion rate and spend per click by product type and channel, with subtotals and a grand total."""
    dimensions = ["product_type", "sub_channel"]
    return (
        click_rows(activity)
        .groupBy(*dimensions)
        .agg(*totals(), F.count("converted").alias("decided"))
        .cube(*dimensions)
        .agg(
            (grouping("product_type") == 1).alias("all_types"),
            (grouping("sub_channel") == 1).alias("all_channels"),
            *totals("clicks", "apps", "spend", "decided"),
        )
        .withColumn("conversion_rate", try_divide("apps", "decided"))
        .withColumn("spend_per_click", col("spend").cast("double") / col("clicks"))
        .drop("decided")
    )


def daily_provider_clicks(activity: DataFrame) -> DataFrame:
    """Count clicks per non-null provider and day. Days without clicks are omitted."""
    clicks = filter_dated_clicks(activity.filter("provider_name IS NOT NULL"))
    return clicks.groupBy("provider", "activity_date").agg(*totals("clicks"))


def detect_daily_anomalies(activity: DataFrame, as_of: date) -> DataFrame:
    """Find days before ``as_of`` when a provider's clicks spike or drop against the trailing two-week median.

    Window partitions hold at most one row per calendar day, regardless of click volume.
    """
    provider_window = Window.partitionBy("provider").orderBy("activity_date")
    gap_end = date_sub(
        coalesce(lead("activity_date").over(provider_window), lit(as_of)), 1
    )
    gap_filled = (
        daily_provider_clicks(activity.filter(col("activity_date") < as_of))
        .withColumn("days", sequence("activity_date", gap_end))
        .select(
            "provider",
            "clicks",
            posexplode("days").alias("days_later", "activity_date"),
        )
        .withColumn("clicks", when(col("days_later") == 0, col("clicks")).otherwise(0))
    )
    baseline_window = provider_window.rowsBetween(-BASELINE_DAYS, -1)
    recent = col("recent")
    clicks = col("clicks")
    baseline = col("baseline")
    anomaly_type = when(clicks > baseline * SPIKE_FACTOR, "spike").when(
        clicks * DROP_FACTOR < baseline, "drop"
    )
    return (
        gap_filled.withColumn(
            "recent", sort_array(collect_list(clicks).over(baseline_window))
        )
        .filter(size(recent) == BASELINE_DAYS)
        .withColumn(
            "baseline",
            (get(recent, (BASELINE_DAYS - 1) // 2) + get(recent, BASELINE_DAYS // 2))
            / 2,
        )
        .filter(anomaly_type.isNotNull() & (F.abs(clicks - baseline) >= MIN_DIFFERENCE))
        .select(
            "provider",
            "activity_date",
            anomaly_type.alias("kind"),
            "clicks",
            "baseline",
        )
    )


def build_page_sketches(activity: DataFrame) -> DataFrame:
    """Aggregate clicks and a HyperLogLog sketch of their source pages per provider and month."""
    clicks = filter_dated_clicks(
        activity.filter("provider_name IS NOT NULL AND page IS NOT NULL")
    )
    # Hash pages first: sketches ignore the empty string, which is a valid page here.
    sketch = hll_sketch_agg(xxhash64(strip_query_string("page")), SKETCH_PRECISION)
    return clicks.groupBy("provider", "month_start").agg(
        *totals("clicks"), sketch.alias("pages")
    )


def estimate_distinct_pages(sketches: DataFrame) -> DataFrame:
    """Estimate monthly and all-time distinct pages per provider from `build_page_sketches` output."""
    keys = ["provider", "month_start"]
    estimate = hll_sketch_estimate(hll_union_agg("pages"))
    return sketches.groupingSets([keys, ["provider"]], *keys).agg(
        *totals("clicks"), estimate.alias("distinct_pages")
    )


def provider_month_over_month(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return month-over-month provider trends for each product type."""
    return compute_provider_trends(read_table(spark, data_dir, "activity"))


def top_products_by_spend(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS, count: int = 10
) -> DataFrame:
    """Return the top products by spend for each month and product type."""
    return top_earners(read_table(spark, data_dir, "activity"), count)


def channel_conversion_rates(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each traffic channel's conversion rate and spend per click, by product type and overall."""
    return conversion_by_channel(read_table(spark, data_dir, "activity"))


def daily_click_anomalies(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return anomalies in each provider's daily clicks, such as those caused by bot traffic or a broken link."""
    return detect_daily_anomalies(
        read_table(spark, data_dir, "activity"), settings.as_of
    )


def approx_pages_per_provider(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write monthly page sketches and use them to estimate each provider's distinct source pages."""
    table = PartitionedTable(
        spark,
        f"{get_output_dir(spark, settings)}/provider_page_sketches",
        ["month_start"],
    )
    table.write(build_page_sketches(read_table(spark, data_dir, "activity")))
    return estimate_distinct_pages(table.read())
