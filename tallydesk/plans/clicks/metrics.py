"""Measures shared by all click reports: clicks, applications and spend."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    grouping,
    lit,
    row_number,
    when,
    zeroifnull,
)

from tallydesk.functions.dates import Period, month_label, month_start, month_to_date
from tallydesk.functions.text import normalize_provider_name
from tallydesk.operators.merging import aggregate_by
from tallydesk.settings import DEFAULTS, Settings
from tallydesk.sources.activity import ALL_DAYS, read_activity
from tallydesk.sources.database import Database
from tallydesk.sources.database_totals import read_daily_totals
from tallydesk.sources.folders import get_output_dir
from tallydesk.sources.sliced_table import PartitionedTable

CLICK_SOURCE = "gts"
MONEY = "decimal(28,2)"
MEASURES = ["clicks", "apps", "spend"]
# Click records have no product id, so products are identified by name.
CLICKED_PRODUCT_KEY = ["provider", "product_type", "product_name"]
DAILY_KEY = ["activity_date", *CLICKED_PRODUCT_KEY]


def click_rows(activity: DataFrame) -> DataFrame:
    """Filter activity to clicks and add the normalized ``provider`` key and row-level `MEASURES`."""
    return activity.filter(col("source") == CLICK_SOURCE).withColumns(
        {
            "provider": normalize_provider_name("provider_name"),
            "clicks": lit(1),
            "apps": zeroifnull("converted"),
            "spend": zeroifnull("earnings_per_e2e"),
        }
    )


def filter_dated_clicks(activity: DataFrame, period: Period | None = None) -> DataFrame:
    """Filter to clicks with a non-null activity date, optionally within ``period``, and add ``month_start``."""
    date_filter = (
        period.contains("activity_date") if period else col("activity_date").isNotNull()
    )
    return click_rows(activity.filter(date_filter)).withColumn(
        "month_start", month_start("activity_date")
    )


def sum_measure(measure: str, condition: Column | None = None) -> Column:
    """Sum a measure, optionally over only the rows matching ``condition``. Returns 0 instead of null."""
    values = measure if condition is None else when(condition, col(measure))
    return zeroifnull(F.sum(values)).cast(MONEY if measure == "spend" else "bigint")


def totals(*measures: str) -> list[Column]:
    """Return a sum for each measure (default: all), aliased to the measure name to allow re-aggregation."""
    return [sum_measure(measure).alias(measure) for measure in measures or MEASURES]


def daily_metrics(activity: DataFrame, period: Period | None = None) -> DataFrame:
    """Aggregate measures by day and product. This is the only report step that scales with click volume."""
    return filter_dated_clicks(activity, period).groupBy(*DAILY_KEY).agg(*totals())


def totals_in_database(
    spark: SparkSession, database: Database, period: Period | None = None
) -> DataFrame:
    """Read measures by day and unnormalized product key, pushing the aggregation down to the database."""
    measures = {
        "clicks": "COUNT(*)",
        "apps": "SUM(CAST(converted AS DECIMAL(19)))",
        "spend": f"SUM(CAST(earnings_per_e2e AS {MONEY}))",
    }
    group_columns = ["source", "provider_name", "product_type", "product_name"]
    is_click = f"source = '{CLICK_SOURCE}'"
    return read_daily_totals(
        spark,
        database,
        "activity",
        "activity_date",
        group_columns,
        measures,
        period,
        is_click,
    )


def read_daily_metrics(
    spark: SparkSession, data_dir: str, settings: Settings, period: Period | None = None
) -> DataFrame:
    """Read `daily_metrics` for ``period`` (default: all dates) from the configured activity source.

    Provider names are normalized in Spark because lowercasing behavior differs between databases.
    """
    if not settings.activity_database:
        return daily_metrics(
            read_activity(spark, data_dir, settings, period or ALL_DAYS), period
        )
    db_totals = totals_in_database(spark, settings.activity_database, period).filter(
        col("source") == CLICK_SOURCE
    )
    return (
        db_totals.withColumn("provider", normalize_provider_name("provider_name"))
        .groupBy(*DAILY_KEY)
        .agg(*totals())
    )


def read_clicks(
    spark: SparkSession, data_dir: str, settings: Settings, period: Period | None = None
) -> DataFrame:
    """Read daily totals from a database if configured; otherwise read raw clicks to avoid an extra shuffle."""
    if settings.activity_database:
        return read_daily_metrics(spark, data_dir, settings, period)
    return filter_dated_clicks(
        read_activity(spark, data_dir, settings, period or ALL_DAYS), period
    )


def daily_metrics_table(spark: SparkSession, base_dir: str) -> PartitionedTable:
    return PartitionedTable(spark, f"{base_dir}/daily_metrics", ["activity_date"])


def merge_daily_metrics(
    table: PartitionedTable, activity: DataFrame, load: int
) -> None:
    """Merge an incremental load into the stored `daily_metrics`, recording its number in ``last_load``.

    Only the affected date partitions are rewritten. The merge is idempotent: replaying a load has no effect.
    """
    delta = daily_metrics(activity).withColumn("last_load", lit(load))
    merge_fn = aggregate_by(DAILY_KEY, *totals(), F.max("last_load").alias("last_load"))
    table.merge(delta, merge_fn, label=f"load-{load}")


def type_metrics_with_totals(clicks: DataFrame) -> DataFrame:
    """Return numbered rows of daily clicks and spend per provider and type, with each month's total row last.

    Accepts the output of `filter_dated_clicks` or `daily_metrics`.
    """
    month_key = ["provider", "product_type", "month_start"]
    day_key = [*month_key, "activity_date"]
    rollup = (
        clicks.withColumn("month_start", month_start("activity_date"))
        .groupBy(*day_key)
        .agg(*totals("clicks", "spend"))
        .groupingSets([day_key, month_key], *day_key)
        .agg(*totals("clicks", "spend"))
    )
    row_pos = row_number().over(
        Window.partitionBy(*month_key).orderBy(asc_nulls_last("activity_date"))
    )
    is_total = col("activity_date").isNull()
    return rollup.select(
        *month_key,
        row_pos.alias("row_pos"),
        "activity_date",
        is_total.alias("is_total"),
        "clicks",
        "spend",
    )


def crosstab_with_margins(daily_totals: DataFrame) -> DataFrame:
    """Build a long-format date-by-product crosstab per non-null provider, with both margins and a grand total."""
    day_key = ["report_date"]
    product_key = ["product_type", "product_name"]
    grouping_sets = [
        ["provider", *day_key, *product_key],
        ["provider", *day_key],
        ["provider", *product_key],
        ["provider"],
    ]
    return (
        daily_totals.filter("provider IS NOT NULL")
        .withColumnRenamed("activity_date", "report_date")
        .groupingSets(grouping_sets, *grouping_sets[0])
        .agg(
            (grouping("report_date") == 1).alias("all_dates"),
            (grouping("product_type") == 1).alias("all_products"),
            *totals(),
        )
    )


def with_period_label(df: DataFrame) -> DataFrame:
    """Replace ``month_start`` with the ``period_label`` partition column, placed first."""
    return df.select(month_label("month_start").alias("period_label"), "*").drop(
        "month_start"
    )


def daily_product_metrics(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate the full click history to one row per day and product, the grain used by click reports."""
    return read_daily_metrics(spark, data_dir, settings)


def daily_type_metrics(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return daily metrics and monthly totals for each provider and product type."""
    return type_metrics_with_totals(read_clicks(spark, data_dir, settings))


def legacy_click_crosstab(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write this month's date-by-product crosstab for every provider, including those without a report."""
    period = month_to_date(settings.as_of)
    crosstab = crosstab_with_margins(
        read_daily_metrics(spark, data_dir, settings, period)
    )
    table = PartitionedTable(
        spark, f"{get_output_dir(spark, settings)}/click_crosstabs", ["period_label"]
    )
    partition_keys = [(period.label,)]
    table.write_as_partitioned(
        crosstab.withColumn("period_label", lit(period.label)), replacing=partition_keys
    )
    return table.read(partition_keys).drop("period_label")
