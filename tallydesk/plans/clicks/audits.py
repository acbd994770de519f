"""Audits for clicks that provider reports omit or double-count."""

from datetime import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, lit, when

from tallydesk.functions.dates import combine_date_time
from tallydesk.plans.clicks.metrics import (
    MONEY,
    filter_dated_clicks,
    sum_measure,
    totals,
)
from tallydesk.plans.clicks.rules import filter_valid_rules
from tallydesk.settings import DEFAULTS, Settings
from tallydesk.sources.tables import read_table


def summarize_uncovered_clicks(activity: DataFrame, rules: DataFrame) -> DataFrame:
    """Summarize monthly clicks and spend not covered by a valid rule, noting whether the provider has any report."""
    monthly_totals = (
        filter_dated_clicks(activity)
        .groupBy("month_start", "provider", "product_type")
        .agg(*totals("clicks", "spend"))
    )
    providers_with_report = rules.select(
        "provider", lit(True).alias("has_report")
    ).distinct()
    reason = when(col("has_report"), "type_not_covered").otherwise("no_report")
    return (
        monthly_totals.join(rules, ["provider", "product_type"], "left_anti")
        .join(providers_with_report, "provider", "left")
        .select(
            "month_start",
            "provider",
            "product_type",
            reason.alias("reason"),
            "clicks",
            "spend",
        )
    )


def late_clicks(activity: DataFrame, closing_time: time) -> DataFrame:
    """Summarize months with late-arriving clicks, loaded after ``closing_time`` on the first of the next month."""
    is_late = col("loaded_at") > combine_date_time(
        add_months("month_start", 1), closing_time
    )
    return (
        filter_dated_clicks(activity)
        .groupBy("month_start", "provider", "product_type")
        .agg(
            sum_measure("clicks", ~is_late).alias("closed_clicks"),
            sum_measure("spend", ~is_late).alias("closed_spend"),
            sum_measure("clicks", is_late).alias("late_clicks"),
            sum_measure("spend", is_late).alias("late_spend"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
        .filter("late_clicks > 0")
    )


def summarize_duplicate_clicks(activity: DataFrame) -> DataFrame:
    """Summarize monthly clicks and spend per provider, along with the excess from exact duplicate rows."""
    row_count, spend = col("count"), col("spend")
    return (
        filter_dated_clicks(activity.groupBy(*activity.columns).count())
        .groupBy("month_start", "provider")
        .agg(
            F.sum(row_count).alias("reported_clicks"),
            F.sum(row_count - 1).alias("extra_clicks"),
            F.sum(spend * row_count).cast(MONEY).alias("reported_spend"),
            F.sum(spend * (row_count - 1)).cast(MONEY).alias("extra_spend"),
        )
        .filter("extra_clicks > 0")
    )


def unreported_click_spend(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return click spend omitted from provider reports because no valid rule covers it."""
    rules = filter_valid_rules(read_table(spark, data_dir, "report_rules"))
    return summarize_uncovered_clicks(read_table(spark, data_dir, "activity"), rules)


def late_click_restatement(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute corrections to closed months for late-arriving clicks."""
    return late_clicks(read_table(spark, data_dir, "activity"), settings.scheduled_time)


def repeated_click_audit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report how much each provider would be overcharged due to duplicate clicks in the feed."""
    return summarize_duplicate_clicks(read_table(spark, data_dir, "activity"))
