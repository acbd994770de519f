"""Publish the activity-based reports, with control totals for reconciliation."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from tallydesk.plans.clicks.metrics import MONEY
from tallydesk.plans.clicks.provider_report import provider_click_report
from tallydesk.plans.clicks.summary import click_summary_report
from tallydesk.plans.listings.traffic import VIEW_COUNTS, listings_with_traffic
from tallydesk.session import run_concurrently
from tallydesk.settings import DEFAULTS, Settings
from tallydesk.sources.folders import get_output_dir


def compute_control_totals(
    provider_report: DataFrame, summary: DataFrame, traffic: DataFrame
) -> DataFrame:
    """Return the row count and total value per output, report, product type and metric."""
    metrics = {
        "provider_click_report": provider_report.select(
            "report_id", "product_type", "metric", "value"
        ),
        "click_summary_report": summary.selectExpr(
            "product_type", "'Clicks' AS metric", "clicks AS value"
        ),
        "listings_with_traffic": traffic.unpivot(
            "product_type", VIEW_COUNTS, "metric", "value"
        ),
    }
    provider_df, summary_df, traffic_df = (
        df.withColumn("output", lit(output)) for output, df in metrics.items()
    )
    return (
        provider_df.unionByName(
            summary_df.unionByName(traffic_df), allowMissingColumns=True
        )
        .groupBy("output", "report_id", "product_type", "metric")
        .agg(count("*").alias("row_count"), F.sum("value").cast(MONEY).alias("total"))
    )


def reports_from_stored_days(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish the click and traffic reports, each from the daily partitions it needs; return control totals.

    Activity is read from ``settings.activity_dir``, which defaults to the output directory.
    """
    output_dir = get_output_dir(spark, settings)
    settings = replace(
        settings,
        output_dir=output_dir,
        activity_dir=settings.activity_dir or output_dir,
    )
    reports = (provider_click_report, click_summary_report, listings_with_traffic)
    return compute_control_totals(
        *run_concurrently(
            spark, *[partial(report, spark, data_dir, settings) for report in reports]
        )
    )
