"""Load the activity feed into daily partitions and measure its ingestion latency."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, zeroifnull

from tallydesk.functions.dates import seconds_between
from tallydesk.operators.sketches import approx_quantiles
from tallydesk.plans.clicks.metrics import MONEY
from tallydesk.settings import DEFAULTS, Settings
from tallydesk.sources.activity import ActivityStore
from tallydesk.sources.folders import get_output_dir
from tallydesk.sources.tables import read_table, table_path


def summarize_load_outcomes(store: ActivityStore) -> DataFrame:
    """Return stored row counts and spend per day, source and outcome, for reconciliation with the feed."""
    loaded = store.table.read().withColumn("reason", lit("loaded"))
    spend = zeroifnull(F.sum("earnings_per_e2e")).cast(MONEY)
    return (
        loaded.unionByName(store.quarantine.read())
        .groupBy("activity_date", "source", col("reason").alias("outcome"))
        .agg(count("*").alias("row_count"), spend.alias("spend"))
    )


def summarize_load_delays(activity: DataFrame) -> DataFrame:
    """Summarize the delay between event time and load time per source, in seconds."""
    return (
        activity.filter("source IS NOT NULL AND occurred_at IS NOT NULL")
        .withColumn("delay", seconds_between(col("occurred_at"), col("loaded_at")))
        .groupBy("source")
        .agg(
            count("*").alias("row_count"),
            count_if(col("delay") > timedelta(days=1).total_seconds()).alias(
                "over_one_day"
            ),
            *approx_quantiles(
                "delay",
                rank_error=0.002,
                p50_seconds=0.5,
                p95_seconds=0.95,
                p99_seconds=0.99,
            ),
            F.max("delay").alias("max_seconds"),
        )
    )


def activity_partitioned_load(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    load_id: str = "full",
) -> DataFrame:
    """Load a batch of activity into daily partitions and return a reconciliation summary covering every row."""
    store = ActivityStore(spark, get_output_dir(spark, settings))
    store.load(spark.read.parquet(table_path(data_dir, "activity")), load_id)
    return summarize_load_outcomes(store)


def approx_load_delays(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate ingestion latency per source, to show how long to wait for a day's late-arriving data."""
    return summarize_load_delays(read_table(spark, data_dir, "activity"))
