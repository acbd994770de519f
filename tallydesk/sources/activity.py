"""The activity feed partitioned by date, so that reports read only the partitions they need."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from tallydesk.functions.dates import Period
from tallydesk.session import run_concurrently
from tallydesk.settings import Settings
from tallydesk.sources.database import read_input_table, period_predicate
from tallydesk.sources.run_log import RunLog
from tallydesk.sources.sliced_table import StagedWrite, PartitionedTable
from tallydesk.sources.tables import check_schema, read_table

ALL_DAYS = Period(date.min, date.max)
# Preserves a rejected row's original date while the row is staged in the null-date partition.
_REJECTED_DATE = "_rejected_date"


class ActivityStore:
    """Ingested activity: ``table``, partitioned by date and load, and a ``quarantine`` for invalid rows."""

    def __init__(self, spark: SparkSession, folder: str):
        self.table = PartitionedTable(
            spark, f"{folder}/activity", ["activity_date", "load_id"]
        )
        self.quarantine = RunLog(spark, f"{folder}/activity_quarantine", "load_id")

    def load(self, feed: DataFrame, load_id: str) -> None:
        """Ingest one batch. Late rows go to their own date partition, and reloading a ``load_id`` overwrites it.

        The feed is read once. Invalid rows are staged in the null-date partition by the same write, then copied
        to the quarantine. That partition is never committed to the table.
        """
        check_schema(feed, "activity")
        activity_date = col("activity_date")
        has_source = col("source").isNotNull()
        batch_df = feed.withColumn("load_id", lit(load_id))
        date_columns = {
            "activity_date": when(has_source, activity_date),
            _REJECTED_DATE: when(~has_source, activity_date),
        }
        previous_partitions = [
            (day, load) for day, load in self.table.locations() if load == load_id
        ]
        staged = StagedWrite(self.table)
        staged.write(batch_df.withColumns(date_columns), replacing=previous_partitions)

        null_partitions = [(day, load) for day, load in staged.locations() if not day]
        rejected_df = (
            staged.read(null_partitions)
            .withColumn("activity_date", col(_REJECTED_DATE))
            .drop("load_id", _REJECTED_DATE)
        )
        reason = when(activity_date.isNotNull(), "no_source").otherwise("no_date")
        run_concurrently(
            feed.sparkSession,
            lambda: staged.publish(batch_df.schema, without=null_partitions),
            lambda: self.quarantine.append(
                load_id, rejected_df.withColumn("reason", reason)
            ),
        )

    def read_days(self, period: Period) -> DataFrame:
        """Read the rows in a period, without listing or scanning files in other date partitions."""
        start = period.start.isoformat()
        end = period.end.isoformat()
        return self.table.read(
            [key for key in self.table.locations() if start <= key[0] < end]
        ).drop("load_id")


def read_activity(
    spark: SparkSession, data_dir: str, settings: Settings, period: Period = ALL_DAYS
) -> DataFrame:
    """Read activity from the configured database or store, else the input table. May include rows outside ``period``."""
    if settings.activity_database:
        return read_input_table(
            spark,
            settings.activity_database,
            "activity",
            None,
            period_predicate("activity_date", period),
        )
    if settings.activity_dir:
        return ActivityStore(spark, settings.activity_dir).read_days(period)
    return read_table(spark, data_dir, "activity")
