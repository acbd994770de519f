"""Windowed activity aggregations that keep state bounded without dropping late data."""

from abc import abstractmethod
from functools import partial
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, date_trunc, lit, to_date

from tallydesk.operators.merging import latest_rows
from tallydesk.sources.keyed_table import MergeOnReadTable
from tallydesk.streaming.job import StatefulStreamJob, batch_name


class WindowTotalsJob(StatefulStreamJob):
    """Aggregates by ``keys`` over ``window_days``-day windows that slide daily. ``first_day`` names the start column.

    The state store holds totals per event-time window, and each batch writes only those it updated.
    An event-time watermark would drop late rows, so the watermark is on the processing week instead.
    Each week has its own partial totals, which are finalized and evicted from state two weeks later, and
    the result sums them across weeks. This keeps state bounded while counting arbitrarily late rows.

    Args:
        processed_at: Processing time, which must never move back by more than a week. Defaults to the
            micro-batch timestamp, which Spark checkpoints so that it is the same on replay.
    """

    source_table = "activity"
    keys: ClassVar[list[str]]
    first_day: ClassVar[str]
    window_days: ClassVar[int]

    def __init__(
        self, spark: SparkSession, job_dir: str, processed_at: Column | None = None
    ):
        super().__init__(spark, job_dir)
        deduplicate = partial(
            latest_rows,
            keys=[self.first_day, *self.keys, "processed_in"],
            order=["batch"],
        )
        self.metrics = MergeOnReadTable(spark, f"{job_dir}/weekly_totals", deduplicate)
        self._processed_at = (
            current_timestamp() if processed_at is None else processed_at
        )

    @abstractmethod
    def totals(self) -> list[Column]:
        """Return the aggregate expressions to compute for each window."""

    def totals_of_weeks(self) -> list[Column]:
        """Return the aggregate expressions that combine a window's `totals` across processing weeks."""
        return self.totals()

    def aggregate(self, filtered_df: DataFrame) -> DataFrame:
        window = F.window(
            col("activity_date").cast("timestamp_ntz"),
            f"{self.window_days} days",
            "1 day",
        )
        return (
            filtered_df.withColumn(
                "processed_in", date_trunc("week", self._processed_at)
            )
            .withWatermark("processed_in", "8 days")
            .groupBy("processed_in", window, *self.keys)
            .agg(*self.totals())
            .withColumn(self.first_day, to_date("window.start"))
            .drop("window")
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.metrics.upsert(
            batch_df.withColumn("batch", lit(batch_id)), batch_name(batch_id)
        )

    def result(self) -> DataFrame:
        return (
            self.metrics.read()
            .groupBy(self.first_day, *self.keys)
            .agg(*self.totals_of_weeks())
        )
