"""Streaming jobs for clicks and page views."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, to_date
from pyspark.sql.streaming import StreamingQuery

from tallydesk.functions.dates import Period, month_to_date, previous_month
from tallydesk.operators.joins import join_null_safe
from tallydesk.plans.clicks.metrics import (
    CLICK_SOURCE,
    CLICKED_PRODUCT_KEY,
    daily_metrics_table,
    filter_dated_clicks,
    merge_daily_metrics,
    totals,
)
from tallydesk.plans.clicks.provider_report import publish_cells, report_cells
from tallydesk.plans.clicks.rules import get_report_ids
from tallydesk.plans.clicks.store import ClickStore, report_slices
from tallydesk.plans.listings.traffic import (
    VIEW_COUNTS,
    WINDOW_DAYS,
    page_views,
    view_counts,
)
from tallydesk.settings import Settings
from tallydesk.sources.sliced_table import PartitionedTable, collect_partition_keys
from tallydesk.sources.tables import read_table
from tallydesk.streaming.job import StreamJob, batch_name
from tallydesk.streaming.windows import WindowTotalsJob


class DailyMetricsStream(WindowTotalsJob):
    """Maintains clicks, applications and spend per day and product."""

    name = "daily_metrics"
    keys = CLICKED_PRODUCT_KEY
    first_day = "activity_date"
    window_days = 1

    def narrow(self, stream_df: DataFrame) -> DataFrame:
        return filter_dated_clicks(stream_df)

    def totals(self) -> list[Column]:
        return totals()


class ProviderReportStream(StreamJob):
    """Refreshes the provider reports for one period as clicks arrive.

    Reports affected by a batch are rebuilt from the period's stored daily metrics, because a single
    click on a new product can add a subtotal to every earlier day. A job resumed after month end also
    refreshes the previous month, whose last day would otherwise never be reported.

    With a processing-time trigger, the reporting date follows ``loaded_at``: it advances when the
    first click loaded on a new day arrives.
    """

    name = "provider_reports"
    source_table = "activity"

    def __init__(
        self, spark: SparkSession, job_dir: str, rules: DataFrame, period: Period
    ):
        super().__init__(spark, job_dir)
        self.store = ClickStore(spark, job_dir)
        self.rules = self.store.vet_rules(rules)
        self.metrics = daily_metrics_table(spark, job_dir)
        self._reports = get_report_ids(self.rules)
        self._has_inherited_reports = self.metrics.exists()
        self._follows_the_feed = False
        self._report_on(period)

    @classmethod
    def fixed_inputs(
        cls, spark: SparkSession, data_dir: str, settings: Settings
    ) -> dict:
        return {
            "rules": read_table(spark, data_dir, "report_rules"),
            "period": month_to_date(settings.as_of),
        }

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Rebuild any reports from a previous run, whose rules or period may have differed, then start the query."""
        self._follows_the_feed = every is not None
        if self._has_inherited_reports:
            self._rebuild_all()
            self._has_inherited_reports = False
        return super().start(stream_df, every)

    def narrow(self, stream_df: DataFrame) -> DataFrame:
        # Keep clicks dated after the period ends; they are needed once the period advances.
        clicks_df = stream_df.filter(
            (col("source") == CLICK_SOURCE)
            & (col("activity_date") >= self._maintained.start)
        )
        dimension_columns = [
            "source",
            "activity_date",
            "provider_name",
            "product_type",
            "product_name",
        ]
        return clicks_df.select(
            *dimension_columns, "converted", "earnings_per_e2e", "loaded_at"
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        merge_daily_metrics(self.metrics, batch_df, load=batch_id)
        latest_load_date = (
            self._follows_the_feed
            and batch_df.agg(to_date(F.max("loaded_at"))).first()[0]
        )
        if latest_load_date and latest_load_date > self.period.end:
            self._report_on(month_to_date(latest_load_date))
            self._rebuild_all()
            return
        daily_df = self._period_metrics()
        updated_keys_df = (
            daily_df.filter(col("last_load") == batch_id)
            .select("provider", "product_type")
            .distinct()
        )
        affected_reports_df = self.rules.join(
            updated_keys_df, ["provider", "product_type"], "left_semi"
        ).select("report_id")
        cells_df = report_cells(
            daily_df, self.rules.join(affected_reports_df, "report_id", "left_semi")
        )
        publish_cells(self.store, cells_df, replacing=[])

    def result(self) -> DataFrame:
        return self.store.read_reports(self.period, self._reports)

    def _report_on(self, period: Period) -> None:
        has_earlier_metrics = any(
            day < period.start.isoformat() for (day,) in self.metrics.locations()
        )
        self._maintained = (
            Period(previous_month(period.start).start, period.end)
            if has_earlier_metrics
            else period
        )
        self.period = period

    def _rebuild_all(self) -> None:
        self.store.withdraw_rejected(self._reports, self.period)
        cells_df = report_cells(self._period_metrics(), self.rules)
        publish_cells(self.store, cells_df, report_slices(self._reports, self.period))

    def _period_metrics(self) -> DataFrame:
        return self.metrics.read([(day.isoformat(),) for day in self._maintained.days])


class BillableClicksStream(StreamJob):
    """Deduplicates and stores clicks, regardless of how often or how late they are redelivered.

    Duplicates match on every column, including the load timestamp. Clicks are partitioned by load
    date, so each batch is compared only with the few partitions that could contain its duplicates.
    """

    name = "billable_clicks"
    source_table = "activity"

    def __init__(self, spark: SparkSession, job_dir: str):
        super().__init__(spark, job_dir)
        self.clicks = PartitionedTable(
            spark, f"{job_dir}/clicks", ["loaded_on", "batch"]
        )

    def narrow(self, stream_df: DataFrame) -> DataFrame:
        return filter_dated_clicks(stream_df).select(*stream_df.columns)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_label = batch_name(batch_id)
        if self.clicks.has_applied(batch_label):
            return
        incoming_df = batch_df.withColumn("loaded_on", to_date("loaded_at"))
        new_df = incoming_df.distinct()
        if self.clicks.exists():
            load_dates = set(collect_partition_keys(incoming_df, ["loaded_on"]))
            existing_df = self.clicks.read(
                [key for key in self.clicks.locations() if key[:1] in load_dates]
            )
            new_df = join_null_safe(
                new_df,
                existing_df.select(*batch_df.columns),
                batch_df.columns,
                "left_anti",
            )
        self.clicks.write(
            new_df.withColumn("batch", lit(batch_label)), label=batch_label
        )

    def result(self) -> DataFrame:
        """Return billable clicks and spend per day and provider."""
        return (
            filter_dated_clicks(self.clicks.read())
            .groupBy("activity_date", "provider")
            .agg(*totals("clicks", "spend"))
        )


class RollingPageviewsStream(WindowTotalsJob):
    """Maintains view counts per page and channel over seven-day sliding windows."""

    name = "rolling_pageviews"
    keys = ["page"]
    first_day = "window_start"
    window_days = WINDOW_DAYS

    def narrow(self, stream_df: DataFrame) -> DataFrame:
        return page_views(stream_df).filter("activity_date IS NOT NULL")

    def totals(self) -> list[Column]:
        return view_counts()

    def totals_of_weeks(self) -> list[Column]:
        return [F.sum(column).alias(column) for column in VIEW_COUNTS]

    def result(self) -> DataFrame:
        return super().result().select("page", "window_start", *VIEW_COUNTS)
