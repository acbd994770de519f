"""Entry point for the daily run of the clicks, listings and changes jobs, each with a recorded status."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from tallydesk.functions.dates import timestamp_ntz_literal, month_to_date, run_stamp
from tallydesk.plans.changes.report import open_change_report, run_change_report, run_id
from tallydesk.plans.clicks.daily_job import publish_click_reports
from tallydesk.plans.clicks.rules import get_report_ids
from tallydesk.plans.clicks.store import ClickStore
from tallydesk.plans.listings.cms import CMS_TABLES, RECENT
from tallydesk.plans.listings.csv_snapshot import CsvSnapshot, restore_listings
from tallydesk.plans.listings.report import run_listings_job
from tallydesk.settings import DEFAULTS, Settings
from tallydesk.sources.folders import materialize, get_output_dir
from tallydesk.sources.journal import CommitLog
from tallydesk.sources.tables import check_tables

# A job's outputs, read back from storage and keyed by output name.
Outputs = dict[str, DataFrame]
# The (table name, suffix) pairs of the input tables that a job reads from the data directory.
InputFiles = Iterator[tuple[str, str]]

# With a stale snapshot, the cursor would permanently skip changes to newly listed products.
_MISSING_LISTINGS_MESSAGE = (
    "The change job needs the snapshot of a successful listings job"
)


class JobStatus:
    """Tracks a job's status for monitoring: ``running``, ``success`` or ``error``."""

    def __init__(self, spark: SparkSession, output_dir: str, job: str):
        self.history = CommitLog(spark, f"{output_dir}/status/{job}")

    def current(self) -> str | None:
        return (self.history.latest() or {}).get("status")

    @contextmanager
    def recording(self, run_timestamp: str) -> Iterator[None]:
        """Record ``running`` on entry, so that a killed job never looks successful, and the outcome on exit."""
        self.history.append({"status": "running", "run_stamp": run_timestamp})
        try:
            yield
        except Exception as exc:
            self.history.append(
                {
                    "status": "error",
                    "run_stamp": run_timestamp,
                    "error": f"{type(exc).__name__}: {exc}",
                }
            )
            raise
        self.history.append({"status": "success", "run_stamp": run_timestamp})


def _run_clicks(spark: SparkSession, data_dir: str, settings: Settings) -> Outputs:
    store = ClickStore(spark, settings.output_dir)
    rules = publish_click_reports(store, spark, data_dir, settings)
    period = month_to_date(settings.as_of)
    reports = store.read_reports(period, get_report_ids(rules))
    return {
        "provider_click_report": reports,
        "click_summary_report": store.read_summary(period),
    }


def _run_listings(spark: SparkSession, data_dir: str, settings: Settings) -> Outputs:
    store = run_listings_job(spark, data_dir, settings)
    CsvSnapshot.of_listings(spark, settings.output_dir).replace(store.by_type.read())
    return {"page_listings_report": store.snapshot(settings.as_of)}


def _run_changes(spark: SparkSession, data_dir: str, settings: Settings) -> Outputs:
    if JobStatus(spark, settings.output_dir, "listings").current() != "success":
        raise RuntimeError(_MISSING_LISTINGS_MESSAGE)
    inputs, logs = open_change_report(spark, data_dir, settings)
    result = run_change_report(inputs, logs, settings)
    return {"change_worklist": result.worklist, "change_details": result.details}


def _run_changes_from_csv(
    spark: SparkSession, data_dir: str, settings: Settings
) -> Outputs:
    """Run the change job on the listings CSV. The CSV may be external, so a missing listings status is allowed."""
    if JobStatus(spark, settings.output_dir, "listings").current() not in (
        None,
        "success",
    ):
        raise RuntimeError(_MISSING_LISTINGS_MESSAGE)
    listings = materialize(
        restore_listings(CsvSnapshot.of_listings(spark, settings.output_dir).read())
    )
    inputs, logs = open_change_report(spark, data_dir, settings, listings=listings)
    result = run_change_report(inputs.visible_at(settings.run_time), logs, settings)
    return {
        "listings": listings,
        "pages": result.worklist,
        "details": logs.details.read_run(run_id(settings.run_time)),
    }


def _click_input_files(settings: Settings) -> InputFiles:
    if not (settings.activity_database or settings.activity_dir):
        yield "activity", ""
    yield "report_rules", ""


def _listing_input_files(settings: Settings) -> InputFiles:
    if not (settings.cms_database or settings.cms_dir):
        yield from (
            (table, "" if table == "cms_names" else settings.cms_suffix)
            for table in CMS_TABLES
        )
    if not settings.cms_database:
        yield "products", ""


def _change_input_files(settings: Settings) -> InputFiles:
    if not settings.changes_database:
        yield "field_changes", ""
    if not settings.products_database:
        yield "products", ""


@dataclass(frozen=True)
class Job:
    """A job and the input files to validate before it runs. Other sources fail on read if a column is missing."""

    name: str
    input_files: Callable[[Settings], InputFiles]
    run: Callable[[SparkSession, str, Settings], Outputs]


JOBS = (
    Job("clicks", _click_input_files, _run_clicks),
    Job("listings", _listing_input_files, _run_listings),
    Job("changes", _change_input_files, _run_changes),
)
HANDOVER_JOBS = (JOBS[1], replace(JOBS[2], run=_run_changes_from_csv))


def _summarize_output(
    job: str, output_name: str, df: DataFrame, status_record: dict[str, str]
) -> DataFrame:
    return df.agg(
        lit(job).alias("job"),
        lit(output_name).alias("output"),
        count("*").alias("row_count"),
        lit(status_record["status"]).alias("status"),
        lit(status_record["run_stamp"]).alias("run_stamp"),
    )


def run_jobs(
    spark: SparkSession, data_dir: str, settings: Settings, jobs: Sequence[Job]
) -> dict[str, Outputs]:
    """Run jobs in order, writing to ``settings.output_dir`` and recording the status of each.

    A failed job does not block jobs that do not depend on it. All failures are raised together at the end,
    and the run is safe to retry.
    """
    run_timestamp = run_stamp(settings.run_time, settings.time_zone)
    outputs, failures = {}, []
    for job in jobs:
        try:
            with JobStatus(spark, settings.output_dir, job.name).recording(
                run_timestamp
            ):
                for table, suffix in job.input_files(settings):
                    check_tables(spark, data_dir, table, suffix=suffix)
                outputs[job.name] = job.run(spark, data_dir, settings)
        except Exception as exc:
            exc.add_note(f"in the {job.name} job")
            failures.append(exc)
    if failures:
        raise ExceptionGroup(f"The run of {run_timestamp} failed", failures)
    return outputs


def scheduled_reports_run(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run the click, listings and change jobs in order; return the status and row count of every output."""
    settings = replace(settings, output_dir=get_output_dir(spark, settings))
    summaries = [
        _summarize_output(
            job,
            output_name,
            df,
            JobStatus(spark, settings.output_dir, job).history.latest(),
        )
        for job, outputs in run_jobs(spark, data_dir, settings, JOBS).items()
        for output_name, df in outputs.items()
    ]
    return reduce(DataFrame.unionByName, summaries)


def scheduled_snapshot_handover(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    start_at: str = "listings",
) -> DataFrame:
    """Run the listings job, then the change job on its CSV export; return listing and change counts per type.

    The CSV is always in ``listings_csv/latest`` under the output directory. With ``start_at=changes`` only the
    change job runs, using the existing CSV.
    """
    settings = replace(settings, output_dir=get_output_dir(spark, settings))
    jobs = HANDOVER_JOBS[[job.name for job in HANDOVER_JOBS].index(start_at) :]
    listings, pages, details = run_jobs(spark, data_dir, settings, jobs)[
        "changes"
    ].values()
    return (
        listings.unionByName(pages, allowMissingColumns=True)
        .unionByName(details, allowMissingColumns=True)
        .groupBy("product_type")
        .agg(
            count("recency").alias("listings"),
            count_if(col("recency") == RECENT).alias("recent_listings"),
            count("run_time").alias("pages"),
            count("changed_at").alias("changes"),
            F.max("changed_at").alias("last_change_at"),
        )
        .select(timestamp_ntz_literal(settings.run_time).alias("run_time"), "*")
    )
