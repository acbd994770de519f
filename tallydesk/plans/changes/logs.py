"""The change report's logs, which are also the only persisted state for its cursor."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    date_sub,
    struct,
    to_date,
    zeroifnull,
)

from tallydesk.functions.dates import timestamp_ntz_literal, parse_second_text
from tallydesk.plans.catalog.monetised import LOOKBACK_DAYS
from tallydesk.plans.changes.worklist import PRODUCT_NAME_KEY
from tallydesk.sources.csv_files import CSV
from tallydesk.sources.journal import CommitLog
from tallydesk.sources.run_log import RunLog

NOTIFICATION_SCHEMA = "changes bigint, pages bigint, run_time timestamp_ntz"


class ChangeLogs:
    """The logs of one report variant.

    Attributes:
        worklist: The pages to edit, per run.
        details: The underlying changes, per run.
        notifications: The change and page counts to send, for every run that found pages.
        runs: The cursors and counts of every completed run.
        retractions: The details of cancelled changes, per reconciliation.
    """

    def __init__(self, spark: SparkSession, log_dir: str):
        self.worklist = RunLog(spark, f"{log_dir}/worklist")
        self.details = RunLog(spark, f"{log_dir}/details")
        self.notifications = CommitLog(spark, f"{log_dir}/notifications")
        self.runs = CommitLog(spark, f"{log_dir}/runs")
        self.retractions = RunLog(spark, f"{log_dir}/retractions")

    def cursor_before(self, run: str, initial_cursor: datetime) -> datetime:
        """Return the latest change timestamp logged by earlier runs, or ``initial_cursor`` if there is none.

        The run's own rows are ignored, so a retry starts from the same cursor. Change timestamps strictly
        increase between runs, so only the latest non-empty run has to be read.
        """
        prior_runs = [
            logged_run
            for logged_run in self.details.runs_with_rows()
            if logged_run < run
        ]
        return (
            self.details.read_run(prior_runs[-1]).agg(F.max("changed_at")).first()[0]
            if prior_runs
            else initial_cursor
        )

    def append(self, run: str, worklist: DataFrame, details: DataFrame) -> None:
        """Log a run. Details advance the cursor, so they must be written after the worklist.

        A run that failed before writing its details did not advance the cursor, so this run reprocesses its
        changes and replaces its worklist.
        """
        worklist_order = [
            asc_nulls_last(name) for name in (*PRODUCT_NAME_KEY, "page_link")
        ]
        detail_order = [
            asc_nulls_last(name)
            for name in ("updated_at", *PRODUCT_NAME_KEY, "changes", "changed_at")
        ]
        last_run = self.worklist.last_run()
        incomplete_runs = (
            [last_run] if last_run and not self.details.has(last_run) else []
        )
        self.worklist.append(run, worklist, worklist_order, instead_of=incomplete_runs)
        self.details.append(run, details, detail_order)

    def announce(
        self, run: str, run_time: datetime
    ) -> tuple[int, int, datetime | None]:
        """Log a notification once if the run found pages. Return its change count, page count and last change time."""
        run_rows = self.details.read_run(run).unionByName(
            self.worklist.read_run(run), allowMissingColumns=True
        )
        stats = run_rows.agg(
            count("changed_at"), count("run_time"), F.max("changed_at")
        )
        change_count, page_count, last_change_at = stats.first()
        if page_count and not self.notifications.has(run):
            self.notifications.append(
                {"changes": change_count, "pages": page_count, "run_time": run_time},
                label=run,
            )
        return change_count, page_count, last_change_at


def read_text_log(
    spark: SparkSession, path: str, schema: str = "id bigint, added_to_admin string"
) -> DataFrame:
    """Read a details log exported as CSV, parsing ``changed_at`` from ``added_to_admin``.

    A malformed timestamp fails the read, because skipping it could move the cursor back.
    """
    log = spark.read.csv(path, schema, **CSV.read_options)
    return log.withColumn("changed_at", parse_second_text(col("added_to_admin")))


def recover_cursor(log: DataFrame, initial_cursor: datetime) -> DataFrame:
    """Return one row with the log's row count, cursor, row count at the cursor and paid-link cut-off."""
    cursor = coalesce("last.changed_at", timestamp_ntz_literal(initial_cursor))
    return (
        log.groupBy("changed_at")
        .agg(count("*").alias("lines"))
        .agg(
            zeroifnull(F.sum("lines")).alias("log_rows"),
            F.max(struct("changed_at", "lines")).alias("last"),
        )
        .select(
            "log_rows",
            cursor.alias("cursor_time"),
            zeroifnull("last.lines").alias("rows_at_cursor"),
            date_sub(to_date(cursor), LOOKBACK_DAYS).alias("link_cutoff"),
        )
    )
