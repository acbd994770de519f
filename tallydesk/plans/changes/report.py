"""The incremental change report: each run logs the changes since the previous run."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, date_sub, to_date, translate

from tallydesk.functions.dates import second_text
from tallydesk.functions.product_types import PRODUCT_KEY
from tallydesk.operators.joins import join_skewed_lookup
from tallydesk.plans.catalog.monetised import LOOKBACK_DAYS, get_monetised_keys
from tallydesk.plans.catalog.products import master_list
from tallydesk.plans.changes.change_log import (
    select_extract_columns,
    changed_fields,
    committed_changes,
    count_field_changes,
)
from tallydesk.plans.changes.logs import ChangeLogs
from tallydesk.plans.changes.sources import read_changes, read_links, read_products
from tallydesk.plans.changes.worklist import (
    BY_ID,
    BY_NAME,
    TIMESTAMP_COLUMNS,
    MONETISED,
    PRODUCT_NAME_KEY,
    WORKLIST_COLUMNS,
    ReportVariant,
    details,
    filter_listed_products,
    worklist,
)
from tallydesk.plans.listings.csv_snapshot import CsvSnapshot, restore_listings
from tallydesk.plans.listings.report import ListingStore, current_listings
from tallydesk.settings import DEFAULTS, Settings
from tallydesk.sources.folders import materialize, get_output_dir
from tallydesk.sources.tables import filter_loaded_as_of, read_table

RUN_SCHEMA = """
    run_time timestamp_ntz, cursor_before timestamp_ntz, cursor_after timestamp_ntz,
    changes bigint, pages bigint, notify boolean"""


@dataclass(frozen=True)
class ChangeInputs:
    """The input DataFrames of a run. Only the monetised variant needs the two link tables."""

    field_changes: DataFrame
    products: DataFrame
    listings: DataFrame
    links: DataFrame | None = None
    link_versions: DataFrame | None = None

    def visible_at(self, as_of: datetime) -> "ChangeInputs":
        """Return a copy of the inputs that excludes changes loaded after ``as_of``."""
        return replace(
            self, field_changes=filter_loaded_as_of(self.field_changes, as_of)
        )


@dataclass(frozen=True)
class LoggedRun:
    """The rows of one run, as read back from the logs."""

    worklist: DataFrame
    details: DataFrame


def run_id(run_time: datetime) -> str:
    """Return the run id used in the logs. Ids sort chronologically and are stable across retries."""
    return run_time.strftime("%Y%m%d_%H%M%S")


def run_change_report(
    inputs: ChangeInputs,
    logs: ChangeLogs,
    settings: Settings,
    variant: ReportVariant = BY_ID,
) -> LoggedRun:
    """Log the worklist and details of the changes since the cursor, then the run's counts.

    A run is safe to retry at any point. Until its details are written, a retry recomputes it from the same
    cursor; after that, a retry only writes any missing notification or counts.
    """
    run = run_id(settings.run_time)
    cursor = logs.cursor_before(run, settings.initial_cursor)
    if not logs.details.has(run):
        if any(logged_run > run for logged_run in logs.details.runs_with_rows()):
            raise ValueError(
                f"A run after {settings.run_time} has already logged these changes"
            )
        changes, products = _load_reportable_changes(inputs, cursor, variant)
        logs.append(
            run,
            worklist(changes, products, inputs.listings, settings.run_time, variant),
            details(changes, products, settings.run_time, settings.host, variant),
        )
    if not logs.runs.has(run):
        change_count, page_count, last_change_at = logs.announce(run, settings.run_time)
        cursors = {
            "run_time": settings.run_time,
            "cursor_before": cursor,
            "cursor_after": last_change_at or cursor,
        }
        logs.runs.append(
            {
                **cursors,
                "changes": change_count,
                "pages": page_count,
                "notify": page_count > 0,
            },
            label=run,
        )
    editor_worklist = logs.worklist.read_run(run).select(*WORKLIST_COLUMNS)
    return LoggedRun(
        editor_worklist, logs.details.read_run(run).drop(*TIMESTAMP_COLUMNS)
    )


def _load_reportable_changes(
    inputs: ChangeInputs, cursor: datetime, variant: ReportVariant
) -> tuple[DataFrame, DataFrame]:
    """Return the new changes to the variant's listed products, along with those products.

    Both are materialized before anything is logged, so the two logs stay consistent if a source changes,
    a failed read leaves both untouched, and values are never cleaned for unrelated products.
    """
    products = filter_listed_products(
        master_list(inputs.products), inputs.listings, variant
    )
    if variant.monetised_only:
        products = products.join(
            get_monetised_keys(inputs.links, inputs.link_versions, cursor),
            PRODUCT_KEY,
            "left_semi",
        )
    products = materialize(products)
    changes = join_skewed_lookup(
        committed_changes(inputs.field_changes, cursor),
        products,
        PRODUCT_KEY,
        "left_semi",
    )
    return materialize(changes), products


def open_logs(
    spark: SparkSession, settings: Settings, variant: ReportVariant = BY_ID
) -> ChangeLogs:
    return ChangeLogs(spark, f"{get_output_dir(spark, settings)}/{variant.name}")


def open_change_report(
    spark: SparkSession,
    data_dir: str,
    settings: Settings,
    variant: ReportVariant = BY_ID,
    listings: DataFrame | None = None,
) -> tuple[ChangeInputs, ChangeLogs]:
    """Return the inputs and logs of a report variant.

    Changes, links and products are read from the configured databases, if any, with the cursor, link cut-off and
    product filters pushed down. Listings default to the latest published snapshot, which is created if none
    exists.
    """
    if listings is None:
        store = ListingStore(spark, get_output_dir(spark, settings))
        if not store.latest_day():
            store.publish(current_listings(spark, data_dir, settings), settings.as_of)
        listings = store.latest()
    cursor = get_current_cursor(spark, settings, variant)
    changes = read_changes(spark, data_dir, settings, cursor)
    product_keys = committed_changes(changes, cursor).select(*PRODUCT_KEY).distinct()
    links = []
    if variant.monetised_only:
        links = read_links(spark, data_dir, settings, cursor)
        product_keys = product_keys.join(
            get_monetised_keys(*links, cursor), PRODUCT_KEY, "left_semi"
        )
    products = read_products(
        spark, data_dir, settings, product_keys, monetised_at=cursor if links else None
    )
    return ChangeInputs(changes, products, listings, *links), open_logs(
        spark, settings, variant
    )


def get_current_cursor(
    spark: SparkSession, settings: Settings, variant: ReportVariant = BY_ID
) -> datetime:
    """Return the starting cursor for a run at ``settings.run_time``, based on the logs in the output directory."""
    return open_logs(spark, settings, variant).cursor_before(
        run_id(settings.run_time), settings.initial_cursor
    )


def incremental_changes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the committed changes that a report run at the given time would read, without advancing the cursor."""
    return select_extract_columns(
        committed_changes(
            read_table(spark, data_dir, "field_changes"),
            get_current_cursor(spark, settings),
        )
    )


def changed_fields_list(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each known product changed after the cursor with its changed fields, including unlisted products."""
    fields_by_product = changed_fields(
        count_field_changes(incremental_changes(spark, data_dir, settings)), PRODUCT_KEY
    )
    products = master_list(read_table(spark, data_dir, "products")).select(
        *PRODUCT_KEY, "provider", "product_name"
    )
    return products.join(fields_by_product, PRODUCT_KEY)


def _run_edition(
    spark: SparkSession, data_dir: str, settings: Settings, variant: ReportVariant
) -> LoggedRun:
    inputs, logs = open_change_report(spark, data_dir, settings, variant)
    return run_change_report(inputs, logs, settings, variant)


def change_worklist(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run the change report and return its worklist: the recent pages that list a changed product."""
    return _run_edition(spark, data_dir, settings, BY_ID).worklist


def change_details(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run the change report and return its details for editors: changed fields with previous and new values."""
    return _run_edition(spark, data_dir, settings, BY_ID).details


def name_matched_change_worklist(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run the change report, joining products to pages by name instead of id, and return its worklist."""
    return _run_edition(spark, data_dir, settings, BY_NAME).worklist


def monetised_change_worklist(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run the change report for monetised products, matched by name, and return its worklist."""
    return _run_edition(spark, data_dir, settings, MONETISED).worklist


def monetised_change_details(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run the change report for monetised products and return its details, with deep links."""
    return _run_edition(spark, data_dir, settings, MONETISED).details


def database_change_report(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run the change report against the changes and products databases and return the full details log."""
    if not (settings.changes_database and settings.products_database):
        raise ValueError("This report needs the connection settings of both databases")
    inputs, logs = open_change_report(spark, data_dir, settings)
    run_change_report(inputs, logs, settings)
    return logs.details.read().drop("run_id", *TIMESTAMP_COLUMNS)


def database_monetised_report(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run the monetised change report against the databases and return the full details log.

    Links are read from the products database unless a links database is configured. Each detail row includes
    its run's ``link_cutoff`` and the number of ``pages`` that the run listed for its product name.
    """
    if not (settings.changes_database and settings.products_database):
        raise ValueError(
            "This report needs the connection settings of the changes and products databases"
        )
    settings = replace(
        settings, links_database=settings.links_database or settings.products_database
    )
    inputs, logs = open_change_report(spark, data_dir, settings, MONETISED)
    run_change_report(inputs, logs, settings, MONETISED)

    cutoffs = logs.runs.read(RUN_SCHEMA).select(
        translate(second_text(col("run_time")), " -:", "_").alias("run_id"),
        date_sub(to_date("cursor_before"), LOOKBACK_DAYS).alias("link_cutoff"),
    )
    logged_details = logs.details.read().drop(*TIMESTAMP_COLUMNS)
    join_keys = ["run_id", *PRODUCT_NAME_KEY]
    page_counts = (
        logs.worklist.read().groupBy(*join_keys).agg(count("*").alias("pages"))
    )
    enriched = join_skewed_lookup(logged_details, page_counts, join_keys).join(
        cutoffs, "run_id", "left"
    )
    return enriched.select(*logged_details.columns, "link_cutoff", "pages").drop(
        "run_id"
    )


def change_report_incremental_runs(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    run_times: Sequence[datetime] = (),
) -> DataFrame:
    """Run the change report at each given time on the changes loaded by then, and return every run's counts.

    Defaults to a single run at ``settings.run_time``.
    """
    run_times = run_times or [settings.run_time]
    inputs, logs = open_change_report(
        spark, data_dir, replace(settings, run_time=run_times[0])
    )
    for run_time in run_times:
        run_change_report(inputs.visible_at(run_time), logs, settings.at(run_time))
    return logs.runs.read(RUN_SCHEMA)


def csv_snapshot_change_worklist(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Export the listings as the latest CSV snapshot, run the change report on it and return the worklist."""
    snapshot = CsvSnapshot.of_listings(spark, get_output_dir(spark, settings))
    snapshot.replace(current_listings(spark, data_dir, settings))
    inputs, logs = open_change_report(
        spark, data_dir, settings, listings=restore_listings(snapshot.read())
    )
    return run_change_report(inputs, logs, settings).worklist
