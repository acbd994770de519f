"""Export flattened quote records and quarantine the responses that cannot be flattened."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tallydesk.functions.dates import timestamp_ntz_literal, run_stamp, to_naive_utc
from tallydesk.functions.json_values import json_text
from tallydesk.plans.quotes.responses import (
    QUOTES,
    RAW_TEXT,
    RECORD_COLUMNS,
    UNUSABLE_STATUSES,
    ResponseShape,
    classify_responses,
    read_responses,
    record_count,
    records,
)
from tallydesk.settings import DEFAULTS, Settings
from tallydesk.sources.csv_files import CSV
from tallydesk.sources.folders import cached, materialize, get_output_dir
from tallydesk.sources.run_log import RunLog
from tallydesk.sources.sliced_table import PARQUET, FileFormat, PartitionedTable

# The columns of the CSV export.
QUOTE_LEAVES = [
    "plan",
    "price.cents",
    "price.currency",
    "cover.medical",
    "cover.baggage.limit",
    "cover.baggage.insured",
    "extras",
    "discount.code",
    "discount.percent",
]
QUARANTINE_COLUMNS = ["response_id", "status", RAW_TEXT]


class QuoteExports:
    """Flattened ``records`` and a ``quarantine`` of unusable responses, both partitioned by run.

    A run overwrites only its own partition, so earlier exports are preserved and retries are idempotent.
    """

    def __init__(
        self, spark: SparkSession, export_dir: str, file_format: FileFormat = PARQUET
    ):
        self.records = RunLog(spark, f"{export_dir}/records", "run_stamp", file_format)
        self.quarantine = RunLog(spark, f"{export_dir}/quarantine", "run_stamp")

    def add_priced_records(self, run_id: str, responses: DataFrame) -> None:
        """Export the plan and price of each record, for all response shapes."""
        self._add(run_id, classify_responses(responses), None, RECORD_COLUMNS)

    def add_quote_leaves(self, run_id: str, responses: DataFrame) -> None:
        """Export every leaf field of the quotes-shaped records as a string column named by its dotted path."""
        leaf_columns = [
            json_text(col(f"fields.{field_path}")).alias(field_path)
            for field_path in QUOTE_LEAVES
        ]
        self._add(
            run_id,
            classify_responses(responses, exact_numbers=True),
            QUOTES,
            ["response_id", "position", *leaf_columns],
        )

    def _add(
        self,
        run_id: str,
        classified: DataFrame,
        shape: ResponseShape | None,
        columns: Sequence[Column | str],
    ) -> None:
        """Write both outputs from a single parse, caching only the flattened rows and unusable response bodies."""
        records_df = records(
            _with_unusable_text(classified), shape, keep=_is_unusable()
        )
        with cached(records_df.select(*columns, "status", RAW_TEXT)) as flattened:
            self.quarantine.append(
                run_id, flattened.filter(_is_unusable()).select(*QUARANTINE_COLUMNS)
            )
            self.records.append(
                run_id, flattened.filter(~_is_unusable()).drop("status", RAW_TEXT)
            )


def _is_unusable() -> Column:
    return col("status").isin(UNUSABLE_STATUSES)


def _with_unusable_text(classified: DataFrame) -> DataFrame:
    return classified.withColumn(RAW_TEXT, when(_is_unusable(), col(RAW_TEXT)))


def validate_responses(responses: DataFrame, quarantine: PartitionedTable) -> DataFrame:
    """Return the status and record count of every response, and overwrite the quarantine with the unusable ones."""
    results = materialize(
        _with_unusable_text(classify_responses(responses)).select(
            "response_id",
            "insurer",
            "status",
            record_count().alias("records"),
            RAW_TEXT,
        )
    )
    quarantine.write(results.filter(_is_unusable()).select(*QUARANTINE_COLUMNS))
    return results.drop(RAW_TEXT)


def quote_response_validation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Classify every response and count its offers; quarantine unusable responses for inspection."""
    quarantine = PartitionedTable(
        spark, f"{get_output_dir(spark, settings)}/unusable_responses"
    )
    return validate_responses(read_responses(spark, data_dir), quarantine)


def flatten_quote_responses(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write one row per offer across all insurer formats, and quarantine unusable responses."""
    exports = QuoteExports(spark, f"{get_output_dir(spark, settings)}/quote_records")
    run_id = run_stamp(settings.run_time, settings.time_zone)
    exports.add_priced_records(run_id, read_responses(spark, data_dir))
    return exports.records.read_run(run_id)


def quotes_csv_export(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    instants: Sequence[datetime] = (),
) -> DataFrame:
    """Write a separate CSV export of the quotes as of each timestamp, for spreadsheets; return all exports.

    ``instants`` defaults to the run time only.
    """
    exports = QuoteExports(spark, f"{get_output_dir(spark, settings)}/quotes_csv", CSV)
    responses = read_responses(spark, data_dir)
    for cutoff in instants or [settings.run_time]:
        snapshot = responses.filter(
            col("created_at")
            <= timestamp_ntz_literal(to_naive_utc(cutoff, settings.time_zone))
        )
        exports.add_quote_leaves(run_stamp(cutoff, settings.time_zone), snapshot)
    exported = exports.records.read()
    return exported.toDF(*[name.replace(".", "_") for name in exported.columns])
