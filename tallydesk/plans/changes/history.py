"""Current values and value history of product fields."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, struct

from tallydesk.functions.product_types import PRODUCT_KEY
from tallydesk.functions.text import clean_serialized
from tallydesk.operators.merging import latest_rows
from tallydesk.operators.ordering import (
    sort_into_blocks,
    with_following_aggregates,
    with_preceding_aggregates,
    running_min,
    previous_value,
)
from tallydesk.plans.changes.change_log import committed_changes
from tallydesk.plans.changes.worklist import clean_changes
from tallydesk.settings import DEFAULTS, Settings
from tallydesk.sources.folders import materialize
from tallydesk.sources.keyed_table import MergeOnReadTable
from tallydesk.sources.tables import read_table

FIELD_KEY = [*PRODUCT_KEY, "field_name"]
CHANGE_ORDER = ["updated_at", "change_id"]


def _select_field_values(field_changes: DataFrame) -> DataFrame:
    changes = (
        committed_changes(field_changes)
        .filter("product_id IS NOT NULL")
        .withColumnRenamed("id", "change_id")
    )
    return changes.select(
        *FIELD_KEY, "field_value", "previous_field_value", *CHANGE_ORDER
    )


def current_fields_table(spark: SparkSession, base_dir: str) -> MergeOnReadTable:
    """Open the table holding each product field's ``current_value`` and the change that set it."""
    deduplicate = partial(latest_rows, keys=FIELD_KEY, order=CHANGE_ORDER)
    return MergeOnReadTable(spark, f"{base_dir}/current_product_fields", deduplicate)


def merge_current_fields(table: MergeOnReadTable, field_changes: DataFrame) -> None:
    """Upsert a batch, keeping the latest change per field even if batches are replayed or arrive out of order."""
    latest = latest_rows(
        _select_field_values(field_changes).drop("previous_field_value"),
        FIELD_KEY,
        CHANGE_ORDER,
    )
    delta = latest.select(
        *FIELD_KEY,
        clean_serialized("field_value").alias("current_value"),
        *CHANGE_ORDER,
    )
    table.upsert(delta)


def build_value_history(field_changes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per interval in which a field's value was unchanged.

    ``chain_break`` flags a change whose ``previous_field_value`` differs from the preceding value in the log.
    """
    changes = sort_into_blocks(
        _select_field_values(field_changes), FIELD_KEY, CHANGE_ORDER
    )
    is_chain_break = expr(
        "before IS NOT NULL AND before.field_value IS DISTINCT FROM previous_field_value"
    )
    # Wrap the value in a struct to distinguish a previous null value from no previous row.
    interval_starts = (
        with_preceding_aggregates(
            changes, FIELD_KEY, before=previous_value(struct("field_value"))
        )
        .filter("before IS NULL OR before.field_value IS DISTINCT FROM field_value")
        .withColumn("chain_break", is_chain_break)
        .drop("before", "previous_field_value")
    )
    return with_following_aggregates(
        materialize(interval_starts), FIELD_KEY, valid_to=running_min(col("updated_at"))
    ).select(
        "change_id",
        *FIELD_KEY,
        clean_serialized("field_value").alias("value"),
        col("updated_at").alias("valid_from"),
        "valid_to",
        "chain_break",
    )


def product_field_history(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each product field's values with their validity intervals, flagging inconsistencies in the log."""
    return build_value_history(read_table(spark, data_dir, "field_changes"))


def clean_serialized_values(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the cleaned new and previous values of every logged change, regardless of its state."""
    changes = clean_changes(read_table(spark, data_dir, "field_changes"))
    return changes.select("change_id", "new_value", "previous_value")
