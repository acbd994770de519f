"""The field-level change log for products."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    count,
    lit,
    repeat,
    sort_array,
    struct,
    to_date,
    transform,
)

from tallydesk.functions.dates import timestamp_ntz_literal
from tallydesk.functions.product_types import PRODUCT_KEY
from tallydesk.sources.database import (
    Database,
    after_timestamp_predicate,
    read_database_table,
)

# The page tab type and the paid link field appear in the change log but are not product data.
PAGE_TAB_TYPE = "MppTab"
PAID_LINK_FIELD = "gts"

FIELD_DAY_KEY = ["change_date", "field_name"]


def filter_product_changes(field_changes: DataFrame, state: str) -> DataFrame:
    """Return the product data changes in the given state."""
    is_product_data = (col("product_type") != PAGE_TAB_TYPE) & (
        col("field_name") != PAID_LINK_FIELD
    )
    return field_changes.filter((col("state") == state) & is_product_data)


def committed_changes(
    field_changes: DataFrame, cursor: datetime | None = None
) -> DataFrame:
    """Return the applied changes, limited to those saved strictly after ``cursor`` if one is given."""
    committed = filter_product_changes(field_changes, "updated")
    return (
        committed.filter(col("updated_at") > timestamp_ntz_literal(cursor))
        if cursor
        else committed
    )


def count_field_changes(changes: DataFrame) -> DataFrame:
    """Count changes per product, day and field. This is all a worklist needs, and it stays small for any product."""
    return changes.groupBy(
        *PRODUCT_KEY, to_date("updated_at").alias("change_date"), "field_name"
    ).agg(count("*").alias("changes"), F.max("updated_at").alias("last_change_at"))


def field_count_totals() -> list[Column]:
    """Return aggregate expressions that roll up the output of `count_field_changes`."""
    return [
        F.sum("changes").alias("changes"),
        F.max("last_change_at").alias("last_change_at"),
    ]


def changed_fields(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate change counts into ``changed_fields`` and ``last_change_at`` per key.

    ``changed_fields`` lists each field once per change, ordered by day and then name.
    ``counts`` may contain multiple rows for the same day and field.
    """

    def repeat_field_name(entry: Column) -> Column:
        repeats = repeat(
            concat(lit(", "), entry["field_name"]), (entry["changes"] - 1).cast("int")
        )
        return concat(entry["field_name"], repeats)

    sorted_entries = sort_array(collect_list(struct(*FIELD_DAY_KEY, "changes")))
    return counts.groupBy(*keys).agg(
        array_join(transform(sorted_entries, repeat_field_name), ", ").alias(
            "changed_fields"
        ),
        F.max("last_change_at").alias("last_change_at"),
    )


def select_extract_columns(changes: DataFrame) -> DataFrame:
    """Select the raw change columns used by downstream reports."""
    columns = [
        *PRODUCT_KEY,
        "field_name",
        "field_value",
        "previous_field_value",
        "scheduled_at",
        "updated_at",
    ]
    return changes.select(col("id").alias("change_id"), *columns)


def extract_changes(
    spark: SparkSession,
    database: Database,
    cursor: datetime,
    table: str = "field_changes",
) -> DataFrame:
    """Read the committed changes after ``cursor`` from the admin database over parallel connections."""
    return select_extract_columns(
        committed_changes(
            read_database_table(
                spark, database, table, after_timestamp_predicate("updated_at", cursor)
            )
        )
    )
