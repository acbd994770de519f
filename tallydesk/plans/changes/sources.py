"""Readers for the change report's changes, paid links and products, from input tables or live databases.

Filters are pushed down to the database where possible. Its string comparisons may be less strict than Spark's,
so the report reapplies every filter to the returned rows.
"""

from datetime import datetime, time

from pyspark.sql import DataFrame, SparkSession

from tallydesk.functions.product_types import LISTABLE_TYPES, PRODUCT_KEY
from tallydesk.plans.catalog.monetised import link_cutoff
from tallydesk.settings import Settings
from tallydesk.sources.database import after_timestamp_predicate, read_input_table
from tallydesk.sources.folders import materialize
from tallydesk.sources.key_ranges import covering_ranges, in_ranges
from tallydesk.sources.tables import read_table


def read_changes(
    spark: SparkSession, data_dir: str, settings: Settings, cursor: datetime
) -> DataFrame:
    """Read a superset of the changes after ``cursor``. Database reads are materialized, as the source may change."""
    if not settings.changes_database:
        return read_table(spark, data_dir, "field_changes")
    is_new = after_timestamp_predicate("updated_at", cursor)
    return materialize(
        read_input_table(
            spark, settings.changes_database, "field_changes", condition=is_new
        )
    )


def read_links(
    spark: SparkSession, data_dir: str, settings: Settings, cursor: datetime
) -> list[DataFrame]:
    """Read a superset of the links and link versions that mark a product as monetised for a run from ``cursor``."""
    if not settings.links_database:
        return [
            read_table(spark, data_dir, table)
            for table in _monetised_link_predicates(cursor)
        ]
    return [
        materialize(
            read_input_table(spark, settings.links_database, table, condition=condition)
        )
        for table, condition in _monetised_link_predicates(cursor).items()
    ]


def read_products(
    spark: SparkSession,
    data_dir: str,
    settings: Settings,
    keys: DataFrame,
    monetised_at: datetime | None = None,
) -> DataFrame:
    """Read a superset of the products matching ``keys``. Database reads push down a bounded number of key ranges.

    Args:
        monetised_at: The cursor at which all the keys are monetised, if applicable. If the links are in the same
            database, it then returns only monetised products, regardless of the number of keys.
    """
    if not settings.products_database:
        return read_table(spark, data_dir, "products")
    condition = in_ranges(
        *PRODUCT_KEY, covering_ranges(keys.select(*PRODUCT_KEY), LISTABLE_TYPES)
    )
    if monetised_at and settings.links_database == settings.products_database:
        condition += f" AND ({_paid_link_exists_sql(monetised_at)})"
    return read_input_table(
        spark, settings.products_database, "products", condition=condition
    )


def _monetised_link_predicates(cursor: datetime) -> dict[str, str]:
    is_recent = after_timestamp_predicate(
        "created_at", datetime.combine(link_cutoff(cursor), time.min)
    )
    return {"links": "active = 1", "link_versions": f"active = 1 AND {is_recent}"}


def _paid_link_exists_sql(cursor: datetime) -> str:
    join_condition = " AND ".join(
        f"paid.{column} = products.{column}" for column in PRODUCT_KEY
    )
    return " OR ".join(
        f"EXISTS (SELECT 1 FROM {table} paid WHERE {join_condition} AND {condition})"
        for table, condition in _monetised_link_predicates(cursor).items()
    )
