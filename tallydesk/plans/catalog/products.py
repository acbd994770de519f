"""The product catalogue and product page URLs."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import explode, lit

from tallydesk.functions.product_types import (
    BASE_TYPES,
    LISTABLE_TYPES,
    PRODUCT_KEY,
    table_name,
)
from tallydesk.functions.text import slug
from tallydesk.functions.urls import deep_product_url, provider_page_url
from tallydesk.settings import DEFAULTS, Settings
from tallydesk.sources.database import read_input_table
from tallydesk.sources.folders import get_output_dir
from tallydesk.sources.sliced_table import PartitionedTable
from tallydesk.sources.snapshots import DailySnapshotStore
from tallydesk.sources.tables import read_table

TYPE_TABLE_SCHEMA = "product_id bigint, product_name string, provider_id bigint, product_group_id bigint"


def master_list(products: DataFrame) -> DataFrame:
    """Select the product columns under the names used in reports."""
    return products.withColumnRenamed("provider_name", "provider").select(
        *PRODUCT_KEY,
        "provider_id",
        "provider",
        "product_name",
        "product_group_id",
        "product_group_name",
    )


def read_type_tables(spark: SparkSession, path_template: str) -> DataFrame:
    """Read one Parquet table per base type and union them into a catalogue of all listable types.

    A table that also backs an alias type is read once, and each of its rows is tagged with both types.

    Args:
        path_template: The table path, with a ``{table}`` placeholder for a name such as ``home_loans``.
    """

    def read_type_table(base_type: str) -> DataFrame:
        path = path_template.replace("{table}", table_name(base_type))
        return (
            spark.read.schema(TYPE_TABLE_SCHEMA)
            .parquet(path)
            .select("*", *_table_tags(base_type))
        )

    return reduce(DataFrame.unionByName, map(read_type_table, BASE_TYPES)).select(
        explode("product_types").alias("product_type"),
        "product_id",
        "source_table",
        "version_table",
        "product_name",
        "provider_id",
        "product_group_id",
    )


def _table_tags(base_type: str) -> list[Column]:
    table = table_name(base_type)
    return [
        lit(
            [
                product_type
                for product_type in LISTABLE_TYPES
                if table_name(product_type) == table
            ]
        ).alias("product_types"),
        lit(table).alias("source_table"),
        lit(table_name(base_type, versions=True)).alias("version_table"),
    ]


def publish_catalog(
    spark: SparkSession, path_template: str, output_dir: str
) -> DataFrame:
    """Write the result of `read_type_tables` as a single table under ``output_dir`` and return it."""
    catalog = PartitionedTable(spark, f"{output_dir}/catalog")
    catalog.write(read_type_tables(spark, path_template))
    return catalog.read()


def master_list_snapshots(spark: SparkSession, output_dir: str) -> DailySnapshotStore:
    """Return the store of `master_list` snapshots published under ``output_dir``."""
    return DailySnapshotStore(spark, f"{output_dir}/master_list")


def master_list_release(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish a snapshot of the current product master list. A running change stream picks it up in its next batch."""
    if settings.products_database:
        products = read_input_table(spark, settings.products_database, "products")
    else:
        products = read_table(spark, data_dir, "products")
    store = master_list_snapshots(spark, get_output_dir(spark, settings))
    store.publish(master_list(products), settings.as_of)
    return store.snapshot(settings.as_of)


def product_page_urls(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the provider page URL for each product."""
    products = master_list(read_table(spark, data_dir, "products")).withColumn(
        "provider_slug", slug("provider")
    )
    return products.select(
        *PRODUCT_KEY,
        "provider_slug",
        provider_page_url(settings.host).alias("product_page_link"),
    )


def product_deep_urls(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each product's deep link, in the legacy URL format that predates provider pages."""
    products = master_list(read_table(spark, data_dir, "products"))
    return products.select(
        *PRODUCT_KEY, deep_product_url(settings.host).alias("product_page_link")
    )
