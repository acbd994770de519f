"""Extract the listings' source data from the CMS database on each run."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallydesk.functions.product_types import BASE_TYPES, table_name
from tallydesk.plans.listings.cms import CMS_TABLES, ID_PROPERTIES, TYPE_PROPERTIES, Cms
from tallydesk.sources.database import Database, read_with_schema, read_input_table
from tallydesk.sources.folders import materialize

NAMED_PRODUCT_SCHEMA = "product_id bigint, product_name string, provider_name string"

# Pushdown predicates for listable rows. Numeric only, since every database compares numbers as Spark does.
_LISTABLE_PREDICATES = {
    "cms_pages": "is_published = 1",
    "cms_components": "hidden = 0",
    "cms_entities": f"cms_component_prop_id IN ({', '.join(map(str, TYPE_PROPERTIES + ID_PROPERTIES))})",
}


def fetch_cms(spark: SparkSession, database: Database) -> Cms:
    """Fetch published pages, visible components and product references. Body text is filtered out at the source.

    Tables are materialized sequentially, so each is fetched only once, even if an executor is lost later,
    and the database's connection limit is never exceeded.
    """
    filters = {table: _LISTABLE_PREDICATES.get(table, "1 = 1") for table in CMS_TABLES}
    return Cms(
        *[
            materialize(
                read_input_table(spark, database, table, condition=filters[table])
            )
            for table in filters
        ]
    )


def fetch_named_products(spark: SparkSession, database: Database) -> DataFrame:
    """Fetch and union the product table of each base type, such as ``home_loans``, adding ``product_type``."""

    def read_products(product_type: str) -> DataFrame:
        products = read_with_schema(
            spark, database, table_name(product_type), NAMED_PRODUCT_SCHEMA
        )
        return products.withColumn("product_type", lit(product_type))

    return materialize(
        reduce(DataFrame.union, map(read_products, BASE_TYPES)).coalesce(
            database.connections
        )
    )
