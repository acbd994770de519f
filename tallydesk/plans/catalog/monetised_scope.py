"""Products in scope for the next run of the monetised change report."""

from pyspark.sql import DataFrame, SparkSession

from tallydesk.functions.product_types import PRODUCT_KEY
from tallydesk.plans.catalog.monetised import collect_ids_by_type, get_monetised_keys
from tallydesk.plans.catalog.products import master_list
from tallydesk.plans.changes.report import get_current_cursor
from tallydesk.plans.changes.sources import read_links, read_products
from tallydesk.plans.changes.worklist import MONETISED
from tallydesk.settings import DEFAULTS, Settings


def union_monetised_products(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the monetised product keys from current links and link history, including any missing from the catalogue."""
    cursor = get_current_cursor(spark, settings, MONETISED)
    return get_monetised_keys(*read_links(spark, data_dir, settings, cursor), cursor)


def monetised_products(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the catalogue entries of currently or recently monetised products."""
    keys = union_monetised_products(spark, data_dir, settings)
    products = read_products(
        spark,
        data_dir,
        settings,
        keys,
        monetised_at=get_current_cursor(spark, settings, MONETISED),
    )
    return master_list(products).join(keys, PRODUCT_KEY)


def monetised_ids_by_type(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return a sorted array of monetised ids per product type, for tools that query the per-type tables."""
    return collect_ids_by_type(union_monetised_products(spark, data_dir, settings))
