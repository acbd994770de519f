"""Referential integrity checks for rows that the reports' joins would silently drop or fill with nulls."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallydesk.functions.product_types import PRODUCT_KEY
from tallydesk.settings import DEFAULTS, Settings
from tallydesk.sources.tables import read_table


@dataclass(frozen=True)
class ForeignKey:
    """Columns of ``table`` that reference ``target``. For the name lookup, ``kind`` filters the target rows."""

    table: str
    columns: Sequence[str]
    target: str
    target_columns: Sequence[str] = ("id",)
    kind: str | None = None

    @property
    def name(self) -> str:
        return f"{self.table}.{self.columns[-1]}"


FOREIGN_KEYS = (
    ForeignKey("cms_entities", ["cms_page_id"], "cms_pages"),
    ForeignKey("cms_authors_pages", ["cms_page_id"], "cms_pages"),
    ForeignKey("cms_entities", ["cms_component_entity_id"], "cms_components"),
    ForeignKey("cms_authors_pages", ["cms_author_id"], "cms_names", kind="author"),
    ForeignKey("cms_pages", ["updater_id"], "cms_names", kind="user"),
    ForeignKey("cms_pages", ["cms_template_id"], "cms_names", kind="template"),
    ForeignKey("link_versions", ["link_id"], "links"),
    ForeignKey("field_changes", PRODUCT_KEY, "products", PRODUCT_KEY),
    ForeignKey("links", PRODUCT_KEY, "products", PRODUCT_KEY),
)


def audit_foreign_key(tables: Mapping[str, DataFrame], key: ForeignKey) -> DataFrame:
    """Return one row of total, null and dangling counts. Pre-aggregating avoids join skew from hot or null keys."""
    target_df = (
        tables[key.target].filter(col("kind") == key.kind)
        if key.kind
        else tables[key.target]
    )
    target_keys = target_df.selectExpr(*key.target_columns, "true").toDF(
        *key.columns, "found"
    )
    is_null = " OR ".join(f"{column} IS NULL" for column in key.columns)
    is_dangling = f"NOT ({is_null}) AND found IS NULL"
    return (
        tables[key.table]
        .groupBy(*key.columns)
        .count()
        .join(target_keys, list(key.columns), "left")
        .selectExpr(
            f"'{key.name}' AS reference_name",
            "zeroifnull(sum(count)) AS total_rows",
            f"zeroifnull(sum(count) FILTER (WHERE {is_null})) AS null_rows",
            f"zeroifnull(sum(count) FILTER (WHERE {is_dangling})) AS dangling_rows",
            f"count_if({is_dangling}) AS dangling_keys",
        )
    )


def source_integrity_audit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the null and dangling references between the CMS, catalogue, change and link tables."""
    table_names = {name for key in FOREIGN_KEYS for name in (key.table, key.target)}
    tables = {name: read_table(spark, data_dir, name) for name in table_names}
    return reduce(
        DataFrame.unionByName, [audit_foreign_key(tables, key) for key in FOREIGN_KEYS]
    )
