"""Extract page metadata and product references from the CMS tables.

Component settings are stored as one entity row per property, so a component's product type and
product ids are in separate rows. The ids are free text.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, date_add, expr, lit, to_date, when

from tallydesk.functions.dates import age_in_days
from tallydesk.functions.product_types import LISTABLE_TYPES, PRODUCT_KEY, base_type
from tallydesk.functions.text import concat_distinct_names, whole_number
from tallydesk.functions.urls import page_link
from tallydesk.operators.joins import join_skewed_lookup
from tallydesk.settings import DEFAULTS, Settings
from tallydesk.sources.tables import read_table

CMS_TABLES = (
    "cms_pages",
    "cms_components",
    "cms_entities",
    "cms_authors_pages",
    "cms_names",
)

# Property ids for product lists and editorial reviews.
TYPE_PROPERTIES = [81, 381]
ID_PROPERTIES = [83, 382]

# Page recency scores and the staleness threshold.
RECENT, STALE = 3, 1
STALE_AFTER_DAYS = 180


@dataclass(frozen=True)
class Cms:
    """Container with one DataFrame for each table in `CMS_TABLES`."""

    pages: DataFrame
    components: DataFrame
    entities: DataFrame
    authors_pages: DataFrame
    names: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str, suffix: str = "") -> "Cms":
        """Read the current tables, or an archived snapshot by table suffix. All snapshots share the names lookup."""
        *snapshot_tables, names_table = CMS_TABLES
        snapshot_dfs = [
            read_table(spark, data_dir, table, suffix) for table in snapshot_tables
        ]
        return cls(*snapshot_dfs, read_table(spark, data_dir, names_table))

    def names_of(self, kind: str, id_column: str, name_column: str) -> DataFrame:
        """Return the author, user or template name lookup, with its columns renamed for joining."""
        return (
            self.names.filter(col("kind") == kind)
            .select("id", "name")
            .toDF(id_column, name_column)
        )

    def visible_components(self) -> DataFrame:
        return self.components.filter("hidden = 0").select(
            col("id").alias("component_id")
        )

    def visible_references(self) -> DataFrame:
        """Return the product id entities of visible components, one row per entity and ``product_type``."""
        visible_types = component_types(self.entities).join(
            self.visible_components(), "component_id", "left_semi"
        )
        return join_skewed_lookup(
            extract_product_id_entities(self.entities), visible_types, ["component_id"]
        )


def with_page_freshness(pages: DataFrame, as_of: date) -> DataFrame:
    """Add each page's last update time, age, recency score and stale date, and rename ``id`` to ``page_id``.

    Best-of pages and pages that were never updated are evergreen and always score as recent.
    """
    age = age_in_days("page_updated_at", as_of)
    is_evergreen = col("page_updated_at").isNull() | col("path").rlike(
        "(?i)^/best"
    ).eqNullSafe(True)
    return pages.withColumnRenamed("id", "page_id").withColumns(
        {
            "page_last_updated": coalesce("page_updated_at", "published_at"),
            "age_days": age,
            "recency": when(is_evergreen | (age < STALE_AFTER_DAYS), RECENT).otherwise(
                STALE
            ),
            "stale_on": when(
                ~is_evergreen, date_add(to_date("page_updated_at"), STALE_AFTER_DAYS)
            ),
        }
    )


def page_authors(cms: Cms) -> DataFrame:
    """Return ``page_id`` and ``page_author`` pairs, including duplicates. Unknown authors are null."""
    authors = cms.names_of("author", "cms_author_id", "page_author")
    author_pages = cms.authors_pages.join(authors, "cms_author_id", "left")
    return author_pages.select(col("cms_page_id").alias("page_id"), "page_author")


def published_pages(cms: Cms, as_of: date, base_url: str) -> DataFrame:
    """Return published pages with ``page_link`` and the `with_page_freshness` columns."""
    published = with_page_freshness(cms.pages.filter("is_published = 1"), as_of)
    return published.withColumn("page_link", page_link("path", base_url))


def with_author_details(pages: DataFrame, cms: Cms) -> DataFrame:
    """Left join author, last updater and template names, giving one row per page and distinct ``page_author``."""
    return (
        pages.join(
            cms.names_of("user", "updater_id", "last_updater"), "updater_id", "left"
        )
        .join(
            cms.names_of("template", "cms_template_id", "template_name"),
            "cms_template_id",
            "left",
        )
        .join(page_authors(cms).distinct(), "page_id", "left")
        .fillna({"last_updater": "unknown"})
    )


def component_types(entities: DataFrame) -> DataFrame:
    """Return each component's distinct listable product types. Low cardinality keeps join fan-out small."""
    is_listable = col("cms_component_prop_id").isin(TYPE_PROPERTIES) & col(
        "published_content"
    ).isin(*LISTABLE_TYPES)
    type_entities = entities.filter(is_listable).select(
        "cms_component_entity_id", "published_content"
    )
    return type_entities.toDF("component_id", "product_type").distinct()


def extract_product_id_entities(entities: DataFrame) -> DataFrame:
    """Return entities for product id properties, with numeric content parsed into ``wanted_id``."""
    return (
        entities.filter(
            col("cms_component_prop_id").isin(ID_PROPERTIES)
            & col("published_content").isNotNull()
        )
        .select("id", "cms_page_id", "cms_component_entity_id", "published_content")
        .toDF("entity_id", "page_id", "component_id", "content")
        .withColumn("wanted_id", whole_number(col("content")))
    )


def with_product(references: DataFrame, products: DataFrame) -> DataFrame:
    """Look up product id, provider and name by ``product_type`` and ``wanted_id``, with nulls if unmatched."""
    join_keys = ["catalog_type", "wanted_id"]
    catalog = products.select(
        *PRODUCT_KEY, "product_id", "provider_name", "product_name"
    )
    keyed_refs = references.withColumn("catalog_type", base_type("product_type"))
    return keyed_refs.join(
        catalog.toDF(*join_keys, "product_id", "provider", "product_name"),
        join_keys,
        "left",
    )


def resolve_references(cms: Cms, products: DataFrame) -> DataFrame:
    """Return one row per product id entity and product type, with its resolution status and visibility."""
    published = cms.pages.filter("is_published = 1").selectExpr(
        "id AS page_id", "true AS is_published"
    )
    visible_components = cms.visible_components().withColumn("is_shown", lit(True))
    components = component_types(cms.entities).join(
        visible_components, "component_id", "full"
    )
    references = join_skewed_lookup(
        extract_product_id_entities(cms.entities), components, ["component_id"], "left"
    )
    status = (
        when(col("product_type").isNull(), "no_type")
        .when(col("wanted_id").isNull(), "not_a_number")
        .when(col("product_id").isNull(), "unknown_product")
        .otherwise("ok")
    )
    return (
        with_product(references, products)
        .join(published, "page_id", "left")
        .withColumns(
            {"status": status, "visible": expr("(is_published AND is_shown) IS TRUE")}
        )
        .select(
            "entity_id",
            "product_type",
            "page_id",
            "component_id",
            "content",
            "status",
            "product_id",
            "visible",
        )
    )


def build_page_directory(cms: Cms, as_of: date, base_url: str) -> DataFrame:
    """Return one row per page, published or not, with its link, freshness and concatenated author names."""
    authors = (
        page_authors(cms)
        .groupBy("page_id")
        .agg(concat_distinct_names("page_author", ",").alias("authors"))
    )
    return (
        with_page_freshness(cms.pages, as_of)
        .join(authors, "page_id", "left")
        .withColumn("page_link", page_link("path", base_url))
        .select(
            "page_id",
            "page_link",
            "page_last_updated",
            "age_days",
            "recency",
            "stale_on",
            "authors",
        )
    )


def component_product_references(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Resolve every product id entered in the CMS, so editors can fix invalid references."""
    return resolve_references(
        Cms.read(spark, data_dir), read_table(spark, data_dir, "products")
    )


def page_directory(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List all CMS pages, published or not, with their authors and freshness."""
    return build_page_directory(
        Cms.read(spark, data_dir), settings.as_of, settings.base_url
    )
