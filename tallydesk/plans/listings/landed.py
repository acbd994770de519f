"""Store the CMS bucketed by component id, so that reports can join on it without a shuffle.

Entities are by far the largest CMS table, and every listings report joins their type rows to their id rows and
components. Bucketing performs that shuffle once, at write time. A bucket cannot be split on read, so the rows of
skewed components are stored separately and use a regular join, which Spark can spread across tasks.
"""

from dataclasses import dataclass, replace
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallydesk.operators.joins import join_skewed_lookup
from tallydesk.plans.listings.cms import (
    Cms,
    component_types,
    extract_product_id_entities,
)
from tallydesk.session import run_concurrently
from tallydesk.sources.bucketed import BucketedTable
from tallydesk.sources.folders import materialize, qualified_path
from tallydesk.sources.journal import CommitLog
from tallydesk.sources.tables import SCHEMAS, read_table, table_path

SKEW_THRESHOLD_ROWS = 100_000

_COMPONENT_ID_COLUMN = "cms_component_entity_id"
_SKEW_SPLIT_COLUMN = "_apart"


@dataclass(frozen=True)
class BucketedCms(Cms):
    """A CMS whose ``components`` are co-located with ``bucketed``, the entities of non-skewed components.

    Attributes:
        crowded: The remaining entities, or None if no component is skewed.
    """

    bucketed: DataFrame
    crowded: DataFrame | None

    def visible_references(self) -> DataFrame:
        visible = self.visible_components().hint("merge")
        types = component_types(self.bucketed).join(
            visible, "component_id", "left_semi"
        )
        references = extract_product_id_entities(self.bucketed).join(
            types.hint("merge"), "component_id"
        )
        if self.crowded is None:
            return references
        return references.unionByName(
            Cms.visible_references(replace(self, entities=self.crowded))
        )


class LandedCmsStore:
    """Versioned CMS snapshots under an output directory. Readers get the latest committed version."""

    def __init__(self, spark: SparkSession, output_dir: str):
        self.spark = spark
        self.folder = qualified_path(spark, f"{output_dir}/cms")
        self._states = CommitLog(spark, f"{self.folder}/states")

    def land(
        self,
        cms: Cms,
        buckets: int | None = None,
        crowded_rows: int = SKEW_THRESHOLD_ROWS,
    ) -> None:
        """Write a full CMS snapshot and commit it as the current version.

        Args:
            buckets: Number of buckets, and so of tasks in a component join. Defaults to the session's shuffle
                partitions.
            crowded_rows: Skew threshold. Entities are stored separately if their component has more entities
                than this, or if their component id is null.
        """
        buckets = buckets or int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        state = {"version": uuid4().hex, "buckets": buckets}
        version_dir, components, entities = self._layout(state)
        keyed = cms.entities.filter(col(_COMPONENT_ID_COLUMN).isNotNull())
        skewed_keys = materialize(
            keyed.groupBy(_COMPONENT_ID_COLUMN)
            .count()
            .filter(col("count") > crowded_rows)
        )

        def join_skewed_keys(how: str) -> DataFrame:
            return join_skewed_lookup(
                keyed, skewed_keys, [_COMPONENT_ID_COLUMN], how
            ).select(*keyed.columns)

        unbucketed = join_skewed_keys("left_semi").union(
            cms.entities.filter(col(_COMPONENT_ID_COLUMN).isNull())
        )
        run_concurrently(
            self.spark,
            lambda: entities.write(join_skewed_keys("left_anti")),
            lambda: components.write(cms.components),
            lambda: unbucketed.write.parquet(
                table_path(version_dir, "cms_entities" + _SKEW_SPLIT_COLUMN)
            ),
            lambda: cms.pages.write.parquet(table_path(version_dir, "cms_pages")),
            lambda: cms.authors_pages.write.parquet(
                table_path(version_dir, "cms_authors_pages")
            ),
            lambda: cms.names.write.parquet(table_path(version_dir, "cms_names")),
        )
        self._states.append({**state, "has_crowded": not skewed_keys.isEmpty()})

    def read(self) -> BucketedCms:
        if not (state := self._states.latest()):
            raise FileNotFoundError(f"No CMS has been landed in {self.folder}")
        version_dir, components, entities = self._layout(state)
        bucketed = entities.read(self.spark)
        unbucketed = read_table(
            self.spark, version_dir, "cms_entities", _SKEW_SPLIT_COLUMN
        )
        return BucketedCms(
            pages=read_table(self.spark, version_dir, "cms_pages"),
            components=components.read(self.spark),
            entities=bucketed.unionByName(unbucketed),
            authors_pages=read_table(self.spark, version_dir, "cms_authors_pages"),
            names=read_table(self.spark, version_dir, "cms_names"),
            bucketed=bucketed,
            crowded=unbucketed if state["has_crowded"] else None,
        )

    def _layout(self, state: dict) -> tuple[str, BucketedTable, BucketedTable]:
        version_dir = f"{self.folder}/{state['version']}"

        def bucketed_table(table: str, bucket_column: str) -> BucketedTable:
            return BucketedTable(
                table_path(version_dir, table),
                SCHEMAS[table],
                bucket_column,
                state["buckets"],
            )

        return (
            version_dir,
            bucketed_table("cms_components", "id"),
            bucketed_table("cms_entities", _COMPONENT_ID_COLUMN),
        )
