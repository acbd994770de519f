"""CSV snapshot of the listings, consumed by a change report that runs separately.

The format follows a common DataFrame export convention: a header, an unnamed leading index column,
and 0 for every missing value.
"""

from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    nullif,
    when,
)

from tallydesk.functions.dates import parse_second_text, second_text
from tallydesk.plans.listings.report import LISTING_COLUMNS
from tallydesk.sources.csv_files import QUOTED_CSV
from tallydesk.sources.folders import path_exists, rename_path

# DataFrame tools write ids as floats (8.0) if the column had nulls, so read them as decimal rather than bigint.
SNAPSHOT_SCHEMA = """
    `` bigint, product_id decimal(19, 0), provider string, product_name string, page_last_updated string, recency int,
    page_link string, page_author string, last_updater string, template_name string, product_type string"""


class CsvSnapshot:
    """The latest CSV snapshot, stored as plain files at a stable path for external tools.

    Attributes:
        path: The snapshot directory. Older snapshots remain in sibling directories for a retention policy to expire.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.path = f"{folder}/latest"
        self._outgoing = f"{folder}/outgoing"

    @classmethod
    def of_listings(cls, spark: SparkSession, output_dir: str) -> "CsvSnapshot":
        """Return the snapshot exported by the listings job."""
        return cls(spark, f"{output_dir}/listings_csv")

    def exists(self) -> bool:
        return self._current() is not None

    def replace(self, listings: DataFrame) -> None:
        """Write a complete snapshot to a staging directory, then rename it into place.

        The previous snapshot moves to a fixed backup path, which `read` falls back to if the job is killed mid-swap.
        Index values are unique but not consecutive.
        """
        staging_path = f"{self.folder}/draft-{uuid4().hex}"
        export_df = fill_nulls_for_export(listings).select(
            monotonically_increasing_id().alias(""), *LISTING_COLUMNS
        )
        self._settle()
        export_df.write.csv(staging_path, **QUOTED_CSV.write_options)
        try:
            if self.exists():
                rename_path(self.spark, self.path, self._outgoing)
            rename_path(self.spark, staging_path, self.path)
        finally:
            self._settle()

    def read(self) -> DataFrame:
        if (current_path := self._current()) is None:
            raise FileNotFoundError(f"There is no CSV snapshot at {self.path}")
        return read_snapshot_files(self.spark, current_path)

    def _current(self) -> str | None:
        return next(
            (
                path
                for path in (self.path, self._outgoing)
                if path_exists(self.spark, path)
            ),
            None,
        )

    def _settle(self) -> None:
        """Archive the backup snapshot if the swap completed; otherwise restore it."""
        if path_exists(self.spark, self._outgoing):
            archive_path = f"{self.folder}/earlier-{uuid4().hex}"
            rename_path(
                self.spark,
                self._outgoing,
                archive_path if path_exists(self.spark, self.path) else self.path,
            )


def read_snapshot_files(spark: SparkSession, path: str) -> DataFrame:
    """Read snapshot-format CSV from any producer and drop the index. Malformed records raise an error."""
    df = spark.read.csv(path, SNAPSHOT_SCHEMA, **QUOTED_CSV.read_options)
    return df.withColumn("product_id", col("product_id").cast("bigint")).select(
        *LISTING_COLUMNS
    )


def fill_nulls_for_export(listings: DataFrame) -> DataFrame:
    """Format timestamps as strings and fill nulls with 0 in both numeric and string columns."""
    return (
        listings.withColumn("page_last_updated", second_text(col("page_last_updated")))
        .fillna(0)
        .fillna("0")
    )


def restore_listings(snapshot: DataFrame) -> DataFrame:
    """Reverse `fill_nulls_for_export` so the change report can run on a snapshot.

    The format cannot distinguish the string ``0`` from null. An id of 0 is kept if its product has a provider or name.
    """

    def zero_to_null(name: str) -> Column:
        return nullif(col(name), lit("0"))

    has_product = (col("product_id") != 0) | coalesce(
        zero_to_null("provider"), zero_to_null("product_name")
    ).isNotNull()
    last_updated = zero_to_null("page_last_updated")
    return snapshot.withColumns(
        {
            **{
                name: zero_to_null(name)
                for name, dtype in snapshot.dtypes
                if dtype == "string"
            },
            "product_id": when(has_product, col("product_id")),
            "page_last_updated": when(
                last_updated.isNotNull(), parse_second_text(last_updated)
            ),
        }
    )
