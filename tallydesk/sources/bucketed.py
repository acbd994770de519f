"""Parquet tables bucketed by a key, so that joins and aggregations on that key need no shuffle.

Spark keeps bucketing metadata only in its catalog. A table is registered there just long enough to write or to plan
a read, so any session can use it, with or without a metastore, and no catalog entry is left behind.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class BucketedTable:
    """A directory with one sorted file per bucket. Two tables are co-partitioned if their bucket counts match."""

    folder: str
    schema: str
    key: str
    buckets: int

    def write(self, df: DataFrame) -> None:
        """Write ``df`` to the table's directory, which must be new."""
        writer = (
            df.repartition(self.buckets, self.key)
            .write.bucketBy(self.buckets, self.key)
            .sortBy(self.key)
        )
        with _temp_table_name(df.sparkSession) as table_name:
            writer.saveAsTable(table_name, "parquet", path=self.folder)

    def read(self, spark: SparkSession) -> DataFrame:
        bucket_spec = f"CLUSTERED BY ({self.key}) SORTED BY ({self.key}) INTO {self.buckets} BUCKETS"
        location = self.folder.replace("\\", "\\\\").replace("'", "\\'")
        with _temp_table_name(spark) as table_name:
            spark.sql(
                f"CREATE TABLE {table_name} ({self.schema}) USING parquet {bucket_spec} LOCATION '{location}'"
            )
            return spark.table(table_name)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for an external table and drop the table on exit, which leaves its files intact."""
    table_name = f"tallydesk_{uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
