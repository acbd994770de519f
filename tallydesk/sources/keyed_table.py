"""Stored tables that are upserted by key rather than by day."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallydesk.sources.sliced_table import PartitionedTable

COMPACTION_INTERVAL = 16


class MergeOnReadTable:
    """A table that appends each load as a delta and resolves the current row per key at read time.

    A load therefore writes about as many rows as it contains. Every 16th also compacts the last 16 into one, every
    256th the last 256, and so on. This tiered compaction keeps the partition count and write amplification low.

    Args:
        resolve: Reduces rows to one per key. Applying it to subsets before their union must not change the result.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        resolve: Callable[[DataFrame], DataFrame],
        fold_every: int = COMPACTION_INTERVAL,
    ):
        self.table = PartitionedTable(spark, folder, ["last_load"])
        self._resolve = resolve
        self._fold_every = fold_every

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally filtered by a semi join on all columns of ``keys``."""
        df = self.table.read().drop("last_load")
        return self._resolve(
            df if keys is None else df.join(keys, keys.columns, "left_semi")
        )

    def upsert(self, delta: DataFrame, label: str = "") -> None:
        """Upsert a batch of rows. Passing a ``label`` makes the write idempotent."""
        if label and self.table.has_applied(label):
            return
        load_number, span = self.table.write_count() + 1, 1
        while load_number % (span * self._fold_every) == 0:
            span *= self._fold_every
        partitions_to_compact = (
            [
                (load,)
                for (load,) in self.table.locations()
                if int(load) > load_number - span
            ]
            if span > 1
            else []
        )
        df = (
            delta.unionByName(self.table.read(partitions_to_compact).drop("last_load"))
            if partitions_to_compact
            else delta
        )
        self.table.write_as_partitioned(
            self._resolve(df).withColumn("last_load", lit(load_number)),
            partitions_to_compact,
            label,
        )
