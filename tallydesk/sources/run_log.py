"""Append-only logs with idempotent writes, so that retries cannot duplicate rows."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallydesk.sources.sliced_table import PARQUET, FileFormat, PartitionedTable


class RunLog:
    """A table partitioned by ``run_column``, with one partition per run or micro-batch."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        run_column: str = "run_id",
        file_format: FileFormat = PARQUET,
    ):
        self.run_column = run_column
        self.table = PartitionedTable(spark, folder, [run_column], file_format)

    def append(
        self,
        run_id: str,
        df: DataFrame,
        order: Sequence[Column | str] = (),
        instead_of: Iterable[str] = (),
    ) -> None:
        """Write a run's rows, replacing those of its earlier attempts and of the runs in ``instead_of``."""
        tagged_df = df.select(lit(run_id).alias(self.run_column), "*")
        partitions_to_replace = [
            (replaced_id,) for replaced_id in (run_id, *instead_of)
        ]
        if order:
            self.table.write(tagged_df, partitions_to_replace, order, label=run_id)
        else:
            self.table.write_as_partitioned(
                tagged_df, partitions_to_replace, label=run_id
            )

    def has(self, run_id: str) -> bool:
        return self.table.has_applied(run_id)

    def last_run(self) -> str | None:
        """Return the id of the most recently appended run."""
        return self.table.last_label()

    def runs(self) -> set[str]:
        """Return the ids of the appended runs, including empty ones."""
        return {run_id for (run_id,) in self.table.locations()}

    def runs_with_rows(self) -> list[str]:
        return sorted(
            run_id for (run_id,), location in self.table.locations().items() if location
        )

    def read(self) -> DataFrame:
        """Read the whole log, with the run column first."""
        return self.table.read()

    def read_run(self, run_id: str) -> DataFrame:
        """Read one run's rows as they were passed to `append`, without the run column."""
        return self.table.read([(run_id,)]).drop(self.run_column)
