"""Partitioned report tables with atomic partition overwrites (e.g. by month, day or run).

Spark's built-in overwrite modes delete before writing, and skip a partition when its new data
is empty. Here, each write is a regular partitioned write to a new ``version=`` directory,
followed by a single commit that maps each partition to its new location. A job that fails
midway therefore has no effect, empty partitions need no special handling, and files are never
overwritten or deleted.

Each commit lists the partitions it wrote. Every second commit also includes the previous commit's
entries, every fourth the previous three, and so on, so the state after n writes spans log2(n) commits.
"""

from collections import ChainMap
from collections.abc import Callable, Container, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallydesk.sources.folders import find_paths
from tallydesk.sources.journal import CommitLog

# The values of a table's partition columns, as strings.
PartitionKey = tuple[str, ...]

# Each partition is a directory, so partition columns must have low cardinality: days, months, reports or runs.
MAX_SLICES = 100_000


@dataclass(frozen=True)
class FileFormat:
    """A Spark data source format and the read and write options needed for a lossless round trip."""

    name: str
    write_options: Mapping[str, str] = field(default_factory=dict)
    read_options: Mapping[str, str] = field(default_factory=dict)


PARQUET = FileFormat("parquet")


def collect_partition_keys(
    df: DataFrame, slice_by: Sequence[str]
) -> list[PartitionKey]:
    """Return the sorted, distinct partition keys in ``df``. Raise `ValueError` if there are more than `MAX_SLICES`."""
    key_rows = df.select(*slice_by).distinct().take(MAX_SLICES + 1)
    if len(key_rows) > MAX_SLICES:
        raise ValueError(
            f"More than {MAX_SLICES} values of {', '.join(slice_by)}: too many to slice by"
        )
    return sorted(tuple(map(str, row)) for row in key_rows)


def _parse_partition_value(folder_name: str) -> str:
    """Parse the value from a ``column=value`` directory name, mapping Hive's default partition to an empty string."""
    value = folder_name.partition("=")[2]
    return "" if value == "__HIVE_DEFAULT_PARTITION__" else unquote(value)


@dataclass(frozen=True)
class _Commit:
    number: int
    schema: StructType
    slices: dict[PartitionKey, str | None]


def _merge_partition_maps(
    commits_newest_first: Iterable[_Commit],
) -> Mapping[PartitionKey, str | None]:
    return ChainMap(*[commit.slices for commit in commits_newest_first])


def _clear_lowest_bit(number: int) -> int:
    """Clear the lowest set bit, giving the latest earlier commit that commit ``number`` does not include."""
    return number & (number - 1)


class PartitionedTable:
    """A table partitioned by the ``slice_by`` columns. An unpartitioned table holds a single snapshot.

    Partition values must not be null. Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        slice_by: Sequence[str] = (),
        file_format: FileFormat = PARQUET,
    ):
        self.spark = spark
        self.folder = folder
        self.slice_by = list(slice_by)
        self.file_format = file_format
        self._journal = CommitLog(spark, f"{folder}/journal")
        self._records: dict[int, _Commit] = {}

    def exists(self) -> bool:
        return self.write_count() > 0

    def write_count(self) -> int:
        return self._journal.count()

    def last_label(self) -> str | None:
        return self._journal.latest_label()

    def has_applied(self, label: str) -> bool:
        """Return whether a write with this label has been committed."""
        return self._journal.has(label)

    def locations(self) -> dict[PartitionKey, str | None]:
        """Map each committed partition to its directory, or to None if it is empty."""
        return {
            key: path and f"{self.folder}/data/{path}"
            for key, path in _merge_partition_maps(self._current_records()).items()
        }

    def read(self, slices: Iterable[PartitionKey] | None = None) -> DataFrame:
        """Read the current snapshot, or only the given partitions. Later writes do not affect the result."""
        commits = self._current_records()
        if not commits:
            raise FileNotFoundError(f"Nothing has been written to {self.folder}")
        locations = _merge_partition_maps(commits)
        non_empty_keys = [
            key
            for key in (locations if slices is None else slices)
            if locations.get(key)
        ]
        paths = [f"{self.folder}/data/{locations[key]}" for key in non_empty_keys]
        schema = commits[0].schema
        options = (
            {"basePath": f"{self.folder}/data", **self.file_format.read_options}
            if paths
            else {}
        )
        df = self.spark.read.load(paths, self.file_format.name, schema, **options)
        if any("" in key for key in non_empty_keys):
            df = df.fillna("", self.slice_by)
        return df.select(*[f"`{name.replace('`', '``')}`" for name in schema.names])

    def write(
        self,
        df: DataFrame,
        replacing: Iterable[PartitionKey] = (),
        order: Sequence[Column | str] = (),
        label: str = "",
    ) -> None:
        """Overwrite the partitions present in ``df``, leaving the others unchanged.

        Large partitions are split across multiple tasks and files.

        Args:
            replacing: Partitions to overwrite even if ``df`` has no rows for them.
            order: Sort order within each partition, preserved across its files in filename order.
            label: An identifier for this write that can be checked with `has_applied`.
        """
        if order:
            df = df.orderBy(*self.slice_by, *order)
        elif self.slice_by:
            df = df.hint("rebalance", *self.slice_by)
        self.write_as_partitioned(df, replacing, label)

    def write_as_partitioned(
        self, df: DataFrame, replacing: Iterable[PartitionKey] = (), label: str = ""
    ) -> None:
        """Like `write`, but keep the DataFrame's existing partitioning to avoid a shuffle."""
        version = f"version=v{uuid4().hex}"
        version_dir = f"{self.folder}/data/{version}"
        df.write.partitionBy(self.slice_by).save(
            version_dir, self.file_format.name, **self.file_format.write_options
        )

        partition_paths = dict.fromkeys(replacing)
        for path in find_paths(self.spark, version_dir + "/*=*" * len(self.slice_by)):
            relative_path = path[path.index(version) :]
            partition_paths[
                tuple(map(_parse_partition_value, relative_path.split("/")[1:]))
            ] = relative_path
        self._commit(df.schema, partition_paths, label)

    def empty(self, slices: Sequence[PartitionKey]) -> None:
        """Truncate the given partitions."""
        if slices:
            self._commit(self._current_records()[0].schema, dict.fromkeys(slices))

    def merge(
        self,
        updates_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        label: str = "",
        affected_partitions: Sequence[PartitionKey] | None = None,
    ) -> None:
        """Overwrite the partitions affected by ``updates_df`` with ``merge_fn(existing_df, updates_df)``.

        Args:
            updates_df: New rows. They are scanned twice, the first time only to collect partition keys.
            label: Idempotency key. The merge is skipped if this label has already been committed.
            affected_partitions: All partition keys in ``updates_df``, if known. Avoids the first scan.
        """
        if label and self.has_applied(label):
            return
        if self.exists():
            existing_df = self.read(
                collect_partition_keys(updates_df, self.slice_by)
                if affected_partitions is None
                else affected_partitions
            )
        else:
            existing_df = updates_df.limit(0)
        self.write(merge_fn(existing_df, updates_df), label=label)

    def superseded_folders(self) -> list[str]:
        """List unreferenced version directories, which a retention policy can delete while no job is running."""
        active_versions = {
            path.partition("/")[0]
            for path in _merge_partition_maps(self._current_records()).values()
            if path
        }
        version_dirs = find_paths(self.spark, f"{self.folder}/data/version=*")
        return [
            path
            for path in version_dirs
            if path.rpartition("/")[2] not in active_versions
        ]

    def _commit(
        self,
        schema: StructType,
        updated_paths: Mapping[PartitionKey, str | None],
        label: str = "",
    ) -> None:
        base_number = _clear_lowest_bit(self.write_count() + 1)
        compacted_paths = _merge_partition_maps(
            commit for commit in self._current_records() if commit.number > base_number
        )
        self._journal.append(
            {
                "schema": schema.jsonValue(),
                "slices": list({**compacted_paths, **updated_paths}.items()),
            },
            label,
        )

    def _current_records(self) -> list[_Commit]:
        """Return the commits that define the current state, newest first. Commits are immutable, so they are cached."""
        commits, number = [], self.write_count()
        while number:
            commits.append(self._records.get(number) or self._read_record(number))
            number = _clear_lowest_bit(number)
        self._records = {commit.number: commit for commit in commits}
        return commits

    def _read_record(self, number: int) -> _Commit:
        record = self._journal.record(number)
        partition_paths = {tuple(key): path for key, path in record["slices"]}
        return _Commit(number, StructType.fromJson(record["schema"]), partition_paths)


class StagedWrite(PartitionedTable):
    """A single write staged in a table's directory. It can be read back, but is not in the table until published."""

    def __init__(self, table: PartitionedTable):
        super().__init__(table.spark, table.folder, table.slice_by, table.file_format)
        self._table = table
        self._written: list[_Commit] = []

    def publish(
        self, schema: StructType, without: Container[PartitionKey] = ()
    ) -> None:
        """Commit the staged partitions, except those in ``without``. Readers see only the columns in ``schema``."""
        (commit,) = self._written
        self._table._commit(
            schema,
            {key: path for key, path in commit.slices.items() if key not in without},
        )

    def _commit(
        self,
        schema: StructType,
        updated_paths: Mapping[PartitionKey, str | None],
        label: str = "",
    ) -> None:
        self._written = [_Commit(1, schema, dict(updated_paths))]

    def _current_records(self) -> list[_Commit]:
        return self._written
