"""Daily snapshot tables that one job publishes while other jobs read them concurrently."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallydesk.sources.journal import CommitLog
from tallydesk.sources.run_log import RunLog


@dataclass(frozen=True)
class SnapshotVersion:
    """An immutable published version of a table. Its number always resolves to the same rows."""

    number: int
    day: date
    rows: DataFrame


class DailySnapshotStore:
    """Stores one snapshot per day, with a numbered version for each published update to the latest snapshot."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.folder = base_dir
        self._by_day = RunLog(spark, base_dir, "snapshot_day")
        self._releases = CommitLog(spark, f"{base_dir}/releases")

    def keep(self, df: DataFrame, snapshot_date: date) -> None:
        """Write or overwrite the snapshot for a date without publishing it."""
        self._by_day.append(snapshot_date.isoformat(), df)

    def publish(self, df: DataFrame, snapshot_date: date) -> None:
        """Write a snapshot with `keep`, then publish it unless a later date has already been published."""
        self.keep(df, snapshot_date)
        if snapshot_date >= (self.latest_day() or snapshot_date):
            location = self._by_day.table.locations()[(snapshot_date.isoformat(),)]
            relative_paths = [location.removeprefix(self.folder)] if location else []
            self._releases.append(
                {
                    "day": snapshot_date,
                    "folders": relative_paths,
                    "schema": df.schema.jsonValue(),
                }
            )

    def days(self) -> list[date]:
        return sorted(map(date.fromisoformat, self._by_day.runs()))

    def snapshot(self, snapshot_date: date) -> DataFrame:
        if not self._by_day.has(snapshot_date.isoformat()):
            raise FileNotFoundError(
                f"There is no snapshot of {snapshot_date} in {self.folder}"
            )
        return self._by_day.read_run(snapshot_date.isoformat())

    def latest_day(self) -> date | None:
        """Return the snapshot date of the latest version, or None if nothing has been published."""
        record = self._releases.latest()
        return record and date.fromisoformat(record["day"])

    def latest_number(self) -> int:
        if not (version := self._releases.count()):
            raise FileNotFoundError(f"Nothing has been published in {self.folder}")
        return version

    def latest(self) -> DataFrame:
        """Read the latest published version."""
        return self.release(self.latest_number()).rows

    def release(self, version: int) -> SnapshotVersion:
        record = self._releases.record(version)
        paths = [self.folder + relative_path for relative_path in record["folders"]]
        df = self.spark.read.load(
            paths, "parquet", StructType.fromJson(record["schema"])
        )
        return SnapshotVersion(version, date.fromisoformat(record["day"]), df)
