"""Job metadata, such as statuses and notifications, stored as sequentially numbered JSON files."""

import json
from bisect import bisect_left
from typing import Any
from urllib.parse import quote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tallydesk.sources.folders import find_paths, hadoop_path, path_exists, rename_path


class CommitLog:
    """An append-only directory of records, each committed atomically.

    Records are numbered from 1 without gaps, so the latest is found by binary search without listing
    the directory. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._known_count = 0

    def append(self, record: dict[str, Any], label: str = "") -> None:
        """Append a record. A retry can pass ``label`` to `has` to check whether it was already committed."""
        commit_id = self.count() + 1
        temp_path = f"{self.folder}/_draft-{uuid4().hex}"
        if label:
            self._write(f"{self._label_folder(label)}/{commit_id}-{uuid4().hex}", "")
        self._write(temp_path, json.dumps({**record, "_label": label}, default=str))
        rename_path(self.spark, temp_path, self._location(commit_id))

    def count(self) -> int:
        def is_missing(commit_id: int) -> bool:
            return not path_exists(self.spark, self._location(commit_id))

        last_found, step = self._known_count, 1
        while not is_missing(last_found + step):
            last_found, step = last_found + step, step * 2
        self._known_count = last_found + bisect_left(
            range(last_found + 1, last_found + step), True, key=is_missing
        )
        return self._known_count

    def has(self, label: str) -> bool:
        """Return whether ``label`` was committed. Markers are verified, since failed attempts leave stale ones."""
        markers = find_paths(self.spark, f"{self._label_folder(label)}/*")
        commit_ids = {
            int(marker.rpartition("/")[2].partition("-")[0]) for marker in markers
        }
        return any(
            commit_id <= self.count() and self._read(commit_id)["_label"] == label
            for commit_id in commit_ids
        )

    def record(self, commit_id: int) -> dict[str, Any]:
        return {
            name: value
            for name, value in self._read(commit_id).items()
            if name != "_label"
        }

    def latest(self) -> dict[str, Any] | None:
        return self.record(count) if (count := self.count()) else None

    def latest_label(self) -> str | None:
        return self._read(count)["_label"] if (count := self.count()) else None

    def read(self, schema: str) -> DataFrame:
        """Read all records as a DataFrame."""
        return self.spark.read.schema(schema).json(
            [self.folder] if self.count() else []
        )

    def _location(self, commit_id: int) -> str:
        return f"{self.folder}/{commit_id:010d}.json"

    def _label_folder(self, label: str) -> str:
        return f"{self.folder}/_labels/@{quote(label, safe='')}"

    def _read(self, commit_id: int) -> dict[str, Any]:
        file_system, path = hadoop_path(self.spark, self._location(commit_id))
        stream = file_system.open(path)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def _write(self, location: str, text: str) -> None:
        file_system, path = hadoop_path(self.spark, location)
        stream = file_system.create(path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
