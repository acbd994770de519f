"""Base classes for streaming jobs."""

from abc import ABC, abstractmethod
from threading import Lock
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallydesk.settings import Settings
from tallydesk.sources.folders import get_output_dir, stored_meanwhile
from tallydesk.sources.tables import check_schema

# Defaults for stateful jobs, unless set on the session. RocksDB keeps state on executor disk instead of the heap,
# changelog checkpointing uploads only each batch's changes, and no empty batches run just to evict state.
STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}


class StreamJob(ABC):
    """Maintains output tables from a stream of one input table.

    The checkpoint is stored in the same directory as the tables, because the batch IDs that make
    replays idempotent are only valid for that checkpoint.
    """

    name: ClassVar[str]
    source_table: ClassVar[str]

    def __init__(self, spark: SparkSession, job_dir: str):
        self.spark = spark
        self.folder = job_dir

    @classmethod
    def from_settings(
        cls, spark: SparkSession, data_dir: str, settings: Settings
    ) -> "StreamJob":
        """Create the job in its default output location, reading its static inputs from ``data_dir``."""
        job_dir = f"{get_output_dir(spark, settings)}/streams/{cls.name}"
        return cls(spark, job_dir, **cls.fixed_inputs(spark, data_dir, settings))

    @classmethod
    def fixed_inputs(
        cls, spark: SparkSession, data_dir: str, settings: Settings
    ) -> dict:
        """Return additional keyword arguments for the constructor."""
        return {}

    def narrow(self, stream_df: DataFrame) -> DataFrame:
        """Select the rows and columns the job needs. Only filters and projections applied here are pushed down."""
        return stream_df

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. Must be idempotent, even when replayed after a partial failure."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored output of all batches processed so far."""

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume the query, with a trigger interval such as ``5 minutes`` or ``availableNow`` by default."""
        check_schema(stream_df, self.source_table)
        writer = self._writer(self.narrow(stream_df))
        writer = (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        )
        return writer.start(checkpointLocation=f"{self.folder}/progress")

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available data, stop, and return the `result`."""
        self.start(stream_df).awaitTermination()
        return self.result()

    def _writer(self, filtered_df: DataFrame) -> DataStreamWriter:
        return filtered_df.writeStream.foreachBatch(self.process)


class StatefulStreamJob(StreamJob):
    """Maintains an aggregate in Spark's state store. `process` receives only the rows updated by each batch.

    State is checkpointed, so it survives restarts and executor loss. Its partition count is fixed by
    ``spark.sql.shuffle.partitions`` when the query first starts.
    """

    _starting: ClassVar[Lock] = Lock()

    @abstractmethod
    def aggregate(self, filtered_df: DataFrame) -> DataFrame:
        """Build the streaming aggregation."""

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query, setting `STATE_CONFIG` only temporarily since a query copies the session config on start."""
        config = stream_df.sparkSession.conf
        with self._starting:
            unset_keys = [key for key in STATE_CONFIG if config.get(key, None) is None]
            try:
                for key in unset_keys:
                    config.set(key, STATE_CONFIG[key])
                return super().start(stream_df, every)
            finally:
                for key in unset_keys:
                    config.unset(key)

    def _writer(self, filtered_df: DataFrame) -> DataStreamWriter:
        def materialize_and_process(batch_df: DataFrame, batch_id: int) -> None:
            # Evaluating the batch updates the state store, so materialize it once in case `process` reads it again.
            with stored_meanwhile(batch_df) as materialized_df:
                self.process(materialized_df, batch_id)

        return (
            self.aggregate(filtered_df)
            .writeStream.outputMode("update")
            .foreachBatch(materialize_and_process)
        )


def batch_name(batch_id: int) -> str:
    """Return the batch's label in output tables, zero-padded so that labels sort in batch order."""
    return f"batch-{batch_id:010d}"
