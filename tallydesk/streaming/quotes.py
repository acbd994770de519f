"""Streaming job for insurer quote responses."""

from pyspark.sql import DataFrame, SparkSession

from tallydesk.plans.quotes.exports import QuoteExports
from tallydesk.plans.quotes.responses import RECORD_COLUMNS
from tallydesk.sources.tables import ensure_parallelism
from tallydesk.streaming.job import StreamJob, batch_name


class QuoteRecordsStream(StreamJob):
    """Flattens incoming responses and quarantines invalid ones."""

    name = "quote_records"
    source_table = "quote_responses"

    def __init__(self, spark: SparkSession, job_dir: str):
        super().__init__(spark, job_dir)
        self.exports = QuoteExports(spark, job_dir)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.exports.add_priced_records(
            batch_name(batch_id), ensure_parallelism(batch_df, "id")
        )

    def result(self) -> DataFrame:
        return self.exports.records.read().select(*RECORD_COLUMNS)
