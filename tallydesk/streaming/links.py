"""Streaming job for link versions."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallydesk.operators.merging import latest_rows
from tallydesk.plans.catalog.link_history import VERSION_ORDER, live_products
from tallydesk.sources.keyed_table import MergeOnReadTable
from tallydesk.streaming.job import StreamJob, batch_name


class LiveProductsStream(StreamJob):
    """Maintains the latest version of each paid link to identify products that currently have an active link."""

    name = "live_products"
    source_table = "link_versions"

    def __init__(self, spark: SparkSession, job_dir: str):
        super().__init__(spark, job_dir)
        deduplicate = partial(latest_rows, keys=["link_id"], order=VERSION_ORDER)
        self.states = MergeOnReadTable(spark, f"{job_dir}/link_states", deduplicate)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.states.upsert(batch_df, batch_name(batch_id))

    def result(self) -> DataFrame:
        return live_products(self.states.read())
