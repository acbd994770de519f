"""An archive of raw responses, optimised for point lookups by id.

Data skipping works at three levels. An index of each file's min and max id prunes a lookup to at most one file per
load. Rows are sorted within each file, so Parquet statistics narrow the scan to one page of one small row group.
Id ranges may overlap between loads, so the row group's Bloom filter rules out loads that do not contain the id.
"""

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, exists, lit, substring_index

from tallydesk.settings import DEFAULTS, Settings
from tallydesk.sources.folders import get_output_dir
from tallydesk.sources.run_log import RunLog
from tallydesk.sources.sliced_table import FileFormat
from tallydesk.sources.tables import SCHEMAS, check_schema, read_table

ROW_GROUP_BYTES = 8 << 20


class ResponseArchive:
    """Stores the archived ``responses`` per load, and an ``index`` with one row per data file."""

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        row_group_bytes: int = ROW_GROUP_BYTES,
    ):
        options = {
            "parquet.block.size": str(row_group_bytes),
            "parquet.bloom.filter.enabled#id": "true",
            "parquet.bloom.filter.adaptive.enabled": "true",
            # Parquet writes no Bloom filter for a dictionary-encoded column.
            "parquet.enable.dictionary#id": "false",
        }
        self.spark = spark
        self.responses = RunLog(
            spark,
            f"{output_dir}/response_archive",
            "load_id",
            FileFormat("parquet", options),
        )
        self.index = RunLog(spark, f"{output_dir}/response_index", "load_id")

    def load(self, responses: DataFrame, load_id: str) -> None:
        """Archive one batch, which need not be sorted by id. Reloading the same ``load_id`` overwrites it.

        Lookups use the index, which is written last, so a load becomes visible atomically.
        """
        check_schema(responses, "quote_responses")
        self.responses.append(load_id, responses, order=["id"])
        # The relative path is <version>/<load>/<file>.
        file = substring_index("_metadata.file_path", "/", -3).alias("file")
        stats = [
            count("*").alias("responses"),
            F.min("id").alias("lowest_id"),
            F.max("id").alias("highest_id"),
        ]
        archived = self._read(
            list(filter(None, [self.responses.table.locations()[(load_id,)]]))
        )
        self.index.append(load_id, archived.groupBy(file).agg(*stats))

    def files_for(self, ids: Sequence[int]) -> list[str]:
        """Return the files whose id range covers any of the ids: at most one file per id and load."""
        lookup_ids = lit(list(ids)).cast("array<bigint>")
        in_range = exists(
            lookup_ids, lambda x: x.between(col("lowest_id"), col("highest_id"))
        )
        candidate_files = self.index.read().filter(in_range).select("file").collect()
        return [
            f"{self.responses.table.folder}/data/{unquote(file)}"
            for (file,) in candidate_files
        ]

    def fetch(self, ids: Sequence[int]) -> DataFrame:
        """Return the raw, unmodified responses with the given ids."""
        return self._read(self.files_for(ids)).filter(col("id").isin(list(ids)))

    def _read(self, paths: list[str]) -> DataFrame:
        return self.spark.read.load(paths, "parquet", SCHEMAS["quote_responses"])


def quote_archive_load(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    load_id: str = "history",
) -> DataFrame:
    """Archive a batch of responses for fast lookups by id; return the row count and id range of every load."""
    archive = ResponseArchive(spark, get_output_dir(spark, settings))
    archive.load(read_table(spark, data_dir, "quote_responses"), load_id)
    agg_funcs = {"responses": F.sum, "lowest_id": F.min, "highest_id": F.max}
    return (
        archive.index.read()
        .groupBy("load_id")
        .agg(*[func(name).alias(name) for name, func in agg_funcs.items()])
    )
