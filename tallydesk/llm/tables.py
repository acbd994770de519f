"""Corpus table schemas and readers, and bounded sampling for model training."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import col, lit, pmod, struct, xxhash64

from tallydesk.operators.joins import join_skewed_lookup
from tallydesk.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}
# Intermediate tables that store full texts benefit from stronger compression than the default codec.
TEXT_CODEC = "zstd"
# Session config for files with fewer row groups than cores. Spark assigns each row group to a single task; with this
# set to N, N tasks each decode the row group and keep every N-th row.
READERS_PER_SPLIT = "spark.tallydesk.readersPerSplit"


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read all rows of a corpus table without a shuffle."""
    df = spark.read.schema(SCHEMAS[table]).parquet(table_path(data_dir, table))
    if (num_readers := int(spark.conf.get(READERS_PER_SPLIT, "1"))) <= 1:
        return df
    bucket = col("_metadata.row_index") % num_readers
    return reduce(
        DataFrame.union,
        [df.filter(bucket == reader_idx) for reader_idx in range(num_readers)],
    )


def text_hash() -> Column:
    """Return a hash of ``text``. With ``doc_id`` it forms a join key to the text, even for null or duplicate IDs."""
    return xxhash64("text").alias("text_hash")


def join_texts(df: DataFrame, docs: DataFrame) -> DataFrame:
    """Add ``text`` to ``df`` by joining to ``docs`` on ``doc_id`` and `text_hash`."""
    join_key = struct("doc_id", "text_hash").alias("_document")
    texts = docs.select("doc_id", text_hash(), "text").select(join_key, "text")
    matched = join_skewed_lookup(
        texts, df.select(join_key), ["_document"], "left_semi"
    ).dropDuplicates(["_document"])
    return join_skewed_lookup(df.select(join_key, "*"), matched, ["_document"]).drop(
        "_document"
    )


def collect_training_sample(df: DataFrame, max_rows: int) -> list[Row]:
    """Collect at most ``max_rows`` rows, sampled by row hash so the result is independent of partitioning.

    The input is downsampled first; otherwise every task would send its own top ``max_rows`` rows.
    """
    row_hash = xxhash64(*df.columns)
    num_buckets = max(1, df.count() // (4 * max_rows))
    return (
        df.filter(pmod(row_hash, lit(num_buckets)) == 0)
        .orderBy(row_hash)
        .limit(max_rows)
        .collect()
    )
