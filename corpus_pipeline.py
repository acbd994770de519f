"""Pipeline that converts raw documents into packed training sequences.

Each stage's output is materialized as Parquet, so losing an executor only recomputes part of one stage.
All stages except the last preserve their input columns. See the operators' docstrings for how nulls,
empty texts and duplicate rows are handled. Every stage returns an empty result for empty input.

    spark-submit --conf spark.checkpoint.dir=hdfs:///scratch corpus_pipeline.py hdfs:///corpus hdfs:///sequences
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, zeroifnull

from tallydesk.llm.decoy_secrets import generate_synthetic_passages
from tallydesk.llm.exact_dedup import drop_exact_duplicates
from tallydesk.llm.packing import EOS_TOKEN_ID, assemble_sequences, pack_documents
from tallydesk.llm.quality_rules import drop_low_quality
from tallydesk.llm.secret_scan import redact_secrets
from tallydesk.llm.secret_tagger import train_secret_tagger
from tallydesk.llm.simhash import drop_near_duplicates
from tallydesk.llm.tables import read_corpus
from tallydesk.llm.token_ids import DocumentEncoder
from tallydesk.session import build_session
from tallydesk.sources.folders import materialize


def reject_junk(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, with thresholds calibrated on ``labels`` in ``sf_dir``."""
    return drop_low_quality(docs, read_corpus(spark, sf_dir, "labels"))


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by exact text match."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per cluster of SimHash near-duplicates."""
    return drop_near_duplicates(docs, shingle_words=4, radius=4)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and adjust ``n_chars`` by the change in text length.

    A null ``n_chars`` stays null.
    """
    tagger = train_secret_tagger(generate_synthetic_passages(docs))
    text_length = zeroifnull(length("text"))
    redacted_df = redact_secrets(
        docs.withColumn("n_chars", col("n_chars") - text_length), tagger
    )
    return redacted_df.withColumn("n_chars", col("n_chars") + text_length)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into segments of 1,024-token sequences, each with its token ids and their CRC-32."""
    return pack_documents(docs, DocumentEncoder(EOS_TOKEN_ID)).withColumn(
        "ids_crc32", crc32("ids")
    )


PIPELINE_STAGES = [
    ("quality_rules", reject_junk),
    ("exact_dedup", remove_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("secret_scans", hide_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed segments."""
    docs = read_corpus(spark, sf_dir)
    for _, stage in PIPELINE_STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Clean a corpus and store it as training sequences."
    )
    parser.add_argument("data", help="folder of documents.parquet and labels.parquet")
    parser.add_argument("output", help="a new folder for the sequences, as Parquet")
    arguments = parser.parse_args(argv)
    assemble_sequences(run(build_session(), arguments.data)).write.parquet(
        arguments.output
    )


if __name__ == "__main__":
    main()
