"""Two-pass exact deduplication that avoids shuffling most rows.

The first pass builds a Bloom filter of potentially duplicated digests. The second groups only the rows that
match the filter by their full SHA-256, which eliminates false positives; all other rows pass through.

Texts are compared after collapsing each run of ASCII whitespace to one space; null is treated as
empty. Exactly one row is kept per duplicate group: one with the smallest ``doc_id``, nulls last.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    lit,
    min_by,
    monotonically_increasing_id,
    regexp_replace,
    sha2,
    struct,
    xxhash64,
)

from tallydesk.llm.bloom import MAX_FILTER_BYTES, build_duplicate_condition
from tallydesk.llm.tables import TEXT_CODEC, read_corpus
from tallydesk.operators.joins import join_skewed_lookup
from tallydesk.sources.folders import materialize

EXACT_DUPLICATES_SQL = r"""
SELECT doc_id, min(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = min(doc_id) OVER copies AS kept, text_sha256
FROM (SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256
      FROM documents)
WINDOW copies AS (PARTITION BY text_sha256)
"""

# Matches runs of ASCII whitespace except a single space between words, the most common case, which needs no replacement.
_IRREGULAR_SPACE = r"\s(?!(?<= )\S)\s*"


def text_digest(text: Column) -> Column:
    """Return the SHA-256 of the normalised text as lowercase hex."""
    return sha2(regexp_replace(coalesce(text, lit("")), _IRREGULAR_SPACE, " "), 256)


def find_exact_duplicates(
    docs_df: DataFrame, max_filter_bytes: int = MAX_FILTER_BYTES
) -> DataFrame:
    """Return ``(doc_id, keep_id, group_size, kept, text_sha256)`` for every row, including fully duplicated rows.

    Texts are scanned once. Other columns are ignored, and empty input produces empty output.
    """
    digest = text_digest(col("text"))
    row_id = monotonically_increasing_id()
    digests_df = materialize(
        docs_df.select("doc_id", digest.alias("text_sha256"), row_id.alias("serial"))
    )
    is_candidate = build_duplicate_condition(
        digests_df, xxhash64("text_sha256"), max_filter_bytes
    )

    sort_key = struct(isnull("doc_id").alias("last"), "doc_id", "serial")
    candidates_df = digests_df.filter(is_candidate)
    groups_df = candidates_df.groupBy("text_sha256").agg(
        F.min(sort_key).alias("keeper"), count("*").alias("group_size")
    )
    unique_df = digests_df.filter(~is_candidate).withColumns(
        {"keeper": sort_key, "group_size": lit(1)}
    )
    return unique_df.unionByName(
        join_skewed_lookup(candidates_df, groups_df, ["text_sha256"])
    ).select(
        "doc_id",
        col("keeper.doc_id").alias("keep_id"),
        "group_size",
        (col("keeper.serial") == col("serial")).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(
    docs_df: DataFrame, max_filter_bytes: int = MAX_FILTER_BYTES
) -> DataFrame:
    """Deduplicate documents by normalised text, leaving all columns unchanged. Empty input produces empty output.

    Map-side partial aggregation means even a huge duplicate group shuffles only one row per task.
    Each text is hashed once and materialised with its digest for the second pass.
    """
    digest = text_digest(col("text")).alias("digest")
    hashed_df = materialize(
        docs_df.select(digest, struct("*").alias("row")), TEXT_CODEC
    )
    is_candidate = build_duplicate_condition(
        hashed_df, xxhash64("digest"), max_filter_bytes
    )
    canonical_row = min_by("row", struct(isnull("row.doc_id"), "row.doc_id"))
    deduplicated_df = (
        hashed_df.filter(is_candidate).groupBy("digest").agg(canonical_row.alias("row"))
    )
    return hashed_df.filter(~is_candidate).union(deduplicated_df).select("row.*")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate group size and canonical document ID for every document in the corpus."""
    return find_exact_duplicates(read_corpus(spark, data_dir))
