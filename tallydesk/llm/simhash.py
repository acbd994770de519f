"""SimHash near-duplicate detection: groups documents transitively by the Hamming distance of their fingerprints.

Text is split on ASCII whitespace, with A to Z lowercased. A fingerprint bit is set if it is set in more than
half of the word shingles' XXH64 hashes. Text shorter than the shingle size forms a single shingle. Null
text or text without words has fingerprint 0, which is matched like any other fingerprint.
"""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lower, lpad, struct, xxhash64
from xxhash import xxh64_intdigest

from tallydesk.llm.batches import map_text
from tallydesk.llm.bloom import build_duplicate_filter
from tallydesk.llm.hamming_links import find_hamming_edges
from tallydesk.llm.tables import read_corpus
from tallydesk.operators.components import connected_components
from tallydesk.operators.joins import join_skewed_lookup
from tallydesk.sources.folders import materialize

SHINGLE_WORDS = 4
RADIUS = 4
SEED = 42

_HASHES_PER_BATCH = 1 << 15


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the SimHash of UTF-8 text as a signed 64-bit integer."""
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = map(xxh64_intdigest, map(b" ".join, shingles), repeat(SEED))
    bit_counts, num_hashes = np.zeros(64, np.int64), 0
    while len(batch := np.fromiter(islice(hashes, _HASHES_PER_BATCH), "<u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        num_hashes += len(batch)
    return int(np.packbits(2 * bit_counts > num_hashes).view("<i8")[0])


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return ``(doc_id, fingerprint)`` for every row."""

    def fingerprint_batch(texts: pa.Array) -> list[pa.Array]:
        fingerprints = [
            fingerprint(text, shingle_words)
            for text in texts.cast(pa.binary()).to_pylist()
        ]
        return [pa.array(fingerprints, pa.int64())]

    return map_text(
        docs.select("doc_id", "text"), fingerprint_batch, "fingerprint bigint"
    )


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id)`` for every row, including duplicate rows.

    Fingerprints within Hamming distance ``radius`` are connected. ``component_id`` is the smallest ``doc_id`` in the
    connected component, and is null only if all its IDs are null. Other columns are ignored, and empty input
    produces empty output.
    """
    fingerprints = materialize(compute_fingerprints(docs, shingle_words))
    return join_skewed_lookup(
        fingerprints, _find_components(fingerprints, radius), ["fingerprint"]
    ).select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, with all columns unchanged. Empty input produces empty output.

    The row with the smallest ``doc_id`` is kept (nulls last), with ties broken by text hash. Only rows that a Bloom
    filter flags as possible near or exact duplicates are shuffled; the rest pass straight through. This rescans
    the input, so it must be deterministic, such as a materialized table.
    """
    sort_key = struct(
        isnull("doc_id").alias("last"),
        col("doc_id").alias("id"),
        xxhash64("text").alias("hash"),
    )
    fingerprints = materialize(
        compute_fingerprints(
            docs.select(sort_key.alias("doc_id"), "text"), shingle_words
        )
    )
    components = materialize(_find_components(fingerprints, radius))
    near_duplicates = join_skewed_lookup(
        fingerprints, components, ["fingerprint"]
    ).filter("doc_id != component_id")
    # Add each near duplicate's key a second time so the filter flags it like an exact duplicate row.
    filter_keys = fingerprints.select("doc_id").union(near_duplicates.select("doc_id"))
    might_contain = build_duplicate_filter(
        materialize(filter_keys.select(xxhash64("doc_id").alias("key")))
    )

    # Casting the join key to string gives both sides the same type, so the join and deduplication share one shuffle.
    canonical = components.filter(
        (col("first_id") == col("component_id")) & might_contain(xxhash64("first_id"))
    )
    is_candidate = might_contain(xxhash64(sort_key))
    candidates = docs.filter(is_candidate).select(
        sort_key.cast("string").alias("key"), struct("*").alias("row")
    )
    retained = candidates.join(
        canonical.select(col("first_id").cast("string").alias("key")),
        "key",
        "left_semi",
    )
    return docs.filter(~is_candidate).union(
        retained.dropDuplicates(["key"]).select("row.*")
    )


def _find_components(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Return ``(fingerprint, first_id, component_id)``. Fingerprints are deduplicated first, however frequent."""
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    components = connected_components(find_hamming_edges(distinct, radius)).toDF(
        "fingerprint", "component"
    )
    components = materialize(components.join(distinct, "fingerprint"))
    min_ids = components.groupBy("component").agg(F.min("first_id").alias("smallest"))
    labels = join_skewed_lookup(components, min_ids, ["component"]).select(
        "fingerprint", "smallest"
    )
    component_id = coalesce("smallest", "first_id").alias("component_id")
    return distinct.join(labels, "fingerprint", "left").select(
        "fingerprint", "first_id", component_id
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and near-duplicate component ID."""
    components = find_near_duplicates(read_corpus(spark, data_dir))
    return components.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0")
    )
