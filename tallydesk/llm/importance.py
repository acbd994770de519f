"""Select documents that resemble a target dataset using importance resampling (Xie et al., 2023).

The corpus and target are each modelled as a distribution over hashed word n-grams. Their log ratios are stored in
one array, and a document's weight is the sum of the log ratios of its n-grams. Adding Gumbel noise and taking the
top scores then samples without replacement, in proportion to the importance ratios.

Texts are never shuffled. They are scanned twice, or once when reusing a saved model, e.g. for an incremental load.
`nth_smallest` finds the cutoff score, so only the selected rows are sorted. Weights and scores are integers in
thousandths of a nat, which makes them independent of summation order.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    conv,
    floor,
    isnull,
    lit,
    log,
    monotonically_increasing_id,
    sha2,
    struct,
    substring,
    zeroifnull,
)

from tallydesk.llm.batches import SLICE_BYTES, map_text, sanitized_text, slices
from tallydesk.llm.saved_models import load_or_train
from tallydesk.llm.selection import key_literal, nth_smallest
from tallydesk.llm.tables import read_corpus, text_hash, join_texts
from tallydesk.operators.ordering import with_row_number
from tallydesk.sources.folders import materialize

UNITS_PER_NAT = 1000
SAMPLE_PERCENT = 5
MIN_WORDS = 20
SEED = 42
# The log ratios are broadcast to every task, at 8 bytes per bucket.
MAX_BUCKETS = 1 << 22

# Lowercase A-Z and replace non-alphanumeric ASCII with spaces.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()


@dataclass(frozen=True)
class HashedNgrams:
    """Space-joined n-grams of 1 to ``max_words`` words, hashed into buckets with CRC-32.

    A word is a sequence of ASCII letters, digits and non-ASCII characters. Only A-Z is lowercased.
    """

    buckets: int = 10_000
    max_words: int = 3

    def __post_init__(self) -> None:
        if not (1 <= self.buckets <= MAX_BUCKETS and self.max_words >= 1):
            raise ValueError(
                f"There must be 1 to {MAX_BUCKETS} buckets, and features of at least one word."
            )

    def of_text(
        self, text: bytes, chunk_bytes: int = SLICE_BYTES
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each text chunk's word count and the bucket indices of the n-grams that end in it."""
        normalized = text.translate(_NORMALIZATION_TABLE) + b" "
        start = 0
        overlap = []
        while start < len(text):
            end = normalized.index(b" ", min(start + chunk_bytes, len(text)))
            words = overlap + normalized[start:end].split()
            prefixed_words = [b" " + word for word in words]
            checksums = list(map(crc32, words))
            hashes = checksums[len(overlap) :]
            for prefix_len in range(1, self.max_words):
                # Compute each n-gram's checksum incrementally from that of its (n-1)-word prefix.
                checksums = list(map(crc32, prefixed_words[prefix_len:], checksums))
                hashes += checksums[max(0, len(overlap) - prefix_len) :]
            yield len(words) - len(overlap), np.fromiter(
                hashes, np.uint32, len(hashes)
            ) % self.buckets
            start = end
            overlap = words[max(0, len(words) + 1 - self.max_words) :]


def count_bucket_features(
    df: DataFrame, features: HashedNgrams = HashedNgrams()
) -> np.ndarray:
    """Count the features of the ``text`` column per bucket. Each task pre-aggregates to one count per bucket."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(features.buckets, np.int64)
        for batch in slices(batches, "text", SLICE_BYTES):
            for text in batch["text"].cast(pa.binary()).to_pylist():
                for _, buckets in features.of_text(text):
                    np.add.at(counts, buckets, 1)
        yield pa.record_batch(
            {"bucket": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    partial_counts = df.select(sanitized_text().alias("text")).mapInArrow(
        count_partition, "bucket bigint, count bigint"
    )
    buckets, sums = partial_counts.groupBy("bucket").sum("count").toArrow().columns
    totals = np.zeros(features.buckets, np.int64)
    totals[buckets.to_numpy()] = sums.to_numpy()
    return totals


def compute_log_ratios(
    corpus_counts: np.ndarray, target_counts: np.ndarray
) -> np.ndarray:
    """Return each bucket's target-to-corpus log frequency ratio, with add-one smoothing and rounded down."""
    corpus_total, target_total = (
        float(counts.sum() + len(counts)) for counts in (corpus_counts, target_counts)
    )
    ratios = (
        (target_counts + 1.0) * corpus_total / ((corpus_counts + 1.0) * target_total)
    )
    return np.array(
        [math.floor(UNITS_PER_NAT * math.log(ratio)) for ratio in ratios.tolist()],
        np.int64,
    )


@dataclass(frozen=True)
class ImportanceModel:
    """Target-to-corpus log ratios from `compute_log_ratios`, for n-grams of up to ``max_words`` words."""

    gains: np.ndarray
    max_words: int

    @property
    def features(self) -> HashedNgrams:
        return HashedNgrams(len(self.gains), self.max_words)


def fit_importance(
    docs: DataFrame, target: DataFrame, features: HashedNgrams = HashedNgrams()
) -> ImportanceModel:
    """Fit on all ``text`` in both tables, including duplicate rows. An empty table yields a uniform distribution."""
    log_ratios = compute_log_ratios(
        count_bucket_features(docs, features), count_bucket_features(target, features)
    )
    return ImportanceModel(log_ratios, features.max_words)


def compute_importance_weights(
    docs: DataFrame,
    target: DataFrame,
    features: HashedNgrams = HashedNgrams(),
    model_dir: str | None = None,
) -> DataFrame:
    """Compute document weights by running `fit_importance`, then `apply_importance_model`.

    Args:
        model_dir: Directory for the saved model. If a model exists, fitting is skipped and ``target`` is not read.
            Documents from different loads then have comparable weights and can be sampled together.
    """
    model = load_or_train(
        docs.sparkSession,
        model_dir,
        ImportanceModel,
        lambda: fit_importance(docs, target, features),
    )
    if model.features != features:
        raise ValueError(
            f"The model in {model_dir} is for {model.features}, not for {features}."
        )
    return apply_importance_model(docs, model)


def apply_importance_model(docs: DataFrame, model: ImportanceModel) -> DataFrame:
    """Return ``(doc_id, text_hash, n_words, n_features, weight)`` for every row, including duplicates.

    Texts are never truncated. A null or empty text has no features and a weight of 0. Other columns are
    ignored, and empty input produces empty output.
    """
    features = model.features
    broadcast_log_ratios = docs.sparkSession.sparkContext.broadcast(model.gains)

    def compute_weights(texts: pa.Array) -> list[pa.Array]:
        log_ratios = broadcast_log_ratios.value
        totals = np.zeros((len(texts), 3), np.int64)
        for doc_totals, text in zip(totals, texts.cast(pa.binary()).to_pylist()):
            for n_words, buckets in features.of_text(text):
                doc_totals += n_words, len(buckets), log_ratios[buckets].sum()
        return [pa.array(column) for column in totals.T]

    texts = docs.select("doc_id", text_hash(), "text")
    return map_text(
        texts, compute_weights, "n_words bigint, n_features bigint, weight bigint"
    )


def gumbel_noise(seed: int) -> Column:
    """Derive standard Gumbel noise from the SHA-256 of the seed and ``doc_id``, in the same units as the weights."""
    digest = sha2(
        concat(lit(f"{seed}:"), coalesce(col("doc_id").cast("string"), lit(""))), 256
    )
    uniform = (conv(substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2.0**32
    return floor(-UNITS_PER_NAT * log(-log(uniform)))


def sample_documents(
    weighted_docs: DataFrame,
    percent: float = SAMPLE_PERCENT,
    min_words: int = MIN_WORDS,
    seed: int = SEED,
) -> DataFrame:
    """Add ``score`` and ``rank`` to weighted documents. Ranks start at 1 and are null for unsampled rows.

    Samples ``percent`` of the rows with at least ``min_words`` words, rounded down. Ties are broken by
    ``doc_id``, nulls last. Rows with the same id get the same noise; if their scores also tie, they still get
    distinct ranks, so the sample size is exact.
    """
    if not 0 <= percent <= 100:
        raise ValueError("The share to draw must lie between 0 and 100 percent.")
    is_eligible = col("n_words") >= min_words
    null_rank = lit(None).cast("bigint")
    scored = weighted_docs.withColumn("score", col("weight") + gumbel_noise(seed))
    sort_keys = {
        "_lead": -col("score"),
        "_lacks_id": isnull("doc_id").cast("bigint"),
        "_id": zeroifnull("doc_id").cast("bigint"),
        "_serial": monotonically_increasing_id(),
    }
    keyed = materialize(scored.withColumns(sort_keys))
    sample_size = keyed.filter(is_eligible).count() * Fraction(str(percent)) // 100
    if not sample_size:
        return keyed.withColumn("rank", null_rank).drop(*sort_keys)

    cutoff = nth_smallest(keyed.filter(is_eligible).select(*sort_keys), sample_size)
    is_sampled = is_eligible & (
        struct(*sort_keys) <= key_literal(list(sort_keys), cutoff)
    )
    sampled = with_row_number(
        keyed.filter(is_sampled).drop("rank"), [], list(sort_keys), "rank"
    )
    return sampled.unionByName(
        keyed.filter(~is_sampled).withColumn("rank", null_rank)
    ).drop(*sort_keys)


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: float = SAMPLE_PERCENT,
    min_words: int = MIN_WORDS,
    seed: int = SEED,
    model_dir: str | None = None,
) -> DataFrame:
    """Sample documents by importance weight and return their ``(rank, doc_id, text)``."""
    ranked = sample_documents(
        compute_importance_weights(docs, target, model_dir=model_dir),
        percent,
        min_words,
        seed,
    )
    return join_texts(ranked.filter("rank IS NOT NULL"), docs).select(
        "rank", "doc_id", "text"
    )


def importance_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's weight and score against the benchmark texts, and its rank if sampled."""
    weighted_docs = compute_importance_weights(
        read_corpus(spark, data_dir), read_corpus(spark, data_dir, "benchmark")
    )
    return sample_documents(weighted_docs).select(
        "doc_id", "n_features", "weight", "score", "rank"
    )
