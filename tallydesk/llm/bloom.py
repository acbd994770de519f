"""Bloom filter for detecting duplicate 64-bit keys in a DataFrame."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from tallydesk.llm.batches import (
    to_byte_buffer,
    from_byte_buffer,
    sizes_to_offsets,
    run_start_mask,
)

# 16 bits per key and 5 hash functions give a false positive rate of about 0.5%.
BITS_PER_KEY = 16
NUM_HASH_FUNCTIONS = 5
KEYS_PER_SHARD = 1 << 24
MAX_FILTER_BYTES = 1 << 27


class BloomFilter:
    """Sharded, blocked Bloom filter. A key's high bits select the shard and word; its low bits select the bitmask."""

    def __init__(self, words: np.ndarray, shard_sizes: np.ndarray) -> None:
        self.words = words
        self._sizes = shard_sizes
        self._starts = sizes_to_offsets(shard_sizes)

    @classmethod
    def of_shard(cls, shard_id: int, n_shards: int, n_words: int) -> "BloomFilter":
        """Create an empty filter with storage allocated for only one shard."""
        return cls(
            np.zeros(n_words, np.uint64),
            np.where(np.arange(n_shards) == shard_id, n_words, 0),
        )

    def add(self, keys: np.ndarray) -> None:
        np.bitwise_or.at(self.words, *self._positions(keys))

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        word_idx, masks = self._positions(keys)
        return self.words[word_idx] & masks == masks

    def _positions(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        word_hashes, shard_ids = _locate_keys(keys, len(self._sizes))
        masks = np.bitwise_or.reduce(
            [np.uint64(1) << (keys >> 6 * i & 63) for i in range(NUM_HASH_FUNCTIONS)]
        )
        return self._starts[shard_ids] + word_hashes % self._sizes[shard_ids], masks


def _locate_keys(keys: np.ndarray, n_shards: int) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod((keys >> 6 * NUM_HASH_FUNCTIONS).astype(np.int64), n_shards)


def build_duplicate_condition(
    df: DataFrame, key: Column, max_bytes: int = MAX_FILTER_BYTES
) -> Column:
    """Scan ``df`` and return a condition matching all rows with a duplicate hash ``key``, plus any false positives."""
    return build_duplicate_filter(df.select(key), max_bytes)(key)


def build_duplicate_filter(
    hashes_df: DataFrame, max_bytes: int = MAX_FILTER_BYTES
) -> Callable[[Column], Column]:
    """Scan a column of 64-bit hashes and return a predicate that matches every duplicated hash.

    Each task shuffles its filter positions to the shards, packed into 8 bytes per row. Each shard streams
    them through a filter of seen keys and adds any hits to a much smaller duplicate filter. Only the
    duplicate filters are broadcast, capped at ``max_bytes`` in total. A cap that is too low increases
    the false positive rate but never causes false negatives.
    """
    spark = hashes_df.sparkSession
    n_rows = hashes_df.count()
    n_shards = max(spark.sparkContext.defaultParallelism, -(-n_rows // KEYS_PER_SHARD))

    def pack_keys_by_shard(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Two occurrences are enough to detect a duplicate, so cap each key at two per batch to limit skew.
            unique_keys, counts = np.unique(
                batch[0].to_numpy().view(np.uint64), return_counts=True
            )
            keys = np.repeat(unique_keys, np.minimum(counts, 2))
            keys = keys[np.argsort(_locate_keys(keys, n_shards)[1])]
            shard_ids = _locate_keys(keys, n_shards)[1]
            starts = np.flatnonzero(run_start_mask(shard_ids))
            yield pa.record_batch(
                {
                    "shard": shard_ids[starts],
                    "keys": from_byte_buffer(keys, np.append(starts, len(keys))),
                }
            )

    def build_shard(
        group_key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        shard_id, duplicates = group_key[0].as_py(), []
        seen_filter = BloomFilter.of_shard(
            shard_id, n_shards, _filter_word_count(n_rows // n_shards)
        )
        for batch in batches:
            keys, counts = np.unique(
                to_byte_buffer(batch["keys"])[0].view(np.uint64), return_counts=True
            )
            duplicates.append(keys[(counts > 1) | seen_filter.may_hold(keys)])
            seen_filter.add(keys)
        duplicates = np.unique(np.concatenate(duplicates))
        duplicate_filter = BloomFilter.of_shard(
            shard_id,
            n_shards,
            min(
                _filter_word_count(len(duplicates)), max(1, max_bytes // 8 // n_shards)
            ),
        )
        duplicate_filter.add(duplicates)
        yield pa.record_batch(
            {"shard": [shard_id], "words": [duplicate_filter.words.tobytes()]}
        )

    packed_df = hashes_df.toDF("key").mapInArrow(
        pack_keys_by_shard, "shard bigint, keys binary"
    )
    bitmaps = dict(
        packed_df.groupBy("shard")
        .applyInArrow(build_shard, "shard bigint, words binary")
        .collect()
    )
    words = [
        np.frombuffer(bitmaps.get(shard_id, bytes(8)), np.uint64)
        for shard_id in range(n_shards)
    ]
    filter_broadcast = spark.sparkContext.broadcast(
        (np.concatenate(words), np.array([len(shard) for shard in words]))
    )

    @arrow_udf("boolean")
    def might_contain(keys: pa.Array) -> pa.Array:
        return pa.array(
            BloomFilter(*filter_broadcast.value).may_hold(
                keys.to_numpy().view(np.uint64)
            )
        )

    return might_contain


def _filter_word_count(n_keys: int) -> int:
    return n_keys * BITS_PER_KEY // 64 + 1
