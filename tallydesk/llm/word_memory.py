"""A fixed-size cache that maps words to token ids, with vectorised lookups."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from tallydesk.llm.batches import to_byte_buffer, sizes_to_offsets

# A key is the word itself, padded with a byte that never occurs in UTF-8. Longer words are not cached.
KEY_BYTES = 24

_PADDING_MASKS = np.triu(np.full((KEY_BYTES + 1, KEY_BYTES), 0xFF, np.uint8)).view(
    np.uint64
)
# Large odd numbers for multiplicative hashing, one for every eight bytes of a key.
_HASH_MULTIPLIERS = np.array(
    [0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64
)
# Every word has at least one token id, so a count of 0 marks an empty slot.
_SLOT_DTYPE = np.dtype(
    [("key", np.uint64, KEY_BYTES // 8), ("start", np.uint32), ("count", np.uint32)]
)


class WordCache:
    """An open-addressing hash table of ``max_bytes``, cleared when half full to adapt to a changing corpus."""

    def __init__(self, id_type: np.dtype, max_bytes: int) -> None:
        self._slots = np.zeros(max(2, max_bytes // _SLOT_DTYPE.itemsize), _SLOT_DTYPE)
        self._id_type = id_type
        self._ids = bytearray()
        self._n_words = 0

    def ids_of(
        self, words: pa.Array, encode: Callable[[pa.Array], pa.Array]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of non-empty UTF-8 words, and each word's offset plus the end offset.

        ``encode`` receives the deduplicated cache misses and returns each word's token ids as bytes.
        """
        keys, is_cacheable = _build_word_keys(words)
        slot_indices, entries = self._find(keys)
        starts = entries["start"].astype(np.int64)
        counts = entries["count"].astype(np.int64)

        misses = np.flatnonzero((counts == 0) | ~is_cacheable)
        missed_words = words.take(misses).dictionary_encode()
        new_ids, bounds = to_byte_buffer(encode(missed_words.dictionary))
        bounds = (len(self._ids) + bounds) // self._id_type.itemsize
        dict_indices = missed_words.indices.to_numpy()
        starts[misses], counts[misses] = (
            bounds[dict_indices],
            np.diff(bounds)[dict_indices],
        )
        self._ids += new_ids.tobytes()

        offsets = sizes_to_offsets(counts)
        gather_indices = np.arange(offsets[-1]) + np.repeat(
            starts - offsets[:-1], counts
        )
        ids = np.frombuffer(self._ids, self._id_type).take(gather_indices)

        # If several words map to the same empty slot, insert only the first.
        cacheable_misses = misses[is_cacheable[misses]]
        to_insert = cacheable_misses[
            np.unique(slot_indices[cacheable_misses], return_index=True)[1]
        ]
        self._remember(
            slot_indices[to_insert],
            keys[to_insert],
            starts[to_insert],
            counts[to_insert],
        )
        return ids, offsets

    def _find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each key's slot index and entry using linear probing. A miss returns the first empty slot probed."""
        slot_indices = (
            ((keys ^ keys >> 32) @ _HASH_MULTIPLIERS >> 32) * len(self._slots) >> 32
        ).astype(np.int64)
        entries = self._slots.take(slot_indices)
        collisions = np.flatnonzero(_is_collision(entries, keys))
        while len(collisions):
            slot_indices[collisions] = (slot_indices[collisions] + 1) % len(self._slots)
            entries.put(
                collisions, next_entries := self._slots.take(slot_indices[collisions])
            )
            collisions = collisions[_is_collision(next_entries, keys[collisions])]
        return slot_indices, entries

    def _remember(self, slot_indices: np.ndarray, *fields: np.ndarray) -> None:
        self._n_words += len(slot_indices)
        if (
            2 * self._n_words > len(self._slots)
            or 2 * len(self._ids) > self._slots.nbytes
        ):
            self._slots["count"], self._ids, self._n_words = 0, bytearray(), 0
        else:
            for name, values in zip(_SLOT_DTYPE.names, fields):
                self._slots[name][slot_indices] = values


def _build_word_keys(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's fixed-width key, and a mask of the words that fit without truncation."""
    data, offsets = to_byte_buffer(words)
    lengths = np.diff(offsets)
    sliding_windows = np.ndarray(
        len(data), f"V{KEY_BYTES}", np.pad(data, (0, KEY_BYTES)), strides=1
    )
    prefixes = sliding_windows[offsets[:-1]].view(np.uint64).reshape(-1, KEY_BYTES // 8)
    return (
        prefixes | _PADDING_MASKS.take(lengths, axis=0, mode="clip"),
        lengths <= KEY_BYTES,
    )


def _is_collision(entries: np.ndarray, keys: np.ndarray) -> np.ndarray:
    mismatches = [
        stored != requested for stored, requested in zip(entries["key"].T, keys.T)
    ]
    return (entries["count"] > 0) & np.logical_or.reduce(mismatches)
