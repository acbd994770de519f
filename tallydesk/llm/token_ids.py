"""Tokenize whole documents with a byte-level BPE file from the ``tokenizers`` library."""

import json
import os
from functools import cached_property
from pathlib import Path
from string import ascii_letters, digits, punctuation, whitespace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tallydesk.llm.batches import (
    to_byte_buffer,
    from_byte_buffer,
    map_text,
    sizes_to_offsets,
    broadcast_with_code,
    run_start_mask,
)
from tallydesk.llm.word_memory import WordCache

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
# Size of the per-process cache that maps words to token ids.
MEMORY_BYTES = 64 << 20

# Lookup tables by byte value for ASCII whitespace, alphanumerics and punctuation.
_IS_SPACE, _IS_ALPHANUMERIC, _IS_PUNCTUATION = (
    np.isin(np.arange(256), list(chars.encode()))
    for chars in (whitespace, ascii_letters + digits, punctuation)
)
# Space, control characters, and UTF-8 lead bytes of non-ASCII whitespace such as U+00A0, U+1680, U+2003 and U+3000.
_IS_WHITESPACE_LEAD_BYTE = np.isin(
    np.arange(256), [*range(ord(" ") + 1), 0xC2, 0xE1, 0xE2, 0xE3]
)


def resolve_vocabulary_path(path: str | None, default_name: str) -> Path:
    """Return ``path`` if given, otherwise the default file in the ``TOKENIZER_DIR`` directory."""
    if not path and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"Pass the path of a vocabulary, or set TOKENIZER_DIR to the folder of {default_name}."
        )
    return Path(path) if path else Path(os.environ["TOKENIZER_DIR"], default_name)


class DocumentEncoder:
    """Produces the same ids as tokenizing whole texts, but encodes each distinct word only once.

    A byte-level BPE token never spans the boundary before the last whitespace character preceding a word,
    or the boundary between a word and its punctuation, so texts can safely be split there. Special token
    strings in the input are encoded as ordinary text.

    Attributes:
        end_id: The EOS token id appended to every document.
        id_type: Little-endian uint16 if all ids fit, otherwise uint32.
    """

    def __init__(self, end_id: int, path: str | None = None) -> None:
        self._definition = resolve_vocabulary_path(path, DEFAULT_TOKENIZER).read_text(
            encoding="utf-8"
        )
        config = json.loads(self._definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        uses_byte_level_regex = pre_tokenizer.get(
            "type"
        ) == "ByteLevel" and pre_tokenizer.get("use_regex", True)
        added_words = [
            token for token in config.get("added_tokens", []) if not token["special"]
        ]
        if (
            config["normalizer"]
            or added_words
            or not uses_byte_level_regex
            or pre_tokenizer["add_prefix_space"]
        ):
            raise ValueError(
                "The tokenizer must be a byte-level BPE without normaliser, added words or prefix space."
            )
        self.end_id = end_id
        self.id_type = np.dtype(
            "<u2"
            if max(end_id, *config["model"]["vocab"].values()) < 1 << 16
            else "<u4"
        )
        # A byte-level vocabulary represents each byte as one character.
        self._token_bytes = np.zeros(
            max(config["model"]["vocab"].values()) + 1, np.int32
        )
        for token, token_id in config["model"]["vocab"].items():
            self._token_bytes[token_id] = len(token)

    def __getstate__(self) -> dict:
        """Exclude the tokenizer and cache. Pickling loses tokenizer settings, so each process loads its own."""
        return {
            name: value
            for name, value in vars(self).items()
            if name not in ("_tokenizer", "_memory")
        }

    @cached_property
    def _memory(self) -> WordCache:
        return WordCache(self.id_type, MEMORY_BYTES)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode(self, texts: pa.Array) -> tuple[pa.Array, pa.Array]:
        """Return each text's token count and its token ids as bytes, both including the EOS token."""
        data, text_offsets = to_byte_buffer(texts)
        split_mask = _safe_split_mask(data, text_offsets)
        split_mask[text_offsets] = True
        word_offsets = np.flatnonzero(split_mask)
        ids, id_offsets = self._memory.ids_of(
            from_byte_buffer(data, word_offsets), self._encode_words
        )

        offsets = id_offsets[np.searchsorted(word_offsets, text_offsets)]
        ids = np.insert(ids, offsets[1:], self.end_id)
        offsets += np.arange(len(offsets))
        return pa.array(np.diff(offsets)), from_byte_buffer(ids, offsets)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words in concatenated runs, which halves the cost, then split the ids by word byte length."""
        data, offsets = to_byte_buffer(words)
        is_run_start = ~_safe_split_mask(data, offsets)[offsets] | run_start_mask(
            offsets // 4096
        )
        runs = (
            from_byte_buffer(data, offsets[is_run_start]).cast(pa.string()).to_pylist()
        )
        encodings = (
            self._tokenizer.encode_batch_fast([run], add_special_tokens=False)[0]
            for run in runs
        )
        ids = np.concatenate(
            [
                np.empty(0, self.id_type),
                *(np.array(enc.ids, self.id_type) for enc in encodings),
            ]
        )
        return from_byte_buffer(
            ids, np.searchsorted(sizes_to_offsets(self._token_bytes[ids]), offsets)
        )


def _safe_split_mask(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Mark safe split points: punctuation after a word, and whitespace before non-whitespace in the same text."""
    split_mask = np.zeros(len(data) + 1, bool)
    spaces = np.flatnonzero(_IS_SPACE[data[:-1]])
    split_mask[spaces] = ~_IS_WHITESPACE_LEAD_BYTE[data[spaces + 1]]
    split_mask[offsets - 1] = False
    before_punctuation = np.flatnonzero(_IS_PUNCTUATION[data[1:]])
    split_mask[before_punctuation + 1] = _IS_ALPHANUMERIC[data[before_punctuation]]
    return split_mask


def tokenize(df: DataFrame, encoder: DocumentEncoder) -> DataFrame:
    """Replace ``text`` with ``n_tokens`` and binary ``ids``. Null or empty text yields only the EOS token."""
    broadcast_encoder = broadcast_with_code(df.sparkSession, encoder)
    return map_text(
        df,
        lambda texts: broadcast_encoder.value.encode(texts),
        "n_tokens bigint, ids binary",
    )
