"""Byte-level BPE encoding and decoding with tiktoken and a local rank file."""

import base64
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, sha2, size

from tallydesk.llm.batches import map_column, map_text, sizes_to_offsets
from tallydesk.llm.tables import read_corpus
from tallydesk.llm.token_ids import resolve_vocabulary_path

DEFAULT_RANKS = "byte_bpe_50k.tiktoken"
# The pre-tokenization pattern used to train the rank files. Merges never cross match boundaries.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
CHUNK_CHARS = 1 << 16

# Split pattern matches never cross these boundaries or depend on text beyond them: the start of a
# whitespace run, the position before its last character, and the end of a word before ASCII punctuation.
_SAFE_BOUNDARY = regex.compile(
    r"(?<=\S)(?=\s)|(?=\s\S)|(?<=[A-Za-z0-9])(?=[!-/:-@\[-`{-~])"
)
_ALL_SPACE = regex.compile(r"\s++")


class ByteBpe:
    """Byte-level BPE tokenizer without special tokens. The rank file is read once and serialized to tasks."""

    def __init__(self, path: str | None = None, chunk_chars: int = CHUNK_CHARS) -> None:
        self._rank_file = resolve_vocabulary_path(path, DEFAULT_RANKS).read_bytes()
        self._chunk_chars = chunk_chars

    def encode(self, text: str) -> np.ndarray:
        """Encode text in chunks, producing the same token ids as tiktoken does for the whole text."""
        encoded_chunks = [np.empty(0, np.uint32)]
        for chunk in split_at_safe_boundaries(text, self._chunk_chars):
            # A whitespace run is a single match, and a long one overflows the stack in tiktoken's regex engine.
            encoding = self._unsplit if _ALL_SPACE.fullmatch(chunk) else self._split
            encoded_chunks.append(
                encoding.encode_to_numpy(chunk, disallowed_special=())
            )
        return np.concatenate(encoded_chunks).astype(np.int32)

    def decode(self, token_ids: list[int]) -> bytes:
        """Decode token ids to raw bytes. A slice of a token sequence may start or end mid-character."""
        return self._split.decode_bytes(token_ids)

    @cached_property
    def _split(self) -> tiktoken.Encoding:
        return self._encoding(SPLIT_PATTERN)

    @cached_property
    def _unsplit(self) -> tiktoken.Encoding:
        return self._encoding(r"(?s).+")

    def _encoding(self, pattern: str) -> tiktoken.Encoding:
        lines = map(bytes.split, self._rank_file.strip().splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        return tiktoken.Encoding(
            "byte_bpe", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )


def split_at_safe_boundaries(text: str, chunk_chars: int) -> Iterator[str]:
    """Split text at the first safe boundary after every ``chunk_chars`` characters.

    A chunk's trailing whitespace becomes a separate chunk if it is longer than ``chunk_chars``.
    """
    start = 0
    while start < len(text):
        boundary = _SAFE_BOUNDARY.search(text, start + chunk_chars)
        end = boundary.start() if boundary else len(text)
        trailing_space = (
            regex.match(r"(?r)\s++", text, pos=start, endpos=end)
            if end - start > chunk_chars
            else None
        )
        if (
            trailing_space
            and trailing_space.start() > start
            and end - trailing_space.start() > chunk_chars
        ):
            end = trailing_space.start()
        yield text[start:end]
        start = end


def encode_documents(docs: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """Tokenize every row into ``(doc_id, ids)``, regardless of ``doc_id``. Null or empty text gives an empty array.

    Texts are never truncated and duplicate rows are preserved. Other columns are dropped, empty input
    produces empty output, and no shuffle is required.
    """

    def encode_batch(texts: pa.Array) -> list[pa.Array]:
        token_ids = [tokenizer.encode(text) for text in texts.to_pylist()]
        return [
            pa.ListArray.from_arrays(
                sizes_to_offsets([len(ids) for ids in token_ids]),
                np.concatenate(token_ids),
            )
        ]

    return map_text(docs.select("doc_id", "text"), encode_batch, "ids array<int>")


def decode_documents(encoded_df: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """Replace ``ids`` with a binary ``decoded`` column. Nulls are preserved; an unknown token id fails the job."""

    def decode_batch(rows: pa.Array) -> list[pa.Array]:
        token_ids = (
            row.values.to_numpy().tolist() if row.is_valid else None for row in rows
        )
        return [
            pa.array(
                [None if ids is None else tokenizer.decode(ids) for ids in token_ids],
                pa.binary(),
            )
        ]

    return map_column(encoded_df.drop("decoded"), "ids", decode_batch, "decoded binary")


def byte_bpe_round_trip(
    spark: SparkSession, data_dir: str, ranks_path: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of its token ids and decoded bytes."""
    tokenizer = ByteBpe(ranks_path)
    summary_columns = {
        "n_tokens": size("ids").cast("bigint"),
        "ids_sha256": sha2(array_join(col("ids").cast("array<string>"), " "), 256),
    }
    decoded_df = decode_documents(
        encode_documents(read_corpus(spark, data_dir), tokenizer).withColumns(
            summary_columns
        ),
        tokenizer,
    )
    return decoded_df.select(
        "doc_id", *summary_columns, sha2("decoded", 256).alias("decoded_sha256")
    )
