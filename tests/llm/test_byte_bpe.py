"""Test that chunked encoding matches tiktoken on the full text and that decoding is lossless."""

import base64
import os
from hashlib import sha256
from pathlib import Path

import tiktoken
from hypothesis import given, settings, strategies

from tallydesk.llm.byte_bpe import (
    SPLIT_PATTERN,
    ByteBpe,
    byte_bpe_round_trip,
    decode_documents,
    encode_documents,
    split_at_safe_boundaries,
)
from tests.llm.corpus import documents, edge_case_rows, read_sample_table, tricky_texts
from tests.support import make_df, sort_rows, collect_sorted, sample_dir

RANK_LINES = (
    Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken").read_bytes().splitlines()
)
RANKS = {
    base64.b64decode(token): int(rank) for token, rank in map(bytes.split, RANK_LINES)
}
REFERENCE_ENCODING = tiktoken.Encoding(
    "whole", pat_str=SPLIT_PATTERN, mergeable_ranks=RANKS, special_tokens={}
)
SMALL_CHUNK_TOKENIZERS = [ByteBpe(chunk_chars=size) for size in (1, 3)]


@settings(max_examples=1000, deadline=None, database=None)
@given(tricky_texts, strategies.sampled_from(SMALL_CHUNK_TOKENIZERS))
def test_splitting_at_safe_boundaries_preserves_token_ids(text, bpe):
    assert bpe.encode(text).tolist() == REFERENCE_ENCODING.encode_ordinary(text)


def test_splits_text_without_spaces():
    assert max(map(len, split_at_safe_boundaries("a,b;" * 100, 10))) <= 12


def test_long_runs_of_whitespace_and_letters_round_trip():
    bpe = ByteBpe()
    text = "a" + " " * 1_500_000 + "b" * 1_500_000 + "\n" * 1_500_000
    assert bpe.decode(bpe.encode(text).tolist()) == text.encode()


def test_edge_case_rows_round_trip(spark):
    rows = edge_case_rows()
    bpe = ByteBpe(chunk_chars=500)
    encoded_df = encode_documents(documents(spark, rows), bpe)
    assert collect_sorted(encoded_df) == sort_rows(
        (doc_id, REFERENCE_ENCODING.encode_ordinary(text or ""))
        for doc_id, text, *_ in rows
    )
    expected = sort_rows((doc_id, (text or "").encode()) for doc_id, text, *_ in rows)
    assert collect_sorted(decode_documents(encoded_df, bpe)) == expected
    assert (
        decode_documents(encode_documents(documents(spark, []), bpe), bpe).count() == 0
    )


def test_partial_utf8_character_decodes_to_raw_bytes(spark):
    first_id, *remaining_ids = REFERENCE_ENCODING.encode_ordinary("語")
    encoded_df = make_df(
        spark,
        "part int, ids array<int>",
        [(1, [first_id]), (2, remaining_ids), (3, None)],
    )
    (_, head), (_, tail), (_, null_result) = collect_sorted(
        decode_documents(encoded_df, ByteBpe())
    )
    assert head and tail and head + tail == "語".encode() and null_result is None


def test_sample_data_digests_match_reference(spark):
    expected = []
    for row in read_sample_table("documents", "sf0.001"):
        token_ids = REFERENCE_ENCODING.encode_ordinary(row["text"])
        digests = [
            sha256(text.encode()).hexdigest()
            for text in (" ".join(map(str, token_ids)), row["text"])
        ]
        expected.append((row["doc_id"], len(token_ids), *digests))
    assert collect_sorted(byte_bpe_round_trip(spark, sample_dir("sf0.001"))) == sorted(
        expected
    )
