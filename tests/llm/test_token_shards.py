"""Test that token IDs round-trip through seekable shards and that corruption is detected and located."""

import io
import json
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings, strategies
from pyspark.errors import AnalysisException, PythonException

from tallydesk.llm import token_ids
from tallydesk.llm.seekable import CorruptFileError, SeekableReader, SeekableWriter
from tallydesk.llm.token_ids import DocumentEncoder
from tallydesk.llm.token_shards import (
    read_token_shards,
    token_shard_digests,
    write_token_shards,
)
from tallydesk.llm.word_memory import WordCache
from tests.llm.corpus import (
    token_ids_crc32,
    documents,
    edge_case_rows,
    read_sample_table,
    tricky_texts,
    unpack_token_ids,
    reference_token_ids,
)
from tests.support import sort_rows, collect_sorted, sample_dir

ENCODER = DocumentEncoder(end_id=2)
FRAMES = [b"first" * 50, bytes(range(256)), b"last"]


def encode_texts(encoder: DocumentEncoder, texts: list[str]) -> list[list[int]]:
    _, ids = encoder.encode(pa.array(texts, pa.string()))
    return [np.frombuffer(row, encoder.id_type).tolist() for row in ids.to_pylist()]


def make_seekable_file() -> bytearray:
    writer = SeekableWriter(sink := io.BytesIO())
    for content in FRAMES:
        writer.add(content)
    writer.finish(b"the index")
    return bytearray(sink.getvalue())


@settings(max_examples=300, deadline=None, database=None)
@given(strategies.lists(tricky_texts, min_size=1, max_size=4))
def test_per_word_encoding_matches_whole_text_encoding(texts):
    assert encode_texts(ENCODER, texts) == [
        reference_token_ids(text, 2) for text in texts
    ]


@pytest.mark.parametrize("memory_bytes", [1 << 10, 1 << 16])
def test_word_cache_handles_slot_collisions_and_long_shared_prefixes(
    monkeypatch, memory_bytes
):
    monkeypatch.setattr(token_ids, "MEMORY_BYTES", memory_bytes)
    encoder = DocumentEncoder(end_id=2)
    similar_words = [
        f" {'q' * length}{suffix}"
        for length in range(21, 26)
        for suffix in ("", "a", "b", "\x00", "'s", "é.")
    ]
    for text in [
        *similar_words,
        *similar_words[::-1],
        *[row["text"] for row in read_sample_table("documents", "sf0.001")],
    ]:
        assert encode_texts(encoder, [text or ""]) == [reference_token_ids(text, 2)]


def test_cached_words_are_not_reencoded():
    cache = WordCache(np.dtype("u1"), 1 << 16)
    encode_calls = []

    def fake_encode(words: pa.Array) -> pa.Array:
        encode_calls.append(words.to_pylist())
        return words

    for words in ([b"to", b"be", b"to"], [b"be", b"or", b"to"]):
        assert cache.ids_of(pa.array(words), fake_encode)[0].tobytes() == b"".join(
            words
        )
    assert encode_calls == [[b"to", b"be"], [b"or"]]


def test_encoding_matches_reference_with_full_cache_and_wide_ids(monkeypatch):
    monkeypatch.setattr(token_ids, "MEMORY_BYTES", 12)
    encoder = DocumentEncoder(end_id=70_000)
    for text in ("one two three four five", "five four six one", "seven two six"):
        assert encode_texts(encoder, [text]) == [reference_token_ids(text, 70_000)]


def test_rejects_tokenizer_incompatible_with_per_word_encoding(tmp_path):
    (tmp_path / "other.json").write_text(
        json.dumps({"normalizer": {"type": "NFC"}, "pre_tokenizer": None})
    )
    with pytest.raises(ValueError, match="byte-level"):
        DocumentEncoder(0, str(tmp_path / "other.json"))


def test_seekable_file_is_valid_zstandard():
    file_bytes = bytes(make_seekable_file())
    reader = SeekableReader(pa.BufferReader(file_bytes))
    assert (reader.index, reader.frames(1, 3)) == (b"the index", FRAMES[1:])
    assert zstandard.ZstdDecompressor().stream_reader(
        file_bytes, read_across_frames=True
    ).read() == b"".join(FRAMES)


@pytest.mark.parametrize(
    "damaged, complaint",
    [(b"last", "Frame 2"), (b"the index", "index"), (b"\xb1\xea", "table")],
)
def test_detects_corruption(damaged, complaint):
    file_bytes = make_seekable_file()
    file_bytes[file_bytes.rindex(damaged)] ^= 1
    with pytest.raises(CorruptFileError, match=complaint):
        SeekableReader(pa.BufferReader(bytes(file_bytes))).frames(0, 3)


def test_edge_case_rows_round_trip_in_id_order_across_shards_and_frames(
    scattered, tmp_path
):
    rows = edge_case_rows()
    output_dir = str(tmp_path / "with space")
    write_token_shards(
        documents(scattered, rows[::-1]),
        output_dir,
        ENCODER,
        shard_tokens=10,
        frame_bytes=1000,
    )
    actual = read_token_shards(scattered, output_dir).orderBy("start").collect()

    assert [row.doc_id for row in actual] == [doc_id for doc_id, *_ in sort_rows(rows)]
    assert [row.start for row in actual] == [
        0,
        *accumulate(row.n_tokens for row in actual[:-1]),
    ]
    expected = sort_rows(
        (doc_id, reference_token_ids(text, 2)) for doc_id, text, *_ in rows
    )
    assert (
        sort_rows((row.doc_id, unpack_token_ids(row.ids)) for row in actual) == expected
    )


def test_decompresses_only_requested_documents_from_listed_shards(spark, tmp_path):
    docs = documents(spark, [(doc_id, f"text {doc_id}") for doc_id in range(6)])
    write_token_shards(docs, str(tmp_path), ENCODER, shard_tokens=12)
    first_shard, second_shard = sorted(tmp_path.glob("*.zst"))
    (tmp_path / "tokens-of-a-lost-task.zst").write_bytes(b"half written")
    assert read_token_shards(spark, str(tmp_path)).count() == 6

    first_shard.write_bytes(b"\xff" + first_shard.read_bytes()[1:])
    second_shard.write_bytes(b"")
    actual = read_token_shards(spark, str(tmp_path), [3, 1, -7]).collect()
    expected = [
        (3 * doc_id, reference_token_ids(f"text {doc_id}", 2)) for doc_id in (1, 3)
    ]
    assert [(row.start, unpack_token_ids(row.ids)) for row in actual] == expected
    with pytest.raises(PythonException, match="Frame 0"):
        read_token_shards(spark, str(tmp_path), [0]).collect()


def test_empty_input_writes_empty_store_that_is_not_overwritten(spark, tmp_path):
    write_token_shards(documents(spark, []), str(tmp_path), ENCODER)
    assert read_token_shards(spark, str(tmp_path)).count() == 0
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_shards(documents(spark, [(1, "a")]), str(tmp_path), ENCODER)


def test_sample_digests_match_reference(spark):
    ids_by_doc = dict(
        sorted(
            (row["doc_id"], reference_token_ids(row["text"], 2))
            for row in read_sample_table("documents", "sf0.001")
        )
    )
    starts = accumulate(map(len, ids_by_doc.values()), initial=0)
    expected = [
        (doc_id, start, len(ids), token_ids_crc32(ids))
        for (doc_id, ids), start in zip(ids_by_doc.items(), starts)
    ]
    assert collect_sorted(token_shard_digests(spark, sample_dir("sf0.001"))) == expected
