"""Store token ids in seekable Zstandard shards that support random access by document.

Each document has its own frames, recorded in the shard's index. A Parquet ``manifest`` next to the shards
lists them in order. Each task attempt writes unique file names and Spark commits the manifest last, so
orphaned files from failed or retried tasks are never read.
"""

from collections.abc import Collection, Iterator
from itertools import chain, count
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, xxhash64, zeroifnull
from pyspark.sql.pandas.types import from_arrow_schema

from tallydesk.llm.batches import (
    SLICE_BYTES,
    from_byte_buffer,
    sizes_to_offsets,
    broadcast_with_code,
    run_start_mask,
    sanitized_text,
    slices,
    find_run_bounds,
)
from tallydesk.llm.seekable import SeekableReader, SeekableWriter
from tallydesk.llm.tables import read_corpus
from tallydesk.llm.token_ids import DocumentEncoder
from tallydesk.sources.folders import hadoop_path, new_scratch_dir

END_ID = 2
SHARD_TOKENS = 1 << 27
SHARD_DOCUMENTS = 1 << 20
FRAME_BYTES = 1 << 20

_INDEX_ENTRY_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<i8"), ("n_frames", "<u4")]
)
_SHARD_SCHEMA = pa.schema(
    [("file", pa.string())]
    + [
        (name, pa.int64())
        for name in (
            "part",
            "number",
            "id_bytes",
            "first_id",
            "last_id",
            "n_docs",
            "n_tokens",
        )
    ]
)
_DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "n_tokens": pa.int64(),
        "ids": pa.binary(),
    }
)


def write_token_shards(
    docs: DataFrame,
    shard_dir: str,
    encoder: DocumentEncoder,
    shard_tokens: int = SHARD_TOKENS,
    frame_bytes: int = FRAME_BYTES,
) -> None:
    """Tokenize ``(doc_id, text)`` and write the token ids in ascending ``doc_id`` order, ignoring other columns.

    All rows are written, including duplicates. Null ids sort first, and ties are broken by a hash of the text.
    Null or empty text yields only the EOS token, and long text spans multiple frames. Empty input produces
    an empty manifest. The write fails if the directory already has a manifest.
    """
    uri = _resolve_folder_uri(docs.sparkSession, shard_dir)
    id_bytes = encoder.id_type.itemsize
    broadcast_encoder = broadcast_with_code(docs.sparkSession, encoder)

    # Encode and write in one step so that each task needs one Python worker instead of two.
    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        fs.create_dir(root)
        partition_id = TaskContext.get().partitionId()
        rows = _iter_encoded_rows(batches, broadcast_encoder.value)
        for shard_index, first_row in zip(count(), rows):
            file_name = f"tokens-{partition_id:06d}-{shard_index:03d}-{uuid4().hex}.zst"
            with fs.open_output_stream(
                f"{root}/{file_name}", compression=None, buffer_size=1 << 20
            ) as sink:
                stats = _write_shard(
                    SeekableWriter(sink),
                    chain([first_row], rows),
                    shard_tokens,
                    frame_bytes,
                )
            shard = {
                "file": file_name,
                "part": partition_id,
                "number": shard_index,
                "id_bytes": id_bytes,
                **stats,
            }
            yield pa.RecordBatch.from_pylist([shard], _SHARD_SCHEMA)

    ordered = docs.select(col("doc_id").cast("bigint"), "text").orderBy(
        "doc_id", xxhash64("text")
    )
    shards = ordered.withColumn("text", sanitized_text()).mapInArrow(
        write_partition, from_arrow_schema(_SHARD_SCHEMA)
    )
    # This unpartitioned window is the only global step, and it processes just one row per shard.
    window = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    shards.withColumn(
        "start", zeroifnull(F.sum("n_tokens").over(window))
    ).write.parquet(f"{shard_dir}/manifest")


def read_token_shards(
    spark: SparkSession, shard_dir: str, doc_ids: Collection[int] | None = None
) -> DataFrame:
    """Read all documents, or those with the given ids, as ``(doc_id, start, n_tokens, ids)``.

    ``start`` is the document's global token offset, and ``ids`` holds little-endian unsigned 32-bit
    integers. Only the shards and frames of the requested documents are opened and decompressed. Unknown
    ids are ignored, and a corrupt frame fails the read.
    """
    uri = _resolve_folder_uri(spark, shard_dir)
    sorted_ids = None if doc_ids is None else np.array(sorted(doc_ids), np.int64)

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        for shard in (row for batch in batches for row in batch.to_pylist()):
            if sorted_ids is None or _may_contain_ids(shard, sorted_ids):
                with fs.open_input_file(f"{root}/{shard['file']}") as source:
                    yield from _read_shard_documents(
                        SeekableReader(source), shard, sorted_ids
                    )

    manifest = spark.read.parquet(f"{shard_dir}/manifest")
    return manifest.repartition(max(1, manifest.count())).mapInArrow(
        read_shards, from_arrow_schema(_DOCUMENT_SCHEMA)
    )


def _iter_encoded_rows(
    batches: Iterator[pa.RecordBatch], encoder: DocumentEncoder
) -> Iterator[dict]:
    for batch in slices(batches, "text", SLICE_BYTES):
        n_tokens, ids = encoder.encode(batch["text"])
        yield from pa.record_batch(
            {"doc_id": batch["doc_id"], "n_tokens": n_tokens, "ids": ids}
        ).to_pylist()


def _write_shard(
    writer: SeekableWriter, rows: Iterator[dict], shard_tokens: int, frame_bytes: int
) -> dict:
    """Write rows until the shard is full, and return its statistics for the manifest."""
    entries, n_tokens = [], 0
    for row in rows:
        frame_starts = range(0, len(row["ids"]), frame_bytes)
        for start in frame_starts:
            writer.add(row["ids"][start : start + frame_bytes])
        entries.append(
            (
                row["doc_id"] or 0,
                row["doc_id"] is not None,
                row["n_tokens"],
                len(frame_starts),
            )
        )
        n_tokens += row["n_tokens"]
        if n_tokens >= shard_tokens or len(entries) >= SHARD_DOCUMENTS:
            break
    index = np.array(entries, _INDEX_ENTRY_DTYPE)
    writer.finish(index.tobytes())
    doc_ids = index["doc_id"][index["has_id"]].tolist() or [None]
    return {
        "first_id": doc_ids[0],
        "last_id": doc_ids[-1],
        "n_docs": len(index),
        "n_tokens": n_tokens,
    }


def _may_contain_ids(shard: dict, sorted_ids: np.ndarray) -> bool:
    min_id = shard["first_id"]
    max_id = shard["last_id"]
    return min_id is not None and np.searchsorted(sorted_ids, min_id) < np.searchsorted(
        sorted_ids, max_id, "right"
    )


def _read_shard_documents(
    reader: SeekableReader, shard: dict, doc_ids: np.ndarray | None
) -> Iterator[pa.RecordBatch]:
    """Read the requested documents from a shard, batching adjacent ones into reads of about a million tokens."""
    index = np.frombuffer(reader.index, _INDEX_ENTRY_DTYPE)
    token_offsets = sizes_to_offsets(index["n_tokens"])
    frame_offsets = sizes_to_offsets(index["n_frames"])
    selected = np.arange(len(index))
    if doc_ids is not None:
        selected = selected[index["has_id"] & np.isin(index["doc_id"], doc_ids)]
    is_run_start = run_start_mask(selected - np.arange(len(selected))) | run_start_mask(
        token_offsets[selected] >> 20
    )
    for run_start, run_end in find_run_bounds(np.cumsum(is_run_start)):
        start = selected[run_start]
        end = selected[run_end - 1] + 1
        ids = np.frombuffer(
            b"".join(reader.frames(frame_offsets[start], frame_offsets[end])),
            f"<u{shard['id_bytes']}",
        )
        columns = [
            pa.array(
                index["doc_id"][start:end].copy(), mask=~index["has_id"][start:end]
            ),
            pa.array(shard["start"] + token_offsets[start:end]),
            pa.array(np.diff(token_offsets[start : end + 1])),
            from_byte_buffer(
                ids.astype("<u4"), token_offsets[start : end + 1] - token_offsets[start]
            ),
        ]
        yield pa.record_batch(columns, _DOCUMENT_SCHEMA)


def _resolve_folder_uri(spark: SparkSession, directory: str) -> str:
    """Return the directory's fully qualified URI, so that tasks use the same file system as Spark."""
    fs, path = hadoop_path(spark, directory)
    return fs.makeQualified(path).toUri().toASCIIString()


def token_shard_digests(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Write all documents to token shards, then read back each one's offset, token count and CRC-32."""
    shard_dir = new_scratch_dir(spark, "tokens")
    write_token_shards(
        read_corpus(spark, data_dir), shard_dir, DocumentEncoder(END_ID, tokenizer_path)
    )
    return read_token_shards(spark, shard_dir).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )
