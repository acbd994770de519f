"""Pack documents into training sequences that each match the target mixture of sources."""

import math
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_count,
    coalesce,
    col,
    collect_list,
    concat,
    crc32,
    expr,
    isnull,
    lit,
    monotonically_increasing_id,
    rpad,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from tallydesk.llm.batches import (
    SLICE_BYTES,
    to_byte_buffer,
    from_byte_buffer,
    expand_ranges,
    sizes_to_offsets,
    run_start_mask,
    slices,
)
from tallydesk.llm.round_robin import assign_slots, with_forks
from tallydesk.llm.tables import read_corpus
from tallydesk.llm.token_ids import DocumentEncoder, tokenize
from tallydesk.operators.joins import join_skewed_lookup
from tallydesk.operators.ordering import (
    sort_into_blocks,
    with_preceding_aggregates,
    total,
)
from tallydesk.sources.folders import materialize

EOS_TOKEN_ID = 0
SEQUENCE_LENGTH = 1024
MIN_PIECE_TOKENS = 64

# Fixed-point scale for converting normalized mixture weights to integers.
_WEIGHT_UNITS = 1 << 40
_PIECE_SCHEMA = "start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary"


def pack_documents(
    docs_df: DataFrame,
    encoder: DocumentEncoder,
    window: int = SEQUENCE_LENGTH,
    mixture: Mapping[str, float] | None = None,
    min_piece: int = MIN_PIECE_TOKENS,
    windows_per_round: int = 1,
) -> DataFrame:
    """Split ``(doc_id, text, source)`` rows into pieces that fill sequences of ``window`` tokens.

    Each source is a queue of documents in hash order, with no limit on the number of sources. Each round of deficit
    round-robin fills exactly one sequence. A queue sends packets of ``min_piece`` tokens, which must divide the
    window, and carries its deficit forward until it covers a packet. Shorter pieces occur only at document
    boundaries. Every token belongs to exactly one piece, and only the last sequence can be incomplete.

    While no queue is empty, each source's cumulative token count is within ``2 * min_piece`` of its target after
    every sequence, so any single sequence is within ``4 * min_piece``. The typical error is below ``min_piece``.
    Shares follow ``mixture`` and default to the sources' sizes in full packets, so that no source runs out early.
    An exhausted source's share goes to the sources closest in weight. Sources missing from ``mixture`` are scheduled
    after the listed ones, and each source's remainder of fewer than ``min_piece`` tokens comes last.

    Set ``windows_per_round`` to the training batch size to enforce the mixture per batch instead of per sequence.
    Pieces can then be longer by up to that factor.

    Returns ``doc_id``, ``source``, ``start`` and ``length`` in the document, ``doc_tokens``, ``sequence_id``,
    ``offset`` in the sequence, and ``ids`` as little-endian unsigned 32-bit integers.

    Every row is packed without truncation, including rows with null or duplicate IDs. Weight ties are broken by
    source name. Null or empty text yields only the EOS token, a null source is treated as ``""``, other columns are
    ignored, and empty input gives empty output. Tokens are shuffled once, by document, so large sources cause no skew.
    """
    if min(window, windows_per_round, min_piece) < 1 or window % min_piece:
        raise ValueError(
            "The window and the windows per round must be positive, and min_piece must divide the window."
        )
    if not all(0 <= weight < math.inf for weight in (mixture or {}).values()):
        raise ValueError(
            "Every weight must be a finite number, and none may be negative."
        )
    texts_df = docs_df.select(
        "doc_id", coalesce("source", lit("")).alias("source"), "text"
    )
    tokens_df = materialize(
        tokenize(texts_df, encoder).withColumn("serial", monotonically_increasing_id())
    )

    entries_df = tokens_df.select(
        "serial", "source", "n_tokens", xxhash64("doc_id").alias("draw")
    )
    sorted_df = sort_into_blocks(entries_df, ["source"], ["draw", "serial"])
    positions_df = with_preceding_aggregates(
        sorted_df, ["source"], position=total(col("n_tokens"))
    ).select("serial", "source", "position")
    schedule_df = join_skewed_lookup(
        positions_df,
        _build_source_queues(sorted_df, mixture or {}, min_piece),
        ["source"],
    ).drop("source")
    output_schema = StructType(
        [
            *tokens_df.select("doc_id", "source").schema,
            *StructType.fromDDL(_PIECE_SCHEMA),
        ]
    )
    column_names = output_schema.names
    id_type = encoder.id_type
    slots_per_round = window * windows_per_round // min_piece

    def split_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "ids", SLICE_BYTES):
            yield pa.record_batch(
                _pieces(
                    batch,
                    _split_into_packets(batch, min_piece, slots_per_round),
                    window,
                    id_type,
                ),
                column_names,
            )

    return tokens_df.join(schedule_df, "serial").mapInArrow(
        split_documents, output_schema
    )


def _build_source_queues(
    entries_df: DataFrame, mixture: Mapping[str, float], packet_size: int
) -> DataFrame:
    """Return each source's count of full ``packets``, its ``forks``, and its remainder's output offset ``rest_place``."""
    total_weight = sum(mixture.values())
    scaled_weights = {
        source: max(1, round(weight / total_weight * _WEIGHT_UNITS))
        for source, weight in mixture.items()
        if weight
    }
    weights_table = pa.table(
        {
            "source": pa.array(scaled_weights, pa.string()),
            "units": pa.array(scaled_weights.values(), pa.int64()),
        }
    )
    sizes_df = entries_df.groupBy("source").agg(F.sum("n_tokens").alias("size"))
    sources_df = sizes_df.join(
        entries_df.sparkSession.createDataFrame(weights_table), "source", "left"
    ).withColumns(
        {"packets": expr(f"size div {packet_size}"), "rest": col("size") % packet_size}
    )
    sorted_df = sort_into_blocks(sources_df, [], ["source"])
    full_packet_tokens = (sorted_df.agg(F.sum("packets")).first()[0] or 0) * packet_size
    remainders_df = with_preceding_aggregates(
        sorted_df, [], before=total(col("rest"))
    ).withColumn("rest_place", full_packet_tokens + col("before"))

    priority_cols = [
        coalesce("units", "packets").alias("weight"),
        isnull("units").alias("waits"),
    ]
    forks_df = with_forks(
        sorted_df.filter("packets > 0").select("source", "packets", *priority_cols)
    ).select("source", "forks")
    queues_df = remainders_df.join(forks_df, "source", "left").withColumn(
        "forks", coalesce("forks", array())
    )
    return materialize(queues_df.select("source", "packets", "forks", "rest_place"))


def _split_into_packets(
    batch: pa.RecordBatch, packet_size: int, slots_per_round: int
) -> tuple[np.ndarray, ...]:
    """Split documents at packet boundaries. Return each segment's row index, document offset, length and output offset."""
    position, n_tokens, n_packets, remainder_offset = (
        batch[name].to_numpy()
        for name in ("position", "n_tokens", "packets", "rest_place")
    )
    first_packet = position // packet_size
    last_packet = (position + n_tokens - 1) // packet_size
    doc_idx, packet_idx = expand_ranges(first_packet, last_packet - first_packet + 1)
    start = np.maximum(packet_idx * packet_size, position[doc_idx])
    end = np.minimum((packet_idx + 1) * packet_size, (position + n_tokens)[doc_idx])
    output_offset = remainder_offset[doc_idx]
    is_full_packet = packet_idx < n_packets[doc_idx]
    output_offset[is_full_packet] = (
        assign_slots(
            batch["forks"],
            doc_idx[is_full_packet],
            packet_idx[is_full_packet],
            slots_per_round,
        )
        * packet_size
    )
    return (
        doc_idx,
        start - position[doc_idx],
        end - start,
        output_offset + start % packet_size,
    )


def _pieces(
    batch: pa.RecordBatch,
    segments: tuple[np.ndarray, ...],
    window: int,
    id_type: np.dtype,
) -> list[pa.Array]:
    """Merge each document's contiguous segments from `_split_into_packets`, then split them at sequence boundaries."""
    doc_idx, start, length, output_offset = segments
    run_starts = np.flatnonzero(
        run_start_mask(doc_idx) | run_start_mask(output_offset - start)
    )
    doc_idx = doc_idx[run_starts]
    start = start[run_starts]
    length = np.add.reduceat(length, run_starts)
    output_offset = output_offset[run_starts]

    run_idx, sequence_id = expand_ranges(
        output_offset // window,
        (output_offset + length - 1) // window - output_offset // window + 1,
    )
    piece_start = np.maximum(output_offset[run_idx], sequence_id * window)
    sizes = (
        np.minimum((output_offset + length)[run_idx], (sequence_id + 1) * window)
        - piece_start
    )
    token_ids = to_byte_buffer(batch["ids"])[0].view(id_type).astype("<u4")
    doc_id, source, doc_tokens = (
        batch.select(["doc_id", "source", "n_tokens"]).take(doc_idx[run_idx]).columns
    )
    position_cols = [
        pa.array(piece_start + (start - output_offset)[run_idx]),
        pa.array(sizes),
        doc_tokens,
        pa.array(sequence_id),
    ]
    return [
        doc_id,
        source,
        *position_cols,
        pa.array(piece_start % window),
        from_byte_buffer(token_ids, sizes_to_offsets(sizes)),
    ]


def assemble_sequences(
    pieces_df: DataFrame, window: int = SEQUENCE_LENGTH, pad_id: int = EOS_TOKEN_ID
) -> DataFrame:
    """Concatenate pieces into ``(sequence_id, n_tokens, piece_offsets, ids)`` rows for a data loader.

    A short sequence is padded to ``window`` tokens, unless its length is a power of two.
    """
    sequences_df = pieces_df.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list(struct("offset", "ids"))).alias("pieces"),
    )
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece: concat(acc, piece)
    )
    padded_ids = rpad(concatenated_ids, 4 * window, lit(pad_id.to_bytes(4, "little")))
    token_ids = when(bit_count("n_tokens") == 1, concatenated_ids).otherwise(padded_ids)
    return sequences_df.select(
        "sequence_id",
        "n_tokens",
        col("pieces.offset").alias("piece_offsets"),
        token_ids.alias("ids"),
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Pack all documents with sources weighted by size, and return each piece with the CRC-32 of its token IDs."""
    pieces_df = pack_documents(
        read_corpus(spark, data_dir), DocumentEncoder(EOS_TOKEN_ID, tokenizer_path)
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces_df.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
    )
