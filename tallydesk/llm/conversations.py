"""Detect faults in chat conversations and repair them with minimum-cost edits.

The input has one row per turn: ``(conv_id, turn, role, text)``. Rows are ordered by turn, nulls first, with ties broken
by role and then text. A null role or text becomes a single space, and rows with a null ``conv_id`` form one conversation.
Each row is labelled with the first fault that applies:

- ``blank``: the text contains only ASCII whitespace. The row is deleted.
- ``duplicate``: an earlier row has the same role and text, including fully duplicated rows. The row is deleted.
- ``truncated``: the text does not end in ``.``, ``!`` or ``?``. The row may be kept with a penalty.

No task holds more than one segment of a conversation at once. Nearly all conversations fit in a single segment and are
shuffled once. Longer ones are split into segments, and shortest paths between all pairs of states are computed for each
in parallel. These path weights determine each segment's entry and exit state on the overall shortest path.
"""

from collections import Counter
from collections.abc import Iterator
from hashlib import sha256
from itertools import chain, pairwise
from string import whitespace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    desc,
    expr,
    floor,
    lit,
    make_valid_utf8,
    min_by,
    monotonically_increasing_id,
    octet_length,
    sha2,
    sort_array,
    struct,
    transform,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallydesk.llm.batches import slices
from tallydesk.llm.edit_paths import (
    BLANK,
    DUPLICATE,
    EMPTY,
    FAULTS,
    FINISHED,
    STATES,
    TRUNCATED,
    EditCosts,
    TurnLabel,
    PathFinder,
    apply_edits,
    audit_bits,
    decode_weight,
)
from tallydesk.operators.joins import join_null_safe, join_skewed_lookup
from tallydesk.operators.ordering import (
    sort_into_blocks,
    with_preceding_aggregates,
    previous_value,
    total,
)
from tallydesk.sources.folders import materialize

SEGMENT_ROWS = 1024
# Every ROW_BYTES of text counts as an extra row, which caps a segment at about 4 MB plus one text.
ROW_BYTES = 4096
COUNT_COLUMNS = ["gaps", *FAULTS, "illegal", "cost"]

_VALID_ROLE_PAIRS = {"su", "ua", "au"}
_SEGMENT_KEY = ["conversation", "segment"]
_TOTALS_SCHEMA = (
    ", ".join(f"{name} bigint" for name in COUNT_COLUMNS) + ", audit string"
)
_CROSSINGS_SCHEMA = (
    "n_rows int, crossings array<struct<entry: int, exit: int, weight: binary>>"
)


def repair_conversations(
    turns_df: DataFrame,
    costs: EditCosts = EditCosts(),
    segment_rows: int = SEGMENT_ROWS,
) -> DataFrame:
    """Repair conversations and return segments: ``conv_id``, ``segment``, `COUNT_COLUMNS`, ``audit`` and ``messages``.

    ``is_whole`` is true if the segment covers its entire conversation. Otherwise, concatenate audits and messages in
    ``segment`` order and sum the counts; the result is independent of segment boundaries. ``gaps`` counts missing
    turn numbers, and ``illegal`` counts adjacent role pairs other than system-user, user-assistant and assistant-user.
    Cost ties are broken by the ASCII order of the audit string. Texts are never split or truncated, other
    columns are ignored, and empty input produces empty output.
    """
    role, text = (
        make_valid_utf8(coalesce(name, lit(" "))).alias(name)
        for name in ("role", "text")
    )
    # Wrap the ID in a struct to make the join key null-safe.
    rows_df = turns_df.select(
        struct("conv_id").alias("conversation"), col("turn").cast("bigint"), role, text
    )
    oversized_df = materialize(
        rows_df.groupBy("conversation")
        .agg(F.sum(_row_weight()).alias("load"))
        .where(f"load > {segment_rows}")
    )
    if oversized_df.isEmpty():
        return _repair_segments(_to_single_segment(rows_df), costs, is_whole=True)
    whole_df = _to_single_segment(
        join_skewed_lookup(rows_df, oversized_df, ["conversation"], "left_anti")
    )
    segments_df = _split_into_segments(
        join_skewed_lookup(rows_df, oversized_df, ["conversation"], "left_semi"),
        segment_rows,
    )
    segments_df = segments_df.join(
        _compute_boundary_states(segments_df, costs), _SEGMENT_KEY
    )
    return _repair_segments(whole_df, costs, is_whole=True).unionByName(
        _repair_segments(segments_df, costs, is_whole=False)
    )


def summarize_repairs(
    repaired_df: DataFrame, expected: DataFrame | None = None
) -> DataFrame:
    """Return one row per conversation: ``conv_id``, `COUNT_COLUMNS`, ``audit`` and ``repaired_sha256``.

    The digest covers the messages formatted as ``role:text`` lines; long conversations are hashed incrementally by
    segment. A ``conv_id`` in ``expected`` with no rows gets zero counts, an empty audit and the empty-string digest.
    """
    lines = transform(
        "messages", lambda message: concat_ws(":", message["role"], message["text"])
    )
    serialized_df = repaired_df.select(
        "conv_id",
        "segment",
        "is_whole",
        *COUNT_COLUMNS,
        "audit",
        array_join(lines, "\n").alias("text"),
    )
    whole_df = serialized_df.where("is_whole").select(
        "conv_id", *COUNT_COLUMNS, "audit", sha2("text", 256).alias("repaired_sha256")
    )
    arrow_schema = to_arrow_schema(whole_df.schema)

    def merge_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        audits = []
        digest = sha256()
        separator = ""
        segments = (
            segment
            for batch in slices(batches, "text", 1 << 22)
            for segment in batch.to_pylist()
        )
        for segment, next_segment in pairwise(chain(segments, [None])):
            counts.update({name: segment[name] for name in COUNT_COLUMNS})
            audits.append(segment["audit"])
            if segment["text"]:
                digest.update((separator + segment["text"]).encode())
                separator = "\n"
            if not next_segment or next_segment["conv_id"] != segment["conv_id"]:
                summary = {
                    **segment,
                    **counts,
                    "audit": "".join(audits),
                    "repaired_sha256": digest.hexdigest(),
                }
                yield pa.RecordBatch.from_pylist([summary], arrow_schema)
                counts = Counter()
                audits = []
                digest = sha256()
                separator = ""

    segments_df = (
        serialized_df.where("NOT is_whole")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "segment")
    )
    summary_df = whole_df.unionByName(
        segments_df.mapInArrow(merge_segments, whole_df.schema)
    )
    if expected is None:
        return summary_df
    defaults = {
        **dict.fromkeys(COUNT_COLUMNS, 0),
        "audit": "",
        "repaired_sha256": sha256().hexdigest(),
    }
    return join_null_safe(
        expected.select("conv_id").distinct(), summary_df, ["conv_id"], "left"
    ).fillna(defaults)


def _row_weight() -> Column:
    return 1 + floor(octet_length("text") / ROW_BYTES)


def _collect_sorted_rows(seen_before: Column) -> Column:
    row = struct("turn", "role", "text", seen_before.alias("seen_before"))
    return sort_array(collect_list(row)).alias("rows")


def _to_single_segment(rows_df: DataFrame) -> DataFrame:
    null_previous_row = lit(None).cast("struct<turn: bigint, role: string>")
    segment_columns = {"segment": lit(0).cast("bigint"), "before": null_previous_row}
    whole_df = rows_df.groupBy("conversation").agg(_collect_sorted_rows(lit(False)))
    return whole_df.withColumns(
        {**segment_columns, "entry": lit(EMPTY), "exit": lit(FINISHED)}
    )


def _split_into_segments(rows_df: DataFrame, segment_rows: int) -> DataFrame:
    """Split conversations into segments, adding the preceding row (``before``) and flagging texts seen in earlier ones."""
    numbered_df = materialize(
        rows_df.withColumn("serial", monotonically_increasing_id())
    )
    sorted_df = sort_into_blocks(
        numbered_df, ["conversation"], ["turn", "role", "text", "serial"]
    )
    positioned_df = with_preceding_aggregates(
        sorted_df,
        ["conversation"],
        position=total(_row_weight()),
        before=previous_value(struct("turn", "role")),
    )
    content_hash = sha2(concat(sha2("role", 256), "text"), 256)
    positioned_df = positioned_df.withColumns(
        {"segment": expr(f"position div {segment_rows}"), "content": content_hash}
    )
    first_seen_df = positioned_df.groupBy("conversation", "content").agg(
        F.min("segment").alias("first_segment")
    )
    by_segment = join_skewed_lookup(
        positioned_df, first_seen_df, ["conversation", "content"]
    ).groupBy(*_SEGMENT_KEY)
    previous_row = min_by("before", "position").alias("before")
    return materialize(
        by_segment.agg(
            _collect_sorted_rows(col("first_segment") < col("segment")), previous_row
        )
    )


def _compute_boundary_states(segments_df: DataFrame, costs: EditCosts) -> DataFrame:
    """Compute each segment's entry and exit state on the shortest path through its conversation."""
    weights_schema = StructType(
        [
            *segments_df.select(*_SEGMENT_KEY).schema,
            *StructType.fromDDL(_CROSSINGS_SCHEMA),
        ]
    )
    states_schema = StructType(
        [
            *segments_df.select(*_SEGMENT_KEY).schema,
            *StructType.fromDDL("entry int, exit int"),
        ]
    )
    weights_arrow_schema = to_arrow_schema(weights_schema)
    states_arrow_schema = to_arrow_schema(states_schema)

    def compute_path_weights(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        finder = PathFinder(costs)
        for segments in _iter_row_batches(batches):
            for segment in segments:
                labels = _label_turns(segment["rows"])
                segment["n_rows"] = len(labels)
                segment["crossings"] = [
                    (
                        entry_state,
                        exit_state,
                        weight.to_bytes(weight.bit_length() // 8 + 1),
                    )
                    for exit_state in (*STATES, FINISHED)
                    for entry_state, weight in finder.lightest(
                        labels, exit_state
                    ).items()
                ]
            yield pa.RecordBatch.from_pylist(segments, weights_arrow_schema)

    def select_boundary_states(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        cost_to_go = {FINISHED: 0}
        exit_states = bytearray()
        segment_ids = []
        reversed_segments = (
            segment
            for batch in slices(batches, "crossings", 1 << 12)
            for segment in batch.to_pylist()
        )
        for segment, previous_segment in pairwise(chain(reversed_segments, [None])):
            cost_to_go, exit_by_entry = _backward_step(segment, cost_to_go)
            exit_states += bytes(exit_by_entry[state] for state in STATES)
            segment_ids.append(segment["segment"])
            if (
                not previous_segment
                or previous_segment["conversation"] != segment["conversation"]
            ):
                states = _trace_states(exit_states)
                conversation = pa.repeat(
                    pa.scalar(segment["conversation"], states_arrow_schema[0].type),
                    len(segment_ids),
                )
                yield pa.record_batch(
                    [conversation, segment_ids[::-1], states[:-1], states[1:]],
                    schema=states_arrow_schema,
                )
                cost_to_go = {FINISHED: 0}
                exit_states = bytearray()
                segment_ids = []

    weights_df = (
        segments_df.select(*_SEGMENT_KEY, "rows")
        .mapInArrow(compute_path_weights, weights_schema)
        .repartition("conversation")
    )
    return weights_df.sortWithinPartitions("conversation", desc("segment")).mapInArrow(
        select_boundary_states, states_schema
    )


def _backward_step(
    segment: dict, cost_to_go: dict[int, int]
) -> tuple[dict[int, int], dict[int, int]]:
    """Return the minimum cost to the end of the conversation and the best exit state, both keyed by entry state.

    Two paths from the same state differ in this segment's audit, so later segments only add to the high (cost) bits.
    """
    bits, best = audit_bits(segment["n_rows"]), {}
    for entry_state, exit_state, weight in map(dict.values, segment["crossings"]):
        if exit_state in cost_to_go:
            path = (
                int.from_bytes(weight) + (cost_to_go[exit_state] << bits),
                exit_state,
            )
            best[entry_state] = min(path, best.get(entry_state, path))
    return {state: path[0] >> bits for state, path in best.items()}, {
        state: path[1] for state, path in best.items()
    }


def _trace_states(exit_states: bytearray) -> np.ndarray:
    """Reconstruct the boundary states from per-segment entry-to-exit tables, stored in reverse segment order."""
    states = [EMPTY]
    for offset in range(len(exit_states) - len(STATES), -1, -len(STATES)):
        states.append(exit_states[offset + states[-1]])
    return np.array(states, np.int32)


def _repair_segments(
    segments_df: DataFrame, costs: EditCosts, is_whole: bool
) -> DataFrame:
    result_fields = StructType.fromDDL(
        f"{_TOTALS_SCHEMA}, messages array<struct<role: string, text: string>>"
    )
    output_schema = StructType(
        [*segments_df.select(*_SEGMENT_KEY).schema, *result_fields]
    )
    arrow_schema = to_arrow_schema(output_schema)

    def repair_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = PathFinder(costs)
        for segments in _iter_row_batches(batches):
            yield pa.RecordBatch.from_pylist(
                [segment | _repair_segment(segment, finder) for segment in segments],
                arrow_schema,
            )

    repaired_df = segments_df.mapInArrow(repair_batches, output_schema)
    return repaired_df.select(
        "conversation.conv_id",
        "segment",
        lit(is_whole).alias("is_whole"),
        *result_fields.names,
    )


def _iter_row_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list[dict]]:
    return (batch.to_pylist() for batch in slices(batches, "rows", SEGMENT_ROWS))


def _repair_segment(segment: dict, finder: PathFinder) -> dict:
    rows = segment["rows"]
    entry_state = segment["entry"]
    labels = _label_turns(segment["rows"])
    cost, audit = decode_weight(
        finder.lightest(labels, segment["exit"])[entry_state], len(rows)
    )
    rows_with_context = [segment["before"], *rows] if segment["before"] else rows
    turns = [row["turn"] for row in rows_with_context if row["turn"] is not None]
    faults = [fault for _, fault in labels]
    return {
        "gaps": sum(
            max(0, current - previous - 1) for previous, current in pairwise(turns)
        ),
        **{fault: faults.count(fault) for fault in FAULTS},
        "illegal": sum(
            a["role"][:1] + b["role"][:1] not in _VALID_ROLE_PAIRS
            for a, b in pairwise(rows_with_context)
        ),
        "cost": cost,
        "audit": audit,
        "messages": apply_edits(
            audit, [(row["role"], row["text"]) for row in rows], entry_state
        ),
    }


def _label_turns(rows: list[dict]) -> tuple[TurnLabel, ...]:
    labels, seen = [], set()
    for row in rows:
        dedup_key = (row["role"], row["text"])
        stripped_text = row["text"].rstrip(whitespace)
        if not stripped_text:
            fault = BLANK
        elif row["seen_before"] or dedup_key in seen:
            fault = DUPLICATE
        else:
            fault = None if stripped_text[-1] in ".!?" else TRUNCATED
        seen.add(dedup_key)
        labels.append((row["role"][:1], fault))
    return tuple(labels)
