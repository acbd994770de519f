"""Test conversation repair against a brute-force search over edit sequences. All chat turns are synthetic."""

import heapq
import random
import re
from hashlib import sha256
from itertools import groupby, pairwise, product

import pytest

from tallydesk.llm.conversations import repair_conversations, summarize_repairs
from tallydesk.llm.edit_paths import (
    EMPTY,
    FINISHED,
    EditCosts,
    PathFinder,
    audit_bits,
    decode_weight,
)
from tallydesk.llm.tables import SCHEMAS, read_corpus
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    read_sample_table,
    with_conflicting_columns,
)
from tests.support import make_df, sort_rows, collect_sorted, sample_dir

WHITESPACE = " \t\n\x0b\x0c\r"


def brute_force_repair(
    rows: list[tuple], costs: EditCosts = EditCosts()
) -> tuple[int, str, tuple]:
    """Repair ``(role, text, fault)`` rows by uniform-cost search and return the optimal cost, audit and messages."""
    heap = [(0, "", (), 0)]
    while True:
        cost, audit, messages, position = heapq.heappop(heap)
        role_initials = "".join(role[:1] or "?" for role, _ in messages)
        if position == len(rows) and re.fullmatch("(s?(ua)+)?", role_initials):
            return cost, audit, messages
        if not re.fullmatch("s?(ua)*u?", role_initials):
            continue
        edits = [
            (costs.insert, "I", [(new_role, "")], 0)
            for new_role in ("user", "assistant")
        ]
        for role, text, fault in rows[position : position + 1]:
            edits.append((costs.delete, "D", [], 1))
            if fault not in ("blank", "duplicate"):
                penalty = costs.truncated * (fault == "truncated")
                edits.append((penalty, "K", [(role, text)], 1))
                edits += [
                    (penalty + costs.rerole, "R", [(new_role, text)], 1)
                    for new_role in ("user", "assistant")
                ]
        for edit_cost, edit_code, new_messages, n_consumed in edits:
            heapq.heappush(
                heap,
                (
                    cost + edit_cost,
                    audit + edit_code,
                    (*messages, *new_messages),
                    position + n_consumed,
                ),
            )


def reference_reports(turns: list[tuple]) -> list[tuple]:
    filled_turns = [
        (conv_id, turn, *(" " if value is None else value for value in fields))
        for conv_id, turn, *fields in turns
    ]
    reports = []
    for conv_id, conv_turns in groupby(sort_rows(filled_turns), key=lambda row: row[0]):
        _, turn_numbers, roles, texts = zip(*conv_turns)
        input_messages = list(zip(roles, texts))
        faults = []
        for i, text in enumerate(texts):
            fault_flags = {
                "blank": not text.strip(WHITESPACE),
                "duplicate": input_messages[i] in input_messages[:i],
            }
            fault_flags["truncated"] = not text.strip(WHITESPACE).endswith(
                (".", "!", "?")
            )
            faults.append(
                next((fault for fault in fault_flags if fault_flags[fault]), None)
            )
        distinct_turns = set(turn_numbers) - {None}
        n_missing_turns = (
            max(distinct_turns) - min(distinct_turns) + 1 - len(distinct_turns)
            if distinct_turns
            else 0
        )
        n_invalid_transitions = sum(
            a[:1] + b[:1] not in ("su", "ua", "au") for a, b in pairwise(roles)
        )
        cost, audit, messages = brute_force_repair(list(zip(roles, texts, faults)))
        digest = sha256("\n".join(map(":".join, messages)).encode()).hexdigest()
        fault_counts = map(faults.count, ("blank", "duplicate", "truncated"))
        reports.append(
            (
                conv_id,
                n_missing_turns,
                *fault_counts,
                n_invalid_transitions,
                cost,
                audit,
                digest,
            )
        )
    return reports


def random_turns(n_conversations: int, max_turns: int) -> list[tuple]:
    rng = random.Random(1)
    roles = (
        ["user"] * 5
        + ["assistant"] * 5
        + ["system", "system", "tool", "admin", "", None]
    )
    texts = [
        None,
        "",
        " \n",
        "Yes.",
        "Yes.",
        "and so",
        "Why? \t",
        *[f"Line {i}!" for i in range(20)],
    ]
    return [
        (
            conv_id,
            rng.choice([None, *range(-1, max_turns)]),
            rng.choice(roles),
            rng.choice(texts),
        )
        for conv_id in [None, *range(n_conversations)]
        for _ in range(rng.randint(1, max_turns))
    ]


def make_turns_df(spark, rows: list[tuple]):
    return with_conflicting_columns(
        make_df(spark, SCHEMAS["conversations"], rows)
    ).withColumnsRenamed({"row": "conversation"})


@pytest.mark.parametrize(
    "costs", [EditCosts(), EditCosts(9, 7, 1, 0), EditCosts(2, 2, 2, 1)]
)
def test_shortest_path_matches_brute_force(costs):
    turn_types = [*product("suat", [None, "truncated"]), ("u", "blank")]
    finder = PathFinder(costs)
    for turns in (
        turns for length in range(4) for turns in product(turn_types, repeat=length)
    ):
        actual = decode_weight(finder.lightest(turns, FINISHED)[EMPTY], len(turns))
        assert (
            actual
            == brute_force_repair([(role, "", fault) for role, fault in turns], costs)[
                :2
            ]
        )


def test_weight_encodes_cost_and_padded_audit():
    turns = (("u", None), ("u", "blank"), ("u", None))
    weight = PathFinder(EditCosts()).lightest(turns, FINISHED)[EMPTY]
    assert (
        weight == 0o3_31400000
        and audit_bits(3) == 24
        and decode_weight(weight, 3) == (3, "KDR")
    )


def test_returns_repaired_messages(spark):
    messages = [
        ("system", "Be brief."),
        ("user", "Hi!"),
        ("user", "Hi!"),
        ("user", "Hello."),
        ("user", "And one more"),
    ]
    (repaired,) = repair_conversations(
        make_turns_df(
            spark, [(7, 2 * i, *message) for i, message in enumerate(messages)]
        )
    ).collect()
    assert repaired[:-1] == (7, 0, True, 4, 0, 1, 1, 3, 5, "KKDRD")
    assert repaired.messages == [
        ("system", "Be brief."),
        ("user", "Hi!"),
        ("assistant", "Hello."),
    ]


@pytest.mark.parametrize("segment_rows", [1, 3, 1024])
def test_edge_case_repairs_are_independent_of_segment_size(scattered, segment_rows):
    rows = random_turns(150, 7) + [
        (-1, 0, "user", text and text + ".") for text in EDGE_CASE_TEXTS[4:]
    ]
    reports_df = summarize_repairs(
        repair_conversations(make_turns_df(scattered, rows), segment_rows=segment_rows)
    )
    assert collect_sorted(reports_df) == reference_reports(rows)


def test_skewed_conversation_is_segmented_without_data_loss(scattered):
    rng = random.Random(2)
    roles = rng.choices(["user", "assistant"], k=6000)
    rows = [
        (5, turn // 2, role, f"Line {rng.randrange(9000)}.")
        for turn, role in enumerate(roles)
    ]
    turns_df = make_turns_df(scattered, rows + random_turns(3, 5))
    segmented_df = repair_conversations(turns_df, EditCosts(3, 4, 2), segment_rows=100)
    assert segmented_df.filter("conv_id = 5").count() == 60
    unsegmented_df = repair_conversations(
        turns_df, EditCosts(3, 4, 2), segment_rows=10_000
    )
    assert collect_sorted(summarize_repairs(segmented_df)) == collect_sorted(
        summarize_repairs(unsegmented_df)
    )


def test_expected_conversation_without_rows_is_reported_as_empty(spark):
    empty_df = repair_conversations(make_turns_df(spark, []))
    assert empty_df.count() == summarize_repairs(empty_df).count() == 0
    reports_df = summarize_repairs(
        empty_df,
        expected=make_turns_df(
            spark, [(3, 0, "user", "Lost."), (3, 1, "user", "Too.")]
        ),
    )
    assert collect_sorted(reports_df) == [
        (3, 0, 0, 0, 0, 0, 0, "", sha256().hexdigest())
    ]


def test_sample_data_repairs_match_reference(spark):
    rows = [tuple(row.values()) for row in read_sample_table("conversations")]
    repaired_df = repair_conversations(
        read_corpus(spark, sample_dir("sf0.01"), "conversations")
    )
    assert collect_sorted(summarize_repairs(repaired_df)) == reference_reports(rows)
