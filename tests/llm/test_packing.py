"""Packing preserves all tokens, fills each sequence with the target mixture, and matches a sequential round robin."""

import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import accumulate

import numpy as np
import pytest

from tallydesk.llm.batches import expand_ranges
from tallydesk.llm.packing import assemble_sequences, pack_documents, packed_pieces
from tallydesk.llm.round_robin import assign_slots, with_forks
from tallydesk.llm.token_ids import DocumentEncoder
from tests.llm.corpus import (
    token_ids_crc32,
    documents,
    edge_case_rows,
    random_text,
    read_sample_table,
    unpack_token_ids,
    reference_token_ids,
)
from tests.support import make_df, collect_sorted, sample_dir

ENCODER = DocumentEncoder(end_id=0)


class DeficitRoundRobin:
    """Reference scheduler that serves ``(cumulative weight - 1, name, packets, weight)`` queues one slot at a time."""

    def __init__(self, queues: list[tuple]):
        self.left, self.weight = (
            sum(queue[field] for queue in queues) for field in (2, 3)
        )
        self.name = queues[0][1]
        self.sides = []
        self.deficit = Fraction(0)
        if len(queues) > 1:
            bit = (queues[0][0] ^ queues[-1][0]).bit_length() - 1
            children = [
                DeficitRoundRobin(
                    [queue for queue in queues if queue[0] >> bit & 1 == side]
                )
                for side in (0, 1)
            ]
            self.sides = sorted(children, key=lambda child: child.weight)

    def send(self, slots: int) -> list[str]:
        """Schedule up to ``slots`` packets and return the queue name of each."""
        slots = min(slots, self.left)
        self.left -= slots
        if not self.sides:
            return [self.name] * slots
        (light, heavy), light_slots = self.sides, 0
        for slot in range(slots):
            self.deficit += Fraction(light.weight, self.weight)
            if light_slots < light.left and (
                self.deficit >= Fraction(1, 2) or slot - light_slots == heavy.left
            ):
                light_slots, self.deficit = light_slots + 1, self.deficit - 1
        return light.send(light_slots) + heavy.send(slots - light_slots)


def sequence_lengths(pieces: list) -> list[int]:
    """Return the length of each sequence in ID order, asserting that its pieces are contiguous and non-empty."""
    lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id] and piece.length > 0
        lengths[piece.sequence_id] += piece.length
    return [lengths[sequence_id] for sequence_id in range(len(lengths))]


def mixed_corpus() -> list[tuple]:
    rng = random.Random(1)
    sources = ["hot"] * 30 + ["warm"] * 20 + ["cold"] * 10
    return [
        (doc_id, random_text(rng, rng.randint(1, 60)), None, source)
        for doc_id, source in enumerate(sources)
    ]


@pytest.mark.parametrize("n_queues", [1, 2, 7, 60, 400])
def test_slot_assignment_matches_sequential_round_robin(scattered, n_queues):
    rng = random.Random(n_queues)
    weights = sorted(
        rng.choice([1, 100, 250, rng.randint(1, 700)]) for _ in range(n_queues)
    )
    queues = [
        (f"{i:03}", rng.randint(1, 60), weight) for i, weight in enumerate(weights)
    ]
    queues_df = make_df(
        scattered, "source string, packets bigint, weight bigint", queues
    ).selectExpr("*", "false AS waits")
    forks = with_forks(queues_df).orderBy("source").toArrow()["forks"].combine_chunks()
    row_idx, packet_idx = expand_ranges(
        np.zeros(n_queues, np.int64), np.array([queue[1] for queue in queues])
    )

    for round_slots in (1, 5, 16, 1024):
        scheduler = DeficitRoundRobin(
            [(end - 1, *queue) for end, queue in zip(accumulate(weights), queues)]
        )
        order = []
        while scheduler.left:
            order += scheduler.send(round_slots)
        assert (
            assign_slots(forks, row_idx, packet_idx, round_slots).tolist()
            == np.argsort(order, kind="stable").tolist()
        )


@pytest.mark.parametrize(
    "n_sources, min_piece", [(20, 1), (20, 64), (400, 1), (400, 16)]
)
def test_packing_respects_source_proportions_and_min_piece(
    scattered, n_sources, min_piece
):
    """The input is skewed: one source has at least a third of the documents."""
    rng = random.Random(n_sources)
    sources = [
        *range(n_sources),
        *(rng.randrange(n_sources) if i % 2 else 0 for i in range(1200 - n_sources)),
    ]
    rows = [
        (doc_id, " a" * rng.randint(70, 400), None, str(source))
        for doc_id, source in enumerate(sources)
    ]
    pieces = (
        pack_documents(documents(scattered, rows), ENCODER, min_piece=min_piece)
        .drop("ids")
        .collect()
    )
    token_counts = np.zeros((len(sequence_lengths(pieces)), n_sources))
    for piece in pieces:
        token_counts[piece.sequence_id, int(piece.source)] += piece.length

    packets = token_counts.sum(axis=0) // min_piece
    n_scheduled = int(packets.sum() * min_piece // 1024)
    errors = (token_counts[:n_scheduled] - 1024 * packets / packets.sum()) / min_piece
    assert (
        n_scheduled > 0.98 * len(token_counts)
        and (token_counts[:-1].sum(axis=1) == 1024).all()
    )
    assert (
        abs(errors.cumsum(axis=0)).max() < 2
        and abs(errors).max() < 4
        and (abs(errors) < 1).mean() > 0.95
    )
    interior_pieces = [
        piece
        for piece in pieces
        if piece.start and piece.start + piece.length < piece.doc_tokens
    ]
    assert all(
        piece.length % min_piece == 0
        for piece in interior_pieces
        if piece.sequence_id < n_scheduled
    )


@pytest.mark.parametrize("mixture", [None, {"hot": 1, "cold": 2}])
def test_sequences_match_mixture_without_cumulative_drift(scattered, mixture):
    pieces = pack_documents(
        documents(scattered, mixed_corpus()), ENCODER, 50, mixture, min_piece=1
    ).collect()
    token_counts = defaultdict(Counter)
    source_totals = Counter()
    for piece in pieces:
        token_counts[piece.sequence_id][piece.source] += piece.length
        source_totals[piece.source] += piece.length
    weights = Counter(mixture or source_totals)
    targets = {
        source: 50 * weights[source] / weights.total() for source in source_totals
    }
    sequences_before_exhaustion = (
        int(min(source_totals[source] / targets[source] for source in weights)) - 1
    )
    assert sequences_before_exhaustion > 10

    cumulative = Counter()
    for sequence_id in range(sequences_before_exhaustion):
        cumulative += token_counts[sequence_id]
        assert all(
            abs(token_counts[sequence_id][source] - target) <= 2
            for source, target in targets.items()
        )
        assert all(
            abs(cumulative[source] - target * (sequence_id + 1)) <= 2
            for source, target in targets.items()
        )
    assert set(sequence_lengths(pieces)[:-1]) == {50}


def test_longer_rounds_produce_longer_pieces_and_match_mixture_per_batch(spark):
    docs = documents(spark, mixed_corpus())
    pieces = pack_documents(
        docs, ENCODER, 20, {"hot": 3, "warm": 2}, min_piece=4, windows_per_round=5
    ).collect()
    token_counts = Counter()
    for piece in pieces:
        token_counts[piece.sequence_id // 5, piece.source] += piece.length
    assert all(
        (token_counts[batch, "hot"], token_counts[batch, "warm"]) == (60, 40)
        for batch in range(10)
    )
    assert any(piece.length == 20 for piece in pieces if piece.sequence_id < 50)
    assert set(sequence_lengths(pieces)[:-1]) == {20}


def test_result_is_independent_of_partitioning(spark, scattered):
    rows = mixed_corpus()
    repartitioned_df = documents(scattered, rows[::-1]).repartition(5)
    assert collect_sorted(
        pack_documents(repartitioned_df, ENCODER, 64)
    ) == collect_sorted(pack_documents(documents(spark, rows), ENCODER, 64))


def test_preserves_all_tokens_of_edge_case_rows(scattered):
    pieces = pack_documents(documents(scattered, edge_case_rows()), ENCODER).collect()
    actual = Counter(
        (row.doc_id, row.start + i, token)
        for row in pieces
        for i, token in enumerate(unpack_token_ids(row.ids))
    )
    expected = [
        (doc_id, *token)
        for doc_id, text, *_ in edge_case_rows()
        for token in enumerate(reference_token_ids(text, 0))
    ]
    assert actual == Counter(expected) and set(sequence_lengths(pieces)[:-1]) == {1024}
    assert pack_documents(documents(scattered, []), ENCODER).count() == 0


@pytest.mark.parametrize(
    "wrong", [{"window": 1000}, {"min_piece": 0}, {"mixture": {"a": float("nan")}}]
)
def test_rejects_invalid_packing_settings(spark, wrong):
    with pytest.raises(ValueError):
        pack_documents(documents(spark, []), ENCODER, **wrong)


@pytest.mark.parametrize("words, padding", [(10, [9] * 5), (11, [])])
def test_short_sequence_is_padded_unless_length_is_power_of_two(spark, words, padding):
    text = " a" * words
    pieces = pack_documents(
        documents(spark, [(1, text)]), ENCODER, window=8, min_piece=4
    )
    sequences = [
        unpack_token_ids(ids)
        for _, ids in collect_sorted(
            assemble_sequences(pieces, 8, pad_id=9), "sequence_id", "ids"
        )
    ]
    assert sequences == [
        reference_token_ids(text, 0)[:8],
        reference_token_ids(text, 0)[8:] + padding,
    ]


def test_pieces_cover_sample_documents_without_gaps_or_overlap(spark):
    ids_by_doc = {
        row["doc_id"]: reference_token_ids(row["text"], 0)
        for row in read_sample_table("documents", "sf0.001")
    }
    pieces = packed_pieces(spark, sample_dir("sf0.001")).orderBy("start").collect()
    offsets = Counter()
    for piece in pieces:
        ids = ids_by_doc[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (offsets[piece.doc_id], len(ids))
        assert piece.ids_crc32 == token_ids_crc32(
            ids[piece.start : piece.start + piece.length]
        )
        offsets[piece.doc_id] += piece.length
    assert offsets == {doc_id: len(ids) for doc_id, ids in ids_by_doc.items()}
    assert set(sequence_lengths(pieces)[:-1]) == {1024}
