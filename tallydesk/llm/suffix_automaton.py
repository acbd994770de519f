"""Suffix automaton construction and batched greedy cross-parsing of texts against a reference."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from tallydesk.llm.batches import expand_ranges

CHUNK_BYTES = 2048


class ByteChunks:
    """Byte strings split into chunks and transposed for vectorized scanning. Chunk size affects only performance.

    Attributes:
        text: The index of each chunk's source string. Chunks are numbered in input order.
        lane: Each chunk's index within the columns, where chunks are sorted by descending length.
        columns: For each offset, the byte at that offset in every chunk long enough to have one.
    """

    def __init__(
        self, data: np.ndarray, offsets: np.ndarray, chunk_bytes: int = CHUNK_BYTES
    ) -> None:
        sizes = np.diff(offsets)
        self.count = len(sizes)
        self._data = memoryview(data)
        self.text, self._number = expand_ranges(
            np.zeros_like(sizes), -(-sizes // chunk_bytes)
        )
        self.starts = offsets[self.text] + self._number * chunk_bytes
        self._ends = np.minimum(offsets[self.text + 1], self.starts + chunk_bytes)
        longest_first = np.argsort(self.starts - self._ends, kind="stable")
        self.lane = np.argsort(longest_first)
        starts = self.starts[longest_first]
        lengths = (self._ends - self.starts)[longest_first]
        active_counts = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)))
        self.columns = [
            data[pos:].take(starts[:num_active])
            for pos, num_active in enumerate(active_counts)
        ]

    def continuations(self) -> Iterator[tuple[int, memoryview]]:
        """Yield the index and bytes of every chunk except the first of each string."""
        indices = np.flatnonzero(self._number)
        for chunk_idx, start, end in zip(
            indices.tolist(),
            self.starts[indices].tolist(),
            self._ends[indices].tolist(),
        ):
            yield chunk_idx, self._data[start:end]


@dataclass(frozen=True)
class SuffixAutomaton:
    """The minimal automaton whose paths from state 0 match exactly the substrings of a reference.

    Attributes:
        edges: ``(source state, byte, target state)`` rows; at most three per byte of the reference.
        length: The length of the reference.
    """

    edges: np.ndarray
    length: int

    def count_phrases(self, chunks: ByteChunks) -> np.ndarray:
        """Count the greedy longest-match phrases in each text. A byte absent from the reference is its own phrase.

        All chunks are first parsed speculatively in one vectorized pass from the initial state. The actual state is
        then carried across each chunk boundary and advanced alongside the speculative state until the two converge,
        usually within a few phrases.
        """
        byte_to_symbol, table = self._parser
        restart_limit = (int(byte_to_symbol.max()) + 1) ** 2
        end_states = np.zeros(len(chunks.starts), np.int32)
        phrase_counts = np.zeros(len(chunks.starts), np.int32)
        for column in chunks.columns:
            state = end_states[: len(column)] = table.take(
                end_states[: len(column)] + byte_to_symbol.take(column)
            )
            phrase_counts[: len(column)] += state < restart_limit
        counts = np.bincount(
            chunks.text, phrase_counts[chunks.lane], chunks.count
        ).astype(np.int64)

        end_states = end_states[chunks.lane].tolist()
        transitions = memoryview(table)
        symbols = byte_to_symbol.tolist()
        for chunk_idx, data in chunks.continuations():
            actual = end_states[chunk_idx - 1]
            speculative = 0
            correction = 0
            for symbol in map(symbols.__getitem__, data):
                actual = transitions[actual + symbol]
                speculative = transitions[speculative + symbol]
                if actual == speculative:
                    break
                correction += (actual < restart_limit) - (speculative < restart_limit)
            else:
                end_states[chunk_idx] = actual
            counts[chunks.text[chunk_idx]] += correction
        return counts

    @cached_property
    def _parser(self) -> tuple[np.ndarray, np.ndarray]:
        """The byte-to-symbol mapping and a dense transition table with states encoded as row offsets.

        The first rows are restart states, one per symbol, indicating that a new phrase has just started with that
        symbol. Every missing edge leads to a restart state. Symbol 0 represents any byte absent from the reference.
        """
        source, byte, target = self.edges.T
        alphabet = np.unique(byte)
        width = len(alphabet) + 1
        byte_to_symbol = np.zeros(256, np.int32)
        byte_to_symbol[alphabet] = np.arange(1, width)
        table = np.tile(
            np.arange(width, dtype=np.int32) * width, (width + target.max() + 1, 1)
        )
        table[width + source, byte_to_symbol[byte]] = (width + target) * width
        table[1:width] = table[table[width, 1:] // width]
        return byte_to_symbol, table.ravel()


def build_automaton(reference: bytes) -> SuffixAutomaton:
    """Build a suffix automaton in linear time using the online algorithm of Blumer et al. (1985)."""
    transitions = [{}]
    suffix_link = [-1]
    max_len = [0]
    last = 0
    for byte in reference:
        state, last = last, len(transitions)
        transitions.append({})
        suffix_link.append(0)
        max_len.append(max_len[state] + 1)
        while state >= 0 and byte not in transitions[state]:
            transitions[state][byte] = last
            state = suffix_link[state]
        if state < 0:
            continue
        next_state = suffix_link[last] = transitions[state][byte]
        if max_len[next_state] > max_len[state] + 1:
            clone = len(transitions)
            transitions.append(dict(transitions[next_state]))
            suffix_link.append(suffix_link[next_state])
            max_len.append(max_len[state] + 1)
            suffix_link[next_state] = suffix_link[last] = clone
            while state >= 0 and transitions[state][byte] == next_state:
                transitions[state][byte] = clone
                state = suffix_link[state]
    edges = [
        (source, byte, target)
        for source, outgoing in enumerate(transitions)
        for byte, target in outgoing.items()
    ]
    return SuffixAutomaton(np.array(edges, np.int32), len(reference))
