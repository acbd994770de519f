"""A linear-chain conditional random field (CRF) for BIO tagging of secrets.

A token is an alphanumeric run or any other single visible character, and each line is one sequence. Features
are the shapes of a token and its neighbours, the surrounding words, and the file type.

Long texts are scored in overlapping chunks, which bounds memory use without changing the scores. Viterbi scores
carry over from one chunk to the next, and the best path is backtracked across all chunks.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tallydesk.llm.batches import sizes_to_offsets, run_start_mask, find_run_bounds
from tallydesk.llm.crf import Forest, fit_crf, viterbi_forward, viterbi_backtrack
from tallydesk.llm.tables import collect_training_sample

OUTSIDE, BEGIN, INSIDE = TAGS = range(3)
MAX_TRAINING_TEXTS = 5000
MIN_WORD_COUNT = 5
CHUNK_CHARS = 1 << 18

# Scores are summed as integers so that summation order cannot change the decoded path.
_SCORE_SCALE = 1 << 16
# A token's features depend only on tokens within this distance.
_CONTEXT_TOKENS = 8
_CONTEXT = re.compile(
    rf"(?:[\x00-\x20]*+(?:[A-Za-z0-9\x80-\U0010ffff]++|[^\x00-\x20])){{0,{_CONTEXT_TOKENS + 1}}}"
)
_LOWER = 1
_UPPER = 2
_DIGIT = 4
_BEYOND_HEX = 8
_BEYOND_ASCII = 16
_LENGTH_BINS = (2, 3, 4, 5, 6, 8, 9, 12, 13, 16, 20, 32)
_SWITCH_BINS = (1, 2, 3, 5, 8)
_NUM_SHAPES = 32 * (len(_LENGTH_BINS) + 1)
# Characters that are frequent in code and configuration, and rare in prose.
_CODE_CHARS = '=:{}[]"_'
_IS_VOWEL = np.isin(np.arange(129), list(b"aeiouyAEIOUY"))
_PREFIX_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def _character_class(character: str) -> int:
    if not character.isascii():
        return _BEYOND_ASCII | _BEYOND_HEX | _LOWER
    flags = (
        _LOWER * character.islower()
        | _UPPER * character.isupper()
        | _DIGIT * character.isdigit()
    )
    return flags | _BEYOND_HEX * (character.isalpha() and character.lower() > "f")


_CHARACTER_CLASSES = np.array(
    [_character_class(chr(code)) for code in range(129)], np.uint8
)


def compute_code_char_ratios(texts: Sequence[str]) -> np.ndarray:
    """Return the fraction of each text's characters that are typical of code or configuration."""
    return np.array(
        [sum(map(text.count, _CODE_CHARS)) / max(1, len(text)) for text in texts]
    )


class Tokens:
    """Token arrays for a batch of texts. Offsets are code points into the newline-joined texts.

    Args:
        code_ratios: For each text, the `compute_code_char_ratios` value of the full file it comes from.
    """

    def __init__(self, texts: Sequence[str], code_ratios: np.ndarray) -> None:
        joined = "\n" + "\n".join(texts) + "\n" * 8
        codes = np.minimum(
            np.frombuffer(joined.encode("utf-32-le"), np.uint32), 128
        ).astype(np.uint8)
        classes = _CHARACTER_CLASSES[codes]
        visible = codes > ord(" ")
        same_token = (classes[1:] > 0) & (classes[:-1] > 0)
        self.text_starts = sizes_to_offsets([len(text) + 1 for text in texts]) + 1
        self.starts = np.flatnonzero(visible[1:] & ~same_token) + 1
        self.ends = np.flatnonzero(visible[:-1] & ~same_token) + 1
        first_tokens = np.searchsorted(self.starts, self.text_starts)
        self.text = np.repeat(np.arange(len(texts)), np.diff(first_tokens))
        self.glued = visible[self.starts - 1]

        # Each word is keyed by its first eight characters, lowercased and packed into one integer.
        prefixes = np.ndarray(len(codes) - 7, "<u8", codes.tobytes().lower(), strides=1)
        self.words = prefixes[self.starts] & _PREFIX_MASKS.take(
            self.ends - self.starts, mode="clip"
        )
        self._classes = np.bitwise_or.reduceat(classes, self.starts).astype(np.int64)
        switches = same_token & (
            (classes[1:] ^ classes[:-1]) & (_LOWER | _UPPER | _DIGIT) > 0
        )
        self._switches = np.add.reduceat(switches, self.starts, dtype=np.int32)
        self._vowels = np.add.reduceat(_IS_VOWEL[codes], self.starts, dtype=np.int32)
        left, right = classes[:-1], classes[1:]
        unusual_bigrams = same_token & np.where(
            right & _LOWER, left & _DIGIT, left & _UPPER
        ).astype(bool)
        self._stumbles = np.add.reduceat(unusual_bigrams, self.starts, dtype=np.int32)
        self._file_kind = np.digitize(code_ratios, (0.04, 0.09))[self.text]
        self._line = np.searchsorted(np.flatnonzero(codes == ord("\n")), self.starts)
        self.opens_line = run_start_mask(self._line)

    def features(self, vocabulary: np.ndarray) -> Iterator[np.ndarray]:
        """Yield an array of per-token feature IDs for each feature template."""
        offset = 0
        for values, size in self._templates(vocabulary):
            yield offset + values
            offset += size

    def n_features(self, vocabulary: np.ndarray) -> int:
        return sum(size for _, size in self._templates(vocabulary))

    def _templates(self, vocabulary: np.ndarray) -> Iterator[tuple[np.ndarray, int]]:
        length = self.ends - self.starts
        shape = np.digitize(length, _LENGTH_BINS) * 32 + self._classes
        word_ids = (
            pc.index_in(self.words, pa.array(vocabulary))
            .fill_null(-1)
            .to_numpy()
            .astype(np.int64)
            + 2
        )
        for distance in (-4, -3, -2, -1, 0, 1, 2):
            yield self._neighbour(word_ids, distance), len(vocabulary) + 2
        for distance in (-2, -1, 0, 1, 2):
            yield self._neighbour(shape * 2 + self.glued, distance), _NUM_SHAPES * 2
        yield np.digitize(
            self._switches, _SWITCH_BINS
        ) * 32 + self._classes, _NUM_SHAPES

        # Word-based identifiers have more vowels than keys, and their lowercase letters follow capitals, not digits.
        vowel_bins = np.digitize(self._vowels / length, (0.2, 0.3))
        bigram_bins = np.digitize(self._stumbles / length, (0.05, 0.1, 0.17))
        yield (
            (vowel_bins * 4 + bigram_bins) * 2 + (self._classes & _UPPER > 0) + 1
        ) * (length >= 12), 3 * 4 * 2 + 1

        # Tokens in the same whitespace-delimited run show whether a short token is part of a long random string.
        token_idx = np.arange(len(length))
        run_offsets = np.append(np.flatnonzero(~self.glued), len(length))
        run_ids = np.cumsum(~self.glued)
        start = np.maximum(run_offsets[run_ids - 1], token_idx - _CONTEXT_TOKENS)
        end = np.minimum(run_offsets[run_ids], token_idx + _CONTEXT_TOKENS + 1)
        classes = _bitwise_or_ranges(self._classes, start, end)
        cum_switches = sizes_to_offsets(self._switches)
        yield np.digitize(
            cum_switches[end] - cum_switches[start], _SWITCH_BINS
        ) * 32 + classes, _NUM_SHAPES
        yield np.minimum(end - start, 12) * 32 + classes, _NUM_SHAPES
        yield self._file_kind * 32 + self._classes, _NUM_SHAPES

    def _neighbour(self, values: np.ndarray, distance: int) -> np.ndarray:
        """Return the value ``distance`` tokens ahead of each token, or 0 if that position is outside the line."""
        return np.roll(values, -distance) * (
            np.roll(self._line, -distance) == self._line
        )


def _bitwise_or_ranges(
    classes: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the bitwise OR of ``classes`` over each half-open range."""
    return np.bitwise_or.reduceat(
        np.append(classes, 0), np.stack([starts, ends], axis=1).ravel()
    )[::2]


def _build_chains(is_start: np.ndarray) -> Forest:
    token_idx = np.arange(len(is_start))
    return Forest(
        token_idx - 1, token_idx - np.maximum.accumulate(token_idx * is_start)
    )


class _Chunk(NamedTuple):
    """The ``start:end`` slice of a text, with the ``seen_from:seen_to`` context window its features require."""

    text: int
    seen_from: int
    start: int
    end: int
    seen_to: int


def _iter_chunks(text_idx: int, text: str, chunk_chars: int) -> Iterator[_Chunk]:
    context_start = start = 0
    while len(text) - start > 2 * chunk_chars:
        next_context_start = _CONTEXT.match(text, start + chunk_chars).end()
        end = _CONTEXT.match(text, next_context_start).end()
        yield _Chunk(
            text_idx, context_start, start, end, _CONTEXT.match(text, end).end()
        )
        context_start, start = next_context_start, end
    yield _Chunk(text_idx, context_start, start, len(text), len(text))


@dataclass(frozen=True)
class SecretTagger:
    """A trained CRF: the vocabulary, the tag-by-feature weight matrix and the tag transition scores."""

    vocabulary: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray

    def spans(
        self, texts: Sequence[str], chunk_chars: int = CHUNK_CHARS
    ) -> list[tuple[int, int, int]]:
        """Return the secrets on the Viterbi path as ``(text index, start, end)`` tuples.

        Ties are broken in favour of lower `TAGS` values, comparing from the end of the path, so `OUTSIDE` is preferred.
        ``chunk_chars`` controls memory use and does not affect the result.
        """
        chunks = [
            chunk
            for idx, text in enumerate(texts)
            for chunk in _iter_chunks(idx, text, chunk_chars)
        ]
        code_ratios = compute_code_char_ratios(texts)
        batch_ids = (
            sizes_to_offsets([chunk.end - chunk.start for chunk in chunks])[:-1]
            // chunk_chars
        )
        forward_results = []
        path_scores = np.zeros(len(TAGS), np.int64)
        for first, end in find_run_bounds(batch_ids):
            positions, is_line_start, scores = self._scored(
                texts, code_ratios, chunks[first:end]
            )
            backpointers, path_scores = viterbi_forward(
                scores, is_line_start, quantize_weights(self.transitions), path_scores
            )
            forward_results.append((positions, backpointers))

        tagged, last_tag = [], int(path_scores.argmax())
        for positions, backpointers in reversed(forward_results):
            tags, last_tag = viterbi_backtrack(backpointers, last_tag)
            tagged += zip(
                tags[tags != OUTSIDE][::-1].tolist(),
                positions[:, tags != OUTSIDE].T[::-1].tolist(),
            )
        spans = []
        for tag, (text_idx, start, end) in reversed(tagged):
            extends_span = (
                tag == INSIDE and spans and spans[-1][::2] == (text_idx, start)
            )
            spans.append((text_idx, spans.pop()[1] if extends_span else start, end))
        return spans

    def scores(self, tokens: Tokens) -> np.ndarray:
        """Return the emission score of each tag for every token, on the `quantize_weights` scale."""
        return sum(
            self._by_feature.take(feature, axis=0)
            for feature in tokens.features(self.vocabulary)
        ).T

    @cached_property
    def _by_feature(self) -> np.ndarray:
        return quantize_weights(self.weights.T).copy()

    def _scored(
        self, texts: Sequence[str], code_ratios: np.ndarray, chunks: list[_Chunk]
    ) -> tuple[np.ndarray, ...]:
        """Return token positions (text index, start, end), line-start flags and scores, excluding context tokens."""
        text_idx, context_start, start, end, _ = np.array(chunks).T
        tokens = Tokens(
            [texts[chunk.text][chunk.seen_from : chunk.seen_to] for chunk in chunks],
            code_ratios[text_idx],
        )
        shift = (context_start - tokens.text_starts[:-1])[tokens.text]
        positions = np.array(
            [text_idx[tokens.text], tokens.starts + shift, tokens.ends + shift],
            np.int32,
        )
        in_chunk = np.flatnonzero(
            (positions[1] >= start[tokens.text]) & (positions[1] < end[tokens.text])
        )
        return (
            positions.take(in_chunk, axis=1),
            tokens.opens_line[in_chunk],
            self.scores(tokens)[:, in_chunk].astype(np.int64),
        )


def quantize_weights(weights: np.ndarray) -> np.ndarray:
    return np.rint(weights * _SCORE_SCALE).astype(np.int32)


def train_secret_tagger(
    labelled: DataFrame, max_texts: int = MAX_TRAINING_TEXTS, penalty: float = 0.3
) -> SecretTagger:
    """Train a tagger on at most ``max_texts`` short passages, sampled by hash. Rows containing nulls are ignored.

    The input needs a ``text`` column and a ``secrets`` column holding an array of ``(start, end)`` code point offsets.
    """
    sample = collect_training_sample(
        labelled.select("text", "secrets").dropna(), max_texts
    )
    texts = [row.text for row in sample]
    tokens = Tokens(texts, compute_code_char_ratios(texts))
    tags = np.full(len(tokens.starts), OUTSIDE)
    for row, text_start in zip(sample, tokens.text_starts):
        for secret in row.secrets:
            start, end = np.searchsorted(tokens.starts, text_start + np.array(secret))
            tags[start:end] = np.where(np.arange(start, end) == start, BEGIN, INSIDE)
    if not tags.any():
        raise ValueError("There is no labelled secret to learn from.")

    words, counts = np.unique(tokens.words, return_counts=True)
    vocabulary = words[counts >= MIN_WORD_COUNT]
    feature_ids = np.concatenate(list(tokens.features(vocabulary)))
    token_idx = np.arange(len(feature_ids)) % len(tags)
    shape = (len(TAGS), tokens.n_features(vocabulary))
    return SecretTagger(
        vocabulary,
        *fit_crf(
            _build_chains(tokens.opens_line),
            token_idx,
            feature_ids,
            tags,
            shape,
            penalty,
        ),
    )
