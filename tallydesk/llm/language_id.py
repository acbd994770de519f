"""Language identification by cross-parsing (Ziv and Merhav, 1993).

A text is split greedily into the longest phrases that occur in a language's reference text. A closer
language yields fewer, longer phrases. Encoding a phrase takes more bits with a longer reference, so phrase
counts are converted to code lengths, and the language with the shortest code length is predicted.
"""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    crc32,
    create_map,
    lit,
    pmod,
    row_number,
    sort_array,
    try_element_at,
    xxhash64,
)

from tallydesk.llm.batches import to_byte_buffer, map_text
from tallydesk.llm.suffix_automaton import ByteChunks, SuffixAutomaton, build_automaton
from tallydesk.llm.tables import read_corpus
from tallydesk.sources.folders import materialize

UNDETERMINED = "und"
MAX_TEXTS = 128
TYPICAL_CHARS = 600
MAX_LANGUAGES = 1000
MAX_MODEL_BYTES = 256 << 20
# Bits needed to encode a phrase, in addition to its offset in the reference.
LENGTH_BITS = 8

_PARSE_BYTES = 8 << 20
_LETTER = r"\p{L}"
_NORMALIZATION_TABLE = np.array(
    [byte if byte > 127 or chr(byte).isalpha() else ord(" ") for byte in range(256)],
    np.uint8,
)

LanguageModel = Mapping[str, SuffixAutomaton]


def train_language_model(
    labelled_docs: DataFrame,
    max_texts: int = MAX_TEXTS,
    typical_chars: int = TYPICAL_CHARS,
) -> LanguageModel:
    """Build one suffix automaton per ``lang`` from at most ``max_texts`` untruncated texts.

    About eight times as many are sampled by hash, and those closest to ``typical_chars`` in length are kept, so
    references are similar in size and no single text dominates. Duplicate texts count once. Rows with a null
    language or no letters are ignored, and empty input produces an empty model.
    """
    lang_counts = (
        labelled_docs.filter("lang IS NOT NULL")
        .groupBy("lang")
        .count()
        .take(MAX_LANGUAGES + 1)
    )
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(
            f"There are more than {MAX_LANGUAGES} different values of lang."
        )
    if not lang_counts:
        return {}
    # Downsample frequent languages first, so each window partition holds only a few thousand texts.
    sample_moduli = create_map(
        *[
            lit(item)
            for lang, count in lang_counts
            for item in (lang, max(1, count // (8 * max_texts)))
        ]
    )
    sample_hash = xxhash64("doc_id", "text")
    length_window = Window.partitionBy("lang").orderBy(
        F.abs(F.length("text") - typical_chars), "draw"
    )
    references = (
        labelled_docs.filter(
            pmod(sample_hash, try_element_at(sample_moduli, "lang")) == 0
        )
        .select("lang", sample_hash.alias("draw"), "text")
        .filter(col("text").rlike(_LETTER))
        .withColumn("rank", row_number().over(length_window))
        .filter(col("rank") <= max_texts)
        .groupBy("lang")
        .agg(array_join(sort_array(collect_set("text")), " ").alias("text"))
    )

    def build_automata(texts: pa.Array) -> list[pa.Array]:
        data, offsets = normalize_texts(texts)
        batch_automata = [
            build_automaton(reference.tobytes())
            for reference in np.split(data, offsets[1:-1])
        ]
        return [
            pa.array([a.edges.tobytes() for a in batch_automata]),
            pa.array([a.length for a in batch_automata]),
        ]

    automata = materialize(
        map_text(references, build_automata, "edges binary, length bigint")
    )
    if (automata.agg(F.sum(F.length("edges"))).first()[0] or 0) > MAX_MODEL_BYTES:
        raise ValueError(
            "The automata are too large to send to every task; learn from fewer texts."
        )
    return {
        lang: SuffixAutomaton(np.frombuffer(edges, np.int32).reshape(-1, 3), length)
        for lang, edges, length in automata.collect()
    }


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``(doc_id, lang_pred, score)`` for every row, using only its full text and without a shuffle.

    The score is the fraction of bits the best language saves over the second best, or over encoding each byte
    separately if there is only one language. Ties resolve to the first language by name and score 0. Null texts,
    texts without letters, and all texts under an empty model get ``und`` with score 0. Each text is parsed as a single
    sequence regardless of length. Duplicates are kept, other columns are ignored, and empty input produces no rows.
    """
    labels = np.array([*sorted(model), UNDETERMINED], object)

    def predict_batch(texts: pa.Array) -> list[pa.Array]:
        is_scorable = pc.match_substring_regex(texts, _LETTER).to_numpy(
            zero_copy_only=False
        ) & bool(model)
        label_idx = np.full(len(texts), -1)
        scores = np.zeros(len(texts))
        if is_scorable.any():
            bits, max_bits = _compute_code_lengths(
                texts.filter(is_scorable), [model[lang] for lang in labels[:-1]]
            )
            best, second_best = np.sort([*bits, max_bits], axis=0)[:2]
            label_idx[is_scorable], scores[is_scorable] = (
                bits.argmin(axis=0),
                1 - best / second_best,
            )
        return [pa.array(labels[label_idx], pa.string()), pa.array(scores)]

    return map_text(
        docs.select("doc_id", "text"),
        predict_batch,
        "lang_pred string, score double",
        _PARSE_BYTES,
    )


def normalize_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return lowercased text bytes and offsets, collapsing each run of non-letter ASCII into one space."""
    data, offsets = to_byte_buffer(pc.utf8_lower(texts))
    data = _NORMALIZATION_TABLE[data]
    is_extra_space = np.zeros(len(data) + 1, bool)
    is_extra_space[1:-1] = (data[1:] == ord(" ")) & (data[:-1] == ord(" "))
    is_extra_space[offsets] = False
    return data[~is_extra_space[:-1]], offsets - np.searchsorted(
        np.flatnonzero(is_extra_space), offsets
    )


def _compute_code_lengths(
    texts: pa.Array, automata: list[SuffixAutomaton]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the code length in bits for each automaton and text, and an upper bound for each text."""
    data, offsets = normalize_texts(texts)
    chunks = ByteChunks(data, offsets)
    phrase_counts = np.array(
        [automaton.count_phrases(chunks) for automaton in automata]
    )
    phrase_bits = np.log2([automaton.length for automaton in automata]) + LENGTH_BITS
    return phrase_counts * phrase_bits[:, None], np.diff(offsets) * phrase_bits.max()


def is_held_out() -> Column:
    """Return a predicate for the deterministic 20% holdout set that is excluded from training."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on 80% of the documents and predict the language of every document."""
    docs = read_corpus(spark, data_dir)
    predictions = identify_languages(
        docs, train_language_model(docs.filter(~is_held_out()))
    )
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )
