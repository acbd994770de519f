"""Word segmentation of names written without spaces, using a unigram language model.

The vocabulary is a table of every observed word, regardless of frequency or length. Each name is joined to the words
it contains and the Viterbi algorithm selects among them, so no task has to hold the full vocabulary in memory.
"""

import json
import math
import os
from collections.abc import Callable, Collection, Mapping, Sequence
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    collect_set,
    create_map,
    explode,
    lit,
    log,
    lower,
    map_from_entries,
    monotonically_increasing_id,
    regexp_extract_all,
    struct,
    substring,
)

from tallydesk.operators.joins import join_skewed_lookup
from tallydesk.sources.folders import materialize

# Costs are negative log probabilities. Out-of-vocabulary words have a 1/1000 prior and uniformly random letters.
UNKNOWN_COST = math.log(1000)
LETTER_COST = math.log(26)
# Per-word penalty, since names contain few words compared with running text.
WORD_COST = math.log(20)
# Caller-supplied words are treated as known but rare, so they do not bias the segmentation.
GIVEN_WORD_COST = math.log(1_000_000)
# Words up to this length are looked up at every offset in a name; longer words only where their prefix matches.
STEM_LETTERS = 6

_WORD_END = "</w>"


def load_common_words(vocabulary_path: str | None = None) -> list[str]:
    """Load the whole words from a BPE vocabulary with end-of-word markers, most frequent first.

    These provide general-language coverage when a crawl is small or domain-specific. The path defaults to
    ``word_bpe_49k.json`` in the ``TOKENIZER_DIR`` directory.
    """
    path = Path(
        vocabulary_path
        or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )
    ranks = json.loads(path.read_text(encoding="utf-8"))["model"]["vocab"]
    words = (
        token.removesuffix(_WORD_END)
        for token in sorted(ranks, key=ranks.get)
        if token.endswith(_WORD_END)
    )
    return [
        word for word in words if word.isascii() and word.isalpha() and word.islower()
    ]


def train_unigram_model(
    texts: DataFrame,
    custom_words: Collection[str] = (),
    ranked_words: Sequence[str] = (),
) -> DataFrame:
    """Return ``(word, cost)`` for each distinct letter run in ``text``, based on relative frequency. Nulls are ignored.

    Args:
        custom_words: Additional words, with costs capped at `GIVEN_WORD_COST`.
        ranked_words: Words in descending frequency order, with costs capped at the Zipf's law estimate for their rank.
    """
    words = texts.select(
        explode(regexp_extract_all(lower("text"), lit(r"\p{L}+"), 0)).alias("word")
    )
    counts = materialize(words.groupBy("word").count())
    corpus_costs = counts.select(
        "word",
        log((counts.agg(F.sum("count")).first()[0] or 1) / col("count")).alias("cost"),
    )

    harmonic = sum(1 / rank for rank in range(1, len(ranked_words) + 1))
    costs = [
        *[GIVEN_WORD_COST] * len(custom_words),
        *(math.log(harmonic * (i + 1)) for i in range(len(ranked_words))),
    ]
    priors = {
        "word": pa.array([*custom_words, *ranked_words], pa.string()),
        "cost": pa.array(costs, pa.float64()),
    }
    all_costs = corpus_costs.union(texts.sparkSession.createDataFrame(pa.table(priors)))
    return materialize(all_costs.groupBy("word").agg(F.min("cost").alias("cost")))


def viterbi_segment(name: str, costs: Mapping[str, float]) -> list[str]:
    """Return the minimum-cost segmentation of a name into known and unknown words, using the Viterbi algorithm."""
    lengths = sorted(set(map(len, costs)))
    best, unknown = [(0.0, 0)], (math.inf, 0)
    for end in range(1, len(name) + 1):
        cost, start = min(unknown, (best[-1][0] + UNKNOWN_COST, end - 1))
        unknown = (cost + LETTER_COST, start)
        starts = (end - length for length in lengths if length <= end)
        known = [
            (best[pos][0] + costs[word], pos)
            for pos in starts
            if (word := name[pos:end]) in costs
        ]
        cost, start = min([unknown, *known])
        best.append((cost + WORD_COST, start))
    words, end = [], len(name)
    while end:
        words.append(name[best[end][1] : end])
        end = best[end][1]
    return words[::-1]


def credible_split(name: str, costs: Mapping[str, float]) -> list[str]:
    """Return the `viterbi_segment` result, or the unsplit name if any segment is more likely random than a word.

    This prevents an out-of-vocabulary name from being split around a known word it happens to contain.
    """
    words = viterbi_segment(name, costs)
    return (
        words
        if all(
            costs.get(word, math.inf) < LETTER_COST * (len(word) + 0.5)
            for word in words
        )
        else [name]
    )


def segment_names(names: DataFrame, unigrams: DataFrame) -> DataFrame:
    """Return ``(name, words)`` for each distinct lowercase ``name``, segmented with `credible_split`."""

    def extract_prefixes(name: str, _: Mapping) -> set[str]:
        return {
            name[pos : pos + STEM_LETTERS] for pos in range(len(name) - STEM_LETTERS)
        }

    def generate_candidates(
        name: str, lengths_by_prefix: Mapping[str, list[int]]
    ) -> set[str]:
        return {
            name[pos : pos + length]
            for pos in range(len(name))
            for length in (
                *range(1, STEM_LETTERS + 1),
                *lengths_by_prefix.get(name[pos : pos + STEM_LETTERS], ()),
            )
            if pos + length <= len(name)
        }

    long_words = unigrams.filter(F.length("word") > STEM_LETTERS)
    lengths_by_prefix = long_words.groupBy(substring("word", 1, STEM_LETTERS)).agg(
        collect_set(F.length("word"))
    )
    with_ids = materialize(
        names.select("name")
        .distinct()
        .withColumn("number", monotonically_increasing_id())
    )
    with_empty_map = with_ids.withColumn("known", create_map().cast("map<string, int>"))
    with_costs = _join_lookup_map(
        _join_lookup_map(with_empty_map, extract_prefixes, lengths_by_prefix),
        generate_candidates,
        unigrams,
    )
    return with_costs.select(
        "name", _make_batch_segmenter(credible_split)("name", "known").alias("words")
    )


def _join_lookup_map(
    names: DataFrame, keys_fn: Callable[[str, Mapping], set[str]], lookup: DataFrame
) -> DataFrame:
    """Join each name's ``keys_fn`` keys to a two-column lookup table and replace ``known`` with a map of matches."""
    lookup_keys = names.select(
        "number", explode(_make_batch_segmenter(keys_fn)("name", "known")).alias("key")
    )
    matches = join_skewed_lookup(
        lookup_keys, lookup.toDF("key", "value"), ["key"]
    ).groupBy("number")
    lookup_maps = matches.agg(
        map_from_entries(collect_list(struct("key", "value"))).alias("known")
    )
    return materialize(names.drop("known").join(lookup_maps, "number", "left"))


def _make_batch_segmenter(
    segment_fn: Callable[[str, Mapping], Collection[str]],
) -> Callable:
    @arrow_udf("array<string>")
    def segment_batch(names: pa.Array, lookup_maps: pa.Array) -> pa.Array:
        rows = zip(names.to_pylist(), lookup_maps.to_pylist())
        return pa.array(
            [list(segment_fn(name, dict(entries or ()))) for name, entries in rows],
            pa.list_(pa.string()),
        )

    return segment_batch
