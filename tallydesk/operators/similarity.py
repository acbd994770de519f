"""Fuzzy name matching without an all-pairs comparison."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    col,
    concat,
    count,
    count_if,
    desc,
    explode_outer,
    lead,
    least,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    size,
    trim,
    try_divide,
    zeroifnull,
)

from tallydesk.operators.joins import join_skewed_lookup
from tallydesk.operators.merging import latest_rows
from tallydesk.sources.folders import materialize


def normalize_name(name: Column | str) -> Column:
    """Lowercase a name, collapse its whitespace to single spaces and trim it."""
    return trim(regexp_replace(lower(name), r"\s+", " "))


def trigrams(name: Column | str) -> Column:
    """Return the distinct three-character substrings of the whole name."""
    return array_distinct(regexp_extract_all(name, lit("(?s)(?=(...))."), 1))


def find_best_matches(
    names: DataFrame, candidates: DataFrame, group_keys: Sequence[str], threshold: float
) -> DataFrame:
    """Match each name to the candidate in its group with the highest trigram Jaccard similarity.

    Both inputs have the ``group_keys`` columns and ``name``. The result adds ``candidate`` and
    ``similarity``, and excludes names whose best similarity is below ``threshold``.

    The result is exact. Each name is first compared with the candidates that share its rarest word or
    trigram, which usually finds a close match. A better match can lack only a few of the name's trigrams,
    so it must contain one of the rarest few (prefix filtering; Chaudhuri, Ganti and Kaushik, ICDE 2006) and
    be of similar size. The second pass compares only those candidates, so it rarely joins on common trigrams.
    """
    name_key = [*group_keys, "name"]
    inverted_index = _explode_tokens(candidates, group_keys).toDF(
        *group_keys, "candidate", "candidate_size", "token"
    )
    probes = materialize(_rank_tokens(names, inverted_index, group_keys))

    def score_candidates(
        probe_tokens: DataFrame, candidate_filter: Column
    ) -> DataFrame:
        pairs = probe_tokens.join(inverted_index, [*group_keys, "token"]).filter(
            candidate_filter
        )
        distinct_pairs = pairs.select(
            *name_key, "size", "candidate", "candidate_size"
        ).distinct()
        intersection_size = size(
            array_intersect(trigrams("name"), trigrams("candidate"))
        )
        return distinct_pairs.select(
            *name_key, "candidate", _jaccard(intersection_size).alias("similarity")
        )

    def improves_initial_match(similarity: Column) -> Column:
        return (similarity >= threshold) & (similarity > zeroifnull("similarity"))

    initial_matches = score_candidates(
        probes.filter("is_rarest"),
        _jaccard(least("size", "candidate_size")) >= threshold,
    )
    initial_matches = materialize(
        latest_rows(initial_matches, name_key, ["similarity"])
    )
    prefix_probes = (
        probes.filter("is_trigram")
        .join(initial_matches.drop("candidate"), name_key, "left")
        .filter(improves_initial_match(col("shared_at_most") / col("size")))
    )
    prefix_matches = score_candidates(
        prefix_probes,
        improves_initial_match(_jaccard(least("shared_at_most", "candidate_size"))),
    )
    return latest_rows(
        initial_matches.unionByName(prefix_matches), name_key, ["similarity"]
    ).filter(col("similarity") >= threshold)


def _explode_tokens(names: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Return one row per name and ``token`` (a trigram or a longer word), with the name's trigram count as ``size``."""
    words = array_distinct(regexp_extract_all("name", lit(r"\S{4,}"), 0))
    distinct_names = (
        names.select(*group_keys, "name")
        .distinct()
        .withColumn("trigrams", trigrams("name"))
    )
    names_with_size = distinct_names.withColumn("size", size("trigrams"))
    return names_with_size.select(
        *group_keys,
        "name",
        "size",
        explode_outer(concat("trigrams", words)).alias("token")
    )


def _rank_tokens(
    names: DataFrame, inverted_index: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    """Rank each name's tokens by frequency among the candidates, dropping tokens that no candidate has.

    ``shared_at_most`` is an upper bound on the trigram overlap with a candidate that shares no rarer trigram.
    """
    frequencies = inverted_index.groupBy(*group_keys, "token").agg(
        count("*").alias("frequency")
    )
    frequency_window = Window.partitionBy(*group_keys, "name").orderBy(
        desc("frequency"), "token"
    )
    is_trigram = length("token") == 3
    return join_skewed_lookup(
        _explode_tokens(names, group_keys), frequencies, [*group_keys, "token"]
    ).withColumns(
        {
            "is_trigram": is_trigram,
            "is_rarest": lead("token").over(frequency_window).isNull(),
            "shared_at_most": count_if(is_trigram).over(frequency_window),
        }
    )


def _jaccard(intersection_size: Column) -> Column:
    return try_divide(
        intersection_size, col("size") + col("candidate_size") - intersection_size
    )
