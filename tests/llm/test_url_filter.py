"""Test word segmentation, URL rules and the trained URL classifier. All sites are fictional."""

import math
import random
from collections import Counter
from itertools import combinations, pairwise

import pytest
from hypothesis import given, settings, strategies
from pyspark.sql.functions import col, lit, translate

from tallydesk.llm.segmentation import (
    LETTER_COST,
    UNKNOWN_COST,
    WORD_COST,
    viterbi_segment,
    credible_split,
    train_unigram_model,
    segment_names,
)
from tallydesk.llm.tables import SCHEMAS
from tallydesk.llm.url_filter import (
    EXAMPLE_RULES,
    UrlModel,
    classify_urls,
    label_by_terms,
    split_urls,
    train_url_model,
    url_verdicts,
)
from tests.llm.corpus import read_sample_table, with_conflicting_columns
from tests.support import make_df, collect_sorted, sample_dir

COSTS = {"a": 3.0, "ab": 4.0, "bab": 5.5, "bb": 20.0}
SHADY = "casino bonus lucky spin win".split()
PLAIN = "garden recipe school river music essex".split()
SUBSTRING_FALSE_POSITIVES = "heartspecialist socialistreview oilspills torrentialrain alphabets scampi essex".split()
# Holdout names, not used to tune any term or setting. The first 15 benign names contain a seed term.
UNSEEN_BENIGN = """sussexcricket middlesexhospital diabetescare tibetanmuseum betterhomes crossroadscafe downloadsafe
    caterpillars adulteducation elizabethtown sherbetlemon beadsandthreads unisexsalon timeslots scamperdogs
    cityofportland freshbakery mountainbikes openlibrary dailyweather petclinic learnpiano greenenergy localnews
    chessclub""".split()
UNSEEN_SUSPICIOUS = """onlinepokerroom megajackpotwin cheapviagraonline freepornvideos sportsbetting luckyslots
    fastpaydayloans buysteroids hotescorts xxxmovies livesexcams topcasinos movietorrents freewarez playroulette
    dietpills mybet365 lotterywinner keygenworld gamblingking adultcams nudephotos spinpalace crackedapps
    blackjackpro""".split()


def word_table(spark, values: dict[str, float], column: str = "cost"):
    return make_df(spark, f"word string, {column} double", values.items())


def pages(spark, urls: list[str | None]):
    return with_conflicting_columns(
        make_df(spark, "page_id bigint, url string", enumerate(urls))
    )


def segmentation_cost(words: list[str]) -> float:
    return sum(
        WORD_COST + min(COSTS.get(word, 99), UNKNOWN_COST + LETTER_COST * len(word))
        for word in words
    )


@settings(deadline=None, database=None)
@given(strategies.text("abc", min_size=1, max_size=9))
def test_viterbi_finds_minimum_cost_segmentation(name):
    splits = (
        split
        for count in range(len(name))
        for split in combinations(range(1, len(name)), count)
    )
    min_cost = min(
        segmentation_cost(
            [name[start:end] for start, end in pairwise([0, *split, None])]
        )
        for split in splits
    )
    words = viterbi_segment(name, COSTS)
    assert "".join(words) == name and segmentation_cost(words) == pytest.approx(
        min_cost
    )


def test_vocabulary_join_matches_local_segmentation(scattered):
    rng = random.Random(2)
    costs = {
        "".join(rng.choices("aé", k=rng.randint(1, 12))): rng.uniform(1, 9)
        for _ in range(150)
    }
    names = [
        "".join(rng.choices([*costs, "z"], k=rng.randint(1, 4))) for _ in range(200)
    ] + ["", "zz"]
    segmented_df = segment_names(
        make_df(scattered, "name string", zip(names)), word_table(scattered, costs)
    )
    assert dict(segmented_df.collect()) == {
        name: credible_split(name, costs) for name in names
    }


def test_vocabulary_includes_rare_and_long_words(spark):
    rare_words_df = spark.range(200_001).select(
        translate(col("id").cast("string"), "0123456789", "abcdefghij")
    )
    long_word = "donau" * 200
    unigrams = train_unigram_model(
        make_df(spark, "text string", [(long_word.upper(),)]).union(rare_words_df)
    )
    assert unigrams.count() == 200_002
    assert segment_names(
        make_df(spark, "name string", [(f"{long_word}bjjjjj",)]), unigrams
    ).first().words == [long_word, "bjjjjj"]


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    cases = {
        None: ("", "", None, "block"),
        "example.org/es/": ("", "", None, "block"),
        "http://WWW.Example.ORG/es/Á?x=/": (
            "www.example.org",
            "/es/Á",
            "example.org/es/",
            "block",
        ),
        "x://example.org/en/12#a://b": (
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/EN/1": ("example.org", "/EN/1", "org/", "allow"),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
        "://org/\n": ("org", "/\n", "org/", "allow"),
        "http://a.org?/": ("a.org", "", None, "block"),
        "http://É.org:80/": ("É.org:80", "/", None, "block"),
        "http://a.com/fr/": ("a.com", "/fr/", "com/fr/", "allow"),
        "http://a.com/de/"
        + "x" * 50_000: ("a.com", "/de/" + "x" * 50_000, "com/de/", "block"),
    }
    urls_df = split_urls(pages(spark, list(cases)), word_table(spark, COSTS))
    classified_df = classify_urls(
        urls_df, UrlModel(5.0, word_table(spark, {}, "weight")), EXAMPLE_RULES
    )
    assert [row[1:5] for row in collect_sorted(classified_df)] == list(cases.values())


def naive_bayes(labelled: list, terms: list[str]):
    """Fit a reference naive Bayes model and return a function giving the block probability of a segmented URL."""
    host_counts = Counter(
        blocked for _, blocked in {(row.host, row.blocked) for row in labelled}
    )
    occurrences = {
        (row.host, row.blocked, word)
        for row in labelled
        for word in row.host_words + row.path_words
    }
    allow_counts, block_counts = (
        Counter(word for _, blocked, word in occurrences if blocked == label)
        for label in (False, True)
    )
    smoothing = 2 / (block_counts.total() + allow_counts.total() + 2)

    def likelihood_ratio(word: str) -> float:
        block_likelihood = (block_counts[word] + 50 * (word in terms)) / (
            block_counts.total() + 1
        )
        return (block_likelihood + smoothing) / (
            allow_counts[word] / (allow_counts.total() + 1) + smoothing
        )

    def predict_proba(url) -> float:
        odds = (
            (host_counts[True] + 1)
            / (host_counts[False] + 1)
            * math.prod(map(likelihood_ratio, url.host_words + url.path_words))
        )
        return odds / (1 + odds)

    return predict_proba


def test_words_cooccurring_with_seed_terms_block_unseen_sites(spark):
    rng = random.Random(1)
    unigrams = train_unigram_model(
        make_df(spark, "text string", [(" ".join(SHADY + PLAIN).title(),), (None,)]),
        ["sex"],
    )
    crawl = [f"http://casino{''.join(rng.sample(SHADY, 2))}.test/" for _ in range(40)]
    crawl += [f"http://{''.join(rng.sample(PLAIN, 3))}.test/" for _ in range(120)]
    crawl += [f"http://casino.test/garden/{i}" for i in range(500)]
    labelled_df = label_by_terms(split_urls(pages(spark, crawl), unigrams))
    model = train_url_model(labelled_df, ["casino", "sex"])

    unseen_urls = [
        "http://luckyspin4win.test/",
        "http://essexgarden.test/",
        "http://zzz.test/lucky%20bonus-spin",
    ]
    urls_df = split_urls(pages(spark, unseen_urls), unigrams)
    assert urls_df.orderBy("page_id").first().host_words == [
        "lucky",
        "spin",
        "win",
        "test",
    ]
    assert collect_sorted(classify_urls(urls_df, model), "page_id", "verdict") == [
        (0, "block"),
        (1, "allow"),
        (2, "block"),
    ]

    predict_proba = naive_bayes(labelled_df.collect(), ["casino", "sex"])
    for df in (urls_df, labelled_df):
        expected = [
            (row.page_id, pytest.approx(predict_proba(row)))
            for row in df.orderBy("page_id").collect()
        ]
        assert (
            collect_sorted(classify_urls(df, model), "page_id", "block_probability")
            == expected
        )


def test_handles_empty_crawl_and_duplicate_rows_with_null_ids(spark):
    empty_df = split_urls(
        pages(spark, []), train_unigram_model(make_df(spark, "text string", []))
    )
    model = train_url_model(label_by_terms(empty_df))
    assert classify_urls(empty_df, model).count() == 0
    null_ids_df = pages(spark, [None, None]).withColumn(
        "page_id", lit(None).cast("bigint")
    )
    duplicates_df = split_urls(null_ids_df, word_table(spark, COSTS))
    assert (
        collect_sorted(classify_urls(duplicates_df, model))
        == [(None, "", "", None, "allow", 0.5)] * 2
    )


def test_blocks_exactly_the_suspicious_sample_sites(spark):
    verdicts = url_verdicts(spark, sample_dir("sf0.1")).filter("rule IS NULL").collect()
    assert len(verdicts) > 1000 and all(
        (row.verdict == "block") == ("-" in row.host) for row in verdicts
    )


def test_ignores_substring_matches_and_generalizes_to_unseen_sites(spark, tmp_path):
    """The synthetic sites are added to the sample crawl without HTML, so they contribute no vocabulary words."""
    names = [
        *SUBSTRING_FALSE_POSITIVES,
        "bestcasinobonus",
        *UNSEEN_BENIGN,
        *UNSEEN_SUSPICIOUS,
    ]
    crawl = [
        *read_sample_table("pages", "sf0.1"),
        *[(-1, f"http://{name}.net/", None) for name in names],
    ]
    make_df(spark, SCHEMAS["pages"], crawl).write.parquet(f"{tmp_path}/pages.parquet")
    verdicts = url_verdicts(spark, str(tmp_path)).filter("page_id = -1").collect()
    blocked = {
        row.host.removesuffix(".net") for row in verdicts if row.verdict == "block"
    }
    assert (
        len(verdicts) == len(names)
        and "bestcasinobonus" in blocked
        and not blocked.intersection(SUBSTRING_FALSE_POSITIVES)
    )
    true_positives, false_positives = (
        len(blocked.intersection(sites)) for sites in (UNSEEN_SUSPICIOUS, UNSEEN_BENIGN)
    )
    assert true_positives >= 0.8 * len(UNSEEN_SUSPICIOUS) and true_positives >= 0.85 * (
        true_positives + false_positives
    )
