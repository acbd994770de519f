"""Check text counts against reference SQL and calibrated cutoffs against their risk guarantee."""

import math
import random
import re
from collections import Counter
from fractions import Fraction
from itertools import pairwise

import duckdb
import pytest
from pyspark.sql.functions import col, expr

from tallydesk.llm.quality_rules import (
    REPORTED_COUNTS,
    drop_low_quality,
    evaluate_quality,
    compute_quality_metrics,
    quality_verdicts,
)
from tallydesk.llm.risk_control import RiskConfig, binomial_cdf, calibrate, signal_map
from tallydesk.llm.tables import READERS_PER_SPLIT, read_corpus
from tallydesk.llm.text_counts import TEXT_COUNTS_SQL
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_text, read_sample_table
from tests.support import (
    configured,
    executed_plan,
    make_df,
    sort_rows,
    collect_sorted,
    sample_dir,
)

LABELS_SCHEMA = "doc_id bigint, quality int"


def plain_counts(text: str | None) -> tuple[int, ...]:
    words = re.findall("[^ \t-\r]+", text or "")
    lines = [line for line in (text or "").split("\n") if re.search("[^ \t-\r]", line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + i
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for i in range(5)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_edge_case_and_repetitive_text_counts_match_sql_and_python_references(spark):
    rng = random.Random(1)
    fragments = ["a ", "a ", "b ", "a\n", "\n", " \r\n", "#😀\x0b", "\x85"]
    repetitive = [
        "".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(200)
    ]
    docs = documents(spark, list(enumerate([*EDGE_CASE_TEXTS, *repetitive])))
    expected = (
        duckdb.from_arrow(docs.toArrow()).query("documents", TEXT_COUNTS_SQL).fetchall()
    )
    assert collect_sorted(
        compute_quality_metrics(docs), "doc_id", *REPORTED_COUNTS
    ) == sort_rows(expected)
    assert [row[1:] for row in sort_rows(expected)] == list(
        map(plain_counts, [*EDGE_CASE_TEXTS, *repetitive])
    )


def test_base_rules_at_boundary_values(spark):
    def make_text_with_repeat(n_words: int) -> str:
        return " ".join(map(str, [*range(n_words - 5), *range(5)]))

    texts = [
        "a b c d e f g h i",
        "a b c d e f g h i j",
        make_text_with_repeat(49),
        make_text_with_repeat(50),
        None,
    ]
    metrics_df = compute_quality_metrics(documents(spark, list(enumerate(texts))))
    assert [
        failed for _, failed in collect_sorted(metrics_df, "doc_id", "base_failed")
    ] == [True, False, True, False, True]


def test_metrics_plan_has_no_shuffle_or_python_udf(spark):
    plan = executed_plan(
        compute_quality_metrics(read_corpus(spark, sample_dir("sf0.001")))
    )
    assert not [node for node in ("Exchange", "Python", "Arrow") if node in plan]


def test_binomial_cdf_is_accurate_even_when_terms_underflow(spark):
    cases = [(0, 0), (0, 60), (3, 200), (10, 10), (4200, 17_000)]
    tails_df = make_df(spark, "k bigint, n bigint", cases).withColumn(
        "tail", binomial_cdf(col("k"), col("n"), 0.25)
    )
    for successes, trials, tail in tails_df.collect():
        numerator = sum(
            math.comb(trials, k) * 3 ** (trials - k) for k in range(successes + 1)
        )
        assert tail == pytest.approx(float(Fraction(numerator, 4**trials)), rel=1e-8)


def test_cutoffs_respect_risk_limit_when_stricter_cutoff_has_higher_gain(spark):
    rng, rows = random.Random(2), []
    # Good rows are uniform on [0, 0.5], so each cutoff has a known false rejection rate.
    strata = [
        ("apart", 2000, 0.6),
        ("close", 6000, 0.495),
        ("mixed", 6000, 0.4),
        ("tiny", 60, 0.6),
    ]
    for stratum, size, bad_min in strata:
        for i in range(size):
            value = (
                rng.uniform(0, 0.5) if i % 2 else rng.uniform(bad_min, bad_min + 0.1)
            )
            rows.append((len(rows), stratum, bool(i % 2), value))
    labelled_df = make_df(
        spark, "doc_id bigint, stratum string, good boolean, value double", rows
    )
    cutoffs_df = calibrate(
        labelled_df.withColumn("signals", signal_map({"x": col("value")})),
        RiskConfig(0.05, 0.9, price=1),
    )
    cutoffs = {row.stratum: row.cutoffs["x"] for row in cutoffs_df.collect()}
    assert cutoffs.keys() - {"mixed"} == {"apart", "close"}
    assert cutoffs["apart"] == pytest.approx(0.55, abs=0.01) and cutoffs["close"] < 0.5
    assert all(1 - cutoff / 0.5 <= 0.05 for cutoff in cutoffs.values())


def brute_force_rule_proposals(rows: list) -> list[tuple[int, dict]]:
    """Return the top-k rules and their cutoffs for every k and price, by trying every cutoff of every rule."""
    proposals = []
    for price in (2, 1_000_000):
        scored_rules = []
        for rule in rows[0].signals:
            midpoints = [
                (low + high) / 2
                for low, high in pairwise(sorted({row.signals[rule] for row in rows}))
            ]
            gains = [
                (
                    sum(-price if r.good else 1 for r in rows if r.signals[rule] > mid),
                    mid,
                )
                for mid in midpoints
            ]
            gain, cutoff = max(gains)
            max_good_ratio = max(row.signals[rule] for row in rows if row.good) / cutoff
            scored_rules += [(-gain, max_good_ratio, rule, cutoff)] * (gain > 0)
        proposals += [
            (price, dict(entry[2:] for entry in sorted(scored_rules)[: i + 1]))
            for i in range(len(scored_rules))
        ]
    return proposals


def test_calibrated_cutoffs_match_exhaustive_search(spark):
    rng, rows = random.Random(4), []
    for stratum, size, bad_min in (
        ("apart", 1500, 0.6),
        ("overlapping", 3000, 0.488),
        ("tiny", 90, 0.6),
    ):
        for i in range(size):
            values = [
                rng.uniform(*(bad_min, 0.7) if i % 6 == signal else (0, 0.5))
                for signal in range(2)
            ]
            rows.append((len(rows), stratum, i % 6 > 1, *values))
    labelled_df = make_df(
        spark, "doc_id bigint, stratum string, good boolean, x double, y double", rows
    )
    labelled_df = labelled_df.withColumn(
        "signals", signal_map({"x": col("x"), "y": col("y")})
    )
    rows = labelled_df.withColumn(
        "proposes", expr("pmod(xxhash64(doc_id), 3) = 0")
    ).collect()

    def get_split(stratum: str, is_proposal: bool) -> list:
        return [
            row for row in rows if (row.stratum, row.proposes) == (stratum, is_proposal)
        ]

    candidates = [
        (name, *proposal)
        for name in {row.stratum for row in rows}
        for proposal in brute_force_rule_proposals(get_split(name, True))
    ]
    certified = []
    for stratum, price, cutoffs in candidates:
        holdout = get_split(stratum, False)
        rejected = Counter(
            row.good
            for row in holdout
            if any(row.signals[rule] > cutoffs[rule] for rule in cutoffs)
        )
        n_good, gain = (
            sum(row.good for row in holdout),
            rejected[False] - 0.5 * rejected[True],
        )
        numerator = sum(
            math.comb(n_good, k) * 19 ** (n_good - k) for k in range(rejected[True] + 1)
        )
        if Fraction(numerator, 20**n_good) <= 0.1 / len(candidates) and gain > 0:
            certified.append((gain, -len(cutoffs), price, stratum, cutoffs))
    expected = {stratum: cutoffs for *_, stratum, cutoffs in sorted(certified)}
    cutoffs_df = calibrate(labelled_df, RiskConfig(0.05, 0.9, price=0.5))
    assert (
        len(expected) == 2
        and dict(cutoffs_df.select("stratum", "cutoffs").collect()) == expected
    )


def test_applies_cutoffs_per_stratum_and_handles_edge_case_rows(scattered):
    rng = random.Random(3)
    rows = []
    labels = [(None, 1), (0, None), (1, 0)]
    for doc_id in range(1600):
        lang = [None, "tables"][doc_id % 2]
        is_good = doc_id % 10 < 8
        text = random_text(rng, 40).replace(
            " ", " | " if (lang == "tables") == is_good else " "
        )
        rows.append((doc_id, text if is_good or lang is None else text.upper(), lang))
        labels.append((doc_id, int(is_good)))
    good_text, bad_text = rows[0][1], rows[8][1]
    passing_rows = [
        (None, good_text, None),
        (2000, good_text, None),
        (2000, good_text, None),
        (2000, bad_text, "unlabelled"),
    ]
    failing_rows = [
        (None, bad_text, None),
        (2000, bad_text, None),
        (2001, None, None),
        (2002, "", "tables"),
    ]
    filtered_df = drop_low_quality(
        documents(scattered, rows + passing_rows + failing_rows),
        make_df(scattered, LABELS_SCHEMA, labels),
    )
    assert collect_sorted(filtered_df) == collect_sorted(
        documents(scattered, [row for row in rows if row[0] % 10 < 8] + passing_rows)
    )


def test_only_base_rules_apply_without_labels(spark):
    empty_labels_df = make_df(spark, LABELS_SCHEMA, [])
    docs = documents(spark, [(1, "# $ % & | < > * ## $$"), (2, "short")])
    assert collect_sorted(
        evaluate_quality(docs, empty_labels_df), "doc_id", "kept"
    ) == [(1, True), (2, False)]
    assert drop_low_quality(documents(spark, []), empty_labels_df).count() == 0


def test_drops_low_quality_and_keeps_good_sample_documents(spark):
    quality = {
        row["doc_id"]: row["quality"] for row in read_sample_table("labels", "sf0.1")
    }
    with configured(spark, {READERS_PER_SPLIT: "8"}):
        verdicts = quality_verdicts(spark, sample_dir("sf0.1")).collect()
    assert not any(row.kept and row.base_failed for row in verdicts)
    bad_kept, good_kept = (
        [
            row.kept
            for row in verdicts
            if quality.get(row.doc_id) == q and not row.base_failed
        ]
        for q in (0, 1)
    )
    assert sum(good_kept) > 0.99 * len(good_kept) and sum(bad_kept) < 0.1 * len(
        bad_kept
    )
