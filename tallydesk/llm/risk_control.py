"""Calibrate cutoffs with a statistical bound on the false rejection rate in every stratum.

Implements Learn then Test (Angelopoulos et al., 2021). A third of the labelled rows are used to build candidate
sets of cutoffs. The rest are a holdout on which each candidate's false rejections get an exact binomial
test, with a Bonferroni correction over all candidates of all strata. The bound holds simultaneously for all
certified candidates, so selecting the best one does not invalidate it.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    count_if,
    desc,
    exp,
    explode,
    floor,
    greatest,
    lead,
    least,
    lit,
    log,
    log1p,
    map_filter,
    map_from_arrays,
    map_from_entries,
    map_keys,
    pmod,
    row_number,
    sequence,
    size,
    struct,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from tallydesk.sources.folders import materialize

# Signals are quantized to this many steps, which bounds the histogram size per stratum.
THRESHOLD_STEPS = 1000
# Candidates are built once for each of these costs of rejecting a good row, relative to accepting a bad one.
FALSE_REJECTION_COSTS = (2, 1_000_000)


@dataclass(frozen=True)
class RiskConfig:
    """Bound every stratum's false rejection rate by ``max_false_rejection`` with probability ``confidence``.

    When ranking candidates that meet the bound, rejecting a good row costs as much as accepting ``price`` bad ones.
    """

    max_false_rejection: float = 0.05
    confidence: float = 0.9
    price: float = 20.0

    def __post_init__(self) -> None:
        if not (0 < self.max_false_rejection < 1 and 0 < self.confidence < 1):
            raise ValueError(
                "The rate of false rejections and the confidence must lie between 0 and 1."
            )


def signal_map(signals: Mapping[str, Column]) -> Column:
    """Build the ``signals`` column for `calibrate`. Signals range from 0 to 1, higher is worse, and nulls become 0."""
    quantized_signals = [
        floor(zeroifnull(signal) * THRESHOLD_STEPS) / THRESHOLD_STEPS
        for signal in signals.values()
    ]
    return map_from_arrays(lit(list(signals)), array(*quantized_signals))


def broken_rules(signals: Column, cutoffs: Column) -> Column:
    """Return the names of the signals that exceed their cutoff, or an empty array if there are no cutoffs."""
    return map_keys(
        map_filter(signals, lambda rule, value: value > try_element_at(cutoffs, rule))
    )


def calibrate(
    labelled_df: DataFrame, risk_config: RiskConfig = RiskConfig()
) -> DataFrame:
    """Select cutoffs from ``(doc_id, stratum, good, signals)``, a random sample of the rows to be filtered.

    Returns ``(stratum, cutoffs, n_good, good_lost, bad_caught, p_value)``, with counts from the holdout set.
    A stratum with too few labels to certify any useful cutoff is omitted.
    """
    is_train = pmod(xxhash64("doc_id"), lit(3)) == 0
    candidates_df = materialize(_build_candidate_cutoffs(labelled_df.filter(is_train)))
    corrected_alpha = (1 - risk_config.confidence) / max(1, candidates_df.count())

    is_good = col("good")
    is_rejected = size(broken_rules(col("signals"), col("cutoffs"))) > 0
    holdout_stats_df = (
        labelled_df.filter(~is_train)
        .join(candidates_df, "stratum")
        .groupBy("stratum", "price", "n_rules")
        .agg(
            count_if(is_good).alias("n_good"),
            count_if(is_good & is_rejected).alias("good_lost"),
            count_if(~is_good & is_rejected).alias("bad_caught"),
        )
        .withColumn(
            "p_value",
            binomial_cdf(
                col("good_lost"), col("n_good"), risk_config.max_false_rejection
            ),
        )
    )
    gain = col("bad_caught") - risk_config.price * col("good_lost")
    rank = row_number().over(
        Window.partitionBy("stratum").orderBy(gain.desc(), "n_rules", desc("price"))
    )
    best_df = (
        holdout_stats_df.filter((col("p_value") <= corrected_alpha) & (gain > 0))
        .withColumn("rank", rank)
        .filter("rank = 1")
    )
    selected_df = best_df.join(candidates_df, ["stratum", "price", "n_rules"])
    return materialize(
        selected_df.select(
            "stratum", "cutoffs", "n_good", "good_lost", "bad_caught", "p_value"
        )
    )


def _build_candidate_cutoffs(labelled_df: DataFrame) -> DataFrame:
    """Return the top-k rules by gain for every k, per stratum and cost, with each rule at its best cutoff."""
    histogram_df = (
        labelled_df.select("stratum", "good", explode("signals").alias("rule", "value"))
        .groupBy("stratum", "rule", "value")
        .agg(count_if("good").alias("n_good"), count_if(~col("good")).alias("n_bad"))
    )
    value_window = Window.partitionBy("stratum", "rule").orderBy(desc("value"))
    cutoff_stats_df = histogram_df.select(
        "stratum",
        "rule",
        ((col("value") + lead("value").over(value_window)) / 2).alias("cutoff"),
        F.sum("n_good").over(value_window).alias("lost"),
        F.sum("n_bad").over(value_window).alias("caught"),
    )
    best_df = (
        cutoff_stats_df.withColumn("price", explode(lit(list(FALSE_REJECTION_COSTS))))
        .withColumn("gain", col("caught") - col("price") * col("lost"))
        .filter("cutoff IS NOT NULL AND gain > 0")
        .groupBy("stratum", "price", "rule")
        .agg(F.max(struct("gain", "cutoff")).alias("best"))
    )
    # Break ties in gain by preferring the rule whose good rows are furthest below its cutoff.
    max_good_signal_df = (
        histogram_df.filter("n_good > 0")
        .groupBy("stratum", "rule")
        .agg(F.max("value").alias("worst_good"))
    )
    cutoff_ratio = col("worst_good") / col("best.cutoff")
    gain_window = Window.partitionBy("stratum", "price").orderBy(
        desc("best.gain"), cutoff_ratio, "rule"
    )
    cutoffs = map_from_entries(
        collect_list(struct("rule", "best.cutoff")).over(gain_window)
    )
    candidates_df = best_df.join(max_good_signal_df, ["stratum", "rule"]).select(
        "stratum", "price", cutoffs.alias("cutoffs")
    )
    return candidates_df.withColumn("n_rules", size("cutoffs"))


def binomial_cdf(successes: Column, trials: Column, probability: float) -> Column:
    """Return the exact binomial probability ``P(X <= successes)``.

    Terms are summed in log space to avoid underflow with many trials, and in blocks to avoid building an
    array with one element per term.
    """
    block_size = 4096

    def add_term(acc: Column, k: Column) -> Column:
        log_term = (
            acc["term"]
            + log((trials - k + 1) / k)
            + math.log(probability / (1 - probability))
        )
        log_total = greatest(log_term, acc["total"]) + log1p(
            exp(-F.abs(log_term - acc["total"]))
        )
        return struct(log_term.alias("term"), log_total.alias("total"))

    def add_block(acc: Column, block_start: Column) -> Column:
        return aggregate(
            sequence(block_start, least(block_start + block_size - 1, successes)),
            acc,
            add_term,
        )

    log_prob_zero = trials * math.log1p(-probability)
    block_starts = sequence(lit(1), successes, lit(block_size))
    result = aggregate(
        block_starts,
        struct(log_prob_zero.alias("term"), log_prob_zero.alias("total")),
        add_block,
    )
    return exp(when(successes > 0, result["total"]).otherwise(log_prob_zero))
