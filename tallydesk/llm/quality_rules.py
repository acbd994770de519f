"""Filter low-quality documents with two fixed rules and label-calibrated cutoffs, without Python UDFs.

A document is always rejected if it has fewer than ten words (including null or empty text), or if over 20% of
its words are in repeated windows. The rest are checked against the cutoffs of their stratum, and the `RiskConfig`
guarantee applies to them. A stratum with too few labels to meet that guarantee gets no cutoffs, and therefore no
further rejections. A null stratum is treated as ``""``.

Labels are ``(doc_id, quality)``, 1 for good and 0 for bad. Labels with a null in either column are ignored, and a
document with conflicting labels counts as good.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    inline,
    lit,
    size,
    struct,
    try_divide,
)

from tallydesk.llm.risk_control import RiskConfig, broken_rules, calibrate, signal_map
from tallydesk.llm.tables import TEXT_CODEC, read_corpus, text_hash
from tallydesk.llm.text_counts import text_counts
from tallydesk.sources.folders import materialize

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPORTED_COUNTS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]


def compute_quality_metrics(docs_df: DataFrame, stratum_col: str = "lang") -> DataFrame:
    """Return ``doc_id``, ``stratum``, ``text_hash``, text counts, ``base_failed`` and ``signals`` for each input row."""
    return _with_quality_metrics(docs_df, stratum_col)


def _with_quality_metrics(
    docs_df: DataFrame, stratum_col: str, *passthrough_cols: Column
) -> DataFrame:
    stratum = coalesce(docs_df[stratum_col].cast("string"), lit("")).alias("stratum")
    counts_df = docs_df.select(
        "doc_id",
        stratum,
        text_hash(),
        *passthrough_cols,
        inline(array(text_counts(docs_df["text"])))
    )
    too_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    signals = {
        "symbols": try_divide("n_symbols", "word_chars"),
        "capitals": try_divide("n_capitals", "word_chars"),
        "non_letters": try_divide("n_non_letters", "word_chars"),
        "long_words": 1 - try_divide("n_words", "word_chars"),
        "repeated_lines": try_divide("n_dup_lines", "n_lines"),
        "repeated_words": try_divide("n_repeat_words", "n_words"),
    }
    base_failed = (col("n_words") < MIN_WORDS) | too_repetitive
    return counts_df.withColumns(
        {"base_failed": base_failed, "signals": signal_map(signals)}
    )


def calibrate_quality_cutoffs(
    metrics_df: DataFrame, labels_df: DataFrame, risk_config: RiskConfig = RiskConfig()
) -> DataFrame:
    """Return the certified cutoffs for each stratum. Rows are deduplicated so that each sample counts once."""
    doc_labels_df = (
        labels_df.dropna(subset=["doc_id", "quality"])
        .groupBy("doc_id")
        .agg((F.max("quality") > 0).alias("good"))
    )
    labelled_df = metrics_df.filter("NOT base_failed").join(doc_labels_df, "doc_id")
    deduplicated_df = labelled_df.dropDuplicates(["doc_id", "stratum", "text_hash"])
    return calibrate(
        materialize(deduplicated_df.select("doc_id", "stratum", "good", "signals")),
        risk_config,
    )


def apply_cutoffs(metrics_df: DataFrame, cutoffs_df: DataFrame) -> DataFrame:
    """Add ``broken_rules``, the names of the cutoffs that a document exceeds, and the ``kept`` flag."""
    return (
        metrics_df.join(cutoffs_df.select("stratum", "cutoffs"), "stratum", "left")
        .withColumn("broken_rules", broken_rules(col("signals"), col("cutoffs")))
        .withColumn("kept", ~col("base_failed") & (size("broken_rules") == 0))
        .drop("cutoffs")
    )


def evaluate_quality(
    docs_df: DataFrame,
    labels_df: DataFrame,
    stratum_col: str = "lang",
    risk_config: RiskConfig = RiskConfig(),
) -> DataFrame:
    """Compute quality metrics, then calibrate and apply cutoffs, scanning the text once.

    Every row is evaluated on its full text, including rows with null or duplicate IDs. A signal that equals its
    cutoff passes. Other columns are ignored, and empty input gives empty output.
    """
    metrics_df = materialize(compute_quality_metrics(docs_df, stratum_col))
    return apply_cutoffs(
        metrics_df, calibrate_quality_cutoffs(metrics_df, labels_df, risk_config)
    )


def drop_low_quality(
    docs_df: DataFrame,
    labels_df: DataFrame,
    stratum_col: str = "lang",
    risk_config: RiskConfig = RiskConfig(),
) -> DataFrame:
    """Return the rows that pass `evaluate_quality`, with all their columns unchanged.

    Rows are materialized with their metrics and filtered within their partitions. Calibration reads only the metrics,
    and no text is shuffled as long as the cutoffs, one row per stratum, are small enough for Spark to broadcast.
    """
    metrics_df = materialize(
        _with_quality_metrics(docs_df, stratum_col, struct("*").alias("row")),
        TEXT_CODEC,
    )
    return (
        apply_cutoffs(
            metrics_df,
            calibrate_quality_cutoffs(metrics_df.drop("row"), labels_df, risk_config),
        )
        .filter("kept")
        .select("row.*")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text counts and filter result, with cutoffs calibrated per language."""
    results_df = evaluate_quality(
        read_corpus(spark, data_dir), read_corpus(spark, data_dir, "labels")
    )
    reasons = array_join("broken_rules", ",").alias("broken_rules")
    return results_df.select("doc_id", *REPORTED_COUNTS, "base_failed", "kept", reasons)
