"""Mix sources according to target weights, with a cap on how often any text is repeated.

The budget is allocated to sources by weight. Each source first contributes as many full epochs as fit its allocation.
The remainder is a weighted sample without replacement (Efraimidis and Spirakis, 2006): each document gets an
exponential key divided by its quality, and documents are selected in ascending key order until the remainder is met.

Texts are read once and never shuffled. Sources are kept in a DataFrame regardless of cardinality, and the running
sums are range-partitioned, so a skewed source that holds most of the corpus is spread across all tasks.
"""

from collections.abc import Sequence
from math import log1p
from string import whitespace

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    call_function,
    col,
    count,
    count_if,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    log,
    monotonically_increasing_id,
    nanvl,
    sequence,
    shiftrightunsigned,
    split,
    struct,
    try_divide,
    try_mod,
    when,
    xxhash64,
    zeroifnull,
)

from tallydesk.llm.batches import map_text
from tallydesk.llm.tables import read_corpus, text_hash, join_texts
from tallydesk.operators.joins import join_skewed_lookup
from tallydesk.operators.ordering import (
    sort_into_blocks,
    with_preceding_aggregates,
    with_row_number,
    total,
)
from tallydesk.sources.folders import materialize

BUDGET_RATIO = 1.5
MAX_EPOCHS = 2
SEED = 42
EXAMPLE_WEIGHTS = (3, 1, 2)

# Sizes and targets for the example mix. Each pass caps the sources above their limit and redistributes the excess.
SOURCE_TARGETS_SQL = r"""
WITH RECURSIVE sized AS (
    SELECT doc_id, source, len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')) AS size FROM documents
), sources AS (
    SELECT source, sum(size)::BIGINT AS source_size,
           [3, 1, 2][(row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1] AS weight
    FROM sized GROUP BY source
), passes (level, before) AS (
    SELECT 0::DOUBLE, -1::DOUBLE
    UNION ALL
    SELECT (SELECT sum(if(2 * source_size <= level * weight, -0.5, 1.5) * source_size)::DOUBLE
                   / sum(weight) FILTER (2 * source_size > level * weight) FROM sources), level
    FROM passes WHERE level > before
)
SELECT doc_id, size, source_size, least(2 * source_size, weight * (SELECT max(level) FROM passes))::DOUBLE AS target
FROM sized JOIN sources ON sized.source IS NOT DISTINCT FROM sources.source
"""

_WHITESPACE_BYTES = whitespace.encode()
_NON_LETTER_BYTES = bytes(byte for byte in range(128) if not chr(byte).isalpha())


def compute_text_metrics(docs: DataFrame, quality: Column | None = None) -> DataFrame:
    """Return ``(doc_id, source, text_hash, size, quality)`` for every row, computed from its untruncated text.

    Size is the number of words separated by ASCII whitespace. Quality, from 0 to 1, is the fraction of
    non-whitespace bytes that are letters times the lexical diversity, so symbols and repetition lower it. Both are
    0 for a null or empty text. Other columns are ignored.

    Args:
        quality: A score column of ``docs`` that overrides the default, such as a classifier's output. Rows with a
            null or non-positive score are sampled last.
    """

    def compute_metrics(texts: pa.Array) -> list[pa.Array]:
        sizes, qualities = zip(
            *map(_size_and_quality, texts.cast(pa.binary()).to_pylist())
        )
        return [pa.array(sizes, pa.int64()), pa.array(qualities, pa.float64())]

    override_cols = [] if quality is None else [quality.cast("double").alias("given")]
    texts = docs.select("doc_id", "source", text_hash(), "text", *override_cols)
    metrics = map_text(texts, compute_metrics, "size bigint, quality double")
    return (
        metrics.withColumn("quality", col("given")).drop("given")
        if override_cols
        else metrics
    )


def _size_and_quality(text: bytes) -> tuple[int, float]:
    if not (words := text.split()):
        return 0, 0.0
    letter_ratio = len(text.translate(None, _NON_LETTER_BYTES)) / len(
        text.translate(None, _WHITESPACE_BYTES)
    )
    # The logarithmic type-token ratio is nearly independent of text length (Herdan, 1960).
    return len(words), letter_ratio * log1p(len(set(words))) / log1p(len(words))


def assign_cyclic_weights(metrics: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Return ``(source, weight)``, cycling through ``pattern`` over the sources in code point order, nulls last."""
    numbered = with_row_number(
        metrics.select("source").distinct(), [], [asc_nulls_last("source")], "number"
    )
    weight = get(
        lit(list(map(float, pattern))), ((col("number") - 1) % len(pattern)).cast("int")
    )
    return numbered.select("source", weight.alias("weight"))


def compute_source_targets(
    metrics: DataFrame,
    weights: DataFrame,
    budget: float = BUDGET_RATIO,
    max_epochs: int = MAX_EPOCHS,
) -> DataFrame:
    """Allocate ``budget`` times the corpus size across sources and return ``(source, source_size, target)``.

    Each target is capped at ``max_epochs`` times the source size. The excess is redistributed by weight, and stays
    unallocated only if all sources are capped. ``weights`` has columns ``(source, weight)``. Null is treated as a
    regular source, sources without a positive weight get a target of 0, and weights for the same source are summed.
    """
    if budget < 0 or max_epochs < 1:
        raise ValueError(
            "The budget may not be negative, and at least one epoch must be allowed."
        )
    valid_weights = weights.filter(nanvl("weight", lit(0)) > 0).select(
        "source", col("weight").cast("double")
    )
    sources = materialize(
        metrics.select("source", "size")
        .unionByName(valid_weights, allowMissingColumns=True)
        .groupBy("source")
        .agg(
            F.sum("size").alias("source_size"),
            zeroifnull(F.sum("weight")).alias("weight"),
        )
        .filter("source_size IS NOT NULL")
    )
    total_size, total_weight = (
        value or 0
        for value in sources.agg(F.sum("source_size"), F.sum("weight")).first()
    )
    cap = max_epochs * col("source_size")
    weight = col("weight")

    # Water-filling: sources reach their caps in this order. Capping too few or too many lowers the allocation
    # per unit of weight for the others, so the correct level is the maximum.
    sorted_sources = sort_into_blocks(
        sources.filter(weight > 0), [], [cap / weight, "source"]
    )
    running_totals = with_preceding_aggregates(
        sorted_sources, [], spent=total(cap), stopped=total(weight)
    )
    levels = (budget * total_size - col("spent")) / greatest(
        total_weight - col("stopped"), weight
    )
    level = running_totals.agg(F.max(levels)).first()[0] or 0.0
    return sources.select(
        "source", "source_size", least(cap, level * weight).alias("target")
    )


def sampling_key(seed: int) -> Column:
    """Return an exponentially distributed key with rate ``quality``, or infinity if quality is not positive."""
    uniform = (
        shiftrightunsigned(xxhash64(lit(seed), "doc_id", "text_hash"), 12) + 0.5
    ) / 2.0**52
    return when(nanvl("quality", lit(0)) > 0, -log(uniform) / col("quality")).otherwise(
        float("inf")
    )


def plan_mix(
    metrics: DataFrame,
    targets: DataFrame,
    seed: int = SEED,
    whole_documents: bool = False,
) -> DataFrame:
    """Add ``source_size``, ``target``, the number of full ``epochs`` and the total words ``taken`` to ``metrics``.

    Each source contributes its target rounded to a whole word, which may require truncating one document. With
    ``whole_documents``, that document is included or excluded, whichever is closer to the target. Selection depends
    only on the seed, ids and texts, so it is deterministic. Ties are broken by id, then by text hash. Rows with null
    or duplicate ids are included, and empty input produces empty output. ``metrics`` is read more than once, so
    materialize it first.
    """
    size = col("size")
    quota = F.round("target").cast("bigint")
    sort_keys = {"_key": sampling_key(seed), "_serial": monotonically_increasing_id()}
    sorted_docs = sort_into_blocks(
        metrics.withColumns(sort_keys),
        ["source"],
        ["_key", "doc_id", "text_hash", "_serial"],
    )
    running_totals = with_preceding_aggregates(
        sorted_docs, ["source"], _before=total(size)
    )

    # Wrap the source in a struct to make the join null-safe.
    join_key = struct("source").alias("_origin")
    remainder = zeroifnull(try_mod(quota, "source_size")).alias("_rest")
    epochs = call_function("div", quota, greatest("source_size", lit(1))).alias(
        "epochs"
    )
    allocations = targets.select(join_key, "source_size", "target", epochs, remainder)
    extra_words = least(size, greatest(col("_rest") - col("_before"), lit(0)))
    if whole_documents:
        extra_words = when(2 * extra_words > size, size).otherwise(0)
    taken = (col("epochs") * size + extra_words).alias("taken")
    plan = join_skewed_lookup(
        running_totals.select(join_key, *metrics.columns, "_before"),
        allocations,
        ["_origin"],
    )
    return plan.select(*metrics.columns, "source_size", "target", "epochs", taken)


def summarize_mix(plan: DataFrame) -> DataFrame:
    """Summarize a mix plan per source, for review before any text is materialized.

    Reports ``source_size``, ``target`` and words ``taken``, plus the counts of all ``documents``, non-empty documents
    ``left_out``, and ``repeated`` documents. ``quality_before`` and ``quality_after`` are word-weighted means for
    the corpus and the mix. Missing scores count as 0, and a mean over zero words is null.
    """
    size = col("size")
    taken = col("taken")
    quality = zeroifnull(nanvl("quality", lit(0)))
    return plan.groupBy("source", "source_size", "target").agg(
        F.sum(taken).alias("taken"),
        count("*").alias("documents"),
        count_if((taken == 0) & (size > 0)).alias("left_out"),
        count_if(taken > size).alias("repeated"),
        try_divide(F.sum(quality * size), F.sum(size)).alias("quality_before"),
        try_divide(F.sum(quality * taken), F.sum(taken)).alias("quality_after"),
    )


def materialize_mix(plan: DataFrame, docs: DataFrame) -> DataFrame:
    """Return one ``(doc_id, source, epoch, text)`` row for each occurrence of a document in the mix.

    Epochs are zero-based, and the sampled remainder is numbered after the source's last full epoch.
    """
    selected = join_texts(
        plan.filter("taken > 0").select(
            "doc_id", "text_hash", "source", "size", "taken"
        ),
        docs,
    )
    exploded = selected.withColumn(
        "epoch", explode(sequence(lit(0), expr("(taken - 1) div size")))
    )
    remaining_words = col("taken") - col("epoch") * col("size")
    truncated_text = array_join(
        F.slice(split("text", r"(?<=\S)(?=\s)"), 1, remaining_words.cast("int")), ""
    )
    text = when(remaining_words < col("size"), truncated_text).otherwise(col("text"))
    return exploded.select("doc_id", "source", "epoch", text.alias("text"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the example mix, with its source's size and target."""
    metrics = materialize(compute_text_metrics(read_corpus(spark, data_dir)))
    targets = compute_source_targets(
        metrics, assign_cyclic_weights(metrics, EXAMPLE_WEIGHTS)
    )
    return plan_mix(metrics, targets).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "quality"
    )
