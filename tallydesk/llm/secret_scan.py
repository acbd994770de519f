"""Credential detection and redaction using regex patterns, plus a trained tagger for secrets the patterns miss."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    isnull,
    sha2,
    size,
    struct,
    transform,
    when,
)

from tallydesk.llm.batches import map_text
from tallydesk.llm.decoy_secrets import generate_synthetic_passages
from tallydesk.llm.saved_models import load_or_train
from tallydesk.llm.secret_patterns import (
    SECRET_KINDS,
    Span,
    sort_spans,
    find_pattern_spans,
    redact_spans,
)
from tallydesk.llm.secret_tagger import SecretTagger, train_secret_tagger
from tallydesk.llm.tables import read_corpus

REDACTION_MARKER = "[REDACTED]"

_SPANS_SCHEMA = (
    "spans array<struct<kind: string, start: bigint, end: bigint, value_start: bigint>>"
)
_SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "value_start": pa.int64(),
    }
)


def find_secret_spans(texts: Sequence[str], tagger: SecretTagger) -> list[list[Span]]:
    """Return each text's pattern spans plus any tagger spans they do not fully cover, sorted by start and kind."""
    spans_by_text = [find_pattern_spans(text) for text in texts]
    coverage_masks = {}
    for text_idx, start, end in tagger.spans(texts):
        if text_idx not in coverage_masks:
            coverage_masks[text_idx] = _coverage_mask(
                len(texts[text_idx]), spans_by_text[text_idx]
            )
        if not coverage_masks[text_idx][start:end].all():
            spans_by_text[text_idx].append(Span("tagged", start, end, start))
    return [sort_spans(spans) for spans in spans_by_text]


def find_secrets(docs: DataFrame, tagger: SecretTagger) -> DataFrame:
    """Scan each row's full text and return ``(doc_id, spans)`` without a shuffle; see `Span`.

    Null or empty text has no spans, and each line is decoded as one sequence regardless of length. Duplicate rows
    are preserved. Other columns are ignored, and empty input produces empty output.
    """

    def scan_batch(texts: pa.Array) -> list[pa.Array]:
        return [
            pa.array(find_secret_spans(texts.to_pylist(), tagger), pa.list_(_SPAN_TYPE))
        ]

    return map_text(docs.select("doc_id", "text"), scan_batch, _SPANS_SCHEMA)


def redact_secrets(
    docs: DataFrame, tagger: SecretTagger, marker: str = REDACTION_MARKER
) -> DataFrame:
    """Replace each secret that `find_secrets` detects in ``text`` with ``marker``.

    Null text, duplicate rows and all other columns are preserved. Empty input produces empty output.
    """

    def redact_batch(texts: pa.Array) -> list[pa.Array]:
        texts = texts.to_pylist()
        texts_with_spans = zip(texts, find_secret_spans(texts, tagger))
        return [
            pa.array(
                [redact_spans(text, spans, marker) for text, spans in texts_with_spans],
                pa.string(),
            )
        ]

    passthrough = struct("*").withField("text", isnull("text")).alias("row")
    redacted = map_text(docs.select(passthrough, "text"), redact_batch, "text string")
    row = col("row").withField("text", when(~col("row.text"), col("text")))
    return redacted.select(row.alias("row")).select("row.*")


def _coverage_mask(length: int, spans: list[Span]) -> np.ndarray:
    covered = np.zeros(length, bool)
    for span in spans:
        covered[span.start : span.end] = True
    return covered


def document_secrets(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return each document's span counts by kind, a digest of its pattern spans, and all spans as ``kind:start:end``.

    If ``model_dir`` is set, the tagger is trained on the first run and loaded on later runs.
    """

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(entries, ",")

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter("spans", lambda span: span["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    docs = read_corpus(spark, data_dir)
    tagger = load_or_train(
        spark,
        model_dir,
        SecretTagger,
        lambda: train_secret_tagger(generate_synthetic_passages(docs)),
    )
    scanned = find_secrets(docs, tagger)
    *pattern_counts, tagger_count = map(count_spans, SECRET_KINDS)
    digest = sha2(
        format_spans(F.filter("spans", lambda span: span["kind"] != "tagged")), 256
    ).alias("base_sha256")
    return scanned.select(
        "doc_id",
        *pattern_counts,
        digest,
        format_spans(col("spans")).alias("spans"),
        tagger_count,
    )
