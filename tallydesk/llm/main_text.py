"""Extract the main text of web pages using a conditional random field (CRF) over each page's block tree.

Each node is labelled as content, boilerplate, or a frame containing both. Unary scores come from its markup and
text, and parent-child potentials couple it to its neighbours. Sum-product messages pass up to the root and back
down, so a two-word paragraph inside the article is kept while a long reader comment is dropped.
"""

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from tallydesk.llm.batches import map_text, sizes_to_offsets
from tallydesk.llm.crf import Forest, fit_crf, compute_node_scores, sum_product
from tallydesk.llm.dom import Node, parse_blocks
from tallydesk.llm.node_features import extract_node_features
from tallydesk.llm.page_layouts import generate_synthetic_pages
from tallydesk.llm.saved_models import load_or_train
from tallydesk.llm.tables import read_corpus, collect_training_sample

BOILERPLATE, CONTENT, FRAME = STATES = range(3)
BLOCK_SEPARATOR = "\n\n"
MAX_TRAINING_PAGES = 2000


@dataclass(frozen=True)
class ContentModel:
    """CRF parameters: the feature index, state-by-feature weights and parent-child transition scores."""

    features: dict[str, int]
    weights: np.ndarray
    transitions: np.ndarray

    def content_marginals(self, pages: list[list[Node]]) -> list[np.ndarray]:
        """Return the marginal probability that each node is content, as one array per page."""
        node_features = [
            names for page in pages for names in extract_node_features(page)
        ]
        scores = compute_node_scores(
            self.weights,
            *_encode_features(node_features, self.features),
            len(node_features)
        )
        marginals, _, _ = sum_product(_build_forest(pages), scores, self.transitions)
        return np.split(
            marginals[CONTENT], sizes_to_offsets([len(page) for page in pages])[1:-1]
        )


def train_content_model(
    labelled_pages: DataFrame, max_pages: int = MAX_TRAINING_PAGES, penalty: float = 0.1
) -> ContentModel:
    """Fit on at most ``max_pages`` rows of ``(html, main_text)``, sampled by hash. Rows with a null are ignored.

    ``main_text`` holds the blocks to keep, separated by blank lines.
    """
    sample = collect_training_sample(
        labelled_pages.select("html", "main_text").dropna(), max_pages
    )
    if not sample:
        raise ValueError("There is no labelled page to learn from.")
    pages = [parse_blocks(row.html) for row in sample]
    states = np.concatenate(
        [_label_nodes(page, row.main_text) for page, row in zip(pages, sample)]
    )
    node_features = [names for page in pages for names in extract_node_features(page)]
    counts = Counter(name for names in node_features for name in names)
    feature_index = {
        name: i
        for i, name in enumerate(sorted(name for name in counts if counts[name] > 1))
    }
    shape = (len(STATES), len(feature_index))
    return ContentModel(
        feature_index,
        *fit_crf(
            _build_forest(pages),
            *_encode_features(node_features, feature_index),
            states,
            shape,
            penalty
        )
    )


def extract_main_text(
    pages: DataFrame, model: ContentModel, threshold: float = 0.5
) -> DataFrame:
    """Return ``(page_id, url, text, n_chars)`` for every row of ``(page_id, url, html)``, without a shuffle.

    The text consists of the blocks whose content marginal exceeds the threshold, in page order and separated by
    blank lines. Blocks exactly at the threshold are dropped. Null or empty HTML and pages without content produce
    empty text. Pages are parsed in full regardless of length or depth. Duplicates are kept, other columns are
    ignored, and empty input produces empty output.
    """

    def extract_batch(html_batch: pa.Array) -> list[pa.Array]:
        parsed_pages = [parse_blocks(html) for html in html_batch.to_pylist()]
        texts = [
            BLOCK_SEPARATOR.join(
                node.text
                for node, prob in zip(page, marginals)
                if node.text and prob > threshold
            )
            for page, marginals in zip(
                parsed_pages, model.content_marginals(parsed_pages)
            )
        ]
        return [pa.array(texts, pa.string())]

    extracted = map_text(
        pages.select("page_id", "url", col("html").alias("text")),
        extract_batch,
        "text string",
    )
    return extracted.withColumn("n_chars", length("text").cast("bigint"))


def _label_nodes(page: list[Node], main_text: str) -> np.ndarray:
    """Label nodes: the target blocks' lowest common ancestor is the article; ancestors with more text are frames."""
    target_blocks = {
        " ".join(block.split()) for block in main_text.split(BLOCK_SEPARATOR)
    } - {""}
    match_counts = np.array([node.text in target_blocks for node in page], np.int64)
    for i in range(len(page) - 1, 0, -1):
        match_counts[page[i].parent] += match_counts[i]
    chars = np.array([node.chars for node in page])
    contains_all = match_counts == match_counts[0]
    return np.select(
        [match_counts == 0, contains_all & (chars > chars[contains_all].min())],
        [BOILERPLATE, FRAME],
        CONTENT,
    )


def _build_forest(pages: list[list[Node]]) -> Forest:
    offsets = sizes_to_offsets([len(page) for page in pages]).tolist()
    parents = [
        offset + node.parent for offset, page in zip(offsets, pages) for node in page
    ]
    return Forest(
        np.array(parents), np.array([node.depth for page in pages for node in page])
    )


def _encode_features(
    node_features: list[list[str]], feature_index: dict[str, int]
) -> np.ndarray:
    """Return a two-row array of node indices and feature indices, skipping unknown features."""
    pairs = [
        (node, feature_index[name])
        for node, names in enumerate(node_features)
        for name in names
        if name in feature_index
    ]
    return np.array(pairs, np.int64).reshape(-1, 2).T.copy()


def page_main_texts(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Extract each page's main text with the model in ``model_dir``, falling back to one trained on synthetic pages."""
    model = load_or_train(
        spark,
        model_dir,
        ContentModel,
        lambda: train_content_model(generate_synthetic_pages(spark)),
    )
    return extract_main_text(read_corpus(spark, data_dir, "pages"), model)
