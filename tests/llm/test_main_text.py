"""Test main text extraction on pages not seen in training. The hand-written pages are synthetic."""

import html
import re

import pytest

from tallydesk.llm.dom import parse_blocks
from tallydesk.llm.main_text import (
    ContentModel,
    extract_main_text,
    page_main_texts,
    train_content_model,
)
from tallydesk.llm.page_layouts import generate_synthetic_pages
from tallydesk.llm.saved_models import load_model, save_model
from tallydesk.llm.secret_tagger import SecretTagger
from tallydesk.llm.tables import SCHEMAS
from tests.llm.corpus import read_sample_table, with_conflicting_columns
from tests.llm.layouts import (
    FIRST_PARAGRAPH,
    HELD_OUT_PAGES,
    MENU,
    PAGES,
    ARTICLE_HTML,
    ARTICLE_TEXT,
)
from tests.support import make_df, collect_sorted, sample_dir


@pytest.fixture(scope="module")
def model(spark):
    return train_content_model(generate_synthetic_pages(spark))


def extract_texts(spark, model, sources: list[str | None]) -> list[str]:
    pages_df = with_conflicting_columns(
        make_df(
            spark,
            SCHEMAS["pages"],
            [(page_id, None, source) for page_id, source in enumerate(sources)],
        )
    )
    rows = (
        extract_main_text(pages_df.withColumn("text", pages_df.url), model)
        .orderBy("page_id")
        .collect()
    )
    assert all(row.n_chars == len(row.text) for row in rows)
    return [row.text for row in rows]


@pytest.mark.parametrize(
    "source, blocks",
    [
        (
            '<script>a="</p><p>"</script><STYLE>p{}</STYLE ><!-- <p>no --><p title="a>b">x<br>y',
            ["x y"],
        ),
        ("one<br>two<BR/>\n<br>three", ["one two", "three"]),
        (
            "<p>un<b>broken<p>1 < 2 &lt;b&gt; &amp;amp;&nbsp;&#x1F600;</div>!",
            ["unbroken", "1 < 2 <b> &amp; 😀!"],
        ),
        (
            "<div>before<div>inner</div>after</div><svg/>end<script>never closed",
            ["before", "inner", "after", "end"],
        ),
        (
            "<button>never closed<p>text &#" + "9" * 5000 + ";<a href='cut",
            ["never closed", "text \ufffd"],
        ),
        ("&#" + "0" * 5000 + "65;&#000000000;", ["A\ufffd"]),
        (
            '<script src="a.js"/>one<script src=/js/>two()</script> <img class="ad">three',
            ["one three"],
        ),
        (
            '<i title="a hidden gem" class="address">a</i> <i class="x ad-slot">b</i><i aria-hidden=true>c</i>',
            ["a"],
        ),
        (
            "<div><span hidden>never closed</div><p>kept</span>",
            ["never closed", "kept"],
        ),
    ],
    ids=[
        "unread parts",
        "line breaks",
        "references",
        "nesting",
        "broken",
        "zeros",
        "slashes",
        "inline",
        "unclosed",
    ],
)
def test_parses_html_into_text_blocks(source, blocks):
    assert [node.text for node in parse_blocks(source) if node.text] == blocks


def test_extracts_same_article_from_every_layout(spark, model):
    assert dict(
        zip(PAGES, extract_texts(spark, model, list(PAGES.values())))
    ) == dict.fromkeys(PAGES, ARTICLE_TEXT)


def test_extracts_exact_text_from_most_held_out_hand_written_layouts(spark, model):
    texts = extract_texts(spark, model, list(HELD_OUT_PAGES.values()))
    assert all(FIRST_PARAGRAPH in text for text in texts) and texts.count(
        ARTICLE_TEXT
    ) >= 0.75 * len(texts)


def test_handles_edge_case_pages(spark, model):
    long_page = f"<article>{f'<p>{FIRST_PARAGRAPH}' * 20_000}"
    nested_page = f"<article>{'<div>' * 5000}{ARTICLE_HTML}"
    sources = [None, "", "<<<>", f"<nav>{MENU}</nav>", long_page, nested_page]
    texts = extract_texts(spark, model, sources)
    assert texts[:2] + texts[3:] == [
        "",
        "",
        "",
        "\n\n".join([FIRST_PARAGRAPH] * 20_000),
        ARTICLE_TEXT,
    ]
    assert extract_texts(spark, model, []) == []
    duplicates_df = make_df(spark, SCHEMAS["pages"], [(None, None, ARTICLE_HTML)] * 2)
    assert [row.text for row in extract_main_text(duplicates_df, model).collect()] == [
        ARTICLE_TEXT
    ] * 2


def test_error_rate_is_low_on_held_out_generated_layouts(spark, model):
    sources, expected_texts = zip(
        *generate_synthetic_pages(spark, 300, seed=1).collect()
    )
    block_sets = [
        (set(a.split("\n\n")), set(b.split("\n\n")))
        for a, b in zip(extract_texts(spark, model, sources), expected_texts)
    ]
    n_error_chars = sum(
        len(block) for actual, expected in block_sets for block in actual ^ expected
    )
    assert n_error_chars < 0.02 * sum(map(len, expected_texts))


def article(source: str) -> str:
    blocks = re.search("<article>(.*)</article>", source, re.S)[1].split("<p>")
    return "\n\n".join(
        filter(
            None,
            (
                " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
                for block in blocks
            ),
        )
    )


@pytest.mark.parametrize(
    "opening",
    ["<article>", '<article class="post category-legal">', '<article class="legal">'],
)
def test_extracts_exact_articles_from_sample_pages(spark, model, opening):
    sources = [row["html"] for row in read_sample_table("pages", "sf0.1")]
    modified_sources = [source.replace("<article>", opening) for source in sources]
    assert extract_texts(spark, model, modified_sources) == list(map(article, sources))


def test_reuses_saved_model_without_retraining(spark, model, tmp_path, monkeypatch):
    model_dir = str(tmp_path)
    assert load_model(spark, model_dir, ContentModel) is None
    save_model(spark, model_dir, model)
    monkeypatch.delattr("tallydesk.llm.main_text.train_content_model")
    expected = [
        (row["page_id"], row["url"], article(row["html"]))
        for row in read_sample_table("pages")
    ]
    assert collect_sorted(
        page_main_texts(spark, sample_dir("sf0.01"), model_dir)
    ) == sorted((*row, len(row[2])) for row in expected)
    with pytest.raises(ValueError, match="not a SecretTagger"):
        load_model(spark, model_dir, SecretTagger)


def test_training_requires_a_labelled_page(spark):
    with pytest.raises(ValueError, match="no labelled page"):
        train_content_model(
            make_df(spark, "html string, main_text string", [("<p>a", None)])
        )
