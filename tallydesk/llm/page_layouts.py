"""Synthetic labelled pages for initial training: filler text in random layouts with known main text.

Layouts use semantic tags, descriptive class names or neither, so that a model learns to use markup where
it exists and to fall back on the distribution of text and links. Some layouts give the article or one of
its ancestors a boilerplate name, so that the model does not over-rely on any name.
"""

from collections.abc import Iterable
from random import Random
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tallydesk.llm.node_features import ARTICLE_CLASSES, BOILERPLATE_MARKUP

NEUTRAL_CLASSES = "site page wrap wrapper container inner box row col block area section layout top bottom".split()
MISLEADING_KINDS = (
    "menu",
    "header",
    "sidebar",
    "sidebar",
    "sidebar",
    "sharing",
    "notice",
    "advert",
    "form",
)


def generate_synthetic_pages(
    spark: SparkSession, n_pages: int = 2000, seed: int = 0
) -> DataFrame:
    """Generate ``n_pages`` rows of ``(html, main_text)``. Hand-labelled pages can supplement or replace them."""
    pages = [_LayoutGenerator(Random(f"{seed}:{idx}")).page() for idx in range(n_pages)]
    return spark.createDataFrame(pages, "html string, main_text string")


class _LayoutGenerator:
    def __init__(self, rng: Random) -> None:
        self._random = rng
        self._style = rng.choice(["semantic", "classes", "plain"])
        self._paragraph = "div" if rng.random() < 0.15 else "p"
        self._main_blocks = []
        self._unmarked_share = 0.0

    def page(self) -> tuple[str, str]:
        article = self._article() if self._chance(0.95) else ""
        # When the article has semantic markup, boilerplate can be identified by position alone.
        self._unmarked_share = 0.2 if self._style == "semantic" and article else 0.0
        main_column = self._some("menu", "advert", chance=0.2) + self._misnamed(article)
        main_column += self._some("sharing", "advert", "comments", "form")
        columns = [
            self._wrapped(main_column, "main" if self._style == "semantic" else "div"),
            self._some("sidebar"),
        ]
        self._random.shuffle(columns)
        top_html = self._some("notice", "header", "menu", "advert")
        bottom_html = self._some("footer", "notice", "menu")
        if self._style != "semantic" and self._chance(0.25):
            body = self._table(
                [self._element("td", cell) for cell in row]
                for row in ([top_html], columns, [bottom_html])
            )
        else:
            middle_html = self._wrapped("".join(columns), "div")
            body = (
                top_html
                + (self._misnamed(middle_html) if article else middle_html)
                + bottom_html
            )
        return self._wrapped(
            body, "form" if self._chance(0.05) else "div"
        ), "\n\n".join(self._main_blocks)

    def _article(self) -> str:
        title = (
            self._content(self._pick("h1", "h1", "h1", "h2"), self._line(12))
            if self._chance(0.85)
            else ""
        )
        if self._style == "semantic" and self._chance(0.2):
            title = f"<header>{title}</header>"
        elif self._style == "classes" and self._chance(0.2):
            title = f'<div class="{self._pick("article", "post", "entry")}-header">{title}</div>'
        n_parts = (
            self._pick(3, 5, 10)
            if self._style == "plain"
            else self._pick(0, 1, 1, 2, 3, 5, 10)
        )
        body = "".join(self._article_part() for _ in range(n_parts))
        if self._style == "plain":
            return (
                self._element("div", title + self._wrapped(body, "div"))
                if self._chance(0.85)
                else title + body
            )
        body = self._misnamed(body) if len(self._main_blocks) > 2 else body
        if self._chance(0.3):
            body = f'<div class="{self._class_name(*ARTICLE_CLASSES)}">{body}</div>'
        inner_html = (
            title + body + self._some("sharing", "footer", "comments", chance=0.12)
        )
        classes = self._misleading_name() if self._chance(0.08) else ""
        if self._style == "semantic":
            start_tag = self._pick(
                "article", "article", "article", "main", 'div role="main"'
            )
            return self._element(f'{start_tag} class="{classes}"', inner_html)
        return self._element(
            f'div class="{self._class_name(*ARTICLE_CLASSES)} {classes}"', inner_html
        )

    def _misnamed(self, inner_html: str) -> str:
        if not (inner_html and self._style != "plain" and self._chance(0.08)):
            return inner_html
        return self._element(
            "form" if self._chance(0.2) else f'div class="{self._misleading_name()}"',
            inner_html,
        )

    def _misleading_name(self) -> str:
        return self._class_name(
            *BOILERPLATE_MARKUP[self._pick(*MISLEADING_KINDS)][2].split()
        )

    def _article_part(self) -> str:
        kind = self._pick(
            *["paragraph"] * 8,
            "section",
            "list",
            "table",
            "quote",
            "bare",
            "insert",
            "insert",
        )
        if kind == "section":
            heading = self._content(
                self._pick("h2", "h3", "h4", "h5", "h6"), self._line(8)
            )
            return self._wrapped(
                heading + self._content("p", self._prose()),
                self._pick("section", "div"),
            )
        if kind == "list":
            list_tag, item_tag = self._pick(
                ("ul", "li"), ("ol", "li"), ("dl", "dd"), ("figure", "figcaption")
            )
            return self._element(
                list_tag,
                "".join(
                    self._content(item_tag, self._line(15)) for _ in self._times(4)
                ),
            )
        if kind == "table":
            return self._table(
                [self._content(cell_tag, self._line(4)) for _ in range(2)]
                for cell_tag in ("th", "td")
            )
        if kind == "quote":
            return self._wrapped(
                self._content(self._pick("p", "pre", "blockquote"), self._prose()),
                "blockquote",
            )
        if kind == "insert" and self._style != "plain":
            return self._boilerplate(
                self._pick(
                    "advert", "advert", "sidebar", "sharing", "form", "notice", "menu"
                )
            )
        return self._content(
            self._pick("div", "") if kind == "bare" else self._paragraph, self._prose()
        )

    def _boilerplate(self, kind: str) -> str:
        heading = (
            self._element(self._pick("h2", "h3", "h4"), self._line(4))
            if self._chance(0.4)
            else ""
        )
        snippet = self._element(
            self._pick("p", "div", "span"), self._pick(self._line(10), self._line(30))
        )
        if kind == "comments":
            inner_html = heading + "".join(self._comment() for _ in self._times(4))
        elif kind == "header":
            inner_html = self._element(
                self._pick("h1", "div", "p"), self._line(4)
            ) + self._pick("", self._links(), snippet)
        elif kind == "footer":
            inner_html = (
                self._pick("", self._links()) + self._pick("&copy; ", "") + snippet
            )
        elif kind in ("menu", "sharing"):
            inner_html = self._links() if self._chance(0.85) else snippet
        else:
            prose = f"<p>{self._prose()}</p>" if self._style != "plain" else ""
            inner_html = heading + self._pick(
                snippet, snippet, prose, self._links(), snippet + self._links()
            )
        return self._element(self._marked(kind), inner_html)

    def _marked(self, kind: str) -> str:
        tags, roles, classes = map(str.split, BOILERPLATE_MARKUP[kind])
        if (
            self._style == "plain"
            and kind != "comments"
            or self._chance(self._unmarked_share)
        ):
            return "div"
        if kind == "notice" and self._chance(0.2):
            return self._pick(
                "div hidden", "section hidden", 'div style="display: none"'
            )
        if self._style == "semantic" and tags and self._chance(0.6):
            return (
                self._pick(*tags)
                if self._chance(0.7)
                else f'div role="{self._pick(*roles)}"'
            )
        return f'{self._pick("div", "div", "section")} {self._pick("class", "id")}="{self._class_name(*classes)}"'

    def _comment(self) -> str:
        author = self._element(self._pick("div", "b", "h4"), self._line(3))
        start_tag = self._pick("div", "article", "li") + self._pick(
            "", ' class="comment"', ' class="comment-body"'
        )
        return self._element(start_tag, f"{author}<p>{self._prose()}</p>")

    def _links(self) -> str:
        links = [
            f'<a href="/">{self._line(self._pick(2, 8))}</a>' for _ in self._times(5)
        ]
        items = "".join(self._element("li", link) for link in links)
        return self._pick(
            " | ".join(links), self._element(self._pick("ul", "ul", "ol"), items)
        )

    def _table(self, rows: Iterable[list[str]]) -> str:
        rows_html = "".join(self._element("tr", "".join(cells)) for cells in rows)
        return self._element("table", self._wrapped(rows_html, "tbody"))

    def _content(self, tag: str, text: str) -> str:
        self._main_blocks.append(text)
        words = text.split()
        if self._chance(0.2 if len(words) > 5 else 0.03):
            text = " ".join([f'<a href="/">{" ".join(words[:3])}</a>', *words[3:]])
        return self._element(tag, text) if tag else f"<hr>{text}<hr>"

    def _wrapped(self, inner_html: str, tag: str) -> str:
        if self._chance(0.5):
            return inner_html
        has_class = self._style != "plain" and self._chance(0.5)
        return self._element(
            (
                f'{tag} class="{self._class_name(*NEUTRAL_CLASSES, "content")}"'
                if has_class
                else tag
            ),
            inner_html,
        )

    def _element(self, start_tag: str, inner_html: str) -> str:
        return f"<{start_tag}>{inner_html}</{start_tag.split()[0]}>"

    def _class_name(self, *names: str) -> str:
        return self._pick(*names) + self._pick(
            "", f"-{self._pick(*NEUTRAL_CLASSES, *ARTICLE_CLASSES)}"
        )

    def _prose(self) -> str:
        return self._line(self._pick(6, 30, 80, 200), ending=0.85)

    def _line(self, max_words: int, ending: float = 0.4) -> str:
        lengths = [self._random.randint(2, 8) for _ in self._times(max_words)]
        words = (
            "".join(self._random.choices("aeioulnrst", k=length)) for length in lengths
        )
        return " ".join(words) + "." * self._chance(ending)

    def _some(self, *kinds: str, chance: float = 0.45) -> str:
        return "".join(
            self._boilerplate(kind) for kind in kinds if self._chance(chance)
        )

    def _times(self, max_count: int) -> range:
        return range(self._random.randint(1, max_count))

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability

    def _pick(self, *options: Any) -> Any:
        return self._random.choice(options)
