"""Parse the block structure of an HTML page. Handles malformed markup and arbitrary nesting without recursion."""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

TEXT_TAG = "#text"

# Element categories: raw text (content is not markup), ignored (no prose), inline and void (treated as empty).
_RAW_TEXT_TAGS = set(
    "script style title textarea noscript noembed noframes iframe".split()
)
_IGNORED_TAGS = set("template svg canvas object video audio button select".split())
_INLINE_TAGS = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img input ins kbd label mark nobr picture q "
    "rp rt ruby s samp small source span strike strong sub sup time tt u var wbr".split()
)
_VOID_TAGS = set(
    "area base col embed frame hr link meta param track html head body".split()
)
# Open elements that each start tag implicitly closes. Any block element also closes a paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)>?|<[!?/][^>]*+>?""",
    re.S,
)
# Python limits the digits in an int conversion. Eight significant digits already exceed the Unicode range.
_LONG_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_HIDDEN = re.compile(
    r"""(?<!\S)(?:hidden(?![^\s=/])|aria-hidden=["']?true|style=["'][^"']*display:\s*none)""",
    re.I,
)
_QUOTED = re.compile(
    r"""(?<!class=)(?<!style=)(?<!hidden=)(?<==)("[^"]*"|'[^']*')""", re.I
)
# Matches ad class names, either exactly or as a delimited prefix of a longer name.
_ADVERT = re.compile(
    r"""(?<!\S)class=["']?(?:[^"'=]*\s)?(?:ads?|advert|advertisement|adsense|adsbygoogle|sponsored)(?![a-z0-9])""",
    re.I,
)


class _Tag(NamedTuple):
    name: str
    closes: bool
    attributes: str


@dataclass
class Node:
    """A block element or text block. Character counts include all descendant text."""

    tag: str
    parent: int
    depth: int
    attributes: str = ""
    text: str = ""
    chars: int = 0
    link_chars: int = 0


def parse_blocks(html: str) -> list[Node]:
    """Return the nodes in document order, root first, with entities decoded and whitespace normalised."""
    builder = _PageBuilder()
    for token in _drop_ignored_elements(_tokenize_html(html)):
        if isinstance(token, str):
            builder.add_text(token)
        elif token.closes:
            builder.close(token.name)
        else:
            builder.open(token.name, token.attributes)
    return builder.finish()


def is_hidden(attributes: str) -> bool:
    """Return whether the attributes hide the element, ignoring matches inside values such as titles or URLs."""
    return bool(
        _HIDDEN.search(attributes) and _HIDDEN.search(_QUOTED.sub("", attributes))
    )


def _tokenize_html(html: str) -> Iterator[str | _Tag]:
    """Yield text and tag tokens in document order, skipping comments and raw text elements."""
    position, unclosed_tags = 0, set()
    while match := _MARKUP.search(html, position):
        if match.start() > position:
            yield html[position : match.start()]
        position = match.end()
        name = (match[2] or "").lower()
        if name and name not in _RAW_TEXT_TAGS:
            yield _Tag(name, bool(match[1]), match[3])
        elif name and not match[1] and name not in unclosed_tags:
            # A trailing slash is self-closing only in XHTML, in which case the next tag with this name is a start tag.
            may_self_close = match[3].endswith("/")
            end_match = re.compile(
                rf"<(/{'?' * may_self_close}){name}(?![^\s/>])[^>]*>?", re.I
            ).search(html, position)
            if end_match:
                position = end_match.end() if end_match[1] else position
            elif name in ("script", "style") and not may_self_close:
                position = len(html)
            else:
                unclosed_tags.add(name)
    yield html[position:]


def _drop_ignored_elements(tokens: Iterator[str | _Tag]) -> list[str | _Tag]:
    """Remove non-prose elements, hidden inline elements and inline ads.

    If such an element is still open when an ancestor closes, assume its end tag is missing and keep its content.
    """
    output, stack, open_counts = [], [], Counter()
    for token in tokens:
        if isinstance(token, str):
            output.append(token)
            continue
        name, is_end_tag, attributes = token
        if is_end_tag and open_counts[name]:
            popped_tag = None
            while popped_tag != name:
                popped_tag, drop_start = stack.pop()
                open_counts[popped_tag] -= 1
            if drop_start is not None:
                del output[drop_start:]
                continue
        elif not (is_end_tag or name == "svg" and attributes.endswith("/")):
            is_hidden_or_ad = (
                attributes
                and name in _INLINE_TAGS
                and (is_hidden(attributes) or _ADVERT.search(attributes))
            )
            stack.append(
                (
                    name,
                    len(output) if is_hidden_or_ad or name in _IGNORED_TAGS else None,
                )
            )
            open_counts[name] += 1
        if name not in _IGNORED_TAGS:
            output.append(token)
    return output


class _PageBuilder:
    def __init__(self) -> None:
        self._nodes = [Node("#page", 0, 0)]
        self._open, self._open_tags = [0], Counter()
        self._pieces, self._link_chars = [], 0
        self._is_on_new_line = False
        # Stack depth at which the current link opened; the link ends when its enclosing element closes.
        self._link_depth = 0

    def add_text(self, raw_text: str) -> None:
        if raw_text:
            self._pieces.append(unescape(_LONG_REFERENCE.sub(r"&#\1", raw_text)))
            self._link_chars += len(self._pieces[-1]) if self._link_depth else 0
            self._is_on_new_line &= raw_text.isspace()

    def open(self, tag: str, attributes: str) -> None:
        if tag == "br":
            self._break_line()
        elif tag == "a":
            self._link_depth = len(self._open) if "href" in attributes.lower() else 0
        elif tag not in _INLINE_TAGS:
            self._end_text()
            while self._nodes[self._open[-1]].tag in (
                "p",
                *_IMPLIED_END_TAGS.get(tag, ()),
            ):
                self._pop()
            if tag not in _VOID_TAGS:
                self._nodes.append(
                    Node(tag, self._open[-1], len(self._open), attributes)
                )
                self._open.append(len(self._nodes) - 1)
                self._open_tags[tag] += 1

    def close(self, tag: str) -> None:
        if tag == "a":
            self._link_depth = 0
        elif tag == "p" or self._open_tags[tag]:
            self._end_text()
            while self._open_tags[tag] and self._pop() != tag:
                continue

    def finish(self) -> list[Node]:
        self._end_text()
        for node in self._nodes[:0:-1]:
            self._nodes[node.parent].chars += node.chars
            self._nodes[node.parent].link_chars += node.link_chars
        return self._nodes

    def _break_line(self) -> None:
        """Treat a single line break as whitespace, and end the text block on two consecutive breaks."""
        if self._is_on_new_line:
            self._end_text()
        self._pieces.append(" ")
        self._is_on_new_line = True

    def _pop(self) -> str:
        tag = self._nodes[self._open.pop()].tag
        self._open_tags[tag] -= 1
        if len(self._open) < self._link_depth:
            self._link_depth = 0
        return tag

    def _end_text(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            link_chars = min(self._link_chars, len(text))
            self._nodes.append(
                Node(
                    TEXT_TAG,
                    self._open[-1],
                    len(self._open),
                    "",
                    text,
                    len(text),
                    link_chars,
                )
            )
        self._pieces, self._link_chars = [], 0
