"""Markup, text and position features of DOM nodes for the content model. No single feature determines the label."""

import re
from bisect import bisect
from math import log1p

from tallydesk.llm.dom import Node, is_hidden

# Semantic tags, ARIA roles and common class names for each kind of boilerplate.
BOILERPLATE_MARKUP = {
    "menu": (
        "nav menu",
        "navigation menu menubar",
        "nav navbar menu breadcrumb breadcrumbs pagination tags skip",
    ),
    "header": ("header", "banner", "header masthead topbar logo branding"),
    "footer": ("footer", "contentinfo", "footer foot copyright legal colophon"),
    "sidebar": (
        "aside",
        "complementary",
        "sidebar side widget related recommended popular trending rail",
    ),
    "sharing": ("aside", "toolbar", "share sharing social follow"),
    "notice": (
        "dialog",
        "alert dialog alertdialog",
        "cookie cookies consent notice gdpr popup modal disclaimer",
    ),
    "advert": (
        "aside",
        "complementary",
        "ad ads advert advertisement adsense sponsor sponsored promo banner",
    ),
    "form": ("form", "search form", "newsletter subscribe signup login search form"),
    "comments": (
        "",
        "",
        "comments comment commentlist replies reply responses discussion disqus",
    ),
}
ARTICLE_CLASSES = "article post entry content story main body text prose".split()

_BOILERPLATE_NAMES = {
    name for markup in BOILERPLATE_MARKUP.values() for name in " ".join(markup).split()
}
_LANDMARKS = {"article", "main"}
_NAMING_ATTRIBUTE = re.compile(
    r"""(?<![\w-])(?:class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.I
)
# Modifier classes such as "has-sidebar", "category-legal" or "comments-open" do not identify an element's role.
_MODIFIER = re.compile(
    r"\b(?:has|with|no|is|category|tag|topic)[-_][\w-]*|(?<![\w-])[\w-]*[-_](?:open|closed)\b"
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_ARTICLE_INDICATORS = {"h1", *_LANDMARKS, *ARTICLE_CLASSES}
_RATIO_BINS = (0.02, 0.1, 0.3, 0.5, 0.7, 0.9)
_BOILERPLATE_HINTS = {"boilerplate", "inherited", "telling"}
_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Names that almost never appear on an article or its ancestors.
_STRONG_BOILERPLATE_NAMES = {
    "nav",
    "aside",
    "footer",
    "dialog",
    "hidden",
    *BOILERPLATE_MARKUP["comments"][2].split(),
}
_NOTICE_NAMES = set(" ".join(BOILERPLATE_MARKUP["notice"]).split())


def extract_node_features(nodes: list[Node]) -> list[list[str]]:
    """Return the feature names for each node of a page."""
    names = [_extract_names(node) for node in nodes]
    hints = _flag_ambiguous_hints(
        nodes,
        names,
        [
            _boilerplate_hint(node_names, names[node.parent])
            for node_names, node in zip(names, nodes)
        ],
    )
    unmarked_chars, descendant_indicators = _measure_unmarked_prose(
        nodes, [node_names & {"h1", *_LANDMARKS} for node_names in names], hints
    )
    positions = _classify_article_positions(nodes, names, hints, descendant_indicators)
    # Prose is all non-link text, regardless of the enclosing elements' names.
    prose_chars = [node.chars - node.link_chars for node in nodes]

    features_by_node = []
    for idx, node in enumerate(nodes):
        if (
            hints[node.parent] == "telling"
            or hints[idx] == "boilerplate"
            and names[idx] & _STRONG_BOILERPLATE_NAMES
        ):
            hints[idx] = "telling"
        elif hints[node.parent] in _BOILERPLATE_HINTS and hints[idx] != "boilerplate":
            hints[idx] = "inherited"
        hint, position = hints[idx], positions[idx]
        link_bin = bisect((0.05, 0.3, 0.6, 0.9), node.link_chars / max(1, node.chars))
        if not node.chars:
            features = ["empty"]
        elif node.text:
            length_bin = bisect((15, 40, 100, 250, 600), node.chars)
            features = [
                f"text length={length_bin}",
                f"text links={link_bin}",
                f"text closed={node.text[-1] in '.!?。'}",
            ]
            features += [
                f"text {hint} {position}",
                f"text {hint} {position.split()[0]} long={length_bin > 2}",
            ]
            features += ["text copyright"] if "©" in node.text else []
        else:
            features = [
                f"tag={node.tag} linked={link_bin > 1}",
                f"links={link_bin}",
                f"hint={hint}",
                f"{hint} {position}",
            ]
            features += [
                f"{hint} prose={bisect((50, 200, 500, 1000), prose_chars[idx])}"
            ]
            features += [
                f"{hint} share={bisect(_RATIO_BINS, prose_chars[idx] / max(1, prose_chars[0]))}"
            ]
            features += [
                f"{hint} unmarked share={bisect(_RATIO_BINS, unmarked_chars[idx] / max(1, unmarked_chars[0]))}"
            ]
            trusted_names = (
                names[idx] - (_BOILERPLATE_NAMES - _STRONG_BOILERPLATE_NAMES)
                if hint == "doubted"
                else names[idx]
            )
            features += sorted(
                {f"name={name}" for name in trusted_names}
                | {f"{hint} holds={tag}" for tag in descendant_indicators[idx]}
            )
            features += [f"header {position}"] if node.tag == "header" else []
        features_by_node.append(features)
        # Embedded ads and empty elements should not count against an article, and its other features do not capture them.
        if (
            idx
            and hints[node.parent] not in _BOILERPLATE_HINTS
            and (hint in _BOILERPLATE_HINTS or not node.chars)
        ):
            features_by_node[node.parent].append(
                f"insert {positions[node.parent].split()[0]}"
            )
    return features_by_node


def _classify_article_positions(
    nodes: list[Node],
    names: list[set[str]],
    hints: list[str],
    descendant_indicators: list[set[str]],
) -> list[str]:
    """Classify each node as an article, a descendant of one, an ancestor of one, or outside one.

    Articles are identified by the page's strongest marker: the innermost element with an article-like name and a
    headline, falling back to any landmark.
    """
    scores = [0] * len(nodes)
    max_descendant_scores = [0] * len(nodes)
    for idx in range(len(nodes) - 1, 0, -1):
        node_names, parent = names[idx], nodes[idx].parent
        if hints[idx] != "boilerplate":
            if "header" in node_names and hints[idx] == "article":
                continue
            if (
                "h1" in descendant_indicators[idx]
                and node_names & _ARTICLE_INDICATORS
                and max_descendant_scores[idx] < 2
            ):
                scores[idx] = 2
            elif node_names & _LANDMARKS and nodes[idx].chars:
                scores[idx] = 1
            max_descendant_scores[parent] = max(
                max_descendant_scores[parent], max_descendant_scores[idx], scores[idx]
            )
    best_score = max_descendant_scores[0]
    positions = []
    for idx, node in enumerate(nodes):
        is_inside = idx and positions[node.parent].startswith(("is", "in"))
        position = (
            "in"
            if is_inside
            else (
                "is"
                if scores[idx] == best_score
                else "holds" if max_descendant_scores[idx] == best_score else "beside"
            )
        )
        positions.append(f"{position} mark {best_score}" if best_score else "no mark")
    return positions


def _measure_unmarked_prose(
    nodes: list[Node], indicators: list[set[str]], hints: list[str]
) -> tuple[list[int], list[set[str]]]:
    """Return each node's prose length and the indicators of its descendants with prose, skipping boilerplate subtrees."""
    prose_chars = [node.chars - node.link_chars if node.text else 0 for node in nodes]
    descendant_indicators = [set() for _ in nodes]
    for idx in range(len(nodes) - 1, 0, -1):
        if prose_chars[idx] and hints[idx] != "boilerplate":
            prose_chars[nodes[idx].parent] += prose_chars[idx]
            descendant_indicators[nodes[idx].parent] |= (
                descendant_indicators[idx] | indicators[idx]
            )
    return prose_chars, descendant_indicators


def _flag_ambiguous_hints(
    nodes: list[Node], names: list[set[str]], hints: list[str]
) -> list[str]:
    """Return the hints, with ``doubted`` for boilerplate names that enclose the most article-like region.

    Elements with boilerplate names split the page into regions. A region's score increases with its prose length, a
    headline and a landmark, and decreases with each enclosing boilerplate name. The model learns how to weight the flag.
    """
    indicators = [node_names & _ARTICLE_INDICATORS for node_names in names]
    _, descendant_indicators = _measure_unmarked_prose(nodes, indicators, hints)
    regions = [0]
    landmarks = [0]
    penalties = {0: 0}
    prose_chars = {0: 0}
    for idx, node in enumerate(nodes[1:], 1):
        regions.append(idx if hints[idx] == "boilerplate" else regions[node.parent])
        landmarks.append(idx if names[idx] & _LANDMARKS else landmarks[node.parent])
        if regions[idx] == idx:
            penalties[idx] = penalties[regions[node.parent]] + _boilerplate_penalty(
                names[idx]
            )
            prose_chars[idx] = 0
        elif node.text and nodes[node.parent].tag not in _HEADINGS:
            prose_chars[regions[idx]] += node.chars - node.link_chars

    def score_region(idx: int) -> float:
        region_indicators = descendant_indicators[idx] | indicators[idx]
        if landmark_idx := landmarks[idx]:
            region_indicators |= (
                descendant_indicators[landmark_idx] | indicators[landmark_idx]
            )
        markup_score = (
            3 * ("h1" in region_indicators)
            + 2 * bool(region_indicators - {"h1"})
            + bool(region_indicators & _LANDMARKS)
            + 2 * ("article" in region_indicators)
        )
        return (
            2 * log1p(min(prose_chars[idx], 1000) / 30) + markup_score - penalties[idx]
        )

    region_idx = max(penalties, key=score_region)
    ambiguous_keys = set()
    while region_idx:
        ambiguous_keys.add((frozenset(names[region_idx]), landmarks[region_idx]))
        region_idx = regions[nodes[region_idx].parent]
    return [
        (
            "doubted"
            if hint == "boilerplate"
            and (frozenset(node_names), landmark_idx) in ambiguous_keys
            else hint
        )
        for hint, node_names, landmark_idx in zip(hints, names, landmarks)
    ]


def _boilerplate_penalty(names: set[str]) -> float:
    """Return the region score penalty for these names. It is low for forms, as some frameworks wrap whole pages in one."""
    if names & _STRONG_BOILERPLATE_NAMES:
        return 9
    return (
        3
        if names & _NOTICE_NAMES
        else 0.5 if names & _BOILERPLATE_NAMES == {"form"} else 1.5
    )


def _extract_names(node: Node) -> set[str]:
    """Return the node's tag and the words in its class, id, role and itemprop attributes."""
    if not node.attributes:
        return {node.tag}
    attribute_text = _MODIFIER.sub(
        "", " ".join(_NAMING_ATTRIBUTE.findall(node.attributes))
    )
    words = set(map(str.lower, _NAME_WORD.findall(attribute_text)))
    # In a name such as "main-menu", "main" does not indicate a landmark.
    names = words - _LANDMARKS if words & _BOILERPLATE_NAMES - {"header"} else words
    return {node.tag, *names, *(["hidden"] if is_hidden(node.attributes) else [])}


def _boilerplate_hint(names: set[str], parent_names: set[str]) -> str:
    """Combine names into one hint, as each alone is too rare to get much weight. An article may have its own header."""
    is_article_part = (
        names.intersection(ARTICLE_CLASSES)
        or "header" in names
        and parent_names & _LANDMARKS
    )
    if (
        is_article_part
        and names & _BOILERPLATE_NAMES <= {"header"}
        and "hidden" not in names
    ):
        return "article"
    return "boilerplate" if "hidden" in names or names & _BOILERPLATE_NAMES else "none"
