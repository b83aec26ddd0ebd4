"""Identify a page's main article content using the wrapper induced for its site.

Article content is long, unlinked text that varies between pages. Menus are mostly links, notices
and footers are identical on every page, and comments are repeated records. Elements marked as
boilerplate by their markup are excluded, unless they turn out to contain the article.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import cached_property

from tripsieve.llm.markup import BOILERPLATE, HEADING_TAGS, PROSE_TAGS, get_tag
from tripsieve.llm.wrappers import MIXTURE, TEXT, Node

# Text that appears on at least this many pages and never varies is part of the template.
_MIN_TEMPLATE_PAGES = 3
# Score multipliers that down-weight template text and boost headlines and article tags.
_TEMPLATE_WEIGHT, _LANDMARK_WEIGHT = 0.05, 8
# A container whose link density exceeds this threshold is a menu.
_MENU_LINK_DENSITY = 0.8
# Tags that also repeat within articles, so they are not treated as records.
_SUBDIVISION_TAGS = frozenset({"section", "table", "tr", "td", "th"})
# Label keywords of boilerplate elements that some sites use to wrap all of their content.
_CONTAINER_KEYWORDS = frozenset({"form", "widget", "content"})


class _Subtree:
    """A page node with statistics aggregated over its descendants. Mixture nodes are flattened."""

    def __init__(self, node: Node) -> None:
        self.node, self.tag = node, get_tag(node)
        self.parts = [_Subtree(child) for child in _flatten_children(node)]
        self.prose = self.tag in PROSE_TAGS or self.tag == TEXT
        self.furniture = node.label.startswith(BOILERPLATE)
        if self.tag == TEXT:
            self.template = node.fixed is not None and node.pages >= _MIN_TEMPLATE_PAGES
            self.chars = len(node.blocks) * node.chars / node.count
            self.unlinked = self.chars * (1 - node.linked / node.chars)
        else:
            self.template = all(child.template for child in self.parts)
            self.chars = sum(child.chars for child in self.parts)
            self.unlinked = sum(child.unlinked for child in self.parts)
        self.has_headline = self.tag == "h1" or any(
            child.has_headline for child in self.parts
        )
        self.has_main = self.tag == "main" or any(
            child.has_main for child in self.parts
        )
        self.has_heading = self.tag in HEADING_TAGS or any(
            child.has_heading for child in self.parts
        )
        self.has_article, self.weight = False, 0.0

    def weigh(self, page_unlinked_chars: float) -> None:
        """Resolve boilerplate flags and compute a content weight for each remaining subtree."""
        contains_article = self.has_main or (
            self.has_headline and self.unlinked > page_unlinked_chars / 2
        )
        self.furniture &= not contains_article
        if self.furniture:
            self.has_headline &= "header" in self.node.label
            return
        for child in self.parts:
            child.weigh(page_unlinked_chars)
        self.has_article = self.tag == "article" or any(
            child.has_article for child in self.parts
        )
        if self.tag == TEXT:
            self.weight = self.unlinked * (_TEMPLATE_WEIGHT if self.template else 1)
        else:
            # Average repeated records, such as comments or teasers, so each group counts once.
            self.weight = sum(
                child.weight / (self.count_like(child) if child.is_record() else 1)
                for child in self.parts
            )

    def in_sight(self) -> Iterator[_Subtree]:
        """Yield descendants depth-first, without descending into boilerplate elements."""
        for child in self.parts:
            yield child
            if not child.furniture:
                yield from child.in_sight()

    def may_be_frame(self) -> bool:
        """Return whether this boilerplate form or widget is structured like a full page.

        It must contain a heading and either nested boilerplate or an ``<article>``.
        """
        keywords = _CONTAINER_KEYWORDS.intersection(
            self.node.label.removeprefix(BOILERPLATE).split()
        )
        is_candidate = (
            self.furniture and bool(keywords) and self.has_heading and not self.template
        )
        return is_candidate and any(
            d.furniture or d.tag == "article" for d in self.in_sight()
        )

    def count_like(self, child: _Subtree) -> int:
        """Count the child elements with the same label as ``child``."""
        return self._label_counts[child.node.label]

    @cached_property
    def _label_counts(self) -> Counter[str]:
        counts: Counter[str] = Counter()
        for child in self.parts:
            counts[child.node.label] += child.node.count
        return counts

    def promise(self) -> float:
        """Score how likely this subtree is to contain the article."""
        return self.weight * _LANDMARK_WEIGHT ** (self.has_headline + self.has_article)

    def is_menu(self) -> bool:
        """Return whether this is a container with high link density."""
        return not self.prose and self.unlinked < (1 - _MENU_LINK_DENSITY) * self.chars

    def is_record(self) -> bool:
        """Return whether this is a multi-field item in a repeated group."""
        is_subdivision = self.prose or self.tag in _SUBDIVISION_TAGS
        return self.node.repeated and len(self.parts) > 1 and not is_subdivision


def find_article_blocks(page: Node) -> list[int]:
    """Return the sorted indices of the blocks that make up a page's article.

    Use the ``<article>`` enclosing the body, or else the smallest container with the headline.
    """
    root = _Subtree(page)
    root.weigh(root.unlinked)
    while container := _find_boilerplate_container(root):
        container.furniture = False
        root.weigh(root.unlinked)
    path = _find_body_path(root)
    if articles := [subtree for subtree in path if subtree.tag == "article"]:
        article, headlines = articles[-1], list(_find_headlines(articles[-1]))
    else:
        with_headline = [
            subtree
            for subtree in path[1:]
            if any(map(_is_page_headline, _find_headlines(subtree)))
        ]
        article, headlines = (with_headline or path)[-1], filter(
            _is_page_headline, _find_headlines(root)
        )
    nodes = [
        *_iter_content_slots(article, path),
        *(node for h1, _ in headlines for node in h1.node.walk()),
    ]
    return sorted({block for node in nodes for block in node.blocks})


def _flatten_children(node: Node) -> Iterator[Node]:
    for child in node.children:
        yield from _flatten_children(child) if child.label == MIXTURE else [child]


def _find_boilerplate_container(root: _Subtree) -> _Subtree | None:
    """Find the boilerplate element wrapping the article, if no article is detected outside it."""
    if root.has_article:
        return None
    descendants = list(root.in_sight())
    if any(
        d.tag in HEADING_TAGS and not (d.furniture or d.template) for d in descendants
    ):
        return None
    return max(
        filter(_Subtree.may_be_frame, descendants),
        key=lambda d: d.unlinked,
        default=None,
    )


def _find_body_path(root: _Subtree) -> list[_Subtree]:
    """Descend into the highest-scoring container until the surrounding prose outweighs it."""
    path = [root]
    while containers := [
        child for child in path[-1].parts if not (child.prose or child.furniture)
    ]:
        best = max(containers, key=_Subtree.promise)
        prose_weight = sum(child.weight for child in path[-1].parts if child.prose)
        is_groupable = best.node.repeated or best.node.label != best.tag
        has_similar_siblings = is_groupable and path[-1].count_like(best) > 1
        if best.promise() < prose_weight or (
            has_similar_siblings and not best.has_article
        ):
            break
        path.append(best)
    return path


def _find_headlines(
    subtree: _Subtree, in_header: bool = False
) -> Iterator[tuple[_Subtree, bool]]:
    """Yield each ``<h1>`` with a flag indicating whether it is inside a header."""
    if subtree.tag == "h1":
        yield subtree, in_header
    elif subtree.has_headline:
        for child in subtree.parts:
            yield from _find_headlines(child, in_header or subtree.furniture)


def _is_page_headline(headline: tuple[_Subtree, bool]) -> bool:
    """Return whether a heading is the page headline rather than the site name.

    A heading inside a header qualifies only if its text varies between pages.
    """
    h1, in_header = headline
    varies = any(node.label == TEXT and node.fixed is None for node in h1.node.walk())
    return varies or (h1.unlinked > 0 and not in_header and not h1.template)


def _iter_content_slots(
    subtree: _Subtree, path: list[_Subtree], in_body_text: bool = False
) -> Iterator[Node]:
    """Yield text nodes, skipping boilerplate and any templates or listings outside body text."""
    if subtree.tag == TEXT:
        yield subtree.node
    body = path[-1]
    for child in (child for child in subtree.parts if not child.furniture):
        is_plain_content = child.node.label == child.tag and (
            child.prose or child.tag == "table"
        )
        is_body_text = in_body_text or (subtree is body and is_plain_content)
        is_template = child.template and not body.template
        is_listing = child.is_menu() or any(map(_Subtree.is_record, child.parts))
        if is_body_text or child in path or not (is_template or is_listing):
            yield from _iter_content_slots(child, path, is_body_text)
