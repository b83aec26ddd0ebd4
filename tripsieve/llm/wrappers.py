"""Wrapper induction: infer a union-free regular expression that matches the pages of one site.

The wrapper starts as a single page and is generalised to resolve each mismatch found when aligning
it with another page (Crescenzi, Mecca and Merialdo, 2001): differing texts become a slot, an
unmatched element similar to its predecessor marks that one as repeated, and any other unmatched
element becomes optional. The expression is stored as a tree, since token streams are well nested.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import accumulate, batched
from math import isqrt

import numpy as np

# Labels for a text node and for an unordered group of nodes, ``(a? b? ...)+``.
TEXT, MIXTURE = "#text", "#mixture"

# Minimum number of rows per band of the alignment's dynamic programming table.
_BAND_ROWS = 64

Pairs = list[tuple["Node | None", "Node | None"]]


@dataclass(slots=True)
class Node:
    """An element, mixture or text node, with its number of occurrences (``count``).

    A text node also tracks the number of ``pages`` it appears on, its total and linked character
    counts (``chars``, ``linked``), and its content digest as long as the content is constant
    (``fixed``). In a page tree, ``blocks`` lists the text blocks that the node represents.
    """

    label: str
    children: list[Node] = field(default_factory=list)
    optional: bool = False
    repeated: bool = False
    count: int = 1
    pages: int = 0
    chars: int = 0
    linked: int = 0
    fixed: int | None = None
    blocks: list[int] = field(default_factory=list)

    def walk(self) -> Iterator[Node]:
        """Yield this node and all its descendants, in no particular order."""
        stack = [self]
        while stack:
            yield (node := stack.pop())
            stack += node.children

    def expression(self) -> str:
        """Render the tree as a regular expression over tags and text slots."""
        inner = "".join([child.expression() for child in self.children])
        if self.label == MIXTURE:
            return f"({inner}){'*' if self.optional else '+'}"
        body = TEXT if self.label == TEXT else f"<{self.label}>{inner}</>"
        if self.repeated:
            return f"({body}){'*' if self.optional else '+'}"
        return f"({body})?" if self.optional else body

    def to_lists(self) -> list:
        """Serialise every field except ``blocks`` to JSON-compatible nested lists."""
        children = [child.to_lists() for child in self.children]
        stats = [self.count, self.pages, self.chars, self.linked, self.fixed]
        return [self.label, children, self.optional, self.repeated, *stats]

    @classmethod
    def from_lists(cls, serialised: list) -> Node:
        """Deserialise the output of ``to_lists``."""
        label, children, *rest = serialised
        return cls(label, [cls.from_lists(child) for child in children], *rest)

    def resembles(self, other: Node) -> bool:
        """Return whether two nodes could be instances of the same repeated element."""
        return (
            self.label == other.label
            and _jaccard_similarity(_child_labels(self), _child_labels(other)) > 0.5
        )

    def absorb(self, other: Node) -> Node:
        """Generalise this wrapper in place to also match ``other``, which must not be reused."""
        self.optional |= other.optional
        self.repeated |= other.repeated
        self.count += other.count
        if self.label == TEXT:
            self.pages += other.pages
            self.chars += other.chars
            self.linked += other.linked
            self.blocks += other.blocks
            self.fixed = self.fixed if self.fixed == other.fixed else None
            return self
        merged: list[Node] = []
        last_match: list[Node] = []
        for left, right in _align_children(self, other):
            unmatched = left or right
            if left and right:
                last_match = [left.absorb(right)]
                merged += last_match
            elif similar := [
                node for node in merged[-1:] + last_match if node.resembles(unmatched)
            ]:
                similar[0].absorb(unmatched).repeated = True
            else:
                unmatched.optional = True
                merged.append(unmatched)
        self.children = merged
        return self

    def describe(self, page: Node) -> None:
        """Align a page with this wrapper and copy site-wide slot statistics to its text nodes.

        Page nodes with no match in the wrapper keep their own statistics.
        """
        page.repeated |= self.repeated
        if page.label == TEXT:
            page.count, page.pages, page.fixed = self.count, self.pages, self.fixed
            page.chars, page.linked = self.chars, self.linked
            return
        candidate = None
        for wrapper_child, page_child in _align_children(self, page):
            candidate = wrapper_child or candidate
            if page_child and (
                wrapper_child
                or (
                    candidate and candidate.repeated and candidate.resembles(page_child)
                )
            ):
                candidate.describe(page_child)


def build_mixture_node(nodes: list[Node]) -> Node:
    """Merge a sequence of nodes into a repeated, unordered group with one child per label."""
    by_label: dict[str, Node] = {}
    for node in nodes:
        if by_label.setdefault(node.label, node) is not node:
            by_label[node.label].absorb(node).repeated = True
    for child in by_label.values():
        child.optional = len(by_label) > 1
    return Node(MIXTURE, [by_label[label] for label in sorted(by_label)])


def _child_labels(node: Node) -> frozenset[str]:
    """Return the labels of a node's direct children, flattening mixtures."""
    groups = (
        child.children if child.label == MIXTURE else [child] for child in node.children
    )
    return frozenset([member.label for group in groups for member in group])


def _jaccard_similarity(left: frozenset[str], right: frozenset[str]) -> float:
    return len(left & right) / len(left | right) if left or right else 1.0


def _align_children(left_parent: Node, right_parent: Node) -> Pairs:
    """Align the children of two nodes in order, pairing unmatched children with None."""
    left_nodes = left_parent.children
    right_nodes = right_parent.children
    if [child.label for child in left_nodes] == [child.label for child in right_nodes]:
        return list(zip(left_nodes, right_nodes))
    if left_parent.label == MIXTURE:
        left, right = (
            {child.label: child for child in side} for side in (left_nodes, right_nodes)
        )
        return [(left.get(label), right.get(label)) for label in sorted(left | right)]
    return _match_reordered_options(_best_alignment(left_nodes, right_nodes))


def _match_reordered_options(pairs: Pairs) -> Pairs:
    """Pair optional nodes with a class or id that are unmatched only because of their order.

    Elements from different layouts never appear on the same page, so their order in a wrapper is
    arbitrary. If left unmatched, each copy of an element would have statistics for only some of
    its pages.
    """
    matched_labels = {left.label for left, right in pairs if left and right}
    unmatched_by_label: dict[str, list[int]] = {}
    for idx, (left, _) in reversed(list(enumerate(pairs))):
        if (
            left
            and left.optional
            and " " in left.label
            and left.label not in matched_labels
        ):
            unmatched_by_label.setdefault(left.label, []).append(idx)
    for idx, (_, right) in enumerate(pairs):
        if right and unmatched_by_label.get(right.label):
            left_idx = unmatched_by_label[right.label].pop()
            pairs[idx], pairs[left_idx] = (pairs[left_idx][0], right), (None, None)
    return list(filter(any, pairs))


def _best_alignment(left_nodes: list[Node], right_nodes: list[Node]) -> Pairs:
    """Match as many equal labels as possible, preferring similar content, then early positions."""
    pairs: Pairs = []
    j = 0
    for node, match_scores, row, next_row in _iter_alignment_rows(
        left_nodes, right_nodes
    ):
        matched_node = None
        while match_scores is not None and j < len(right_nodes):
            if match_scores[j] > 0 and row[j] == next_row[j + 1] + match_scores[j]:
                matched_node, j = right_nodes[j], j + 1
                break
            if row[j] == next_row[j]:
                break
            pairs.append((None, right_nodes[j]))
            j += 1
        pairs.append((node, matched_node))
    return pairs + [(None, node) for node in right_nodes[j:]]


def _iter_alignment_rows(
    left_nodes: list[Node], right_nodes: list[Node]
) -> Iterator[tuple]:
    """Yield each left node with its match scores, its dynamic programming row and the next row.

    Rows are computed bottom-up. Only the boundary row below each band is stored, and the band is
    recomputed when needed, so memory grows with the square root of the number of rows.
    """
    score_matches = _make_match_scorer(right_nodes)

    def compute_row(next_row: np.ndarray, node: Node) -> np.ndarray:
        if (match_scores := score_matches(node)) is None:
            return next_row
        row = next_row.copy()
        np.maximum(next_row[:-1], next_row[1:] + match_scores, out=row[:-1])
        return np.maximum.accumulate(row[::-1])[::-1]

    def compute_band_rows(
        band: tuple[Node, ...], boundary_row: np.ndarray
    ) -> list[np.ndarray]:
        return list(accumulate(reversed(band), compute_row, initial=boundary_row))[::-1]

    bands = list(batched(left_nodes, max(_BAND_ROWS, isqrt(len(left_nodes)))))
    boundary_rows = [np.zeros(len(right_nodes) + 1)]
    for band in reversed(bands[1:]):
        boundary_rows.append(compute_band_rows(band, boundary_rows[-1])[0])
    for band in bands:
        rows = compute_band_rows(band, boundary_rows.pop())
        yield from zip(band, map(score_matches, band), rows, rows[1:])


def _make_match_scorer(candidates: list[Node]) -> Callable[[Node], np.ndarray | None]:
    """Build a function that scores a node against each candidate (None if no label matches)."""
    indices_by_label: dict[str, list[int]] = {}
    for idx, node in enumerate(candidates):
        indices_by_label.setdefault(node.label, []).append(idx)
    candidate_child_labels = list(map(_child_labels, candidates))

    @lru_cache(maxsize=_BAND_ROWS)
    def compute_scores(label: str, child_labels: frozenset[str]) -> np.ndarray:
        scores = np.zeros(len(candidates))
        for idx in indices_by_label[label]:
            scores[idx] = 1 + _jaccard_similarity(
                child_labels, candidate_child_labels[idx]
            )
        return scores

    return lambda node: (
        compute_scores(node.label, _child_labels(node))
        if node.label in indices_by_label
        else None
    )
