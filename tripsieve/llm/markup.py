"""Parse HTML, even when malformed, into well-nested block elements and text blocks."""

from __future__ import annotations

import html
import re
from collections import Counter
from itertools import groupby, takewhile
from zlib import crc32

from tripsieve.llm.wrappers import TEXT, Node, build_mixture_node

# Label prefix for elements whose markup shows that they are not article content.
BOILERPLATE = "-"

# Elements that contain prose.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS.union("p ul ol li dl dt dd pre blockquote figure".split())
# Boilerplate elements, and keywords that indicate boilerplate in a class, id or role.
_BOILERPLATE_TAGS = frozenset("nav menu header footer aside form dialog".split())
_BOILERPLATE_KEYWORDS = (
    """nav navigation menu breadcrumb breadcrumbs pagination toolbar header masthead
    banner footer contentinfo aside sidebar complementary widget related share sharing social ad ads
    adsbygoogle advert adverts advertisement advertising promo sponsor sponsored cookie cookies
    consent notice alert newsletter subscribe signup login search popup modal dialog comment
    comments replies respond disqus""".split()
)
# A keyword may have a position prefix or a container suffix, as in "topnav" and "commentlist".
_BOILERPLATE_NAME_PATTERN = re.compile(
    "(?:top|bottom|left|right|side|main|page|site|sub)?"
    f"(?:{'|'.join(_BOILERPLATE_KEYWORDS)})"
    "(?:area|bar|block|box|form|links|list|slot|wrap|wrapper)?"
)
# Words after one of these in a name describe a state or topic, as in "has-sidebar" and "tag-ads".
_QUALIFIERS = frozenset("has with without no tag category topic".split())
# Elements that start a new text block: containers first, then breaks, which have no content.
_BLOCK_TAGS = PROSE_TAGS.union(
    _BOILERPLATE_TAGS,
    """main article section div address center details summary fieldset legend figcaption hgroup
    table caption tr td th""".split(),
)
_BREAK_TAGS = frozenset({"br", "hr"})
# Inline elements whose content is not readable text, and void inline elements.
_CONTROL_TAGS = frozenset(
    "button select datalist svg canvas audio video object".split()
)
_VOID_TAGS = frozenset(
    "area base col embed img input link meta source track wbr".split()
)
_PAGE_TAGS = frozenset({"html", "head", "body"})
# Maps a start tag to the open elements that it implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

_TAG_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:-->|\Z))
      | <(script|style|(?:title|textarea|noscript|template|iframe)(?![^>]*+(?<=/)>))
        (?=[\s/>]).*?(?:</\1\s*>|\Z)
      | <(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
      | <[!?/][^>]*+>?""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#0*(\d{1,8})\d*")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# Elements nested deeper than this keep their text but share their parent's node.
_MAX_DEPTH = 100
# This many consecutive similar siblings count as a repetition, even with no other page to compare.
_MIN_RUN_LENGTH = 5


def get_tag(node: Node) -> str:
    """Return the tag name from a node's label, which may also contain a class or id."""
    return node.label.removeprefix(BOILERPLATE).partition(" ")[0]


def parse_html(markup: str) -> tuple[Node, list[str]]:
    """Return a page's wrapper tree and its text blocks, unescaped and whitespace-normalised."""
    parser = _PageParser()
    parts = _TAG_PATTERN.split(markup)
    parser.text(parts[0])
    for slash, tag, attributes, text in zip(
        parts[2::5], parts[3::5], parts[4::5], parts[5::5]
    ):
        if slash:
            parser.end(tag.lower())
        elif tag:
            parser.start(tag.lower(), attributes)
        if text:
            parser.text(text)
    return parser.finish(), parser.blocks


def _build_label(tag: str, attributes: str) -> str:
    """Build a label from the tag and its first class or id, dropping digits, which vary by page."""
    if not attributes:
        return BOILERPLATE + tag if _is_boilerplate_tag(tag) else tag
    values = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    # Ignore a heading's id: it is an anchor derived from the heading text, so it can be anything.
    name_attrs = ("class", "role") if tag in HEADING_TAGS else ("class", "id", "role")
    names = [
        _split_name(name)
        for attribute in name_attrs
        for name in values.get(attribute, "").split()
    ]
    is_boilerplate = (
        _is_boilerplate_tag(tag)
        or any(map(_is_boilerplate_name, names))
        or _BOILERPLATE_NAME_PATTERN.fullmatch(values.get("aria-label", "").lower())
        or "hidden" in values
        or values.get("aria-hidden") == "true"
        or _HIDDEN_STYLE_PATTERN.search(values.get("style", ""))
    )
    return (BOILERPLATE if is_boilerplate else "") + " ".join(
        [tag, *(names[0] if names else [])]
    )


def _split_name(name: str) -> list[str]:
    return [word.lower() for word in _NAME_WORD_PATTERN.findall(name)]


def _is_boilerplate_name(words: list[str]) -> bool:
    leading_words = takewhile(lambda word: word not in _QUALIFIERS, words)
    return any(map(_BOILERPLATE_NAME_PATTERN.fullmatch, leading_words))


def _is_boilerplate_tag(tag: str) -> bool:
    """Check for a standard boilerplate tag or a custom one such as ``<site-footer>``."""
    return tag in _BOILERPLATE_TAGS or (
        "-" in tag and _is_boilerplate_name(_split_name(tag))
    )


def _group_repeated_nodes(children: list[Node]) -> list[Node]:
    """Collapse repetitions within a page: prose, table rows and runs of similar elements."""
    grouped: list[Node] = []
    for is_prose, run in groupby(
        children, lambda c: get_tag(c) in PROSE_TAGS or c.label == TEXT
    ):
        grouped += (
            [build_mixture_node(list(run))]
            if is_prose
            else _collapse_long_runs(list(run))
        )
    return grouped


def _collapse_long_runs(elements: list[Node]) -> list[Node]:
    runs: list[list[Node]] = []
    for element in elements:
        if not (runs and runs[-1][0].resembles(element)):
            runs.append([])
        runs[-1].append(element)
    for run in runs:
        if len(run) >= _MIN_RUN_LENGTH:
            while len(run) > 1:
                run[0].absorb(run.pop()).repeated = True
    return [element for run in runs for element in run]


class _PageParser:
    """Nests tags as browsers do in the common cases and splits text at block boundaries."""

    def __init__(self) -> None:
        self.blocks: list[str] = []
        self._open: list[tuple[str, Node]] = [("", Node("body"))]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._linked_chars, self._in_link = 0, False
        # Tag of the inline element whose text is being skipped, with one entry per nesting level.
        self._muted: list[str] = []
        self._muted_depth = 0

    def text(self, text: str) -> None:
        if self._muted:
            return
        if "&" in text:
            text = html.unescape(_OVERLONG_CHARREF_PATTERN.sub(r"&#\1", text))
        self._pieces.append(text)
        self._linked_chars += len(text) * self._in_link

    def start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS or _is_boilerplate_tag(tag):
            self._end_block()
            while self._open[-1][0] == "p" or self._open[-1][
                0
            ] in _IMPLIED_END_TAGS.get(tag, ()):
                self._close()
            label = _build_label(tag, attributes)
            parent = self._open[-1][1]
            starts_boilerplate = label.startswith(
                BOILERPLATE
            ) and not parent.label.startswith(BOILERPLATE)
            needs_node = len(self._open) < _MAX_DEPTH or starts_boilerplate
            self._open.append((tag, Node(label) if needs_node else parent))
            self._open_tags[tag] += 1
        elif tag in _BREAK_TAGS:
            self._end_block()
        elif tag == "a":
            self._in_link = True
            # A link inside prose is part of the sentence, regardless of its class or id.
            in_prose = self._open[-1][0] in PROSE_TAGS or any(
                map(str.strip, self._pieces[-2:])
            )
            if self._muted or not in_prose:
                self._start_inline(tag, attributes)
        elif (
            tag not in _VOID_TAGS
            and tag not in _PAGE_TAGS
            and not attributes.endswith("/")
        ):
            self._start_inline(tag, attributes)

    def end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS or tag in _BREAK_TAGS or _is_boilerplate_tag(tag):
            self._end_block()
            remaining = self._open_tags[tag] - 1
            while self._open_tags[tag] > max(remaining, 0):
                self._close()
        elif self._muted[-1:] == [tag]:
            self._muted.pop()
        self._in_link &= tag != "a"

    def finish(self) -> Node:
        self._end_block()
        while len(self._open) > 1:
            self._close()
        root = self._open[0][1]
        root.children = _group_repeated_nodes(root.children)
        for node in root.walk():
            node.pages = 1
        return root

    def _start_inline(self, tag: str, attributes: str) -> None:
        if self._muted:
            self._muted += [tag] * (tag == self._muted[0])
        elif tag in _CONTROL_TAGS or self._is_inline_furniture(tag, attributes):
            self._muted, self._muted_depth = [tag], len(self._open)

    def _is_inline_furniture(self, tag: str, attributes: str) -> bool:
        """Check for boilerplate, except in ``<pre>``, where names like "comment" are highlighting."""
        return not self._open_tags["pre"] and _build_label(tag, attributes).startswith(
            BOILERPLATE
        )

    def _end_block(self) -> None:
        if not self._pieces:
            return
        if text := " ".join("".join(self._pieces).split()):
            linked_chars = min(self._linked_chars, len(text))
            block_ids = [len(self.blocks)]
            digest = crc32(text.encode())
            text_node = Node(
                TEXT,
                chars=len(text),
                linked=linked_chars,
                fixed=digest,
                blocks=block_ids,
            )
            self._open[-1][1].children.append(text_node)
            self.blocks.append(text)
        self._pieces, self._linked_chars = [], 0

    def _close(self) -> None:
        tag, node = self._open.pop()
        self._open_tags[tag] -= 1
        self._in_link = False
        if len(self._open) < self._muted_depth:
            self._muted = []
        parent = self._open[-1][1]
        if node is not parent and node.children:
            node.children = _group_repeated_nodes(node.children)
            parent.children.append(node)
