"""Parses a page into a tree of block elements and text blocks, tolerating malformed HTML.

Inline tags are treated as part of the text, so bold words or links do not affect page structure.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

from placematch.llm.furniture import (
    BLOCK_MARKS,
    INLINE_MARKS,
    LIKELY,
    PERHAPS,
    SURELY,
    UNMARKED,
    mark_of_name,
)

TEXT_LABEL = "#text"

# HTML tags, grouped by how the parser handles them.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
TABLE_TAGS = frozenset("caption tbody td tfoot th thead tr".split())
_NON_TEXT_TAG_PATTERN = "script|style|title|textarea|noscript|iframe|noembed|noframes"
_CONTAINER_TAGS = frozenset(
    "address article blockquote center dd details div dl dt fieldset figcaption figure hgroup li"
    " main ol p pre section summary table ul".split()
)
_BREAK_TAGS = frozenset("body br head hr html".split())
_VOID_TAGS = frozenset(
    "area base col embed img input link meta param source track wbr".split()
)
_BLOCK_TAGS = HEADING_TAGS.union(TABLE_TAGS, _CONTAINER_TAGS, BLOCK_MARKS)
# On these tags, the id is a page-specific link target rather than part of the layout.
_LINK_TARGET_TAGS = HEADING_TAGS | frozenset(
    "article blockquote dd dt figure li pre".split()
)

# Open elements that each start tag implicitly closes, in addition to an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(HEADING_TAGS, HEADING_TAGS),
}

# A container nested this deep with more than _INNER_LEVELS levels below it is flattened, unless it
# marks boilerplate, a title or an article. This keeps the tree shallow enough for recursion.
MAX_DEPTH = 60
_INNER_LEVELS = 20

_MARKUP_PATTERN = re.compile(
    rf"""<!--(?:-?>|.*?(?:--!?>|\Z))
       | <({_NON_TEXT_TAG_PATTERN})(?=[\s/>]).*?(?:</\1(?=[\s/>])[^>]*>|\Z)
       | <(?P<closing>/?)(?P<tag>[a-z][^\s/>]*)
         (?P<attributes>(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)(?:>|\Z)
       | <[!?/][^>]*(?:>|\Z)""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_NUMERIC_ENTITY_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


@dataclass(slots=True)
class TextBlock:
    """A block of text inside a ``tag``.

    ``prose_chars`` counts the characters outside links, or is zero if the block has links and no
    words outside them. A wrapper may adjust the ``prose`` score and set ``constant_on`` to the
    number of pages on which the text is identical.
    """

    number: int
    tag: str
    text: str
    prose_chars: int
    prose: float
    constant_on: int = 0
    label: str = TEXT_LABEL


@dataclass(slots=True)
class Element:
    """A block-level element. Its ``kind`` is its tag, unless overridden by a role attribute.

    ``label`` combines its kind, its first class or layout id without digits, and its boilerplate
    ``mark``. A wrapper may set how many ``pages`` contain it and whether it is ``repeated`` on any.
    """

    tag: str
    kind: str
    label: str
    mark: int = UNMARKED
    children: list[Element | TextBlock] = field(default_factory=list)
    pages: int = 1
    repeated: bool = False
    prose: float = 0.0
    kinds: set[str] | None = None

    def elements(self) -> list[Element]:
        return [child for child in self.children if isinstance(child, Element)]

    def walk(self) -> Iterator[Element]:
        """Yield this element and all its descendants in document order."""
        stack = [self]
        while stack:
            element = stack.pop()
            stack += reversed(element.elements())
            yield element

    def blocks(self) -> Iterator[TextBlock]:
        for child in self.children:
            yield from child.blocks() if isinstance(child, Element) else [child]


def parse_page(html: str | None) -> tuple[Element, list[TextBlock]]:
    """Parse a page and return its root element and its text blocks in document order."""
    parser = _PageParser()
    position = 0
    html = html or ""
    for markup in _MARKUP_PATTERN.finditer(html):
        if markup.start() > position:
            parser.add_text(html[position : markup.start()])
        position = markup.end()
        if markup["closing"]:
            parser.close(markup["tag"].lower())
        elif markup["tag"]:
            parser.open(markup["tag"].lower(), markup["attributes"])
    parser.add_text(html[position:])
    parser.end_block()
    if parser.deep:
        _flatten_deep_elements(parser.stack[0], parser.deep)
    return parser.stack[0], parser.blocks


def _flatten_deep_elements(root: Element, deep_elements: list[Element]) -> None:
    """Flatten long chains of ``deep_elements`` (in document order), preserving roles and marks."""
    heights, landmarks, marks = {}, {}, {}
    for element in reversed(deep_elements):
        element_id, kind = id(element), element.kind
        child_ids = [
            id(child) for child in element.children if isinstance(child, Element)
        ]
        heights[element_id] = max(
            (heights[child_id] + 1 for child_id in child_ids), default=0
        )
        role = kind if kind in ("article", "h1", "main") else None
        landmarks[element_id] = frozenset([role]).union(*map(landmarks.get, child_ids))
        # Boilerplate enclosing a landmark may be kept, so it cannot subsume nested boilerplate.
        marks[element_id] = role, (
            (element.mark, landmarks[element_id]) if element.mark else None
        )

    def flatten(parent: Element, active_marks: set) -> None:
        stack, parent.children = parent.children[::-1], []
        while stack:
            child = stack.pop()
            in_chain = heights.get(id(child), 0) > _INNER_LEVELS
            if in_chain and marks[id(child)] in active_marks:
                stack.extend(reversed(child.children))
                continue
            parent.children.append(child)
            if isinstance(child, Element):
                flatten(
                    child,
                    active_marks | {marks[id(child)]} if in_chain else active_marks,
                )

    flatten(root, {(None, None)})


class _PageParser:
    def __init__(self):
        self.stack = [Element("", "", "")]
        self.blocks = []
        self.deep = []
        self._open = Counter()
        self._parts = []
        self._unlinked = []
        self._in_link = False
        # The inline boilerplate tag whose text is being skipped, and its nesting depth.
        self._muting_tag, self._muted = "", 0

    def add_text(self, text: str) -> None:
        if not self._muted:
            # Truncate numeric character references; thousands of digits would exceed int()'s limit.
            text = (
                unescape(_NUMERIC_ENTITY_PATTERN.sub(r"&#\1", text))
                if "&" in text
                else text
            )
            self._parts.append(text)
            if not self._in_link:
                self._unlinked.append(text)

    def end_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            parent, prose_chars = self.stack[-1], len(text)
            if len(self._unlinked) < len(self._parts):
                non_link_text = " ".join("".join(self._unlinked).split())
                prose_chars = (
                    len(non_link_text) if any(map(str.isalnum, non_link_text)) else 0
                )
            self.blocks.append(
                TextBlock(len(self.blocks), parent.tag, text, prose_chars, prose_chars)
            )
            parent.children.append(self.blocks[-1])
        self._parts, self._unlinked, self._muted, self._open["code"] = [], [], 0, 0

    def open(self, tag: str, attributes: str) -> None:
        # Syntax highlighters use class names such as "comment" and "header" inside code blocks.
        in_code_block = bool(self._open["pre"] or self._open["code"])
        if tag in _BREAK_TAGS:
            self.end_block()
        elif tag in _BLOCK_TAGS:
            self.end_block()
            while self.stack[-1].tag == "p" or self.stack[
                -1
            ].tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._pop()
            self.stack.append(_build_element(tag, attributes, in_code_block))
            self.stack[-2].children.append(self.stack[-1])
            self._open[tag] += 1
            if len(self.stack) > MAX_DEPTH:
                self.deep.append(self.stack[-1])
        elif tag not in _VOID_TAGS and not f" {attributes}".endswith(
            ('"/', "'/", " /")
        ):
            self._in_link |= tag == "a"
            self._open["code"] |= tag == "code"
            if self._muted:
                self._muted += tag == self._muting_tag
            elif _build_element(tag, attributes, in_code_block).mark >= LIKELY:
                self._muting_tag, self._muted = tag, 1

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS or tag in _BREAK_TAGS:
            self.end_block()
            if self._open[tag]:
                while self._pop().tag != tag:
                    pass
            return
        self._in_link &= tag != "a"
        self._open["code"] &= tag != "code"
        if self._muted and tag == self._muting_tag:
            self._muted -= 1

    def _pop(self) -> Element:
        self._in_link = False
        self._open[self.stack[-1].tag] -= 1
        return self.stack.pop()


def _build_element(tag: str, attributes: str, in_code_block: bool) -> Element:
    tag_mark = BLOCK_MARKS.get(tag) or INLINE_MARKS.get(tag, UNMARKED)
    if not attributes:
        return Element(tag, tag, tag, tag_mark)
    attrs = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    names = f"{attrs.get('class', '')} {attrs.get('id', '')} {attrs.get('role', '')}".split()
    words = [
        [word.lower() for word in _NAME_PART_PATTERN.findall(name)] for name in names
    ]
    # A heading's id usually mirrors its text, so "Related work" would be a false positive.
    attr_mark = (
        UNMARKED
        if tag in HEADING_TAGS or in_code_block
        else max(map(mark_of_name, words), default=0)
    )
    if attr_mark == LIKELY and tag in TABLE_TAGS:
        attr_mark = PERHAPS
    if "hidden" in attrs or _HIDDEN_STYLE_PATTERN.search(attrs.get("style", "")):
        attr_mark = SURELY
    kind = attrs["role"] if attrs.get("role") in ("main", "article") else tag
    is_named = words and (
        kind not in _LINK_TARGET_TAGS or attrs.get("class", "").strip()
    )
    label = f"{kind}.{'-'.join(words[0])}" if is_named else kind
    return Element(tag, kind, label + "!" * attr_mark, max(tag_mark, attr_mark))
