"""Union-free regular expressions over page structure, inferred by alignment (Crescenzi, 2001).

An expression is a sequence of elements, text slots and groups, each of which may be optional or
repeated; there is no alternation. The token streams of a site's pages are aligned with it one
at a time, and every mismatch generalises it. The result is the site's *wrapper*.

* Text that differs becomes a variable slot.
* Nodes present on only one side become optional.
* Nodes that recur or appear in a different order form a repeated group with everything between
  them. An arbitrary mix of blocks thus becomes a single group such as ``(p? h2? ul?)+``.

Each label therefore occurs only once among its siblings (Bex et al., 2006). As a result, alignment
is unambiguous, the wrapper stops growing once it has seen every block type, and merging pages is
commutative and associative.
"""

from __future__ import annotations

import json
import zlib
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field, replace
from itertools import pairwise

import xxhash

from placematch.llm.html_tokens import TEXT_LABEL, Element, TextBlock, parse_page

# Text counts as site boilerplate once it is shared by pages with this many distinct articles.
MAX_WITNESSES = 3
ROOT_PART = 0

_START, _END = "^", "$"


@dataclass(slots=True)
class Node:
    """An element or text slot, with statistics aggregated over the ``pages`` that contain it.

    ``steps`` holds the transitions between consecutive labels among an element's ``children``.
    ``common`` maps digest to length for each text that appears in a slot on all its pages, and
    ``witnesses`` holds the digests of a few articles that those texts appeared with.
    """

    label: str
    repeated: bool = False
    pages: int = 1
    prose_chars: int = 0
    common: dict[int, int] = field(default_factory=dict)
    witnesses: list[int] = field(default_factory=list)
    steps: set[tuple[str, str]] = field(default_factory=set)
    children: dict[str, Node] = field(default_factory=dict)

    @property
    def constants(self) -> dict[int, int]:
        """The slot's texts that are site boilerplate rather than page content."""
        return self.common if len(self.witnesses) >= MAX_WITNESSES else {}

    @property
    def usual_prose(self) -> float:
        """The slot's average character count per page, excluding links and boilerplate."""
        return self.prose_chars / self.pages - sum(self.constants.values())

    def walk(self) -> Iterator[Node]:
        yield self
        for child in self.children.values():
            yield from child.walk()

    def pattern(self) -> str:
        """Render the expression in regular expression notation."""
        if self.label == TEXT_LABEL:
            return (
                "#constant" if self.constants and not self.usual_prose else TEXT_LABEL
            )
        inner = "".join(
            map(self._group_pattern, _strongly_connected_components(self.steps))
        )
        return (
            f"<{self.label}>{inner}</{self.label.partition('.')[0]}>"
            if self.label
            else inner
        )

    def _group_pattern(self, group: set[str]) -> str:
        external_edges = {edge for edge in self.steps if group.isdisjoint(edge)}
        is_optional = _END in _reachable_labels(_START, external_edges)
        sequence = _as_record_sequence(group, self.steps)
        members = [
            (self.children[label].pattern(), (label, label) in self.steps)
            for label in sequence or sorted(group)
        ]
        if len(members) == 1:
            return _apply_quantifier(*members[0], is_optional)
        body = "".join(
            _apply_quantifier(*member, sequence is None) for member in members
        )
        return _apply_quantifier(body, True, is_optional)


def page_expression(html: str | None) -> Node:
    """Build the expression for a single page, merging siblings that have the same label."""
    root, blocks = parse_page(html)
    titles = (block.text for block in blocks if block.tag == "h1")
    article_digest = digest(
        "".join(titles) + max((block.text for block in blocks), key=len, default="")
    )

    def align(node: Node, element: Element) -> Node:
        seen_labels = set()
        node.steps.update(
            pairwise([_START, *(child.label for child in element.children), _END])
        )
        for child in element.children:
            if (child_node := node.children.get(child.label)) is None:
                child_node = node.children[child.label] = Node(child.label)
            child_node.repeated |= child.label in seen_labels
            seen_labels.add(child.label)
            if isinstance(child, TextBlock):
                child_node.prose_chars += child.prose_chars
                child_node.common[digest(child.text)], child_node.witnesses = (
                    child.prose_chars,
                    [article_digest],
                )
            else:
                align(child_node, child)
        return node

    return align(Node(root.label), root)


def generalise(node: Node, other: Node) -> int:
    """Generalise ``node`` in place to also match ``other``, and return the size of added subtrees.

    Subtrees of ``other`` are moved rather than copied, so it must not be reused afterwards.
    """
    node.repeated |= other.repeated
    node.pages += other.pages
    node.steps |= other.steps
    if node.label == TEXT_LABEL:
        node.prose_chars += other.prose_chars
        shared_digests = node.common.keys() & other.common.keys()
        node.common = {
            key: min(node.common[key], other.common[key]) for key in shared_digests
        }
        node.witnesses = sorted({*node.witnesses, *other.witnesses})[
            : MAX_WITNESSES * bool(shared_digests)
        ]
    added_size = 0
    for label, other_child in other.children.items():
        if label in node.children:
            added_size += generalise(node.children[label], other_child)
        else:
            node.children[label], added_size = (
                other_child,
                added_size + expression_size(other_child),
            )
    return added_size


def expression_size(node: Node) -> int:
    """Count the nodes in an expression plus the text digests they store."""
    return sum(1 + len(descendant.common) for descendant in node.walk())


def split_into_parts(expression: Node) -> dict[int, Node]:
    """Split an expression at every named element, such as one with a class, keyed by path hash.

    Each part can be aligned independently with the corresponding part of other pages. It is
    replaced in its parent by an unnamed stub, so a site with many distinct names produces more
    parts instead of one oversized part.
    """
    parts = {}

    def split_node(node: Node, path_hash: int) -> Node:
        if not node.children:
            return node
        children, stubs = {}, {}
        for label, child in node.children.items():
            child_hash = hash_element_path(label, path_hash)
            if is_named(label):
                stub = stubs[label] = label.partition(".")[0] + "."
                parts[child_hash], children[stub] = split_node(child, child_hash), Node(
                    stub
                )
            else:
                children[label] = split_node(child, child_hash)
        edges = {(stubs.get(src, src), stubs.get(dst, dst)) for src, dst in node.steps}
        return replace(node, steps=edges, children=children)

    parts[ROOT_PART] = split_node(expression, ROOT_PART)
    return parts


def is_named(label: str) -> bool:
    return "." in label


def hash_element_path(label: str, parent_hash: int) -> int:
    """Hash the path of labels from the root to an element."""
    return xxhash.xxh64_intdigest(label.encode(), parent_hash) >> 1


def digest(text: str) -> int:
    return xxhash.xxh64_intdigest(text.encode())


def encode(node: Node) -> bytes:
    """Serialize an expression canonically, so equal expressions produce identical bytes."""

    def to_list(node: Node) -> list:
        text_fields = node.prose_chars, sorted(node.common.items()), node.witnesses
        children = [to_list(node.children[label]) for label in sorted(node.children)]
        return [
            node.label,
            node.repeated,
            node.pages,
            *text_fields,
            sorted(node.steps),
            children,
        ]

    return zlib.compress(json.dumps(to_list(node)).encode())


def decode(stored: bytes) -> Node:
    def from_list(values: list) -> Node:
        *scalar_fields, common, witnesses, edges, children = values
        children = {child.label: child for child in map(from_list, children)}
        return Node(
            *scalar_fields, dict(common), witnesses, set(map(tuple, edges)), children
        )

    return from_list(json.loads(zlib.decompress(stored)))


def _reachable_labels(start: str, edges: set[tuple[str, str]]) -> set[str]:
    visited = {start}
    while frontier := {dst for src, dst in edges if src in visited} - visited:
        visited |= frontier
    return visited


def _strongly_connected_components(edges: set[tuple[str, str]]) -> list[set[str]]:
    """Return the sets of mutually reachable labels, in topological order."""
    components = defaultdict(set)
    for label in sorted({dst for _, dst in edges} - {_END}):
        components[frozenset(_reachable_labels(label, edges))].add(label)
    return [
        components[reachable] for reachable in sorted(components, key=len, reverse=True)
    ]


def _as_record_sequence(
    group: set[str], edges: set[tuple[str, str]]
) -> list[str] | None:
    """Return the group's labels in order if every repetition has them all in that order, else None."""
    internal_edges = {
        (src, dst) for src, dst in edges if src != dst and src in group and dst in group
    }
    sequence = list({dst for src, dst in edges if src not in group and dst in group})
    if len(sequence) > 1 or len(internal_edges) > len(group):
        return None
    while len(sequence) < len(group):
        sequence.append(dict(internal_edges)[sequence[-1]])
    exit_labels = {src for src, dst in edges if src in group and dst not in group}
    return sequence if exit_labels == {sequence[-1]} else None


def _apply_quantifier(pattern: str, is_repeated: bool, is_optional: bool) -> str:
    quantifier = ["", "?", "+", "*"][is_optional + 2 * is_repeated]
    return f"({pattern}){quantifier}" if quantifier else pattern
