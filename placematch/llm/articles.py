"""Extracts the article from a page using its markup and its site's wrapper (learned template).

The wrapper records each slot's typical amount of prose and its constant texts. Weighting blocks by
these statistics separates the article from boilerplate even when the article is short and the
comments are long. An article declared by the markup is trusted: text inside it is removed only if
it is marked as boilerplate or has a comment-style byline.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator

from placematch.llm.furniture import LIKELY, PERHAPS, SURELY, UNMARKED
from placematch.llm.html_tokens import (
    HEADING_TAGS,
    TABLE_TAGS,
    TEXT_LABEL,
    Element,
    TextBlock,
    parse_page,
)
from placematch.llm.wrappers import (
    ROOT_PART,
    Node,
    hash_element_path,
    split_into_parts,
    digest,
    is_named,
)

# Minimum share of a page's prose for an article located by title and by prose weight, respectively.
_MIN_PROSE_SHARE_WITH_TITLE = 0.25
_MAIN_PROSE_SHARE = 0.6
# Weight applied to the prose of suspected boilerplate when locating the article.
_SUSPECT_PROSE_WEIGHT = 0.05

_LANDMARK_TAGS = frozenset(("article", "h1", "main"))
_ENTRY_TAGS = TABLE_TAGS | {"dd", "dt", "li"}
_ARTICLE_STRUCTURE_TAGS = frozenset("h1 h2 h3 figure pre table".split())

# Longer lines are treated as sentences, even if they contain names or dates.
_MAX_BYLINE_CHARS = 60
_MONTH_PATTERN = (
    "(?:jan(?:uary)?|feb(?:ruary)?|mar(?:ch)?|apr(?:il)?|may|june?|july?|aug(?:ust)?"
    "|sep(?:t|tember)?|oct(?:ober)?|nov(?:ember)?|dec(?:ember)?)"
)
_DAY_PATTERN = r"\d\d?(?:st|nd|rd|th)?"
_DATE_PATTERN = (
    rf"(?i:\b(?:{_DAY_PATTERN}\.? {_MONTH_PATTERN}|{_MONTH_PATTERN}\.? {_DAY_PATTERN}|\d{{4}}-\d\d-\d\d|\d\d?[./]\d\d?[./]\d{{4}}"
    r"|(?:\d+|an?) (?:minute|hour|day|week|month|year)s? ago)\b)"
)
_AUTHOR_PATTERN = re.compile(
    rf"^@\w+$|^[Pp]osted (?:by|on) |\b(?:says|wrote):$|\w ?[,|·] {_DATE_PATTERN}"
)
# Section headings can also match ("3 May", "By Train"), so this is only applied outside headings.
_DATE_OR_BYLINE_PATTERN = re.compile(rf"{_DATE_PATTERN}|^[Bb]y [A-Z@]")

PartLookup = Callable[[int], Node | None]


def extract_article_text(html: str | None, wrapper: Node | None = None) -> str:
    """Extract a page's article text, using the site's wrapper if one is given."""
    return extract_article_with_parts(
        html, (split_into_parts(wrapper) if wrapper else {}).get
    )


def extract_article_with_parts(html: str | None, lookup_part: PartLookup) -> str:
    """Like ``extract_article_text``, for a wrapper split into parts. Ties go to the first region."""
    page, _ = parse_page(html)
    _apply_wrapper(page, lookup_part)
    for mark in (SURELY, LIKELY):
        _compute_prose_weights(page)
        _prune_boilerplate(page, mark, page.prose, _has_unmarked_landmark(page))
    container_kind = (
        "article"
        if any(element.kind == "article" for element in page.walk())
        else "main"
    )
    _prune_comments(page)
    _compute_prose_weights(page, _SUSPECT_PROSE_WEIGHT)
    title = next(
        (element for element in page.walk() if element.kind == "h1" and element.prose),
        None,
    )
    region = _find_article_region(page, title)
    is_declared = any(
        element.kind == container_kind for element in _find_ancestor_path(region, page)
    )
    blocks = [
        *_iter_content_blocks(region, region, is_declared),
        *(title.blocks() if title else ()),
    ]
    return "\n".join(
        text for _, text in sorted({(block.number, block.text) for block in blocks})
    )


def _apply_wrapper(page: Element, lookup_part: PartLookup) -> None:
    """Annotate the page's elements and text blocks with the wrapper's site-wide statistics."""
    slots, blocks_by_slot = {}, defaultdict(list)

    def align(element: Element, node: Node | None, path_hash: int) -> None:
        child_nodes = node.children if node else {}
        if node:
            element.pages, element.repeated = node.pages, node.repeated
        for child in element.children:
            if isinstance(child, Element):
                child_hash = hash_element_path(child.label, path_hash)
                align(
                    child,
                    (
                        lookup_part(child_hash)
                        if is_named(child.label)
                        else child_nodes.get(child.label)
                    ),
                    child_hash,
                )
            elif TEXT_LABEL in child_nodes:
                slots[path_hash] = child_nodes[TEXT_LABEL]
                blocks_by_slot[path_hash].append(child)

    align(page, lookup_part(ROOT_PART), ROOT_PART)
    for path_hash, blocks in blocks_by_slot.items():
        slot = slots[path_hash]
        # List and table entries are content even if they recur site-wide, such as salt in recipes.
        if slot.constants and not (slot.usual_prose and blocks[0].tag in _ENTRY_TAGS):
            for block in blocks:
                if digest(block.text) in slot.constants:
                    block.prose, block.constant_on = 0, slot.pages
        total_prose = sum(block.prose for block in blocks)
        for block in blocks if total_prose else ():
            block.prose *= slot.usual_prose / total_prose


def _compute_prose_weights(element: Element, suspect_weight: float = 1.0) -> None:
    """Aggregate the total ``prose`` and the set of element ``kinds`` for every subtree."""
    element.kinds = {element.kind}
    for child in element.elements():
        _compute_prose_weights(child, suspect_weight)
        element.kinds |= child.kinds
    element.prose = sum(child.prose for child in element.children)
    if element.mark == PERHAPS and _LANDMARK_TAGS.isdisjoint(element.kinds):
        element.prose *= suspect_weight


def _has_unmarked_landmark(element: Element) -> bool:
    candidates = (child for child in element.elements() if child.mark < LIKELY)
    return element.kind in _LANDMARK_TAGS or any(
        map(_has_unmarked_landmark, candidates)
    )


def _prune_boilerplate(
    element: Element,
    mark: int,
    page_prose: float,
    has_unmarked_landmark: bool,
    in_article: bool = False,
) -> None:
    """Remove elements with the given mark unless they contain the article; keep its title."""
    retained = []
    for child in element.children:
        if isinstance(child, Element):
            if child.mark == mark and not _is_article_container(
                child, page_prose, has_unmarked_landmark
            ):
                title_tags = HEADING_TAGS if child.tag == "header" else {"h1"}
                retained += [
                    descendant
                    for descendant in child.walk()
                    if in_article and descendant.kind in title_tags
                ][:1]
                continue
            child.mark = UNMARKED if child.mark == mark else child.mark
            child_in_article = in_article or child.kind in ("article", "main")
            _prune_boilerplate(
                child, mark, page_prose, has_unmarked_landmark, child_in_article
            )
        retained.append(child)
    element.children = retained


def _is_article_container(
    element: Element, page_prose: float, has_unmarked_landmark: bool
) -> bool:
    """Check whether an element marked as boilerplate contains the article.

    ``has_unmarked_landmark`` indicates that the page has a landmark outside all such elements.
    """
    is_form = element.tag == "form" and element.mark == LIKELY
    if "main" in element.kinds or (is_form and "article" in element.kinds):
        return True
    if "h1" in element.kinds:
        title = next(
            descendant for descendant in element.walk() if descendant.kind == "h1"
        )
        return _exceeds_prose_share(element, title, page_prose)
    has_article_markup = "article" in element.kinds or (
        is_form and HEADING_TAGS & element.kinds
    )
    is_eligible = element.mark == LIKELY and not has_unmarked_landmark
    return bool(has_article_markup and is_eligible and 2 * element.prose > page_prose)


def _prune_comments(page: Element) -> None:
    """Remove unmarked comments: repeated elements with a byline after the title and body text."""
    seen_kinds: set[str] = set()

    def visit(element: Element) -> None:
        is_paragraph = element.kind == "p" and element.prose > _MAX_BYLINE_CHARS
        if element.kind == "h1" or (seen_kinds and is_paragraph):
            seen_kinds.add(element.kind)
        byline_labels = {
            id(child): child.label for child in element.elements() if _has_byline(child)
        }
        label_counts = Counter(byline_labels.values())
        retained = []
        for child in element.children:
            if "p" in seen_kinds and id(child) in byline_labels:
                if label_counts[child.label] > 1 or (
                    child.repeated and is_named(child.label)
                ):
                    continue
            if isinstance(child, Element):
                visit(child)
            retained.append(child)
        element.children = retained

    visit(page)


def _has_byline(element: Element) -> bool:
    """Check for an author or date before the element's text, which steps and questions lack."""
    if (
        element.kind not in ("div", "article")
        or _ARTICLE_STRUCTURE_TAGS & element.kinds
    ):
        return False
    return any(map(_mentions_author_or_date, list(element.blocks())[:-1]))


def _mentions_author_or_date(line: TextBlock) -> bool:
    if len(line.text) > _MAX_BYLINE_CHARS or line.text.endswith("?"):
        return False
    patterns = (
        [_AUTHOR_PATTERN]
        if line.tag in HEADING_TAGS
        else [_AUTHOR_PATTERN, _DATE_OR_BYLINE_PATTERN]
    )
    return any(pattern.search(line.text) for pattern in patterns)


def _exceeds_prose_share(
    element: Element, title: Element, page_prose: float, share: float = 0.5
) -> bool:
    return element.prose - title.prose > share * (page_prose - title.prose)


def _find_ancestor_path(target: Element, root: Element) -> list[Element]:
    """Return the path from ``target`` up to ``root``, or an empty list if it is not found."""
    if root is target:
        return [target]
    paths = (
        _find_ancestor_path(target, child)
        for child in root.elements()
        if target.kind in child.kinds
    )
    return next(([*path, root] for path in paths if path), [])


def _find_article_region(page: Element, title: Element | None) -> Element:
    """Find the element that contains the article.

    Prefer a declared article, then the title's nearest ancestor with enough prose, and finally
    the element that contains most of the prose.
    """
    title_ancestors = _find_ancestor_path(title, page) if title else []
    for element in title_ancestors:
        if element.kind == "article":
            return element
    articles = (element for element in page.walk() if element.kind == "article")
    largest_article = max(articles, key=lambda article: article.prose, default=None)
    if (
        largest_article
        and largest_article.prose >= _MIN_PROSE_SHARE_WITH_TITLE * page.prose
    ):
        return largest_article
    for element in title_ancestors:
        if _exceeds_prose_share(
            element, title, page.prose, _MIN_PROSE_SHARE_WITH_TITLE
        ):
            return element
    region = next((element for element in page.walk() if element.kind == "main"), page)
    while region.children and not any(map(_is_body_text, region.children)):
        largest_child = max(region.children, key=lambda part: part.prose)
        same_label_children = [
            child
            for child in region.children
            if child.label == largest_child.label and child.prose
        ]
        if (
            largest_child.prose <= _MAIN_PROSE_SHARE * region.prose
            or len(same_label_children) > 1
        ):
            break
        region = largest_child
    return region


def _is_body_text(part: Element | TextBlock) -> bool:
    return part.prose > 0 and (
        part.label == TEXT_LABEL or part.tag == "p" or part.tag in HEADING_TAGS
    )


def _iter_content_blocks(
    element: Element, region: Element, is_declared: bool
) -> Iterator[TextBlock]:
    """Yield the article's blocks, filtering menus and template text out of undeclared regions."""
    for child in element.children:
        if isinstance(child, Element):
            if child.mark != PERHAPS or not _is_confirmed_boilerplate(
                child, region, is_declared
            ):
                yield from _iter_content_blocks(child, region, is_declared)
        elif is_declared or child.tag in HEADING_TAGS:
            yield child
        elif not (2 * child.constant_on > region.pages and region.prose):
            if child.tag == "p" or child.prose_chars:
                yield child


def _is_confirmed_boilerplate(
    element: Element, region: Element, is_declared: bool
) -> bool:
    """Check for evidence that an element is boilerplate, beyond a keyword in its name."""
    if "h1" in element.kinds or (is_declared and element.kind in TABLE_TAGS):
        return False
    blocks = list(element.blocks())
    content_chars = sum(block.prose_chars for block in blocks if not block.constant_on)
    if 2 * content_chars < sum(len(block.text) for block in blocks):
        return True
    return (
        element.kind == "div" and not is_declared and 2 * element.prose < region.prose
    )
