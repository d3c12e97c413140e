"""Estimates from an element's markup how likely it is to be boilerplate rather than article text."""

from __future__ import annotations

from collections.abc import Sequence

# Boilerplate confidence levels. ``PERHAPS`` means a keyword appears among unrelated words, as in
# "binary-search". ``LIKELY`` elements are boilerplate unless they contain the whole article.
# ``SURELY`` elements contain the article only in malformed markup.
UNMARKED, PERHAPS, LIKELY, SURELY = range(4)

BLOCK_MARKS = {
    **dict.fromkeys("aside dialog footer menu nav template".split(), SURELY),
    **dict.fromkeys("form header".split(), LIKELY),
}
INLINE_MARKS = dict.fromkeys(
    "audio button canvas label object select svg video".split(), SURELY
)

# Keywords in a class, id or role: first for ads and comments, then for all other boilerplate.
_EXTERNAL_CONTENT_KEYWORDS = frozenset(
    "ad ads advert adverts advertisement advertising comments promo replies sponsored".split()
)
_BOILERPLATE_KEYWORDS = _EXTERNAL_CONTENT_KEYWORDS | frozenset(
    "alert banner breadcrumb breadcrumbs comment complementary consent contentinfo cookie cookies"
    " dialog footer gdpr header masthead menu modal nav navbar navigation newsletter notice"
    " notices pager pagination popup related reply search share sharing sidebar social sponsor"
    " subscribe toolbar widget".split()
)
# Keywords that only describe position or shape, as in "cookie-bar".
_LAYOUT_KEYWORDS = frozenset(
    "area article articles bar block body bottom box button buttons container content entry form"
    " global icons inline inner item left links list main mobile outer page panel post posts"
    " primary right secondary section signup site slot thread top unit wrap wrapper".split()
)
# Prefixes of names that describe a page or its topic, as in "has-sidebar" or "tag-cookies".
_MODIFIER_KEYWORDS = frozenset("category has is no tag topic with without".split())


def mark_of_name(words: Sequence[str]) -> int:
    """Return the boilerplate confidence level of a class, id or role, given its lowercase words."""
    if _BOILERPLATE_KEYWORDS.isdisjoint(words) or words[0] in _MODIFIER_KEYWORDS:
        return UNMARKED
    significant_words = [word for word in words if word not in _LAYOUT_KEYWORDS]
    if significant_words[-1] in _EXTERNAL_CONTENT_KEYWORDS or significant_words == [
        "comment"
    ]:
        return SURELY
    return LIKELY if _BOILERPLATE_KEYWORDS.issuperset(significant_words) else PERHAPS
