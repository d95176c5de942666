"""Bit flags ("marks") that encode an element's semantic role, derived from its tag and attributes."""

from __future__ import annotations

import re
from functools import reduce
from operator import or_

# Block-level tags by category. Custom elements are also treated as blocks.
TAG_KINDS = {
    "paragraph": "p",
    "title": "h1",
    "heading": "h2 h3 h4 h5 h6 hgroup summary",
    "list": "ul ol dl",
    "item": "li dt dd",
    "table": "table thead tbody tfoot tr",
    "cell": "td th caption",
    "quote": "blockquote pre",
    "figure": "figure figcaption",
    "article": "article",
    "main": "main",
    "container": "div section center details hr",
    "nav": "nav menu",
    "header": "header",
    "footer": "footer address",
    "aside": "aside dialog",
    "form": "form fieldset legend search",
}

# Keywords commonly found in class names, ids and roles, grouped by region type.
ATTRIBUTE_WORDS = {
    "named content": "article body content entry main post prose story text",
    "named menu": "breadcrumb breadcrumbs crumbs links menu menubar nav navbar navigation pager pagination skip "
    "tabs toc toolbar topnav",
    "named header": "brand branding hdr head header logo masthead topbar",
    "named footer": "bottom colophon contentinfo copyright foot footer ftr imprint legal",
    "named sidebar": "aside complementary more popular rail recommended recommendations related side sidebar teaser "
    "teasers trending widget widgets",
    "named notice": "alert alertdialog consent cookie cookies dialog disclaimer gdpr modal notice notification overlay "
    "paywall popup privacy",
    "named advert": "ad ads adsbygoogle adslot adv advert advertisement advertising adverts banner promo promoted "
    "promotion sponsor sponsored",
    "named form": "cta form login newsletter search signin signup subscribe subscription",
    "named comments": "comment commentlist comments discussion disqus feedback replies reply respond responses thread",
    "named extras": "author byline follow meta share sharing social tags",
}

MARKS = [*TAG_KINDS, *ATTRIBUTE_WORDS]
BIT = {mark: 1 << position for position, mark in enumerate(MARKS)}
BLOCK_TAGS = {
    tag: BIT[kind] for kind, tags in TAG_KINDS.items() for tag in tags.split()
}
WORD_BITS = {
    word: BIT[mark] for mark, words in ATTRIBUTE_WORDS.items() for word in words.split()
}

CONTENT_MARKS = BIT["article"] | BIT["main"] | BIT["named content"]
HEADER_MARKS = BIT["header"] | BIT["named header"]
# A header can belong to the site or to the article, so it counts as neither content nor boilerplate.
BOILERPLATE_MARKS = sum(
    BIT[mark] for mark in ["nav", "footer", "aside", "form", *ATTRIBUTE_WORDS]
) & ~(CONTENT_MARKS | HEADER_MARKS)


def attribute_marks(value: str) -> int:
    """Return the mark bitmask for an attribute value's keywords, splitting kebab-case, snake_case and camelCase."""
    return reduce(
        or_,
        (
            WORD_BITS.get(word.lower(), 0)
            for word in re.findall("[A-Z]?[a-z]+|[A-Z]+", value)
        ),
        0,
    )
