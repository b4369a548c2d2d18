"""Classify an HTML element as content, boilerplate or hidden based on its attributes."""

from __future__ import annotations

import re
from enum import IntEnum
from typing import NamedTuple

# Keywords that sites use to name page sections.
ADVERT_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts promo sponsor sponsored".split()
)
BOILERPLATE_WORDS = ADVERT_WORDS.union(
    """alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie
    cookies copyright dialog disclaimer disqus foot footer gdpr login masthead menu modal nav
    navigation newsletter notice pager pagination popup rail recommended related replies reply respond search share
    sharing side sidebar signup social subscribe toolbar topbar widget""".split()
)
AUTHOR_BOX_WORDS = frozenset("about bio box card".split())
CONTENT_WORDS = frozenset("content main".split())
POST_WORDS = frozenset("article entry post story".split())
# Affixes that form compounds with the keywords above, as in ``topnav`` and ``commentbox``.
POSITION_PREFIXES = "blog bottom left main page right site sub top user".split()
LAYOUT_SUFFIXES = "area bar block body box container form links list section slot unit wrap wrapper".split()

# Attributes whose values name an element, and ``input`` types that accept text.
NAMING_ATTRIBUTES = (
    "class",
    "id",
    "role",
    "data-component",
    "data-module",
    "data-testid",
)
TEXT_INPUT_TYPES = frozenset("email password search tel text url".split())
# Lowercased schema.org types that indicate boilerplate.
BOILERPLATE_ITEM_TYPES = frozenset(
    "breadcrumblist comment sitenavigationelement wpadblock wpfooter wpheader wpsidebar".split()
)

_ATTRIBUTE_RE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_WORD_RE = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
# Ignore modifier classes like ``has-sidebar`` and ``tag-social``, and generated ones like ``c4ad7f``.
_IGNORED_NAME_RE = re.compile(
    r"\b(?:category|has|no|tag|with)[-_]\S*|(?<![^\W_])[^\W_]*\d[A-Za-z][^\W_]*"
)
_KNOWN_WORDS = sorted(BOILERPLATE_WORDS | CONTENT_WORDS | POST_WORDS | {"header"})
_COMPOUND_NAME_RE = re.compile(
    "(?:{})?({})(?:{})?".format(
        *map("|".join, (POSITION_PREFIXES, _KNOWN_WORDS, LAYOUT_SUFFIXES))
    )
)
_HIDDEN_STYLE_RE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class ContentSignal(IntEnum):
    """How strongly the markup indicates that an element contains the page's main content."""

    UNMARKED = 0
    CONTENT = 1
    POST = 2
    ARTICLE = 3


class TagHints(NamedTuple):
    """Classification hints from an element's own start tag. ``is_field`` indicates a text input."""

    region: ContentSignal
    is_main: bool
    is_header: bool
    is_furniture: bool
    is_advert: bool
    is_hidden: bool
    is_link: bool
    is_field: bool


def read_marks(tag: str, source: str, heeds_names: bool = True) -> TagHints:
    """Extract classification hints from a start tag and its raw attribute string, ``source``."""
    attributes = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE_RE.findall(source)
    }
    words = _extract_name_words(tag, attributes) if heeds_names else set()
    is_advert = "data-ad-slot" in attributes or not words.isdisjoint(ADVERT_WORDS)
    is_author_box = "author" in words and not words.isdisjoint(AUTHOR_BOX_WORDS)
    has_boilerplate_type = (
        attributes.get("itemtype", "").rpartition("/")[2].lower()
        in BOILERPLATE_ITEM_TYPES
    )
    has_hidden_style = _HIDDEN_STYLE_RE.search(attributes.get("style", "")) is not None
    return TagHints(
        region=_get_content_signal(tag, attributes, words),
        is_main=tag == "main" or attributes.get("role") == "main",
        is_header="header" in {tag, *words},
        is_furniture=is_advert
        or is_author_box
        or has_boilerplate_type
        or not words.isdisjoint(BOILERPLATE_WORDS),
        is_advert=is_advert,
        is_hidden=has_hidden_style
        or "hidden" in attributes
        or attributes.get("aria-hidden") == "true",
        is_link=tag == "a" and "href" in attributes,
        is_field=tag == "input"
        and attributes.get("type", "text").lower() in TEXT_INPUT_TYPES,
    )


def _extract_name_words(tag: str, attributes: dict[str, str]) -> set[str]:
    """Tokenize the naming attributes and, for a custom element, the tag name.

    An ``aria-label`` is included only if it is a single word, since longer labels are free text.
    """
    names = [attributes[name] for name in NAMING_ATTRIBUTES if name in attributes]
    if "-" in tag:
        names.append(tag)
    if (label := attributes.get("aria-label", "")).isalpha():
        names.append(label)
    words = map(
        str.lower, _NAME_WORD_RE.findall(_IGNORED_NAME_RE.sub("", " ".join(names)))
    )
    return {
        compound[1] if (compound := _COMPOUND_NAME_RE.fullmatch(word)) else word
        for word in words
    }


def _get_content_signal(
    tag: str, attributes: dict[str, str], words: set[str]
) -> ContentSignal:
    if tag == "article" or attributes.get("itemprop") == "articleBody":
        return ContentSignal.ARTICLE
    if not words.isdisjoint(POST_WORDS):
        return ContentSignal.POST
    return (
        ContentSignal.CONTENT
        if tag == "main" or not words.isdisjoint(CONTENT_WORDS)
        else ContentSignal.UNMARKED
    )
