"""Parse HTML into one line of text per block, dropping boilerplate identified by the markup."""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser

# Inline elements don't end a line, void elements have no end tag, and prose elements hold body text.
INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q s samp small "
    "span strike strong sub sup time tt u var wbr".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
PROSE_TAGS = frozenset(
    "blockquote dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre td th".split()
)
# Elements whose end tag may be omitted before a sibling of the same name.
OPTIONAL_END_TAGS = frozenset("dd dt li option td th tr".split())
# Tags, ARIA roles and class/id keywords that identify boilerplate.
BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer iframe menu nav noscript script select style svg template "
    "textarea title".split()
)
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie "
    "cookies footer masthead menu nav navbar navigation newsletter notice popup promo related "
    "replies share sidebar social sponsor sponsored subscribe".split()
)
# Class/id keywords that suggest an article body. A weaker signal than an <article> element.
CONTENT_KEYWORDS = frozenset("article entry post story".split())
# Class names with these prefixes (e.g. "has-sidebar") describe the page rather than the element.
MODIFIER_PREFIXES = frozenset("category has is no tag with without".split())

# Context bit flags. FURNITURE is boilerplate; so is SUSPECT, unless it wraps the only article.
FURNITURE, SUSPECT, ARTICLE, STORY, MAIN, PROSE, HEADLINE, LINK = (
    1 << bit for bit in range(8)
)


def _extract_attribute_keywords(attributes: dict[str, str | None]) -> set[str]:
    names = (
        f"{attributes.get('class') or ''} {attributes.get('id') or ''}".lower().split()
    )
    tokenized = (re.split("[^a-z]+", name) for name in names)
    return {
        word
        for words in tokenized
        if words[0] not in MODIFIER_PREFIXES
        for word in words
    }


def _get_element_flags(tag: str, attributes: dict[str, str | None], flags: int) -> int:
    """Return an element's context flags, given the flags inherited from its parent."""
    role = attributes.get("role")
    if tag in BOILERPLATE_TAGS or role in BOILERPLATE_ROLES or "hidden" in attributes:
        return flags | FURNITURE
    if tag == "header" and not flags & (ARTICLE | MAIN):
        return flags | FURNITURE
    if tag == "main" or role == "main":
        return flags & ~SUSPECT | MAIN
    # Treat a nested article as a user comment.
    if tag == "form" or tag == "article" and flags & ARTICLE:
        flags |= SUSPECT
    # Keep inline elements within prose regardless of their class.
    if (
        attributes
        and tag not in ("html", "body")
        and not (tag in INLINE_TAGS and flags & PROSE)
    ):
        words = _extract_attribute_keywords(attributes)
        flags |= SUSPECT * bool(words & BOILERPLATE_KEYWORDS) | STORY * bool(
            words & CONTENT_KEYWORDS
        )
    if tag == "article" or attributes.get("itemprop") == "articleBody":
        flags = flags & ~PROSE | ARTICLE
    if tag in PROSE_TAGS:
        flags |= PROSE | HEADLINE * (tag == "h1")
    return flags | LINK * (tag == "a" and "href" in attributes)


class _TextBlockParser(HTMLParser):
    """Collects each block's text along with the context flags common to all of that text."""

    def __init__(self):
        super().__init__()
        self.lines: list[tuple[str, int]] = []
        self._open = [("", 0)]
        self._open_counts = Counter()
        self._pieces, self._marks = [], -1

    def handle_starttag(self, tag, attrs):
        if tag not in INLINE_TAGS:
            self.end_line()
            if tag in OPTIONAL_END_TAGS and self._open[-1][0] == tag:
                self.handle_endtag(tag)
            elif tag in PROSE_TAGS or tag in (
                "div",
                "section",
                "article",
                "main",
                "ul",
                "table",
            ):
                self.handle_endtag("p")
        if tag not in VOID_TAGS:
            self._open.append(
                (tag, _get_element_flags(tag, dict(attrs), self._open[-1][1]))
            )
            self._open_counts[tag] += 1

    def handle_endtag(self, tag):
        if tag not in INLINE_TAGS:
            self.end_line()
        closed_tag = None
        while self._open_counts[tag] and closed_tag != tag:
            closed_tag, _ = self._open.pop()
            self._open_counts[closed_tag] -= 1

    def handle_data(self, data):
        if not (flags := self._open[-1][1]) & FURNITURE:
            self._pieces.append(data)
            if not data.isspace():
                self._marks &= flags

    def parse_marked_section(self, i, report=1):
        # Browsers treat "<![" as a comment, whereas the standard library parser raises on it.
        return self.parse_bogus_comment(i, report)

    def end_line(self):
        if self._pieces:
            if line := " ".join("".join(self._pieces).split()):
                self.lines.append((line, self._marks))
            self._pieces, self._marks = [], -1


def page_lines(html: str) -> list[tuple[str, bool]]:
    """Return candidate main-text lines, each with whether the markup identifies it as content.

    Prose inside an article counts as content. If the page marks up an article, or failing that a
    main region, everything outside it except the headline is dropped. Link-only lines outside an
    article are dropped as navigation. A class name alone never removes a page's only article.
    """
    parser = _TextBlockParser()
    parser.feed(html)
    parser.close()
    parser.end_line()

    lines = [(text, flags) for text, flags in parser.lines if not flags & SUSPECT]
    if not any(flags & (ARTICLE | PROSE) for _, flags in lines):
        lines = [
            (text, flags) for text, flags in parser.lines if flags & ARTICLE
        ] or lines
    for region in (MAIN, ARTICLE):
        if region_flags := [flags for _, flags in lines if flags & region]:
            mask = (
                region
                if any(flags & HEADLINE for flags in region_flags)
                else region | HEADLINE
            )
            lines = [(text, flags) for text, flags in lines if flags & mask]
    return [
        (text, bool(flags & (ARTICLE | STORY) and flags & PROSE))
        for text, flags in lines
        if flags & (ARTICLE | HEADLINE) or not flags & LINK
    ]
