"""Parse an HTML page into text blocks and hash every element subtree that contains text."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

import xxhash

# HTML tags, grouped by how they affect text extraction.
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q "
    "rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = frozenset(
    "script style title textarea noscript iframe noembed noframes".split()
)
NON_CONTENT_TAGS = frozenset(
    "nav aside footer menu dialog button select template svg canvas object audio video".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Maps a start tag to the open elements it implicitly closes, in addition to <p>.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "body": {"head"},
}
# Keywords in a class, id or role attribute that indicate boilerplate.
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert adverts advertisement advertising adsbygoogle sponsor sponsored promo "
    "comment comments commentlist disqus replies reply respond discussion "
    "cookie cookies consent gdpr notice popup modal dialog alert alertdialog newsletter subscribe "
    "signup login share sharing social related recommended "
    "breadcrumb breadcrumbs pagination".split()
)
# These also suggest boilerplate, but can appear on wrappers around the whole article.
LAYOUT_KEYWORDS = frozenset(
    "nav navbar navigation menu menubar header masthead topbar banner footer contentinfo "
    "sidebar aside complementary widget toolbar search".split()
)
# Prefixes that identify a header as the article's header, e.g. entry-header.
ARTICLE_KEYWORDS = frozenset("article entry post story content".split())
# Keywords in class names that describe a state or topic, e.g. has-comments or tag-social.
MODIFIER_KEYWORDS = frozenset("has no with without is tag category".split())

# Page regions, from least to most likely to be article content. FURNITURE is boilerplate.
FURNITURE, BODY, MAIN, ARTICLE = range(4)

_MARKUP = re.compile(
    r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>?"""
    r"|<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?/][^>]*+>?",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_RAW_TEXT_END = {
    tag: re.compile(rf"</{tag}(?:[\s/][^>]*+)?>|\Z", re.I) for tag in RAW_TEXT_TAGS
}


class ParsedPage(NamedTuple):
    """The text blocks and element subtrees of a page.

    ``blocks`` is in document order, ``places`` holds each block's region, and ``titles`` holds the
    indices of the ``h1`` blocks. The other lists describe subtrees in post-order: the hash
    (``hashes``), the block range (``firsts``, ``ends``), whether the element is an ``article``
    (``encloses``), and whether it is a ``div`` or ``section`` container (``boxes``).
    """

    blocks: list[str]
    places: list[int]
    titles: list[int]
    hashes: list[int]
    firsts: list[int]
    ends: list[int]
    encloses: list[bool]
    boxes: list[bool]


@dataclass(slots=True)
class _Element:
    tag: str
    first: int
    place: int
    inline: bool = False
    doubtful: bool = False
    holds_article: bool = False
    only_headings: bool = False
    start_chars: int = 0
    children: list[str] = field(default_factory=list)


def parse_page(html: str) -> ParsedPage:
    """Parse any string as HTML in one non-recursive pass. Unclosed elements close at the end."""
    parser, pos = _PageParser(), 0
    while match := _MARKUP.search(html, pos):
        if match.start() > pos:
            parser.text(html[pos : match.start()])
        pos = match.end()
        closing_slash, tag, attributes = match.groups()
        if tag is None:
            continue
        tag = tag.lower()
        if closing_slash:
            parser.end(tag)
        elif tag in RAW_TEXT_TAGS:
            if not attributes.endswith("/"):
                pos = _RAW_TEXT_END[tag].search(html, pos).end()
        else:
            parser.start(tag, attributes)
    parser.text(html[pos:])
    return parser.finish()


class _PageParser:
    """Tracks the stack of open elements. Inline elements are flattened to text, or dropped if boilerplate."""

    def __init__(self):
        self.page = ParsedPage(*([] for _ in ParsedPage._fields))
        self.open = [_Element("", 0, BODY)]
        self.open_tags: Counter[str] = Counter()
        self.pending: list[str] = []
        self.in_link = False
        self.only_links = True
        self.chars = 0
        self.doubts: list[tuple[int, int, int]] = []

    def text(self, text: str) -> None:
        if not self.open[-1].inline:
            self.pending.append(text := unescape(text))
            if self.only_links and not self.in_link:
                self.only_links = not any(map(str.isalnum, text))

    def start(self, tag: str, attributes: str) -> None:
        hints = (
            _extract_attribute_hints(attributes)
            if attributes and tag not in ("html", "body")
            else frozenset()
        )
        is_boilerplate = (
            tag in NON_CONTENT_TAGS
            or "hidden" in hints
            or not hints.isdisjoint(BOILERPLATE_KEYWORDS)
        )
        is_inline = (
            tag in INLINE_TAGS
            or tag in ("button", "select", "svg")
            or self.open[-1].inline
        )
        self.in_link |= tag == "a" and "href" in attributes.lower()
        if not is_inline:
            self._end_block()
        if (
            tag in VOID_TAGS
            or attributes.endswith("/")
            or (tag in INLINE_TAGS and not is_boilerplate)
        ):
            if not (tag in INLINE_TAGS - VOID_TAGS and self.open[-1].inline):
                return
        while not is_inline and self.open[-1].tag in (
            "p",
            *IMPLIED_END_TAGS.get(tag, ()),
        ):
            self._close()
        self.open.append(self._element(tag, hints, is_boilerplate, is_inline))
        self.open_tags[tag] += 1

    def end(self, tag: str) -> None:
        self.in_link &= tag != "a" and tag in INLINE_TAGS
        if self.open_tags[tag]:
            while self._close() != tag:
                pass
        elif tag in ("p", "br"):
            self._end_block()

    def finish(self) -> ParsedPage:
        while len(self.open) > 1:
            self._close()
        self._end_block()
        # Mark layout elements as boilerplate unless they wrap an article and most of the text.
        regions, marked_end = self.page.places, 0
        for start, end, article_chars in sorted(self.doubts):
            if 2 * article_chars <= self.chars and end > marked_end:
                start, marked_end = max(start, marked_end), end
                regions[start:end] = [FURNITURE] * (end - start)
        return self.page

    def _element(
        self, tag: str, hints: frozenset[str], is_boilerplate: bool, is_inline: bool
    ) -> _Element:
        parent, names = self.open[-1], hints | {tag}
        own_region = (
            MAIN if "main" in names else ARTICLE if "article" in names else BODY
        )
        # Per the HTML spec, a nested article is a comment on the enclosing article.
        is_boilerplate = (
            is_boilerplate and own_region != MAIN
        ) or own_region == parent.place == ARTICLE
        region = (
            FURNITURE
            if is_boilerplate or parent.place == FURNITURE
            else max(parent.place, own_region)
        )
        is_article_header = "article-header" in names or (
            "header" in names and parent.place >= MAIN
        )
        is_layout = tag == "form" or not names.isdisjoint(LAYOUT_KEYWORDS)
        return _Element(
            tag,
            len(self.page.blocks),
            region,
            is_inline,
            doubtful=is_layout and own_region == BODY and not is_article_header,
            holds_article=region != FURNITURE and (own_region > BODY or tag == "h1"),
            only_headings=own_region == BODY
            and (is_article_header or parent.only_headings),
            start_chars=self.chars,
        )

    def _end_block(self) -> None:
        if self.pending and (text := " ".join("".join(self.pending).split())):
            element = next(
                element for element in reversed(self.open) if not element.inline
            )
            is_menu = (
                self.only_links and element.place < ARTICLE and element.tag != "h1"
            )
            is_byline = element.only_headings and element.tag not in HEADING_TAGS
            if element.tag == "h1":
                self.page.titles.append(len(self.page.blocks))
            self.page.blocks.append(text)
            self.page.places.append(
                FURNITURE if is_menu or is_byline else element.place
            )
            element.children.append(text)
            self.chars += len(text) if self.page.places[-1] != FURNITURE else 0
        self.pending, self.only_links = [], True

    def _close(self) -> str:
        if not self.open[-1].inline:
            self._end_block()
        element = self.open.pop()
        end = len(self.page.blocks)
        self.open_tags[element.tag] -= 1
        if element.children:
            serialized = "\n".join([element.tag, *element.children]).encode(
                errors="replace"
            )
            digest = xxhash.xxh3_64_intdigest(serialized) - 2**63
            self.page.hashes.append(digest)
            self.page.firsts.append(element.first)
            self.page.ends.append(end)
            self.page.encloses.append(
                element.tag == "article" and element.place == ARTICLE
            )
            self.page.boxes.append(element.tag in ("div", "section"))
            self.open[-1].children.append(f"\t{digest}")
            self.open[-1].holds_article |= element.holds_article
            if element.doubtful:
                wraps_article = element.holds_article and element.tag != "header"
                self.doubts.append(
                    (
                        element.first,
                        end,
                        wraps_article * (self.chars - element.start_chars),
                    )
                )
        return element.tag


def _extract_attribute_hints(attributes: str) -> frozenset[str]:
    """Return known class, id and role keywords, plus ``hidden``, ``main`` or ``article`` flags."""
    hints = set()
    for name, value in _ATTRIBUTE.findall(attributes):
        name, value = name.lower(), value.strip("\"'")
        if name in ("class", "id", "role"):
            for token in value.split():
                words = [word.lower() for word in _NAME_WORD.findall(token)]
                # Long names are title slugs and do not indicate the element's purpose.
                if not 0 < len(words) <= 3 or not MODIFIER_KEYWORDS.isdisjoint(words):
                    continue
                if words[0] in ARTICLE_KEYWORDS and "header" in words:
                    hints.add("article-header")
                else:
                    hints.update(
                        w
                        for w in words
                        if w in BOILERPLATE_KEYWORDS or w in LAYOUT_KEYWORDS
                    )
        if name == "hidden" or (name == "style" and _INVISIBLE.search(value)):
            hints.add("hidden")
        elif name == "role" and value in ("main", "article"):
            hints.add(value)
    return frozenset(hints)
