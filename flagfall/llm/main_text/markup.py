"""Parse HTML into blocks of visible text, each with its containing element. Malformed markup is tolerated."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

# HTML tag categories: void, never rendered as text, inline, and so on.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_TEXT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr picture q rp rt ruby s "
    "samp small source span strike strong sub sup time tt u var wbr".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | frozenset(
    "blockquote caption dd dt figcaption li p pre td th".split()
)
PROSE_CONTAINER_TAGS = frozenset("dl figure ol table tbody tfoot thead tr ul".split())
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav search".split())
# Maps a start tag to the open elements it implicitly closes, whose end tags are optional.
IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
IMPLICITLY_CLOSED_BY |= {"tr": {"td", "th", "tr"}, "body": {"head"}}

# Keywords in a class, id or ARIA role that mark an element as boilerplate.
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies dialog disqus footer gdpr header masthead menu modal nav navbar "
    "navigation newsletter notice pagination popup promo recommended related replies reply share sharing sidebar "
    "signup social sponsor sponsored subscribe toolbar widget".split()
)
# A class such as "has-sidebar" or "tag-cookies" describes content and does not indicate boilerplate.
MODIFIER_KEYWORDS = frozenset("category has is no tag with without".split())

_TAG_START = re.compile(r"<[A-Za-z/!?]")
# Fast path: most tags are simple prose or link tags that don't need the slower, error-tolerant parser.
_SIMPLE_TAGS = (
    PROSE_TAGS
    | PROSE_CONTAINER_TAGS
    | INLINE_TAGS
    | BOILERPLATE_TAGS
    | {"article", "div", "main", "section"}
)
_SIMPLE_START_TAG = re.compile(r'<([a-z][a-z0-9]*)(?: ([a-z]+)="([^"&<>]*)")?>')
_SIMPLE_END_TAG = re.compile(r"</([a-z][a-z0-9]*)>")
_OVERLONG_CHAR_REF = re.compile(r"&#[0-9]{100,}")
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_GENERATED_NAME = re.compile(r"[0-9][A-Za-z]")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element. ``signature`` is its tag and CSS classes; ``furniture`` holds its boilerplate keywords."""

    tag: str
    signature: str
    parent: "Element | None"
    furniture: frozenset[str] = frozenset()
    is_content: bool = False
    is_unseen: bool = False
    block_holder: "Element | None" = None


class TextBlock(NamedTuple):
    text: str
    element: Element
    linked_share: float


def parse_page(html: str) -> tuple[list[Element], list[TextBlock]]:
    """Return the elements (parents first) and the text blocks in document order. Character references are decoded."""
    parser = _BlockParser()
    truncated_tag = _TAG_START.search(html, html.rfind(">") + 1)
    parser.feed(
        _OVERLONG_CHAR_REF.sub(
            "&#65533", html[: truncated_tag.start()] if truncated_tag else html
        )
    )
    parser.close()
    parser.end_block()
    return parser.elements, parser.blocks


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.current = Element("html", "html", None)
        self.elements, self.blocks = [self.current], []
        self.open_tags: Counter[str] = Counter()
        self.pieces, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if (
            tag not in INLINE_TAGS
            and tag not in NON_TEXT_TAGS
            and not self.current.is_unseen
        ):
            self.end_block()
            while tag not in VOID_TAGS and (
                self._holder().tag == "p"
                or self._holder().tag in IMPLICITLY_CLOSED_BY.get(tag, ())
            ):
                self.handle_endtag(self._holder().tag)
        if tag in VOID_TAGS:
            return
        element = _build_element(
            tag, {name: value or "" for name, value in attrs}, self.current
        )
        if element.is_unseen or (tag in INLINE_TAGS and not element.furniture):
            element.block_holder = self._holder()
        else:
            self.end_block()
        self.current = element
        self.elements.append(element)
        self.open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        target_depth = self.open_tags[tag] - 1
        while self.open_tags[tag] > target_depth >= 0:
            if self.current.block_holder is None:
                self.end_block()
            self.open_tags[self.current.tag] -= 1
            self.current = self.current.parent

    def handle_data(self, data: str) -> None:
        if not self.current.is_unseen:
            self.pieces.append(data)
            self.linked += len(data) if self.open_tags["a"] else 0

    def parse_starttag(self, i: int) -> int:
        tag_match = _SIMPLE_START_TAG.match(self.rawdata, i)
        if not tag_match or tag_match[1] not in _SIMPLE_TAGS:
            return super().parse_starttag(i)
        self.handle_starttag(
            tag_match[1], [tag_match.group(2, 3)] if tag_match[2] else []
        )
        return tag_match.end()

    def parse_endtag(self, i: int) -> int:
        tag_match = _SIMPLE_END_TAG.match(self.rawdata, i)
        if not tag_match or self.cdata_elem:
            return super().parse_endtag(i)
        self.handle_endtag(tag_match[1])
        return tag_match.end()

    def updatepos(self, i: int, j: int) -> int:
        """Skip line and column tracking, which isn't needed."""
        return j

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Treat ``<![`` as the start of a comment, as browsers do. Some Python versions fail to parse it."""
        return self.parse_bogus_comment(i, report)

    def end_block(self) -> None:
        if self.pieces:
            text = "".join(self.pieces)
            if words := text.split():
                self.blocks.append(
                    TextBlock(
                        " ".join(words),
                        self._holder(),
                        min(self.linked / len(text.strip()), 1),
                    )
                )
            self.pieces, self.linked = [], 0

    def _holder(self) -> Element:
        return self.current.block_holder or self.current


def _build_element(tag: str, attributes: dict[str, str], parent: Element) -> Element:
    is_hidden = parent.is_unseen or tag in NON_TEXT_TAGS
    element = Element(
        tag,
        tag,
        parent,
        BOILERPLATE_TAGS & {tag},
        tag in ("article", "main"),
        is_hidden,
    )
    if attributes.keys() - {"href"} and tag not in ("html", "body"):
        classes = attributes.get("class", "").split()
        role = attributes.get("role", "")
        element.signature = ".".join([tag, *classes])
        element.is_content |= (
            role in ("main", "article") or attributes.get("itemprop") == "articleBody"
        )
        element.is_unseen |= "hidden" in attributes or bool(
            _HIDDEN_STYLE.search(attributes.get("style", ""))
        )
        # Ignore a heading's id, which usually just repeats its text.
        for name in [
            *classes,
            role,
            "" if tag in HEADING_TAGS else attributes.get("id", ""),
        ]:
            words = {word.lower() for word in _WORD.findall(name)}
            if (
                tag != "main"
                and MODIFIER_KEYWORDS.isdisjoint(words)
                and not _GENERATED_NAME.search(name)
            ):
                element.furniture |= words & BOILERPLATE_KEYWORDS
    return element
