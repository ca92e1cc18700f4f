"""Split an HTML page into lines with the standard library's event-driven parser, without building a DOM tree.

A line is the text between two block-level tags, regardless of line breaks in the source.
"""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

# Containers that group paragraphs, and the other block-level elements that start a new line.
CONTAINER_TAGS = frozenset(
    "article aside body center dialog div footer form header main nav section td".split()
)
BLOCK_TAGS = CONTAINER_TAGS | frozenset(
    "address blockquote caption dd details dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 hgroup hr html legend li"
    " menu ol p pre summary table tbody tfoot th thead tr ul".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Elements with no end tag, and elements whose content is not readable text.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
SKIPPED_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template textarea title video".split()
)

# Maps each element with an optional end tag to the start tags that implicitly close it.
IMPLICITLY_CLOSED_BY = {
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "li": {"li"},
    "p": BLOCK_TAGS,
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}

# Tags, ARIA roles and class or id keywords that mark an element as boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split()
)
BOILERPLATE_WORDS = frozenset(
    "ad ads adsense advert advertisement advertising adverts banner breadcrumb breadcrumbs comment commentlist comments"
    " consent cookie cookies copyright disclaimer discussion disqus foot footer gdpr header masthead menu modal nav"
    " navbar navigation newsletter notice pager pagination popup promo related replies reply respond share sharing"
    " side sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)

_LABEL_ATTRIBUTES = ("aria-label", "itemprop")
_NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Modifiers such as "has-sidebar" or "tag-social" describe the article and do not mark it as boilerplate.
_MODIFIER_CLASSES = re.compile(r"\b(?:category|has|no|tag|with|without)[-_]\S*")
_ARTICLE_HEADER = re.compile(r"(?i)\b(?:article|entry|post|story)[-_]*header\b")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
# The parser raises on numeric character references that are too long to convert to an int.
_OVERSIZED_CHAR_REF = re.compile(r"&#[0-9]{1000,};?")


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element and the context it inherits from its ancestors."""

    tag: str
    kind: str = ""
    outer_group: "Element | None" = None
    group: "Element | None" = None
    article: "Element | None" = None
    furniture: "Element | None" = None
    unread: bool = False
    holds_article: bool = False


@dataclass(frozen=True, slots=True)
class Line:
    text: str
    tags: int
    link_chars: int
    block: Element


def extract_lines(html: str) -> list[Line]:
    """Return the non-empty lines in document order, with character references decoded and whitespace collapsed."""
    parser = _LineParser()
    parser.feed(_OVERSIZED_CHAR_REF.sub("\N{REPLACEMENT CHARACTER}", html))
    parser.close()
    parser.end_line()
    return parser.lines


class _LineParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        root = Element("")
        root.group = root
        self._open = [root]
        self._open_counts = Counter[str]()
        self._parts: list[str] = []
        self._block = root
        self._tags = self._link_chars = 0
        self._in_link = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        attributes = {name: value or "" for name, value in attrs}
        if tag in BLOCK_TAGS:
            self._start_block(tag)
        self._tags += 1
        if tag == "br":
            self._parts.append(" ")
        elif tag == "a":
            self._in_link = "href" in attributes
        if tag in VOID_TAGS:
            return
        is_hidden = tag in SKIPPED_TAGS or _is_hidden(attributes)
        # Inside a code block, a class such as "comment" is only for syntax highlighting.
        is_boilerplate = not self._open_counts["pre"] and _is_boilerplate(
            tag, attributes
        )
        # Other inline elements are often unclosed, so push them only when needed to match a tracked element's end tag.
        if tag in BLOCK_TAGS or is_hidden or is_boilerplate or self._open_counts[tag]:
            self._push(tag, attributes, is_hidden, is_boilerplate)

    def handle_endtag(self, tag: str) -> None:
        self._tags += 1
        if tag == "a":
            self._in_link = False
        if tag in BLOCK_TAGS:
            self.end_line()
        if self._open_counts[tag]:
            while self._pop().tag != tag:
                pass

    def handle_data(self, data: str) -> None:
        if not self._open[-1].unread:
            self._parts.append(data)
            self._block = self._open[-1]
            if self._in_link:
                self._link_chars += len(" ".join(data.split()))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...]>`` as a comment, as browsers do. The base method raises on unknown section types."""
        return self.parse_bogus_comment(i, report)

    def end_line(self) -> None:
        text = " ".join("".join(self._parts).split())
        if text:
            self.lines.append(
                Line(text, self._tags, min(self._link_chars, len(text)), self._block)
            )
            self._tags = 0
        self._parts, self._link_chars = [], 0

    def _start_block(self, tag: str) -> None:
        if not self._open[-1].unread:
            self.end_line()
        while tag in IMPLICITLY_CLOSED_BY.get(self._open[-1].tag, ()):
            self._pop()

    def _push(
        self,
        tag: str,
        attributes: dict[str, str],
        is_hidden: bool,
        is_boilerplate: bool,
    ) -> None:
        parent = self._open[-1]
        element = Element(
            tag,
            attributes.get("class", ""),
            parent.group,
            parent.group,
            parent.article,
            parent.furniture,
        )
        element.unread = (
            parent.unread or is_hidden or (is_boilerplate and tag not in BLOCK_TAGS)
        )
        is_article = not is_boilerplate and (
            tag in ("article", "main") or attributes.get("role") in ("article", "main")
        )
        if tag in CONTAINER_TAGS:
            element.group = element
        if is_boilerplate:
            element.furniture = element
        if is_article:
            element.article = element
        if parent.furniture and (is_article or tag == "h1"):
            parent.furniture.holds_article = True
        if tag in HEADING_TAGS and _in_article_header(parent):
            # A title in the article's own header counts as content.
            element.group = parent.furniture.outer_group
            element.furniture = element.group.furniture
        self._open.append(element)
        self._open_counts[tag] += 1

    def _pop(self) -> Element:
        element = self._open.pop()
        self._open_counts[element.tag] -= 1
        if element.tag in BLOCK_TAGS:
            self._in_link = False
        return element


def _in_article_header(element: Element) -> bool:
    """Return whether the boilerplate enclosing ``element`` is an article header.

    A heading nested deep in the header of ``main`` is assumed to be the site name.
    """
    header = element.furniture
    if header is None:
        return False
    if (
        header.tag == "header"
        and header.article
        and (header is element or header.article.tag == "article")
    ):
        return True
    return bool(_ARTICLE_HEADER.search(header.kind))


def _is_hidden(attributes: dict[str, str]) -> bool:
    return bool(attributes) and (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or bool(_HIDDEN_STYLE.search(attributes.get("style", "")))
    )


def _is_boilerplate(tag: str, attributes: dict[str, str]) -> bool:
    if tag in BOILERPLATE_TAGS:
        return True
    if not attributes or tag in ("html", "body", "main"):
        return False
    # A label may be a full title, so require an exact keyword match.
    if tag in CONTAINER_TAGS and any(
        attributes.get(name, "").lower() in BOILERPLATE_WORDS
        for name in _LABEL_ATTRIBUTES
    ):
        return True
    # Ignore heading ids, which usually repeat the heading text.
    class_and_id = f"{attributes.get('class', '')} {'' if tag in HEADING_TAGS else attributes.get('id', '')}"
    words = map(str.lower, _NAME_WORDS.findall(_MODIFIER_CLASSES.sub("", class_and_id)))
    return attributes.get(
        "role"
    ) in BOILERPLATE_ROLES or not BOILERPLATE_WORDS.isdisjoint(words)
