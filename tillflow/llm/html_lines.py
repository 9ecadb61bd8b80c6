"""Convert a stream of HTML parser events into lines: blocks of text annotated with their surrounding markup."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements used for body text, as opposed to page layout.
PROSE_TAGS = HEADING_TAGS | frozenset(
    "p pre blockquote ul ol li dl dt dd figure figcaption caption hgroup address".split()
)
_LAYOUT_TAGS = frozenset(
    "html body main article section div center header footer nav aside menu form fieldset legend dialog details"
    " summary table thead tbody tfoot tr td th br hr".split()
)
_BLOCK_TAGS = PROSE_TAGS | _LAYOUT_TAGS
# Lines in these elements belong to the text flow of the enclosing element.
TEXT_FLOW_TAGS = PROSE_TAGS | frozenset("table thead tbody tfoot tr".split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = frozenset(
    "script style title noscript template svg iframe object canvas audio video select textarea button".split()
)
# Maps a start tag to the elements it implicitly closes, whose end tags are optional.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS |= {"tr": {"tr", "td", "th"}, "a": {"a"}}

_BOILERPLATE_TAGS = frozenset("nav aside header footer form menu dialog".split())
_BOILERPLATE_ROLES = frozenset(
    "navigation banner contentinfo complementary search form menu menubar dialog alertdialog alert".split()
)
# Keywords in a class or id that mark an element as boilerplate.
_BOILERPLATE_KEYWORDS = frozenset(
    "nav navbar navigation menu topbar toolbar breadcrumb breadcrumbs pagination pager header masthead footer sidebar"
    " aside widget related recommended share sharing social ad ads adv advert adverts advertisement advertising"
    " adsbygoogle sponsor sponsored promo banner cookie cookies consent gdpr notice popup modal newsletter subscribe"
    " signup login comment comments reply replies respond disqus copyright".split()
)
_STATE_PREFIXES = ("has-", "with-", "no-", "is-", "tag-", "category-")
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_LONG_CHARREF_PATTERN = re.compile(r"&#([0-9]{9,})")


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element and the range of line indices `[first, end)` that it encloses.

    Elements have the same `path` if their tags and classes, and those of all their ancestors, are the same. The
    `container` is the nearest ancestor whose tag is not in `TEXT_FLOW_TAGS`.
    """

    tag: str
    parent: Element | None
    first: int
    end: int = 0
    path: int = 0
    container: Element | None = None
    is_unread: bool = False
    is_furniture: bool = False
    is_article: bool = False


@dataclass(frozen=True, slots=True)
class Line:
    """A block of text with its link density and the number of tags since the previous line."""

    text: str
    link_share: float
    n_tags: int
    block: Element


def _is_boilerplate(tag: str, attributes: dict[str, str]) -> bool:
    if tag in _BOILERPLATE_TAGS or attributes.get("role") in _BOILERPLATE_ROLES:
        return True
    if not attributes or tag in ("html", "body", "main"):
        return False
    # Ignore heading ids, which are usually generated from the heading text.
    names = f"{attributes.get('class', '')} {'' if tag in HEADING_TAGS else attributes.get('id', '')}".split()
    words = (
        word
        for name in names
        if not name.startswith(_STATE_PREFIXES)
        for word in _NAME_WORD_PATTERN.findall(name)
    )
    return any(word.lower() in _BOILERPLATE_KEYWORDS for word in words)


def _is_hidden(attributes: dict[str, str]) -> bool:
    hidden_by_style = (
        "style" in attributes
        and _HIDDEN_STYLE_PATTERN.search(attributes["style"]) is not None
    )
    return (
        hidden_by_style
        or "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
    )


class _LineParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.lines: list[Line] = []
        self.elements = [Element("", None, 0)]
        self._open = self.elements[:]
        self._open_blocks = self.elements[:]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._link_length = 0
        self._n_tags = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        is_block = tag in _BLOCK_TAGS and not self._open[-1].is_unread
        if tag in _BLOCK_TAGS and tag != "br" and self._open_blocks[-1].tag == "p":
            self._close("p")
        if is_block:
            self._end_line()
        while (
            innermost_tag := (self._open_blocks if tag in _BLOCK_TAGS else self._open)[
                -1
            ].tag
        ) in _IMPLIED_END_TAGS.get(tag, ()):
            self._close(innermost_tag)
        self._n_tags += 1
        if tag not in _VOID_TAGS:
            self._begin(tag, {name: value or "" for name, value in attrs})

    def handle_endtag(self, tag: str) -> None:
        self._n_tags += 1
        if self._open_tags[tag]:
            self._close(tag)
        elif tag in ("p", "br"):
            self._end_line()

    def handle_data(self, data: str) -> None:
        if not self._open[-1].is_unread:
            self._pieces.append(data)
            if self._open_tags["a"]:
                self._link_length += len(data.strip())

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse `<![...>` as a comment, as browsers do. The base class fails on unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        # Discard a truncated tag or comment at the end of the page, which would otherwise be emitted as text.
        if re.match(r"<[A-Za-z/!?]", self.rawdata):
            self.rawdata = ""
        super().close()
        self._close("")

    def _begin(self, tag: str, attributes: dict[str, str]) -> None:
        if tag == "a" and "href" not in attributes:
            return
        element = Element(tag, self._open_blocks[-1], len(self.lines))
        element.container = (
            element.parent.container
            if element.parent.tag in TEXT_FLOW_TAGS
            else element.parent
        )
        element.path = hash((element.parent.path, tag, attributes.get("class")))
        # Code blocks are exempt because syntax highlighters use class names such as `comment`.
        element.is_furniture = (
            _is_boilerplate(tag, attributes)
            and not self._open_tags["pre"] + self._open_tags["code"]
        )
        element.is_article = tag in ("article", "main") or attributes.get("role") in (
            "article",
            "main",
        )
        element.is_unread = (
            self._open[-1].is_unread or tag in _SKIPPED_TAGS or _is_hidden(attributes)
        )
        self._open.append(element)
        self._open_tags[tag] += 1
        if tag in _BLOCK_TAGS:
            self._open_blocks.append(element)
            self.elements.append(element)
        elif element.is_furniture:
            element.is_unread = True

    def _close(self, tag: str) -> None:
        """Close the innermost open element with this tag, along with any unclosed descendants."""
        while True:
            element = self._open.pop()
            self._open_tags[element.tag] -= 1
            if element is self._open_blocks[-1]:
                if not element.is_unread:
                    self._end_line()
                self._open_blocks.pop().end = len(self.lines)
            if element.tag == tag:
                return

    def _end_line(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            link_density = min(1.0, self._link_length / len(text))
            self.lines.append(
                Line(text, link_density, self._n_tags, self._open_blocks[-1])
            )
            self._n_tags = 0
        self._pieces.clear()
        self._link_length = 0


def parse_lines(html: str) -> tuple[list[Line], list[Element]]:
    """Parse a page into its visible lines and block elements. The root comes first, and parents precede children."""
    parser = _LineParser()
    # Truncate long character references, as Python limits integer string conversion. Eight digits already exceed Unicode.
    parser.feed(
        _LONG_CHARREF_PATTERN.sub(
            lambda match: f"&#0{match[1].lstrip('0')[:8]}", html.removeprefix("\ufeff")
        )
    )
    parser.close()
    return parser.lines, parser.elements
