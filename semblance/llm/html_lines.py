"""Convert HTML into lines of text, with blank lines representing layout boundaries.

All visible blocks are kept. A block's markup only determines the weight of its lines.
"""

import re
from collections import Counter
from collections.abc import Collection
from functools import lru_cache
from html import unescape
from itertools import count
from typing import NamedTuple

# HTML tags grouped by their role in the page layout.
_CONTAINERS = {
    "article",
    "body",
    "center",
    "div",
    "header",
    "main",
    "section",
    "table",
    "td",
}
_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_LINE_BREAKS = _HEADINGS | {
    *(
        "address",
        "blockquote",
        "br",
        "caption",
        "dd",
        "details",
        "dl",
        "dt",
        "figcaption",
        "figure",
    ),
    *("hr", "li", "ol", "p", "pre", "summary", "th", "tr", "ul"),
}
_BOILERPLATE_TAGS = {"aside", "dialog", "footer", "form", "menu", "nav"}
_CONTROLS = {"button", "select", "svg", "template"}
_VOID_TAGS = {
    "area",
    "base",
    "br",
    "col",
    "embed",
    "hr",
    "img",
    "input",
    "link",
    "meta",
    "param",
    "source",
    "track",
    "wbr",
}
_BLOCKS = _CONTAINERS | _LINE_BREAKS | _BOILERPLATE_TAGS
_WRAPPERS = _CONTAINERS - {"header"} | {"form"}

# Line length weights for regular text, suspected boilerplate and boilerplate. Weights multiply as elements nest.
PLAIN, DOUBTFUL, FURNITURE = 1, 1 / 2, 1 / 64

# Number of blank lines inserted at a container boundary, and where the weight or content scope changes.
_CONTAINER_GAP, _PART_GAP = 2, 4

# A page wrapper must hold more text than this, which rules out a header with just the site name and tagline.
_MIN_WRAPPED_CHARS = 200

# Keywords in a class, id or role: boilerplate terms, neutral layout terms, and qualifiers (as in "has-sidebar").
_BOILERPLATE_NAMES = {
    *(
        "ad",
        "ads",
        "advert",
        "advertisement",
        "banner",
        "breadcrumb",
        "breadcrumbs",
        "comment",
        "comments",
    ),
    *(
        "complementary",
        "consent",
        "contentinfo",
        "cookie",
        "cookies",
        "copyright",
        "footer",
        "masthead",
        "menu",
    ),
    *(
        "modal",
        "nav",
        "navbar",
        "navigation",
        "newsletter",
        "notice",
        "pagination",
        "popup",
        "promo",
        "related",
    ),
    *("replies", "share", "sidebar", "social", "sponsor", "sponsored", "subscribe"),
}
_LAYOUT_NAMES = {
    *(
        "area",
        "article",
        "articles",
        "author",
        "bar",
        "block",
        "body",
        "bottom",
        "box",
        "button",
        "buttons",
        "column",
    ),
    *(
        "container",
        "content",
        "entry",
        "form",
        "global",
        "icons",
        "inline",
        "inner",
        "item",
        "items",
        "left",
        "link",
    ),
    *(
        "links",
        "list",
        "main",
        "media",
        "meta",
        "outer",
        "page",
        "panel",
        "post",
        "posts",
        "primary",
        "reader",
    ),
    *(
        "right",
        "secondary",
        "section",
        "signup",
        "site",
        "slot",
        "stories",
        "text",
        "thread",
        "title",
        "top",
        "unit",
    ),
    *("user", "widget", "wrap", "wrapper"),
}
_QUALIFIERS = {"category", "has", "no", "tag", "with"}
_KNOWN_WORD = "|".join(sorted(_BOILERPLATE_NAMES | _LAYOUT_NAMES | {"header"}))
# Tokenises a label that consists entirely of known words, with or without separators.
_NEXT_KNOWN_WORD = re.compile(rf"[-_\d]*+({_KNOWN_WORD})(?=(?:[-_\d]|{_KNOWN_WORD})*$)")
_MAX_LABEL_LENGTH = 64

# Content scopes (stored as ``mark``), ordered by how strongly they indicate main content.
_UNMARKED, _IN_MAIN, _IN_ARTICLE = range(3)
_CONTENT_SCOPES = {"main": _IN_MAIN, "article": _IN_ARTICLE}

# Unterminated markup extends to the end of the page, as in a browser. This also keeps matching linear in time.
_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
_MARKUP = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))"
    r"|<(script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1(?=[\s/>])[^>]*+>?|\Z)"
    rf"|<(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})>?"
    r"|<[!?/][^>]*+>?",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
# Truncates numeric character references: Python rejects integers with thousands of digits, and eight digits
# already exceed the Unicode range.
_OVERLONG_NUMBER = re.compile(r"(?<=&#)0*+(\d{0,8})\d*(?<=\d)")


class Container(NamedTuple):
    """A layout container. Containers share a ``kind`` if they and their ancestors have the same tags and classes."""

    number: int = -1
    kind: int = -1
    has_class: bool = False


class Line(NamedTuple):
    """A block of text. The defaults represent a blank line."""

    text: str = ""
    container: Container = Container()
    mark: int = _UNMARKED
    is_title: bool = False
    weight: float = PLAIN


def strip_markup(html: str) -> list[Line]:
    """Parse a page into lines. If it has an ``<article>`` or ``<main>``, text outside it is weighted as boilerplate.

    Some pages are wrapped entirely in a form, or in a container named after its sidebar. If no title or content scope
    is found outside the boilerplate, the page is reparsed without penalising the elements that hold a title and most
    of the text.
    """
    page = _parse_page(html)
    if not any(line.is_title or line.mark != _UNMARKED for line in page.prose()) and (
        wrappers := page.wrappers()
    ):
        page = _parse_page(html, wrappers)

    content_lines = page.prose()
    max_mark = max((line.mark for line in content_lines), default=_UNMARKED)
    # Ignore a content scope that has neither the title nor most of the text, since it only holds teasers.
    if {line.mark == max_mark for line in content_lines if line.is_title} == {False}:
        if (
            sum(
                len(line.text) * (1 if line.mark == max_mark else -1)
                for line in content_lines
            )
            < 0
        ):
            return page.lines
    return [
        (
            line._replace(weight=line.weight * FURNITURE)
            if line.text and line.mark < max_mark
            else line
        )
        for line in page.lines
    ]


def _parse_page(html: str, wrappers: Collection[int] = ()) -> "_Page":
    """Parse a page in one pass. Elements starting at the offsets in ``wrappers`` skip boilerplate detection."""
    page, position = _Page(wrappers), 0
    for match in _MARKUP.finditer(html):
        page.add_text(html[position : match.start()])
        _, slash, tag, attributes = match.groups()
        if tag and slash:
            page.close(tag.lower())
        elif tag:
            page.open(tag.lower(), attributes, match.start())
        position = match.end()
    page.add_text(html[position:])
    page.end_line()
    return page


class _Element(NamedTuple):
    """An open element, with the state inherited from its ancestors and its start position in the page."""

    name: str = ""
    weight: float = PLAIN
    container: Container = Container(0, 0)
    mark: int = _UNMARKED
    position: int = 0
    chars_before: int = 0


class _Page:
    """Parser state: the lines emitted so far and the stack of open elements."""

    def __init__(self, wrappers: Collection[int]):
        self.lines: list[Line] = []
        self._open = [_Element()]
        self._depths = Counter()
        self._numbers = count(1)
        self._kinds = {}
        self._pieces = []
        self._has_own_words = False
        self._has_links = False
        self._wrappers = wrappers
        self._chars = 0
        self._last_title = -1
        self._titled_sizes = {}

    def prose(self) -> list[Line]:
        return [line for line in self.lines if line.text and line.weight > FURNITURE]

    def wrappers(self) -> set[int]:
        """Return the start positions of boilerplate elements that contain a title and most of the non-link text."""
        for element in self._open:
            self._measure(element)
        min_chars = max(self._chars / 2, _MIN_WRAPPED_CHARS)
        return {
            position
            for position, num_chars in self._titled_sizes.items()
            if num_chars > min_chars
        }

    def add_text(self, text: str) -> None:
        if text and not self._depths["a"]:
            self._chars += len(text.strip())
        if text and self._open[-1].weight:
            if "&" in text:
                text = unescape(_OVERLONG_NUMBER.sub(r"0\1", text))
            self._pieces.append(text)
            self._has_own_words = self._has_own_words or (
                not self._depths["a"] and any(map(str.isalnum, text))
            )
            self._has_links = self._has_links or self._depths["a"] > 0

    def open(self, tag: str, attributes: str, position: int) -> None:
        if tag in _BLOCKS and tag != "br" and self._depths["p"]:
            self.close("p")
        if tag in ("a", "li", "td", "th", "dd", "dt") and self._open[-1].name == tag:
            self.close(tag)
        if tag == "h1":
            self._last_title = position
        parent = self._open[-1]
        attr_values = {
            key: "".join(value_groups)
            for key, *value_groups in _ATTRIBUTE.findall(attributes.lower())
        }
        is_code = self._depths["pre"] + self._depths["code"] > 0
        weight = (
            PLAIN
            if position in self._wrappers or tag == "main"
            else _element_weight(tag, attr_values, parent.mark, is_code)
        )
        container = parent.container
        # Treat an article as a single container, regardless of its inner layout.
        if weight == FURNITURE or (
            weight == PLAIN and tag in _CONTAINERS and parent.mark != _IN_ARTICLE
        ):
            container_id = next(self._numbers)
            css_class = attr_values.get("class")
            kind = self._kinds.setdefault(
                (container.kind, tag, css_class, weight), container_id
            )
            container = Container(container_id, kind, bool(css_class))
        mark = max(parent.mark, _CONTENT_SCOPES.get(tag, _UNMARKED))
        inherited_weight = PLAIN if tag == "main" else parent.weight
        element = _Element(
            tag, inherited_weight * weight, container, mark, position, self._chars
        )
        if tag in _BLOCKS:
            self._edge(element, parent)
        if tag not in _VOID_TAGS and not (
            attributes.endswith("/") and tag not in _BLOCKS and tag != "a"
        ):
            self._open.append(element)
            self._depths[tag] += 1

    def close(self, tag: str) -> None:
        if tag in _BLOCKS:
            self.end_line()
        depth = self._depths[tag]
        while depth and self._depths[tag] == depth:
            if self._open[-1].name in _BLOCKS:
                self._edge(self._open[-1], self._open[-2])
            self._measure(self._open[-1])
            self._depths[self._open.pop().name] -= 1

    def end_line(self) -> None:
        """Flush the current line. Link-only lines are blanked as navigation, except for paragraphs in an article."""
        if text := " ".join("".join(self._pieces).split()):
            _, weight, container, mark, *_ = self._open[-1]
            is_menu = (
                self._has_links
                and not self._has_own_words
                and (mark != _IN_ARTICLE or self._depths["li"])
            )
            self.lines.append(
                Line()
                if is_menu
                else Line(text, container, mark, self._depths["h1"] > 0, weight)
            )
        self._pieces, self._has_own_words, self._has_links = [], False, False

    def _measure(self, element: _Element) -> None:
        if (
            element.weight <= FURNITURE
            and element.name in _WRAPPERS
            and element.position < self._last_title
        ):
            self._titled_sizes[element.position] = self._chars - element.chars_before

    def _edge(self, element: _Element, parent: _Element) -> None:
        """Flush the current line and insert the blank lines that represent the element's boundary."""
        self.end_line()
        if element.weight and (element.weight, element.mark) != (
            parent.weight,
            parent.mark,
        ):
            self.lines += [Line()] * _PART_GAP
        elif element.weight and element.container != parent.container:
            self.lines += [Line()] * _CONTAINER_GAP


def _element_weight(
    tag: str, attributes: dict[str, str], mark: int, is_code: bool
) -> float:
    """Return an element's weight before inheritance, or 0 if its text should be dropped.

    A header inside an article holds the title, so it is not boilerplate. Nested articles are treated as comments.
    """
    if tag in _CONTROLS:
        return 0
    if tag in _BOILERPLATE_TAGS or (tag, mark) in (
        ("header", _UNMARKED),
        ("article", _IN_ARTICLE),
    ):
        return FURNITURE
    if not attributes or tag in ("html", "body"):
        return PLAIN
    if "hidden" in attributes or "display:none" in attributes.get("style", "").replace(
        " ", ""
    ):
        return 0
    # Skip misleading labels: classes in code are for syntax highlighting, and a heading's id repeats its text.
    keys = (
        ()
        if is_code
        else ("class", "role") if tag in _HEADINGS else ("class", "id", "role")
    )
    labels = [
        label
        for key in keys
        for label in attributes.get(key, "").split()
        if len(label) <= _MAX_LABEL_LENGTH
    ]
    weight = min((_label_weight(label, mark) for label in labels), default=PLAIN)
    if weight == DOUBTFUL:
        return DOUBTFUL if tag in ("div", "ol", "table", "ul") else PLAIN
    return weight if tag in _BLOCKS or weight == PLAIN else 0


@lru_cache(maxsize=1 << 14)
def _label_weight(label: str, mark: int) -> float:
    """Return the weight of a class, id or role label.

    A label such as ``commentlist`` is boilerplate. One with an unknown word, such as ``ad-free``, is only suspected.
    """
    keywords = (
        _BOILERPLATE_NAMES | {"header"} if mark == _UNMARKED else _BOILERPLATE_NAMES
    )
    if _NEXT_KNOWN_WORD.match(label):
        return (
            PLAIN if keywords.isdisjoint(_NEXT_KNOWN_WORD.findall(label)) else FURNITURE
        )
    words = re.split("[-_]", label)
    return (
        PLAIN
        if keywords.isdisjoint(words) or not _QUALIFIERS.isdisjoint(words)
        else DOUBTFUL
    )
