"""Parse HTML into lines of plain text, each annotated with its enclosing containers."""

from __future__ import annotations

import html
import re
from collections import Counter
from typing import NamedTuple

# Standard HTML tag names, grouped by layout role.
_RAW_TEXT_TAGS = "script|style|title|textarea|noscript|iframe"
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_CONTAINER_TAGS = frozenset("article body center div main section td".split())
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer label menu nav object select svg template "
    "video".split()
)
_BLOCK_TAGS = _CONTAINER_TAGS | frozenset(
    "address aside blockquote br caption dd details dialog dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hr li menu nav ol p pre summary table th tr ul".split()
)
_CLOSED_BY_SIBLING = frozenset("a dd dt li option td th tr".split())
# Words in a class, id or role that indicate boilerplate.
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment "
    "commentlist comments complementary consent contentinfo cookie cookies copyright dialog footer "
    "gdpr masthead menu modal nav navbar navigation newsletter notice pagination popup promo "
    "related replies reply share signup social sponsor sponsored subscribe toolbar topbar".split()
)
# Forms and blocks with these words are tracked as `frames`: boilerplate unless they wrap the page.
_SIDEBAR_WORDS = frozenset("sidebar widget".split())
# A page wrapper must contain the title and meet these limits on non-link text inside and outside.
_MIN_WRAPPED_CHARS = 200
_MAX_UNWRAPPED_CHARS = 80
_SENTENCE_ENDS = tuple(".!?。！？")

_MARKUP = re.compile(
    rf"""<!--.*?(?:-->|\Z)
    | <(?P<raw>{_RAW_TEXT_TAGS})(?=[\s/>]).*?(?:</(?P=raw)[^>]*+>?|\Z)
    | <(?P<closes>/?)(?P<name>[a-z][^\s/>]*+)
      (?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
    | <[!?/][^>]*+>?""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([\w-]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S++))?""")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
# Labels such as has-sidebar or tag-social describe the content and do not indicate boilerplate.
_MODIFIER_WORDS = frozenset(
    "and category enabled free has no open tag with without".split()
)
# Ignore letters between digits, which come from generated names such as css-1ad3f.
_LABEL_PART = re.compile(r"(?<![A-Za-z0-9])([A-Za-z]++)[0-9]{0,2}(?![A-Za-z0-9])")
_CAMEL_CASE_BOUNDARY = re.compile(r"(?<=[A-Za-z][a-z])(?=[A-Z][a-z])")


class Line(NamedTuple):
    """A block of text with its link character count and element context.

    A link bar has multiple links, no words outside them, and no sentence-ending punctuation.
    """

    text: str
    linked: int
    place: ElementContext
    is_link_bar: bool


class Container(NamedTuple):
    """A layout element, such as a div or section."""

    name: str = "body"
    attributes: str = ""
    number: int = 0


class ElementContext(NamedTuple):
    """An open element with its nearest `block` and nearest containers (`boxes`, innermost last)."""

    name: str = ""
    block: str = ""
    boxes: tuple[Container, ...] = (Container(),)
    article: int = 0
    furniture: bool = False
    frames: tuple[int, ...] = ()
    link: bool = False


def extract_lines(page: str) -> list[Line]:
    """Return a page's visible text blocks in order, excluding those marked up as boilerplate.

    Tolerates unclosed and unmatched tags, and runs in time linear in the page length.
    """
    parser, position = _LineParser(), 0
    for tag in _MARKUP.finditer(page):
        parser.read(page[position : tag.start()])
        position = tag.end()
        if tag["closes"]:
            parser.close(tag["name"].lower())
        elif tag["name"]:
            parser.open(tag["name"].lower(), tag["attributes"], number=position)
    parser.read(page[position:])
    parser.end_line()
    wrappers = _find_article_wrappers(parser.lines)
    return [line for line in parser.lines if wrappers.issuperset(line.place.frames)]


def _find_article_wrappers(lines: list[Line]) -> set[int]:
    """Return the frames enclosing a titled article, if almost all page text is inside frames."""
    char_counts = Counter()
    for line in lines:
        char_counts[line.place.frames] += len(line.text) - line.linked
    title_frames = [line.place.frames for line in lines if line.place.block == "h1"]
    if () in title_frames or char_counts[()] > _MAX_UNWRAPPED_CHARS:
        return set()
    largest = max(title_frames, key=char_counts.get, default=())
    return set(largest) if char_counts[largest] >= _MIN_WRAPPED_CHARS else set()


class _LineParser:
    """Tracks the stack of open elements and buffers text into lines."""

    _NEAREST = 16

    def __init__(self):
        self.stack = [ElementContext()]
        self.open_names = Counter()
        self.lines, self.pieces, self.linked = [], [], 0
        self.links, self.has_own_words = 0, False
        self.place = ElementContext()

    def read(self, raw_text: str) -> None:
        if raw_text and not self.stack[-1].furniture:
            if self.stack[-1].frames != self.place.frames:
                self.end_line()
            self.place = self.stack[-1]
            self.pieces.append(_unescape_html(raw_text))
            self.linked += self.place.link * len(self.pieces[-1].strip())
            self.has_own_words |= not self.place.link and any(
                map(str.isalnum, self.pieces[-1])
            )

    def end_line(self) -> None:
        if text := " ".join("".join(self.pieces).split()):
            is_link_bar = self.links > 1 and not (
                self.has_own_words or text.endswith(_SENTENCE_ENDS)
            )
            self.lines.append(
                Line(text, min(self.linked, len(text)), self.place, is_link_bar)
            )
        self.pieces, self.linked = [], 0
        self.links, self.has_own_words = 0, False

    def open(self, name: str, attributes: str, number: int) -> None:
        if name in _BLOCK_TAGS:
            self.close("br" if name == "br" else "p")
        if name in _CLOSED_BY_SIBLING and self.stack[-1].name == name:
            self.close(name)
        if name in _VOID_TAGS or attributes.endswith("/") and name != "a":
            return
        parent = self.stack[-1]
        container = Container(name, attributes, number)
        starts_article = name in ("article", "main")
        inherited = ElementContext() if name == "main" else parent
        hidden, words = _parse_attributes(name, attributes)
        is_frame = name == "form" or not words.isdisjoint(_SIDEBAR_WORDS)
        context = ElementContext(
            name,
            name if name in _BLOCK_TAGS else parent.block,
            (
                (*parent.boxes[-self._NEAREST :], container)
                if name in _CONTAINER_TAGS
                else parent.boxes
            ),
            number if starts_article else parent.article,
            inherited.furniture
            or hidden
            or _is_boilerplate(name, words, parent.article > 0),
            (
                (*inherited.frames[-self._NEAREST :], number)
                if is_frame
                else inherited.frames
            ),
            parent.link or name == "a" and "href" in attributes.lower(),
        )
        self.links += context.link and not (parent.link or context.furniture)
        self.stack.append(context)
        self.open_names[name] += 1

    def close(self, name: str) -> None:
        if name in _BLOCK_TAGS:
            self.end_line()
        if self.open_names[name]:
            while (closed := self.stack.pop().name) != name:
                self.open_names[closed] -= 1
            self.open_names[name] -= 1


def _unescape_html(raw_text: str) -> str:
    try:
        return html.unescape(raw_text)
    except ValueError:
        # Character references with thousands of digits exceed Python's int conversion limit.
        return html.unescape(
            re.sub(r"&#[0-9]{100,};?", "\N{REPLACEMENT CHARACTER}", raw_text)
        )


def _parse_attributes(name: str, attributes: str) -> tuple[bool, set[str]]:
    """Return whether an element is hidden and, for blocks, the words in its class, id and role."""
    if not attributes or name in ("html", "body", "main"):
        return False, set()
    values = {
        key.lower(): value.strip("\"'") for key, value in _ATTRIBUTE.findall(attributes)
    }
    hidden = "hidden" in values or bool(
        _INVISIBLE.search(values.get("style", "").lower())
    )
    if name not in _BLOCK_TAGS:
        return hidden, set()
    labels = " ".join(values.get(key, "") for key in ("class", "id", "role")).split()
    word_sets = (
        words
        for words in map(_label_words, labels)
        if words.isdisjoint(_MODIFIER_WORDS)
    )
    return hidden or values.get("aria-hidden") == "true", set().union(*word_sets)


def _label_words(label: str) -> set[str]:
    """Split a label into lowercase words, including camel-case words both whole and split."""
    parts = _LABEL_PART.findall(label)
    return {
        word.lower()
        for part in parts
        for word in (part, *_CAMEL_CASE_BOUNDARY.split(part))
    }


def _is_boilerplate(name: str, words: set[str], in_article: bool) -> bool:
    is_page_header = not in_article and (name == "header" or "header" in words)
    return (
        is_page_header
        or name in _BOILERPLATE_TAGS
        or not words.isdisjoint(_BOILERPLATE_WORDS)
    )
