"""Parse an HTML page into text blocks, each with the tag path of its enclosing block elements."""

from __future__ import annotations

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

_SUBHEADINGS = HEADINGS - {"h1"}
_LINE_TAGS = HEADINGS | {"p", "li", "td"}
_BLOCK_TAGS = HEADINGS | frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form header hgroup hr html legend li main menu nav ol p pre section "
    "summary table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Inline elements whose content is not part of the page text.
_IGNORED_TAGS = frozenset(
    "audio button canvas object select svg template video".split()
)
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
_MARKUP = re.compile(
    r"""
    <!--.*?(?:-->|\Z)
    | <(?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s/>]) .*? (?:</(?P=raw)\s*>|\Z)
    | <(?P<end>/?) (?P<tag>[a-z][^\s/>]*+) (?P<attributes>(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+) >?
    | <[!?/][^>]*+>?
    """,
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_NAMING_ATTRIBUTES = ("class", "id", "role", "aria-label")
# CSS classes that identify inline ads.
_ADVERT_CLASSES = frozenset("ad adsbygoogle advert advertisement".split())
# Headings of trailing sections that are not part of the article, such as comments.
_APPENDIX_TITLE = re.compile(
    r"(?:\d+ )?(?:reader |user )?(?:comments?|replies|responses)(?: \(\d+\))?"
    r"|leave a (?:comment|reply)|related (?:articles|posts|stories)",
    re.IGNORECASE,
)


class Path(NamedTuple):
    """A tag path extending the path with id ``parent``. ``names`` holds class, id, role and label.

    Siblings with the same tag and names share a path, except for ``<article>`` elements, which
    each get a unique ``serial`` number.
    """

    parent: int
    tag: str
    names: str
    serial: int = 0


class Block(NamedTuple):
    """Text between block boundaries. ``linked`` is the number of characters inside links."""

    path: int
    text: str
    linked: int


class _Appendix(NamedTuple):
    """A trailing section to skip, such as comments or related posts.

    It ends when fewer than ``depth`` elements are open, or at the next block on path ``heading``.
    """

    depth: int
    heading: int


class Page:
    """A parsed page, with ``blocks`` in document order and distinct ``paths``, parents first.

    Hidden elements and sections under a heading like "3 comments" are skipped. Malformed markup is
    tolerated: unmatched end tags are ignored, and unclosed elements are closed with their parent.
    """

    def __init__(self, html: str):
        self.blocks: list[Block] = []
        self._numbers = {Path(0, "", ""): 0}
        self._open: list[tuple[str, int]] = [("", 0)]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._linked, self._in_link = 0, False
        self._unread_from: int | None = None
        self._appendix: _Appendix | None = None

        position = 0
        for match in _MARKUP.finditer(html):
            self._read(html[position : match.start()])
            position = match.end()
            if match["end"]:
                self._end(match["tag"].lower())
            elif match["tag"]:
                self._start(match["tag"].lower(), match["attributes"])
        self._read(html[position:])
        self._finish_block()
        self.paths = list(self._numbers)

    def _read(self, text: str) -> None:
        if text and self._unread_from is None:
            self._pieces.append(unescape(text))
            self._linked += len(self._pieces[-1].strip()) if self._in_link else 0

    def _start(self, tag: str, raw_attrs: str) -> None:
        # Treat custom elements (hyphenated names) as blocks unless the parent is in _LINE_TAGS.
        is_block = tag in _BLOCK_TAGS or (
            "-" in tag and self._open[-1][0] not in _LINE_TAGS
        )
        if is_block:
            self._finish_block()
            while self._open[-1][0] == "p" or self._open[-1][
                0
            ] in _IMPLIED_END_TAGS.get(tag, ()):
                self._end(self._open[-1][0])
        if tag in _VOID_TAGS or (tag in _IGNORED_TAGS and raw_attrs.endswith("/")):
            self._read(" " if tag == "br" else "")
            return
        attrs = {
            name.lower(): value.strip("\"'")
            for name, value in _ATTRIBUTE.findall(raw_attrs)
        }
        if tag == "a":
            self._in_link = "href" in attrs
        if self._unread_from is None and _is_ignored(tag, attrs):
            self._unread_from = len(self._open)
        if is_block or self._unread_from is not None:
            path_id = self._open[-1][1]
            if is_block:
                names = " ".join(filter(None, map(attrs.get, _NAMING_ATTRIBUTES)))
                path = Path(
                    path_id, tag, names, len(self._numbers) if tag == "article" else 0
                )
                path_id = self._numbers.setdefault(path, len(self._numbers))
            self._open.append((tag, path_id))
            self._open_tags[tag] += 1

    def _end(self, tag: str) -> None:
        if tag in ("a", "p", "li"):
            self._in_link = False
        if tag in _BLOCK_TAGS or (self._open_tags[tag] and self._unread_from is None):
            self._finish_block()
        remaining = self._open_tags[tag] - 1
        while 0 <= remaining < self._open_tags[tag]:
            self._open_tags[self._open.pop()[0]] -= 1
        if self._unread_from is not None and len(self._open) <= self._unread_from:
            self._unread_from = None
        if self._appendix and len(self._open) < self._appendix.depth:
            self._appendix = None

    def _finish_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            tag, path_id = self._open[-1]
            if self._appendix and path_id == self._appendix.heading:
                self._appendix = None
            if (
                not self._appendix
                and tag in _SUBHEADINGS
                and _APPENDIX_TITLE.fullmatch(text)
            ):
                self._appendix = _Appendix(len(self._open) - 1, path_id)
            if not self._appendix:
                self.blocks.append(Block(path_id, text, min(self._linked, len(text))))
        self._pieces, self._linked = [], 0


def _is_ignored(tag: str, attrs: dict[str, str]) -> bool:
    is_hidden = "hidden" in attrs or _HIDDEN_STYLE.search(attrs.get("style", ""))
    is_ad = not _ADVERT_CLASSES.isdisjoint(attrs.get("class", "").split())
    return bool(tag in _IGNORED_TAGS or is_hidden or (is_ad and tag not in _BLOCK_TAGS))
