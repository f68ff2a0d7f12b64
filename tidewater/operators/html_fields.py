"""Field extraction from one stored HTML page (a per-row helper).

Runs inside Python workers via ``mapInPandas``; it only walks one page's tags
with the standard library's ``html.parser`` and returns plain values.

Rules:

* title: all text inside the first ``h1`` (entities decoded, not trimmed);
  ``None`` when the page has no ``h1``.
* text: each ``p`` element's text followed by a newline.  Text inside
  ``script`` and ``style`` never counts; an unclosed ``p`` ends at the next
  ``p`` or when an element that was open before it closes.
* img_count: number of ``img`` elements.
* categories: text of every ``a`` whose class list contains ``b``, in order.
* date: ``content`` of the first ``span`` with class ``time-date``; ``'NULL'``
  without such a span and ``None`` when it has no ``content``.
* comments_num: in the first ``li`` with class ``community-discusion``, the
  first word of its first ``span`` without its first character, as an
  integer; 0 without that ``li`` and ``None`` when it is not an integer.
* links: distinct ``href`` values of ``a`` elements with class ``art-link``,
  in order of first appearance.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = frozenset(("script", "style"))
_INTEGER = re.compile(r"[+-]?[0-9]+")
_INT32 = (-(2 ** 31), 2 ** 31 - 1)


def _classes(attrs: list[tuple[str, str | None]]) -> list[str]:
    for name, value in attrs:
        if name == "class" and value:
            return value.split()
    return []


def _attr(attrs: list[tuple[str, str | None]], wanted: str) -> tuple[bool, str | None]:
    for name, value in attrs:
        if name == wanted:
            return True, value
    return False, None


class _Capture:
    """Text collected while an element is open; ``depth`` is its stack position."""

    __slots__ = ("depth", "parts")

    def __init__(self, depth: int):
        self.depth = depth
        self.parts: list[str] = []

    def text(self) -> str:
        return "".join(self.parts)


class PageFieldParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.stack: list[str] = []
        self.raw_depth = 0
        self.title_cap: _Capture | None = None
        self.title: str | None = None
        self.para_cap: _Capture | None = None
        self.paragraphs: list[str] = []
        self.img_count = 0
        # Open category links with the place of each one's text, in order of appearance.
        self.cat_caps: list[tuple[int, _Capture]] = []
        self.categories: list[str] = []
        self.date: str | None = "NULL"
        self.date_seen = False
        self.li_depth: int | None = None
        self.li_done = False
        self.span_cap: _Capture | None = None
        self.comments: int | None = 0
        self.links: list[str] = []
        self._link_set: set[str] = set()

    # -- element bookkeeping -------------------------------------------------
    def _close_paragraph(self) -> None:
        if self.para_cap is not None:
            self.paragraphs.append(self.para_cap.text() + "\n")
            self.para_cap = None

    def _closing(self, depth: int) -> None:
        """Element at stack position ``depth`` (and all inside it) closes."""
        if self.para_cap is not None and self.para_cap.depth >= depth:
            self._close_paragraph()
        if self.title_cap is not None and self.title_cap.depth >= depth:
            self.title = self.title_cap.text()
            self.title_cap = None
        while self.cat_caps and self.cat_caps[-1][1].depth >= depth:
            place, cap = self.cat_caps.pop()
            self.categories[place] = cap.text()
        if self.span_cap is not None and self.span_cap.depth >= depth:
            self._finish_comments(self.span_cap.text())
        if self.li_depth is not None and self.li_depth >= depth:
            if not self.li_done:
                self.comments = None
                self.li_done = True
            self.li_depth = None
        del self.stack[depth:]

    def _finish_comments(self, span_text: str) -> None:
        self.span_cap = None
        self.li_done = True
        pieces = span_text.split()
        value = None
        if pieces:
            digits = pieces[0][1:]
            if _INTEGER.fullmatch(digits):
                number = int(digits)
                if _INT32[0] <= number <= _INT32[1]:
                    value = number
        self.comments = value

    # -- parser callbacks ----------------------------------------------------
    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in RAW_TEXT_TAGS:
            self.raw_depth += 1
        if tag == "p" and self.para_cap is not None:
            self._closing(self.para_cap.depth)
        if tag == "img":
            self.img_count += 1
        classes = _classes(attrs)
        if tag in VOID_TAGS:
            return
        self.stack.append(tag)
        depth = len(self.stack) - 1
        if tag == "p":
            self.para_cap = _Capture(depth)
        elif tag == "h1" and self.title is None and self.title_cap is None:
            self.title_cap = _Capture(depth)
        elif tag == "a":
            if "b" in classes:
                self.cat_caps.append((len(self.categories), _Capture(depth)))
                self.categories.append("")
            if "art-link" in classes:
                present, href = _attr(attrs, "href")
                if present and href is not None and href not in self._link_set:
                    self._link_set.add(href)
                    self.links.append(href)
        elif tag == "span":
            if "time-date" in classes and not self.date_seen:
                self.date_seen = True
                self.date = _attr(attrs, "content")[1]
            if self.li_depth is not None and not self.li_done and self.span_cap is None:
                self.span_cap = _Capture(depth)
        elif tag == "li" and "community-discusion" in classes and self.li_depth is None and not self.li_done:
            self.li_depth = depth

    def handle_endtag(self, tag: str) -> None:
        if tag in RAW_TEXT_TAGS and self.raw_depth > 0:
            self.raw_depth -= 1
        for depth in range(len(self.stack) - 1, -1, -1):
            if self.stack[depth] == tag:
                self._closing(depth)
                return

    def handle_data(self, data: str) -> None:
        if self.raw_depth > 0:
            return
        for cap in (self.title_cap, self.para_cap, self.span_cap, *[cap for _, cap in self.cat_caps]):
            if cap is not None:
                cap.parts.append(data)

    def finish(self) -> dict:
        self.close()
        self._closing(0)
        if self.title_cap is not None:
            self.title = self.title_cap.text()
        return {
            "title": self.title,
            "text": "".join(self.paragraphs),
            "img_count": self.img_count,
            "categories": list(self.categories),
            "date": self.date,
            "comments_num": self.comments,
            "links": list(self.links),
        }


def extract_fields(html: str | None) -> dict:
    """Parse one page; a NULL page yields no title, so it is never a valid article."""
    parser = PageFieldParser()
    if html:
        parser.feed(html)
    return parser.finish()
