"""Extract the title, main text and link URLs from an HTML page.

Real pages have unclosed tags and markup inside scripts, which Spark's XML functions reject, so
this step runs in Python, on Arrow batches, with the standard library's lenient tokenizer.
"""

import re
from collections import Counter
from html import unescape
from html.parser import HTMLParser

from pyspark.sql import Column

from rookmill.functions.rowwise import map_rows

# Candidates for the main element, in priority order. The fallback is the whole page.
MAIN_ELEMENTS = ("article", "main", "body")
# When nested in the main element, these are excluded from text and link extraction.
BOILERPLATE_ELEMENTS = frozenset({"script", "style", "nav", "footer", "header"})
# HTML elements that have no end tag.
VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)

_PAGE_SCHEMA = "title string, content string, hrefs array<string>"


def parse_html(
    html: Column, text: bool = True, boilerplate_links: bool = False
) -> Column:
    """Parse HTML into a struct of ``title`` (null if absent), ``content`` and distinct ``hrefs``.

    All three are null for a null or unparseable page. If ``text`` is false, the content is left
    empty to save work. ``boilerplate_links`` also keeps links in boilerplate elements.
    """

    def parse_page(markup: str | None) -> tuple:
        if markup is None:
            return None, None, None
        try:
            page = _ParsedPage(markup)
        except (AssertionError, ValueError):
            return None, None, None
        return (
            page.title(),
            page.content() if text else "",
            page.hrefs(boilerplate_links),
        )

    return map_rows(parse_page, html, _PAGE_SCHEMA, once=True)


class _ParsedPage(HTMLParser):
    """A page parsed into a list of text fragments, with each tag replaced by a space.

    Each fragment and anchor records the start position of its nearest enclosing boilerplate
    element, which is later used to check whether that element is nested in the main element.
    """

    CDATA_CONTENT_ELEMENTS = ("script", "style")
    RCDATA_CONTENT_ELEMENTS = ()

    def __init__(self, markup: str):
        super().__init__()
        self._pieces: list[tuple[str, int]] = []
        self._anchors: list[tuple[str, int, int]] = []
        self._first_start: dict[str, int] = {}
        self._end_of: dict[int, int] = {}
        self._open: list[tuple[str, int, int]] = []
        self._open_count: Counter[str] = Counter()
        self._boilerplate_start = -1
        self._title_ends = len(re.findall(r"</title\s*>", markup, re.IGNORECASE))
        self.feed(markup)
        self.close()

    def title(self) -> str | None:
        span = self._span("title")
        return (
            "".join(self._pieces[position][0] for position in span[1:])
            if span
            else None
        )

    def content(self) -> str:
        main = self._main_span()
        fragments = self._pieces[main.start : main.stop]
        return " ".join(
            "".join(
                text
                for text, boilerplate_start in fragments
                if boilerplate_start < main.start
            ).split()
        )

    def hrefs(self, boilerplate_links: bool) -> list[str]:
        main = self._main_span()
        return sorted(
            {
                href
                for href, position, boilerplate_start in self._anchors
                if boilerplate_links
                or position not in main
                or boilerplate_start < main.start
            }
        )

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        position = len(self._pieces)
        self.handle_data(" ")
        if tag == "a" and (
            hrefs := [value or "" for name, value in attrs if name == "href"]
        ):
            self._anchors.append((hrefs[0], position, self._boilerplate_start))
        if tag == "title" and self._title_ends:
            # A title with a closing tag is plain text, even if it contains tag-like markup.
            self.set_cdata_mode(tag)
        if tag not in VOID_ELEMENTS:
            self._first_start.setdefault(tag, position)
            self._open.append((tag, position, self._boilerplate_start))
            self._open_count[tag] += 1
            if tag in BOILERPLATE_ELEMENTS:
                self._boilerplate_start = position

    def handle_endtag(self, tag: str) -> None:
        if tag == self.cdata_elem == "title":
            self._title_ends -= 1
            self.clear_cdata_mode()
        closed_tag = None
        while self._open_count[tag] and closed_tag != tag:
            closed_tag, start, self._boilerplate_start = self._open.pop()
            self._open_count[closed_tag] -= 1
            self._end_of[start] = len(self._pieces)
        self.handle_data(" ")

    def handle_data(self, data: str) -> None:
        text = unescape(data) if self.cdata_elem == "title" else data
        self._pieces.append((text, self._boilerplate_start))

    def handle_comment(self, data: str) -> None:
        self.handle_data(" ")

    def _span(self, tag: str) -> range | None:
        start = self._first_start.get(tag)
        return (
            None
            if start is None
            else range(start, self._end_of.get(start, len(self._pieces)))
        )

    def _main_span(self) -> range:
        return next(
            filter(None, map(self._span, MAIN_ELEMENTS)), range(len(self._pieces))
        )
