"""Reference HTML parsing, URL canonicalization and crawling using the standard library."""

from html.parser import HTMLParser
from typing import NamedTuple
from urllib.parse import urljoin, urlsplit
from xml.etree.ElementTree import Element, SubElement

from rookmill.functions.html import BOILERPLATE_ELEMENTS, VOID_ELEMENTS


class Page(NamedTuple):
    url: str
    title: str | None
    content: str
    links: list[str]
    hrefs: set[str]


def canonicalize_url(url: str, base_url: str | None = None) -> str | None:
    try:
        is_relative = base_url is not None and not urlsplit(url).scheme
        scheme, host, path, *_ = urlsplit(
            urljoin(base_url, url) if is_relative else url
        )
    except ValueError:
        return None
    *segments, last_segment = path.split("/")
    origin = (f"{scheme}:" if scheme else "") + (f"//{host}" if host else "")
    return (origin + "/".join([*segments, last_segment.split(";")[0]])).rstrip("/")


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.path = [Element("#page")]

    def handle_starttag(self, tag, attrs):
        element = SubElement(
            self.path[-1], tag, {name: value or "" for name, value in attrs[::-1]}
        )
        if tag not in VOID_ELEMENTS:
            self.path.append(element)

    def handle_endtag(self, tag):
        depths = [
            depth for depth, element in enumerate(self.path) if element.tag == tag
        ]
        if depths:
            del self.path[depths[-1] :]
        self.handle_data(" ")

    def handle_data(self, data):
        SubElement(self.path[-1], "#text").text = data

    def handle_comment(self, data):
        self.handle_data(" ")


def parse(url: str, html: str) -> Page:
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    root = builder.path[0]

    def extract_hrefs() -> set[str]:
        return {anchor.get("href") for anchor in root.iter("a")} - {None}

    titles = ["".join(title.itertext()) or None for title in root.iter("title")]
    all_hrefs = extract_hrefs()
    main = [*root.iter("article"), *root.iter("main"), *root.iter("body"), root][0]
    for element in list(main.iter()):
        if element.tag in BOILERPLATE_ELEMENTS:
            element.clear()
    text = "".join(element.text or " " for element in main.iter())
    targets = {canonicalize_url(href, url) or "" for href in extract_hrefs()}
    links = sorted(target for target in targets if target.startswith("http"))
    title = titles[0] if titles else canonicalize_url(url)
    return Page(canonicalize_url(url), title, " ".join(text.split()), links, all_hrefs)


def get_successful_fetches(fetches: list[dict]) -> dict[int, tuple[str, Page]]:
    """Return the requested URL and parsed page of each successful fetch, ordered by fetch id."""
    return {
        fetch["fetch_id"]: (fetch["url"], parse(fetch["url"], fetch["html"]))
        for fetch in sorted(fetches, key=lambda fetch: fetch["fetch_id"])
        if (fetch["http_status"] or 400) < 400 and fetch["html"] is not None
    }


def get_earliest_pages(fetches: list[dict]) -> dict[str, tuple[int, Page]]:
    """Return the id and page of each URL's earliest successful fetch, ordered by fetch id."""
    pages = {}
    for fetch_id, (_, page) in get_successful_fetches(fetches).items():
        if page.url is not None:
            pages.setdefault(page.url, (fetch_id, page))
    return pages


def reach(pages: dict[str, tuple[int, Page]], seed_urls: list[str]) -> list[tuple]:
    """Return ``(url, depth, has_page, found_on)`` for each reachable URL in breadth-first order."""
    frontier = dict.fromkeys({canonicalize_url(url) for url in seed_urls} - {None})
    visits, seen, depth = [], set(frontier), 0
    while frontier:
        next_frontier = {}
        for url in sorted(frontier):
            visits.append((url, depth, url in pages, frontier[url]))
            for link in set(pages[url][1].links if url in pages else []) - seen:
                next_frontier[link] = url
                seen.add(link)
        frontier, depth = next_frontier, depth + 1
    return visits


def crawl_corpus(
    fetches: list[dict], seed_urls: list[str]
) -> tuple[list[dict], set[tuple]]:
    """Crawl to depth 2 and return the documents and backward links (target id <= source id)."""
    pages = get_earliest_pages(fetches)
    visits = reach(pages, seed_urls)
    crawled = [
        (url, depth) for url, depth, has_page, _ in visits if has_page and depth <= 2
    ]
    ids = {url: doc_id for doc_id, (url, _) in enumerate(crawled, 1)}
    documents = [
        {"id": ids[url], "depth": depth, **pages[url][1]._asdict()}
        for url, depth in crawled
    ]
    links = {
        (ids[url], ids[link])
        for url in ids
        for link in pages[url][1].links
        if link in ids
    }
    return documents, {(source, target) for source, target in links if target <= source}


def merge_corpus(
    fetches: list[dict], documents: list[dict]
) -> tuple[list[dict], set[tuple]]:
    """Return the new documents from ``fetches`` and the links of all fetched pages."""
    pages = get_earliest_pages(fetches)
    ids = {document["url"]: document["id"] for document in documents}
    new_pages = [
        (fetch_id, page) for url, (fetch_id, page) in pages.items() if url not in ids
    ]
    new_docs = [
        {"id": doc_id, "fetch_id": fetch_id, **page._asdict()}
        for doc_id, (fetch_id, page) in enumerate(
            new_pages, max(ids.values(), default=0) + 1
        )
    ]
    ids |= {document["url"]: document["id"] for document in new_docs}
    links = {
        (ids[url], ids[link])
        for url in pages
        for link in pages[url][1].links
        if link in ids
    }
    return new_docs, links


def get_recrawl_changes(
    fetches: list[dict], documents: list[dict]
) -> dict[int, Page | None]:
    """Map each document id changed by a recrawl to its new page, or to None if it is deleted."""
    ids = {d["url"]: d["id"] for d in documents}
    pages = get_successful_fetches(fetches)
    changes = {}
    for fetch in sorted(fetches, key=lambda fetch: fetch["fetch_id"]):
        doc_id = ids.get(canonicalize_url(fetch["url"]))
        is_deleted = fetch["http_status"] in (404, 410)
        if doc_id is not None and (is_deleted or fetch["fetch_id"] in pages):
            changes[doc_id] = None if is_deleted else pages[fetch["fetch_id"]][1]
    return changes
