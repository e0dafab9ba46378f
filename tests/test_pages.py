"""Tests for URL normalization and HTML extraction. All pages, valid or malformed, are synthetic."""

import pytest
from pyspark.sql import functions as F

from rookmill.functions.urls import to_absolute_url, normalize_url
from rookmill.plans import extraction
from rookmill.sources.tables import small_table
from tests.support import assert_rows, make_fetch_row, collect_sorted_rows, table

BASE = "https://e.test/w/a"

# Examples from RFC 3986, section 5.4, with queries, fragments, parameters and trailing slashes removed.
RFC_BASE = "http://a/b/c/d;p?q"
RFC_EXAMPLES = {
    "g:h": "g:h",
    "//g": "http://g",
    **dict.fromkeys(
        ["g", "./g", "g/", "g?y#s", "g;x?y#s", "./g/.", "g?y/../x"], "http://a/b/c/g"
    ),
    **dict.fromkeys(["/g", "../../g", "../../../../g", "/./g", "/../g"], "http://a/g"),
    **dict.fromkeys(["", "?y", "#s"], "http://a/b/c/d"),
    **dict.fromkeys([";x", ".", "./"], "http://a/b/c"),
    **dict.fromkeys(["..", "../"], "http://a/b"),
    **dict.fromkeys(["../g", "./../g"], "http://a/b/g"),
    **dict.fromkeys(["../..", "../../"], "http://a"),
    **{name: f"http://a/b/c/{name}" for name in ("g.", ".g", "g..", "..g")},
    "g/./h": "http://a/b/c/g/h",
    "g/../h": "http://a/b/c/h",
    "g;x=1/./y": "http://a/b/c/g;x=1/y",
    "g;x=1/../y": "http://a/b/c/y",
}

PAGES = {
    "boilerplate counts only inside the main element": (
        """<html><head><title>T</title></head><body><nav><a href="/out">n</a></nav>
        <article><header><a href="/lost">h</a></header><p>One &amp;  two</p><script>x()</script>
        <a href="b?x=1">three</a><a href="#s"></a><a href="mailto:a@e.test"></a></article>""",
        ("T", "One & two three", ["https://e.test/out", BASE, "https://e.test/w/b"]),
    ),
    "an article wins over an earlier main": (
        "<main>m</main><ARTICLE>a<article>b</article>c</ARTICLE><article>d</article>",
        (BASE, "a b c", []),
    ),
    "boilerplate around the main element does no harm": (
        "<header><main>kept <A HREF=/x>link</A></main></header>",
        (BASE, "kept link", ["https://e.test/x"]),
    ),
    "an unclosed element ends with its parent": (
        "<body><div><article>in<div><nav>menu</div>side</div>out</body>",
        (BASE, "in side", []),
    ),
    "scripts and comments hold no tags": (
        "<body>a<script>'</body><a href=/s>'</script><!-- <a href=/c><main> -->b</body>",
        (BASE, "a b", []),
    ),
    "entities give text and never tags": (
        "<title> A &lt;b&gt; </title><body>x&nbsp;&#10;y &lt;nav&gt; 1 < 2 un<b>b</b>old",
        (" A <b> ", "x y <nav> 1 < 2 un b old", []),
    ),
    "attributes may hold brackets and look-alikes": (
        """<a title="1 > 0" data-href="/no" href='/yes?a=1&amp;b'></a><a name=top><a href>""",
        (BASE, "", [BASE, "https://e.test/yes"]),
    ),
    "a closed title is plain text": (
        "<title>Using <script> &amp; List<String></title><body>b<a href=/x></a></body>",
        ("Using <script> & List<String>", "b", ["https://e.test/x"]),
    ),
    "an empty title is null": (
        "<title></title><title>2</title><body></body>",
        (None, "", []),
    ),
    "without a body all is read": (
        "<title>T</title> bare\ttext",
        ("T", "T bare text", []),
    ),
    "an empty page": ("", (BASE, "", [])),
    "a long page is read to its end": (
        "<p>word</i>" * 30_000 + "<a href=/end>end",
        (BASE, "word " * 30_000 + "end", ["https://e.test/end"]),
    ),
}


def test_links_resolve_and_normalize(spark):
    expected = [(href, RFC_BASE, url) for href, url in RFC_EXAMPLES.items()] + [
        ("HTTP://Ex.TEST:80/a;x/b;p=1?q#f", BASE, "http://Ex.TEST:80/a;x/b"),
        ("http://e.test/a/../b//", BASE, "http://e.test/a/../b"),
        ("//c.test/x/../y", BASE, "https://c.test/y"),
        (" /a b/100%/ü\n", BASE, "https://e.test/a b/100%/ü"),
        ("a//b", BASE, "https://e.test/w/a//b"),
        ("x", "HTTPS://e.test?page=/2", "https://e.test/x"),
        ("x", "https://e.test/w/", "https://e.test/w/x"),
        ("MAILTO:Someone@e.test", BASE, "mailto:Someone@e.test"),
        ("http://[::1]/a[", BASE, "http://[::1]/a["),
        ("http://[e.test/a]", BASE, None),
        ("//e.test]", BASE, None),
        ("https://e.test;a", None, "https://e.test;a"),
        (None, BASE, None),
    ]
    links = small_table(
        spark, [row[:2] for row in expected], "href string, base string"
    )
    assert_rows(
        links.select("*", to_absolute_url(F.col("href"), F.col("base"))), expected
    )


def test_stored_urls_are_normalized_without_resolving(spark):
    expected = [
        ("Https://e.test/./a/?q", "https://e.test/./a"),
        ("A/../b;c", "A/../b"),
        ("/", ""),
    ]
    urls = small_table(spark, [row[:1] for row in expected], "url string")
    assert_rows(urls.select("url", normalize_url(F.col("url"))), expected)


@pytest.fixture(scope="module")
def parsed(spark, tmp_path_factory):
    rows = [
        (page_id, f"{BASE}#top", html)
        for page_id, (html, _) in enumerate(PAGES.values())
    ]
    output_dir = str(tmp_path_factory.mktemp("dump") / "out")
    accepted_df, _ = extraction.extract_dump(table(spark, "pages", rows), output_dir)
    return dict(zip(PAGES, sorted(accepted_df.collect()), strict=True))


@pytest.mark.parametrize("case", PAGES)
def test_extracts_title_text_and_links(parsed, case):
    assert parsed[case][1:] == (BASE, *PAGES[case][1])


def test_failed_fetches_are_rejected_and_logged(spark, tmp_path, caplog):
    valid_row = make_fetch_row(1, "a", text="fine")
    # Synthetic input: a numeric entity too long for the parser to convert.
    corrupt_html = "&#" + "9" * 5000 + ";"
    rows = [
        valid_row,
        valid_row,
        make_fetch_row(2, "b", status=400),
        make_fetch_row(3, "c", status=None),
        (*make_fetch_row(4, "d")[:4], None),
        (5, "http://[e.test", *valid_row[2:]),
        make_fetch_row(6, "f", text=corrupt_html),
    ]
    fetches = table(spark, "page_fetches", rows)
    accepted_df, rejected_df = extraction.extract_texts(fetches, str(tmp_path / "out"))
    assert collect_sorted_rows(accepted_df) == [(1, "https://e.test/a", "a", "fine")]
    reasons = ["http_error", "no_answer", "no_body", "bad_url", "unreadable_html"]
    assert collect_sorted_rows(rejected_df.drop("url")) == list(enumerate(reasons, 2))
    assert "set aside 1 pages (unreadable_html)" in caplog.text
