"""Crawler tests using synthetic sites and HTTP responses; no connection is opened."""

import io
import re
import urllib.error
import urllib.request
from contextlib import nullcontext
from email.message import Message
from itertools import pairwise
from urllib.request import Request
from urllib.response import addinfourl

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rookmill.functions.charsets import decode_body
from rookmill.operators import joins, ordering, partitioning
from rookmill.plans import crawling, fetching, indexing
from rookmill.sources import scratch
from rookmill.sources.corpus import open_corpus
from rookmill.sources.http import http_get
from tests.support import (
    assert_rows,
    make_fetch_row,
    get_physical_plan,
    collect_sorted_rows,
    saved_tables,
    stopping_before_commit,
    table,
)

SITE = [
    make_fetch_row(1, "a", "d", status=503),
    make_fetch_row(2, "a?again", "c", "b", "gone", "a"),
    make_fetch_row(3, "a", "never"),
    make_fetch_row(4, "b", "a", "c"),
    make_fetch_row(4, "b", "a", "c"),
    make_fetch_row(5, "c/", "d"),
    make_fetch_row(6, "d", "b"),
]


def url_path():
    return F.substring_index("url", "/", -1)


@pytest.fixture
def starts(spark):
    raw_urls = ["https://e.test/a", "HTTPS://e.test/a/#top", "http://[broken"]
    return table(spark, "start_urls", [(url,) for url in raw_urls])


@pytest.fixture
def site(spark):
    return crawling.StoredPageSource(table(spark, "page_fetches", SITE), selective=True)


def test_crawl_resumes_after_interruption_and_exhausted_budget(
    spark, tmp_path, starts, site
):
    requested = []

    def recording_find(frontier, find=site.find):
        requested.extend(
            path for (path,) in collect_sorted_rows(frontier.select(url_path()))
        )
        return find(frontier)

    site.find = recording_find

    def crawl(**limits):
        return crawling.crawl(
            crawling.open_journal(spark, str(tmp_path)), starts, site, **limits
        )

    with stopping_before_commit(4):
        crawl(budget=10)
    assert requested == ["a"]
    assert collect_sorted_rows(crawl(budget=2).select(url_path())) == [("a",), ("b",)]
    visits = crawling.get_visit_order(crawl(max_depth=None)).withColumn(
        "url", url_path()
    )
    assert requested == ["a", "b", "c", "gone", "d"]
    depths = [0, 1, 1, 1, 2]
    assert_rows(
        visits,
        zip(requested, depths, range(1, 6), (path != "gone" for path in requested)),
    )


def test_interrupted_crawl_without_budget_loses_at_most_one_level(
    spark, tmp_path, starts, site
):
    journal = crawling.open_journal(spark, str(tmp_path))
    with stopping_before_commit(2):
        crawling.crawl(journal, starts, site)
    assert collect_sorted_rows(journal.read("visited").select(url_path())) == [("a",)]
    visited = crawling.crawl(journal, starts, site).select(url_path(), "depth")
    assert collect_sorted_rows(visited) == [
        ("a", 0),
        ("b", 1),
        ("c", 1),
        ("d", 2),
        ("gone", 1),
    ]


def test_crawl_level_does_not_broadcast_stored_tables(spark, starts):
    source = crawling.StoredPageSource(
        table(spark, "page_fetches", SITE), selective=False
    )
    page_links = source.links(source.find(crawling.normalize_start_urls(starts)))
    assert [(page.fetch_id, len(page.links)) for page in page_links.collect()] == [
        (2, 4)
    ]
    assert "Broadcast" not in get_physical_plan(page_links)


@pytest.mark.parametrize("width, broadcast_joins", [(10, ["LeftSemi"]), (50_000, [])])
def test_iterative_join_broadcasts_only_keys_of_small_frontier(
    spark, width, broadcast_joins
):
    stored = scratch.save(
        spark.range(50_000).selectExpr("md5(string(id)) AS url", "id"), "stored"
    )
    frontier = spark.range(-1, width).selectExpr("md5(string(id)) AS url")
    counts = joins.iterative_join(frontier, stored, "url", "left").selectExpr(
        "count(*)", "count(id)"
    )
    assert collect_sorted_rows(counts) == [(width + 1, width)]
    assert (
        re.findall(r"BroadcastHashJoin .*\], (\w+),", get_physical_plan(counts))
        == broadcast_joins
    )


def test_large_crawl_strategy_visits_same_urls(spark, starts, site, monkeypatch):
    expected = collect_sorted_rows(
        crawling.crawl(crawling.open_journal(spark), starts, site, max_depth=None)
    )
    monkeypatch.setattr(partitioning, "SMALL_BELOW_BYTES", 0)
    monkeypatch.setattr(joins, "MAX_STEP_KEY_BYTES", 0)
    visited = crawling.crawl(crawling.open_journal(spark), starts, site, max_depth=None)
    assert len(expected) == 5 and collect_sorted_rows(visited) == expected


def test_recrawl_preserves_ids_and_can_add_forward_links(spark, tmp_path, starts, site):
    corpus = open_corpus(spark, str(tmp_path / "corpus"))
    options = {"max_depth": 1, "journal_path": str(tmp_path / "journal")}
    crawling.crawl_into_corpus(corpus, starts, site, **options)
    assert collect_sorted_rows(corpus.read("links")) == [(1, 1), (2, 1)]
    crawling.crawl_into_corpus(corpus, starts, site, backward_only=False, **options)
    assert_rows(corpus.read("documents").select("id", url_path()), enumerate("abc", 1))
    assert collect_sorted_rows(corpus.read("links")) == [
        (1, 1),
        (1, 2),
        (1, 3),
        (2, 1),
        (2, 3),
    ]
    assert collect_sorted_rows(corpus.read("failed_pages")) == [
        ("https://e.test/gone", "no_page")
    ]


def test_id_assignment_does_not_materialize_page_text(
    spark, tmp_path, starts, site, monkeypatch
):
    monkeypatch.setattr(ordering, "ROWS_PER_RANGE", 0)
    with saved_tables() as saved:
        crawling.crawl_into_corpus(
            open_corpus(spark, str(tmp_path)), starts, site, max_depth=0
        )
    assert saved["ranges"]
    assert not any(
        "content" in df.columns for tables in saved.values() for df in tables
    )


def test_page_text_is_written_once(spark, tmp_path, starts, site):
    corpus = open_corpus(spark, str(tmp_path / "corpus"))
    crawling.crawl_into_corpus(
        corpus, starts, site, journal_path=str(tmp_path / "journal")
    )
    indexing.build_index(corpus)
    files = tmp_path.rglob("*.parquet")
    assert (
        len({file.parent for file in files if "content" in pq.read_schema(file).names})
        == 1
    )


def test_ids_stay_contiguous_after_unreadable_page(
    spark, tmp_path, starts, monkeypatch
):
    monkeypatch.setattr(partitioning, "SMALL_BELOW_BYTES", 0)
    monkeypatch.setattr(ordering, "ROWS_PER_RANGE", 0)
    # Synthetic character reference that exceeds Python's digit limit for int conversion.
    malformed_row = (*make_fetch_row(0, "b")[:4], f"<body>&#{'9' * 5000};</body>")
    corpus = open_corpus(spark, str(tmp_path))
    source = crawling.StoredPageSource(
        table(spark, "page_fetches", [malformed_row, *SITE])
    )
    crawling.crawl_into_corpus(corpus, starts, source, backward_only=False)
    assert_rows(corpus.read("documents").select("id", url_path()), enumerate("acd", 1))
    assert collect_sorted_rows(corpus.read("links")) == [(1, 1), (1, 2), (2, 3)]
    assert ("https://e.test/b", "unreadable_html") in collect_sorted_rows(
        corpus.read("failed_pages")
    )


def test_fetch_rate_limits_and_retries_only_urls_without_response(spark, tmp_path):
    def fake_get(url, user_agent, timeout):
        return (None, None) if "down" in url else (200, f"{user_agent} {timeout}")

    urls = [f"https://big.test/{n}" for n in range(5)] + ["https://down.test"] * 2
    urls_df = table(spark, "start_urls", [(url,) for url in urls])
    store = fetching.open_fetch_log(spark, str(tmp_path))
    policy = fetching.FetchPolicy(
        "tester", timeout=3, delay=0.1, urls_per_host_and_wave=3, get=fake_get
    )
    responses = fetching.fetch_urls(store, urls_df, policy)
    expected = [(url, 200, "tester 3") for url in urls[:5]] + [(urls[5], None, None)]
    assert_rows(
        responses.drop("fetched_at"),
        [(n, *row, None) for n, row in enumerate(expected, 1)],
    )
    times = sorted(
        row.fetched_at for row in responses.filter("http_status = 200").collect()
    )
    assert all(
        (later - earlier).total_seconds() >= 0.1 for earlier, later in pairwise(times)
    )
    recovered_policy = fetching.FetchPolicy(delay=0, get=lambda *_: (200, "back"))
    *unchanged, retried = collect_sorted_rows(
        fetching.fetch_urls(store, urls_df, recovered_policy)
    )
    assert unchanged == collect_sorted_rows(responses)[:5] and retried[3:5] == (
        200,
        "back",
    )


def test_host_cookies_persist_across_batches_and_calls(spark, tmp_path, monkeypatch):
    def make_counting_session(cookies):
        def fake_get(url, user_agent, timeout):
            visit_count = 1 + sum(int(cookie.value) for cookie in cookies)
            headers = Message()
            headers["Set-Cookie"] = f"visit={visit_count}"
            cookies.extract_cookies(
                addinfourl(io.BytesIO(), headers, url), Request(url)
            )
            return 200, str(visit_count)

        return nullcontext(fake_get)

    monkeypatch.setattr(fetching, "http_session", make_counting_session)
    store = fetching.open_fetch_log(spark, str(tmp_path))
    policy = fetching.FetchPolicy(delay=0, urls_per_host_and_wave=1)
    urls = [
        "https://a.test/1",
        "https://a.test/2",
        "https://b.test/1",
        "https://a.test/3",
    ]
    for requested in (urls[:3], urls):
        responses = fetching.fetch_urls(
            store, table(spark, "start_urls", zip(requested)), policy
        )
    assert_rows(responses.select("url", "html"), [(url, url[-1]) for url in urls])


def test_crawl_reads_from_live_page_source(spark, tmp_path, starts):
    def fake_get(url, user_agent, timeout):
        return (
            (200, "<a href=b>", "https://e.test/moved/")
            if url.endswith("/a")
            else (404, None)
        )

    store = fetching.open_fetch_log(spark, str(tmp_path))
    source = fetching.LivePageSource(store, fetching.FetchPolicy(delay=0, get=fake_get))
    visited = crawling.crawl(crawling.open_journal(spark), starts, source)
    assert_rows(
        visited.select(url_path(), "reject_reason"), [("a", None), ("b", "http_error")]
    )
    assert visited.filter("depth = 1").first().url == "https://e.test/moved/b"


def test_unfetchable_urls_are_stored_with_null_response(spark, tmp_path):
    urls = [("mailto:a@e.test",), ("https://e.test:port/",)]
    store = fetching.open_fetch_log(spark, str(tmp_path))
    responses = fetching.fetch_urls(store, table(spark, "start_urls", urls))
    assert_rows(
        responses.select("url", "http_status", "html"),
        [(*url, None, None) for url in urls],
    )


def test_http_get_handles_success_errors_and_timeouts(monkeypatch):
    def fake_urlopen(request, timeout):
        if "missing" in request.full_url:
            raise urllib.error.HTTPError(request.full_url, 404, "", Message(), None)
        if "slow" in request.full_url:
            raise TimeoutError
        text = f"é {request.full_url} {request.get_header('User-agent')} {timeout}"
        response = io.BytesIO(text.encode("latin-1"))
        response.status, response.headers = 200, Message()
        response.url = request.full_url.replace("old", "new")
        response.headers["Content-Type"] = "text/html; charset=latin-1"
        return response

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    page = "é https://xn--tda.test/a%20%C3%BC%20 bot 2"
    assert http_get("https://ü.test/a ü%20", "bot", 2) == (200, page, None)
    assert http_get("https://e.test/old", "bot", 2).final_url == "https://e.test/new"
    assert http_get("https://e.test/past-its-deadline", "bot", -1) == (None, None, None)
    assert http_get("https://e.test/missing", "bot", 2) == (404, None, None)
    for url in ("https://e.test/slow", "file:///notes.txt", "http://[broken"):
        assert http_get(url, "bot", 2) == (None, None, None)


@pytest.mark.parametrize(
    "body, encoding, end",
    [
        (b'<META CharSet="Windows-1251">\xe4\xe0', "windows-1251", "да"),
        (
            b"<meta content='text/html; charset=koi8-r' http-equiv=content-type>\xc4",
            "koi8-r",
            "д",
        ),
        (b"<!-- <meta charset=koi8-r> --><meta charset=unknown>\xc3\xa9", "utf-8", "é"),
        (b'<meta name=x content="charset=koi8-r">\xe9\x81', "windows-1252", "é\ufffd"),
        ("\ufeff<meta charset=utf-8>ж".encode("utf-16le"), "utf-16le", "8>ж"),
        (b"", "utf-8", ""),
    ],
)
def test_decode_body_uses_declared_encoding(body, encoding, end):
    detected, text = decode_body(body)
    assert detected == encoding and text.endswith(end) and not text.startswith("\ufeff")
