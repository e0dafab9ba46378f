"""Extract titles, text and links from fetched HTML.

A fetch is successful if it has a status below 400 and a body. The page for a normalized URL is its
successful fetch with the lowest ``fetch_id``. Invalid rows get a ``reject_reason``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rookmill.functions.arrays import prepare_for_explode
from rookmill.functions.charsets import decode_page
from rookmill.functions.html import parse_html
from rookmill.functions.urls import to_absolute_url, normalize_url
from rookmill.operators.ordering import top_k
from rookmill.operators.partitioning import spread

SUCCESSFUL_FETCH_CONDITION = "http_status < 400 AND html IS NOT NULL"
UNREADABLE_HTML = "unreadable_html"


def decode_bodies(raw_pages: DataFrame) -> DataFrame:
    """Replace the binary ``body`` with its declared ``encoding`` and its ``decoded_html``."""
    decoded = raw_pages.withColumn("body", decode_page("body"))
    return decoded.select("*", "body.*").drop("body")


def validate_fetches(fetches: DataFrame) -> DataFrame:
    """Normalize ``url``, keep the original as ``base_url`` and add ``reject_reason``."""
    failure = """CASE WHEN http_status IS NULL THEN 'no_answer'
                      WHEN http_status >= 400 THEN 'http_error' END"""
    return _validate_rows(fetches, F.expr(failure))


def validate_dump(pages: DataFrame) -> DataFrame:
    """Validate ``(url, html)`` rows that have no fetch metadata; see ``validate_fetches``."""
    return _validate_rows(
        pages, F.when(~F.col("base_url").rlike(r"\Ahttps?://"), "bad_url")
    )


def get_earliest_page_per_url(validated_df: DataFrame) -> DataFrame:
    """Deduplicate validated or parsed fetches, keeping the earliest valid one for each URL."""
    accepted_df = validated_df.filter("reject_reason IS NULL")
    return top_k(accepted_df, "url", ["fetch_id"], 1, "_place").drop("_place")


def parse(validated_df: DataFrame, text: bool = True) -> DataFrame:
    """Replace ``html`` with ``title``, ``content`` and the sorted, distinct HTTP(S) ``links``.

    The title defaults to the URL if there is no title element. If ``text`` is false, the content
    is left empty.
    """
    return parse_without_repartition(spread(validated_df), text)


def parse_without_repartition(validated_df: DataFrame, text: bool = True) -> DataFrame:
    """Parse rows that are already partitioned across the cores; see ``parse``."""
    valid_html = F.when(F.isnull("reject_reason"), F.col("html"))
    parsed_df = validated_df.withColumn("_page", parse_html(valid_html, text))
    parse_error = F.when(F.isnull("_page.hrefs"), UNREADABLE_HTML)
    return parsed_df.withColumns(
        {
            "title": F.expr("if(_page.title IS NULL, url, nullif(_page.title, ''))"),
            "content": F.col("_page.content"),
            "links": _resolve_http_links(F.col("_page.hrefs"), F.col("base_url")),
            "reject_reason": F.coalesce("reject_reason", parse_error),
        }
    ).drop("html", "_page")


def get_rejected_urls(validated_df: DataFrame) -> DataFrame:
    """Return ``(url, reject_reason)`` for rejected rows, using the originally requested URL."""
    rejected_df = validated_df.filter("reject_reason IS NOT NULL")
    return rejected_df.selectExpr("base_url AS url", "reject_reason")


def extract_hrefs(fetches: DataFrame) -> DataFrame:
    """Return each successful fetch's distinct hrefs and normalized URLs, including boilerplate."""
    hrefs_df = _extract_hrefs_per_fetch(fetches, boilerplate_links=True).select(
        "fetch_id", "url", F.explode("hrefs").alias("href")
    )
    normalized = to_absolute_url(F.col("href"), F.col("url"))
    return hrefs_df.select("fetch_id", "href", normalized.alias("normalized"))


def extract_outgoing_links(fetches: DataFrame) -> DataFrame:
    """Return ``(fetch_id, link)`` for the distinct HTTP(S) links of each successful fetch."""
    links = _resolve_http_links(F.col("hrefs"), F.col("url"))
    return _extract_hrefs_per_fetch(fetches).select(
        "fetch_id", F.explode(links).alias("link")
    )


def extract_link_pairs(pages: DataFrame) -> DataFrame:
    """Return ``(source_url, target_url)`` for each link in the parsed pages."""
    target = F.explode(prepare_for_explode("links")).alias("target_url")
    return pages.select(F.col("url").alias("source_url"), target)


def find_dead_links(fetches: DataFrame) -> DataFrame:
    """Return linked URLs with no page, with their inbound link count, attempts and last status."""
    validated_df = validate_fetches(fetches)
    inbound_counts = (
        extract_link_pairs(parse(get_earliest_page_per_url(validated_df), text=False))
        .groupBy(F.col("target_url").alias("url"))
        .agg(F.count("*").alias("linking_pages"))
    )
    attempts = (
        validated_df.selectExpr(
            "url", "fetch_id", "http_status", "reject_reason IS NULL AS is_good"
        )
        .distinct()
        .groupBy("url")
        .agg(
            F.count("*").alias("attempts"),
            F.max_by("http_status", "fetch_id").alias("last_status"),
            F.bool_or("is_good").alias("has_page"),
        )
    )
    return (
        inbound_counts.join(attempts, "url", "left")
        .filter("has_page IS NOT TRUE")
        .selectExpr(
            "url", "linking_pages", "coalesce(attempts, 0) AS attempts", "last_status"
        )
    )


def _validate_rows(df: DataFrame, failure: Column) -> DataFrame:
    normalized = df.withColumns(
        {"base_url": F.col("url"), "url": normalize_url(F.col("url"))}
    )
    fallback = F.expr(
        "CASE WHEN html IS NULL THEN 'no_body' WHEN url IS NULL THEN 'bad_url' END"
    )
    return normalized.withColumn("reject_reason", F.coalesce(failure, fallback))


def _extract_hrefs_per_fetch(
    fetches: DataFrame, boilerplate_links: bool = False
) -> DataFrame:
    """Extract hrefs per successful fetch, deduplicating after parsing to avoid shuffling HTML."""
    page = parse_html(F.col("html"), text=False, boilerplate_links=boilerplate_links)
    parsed_df = spread(fetches.filter(SUCCESSFUL_FETCH_CONDITION)).select(
        "fetch_id", "url", page["hrefs"].alias("hrefs")
    )
    return parsed_df.dropDuplicates(["fetch_id"])


def _resolve_http_links(hrefs: Column, base_url: Column) -> Column:
    targets = F.transform(hrefs, lambda href: to_absolute_url(href, base_url))
    return F.sort_array(
        F.array_distinct(F.filter(targets, lambda url: url.startswith("http")))
    )
