"""Document table operations: new rows, link resolution, rank updates, lookups and statistics."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rookmill.operators.joins import anti_join, lookup
from rookmill.operators.ordering import with_row_number
from rookmill.operators.pages import extract_link_pairs
from rookmill.operators.partitioning import estimate_size_bytes

# The PageRank of a document that has never been ranked.
DEFAULT_PAGERANK = 1.0

# Document counts above which a corpus is considered usable and crawled, respectively.
USABLE_THRESHOLD = 5
CRAWLED_THRESHOLD = 10


def build_new_documents(
    documents: DataFrame, pages: DataFrame, order: Sequence[str]
) -> DataFrame:
    """Build document rows for the ``pages`` whose URL is not yet in ``documents``.

    Only the URL and the ``order`` columns go through the sort. ``pages`` must be unique by URL and
    is read more than once, so materialize it first.
    """
    new_ids = assign_new_document_ids(
        documents, pages.select(*dict.fromkeys(["url", *order])), order
    )
    return pages.drop("links").join(
        new_ids.select("url", "id", "pagerank", "indexed"), "url"
    )


def assign_new_document_ids(
    documents: DataFrame,
    urls: DataFrame,
    order: Sequence[str],
    max_rows: float = math.inf,
) -> DataFrame:
    """Assign ids to the rows of ``urls`` whose URL is not yet in ``documents``.

    ``urls`` should have few columns, and ``max_rows`` is an upper bound on the row count. Ids are
    assigned in ``order`` after the largest existing id. New documents are unranked and unindexed.
    """
    (max_id,) = (
        documents.agg(F.max("id")).first() if estimate_size_bytes(documents) else (0,)
    )
    new_urls = anti_join(documents, urls, ["url"])
    numbered = with_row_number(new_urls, order, "id", (max_id or 0) + 1, max_rows)
    return numbered.withColumns(
        {"pagerank": F.lit(DEFAULT_PAGERANK), "indexed": F.lit(False)}
    )


def resolve_links(
    pages: DataFrame, documents: DataFrame, backward_only: bool = False
) -> DataFrame:
    """Resolve the links of parsed pages to ``(source_id, target_id)``, dropping unknown URLs.

    ``backward_only`` keeps only self-links and links to documents stored before the source.
    """
    links = extract_link_pairs(pages)
    for endpoint in ("source", "target"):
        ids = documents.selectExpr(f"url AS {endpoint}_url", f"id AS {endpoint}_id")
        links = lookup(links, ids, f"{endpoint}_url")
    links = links.select("source_id", "target_id")
    return links.filter("target_id <= source_id") if backward_only else links


def get_latest_ranks(updates: DataFrame) -> DataFrame:
    """Return ``(id, pagerank)`` from each document's update with the highest ``update_id``."""
    latest_rank = F.max_by("pagerank", "update_id").alias("pagerank")
    return updates.groupBy(F.col("doc_id").alias("id")).agg(latest_rank)


def apply_rank_updates(documents: DataFrame, ranks: DataFrame) -> DataFrame:
    """Update ``pagerank`` for the documents in ``ranks`` and flag them as ``updated``."""
    joined = documents.join(
        ranks.selectExpr("id", "pagerank AS _new_rank"), "id", "left"
    )
    updated_cols = {
        "pagerank": F.coalesce("_new_rank", "pagerank"),
        "updated": F.isnotnull("_new_rank"),
    }
    return joined.withColumns(updated_cols).drop("_new_rank")


def select_document_details(documents: DataFrame) -> DataFrame:
    """Select the document columns used for display."""
    return documents.select("id", "url", "title", "pagerank")


def look_up_documents(documents: DataFrame, requests: DataFrame) -> DataFrame:
    """Return document details for each distinct request, dropping requests with no match."""
    distinct_requests = requests.selectExpr("request_id", "doc_id AS id").distinct()
    matched = lookup(distinct_requests, select_document_details(documents), "id")
    return matched.select("request_id", "id", "url", "title", "pagerank")


def get_top_ranked_documents(documents: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` documents by stored PageRank, then smaller id, with their ``place``."""
    top_documents = (
        select_document_details(documents).orderBy(F.desc("pagerank"), "id").limit(n)
    )
    sorted_entries = (
        "sort_array(collect_list(struct(-pagerank, id, url, title, pagerank)))"
    )
    return top_documents.selectExpr(
        f"posexplode({sorted_entries}) AS (ahead, best)"
    ).selectExpr(
        "ahead + 1 AS place", "best.id", "best.url", "best.title", "best.pagerank"
    )


def compute_corpus_statistics(
    documents: DataFrame, links: DataFrame, postings: DataFrame
) -> DataFrame:
    """Return one row of exact counts: documents, words, links, postings and indexed documents."""
    # Every document with a posting has exactly one word at position 0.
    word_counts = postings.groupBy("word").agg(
        F.expr("count(*) AS postings"),
        F.expr("count_if(first_position = 0) AS openings"),
    )
    index_counts = word_counts.selectExpr(
        "count(*) AS words",
        "coalesce(sum(postings), 0) AS indexed_terms",
        "coalesce(sum(openings), 0) AS indexed_documents",
    )
    return index_counts.select(
        documents.selectExpr("count(*)").scalar().alias("documents"),
        "words",
        links.selectExpr("count(*)").scalar().alias("links"),
        "indexed_terms",
        "indexed_documents",
    )


def check_readiness(
    documents: DataFrame, links: DataFrame, postings: DataFrame
) -> DataFrame:
    """Return one status row: corpus usability, which stages have output, and backlog counts."""
    has_postings = not postings.isEmpty()
    has_content = has_postings or not links.isEmpty()
    return documents.selectExpr(
        f"count(*) > {USABLE_THRESHOLD} AND {has_content} AS has_data",
        f"count(*) > {CRAWLED_THRESHOLD} AS crawl_done",
        f"{has_postings} AS index_done",
        f"count_if(pagerank != {DEFAULT_PAGERANK}) > 0 AS rank_done",
        "count_if(NOT indexed) AS pending_documents",
        f"count_if(pagerank = {DEFAULT_PAGERANK}) AS unranked_documents",
    )
