"""Ingest documents and links into a corpus. Each job is atomic and idempotent."""

import logging
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from rookmill.operators import pages
from rookmill.operators.documents import (
    build_new_documents,
    assign_new_document_ids,
    resolve_links,
)
from rookmill.operators.joins import anti_join, lookup
from rookmill.operators.links import filter_valid_links
from rookmill.sources import scratch
from rookmill.sources.corpus import INCOMING_TEXTS, WAITING_TEXTS, add_documents
from rookmill.sources.quarantine import log_reject_counts
from rookmill.sources.store import Change, Store

log = logging.getLogger(__name__)

LINK_KEY = ["source_id", "target_id"]


class IngestResult(NamedTuple):
    """DataFrames that read back the rows a job added."""

    documents: DataFrame
    links: DataFrame


@scratch.discarding()
def load_corpus(store: Store, documents: DataFrame, links: DataFrame) -> IngestResult:
    """Load documents with preassigned ids, and their links, enforcing key constraints.

    Existing documents and links are left unchanged. For a new URL, the document with the smallest
    id is canonical. Other documents with the same URL as a canonical one go to
    ``rejected_documents`` with its id as ``owner_id``, and their links are remapped to that id.
    Links with an unknown endpoint and duplicate links go to ``rejected_links``. A duplicate id
    fails the load.
    """
    with store.change() as txn:
        added_documents = _add_canonical_documents(txn, documents)
        stored_docs = txn.read("documents")
        _check_unique(stored_docs, "id")
        _check_unique(stored_docs, "url")
        for endpoint_col in LINK_KEY:
            canonical_ids = txn.read("rejected_documents").selectExpr(
                f"id AS {endpoint_col}", "owner_id"
            )
            links = lookup(links, canonical_ids, endpoint_col, "left").withColumn(
                endpoint_col, F.coalesce("owner_id", endpoint_col)
            )
            links = links.select(*LINK_KEY)
        link_counts = links.groupBy(*LINK_KEY).count()
        added_links = txn.append_missing(
            "links", filter_valid_links(stored_docs, link_counts), LINK_KEY
        )
        _check_unique(txn.read("links"), *LINK_KEY)
        loaded_links = txn.read("links").withColumn("is_loaded", F.lit(True))
        reason_expr = "CASE WHEN is_loaded IS NULL THEN 'unknown_end' WHEN count > 1 THEN 'repeated' END"
        invalid_links = link_counts.join(loaded_links, LINK_KEY, "left").withColumn(
            "reject_reason", F.expr(reason_expr)
        )
        invalid_links = invalid_links.filter("reject_reason IS NOT NULL")
        rejected = txn.append_missing("rejected_links", invalid_links, LINK_KEY)
    log_reject_counts(rejected, "links", "table rejected_links")
    return IngestResult(added_documents, added_links)


@scratch.discarding()
def ingest_documents(store: Store, fetches: DataFrame) -> DataFrame:
    """Add a document for each fetched page whose URL is new, and return those documents."""
    with store.change() as txn:
        validated = pages.validate_fetches(fetches)
        stored_docs = txn.read("documents")
        new_pages = anti_join(
            stored_docs, pages.get_earliest_page_per_url(validated), ["url"]
        )
        parsed = _save_and_filter_parsed(
            txn, validated, pages.parse(new_pages).drop("links")
        )
        return add_documents(
            txn, build_new_documents(stored_docs, parsed, ["fetch_id"])
        )


@scratch.discarding()
def ingest_fetches(store: Store, fetches: DataFrame) -> IngestResult:
    """Add new documents and the links of all fetched pages, regardless of fetch order."""
    with store.change() as txn:
        validated = pages.validate_fetches(fetches)
        parsed = _save_and_filter_parsed(
            txn, validated, pages.parse(pages.get_earliest_page_per_url(validated))
        )
        new_docs = build_new_documents(txn.read("documents"), parsed, ["fetch_id"])
        return IngestResult(add_documents(txn, new_docs), add_links(txn, parsed))


def add_pages(
    txn: Change,
    page_refs: DataFrame,
    order_by: Sequence[str],
    read_pages: Callable[[DataFrame], DataFrame],
    max_rows: int,
) -> DataFrame:
    """Add documents for up to ``max_rows`` page references with new URLs; return them with ``links``.

    Ids are assigned to the narrow reference rows first, and ``read_pages`` then parses the pages
    directly into the corpus. Rows are rewritten only if a page is unreadable, to keep ids contiguous.
    """
    stored_docs = txn.read("documents")
    refs_with_ids = assign_new_document_ids(stored_docs, page_refs, order_by, max_rows)
    observation = Observation()
    parsed = read_pages(refs_with_ids).observe(
        observation, F.count("reject_reason").alias("unreadable")
    )
    texts = txn.replace(INCOMING_TEXTS, parsed.filter("reject_reason IS NULL"))
    if observation.get["unreadable"]:
        unreadable_urls = refs_with_ids.join(texts, "url", "left_anti").select("url")
        record_failures(
            txn,
            unreadable_urls.withColumn("reject_reason", F.lit(pages.UNREADABLE_HTML)),
        )
        ids = assign_new_document_ids(
            stored_docs, texts.selectExpr("url", "id AS place"), ["place"], max_rows
        )
        texts = txn.replace(
            INCOMING_TEXTS, texts.drop("id").join(ids["url", "id"], "url")
        )
    txn.move(INCOMING_TEXTS, WAITING_TEXTS)
    txn.append("documents", texts)
    return texts


def add_links(txn: Change, parsed: DataFrame, backward_only: bool = False) -> DataFrame:
    """Add links from saved pages (unique by URL) to stored documents, and return the new links."""
    if txn.is_attached("links"):
        txn.replace("links", txn.read("links").distinct())
    links = resolve_links(parsed, txn.read("documents"), backward_only)
    return txn.append_missing("links", links, LINK_KEY)


def record_failures(txn: Change, failures: DataFrame) -> None:
    """Record distinct ``(url, reject_reason)`` rows in ``failed_pages``, and log the new ones."""
    new_failures = anti_join(txn.read("failed_pages"), failures, failures.columns)
    observation = Observation()
    metrics = F.count("*").alias("pages"), F.collect_set("reject_reason").alias(
        "reasons"
    )
    txn.append("failed_pages", new_failures.observe(observation, *metrics))
    if count := observation.get["pages"]:
        reasons = ", ".join(sorted(observation.get["reasons"]))
        log.warning("set aside %d pages (%s); see table failed_pages", count, reasons)


def _save_and_filter_parsed(
    txn: Change, validated: DataFrame, parsed: DataFrame
) -> DataFrame:
    parsed = scratch.save(parsed, "pages")
    record_failures(
        txn,
        pages.get_rejected_urls(validated)
        .union(pages.get_rejected_urls(parsed))
        .distinct(),
    )
    return parsed.filter("reject_reason IS NULL")


def _add_canonical_documents(txn: Change, documents: DataFrame) -> DataFrame:
    """Add new documents that are canonical for their URL, and quarantine the duplicates."""
    stored_docs = txn.read("documents")
    known_ids = stored_docs.select("id").union(
        txn.read("rejected_documents").select("id")
    )
    new_docs = anti_join(known_ids, documents, ["id"])
    candidates = new_docs.selectExpr("url", "id", "true AS is_new")
    all_candidates = candidates.union(stored_docs.selectExpr("url", "id", "false"))
    canonical_ids = all_candidates.groupBy("url").agg(
        F.expr("min(struct(is_new, id)).id AS owner_id")
    )
    duplicates = (
        lookup(candidates, canonical_ids, "url")
        .filter("id != owner_id")
        .select("id", "owner_id")
    )
    duplicates = scratch.save(duplicates, "shared-urls")
    rejected = new_docs.join(duplicates, "id").withColumn(
        "reject_reason", F.lit("shared_url")
    )
    rejected = txn.append("rejected_documents", rejected)
    log_reject_counts(rejected, "documents", "table rejected_documents")
    return add_documents(txn, new_docs.join(duplicates, "id", "left_anti"))


def _check_unique(df: DataFrame, *key_cols: str) -> None:
    if duplicate := df.groupBy(*key_cols).count().filter("count > 1").first():
        values = " and ".join(
            f"the {column} {duplicate[column]!r}" for column in key_cols
        )
        raise ValueError(f"{duplicate['count']} rows have {values}")
