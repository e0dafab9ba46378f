"""Streaming ingestion of fetches and documents into a corpus."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rookmill.operators import pages
from rookmill.operators.documents import build_new_documents
from rookmill.operators.joins import lookup, prefilter_right_side
from rookmill.plans.indexing import extend_index
from rookmill.sources import scratch
from rookmill.sources.corpus import INDEXED_TEXTS, add_documents, upsert_documents
from rookmill.sources.store import Change, Store
from rookmill.streaming.sink import write_stream_to_store

URL_PAIR = ["source_url", "target_url"]
LINK_TABLES = {
    "pages": "url string",
    "edges": "source_url string, target_url string",
    "unresolved": "source_url string, target_url string",
}


def follow_fetches(
    fetches: DataFrame, corpus: Store, every: str | None = None
) -> StreamingQuery:
    """Add a document for each new URL, using the valid fetch with the lowest ``fetch_id``.

    A late-arriving fetch with a lower id replaces the text of a document added by this stream. The
    document keeps its id and is marked for reindexing. Other documents are never modified.
    """

    def upsert_pages(txn: Change, batch_df: DataFrame) -> None:
        incoming = pages.get_earliest_page_per_url(pages.validate_fetches(batch_df))
        documents = txn.read("documents")
        stored = prefilter_right_side(
            documents.select("id", "url", "pagerank"), incoming, ["url"]
        )
        streamed = prefilter_right_side(txn.read("streamed_pages"), incoming, ["url"])
        existing = stored.join(
            streamed.selectExpr("id", "fetch_id AS stored_fetch"), "id", "left"
        )
        to_upsert = incoming.join(existing, "url", "left").filter(
            "id IS NULL OR fetch_id < stored_fetch"
        )
        parsed = scratch.save(pages.parse(to_upsert).drop("links"), "pages")

        valid_pages = parsed.filter("reject_reason IS NULL")
        updated_docs = valid_pages.filter("id IS NOT NULL").withColumn(
            "indexed", F.lit(False)
        )
        if not updated_docs.isEmpty():
            upsert_documents(txn, updated_docs)
            txn.upsert("streamed_pages", updated_docs, "id")
        new_docs = build_new_documents(
            documents, valid_pages.drop("id", "pagerank"), ["fetch_id"]
        )
        add_documents(txn, new_docs)
        txn.append("streamed_pages", new_docs)

    return write_stream_to_store(fetches, corpus, "documents", upsert_pages, every)


def open_link_graph(spark: SparkSession, path: str) -> Store:
    return Store(spark, path, LINK_TABLES)


def follow_links(
    fetches: DataFrame, graph: Store, every: str | None = None
) -> StreamingQuery:
    """Append links to ``edges``, staging each in ``unresolved`` until its target is fetched."""

    def add_links(txn: Change, batch_df: DataFrame) -> None:
        valid_fetches = pages.validate_fetches(batch_df).filter("reject_reason IS NULL")
        parsed = scratch.save(
            pages.parse(valid_fetches, text=False).select("url", "links"), "pages"
        )
        new_pages = txn.append_missing(
            "pages", parsed.select("url").distinct(), ["url"]
        )
        new_targets = new_pages.toDF("target_url")
        resolved = lookup(
            txn.read("unresolved"), new_targets, "target_url", "left_semi"
        )
        txn.delete("unresolved", new_targets)

        candidates = pages.extract_link_pairs(parsed).unionByName(resolved).distinct()
        candidates = scratch.save(candidates, "links")
        targets = prefilter_right_side(
            txn.read("pages").toDF("target_url"), candidates, ["target_url"]
        )
        for table, how in (("edges", "left_semi"), ("unresolved", "left_anti")):
            txn.append_missing(
                table, lookup(candidates, targets, "target_url", how), URL_PAIR
            )

    return write_stream_to_store(fetches, graph, "links", add_links, every)


def follow_documents(
    documents: DataFrame, corpus: Store, every: str | None = None
) -> StreamingQuery:
    """Upsert incoming documents by id and index them."""

    def upsert_and_index(txn: Change, batch_df: DataFrame) -> None:
        incoming = batch_df.dropDuplicates(["id"]).withColumn("indexed", F.lit(True))
        extend_index(txn, upsert_documents(txn, incoming, INDEXED_TEXTS))

    return write_stream_to_store(documents, corpus, "index", upsert_and_index, every)
