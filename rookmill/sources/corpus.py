"""The tables of a search corpus.

``documents`` holds the narrow columns, which ranking and indexing rewrite. Texts are written once,
as ingested, and each folder is registered under one of three tables: indexed, unindexed or mixed.
In a mixed folder, only the rows ingested with the ``indexed`` flag set are in the index. Indexing
reassigns folders between these tables, so it never scans a fully indexed folder.

A deleted or replaced document is looked up in ``documents`` and its tombstone also applies to the
text tables, so no text file is read or rewritten.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rookmill.sources import scratch
from rookmill.sources.schemas import DOCUMENTS, LINKS
from rookmill.sources.store import Change, Snapshot, Store
from rookmill.sources.tables import table_path

INDEXED_TEXTS, MIXED_TEXTS, WAITING_TEXTS = TEXTS = (
    "indexed_texts",
    "mixed_texts",
    "waiting_texts",
)
# Stages new texts within a single transaction until their ids are final.
INCOMING_TEXTS = "arriving_texts"
INDEX_TABLES = {
    "indexed_ids": "doc_id bigint",
    "words": "word_id bigint, word string, first_doc_id bigint",
    "postings": "doc_id bigint, word string, tf double, first_position int, fixed_weight double",
    "word_stats": "word string, df bigint",
    "df_changes": "word string, df bigint",
}
TABLES = {
    "documents": "id bigint, url string, title string, pagerank double, indexed boolean",
    **dict.fromkeys((*TEXTS, INCOMING_TEXTS), f"{DOCUMENTS}, links array<string>"),
    "links": LINKS,
    **INDEX_TABLES,
    "streamed_pages": "id bigint, url string, fetch_id bigint",
    "rejected_documents": f"{DOCUMENTS}, owner_id bigint, reject_reason string",
    "rejected_links": f"{LINKS}, reject_reason string",
    "failed_pages": "url string, reject_reason string",
}


def open_corpus(
    spark: SparkSession,
    path: str,
    documents: str | None = None,
    links: str | None = None,
) -> Store:
    """Open the corpus in ``path``, creating its tables if they do not exist.

    A document or link table that has never been written is initialized from the given Parquet
    location, which is referenced in place and never modified.
    """
    store = Store(spark, path, TABLES)
    with store.change() as change:
        if documents and not change.was_written("documents"):
            change.attach("documents", documents)
            change.attach(WAITING_TEXTS, documents)
        if links and not change.was_written("links"):
            change.attach("links", links)
        # Legacy corpora without separate text tables store texts in their document folders.
        change.tables.setdefault(WAITING_TEXTS, list(change.tables["documents"]))
        # Backfill indexed_ids from the texts for corpora that predate that table.
        if "statistics" in change.notes and "index_size" not in change.notes:
            change.replace(
                "indexed_ids", indexed_texts(change).selectExpr("id AS doc_id")
            )
            change.notes["index_size"] = change.count("indexed_ids")
    return store


def create_scratch_corpus(spark: SparkSession, data_dir: str) -> Store:
    """Create a corpus in the scratch folder from the documents and links in ``data_dir``."""
    return open_corpus(
        spark,
        scratch.new_folder_path(spark, "corpus"),
        documents=table_path(data_dir, "corpus_docs"),
        links=table_path(data_dir, "doc_links"),
    )


def read_all_texts(corpus: Snapshot) -> DataFrame:
    return reduce(DataFrame.union, map(corpus.read, TEXTS)).select("id", "content")


def indexed_texts(corpus: Snapshot) -> DataFrame:
    """Return ``(id, content)`` for indexed documents, including those with no tokens."""
    mixed_indexed = corpus.read(MIXED_TEXTS).filter("indexed")
    return corpus.read(INDEXED_TEXTS).union(mixed_indexed).select("id", "content")


def waiting_texts(corpus: Snapshot) -> DataFrame:
    """Return ``(id, content)`` for documents not in the index, even if flagged as ``indexed``."""
    mixed_unindexed = corpus.read(MIXED_TEXTS).filter("indexed IS NOT TRUE")
    return corpus.read(WAITING_TEXTS).union(mixed_unindexed).select("id", "content")


def read_documents_with_content(corpus: Snapshot) -> DataFrame:
    """Return the documents joined with their ``content``."""
    joined = corpus.read("documents").join(read_all_texts(corpus), "id")
    return joined.select("id", "url", "title", "content", "pagerank", "indexed")


def add_documents(
    change: Change, documents: DataFrame, text_table: str = WAITING_TEXTS
) -> DataFrame:
    """Append documents whose ids are new, and return a scan of the written rows."""
    written = change.append(text_table, documents.withColumn("links", F.lit(None)))
    change.append("documents", written)
    return written.drop("links")


def upsert_documents(
    change: Change, documents: DataFrame, text_table: str = WAITING_TEXTS
) -> DataFrame:
    """Upsert documents by ``id``, and return a scan of the written rows."""
    delete_documents(change, documents)
    return add_documents(change, documents, text_table)


def delete_documents(change: Change, ids: DataFrame) -> DataFrame | None:
    """Delete documents and their texts by ``id``; return the deleted ids, if any."""
    return change.delete("documents", ids.select("id"), also=TEXTS)
