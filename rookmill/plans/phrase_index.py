"""A persisted positional index that serves phrase queries without reading document text.

Like the main inverted index, it is updated incrementally per document: old postings are
soft-deleted by id, and changes in ``df`` are appended as deltas.
"""

from pyspark.sql import DataFrame, SparkSession

from rookmill.operators import phrases, tfidf
from rookmill.operators.joins import filter_by_keys
from rookmill.operators.search import DEFAULT_TOP_K
from rookmill.plans.indexing import update_word_stats, read_word_stats
from rookmill.sources.store import Change, Store
from rookmill.sources.tables import small_table

TABLES = {
    "postings": "word string, doc_id bigint, tf double, positions array<int>",
    "word_stats": "word string, df bigint",
    "df_changes": "word string, df bigint",
    "ranks": "id bigint, pagerank double",
}


def open_phrase_index(spark: SparkSession, path: str) -> Store:
    return Store(spark, path, TABLES)


def build_phrase_index(store: Store, documents: DataFrame) -> None:
    """Rebuild the index from ``documents``, overwriting the store in one transaction."""
    with store.change() as txn:
        for table in TABLES:
            txn.clear(table)
        _add_documents(txn, documents, dropped=None)


def update_phrase_index(
    store: Store, documents: DataFrame, removed: DataFrame | None = None
) -> None:
    """Delete the ``removed`` ids, then upsert ``documents`` into the index by id.

    Ids must be unique in ``documents``. The update is idempotent, query results match those of a
    full rebuild, and other documents' postings are not rewritten.
    """
    ids = documents.selectExpr("bigint(id) AS id")
    if removed is not None:
        ids = ids.union(removed.select("id"))
    with store.change() as txn:
        _add_documents(txn, documents, _soft_delete_documents(txn, ids))


def find_phrases(
    store: Store, queries: str | DataFrame, top_k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Search for a single phrase, using ``top_k``, or run a DataFrame of search requests."""
    if isinstance(queries, str):
        schema = "query_id bigint, query_text string, top_k int"
        queries = small_table(store.spark, [(1, queries, top_k)], schema)
    snapshot = store.snapshot()
    index = tfidf.Index(
        snapshot.read("postings"), read_word_stats(snapshot), snapshot.count("ranks")
    )
    return phrases.search_phrases(index, snapshot.read("ranks"), queries)


def _soft_delete_documents(txn: Change, ids: DataFrame) -> DataFrame | None:
    """Soft-delete documents and return their postings. Unknown ids trigger no postings scan."""
    if (deleted_ids := txn.delete("ranks", ids)) is None:
        return None
    dropped = filter_by_keys(txn.read("postings"), deleted_ids.toDF("doc_id"))
    txn.delete("postings", deleted_ids.toDF("doc_id"))
    return dropped


def _add_documents(
    txn: Change, documents: DataFrame, dropped: DataFrame | None
) -> None:
    sorted_postings = tfidf.compute_term_frequencies(documents).sortWithinPartitions(
        "word", "doc_id"
    )
    postings = txn.append("postings", sorted_postings)
    update_word_stats(txn, tfidf.compute_document_frequencies(postings), dropped)
    txn.append("ranks", documents)
