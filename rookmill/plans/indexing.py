"""Build and incrementally update the inverted index of a stored corpus.

Postings, vocabulary, word statistics and the documents' ``indexed`` flags are committed atomically,
so an interrupted run leaves no partial state and a rerun never double-counts a document.

An update's write volume is proportional to the affected documents. Their old postings are
soft-deleted by document id, and changes in document frequency (``df``) are appended as deltas. The
deltas are compacted into the statistics only once they exceed a fraction of that table's size.

``statistics`` sets the scope used to compute weights. With ``"corpus"`` it is all indexed documents,
and the index always matches a full rebuild. With ``"batch"`` it is the documents of one run: their
weights are frozen, and their ``df`` overwrites that of earlier runs.
"""

from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rookmill.operators import tfidf
from rookmill.operators.joins import filter_by_keys
from rookmill.operators.partitioning import has_a_file_per_core
from rookmill.sources import scratch
from rookmill.sources.corpus import (
    INDEXED_TEXTS,
    MIXED_TEXTS,
    WAITING_TEXTS,
    indexed_texts,
    waiting_texts,
)
from rookmill.sources.store import Change, Snapshot, Store

StatisticsScope = Literal["corpus", "batch"]

# Compact the df deltas once their row count exceeds this fraction of the word_stats row count.
FOLD_ABOVE_SHARE = 0.25


@scratch.discarding()
def build_index(
    corpus: Store, statistics: StatisticsScope = "corpus", include_pending: bool = True
) -> None:
    """Reindex all documents, or only those marked as indexed if ``include_pending`` is false.

    Existing word ids are preserved.
    """
    if statistics not in ("corpus", "batch"):
        raise ValueError(f"statistics must be 'corpus' or 'batch', not {statistics!r}")
    with corpus.change() as txn:
        for table in ("indexed_ids", "postings", "word_stats", "df_changes"):
            txn.clear(table)
        txn.notes.update(statistics=statistics, index_size=0)
        if include_pending:
            _move_pending_texts_to_indexed(txn)
            txn.replace(
                "documents", txn.read("documents").withColumn("indexed", F.lit(True))
            )
        else:
            txn.move(WAITING_TEXTS, MIXED_TEXTS)
        extend_index(txn, indexed_texts(txn))


@scratch.discarding()
def update_index(corpus: Store) -> None:
    """Index pending documents and mark them indexed, reading only directories that contain any."""
    if "index_size" not in corpus.snapshot().notes:
        return build_index(corpus, corpus.snapshot().notes.get("statistics", "corpus"))
    with corpus.change() as txn:
        pending = waiting_texts(txn)
        if not pending.isEmpty():
            extend_index(txn, pending)
            _move_pending_texts_to_indexed(txn)
            _mark_indexed(txn)


@scratch.discarding()
def extend_vocabulary(corpus: Store, documents: DataFrame) -> None:
    """Assign ids to new words in ``documents`` without indexing the documents."""
    with corpus.change() as txn:
        _extend_vocabulary(txn, tfidf.compute_term_frequencies(documents))


def claim_pending_documents(corpus: Store) -> DataFrame:
    """Mark pending documents as indexed and return their ``(id, content)`` for another indexer."""
    with corpus.change() as txn:
        unindexed_docs = txn.read("documents").filter("NOT indexed")
        pending = waiting_texts(txn).join(unindexed_docs, "id", "left_semi")
        _mark_indexed(txn)
    return pending


def read_index(corpus: Snapshot) -> tfidf.Index:
    """Load the index from a snapshot without reading any document text."""
    size = corpus.notes.get("index_size", 0)
    return tfidf.Index(corpus.read("postings"), read_word_stats(corpus), size)


def extend_index(
    txn: Change, batch: DataFrame, removed: DataFrame | None = None
) -> None:
    """Upsert ``(id, content)`` rows into the index and delete the ``removed`` ids."""
    batch_ids = batch.selectExpr("id AS doc_id")
    old_postings = drop_postings(
        txn, batch_ids if removed is None else batch_ids.union(removed.select("id"))
    )
    count_before = txn.count("indexed_ids")
    txn.append("indexed_ids", batch_ids)
    batch_size = txn.count("indexed_ids") - count_before
    txn.notes["index_size"] += batch_size
    postings = tfidf.compute_term_frequencies(
        batch, already_spread=has_a_file_per_core(batch)
    )
    if txn.notes.setdefault("statistics", "corpus") == "corpus":
        return add_postings(txn, postings, old_postings)
    postings = scratch.save(postings.drop("positions"), "postings")
    word_stats = _extend_vocabulary(txn, postings)
    weighted = tfidf.Index(postings, word_stats, batch_size).weighted()
    _append_sorted(txn, weighted.withColumn("fixed_weight", F.col("weight")))
    txn.upsert("word_stats", word_stats, "word")


def drop_postings(txn: Change, doc_ids: DataFrame) -> DataFrame | None:
    """Remove documents from the index and return their postings for ``add_postings`` to subtract.

    Only ``indexed_ids`` is searched, so new documents do not trigger a postings scan.
    """
    postings = txn.read("postings")
    count_before = txn.count("indexed_ids")
    deleted_ids = txn.delete("indexed_ids", doc_ids, also=["postings"])
    deleted_count = count_before - txn.count("indexed_ids")
    txn.notes["index_size"] = txn.notes.get("index_size", 0) - deleted_count
    return None if deleted_ids is None else filter_by_keys(postings, deleted_ids)


def add_postings(txn: Change, postings: DataFrame, dropped: DataFrame | None) -> None:
    """Append ``postings``, assign ids to new words, and update ``df`` net of ``dropped``."""
    update_word_stats(
        txn, _extend_vocabulary(txn, _append_sorted(txn, postings)), dropped
    )


def update_word_stats(
    txn: Change, increments: DataFrame, dropped: DataFrame | None
) -> None:
    """Add the ``(word, df)`` rows of ``increments``, and subtract one per ``dropped`` posting."""
    deltas = increments
    if dropped is not None:
        deltas = tfidf.aggregate_df_deltas(
            increments.union(dropped.selectExpr("word", "-1L"))
        )
    if txn.is_empty("word_stats"):
        txn.replace("word_stats", deltas)
        return
    txn.append("df_changes", deltas)
    if txn.count("df_changes") > FOLD_ABOVE_SHARE * txn.count("word_stats"):
        txn.replace("word_stats", read_word_stats(txn))
        txn.clear("df_changes")


def read_word_stats(corpus: Snapshot) -> DataFrame:
    """Return ``(word, df)`` with all deltas applied."""
    if corpus.is_empty("df_changes"):
        return corpus.read("word_stats")
    return tfidf.apply_df_deltas(corpus.read("word_stats"), corpus.read("df_changes"))


def _append_sorted(txn: Change, postings: DataFrame) -> DataFrame:
    """Append postings sorted within partitions, for data skipping by word without a shuffle."""
    return txn.append("postings", postings.sortWithinPartitions("word", "doc_id"))


def _extend_vocabulary(txn: Change, postings: DataFrame) -> DataFrame:
    """Assign ids to new words in ``postings``, and return ``(word, df)`` for all its words."""
    summaries, (word_count,) = scratch.save_with_metrics(
        tfidf.summarize_words(postings), "words", "count(*)"
    )
    first_id = txn.count("words") + 1
    txn.append(
        "words",
        tfidf.build_new_vocabulary_rows(
            txn.read("words"), summaries, first_id, word_count
        ),
    )
    return summaries.select("word", "df")


def _move_pending_texts_to_indexed(txn: Change) -> None:
    txn.move(MIXED_TEXTS, INDEXED_TEXTS)
    txn.move(WAITING_TEXTS, INDEXED_TEXTS)


def _mark_indexed(txn: Change) -> None:
    txn.update("documents", ~F.col("indexed"), {"indexed": F.lit(True)})
