"""Keep index replicas in sync using patches that contain only changed postings and no text.

A patch is computed against the corpus, written to its own directory and applied to any number of
replicas. Applying one is idempotent: it holds absolute values, and ``df`` is adjusted by the
postings actually added to or removed from the replica.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rookmill.operators import tfidf
from rookmill.operators.joins import filter_by_keys, lookup
from rookmill.plans import indexing
from rookmill.sources import scratch
from rookmill.sources.corpus import INDEX_TABLES
from rookmill.sources.store import Snapshot, Store

POSTING_KEY = ["doc_id", "word"]
PATCH_TABLES = {
    "postings": """
        doc_id bigint, word string, change string, old_tf double, new_tf double, first_position int
    """,
    "documents": "doc_id bigint, is_removed boolean",
}


@dataclass(frozen=True)
class IndexPatch:
    """A diff between two index versions. ``size`` is the document count after it is applied.

    ``postings`` requires ``doc_id``, ``word`` and ``new_tf`` (null for a delete), and must be unique
    on ``(doc_id, word)``. ``documents`` optionally lists ``doc_id`` and ``is_removed`` for added or
    removed documents.
    """

    postings: DataFrame
    size: int
    documents: DataFrame | None = None


def open_index(spark: SparkSession, path: str) -> Store:
    """Open a standalone index, which has no document or text tables."""
    return Store(spark, path, INDEX_TABLES)


def copy_index(source: Snapshot, path: str) -> Store:
    """Copy a corpus's index to a standalone store, overwriting any index at ``path``."""
    replica = open_index(source.store.spark, path)
    with replica.change() as txn:
        for table in INDEX_TABLES:
            txn.replace(table, source.read(table))
        txn.notes.update(
            {key: source.notes[key] for key in ("statistics", "index_size")}
        )
    return replica


def make_patch(index: Snapshot, texts: DataFrame, removed: DataFrame) -> IndexPatch:
    """Compute the patch for new ``(id, content)`` texts and ``removed`` documents.

    It includes postings that are inserted, deleted or have a changed ``tf``. Only the new texts
    are tokenized.
    """
    documents = texts.selectExpr("id AS doc_id", "false AS is_removed")
    documents = documents.union(removed.selectExpr("id", "true"))
    documents, (upserted_count,) = scratch.save_with_metrics(
        documents, "patched", "count_if(NOT is_removed)"
    )
    ids = documents.select("doc_id")
    old_postings = filter_by_keys(index.read("postings"), ids).selectExpr(
        *POSTING_KEY, "tf AS old_tf"
    )
    new_postings = tfidf.compute_term_frequencies(texts).selectExpr(
        *POSTING_KEY, "tf AS new_tf", "first_position"
    )
    # Exact float comparison is safe: division is correctly rounded, so equal fractions match.
    changed_postings = old_postings.join(new_postings, POSTING_KEY, "full").filter(
        "old_tf IS DISTINCT FROM new_tf"
    )
    change_type = "if(old_tf IS NULL, 'insert', if(new_tf IS NULL, 'delete', 'update'))"
    existing_count = filter_by_keys(index.read("indexed_ids"), ids).count()
    size = indexing.read_index(index).size - existing_count + upserted_count
    return IndexPatch(
        changed_postings.withColumn("change", F.expr(change_type)), size, documents
    )


def write_patch(patch: IndexPatch, path: str) -> None:
    """Atomically publish a patch from ``make_patch``."""
    with Store(patch.postings.sparkSession, path, PATCH_TABLES).change() as txn:
        txn.replace("postings", patch.postings)
        txn.replace("documents", patch.documents)
        txn.notes["index_size"] = patch.size


def read_patch(spark: SparkSession, path: str) -> IndexPatch:
    snapshot = Store(spark, path, PATCH_TABLES).snapshot()
    if "index_size" not in snapshot.notes:
        raise ValueError(f"no patch has been published in {path}")
    return IndexPatch(
        snapshot.read("postings"),
        snapshot.notes["index_size"],
        snapshot.read("documents"),
    )


@scratch.discarding()
def apply_patch(index: Store, patch: IndexPatch) -> None:
    """Atomically update postings, vocabulary, statistics and size for patched documents only."""
    patch_postings = patch.postings
    if "first_position" not in patch_postings.columns:
        patch_postings = patch_postings.withColumn(
            "first_position", F.lit(None).cast("int")
        )
    if (
        duplicate := patch_postings.groupBy(*POSTING_KEY)
        .count()
        .filter("count > 1")
        .first()
    ):
        raise ValueError(
            f"the patch has {duplicate.word!r} twice for document {duplicate.doc_id}"
        )
    affected_docs = patch_postings.selectExpr(
        "bigint(doc_id) AS doc_id", "false AS is_removed"
    )
    if patch.documents is not None:
        affected_docs = affected_docs.unionByName(patch.documents)
    affected_docs = affected_docs.groupBy("doc_id").agg(
        F.max("is_removed").alias("is_removed")
    )
    affected_docs = scratch.save(affected_docs, "patched")
    upserted_ids = affected_docs.filter("NOT is_removed").select("doc_id")

    with index.change() as txn:
        if txn.notes.setdefault("statistics", "corpus") != "corpus":
            raise ValueError(
                "an index whose weights are fixed by batch can't be patched"
            )
        new_postings = patch_postings.filter("new_tf IS NOT NULL")
        new_postings = new_postings.selectExpr(
            *POSTING_KEY, "new_tf AS tf", "first_position"
        )
        if (
            old_postings := indexing.drop_postings(txn, affected_docs.select("doc_id"))
        ) is not None:
            old_postings = scratch.save(
                old_postings.select(*new_postings.columns), "postings"
            )
            new_postings = new_postings.union(
                old_postings.join(patch_postings, POSTING_KEY, "left_anti")
            )
        # Unchanged postings have stale positions. Re-rank so exactly one per document is first.
        position_window = Window.partitionBy("doc_id").orderBy(
            F.asc_nulls_last("first_position"), "word"
        )
        column_updates = {
            "first_position": F.row_number().over(position_window) - 1,
            "fixed_weight": F.lit(None),
        }
        txn.append("indexed_ids", upserted_ids)
        indexing.add_postings(
            txn,
            new_postings.join(upserted_ids, "doc_id").withColumns(column_updates),
            old_postings,
        )
        txn.notes["index_size"] = patch.size


def describe_patch(patch: IndexPatch, patched_index: tfidf.Index) -> DataFrame:
    """Return each patch posting with its word's ``df_change`` and ``df`` in the patched index."""
    df_delta = F.expr(
        "count_if(change = 'insert') - count_if(change = 'delete') AS df_change"
    )
    word_stats = (
        patch.postings.groupBy("word")
        .agg(df_delta)
        .join(patched_index.word_stats, "word", "left")
    )
    enriched = lookup(patch.postings, word_stats.fillna({"df": 0}), "word")
    return enriched.select(
        *POSTING_KEY, "change", "old_tf", "new_tf", "df_change", "df"
    )
