"""Replace and delete documents of a corpus, with their links and postings, without a rebuild.

Other documents' texts, postings and links are not rewritten, and their texts are not read.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rookmill.operators import pages
from rookmill.operators.documents import resolve_links
from rookmill.operators.links import filter_valid_links
from rookmill.operators.ordering import top_k
from rookmill.plans.index_patches import IndexPatch, make_patch
from rookmill.plans.indexing import extend_index
from rookmill.sources import scratch
from rookmill.sources.corpus import INDEXED_TEXTS, add_documents, delete_documents
from rookmill.sources.store import Change, Snapshot, Store

# "Not Found" and "Gone". Other failures do not indicate whether a page still exists.
GONE_STATUSES = (404, 410)


def apply_recrawl(corpus: Store, fetches: DataFrame) -> DataFrame:
    """Replace refetched documents and delete gone ones; return their ``id`` and ``state``.

    For each stored URL, the latest fetch that is valid or returned 404/410 is used. Ids, URLs and
    ranks are preserved, and no documents are added. Documents, links and the index are updated
    atomically, only the new texts are tokenized, and the job is idempotent.
    """
    latest_pages = scratch.save(
        _get_latest_conclusive_pages(corpus.read("documents"), fetches), "recrawl"
    )
    removed = latest_pages.filter("is_gone")
    replaced = latest_pages.filter("NOT is_gone")
    with scratch.discarding(), corpus.change() as txn:
        delete_documents(txn, latest_pages)
        texts = add_documents(
            txn, replaced.withColumn("indexed", F.lit(True)), INDEXED_TEXTS
        )
        _drop_links(txn, latest_pages, removed)
        txn.append("links", resolve_links(replaced, txn.read("documents")).distinct())
        extend_index(txn, texts, removed)
    return latest_pages.selectExpr("id", "if(is_gone, 'removed', 'replaced') AS state")


def make_recrawl_patch(corpus: Snapshot, fetches: DataFrame) -> IndexPatch:
    """Return the index changes that ``apply_recrawl`` would make, as a patch for index replicas."""
    latest_pages = scratch.save(
        _get_latest_conclusive_pages(corpus.read("documents"), fetches), "recrawl"
    )
    return make_patch(
        corpus, latest_pages.filter("NOT is_gone"), latest_pages.filter("is_gone")
    )


@scratch.discarding()
def remove_documents(corpus: Store, ids: DataFrame) -> int:
    """Delete documents by ``id``, with their links and postings; return the number deleted."""
    with corpus.change() as txn:
        if (removed := delete_documents(txn, ids)) is None:
            return 0
        _drop_links(txn, removed, removed)
        if not txn.is_empty("indexed_ids"):
            extend_index(txn, corpus.empty(INDEXED_TEXTS), removed)
    return removed.count()


def _get_latest_conclusive_pages(documents: DataFrame, fetches: DataFrame) -> DataFrame:
    is_conclusive = "is_gone OR reject_reason IS NULL"
    is_gone = F.col("http_status").isin(*GONE_STATUSES)
    conclusive_fetches = (
        pages.validate_fetches(fetches)
        .withColumn("is_gone", is_gone)
        .filter(is_conclusive)
    )
    latest_fetches = top_k(conclusive_fetches, "url", [F.desc("fetch_id")], 1, "place")
    return pages.parse(
        latest_fetches.join(documents.select("url", "id", "pagerank"), "url")
    ).filter(is_conclusive)


def _drop_links(txn: Change, sources: DataFrame, targets: DataFrame) -> None:
    """Delete links from ``sources`` and links to ``targets``.

    An external links table is validated, and therefore rewritten, on the first call.
    """
    if txn.is_attached("links"):
        valid_links = filter_valid_links(txn.read("documents"), txn.read("links"))
        txn.replace("links", valid_links.distinct())
    txn.delete("links", sources.selectExpr("id AS source_id"))
    txn.delete("links", targets.selectExpr("id AS target_id"))
