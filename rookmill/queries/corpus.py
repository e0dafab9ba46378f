"""Queries that load, update and summarize the document and link tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rookmill.operators import documents, tfidf
from rookmill.operators.joins import lookup
from rookmill.plans import indexing, ingest, ranking, recrawl, search_engine
from rookmill.sources import scratch
from rookmill.sources.corpus import (
    open_corpus,
    create_scratch_corpus,
    read_documents_with_content,
)
from rookmill.sources.store import Snapshot
from rookmill.sources.tables import read_table


def corpus_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load documents and links into a new corpus, reopen it and return its links with URLs."""
    path = scratch.new_folder_path(spark, "corpus")
    tables = read_table(spark, data_dir, "corpus_docs"), read_table(
        spark, data_dir, "doc_links"
    )
    ingest.load_corpus(open_corpus(spark, path), *tables)
    snapshot = open_corpus(spark, path).snapshot()
    links = snapshot.read("links")
    for endpoint in ("source", "target"):
        urls = snapshot.read("documents").selectExpr(
            f"id AS {endpoint}_id", f"url AS {endpoint}_url"
        )
        links = lookup(links, urls, f"{endpoint}_id")
    return links.select("source_id", "target_id", "source_url", "target_url")


def documents_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest fetched pages with new URLs and return the updated document table."""
    corpus = create_scratch_corpus(spark, data_dir)
    new_documents = ingest.ingest_documents(
        corpus, read_table(spark, data_dir, "page_fetches")
    )
    is_new = F.coalesce(
        F.col("id") >= new_documents.agg(F.min("id")).scalar(), F.lit(False)
    )
    return read_documents_with_content(corpus.snapshot()).withColumn("is_new", is_new)


def link_edges_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge links from the fetched pages into the link table and return the updated table."""
    corpus = create_scratch_corpus(spark, data_dir)
    ingested = ingest.ingest_fetches(
        corpus, read_table(spark, data_dir, "page_fetches")
    )
    new_links = ingested.links.withColumn("is_new", F.lit(True))
    return (
        corpus.read("links")
        .join(new_links, ingest.LINK_KEY, "left")
        .fillna({"is_new": False})
    )


def pagerank_write_back(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the latest rank updates and return all documents; those not updated keep their rank."""
    corpus = create_scratch_corpus(spark, data_dir)
    ranks = documents.get_latest_ranks(read_table(spark, data_dir, "rank_updates"))
    ranking.write_ranks(corpus, ranks)
    flagged = corpus.read("documents").join(
        ranks.selectExpr("id", "true AS updated"), "id", "left"
    )
    return flagged.select("id", "url", "pagerank", "indexed", "updated").fillna(
        {"updated": False}
    )


def corpus_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the corpus with fetched pages and return each document's posting stats and rank."""
    corpus = create_scratch_corpus(spark, data_dir)
    indexing.build_index(corpus, include_pending=False)
    search_engine.refresh_corpus(corpus, read_table(spark, data_dir, "page_fetches"))
    refreshed = _with_posting_stats(corpus.snapshot())
    return refreshed.select("id", "url", "postings", "weight_sum", "pagerank")


def corpus_recrawl_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a recrawl and return each document's change state, posting stats and link degrees."""
    corpus = create_scratch_corpus(spark, data_dir)
    indexing.build_index(corpus)
    original_ids = corpus.read("documents").select("id")
    states = recrawl.apply_recrawl(corpus, read_table(spark, data_dir, "page_fetches"))
    stats = _with_posting_stats(corpus.snapshot()).select(
        "id", "title", "postings", "weight_sum"
    )
    for endpoint_col, degree_col in (
        ("source_id", "out_degree"),
        ("target_id", "in_degree"),
    ):
        degrees = (
            corpus.read("links").groupBy(endpoint_col).count().toDF("id", degree_col)
        )
        stats = stats.join(degrees, "id", "left").fillna({degree_col: 0})
    return (
        original_ids.join(states, "id", "left")
        .fillna({"state": "kept"})
        .join(stats, "id", "left")
    )


def documents_pending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents pending indexing and mark them as indexed in the stored table."""
    return indexing.claim_pending_documents(create_scratch_corpus(spark, data_dir))


def document_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the URL, title and rank of each requested document."""
    requests = read_table(spark, data_dir, "doc_requests")
    return documents.look_up_documents(
        read_table(spark, data_dir, "corpus_docs"), requests
    )


def top_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten documents by stored PageRank, with and without unranked documents."""
    all_documents = read_table(spark, data_dir, "corpus_docs")
    ranked = all_documents.filter(F.col("pagerank") != documents.DEFAULT_PAGERANK)
    return (
        documents.get_top_ranked_documents(all_documents)
        .selectExpr("'all' AS list_name", "*")
        .union(documents.get_top_ranked_documents(ranked).selectExpr("'ranked'", "*"))
    )


def corpus_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the documents, words, links and postings currently in the corpus."""
    return documents.compute_corpus_statistics(*_load_corpus_tables(spark, data_dir))


def corpus_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the corpus is usable and which stages a restart can skip."""
    return documents.check_readiness(*_load_corpus_tables(spark, data_dir))


def _with_posting_stats(snapshot: Snapshot) -> DataFrame:
    """Return documents with their posting count (``postings``) and total weight (``weight_sum``)."""
    posting_stats = (
        indexing.read_index(snapshot)
        .weighted()
        .groupBy(F.col("doc_id").alias("id"))
        .agg(F.count("*").alias("postings"), F.sum("weight").alias("weight_sum"))
    )
    documents_with_stats = snapshot.read("documents").join(posting_stats, "id", "left")
    return documents_with_stats.fillna({"postings": 0, "weight_sum": 0.0})


def _load_corpus_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the documents, the links, and the postings of the documents marked as indexed."""
    all_documents = read_table(spark, data_dir, "corpus_docs")
    postings = tfidf.compute_term_frequencies(all_documents.filter("indexed"))
    return all_documents, read_table(spark, data_dir, "doc_links"), postings
