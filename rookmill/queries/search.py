"""Queries that run and analyse the requests in the search log."""

from pyspark.sql import DataFrame, SparkSession

from rookmill.operators import search, tfidf
from rookmill.operators.documents import DEFAULT_PAGERANK
from rookmill.plans import crawling, phrase_index, search_engine
from rookmill.sources import scratch
from rookmill.sources.corpus import open_corpus
from rookmill.sources.tables import read_table, small_table


def _read_documents_and_search_log(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "corpus_docs"), read_table(
        spark, data_dir, "search_log"
    )


def query_term_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the terms of each query that are in the corpus vocabulary."""
    documents, requests = _read_documents_and_search_log(spark, data_dir)
    return search.resolve_query_terms(tfidf.compute_word_stats(documents), requests)


def search_unknown_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find out-of-vocabulary query terms."""
    documents, requests = _read_documents_and_search_log(spark, data_dir)
    return search.find_unknown_words(tfidf.compute_word_stats(documents), requests)


def search_spelling_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a correction for each misspelled query and count the documents it would match."""
    documents, requests = _read_documents_and_search_log(spark, data_dir)
    return search_engine.suggest_corrections(tfidf.index_documents(documents), requests)


def search_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents that contain at least one term of each query."""
    documents, requests = _read_documents_and_search_log(spark, data_dir)
    return search.candidates(tfidf.index_documents(documents), requests)


def search_weight_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each query's top 100 documents by summed TF-IDF weight, without PageRank."""
    documents, requests = _read_documents_and_search_log(spark, data_dir)
    return search.search_by_weight_sum(tfidf.index_documents(documents), requests)


def search_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each query's top documents by text relevance blended with the stored PageRank."""
    documents, requests = _read_documents_and_search_log(spark, data_dir)
    return search_engine.run_search(
        tfidf.index_documents(documents), documents, requests
    )


def approx_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate ``search_job``, skipping the most expensive hits for at most 10% recall loss."""
    documents, requests = _read_documents_and_search_log(spark, data_dir)
    hits = search.search(
        tfidf.index_documents(documents), documents, requests, miss_share=0.1
    )
    return hits.selectExpr("query_id", "id AS doc_id", "score", "hit_rank")


def phrase_search_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and save a positional index, then run each query against it as a phrase search."""
    documents, requests = _read_documents_and_search_log(spark, data_dir)
    store = phrase_index.open_phrase_index(
        spark, scratch.new_folder_path(spark, "phrases")
    )
    phrase_index.build_phrase_index(store, documents)
    return phrase_index.find_phrases(store, requests)


def search_pagerank_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how blending in PageRank changes each query's top ten results."""
    documents, requests = _read_documents_and_search_log(spark, data_dir)
    return search.measure_pagerank_effect(
        tfidf.index_documents(documents), documents, requests
    )


def search_engine_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crawl, index and rank a new corpus, then run the search log's queries against it."""
    corpus = open_corpus(spark, scratch.new_folder_path(spark, "corpus"))
    source = crawling.StoredPageSource(read_table(spark, data_dir, "page_fetches"))
    search_engine.run_pipeline(
        corpus, read_table(spark, data_dir, "start_urls"), source
    )
    hits = search_engine.search_corpus(
        corpus, read_table(spark, data_dir, "search_log")
    )
    return hits.drop("matched_words")


def search_engine_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a corpus one stage per run, rerun once, and report each run's stages and row counts."""
    path = scratch.new_folder_path(spark, "corpus")
    start_urls = read_table(spark, data_dir, "start_urls")
    source = crawling.StoredPageSource(read_table(spark, data_dir, "page_fetches"))
    runs = []
    for run_no, last_stage in enumerate(("crawl", "index", "rank", "rank"), 1):
        corpus = open_corpus(spark, path)
        stages_run = search_engine.run_pipeline(
            corpus, start_urls, source, last_stage=last_stage
        )
        snapshot = corpus.snapshot()
        row_counts = [
            snapshot.read(table).count() for table in ("documents", "links", "postings")
        ]
        ranked_count = (
            snapshot.read("documents").filter(f"pagerank != {DEFAULT_PAGERANK}").count()
        )
        runs.append(
            (
                run_no,
                *(stage in stages_run for stage in search_engine.STAGES),
                *row_counts,
                ranked_count,
            )
        )
    schema = """
        run_no int, crawl_ran boolean, index_ran boolean, rank_ran boolean,
        documents bigint, links bigint, postings bigint, ranked bigint
    """
    return small_table(spark, runs, schema)
