"""Streaming queries that process all available input and return the stored result."""

from pyspark.sql import DataFrame, SparkSession

from rookmill.operators import tfidf
from rookmill.plans import indexing
from rookmill.queries.linear_algebra import FEATURES, LABEL
from rookmill.sources import scratch
from rookmill.sources.corpus import (
    open_corpus,
    create_scratch_corpus,
    read_documents_with_content,
)
from rookmill.sources.tables import read_table, stream_table
from rookmill.streaming import corpus, games, regression, search


def stream_upset_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the four game counters from a stream of export lines."""
    store = games.open_game_counts(spark, scratch.new_folder_path(spark, "game-counts"))
    games.follow_export_lines(
        stream_table(spark, data_dir, "game_lines"), store
    ).awaitTermination()
    return store.read("counters")


def stream_upsets_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count games, forfeits and upsets per event-time hour, including all late-arriving games."""
    store = games.open_game_counts(spark, scratch.new_folder_path(spark, "game-counts"))
    games.follow_games(stream_table(spark, data_dir, "games"), store).awaitTermination()
    return store.read("hours")


def stream_documents_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest a stream of fetches into the corpus and return the added documents."""
    store = create_scratch_corpus(spark, data_dir)
    corpus.follow_fetches(
        stream_table(spark, data_dir, "page_fetches"), store
    ).awaitTermination()
    added_docs = store.read("streamed_pages").join(
        read_documents_with_content(store.snapshot()), ["id", "url"]
    )
    return added_docs.select("url", "fetch_id", "title", "content", "id")


def stream_link_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the links between fetched pages, regardless of the pages' arrival order."""
    store = corpus.open_link_graph(spark, scratch.new_folder_path(spark, "link-graph"))
    corpus.follow_links(
        stream_table(spark, data_dir, "page_fetches"), store
    ).awaitTermination()
    return store.read("edges")


def stream_index_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the inverted index from a stream of documents."""
    store = open_corpus(spark, scratch.new_folder_path(spark, "corpus"))
    corpus.follow_documents(
        stream_table(spark, data_dir, "corpus_docs"), store
    ).awaitTermination()
    postings = indexing.read_index(store.snapshot()).weighted()
    return postings.select("doc_id", "word", "df", "weight")


def stream_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process each streamed search request exactly once and return the hits."""
    documents = read_table(spark, data_dir, "corpus_docs")
    index = tfidf.index_documents(documents)
    store = search.open_results_store(spark, scratch.new_folder_path(spark, "answers"))
    requests = stream_table(spark, data_dir, "search_log")
    search.start_search_stream(requests, index, documents, store).awaitTermination()
    return store.read("hits")


def stream_ols_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally fit the least-squares model to a stream of observations."""
    store = regression.open_model_store(spark, scratch.new_folder_path(spark, "model"))
    observations = stream_table(spark, data_dir, "observations")
    regression.start_regression_stream(
        observations, FEATURES, LABEL, store
    ).awaitTermination()
    return store.read("model")
