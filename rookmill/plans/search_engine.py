"""End-to-end search engine pipeline: crawl, index, rank, refresh and search a corpus."""

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from rookmill.functions.text import tokenize
from rookmill.operators import documents, search, spelling
from rookmill.operators.tfidf import Index
from rookmill.plans import crawling, indexing, ingest, ranking
from rookmill.sources.schemas import SEARCH_REQUESTS
from rookmill.sources.store import Store
from rookmill.sources.tables import small_table

log = logging.getLogger(__name__)

STAGES = ("crawl", "index", "rank")
REPORTED_DOCUMENTS = 5


def run_pipeline(
    corpus: Store,
    start_urls: DataFrame,
    source: crawling.PageSource,
    max_depth: int | None = crawling.MAX_DEPTH,
    budget: int | None = None,
    last_stage: str = STAGES[-1],
) -> list[str]:
    """Run the stages up to ``last_stage`` whose output is missing, and return those that ran.

    Each stage commits atomically and its status is derived from the corpus alone, so calling this
    again resumes an interrupted run.
    """
    stage_runners = {
        "crawl": lambda: crawling.crawl_into_corpus(
            corpus, start_urls, source, max_depth, budget
        ),
        "index": lambda: indexing.build_index(corpus),
        "rank": lambda: ranking.rank_by_vertex_program(corpus),
    }
    # One readiness check is enough, since no stage's output makes a later stage appear complete.
    pending_stages = list(STAGES[: STAGES.index(last_stage) + 1])
    if not corpus.snapshot().is_empty("documents"):
        readiness = get_readiness(corpus)
        pending_stages = [
            stage for stage in pending_stages if not readiness[f"{stage}_done"]
        ]
    log.info("stages to run: %s", ", ".join(pending_stages) or "none")
    for stage in pending_stages:
        stage_runners[stage]()
    if last_stage == STAGES[-1]:
        for doc in documents.get_top_ranked_documents(
            corpus.read("documents"), REPORTED_DOCUMENTS
        ).collect():
            log.info(
                "%d. %s (%s), rank %.6f", doc.place, doc.title, doc.url, doc.pagerank
            )
    return pending_stages


def refresh_corpus(corpus: Store, fetches: DataFrame) -> None:
    """Ingest new fetches, index pending documents and recompute ranks. Safe to retry."""
    ingest.ingest_fetches(corpus, fetches)
    indexing.update_index(corpus)
    ranking.rank_by_vertex_program(corpus)


def get_readiness(corpus: Store) -> Row:
    tables = map(corpus.snapshot().read, ("documents", "links", "postings"))
    return documents.check_readiness(*tables).first()


def get_statistics(corpus: Store) -> Row:
    tables = map(corpus.snapshot().read, ("documents", "links", "postings"))
    return documents.compute_corpus_statistics(*tables).first()


def run_search(
    index: Index,
    indexed_documents: DataFrame,
    queries: str | DataFrame,
    method: str = search.METHODS[0],
    top_k: int = search.DEFAULT_TOP_K,
    miss_share: float = 0.0,
) -> DataFrame:
    """Run a single query string, using ``method`` and ``top_k``, or a DataFrame of requests.

    An unknown method raises ``ValueError`` for a single query. In a DataFrame, such requests are
    counted in the log and return no hits.
    """
    if isinstance(queries, str):
        if method not in search.METHODS:
            raise ValueError(
                f"the search method must be one of {search.METHODS}, not {method!r}"
            )
        request = (1, None, queries, method, top_k)
        queries = small_table(
            indexed_documents.sparkSession, [request], SEARCH_REQUESTS
        )
        # The query terms are known up front, so push the filter down to the Parquet scan.
        is_query_term = F.col("word").isin(
            queries.select(tokenize("query_text")).first()[0]
        )
        index = replace(
            index,
            postings=index.postings.filter(is_query_term),
            word_stats=index.word_stats.filter(is_query_term),
        )
    return search.search(index, indexed_documents, queries, miss_share)


def suggest_corrections(index: Index, queries: str | DataFrame) -> DataFrame:
    """Suggest spelling corrections for a single query (``query_id`` 1) or a DataFrame of requests."""
    if isinstance(queries, str):
        schema = "query_id bigint, query_text string"
        queries = small_table(index.postings.sparkSession, [(1, queries)], schema)
    return spelling.suggest_spelling(index, queries)


def search_corpus(corpus: Store, queries: str | DataFrame, **options) -> DataFrame:
    """Call ``run_search`` on a consistent snapshot of the stored index and documents."""
    snapshot = corpus.snapshot()
    return run_search(
        indexing.read_index(snapshot), snapshot.read("documents"), queries, **options
    )
