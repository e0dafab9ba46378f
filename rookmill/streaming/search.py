"""Process a stream of search requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rookmill.operators import search
from rookmill.operators.tfidf import Index
from rookmill.sources.schemas import SEARCH_REQUESTS
from rookmill.sources.store import Change, Store
from rookmill.streaming.sink import write_stream_to_store

TABLES = {
    "requests": SEARCH_REQUESTS,
    "hits": "query_id bigint, hit_rank int, doc_id bigint, score double",
    "rejected_requests": f"{SEARCH_REQUESTS}, reject_reason string",
}


def open_results_store(spark: SparkSession, path: str) -> Store:
    return Store(spark, path, TABLES)


def start_search_stream(
    requests: DataFrame,
    index: Index,
    documents: DataFrame,
    results_store: Store,
    every: str | None = None,
) -> StreamingQuery:
    """Write the hits for each ``query_id`` exactly once, even for duplicate or late requests."""

    def process_requests(txn: Change, batch_df: DataFrame) -> None:
        new_requests = txn.append_missing(
            "requests", batch_df.dropDuplicates(["query_id"]), ["query_id"]
        )
        txn.append(
            "rejected_requests", search.find_unknown_method_requests(new_requests)
        )
        hits = search.search(index, documents, new_requests)
        txn.append("hits", hits.withColumnRenamed("id", "doc_id"))

    return write_stream_to_store(
        requests, results_store, "search", process_requests, every
    )
