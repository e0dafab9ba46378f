"""Run a table of search requests against an index in one batch job.

Requests with the same words, in any order or case, are deduplicated into one bag of words and
scored once, so a very frequent query costs no more than any other.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rookmill.functions.text import tokenize
from rookmill.operators.documents import select_document_details
from rookmill.operators.joins import lookup
from rookmill.operators.retrieval import (
    QuerySize,
    join_postings,
    retrieve_top_documents,
)
from rookmill.operators.tfidf import Index, count_words
from rookmill.sources import scratch

log = logging.getLogger(__name__)

# Supported search methods. Both return the same hits, so they share one query plan.
METHODS = ("doc_at_a_time", "term_at_a_time")
DEFAULT_TOP_K = 10

# score = TEXT_WEIGHT * sum(weight * idf) + PAGERANK_WEIGHT * pagerank
TEXT_WEIGHT = 0.7
PAGERANK_WEIGHT = 30.0


def find_unknown_method_requests(requests_df: DataFrame) -> DataFrame:
    """Return the distinct requests that ``search`` rejects, with their ``reject_reason``."""
    rejected_df = requests_df.filter(
        ~F.col("search_method").isin(*METHODS)
    ).dropDuplicates(["query_id"])
    return rejected_df.withColumn("reject_reason", F.lit("unknown_method"))


def search(
    index: Index,
    documents_df: DataFrame,
    requests_df: DataFrame,
    miss_share: float = 0.0,
    prune: bool | None = None,
) -> DataFrame:
    """Return each request's ``top_k`` documents, ranked by text relevance blended with PageRank.

    A document matches if it contains any query token, and a repeated token counts each time.
    Scores are always exact; ``miss_share`` is the maximum fraction of hits that may be replaced by
    lower-scoring ones to save work. Requests with an unknown method are logged and get no hits.
    """
    is_rejected = F.coalesce(~F.col("search_method").isin(*METHODS), F.lit(False))
    queries_df = _tokenize_requests(
        requests_df.withColumn("is_rejected", is_rejected), "top_k", "is_rejected"
    )
    queries_df, (n_rejected,) = scratch.save_with_metrics(
        queries_df, "requests", "count_if(is_rejected)"
    )
    if n_rejected:
        log.warning("rejected %d requests with an unknown search method", n_rejected)
    valid_df = queries_df.fillna({"top_k": DEFAULT_TOP_K}).filter(
        "top_k > 0 AND NOT is_rejected"
    )
    bags = _Bags.of(index, valid_df)
    impacts_df = _blended_impacts(bags.postings, documents_df)
    hits_df = bags.best(impacts_df, prune, miss_share)
    enriched_df = lookup(
        hits_df.withColumnRenamed("doc_id", "id"),
        select_document_details(documents_df),
        "id",
    )
    return bags.hand_out(enriched_df).selectExpr(
        "query_id",
        "hit_rank",
        "id",
        "url",
        "title",
        "pagerank",
        "score",
        "tokens AS matched_words",
    )


def search_by_weight_sum(
    index: Index, requests_df: DataFrame, k: int = 100
) -> DataFrame:
    """Return each request's top ``k`` documents by the summed weight of its distinct tokens."""
    queries_df = _tokenize_requests(requests_df).withColumns(
        {"tokens": F.array_distinct("tokens"), "top_k": F.lit(k)}
    )
    bags = _Bags.of(index, queries_df)
    hits_df = bags.best(_impacts(bags.postings, "weight", "0D"))
    return bags.hand_out(hits_df).select("query_id", "hit_rank", "doc_id", "score")


def measure_pagerank_effect(
    index: Index, documents_df: DataFrame, requests_df: DataFrame, k: int = 10
) -> DataFrame:
    """Compare each request's top ``k`` under text-only and PageRank-blended scoring."""
    bags = _Bags.of(
        index, _tokenize_requests(requests_df).withColumn("top_k", F.lit(k))
    )
    text_hits_df = bags.best(_impacts(bags.postings, "weight * idf", "0D"))
    blended_hits_df = bags.best(_blended_impacts(bags.postings, documents_df))
    hits_df = text_hits_df.selectExpr(
        "bag_id", "doc_id", "hit_rank AS text_rank", "score"
    ).join(
        blended_hits_df.selectExpr(
            "bag_id", "doc_id", "hit_rank AS blended_rank", "relevance"
        ),
        ["bag_id", "doc_id"],
        "full",
    )
    enriched_df = lookup(
        hits_df, documents_df.selectExpr("id AS doc_id", "pagerank"), "doc_id"
    )
    text_score = F.coalesce("score", F.col("relevance") / TEXT_WEIGHT)
    return lookup(bags.requests, enriched_df, "bag_id").select(
        "query_id",
        "doc_id",
        text_score.alias("text_score"),
        (TEXT_WEIGHT * text_score + PAGERANK_WEIGHT * F.col("pagerank")).alias("score"),
        "text_rank",
        "blended_rank",
    )


def candidates(index: Index, requests_df: DataFrame) -> DataFrame:
    """Return all matching documents for each distinct query text, with their shared word count."""
    distinct_words = F.explode(F.array_distinct(tokenize("query_text"))).alias("word")
    terms_df = (
        requests_df.select("query_text").distinct().select("query_text", distinct_words)
    )
    terms_df = scratch.save(lookup(terms_df, index.word_stats, "word"), "terms")
    postings_df = lookup(
        index.postings, terms_df.select("word").distinct(), "word", "left_semi"
    )
    matches_df = join_postings(terms_df, postings_df.select("word", "doc_id"))
    return matches_df.groupBy("query_text", "doc_id").agg(
        F.expr("int(count(*)) AS shared_words")
    )


def resolve_query_terms(word_stats: DataFrame, requests_df: DataFrame) -> DataFrame:
    """Return each in-vocabulary query token with its position and document frequency (``df``)."""
    tokens_df = _deduplicate_requests(requests_df).select(
        "query_id", F.posexplode(tokenize("query_text")).alias("ahead", "word")
    )
    matched_df = lookup(tokens_df, word_stats, "word")
    return matched_df.selectExpr("query_id", "ahead + 1 AS token_no", "word", "df")


def find_unknown_words(word_stats: DataFrame, requests_df: DataFrame) -> DataFrame:
    """Return out-of-vocabulary query words with their total and zero-result query counts."""
    words_df = _deduplicate_requests(requests_df, "asked_at").select(
        "query_id",
        "asked_at",
        F.explode(F.array_distinct(tokenize("query_text"))).alias("word"),
    )
    return (
        lookup(words_df, word_stats, "word", "left")
        .withColumn("is_empty", F.expr("count(df) OVER (PARTITION BY query_id) = 0"))
        .filter("df IS NULL")
        .groupBy("word")
        .agg(
            F.count("*").alias("queries"),
            F.count_if("is_empty").alias("empty_queries"),
            F.max("asked_at").alias("last_asked_at"),
        )
    )


@dataclass(frozen=True)
class _Bags:
    """Requests with their ``bag_id``, the indexed terms of each bag, and those terms' postings."""

    requests: DataFrame
    terms: DataFrame
    postings: DataFrame
    extent: QuerySize

    @classmethod
    def of(cls, index: Index, queries_df: DataFrame) -> "_Bags":
        queries_df = queries_df.withColumn(
            "bag", F.expr("concat_ws(' ', sort_array(tokens))")
        )
        bags_df = queries_df.groupBy("bag").agg(
            F.min("query_id").alias("bag_id"), F.max("top_k").alias("depth")
        )
        words_df = count_words(bags_df, "split(bag, ' ')", "bag_id", "depth", "bag")
        # Keep the join key on each bag's first word, indexed or not, to map requests to a bag_id.
        words_df = lookup(words_df, index.words(), "word", "left").selectExpr(
            *("bag_id", "depth", "word", "occurrences AS repeats", "df", "idf"),
            "if(first_position = 0, bag, NULL) AS bag",
        )
        words_df, metrics = scratch.save_with_metrics(
            words_df, "terms", *QuerySize.AGGREGATES
        )
        terms_df = words_df.filter("df IS NOT NULL").drop("bag")
        postings_df = index.weighted_for(terms_df.select("word", "idf").distinct())
        requests_df = lookup(queries_df, words_df.select("bag", "bag_id"), "bag")
        return cls(requests_df, terms_df.drop("idf"), postings_df, QuerySize(*metrics))

    def best(
        self, impacts_df: DataFrame, prune: bool | None = None, miss_share: float = 0.0
    ) -> DataFrame:
        return retrieve_top_documents(
            self.terms, impacts_df, self.extent, prune, self.requests, miss_share
        )

    def hand_out(self, hits_df: DataFrame) -> DataFrame:
        """Join each bag's hits back to its requests, limited to each request's ``top_k``."""
        return lookup(self.requests, hits_df, "bag_id").filter("hit_rank <= top_k")


def _deduplicate_requests(requests_df: DataFrame, *extra_cols: str) -> DataFrame:
    return requests_df.select("query_id", "query_text", *extra_cols).distinct()


def _tokenize_requests(requests_df: DataFrame, *extra_cols: str) -> DataFrame:
    return _deduplicate_requests(requests_df, *extra_cols).withColumn(
        "tokens", tokenize("query_text")
    )


def _blended_impacts(postings_df: DataFrame, documents_df: DataFrame) -> DataFrame:
    enriched_df = lookup(
        postings_df, documents_df.selectExpr("id AS doc_id", "pagerank"), "doc_id"
    )
    return _impacts(
        enriched_df, f"{TEXT_WEIGHT}D * weight * idf", f"{PAGERANK_WEIGHT}D * pagerank"
    )


def _impacts(postings_df: DataFrame, value_expr: str, prior_expr: str) -> DataFrame:
    return postings_df.selectExpr(
        "word", "doc_id", f"{value_expr} AS value", f"{prior_expr} AS prior"
    )
