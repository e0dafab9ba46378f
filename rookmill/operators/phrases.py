"""Exact phrase search: find documents that contain a query's tokens consecutively and in order.

Duplicate phrases are evaluated once. The documents containing a phrase's rarest word are its
candidates, and its other words are looked up only in those, so a frequent word adds little cost
when the phrase also has a rare one.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rookmill.functions.text import tokenize
from rookmill.operators.joins import lookup
from rookmill.operators.retrieval import join_postings, top_k_per_bag
from rookmill.operators.search import DEFAULT_TOP_K, PAGERANK_WEIGHT, TEXT_WEIGHT
from rookmill.operators.tfidf import Index
from rookmill.sources import scratch


def search_phrases(index: Index, ranks: DataFrame, requests: DataFrame) -> DataFrame:
    """Return each request's ``top_k`` hits, scored as in ``search``.

    The postings must include ``positions``. ``occurrences`` includes overlapping matches, and
    ``first_position`` is the start of the first match.
    """
    queries = (
        requests.fillna({"top_k": DEFAULT_TOP_K})
        .filter("top_k > 0")
        .select("query_id", "top_k", tokenize("query_text").alias("phrase"))
        .distinct()
    )
    phrases = queries.groupBy("phrase").agg(
        F.min("query_id").alias("bag_id"), F.max("top_k").alias("depth")
    )
    tokens = phrases.selectExpr(
        "bag_id",
        "depth",
        "size(phrase) AS length",
        "posexplode(phrase) AS (place, word)",
    )
    rarity_rank = F.row_number().over(
        Window.partitionBy("bag_id").orderBy("df", "place")
    )
    # An unknown word has a null document frequency, so it sorts first and its phrase has no match.
    terms = lookup(tokens, index.words(), "word", "left").withColumn(
        "is_rarest", rarity_rank == 1
    )
    terms = scratch.save(terms, "terms")
    (max_k,) = terms.selectExpr("coalesce(max(depth), 1)").first()
    hits = top_k_per_bag(
        terms, lambda batch: _score_phrase_matches(batch, index.postings, ranks), max_k
    )
    return (
        lookup(lookup(queries, phrases.drop("depth"), "phrase"), hits, "bag_id")
        .filter("hit_rank <= top_k")
        .select(
            "query_id", "hit_rank", "doc_id", "score", "occurrences", "first_position"
        )
    )


def _score_phrase_matches(
    terms: DataFrame, postings: DataFrame, ranks: DataFrame
) -> DataFrame:
    postings = lookup(postings, terms.select("word").distinct(), "word", "left_semi")
    rarest = terms.filter("is_rarest").select("bag_id", "word", "df")
    candidates = join_postings(rarest, postings.select("word", "doc_id")).select(
        "bag_id", "doc_id"
    )
    starts_sql = (
        "aggregate(lists, lists[0], (common, more) -> array_intersect(common, more))"
    )
    matches = (
        lookup(lookup(candidates, terms, "bag_id"), postings, ["word", "doc_id"])
        .groupBy("bag_id", "depth", "length", "doc_id")
        .agg(
            F.expr(
                "collect_list(transform(positions, position -> position - place)) AS lists"
            ),
            F.expr("sum(tf * idf * idf) AS relevance"),
        )
        .filter("size(lists) = length")
        .withColumn("starts", F.expr(starts_sql))
        .filter("size(starts) > 0")
    )
    return lookup(
        matches, ranks.selectExpr("id AS doc_id", "pagerank"), "doc_id"
    ).selectExpr(
        "bag_id",
        "depth",
        "doc_id",
        f"{TEXT_WEIGHT}D * relevance + {PAGERANK_WEIGHT}D * pagerank AS score",
        "bigint(size(starts)) AS occurrences",
        "array_min(starts) AS first_position",
    )
