"""Suggest "did you mean" corrections for query terms that are missing from the index.

Uses the symmetric delete algorithm. Two words within edit distance 2 can be made equal by deleting
at most two characters from each, and so can their seven-character prefixes. Unknown and known words
are therefore equi-joined on at most 29 deletion variants per word, regardless of word length, and
edit distance is computed only for those candidate pairs.
"""

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rookmill.functions.text import tokenize
from rookmill.operators.joins import lookup, salted_join
from rookmill.operators.retrieval import join_postings
from rookmill.operators.tfidf import Index
from rookmill.sources import scratch

MAX_EDITS = 2
PREFIX_LENGTH = 7


def suggest_spelling(
    index: Index, requests: DataFrame, max_edits: int = MAX_EDITS
) -> DataFrame:
    """Return a suggestion for each ``query_id`` whose ``query_text`` has a correctable token.

    ``suggestion`` is the full corrected query and ``edits`` is the total edit distance.
    ``matches_before`` and ``matches_after`` count the documents containing any of the original and
    corrected tokens, respectively. Requests with identical tokens are processed once.
    """
    queries = requests.select(
        "query_id", F.array_join(tokenize("query_text"), " ").alias("asked")
    )
    queries = scratch.save(queries.filter("asked != ''").distinct(), "requests")
    tokens = queries.select("asked").distinct()
    tokens = tokens.select(
        "asked", F.posexplode(F.split("asked", " ")).alias("place", "word")
    )
    unknown_words = (
        tokens.select("word").distinct().join(index.word_stats, "word", "left_anti")
    )
    corrections = find_corrections(
        scratch.save(unknown_words, "unknown"), index.word_stats, max_edits
    )
    ordered_words = "sort_array(collect_list(struct(place, coalesce(correction, word) AS word))).word"
    suggestions = (
        lookup(tokens, corrections, "word", "left")
        .groupBy("asked")
        .agg(
            F.expr(f"array_join({ordered_words}, ' ') AS suggestion"),
            F.sum("edits").alias("edits"),
        )
    )
    suggestions = scratch.save(suggestions.filter("edits > 0"), "suggestions")

    texts = suggestions.selectExpr(
        "explode(array(asked, suggestion)) AS words"
    ).distinct()
    matches = scratch.save(count_matches(index, texts), "matches")
    for text_col, count_col in (
        ("asked", "matches_before"),
        ("suggestion", "matches_after"),
    ):
        suggestions = lookup(
            suggestions, matches.toDF(text_col, count_col), text_col, "left"
        ).fillna({count_col: 0})
    return lookup(queries, suggestions, "asked").selectExpr(
        "query_id",
        "suggestion",
        "int(edits) AS edits",
        "matches_before",
        "matches_after",
    )


def find_corrections(
    words: DataFrame, word_stats: DataFrame, max_edits: int = MAX_EDITS
) -> DataFrame:
    """Return ``(word, correction, edits)`` for distinct ``words`` within ``max_edits`` of a known word.

    Candidates are ranked by Levenshtein distance, with ties broken by highest document frequency
    and then alphabetically.
    """
    query_variants = scratch.save(
        _with_deletion_variants(words.select("word"), max_edits), "remainders"
    )
    vocab_variants = _with_deletion_variants(word_stats.select("word", "df"), max_edits)
    vocab_variants = lookup(
        vocab_variants,
        query_variants.select("remainder").distinct(),
        "remainder",
        "left_semi",
    )
    vocab_variants = scratch.save(
        vocab_variants.withColumnRenamed("word", "correction"), "remainders"
    )
    # Short variants are hot keys on both sides, so salt the join to limit skew.
    pairs = salted_join(query_variants, vocab_variants, ["remainder"])
    scored_pairs = pairs.withColumn(
        "edits", F.levenshtein("word", "correction", max_edits)
    )
    best_candidate = F.expr("min(struct(edits, -df, correction)) AS best")
    corrections = scored_pairs.filter("edits >= 0").groupBy("word").agg(best_candidate)
    return corrections.select("word", "best.correction", "best.edits")


def count_matches(index: Index, texts: DataFrame) -> DataFrame:
    """Count the documents matching any term of each distinct, space-separated ``words`` value.

    The most frequent term contributes its ``df`` directly. Only the other terms' documents are
    enumerated, excluding those that also contain that term. Texts with no matches are omitted.
    """
    terms = texts.selectExpr(
        "words", "explode(array_distinct(split(words, ' '))) AS word"
    )
    most_frequent_term = F.max(F.struct("df", "word")).over(
        Window.partitionBy("words")
    )["word"]
    terms = lookup(terms, index.word_stats, "word").withColumn(
        "commonest", most_frequent_term
    )
    terms = scratch.save(terms, "terms")
    postings = lookup(
        index.postings, terms.select("word").distinct(), "word", "left_semi"
    )
    postings = postings.select("word", "doc_id")

    other_term_docs = join_postings(terms.filter("word != commonest"), postings)
    other_term_docs = other_term_docs.selectExpr(
        "words", "commonest AS word", "doc_id"
    ).distinct()
    extra_matches = lookup(
        other_term_docs, postings, ["word", "doc_id"], "left_anti"
    ).selectExpr("words", "1L")
    partial_counts = (
        terms.filter("word = commonest").select("words", "df").union(extra_matches)
    )
    return partial_counts.groupBy("words").agg(F.sum("df").alias("matches"))


def _with_deletion_variants(words: DataFrame, max_edits: int) -> DataFrame:
    """Explode each word into its prefix variants (``remainder``) with up to ``max_edits`` deletions."""

    def build_deletion_expr(deleted: tuple[int, ...]) -> str:
        spans = zip((0, *deleted), (*deleted, PREFIX_LENGTH + 1))
        return " || ".join(
            f"substr(word, {start + 1}, {end - start - 1})" for start, end in spans
        )

    positions = range(1, PREFIX_LENGTH + 1)
    exprs = [
        build_deletion_expr(deleted)
        for n in range(max_edits + 1)
        for deleted in combinations(positions, n)
    ]
    variants = F.array_distinct(F.array(*map(F.expr, exprs)))
    return words.withColumn("remainder", F.explode_outer(variants))
