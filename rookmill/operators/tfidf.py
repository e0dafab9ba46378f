"""The TF-IDF inverted index.

A posting stores only its term frequency, which depends solely on its own document. Its weight,
``tf * idf``, is computed at read time from the word statistics. Adding documents therefore updates
the weights of all existing documents without rewriting their postings.
"""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rookmill.functions.sketches import distinct_sketch
from rookmill.functions.text import tokenize
from rookmill.operators.joins import anti_join, lookup
from rookmill.operators.ordering import order_by_score_desc, with_row_number, top_k
from rookmill.operators.partitioning import fits_broadcast, is_small, spread
from rookmill.sources import scratch

# A word is broadcast if it accounts for at least 1/N of all postings, so at most N words qualify.
MAX_BROADCAST_WORDS = 500_000
MAX_BROADCAST_WORD_LENGTH = 32

_WEIGHT = "coalesce(fixed_weight, tf * idf)"


@dataclass(frozen=True)
class Index:
    """``postings`` and ``word_stats`` for ``size`` documents, including those with no tokens.

    A non-null ``fixed_weight`` on a posting overrides its computed TF-IDF weight.
    """

    postings: DataFrame
    word_stats: DataFrame
    size: int

    def words(self) -> DataFrame:
        return with_idf(self.word_stats, self.size)

    def weighted(self) -> DataFrame:
        """Return all postings with their ``df``, ``idf`` and ``weight``.

        Most postings belong to a few frequent words. Those words are broadcast regardless of
        vocabulary size, so their postings aren't shuffled and the remaining join has no hot keys.
        """
        words = self.words()
        if fits_broadcast(self.word_stats):
            return self.weighted_for(F.broadcast(words))
        min_doc_freq = self.postings.selectExpr(
            f"count(*) / {MAX_BROADCAST_WORDS}"
        ).scalar()
        is_frequent = (F.col("df") >= min_doc_freq) & (
            F.length("word") <= MAX_BROADCAST_WORD_LENGTH
        )
        frequent_words = F.broadcast(words.filter(is_frequent))
        remaining_postings = self.postings.join(frequent_words, "word", "left_anti")
        joined = self.postings.join(frequent_words, "word").unionByName(
            lookup(remaining_postings, words, "word")
        )
        return joined.withColumn("weight", F.expr(_WEIGHT))

    def weighted_for(self, words: DataFrame) -> DataFrame:
        """Return the postings for the given ``(word, idf)`` rows, with their ``weight``."""
        return lookup(self.postings, words, "word").withColumn(
            "weight", F.expr(_WEIGHT)
        )


def count_words(df: DataFrame, tokens: str, *keep_cols: str) -> DataFrame:
    """Compute ``occurrences``, ``tf`` and positions for each distinct word in a row's ``tokens``.

    Words are counted within each row, as run lengths in the sorted array, to avoid a shuffle.
    """
    sorted_words = f"sort_array(transform({tokens}, (word, place) -> struct(word, place))) AS _words"
    run_bounds = """filter(sequence(0, size(_words)),
        i -> i IN (0, size(_words)) OR _words[i].word != _words[i - 1].word) AS _bounds"""
    return (
        df.selectExpr(*keep_cols, sorted_words)
        .selectExpr("*", run_bounds)
        .selectExpr("*", "posexplode(slice(_bounds, 2, size(_bounds))) AS (_run, _end)")
        .selectExpr(
            *keep_cols,
            "_words[_bounds[_run]].word AS word",
            "bigint(_end - _bounds[_run]) AS occurrences",
            "(_end - _bounds[_run]) / size(_words) AS tf",
            "_words[_bounds[_run]].place AS first_position",
            "slice(_words, _bounds[_run] + 1, _end - _bounds[_run]).place AS positions",
        )
    )


def compute_term_frequencies(
    documents: DataFrame, already_spread: bool = False
) -> DataFrame:
    """Build postings for ``documents``: one row per ``doc_id`` and distinct ``word``."""
    texts = documents.select("id", "content")
    texts = texts if already_spread else spread(texts)
    tokens = texts.select(
        F.col("id").alias("doc_id"), tokenize("content").alias("tokens")
    )
    postings = count_words(tokens, "tokens", "doc_id")
    return postings.withColumn("fixed_weight", F.lit(None).cast("double"))


def compute_document_frequencies(postings: DataFrame) -> DataFrame:
    return postings.groupBy("word").agg(F.count("*").alias("df"))


def with_idf(word_stats: DataFrame, documents: int) -> DataFrame:
    """Return ``(word, df, idf)`` with the smoothed ``idf = ln((documents + 1) / (df + 1)) + 1``."""
    return word_stats.selectExpr(
        "word", "df", f"ln({documents + 1} / (df + 1)) + 1 AS idf"
    )


def compute_word_stats(documents: DataFrame) -> DataFrame:
    """Compute ``(word, df)`` directly from document text, without building postings."""
    distinct_words = F.explode(F.array_distinct(tokenize("content"))).alias("word")
    return compute_document_frequencies(
        spread(documents.select("content")).select(distinct_words)
    )


def index_documents(documents: DataFrame) -> Index:
    """Build a temporary index of ``documents`` in the scratch folder, reading their text once."""
    postings = compute_term_frequencies(documents).drop("occurrences", "positions")
    postings = scratch.save(postings, "postings")
    word_stats = scratch.save(compute_document_frequencies(postings), "word-stats")
    return Index(postings, word_stats, documents.count())


def summarize_words(postings: DataFrame) -> DataFrame:
    """Return each word's ``df`` and first occurrence, in ascending document id order."""
    return postings.groupBy("word").agg(
        F.count("*").alias("df"),
        F.min("doc_id").alias("first_doc_id"),
        F.min_by("first_position", "doc_id").alias("first_position"),
    )


def build_new_vocabulary_rows(
    vocabulary: DataFrame, summaries: DataFrame, first_id: int, count: int
) -> DataFrame:
    """Assign ids to the new words among ``count`` word summaries, in order of first occurrence."""
    new_words = anti_join(vocabulary, summaries, ["word"])
    return with_row_number(
        new_words, ["first_doc_id", "first_position"], "word_id", first_id, count
    )


def aggregate_df_deltas(changes: DataFrame) -> DataFrame:
    """Sum signed ``(word, df)`` deltas by word, dropping words that net to zero."""
    return changes.groupBy("word").agg(F.sum("df").alias("df")).filter("df != 0")


def apply_df_deltas(word_stats: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply signed ``df`` deltas. If ``changes`` is small, only the affected words are shuffled."""
    if not is_small(changes):
        return aggregate_df_deltas(word_stats.union(changes))
    updated_stats = aggregate_df_deltas(
        word_stats.join(changes, "word", "left_semi").union(changes)
    )
    return word_stats.join(changes, "word", "left_anti").union(updated_stats)


def compute_weight_drift(index: Index) -> DataFrame:
    """Return words a rebuild would change, with stored and actual ``df`` and max relative weight error."""
    rebuilt = replace(
        index, word_stats=compute_document_frequencies(index.postings)
    ).weighted()
    max_drift = F.expr("max(abs(weight / (tf * idf) - 1)) AS max_drift")
    return (
        index.word_stats.withColumnRenamed("df", "stored_df")
        .join(rebuilt.groupBy("word", "df").agg(max_drift), "word")
        .filter("stored_df != df OR max_drift > 1e-9")
    )


def extract_keywords(index: Index, k: int = 5) -> DataFrame:
    """Return each document's top ``k`` words by weight, breaking ties alphabetically."""
    top_words = top_k(
        index.weighted(),
        "doc_id",
        order_by_score_desc("weight", "word"),
        k,
        "word_rank",
    )
    return top_words.select("doc_id", "word_rank", "word", "weight")


def estimate_vocabulary(documents: DataFrame, error: float = 0.03) -> DataFrame:
    """Count documents and tokens and estimate distinct words for indexed, pending and all documents."""
    tokens = spread(documents.select("indexed", "content")).select(
        "indexed", F.posexplode_outer(tokenize("content")).alias("place", "word")
    )
    stats_by_status = tokens.groupBy("indexed").agg(
        F.expr("count_if(coalesce(place, 0) = 0) AS documents"),
        F.count("word").alias("tokens"),
        distinct_sketch(F.col("word"), error).alias("sketch"),
    )
    doc_sets = [
        f"""struct('{name}' AS doc_set,
            coalesce(sum(documents) FILTER (WHERE {predicate}), 0) AS documents,
            coalesce(sum(tokens) FILTER (WHERE {predicate}), 0) AS tokens,
            hll_sketch_estimate(hll_union_agg(sketch) FILTER (WHERE {predicate})) AS words)"""
        for name, predicate in (
            ("indexed", "indexed"),
            ("pending", "NOT indexed"),
            ("all", "true"),
        )
    ]
    return stats_by_status.selectExpr(f"inline(array({', '.join(doc_sets)}))")
