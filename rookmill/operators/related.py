"""Find each document's nearest neighbors by the cosine similarity of their index weights.

Documents with identical weights are searched as one equivalence class, so duplicates add no work
and are never missed. Initial candidates are generated in linear time from the usual source of high
similarity: a word with a high weight in both documents. Each is scored exactly over all words.

These candidates set a similarity threshold, and an exact search adds every neighbor that could
reach it. That search is skipped only for the most expensive documents, and only for as many as the
recall target allows even if all their initial candidates were wrong.

Comparing a pair shuffles only the shorter of its two vectors. The exact search produces many pairs,
so it first filters them with sketches (three bytes per word) that give an upper bound on the
cosine. Full vectors are shuffled only for the few pairs that may change a top-k list.
"""

from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rookmill.functions.sketches import set_fingerprint
from rookmill.operators.joins import lookup, salted_join
from rookmill.operators.ordering import SCORE_MARGIN, order_by_score_desc, top_k
from rookmill.operators.tfidf import MAX_BROADCAST_WORDS, Index
from rookmill.sources import scratch

# A sketch stores the top 16 bits of each word's hash and the square root of its weight relative to
# the document's maximum, quantized to SKETCH_LEVELS levels.
SKETCH_SHIFT = 48
SKETCH_LEVELS = 255
# Approximate number of vector entries, over both sides, that a worker compares at a time.
WORDS_PER_SLICE = 2**16

_A_IS_SHORTER = "size_a < size_b OR size_a = size_b AND a < b AS a_is_shorter"


def find_related_documents(
    index: Index,
    k: int = 5,
    min_similarity: float = 0.3,
    min_recall: float = 0.9,
    effort: int = 8,
) -> DataFrame:
    """Return ``(id, related_id, similarity, place)`` for up to ``k`` neighbors per document.

    At least ``min_recall`` of the true nearest neighbors are found; use 1 for an exact result.
    ``effort`` controls initial candidate generation: it is both the number of top-weighted words
    looked up per document and the number of top-weighted documents considered per word.
    """
    classes = _EquivalenceClasses(index, k, min_similarity)
    initial_df = scratch.save(
        _generate_initial_candidates(classes.leaders, 2 * k, effort), "proposed-pairs"
    )
    neighbors_df = classes.best_partners(initial_df)
    thresholds_df = classes.bars(neighbors_df)
    candidates_df = _generate_bounded_candidates(
        classes, neighbors_df, thresholds_df, min_recall
    )
    unscored_df = candidates_df.join(initial_df, ["a", "b"], "left_anti")
    neighbors_df = classes.best_partners(
        _prune_pairs_by_sketch(classes.leaders, thresholds_df, unscored_df),
        known=neighbors_df,
    )
    related_df = lookup(classes.members, neighbors_df.drop("place"), "class").filter(
        "id != related_id"
    )
    top_df = top_k(
        related_df, "id", order_by_score_desc("similarity", "related_id"), k, "place"
    )
    return top_df.select("id", "related_id", "similarity", "place")


class _EquivalenceClasses:
    """Groups of ``members`` with identical vectors, each represented by one row in ``leaders``."""

    def __init__(self, index: Index, k: int, min_similarity: float):
        self.index = index
        self.k = k
        self.min_similarity = min_similarity
        by_document = index.weighted().groupBy(F.col("doc_id").alias("id"))
        members_df = by_document.agg(set_fingerprint("word", "weight").alias("class"))
        self.members = scratch.save(members_df, "members")
        # Ties are broken by smallest id, so only a class's first k + 1 members can be neighbors.
        by_class = top_k(self.members, "class", ["id"], k + 1, "place").groupBy("class")
        representatives_df = by_class.agg(
            F.min("id").alias("id"), F.collect_list("id").alias("stand_ins")
        )
        # The vectors are already partitioned by id, so this join doesn't reshuffle them.
        leaders_df = _vectors(index).join(representatives_df.hint("shuffle_hash"), "id")
        self.leaders = scratch.save(
            leaders_df.withColumn("size", F.size("words")), "vectors"
        )

    def best_partners(
        self, pairs_df: DataFrame, known: DataFrame | None = None
    ) -> DataFrame:
        """Score leader pairs ``(a, b)`` and save each class's top documents, including its own."""
        for side in "ab":
            leader_expr = f"struct(class, stand_ins, words, units) AS of_{side}"
            pairs_df = lookup(
                pairs_df, self.leaders.selectExpr(f"id AS {side}", leader_expr), side
            )
        both_directions = "array(struct(of_a.class, of_b.stand_ins), struct(of_b.class, of_a.stand_ins))"
        scored_df = (
            pairs_df.withColumn(
                "similarity", F.least(_dot_product("of_a", "of_b"), F.lit(1.0))
            )
            .selectExpr(f"inline({both_directions})", "similarity")
            .union(self.leaders.selectExpr("class", "stand_ins", "1D"))
            .filter(F.col("similarity") >= self.min_similarity)
            .selectExpr("class", "explode(stand_ins) AS related_id", "similarity")
        )
        if known is not None:
            scored_df = scored_df.union(known.drop("place")).dropDuplicates(
                ["class", "related_id"]
            )
        top_df = top_k(
            scored_df,
            "class",
            order_by_score_desc("similarity", "related_id"),
            self.k + 1,
            "place",
        )
        return scratch.save(top_df, "partners")

    def bars(self, neighbors_df: DataFrame) -> DataFrame:
        """Return each leader's ``id`` and the similarity threshold (``bar``) to enter its top k."""
        cutoff_df = neighbors_df.filter(F.col("place") > self.k).select(
            "class", "similarity"
        )
        threshold_expr = (
            f"coalesce(similarity, {self.min_similarity}) - {SCORE_MARGIN} AS bar"
        )
        return scratch.save(
            self.leaders.join(cutoff_df, "class", "left").selectExpr(
                "id", threshold_expr
            ),
            "bars",
        )


def _vectors(index: Index) -> DataFrame:
    """Build one sparse vector per document, omitting words that occur in no other document.

    Each is stored as three parallel arrays: ``words`` (hashes), ``units`` (L2-normalized weights)
    and ``reaches`` (prefix norms of the units, covering a word and all more frequent ones).
    """
    prefix_norm = (
        "sqrt(sum(weight * weight) OVER (PARTITION BY doc_id ORDER BY df DESC, word))"
    )
    shared_only = "FILTER (WHERE df > 1)"
    return (
        index.weighted()
        .withColumn("reach", F.expr(prefix_norm))
        .groupBy(F.col("doc_id").alias("id"))
        .agg(
            F.expr(f"collect_list(xxhash64(word)) {shared_only} AS words"),
            F.expr(
                f"transform(collect_list(weight) {shared_only}, x -> x / max(reach)) AS units"
            ),
            F.expr(
                f"transform(collect_list(reach) {shared_only}, x -> x / max(reach)) AS reaches"
            ),
        )
    )


def _generate_initial_candidates(
    leaders_df: DataFrame, max_per_doc: int, effort: int
) -> DataFrame:
    """Return the pairs with the largest partial dot products over their top-weighted words."""
    top_words_expr = f"slice(sort_array(arrays_zip(units, words), false), 1, {effort})"
    top_words_df = leaders_df.selectExpr(
        "id", "size", f"inline({top_words_expr}) AS (unit, word)"
    )
    top_docs_df = top_k(top_words_df, "word", [F.desc("unit"), "id"], effort, "place")
    overlaps_df = (
        lookup(
            top_words_df.selectExpr(
                "word", "id AS a", "unit AS unit_a", "size AS size_a"
            ),
            top_docs_df.selectExpr(
                "word", "id AS b", "unit AS unit_b", "size AS size_b"
            ),
            "word",
        )
        .filter("a != b")
        .selectExpr("a", "b", _A_IS_SHORTER, "unit_a * unit_b AS product")
        # Partition by a so that the aggregation and the top-k share one shuffle.
        .repartition("a")
        .groupBy("a", "b", "a_is_shorter")
        .agg(F.sum("product").alias("overlap"))
    )
    return _canonicalize_pairs(
        top_k(
            overlaps_df, "a", order_by_score_desc("overlap", "b"), max_per_doc, "place"
        )
    )


def _generate_bounded_candidates(
    classes: _EquivalenceClasses,
    neighbors_df: DataFrame,
    thresholds_df: DataFrame,
    min_recall: float,
) -> DataFrame:
    """Return pairs that could tie or beat the current neighbors, enough to meet ``min_recall``.

    By the Cauchy-Schwarz inequality a cosine is at most the product of the two prefix norms at the
    rarest shared word (Anastasiu and Karypis, ICDE 2014), which prunes most frequent words.
    """
    entries_expr = "inline(arrays_zip(words, reaches)) AS (word, reach)"
    probes_df = (
        classes.leaders.join(thresholds_df, "id")
        .selectExpr("id", "bar", "size AS size_a", entries_expr)
        .selectExpr("word", "id AS a", "size_a", "bar / reach AS least_reach")
        .filter("least_reach <= 1")
    )
    probes_df = scratch.save(probes_df, "wanted-words")
    min_norms_df = probes_df.groupBy("word").agg(F.min("least_reach").alias("demand"))
    postings_df = classes.leaders.selectExpr("id AS b", "size AS size_b", entries_expr)
    eligible_df = scratch.save(
        _filter_by_word_threshold(postings_df, min_norms_df, classes.index.word_stats),
        "offered-words",
    )
    probes_df = _skip_costliest_documents(
        classes, neighbors_df, probes_df, eligible_df, min_recall
    )
    matches_df = salted_join(probes_df, eligible_df, ["word"]).filter(
        "a != b AND reach >= least_reach"
    )
    return _canonicalize_pairs(matches_df.selectExpr("a", "b", _A_IS_SHORTER))


def _filter_by_word_threshold(
    postings_df: DataFrame, min_norms_df: DataFrame, word_stats: DataFrame
) -> DataFrame:
    """Keep postings that meet their word's minimum prefix norm.

    Thresholds for frequent words are broadcast to avoid shuffling their postings.
    """
    min_doc_freq = word_stats.selectExpr(f"sum(df) / {MAX_BROADCAST_WORDS}").scalar()
    frequent_df = word_stats.filter(F.col("df") >= min_doc_freq).selectExpr(
        "xxhash64(word) AS word"
    )
    frequent_norms_df = min_norms_df.join(F.broadcast(frequent_df), "word", "left_semi")
    rare_df = lookup(
        postings_df.join(F.broadcast(frequent_df), "word", "left_anti"),
        min_norms_df,
        "word",
    )
    joined_df = postings_df.join(F.broadcast(frequent_norms_df), "word").unionByName(
        rare_df
    )
    return joined_df.filter("reach >= demand").drop("demand")


def _canonicalize_pairs(pairs_df: DataFrame) -> DataFrame:
    """Order each pair ``(a, b)`` so that ``a`` has the shorter vector, then deduplicate."""
    pair_exprs = "if(a_is_shorter, a, b) AS a", "if(a_is_shorter, b, a) AS b"
    return pairs_df.selectExpr(*pair_exprs).distinct()


def _prune_pairs_by_sketch(
    leaders_df: DataFrame, thresholds_df: DataFrame, pairs_df: DataFrame
) -> DataFrame:
    """Keep the pairs whose cosine upper bound meets either document's threshold.

    Weights are rounded up and sorted descending, so a hash collision matches the largest weight.
    The sketch dot product therefore never underestimates, and there are no false negatives.
    """
    level_expr = (
        f"least(ceil({SKETCH_LEVELS} * sqrt(unit / own[0].units)), {SKETCH_LEVELS})"
    )
    sorted_df = leaders_df.selectExpr(
        "id", "sort_array(arrays_zip(units, words), false) AS own"
    )
    sketches_df = sorted_df.selectExpr(
        "id",
        "get(own, 0).units AS heaviest",
        f"transform(own.words, word -> smallint(shiftright(word, {SKETCH_SHIFT}))) AS words",
        f"transform(own.units, unit -> tinyint({level_expr} - 128)) AS units",
    )
    sketches_df = scratch.save(sketches_df.join(thresholds_df, "id"), "sketches")
    for side in "ab":
        sketch_expr = f"struct(bar, heaviest, words, units) AS of_{side}"
        pairs_df = lookup(
            pairs_df,
            sketches_df.selectExpr(f"id AS {side}", sketch_expr).hint("merge"),
            side,
        )

    def decode_sketch(
        hashes: np.ndarray, levels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Shift hashes to free the low 32 bits for the row index, and dequantize the weights."""
        return hashes.astype(np.int64) << 32, ((levels + 128.0) / SKETCH_LEVELS) ** 2

    upper_bound = _dot_product("of_a", "of_b", decode_sketch) * F.expr(
        "of_a.heaviest * of_b.heaviest"
    )
    is_candidate = upper_bound >= F.least("of_a.bar", "of_b.bar")
    return scratch.save(pairs_df.filter(is_candidate).select("a", "b"), "close-pairs")


def _skip_costliest_documents(
    classes: _EquivalenceClasses,
    neighbors_df: DataFrame,
    probes_df: DataFrame,
    postings_df: DataFrame,
    min_recall: float,
) -> DataFrame:
    """Drop the most expensive documents' probes while still guaranteeing ``min_recall``.

    A searched document yields at least as many true neighbors as it currently has; a skipped one
    is assumed to miss all ``k``.
    """
    fanout_df = lookup(probes_df, postings_df.groupBy("word").count(), "word")
    costs_df = fanout_df.groupBy(F.col("a").alias("id")).agg(
        F.sum("count").alias("cost")
    )
    # Subtract the self-match from each neighbor list.
    neighbor_counts_df = neighbors_df.groupBy("class").agg(
        F.expr("count(*) - 1 AS proposed")
    )
    searches_df = (
        costs_df.join(classes.members, "id")
        .join(classes.members.groupBy("class").count(), "class")
        .join(neighbor_counts_df, "class")
        .selectExpr(
            "id AS a", "floor(4 * log2(cost / count)) AS grade", "count", "proposed"
        )
    )
    searches_df = scratch.save(searches_df, "searches")
    # Safe to collect: grades are log-scale buckets of 64-bit counts, a few hundred at most.
    agg_exprs = F.sum("count"), F.expr("sum(count * proposed)")
    buckets = sorted(
        searches_df.groupBy("grade").agg(*agg_exprs).collect(), reverse=True
    )
    guaranteed = sum(n_neighbors for _, _, n_neighbors in buckets)
    at_risk = 0
    skipped = []
    for bucket, n_docs, n_neighbors in buckets:
        guaranteed = guaranteed - n_neighbors
        at_risk = at_risk + classes.k * n_docs
        if guaranteed < min_recall * (guaranteed + at_risk):
            break
        skipped.append(bucket)
    return probes_df.join(
        searches_df.filter(F.col("grade").isin(skipped)), "a", "left_anti"
    )


def _dot_product(
    a: str, b: str, decode: Callable = lambda words, weights: (words, weights)
) -> Column:
    def flatten_vectors(words: pa.ListArray, weights: pa.ListArray) -> tuple:
        """Return each entry's row index, join key (word hash XOR row index) and weight."""
        row_ids = np.repeat(np.arange(len(words)), words.value_lengths().to_numpy())
        hashes, values = decode(
            words.flatten().to_numpy(), weights.flatten().to_numpy()
        )
        return row_ids, pa.array(hashes ^ row_ids), values

    def dot_slice(*vectors: pa.ListArray) -> np.ndarray:
        row_ids, keys_a, weights_a = flatten_vectors(*vectors[:2])
        _, keys_b, weights_b = flatten_vectors(*vectors[2:])
        matched = pa.array(weights_b).take(pc.index_in(keys_a, value_set=keys_b))
        return np.bincount(
            row_ids, weights_a * matched.fill_null(0).to_numpy(), len(vectors[0])
        )

    @F.arrow_udf("double")
    def dot_udf(
        words_a: pa.Array, weights_a: pa.Array, words_b: pa.Array, weights_b: pa.Array
    ) -> pa.Array:
        sizes = words_a.value_lengths().to_numpy() + words_b.value_lengths().to_numpy()
        _, starts = np.unique(np.cumsum(sizes) // WORDS_PER_SLICE, return_index=True)
        products = np.empty(len(words_a))
        for start, stop in pairwise([*starts, len(words_a)]):
            products[start:stop] = dot_slice(
                *(x[start:stop] for x in (words_a, weights_a, words_b, weights_b))
            )
        return pa.array(products)

    # Mark the UDF nondeterministic so Spark doesn't re-evaluate it in a filter on its result.
    return dot_udf.asNondeterministic()(
        f"{a}.words", f"{a}.units", f"{b}.words", f"{b}.units"
    )
