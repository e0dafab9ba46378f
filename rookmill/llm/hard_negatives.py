"""Mine hard negatives for contrastive training: rows of another label scoring close to a positive.

Each top-k search covers a window of scores. A threshold join first searches the top of every
window, where the index is small and pruning is effective. Windows with fewer than k matches get a
lower threshold, and the next join covers only the scores between the two thresholds. The final
threshold is the window's lower bound, so the result is exact.

Anchors are processed in size-bounded blocks, each against the full corpus, which is never shuffled.
"""

from collections.abc import Sequence
from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rookmill.llm.threshold_join import (
    Queries,
    Windows,
    select_top_k_matches,
    threshold_join,
)
from rookmill.operators.ordering import with_row_number
from rookmill.sources import scratch
from rookmill.sources.tables import small_table

POSITIVES = NEGATIVES = 5
QUANTIZATION_SCALE = 256
SCORE_RATIO_RANGE = (0.8, 1.0)
# Maximum size of one block of anchors and their windows when sent to the tasks.
BLOCK_BYTES = 32 * 2**20
WINDOW_BYTES = 32
# Thresholds as fractions of a window. The search for positives starts at the maximum possible score.
POSITIVE_THRESHOLD_STEPS = (0.7, 0.45, 0.3, 0.15)
NEGATIVE_THRESHOLD_STEPS = (0.75,)
# Squared norms below this limit guarantee that inner products fit in 64 bits.
MAX_SCORE = 2**62

TRIPLES_SCHEMA = """
    anchor_id bigint, positive_id bigint, rank int, negative_id bigint,
    positive_score bigint, negative_score bigint
"""


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    num_positives: int = POSITIVES,
    num_negatives: int = NEGATIVES,
    score_ratio_range: tuple[float, float] = SCORE_RATIO_RANGE,
    scale: float = QUANTIZATION_SCALE,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Mine (anchor, positive, negative) triples from rows of ``vec_id``, ``embedding``, ``label``.

    Components are quantized to ``floor(scale * x)``, and a row's score is its integer inner product
    with the anchor. Rows are ranked by descending score, then ascending id. An anchor's positives
    are the top ``num_positives`` other rows with the same label. Each positive is paired with the
    top ``num_negatives`` rows of a different label that score within ``score_ratio_range``
    (inclusive) times its score, with a 1-based ``rank``. If fewer rows qualify, all are returned; a
    positive with a negative score has no negatives.

    Rows are dropped if the id, label or vector is null, a component is null or non-finite, or the
    norm is large enough to overflow scores. Missing dimensions are treated as zero, so an empty
    vector scores 0. Duplicate rows count once, and rows with the same id never match each other.
    Other columns are used only by ``is_anchor``. The result is empty without rows or anchors.
    """
    spark = embeddings.sparkSession
    corpus = scratch.save(_quantize_embeddings(embeddings, is_anchor, scale), "vectors")
    row_bytes_expr = "16 + 8 * max(size(vector)) + max(octet_length(string(label)))"
    num_anchors, max_norm, row_bytes = corpus.selectExpr(
        "count_if(is_anchor)", "max(norm)", row_bytes_expr
    ).first()
    triples = [small_table(spark, [], TRIPLES_SCHEMA)]
    if num_anchors:
        block_size = max(1, block_bytes // (row_bytes + num_positives * WINDOW_BYTES))
        anchors = corpus.filter("is_anchor").select("id", "label", "vector").distinct()
        anchors = with_row_number(anchors, anchors.columns, "place", start=0)
        for offset in range(0, num_anchors, block_size):
            block = anchors.filter(
                F.col("place").between(offset, offset + block_size - 1)
            ).toArrow()
            if not len(block):
                break
            with scratch.discarding():
                queries = Queries.of(block)
                positives = _mine_positives(corpus, queries, max_norm, num_positives)
                triples += _mine_negatives(
                    corpus, queries, positives, score_ratio_range, num_negatives
                )
    scratch.discard(corpus)
    return reduce(DataFrame.union, triples)


def search_score_windows(
    corpus: DataFrame,
    queries: Queries,
    windows: Windows,
    steps: Sequence[float],
    same_label: bool,
    k: int,
) -> DataFrame:
    """Return the top ``k`` matches per window, lowering the join threshold through ``steps``."""
    remaining = np.full(len(windows.number), k)
    min_scores = windows.low
    max_scores = windows.high
    clipped_min = min_scores.clip(min=0)
    upper_bounds = max_scores.copy()
    results = []
    thresholds = [
        clipped_min + (step * (max_scores - clipped_min)).astype(np.int64)
        for step in steps
    ]
    for threshold in [*thresholds, min_scores]:
        is_active = (remaining > 0) & (threshold <= upper_bounds)
        if is_active.any():
            active_windows = windows._replace(low=threshold, high=upper_bounds).take(
                is_active
            )
            matches = threshold_join(corpus, queries, active_windows, same_label, k)
            results.append(scratch.save(matches, "matches"))
            matched_window_ids = (
                results[-1].select("window").toArrow()["window"].to_numpy()
            )
            remaining -= np.bincount(matched_window_ids, minlength=len(remaining))
        upper_bounds = np.minimum(upper_bounds, threshold - 1)
    return select_top_k_matches(reduce(DataFrame.union, results), k)


def _quantize_embeddings(
    embeddings: DataFrame, is_anchor: Column, scale: float
) -> DataFrame:
    scaled_df = embeddings.select(
        F.col("vec_id").cast("bigint").alias("id"),
        "label",
        F.transform("embedding", lambda x: x.cast("double") * float(scale)).alias(
            "scaled"
        ),
        F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"),
    )
    # Upper bound: flooring adds at most 1 to a magnitude. Null, NaN and infinity fail the filter.
    squared_norm = F.expr(
        "aggregate(scaled, 0D, (total, x) -> total + pow(abs(x) + 1, 2))"
    )
    valid_df = scaled_df.dropna(subset=["id"]).filter(
        F.isnotnull("label") & (squared_norm < float(MAX_SCORE))
    )
    vector = F.expr("transform(scaled, x -> floor(x)) AS vector")
    return valid_df.select(
        "id", "label", vector, F.sqrt(squared_norm).alias("norm"), "is_anchor"
    )


def _mine_positives(
    corpus: DataFrame, queries: Queries, max_norm: float, k: int
) -> pa.Table:
    query_indices = np.arange(len(queries.ids))
    max_scores = (1.01 * max_norm * np.linalg.norm(queries.vectors, axis=1)).astype(
        np.int64
    )
    windows = Windows(query_indices, query_indices, -max_scores, max_scores)
    return (
        search_score_windows(
            corpus, queries, windows, POSITIVE_THRESHOLD_STEPS, True, k
        )
        .toArrow()
        .sort_by("window")
    )


def _mine_negatives(
    corpus: DataFrame,
    queries: Queries,
    positives: pa.Table,
    score_ratio_range: Sequence[float],
    k: int,
) -> list[DataFrame]:
    """Save and return a block's triples, or an empty list if every score window is empty."""
    min_ratio, max_ratio = (Fraction(str(ratio)) for ratio in score_ratio_range)
    exact_scores = positives["score"].to_numpy().astype(object)
    low = -(-exact_scores * min_ratio.numerator // min_ratio.denominator)
    high = exact_scores * max_ratio.numerator // max_ratio.denominator
    low, high = (
        bounds.clip(-MAX_SCORE, MAX_SCORE).astype(np.int64) for bounds in (low, high)
    )
    if not (has_window := low <= high).any():
        return []
    positives = positives.filter(has_window)
    anchor_indices = positives["window"].to_numpy()
    window_ids = np.arange(len(positives))
    windows = Windows(window_ids, anchor_indices, low[has_window], high[has_window])
    pairs = [
        window_ids,
        queries.ids[anchor_indices],
        positives["id"],
        positives["score"],
    ]
    pairs = pa.table(pairs, ["window", "anchor_id", "positive_id", "positive_score"])
    matches = search_score_windows(
        corpus, queries, windows, NEGATIVE_THRESHOLD_STEPS, False, k
    )
    triples = matches.join(
        corpus.sparkSession.createDataFrame(pairs), "window"
    ).selectExpr(
        "anchor_id",
        "positive_id",
        "rank",
        "id AS negative_id",
        "positive_score",
        "score AS negative_score",
    )
    return [scratch.keep(scratch.save(triples, "triples"))]
