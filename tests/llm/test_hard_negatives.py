import math
import random
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.sql import functions as F

from rookmill.llm import hard_negatives
from rookmill.llm.hard_negatives import mine_hard_negatives
from rookmill.llm.threshold_join import PrefixIndex
from rookmill.sources.tables import small_table
from tests.llm.samples import with_clashing_columns
from tests.support import assert_rows

EDGE_CASE_ROWS = [
    (None, [1.0, 0.0], "a"),
    (500, None, "a"),
    (505, [1.0, 0.0], None),
    (510, [1.0, None], "a"),
    (515, [math.nan, 0.0], "a"),
    (520, [0.0, -math.inf], "b"),
    (525, [1e30, 0.0], "b"),
    (530, [], "a"),
    (535, [0.5], "b"),
    (536, [0.3] * 500, "c"),
    (540, [0.2, 0.9], "alone"),
    (545, [0.9, 0.1], "opposed"),
    (546, [-0.9, -0.1], "opposed"),
    *[(550, [0.4, 0.4, 0.4], "a")] * 3,
    *(
        (vec_id, [3e6, -3e6 + vec_id], label)
        for vec_id, label in ((555, "a"), (556, "a"), (557, "b"))
    ),
]


def make_embeddings_df(spark, rows):
    schema = "vec_id bigint, embedding array<double>, label string"
    return with_clashing_columns(small_table(spark, rows, schema))


def brute_force_triplets(rows: list[tuple]) -> list[tuple]:
    valid_rows = {
        (vec_id, tuple(math.floor(256 * x) for x in vector), label)
        for vec_id, vector, label in rows
        if None not in (vec_id, vector, label)
        and all(x is not None and math.isfinite(x) and abs(x) < 1e7 for x in vector)
    }
    triplets = []
    for anchor_id, vector, label in (row for row in valid_rows if row[0] % 5 == 0):
        scored = [
            (sum(a * b for a, b in zip(vector, v)), vec_id, other_label)
            for vec_id, v, other_label in valid_rows
        ]
        ranked = sorted(
            (row for row in scored if row[1] != anchor_id), key=lambda r: (-r[0], r[1])
        )
        for positive_score, positive_id, _ in [
            row for row in ranked if row[2] == label
        ][:5]:
            negatives = [
                r
                for r in ranked
                if r[2] != label
                and 80 * positive_score <= 100 * r[0] <= 100 * positive_score
            ]
            triplets += [
                (anchor_id, positive_id, rank, r[1], positive_score, r[0])
                for rank, r in enumerate(negatives[:5], 1)
            ]
    return triplets


def sample_rows() -> list[tuple]:
    """Generate dense vectors of varying norm, sparse vectors and one-third duplicates to force ties."""
    rng = random.Random(3)
    dense = [[rng.gauss(0, 0.1 + n % 3 / 8) for _ in range(20)] for n in range(150)]
    sparse = [
        [rng.random() * (rng.random() < 0.1) for _ in range(20)] for _ in range(50)
    ]
    vectors = [*dense, *sparse, *[dense[0]] * 100]
    return [
        (vec_id, vector, rng.choice("aabc"))
        for vec_id, vector in enumerate(vectors, -20)
    ]


@pytest.mark.parametrize("block_bytes", [hard_negatives.BLOCK_BYTES, 150_000])
def test_triplets_match_brute_force_across_block_sizes(spark, block_bytes):
    rows = [*sample_rows(), *EDGE_CASE_ROWS]
    embeddings_df = make_embeddings_df(spark, rows).repartition(3)
    is_anchor = F.col("vec_id") % 5 == 0
    assert_rows(
        mine_hard_negatives(embeddings_df, is_anchor, block_bytes=block_bytes),
        brute_force_triplets(rows),
    )


def test_thresholds_are_lowered_only_for_windows_with_too_few_negatives(spark):
    join_patch = patch.object(
        hard_negatives, "threshold_join", wraps=hard_negatives.threshold_join
    )
    with join_patch as join_spy:
        mine_hard_negatives(
            make_embeddings_df(spark, sample_rows()), F.col("vec_id") % 5 == 0
        )
    first_pass, second_pass = [
        call.args[2] for call in join_spy.call_args_list if not call.args[3]
    ]
    assert len(second_pass.number) < len(first_pass.number)
    assert (second_pass.high == first_pass.low[second_pass.number] - 1).all()


@pytest.mark.parametrize("cosine", [-0.2, 0.3, 0.5])
def test_prefix_index_omits_suffixes_and_prunes_with_full_recall(cosine):
    vectors = np.random.default_rng(0).normal(size=(2_000, 64))
    vectors = np.floor(256 * vectors / np.linalg.norm(vectors, axis=1)[:, None]).astype(
        int
    )
    queries = vectors[:40]
    norms = np.linalg.norm(queries, axis=1)
    low = (256 * cosine * norms).astype(int)
    high = (256 * (cosine + 0.05) * norms).astype(int)
    index = PrefixIndex(vectors, (low / norms).min())
    candidate_pairs = index.candidates(queries, low, high)
    exact_scores = queries @ vectors.T

    expected_pairs = np.argwhere(
        (low[:, None] <= exact_scores) & (exact_scores <= high[:, None])
    )
    assert set(map(tuple, expected_pairs)) <= set(map(tuple, candidate_pairs.T))
    assert (
        index.scores(queries, candidate_pairs) == exact_scores[*candidate_pairs]
    ).all()
    assert candidate_pairs.shape[1] < exact_scores.size / 10
    assert (index.cuts.mean() < 62) == (cosine > 0)


@pytest.mark.parametrize(
    "rows", [[], [(1, [1.0], "a")], [(5, [1.0], "a"), (6, [1.0], "b")]]
)
def test_returns_no_triplets_without_rows_anchors_or_positives(spark, rows):
    triplets_df = mine_hard_negatives(
        make_embeddings_df(spark, rows), F.col("vec_id") % 5 == 0
    )
    assert triplets_df.isEmpty()
    assert triplets_df.columns[:4] == [
        "anchor_id",
        "positive_id",
        "rank",
        "negative_id",
    ]
