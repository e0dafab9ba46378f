import numpy as np
import pyarrow as pa
import pytest

from rookmill.llm.boosted_trees import BoostingParams, fit_forest
from rookmill.llm.quality import (
    fit_quality_classifier,
    filter_by_quality,
    score_quality,
)
from rookmill.llm.text_statistics import FEATURE_NAMES, compute_text_statistics
from rookmill.sources.tables import small_table
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_clashing_columns,
)
from tests.support import get_physical_plan, collect_sorted_rows

# Transformations that deliberately corrupt synthetic prose.
TEXT_CORRUPTIONS = [
    lambda text: text.upper().replace(" ", "!! "),
    lambda text: text.replace(" ", " | "),
    lambda text: f"{text[:30]}\n" * 20,
]
ROWS = [
    (
        n,
        (
            TEXT_CORRUPTIONS[n % 3](generate_text(n))
            if n % 4 == 0
            else generate_text(n, 40 + n)
        ),
    )
    for n in range(300)
]


def make_labels_df(spark, rows):
    return with_clashing_columns(small_table(spark, rows, "doc_id bigint, quality int"))


@pytest.fixture(scope="module")
def forest(spark):
    labels = [(n, int(n % 4 > 0)) for n in range(200)] + [
        (1, 1),
        (2, None),
        (None, 0),
        (999, 0),
    ]
    docs_with_duplicates_df = documents(spark, ROWS + ROWS[:5])
    return fit_quality_classifier(
        docs_with_duplicates_df, make_labels_df(spark, labels), max_examples=150
    )


def test_computes_statistics_for_short_text():
    (values,) = compute_text_statistics(pa.array(["Go go go 42.\nab\nab"]))
    expected = {
        "bytes": 18,
        "upper_case_share": 1 / 18,
        "digit_share": 2 / 18,
        "words": 6,
        "longest_word_bytes": 3,
        "letterless_word_share": 1 / 6,
        "top_word_share": 2 / 6,
        "doubled_word_share": 2 / 6,
        "repeated_word_share": 4 / 6,
        "repeated_pair_share": 0,
        "lines": 3,
        "finished_line_share": 1 / 3,
        "repeated_line_byte_share": 4 / 16,
    }
    assert {
        name: values[FEATURE_NAMES.index(name)] for name in expected
    } == pytest.approx(expected)


def test_statistics_are_independent_of_batching():
    texts = EDGE_CASE_TEXTS[1:] + ["a b", "a b"]
    unbatched_stats = np.vstack(
        [compute_text_statistics(pa.array([text])) for text in texts]
    )
    assert np.array_equal(
        compute_text_statistics(pa.array(["skipped", *texts])[1:]), unbatched_stats
    )
    assert (
        unbatched_stats.shape[1] == len(FEATURE_NAMES)
        and np.isfinite(unbatched_stats).all()
        and not unbatched_stats[0].any()
    )


def test_flat_forest_matches_tree_traversal_and_learns_feature_interaction():
    rows = np.random.default_rng(0).normal(size=(3000, 3))
    labels = ((rows[:, 0] > 0.3) ^ (rows[:, 1] > -0.2)).astype(float)
    forest = fit_forest(
        rows[:2000], labels[:2000], BoostingParams(trees=40, feature_share=1)
    )
    probabilities = forest.probabilities(rows[2000:])
    assert np.mean((probabilities > 0.5) == labels[2000:]) > 0.98

    for row, probability in zip(rows[2000:2050], probabilities):
        margin = forest.bias
        for features, thresholds, leaves in zip(
            forest.features, forest.thresholds, forest.leaves
        ):
            node = 0
            while node < len(features):
                node = 2 * node + (2 if row[features[node]] > thresholds[node] else 1)
            margin += leaves[node - len(features)]
        assert probability == pytest.approx(1 / (1 + np.exp(-margin)))


def test_held_out_documents_are_classified_without_a_shuffle(spark, forest):
    held_out_df = documents(spark, ROWS[200:])
    predictions = collect_sorted_rows(score_quality(held_out_df, forest).drop("score"))
    assert predictions == [(n, int(n % 4 > 0)) for n in range(200, 300)]
    filtered_df = filter_by_quality(held_out_df, forest)
    assert [row[0] for row in collect_sorted_rows(filtered_df)] == [
        n for n, is_high_quality in predictions if is_high_quality
    ]
    assert (
        filtered_df.columns == held_out_df.columns
        and "Exchange" not in get_physical_plan(filtered_df)
    )


def test_scores_edge_case_rows(spark, forest):
    scored_rows = score_quality(documents(spark, EDGE_CASE_ROWS), forest).collect()
    assert len(scored_rows) == len(EDGE_CASE_ROWS)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7)
        for row in scored_rows
    )
    assert len({row.score for row in scored_rows if row.doc_id in (0, 1)}) == 1


def test_empty_tables(spark, forest):
    assert score_quality(documents(spark, []), forest).count() == 0
    untrained_model = fit_quality_classifier(
        documents(spark, []), make_labels_df(spark, [])
    )
    assert collect_sorted_rows(
        score_quality(documents(spark, ROWS[:1]), untrained_model)
    ) == [(0, 0.5, 0)]


@pytest.mark.parametrize("seed", range(5))
def test_histogram_split_matches_brute_force(seed):
    rng = np.random.default_rng(seed)
    rows = rng.integers(12, size=(300, 5)).astype(float)
    labels = (rows @ rng.normal(size=5) > 8 * rng.normal(size=300)).astype(float)
    stump = fit_forest(rows, labels, BoostingParams(trees=1, depth=1, feature_share=1))
    prior = 1 / (1 + np.exp(-stump.bias))

    def score_split(right_mask: np.ndarray) -> float:
        child_labels = labels[right_mask], labels[~right_mask]
        return sum(
            (prior - y).sum() ** 2 / (len(y) * prior * (1 - prior) + 1)
            for y in child_labels
        )

    best_score = max(
        score_split(values > threshold) for values in rows.T for threshold in range(12)
    )
    assert score_split(
        rows[:, stump.features[0, 0]] > stump.thresholds[0, 0]
    ) == pytest.approx(best_score)
