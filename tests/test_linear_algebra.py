import math

import numpy as np
import pytest

from rookmill.operators import matrices, regression
from rookmill.operators.logistic import fit_logistic
from rookmill.operators.matrices import Matrix
from rookmill.plans import batch_regression, matrix_catalog
from rookmill.sources.tables import small_table
from tests.brute_force import regression as plain
from tests.support import assert_rows, collect_sorted_rows, settings, table

CELL_SCHEMA = "i bigint, j bigint, v double"
POINT_SCHEMA = "x1 double, x2 double, y double"
MULTIPLY_FUNCTIONS = [
    matrices.multiply,
    matrices.multiply_sparse,
    matrices.multiply_rows,
]


def make_matrix_df(spark, values, extra_cells=()):
    """Build a Matrix from the non-zero cells of ``values``, each duplicated, plus ``extra_cells``."""
    values = np.array(values, dtype=float)
    cells = [(i, j, value) for (i, j), value in np.ndenumerate(values) if value]
    return Matrix(
        small_table(spark, [*cells, *cells, *extra_cells], CELL_SCHEMA), *values.shape
    )


@pytest.mark.parametrize("product", MULTIPLY_FUNCTIONS)
def test_multiplies_small_matrices(spark, product):
    result = product(
        make_matrix_df(spark, [[1, 2], [3, 4], [5, 6]]),
        make_matrix_df(spark, [[7, 8], [9, 10]]),
    )
    assert [v for _, _, v in collect_sorted_rows(result)] == [25, 28, 57, 64, 89, 100]


@pytest.mark.parametrize("product", MULTIPLY_FUNCTIONS)
def test_rejects_mismatched_inner_dimensions(spark, product):
    with pytest.raises(ValueError, match="1 x 2 matrix by a 1 x 2 matrix"):
        product(make_matrix_df(spark, [[1, 2]]), make_matrix_df(spark, [[1, 2]]))


def test_multiply_variants_emit_different_explicit_zeros(spark, monkeypatch):
    a = make_matrix_df(
        spark, [[1, -1], [0, 0], [0, 0]], [(1, 0, None), (-1, 0, 9.0), (2, 2, 9.0)]
    )
    b = make_matrix_df(spark, [[2, 0], [2, 0]], [(0, 1, 0.0), (0, 2, 9.0), (2, 0, 9.0)])
    zeros = [(i, k, 0.0) for i in range(3) for k in range(2)]
    assert_rows(matrices.multiply(a, b), zeros)
    assert_rows(matrices.multiply_sparse(a, b), zeros[:1])
    assert_rows(matrices.multiply_rows(a, b), zeros[:4])
    monkeypatch.setattr(matrices, "INLINE_CELLS", 0)
    assert_rows(matrices.multiply_rows(a, b), zeros[:4])


def test_product_of_many_uneven_blocks_matches_numpy(spark, monkeypatch):
    monkeypatch.setattr(matrices, "BLOCK_SIDE", 4)
    rng = np.random.default_rng(1)
    a = rng.normal(size=(9, 13))
    b = rng.normal(size=(13, 8))
    a[:4, 4:8] = b[8:] = a[5] = 0
    expected = [(*indices, value) for indices, value in np.ndenumerate(a @ b)]
    assert_rows(
        matrices.multiply(make_matrix_df(spark, a), make_matrix_df(spark, b)), expected
    )


@pytest.mark.parametrize("product", MULTIPLY_FUNCTIONS)
def test_multiplies_matrix_by_itself(spark, product):
    matrix = make_matrix_df(spark, [[1, 2], [3, 4]])
    assert [v for _, _, v in collect_sorted_rows(product(matrix, matrix))] == [
        7,
        10,
        15,
        22,
    ]


def test_load_matrices_requires_declared_shape(spark):
    cells = table(spark, "matrix_cells", [])
    shapes = table(spark, "matrix_shapes", [("a", 1, 1)])
    with pytest.raises(ValueError, match="no shape is declared for b"):
        matrix_catalog.load_matrices(cells, shapes, "a", "b")


def test_fit_recovers_coefficients_and_predicts_held_out_rows(spark):
    rng = np.random.default_rng(42)
    features = rng.normal(size=(1200, 2))
    values = np.c_[
        features, 2 + features @ [3, -1] + 0.1 * rng.normal(size=1200)
    ].tolist()
    invalid_rows = [
        (None, 1.0, 1.0),
        (math.nan, 1.0, 1.0),
        (1.0, -math.inf, 1.0),
        (1.0, 1.0, None),
    ]
    model = regression.fit_linear(
        small_table(spark, invalid_rows + values[:1000], POINT_SCHEMA),
        ["x1", "x2"],
        "y",
    )
    assert model.n_rows == 1000
    assert model.coefs == pytest.approx([2, 3, -1], abs=0.02)
    assert regression.LinearModel.from_table(model.to_table(spark)) == model

    holdout_metrics = model.cost(
        small_table(spark, values[1000:], POINT_SCHEMA), "y"
    ).first()
    assert holdout_metrics.cost == pytest.approx(0.1**2 / 2, rel=0.3)
    has_prediction_df = small_table(spark, invalid_rows, POINT_SCHEMA).select(
        model.prediction().isNotNull()
    )
    assert collect_sorted_rows(has_prediction_df) == [
        (False,),
        (False,),
        (False,),
        (True,),
    ]


@pytest.mark.parametrize(
    "rows",
    [
        [(0, 0, 1), (1, 1, 3), (2, 2, 5), (3, 3, 7)],
        [(5, 0, 1), (5, 0, 2)],
        [(1, 7, 2), (3, 7, 5), (4, 7, 5)],
        [(2, -3, 4)],
    ],
    ids=["equal features", "only constants", "one constant", "one row"],
)
def test_singular_fit_returns_minimum_norm_solution(spark, rows):
    model = regression.fit_linear(
        small_table(spark, rows, POINT_SCHEMA), ["x1", "x2"], "y"
    )
    assert model.coefs == pytest.approx(
        plain.fit_least_squares(np.c_[np.ones(len(rows)), rows])
    )


def test_fit_handles_features_with_large_mean_or_small_scale(spark):
    rows = [(1.7e9 + n, 1e-9 * (n % 7), 2.0 * n + n % 7) for n in range(50)]
    model = regression.fit_linear(
        small_table(spark, rows, POINT_SCHEMA), ["x1", "x2"], "y"
    )
    assert model.coefs == pytest.approx([-3.4e9, 2, 1e9], rel=1e-9)


def test_fit_with_many_features_matches_reference(spark):
    values = np.random.default_rng(1).normal(size=(200, 41))
    columns = [f"x{i}" for i in range(41)]
    schema = "key bigint, " + ", ".join(f"{name} double" for name in columns)
    df = small_table(
        spark, [(key, *row) for key, row in enumerate(values.tolist())], schema
    )
    values = np.c_[np.ones(200), values]
    model = regression.fit_linear(df, columns[:-1], columns[-1])
    assert model.coefs == pytest.approx(plain.fit_least_squares(values))
    even_fold = collect_sorted_rows(
        regression.cross_validate(df, columns[:-1], columns[-1], "key", folds=2)
    )[0]
    odd_fold_coefs = plain.fit_least_squares(values[1::2])
    assert even_fold[-1] == pytest.approx(plain.cost(values[::2], odd_fold_coefs))
    assert (
        regression.fit_linear(df.filter("key < 0"), columns[:-1], columns[-1]).coefs
        == ()
    )


def test_gradient_descent_keeps_constant_feature_coefficient_at_zero(spark):
    df = small_table(spark, [(n, 0.1, 2.0 * n) for n in range(10)], POINT_SCHEMA)
    history = collect_sorted_rows(regression.gradient_descent(df, ["x1", "x2"], "y"))
    assert history[-1][1] == pytest.approx([9, 2 * np.std(range(10)), 0])
    assert history[-1][2] == pytest.approx(0, abs=1e-12)


def test_cross_validate_returns_empty_for_single_fold(spark):
    df = small_table(
        spark, [(-3, 1, 1, 1), (2, 2, 0, 5)], f"key bigint, {POINT_SCHEMA}"
    )
    assert regression.cross_validate(df, ["x1", "x2"], "y", "key").isEmpty()


def test_batch_regression_includes_late_rows_and_ignores_duplicate_delivery(
    spark, tmp_path
):
    initial_rows = [
        (1, 0, 0, 1),
        (1, 1, 0, 3),
        (4, 0, 1, 0),
        (4, 2, 2, 7),
        (9, None, 0, 0),
    ]
    late_rows = [(1, 1, 1, 2), (2, 5, 3, 4)]
    store = batch_regression.open_batch_sums_store(spark, str(tmp_path))
    for name, rows in (
        ("first", initial_rows),
        ("late", late_rows),
        ("first", initial_rows),
    ):
        delivery_df = small_table(spark, rows, f"batch_id bigint, {POINT_SCHEMA}")
        batch_regression.add_delivery(store, name, delivery_df, ["x1", "x2"], "y")
    expected = []
    for batch_id in (1, 2, 4):
        values = np.array(
            [(1, *row[1:]) for row in initial_rows + late_rows if row[0] <= batch_id]
        )
        coefs = enumerate(plain.fit_least_squares(values))
        expected += [(batch_id, idx, len(values), coef) for idx, coef in coefs]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert_rows(batch_regression.fit_models_by_batch(store).drop("term"), expected)
    with pytest.raises(ValueError, match="this store fits y on x1, x2"):
        batch_regression.add_delivery(store, "other", delivery_df, ["x2"], "y")


@pytest.mark.parametrize(
    "direction", [1, -1], ids=["near batch first", "far batch first"]
)
def test_batch_regression_handles_large_feature_offset_in_any_row_order(
    spark, tmp_path, direction
):
    features = np.random.default_rng(3).normal(size=(600, 2))
    features[300:, 0] += 1e7
    rows = [
        (1 + n // 300, x1, x2, 2 + 3 * x1 - x2)
        for n, (x1, x2) in enumerate(features.tolist())
    ]
    store = batch_regression.open_batch_sums_store(spark, str(tmp_path))
    for name, delivery_rows in (
        ("unusable", [(1, None, 0, 0)]),
        ("all", rows[::direction]),
    ):
        delivery_df = small_table(
            spark, delivery_rows, f"batch_id bigint, {POINT_SCHEMA}"
        )
        batch_regression.add_delivery(store, name, delivery_df, ["x1", "x2"], "y")
    models = batch_regression.fit_models_by_batch(store).select(
        "batch_id", "idx", "coef"
    )
    assert_rows(
        models,
        [
            (batch_id, *term)
            for batch_id in (1, 2)
            for term in enumerate([2.0, 3.0, -1.0])
        ],
        1e-6,
    )


def test_logistic_fit_matches_log_odds_and_handles_perfect_separation(spark):
    rows = [(0.0, True)] + [(0.0, False)] * 3 + [(1.0, True)] * 2 + [(1.0, False)]
    model = fit_logistic(small_table(spark, rows, "x double, y boolean"), ["x"], "y")
    assert model.coefs == pytest.approx([math.log(1 / 3), math.log(6)])
    separable_df = small_table(
        spark, [(0.0, False), (1.0, True)], "x double, y boolean"
    )
    assert 5 < fit_logistic(separable_df, ["x"], "y", max_steps=6).coefs[1] < math.inf
