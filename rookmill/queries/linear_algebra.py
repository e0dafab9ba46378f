"""Matrix multiplication and least-squares regression queries."""

from pyspark.sql import DataFrame, SparkSession

from rookmill.operators import matrices, regression
from rookmill.plans import batch_regression, matrix_catalog
from rookmill.sources import scratch
from rookmill.sources.tables import read_table

FEATURES = ("x1", "x2", "x3", "x4", "x5", "x6", "x7")
LABEL = "y"


def _read_matrix_catalog(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "matrix_cells"), read_table(
        spark, data_dir, "matrix_shapes"
    )


def matrix_multiply_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dense product of ``dense_a`` and ``dense_b``."""
    a, b = matrix_catalog.load_matrices(
        *_read_matrix_catalog(spark, data_dir), "dense_a", "dense_b"
    )
    return matrices.multiply(a, b)


def matrix_multiply_sparse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sparse product of ``sparse_a`` and ``sparse_b``."""
    a, b = matrix_catalog.load_matrices(
        *_read_matrix_catalog(spark, data_dir), "sparse_a", "sparse_b"
    )
    return matrices.multiply_sparse(a, b)


def matrix_multiply_tall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multiply each stored row of ``tall`` by the matrix ``small``."""
    a, b = matrix_catalog.load_matrices(
        *_read_matrix_catalog(spark, data_dir), "tall", "small"
    )
    return matrices.multiply_rows(a, b)


def matrix_shape_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report shape compatibility, multiplication cost and out-of-bounds cells per matrix pair."""
    return matrices.check_shapes(*_read_matrix_catalog(spark, data_dir))


def ols_normal_equations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cross-product sums that form the linear model's normal equations."""
    return regression.build_normal_equations(
        read_table(spark, data_dir, "observations"), FEATURES, LABEL
    )


def ols_fit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a least-squares model on all observations and return its coefficients."""
    model = regression.fit_linear(
        read_table(spark, data_dir, "observations"), FEATURES, LABEL
    )
    return model.to_table(spark).drop("n_rows")


def ols_fit_singular(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit minimum-norm coefficients with the collinear feature ``x8``, the complement of ``x7``."""
    model = regression.fit_linear(
        read_table(spark, data_dir, "observations"), [*FEATURES, "x8"], LABEL
    )
    return model.to_table(spark).drop("n_rows")


def ols_fit_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one model per batch on the cumulative observations up to and including that batch."""
    store = batch_regression.open_batch_sums_store(
        spark, scratch.new_folder_path(spark, "batch-sums")
    )
    observations = read_table(spark, data_dir, "observations")
    batch_regression.add_delivery(store, "observations", observations, FEATURES, LABEL)
    return batch_regression.fit_models_by_batch(store)


def ols_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fitted model's prediction for every observation, labelled or not."""
    observations = read_table(spark, data_dir, "observations")
    model = regression.fit_linear(observations, FEATURES, LABEL)
    predictions = observations.select("obs_id", model.prediction().alias("prediction"))
    return predictions.dropDuplicates(["obs_id"])


def ols_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fitted model's cost (half the mean squared error) per batch and overall."""
    observations = read_table(spark, data_dir, "observations")
    model = regression.fit_linear(observations, FEATURES, LABEL)
    return regression.compute_cost_by_group(model, observations, LABEL, "batch_id")


def ols_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the model's cost on held-out rows using five-fold cross-validation."""
    observations = read_table(spark, data_dir, "observations")
    return regression.cross_validate(observations, FEATURES, LABEL, key="obs_id")


def ols_gradient_descent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run gradient descent and return the coefficient and cost history."""
    return regression.gradient_descent(
        read_table(spark, data_dir, "observations"), FEATURES, LABEL
    )
