"""Least-squares regression from centered cross-product sums.

One scan computes the sufficient statistics: the row count, the mean of each of
``(features..., label)`` and their centered cross products. These have a fixed size, can be merged
across partitions, batches and folds in any order, and are enough to fit or evaluate a model.
A row is valid if its features and label are finite; invalid rows are excluded.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, combinations_with_replacement, groupby

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rookmill.functions.numeric import all_finite
from rookmill.operators import moments
from rookmill.operators.ordering import save_range_partitions
from rookmill.session import compiling_up_to
from rookmill.sources.tables import small_table

INTERCEPT = "intercept"
MODEL_SCHEMA = "idx int, term string, n_rows bigint, coef double"

# Eigenvalues below this fraction of the largest are treated as zero, indicating collinearity.
RANK_TOLERANCE = 1e-12
# Above this many aggregates, faster matrix products outweigh the cost of sending rows to NumPy.
MAX_CODEGEN_SUMS = 80
# Aggregation buffer fields that Spark uses for a covariance, or for a mean with its min and max.
FIELDS_PER_SUM = 4
TASKS_PER_MERGE = 1_000


@dataclass(frozen=True)
class LinearModel:
    """Linear model coefficients, intercept first. An empty fit has none and predicts null."""

    features: tuple[str, ...]
    coefs: tuple[float, ...]
    n_rows: int

    @classmethod
    def from_table(cls, model_df: DataFrame) -> "LinearModel":
        """Load a model from the output of ``to_table``."""
        terms = sorted(model_df.select("idx", "term", "n_rows", "coef").collect())
        features = tuple(row.term for row in terms[1:])
        return cls(
            features, tuple(row.coef for row in terms), terms[0].n_rows if terms else 0
        )

    def terms(self) -> list[tuple]:
        """Return one ``MODEL_SCHEMA`` row per coefficient."""
        indexed_terms = enumerate(zip((INTERCEPT, *self.features), self.coefs))
        return [(idx, term, self.n_rows, coef) for idx, (term, coef) in indexed_terms]

    def to_table(self, spark: SparkSession) -> DataFrame:
        return small_table(spark, self.terms(), MODEL_SCHEMA)

    def prediction(self) -> Column:
        """Return the prediction column, which is null unless all features are finite."""
        if not self.coefs:
            return F.lit(None).cast("double")
        return F.when(
            all_finite(*self.features),
            F.expr(linear_predictor_sql(self.features, self.coefs)),
        )

    def cost(self, df: DataFrame, label: str, *by: str) -> DataFrame:
        """Compute ``n_rows`` and ``cost`` (half the mean squared error), overall or per group."""
        loss = F.pow(self.prediction() - F.col(f"`{label}`"), 2) / 2
        valid_df = df.where(all_finite(*self.features, label))
        return valid_df.groupBy(*by).agg(
            F.count("*").alias("n_rows"), F.avg(loss).alias("cost")
        )


@dataclass(frozen=True)
class RegressionDesign:
    """Feature and label columns of a regression. Only statistics of the same design can be merged.

    ``sums`` holds the count, the means and the upper triangle of the centered cross products. Each
    partial aggregate is centered on its own means, so large means cause no loss of precision.
    """

    features: Sequence[str]
    label: str

    @property
    def no_rows(self) -> np.ndarray:
        size = len(self.features) + 2
        return np.zeros(size * (size + 1) // 2)

    def total(self, df: DataFrame) -> np.ndarray:
        """Compute the sufficient statistics of all valid rows."""
        with self.sums(df) as partials_df:
            return self.merge(*(row.sums for row in partials_df.collect()))

    @contextmanager
    def sums(self, df: DataFrame, *by: str) -> Iterator[DataFrame]:
        """Aggregate valid rows into an array column ``sums``, with one or a few rows per group.

        Materialize the result inside the ``with`` block. Narrow inputs use whole-stage codegen and
        wide inputs use matrix products on Arrow batches. Both take one scan, in any row order.
        """
        columns = [*self.features, self.label]
        aliases = [f"_v{idx}" for idx in range(len(columns))]
        cast_exprs = (
            f"double(`{column}`) AS {name}" for column, name in zip(columns, aliases)
        )
        values_df = df.where(all_finite(*columns)).selectExpr(*by, *cast_exprs)
        if len(self.no_rows) > MAX_CODEGEN_SUMS:
            yield self._vectorised_sums(values_df, by)
            return
        # Clamp to [min, max] so a constant column's mean is exact and merging adds no variance.
        means = [
            f"least(greatest(avg({name}), min({name})), max({name}))"
            for name in aliases
        ]
        pairs = combinations_with_replacement(aliases, 2)
        agg_exprs = [
            "count(*)",
            *means,
            *(f"covar_pop({a}, {b}) * count(*)" for a, b in pairs),
        ]
        agg_sql = ", ".join(f"coalesce({expr}, 0D)" for expr in agg_exprs)
        with compiling_up_to(
            df.sparkSession, len(by) + FIELDS_PER_SUM * len(agg_exprs)
        ):
            yield values_df.groupBy(*by).agg(F.expr(f"array({agg_sql}) AS sums"))

    def add(self, partials_df: DataFrame, *by: str) -> DataFrame:
        """Merge each group's ``sums`` into one row, or a few for high-cardinality keys."""
        return self._reduced(partials_df.select(*by, "sums").repartition(*by), by)

    def merge(self, *partials: Sequence[float]) -> np.ndarray:
        """Merge partial statistics into a single array."""
        if not (non_empty := [sums for sums in partials if sums[0]]):
            return self.no_rows
        return moments.merge_moments(
            np.array(non_empty), np.zeros(1, int), len(self.features) + 1
        )[0]

    def unfold(self, sums: Sequence[float]) -> tuple[float, np.ndarray, np.ndarray]:
        """Unpack ``sums`` into the count, means and symmetric centered cross-product matrix."""
        size = len(self.features) + 1
        upper = np.zeros((size, size))
        upper[np.triu_indices(size)] = sums[1 + size :]
        return float(sums[0]), np.array(sums[1 : 1 + size]), upper + np.triu(upper, 1).T

    def solve(self, sums: Sequence[float]) -> LinearModel:
        """Fit the least-squares model, choosing the minimum-norm solution if it is not unique."""
        count, means, cross_products = self.unfold(sums)
        if not count:
            return LinearModel(tuple(self.features), (), 0)
        slopes, null_space = solve_symmetric(
            cross_products[:-1, :-1], cross_products[:-1, -1]
        )
        coefs = np.array([means[-1] - means[:-1] @ slopes, *slopes])
        basis, _ = np.linalg.qr(np.vstack([-means[:-1] @ null_space, null_space]))
        coefs -= basis @ (basis.T @ coefs)
        return LinearModel(tuple(self.features), tuple(coefs.tolist()), round(count))

    def cost(self, sums: Sequence[float], model: LinearModel) -> float:
        """Return half the mean squared error of ``model`` on the rows summarized by ``sums``."""
        count, means, cross_products = self.unfold(sums)
        residual_coefs = np.array([*model.coefs[1:], -1.0])
        bias = model.coefs[0] + residual_coefs @ means
        return (
            float(
                max(residual_coefs @ cross_products @ residual_coefs, 0) / count
                + bias**2
            )
            / 2
        )

    def _vectorised_sums(self, values_df: DataFrame, by: Sequence[str]) -> DataFrame:
        partials_df = self._reduced(values_df, by)
        if by:
            return self.add(partials_df, *by)
        merge_group = F.expr(f"spark_partition_id() DIV {TASKS_PER_MERGE}")
        return self.add(partials_df.withColumn("_bundle", merge_group), "_bundle").drop(
            "_bundle"
        )

    def _reduced(self, df: DataFrame, by: Sequence[str]) -> DataFrame:
        schema = df.selectExpr(*by, "CAST(NULL AS array<double>) AS sums").schema
        reducer = partial(moments.reduce_batches, by=by, width=len(self.features) + 1)
        return df.mapInArrow(reducer, schema)


def solve_symmetric(
    matrix: np.ndarray, rhs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return one solution of a positive semi-definite system and a basis of its null space.

    The matrix is scaled to a unit diagonal first, so that collinearity detection does not depend
    on feature scale.
    """
    scale = np.sqrt(np.diag(matrix))
    scale[scale == 0] = 1
    eigvals, eigvecs = np.linalg.eigh(matrix / np.outer(scale, scale))
    eigvecs /= scale[:, None]
    nonzero = eigvals > RANK_TOLERANCE * eigvals.max(initial=0)
    return (
        eigvecs[:, nonzero] @ (rhs @ eigvecs[:, nonzero] / eigvals[nonzero]),
        eigvecs[:, ~nonzero],
    )


def linear_predictor_sql(features: Sequence[str], coefs: Sequence[float]) -> str:
    """Build the SQL expression for the intercept plus each coefficient times its feature."""
    factors = ["1", *(f"`{name}`" for name in features)]
    return " + ".join(
        f"{float(coef)!r}D * {factor}" for coef, factor in zip(coefs, factors)
    )


def fit_linear(df: DataFrame, features: Sequence[str], label: str) -> LinearModel:
    """Fit an unregularized linear model with an intercept. Collinear features are supported."""
    design = RegressionDesign(features, label)
    return design.solve(design.total(df))


def build_normal_equations(
    df: DataFrame, features: Sequence[str], label: str
) -> DataFrame:
    """Return the matrix [X'X | X'y] as ``(row_idx, col_idx, total)``; index 0 is the intercept."""
    factors = ["1D", *(f"double(`{name}`)" for name in (*features, label))]
    cells_sql = ", ".join(
        f"""struct({row_idx} AS row_idx, {col_idx} AS col_idx,
            coalesce(sum({left} * {right}), 0D) AS total)"""
        for row_idx, left in enumerate(factors[:-1])
        for col_idx, right in enumerate(factors)
    )
    return df.where(all_finite(*features, label)).selectExpr(
        f"inline(array({cells_sql}))"
    )


def compute_cost_by_group(
    model: LinearModel, df: DataFrame, label: str, group_col: str
) -> DataFrame:
    """Compute the model's cost per group, along with its ``overall_cost``."""
    costs_df = model.cost(df, label, group_col)
    overall_df = costs_df.selectExpr("sum(cost * n_rows) / sum(n_rows)")
    return costs_df.withColumn("overall_cost", overall_df.scalar())


def fit_cumulative_models(
    design: RegressionDesign, sums_df: DataFrame, batch_col: str
) -> DataFrame:
    """Fit one model per batch from the ``sums`` of that batch and all earlier ones.

    A batch split across deliveries has one row of sums per delivery. Each task processes a range
    of batches, starting from the merged statistics of all preceding ranges.
    """
    ranges_df = save_range_partitions(sums_df, [batch_col])
    prefix_sums, total = {}, design.no_rows
    for key, sums in _collect_group_sums(
        design, design.add(ranges_df, "_range")
    ).items():
        prefix_sums[key], total = total, design.merge(total, sums)

    def fit_range(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(batch_col)
        _, *running_sums = accumulate(
            pdf["sums"], design.merge, initial=prefix_sums[key[0]]
        )
        totals = dict(zip(pdf[batch_col], running_sums))
        return pd.DataFrame(
            (b, *term) for b in totals for term in design.solve(totals[b]).terms()
        )

    schema = f"{sums_df.select(batch_col).schema.toDDL()}, {MODEL_SCHEMA}"
    return ranges_df.groupBy("_range").applyInPandas(fit_range, schema)


def cross_validate(
    df: DataFrame, features: Sequence[str], label: str, key: str, folds: int = 5
) -> DataFrame:
    """Run k-fold cross-validation in a single scan and return train and test costs per fold.

    A row's fold is its integer ``key`` modulo ``folds``, so duplicate rows share a fold.
    """
    design = RegressionDesign(features, label)
    folds_df = df.withColumn("_fold", F.pmod(key, F.lit(folds)))
    with design.sums(folds_df, "_fold") as partials_df:
        fold_sums = _collect_group_sums(design, partials_df)
    results = []
    for fold, test_sums in sorted(fold_sums.items()) if len(fold_sums) > 1 else []:
        train_sums = design.merge(
            *(sums for other, sums in fold_sums.items() if other != fold)
        )
        model = design.solve(train_sums)
        costs = design.cost(train_sums, model), design.cost(test_sums, model)
        results.append((fold, model.n_rows, round(test_sums[0]), *costs))
    schema = "fold int, train_rows bigint, test_rows bigint, train_cost double, test_cost double"
    return small_table(df.sparkSession, results, schema)


def gradient_descent(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    learning_rate: float = 0.3,
    steps: int = 50,
) -> DataFrame:
    """Return coefficients and cost per step of batch gradient descent on standardized features.

    The squared-error gradient depends on the data only through its means and covariances, so one
    scan is enough for all steps. A constant feature is standardized to 0.
    """
    schema = "step int, coefs array<double>, cost double"
    design = RegressionDesign(features, label)
    count, means, cross_products = design.unfold(design.total(df))
    if not count:
        return small_table(df.sparkSession, [], schema)
    stddevs = np.sqrt(np.diag(cross_products)[:-1] / count)
    scales = [*np.divide(1, stddevs, out=np.zeros_like(stddevs), where=stddevs > 0), 1]
    # Build the second-moment matrix of (1, standardized features, label).
    mean_vector = np.array([1, *np.zeros(len(features)), means[-1]])
    gram = np.outer(mean_vector, mean_vector)
    gram[1:, 1:] += cross_products / count * np.outer(scales, scales)

    weights = np.array([0.0] * (len(features) + 1) + [-1.0])
    history = []
    for step in range(steps + 1):
        history.append(
            (step, weights[:-1].tolist(), max(float(weights @ gram @ weights), 0.0) / 2)
        )
        weights[:-1] -= learning_rate * (gram @ weights)[:-1]
    return small_table(df.sparkSession, history, schema)


def _collect_group_sums(
    design: RegressionDesign, partials_df: DataFrame
) -> dict[int, np.ndarray]:
    """Collect and merge each group's sums on the driver, in key order. Assumes few groups."""
    by_group = groupby(sorted(partials_df.collect()), lambda row: row[0])
    return {key: design.merge(*(row.sums for row in rows)) for key, rows in by_group}
