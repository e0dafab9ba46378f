"""Logistic regression by Newton's method, with one aggregation over the data per iteration."""

import logging
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rookmill.operators.regression import (
    LinearModel,
    linear_predictor_sql,
    solve_symmetric,
)
from rookmill.sources import scratch

log = logging.getLogger(__name__)


def fit_logistic(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    tolerance: float = 1e-10,
    max_steps: int = 50,
) -> LinearModel:
    """Fit an unregularized logistic regression for the boolean ``label`` by maximum likelihood.

    Rows are grouped by their features first, so each iteration reads only the distinct feature
    vectors. The fit converges once the predicted gain in mean log-likelihood is below
    ``tolerance``.
    """
    counts = F.count("*").alias("_trials"), F.count_if(label).alias("_successes")
    grouped_df = scratch.save(df.groupBy(*features).agg(*counts), "patterns")
    coefs = step = np.zeros(len(features) + 1)
    best_loglik = -np.inf
    for _ in range(max_steps):
        n_rows, loglik, gradient, neg_hessian = _evaluate_log_likelihood(
            grouped_df, features, coefs + step
        )
        if not n_rows:
            return LinearModel(tuple(features), (), 0)
        if loglik < best_loglik:
            step = step / 2
            continue
        coefs, best_loglik = coefs + step, loglik
        step, _ = solve_symmetric(np.array(neg_hessian), np.array(gradient))
        if step @ gradient < tolerance * n_rows:
            coefs = coefs + step
            break
    else:
        log.warning("the logistic fit did not converge in %d steps", max_steps)
    scratch.discard(grouped_df)
    return LinearModel(tuple(features), tuple(coefs.tolist()), n_rows)


def _evaluate_log_likelihood(
    grouped_df: DataFrame, features: Sequence[str], coefs: np.ndarray
) -> tuple:
    """Return the row count, the log-likelihood, its gradient and its negative Hessian."""
    factors = ["1", *(f"`{name}`" for name in features)]

    def weighted_sums(weight: str) -> str:
        return (
            "array("
            + ", ".join(f"sum({weight} * {factor})" for factor in factors)
            + ")"
        )

    scored = grouped_df.withColumn("_z", F.expr(linear_predictor_sql(features, coefs)))
    neg_hessian = ", ".join(
        weighted_sums(f"_trials * _p * (1 - _p) * {x}") for x in factors
    )
    return (
        scored.withColumn("_p", F.expr("1 / (1 + exp(-_z))"))
        .selectExpr(
            "sum(_trials)",
            "sum(_successes * _z - _trials * (greatest(_z, 0) + log1p(exp(-abs(_z)))))",
            weighted_sums("(_successes - _trials * _p)"),
            f"array({neg_hessian})",
        )
        .first()
    )
