"""Reference regression on in-memory NumPy matrices whose last column is the label."""

from collections.abc import Sequence

import numpy as np


def build_design_matrix(rows: list[dict], columns: Sequence[str]) -> np.ndarray:
    """Return an intercept column followed by ``columns``, dropping rows with non-finite values."""
    matrix = np.array(
        [[1, *(row[name] for name in columns)] for row in rows], dtype=float
    )
    matrix = matrix.reshape(len(rows), len(columns) + 1)
    return matrix[np.isfinite(matrix).all(axis=1)]


def fit_least_squares(matrix: np.ndarray) -> list[float]:
    return np.linalg.lstsq(matrix[:, :-1], matrix[:, -1])[0].tolist()


def cost(matrix: np.ndarray, coefs: Sequence[float]) -> float:
    return float(np.mean((matrix @ [*coefs, -1]) ** 2) / 2)


def fit_logistic(matrix: np.ndarray) -> list[float]:
    features, labels = matrix[:, :-1], matrix[:, -1]
    coefs = np.zeros(features.shape[1])
    for _ in range(25):
        probs = 1 / (1 + np.exp(-features @ coefs))
        hessian = features.T * probs * (1 - probs) @ features
        coefs += np.linalg.solve(hessian, features.T @ (labels - probs))
    return coefs.tolist()
