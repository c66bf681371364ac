"""Lasso, ridge and elastic-net fits from sums of products, so that any number of penalties and folds costs one scan.

Everything a squared-error fit needs of its rows is one small matrix: the sums of products of the
constant, the predictors and the target. Matrices add up, so the rows outside a fold are the total less the
fold's matrix, and the error on the fold follows from its matrix too.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, functions as F

from tessera.functions.text import col_of


def sums_of_products(df: DataFrame, features: Sequence[str], label: str, fold: Column | None = None) -> dict[int, np.ndarray]:
    """Per fold, the matrix of summed products of ``1, features, label``; one aggregate for all folds.

    Rows need complete values. Folds with a null number count as one of their own.
    """
    terms = [F.lit(1.0), *(col_of(c).cast("double") for c in features), col_of(label).cast("double")]
    p = len(terms)
    upper = [(a, b) for a in range(p) for b in range(a, p)]
    sums = df.groupBy((F.lit(0) if fold is None else fold).alias("fold")).agg(
        *[F.sum(terms[a] * terms[b]).alias(f"s{a}_{b}") for a, b in upper]).collect()
    found = {}
    for row in sums:
        matrix = np.zeros((p, p))
        for a, b in upper:
            matrix[a, b] = matrix[b, a] = row[f"s{a}_{b}"]
        found[row["fold"]] = matrix
    return found


def fit_penalised(sums: np.ndarray, alpha: float, l1_ratio: float = 1.0, max_iter: int = 10_000, tol: float = 1e-12) -> np.ndarray:
    """Intercept and coefficients that minimise the penalised squared error of the summed rows.

    The objective is ``sum((y - b0 - x b)^2) / 2n + alpha * (l1_ratio * sum|b| + (1 - l1_ratio) / 2 * sum b^2)`` over
    predictors scaled by their mean and population deviation; the result is in their own units. Constant
    predictors get 0. Solved by coordinate descent.
    """
    n = sums[0, 0]
    means = sums[0] / n
    cov = sums / n - np.outer(means, means)
    deviation = np.sqrt(np.maximum(np.diag(cov)[1:-1], 0))
    constant = deviation <= 1e-9 * np.maximum(np.abs(means[1:-1]), 1e-300)
    scale = np.where(constant, 1.0, deviation)
    gram = cov[1:-1, 1:-1] / np.outer(scale, scale)
    with_target = cov[1:-1, -1] / scale
    b = np.zeros(len(scale))
    for _ in range(max_iter):
        change = 0.0
        for j in np.flatnonzero(~constant):
            pull = with_target[j] - gram[j] @ b + gram[j, j] * b[j]
            new = np.sign(pull) * max(abs(pull) - alpha * l1_ratio, 0) / (gram[j, j] + alpha * (1 - l1_ratio))
            change, b[j] = max(change, abs(new - b[j])), new
        if change <= tol * max(1e-300, np.abs(b).max(initial=0)):
            break
    b = np.where(constant, 0.0, b / scale)
    return np.concatenate([[means[-1] - b @ means[1:-1]], b])


def rmse(sums: np.ndarray, coefficients: np.ndarray) -> float:
    """Root mean squared error of a fit on the summed rows."""
    residual = np.append(-coefficients, 1.0)
    return float(np.sqrt(max(0.0, residual @ sums @ residual) / sums[0, 0]))


def tune_penalty(df: DataFrame, features: Sequence[str], label: str, fold: Column, alphas: Sequence[float], l1_ratio: float = 1.0) -> DataFrame:
    """Cross-validated error per penalty: ``(alpha, mean_rmse, std_rmse, best)``; ties go to the greater penalty.

    Each fold is predicted by a fit on all others. With fewer than two folds there is nothing to compare, and
    no row returns.
    """
    folds = sums_of_products(df, features, label, fold)
    total = sum(folds.values())
    rows = []
    for alpha in alphas if len(folds) > 1 else []:
        errors = [rmse(held, fit_penalised(total - held, alpha, l1_ratio)) for held in folds.values()]
        rows.append((float(alpha), float(np.mean(errors)), float(np.std(errors))))
    best = min(rows, key=lambda r: (r[1], -r[0]), default=None)
    return df.sparkSession.createDataFrame([(*r, r == best) for r in rows], "alpha double, mean_rmse double, std_rmse double, best boolean")
