"""Iterative and numeric operators against brute-force numpy versions on small frames.

The frames are made up for the tests; they include nulls, NaN, repeated rows and ties.
"""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.operators.profile import profile_correlations
from tessera.functions.stats import exact_quantiles
from tessera.operators import  features, models


def _frame(spark, cols, rows):
    schema = ", ".join(f"{c} double" for c in cols)
    return spark.createDataFrame([tuple(None if v is None else float(v) for v in r) for r in rows], schema)


@pytest.fixture(scope="module")
def blobs(spark):
    rng = np.random.default_rng(7)
    centres = np.array([[0.0, 0.0], [6.0, 1.0], [2.0, 7.0]])
    pts = np.vstack([c + rng.normal(scale=0.8, size=(40, 2)) for c in centres])
    pts = np.vstack([pts, pts[:5]])  # repeated rows
    df = spark.createDataFrame([(i, float(x), float(y)) for i, (x, y) in enumerate(pts)], "pid long, a double, b double")
    return df, pts


def _brute_silhouette(x, lab):
    d = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(axis=2))
    out = []
    for i in range(len(x)):
        own = lab == lab[i]
        if own.sum() == 1:
            out.append(0.0)
            continue
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, lab == o].mean() for o in set(lab) if o != lab[i])
        out.append((b - a) / max(a, b) if max(a, b) > 0 else 0.0)
    return np.array(out)


def test_vif_matches_regressions(spark):
    rng = np.random.default_rng(5)
    a = rng.normal(size=80) + 3
    b = 0.7 * a + rng.normal(scale=0.5, size=80)
    c = rng.normal(size=80)
    x = np.stack([a, b, c], axis=1)
    g, _ = features.gram_matrix(_frame(spark, ["a", "b", "c"], x.tolist()), ["a", "b", "c"])
    got = features.vif_from_gram(g)
    for j in range(3):
        others = np.delete(x, j, axis=1)
        coef, *_ = np.linalg.lstsq(others, x[:, j], rcond=None)
        resid = x[:, j] - others @ coef
        r2_uncentred = 1 - (resid @ resid) / (x[:, j] @ x[:, j])
        assert got[j] == pytest.approx(1 / (1 - r2_uncentred), rel=1e-8)


def _boxcox_ll(y, lam):
    z = np.log(y) if abs(lam) < 1e-12 else (y ** lam - 1) / lam
    return (lam - 1) * np.log(y).sum() - len(y) / 2 * np.log(z.var())


def test_boxcox_lambda_maximises_likelihood(spark):
    rng = np.random.default_rng(11)
    y = np.exp(rng.normal(size=200) * 0.4) - 0.5
    rows = [(float(v),) for v in y] + [(None,), (float(y[0]),)]
    fit = features.boxcox_fit(spark.createDataFrame(rows, "y double"), "y")
    ys = np.append(y, y[0])
    shift = max(0.0, -ys.min()) + 1e-6
    assert fit.shift == pytest.approx(shift, rel=1e-12)
    grid = np.linspace(-3, 3, 6001)
    best = grid[int(np.argmax([_boxcox_ll(ys + shift, lam) for lam in grid]))]
    assert fit.lam == pytest.approx(best, abs=2e-3)
    assert fit.log_likelihood >= _boxcox_ll(ys + shift, best) - 1e-6


def test_exact_quantiles_interpolate_like_numpy(spark):
    vals = [3.0, 1.0, 4.0, 1.0, 5.0, 9.0, 2.0, 6.0, None, 5.0, 3.0]
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    probs = [0.0, 0.05, 0.25, 0.5, 0.75, 0.95, 1.0]
    got = exact_quantiles(df, {"v": F.col("v")}, probs)["v"]
    np.testing.assert_allclose(got, np.percentile([v for v in vals if v is not None], [p * 100 for p in probs]))


def test_linear_models_match_closed_forms(spark):
    rng = np.random.default_rng(9)
    x = rng.normal(size=(120, 3))
    y = 1.5 + x @ np.array([0.8, -0.4, 0.0]) + rng.normal(scale=0.3, size=120)
    df = spark.createDataFrame([(*map(float, r), float(t)) for r, t in zip(x, y)], "a double, b double, c double, y double")
    cols = ["a", "b", "c"]
    xi = np.column_stack([np.ones(len(x)), x])

    ols = dict(models.coefficient_table(models.fit_model(models.ModelSpec("ols", "ols"), df, cols, "y"), cols))
    beta = np.linalg.lstsq(xi, y, rcond=None)[0]
    np.testing.assert_allclose([ols["intercept"], ols["a"], ols["b"], ols["c"]], beta, atol=1e-7)

    alpha = 5.0  # minimises RSS + alpha * |w|^2, intercept unpenalised
    ridge = dict(models.coefficient_table(models.fit_model(models.ModelSpec("ridge", "ridge", {"alpha": alpha}),
                                                            df, cols, "y"), cols))
    xc, yc = x - x.mean(axis=0), y - y.mean()
    w = np.linalg.solve(xc.T @ xc + alpha * np.eye(3), xc.T @ yc)
    np.testing.assert_allclose([ridge["a"], ridge["b"], ridge["c"]], w, atol=1e-6)
    assert ridge["intercept"] == pytest.approx(y.mean() - x.mean(axis=0) @ w, abs=1e-6)

    alpha = 0.05  # lasso optimality: |grad_j| <= alpha where w_j = 0, = alpha * sign(w_j) otherwise
    lasso = dict(models.coefficient_table(models.fit_model(models.ModelSpec("lasso", "lasso", {"alpha": alpha}),
                                                            df, cols, "y"), cols))
    w = np.array([lasso[c] for c in cols])
    resid = y - lasso["intercept"] - x @ w
    grad = x.T @ resid / len(y)
    for j in range(3):
        if abs(w[j]) > 1e-8:
            assert grad[j] == pytest.approx(alpha * math.copysign(1, w[j]), abs=1e-4)
        else:
            assert abs(grad[j]) <= alpha + 1e-4
    assert abs(resid.mean()) < 1e-6


def test_median_of_two_hot_values(spark):
    df = spark.range(600_001).selectExpr("cast(id % 2 as double) as v", "cast(if(id < 10, id, 7) as double) as w")
    got = exact_quantiles(df, {"v": F.col("v"), "w": F.col("w")}, [0.25, 0.5, 0.75])
    assert got == {"v": [0.0, 0.0, 1.0], "w": [7.0, 7.0, 7.0]}


def test_quantiles_end_on_infinities(spark):
    value = "case when id % 2 = 0 then 5.0 when id % 4 = 1 then double('inf') else {} end"
    df = spark.range(600_001).selectExpr(value.format("double('inf')") + " a", value.format("double('-inf')") + " b", "double('-inf') c", "id / 1.0 d")
    found = exact_quantiles(df, {c: F.col(c) for c in "abcd"}, [0.0, 0.1, 0.5, 0.9])
    inf = float("inf")
    assert found == {"a": [5, 5, 5, inf], "b": [-inf, -inf, 5, inf], "c": [-inf] * 4, "d": [0, 60_000, 300_000, 540_000]}


def test_a_constant_column_correlates_with_nothing(spark):
    df = spark.range(1_000).selectExpr("id / 7.0 a", "0.1d same")
    found = {(r.method, r.column_a, r.column_b): r.value for r in profile_correlations(df, ["a", "same"], []).collect()}
    assert found[("pearson", "a", "same")] is None
