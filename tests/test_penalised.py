import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.operators.penalised import fit_penalised, rmse, sums_of_products, tune_penalty

SCHEMA = "id long, a double, b double, same double, y double"


@pytest.fixture(scope="module")
def rows():
    pick = np.random.default_rng(3)
    a, b = pick.normal(size=300) * 50 + 900, pick.normal(size=300)
    return np.column_stack([np.arange(300), a, b, np.full(300, 7.0), 0.02 * a + 0.5 * b + pick.normal(size=300)])


def plain_fit(x, y, alpha, l1_ratio):
    """Proximal gradient steps on the rows themselves."""
    sd = x.std(axis=0)
    z = np.where(sd > 1e-9, (x - x.mean(axis=0)) / np.where(sd > 1e-9, sd, 1), 0)
    b, step = np.zeros(x.shape[1]), 1 / (np.linalg.norm(z, 2) ** 2 / len(y) + alpha)
    for _ in range(20_000):
        b = b + step * (z.T @ (y - y.mean() - z @ b) / len(y) - alpha * (1 - l1_ratio) * b)
        b = np.sign(b) * np.maximum(np.abs(b) - step * alpha * l1_ratio, 0)
    b = np.where(sd > 1e-9, b / np.where(sd > 1e-9, sd, 1), 0)
    return np.concatenate([[y.mean() - x.mean(axis=0) @ b], b])


@pytest.mark.parametrize("alpha, l1_ratio", [(0, 1), (0.1, 1), (0.3, 0.5), (0.5, 0), (50, 1)])
def test_fit_equals_a_plain_one(spark, rows, alpha, l1_ratio):
    df = spark.createDataFrame([(int(r[0]), *map(float, r[1:])) for r in rows], SCHEMA)
    sums = sums_of_products(df, ["a", "b", "same"], "y")[0]
    found, plain = fit_penalised(sums, alpha, l1_ratio), plain_fit(rows[:, 1:4], rows[:, 4], alpha, l1_ratio)
    np.testing.assert_allclose(found, plain, rtol=1e-6, atol=1e-8)
    error = rows[:, 4] - plain[0] - rows[:, 1:4] @ plain[1:]
    assert rmse(sums, found) == pytest.approx(np.sqrt(np.mean(error ** 2)))


def test_penalties_are_compared_on_rows_left_out(spark, rows):
    df = spark.createDataFrame([(int(r[0]), *map(float, r[1:])) for r in rows], SCHEMA)
    found = {r.alpha: r for r in tune_penalty(df, ["a", "b", "same"], "y", F.col("id") % 4, [0.01, 0.2, 50, 60]).collect()}
    for alpha, row in found.items():
        errors = []
        for fold in range(4):
            held = rows[:, 0] % 4 == fold
            b = plain_fit(rows[~held, 1:4], rows[~held, 4], alpha, 1)
            errors.append(np.sqrt(np.mean((rows[held, 4] - b[0] - rows[held, 1:4] @ b[1:]) ** 2)))
        assert (row.mean_rmse, row.std_rmse) == (pytest.approx(np.mean(errors)), pytest.approx(np.std(errors)))
    assert [a for a, r in found.items() if r.best] == [min(found, key=lambda a: found[a].mean_rmse)]
    tied = tune_penalty(df, ["same"], "y", F.col("id") % 4, [50, 60]).collect()
    assert [r.alpha for r in tied if r.best] == [60]
    assert tune_penalty(df, ["a"], "y", F.lit(1), [1.0]).count() == 0
