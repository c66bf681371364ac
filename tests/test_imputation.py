import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.operators import clean
from tessera.operators.clean import impute_iterative


def plain_chain(x, rounds, tol=1e-3):
    """The chain over the rows themselves, on standardised columns."""
    gap = np.isnan(x)
    mean, sd = np.nanmean(x, axis=0), np.nanstd(x, axis=0)
    z = np.where(gap, 0.0, (x - mean) / np.where(sd, sd, 1))
    order = sorted((j for j in range(x.shape[1]) if gap[:, j].any()), key=lambda j: (gap[:, j].sum(), j))
    for _ in range(rounds):
        moves = []
        for j in order:
            others = np.column_stack([np.ones(len(z)), np.delete(z, j, axis=1)])
            seen = ~gap[:, j]
            beta = np.linalg.lstsq(others[seen], z[seen, j], rcond=None)[0]
            new = others[~seen] @ beta
            moves.append(np.sqrt(np.mean((new - z[~seen, j]) ** 2)))
            z[~seen, j] = new
        if max(moves) < tol:
            break
    return np.where(gap, z * sd + mean, x)


@pytest.mark.parametrize("rounds", [1, 10])
def test_chain_equals_a_plain_one(spark, rounds):
    pick = np.random.default_rng(7)
    x = pick.normal(size=(400, 1)) * [3, 1, 100, 0.1] + pick.normal(size=(400, 4)) * [1, 1, 40, 0.05] + [5, 0, 1_000, 1]
    x[pick.random(x.shape) < [0.3, 0.1, 0.2, 0]] = np.nan
    rows = [(i, "text", *(None if np.isnan(v) and i % 2 else float(v) for v in row)) for i, row in enumerate(x)]
    df = spark.createDataFrame(rows, "id int, note string, `a b` double, b double, c double, d double").repartition(3)
    out, history = impute_iterative(df, ["a b", "b", "c", "d"], max_rounds=rounds)
    found = np.array([[r["a b"], r.b, r.c, r.d] for r in out.orderBy("id").collect()])
    np.testing.assert_allclose(found, plain_chain(x, rounds), rtol=1e-4)
    assert out.columns == df.columns and len(history) <= rounds


def test_odd_columns(spark):
    rows = [(None, 1, 2.0, None), (4.0, None, float("inf"), None), (float("nan"), 3, 1.0, None), (6.0, 3, 1.0, None)]
    out, _ = impute_iterative(spark.createDataFrame(rows, "a double, n int, c double, empty double"))
    found = out.collect()
    assert all(r.a is not None and np.isfinite(r.a) and r.n is not None and r.empty is None for r in found)
    assert found[1].c == float("inf") and out.schema["n"].dataType.simpleString() == "int"
    nothing = spark.createDataFrame([], "a double, b string")
    assert impute_iterative(nothing)[0].count() == 0


def test_too_many_patterns_are_refused(spark, monkeypatch):
    monkeypatch.setattr(clean, "MAX_PATTERNS", 2)
    df = spark.range(8).select(*[F.when(F.col("id").bitwiseAND(1 << i) == 0, F.col("id")).alias(f"c{i}") for i in range(3)])
    with pytest.raises(ValueError, match="combinations"):
        impute_iterative(df)
