import numpy as np
import pytest

from tessera.operators import boosting
from tessera.operators.boosting import fit_leafwise


def plain_boosting(x, y, trees, rate, leaves, depth, least, l1, l2):
    """The same greedy trees over the rows themselves; every distinct value is a place to split."""
    shrink = lambda g: np.sign(g) * max(abs(g) - l1, 0)
    score = lambda r: shrink(r.sum()) ** 2 / (len(r) + l2)
    predicted = np.full(len(y), y.mean())
    for _ in range(trees):
        left = y - predicted
        grown = [(np.arange(len(y)), 0)]
        while len(grown) < leaves:
            best = (1e-12,)
            for at, (rows, level) in enumerate(grown):
                for j in range(x.shape[1]) if level != depth else []:
                    for cut in np.unique(x[rows, j])[:-1]:
                        low = x[rows, j] <= cut
                        gain = score(left[rows[low]]) + score(left[rows[~low]]) - score(left[rows])
                        if min(low.sum(), (~low).sum()) >= least and gain > best[0] + 1e-9:
                            best = (gain, at, low)
            if len(best) == 1:
                break
            rows, level = grown.pop(best[1])
            grown += [(rows[best[2]], level + 1), (rows[~best[2]], level + 1)]
        for rows, _ in grown:
            predicted[rows] += rate * shrink(left[rows].sum()) / (len(rows) + l2)
    return predicted


@pytest.mark.parametrize("leaves, depth, l1, l2", [(5, -1, 0, 0), (8, 2, 0.5, 3)])
def test_trees_equal_plain_ones(spark, monkeypatch, leaves, depth, l1, l2):
    monkeypatch.setattr(boosting, "TREES_PER_CHECKPOINT", 2)
    pick = np.random.default_rng(5)
    x = pick.integers(0, 12, size=(240, 3)).astype(float)
    y = np.where(x[:, 0] > 5, x[:, 1], -x[:, 2] ** 1.5) + pick.normal(size=240)
    df = spark.createDataFrame([(*map(float, row), float(t)) for row, t in zip(x, y)] + [(1.0, 1.0, 1.0, None)], "`a b` double, b double, c double, y double").repartition(3)
    model = fit_leafwise(df, ["a b", "b", "c"], "y", 3, 0.3, leaves, depth, 7, l1, l2)
    found = {tuple(r)[:3]: r.prediction for r in model.predict(df).collect()}
    expected = plain_boosting(x, y, 3, 0.3, leaves, depth, 7, l1, l2)
    np.testing.assert_allclose([found[tuple(row)] for row in x], expected, rtol=1e-6, atol=1e-9)


def test_missing_values_and_constant_targets(spark):
    df = spark.createDataFrame([(float(i) if i % 3 else None, 9.0 if i % 3 else 1.0, 4.0) for i in range(90)], "a double, y double, same double")
    found = fit_leafwise(df, ["a"], "y", 1, 1.0, 2).predict(df).collect()
    assert all(r.prediction == pytest.approx(r.y) for r in found)
    assert {r.prediction for r in fit_leafwise(df, ["a"], "same", 2).predict(df).collect()} == {4.0}


def test_passes_take_few_tasks(spark):
    df = spark.range(4_000).selectExpr("double(id % 17) a", "double(id % 5) y").repartition(40).persist()
    df.count()
    spark.sparkContext.setJobGroup("few-tasks", "boosting over a table of many partitions")
    fit_leafwise(df, ["a"], "y", 3, 0.3, 4)
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    tracker = spark.sparkContext.statusTracker()
    stages = {s for job in tracker.getJobIdsForGroup("few-tasks") for s in tracker.getJobInfo(job).stageIds}
    tasks = [info.numTasks for info in map(tracker.getStageInfo, stages) if info]
    assert len(tasks) > 6 and sum(n >= 40 for n in tasks) <= 4  # start, bins and the division itself, but no pass
