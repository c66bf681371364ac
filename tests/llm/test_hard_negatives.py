import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm.hard_negatives import VectorIndex, mine_hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, id string, part string"


def plain_negatives(rows, anchors, low=80, high=100, n=5):
    rows = [(i, np.floor(256 * np.array(v, np.float32).astype(float)), label) for i, v, label in rows
            if i is not None and label is not None and v is not None and all(x is not None and np.isfinite(x) for x in v)]
    width = max(len(v) for _, v, _ in rows)
    ids, labels = np.array([r[0] for r in rows]), np.array([r[2] for r in rows])
    vectors = np.array([np.pad(v, (0, width - len(v))) for _, v, _ in rows])
    found = []
    for at in np.flatnonzero(np.isin(ids, anchors)):
        scores = (vectors @ vectors[at]).astype(int)
        order = [j for j in np.lexsort((ids, -scores)) if ids[j] != ids[at]]
        for p in [j for j in order if labels[j] == labels[at]][:n]:
            fits = [j for j in order if labels[j] != labels[at] and low * scores[p] <= 100 * scores[j] <= high * scores[p]]
            found += [(ids[at], ids[p], rank + 1, ids[j], scores[p], scores[j]) for rank, j in enumerate(fits[:n])]
    return sorted(found)


@pytest.mark.parametrize("window, block_rows", [((80, 100), 10_000), ((50, 95), 60)])
def test_equals_scoring_all_pairs(spark, window, block_rows):
    pick = np.random.default_rng(4)
    centres = pick.normal(size=(4, 19)) * 0.2
    rows = [(i, (centres[i % 4] + pick.normal(size=19) * 0.1).tolist(), i * 3 // 7 % 5) for i in range(400)]
    same = rows[17][1]
    rows += [(1_000 + i, same, i % 3) for i in range(90)]  # ties
    rows += [(2_000, None, 1), (2_001, [None] * 19, 1), (2_002, [float("nan")] * 19, 1), (2_003, [float("inf")] * 19, 1), (2_004, same, None),
             (2_005, [], 1), (2_006, same[:7], 1), (2_007, [0.0] * 19, 2), (2_008, same, 77), (2_009, [-x for x in same], 1), (None, same, 2)]
    anchors = [i for i, *_ in rows if i is not None and (i % 10 == 0 or i > 1_999)]
    table = spark.createDataFrame([(*r, None, "x") for r in rows], SCHEMA).repartition(5)
    found = mine_hard_negatives(table, F.col("vec_id").isin(anchors), window=window, block_rows=block_rows)
    assert sorted(tuple(r) for r in found.collect()) == plain_negatives(rows, anchors, *window)


def test_thresholds_only_leave_out_lower_scores():
    pick = np.random.default_rng(2)
    rows, queries = np.floor(pick.normal(size=(300, 20)) * 90), np.floor(pick.normal(size=(9, 20)) * 90)
    exact = queries @ rows.T
    for share in (-1, 0, 0.3, 0.9):
        least = exact.max(1) * share
        assert (VectorIndex(np.arange(300), rows).scores(queries, least) == np.where(exact >= least[:, None], exact, -np.inf)).all()


def test_empty_tables(spark):
    assert mine_hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0
    assert mine_hard_negatives(spark.createDataFrame([(1, [1.0], 1, "", "")], SCHEMA), F.lit(True)).count() == 0
