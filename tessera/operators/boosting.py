"""Gradient-boosted trees that grow leaf by leaf, on histograms summed in Spark.

Values are put into bins once. A pass over the rows sums the residuals per leaf, predictor and bin; the best split
of every leaf follows from these sums. The leaf with the greatest gain is always split next, and one pass
serves the children of all leaves that may come next, so a tree takes about as many passes as it has levels.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F, types as T

from tessera.functions.text import col_of
from tessera.session import checkpoint_dir, for_many_passes

#: Residuals are written out after so many trees; rows pass through the newer trees only.
TREES_PER_CHECKPOINT = 10


@dataclass
class Tree:
    """Nodes by number, the root first; a node without children (-1) is a leaf."""

    feature: list[int] = field(default_factory=list)
    bin: list[int] = field(default_factory=list)  # rows up to this bin go left
    left: list[int] = field(default_factory=list)
    right: list[int] = field(default_factory=list)
    value: list[float] = field(default_factory=list)

    def add(self) -> int:
        for column, start in ((self.feature, 0), (self.bin, 0), (self.left, -1), (self.right, -1), (self.value, 0.0)):
            column.append(start)
        return len(self.value) - 1

    def leaves(self, bins: np.ndarray) -> np.ndarray:
        """The leaf of every row."""
        feature, cut, left, right = (np.array(c) for c in (self.feature, self.bin, self.left, self.right))
        node = np.zeros(len(bins), int)
        active = np.arange(len(bins)) if left[0] >= 0 else np.zeros(0, int)
        while len(active):
            at = node[active]
            node[active] = np.where(bins[active, feature[at]] <= cut[at], left[at], right[at])
            active = active[left[node[active]] >= 0]
        return node


@dataclass
class BoostedTrees:
    """A fitted model: the mean target, bin edges per predictor and the trees, their values already scaled by the rate."""

    features: list[str]
    start: float
    edges: list[np.ndarray]
    trees: list[Tree]

    def binned(self, values: np.ndarray) -> np.ndarray:
        return np.column_stack([np.searchsorted(edges, values[:, i]) for i, edges in enumerate(self.edges)])

    def predict(self, df: DataFrame, column: str = "prediction") -> DataFrame:
        """``df`` with the prediction of every row; missing values count as larger than all others."""
        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for pdf in batches:
                bins = self.binned(pdf[self.features].to_numpy(dtype=float))
                yield pdf.assign(**{column: self.start + sum((np.array(t.value)[t.leaves(bins)] for t in self.trees), np.zeros(len(bins)))})

        return df.mapInPandas(run, T.StructType([*df.schema.fields, T.StructField(column, T.DoubleType())]))


def _shrunk(total, l1: float):
    return np.sign(total) * np.maximum(np.abs(total) - l1, 0)


def _best_split(n: np.ndarray, total: np.ndarray, allowed: np.ndarray, min_rows: int, l1: float, l2: float) -> tuple[float, int, int]:
    """Gain, predictor and bin of a leaf's best split, from its rows and residuals per predictor and bin."""
    score = lambda g, count: _shrunk(g, l1) ** 2 / np.maximum(count + l2, 1e-300)
    left_n, left = n.cumsum(axis=1), total.cumsum(axis=1)
    rows, whole = left_n[:, -1:], left[:, -1:]
    gain = score(left, left_n) + score(whole - left, rows - left_n) - score(whole, rows)
    gain[(left_n < max(1, min_rows)) | (rows - left_n < max(1, min_rows)) | ~allowed[:, None]] = -np.inf
    at = int(gain.argmax())
    return float(gain.flat[at]), *divmod(at, n.shape[1])


def fit_leafwise(df: DataFrame, features: Sequence[str], label: str, n_estimators: int = 100, learning_rate: float = 0.05, num_leaves: int = 31,
                 max_depth: int = -1, min_child_samples: int = 20, reg_alpha: float = 0.0, reg_lambda: float = 0.0, colsample_bytree: float = 1.0,
                 max_bin: int = 64, random_state: int = 42) -> BoostedTrees:
    """Boosted trees for squared error: each tree fits what is left of the target and counts ``learning_rate``.

    A tree has at most ``num_leaves`` leaves and ``max_depth`` levels (-1: any), and no leaf below
    ``min_child_samples`` rows. ``reg_alpha`` and ``reg_lambda`` shrink leaf values and gains. Each tree sees a
    seeded share of the predictors. Rows without a finite target are left out. Bins follow approximate quantiles.
    """
    checkpoint_dir(df.sparkSession)
    target = col_of(label).cast("double")
    rows = df.select(*[col_of(c).cast("double").alias(f"x{i}") for i, c in enumerate(features)], target.alias("y")).where(F.abs("y") < float("inf"))
    shares = [i / max_bin for i in range(1, max_bin)]
    first = rows.agg(F.count("y").alias("n"), F.avg("y").alias("start"), *[F.percentile_approx(F.nanvl(f"x{i}", F.lit(None)), shares, 10_000).alias(f"x{i}") for i in range(len(features))]).first()
    model = BoostedTrees(list(features), first["start"] or 0.0, [np.unique(first[f"x{i}"] or []) for i in range(len(features))], [])
    width, p = max_bin, len(features)
    columns = [f"b{i}" for i in range(p)]

    def prepare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            bins = model.binned(pdf[[f"x{i}" for i in range(p)]].to_numpy(dtype=float))
            yield pd.DataFrame(bins.astype(np.int16), columns=columns).assign(left=pdf["y"].to_numpy() - model.start)

    schema = ", ".join(f"{c} short" for c in columns) + ", left double"
    data = for_many_passes(rows, first["n"]).mapInPandas(prepare, schema).checkpoint()
    newer: list[Tree] = []  # trees whose part isn't yet taken off the written residuals

    def residuals(pdf: pd.DataFrame, trees: list[Tree]) -> tuple[np.ndarray, np.ndarray]:
        bins = pdf[columns].to_numpy()
        return bins, pdf["left"].to_numpy() - sum((np.array(t.value)[t.leaves(bins)] for t in trees), np.zeros(len(bins)))

    def histograms(tree: Tree, wanted: list[int]) -> dict[int, tuple[np.ndarray, np.ndarray]]:
        place = np.full(len(tree.value), -1)
        place[wanted] = np.arange(len(wanted))

        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            n, total = np.zeros(len(wanted) * p * width), np.zeros(len(wanted) * p * width)
            for pdf in batches:
                bins, left = residuals(pdf, newer)
                leaf = place[tree.leaves(bins)]
                held = leaf >= 0
                cell = ((leaf[held, None] * p + np.arange(p)) * width + bins[held]).ravel()
                n += np.bincount(cell, minlength=len(n))
                total += np.bincount(cell, weights=np.repeat(left[held], p), minlength=len(n))
            cell = np.flatnonzero(n)
            yield pd.DataFrame({"cell": cell, "n": n[cell], "total": total[cell]})

        sums = data.mapInPandas(run, "cell long, n double, total double").groupBy("cell").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).toPandas()
        n, total = np.zeros(len(wanted) * p * width), np.zeros(len(wanted) * p * width)
        n[sums["cell"]], total[sums["cell"]] = sums["n"], sums["total"]
        return dict(zip(wanted, zip(n.reshape(-1, p, width), total.reshape(-1, p, width))))

    pick = np.random.default_rng(random_state)
    for number in range(n_estimators):
        allowed = np.isin(np.arange(p), pick.choice(p, max(1, round(colsample_bytree * p)), replace=False))
        tree, depth, gains, chosen = Tree(), {0: 0}, {}, set()
        tree.add()

        def look(nodes: list[int]) -> None:
            for node, (n, total) in histograms(tree, nodes).items():
                gains[node], tree.feature[node], tree.bin[node] = _best_split(n, total, allowed, min_child_samples, reg_alpha, reg_lambda)
                tree.value[node] = learning_rate * float(_shrunk(total[0].sum(), reg_alpha) / max(n[0].sum() + reg_lambda, 1e-300))

        look([0])
        open_, leaves = [(-gains[0], 0)], 1
        while open_ and leaves < num_leaves:
            gain, node = heapq.heappop(open_)
            if gain >= -1e-12 or depth[node] == max_depth:
                continue
            if tree.left[node] < 0:  # one pass for the children of all leaves that may still be split
                fresh = []
                for _, parent in [(gain, node), *heapq.nsmallest(num_leaves - leaves - 1, open_)]:
                    if tree.left[parent] < 0 and gains[parent] > 1e-12 and depth[parent] != max_depth:
                        tree.left[parent], tree.right[parent] = tree.add(), tree.add()
                        depth |= {tree.left[parent]: depth[parent] + 1, tree.right[parent]: depth[parent] + 1}
                        fresh += [tree.left[parent], tree.right[parent]]
                look(fresh)
            chosen.add(node)
            leaves += 1
            for child in (tree.left[node], tree.right[node]):
                heapq.heappush(open_, (-gains[child], child))
        for node in set(range(len(tree.value))) - chosen:
            tree.left[node] = tree.right[node] = -1
        model.trees.append(tree)
        newer.append(tree)
        if len(newer) == TREES_PER_CHECKPOINT and number + 1 < n_estimators:
            done = list(newer)

            def take_off(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
                for pdf in batches:
                    yield pdf.assign(left=residuals(pdf, done)[1])

            data, newer = data.mapInPandas(take_off, schema).checkpoint(), []
    return model
