"""Hard negatives for contrastive training: rows of another label that score just below a positive.

Anchors are a stated part of the rows and meet all rows, block by block. In a block, a threshold join finds
the rows that score at least as high as asked: an inverted index over groups of dimensions leaves out, for
every row, the leading groups whose norm can't reach the threshold; partial scores are summed over the index,
rows are pruned by the norms left out, and only the others are scored in full. Thresholds start high and are
lowered for those anchors whose windows aren't filled yet. Results are exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from tessera.session import checkpoint_dir

#: Rows that a task holds at a time, and anchors that it scores at a time.
BLOCK_ROWS, ANCHOR_ROWS = 8_192, 256

#: Dimensions are indexed in so many groups.
GROUPS = 8

#: Thresholds tried for positives, as shares of the highest score that norms allow, before all are taken.
POSITIVE_SHARES = (0.8, 0.5)

#: First threshold for negatives, as a share of the least positive score.
FIRST_SHARE = 0.95



def _matrix(column: pa.Array, width: int = 0) -> np.ndarray:
    """Vectors as rows; shorter ones are filled up with zeros."""
    lengths = np.diff(np.asarray(column.offsets)) if len(column) else np.zeros(0, int)
    width = max(width, int(lengths.max(initial=0)))
    out = np.zeros((len(column), width))
    out[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


class VectorIndex:
    """Rows of a block by groups of dimensions, those with the least weight first."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.width = ids, vectors.shape[1]
        self.dims = np.argsort((vectors ** 2).sum(0), kind="stable")
        self.vectors = vectors[:, self.dims]
        self.groups = [slice(g[0], g[-1] + 1) for g in np.array_split(np.arange(self.width), GROUPS) if len(g)]
        self.norms = self._leading_norms(self.vectors)

    def _leading_norms(self, vectors: np.ndarray) -> np.ndarray:
        """Norm of each vector's first 0, 1, ... groups."""
        squares = [np.zeros(len(vectors)), *((vectors[:, g] ** 2).sum(1) for g in self.groups)]
        return np.sqrt(np.cumsum(squares, axis=0)).T

    def scores(self, queries: np.ndarray, least: np.ndarray) -> np.ndarray:
        """Inner products of queries and rows, minus infinity where below the query's ``least``."""
        queries = queries[:, self.dims]
        norms = self._leading_norms(queries)
        # Slack for rounding in the norms; scores of whole numbers are exact.
        bar = least - 1e-9 * (1 + np.abs(np.where(np.isfinite(least), least, 0)))
        reach = np.min(np.where(bar > 0, bar / np.maximum(norms[:, -1], 1e-300), 0), initial=np.inf)
        omitted = (self.norms[:, 1:] < reach).sum(1)  # leading groups that can't reach any threshold
        order = np.argsort(omitted, kind="stable")
        rows, omitted = self.vectors[order], omitted[order]
        posted = np.searchsorted(omitted, np.arange(len(self.groups)), side="right")  # rows that index each group
        total = np.zeros((len(queries), len(rows)))
        for group, n in zip(self.groups, posted):
            total[:, :n] += queries[:, group] @ rows[:n, group].T
        left = self.norms[order, omitted]
        possible = total + norms[:, omitted] * left >= bar[:, None]
        alive = np.flatnonzero(possible.any(0))
        for group, n in zip(self.groups, posted):
            rest = alive[np.searchsorted(alive, n):]
            if len(rest):
                total[:, rest] += queries[:, group] @ rows[rest, group].T
        out = np.full_like(total, -np.inf)
        out[:, order] = np.where(possible & (total >= least[:, None]), total, -np.inf)
        return out


def _best(scores: np.ndarray, ids: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of each row's ``n`` highest finite scores; ties by smaller id."""
    if scores.shape[1] > n:
        least = np.partition(scores, -n, axis=1)[:, -n]
        at, found = np.nonzero((scores >= least[:, None]) & np.isfinite(scores))
    else:
        at, found = np.nonzero(np.isfinite(scores))
    order = np.lexsort((ids[found], -scores[at, found], at))
    at, found = at[order], found[order]
    place = np.arange(len(at)) - np.searchsorted(at, at)
    return at[place < n], found[place < n]


def _positives(index: VectorIndex, ids: np.ndarray, queries: np.ndarray, n: int) -> Iterator[dict]:
    """The best ``n`` rows of the index for each query, itself left out."""
    highest = np.sqrt((queries ** 2).sum(1)) * index.norms[:, -1].max(initial=0)
    waiting = np.arange(len(ids))
    for share in (*POSITIVE_SHARES, -np.inf):
        least = highest[waiting] * share if np.isfinite(share) else np.full(len(waiting), -np.inf)
        scores = index.scores(queries[waiting], least)
        scores[ids[waiting, None] == index.ids] = -np.inf
        full = (np.isfinite(scores).sum(1) >= n) | ~np.isfinite(share)
        at, found = _best(scores[full], index.ids, n)
        who = waiting[full][at]
        yield {"anchor_id": ids[who], "other_id": index.ids[found], "score": scores[full][at, found].astype(np.int64)}
        waiting = waiting[~full]
        if not len(waiting):
            return


def _negatives(index: VectorIndex, other: np.ndarray, ids: np.ndarray, queries: np.ndarray, positives: np.ndarray, n: int,
               window: tuple[int, int]) -> Iterator[dict]:
    """For each query and positive score (NaN: none), the best ``n`` rows of ``other`` labels within the window."""
    low, high = window
    within = np.where(np.minimum(low * positives, high * positives) == low * positives, positives, np.nan)  # a negative score has no window
    bottom = np.nanmin(np.where(np.isnan(within), np.inf, low * within / 100), axis=1)
    waiting = np.flatnonzero(np.isfinite(bottom))
    for last in (False, True):
        if not len(waiting):
            return
        least = bottom[waiting] if last else bottom[waiting] * 100 / low * FIRST_SHARE
        least = np.minimum(least, np.nanmax(within[waiting], axis=1) * high / 100)
        scores = np.where(other[waiting], index.scores(queries[waiting], least - 1e-6 * np.abs(least)), -np.inf)
        parts, full = [], np.ones(len(waiting), bool)
        for place in range(within.shape[1]):
            score = within[waiting, place][:, None]
            fits = (100 * scores >= low * score) & (100 * scores <= high * score)
            full &= (fits.sum(1) >= n) | np.isnan(score[:, 0])
            parts.append(np.where(fits, scores, -np.inf))
        full |= last
        for place, part in enumerate(parts):
            at, found = _best(part[full], index.ids, n)
            who = waiting[full][at]
            yield {"anchor_id": ids[who], "place": np.full(len(who), place, np.int32), "other_id": index.ids[found],
                   "score": part[full][at, found].astype(np.int64)}
        waiting = waiting[~full]


def _scaled(batch: pa.RecordBatch, scale: int) -> np.ndarray:
    return np.floor(_matrix(batch.column("vector")) * scale)


def _widened(vectors: np.ndarray, width: int) -> np.ndarray:
    return np.pad(vectors, ((0, 0), (0, width - vectors.shape[1]))) if vectors.shape[1] < width else vectors[:, :width]


def _join(batches: Iterator[pa.RecordBatch], scale: int, positives: int, negatives: int, window: tuple[int, int]) -> Iterator[pa.RecordBatch]:
    """Scores the anchors of each block against its rows, which come first."""
    part, rows, index = None, [], None
    for batch in batches:
        cuts = np.flatnonzero(np.diff(batch.column("part").to_numpy() * 2 + batch.column("kind").to_numpy())) + 1
        for begin, end in zip([0, *cuts], [*cuts, batch.num_rows]):
            piece = batch.slice(begin, end - begin)
            if not piece.num_rows:
                continue
            if piece.column("part")[0].as_py() != part:
                part, rows, index = piece.column("part")[0].as_py(), [], None
            if piece.column("kind")[0].as_py() == 0:
                rows.append(piece)
                continue
            if not rows:
                continue
            if index is None:
                held = pa.Table.from_batches(rows).combine_chunks().to_batches()[0]
                labels, held_ids, held_vectors = held.column("label").to_numpy(), held.column("id").to_numpy(), _scaled(held, scale)
                index = VectorIndex(held_ids, held_vectors)
                by_label = {}
            for start in range(0, piece.num_rows, ANCHOR_ROWS):
                some = piece.slice(start, ANCHOR_ROWS)
                ids, own = some.column("id").to_numpy(), some.column("label").to_numpy()
                queries = _widened(_scaled(some, scale), index.width)  # further dimensions of an anchor meet only zeros
                if negatives:
                    scores = _matrix(some.column("scores"), positives)
                    counts = np.asarray(some.column("scores").value_lengths())
                    scores[np.arange(scores.shape[1]) >= counts[:, None]] = np.nan
                    found = _negatives(index, own[:, None] != labels, ids, queries, scores, negatives, window)
                else:
                    found = []
                    for label in np.unique(own):
                        if label not in by_label:
                            by_label[label] = VectorIndex(held_ids[labels == label], held_vectors[labels == label])
                        found += _positives(by_label[label], ids[own == label], queries[own == label], positives)
                for columns in found:
                    columns = {"place": np.zeros(len(columns["anchor_id"]), np.int32)} | columns
                    yield pa.RecordBatch.from_pydict({k: columns[k] for k in ("anchor_id", "place", "other_id", "score")})


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, window: tuple[int, int] = (80, 100),
                        id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label", scale: int = 256,
                        block_rows: int = BLOCK_ROWS) -> DataFrame:
    """For each anchor and each of its best ``positives``, the best ``negatives`` of other labels within the window.

    A score is the inner product of vectors whose components are multiplied by ``scale`` and rounded down, so
    it is a whole number and equal on all machines. Higher scores come first, ties by smaller id. A positive is
    another row of the anchor's label; a negative's score lies between the two percentages of the positive's.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score`` and
    ``negative_score``. Positives without a negative have no row. Rows without an id or label and vectors that
    are null or hold a null, NaN or infinity take no part. Shorter vectors count as filled up with zeros. Rows
    that repeat an id are separate candidates, but never match an anchor of that id, and count once as anchor.
    Other columns are ignored.
    """
    checkpoint_dir(vectors.sparkSession)
    usable = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    named = vectors.withColumn("_anchor", is_anchor).where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & F.col(vector_col).isNotNull())
    rows = named.where(usable).select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"), F.col(vector_col).cast("array<double>").alias("vector"), "_anchor")
    parts = max(1, -(-rows.count() // block_rows))
    anchors = rows.where("_anchor").groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*")
    no_scores = F.array().cast("array<double>")
    blocks = rows.select(F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int").alias("part"), F.lit(0).alias("kind"), "id", "label", "vector", no_scores.alias("scores"))

    def join(anchors: DataFrame, negatives: int) -> DataFrame:
        to_all = anchors.select(F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"), F.lit(1).alias("kind"), "id", "label", "vector", "scores")
        dealt = blocks.unionByName(to_all).repartitionById(parts, F.col("part")).sortWithinPartitions("part", "kind", "label")
        work = partial(_join, scale=scale, positives=positives, negatives=negatives, window=window)
        return dealt.mapInArrow(work, "anchor_id long, place int, other_id long, score long")

    best = Window.partitionBy("anchor_id", "place").orderBy(F.desc("score"), "other_id")
    near = join(anchors.withColumn("scores", no_scores), 0).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= positives)
    near = near.groupBy("anchor_id").agg(F.array_sort(F.collect_list(F.struct("rank", "other_id", "score"))).alias("near"))  # at most ``positives``
    near = near.checkpoint()
    scored = anchors.join(near, anchors.id == near.anchor_id).select("id", "label", "vector", F.col("near.score").cast("array<double>").alias("scores"))
    hard = join(scored, negatives).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= negatives)
    positive = F.element_at("near", F.col("place") + 1)
    return hard.join(near, "anchor_id").select(
        "anchor_id", positive["other_id"].alias("positive_id"), "rank", F.col("other_id").alias("negative_id"),
        positive["score"].alias("positive_score"), F.col("score").alias("negative_score"))
