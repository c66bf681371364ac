"""Connected components of a link table, and the work on groups of any size that leads to links."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tessera.session import checkpoint_dir

BLOCK_ROWS = 4_000


def _towards_least(edges: DataFrame) -> DataFrame:
    """One large-star and one small-star step: each node's links move to its least neighbour."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
    large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    least = large.groupBy("a").agg(F.min("b").alias("m"))
    small = large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(least.withColumnRenamed("m", "b"))
    return small.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def components(edges: DataFrame) -> DataFrame:
    """``(id, component)`` of every linked node, the component being its least node.

    ``edges`` has two columns ``a`` and ``b`` of the same type. Each round is checkpointed in the
    shared folder, so a lost executor never replays earlier rounds.
    """
    checkpoint_dir(edges.sparkSession)
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    state = None
    while True:
        found = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.bit_xor(F.xxhash64("b", "a"))).first()
        if found == state or not found[0]:
            break
        state, edges = found, _towards_least(edges).checkpoint()
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())


def in_block_pairs(members: DataFrame, key: str, size: str, id_col: str = "id", block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Deals members of groups out so that each pair of a group meets in some task of bounded size.

    A group of up to ``block_rows`` rows (column ``size``) stays whole. A larger one is split into
    blocks by id, and its rows go to every pair of blocks. Adds ``part``; a group's rows with the
    same ``part`` belong together.
    """
    blocks = F.ceil(F.col(size) / block_rows)
    own = F.pmod(F.xxhash64(id_col), blocks)
    others = F.transform(F.sequence(F.lit(0), blocks - 1), lambda other: F.least(own, other) * blocks + F.greatest(own, other))
    return members.withColumn("part", F.explode(others)).repartition(key, "part").sortWithinPartitions(key, "part")


def whole_groups(batches: Iterator[pa.RecordBatch], *keys: str) -> Iterator[pa.Table]:
    """Each group of rows with equal keys, from batches sorted by them."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(k).to_numpy(zero_copy_only=False) for k in keys]
        changes = np.zeros(batch.num_rows, bool)
        for column in columns:
            changes[1:] |= column[1:] != column[:-1]
        cuts = [0, *np.flatnonzero(changes).tolist(), batch.num_rows]
        if held and tuple(c[0] for c in columns) != last:
            yield pa.Table.from_batches(held)
            held = []
        for begin, end in zip(cuts[:-2], cuts[1:-1]):
            yield pa.Table.from_batches([*held, batch.slice(begin, end - begin)])
            held = []
        held.append(batch.slice(cuts[-2]))
        last = tuple(c[-1] for c in columns)
    if held:
        yield pa.Table.from_batches(held)


def spanning_links(n: int, near: Callable[[int, np.ndarray], np.ndarray]) -> tuple[list[int], list[int]]:
    """Links that join the items ``0 .. n - 1`` just as all near pairs would; fewer than ``n``.

    ``near(i, rest)`` tells which of ``rest`` are near ``i``.
    """
    froms, tos, open_, rest = [], [], [0], np.arange(1, n)
    while len(rest):
        if not open_:
            open_, rest = [int(rest[0])], rest[1:]
            continue
        item = open_.pop()
        hit = near(item, rest)
        if hit.any():
            found = rest[hit].tolist()
            froms += [item] * len(found)
            tos += found
            open_ += found
            rest = rest[~hit]
    return froms, tos
