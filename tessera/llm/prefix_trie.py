"""The prefix trie of conversations: which beginnings are shared, and what sharing them saves.

Subtree totals come from time-forward processing. Nodes are sorted by reverse level order, deepest
first; each sends its totals to its parent through a priority queue that spills, so memory stays
bounded however wide a level is. Subtrees of bounded size are the shards, worked on side by side.
The few nodes above them are then summed the same way from the totals of the shards' roots.
"""

from __future__ import annotations

import hashlib
import heapq
import pickle
import tempfile
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from tessera.session import checkpoint_dir

#: Larger subtrees are divided among shards.
SHARD_TURNS = 1_000_000

#: Messages a queue holds in memory.
QUEUE_ITEMS = 500_000

#: At most this many nodes above the shards are sent to every executor.
BROADCAST_NODES = 100_000

#: Ids joined to one string before a node's strings are hashed in order.
IDS_TOGETHER = 1_024

TOTALS = "a long, b long, n_children long, n_leaves long, saved_tokens long"


class SpillingQueue:
    """A priority queue of tuples, least first, that keeps at most ``limit`` of them in memory.

    When it is full, its items go as one sorted run to an unnamed temporary file, which only the
    task itself reads and which vanishes with it.
    """

    def __init__(self, limit: int = QUEUE_ITEMS, chunk: int = 1_000):
        self.limit, self.chunk = limit, chunk
        self.items: list[tuple] = []
        self.heads: list[tuple] = []  # next item of every run, the run's number and the run
        self.runs = 0

    def push(self, item: tuple) -> None:
        heapq.heappush(self.items, item)
        if len(self.items) > self.limit:
            self._spill()

    def peek(self) -> tuple | None:
        if self.heads and (not self.items or self.heads[0][0] < self.items[0]):
            return self.heads[0][0]
        return self.items[0] if self.items else None

    def pop(self) -> tuple:
        if self.heads and (not self.items or self.heads[0][0] < self.items[0]):
            item, number, run = self.heads[0]
            following = next(run, None)
            if following is None:
                heapq.heappop(self.heads)
            else:
                heapq.heapreplace(self.heads, (following, number, run))
            return item
        return heapq.heappop(self.items)

    def _spill(self) -> None:
        file = tempfile.TemporaryFile()
        self.items.sort()
        for start in range(0, len(self.items), self.chunk):
            pickle.dump(self.items[start:start + self.chunk], file)
        file.seek(0)
        self.items = []
        run = self._run(file)
        self.runs += 1
        heapq.heappush(self.heads, (next(run), self.runs, run))

    @staticmethod
    def _run(file) -> Iterator[tuple]:
        with file:
            while True:
                try:
                    yield from pickle.load(file)
                except EOFError:
                    return


def _sum_upwards(batches: Iterator[pa.RecordBatch], queue_items: int) -> Iterator[pa.RecordBatch]:
    """Totals of every node's subtree, from nodes sorted by falling depth and then by key."""
    queue = SpillingQueue(queue_items)
    for batch in batches:
        rows = zip(*(batch.column(c).to_pylist() for c in (
            "depth", "a", "b", "parent_a", "parent_b", "is_root", "n_children", "n_leaves", "saved_tokens")))
        out = []
        for depth, a, b, parent_a, parent_b, is_root, children, leaves, saved in rows:
            here = (-depth, a, b)
            while (message := queue.peek()) and message[:3] == here:
                queue.pop()
                children += 1
                leaves += message[3]
                saved += message[4]
            leaves = leaves or 1
            out.append((a, b, children, leaves, saved))
            if not is_root:
                queue.push((1 - depth, parent_a, parent_b, leaves, saved))
        columns = list(zip(*out)) or [[]] * 5
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["a", "b", "n_children", "n_leaves", "saved_tokens"])


def _hash_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One SHA-256 per node over its strings of ids, which come sorted; none is held longer than its batch."""
    node, digest = None, None
    for batch in batches:
        done = []
        for a, b, ids in zip(*(batch.column(c).to_pylist() for c in ("a", "b", "ids"))):
            if (a, b) != node:
                if node:
                    done.append((*node, digest.hexdigest()))
                node, digest = (a, b), hashlib.sha256(ids.encode())
            else:
                digest.update(b"," + ids.encode())
        yield _ends_batch(done)
    if node:
        yield _ends_batch([(*node, digest.hexdigest())])


def _ends_batch(rows: list[tuple]) -> pa.RecordBatch:
    a, b, ends = zip(*rows) if rows else ([], [], [])
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(ends, pa.string())], ["a", "b", "ends_sha256"])


def _prefixes(turns: DataFrame) -> DataFrame:
    """One row per turn with the key of the prefix that it ends.

    A turn counts by a hash of its role and text together with its place; a prefix by the exclusive
    or of its turns' hashes, twice 64 bits. Texts are hashed before the shuffle.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    said = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", F.length(text).cast("long").alias("length"),
        F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)).alias("said"))
    conversation = Window.partitionBy("conv_id")
    ordered = conversation.orderBy(F.col("turn").asc_nulls_first(), "said")
    so_far = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = said.select("*", F.row_number().over(ordered).cast("long").alias("depth"), F.count("*").over(conversation).alias("turns"))
    own = placed.select("*", F.xxhash64("said", "depth").alias("own_a"), F.xxhash64("depth", "said", F.lit(1)).alias("own_b"))
    summed = own.select("*", F.bit_xor("own_a").over(so_far).alias("a"), F.bit_xor("own_b").over(so_far).alias("b"))
    return summed.select(
        "conv_id", "depth", "turns", "length", "a", "b",
        F.col("a").bitwiseXOR(F.col("own_a")).alias("parent_a"), F.col("b").bitwiseXOR(F.col("own_b")).alias("parent_b"))


def _ends(ends: DataFrame) -> DataFrame:
    """A hash per node over the ids of the conversations that end there, in ascending order."""
    ids = F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda i: i.cast("string")), ",")
    strings = ends.groupBy("a", "b", F.floor(F.col("conv_id") / IDS_TOGETHER).alias("range")).agg(ids.alias("ids"))
    return strings.repartition("a", "b").sortWithinPartitions("a", "b", "range").select("a", "b", "ids").mapInArrow(
        _hash_ends, "a long, b long, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, shard_turns: int = SHARD_TURNS,
                queue_items: int = QUEUE_ITEMS) -> DataFrame:
    """One row per distinct beginning of the conversations, from the empty one (depth 0) on.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. A conversation is its turns ordered by
    ``turn``, null first; turns of equal number are ordered by a hash of what was said. ``conversations``
    may add ids (column ``conv_id``) that have no turns. Null roles and texts count as empty, rows
    without a ``conv_id`` are left out, other columns are ignored. Without conversations, no row returns.

    Columns: ``conv_id`` (least of the members, the conversations that begin so), ``depth``,
    ``parent_conv_id`` (null at the root), ``n_convs`` (members), ``n_children``, ``n_leaves`` (childless
    nodes of the subtree), ``saved_tokens`` (characters that all nodes of the subtree spare by being kept
    once instead of once per member) and ``ends_sha256`` (over the comma-joined ids of the members that
    end there, ascending).
    """
    checkpoint_dir(turns.sparkSession)
    prefixes = _prefixes(turns).checkpoint()
    ids = prefixes.where("depth = 1").select("conv_id", F.lit(False).alias("silent"))
    if conversations is not None:
        more = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"), F.lit(True).alias("silent"))
        ids = ids.unionByName(more).groupBy("conv_id").agg(F.min("silent").alias("silent"))

    # A subtree has at most as many nodes as its members have turns left.
    weights = prefixes.groupBy("a", "b").agg(F.sum(F.col("turns") - F.col("depth") + 1).alias("weight"))
    top = weights.where(F.col("weight") > shard_turns).select("a", "b", F.lit(True).alias("above")).checkpoint()
    top = F.broadcast(top) if top.count() <= BROADCAST_NODES else top
    path = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    dealt = prefixes.join(top, ["a", "b"], "left").withColumn(
        "shard", F.first(F.when(F.col("above").isNull(), F.struct("depth", "a", "b")), ignorenulls=True).over(path))
    nodes = dealt.groupBy("a", "b").agg(
        F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.count("*").alias("n_convs"), F.min("length").alias("length"),
        F.min("parent_a").alias("parent_a"), F.min("parent_b").alias("parent_b"), F.min("shard").alias("shard"))
    root = ids.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0").select(
        F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b"), "conv_id", F.lit(0).cast("long").alias("depth"), "n_convs",
        F.lit(0).cast("long").alias("length"), F.lit(None).cast("long").alias("parent_a"), F.lit(None).cast("long").alias("parent_b"),
        F.lit(None).cast("struct<depth:long,a:long,b:long>").alias("shard"))
    nodes = nodes.unionByName(root).withColumn("saved_tokens", (F.col("n_convs") - 1) * F.col("length")).checkpoint()

    none = F.lit(0).cast("long")
    work = nodes.select(
        "depth", "a", "b", "parent_a", "parent_b", "shard", F.coalesce(F.col("depth") == F.col("shard.depth"), F.col("depth") == 0).alias("is_root"),
        none.alias("n_children"), none.alias("n_leaves"), "saved_tokens")
    sum_upwards = partial(_sum_upwards, queue_items=queue_items)
    in_shards = work.where("shard is not null").repartition("shard").sortWithinPartitions(F.desc("depth"), "a", "b").mapInArrow(
        sum_upwards, TOTALS).checkpoint()
    roots = work.where("shard is not null and is_root").select("a", "b", "parent_a", "parent_b").join(in_shards, ["a", "b"])
    sent = roots.groupBy(F.col("parent_a").alias("a"), F.col("parent_b").alias("b")).agg(
        F.count("*").alias("children"), F.sum("n_leaves").alias("leaves"), F.sum("saved_tokens").alias("saved"))
    above = work.where("shard is null").join(sent, ["a", "b"], "left").select(
        "depth", "a", "b", "parent_a", "parent_b", "is_root", F.coalesce("children", none).alias("n_children"),
        F.coalesce("leaves", none).alias("n_leaves"), (F.col("saved_tokens") + F.coalesce("saved", none)).alias("saved_tokens"))
    above = above.repartition(1).sortWithinPartitions(F.desc("depth"), "a", "b").mapInArrow(sum_upwards, TOTALS)

    ends = prefixes.where("depth = turns").select("a", "b", "conv_id").unionByName(
        ids.where("silent").select(none.alias("a"), none.alias("b"), "conv_id"))
    parents = nodes.select(F.col("a").alias("parent_a"), F.col("b").alias("parent_b"), F.col("conv_id").alias("parent_conv_id"))
    return (nodes.drop("saved_tokens").join(in_shards.unionByName(above), ["a", "b"]).join(_ends(ends), ["a", "b"], "left")
            .join(parents, ["parent_a", "parent_b"], "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
