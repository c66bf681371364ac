"""Near-duplicate documents by HyperMinHash sketches, confirmed on their full shingle sets.

For each of many hash functions a document keeps the least hash of its word shingles as a
16-bit register: six bits for the number of leading zeros and ten bits of mantissa. Bands of
registers bring likely pairs together, a Jaccard estimate corrected for registers that collide
by chance sorts out most of the others, and exact set sizes decide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tessera.llm.graph import components, in_block_pairs, spanning_links, whole_groups
from tessera.llm.text_arrays import LOWER, factors, mix, text_bytes, text_chunks, word_hashes, words
from tessera.session import checkpoint_dir

MANTISSA_BITS = 10


def shingle_hashes(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words of each row, and where each row's begin (one more than rows).

    A row with fewer words gives its whole word sequence as one run, a row without words none.
    """
    data, offsets = text_bytes(column)
    data = LOWER[data]
    starts, lengths, first = words(data, offsets)
    hashed = word_hashes(data, starts, lengths)
    n_words = np.diff(first)
    n_runs = np.where(n_words >= size, n_words - size + 1, np.minimum(n_words, 1))
    begins = np.append(0, np.cumsum(n_runs))
    row = np.repeat(np.arange(len(n_runs)), n_runs)
    at = np.arange(begins[-1]) - begins[row] + first[row]
    padded = np.append(hashed, np.zeros(size, np.uint64))
    total = np.minimum(n_words, size).astype(np.uint64)[row]
    for j, factor in enumerate(factors(size, seed=1)):
        total += np.where(j < n_words[row], padded[at + j], 0) * factor
    return mix(total), begins


def registers(hashes: np.ndarray, begins: np.ndarray, n_registers: int) -> np.ndarray:
    """Leading zeros and mantissa of the least hash under each function; one row per non-empty set."""
    begins = begins[:-1][np.diff(begins) > 0]
    least = np.empty((len(begins), n_registers), np.uint64)
    if len(begins):
        for j, (factor, flip) in enumerate(zip(factors(n_registers, seed=2), factors(n_registers, seed=3))):
            least[:, j] = np.minimum.reduceat((hashes ^ flip) * factor, begins)
    # A double holds the exponent, hence the leading zeros, right before the mantissa.
    bits = (least | np.uint64(1)).astype(np.float64).view(np.uint64)
    return ((bits >> np.uint64(52 - MANTISSA_BITS)) - np.uint64(1023 << MANTISSA_BITS)).astype("<u2")


def estimated_jaccard(one: np.ndarray, others: np.ndarray, size: int, sizes: np.ndarray) -> np.ndarray:
    """Share of equal registers without those that are expected to be equal by chance."""
    equal = (others == one).mean(axis=1)
    chance = 0.72 * 2.0 ** -MANTISSA_BITS * size * sizes / (size + sizes) ** 2.0
    return (equal - chance) / (1 - chance)


def _sketches(docs: DataFrame, shingle: int, n_registers: int) -> DataFrame:
    """``(id, n_shingles, low, high, registers)``; ``low`` and ``high`` are equal for equal sets."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_chunks(batch):
                hashes, begins = shingle_hashes(chunk.column("text"), shingle)
                n = np.zeros(chunk.num_rows, np.int64)
                low, high = np.zeros((2, chunk.num_rows), np.uint64)
                for i, (a, b) in enumerate(zip(begins[:-1], begins[1:])):
                    own = np.unique(hashes[a:b])
                    n[i], low[i], high[i] = len(own), own.sum(), mix(own).sum()
                found = iter(registers(hashes, begins, n_registers))
                yield pa.record_batch({
                    "id": chunk.column("id"), "n_shingles": n, "low": low.view(np.int64), "high": high.view(np.int64),
                    "registers": pa.array([next(found).tobytes() if k else None for k in n], pa.binary()),
                })

    return docs.mapInArrow(sketch, f"id {docs.schema['id'].dataType.simpleString()}, n_shingles long, low long, high long, registers binary")


def _candidate_groups(sketches: DataFrame, bands: int, n_registers: int, least_estimate: float) -> DataFrame:
    """``(id, component)`` of documents that chains of likely pairs connect."""
    width = 2 * n_registers // bands
    banded = sketches.select("id", F.explode(F.transform(
        F.sequence(F.lit(0), F.lit(bands - 1)), lambda b: F.xxhash64(b, F.substring("registers", b * width + 1, F.lit(width))))).alias("band"))
    # Bands often hold the same documents; one of them is enough.
    shared = (
        banded.groupBy("band")
        .agg(F.count("*").alias("size"), F.bit_xor(F.xxhash64("id")).alias("x"), F.bit_xor(F.xxhash64("id", F.lit(1))).alias("y"))
        .where("size > 1").groupBy("size", "x", "y").agg(F.min("band").alias("band")).drop("x", "y")
    )
    members = banded.join(shared, "band").join(sketches.select("id", "registers", "n_shingles"), "id")

    def likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in whole_groups(batches, "band", "part"):
            ids, sizes = group.column("id").to_numpy(), group.column("n_shingles").to_numpy()
            held = np.frombuffer(b"".join(group.column("registers").to_pylist()), "<u2").reshape(len(ids), -1)
            a, b = spanning_links(len(ids), lambda i, rest: estimated_jaccard(held[i], held[rest], sizes[i], sizes[rest]) >= least_estimate)
            if a:
                yield pa.record_batch({"a": ids[a], "b": ids[b]})

    id_type = sketches.schema["id"].dataType.simpleString()
    return components(in_block_pairs(members, "band", "size").mapInArrow(likely, f"a {id_type}, b {id_type}"))


def _confirmed_links(docs: DataFrame, groups: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Links between documents of a group whose shingle sets are alike enough."""
    sizes = groups.groupBy("component").agg(F.count("*").alias("size"))
    grouped = docs.join(groups.join(sizes, "component"), "id")

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_chunks(batch):
                hashes, begins = shingle_hashes(chunk.column("text"), shingle)
                own = [np.unique(hashes[a:b]).tobytes() for a, b in zip(begins[:-1], begins[1:])]
                yield pa.record_batch({"id": chunk.column("id"), "component": chunk.column("component"),
                                       "size": chunk.column("size"), "shingles": pa.array(own, pa.binary())})

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in whole_groups(batches, "component", "part"):
            ids = group.column("id").to_numpy()
            held = [np.frombuffer(x, np.uint64) for x in group.column("shingles").to_pylist()]
            n = np.array([len(x) for x in held])
            begins = np.cumsum(n) - n
            distinct, codes = np.unique(np.concatenate(held), return_inverse=True)
            marked = np.zeros(len(distinct), bool)

            def near(i: int, rest: np.ndarray) -> np.ndarray:
                own = codes[begins[i]:begins[i] + n[i]]
                marked[own] = True
                both = np.add.reduceat(marked[codes], begins, dtype=np.int64)[rest]
                marked[own] = False
                return 100 * both >= percent * (n[i] + n[rest] - both)

            a, b = spanning_links(len(ids), near)
            if a:
                yield pa.record_batch({"a": ids[a], "b": ids[b]})

    id_type = docs.schema["id"].dataType.simpleString()
    held = grouped.mapInArrow(sets, f"id {id_type}, component {id_type}, size long, shingles binary")
    return in_block_pairs(held, "component", "size").mapInArrow(confirm, f"a {id_type}, b {id_type}")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 5, percent: int = 80,
                    bands: int = 32, rows: int = 6, margin: float = 0.13) -> DataFrame:
    """One row per document: its id, ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked when their sets of ``shingle`` successive words (A-Z lower-cased) have a
    Jaccard index of at least ``percent`` / 100. ``component_id`` is the least id that links reach;
    the document of that id is the one kept. ``bands`` bands of ``rows`` registers miss a pair at the
    threshold about once in 17,000 with the default values, and a pair whose estimate lies more than
    ``margin`` below the threshold isn't confirmed; all other links are found, whatever the size of a group.

    Equal sets are handled as one document, so copies cost nothing after the first pass. A text with
    fewer words than a shingle is one shingle. Null texts and texts without words have no shingles and
    stay alone. Ids are integers; rows without an id are kept. Other columns are ignored.
    """
    checkpoint_dir(docs.sparkSession)
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    sketches = _sketches(docs, shingle, bands * rows).checkpoint()
    same = ["n_shingles", "low", "high"]
    classes = sketches.where("n_shingles > 0").groupBy(*same).agg(F.min("id").alias("first"))
    firsts = sketches.join(classes.select(F.col("first").alias("id")), "id").dropDuplicates(["id"])
    groups = _candidate_groups(firsts, bands, bands * rows, percent / 100 - margin)
    linked = components(_confirmed_links(docs, groups, shingle, percent))
    found = (
        sketches.drop("registers").join(classes, same, "left")
        .join(linked.select(F.col("id").alias("first"), "component"), "first", "left")
        .withColumn("component_id", F.coalesce("component", "first", "id"))
    )
    return found.select(F.col("id").alias(id_col), "n_shingles", "component_id",
                        F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)).alias("kept"))
