"""Removal of long passages that an earlier document already holds.

A passage is a window of a fixed number of successive words. Windows get a Rabin-Karp hash and
are counted in Spark; windows that repeat merge into maximal intervals, which are cut out.

Only windows that can repeat are shuffled. Each window owns the least hash of the half as long
word runs inside it, so two equal windows own equal hashes, while neighbours mostly share theirs.
These few hashes are counted first, and windows whose hash occurs in one document only drop out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tessera.llm.text_arrays import factors, mix, runs, text_bytes, text_chunks, word_hashes, words
from tessera.session import checkpoint_dir


#: Windows that meet their counts by broadcast; any other one holds less than this part of all rows.
COMMON_WINDOWS = 1000


def _ahead(x: np.ndarray, n: int, fill: int = 0) -> np.ndarray:
    return np.append(x[n:], np.full(min(n, len(x)), fill, x.dtype))


def rabin_karp(hashes: np.ndarray, length: int) -> np.ndarray:
    """The polynomial hash of the ``length`` values from each position on; past the end they count as 0."""
    total, done, block, size = np.zeros_like(hashes), 0, hashes, 1
    base = int(factors(1, seed=4)[0])
    power = lambda n: np.uint64(pow(base, n, 1 << 64))
    while length - done:
        if (length - done) & size:
            total = total + power(done) * _ahead(block, done)
            done += size
        block = block + power(size) * _ahead(block, size)
        size *= 2
    return mix(total)


def sliding_least(x: np.ndarray, length: int) -> np.ndarray:
    """The least of the ``length`` values from each position on."""
    most, size = np.iinfo(x.dtype).max, 1
    while 2 * size <= length:
        x = np.minimum(x, _ahead(x, size, most))
        size *= 2
    return np.minimum(x, _ahead(x, length - size, most))


def _windows(column: pa.Array, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Row, start word, hash and owned hash of every window."""
    data, offsets = text_bytes(column)
    starts, lengths, first = words(data, offsets)
    hashes = word_hashes(data, starts, lengths)
    n = np.maximum(np.diff(first) - window + 1, 0)
    at, row = runs(first[:-1], n), np.repeat(np.arange(len(n)), n)
    half = window // 2
    owned = sliding_least(rabin_karp(hashes, half), window - half + 1)
    return row, at - first[row], rabin_karp(hashes, window)[at].view(np.int64), owned[at].view(np.int64)


def _cut(chunk: pa.RecordBatch, window: int) -> dict:
    """The texts without the words that windows at ``starts`` cover, or without any word if ``copy``."""
    data, offsets = text_bytes(chunk.column("body"))
    starts, _, first = words(data, offsets)
    n_words = np.diff(first)
    found = chunk.column("starts")
    counts = found.value_lengths().fill_null(0).to_numpy().astype(np.int64)
    begin = found.flatten().to_numpy() + np.repeat(first[:-1], counts)
    whole = chunk.column("copy").fill_null(False).to_numpy(zero_copy_only=False) & (n_words >= window)
    covered = np.zeros(len(starts) + 1, np.int64)
    np.add.at(covered, np.append(begin, first[:-1][whole]), 1)
    np.add.at(covered, np.append(begin + window, first[1:][whole]), -1)
    removed = np.cumsum(covered)[:-1] > 0

    edge = np.flatnonzero(np.diff(np.concatenate([[False], removed, [False]]).astype(np.int8)))
    # An interval never crosses a row: cut where one row's words end and the next one's begin.
    inner = [f for f in first[1:-1] if 0 < f < len(removed) and removed[f - 1] and removed[f]]
    edge = np.sort(np.concatenate([edge, inner, inner])).astype(np.int64)
    row = np.searchsorted(first, edge[::2], side="right") - 1

    byte_ends = np.append(starts, len(data))
    last = np.isin(np.arange(1, len(starts) + 1), first[1:])
    until = byte_ends[1:].copy()
    until[last] = offsets[1:][np.searchsorted(first[1:], np.flatnonzero(last) + 1)]
    gone = np.zeros(len(data) + 1, np.int64)
    np.add.at(gone, starts[removed], 1)
    np.add.at(gone, until[removed], -1)
    keep = np.cumsum(gone)[:-1] == 0
    kept_bytes = np.append(0, np.cumsum(keep))[offsets].astype(np.int32)
    text = pa.StringArray.from_buffers(chunk.num_rows, pa.py_buffer(kept_bytes), pa.py_buffer(data[keep]))

    removed_before = np.append(0, np.cumsum(removed))
    spans = pa.StructArray.from_arrays([pa.array(edge[::2] - first[row]), pa.array(edge[1::2] - first[row])], ["start", "stop"])
    span_offsets = np.searchsorted(row, np.arange(chunk.num_rows + 1)).astype(np.int32)
    return {"n_words": n_words, "n_removed": np.diff(removed_before[first]), "text": text,
            "removed": pa.ListArray.from_arrays(pa.array(span_offsets), spans)}


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 50) -> DataFrame:
    """One row per document: its id, the ``text_md5`` of its whole text, ``n_words``, ``n_removed``, the ``text`` left, and the ``removed`` word intervals.

    A word goes if it lies in a window of ``window`` successive words that also starts in a document
    with a smaller id. Windows are judged on the input, so nothing depends on what else is removed.
    Words are runs of characters other than ASCII white space, compared unchanged.

    Null texts have no words and become empty. Repeats within one document stay. Rows that share an id
    count as one document, but each text is cut by its own windows. Rows without an id are returned whole. Other columns are ignored.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    # A name of its own gives both joins of the texts the same plan, so that they share one shuffle.
    body = F.col(text_col).cast("string")
    docs = docs.select(F.col(id_col).alias("id"), F.xxhash64(body).alias("version"), body.alias("body"))
    row_key = ["id", "version"]  # positions belong to one text, not to all texts of an id
    id_type = docs.schema["id"].dataType.simpleString()
    known = docs.where("id is not null")

    def owned_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_chunks(batch, "body"):
                row, _, _, owned = _windows(chunk.column("body"), window)
                new = np.ones(len(row), bool)
                new[1:] = (owned[1:] != owned[:-1]) | (row[1:] != row[:-1])
                offsets = np.searchsorted(row[new], np.arange(chunk.num_rows + 1)).astype(np.int32)
                yield pa.record_batch({"id": chunk.column("id"), "version": chunk.column("version"), "same": chunk.column("same"),
                                       "owned": pa.ListArray.from_arrays(pa.array(offsets), pa.array(owned[new]))})

    texts = known.withColumn("same", F.md5("body")).mapInArrow(owned_hashes, f"id {id_type}, version long, same string, owned array<bigint>").checkpoint()
    # Whole copies add nothing to what repeats: the first of them stands for all.
    firsts = texts.groupBy("same").agg(F.min("id").alias("first"))
    marks = texts.join(firsts, "same", "left").select(*row_key, "owned", (F.col("id") > F.col("first")).alias("copy"))
    owned = marks.where("not coalesce(copy, false)").select(*row_key, F.explode("owned").alias("owned"))
    repeated = owned.groupBy("owned").agg(F.min("id").alias("a"), F.max("id").alias("b")).where("a < b").select("owned")
    open_ = owned.join(repeated, "owned").groupBy(*row_key).agg(F.collect_set("owned").alias("owned"))

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_chunks(batch, "body"):
                row, start, hashes, owned = _windows(chunk.column("body"), window)
                wanted = chunk.column("owned")
                pairs = np.repeat(np.arange(chunk.num_rows), wanted.value_lengths().to_numpy()).astype(np.uint64), wanted.flatten().to_numpy()
                key = lambda r, h: mix(h.view(np.uint64) + r.astype(np.uint64) * factors(1, seed=5)[0])
                hit = np.isin(key(row, owned), key(*pairs))
                own = chunk.select(row_key).take(pa.array(row[hit]))
                yield pa.record_batch({"id": own.column("id"), "version": own.column("version"), "start": start[hit].astype(np.int32),
                                       "window": hashes[hit], "part": owned[hit].astype(np.int32)})

    found = known.join(open_, row_key).mapInArrow(windows, f"id {id_type}, version long, start int, window long, part int")
    # Equal windows also own equal hashes, which tells windows apart whose 64-bit hashes collide.
    window_key = ["window", "part"]
    first_seen = found.groupBy(*window_key).agg(F.min("id").alias("first"), F.max("id").alias("last"), F.count(F.lit(1)).alias("n")).where("first < last")
    common = first_seen.orderBy(F.desc("n")).limit(COMMON_WINDOWS).select(*window_key, F.col("first").alias("common_first"))
    # Rows of common windows have their answer already; any other key keeps them from one task in the next join.
    met = found.join(F.broadcast(common), window_key, "left").withColumn(
        "window", F.when(F.col("common_first").isNull(), F.col("window")).otherwise(F.xxhash64("id", "start")))
    starts = (met.join(first_seen.select(*window_key, "first"), window_key, "left").where("id > coalesce(common_first, first)")
              .groupBy(*row_key).agg(F.collect_list("start").alias("starts")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_chunks(batch, "body"):
                yield pa.record_batch({"id": chunk.column("id"), "text_md5": chunk.column("text_md5")} | _cut(chunk, window))

    marked = known.join(marks.select(*row_key, "copy").join(starts, row_key, "left").dropDuplicates(row_key), row_key)
    unknown = docs.where("id is null").select(*row_key, "body", F.lit(None).cast("boolean").alias("copy"), F.lit(None).cast("array<int>").alias("starts"))
    return marked.unionByName(unknown).withColumn("text_md5", F.md5("body")).mapInArrow(
        cut, f"id {id_type}, text_md5 string, n_words long, n_removed long, text string, removed array<struct<start: bigint, stop: bigint>>",
    ).withColumnRenamed("id", id_col)
