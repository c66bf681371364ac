"""Packing of documents into fixed token windows with minimum bin slack.

Documents are cut at multiples of the window; what is left over has fewer than ``capacity``
different lengths. A bitset subset-sum programme over the counts of these lengths picks, window
by window, the multiset that fills the window closest to its capacity. The choice depends only
on the histogram of lengths, so it costs the same for a thousand documents and for a trillion.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window, functions as F

from tessera.llm.byte_bpe import byte_bpe
from tessera.llm.text_arrays import as_strings, pretoken_runs, runs, text_bytes, text_chunks
from tessera.session import checkpoint_dir

END = 0


class Fill(NamedTuple):
    """``times`` windows that each hold ``counts[length]`` pieces of every length."""

    times: int
    counts: dict[int, int]


def closest_fill(left: dict[int, int], capacity: int) -> dict[int, int]:
    """The multiset of lengths, with the longest one left, whose sum comes closest to the capacity.

    Bit ``s`` of a bitset says that some choice of the lengths so far sums to ``s``.
    """
    longest = max(left)
    space = capacity - longest
    within = (1 << (space + 1)) - 1
    lengths, reached = [], [1]
    for length in sorted(left, reverse=True):
        if reached[-1] >> space:
            break
        sums = reached[-1]
        for _ in range(min(left[length] - (length == longest), space // length)):
            more = (sums | sums << length) & within
            if more == sums:
                break
            sums = more
        lengths.append(length)
        reached.append(sums)
    total = reached[-1].bit_length() - 1
    counts = {longest: 1}
    for length, before in zip(reversed(lengths), reversed(reached[:-1])):
        while not before >> total & 1:
            total -= length
            counts[length] = counts.get(length, 0) + 1
    return counts


def fill_windows(histogram: dict[int, int], capacity: int) -> list[Fill]:
    """Fills that use up every piece of a histogram of lengths. Each fill repeats while its lengths last."""
    left = {length: n for length, n in histogram.items() if n}
    fills = []
    while left:
        counts = closest_fill(left, capacity)
        times = min(left[length] // n for length, n in counts.items())
        fills.append(Fill(times, counts))
        for length, n in counts.items():
            left[length] -= times * n
            if not left[length]:
                del left[length]
    return fills


def cut_documents(docs: DataFrame, tokenizer: str, capacity: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pieces of at most ``capacity`` tokens, with a CRC-32 of their ids as little-endian 32-bit integers.

    ``block`` is the task that made a piece and ``place`` its number there among pieces of its length.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, block = byte_bpe(tokenizer), TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, np.int64)
        for batch in batches:
            for chunk in text_chunks(batch):
                data, offsets = text_bytes(chunk.column("text"))
                starts = pretoken_runs(data, offsets)
                coded = as_strings(data, starts).dictionary_encode()
                flat, counts = encoder.encode_distinct(coded.dictionary)
                codes = coded.indices.to_numpy(zero_copy_only=False)
                ids = flat[runs((np.cumsum(counts) - counts)[codes], counts[codes])]
                before = np.append(0, np.cumsum(counts[codes]))[np.searchsorted(starts, offsets)]
                n_tokens = np.diff(before) + 1
                ended = np.full(len(ids) + chunk.num_rows, END, "<u4")
                ended[np.arange(len(ids)) + np.repeat(np.arange(chunk.num_rows), n_tokens - 1)] = ids

                pieces = -(-n_tokens // capacity)
                row = np.repeat(np.arange(chunk.num_rows), pieces)
                start = runs(np.zeros(chunk.num_rows, np.int64), pieces) * capacity
                length = np.minimum(capacity, n_tokens[row] - start)
                at = (np.cumsum(n_tokens) - n_tokens)[row] + start
                place = np.empty(len(row), np.int64)
                order = np.argsort(length, kind="stable")
                kinds, n = np.unique(length, return_counts=True)
                place[order] = runs(seen[kinds], n)
                seen[kinds] += n
                yield pa.record_batch({
                    "id": chunk.column("id").take(pa.array(row)), "start": start, "length": length,
                    "ids_crc32": np.fromiter((zlib.crc32(ended[a:b]) for a, b in zip(at, at + length)), np.int64, len(row)),
                    "doc_tokens": n_tokens[row], "block": np.full(len(row), block), "place": place,
                })

    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return docs.mapInArrow(cut, f"id {docs.schema['id'].dataType.simpleString()}, start long, length long, ids_crc32 long, "
                                "doc_tokens long, block long, place long").withColumnRenamed("id", id_col)


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 1024, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Place all tokens of all documents, each with an end token, in sequences of at most ``capacity``.

    One row per piece: the document, ``start`` and ``length`` of the piece in the document's tokens,
    ``ids_crc32``, ``doc_tokens``, and its place: ``sequence_id`` (from 0 without gaps) and ``offset``.

    A null or empty text is its end token alone. Repeated rows are packed as often as they occur. An
    empty table gives no rows. Other columns are ignored.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    pieces = cut_documents(docs, tokenizer, capacity, id_col, text_col).checkpoint()
    per_block = pieces.groupBy("length", "block").agg(F.count("*").alias("n"))
    histogram = {r["length"]: r["n"] for r in per_block.groupBy("length").agg(F.sum("n").alias("n")).collect()}  # at most ``capacity`` rows

    spans, used, sequences = [], dict.fromkeys(histogram, 0), 0
    for times, counts in fill_windows(histogram, capacity):
        offset = 0
        for length, n in counts.items():
            spans.append((length, used[length], n, sequences, offset))
            used[length] += n * times
            offset += n * length
        sequences += times
    spans = np.array(sorted(spans), np.int64).reshape(-1, 5)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = np.searchsorted(spans[:, 0], np.arange(capacity + 2))
        for batch in batches:
            length, rank = batch.column("length").to_numpy(), batch.column("rank").to_numpy()
            span = np.empty(len(length), np.int64)
            for kind in np.unique(length):
                own = length == kind
                span[own] = first[kind] + np.searchsorted(spans[first[kind]:first[kind + 1], 1], rank[own], side="right") - 1
            _, used_before, n, sequence, offset = spans[span].T
            within = rank - used_before
            yield pa.record_batch(
                [*batch.columns[:5], pa.array(sequence + within // n), pa.array(offset + within % n * length)],
                names=[*batch.schema.names[:5], "sequence_id", "offset"])

    before = F.sum("n").over(Window.partitionBy("length").orderBy("block")) - F.col("n")
    ranked = (
        pieces.join(per_block.select("length", "block", before.alias("before")), ["length", "block"])
        .select(id_col, "start", "length", "ids_crc32", "doc_tokens", (F.col("before") + F.col("place")).alias("rank"))
    )
    id_type = ranked.schema[id_col].dataType.simpleString()
    return ranked.mapInArrow(place, f"`{id_col}` {id_type}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long")
