"""Word and pre-token boundaries of whole Arrow text batches, found with array operations.

The functions work on the UTF-8 bytes of many documents at once. Words are runs of
characters other than the six ASCII white-space characters, so every boundary is a byte
boundary and no text has to be decoded.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

CHUNK_BYTES = 1 << 20


def text_chunks(batch: pa.RecordBatch, column: str = "text", chunk_bytes: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of a batch that hold about ``chunk_bytes`` of text each, and at least one row."""
    _, offsets = text_bytes(batch.column(column))
    row = 0
    while row < batch.num_rows:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + chunk_bytes, side="right")) - 1)
        yield batch.slice(row, end - row)
        row = end


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and the offset at which each row starts (one more than rows); null is empty."""
    column = column.cast(pa.string())
    if column.null_count:
        column = column.fill_null("")
    _, offsets, data = column.buffers()
    if offsets is None or len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    offsets = np.frombuffer(offsets, np.int32)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and byte length of every word, and the number of the first word of each row (one more than rows)."""
    inside = ~SPACE[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    at = offsets[:-1][offsets[:-1] < len(data)]
    first[at] = inside[at]
    starts = np.flatnonzero(first)
    lengths = np.add.reduceat(inside, starts, dtype=np.int64) if len(starts) else starts
    return starts, lengths, np.searchsorted(starts, offsets)


def mix(x: np.ndarray) -> np.ndarray:
    """The splitmix64 finaliser: every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def factors(n: int, seed: int = 0) -> np.ndarray:
    """``n`` fixed odd 64-bit multipliers."""
    steps = (np.arange(1, n + 1, dtype=np.uint64) + np.uint64(seed << 32)) * np.uint64(0x9E3779B97F4A7C15)
    return mix(steps) | np.uint64(1)


def word_hashes(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word's bytes."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    within = np.arange(starts[0], len(data)) - np.repeat(starts, np.diff(np.append(starts, len(data))))
    terms = factors(int(within.max()) + 1)[within]
    terms *= data[starts[0]:].astype(np.uint64) + np.uint64(1)
    terms[SPACE[data[starts[0]:]]] = 0
    return mix(np.add.reduceat(terms, starts - starts[0]) + lengths.astype(np.uint64))


def runs(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The integers ``start .. start + count - 1`` of every pair, one run after the other."""
    before = np.cumsum(counts) - counts
    return np.arange(int(counts.sum())) + np.repeat(starts - before, counts)


def pretoken_runs(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where text can be cut so that byte-level BPE gives each part the tokens it has in context.

    A part is white space with the word after it. Cuts lie before ASCII white space that follows
    other text; none is made after a character that may be Unicode white space, whose run the
    tokenizer would keep together. Every row starts a part.
    """
    cut = SPACE[data]
    cut[1:] &= ~SPACE[data[:-1]]
    cut[2:] &= data[:-2] != 0xC2
    cut[3:] &= ~((data[:-3] >= 0xE1) & (data[:-3] <= 0xE3))
    cut[offsets[:-1][offsets[:-1] < len(data)]] = True
    return np.flatnonzero(cut)


def as_strings(data: np.ndarray, starts: np.ndarray) -> pa.StringArray:
    """The parts that begin at ``starts`` and together cover ``data``, without copying it."""
    ends = np.append(starts, len(data)).astype(np.int32)
    return pa.StringArray.from_buffers(len(starts), pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(data)))
