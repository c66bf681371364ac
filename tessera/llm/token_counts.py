"""Token counts of whole documents without materialising their token ids.

A byte-level tokenizer never merges across pre-tokens, so a document's count is the sum over
its distinct pre-tokens of frequency times pieces. Pieces are counted once per distinct
pre-token of the corpus and joined to the frequencies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, functions as F

from tessera.llm.byte_bpe import byte_bpe
from tessera.llm.text_arrays import as_strings, pretoken_runs, text_bytes, text_chunks

CHUNK_BYTES = 8 << 20


def _pretokens(column: pa.Array) -> tuple[np.ndarray, pa.StringArray, np.ndarray]:
    """Row of each pre-token of a text column, the distinct pre-tokens, and each one's number among them."""
    data, offsets = text_bytes(column)
    starts = pretoken_runs(data, offsets)
    coded = as_strings(data, starts).dictionary_encode()
    row = np.searchsorted(offsets, starts, side="right") - 1
    return row, coded.dictionary, coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)


def _with_pieces(tokenizer: str):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_bpe(tokenizer)
        for batch in batches:
            _, counts = encoder.encode_distinct(batch.column("pretoken"))
            yield batch.append_column("pieces", pa.array(counts))

    return count


def _distinct_pretokens(docs: DataFrame, known_pretokens: Broadcast | None = None) -> DataFrame:
    """Pre-tokens and their frequencies, summed up within pieces of the text; without the known ones."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_chunks(batch, chunk_bytes=CHUNK_BYTES):
                _, distinct, codes = _pretokens(chunk.column("text"))
                found = pa.record_batch({"pretoken": distinct, "n": np.bincount(codes, minlength=len(distinct))})
                if known_pretokens:
                    found = found.filter(pc.invert(pc.is_in(distinct, value_set=known_pretokens.value[0])))
                yield found

    return docs.select("text").mapInArrow(count, "pretoken string, n long")


def frequent_pretokens(docs: DataFrame, tokenizer: str, sample_docs: int, keep: int) -> tuple[pa.Array, np.ndarray]:
    """The pre-tokens that occur most often in a bounded sample of documents, with their pieces."""
    share = min(1.0, sample_docs / max(1, docs.count()))
    top = (
        _distinct_pretokens(docs.sample(share, seed=1))
        .groupBy("pretoken").agg(F.sum("n").alias("n"))
        .where("n > 1").orderBy(F.desc("n"), "pretoken").limit(keep)
        .select("pretoken").mapInArrow(_with_pieces(tokenizer), "pretoken string, pieces long")
        .toArrow().combine_chunks()
    )
    return pa.array(top["pretoken"].to_pylist(), pa.string()), top["pieces"].to_numpy()


def count_tokens(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text",
                 sample_docs: int = 20_000, frequent: int = 400_000) -> DataFrame:
    """One row per document: its id, ``n_bytes`` (UTF-8) and ``n_tokens``.

    ``tokenizer`` is a byte-level BPE ``.json`` file. The ``frequent`` pre-tokens seen most often
    in about ``sample_docs`` documents are resolved where the text is read, from a broadcast table
    bounded by these two parameters; all others go through the join. The choice only moves work,
    never a result, and it keeps very common pre-tokens from becoming hot join keys.

    Null and empty texts count 0 tokens. Repeated rows stay separate rows. Other columns are ignored.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    known_pretokens = docs.sparkSession.sparkContext.broadcast(frequent_pretokens(docs, tokenizer, sample_docs, frequent))

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, known_pieces = known_pretokens.value
        known_pieces = np.append(known_pieces, 0)
        for batch in batches:
            for chunk in text_chunks(batch, chunk_bytes=CHUNK_BYTES):
                row, distinct, codes = _pretokens(chunk.column("text"))
                place = pc.fill_null(pc.index_in(distinct, value_set=known), len(known)).to_numpy(zero_copy_only=False)
                resolved = np.bincount(row, known_pieces[place[codes]], chunk.num_rows).astype(np.int64)
                open_ = place[codes] == len(known)
                pairs, n = np.unique(row[open_] * len(distinct) + codes[open_], return_counts=True)
                at, code = np.divmod(pairs, max(1, len(distinct)))
                numbers = chunk.column("row").to_numpy()
                yield pa.record_batch({
                    "row": numbers[at], "pretoken": distinct.take(pa.array(code)), "n": n.astype(np.int64),
                    "id": pa.nulls(len(at), chunk.column("id").type), "n_bytes": pa.nulls(len(at), pa.int64()),
                })
                # What is resolved already goes on under a key of the document's own, so that it spreads evenly.
                yield pa.record_batch({
                    "row": numbers, "pretoken": pc.cast(chunk.column("row"), pa.string()), "n": -resolved,
                    "id": chunk.column("id"), "n_bytes": np.diff(text_bytes(chunk.column("text"))[1]),
                })

    found = (
        docs.withColumn("row", F.monotonically_increasing_id())
        .mapInArrow(frequencies, f"row long, pretoken string, n long, id {docs.schema['id'].dataType.simpleString()}, n_bytes long")
    )
    pieces = _distinct_pretokens(docs, known_pretokens).select("pretoken").distinct().mapInArrow(_with_pieces(tokenizer), "pretoken string, pieces long")
    return (
        found.join(pieces, "pretoken", "left")
        .groupBy("row")
        .agg(F.max("id").alias(id_col), F.max("n_bytes").alias("n_bytes"),
             F.sum(F.when(F.col("n") > 0, F.col("n") * F.col("pieces")).otherwise(-F.col("n"))).alias("n_tokens"))
        .drop("row")
    )
