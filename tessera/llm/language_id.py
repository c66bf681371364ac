"""Language identification in two steps: the family first, then the closest relatives within it.

A linear support vector machine per pair of families votes on the family, and one per pair of
its languages votes on the language. The features are shares of hashed letter runs, so a
machine's margin is the mean of one weight per run: whole texts are scored with table look-ups.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LinearSVC
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, functions as F

from tessera.llm.text_arrays import LOWER, SPACE, text_bytes, text_chunks

UNKNOWN = "und"

#: Languages that are easily taken for one another. Any other language is a family of its own.
FAMILIES = {
    "germanic": ["af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"],
    "romance": ["ca", "es", "fr", "gl", "it", "oc", "pt", "ro"],
    "slavic": ["be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"],
    "indic": ["bn", "gu", "hi", "mr", "ne", "pa", "ur"],
    "turkic": ["az", "kk", "ky", "tr", "uz"],
}

BUCKETS = 1024
RUNS = (1, 2, 3)


class Machine(NamedTuple):
    """Tells ``one`` from ``other``: positive margins speak for ``one``."""

    one: str
    other: str
    weights: np.ndarray
    intercept: float


def _run_codes(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length of runs: the bucket of the run from each byte on, and whether it counts.

    Digits and ASCII punctuation count as space; runs start in a word or at the space before it. Runs that
    would go on in the next row don't count.
    """
    folded = LOWER[data].astype(np.uint32)
    blank = SPACE[data] | ((data < 0x80) & ~((folded >= 97) & (folded <= 122)))
    folded[blank] = 32
    for length in RUNS:
        code = np.zeros(max(0, len(data) - length + 1), np.uint32)
        for j in range(length):
            code = code * np.uint32(0x01000193) ^ folded[j:len(data) - length + 1 + j]
        code = (code * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKETS.bit_length() + 1)
        counts = ~blank[:len(code)] if length == 1 else ~(blank[:len(code)] & blank[1:len(code) + 1])
        for short in range(1, length):
            crossing = offsets[1:] - short
            counts[crossing[(crossing >= 0) & (crossing < len(counts))]] = False
        yield code, counts


def _per_row(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    total = np.append(0.0, np.cumsum(values, dtype=np.float64))
    stop = np.minimum(offsets[1:], len(values))
    return total[stop] - total[np.minimum(offsets[:-1], stop)]


def _profiles(column: pa.Array) -> np.ndarray:
    """Shares of the buckets in each row, one block of buckets for each length of runs."""
    data, offsets = text_bytes(column)
    found = np.zeros((len(column), len(RUNS), BUCKETS))
    for kind, (code, counts) in enumerate(_run_codes(data, offsets)):
        for row, (a, b) in enumerate(zip(offsets[:-1], offsets[1:])):
            own = code[a:b][counts[a:b]]
            found[row, kind] = np.bincount(own, minlength=BUCKETS) / max(1, len(own))
    return found.reshape(len(column), -1)


def fit_language_id(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", rows_per_lang: int = 500,
                    families: dict[str, list[str]] = FAMILIES, seed: int = 7) -> tuple[dict[str, list[str]], list[Machine]]:
    """The families of the languages seen, and a machine for every pair of families and of relatives.

    Rows without text or language are ignored. Of each language about ``rows_per_lang`` rows are learned from.
    """
    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where("lang is not null and text is not null")
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}  # one row per language
    family_of = {lang: name for name, langs in families.items() for lang in langs}
    seen: dict[str, list[str]] = {}
    for lang in sorted(counts):
        seen.setdefault(family_of.get(lang, lang), []).append(lang)

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_chunks(batch, chunk_bytes=1 << 20):
                found = _profiles(chunk.column("text"))
                offsets = np.arange(0, found.size + 1, found.shape[1], dtype=np.int32)
                yield pa.record_batch({"lang": chunk.column("lang"), "runs": pa.ListArray.from_arrays(pa.array(offsets), pa.array(found.ravel()))})

    sample = (
        rows.sampleBy("lang", {lang: min(1.0, rows_per_lang / n) for lang, n in counts.items()}, seed)
        .mapInArrow(profile, "lang string, runs array<double>").repartition(4)
        .select("lang", array_to_vector("runs").alias("features")).cache()
    )

    def machine(one: str, other: str, ones: list[str], others: list[str]) -> Machine:
        pair = sample.where(F.col("lang").isin(ones + others)).withColumn("label", F.col("lang").isin(ones).cast("double"))
        fitted = LinearSVC(maxIter=20, regParam=0.01, tol=1e-3).fit(pair)
        return Machine(one, other, fitted.coefficients.toArray().reshape(len(RUNS), BUCKETS), fitted.intercept)

    try:
        machines = [machine(a, b, seen[a], seen[b]) for a, b in combinations(seen, 2)]
        for langs in seen.values():
            machines += [machine(a, b, [a], [b]) for a, b in combinations(langs, 2)]
        return seen, machines
    finally:
        sample.unpersist()


def _vote(names: list[str], machines: list[Machine], margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number of the name that wins most of its pairs in each row, and its least margin."""
    rows = margins.shape[1]
    votes, least = np.zeros((len(names), rows)), np.full((len(names), rows), np.inf)
    for (one, other, _, _), margin in zip(machines, margins):
        for name, own in ((one, margin), (other, -margin)):
            if name in names:
                i = names.index(name)
                votes[i] += (own > 0) + np.tanh(own) / 1e3  # margins break ties
                least[i] = np.minimum(least[i], own)
    winner = votes.argmax(axis=0)
    return winner, least[winner, np.arange(rows)]


def identify_language(docs: DataFrame, families: dict[str, list[str]], machines: list[Machine],
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``lang_pred`` and ``score`` (0 to 1), from its whole text alone.

    Texts that are null or have no letter are ``und`` with score 0, and so is every text if no language
    was learned. Repeated rows stay. Other columns are ignored.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    learned = docs.sparkSession.sparkContext.broadcast((families, machines))  # a few hundred kB for any corpus

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        families, machines = learned.value
        between = len(families) * (len(families) - 1) // 2  # these machines come first
        for batch in batches:
            for chunk in text_chunks(batch):
                data, offsets = text_bytes(chunk.column("text"))
                margins = np.array([m.intercept for m in machines]).reshape(-1, 1) + np.zeros((1, chunk.num_rows))
                for kind, (code, counts) in enumerate(_run_codes(data, offsets)):
                    n = np.maximum(1, _per_row(counts, offsets))
                    for i, m in enumerate(machines):
                        margins[i] += _per_row(np.where(counts, m.weights[kind][code], 0), offsets) / n
                names = list(families) or [UNKNOWN]
                winner, least = _vote(names, machines[:between], margins[:between])
                found = np.full(chunk.num_rows, UNKNOWN, object)
                for i, name in enumerate(names):
                    own = winner == i
                    if own.any():
                        langs = families.get(name, [UNKNOWN])
                        relative, margin = _vote(langs, machines[between:], margins[between:, own])
                        found[own] = np.array(langs, object)[relative]
                        least[own] = np.minimum(least[own], margin)
                letters = pc.fill_null(pc.match_substring_regex(chunk.column("text"), r"\p{L}"), False).to_numpy(zero_copy_only=False)
                known = letters & (found != UNKNOWN)
                yield pa.record_batch({"id": chunk.column("id"), "lang_pred": pa.array(np.where(known, found, UNKNOWN), pa.string()),
                                       "score": np.where(known, 1 / (1 + np.exp(-np.clip(least, -50, 50))), 0.0)})

    return docs.mapInArrow(predict, f"id {docs.schema['id'].dataType.simpleString()}, lang_pred string, score double").withColumnRenamed("id", id_col)
