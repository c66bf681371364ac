"""Quality rules from how public tokenizers take a text apart.

Ordinary prose costs a tokenizer a steady number of characters per token, needs few byte
fallbacks, and uses its vocabulary evenly. Encoded data, symbol soup, repeated shouting and
broken encodings don't. Each language or script gets its own band of accepted values.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, functions as F

from tessera.llm.text_arrays import SPACE, mix, runs, text_bytes, text_chunks, word_hashes, words
from tessera.session import checkpoint_dir

REMEMBERED = 150_000


@lru_cache(maxsize=2)
def _piece_encoder(path: str):
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    byte = np.array([model.is_byte(i) for i in range(model.get_piece_size())])
    return model, byte, {}


#: Scripts by the first byte of their letters in UTF-8.
SCRIPTS = {"latin": [*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0xC3, 0xCA)], "greek": [0xCE, 0xCF], "cyrillic": [*range(0xD0, 0xD4)],
           "semitic": [*range(0xD6, 0xDC)], "indic": [0xE0], "cjk": [*range(0xE3, 0xEA)], "hangul": [*range(0xEA, 0xEE)]}
SYMBOLS = b"#*$%&|<>"


def _sums(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.append(0, np.cumsum(flags, dtype=np.int64))[offsets])


def _repeated_words(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """How many words of each row lie in runs of three words that the row holds more than once."""
    row = np.repeat(np.arange(len(first) - 1), np.diff(first))
    run = mix(mix(mix(hashes + row.astype(np.uint64))[:-2] + hashes[1:-1]) + hashes[2:]) if len(hashes) > 2 else hashes[:0]
    at = np.flatnonzero(row[2:] == row[:-2]) if len(hashes) > 2 else np.zeros(0, int)
    order = at[np.argsort(run[at])]
    same = run[order[1:]] == run[order[:-1]]
    repeated = np.zeros(len(hashes), bool)
    for end in (order[1:][same], order[:-1][same]):
        for j in range(3):
            repeated[end + j] = True
    return _sums(repeated, first)


def measure_texts(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text", lang_col: str | None = "lang") -> DataFrame:
    """One row per document with counts over its whole text and the three measures.

    ``vocabulary`` is a SentencePiece ``.model`` file with byte fallback. Each distinct word of a piece
    of text is taken apart once. ``kind`` is the language if there is one, else the script of most letters.
    """
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, is_byte, known = _piece_encoder(vocabulary)
        script_of = np.zeros(256, np.int64)
        for i, leads in enumerate(SCRIPTS.values(), 1):
            script_of[leads] = i
        names = np.array(["other", *SCRIPTS], object)
        symbol = np.isin(np.arange(256), np.frombuffer(SYMBOLS, np.uint8))
        for batch in batches:
            for chunk in text_chunks(batch):
                data, offsets = text_bytes(chunk.column("text"))
                starts, lengths, first = words(data, offsets)
                n_words, rows = np.diff(first), chunk.num_rows
                head = (data & 0xC0) != 0x80
                chars = _sums(head & ~SPACE[data], offsets)
                lines = [[x for x in data[a:b].tobytes().split(b"\n") if x.strip()] for a, b in zip(offsets[:-1], offsets[1:])]

                bounds = np.append(starts, len(data)).astype(np.int32)
                cells = pa.StringArray.from_buffers(len(starts), pa.py_buffer(bounds), pa.py_buffer(np.ascontiguousarray(data)))
                coded = pc.ascii_trim_whitespace(cells).dictionary_encode()
                if len(known) > REMEMBERED:
                    known.clear()
                distinct = coded.dictionary.to_pylist()
                new = [w for w in distinct if w not in known]
                known.update(zip(new, model.encode(new, num_threads=1)))
                found = [known[w] for w in distinct]
                counts = np.fromiter(map(len, found), np.int64, len(found))
                flat = np.fromiter(chain.from_iterable(found), np.int64, int(counts.sum()))
                codes = coded.indices.to_numpy(zero_copy_only=False)
                ids = flat[runs((np.cumsum(counts) - counts)[codes], counts[codes])]
                before = np.append(0, np.cumsum(counts[codes]))[first]
                n = np.diff(before)
                row = np.repeat(np.arange(rows), n)
                seen = np.sort(row * len(is_byte) + ids)
                edge = np.flatnonzero(np.diff(seen, prepend=-1, append=-1)) if len(seen) else np.zeros(1, int)
                times = np.diff(edge)
                # Entropy of counts c that sum to n: log n - sum(c log c) / n.
                spread = np.bincount(seen[edge[:-1]] // len(is_byte), times * np.log2(times), rows) if len(times) else np.zeros(rows)
                some = np.maximum(n, 1)
                letters = np.bincount(np.repeat(np.arange(rows), np.diff(offsets)) * len(names) + script_of[data], minlength=rows * len(names)).reshape(rows, -1)
                letters[:, 0] = 0
                script = pa.array(names[letters.argmax(axis=1)], pa.string())
                yield pa.record_batch({
                    "id": chunk.column("id"), "kind": pc.coalesce(chunk.column("lang"), script), "script": script,
                    "n_tokens": n, "n_words": n_words, "word_chars": chars, "n_symbols": _sums(symbol[data], offsets),
                    "n_dup_lines": np.array([len(x) - len(set(x)) for x in lines], np.int64),
                    "n_repeat_words": _repeated_words(word_hashes(data, starts, lengths), first),
                    "chars_per_token": chars / some, "fallback_share": _sums(is_byte[ids], before) / some,
                    "token_entropy": np.log2(some) - spread / some,
                })

    lang = F.col(lang_col).cast("string") if lang_col else F.lit(None).cast("string")
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"), lang.alias("lang"))
    return docs.mapInArrow(measure, f"id {docs.schema['id'].dataType.simpleString()}, kind string, script string, n_tokens long, n_words long, word_chars long, n_symbols long, "
                                    "n_dup_lines long, n_repeat_words long, chars_per_token double, fallback_share double, token_entropy double")


#: How far below and above the middle of its class a measure may lie: robust standard deviations, and the least distance.
#: A text in several languages has a high entropy and is still prose, so little counts as too high.
BANDS = {
    "chars_per_token": ((8.0, 0.1), (12.0, 1.0)),
    "fallback_share": ((12.0, 1.0), (12.0, 0.02)),
    "token_entropy": ((4.0, 0.1), (12.0, 1.5)),
}
#: Classes from narrow to wide. A text is compared with the first that holds enough texts.
CLASSES = [["kind", "step"], ["kind", "wide_step"], ["kind"], ["script"], []]
#: How many of the classes a measure may use; the last of them counts however few texts it holds.
#: Characters per token and fallbacks depend on the language, so they are never compared across languages.
WIDEST = {"chars_per_token": 3, "fallback_share": 3, "token_entropy": 5}


def _usual_entropy(good: DataFrame, least_docs: int) -> Column:
    """The entropy to expect at a text's ``step`` of length, from the medians of all steps; sparse steps are taken together."""
    medians = good.groupBy("step").agg(F.count("*"), F.percentile(F.round("token_entropy", 3), 0.5)).orderBy("step").collect()
    groups, group = [], []
    for row in medians:
        group.append(row)
        if sum(n for _, n, _ in group) >= least_docs:
            groups.append(group)
            group = []
    if group:
        groups[-1:] = [[*(groups[-1] if groups else []), *group]]
    if not groups:
        return F.lit(0.0)
    at, usual = zip(*(np.average([(s, m) for s, _, m in g], axis=0, weights=[n for _, n, _ in g]) for g in groups))
    curve = np.interp(np.arange(medians[-1][0] + 1), at, usual)
    return F.get(F.lit(curve.tolist()), F.least("step", F.lit(len(curve) - 1)).cast("int"))


def judge_fertility(measured: DataFrame, bands: dict[str, tuple[tuple[float, float], tuple[float, float]]] = BANDS, least_docs: int = 30) -> DataFrame:
    """Adds ``in_band``: whether all three measures are ordinary for the text's language and length.

    The middle and the spread of each measure come from the rows of a class that aren't ``base_failed``. A class is a
    kind and a quarter of a doubling of the number of tokens; one of fewer than ``least_docs`` texts gives way to a wider one, at last to
    all texts. Entropy grows with length, so it is taken relative to what is usual at the text's length.
    """
    classed = measured.withColumn("step", F.floor(4 * F.log2(F.greatest("n_tokens", F.lit(1))))).withColumn("wide_step", F.floor(F.col("step") / 4))
    classed = classed.withColumn("_entropy", F.col("token_entropy") - _usual_entropy(classed.where("not base_failed"), least_docs))
    good = classed.where("not base_failed")
    # Rounded values are few, so exact quartiles need little memory, and they don't depend on the order of the rows.
    quartiles = {m: F.percentile(F.round("_entropy" if m == "token_entropy" else m, 3), [0.25, 0.5, 0.75]) for m in bands}
    limits = classed.select("kind", "script", "step", "wide_step").distinct()
    for i, keys in enumerate(CLASSES):
        found = good.groupBy(*keys).agg(F.count("*").alias(f"n_{i}"), *[q.alias(f"{m}_{i}") for m, q in quartiles.items()])
        limits = limits.join(found, keys, "left") if keys else limits.crossJoin(F.broadcast(found))

    def limit(m: str, below: tuple[float, float], above: tuple[float, float]) -> Column:
        spread = lambda q: (q[2] - q[0]) / 1.349  # of a normal distribution, this is the standard deviation
        last = WIDEST[m] - 1
        q = F.coalesce(*[F.when(F.col(f"n_{i}") >= least_docs, F.col(f"{m}_{i}")) for i in range(last + 1)], F.col(f"{m}_{last}"))
        # The spread of a few texts may be small by chance; that of all texts isn't.
        enough = F.greatest(*[F.coalesce(F.col(f"n_{i}"), F.lit(0)) for i in range(last + 1)]) >= least_docs
        wide = F.when(enough, spread(q)).otherwise(F.greatest(spread(q), spread(F.col(f"{m}_{len(CLASSES) - 1}"))))
        low, high = (F.greatest(times * wide, F.lit(least)) for times, least in (below, above))
        return F.struct((q[1] - low).alias("low"), (q[1] + high).alias("high")).alias(f"limit_{m}")

    limits = limits.select("kind", "script", "step", "wide_step", *[limit(m, *band) for m, band in bands.items()])
    verdict = F.lit(True)
    for m in bands:
        value = F.col("_entropy" if m == "token_entropy" else m)
        verdict = verdict & F.coalesce(value.between(F.col(f"limit_{m}.low"), F.col(f"limit_{m}.high")), F.lit(True))
    return classed.join(limits, ["kind", "script", "step", "wide_step"], "left").withColumn("in_band", verdict).drop(
        "step", "wide_step", "_entropy", *[f"limit_{m}" for m in bands])


def quality_verdicts(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text", lang_col: str | None = "lang",
                     least_words: int = 50, most_repeated: int = 50) -> DataFrame:
    """One row per document: its id, all counts and measures, ``base_failed``, ``in_band`` and ``kept``.

    A text of fewer than ``least_words`` words fails, and one with more than ``most_repeated`` percent of
    its words in repeated runs of three. Of the others, those outside their class's bands are rejected.

    Null texts have no words and fail. Repeated rows are judged alike. Other columns are ignored.
    """
    checkpoint_dir(docs.sparkSession)
    measured = measure_texts(docs, vocabulary, id_col, text_col, lang_col).withColumn(
        "base_failed", (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))).checkpoint()
    judged = judge_fertility(measured).withColumn("kept", ~F.col("base_failed") & F.col("in_band"))
    return judged.withColumnRenamed("id", id_col)
