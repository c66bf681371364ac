"""Distinct sampled SentencePiece segmentations of whole texts, for subword regularisation.

Every text has astronomically many segmentations. Gumbel top-k draws ``k`` different ones without
replacement: each gets its log-probability plus Gumbel noise, and the largest sums win. The search
never lists segmentations. It splits what hasn't been emitted into disjoint subsets (same beginning,
another choice for one word, anything after it), draws the largest perturbed value of each subset
directly, and goes on with the best one, as A* does with perturbed scores.
"""

from __future__ import annotations

import math
import random
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from tessera.llm.text_arrays import as_strings, factors, mix, text_bytes, text_chunks, words

#: Words whose lattices a task keeps for later texts.
KNOWN_WORDS = 200_000

FACTORS = factors(8, seed=6)


def _seed(*numbers: np.ndarray | int) -> np.ndarray:
    """64-bit hashes of the arguments."""
    total = np.zeros(1, np.uint64)
    for factor, number in zip(FACTORS, numbers):
        total = mix(total + np.asarray(number).astype(np.uint64) * factor)
    return total


def _uniform(*numbers: np.ndarray | int) -> np.ndarray:
    """Numbers in (0, 1) that depend on nothing but the arguments."""
    return ((_seed(*numbers) >> np.uint64(11)).astype(np.float64) + 0.5) / 2.0 ** 53


class Lattice(NamedTuple):
    """All ways to cut words into pieces: nodes are places in a word, edges the pieces that begin there, the longest first."""

    first: np.ndarray  #: per word its first node; the last value ends the last word
    begin: np.ndarray  #: per node its first edge
    size: np.ndarray  #: per node its number of edges
    reach: np.ndarray  #: per edge the share of segmentations that take it or an earlier edge of its node
    end: np.ndarray  #: per edge the node it leads to
    piece: np.ndarray  #: per edge its piece, or ``-1 - code`` for a character that is none
    log_share: np.ndarray  #: per edge the log of its own share

    def joined(self, more: Lattice) -> Lattice:
        """Both lattices, the words of the other after the own."""
        nodes, edges = self.first[-1], len(self.piece)
        shifted = more.begin + edges, more.size, more.reach, more.end + nodes, more.piece, more.log_share
        return Lattice(np.append(self.first[:-1], more.first + nodes), *map(np.concatenate, zip(self[1:], shifted)))


NO_WORDS = Lattice(np.zeros(1, np.int64), *(np.zeros(0, t) for t in (np.int64, np.int64, np.float64, np.int64, np.int32, np.float64)))


@lru_cache(maxsize=2)
class Lattices:
    """Lattices of words over a vocabulary whose pieces have Zipf probabilities by rank."""

    def __init__(self, path: str, smoothing: float):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
        self.bytes = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        # Beginnings of pieces are numbered; a step leads from one of them by a character to the next.
        numbers, steps = {"": 0}, {}
        self.piece, weight = np.full(sum(len(model.id_to_piece(i)) for i in pieces) + 1, -1, np.int32), {}
        for rank, i in enumerate(sorted(pieces, key=model.get_score, reverse=True)):
            text = model.id_to_piece(i)
            for end in range(1, len(text) + 1):
                number = numbers.setdefault(text[:end], len(numbers))
                steps[numbers[text[:end - 1]] << 21 | ord(text[end - 1])] = number
            self.piece[number], weight[number] = i, (rank + 2.0) ** -smoothing
        self.weight = np.zeros(len(self.piece))
        self.weight[list(weight)] = list(weight.values())
        self.steps = np.array(sorted(steps))
        self.leads_to = np.array([steps[x] for x in self.steps.tolist()])
        self.rare = min(weight.values())
        self.longest = max(map(len, numbers))

    def of(self, words: list[str]) -> Lattice:
        """The lattices of many words, which are walked at once, a character at a time."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        code = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.int64)
        left = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(code))  # characters to the end of the word
        node = np.arange(len(code)) + np.repeat(np.arange(len(words)), sizes)
        at, state, found = np.arange(len(code)), np.zeros(len(code), np.int64), []
        for n in range(self.longest):
            step = state << 21 | code[at + n]
            place = np.minimum(np.searchsorted(self.steps, step), len(self.steps) - 1)
            hit = self.steps[place] == step
            at, state = at[hit], self.leads_to[place[hit]]
            whole = self.weight[state] > 0
            found.append((at[whole], state[whole]))
            longer = left[at] > n + 1
            at, state = at[longer], state[longer]
        unknown = np.ones(len(code), bool)
        unknown[found[0][0]] = False
        unknown = np.flatnonzero(unknown)

        # Edges stand by node, those nearest to the end of their words first.
        count = np.bincount(np.concatenate([unknown, *(at for at, _ in found)]), minlength=len(code))
        order = np.argsort(left.astype(np.min_scalar_type(left.max(initial=0))), kind="stable")
        ends = np.cumsum(count[order])
        begin = np.zeros(len(code), np.int64)
        begin[order] = ends - count[order]
        edges = int(count.sum())
        end, piece, weight, slot = np.zeros(edges, np.int64), np.zeros(edges, np.int32), np.zeros(edges), begin.copy()
        for n in reversed(range(self.longest)):
            at, state = found[n]
            end[slot[at]], piece[slot[at]], weight[slot[at]] = node[at] + n + 1, self.piece[state], self.weight[state]
            slot[at] += 1
        end[slot[unknown]], piece[slot[unknown]], weight[slot[unknown]] = node[unknown] + 1, -1 - code[unknown], self.rare

        # Log of the summed probability of all segmentations from each node to the word's end.
        mass, share = np.zeros(len(code) + len(words)), np.zeros(edges)
        bounds = np.append(0, np.cumsum(np.bincount(left)[1:]))
        for a, b in zip(bounds[:-1], bounds[1:]):
            own, low, high = order[a:b], begin[order[a]], ends[b - 1]
            ahead, starts = mass[end[low:high]], begin[own] - low
            most = np.maximum.reduceat(ahead, starts)
            terms = weight[low:high] * np.exp(ahead - np.repeat(most, count[own]))
            total = np.add.reduceat(terms, starts)
            share[low:high], mass[node[own]] = terms / np.repeat(total, count[own]), most + np.log(total)
        # A share near 1 has its log from the shares beside it, so that even the rarest alternative isn't rounded away.
        beside = np.add.reduceat(np.where(share > 0.5, 0.0, share), begin[order]) if edges else share
        log_share = np.where(share > 0.5, np.log1p(-np.repeat(beside, count[order])), np.log(np.maximum(share, 1e-300)))
        reach = np.cumsum(share)
        reach -= np.repeat((reach - share)[begin[order]], count[order])
        reach[ends - 1] = 1.0
        of_nodes = np.zeros((2, len(mass)), np.int64)
        of_nodes[:, node] = begin, count
        return Lattice(np.append(0, np.cumsum(sizes + 1)), *of_nodes, reach, end, piece, log_share)


class KnownWords:
    """The lattices of all words that a task has met, built once each."""

    def __init__(self, lattices: Lattices):
        self.lattices, self.numbers, self.lattice = lattices, {}, NO_WORDS

    def number(self, words: list[str]) -> np.ndarray:
        """Where the lattice of each word stands."""
        if len(self.numbers) > KNOWN_WORDS:
            self.numbers, self.lattice = {}, NO_WORDS
        new = [w for w in words if w not in self.numbers]
        if new:
            self.numbers |= zip(new, range(len(self.numbers), len(self.numbers) + len(new)))
            self.lattice = self.lattice.joined(self.lattices.of(new))
        return np.fromiter(map(self.numbers.__getitem__, words), np.int64, len(words))


def _draw(lattice: Lattice, word: np.ndarray, *seeds: np.ndarray | int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A segmentation of each word: its log share, the edges of all, and where those of each word begin (one more than words)."""
    stop, seed = lattice.first[word + 1] - 1, np.broadcast_to(_seed(*seeds), len(word))
    active, node, steps, length = np.arange(len(word)), lattice.first[word], [], np.zeros(len(word), np.int64)
    while len(active):
        edge, drawn = lattice.begin[node], _uniform(seed[active] + np.uint64(len(steps)))
        later = np.flatnonzero(lattice.reach[edge] < drawn)
        while len(later):
            edge[later] += 1
            later = later[lattice.reach[edge[later]] < drawn[later]]
        steps.append((active, edge))
        length[active] += 1
        node = lattice.end[edge]
        more = node != stop[active]
        active, node = active[more], node[more]
    first = np.append(0, np.cumsum(length))
    edges = np.zeros(first[-1], np.int64)
    for n, (active, edge) in enumerate(steps):
        edges[first[active] + n] = edge
    return np.add.reduceat(lattice.log_share[edges], first[:-1]) if len(word) else np.zeros(0), edges, first


class Others:
    """The segmentations of one word without some excluded ones, each given by its edges.

    The excluded ones form a tree by their common beginnings; ``left`` is the share that remains after each beginning.
    """

    def __init__(self, lattice: Lattice, word: int, excluded: list[np.ndarray]):
        self.lattice, self.stop = lattice, lattice.first[word + 1] - 1
        self.node, self.next = [int(lattice.first[word])], [{}]
        for edges in excluded:
            at = 0
            for edge in edges.tolist():
                if edge not in self.next[at]:
                    self.next[at][edge] = len(self.next)
                    self.next.append({})
                    self.node.append(int(lattice.end[edge]))
                at = self.next[at][edge]
        self.left = [0.0] * len(self.next)
        for at in reversed(range(len(self.next))):
            if self.next[at]:
                self.left[at] = sum(self._shares(at))

    def _shares(self, at: int) -> list[float]:
        begin, size = int(self.lattice.begin[self.node[at]]), int(self.lattice.size[self.node[at]])
        shares = np.exp(self.lattice.log_share[begin:begin + size]).tolist()
        for edge, after in self.next[at].items():
            shares[edge - begin] *= self.left[after]
        return shares

    def draw(self, seed: int) -> np.ndarray:
        """The edges of one of them, drawn by its share."""
        pick, at, edges = random.Random(seed), 0, []
        while at is not None:
            shares = self._shares(at)
            edges.append(int(self.lattice.begin[self.node[at]]) + pick.choices(range(len(shares)), shares)[0])
            at = self.next[at].get(edges[-1])
        while (node := self.lattice.end[edges[-1]]) != self.stop:
            edge, drawn = int(self.lattice.begin[node]), pick.random()
            while self.lattice.reach[edge] < drawn:
                edge += 1
            edges.append(edge)
        return np.array(edges)


def _log_rest(log_share: np.ndarray) -> np.ndarray:
    """Log of what shares leave of 1."""
    with np.errstate(divide="ignore"):
        return np.log(-np.expm1(np.minimum(log_share, 0.0)))


def _search(k: int, value: float, noise: np.ndarray, shares: np.ndarray, rests: np.ndarray, path, others, replace) -> tuple[list[np.ndarray], list[float], float]:
    """Which draw each word takes in each of up to ``k`` segmentations, their log-probabilities, and the next perturbed value.

    Row ``j`` of ``shares`` and ``rests`` is the ``j``-th independent draw of all words: its log share, and the log of
    what it leaves. ``value`` is the first perturbed value, and ``noise`` holds exponential numbers for every split.
    ``path(j, at)`` gives the edges of a draw, ``others(at, paths)`` what a word has beside them, and
    ``replace(j, at, others)`` draws anew from that.
    """
    n = shares.shape[1]
    place, source, fixed, excluded = np.arange(n), np.zeros(n, int), 0, []
    emitted, scores, open_ = [], [], []
    for j in range(k):
        own = shares[source, place]
        emitted.append(source)
        scores.append(float(own.sum()))
        if not n:
            return emitted, scores, -math.inf
        # What is left splits by the first word that differs from this segmentation.
        before = np.cumsum(own) - own
        rest = before + rests[source, place]
        taken = [*excluded, path(source[fixed], fixed)]
        if excluded:
            left = others(fixed, taken).left[0]
            rest[fixed] = before[fixed] + math.log(left) if left else -math.inf
        perturbed = value - np.log1p(noise[j] * np.exp(np.minimum(value - rest, 700)))
        perturbed[:fixed] = -np.inf
        perturbed[rest == -np.inf] = -np.inf
        at = int(perturbed.argmax())
        open_.append((float(perturbed[at]), at, perturbed, source, fixed, taken))
        best = max(range(len(open_)), key=lambda i: open_[i][0])
        value, at, perturbed, parent, parent_fixed, parent_taken = open_[best]
        if value == -np.inf or j == k - 1:
            break
        perturbed[at] = -np.inf
        following = int(perturbed.argmax())
        open_[best] = float(perturbed[following]), following, perturbed, parent, parent_fixed, parent_taken
        excluded = parent_taken if at == parent_fixed else [path(parent[at], at)]
        replace(j + 1, at, others(at, excluded))
        source, fixed = np.where(place < at, parent, j + 1), at
    return emitted, scores, value


def _with_bytes(pieces: np.ndarray, ends: np.ndarray, byte_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pieces with every ``-1 - code`` replaced by the pieces of the character's UTF-8 bytes, and where each run of pieces now ends."""
    code = -1 - pieces
    width = 1 + (code > 0x7F).astype(np.int64) + (code > 0x7FF) + (code > 0xFFFF)
    spread = np.repeat(pieces, width)
    text = code[code >= 0].astype("<u4").tobytes().decode("utf-32-le")
    spread[spread < 0] = byte_ids[np.frombuffer(text.encode(), np.uint8)]
    return spread, np.append(0, np.cumsum(width))[ends]


def sample_segmentations(docs: DataFrame, vocabulary: str, k: int = 3, smoothing: float = 0.25, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Up to ``k`` different segmentations of every text: its id, ``sample``, ``ids``, ``log_probability`` and ``log_inclusion``.

    ``vocabulary`` is a SentencePiece ``.model`` file with byte fallback; its pieces get probabilities that
    fall with their rank to the power ``smoothing``. ``log_inclusion`` is the logarithm of the chance to be
    among the ``k``, given the first value that missed, for weighting. Draws are seeded by the row's id and
    are the same wherever the row is processed.

    Runs of ASCII white space count as one space. A text with fewer than ``k`` segmentations gives all of
    them; null texts and texts without words give one empty segmentation. Rows with equal ids and texts give
    equal samples. Other columns are ignored.
    """
    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattices = Lattices(vocabulary, smoothing)
        known, byte_ids = KnownWords(lattices), np.array(lattices.bytes)
        for batch in batches:
            for chunk in text_chunks(batch, chunk_bytes=1 << 19):
                data, offsets = text_bytes(chunk.column("text"))
                starts, _, first = words(data, offsets)
                lead = data[:starts[0]] if len(starts) else data
                parts = pc.ascii_trim_whitespace(as_strings(data, np.append(0, starts) if len(lead) else starts)).dictionary_encode()
                codes = parts.indices.to_numpy(zero_copy_only=False)[1 if len(lead) else 0:]
                cell, begins = known.number(["▁" + w for w in parts.dictionary.to_pylist()])[codes], first
                lattice = known.lattice
                row = np.repeat(np.arange(chunk.num_rows), np.diff(begins))
                row_keys = chunk.column("key").to_numpy()
                place = np.arange(len(cell)) - begins[row]
                drawn = [_draw(lattice, cell, row_keys[row], place, j) for j in range(k)]
                shares = np.stack([d[0] for d in drawn])
                rests = _log_rest(shares)
                noise = -np.log(np.stack([_uniform(row_keys[row], j + 1, place) for j in range(k)]))
                values = -np.log(-np.log(_uniform(row_keys, 0, 0)))
                out = {"id": [], "sample": [], "log_probability": [], "log_inclusion": []}
                taken, sizes = [np.zeros(0, np.int64)], [0]
                for i, (a, b) in enumerate(zip(begins[:-1], begins[1:])):
                    changed = {}

                    def path(j: int, at: int) -> np.ndarray:
                        _, edges, first = drawn[j]
                        return changed[j, at] if (j, at) in changed else edges[first[a + at]:first[a + at + 1]]

                    def others(at: int, paths: list[np.ndarray]) -> Others:
                        return Others(lattice, cell[a + at], paths)

                    def replace(j: int, at: int, left: Others) -> None:
                        changed[j, at] = left.draw((int(row_keys[i]) << 64) + (at << 8) + j)
                        shares[j, a + at] = lattice.log_share[changed[j, at]].sum()
                        rests[j, a + at] = _log_rest(shares[j, a + at])

                    emitted, scores, missed = _search(k, float(values[i]), noise[:, a:b], shares[:, a:b], rests[:, a:b], path, others, replace)
                    for number, (source, score) in enumerate(zip(emitted, scores)):
                        turns = [0, *(np.flatnonzero(np.diff(source)) + 1).tolist(), len(source)]
                        before = len(taken)
                        for x, y in zip(turns[:-1], turns[1:]):
                            if y > x:
                                j = int(source[x])
                                if (j, x) in changed:
                                    taken.append(changed[j, x])
                                    x += 1
                                _, edges, first = drawn[j]
                                taken.append(edges[first[a + x]:first[a + y]])
                        sizes.append(sum(map(len, taken[before:])))
                        chance = score - missed
                        out["id"].append(i)
                        out["sample"].append(number)
                        out["log_probability"].append(score)
                        out["log_inclusion"].append(chance if chance < -30 else math.log(-math.expm1(-math.exp(min(chance, 700.0)))))
                ids, ends = _with_bytes(lattice.piece[np.concatenate(taken)], np.cumsum(sizes), byte_ids)
                ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids))
                yield pa.record_batch({
                    "id": chunk.column("id").take(pa.array(out["id"], pa.int64())), "sample": pa.array(out["sample"], pa.int32()),
                    "ids": ids, "log_probability": pa.array(out["log_probability"], pa.float64()),
                    "log_inclusion": pa.array(out["log_inclusion"], pa.float64())})

    docs = docs.select(F.col(id_col).alias("id"), F.xxhash64(id_col).alias("key"), F.col(text_col).cast("string").alias("text"))
    return docs.mapInArrow(sample, f"id {docs.schema['id'].dataType.simpleString()}, sample int, ids array<int>, log_probability double, log_inclusion double").withColumnRenamed("id", id_col)


def decode_segmentations(samples: DataFrame, vocabulary: str, ids_col: str = "ids") -> DataFrame:
    """Adds ``text``, the words that the ids stand for with one space between them."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=vocabulary)
        for batch in batches:
            yield batch.append_column("text", pa.array(model.decode(batch.column(ids_col).to_pylist()), pa.string()))

    return samples.drop("text").mapInArrow(decode, samples.drop("text").schema.add("text", "string"))
