"""Token ids of byte-level BPE vocabularies, encoded once per distinct pre-token."""

from __future__ import annotations

import json
import os
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa

#: How byte-level BPE cuts text into pre-tokens.
PRETOKEN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

REMEMBERED = 300_000


def default_tokenizer(name: str = "byte_bpe_50k.json") -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


@lru_cache(maxsize=4)
def byte_bpe(path: str) -> ByteBpe:
    return ByteBpe(path)


class ByteBpe:
    """The vocabulary of a ``.json`` tokenizer file, with a bounded memory of encoded pre-tokens.

    Strings of special tokens inside a text count as these tokens, as is the default of the
    file's own library.
    """

    def __init__(self, path: str):
        import tiktoken

        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        if spec["normalizer"] or spec["pre_tokenizer"]["type"] != "ByteLevel" or spec["pre_tokenizer"]["add_prefix_space"]:
            raise ValueError(f"{path}: only byte-level BPE without normaliser or prefix space is supported")
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        to_byte = _byte_characters()
        ranks = {bytes(to_byte[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
        merged = [ranks[bytes(to_byte[c] for c in "".join(m.split(" ") if isinstance(m, str) else m))] for m in spec["model"]["merges"]]
        if merged != sorted(merged):
            raise ValueError(f"{path}: ids don't follow the order of merges")
        self._encoding = tiktoken.Encoding(path, pat_str=PRETOKEN, mergeable_ranks=ranks, special_tokens=special)
        self._special = tuple(special)
        self._known: dict[str, list[int]] = {}

    def encode(self, text: str) -> list[int]:
        if any(s in text for s in self._special):
            return self._encoding.encode(text, allowed_special="all")
        return self._encoding.encode_ordinary(text)

    def encode_distinct(self, parts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the parts in a row, and the number of ids of each part."""
        known = self._known
        if len(known) > REMEMBERED:
            known.clear()
        found = []
        for part in parts.to_pylist():
            ids = known.get(part)
            if ids is None:
                ids = known[part] = self.encode(part)
            found.append(ids)
        counts = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter(chain.from_iterable(found), np.uint32, int(counts.sum())), counts
