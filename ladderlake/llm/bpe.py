"""Byte-pair encoding and decoding with a segment tree over adjacent pair ranks.

A piece of text starts as single symbols. The leaves of a segment tree hold the merge rank of each
symbol and its right neighbour, so the root names the leftmost pair of lowest rank. A merge changes
three leaves, each in logarithmic time, and the piece is done when the root holds no pair; a piece of
n symbols takes O(n log n), however long it is.

Null and empty texts encode to no tokens and decode to the empty string. Repeated rows are encoded
alike. Further columns are kept; columns named `ids` or `decoded` are replaced.
"""

import json
import re
import unicodedata
from array import array
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, types as T

from .frames import map_batches

# Pieces kept with their ids in each Python worker; then the memory is emptied and filled anew.
REMEMBERED_PIECES = 600_000


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte: itself where printable, else one from 256 on."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in plain else next(spare)) for b in range(256)]


def merge_symbols(symbols: list[str], ranks: dict[tuple[str, str], int]) -> list[str]:
    """Merges neighbours by lowest rank, leftmost first, until no pair has a rank."""
    n = len(symbols)
    if n < 2:
        return symbols
    size = 1 << (n - 2).bit_length() if n > 2 else 1
    none = 1 << 62
    tree = [none] * (2 * size)
    for i in range(n - 1):
        rank = ranks.get((symbols[i], symbols[i + 1]))
        if rank is not None:
            tree[size + i] = rank * size + i
    for k in range(size - 1, 0, -1):
        a, b = tree[2 * k], tree[2 * k + 1]
        tree[k] = a if a < b else b

    def put(leaf: int, value: int) -> None:
        k = size + leaf
        if tree[k] == value:
            return
        tree[k] = value
        while k > 1:
            other = tree[k ^ 1]
            if other < value:
                value = other
            k >>= 1
            if tree[k] == value:
                return
            tree[k] = value

    symbols = list(symbols)
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    while tree[1] != none:
        i = tree[1] % size
        j = after[i]
        symbols[i] += symbols[j]
        symbols[j] = ""
        after[i] = k = after[j]
        if j < n - 1:
            put(j, none)
        if k < n:
            before[k] = i
            rank = ranks.get((symbols[i], symbols[k]))
            put(i, none if rank is None else rank * size + i)
        else:
            put(i, none)
        if (h := before[i]) >= 0:
            rank = ranks.get((symbols[h], symbols[i]))
            put(h, none if rank is None else rank * size + h)
    return [s for s in symbols if s]


class WordBpe(dict):
    """A word-level BPE vocabulary: lower-cased text, white space dropped, word ends marked.

    As a dictionary it maps pieces of text to their ids, filled as they occur.
    Reads the JSON file of a public tokenizer (vocabulary, merges, split pattern, special tokens).
    Special tokens written out in a text are encoded as themselves.
    """

    def __init__(self, spec: dict):
        super().__init__()
        self.vocab = dict(spec["model"]["vocab"])
        self.suffix = spec["model"]["end_of_word_suffix"] or ""
        self.ranks = {tuple(x): i for i, x in enumerate(spec["model"]["merges"])}
        self.split = next(x["pattern"]["Regex"] for x in spec["pre_tokenizer"]["pretokenizers"] if x["type"] == "Split")
        self.special = {x["content"]: x["id"] for x in spec["added_tokens"]}

    @staticmethod
    @lru_cache(maxsize=2)
    def from_text(text: str) -> "WordBpe":
        """One vocabulary for each process, so that later tasks find the pieces of earlier ones."""
        return WordBpe(json.loads(text))

    @cached_property
    def pieces(self):
        return regex.compile(self.split).findall

    @cached_property
    def specials(self):
        return re.compile("(" + "|".join(re.escape(x) for x in sorted(self.special, key=len, reverse=True)) + ")")

    @cached_property
    def symbols(self) -> list[str]:
        return byte_symbols()

    @cached_property
    def tokens(self) -> list[str]:
        by_id = {i: t for t, i in [*self.vocab.items(), *self.special.items()]}
        return [by_id.get(i, "") for i in range(max(by_id) + 1)]

    def __missing__(self, piece: str) -> bytes:
        """The ids of one piece as 32-bit integers, remembered for its next occurrence."""
        symbols = [self.symbols[b] for b in piece.encode("utf-8")]
        symbols[-1] += self.suffix
        if len(self) >= REMEMBERED_PIECES:
            self.clear()
        self[piece] = ids = array("i", [self.vocab[s] for s in merge_symbols(symbols, self.ranks)]).tobytes()
        return ids

    def _plain(self, text: str) -> bytes:
        # Lower-casing letter by letter: no special form for a sigma at the end of a word.
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        return b"".join(map(self.__getitem__, self.pieces(text)))

    def encode(self, text: str) -> bytes:
        """The ids of a text as 32-bit integers."""
        if "<" not in text:
            return self._plain(text)
        return b"".join(np.int32(self.special[x]).tobytes() if x in self.special else self._plain(x) for x in self.specials.split(text) if x)

    def decode(self, ids: list[int]) -> str:
        """The tokens of the ids, joined by spaces."""
        return " ".join(map(self.tokens.__getitem__, ids))


def encode_and_decode(docs: DataFrame, tokenizer_file: str, text: str = "text") -> DataFrame:
    """Adds `ids` (array of int) and `decoded` (string) to every row of `docs`.

    The tokenizer's file has a fixed size and is read once on the driver and broadcast.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        spec = docs.sparkSession.sparkContext.broadcast(f.read())

    def build():
        bpe = WordBpe.from_text(spec.value)

        def work(batch):
            blobs = [bpe.encode(x or "") for x in batch.column(text).to_pylist()]
            offsets = np.cumsum([0] + [len(b) // 4 for b in blobs], dtype=np.int32)
            flat = pa.Array.from_buffers(pa.int32(), int(offsets[-1]), [None, pa.py_buffer(b"".join(blobs))])
            decoded = [bpe.decode(np.frombuffer(b, dtype=np.int32).tolist()) for b in blobs]
            return [pa.ListArray.from_arrays(pa.array(offsets), flat), pa.array(decoded, pa.string())]

        return work

    return map_batches(docs, [T.StructField("ids", T.ArrayType(T.IntegerType())), T.StructField("decoded", T.StringType())], build)
