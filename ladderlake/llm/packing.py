"""Packs tokenised documents into training sequences next to documents about the same things.

Every document is encoded, closed with an end token and given a topic: the heaviest of its tokens that
enough documents share. Documents are sorted by topic and dealt over tasks by ranges of it, so that a
topic of any size is spread over many. A task reads its documents in shards of bounded size and keeps
an inverted BM25 index of one shard at a time, with token statistics of the whole corpus. A seed document
opens a sequence; the index returns its unused neighbours, best first, and those that still fit follow it.
When none fits whole, the best one is cut, and its rest is the next seed. A document longer than a
sequence fills several by itself.

Only the last sequence of a task can stay short. It is cut into sequences whose lengths are powers of
two, which need no padding, so no padding is left at all.

Null and empty texts are packed as their end token alone. Rows with a null or repeated `doc_id` are packed
like others. An empty table gives no sequences.
"""

import json
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from .bpe import byte_symbols
from .frames import settled

# How byte-level vocabularies of this kind split a text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The same without looking ahead, which is twice as fast. Only runs of white space make a difference.
PLAIN_PATTERN = PATTERN.replace(r"\s+(?!\S)|", "")
LONG_GAP = re.compile(r"\s\s").search
# A shard ends after so many documents or tokens.
SHARD_DOCUMENTS, SHARD_TOKENS = 512, 1 << 20
# Usual BM25 parameters: saturation of repeated tokens, and weight of a document's length.
K1, B = 1.2, 0.75


class ByteTokens:
    """A byte-level BPE vocabulary, read from the JSON file of a public tokenizer.

    Special tokens written out in a text are encoded as themselves.
    """

    def __init__(self, spec: dict):
        vocab, special = spec["model"]["vocab"], {x["content"]: x["id"] for x in spec["added_tokens"]}
        merged = [vocab["".join(x if isinstance(x, list) else x.split(" "))] for x in spec["model"]["merges"]]
        if merged != sorted(merged):
            raise ValueError("the ids of this vocabulary don't follow its merges")
        byte = {symbol: i for i, symbol in enumerate(byte_symbols())}
        ranks = {bytes(map(byte.__getitem__, token)): i for token, i in vocab.items() if token not in special}
        self.size = max([*vocab.values(), *special.values()]) + 1
        self.kind = np.dtype("<u2" if self.size <= 1 << 16 else "<u4")
        self.any, self.single = (tiktoken.Encoding("byte-level", pat_str=p, mergeable_ranks=ranks, special_tokens=special) for p in (PATTERN, PLAIN_PATTERN))

    @staticmethod
    @lru_cache(maxsize=2)
    def from_text(text: str) -> "ByteTokens":
        """One vocabulary for each process."""
        return ByteTokens(json.loads(text))

    def encode(self, text: str) -> np.ndarray:
        encoding = self.any if LONG_GAP(text) else self.single
        return encoding.encode_to_numpy(text, allowed_special="all").astype(self.kind)


def distinct_terms(ids: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(document, token, count) of the distinct tokens of documents that stand one after another in `ids`."""
    keys = np.repeat(np.arange(len(lengths), dtype=np.uint64) << np.uint64(32), lengths) | ids
    keys.sort()
    first = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
    return (keys[first] >> np.uint64(32)).astype(np.int64), (keys[first] & np.uint64(0xFFFFFFFF)).astype(np.int64), np.diff(first, append=len(keys))


def token_column(column: pa.Array, kind: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """All ids of a binary column, and how many each row has."""
    ends = np.frombuffer(column.buffers()[1], dtype=np.int32)[column.offset:column.offset + len(column) + 1]
    return np.frombuffer(column.buffers()[2], dtype=np.uint8)[ends[0]:ends[-1]].view(kind), np.diff(ends) // kind.itemsize


class Shard:
    """An inverted BM25 index of some documents, which hands out each of them once."""

    def __init__(self, ids: list[np.ndarray], idf: np.ndarray, average: float):
        self.lengths = np.array([len(x) for x in ids])
        doc, term, count = distinct_terms(np.concatenate(ids), self.lengths)
        self.terms = np.split(term, np.searchsorted(doc, np.arange(1, len(ids))))
        weight = idf[term] * count * (K1 + 1) / (count + K1 * (1 - B + B * self.lengths[doc] / average))
        order = np.argsort(term, kind="stable")
        self.doc, self.weight = doc[order], weight[order]
        self.first = np.concatenate([[0], np.cumsum(np.bincount(term, minlength=len(idf)))])
        self.unused = np.ones(len(ids), dtype=bool)

    def neighbours(self, terms: np.ndarray) -> np.ndarray:
        """The unused documents, those that share the heaviest of these terms first."""
        start, n = self.first[terms], self.first[terms + 1] - self.first[terms]
        postings = np.repeat(start - np.cumsum(n) + n, n) + np.arange(n.sum())
        scores = np.bincount(self.doc[postings], weights=self.weight[postings], minlength=len(self.unused))
        left = np.flatnonzero(self.unused)
        return left[np.argsort(-scores[left], kind="stable")]


class Packer:
    """Fills one sequence after another; `pieces` holds (document, start, length, sequence, offset)."""

    def __init__(self, room: int):
        self.room, self.open, self.held, self.sequence, self.pieces = room, [], 0, 0, []

    def add(self, document, start: int, length: int) -> None:
        self.open.append((document, start, length))
        self.held += length
        if self.held == self.room:
            self.close()

    def close(self) -> None:
        """Ends the open sequence; a short one becomes sequences with lengths of powers of two."""
        sizes = [self.held] if self.held == self.room else [1 << k for k in reversed(range(self.held.bit_length())) if self.held >> k & 1]
        parts = iter(self.open)
        length = 0
        for size in sizes:
            offset = 0
            while offset < size:
                if not length:
                    document, start, length = next(parts)
                taken = min(length, size - offset)
                self.pieces.append((document, start, taken, self.sequence, offset))
                start, length, offset = start + taken, length - taken, offset + taken
            self.sequence += 1
        self.open, self.held = [], 0

    def fill(self, documents: list, shard: Shard) -> None:
        """Places all documents of a shard; the last sequence may stay open for the next one."""
        seeds = iter(range(len(documents)))
        terms = np.unique(np.concatenate([d[1][s:s + n] for d, s, n in self.open])) if self.open else None
        rest = None
        while True:
            if not self.held:
                if rest is None:
                    seed = next((i for i in seeds if shard.unused[i]), None)
                    if seed is None:
                        return
                    shard.unused[seed] = False
                    rest = (seed, 0)
                seed, start = rest
                left = int(shard.lengths[seed]) - start
                whole = left // self.room * self.room
                for at in range(start, start + whole, self.room):
                    self.add(documents[seed], at, self.room)
                rest, terms = None, shard.terms[seed]
                if left == whole:
                    continue
                self.add(documents[seed], start + whole, left - whole)
            ranked = shard.neighbours(terms)
            lengths = shard.lengths[ranked]
            while self.held:
                fits = lengths <= self.room - self.held
                k = int(fits.argmax()) if len(fits) else 0
                if not len(fits):
                    return
                chosen = int(ranked[k])
                shard.unused[chosen] = False
                if fits[k]:
                    self.add(documents[chosen], 0, int(lengths[k]))
                    ranked, lengths = np.delete(ranked, k), np.delete(lengths, k)
                else:
                    room = self.room - self.held
                    self.add(documents[chosen], 0, room)
                    rest = (chosen, room)


def pack_documents(docs: DataFrame, tokenizer_file: str, end_id: int, room: int = 2048) -> DataFrame:
    """Pieces (doc_id, start, length, doc_tokens, sequence_id, offset, ids) of every row of `docs` (doc_id, text).

    Each token lies in exactly one piece; `ids` holds a piece's tokens as unsigned little-endian 32-bit
    numbers. `room` must be a power of two. The tokenizer's file and the statistics of its tokens have a fixed size and are broadcast.
    """
    context = docs.sparkSession.sparkContext
    with open(tokenizer_file, encoding="utf-8") as f:
        text = f.read()
    spec, known = context.broadcast(text), ByteTokens.from_text(text)
    size, kind = known.size, known.kind

    def encode(batches):
        tokens, end = ByteTokens.from_text(spec.value), np.array([end_id], dtype=kind).tobytes()
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                ids = [tokens.encode(x or "").tobytes() + end for x in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(ids, pa.binary())], names=["doc_id", "ids"])

    encoded = settled(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "doc_id long, ids binary"))

    def count(batches):
        held, n, total = np.zeros(size, dtype=np.int64), 0, 0
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                ids, lengths = token_column(batch.column(0).slice(at, 256), kind)
                held += np.bincount(distinct_terms(ids, lengths)[1], minlength=size)
                n, total = n + len(lengths), total + len(ids)
        found = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array([-2, -1, *found], pa.int64()), pa.array([total, n, *held[found]], pa.int64())], names=["token", "n"])

    sums = encoded.select("ids").mapInArrow(count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n")).toArrow()
    told = dict(zip(sums["token"].to_pylist(), sums["n"].to_pylist()))
    n_docs, average = told.get(-1, 0), told.get(-2, 0) / max(told.get(-1, 0), 1)
    held = np.array([told.get(i, 0) for i in range(size)])
    statistics = context.broadcast((np.log1p((n_docs - held + 0.5) / (held + 0.5)), held >= min(SHARD_DOCUMENTS, n_docs / 8)))

    def topics(batches):
        idf, common = statistics.value
        idf = np.where(common, idf, 0)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                doc, term, count = distinct_terms(*token_column(part.column(1), kind))
                best = np.lexsort((term, idf[term] * count / (count + K1), doc))
                yield part.append_column("topic", pa.array(term[best[np.flatnonzero(np.diff(doc, append=-1))]], pa.int32()))

    def pack(batches):
        idf, _ = statistics.value
        packer, base = Packer(room), TaskContext.get().partitionId() << 40
        waiting, tokens = [], 0

        def pieces():
            done, packer.pieces = packer.pieces, []
            for at in range(0, len(done), 1024):
                documents, starts, lengths, sequences, offsets = zip(*done[at:at + 1024])
                ids = [d[1][s:s + n].astype("<u4").tobytes() for d, s, n in zip(documents, starts, lengths)]
                numbers = [[d[0] for d in documents], starts, lengths, [len(d[1]) for d in documents], [base + s for s in sequences], offsets]
                yield pa.RecordBatch.from_arrays([*[pa.array(x, pa.int64()) for x in numbers], pa.array(ids, pa.binary())],
                                                 names=["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])

        for batch in batches:
            for doc_id, ids in zip(batch.column(0).to_pylist(), batch.column(1)):
                waiting.append((doc_id, np.frombuffer(ids.as_py(), dtype=kind)))
                tokens += len(waiting[-1][1])
                if len(waiting) == SHARD_DOCUMENTS or tokens >= SHARD_TOKENS:
                    packer.fill(waiting, Shard([d[1] for d in waiting], idf, average))
                    waiting, tokens = [], 0
                    yield from pieces()
        if waiting:
            packer.fill(waiting, Shard([d[1] for d in waiting], idf, average))
        if packer.held:
            packer.close()
        yield from pieces()

    near = encoded.mapInArrow(topics, "doc_id long, ids binary, topic int").repartitionByRange("topic", "doc_id").sortWithinPartitions("topic", "doc_id", "ids")
    return near.select("doc_id", "ids").mapInArrow(pack, "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary")
