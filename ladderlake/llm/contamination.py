"""Benchmark decontamination by greedy string tiling.

Documents and benchmark items that share a run of `SEED` words are joined. On each pair the longest
common runs of unmarked words are found by running Karp-Rabin, marked as tiles, and the search goes
on with shorter runs. Tiles may stand in any order, so a passage is caught when its sentences were
moved about. A document is contaminated if its tiles cover enough of an item's words.

Words are runs of letters and digits, lower-cased. Items shorter than `SEED` words are looked for as
one run of all their words. Null and empty texts share nothing. Repeated rows are judged alike.
"""

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T

from .frames import is_set, map_batches, settled, shared_bits, with_key_check

SEED = 5
COVERAGE = 0.8
# Bits of the filter that documents' runs of words pass before they are joined; its size is fixed.
FILTER_BITS = 1 << 24

find_words = re.compile(r"[^\W_]+").findall


def words_of(text: str | None) -> list[str]:
    return find_words((text or "").lower())


class WordHashes(dict):
    """A 64-bit number for each word, remembered for its next occurrence."""

    def __missing__(self, word: str) -> int:
        import xxhash

        if len(self) >= 500_000:
            self.clear()
        self[word] = h = xxhash.xxh3_64_intdigest(word)
        return h

    def of(self, words: list[str]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), dtype=np.uint64, count=len(words))


def run_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of every `size` neighbouring words, rolled over all starts at once."""
    out = np.zeros(max(0, len(hashes) - size + 1), dtype=np.uint64)
    for k in range(size):
        out = out * np.uint64(0x9E3779B97F4A7C15) + hashes[k:k + len(out)]
        out ^= out >> np.uint64(29)
    return out


def tile(text: list, item: list, least: int) -> list[tuple[int, int, int]]:
    """Greedy tiles (start in text, start in item, length) of at least `least` words, longest first.

    Each round hashes the unmarked runs of one length of the item, looks up those of the text, and
    extends every match; the longest are marked unless they touch a tile. The next round takes the
    longest length that is left.
    """
    used_text, used_item, tiles = [False] * len(text), [False] * len(item), []

    def free(used: list[bool], size: int):
        run = 0
        for i, x in enumerate(used):
            run = 0 if x else run + 1
            if run >= size:
                yield i - size + 1

    while True:
        at: dict[int, list[int]] = {}
        for i in free(used_item, least):
            at.setdefault(hash(tuple(item[i:i + least])), []).append(i)
        matches = []
        for t in free(used_text, least):
            for i in at.get(hash(tuple(text[t:t + least])), ()):
                n = 0
                while t + n < len(text) and i + n < len(item) and text[t + n] == item[i + n] and not used_text[t + n] and not used_item[i + n]:
                    n += 1
                if n >= least:
                    matches.append((n, t, i))
        if not matches:
            return tiles
        longest = max(matches)[0]
        for n, t, i in matches:
            if n == longest and not any(used_text[t:t + n]) and not any(used_item[i:i + n]):
                used_text[t:t + n] = used_item[i:i + n] = [True] * n
                tiles.append((t, i, n))


def find_contamination(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE) -> DataFrame:
    """(doc_id, version, item_id, n_words, n_covered, share) for each contaminated pair.

    `version` is the hash of the document's text, to tell rows with one id apart.
    """
    long = T.ArrayType(T.LongType())

    def item_runs():
        known = WordHashes()

        def work(batch):
            items = [known.of(words_of(x)) for x in batch.column("text").to_pylist()]
            runs = [run_hashes(x, min(SEED, len(x))) if len(x) else x for x in items]
            return [pa.array([x.view(np.int64) for x in column], pa.list_(pa.int64())) for column in (items, runs)]

        return work

    items = settled(map_batches(benchmark.select("item_id", "text").dropDuplicates(), [T.StructField("words", long), T.StructField("runs", long)], item_runs, replace=["text"]))
    runs = items.select(F.explode("runs").alias("run"), "item_id", F.least(F.size("words"), F.lit(SEED)).alias("size"))
    # An item of repeated phrases has few runs, each in many places.
    runs = settled(runs.groupBy("run", "item_id", "size").agg(F.count(F.lit(1)).alias("n_places")))
    sizes = [x[0] for x in runs.select("size").distinct().collect()]  # at most SEED numbers
    shared = shared_bits(runs, "run", FILTER_BITS)

    def seeds(batches):
        """The stretches of each document whose runs of words may occur in an item."""
        known, bits = WordHashes(), shared()
        for batch in batches:
            out = []
            for doc_id, version, text in zip(*(c.to_pylist() for c in batch.columns)):
                words = known.of(words_of(text))
                covered = np.zeros(len(words) + 1, dtype=np.int32)
                found = []
                for size in sizes:
                    own = run_hashes(words, size)
                    hit = np.flatnonzero(is_set(bits, own))
                    np.add.at(covered, hit, 1)
                    np.add.at(covered, hit + size, -1)
                    found.append(own[hit])
                if any(map(len, found)):
                    # What lies between stretches is one mark (0) that equals no word.
                    keep = covered[:-1].cumsum() > 0
                    start = keep & ~np.r_[False, keep[:-1]]
                    stretches = np.insert(words[keep], np.flatnonzero(start[keep]), np.uint64(0))
                    out.append((doc_id, version, stretches.view(np.int64), np.unique(np.concatenate(found)).view(np.int64)))
            columns = list(zip(*out)) or [[]] * 4
            kinds = [pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64())]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=["doc_id", "version", "stretches", "found"])

    near = settled(docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("version"), "text").filter("text IS NOT NULL")
                   .mapInArrow(seeds, "doc_id long, version long, stretches array<long>, found array<long>"))
    pairs = (with_key_check(near.select("doc_id", "version", F.explode("found").alias("run")), "run")
             .join(with_key_check(runs.select("run", "item_id", "n_places"), "run"), ["run", "key_check"])
             .groupBy("doc_id", "version", "item_id").agg(F.sum("n_places").alias("n_shared")))
    # Shared runs in k places of an item cover SEED * k words at most: pairs that can't reach the threshold need no tiling.
    sized = items.select("item_id", "words", F.size("words").alias("n_words"))
    pairs = with_key_check(pairs, "item_id").join(with_key_check(sized, "item_id"), ["item_id", "key_check"]).filter(F.col("n_shared") * SEED >= F.col("n_words") * coverage)
    both = pairs.join(near.select("doc_id", "version", "stretches"), (pairs.doc_id.eqNullSafe(near.doc_id)) & (pairs.version == near.version)).select(pairs.doc_id, pairs.version, "item_id", "n_words", "words", "stretches")

    def tiled():
        def covered(text, item):
            return sum(n for _, _, n in tile(text, item, min(SEED, len(item))))

        return lambda batch: [pa.array([covered(*x) for x in zip(batch.column("stretches").to_pylist(), batch.column("words").to_pylist())], pa.int64())]

    found = map_batches(both, [T.StructField("n_covered", T.LongType())], tiled, replace=["words", "stretches"])
    return found.withColumn("share", F.col("n_covered") / F.col("n_words")).filter(F.col("share") >= coverage).distinct()
