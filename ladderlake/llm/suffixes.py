"""Removes bytes that an earlier document has: every string of 50 bytes counts, wherever it stands.

Neighbouring windows of 50 bytes with the same least hash of `SEED` bytes form a stretch, and the first
`SEED` bytes with that hash are its anchor. Equal windows have equal least hashes, so a window whose hash
stands in one document alone is unique. Documents are packed into blocks, which ask for each of their least
hashes whether it stands in two documents. Only suffixes that start at such anchors are sorted. A block
writes them as sorted runs, front-coded (the length shared with the string before, then the rest).
Runs are combined with loser trees that remember how much each string shares with the last one put out, and
compare only what lies beyond. Suffixes that share an anchor thus come together, and equal ones are
settled at once. Where suffixes with one anchor differ, as at the ends of a repeated passage, their
windows are sorted too. At last each block cuts what earlier documents have.

Null and empty texts have no bytes. Rows with one id don't remove each other's bytes, and rows with a
null id neither lose bytes nor take them from others.
"""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, functions as F, types as T

from .frames import set_apart, settled

LENGTH = 50
SEED = 24
# Bits of a least hash that blocks ask for.
HASH_BITS = 44
# Bytes of text in a block and for each part of the hashes, and the fewest parts.
BLOCK, PART, LEAST_PARTS = 8 << 20, 32 << 20, 64
# Windows that are sorted at once, if no anchor has more.
WINDOWS = 1 << 18

BYTES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)


def over(x: np.ndarray, width: int, join) -> np.ndarray:
    """Joins `width` neighbours by doubling; `join` gets the two halves and the left one's reach."""
    out, at, have = None, 0, 1
    while True:
        if width & have:
            out = x if out is None else join(out[:len(x) - at], x[at:], have)
            at += have
        if at == width:
            return out
        x, have = join(x[:-have], x[have:], have), 2 * have


def rolling_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of every `length` neighbouring bytes; `data` has at least that many."""
    hashes = over(BYTES[data], length, lambda a, b, reach: a * np.uint64(pow(0x9E3779B97F4A7C15, reach, 1 << 64)) + b)
    hashes = (hashes ^ hashes >> np.uint64(31)) * np.uint64(0xBF58476D1CE4E5B9)
    return hashes ^ hashes >> np.uint64(29)


def stretches(data: np.ndarray, length: int = LENGTH, seed: int = SEED) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(first window, number of windows, least hash) of each run of windows with one least hash, and all hashes."""
    if len(data) < length:
        return *[np.zeros(0, dtype=np.int64)] * 2, *[np.zeros(0, dtype=np.uint64)] * 2

    hashes = rolling_hashes(data, seed)
    least = over(hashes, length - seed + 1, lambda a, b, _: np.minimum(a, b))
    first = np.flatnonzero(np.r_[True, least[1:] != least[:-1]])
    return first, np.diff(np.r_[first, len(least)]), least[first], hashes


def packed(numbers: np.ndarray) -> bytes:
    """Whole numbers as compressed planes of bytes, so that the empty high bytes take no room."""
    return zstandard.compress(np.ascontiguousarray(numbers.astype("<i8").view(np.uint8).reshape(-1, 8).T).tobytes(), 1)


def unpacked(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(zstandard.decompress(data), dtype=np.uint8).reshape(8, -1).T).view("<i8").ravel()


def shared_length(a: bytes, b: bytes, start: int = 0) -> int:
    """The length of the common prefix of two strings that share their first `start` bytes."""
    n = min(len(a), len(b))
    differ = int.from_bytes(a[start:n], "big") ^ int.from_bytes(b[start:n], "big")
    return n - (differ.bit_length() + 7) // 8


def front_coded(strings: list[bytes]) -> tuple[bytes, np.ndarray, np.ndarray]:
    """Sorted strings as the bytes that each adds (compressed), with the lengths shared and added."""
    before, shared, rest = b"", [], []
    for s in strings:
        n = shared_length(before, s)
        shared.append(n)
        rest.append(s[n:])
        before = s
    return zstandard.compress(b"".join(rest)), np.array(shared, dtype=np.int32), np.array(list(map(len, rest)), dtype=np.int32)


def read_run(rest: bytes, shared, added, values):
    """(shared length, string, value) of each string of a front-coded run."""
    before, at, rest = b"", 0, zstandard.decompress(rest)
    for n, more, value in zip(shared, added, values):
        before = before[:n] + rest[at:at + more]
        at += more
        yield n, before, value


def merge_runs(runs: list):
    """Merges sorted runs of (length shared with the string before, string, value) by a loser tree."""
    size = 1 << max(0, len(runs) - 1).bit_length()
    runs = [iter(r) for r in runs] + [iter(())] * (size - len(runs))
    end = (-1, None, None)
    heads = [next(r, end) for r in runs]
    heads = [(0, *h[1:]) if h[1] is not None else h for h in heads]

    def play(a: int, b: int) -> tuple[int, int]:
        """(winner, loser). The head that shares more with the last string put out comes first."""
        (n, s, _), (m, t, value) = heads[a], heads[b]
        if n != m:
            return (a, b) if n > m else (b, a)
        if s is None:
            return a, b
        n = shared_length(s, t, n)
        if s <= t:
            heads[b] = (n, t, value)
            return a, b
        heads[a] = (n, s, heads[a][2])
        return b, a

    losers = [0] * size
    winners = [0] * size + list(range(size))
    for k in range(size - 1, 0, -1):
        winners[k], losers[k] = play(winners[2 * k], winners[2 * k + 1])
    best = winners[1]
    while heads[best][1] is not None:
        yield heads[best]
        heads[best] = next(runs[best], end)
        k = (size + best) // 2
        while k:
            best, losers[k] = play(best, losers[k])
            k //= 2


def blocks_of(docs: DataFrame) -> DataFrame:
    """(block, n_bytes, rows): `docs` in compressed pieces of about `BLOCK` bytes of text, written once."""
    def pack(batches):
        for batch in batches:
            sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False).astype(np.int64)
            piece = np.cumsum(sizes) // BLOCK
            cuts = np.r_[np.flatnonzero(np.r_[True, piece[1:] != piece[:-1]]), len(piece)] if len(piece) else []
            for at, end in zip(cuts[:-1], cuts[1:]):
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, batch.schema) as out:
                    out.write_batch(batch.slice(at, end - at))
                columns = [pa.array([int(sizes[at:end].sum())], pa.int64()), pa.array([zstandard.compress(sink.getvalue())], pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, names=["n_bytes", "rows"])

    return settled(docs.mapInArrow(pack, "n_bytes long, rows binary").withColumn("block", F.monotonically_increasing_id()))


def rows_of(block: bytes) -> pa.RecordBatch:
    return pa.ipc.open_stream(zstandard.decompress(block)).read_next_batch()


def texts_of(block: bytes):
    """(row, doc_id, bytes) of the documents of a block that have an id."""
    rows = rows_of(block)
    for row, (doc_id, text) in enumerate(zip(rows.column("doc_id").to_pylist(), rows.column("text").to_pylist())):
        if doc_id is not None and text:
            yield row, int(doc_id), text.encode()


def part_bounds(parts: int, length: int) -> np.ndarray:
    """The least hashes at which parts of even size begin, but for the first.

    The least of many hashes is mostly small, so that parts of equal width would leave most of them to the first few.
    """
    width, x = length - SEED + 1, np.linspace(0, 1, 1 << 14)
    # The share of stretches whose hash is at most x, where neighbouring hashes don't depend on each other.
    below = 1 - (1 - x) ** width * (width + 1 - (width - 1) * (1 - x)) / 2
    return (np.interp(np.arange(1, parts) / parts, below, x) * 2.0 ** HASH_BITS).astype(np.uint64)


def part_of(keys: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.searchsorted(bounds, keys, "right")


def repeated_hashes(blocks: DataFrame, parts: int, length: int) -> DataFrame:
    """(block, keys): the least hashes of a block that stand in two documents, in lists by part."""
    bounds = part_bounds(parts, length)

    def ask(batches):
        for batch in batches:
            for block, rows in zip(batch.column("block").to_pylist(), batch.column("rows")):
                found = [np.unique(stretches(np.frombuffer(data, dtype=np.uint8), length)[2] >> np.uint64(64 - HASH_BITS)) for _, _, data in texts_of(rows.as_py())]
                keys = np.sort(np.concatenate([np.zeros(0, dtype=np.uint64), *found]))
                # Two of a kind tell that the block itself has the hash in two documents.
                keys = keys[np.r_[[True] * min(2, len(keys)), keys[2:] != keys[:-2]].astype(bool)]
                cuts = np.r_[0, np.searchsorted(keys, bounds), len(keys)]
                used = np.flatnonzero(np.diff(cuts))
                lists = [packed(np.diff(keys[cuts[p]:cuts[p + 1]].astype(np.int64), prepend=0)) for p in used]
                yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array([block] * len(used), pa.int64()), pa.array(lists, pa.binary())], names=["part", "block", "keys"])

    def answer(asked: pd.DataFrame) -> pd.DataFrame:
        lists = [unpacked(x).cumsum() for x in asked["keys"]]
        every = np.sort(np.concatenate(lists))
        several = np.zeros(len(every), dtype=bool)
        several[1:] = every[1:] == every[:-1]
        several = np.unique(every[several])
        kept = [x[several[np.minimum(np.searchsorted(several, x), len(several) - 1)] == x] if len(several) else several for x in lists]
        return pd.DataFrame({"block": asked["block"], "keys": [packed(np.diff(x, prepend=0)) if len(x) else None for x in kept]}).dropna()

    return blocks.select("block", "rows").mapInArrow(ask, "part int, block long, keys binary").groupBy("part").applyInPandas(answer, "block long, keys binary")


RUN_FIELDS = "part int, block long, rest binary, shared binary, added binary, row binary, at binary, doc binary"


def sorted_suffixes(blocks: DataFrame, parts: int, length: int) -> DataFrame:
    """A sorted run for each part of a block: suffixes from repeated anchors, with row, place and document.

    A suffix ends with its stretch. What the stretch has before the anchor follows, and its length as one byte.
    """
    bounds = part_bounds(parts, length)

    def run(batches):
        for batch in batches:
            for block, rows, lists in zip(batch.column("block").to_pylist(), batch.column("rows"), batch.column("lists").to_pylist()):
                keys = np.sort(np.concatenate([unpacked(x).cumsum() for x in lists])).astype(np.uint64)
                by_part: dict[int, list] = {}
                for row, doc_id, data in texts_of(rows.as_py()):
                    at, n, least, hashes = stretches(np.frombuffer(data, dtype=np.uint8), length)
                    least >>= np.uint64(64 - HASH_BITS)
                    kept = keys[np.minimum(np.searchsorted(keys, least), len(keys) - 1)] == least
                    at, n, least = at[kept], n[kept], least[kept]
                    anchor = at + hashes[at[:, None] + np.arange(length - SEED + 1)].argmin(axis=1)
                    for p, i, a, e in zip(*(x.tolist() for x in (part_of(least, bounds), at, anchor, at + n + length - 1))):
                        by_part.setdefault(p, []).append((data[a:e] + data[i:a] + LEFT[a - i], doc_id, row, i))
                out = []
                for p, found in by_part.items():
                    found.sort()
                    strings, docs, row, at = zip(*found)
                    out.append((p, block, *[x if isinstance(x, bytes) else packed(np.array(x)) for x in (*front_coded(strings), row, at, docs)]))
                if out:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), [pa.int32(), pa.int64(), *[pa.binary()] * 6])], names=[f.split()[0] for f in RUN_FIELDS.split(", ")])

    return blocks.mapInArrow(run, RUN_FIELDS)


LEFT = [bytes([n]) for n in range(256)]


def earlier_windows(strings: list[bytes], first: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(string, start, n): runs of windows that another of the strings has, with a smaller `first` document."""
    ends = np.cumsum([0, *map(len, strings)])
    n = np.diff(ends) - length + 1
    string = np.repeat(np.arange(len(n)), n)
    start = np.arange(len(string)) - (np.cumsum(n) - n)[string]
    data = np.frombuffer(b"".join(strings), dtype=np.uint8)
    windows = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(data, length)[ends[string] + start]).view(f"V{length}").ravel()
    order = np.argsort(windows)
    ordered = windows[order]
    group = np.r_[True, ordered[1:] != ordered[:-1]]
    least = np.minimum.reduceat(first[string[order]], np.flatnonzero(group))[np.cumsum(group) - 1]
    found = np.sort(order[least < first[string[order]]])
    string, start = string[found], start[found]
    begins = np.flatnonzero(np.r_[True, (string[1:] != string[:-1]) | (start[1:] != start[:-1] + 1)][:len(found)])
    return string[begins], start[begins], np.diff(np.r_[begins, len(found)])


def repeated_places(runs: DataFrame, length: int, seed: int = SEED) -> DataFrame:
    """(block, row, at, n): runs of n windows that an earlier document has, in lists for each block."""
    def merge(runs: pd.DataFrame) -> pd.DataFrame:
        row, at, doc = (np.concatenate([unpacked(x) for x in runs[c]]) for c in ("row", "at", "doc"))
        sizes = [len(unpacked(x)) for x in runs["row"]]
        block = np.repeat(runs["block"].to_numpy(), sizes)
        begins = np.cumsum([0, *sizes])
        spans = []

        def settle(strings, several, of, values):
            """Suffixes in order: the distinct ones, those that share an anchor, and which each entry has."""
            of, values = np.array(of), np.array(values)
            first = np.minimum.reduceat(doc[values], np.flatnonzero(np.r_[True, of[1:] != of[:-1]]))
            n = np.array(list(map(len, strings))) - length
            later = doc[values] > first[of]
            spans.append((values[later], at[values[later]], n[of[later]]))
            if several:
                several = np.array(several)
                whole = [s[-1 - s[-1]:-1] + s[:-1 - s[-1]] for s in map(strings.__getitem__, several)]
                string, start, n = earlier_windows(whole, first[several], length)
                of, values = of[~later], values[~later]
                low, high = (np.searchsorted(of, several[string], side) for side in ("left", "right"))
                times = high - low
                entry = values[np.repeat(low - np.cumsum(times) + times, times) + np.arange(times.sum())]
                spans.append((entry, at[entry] + np.repeat(start, times), np.repeat(n, times)))

        strings, several, of, values, anchor, windows, before = [], [], [], [], 0, 0, None
        coded = [read_run(r.rest, unpacked(r.shared), unpacked(r.added), range(a, b)) for r, a, b in zip(runs.itertuples(), begins[:-1], begins[1:])]
        for shared, s, value in merge_runs(coded):
            if s != before:
                if shared < seed:
                    if len(strings) - anchor > 1:
                        several.extend(range(anchor, len(strings)))
                    if windows >= WINDOWS:
                        settle(strings, several, of, values)
                        strings, several, of, values, windows = [], [], [], [], 0
                    anchor = len(strings)
                strings.append(s)
                windows += len(s) - length
                before = s
            of.append(len(strings) - 1)
            values.append(value)
        if len(strings) - anchor > 1:
            several.extend(range(anchor, len(strings)))
        settle(strings, several, of, values)

        entry, at, n = map(np.concatenate, zip(*spans))
        order = np.lexsort((at, row[entry], block[entry]))
        entry, at, n = entry[order], at[order], n[order]
        cuts = np.flatnonzero(np.diff(block[entry])) + 1
        return pd.DataFrame([(block[e[0]], packed(row[e]), packed(a), packed(k)) for e, a, k in zip(*(np.split(x, cuts) for x in (entry, at, n))) if len(e)], columns=["block", "row", "at", "n"])

    return runs.groupBy("part").applyInPandas(merge, "block long, row binary, at binary, n binary")


def remove_repeated_bytes(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """`docs` (doc_id, text, ...) with `kept` (the remaining bytes), `n_bytes`, `n_removed`, `n_spans`.

    The text is left out: what remains may start or end within a character.
    """
    added = ["kept", "n_bytes", "n_removed", "n_spans"]
    docs, columns = set_apart(docs, ["doc_id", "text"], ["text", *added])
    blocks = blocks_of(docs)
    parts = max(LEAST_PARTS, -(-(blocks.agg(F.sum("n_bytes")).first()[0] or 0) // PART))
    hashes = repeated_hashes(blocks, parts, length).groupBy("block").agg(F.collect_list("keys").alias("lists"))
    runs = sorted_suffixes(blocks.select("block", "rows").join(hashes.hint("shuffle_hash"), "block"), parts, length)
    places = repeated_places(runs, length).groupBy("block").agg(F.collect_list(F.struct("row", "at", "n")).alias("places"))
    passed = [f for f in docs.schema.fields if f.name != "text"]

    def cut(text, at, n):
        data = np.frombuffer((text or "").encode(), dtype=np.uint8)
        if not len(at):
            return data.tobytes(), len(data), 0, 0
        covered = np.zeros(len(data) + 1, dtype=np.int32)
        np.add.at(covered, at, 1)
        np.add.at(covered, at + n + length - 1, -1)
        gone = covered[:-1].cumsum() > 0
        return data[~gone].tobytes(), len(data), int(gone.sum()), int((gone & ~np.r_[False, gone[:-1]]).sum())

    def cut_blocks(batches):
        for batch in batches:
            for block, places in zip(batch.column("rows"), batch.column("places").to_pylist()):
                rows = rows_of(block.as_py())
                row, at, n = (np.concatenate([np.zeros(0, dtype=np.int64), *[unpacked(x[c]) for x in places or []]]) for c in ("row", "at", "n"))
                order = np.argsort(row, kind="stable")
                at, n, cuts = at[order], n[order], np.searchsorted(row[order], np.arange(rows.num_rows + 1))
                new = zip(*[cut(text, at[a:b], n[a:b]) for text, a, b in zip(rows.column("text").to_pylist(), cuts[:-1], cuts[1:])])
                yield pa.RecordBatch.from_arrays([rows.column(f.name) for f in passed] + [pa.array(c, t) for c, t in zip(new, [pa.binary(), *[pa.int64()] * 3])], names=[f.name for f in passed] + added)

    fields = [T.StructField("kept", T.BinaryType())] + [T.StructField(x, T.LongType()) for x in added[1:]]
    return blocks.select("block", "rows").join(places.hint("shuffle_hash"), "block", "left").drop("block").mapInArrow(cut_blocks, T.StructType(passed + fields)).select(*columns, *added)
