"""Line deduplication: passages of three lines that stand elsewhere are cut from the later places.

Every three consecutive lines (blank ones skipped, outer white space ignored) form a window, and
windows overlap. A window's first occurrence, by document id and position, stays; the lines of all
later occurrences are merged into runs and removed. Where a passage repeats within its first
document, the lines of the first occurrence stay.

Documents with fewer than three filled lines, null and empty texts, and rows with a null id stay as
they are. Rows with one id don't cut each other's passages, and equal rows are treated alike. Other
columns are kept; `n_lines` and `n_removed` are added (or replaced).
"""

import struct

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F, types as T

from .frames import map_batches, set_apart, settled, with_key_check


def repeated_windows(docs: DataFrame, size: int = 3) -> DataFrame:
    """The lines (doc_id, version, from_line, to_line) of each later occurrence of a window.

    Repeats within a document are told while its text is read, less the lines of the occurrence that
    stays; so one small row for each of its distinct windows is all that is compared with other
    documents.
    """
    def windows_of(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                rows = []
                for doc_id, version, text in zip(*(c.to_pylist() for c in batch.slice(at, 512).columns)):
                    held = [(i, xxhash.xxh3_128_digest(x)) for i, x in enumerate(map(str.strip, text.split("\n"))) if x]
                    last_line: dict[bytes, int] = {}
                    for k in range(len(held) - size + 1):
                        window, start, end = xxhash.xxh3_128_digest(b"".join(h for _, h in held[k:k + size])), held[k][0], held[k + size - 1][0]
                        stays = last_line.setdefault(window, end)
                        rows.append((doc_id, version, start if stays == end else max(start, stays + 1), end, *struct.unpack("<qq", window), stays != end))
                columns = list(zip(*rows)) or [[]] * 7
                kinds = [pa.int64()] * 2 + [pa.int32()] * 2 + [pa.int64()] * 2 + [pa.bool_()]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=["doc_id", "version", "from_line", "to_line", "a", "b", "again"])

    texts = docs.filter("doc_id IS NOT NULL AND text LIKE '%\n%'").select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("version"), "text")
    windows = settled(texts.mapInArrow(windows_of, "doc_id long, version long, from_line int, to_line int, a long, b long, again boolean"))
    once = windows.filter("NOT again").drop("again")
    first = once.groupBy("a", "b").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")).filter("first_id < last_id").drop("last_id")
    elsewhere = with_key_check(once, "a").join(with_key_check(first, "a"), ["a", "b", "key_check"]).filter("first_id < doc_id")
    lines = ["doc_id", "version", "from_line", "to_line"]
    return elsewhere.select(*lines).unionByName(windows.filter("again").select(*lines))


def cut_lines(text: str, spans: list[dict]) -> tuple[str, int]:
    """The text without the lines that the spans cover, and how many lines went."""
    lines = text.split("\n")
    covered = np.zeros(len(lines) + 1, dtype=np.int64)
    for x in spans:
        covered[x["from_line"]] += 1
        covered[x["to_line"] + 1] -= 1
    gone = covered.cumsum()[:-1] > 0
    return "\n".join(x for x, cut in zip(lines, gone) if not cut), int(gone.sum())


def remove_repeated_lines(docs: DataFrame, size: int = 3) -> DataFrame:
    """`docs` with later occurrences of repeated passages cut from `text`, and line counts."""
    docs, columns = set_apart(docs, ["doc_id", "text"], ["n_lines", "n_removed"])
    spans = F.collect_list(F.struct("from_line", "to_line"))
    # The covered lines are small next to the texts, which a hash join needn't sort.
    covered = repeated_windows(docs, size).groupBy("doc_id", "version").agg(spans.alias("covered_lines")).hint("shuffle_hash")
    joined = docs.withColumn("version", F.xxhash64("text")).join(covered, ["doc_id", "version"], "left").drop("version")

    def build():
        def work(batch):
            texts, spans = batch.column("text").to_pylist(), batch.column("covered_lines").to_pylist()
            cut = [cut_lines(t, s) if s else (t, 0) for t, s in zip(texts, spans)]
            return [pa.array([t for t, _ in cut], pa.string()), pa.array([(t or "").count("\n") + 1 if t else 0 for t in texts], pa.int64()), pa.array([n for _, n in cut], pa.int64())]

        return work

    fields = [T.StructField("text", T.StringType()), T.StructField("n_lines", T.LongType()), T.StructField("n_removed", T.LongType())]
    return map_batches(joined, fields, build, replace=["covered_lines"]).select(*columns, "n_lines", "n_removed")
