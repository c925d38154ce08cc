"""Merkle manifest of a table: one digest that commits to every row, and a short proof for each row.

Rows of one `tree` are leaves in the order of `doc_id`. While a level holds more than one node, each run
of eight neighbours (the last run may be shorter) is hashed into their parent; what remains is the tree's
root. The roots of all trees, ordered by tree, are joined alike into the root of the table. All hashes are
SHA-256 of the lower-case hexadecimal digests below, in order.

The table is cut into aligned blocks of 4,096 leaves, so that whole subtrees never span two blocks. The
builder of a block reads its leaves once and appends each node to a log as soon as it is complete, which
is postorder. The place of any node in that log follows from the sizes of the subtrees before it, so the
siblings that a proof needs are read by position. The blocks' last nodes are the leaves of the next, far
smaller round.

Null trees come first. A null `doc_id` comes before the others; rows with one `doc_id` are ordered by their
digest, and repeated rows stand side by side, each with a proof. An empty table gives an empty manifest.
"""

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F, types as T

from .frames import settled

FANOUT = 8
# Levels of a block above its leaves; it holds FANOUT ** HEIGHT of them.
HEIGHT = 4
PATH = "array<struct<left:string,right:string>>"


def sha256_hex(text: str) -> str:
    return hashlib.sha256(text.encode("ascii")).hexdigest()


def row_digest(*columns: Column) -> Column:
    """The digest of a row: each value as its number of UTF-8 bytes, a colon and the value, nulls as '-'."""
    told = [F.coalesce(F.concat(F.octet_length(c.cast("string")).cast("string"), F.lit(":"), c.cast("string")), F.lit("-")) for c in columns]
    return F.sha2(F.concat(*told), 256)


def position(level: int, index: int, leaves: int, height: int) -> int:
    """Where a node stands in the postorder log of a tree with so many leaves and levels above them.

    Before it stand the nodes below it and to its left, and the higher ones that end before it begins.
    """
    end = min((index + 1) * FANOUT ** level, leaves)
    return (sum(-(-end // FANOUT ** h) for h in range(level + 1))
            + sum((end - 1) // FANOUT ** h for h in range(level + 1, height + 1)) - 1)


def height_of(nodes: int, most: int = HEIGHT) -> int:
    """Levels above so many nodes until one remains, at most those of a block."""
    height = 0
    while height < most and nodes > FANOUT ** height:
        height += 1
    return height


def append_log(leaves: list[str], height: int) -> list[str]:
    """All nodes over the leaves of a block in the order in which they are complete."""
    log, open_runs = [], [[] for _ in range(height + 1)]

    def put(level: int, digest: str) -> None:
        log.append(digest)
        open_runs[level].append(digest)
        if level < height and len(open_runs[level]) == FANOUT:
            close(level)

    def close(level: int) -> None:
        run, open_runs[level] = open_runs[level], []
        put(level + 1, sha256_hex("".join(run)))

    for leaf in leaves:
        put(0, leaf)
    for level in range(height):
        if open_runs[level]:
            close(level)
    return log


def siblings(log: list[str], leaves: int, height: int):
    """For each leaf its siblings to the left and right, from the lowest level up."""
    known = {}

    def above(level: int, index: int) -> list[tuple[str, str]]:
        if level == height:
            return []
        if (level, index) not in known:
            count, first = -(-leaves // FANOUT ** level), index - index % FANOUT
            run = [log[position(level, k, leaves, height)] for k in range(first, min(first + FANOUT, count))]
            higher = above(level + 1, index // FANOUT)
            for k in range(len(run)):
                known[level, first + k] = [("".join(run[:k]), "".join(run[k + 1:])), *higher]
        return known[level, index]

    for leaf in range(leaves):
        yield above(0, leaf)
        known.pop((0, leaf), None)


def numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """Adds `at`, the place of each row within its `tree`, and `nodes`, the number of rows of that tree.

    Rows are sorted by ranges, so that a tree of any size is spread over many tasks; only the number of
    rows that each task holds of each tree is added up.
    """
    placed = settled(rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                     .withColumn("part", F.spark_partition_id()).withColumn("line", F.monotonically_increasing_id()))
    parts = placed.groupBy("tree", "part").agg(F.min("line").alias("first_line"), F.count(F.lit(1)).alias("held"))
    tree = Window.partitionBy("tree")
    before = F.sum("held").over(tree.orderBy("part")) - F.col("held")
    parts = settled(parts.select("tree", "part", (before - F.col("first_line")).alias("shift"), F.sum("held").over(tree).alias("nodes")))
    return placed.join(parts, ["tree", "part"]).withColumn("at", F.col("line") + F.col("shift")).drop("part", "line", "shift")


def _with_paths(nodes: DataFrame, height: int) -> DataFrame:
    """(row, subroot, root, path) for the nodes (tree, at, nodes, digest, row) of all trees."""
    size = FANOUT ** height
    blocks = (nodes.groupBy("tree", F.expr(f"at div {size}").alias("block"), "nodes")
              .agg(F.array_sort(F.collect_list(F.struct("at", "digest", "row"))).alias("rows")))

    def build(batches):
        for batch in batches:
            leaves = [rows.values.field("digest").to_pylist() for rows in batch.column("rows")]
            logs = [append_log(x, height_of(n, height)) for x, n in zip(leaves, batch.column("nodes").to_pylist())]
            yield batch.append_column("log", pa.array(logs, pa.list_(pa.string())))

    log = T.StructField("log", T.ArrayType(T.StringType()))
    built = settled(blocks.mapInArrow(build, T.StructType([*blocks.schema.fields, log])))
    tops = built.select("tree", F.col("block").alias("at"), F.expr(f"(nodes + {size - 1}) div {size}").alias("nodes"), F.element_at("log", -1).alias("digest"))
    joined = built.join(_above(tops, height).withColumnRenamed("at", "block"), ["tree", "block"])
    out = T.StructType([nodes.schema["row"], *joined.select("subroot", "root", "path").schema.fields])

    def prove(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                rows, n, log, subroot, root, path = (column[i] for column in batch.columns)
                higher = [(x["left"], x["right"]) for x in path.as_py()]
                paths = siblings(log.as_py(), len(rows), height_of(n.as_py(), height))
                for first in range(0, len(rows), 256):
                    part = rows.values.field("row").slice(first, 256)
                    found = [[*next(paths), *higher] for _ in range(len(part))]
                    ends = pa.array(np.cumsum([0, *map(len, found)]), pa.int32())
                    steps = pa.StructArray.from_arrays([pa.array([step[k] for path in found for step in path], pa.string()) for k in (0, 1)], names=["left", "right"])
                    whole = [pa.array([x.as_py()] * len(part), pa.string()) for x in (subroot, root)]
                    yield pa.RecordBatch.from_arrays([part, *whole, pa.ListArray.from_arrays(ends, steps)], names=out.names)

    return joined.select("rows", "nodes", "log", "subroot", "root", "path").mapInArrow(prove, out)


def _above(tops: DataFrame, height: int) -> DataFrame:
    """(tree, at, subroot, root, path) for the top nodes (tree, at, nodes, digest) of blocks, from the rounds above."""
    if not tops.filter("nodes > 1").isEmpty():
        return _with_paths(tops.withColumn("row", F.struct("tree", "at")), height).select("row.*", "subroot", "root", "path")
    if len(tops.take(2)) < 2:
        return tops.select("tree", "at", F.col("digest").alias("subroot"), F.col("digest").alias("root"), F.expr(f"cast(array() AS {PATH})").alias("path"))
    forest = numbered(tops.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest"), ["name"])
    found = _with_paths(forest.select("tree", "at", "nodes", "digest", F.struct("name", "digest").alias("row")), height)
    return found.select("row.name", F.lit(0).cast("long").alias("at"), "row.digest", "root", "path").toDF("tree", "at", "subroot", "root", "path")


def prove_rows(leaves: DataFrame, height: int = HEIGHT) -> DataFrame:
    """(the columns of `leaves`, subroot, root, path) for each row of `leaves` (tree, doc_id, leaf, further columns).

    `path` lists from the leaf up what stands to the left and right of a node among its siblings. Further
    columns travel with their row and should be small.
    """
    named = leaves.select(F.coalesce(F.concat(F.lit("="), F.col("tree").cast("string")), F.lit("")).alias("tree"),
                          "doc_id", F.col("leaf").alias("digest"), F.struct(*leaves.columns).alias("row"))
    # Written first, since sorting by ranges reads its input twice.
    return _with_paths(numbered(settled(named), ["doc_id", "digest"]), height).select("row.*", "subroot", "root", "path")


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf and its path give; it equals the table's root only for an unchanged row."""
    return F.aggregate(path, leaf, lambda below, step: F.sha2(F.concat(step["left"], below, step["right"]), 256))
