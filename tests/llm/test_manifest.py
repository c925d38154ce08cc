"""Merkle manifest against a plain version that builds whole levels of small trees."""

import hashlib
import zlib

import pytest
from pyspark.sql import functions as F

from ladderlake.llm import manifest, queries

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(doc_id, text, lang, source, n_chars):
    told = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    return sha(*map(told, (doc_id, source, lang, n_chars, text)))


def levels(nodes):
    """Every level of a tree from its leaves to its root."""
    out = [nodes]
    while len(out[-1]) > 1:
        out.append([sha(*out[-1][i:i + 8]) for i in range(0, len(out[-1]), 8)])
    return out


def around(tree, at):
    """What stands left and right of a leaf and of the nodes above it."""
    path = []
    for level in tree[:-1]:
        run = level[at - at % 8:at - at % 8 + 8]
        path.append(("".join(run[:at % 8]), "".join(run[at % 8 + 1:])))
        at //= 8
    return path


@pytest.mark.parametrize("leaves", [1, 2, 7, 8, 9, 64, 65, 513, 700])
def test_nodes_stand_where_the_formula_says(leaves):
    names = [sha(str(i)) for i in range(leaves)]
    tree, height = levels(names), manifest.height_of(leaves)
    log = manifest.append_log(names, height)
    assert len(tree) == height + 1 and len(log) == sum(map(len, tree))
    assert all(log[manifest.position(h, i, leaves, height)] == x for h, level in enumerate(tree) for i, x in enumerate(level))
    assert list(manifest.siblings(log, leaves, height)) == [around(tree, i) for i in range(leaves)]


@pytest.mark.parametrize("height", [1, 4])
def test_manifest_equals_a_plain_one(spark, scratch, height):
    # Blocks of eight leaves need several rounds for a few hundred rows.
    docs = [(i, f"Text {i}", "en" if i % 3 else "de", "web", 5) for i in range(90)]
    docs += [(200, None, None, None, None), (201, "", None, "", 0), (202, "Straße Ä", "fr", "x", 8)]
    spark.createDataFrame(docs, DOCS).write.parquet(f"{scratch}/documents.parquet")
    trees = {lang: levels([leaf(*d) for d in docs if d[2] == lang]) for lang in (None, "de", "en", "fr")}
    forest = levels([t[-1][0] for t in trees.values()])
    got = {r.doc_id: r for r in queries.document_manifest(spark, scratch, height).collect()}
    assert len(got) == len(docs)
    for i, (lang, tree) in enumerate(trees.items()):
        for at, doc in enumerate(d for d in docs if d[2] == lang):
            path = around(tree, at) + around(forest, i)
            changed = altered_copy(doc)
            root = leaf(*changed)
            for left, right in path:
                root = sha(left, root, right)
            r = got[doc[0]]
            assert (r.leaf, r.subroot, r.root) == (leaf(*doc), tree[-1][0], forest[-1][0])
            assert r.proof_sha256 == sha(*[x for step in path for x in step])
            assert r.folded_root == root and r.verified == (changed == doc)


def altered_copy(doc):
    """The document as the query alters it: every third checksum has its text in lower case."""
    low = doc[1] if doc[1] is None else "".join(c.lower() if "A" <= c <= "Z" else c for c in doc[1])
    return (doc[0], low, *doc[2:]) if zlib.crc32(str(doc[0]).encode()) % 3 == 0 else doc


def test_repeated_and_missing_ids_each_have_a_proof(spark):
    rows = [(None, "a" * 64, "x"), (3, "b" * 64, "x"), (3, "b" * 64, "x"), (3, "a" * 64, None), (None, "c" * 64, "x")]
    proven = manifest.prove_rows(spark.createDataFrame(rows, "doc_id long, leaf string, tree string"))
    got = proven.withColumn("again", manifest.folded(F.col("leaf"), F.col("path"))).collect()
    assert len(got) == 5 and len({r.root for r in got}) == 1 and all(r.again == r.root for r in got)
    assert manifest.prove_rows(spark.createDataFrame([], "doc_id long, leaf string, tree string")).count() == 0


def test_columns_named_like_our_own_are_kept(spark):
    names = ["tree", "doc_id", "leaf", "at", "nodes", "digest", "block", "rows", "log", "row", "line", "part", "held", "shift", "name"]
    row = ["t", 1, "a" * 64, *range(12)]
    got = manifest.prove_rows(spark.createDataFrame([row], names)).collect()
    assert [list(r)[:15] for r in got] == [row]
