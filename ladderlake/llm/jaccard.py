"""Grouped prefix join: links documents whose word shingles overlap, and names their components.

A document's set holds its distinct runs of four words. Sets are ordered rarest shingle first, by
counts over the whole corpus kept in a table of fixed size; two sets that are similar enough share a
shingle within a short prefix of that order. Documents with one prefix and size form a group, and
only groups are joined. A pair of groups is kept if sizes and positions of the shared shingle allow
the similarity; then members are expanded and their whole sets compared.

Two rounds keep large groups of near copies from pairing everyone with everyone. First each group is
compared only with the smallest group that holds the same shingle. Then the groups that did not link
to one and the same group are compared with each other, so that no link between components is lost.

Documents without words (null and empty texts too) have an empty set and are linked with nothing;
with fewer than four words the whole sequence is one shingle. Repeated rows are alike. Rows with a
null id are components of their own.
"""

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from .components import component_ids
from .frames import is_set, settled, shared_bits, with_key_check

# Buckets of the table that holds how often shingles occur; collisions only cost time. A shingle is told
# from rare ones if it stands in more than one in `COUNTERS / shingles of a document` documents.
COUNTERS = 1 << 21
# Tasks exchange their counts in parts of so many buckets.
PART = 1 << 15
# Counts beyond this are alike.
MOST = (1 << 20) - 1
# Bits of the table that tells which shingles stand in prefixes of several groups.
PREFIX_BITS = 1 << 27


class WordNumbers(dict):
    """A 64-bit hash of each word, remembered for its next occurrence."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= 500_000:
            self.clear()
        self[word] = h = xxhash.xxh3_64_intdigest(word)
        return h


def shingle_set(text: str | None, size: int, known: WordNumbers) -> np.ndarray:
    """Sorted distinct hashes of each `size` neighbouring words; bytes lower-case A-Z only."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return np.zeros(0, dtype=np.uint64)
    numbers = np.fromiter(map(known.__getitem__, words), dtype=np.uint64, count=len(words))
    size = min(size, len(words))
    out = np.full(len(words) - size + 1, len(words) if len(words) < 4 else 0, dtype=np.uint64)
    for k in range(size):
        out = (out ^ numbers[k:k + len(out)]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(32)
    return np.unique(out)


def shingle_counts(docs: DataFrame, size: int) -> np.ndarray:
    """How many documents hold the shingles of each bucket; the table of fixed size reaches the driver."""
    def count(batches):
        known, counts = WordNumbers(), np.zeros(COUNTERS, dtype=np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                held = np.concatenate([shingle_set(x, size, known) for x in batch.column(0).slice(at, 1024).to_pylist()])
                counts += np.bincount((held & np.uint64(COUNTERS - 1)).astype(np.int64), minlength=COUNTERS)
        yield parts({i: x for i, x in enumerate(counts.reshape(-1, PART)) if x.any()})

    def parts(held):
        return pa.RecordBatch.from_arrays([pa.array(list(held), pa.int64()), pa.array([np.minimum(x, MOST).astype("<u4").tobytes() for x in held.values()], pa.binary())], names=["part", "counts"])

    def add(batches):
        held = {}
        for batch in batches:
            for part, counts in zip(*(c.to_pylist() for c in batch.columns)):
                held[part] = held.get(part, 0) + np.frombuffer(counts, dtype="<u4").astype(np.int64)
        yield parts(held)

    schema = "part long, counts binary"
    table = np.zeros((COUNTERS // PART, PART), dtype=np.uint32)
    for part, counts in docs.select("text").mapInArrow(count, schema).repartition("part").mapInArrow(add, schema).collect():
        table[part] = np.frombuffer(counts, dtype="<u4")
    return table.ravel()


def similar_documents(docs: DataFrame, percent: int = 85, size: int = 4) -> DataFrame:
    """(doc_id, n_shingles, component_id) for each row of `docs` (doc_id, text).

    Documents link when 100 * intersection >= percent * union; a component is named by its smallest id.
    """
    context = docs.sparkSession.sparkContext
    counts = context.broadcast(shingle_counts(docs, size))

    def prefixes(batches):
        known, often = WordNumbers(), counts.value
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                rows = []
                for doc_id, text in zip(*(c.to_pylist() for c in batch.slice(at, 512).columns)):
                    held = shingle_set(text, size, known)
                    n = len(held)
                    # Rarest first: the count stands above the upper bits of the hash.
                    order = np.argsort(often[(held & np.uint64(COUNTERS - 1)).astype(np.int64)].astype(np.uint64) << np.uint64(44) | held >> np.uint64(20))
                    first = held[order[:n - -(-percent * n // 100) + 1]]
                    same = xxhash.xxh3_128_digest(held.tobytes())
                    rows.append((doc_id, n, same, xxhash.xxh3_128_digest(first.tobytes()), first.view(np.int64)))
                kinds = [pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.list_(pa.int64())]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=["doc_id", "n", "same", "start", "prefix"])

    rows = docs.select(F.col("doc_id").cast("long"), "text")
    found = settled(rows.mapInArrow(prefixes, "doc_id long, n long, same binary, start binary, prefix array<long>"))
    filled = found.filter("n > 0 AND doc_id IS NOT NULL")

    # One set for all documents whose shingles are equal, one group for all sets with equal prefix and size.
    sets = settled(filled.groupBy("same", "n", "start").agg(F.min("doc_id").alias("set_id")))
    groups = sets.groupBy("start", "n").agg(F.min("set_id").alias("group"), F.count(F.lit(1)).alias("n_sets"))
    members = settled(sets.join(groups, ["start", "n"]).select("group", "set_id", "n", "n_sets"))

    # Each group is stood for by its smallest set. Most shingles of its prefix stand in no other group's;
    # those that do are found by an exact count, so that a table of fixed size tells nearly only them.
    leading = groups.select(F.col("group").alias("doc_id"), "group", "start", "n", "n_sets")
    leading = settled(filled.select("doc_id", "start", "n", "prefix").join(leading, ["doc_id", "start", "n"]).select("group", "n", "n_sets", "prefix"))
    twice = leading.select(F.explode("prefix").alias("shingle")).groupBy("shingle").agg(F.count(F.lit(1)).alias("held")).filter("held > 1")
    repeated = shared_bits(twice, "shingle", PREFIX_BITS)

    def joinable(batches):
        table = repeated()
        for batch in batches:
            prefix = batch.column("prefix")
            shingles, ends = prefix.flatten().to_numpy(), prefix.offsets.to_numpy()
            row = np.repeat(np.arange(batch.num_rows), np.diff(ends))
            at = np.arange(len(shingles)) - (ends[:-1] - ends[0])[row]
            kept = is_set(table, shingles.view(np.uint64))
            told = [pa.array(batch.column(c).to_numpy()[row[kept]]) for c in ("group", "n", "n_sets")]
            yield pa.RecordBatch.from_arrays([*told, pa.array(at[kept].astype(np.int32)), pa.array(shingles[kept])], names=["group", "n", "n_sets", "at", "shingle"])

    postings = settled(leading.mapInArrow(joinable, "group long, n long, n_sets long, at int, shingle long").distinct())
    shared = postings.groupBy("shingle").agg(F.count(F.lit(1)).alias("held"), F.min(F.struct("group", "n", "at")).alias("least")).filter("held > 1").drop("held")
    postings = settled(with_key_check(postings, "shingle").join(with_key_check(shared, "shingle"), ["shingle", "key_check"]).drop("key_check"))

    def possible(a: str, b: str, at_a: str, at_b: str) -> str:
        """Whether sets of sizes a and b that first meet at these positions can be similar enough."""
        return f"least({a} - {at_a}, {b} - {at_b}) * (100 + {percent}) >= {percent} * ({a} + {b})"

    def linked(pairs: DataFrame) -> DataFrame:
        """The pairs of sets (a, b) that are similar, of the pairs of groups (group_a, group_b)."""
        side = lambda x: members.select(F.col("group").alias(f"group_{x}"), F.col("set_id").alias(x))
        expanded = settled(pairs.join(side("a"), "group_a").join(side("b"), "group_b").filter("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
        asked = expanded.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
        whole = settled(rows.join(asked, "doc_id", "left_semi").mapInArrow(whole_sets, "doc_id long, shingles array<long>").dropDuplicates(["doc_id"]))
        left, right = whole.toDF("a", "in_a"), whole.toDF("b", "in_b")
        both = expanded.join(left, "a").join(right, "b").withColumn("common", F.size(F.array_intersect("in_a", "in_b")))
        return settled(both.filter(100 * F.col("common") >= percent * (F.size("in_a") + F.size("in_b") - F.col("common"))).select("a", "b"))

    def whole_sets(batches):
        known = WordNumbers()
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                held = [shingle_set(x, size, known).view(np.int64) for x in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(held, pa.list_(pa.int64()))], names=["doc_id", "shingles"])

    itself = members.filter("group = set_id AND n_sets > 1").select(F.col("group").alias("group_a"), F.col("group").alias("group_b"))
    nearest = postings.filter(F.expr(f"group != least.group AND {possible('n', 'least.n', 'at', 'least.at')}")).select(F.col("least.group").alias("group_a"), F.col("group").alias("group_b")).distinct()
    first = linked(nearest.unionByName(itself))

    # Groups of one set that link to the same set need no comparison with each other.
    told = first.groupBy(F.col("b").alias("group")).agg(F.min("a").alias("leader"))
    marked = postings.drop("least").join(told, "group", "left").withColumn("leader", F.when(F.col("n_sets") == 1, F.coalesce("leader", "group")).otherwise(-F.col("group") - 1))
    several = marked.groupBy("shingle").agg(F.min("leader").alias("x"), F.max("leader").alias("y")).filter("x != y").select("shingle")
    marked = settled(with_key_check(marked, "shingle").join(with_key_check(several, "shingle"), ["shingle", "key_check"], "left_semi"))
    a, b = marked.alias("p"), marked.alias("q")
    met = a.join(b, F.expr(f"p.shingle = q.shingle AND p.group < q.group AND p.leader != q.leader AND {possible('p.n', 'q.n', 'p.at', 'q.at')}"))
    pairs = met.select(F.col("p.group").alias("group_a"), F.col("q.group").alias("group_b")).distinct()
    links = first.unionByName(linked(pairs.join(nearest, ["group_a", "group_b"], "left_anti")))

    of_set = sets.select("same", "n", "set_id").join(component_ids(links).withColumnRenamed("node", "set_id"), "set_id", "left").select("same", "n", F.coalesce("component", "set_id").alias("component_id"))
    named = with_key_check(found.drop("start", "prefix"), "same").join(with_key_check(of_set, "same"), ["same", "n", "key_check"], "left")
    return named.select("doc_id", F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))
