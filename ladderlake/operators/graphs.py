"""Graph reports on one snapshot: teammate clusters and counter rank.

Both are iterative DataFrame programs: each round is a join of the edge list
with the current node values and a grouped aggregate. Lineage is cut by writing
each round's rows to the shared scratch folder, so the plan stays small and
a lost executor recomputes at most one round.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import new_scratch_dir
from .analytics import snapshot_filter
from ..settings import DEFAULT_SNAPSHOT


def _cut(df: DataFrame) -> DataFrame:
    """`df` written once as Parquet to the shared scratch folder and read back.

    Files tell the planner their own size. A checkpoint keeps its estimate, which the joins of every round
    multiply, until planning a round takes longer than running it.
    """
    path = new_scratch_dir(df.sparkSession, "round")
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label of each node = smallest node name reachable from it (min-label propagation).

    nodes: (node); edges: (src, dst), undirected.
    """
    both = edges.select("src", "dst").unionByName(
        edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()
    both = _cut(both)
    labels = _cut(nodes.select("node", F.col("node").alias("label")))
    while True:
        offers = (both.join(labels.withColumnRenamed("node", "src"), "src")
                  .groupBy("dst").agg(F.min("label").alias("offer")))
        new = (labels.join(offers.withColumnRenamed("dst", "node"), "node", "left")
               .select("node", F.least("label", F.coalesce("offer", "label")).alias("label")))
        new = _cut(new)
        changed = new.join(labels.withColumnRenamed("label", "old"), "node") \
            .filter(F.col("label") != F.col("old")).limit(1).count()
        labels = new
        if changed == 0:
            return labels


def teammate_clusters(teammates: DataFrame, snapshot=DEFAULT_SNAPSHOT,
                      min_weight: float = 2000.0) -> DataFrame:
    """Clusters of pokemon linked by teammate weights of at least min_weight."""
    s = teammates.filter(snapshot_filter(snapshot))
    nodes = (s.select(F.col("pokemon1").alias("node"))
             .unionByName(s.select(F.col("pokemon2").alias("node"))).distinct())
    edges = (s.filter((F.col("pokemon1") != F.col("pokemon2")) & (F.col("usage_pct") >= min_weight))
             .select(F.col("pokemon1").alias("src"), F.col("pokemon2").alias("dst")))
    labels = connected_components(nodes, edges)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return (labels.join(sizes, "label")
            .select(F.col("node").alias("pokemon"), F.col("label").alias("cluster"), "cluster_size"))


def weighted_pagerank(edges: DataFrame, d: float = 0.85, tol: float = 1e-12,
                      max_checks: int = 200, rounds_per_check: int = 10) -> DataFrame:
    """Stationary ranks of a weighted directed graph, uniform teleport and dangling mass.

    edges: (src, dst, w) with w > 0. Returns (node, rank); ranks sum to 1.

    With the teleport and the dangling redistribution both uniform, the ranks are
    x / sum(x) for the solution x of x = (1-d)/N + d * P^T x, where dangling
    nodes pass nothing on. Each round therefore reads the previous vector once
    (one join and one grouped sum), rounds chain without a global sum, and only
    the final normalisation aggregates over all nodes.
    """
    e = edges.groupBy("src", "dst").agg(F.sum("w").alias("w"))
    out_w = e.groupBy("src").agg(F.sum("w").alias("out_weight"))
    e = _cut(e.join(out_w, "src").select("src", "dst", (F.col("w") / F.col("out_weight")).alias("p")))
    nodes = _cut(e.select(F.col("src").alias("node"))
                 .unionByName(e.select(F.col("dst").alias("node"))).distinct())
    n = nodes.count()
    base = (1 - d) / n
    x = _cut(nodes.select("node", F.lit(1.0 / n).alias("x")))
    for _ in range(max_checks):
        prev = x
        for _ in range(rounds_per_check):
            inflow = (e.join(x.withColumnRenamed("node", "src"), "src")
                      .groupBy("dst").agg(F.sum(F.col("x") * F.col("p")).alias("inflow")))
            x = (nodes.join(inflow.withColumnRenamed("dst", "node"), "node", "left")
                 .select("node", (F.lit(base) + F.lit(d) * F.coalesce("inflow", F.lit(0.0))).alias("x")))
        x = _cut(x)
        diff = (x.join(prev.withColumnRenamed("x", "x0"), "node")
                .agg(F.max(F.abs(F.col("x") - F.col("x0"))).alias("m")).first()["m"])
        if diff is None or diff < tol:
            break
    else:
        raise RuntimeError(f"ranks still change by {diff} after {max_checks * rounds_per_check} rounds; raise max_checks or lower d")
    total = x.agg(F.sum("x").alias("t"))
    return (x.withColumn("_one", F.lit(1))
            .join(F.broadcast(total.withColumn("_one", F.lit(1))), "_one")
            .select("node", (F.col("x") / F.col("t")).alias("r")))


def counter_rank(counters: DataFrame, snapshot=DEFAULT_SNAPSHOT, d: float = 0.85) -> DataFrame:
    """PageRank on the counter graph: pokemon -> counter, weighted by encounter score."""
    s = counters.filter(snapshot_filter(snapshot) & (F.col("score") > 0)
                        & (F.col("counter_pokemon") != F.col("pokemon")))
    edges = s.select(F.col("pokemon").alias("src"), F.col("counter_pokemon").alias("dst"),
                     F.col("score").alias("w"))
    if edges.isEmpty():
        return counters.sparkSession.createDataFrame([], "pokemon string, rank double")
    return weighted_pagerank(edges, d).select(F.col("node").alias("pokemon"), F.col("r").alias("rank"))
