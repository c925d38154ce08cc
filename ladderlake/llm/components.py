"""Connected components of a list of links, as rounds of joins and grouped minima."""

from pyspark.sql import DataFrame, functions as F

from .frames import settled, with_key_check


def component_ids(links: DataFrame) -> DataFrame:
    """(node, component) for every node of `links` (a, b); a component is named by its smallest node.

    Each round points all neighbours of a node at the smallest one, first the larger and then the
    smaller neighbours, which shortens every path by a constant factor; it ends when nothing changes.
    """
    edges, before = settled(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).filter("u != v").distinct()), None
    while True:
        state = edges.agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("u", "v")).alias("x")).first()
        if state == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(edges.select("v", "v").distinct().toDF("node", "component"))
        before = state
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        larger = with_key_check(both.filter("v > u"), "u").join(with_key_check(least, "u"), ["u", "key_check"]).select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        larger = settled(larger)
        least = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = with_key_check(larger, "u").join(with_key_check(least, "u"), ["u", "key_check"])
        edges = settled(smaller.select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(smaller.select("u", F.col("m").alias("v"))).filter("u != v").distinct())
