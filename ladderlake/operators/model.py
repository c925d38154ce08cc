"""Win prediction from the two rosters and the rating, with Spark ML.

Each decided replay becomes one feature vector: every pokemon hashes into one of
`buckets` slots, +1 when it is on side p1 and -1 on side p2, plus the scaled
rating. A logistic regression is trained on a deterministic 80% of replays
(by hash of replay_id) and scored on the other 20%, so the held-out accuracy
can be compared with always guessing the more common winner.
"""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def roster_features(results: DataFrame, buckets: int = 256) -> DataFrame:
    """(replay_id, format_id, label, features) for replays with a winner."""
    decided = results.filter(F.col("winner").isin("p1", "p2"))
    members = decided.select("replay_id", F.explode("roster").alias("m"))
    signed = members.select("replay_id",
                            F.pmod(F.xxhash64(F.col("m.pokemon")), F.lit(buckets)).cast("int").alias("slot"),
                            F.when(F.col("m.side") == "p1", 1.0).otherwise(-1.0).alias("v"))
    slots = (signed.groupBy("replay_id", "slot").agg(F.sum("v").alias("v"))
             .groupBy("replay_id").agg(F.map_from_entries(F.collect_list(F.struct("slot", "v"))).alias("m")))
    dense = F.transform(F.sequence(F.lit(0), F.lit(buckets - 1)),
                        lambda i: F.coalesce(F.element_at(F.col("m"), i), F.lit(0.0)))
    rating = (F.coalesce(F.col("rating"), F.lit(1500)).cast("double") - 1500.0) / 500.0
    return (decided.select("replay_id", "format_id", "rating",
                           F.when(F.col("winner") == "p1", 1.0).otherwise(0.0).alias("label"))
            .join(slots, "replay_id")
            .select("replay_id", "format_id", "label",
                    array_to_vector(F.concat(dense, F.array(rating))).alias("features")))


def held_out(df: DataFrame, share: int = 5) -> F.Column:
    return F.pmod(F.xxhash64("replay_id"), F.lit(share)) == 0


def replay_win_model(results: DataFrame, buckets: int = 256, reg: float = 0.05) -> DataFrame:
    """Held-out predictions: replay_id, format_id, actual and predicted winner, P(p1 wins)."""
    data = roster_features(results, buckets)
    test_mask = held_out(data)
    train = data.filter(~test_mask)
    test = data.filter(test_mask)
    model = LogisticRegression(maxIter=50, regParam=reg, elasticNetParam=0.0).fit(train)
    scored = model.transform(test)
    return scored.select(
        "replay_id", "format_id",
        F.when(F.col("label") == 1.0, "p1").otherwise("p2").alias("winner"),
        F.when(F.col("prediction") == 1.0, "p1").otherwise("p2").alias("predicted"),
        F.get(vector_to_array("probability"), 1).alias("p1_win_probability"))
