"""Player strength: who beat whom in rated battles, weighed by how strong the opponent is.

A player of strength s beats one of strength t with probability s / (s + t). One win and one loss against
an imaginary player of strength 1 keep every strength finite. Strengths are raised or lowered until each
player's expected wins equal the real ones. Every pass joins the pairs that met with the present strengths
and sums what each player expects; the passes before it tell how far to go (Anderson's mixing).
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .graphs import _cut

PLAYER = ["format_id", "player"]


def games_of_pairs(results: DataFrame) -> DataFrame:
    """(format_id, a, b, n, a_wins): decided games between two different named players, a before b."""
    decided = results.filter("winner IN ('p1', 'p2') AND player1 != '' AND player2 != '' AND player1 != player2")
    won = F.when(F.col("winner") == "p1", F.col("player1")).otherwise(F.col("player2"))
    a, b = F.least("player1", "player2"), F.greatest("player1", "player2")
    return (decided.select("format_id", a.alias("a"), b.alias("b"), (won == a).alias("a_won"))
            .groupBy("format_id", "a", "b").agg(F.count(F.lit(1)).alias("n"), F.count_if("a_won").alias("a_wins")))


def mixing_weights(products: np.ndarray) -> np.ndarray:
    """Weights of sum 1 that make the mix of steps smallest, from the steps' inner products."""
    size = len(products)
    if size == 1:
        return np.ones(1)
    # Changes against the newest step.
    changes = np.c_[-np.ones(size - 1), np.eye(size - 1)]
    rest = np.linalg.lstsq(changes @ products @ changes.T, -changes @ products[0], rcond=1e-12)[0]
    return np.r_[1 - rest.sum(), rest]


def player_strength(results: DataFrame, tolerance: float = 2e-4, memory: int = 6) -> DataFrame:
    """Games, wins and strength of each player per format; strengths are right within `tolerance` of their size."""
    pairs = _cut(games_of_pairs(results))
    seats = F.array(F.struct(F.col("a").alias("player"), F.col("n"), F.col("a_wins").alias("won")),
                    F.struct(F.col("b").alias("player"), F.col("n"), (F.col("n") - F.col("a_wins")).alias("won")))
    players = pairs.select("format_id", F.inline(seats)).groupBy(*PLAYER).agg(F.sum("n").alias("games"), F.sum("won").alias("wins"))
    none = F.array().cast("array<double>")
    state = players.select("*", F.log((F.col("wins") + 1) / (F.col("games") - F.col("wins") + 1)).alias("level"), none.alias("levels"), none.alias("steps"))
    held, last = 0, float("inf")
    while True:
        strength = state.select("format_id", "player", F.exp("level").alias("s"))
        a, b = (strength.select("format_id", F.col("player").alias(x), F.col("s").alias(f"s_{x}")) for x in "ab")
        met = (pairs.join(a, ["format_id", "a"]).join(b, ["format_id", "b"])
               .select("format_id", F.explode(F.array("a", "b")).alias("player"), (F.col("n") / (F.col("s_a") + F.col("s_b"))).alias("share"),
                       (F.col("s_a") * F.col("s_b") / (F.col("s_a") + F.col("s_b"))).alias("pull"))
               .groupBy(*PLAYER).agg(F.sum("share").alias("share"), F.sum(F.col("share") * F.col("pull")).alias("spread")))
        s = F.exp("level")
        # Wins beyond the expected ones, and how fast these grow with the level.
        beyond = F.col("wins") + 1 - s * (F.col("share") + 2 / (s + 1))
        growth = F.col("spread") + 2 * s / (s + 1) / (s + 1)
        moved = state.join(met, PLAYER).withColumn("beyond", beyond).withColumn("step", F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.col("beyond") / growth)))
        state = _cut(moved.select(
            *PLAYER, "games", "wins", "level",
            # The imaginary games alone bound how far a wrong expectation can shift any strength.
            (F.abs("beyond") * (s + 1) * (s + 1) / (2 * s)).alias("error"),
            F.slice(F.concat(F.array("level"), "levels"), 1, memory).alias("levels"),
            F.slice(F.concat(F.array("step"), "steps"), 1, memory).alias("steps")))
        held = min(held + 1, memory)
        product = lambda i, j: F.sum(F.get("steps", i) * F.get("steps", j))
        error, *sums = state.agg(F.max("error"), *[product(i, j) for i in range(held) for j in range(held)]).first()
        if error is None or error <= tolerance:
            return state.select(*PLAYER, "games", "wins", F.exp("level").alias("strength"))
        products = np.array(sums).reshape(held, held)
        if products[0, 0] > 4 * last:
            # The mix went astray: go on from here with a plain step.
            products, held = products[:1, :1], 1
        last = products[0, 0]
        mix = [float(w) * (F.get("levels", i) + F.get("steps", i)) for i, w in enumerate(mixing_weights(products))]
        state = state.withColumn("level", sum(mix[1:], mix[0])).drop("error")
