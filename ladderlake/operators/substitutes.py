"""Substitutes: pokemon of one snapshot whose move choices are most alike, by the cosine of their move weights.

A snapshot is what one report file holds, so its moves fit in a task. They are multiplied there as a matrix,
block by block, instead of being joined into one row for every pair and shared move.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SNAPSHOT = ["month", "format_id", "elo_tier"]
# Pokemon compared with all others at a time.
BLOCK = 256


def most_alike(weights: np.ndarray, k: int):
    """(row, other row, similarity, place) of the k rows with the greatest cosine above 0, for each row.

    Similarities are rounded to nine decimals; ties go to the earlier row.
    """
    # Scaled twice, so that squares of very large or small weights stay in range.
    unit = weights / weights.max(axis=1, keepdims=True)
    unit /= np.sqrt((unit * unit).sum(axis=1, keepdims=True))
    for start in range(0, len(unit), BLOCK):
        alike = np.round(unit[start:start + BLOCK] @ unit.T, 9)
        alike[np.arange(len(alike)), np.arange(start, start + len(alike))] = 0
        best = np.argsort(-alike, axis=1, kind="stable")[:, :k]
        for i, others in enumerate(best):
            for place, j in enumerate(others, 1):
                if alike[i, j] > 0:
                    yield start + i, j, alike[i, j], place


def pokemon_substitutes(moves: DataFrame, k: int = 5) -> DataFrame:
    """The k pokemon most like each pokemon of every snapshot, from the moves table."""
    def compare(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        pokemon, names = pd.factorize(rows["pokemon"], sort=True)
        move, moves_ = pd.factorize(rows["move"])
        weights = np.zeros((len(names), len(moves_)))
        weights[pokemon, move] = rows["usage_pct"]
        found = [(*key, names[i], names[j], alike, place) for i, j, alike, place in most_alike(weights, k)]
        return pd.DataFrame(found, columns=[*SNAPSHOT, "pokemon", "substitute", "similarity", "place"])

    used = moves.filter("usage_pct > 0").select(*SNAPSHOT, "pokemon", "move", "usage_pct")
    return used.groupBy(*SNAPSHOT).applyInPandas(
        compare, "month string, format_id string, elo_tier long, pokemon string, substitute string, similarity double, place int")
