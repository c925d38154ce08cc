"""Turning points: the day that best splits a pokemon's usage in rated battles into a before and an after.

Teams are counted per day first, so what is left per pokemon is one short row whose length is bounded by
the calendar, however many battles a format has.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def log_likelihood(held: np.ndarray, teams: np.ndarray) -> np.ndarray:
    """k ln(k/n) + (n-k) ln((n-k)/n) of k teams in n that hold a pokemon, 0 ln 0 being 0."""
    def part(k):
        return k * np.log(np.where(k > 0, k, 1) / teams)

    return part(held) + part(teams - held)


def best_split(days: np.ndarray, held: np.ndarray, all_days: np.ndarray, teams: np.ndarray) -> tuple[int, float, float, float]:
    """(day, percentage before, percentage from then on, gain) of the earliest split with the greatest gain.

    `days` and `held` say when how many teams held the pokemon; `all_days` (ascending, two or more) and
    `teams` count all teams.
    """
    by_day = np.zeros(len(all_days))
    by_day[np.searchsorted(all_days, days)] = held
    k, n = by_day.cumsum(), teams.cumsum().astype(float)
    before, after = (k[:-1], n[:-1]), (k[-1] - k[:-1], n[-1] - n[:-1])
    gain = np.round(log_likelihood(*before) + log_likelihood(*after) - log_likelihood(k[-1:], n[-1:]), 6)
    i = int(gain.argmax())
    return int(all_days[i + 1]), 100 * before[0][i] / before[1][i], 100 * after[0][i] / after[1][i], abs(float(gain[i]))


def _best_splits(days: pd.Series, held: pd.Series, all_days: pd.Series, teams: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([best_split(*x) for x in zip(days, held, all_days, teams)], columns=["day", "before_pct", "after_pct", "gain"])


def usage_turning_points(results: DataFrame) -> DataFrame:
    """The clearest change of each pokemon's share of teams, per format with teams on two or more days.

    `results` are replays with their roster. Replays without an upload time are left out.
    """
    day = F.floor(F.col("uploadtime") / 86400).cast("int")
    dated = results.filter("uploadtime > 0").select("format_id", day.alias("day"), "roster")
    sides = F.array_distinct(F.transform("roster", lambda x: x["side"]))
    per_day = dated.groupBy("format_id", "day").agg(F.sum(F.size(sides)).alias("teams")).filter("teams > 0")
    calendar = (per_day.groupBy("format_id").agg(F.array_sort(F.collect_list(F.struct("day", "teams"))).alias("c"))
                .filter(F.size("c") > 1).select("format_id", F.col("c.day").alias("all_days"), F.col("c.teams").alias("teams")))
    held = (dated.select("format_id", "day", F.explode("roster.pokemon").alias("pokemon")).groupBy("format_id", "pokemon", "day").agg(F.count(F.lit(1)).alias("held"))
            .groupBy("format_id", "pokemon").agg(F.collect_list(F.struct("day", "held")).alias("h")))
    best = F.pandas_udf(_best_splits, "day int, before_pct double, after_pct double, gain double")
    split = held.join(calendar, "format_id").select("format_id", "pokemon", best("h.day", "h.held", "all_days", "teams").alias("s"))
    return split.select("format_id", "pokemon", F.date_from_unix_date("s.day").alias("turning_day"), "s.before_pct", "s.after_pct", "s.gain")
