"""Statistics over collected rated replays: win rates, matchups, players and sketches.

Inputs are the warehouse's `replays` and `replay_teams` tables (and, where a
report needs the decided side itself, the replay winners). Grouping keys such
as a popular format or a very active player can hold a large share of rows, so
every count is a grouped aggregate with map-side partial aggregation; nothing
collects a group's rows into one place.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def side_rows(replays: DataFrame, teams: DataFrame) -> DataFrame:
    """Stored teams with their replay's format and month, and whether the battle was decided.

    Columns: replay_id, format_id, month, side, pokemon, won, decided. A battle is
    decided when some side has won = 1.
    """
    t = teams.join(replays.select("replay_id", "format_id", "month"), "replay_id")
    decided = t.groupBy("replay_id").agg((F.max("won") == 1).alias("decided"))
    return t.join(decided, "replay_id")


def replay_win_rates(sides: DataFrame) -> DataFrame:
    return (sides.groupBy("format_id", "pokemon")
            .agg(F.count(F.lit(1)).alias("appearances"), F.sum("won").alias("wins"))
            .withColumn("win_rate", F.col("wins") / F.col("appearances")))


def replay_lineups(replays: DataFrame, teams: DataFrame) -> DataFrame:
    """Stored teams gathered per stored replay: (replay_id, format_id, month, team).

    team is an array of (side, pokemon, won), NULL for a replay without team rows.
    A replay's team rows come from its one log, so gathering them per replay_id is
    bounded by that single document.
    """
    team = teams.groupBy("replay_id").agg(F.collect_list(F.struct("side", "pokemon", "won")).alias("team"))
    return replays.select("replay_id", "format_id", "month").join(team, "replay_id", "left")


def _lineup_pairs(lineups: DataFrame, keep, names, by=("format_id",)) -> DataFrame:
    """(*by, names[0], names[1], won) for each ordered pair (a, b) of a team with keep(a, b)."""
    pairs = F.flatten(F.transform("team", lambda a: F.transform(
        F.filter("team", lambda b: keep(a, b)),
        lambda b: F.struct(a["pokemon"].alias(names[0]), b["pokemon"].alias(names[1]),
                           a["won"].alias("won")))))
    return lineups.select(*by, F.inline(pairs))


def matchup_win_rates(lineups: DataFrame, by=("format_id",)) -> DataFrame:
    """Head-to-head pairings across the two sides of decided battles, both directions.

    Pairs are formed inside each replay's row; only their partial counts are shuffled.
    `by` names the grouping columns in front of (pokemon, opponent).
    """
    decided = lineups.filter(F.exists("team", lambda m: m["won"] == 1))
    pairs = _lineup_pairs(decided, lambda a, b: (a["side"] != b["side"]) & (a["pokemon"] != b["pokemon"]),
                          ("pokemon", "opponent"), by)
    return (pairs.groupBy(*by, "pokemon", "opponent")
            .agg(F.count(F.lit(1)).alias("games"), F.sum("won").alias("wins"))
            .withColumn("win_rate", F.col("wins") / F.col("games")))


def counter_replay_agreement(counters: DataFrame, lineups: DataFrame) -> DataFrame:
    """Chaos checks and counters next to replay head-to-head results of the same format and month.

    For each counters row (snapshot, pokemon, counter_pokemon), games counts the decided
    replays of that format and month in which counter_pokemon faced pokemon from the
    other side, and counter_wins how many of those the counter's side won;
    counter_win_rate is NULL without games. Both inputs are aggregated before the join.
    """
    h2h = matchup_win_rates(lineups, by=("format_id", "month")).select(
        "format_id", "month", F.col("pokemon").alias("counter_pokemon"), F.col("opponent").alias("pokemon"),
        "games", F.col("wins").alias("counter_wins"))
    j = counters.join(h2h, ["format_id", "month", "pokemon", "counter_pokemon"], "left")
    games = F.coalesce("games", F.lit(0)).cast("bigint")
    wins = F.coalesce("counter_wins", F.lit(0)).cast("bigint")
    return j.select("month", "format_id", "elo_tier", "pokemon", "counter_pokemon", "score", "ko_pct",
                    "switch_pct", games.alias("games"), wins.alias("counter_wins"),
                    F.when(games > 0, wins / games).alias("counter_win_rate"))


def replay_teammate_pairs(lineups: DataFrame) -> DataFrame:
    """Unordered pairs of distinct pokemon sharing a side, with how often that side won."""
    pairs = _lineup_pairs(lineups, lambda a, b: (a["side"] == b["side"]) & (a["pokemon"] < b["pokemon"]),
                          ("pokemon1", "pokemon2"))
    return (pairs.groupBy("format_id", "pokemon1", "pokemon2")
            .agg(F.count(F.lit(1)).alias("together"), F.sum("won").alias("wins")))


def replay_vs_ladder_usage(lineups: DataFrame, usage: DataFrame, ladder_tier: int = 1500) -> DataFrame:
    """Share of replay sides listing a pokemon next to its published usage share.

    One pass over the lineups: each team entry is a side, and the first entry (or a
    missing team) marks its battle. Battles per (format, month) are summed from the
    per-pokemon counts and joined back; players choose the labels, so a format may hold
    any number of them.
    """
    e = (lineups.filter(F.col("month") != "")
         .select("format_id", "month", F.posexplode_outer("team").alias("pos", "m")))
    marks = F.coalesce(F.col("pos") == 0, F.lit(True))
    per = (e.groupBy("format_id", "month", F.col("m.pokemon").alias("pokemon"))
           .agg(F.count("m").alias("sides"), F.count(F.when(marks, 1)).alias("_marks")))
    battles = per.groupBy("format_id", "month").agg(F.sum("_marks").alias("battles"))
    ladder = usage.filter(F.col("elo_tier") == ladder_tier).select(
        "month", "format_id", "pokemon", F.col("usage_pct").alias("ladder_pct"))
    return (per.filter(F.col("sides") > 0).join(battles, ["format_id", "month"])
            .join(ladder, ["format_id", "month", "pokemon"], "left")
            .select("format_id", "month", "pokemon", "sides", "battles",
                    (F.lit(100.0) * F.col("sides") / (F.lit(2) * F.col("battles"))).alias("replay_pct"),
                    "ladder_pct"))


def with_winners(replays: DataFrame, winners: DataFrame) -> DataFrame:
    """Stored replays with the decided side (replay_winners) as a `winner` column."""
    return replays.join(winners.select("replay_id", "winner"), "replay_id", "left")


def _seats(r: DataFrame, *extra) -> DataFrame:
    """Both seats of each replay as rows (player, won, first), read in one pass.

    `first` marks the player1 row, so replay-level values can be counted once per replay;
    `won` is NULL when the input has no `winner` column.
    """
    def won(side):
        return (F.col("winner") == side) if "winner" in r.columns else F.lit(None).cast("boolean")

    slots = F.array(
        F.struct(F.col("player1").alias("player"), won("p1").alias("won"), F.lit(True).alias("first")),
        F.struct(F.col("player2").alias("player"), won("p2").alias("won"), F.lit(False).alias("first")))
    return r.select(*extra, F.inline(slots))


def _named(col: str = "player"):
    return F.col(col).isNotNull() & (F.col(col) != "")


def _players(r: DataFrame) -> DataFrame:
    """One row per (replay, named player) with whether that player won."""
    return (_seats(r, "replay_id", "format_id", "rating", "uploadtime", "month")
            .filter(_named()).drop("first"))


def player_activity(decided: DataFrame) -> DataFrame:
    """Per player; input: replays with their winner (see `with_winners`)."""
    p = _players(decided)
    per_replay = (p.groupBy("player", "replay_id")
                  .agg(F.max(F.coalesce(F.col("won"), F.lit(False)).cast("int")).alias("won"),
                       F.first("format_id").alias("format_id"), F.max("rating").alias("rating"),
                       F.max("uploadtime").alias("uploadtime")))
    up = F.when(F.col("uploadtime") > 0, F.col("uploadtime"))
    return (per_replay.groupBy("player")
            .agg(F.count(F.lit(1)).alias("battles"), F.sum("won").cast("bigint").alias("wins"),
                 F.min(up).alias("first_upload"), F.max(up).alias("last_upload"),
                 F.max("rating").alias("max_rating"),
                 F.count_distinct("format_id").alias("formats")))


def format_activity(decided: DataFrame) -> DataFrame:
    """Per format and month; input: replays with their winner (see `with_winners`).

    One pass: both seats become rows, a first aggregate per (format, month, player)
    dedupes players and carries the replay-level sums on the player1 rows, and a
    second aggregate per (format, month) adds them up.
    """
    first = F.col("first")
    per_player = (_seats(decided, "format_id", "month", "rating", F.col("winner").alias("_winner"))
                  .groupBy("format_id", "month", "player")
                  .agg(F.count(F.when(first, 1)).alias("battles"),
                       F.sum(F.when(first, F.col("rating"))).alias("rating_sum"),
                       F.count(F.when(first, F.col("rating"))).alias("rated"),
                       F.count(F.when(first, F.col("_winner"))).alias("decided")))
    rated = F.sum("rated")
    return (per_player.groupBy("format_id", "month")
            .agg(F.sum("battles").alias("battles"),
                 F.count(F.when(_named(), 1)).alias("players"),
                 F.when(rated > 0, F.sum("rating_sum") / rated).alias("avg_rating"),
                 F.sum("decided").alias("decided"))
            .select("format_id", "month", "battles", "players", "avg_rating", "decided"))


def replay_rating_quantiles(replays: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, p90 and p99 rating per format from a mergeable quantile sketch."""
    q = F.percentile_approx("rating", [0.5, 0.9, 0.99], accuracy)
    return (replays.filter(F.col("rating").isNotNull()).groupBy("format_id")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("format_id", "n", F.get("q", 0).alias("p50"), F.get("q", 1).alias("p90"),
                    F.get("q", 2).alias("p99")))


def distinct_players_approx(replays: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct non-empty player names per (format, month)."""
    return (_seats(replays, "format_id", "month").groupBy("format_id", "month")
            .agg(F.approx_count_distinct(F.when(_named(), F.col("player")), rsd).alias("players"))
            .select("format_id", "month", F.col("players").cast("bigint").alias("players")))


def frequent_pokemon_approx(sides: DataFrame, support: float = 0.01) -> DataFrame:
    """Pokemon appearing in at least `support` of a format's roster rows.

    Counts are combined map-side per (format, pokemon), so memory is bounded by
    the number of distinct pokemon per task rather than by the number of rows.
    """
    counts = sides.groupBy("format_id", "pokemon").agg(F.count(F.lit(1)).alias("appearances"))
    total = counts.groupBy("format_id").agg(F.sum("appearances").alias("_total"))
    return (counts.join(total, "format_id")
            .filter(F.col("appearances") >= F.lit(support) * F.col("_total"))
            .select("format_id", "pokemon", "appearances"))
