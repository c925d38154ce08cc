"""Reports over the warehouse tables: top-k lists, profiles, trends and dashboard datasets.

Ties are broken by name ascending (code-point order, which is Spark's binary
string order), so every report is deterministic.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..settings import DEFAULT_SNAPSHOT

K = ["month", "format_id", "elo_tier"]


def snapshot_filter(snapshot=DEFAULT_SNAPSHOT):
    month, fmt, tier = snapshot
    return (F.col("month") == month) & (F.col("format_id") == fmt) & (F.col("elo_tier") == tier)


def _numbered(df: DataFrame, order, n=None) -> DataFrame:
    """Rows in `order`, the first n (all when None), numbered from 1 as `position`."""
    if n is not None:
        df = df.orderBy(*order).limit(n)
    return df.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_usage(usage: DataFrame, snapshot=DEFAULT_SNAPSHOT, n: int = 10) -> DataFrame:
    """The n most used pokemon of one snapshot."""
    s = usage.filter(snapshot_filter(snapshot))
    order = [F.col("usage_pct").desc(), F.col("pokemon").asc()]
    return _numbered(s, order, n).select("position", "pokemon", "usage_pct", "raw_count")


def lead_pokemon(usage: DataFrame, snapshot=DEFAULT_SNAPSHOT) -> DataFrame:
    """One-row DataFrame: the pokemon with the smallest rank of the snapshot (ties by name)."""
    return (usage.filter(snapshot_filter(snapshot)).orderBy("rank", "pokemon").limit(1)
            .select(F.col("pokemon").alias("_focus")))


def _focus(df, col, usage, snapshot, pokemon):
    if pokemon is not None:
        return df.filter(F.col(col) == pokemon)
    return df.join(lead_pokemon(usage, snapshot), F.col(col) == F.col("_focus"), "left_semi")


def top_teammates(teammates: DataFrame, usage: DataFrame, snapshot=DEFAULT_SNAPSHOT,
                  pokemon: str = None, n: int = 10) -> DataFrame:
    """Heaviest pairs where the pokemon is stored first (pokemon1), as the classic query asks."""
    s = _focus(teammates.filter(snapshot_filter(snapshot)), "pokemon1", usage, snapshot, pokemon)
    order = [F.col("usage_pct").desc(), F.col("pokemon2").asc()]
    return _numbered(s, order, n).select("position", "pokemon2", "usage_pct")


def metagame_breakdown(metagame: DataFrame, snapshot=DEFAULT_SNAPSHOT) -> DataFrame:
    s = metagame.filter(snapshot_filter(snapshot))
    order = [F.col("usage_pct").desc(), F.col("playstyle").asc()]
    return _numbered(s, order).select("position", "playstyle", "usage_pct")


def top_items(items: DataFrame, usage: DataFrame, snapshot=DEFAULT_SNAPSHOT, pokemon: str = None,
              n: int = 10) -> DataFrame:
    s = _focus(items.filter(snapshot_filter(snapshot)), "pokemon", usage, snapshot, pokemon)
    order = [F.col("usage_pct").desc(), F.col("item").asc()]
    return _numbered(s, order, n).select("position", "item", "usage_pct")


def top_usage_by_snapshot(usage: DataFrame, n: int = 10) -> DataFrame:
    """Top n pokemon of every snapshot at once."""
    w = Window.partitionBy(*K).orderBy(F.col("usage_pct").desc(), F.col("pokemon").asc())
    return (usage.withColumn("position", F.row_number().over(w).cast("int"))
            .filter(F.col("position") <= n)
            .select(*K, "position", "pokemon", "usage_pct", "raw_count"))


def _favourite(df: DataFrame, key: str, alias: str) -> DataFrame:
    """Per (K, pokemon): the key with the greatest usage_pct, ties by key ascending."""
    return (df.groupBy(*K, "pokemon")
            .agg(F.min_by(key, F.struct((-F.col("usage_pct")).alias("w"), F.col(key).alias("k")))
                 .alias(alias)))


def pokemon_profile(details, usage, abilities, items, moves, tera, counters) -> DataFrame:
    """One row per pokemon and snapshot: usage rank and favourite ability, item, move, tera type."""
    key = K + ["pokemon"]
    n_counters = counters.groupBy(*key).agg(F.count(F.lit(1)).alias("counters"))
    out = (details.select(*key)
           .join(usage.select(*key, F.col("rank").alias("usage_rank"), "usage_pct"), key, "left")
           .join(_favourite(abilities, "ability", "top_ability"), key, "left")
           .join(_favourite(items, "item", "top_item"), key, "left")
           .join(_favourite(moves, "move", "top_move"), key, "left")
           .join(_favourite(tera, "tera_type", "top_tera_type"), key, "left")
           .join(n_counters, key, "left"))
    return out.select(*key, "usage_rank", "usage_pct", "top_ability", "top_item", "top_move",
                      "top_tera_type", F.coalesce("counters", F.lit(0)).cast("bigint").alias("counters"))


def usage_trend(usage: DataFrame) -> DataFrame:
    """Each usage row with the previous observed month of the same (format, tier, pokemon)."""
    w = Window.partitionBy("format_id", "elo_tier", "pokemon").orderBy("month")
    t = (usage.withColumn("prev_month", F.lag("month").over(w))
         .withColumn("prev_usage_pct", F.lag("usage_pct").over(w))
         .withColumn("prev_rank", F.lag("rank").over(w)))
    return t.select(*K, "pokemon", "usage_pct", "rank", "prev_month", "prev_usage_pct", "prev_rank",
                    (F.col("usage_pct") - F.col("prev_usage_pct")).alias("usage_change"),
                    (F.col("prev_rank") - F.col("rank")).alias("rank_change"))


def metagame_evolution(metagame: DataFrame) -> DataFrame:
    """Month x playstyle shares per (format, tier); a style absent in a month shows 0."""
    fk = ["format_id", "elo_tier"]
    months = metagame.select(*fk, "month").distinct()
    styles = metagame.select(*fk, "playstyle").distinct()
    grid = months.join(styles, fk)
    return (grid.join(metagame, fk + ["month", "playstyle"], "left")
            .select("month", *fk, "playstyle",
                    F.coalesce("usage_pct", F.lit(0.0)).alias("usage_pct")))


def teammate_network(teammates: DataFrame) -> DataFrame:
    """Directed edges (both directions of every non-self pair) with degree, weight and rank."""
    pairs = teammates.filter(F.col("pokemon1") != F.col("pokemon2"))
    edges = (pairs.select(*K, F.col("pokemon1").alias("pokemon"), F.col("pokemon2").alias("partner"),
                          F.col("usage_pct").alias("weight"))
             .unionByName(pairs.select(*K, F.col("pokemon2").alias("pokemon"),
                                       F.col("pokemon1").alias("partner"),
                                       F.col("usage_pct").alias("weight"))))
    node = Window.partitionBy(*K, "pokemon")
    ranked = node.orderBy(F.col("weight").desc(), F.col("partner").asc())
    return edges.select(*K, "pokemon", "partner", "weight",
                        F.count(F.lit(1)).over(node).alias("degree"),
                        F.sum("weight").over(node).alias("total_weight"),
                        F.row_number().over(ranked).cast("int").alias("partner_rank"))


def choice_distribution(section: DataFrame, key: str) -> DataFrame:
    """Each choice as a share of its pokemon's total weight in the section and snapshot."""
    total = F.sum("usage_pct").over(Window.partitionBy(*K, "pokemon"))
    return section.select(*K, "pokemon", F.col(key).alias("choice"), F.col("usage_pct").alias("weight"),
                          F.when(total != 0, F.col("usage_pct") / total).alias("share"))


def build_changes(choices: DataFrame) -> DataFrame:
    """How far each pokemon's choices shifted since the latest earlier month that has any.

    Input: K, pokemon, section, choice, usage_pct. Shares are taken as in `choice_distribution`; a choice
    absent from one of the two months has share 0 there. `shift` is half the sum of the changes without
    their signs; top_gain and top_loss name the choices that changed most (ties: smallest name).
    """
    series = ["format_id", "elo_tier", "pokemon", "section"]
    total = F.sum("usage_pct").over(Window.partitionBy("month", *series))
    shares = choices.withColumn("share", F.when(total != 0, F.col("usage_pct") / total)).filter("share IS NOT NULL")
    monthly = shares.groupBy("month", *series).agg(F.map_from_entries(F.collect_list(F.struct("choice", "share"))).alias("now"))
    before = Window.partitionBy(*series).orderBy("month")
    pairs = (monthly.withColumn("prev_month", F.lag("month").over(before)).withColumn("then", F.lag("now").over(before))
             .filter("prev_month IS NOT NULL"))
    share = lambda month, name: F.coalesce(F.try_element_at(F.col(month), name), F.lit(0.0))
    changes = F.transform(F.array_union(F.map_keys("now"), F.map_keys("then")),
                          lambda name: F.struct(F.round(share("now", name) - share("then", name), 9).alias("change"), name.alias("choice")))
    gains = F.transform(F.filter("changes", lambda x: x["change"] > 0), lambda x: F.struct((-x["change"]).alias("change"), x["choice"].alias("choice")))
    losses = F.filter("changes", lambda x: x["change"] < 0)
    return pairs.withColumn("changes", changes).select(
        *K, "pokemon", "section", "prev_month", (F.aggregate("changes", F.lit(0.0), lambda sum_, x: sum_ + F.abs(x["change"])) / 2).alias("shift"),
        F.array_min(gains)["choice"].alias("top_gain"), F.array_min(losses)["choice"].alias("top_loss"))


def counter_heatmap(counters: DataFrame, snapshot=DEFAULT_SNAPSHOT, measure: str = "ko_pct",
                    chosen=None, n: int = 10) -> DataFrame:
    """Pokemon x chosen-counter cells of one measure (NULL where the pair has no row)."""
    s = counters.filter(snapshot_filter(snapshot))
    if chosen is None:
        top = (s.groupBy("counter_pokemon").agg(F.count(F.lit(1)).alias("c"))
               .orderBy(F.col("c").desc(), F.col("counter_pokemon").asc()).limit(n)
               .select("counter_pokemon"))
    else:
        top = s.sparkSession.createDataFrame([(c,) for c in chosen], "counter_pokemon string")
    # The grid is every pokemon of the snapshot times at most n counters.
    grid = (s.select("pokemon").distinct().withColumn("_g", F.lit(1))
            .join(F.broadcast(top.withColumn("_g", F.lit(1))), "_g").drop("_g"))
    return (grid.join(s.select("pokemon", "counter_pokemon", F.col(measure).alias("value")),
                      ["pokemon", "counter_pokemon"], "left")
            .select("pokemon", "counter_pokemon", "value"))


def elo_comparison(usage: DataFrame, low: int = 0, high: int = 1825) -> DataFrame:
    """Usage and rank of each pokemon at two tiers, month by month and per format."""
    key = ["month", "format_id", "pokemon"]
    lo = usage.filter(F.col("elo_tier") == low).select(*key, F.col("usage_pct").alias("low_usage_pct"),
                                                       F.col("rank").alias("low_rank"))
    hi = usage.filter(F.col("elo_tier") == high).select(*key, F.col("usage_pct").alias("high_usage_pct"),
                                                        F.col("rank").alias("high_rank"))
    j = lo.join(hi, key, "full")
    return j.select(*key, "low_usage_pct", "low_rank", "high_usage_pct", "high_rank",
                    (F.col("high_usage_pct") - F.col("low_usage_pct")).alias("usage_shift"),
                    (F.col("low_rank") - F.col("high_rank")).alias("rank_shift"))


def lead_vs_usage(usage: DataFrame, leads: DataFrame) -> DataFrame:
    key = K + ["pokemon"]
    j = usage.select(*key, "usage_pct", F.col("rank").alias("usage_rank")).join(
        leads.select(*key, F.col("usage_pct").alias("lead_pct"), F.col("rank").alias("lead_rank")), key)
    return j.select(*key, "usage_pct", "usage_rank", "lead_pct", "lead_rank",
                    F.when(F.col("usage_pct") != 0, F.col("lead_pct") / F.col("usage_pct"))
                    .alias("lead_ratio"))


def pokemon_profile_from_entries(favourites: DataFrame, usage: DataFrame) -> DataFrame:
    """pokemon_profile from per-entry favourites (chaos.entry_favourites) in one pass."""
    key = K + ["pokemon"]
    return (favourites.join(usage.select(*key, F.col("rank").alias("usage_rank"), "usage_pct"), key, "left")
            .select(*key, "usage_rank", "usage_pct", "top_ability", "top_item", "top_move",
                    "top_tera_type", "counters"))


def spread_natures(spreads: DataFrame) -> DataFrame:
    """Each nature's share of a pokemon's spread weight per snapshot (NULL nature: unparsed keys).

    share is NULL when the pokemon's total spread weight is 0.
    """
    key = K + ["pokemon"]
    by_nature = spreads.groupBy(*key, "nature").agg(F.sum("usage_pct").alias("weight"),
                                                    F.count(F.lit(1)).alias("spreads"))
    total = F.sum("weight").over(Window.partitionBy(*key))
    return by_nature.select(*key, "nature", "spreads", "weight",
                            F.when(total != 0, F.col("weight") / total).alias("share"))
