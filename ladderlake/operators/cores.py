"""Groups of pokemon that recur together on teams, with a threshold that depends on the format.

Groups grow by one name at a time in name order, and only groups that are frequent themselves grow on,
since a larger group is never on more teams. What is left of each team behind a group is kept as the
group's own small table of teams; equal remainders are merged with their counts, so the popular teams of a
large format are counted once and its work is spread by group.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import scratch_root


def _merged(rows: DataFrame, *key: str) -> DataFrame:
    return rows.groupBy(*key).agg(F.sum("teams").alias("teams"), F.sum("wins").alias("wins"))


def team_cores(teams: DataFrame, min_teams: int = 3, one_in: int = 1000, least_size: int = 3) -> DataFrame:
    """Every group of at least `least_size` names that enough teams (format_id, names, won) hold.

    Enough are at least `min_teams` and at least one in `one_in` of the format's teams. `names` are the
    distinct pokemon of a team; `wins` counts the group's teams with won = 1.
    """
    spark = teams.sparkSession
    scratch_root(spark)
    counted = teams.groupBy("format_id", F.array_sort("names").alias("rest")).agg(F.count(F.lit(1)).alias("teams"), F.sum("won").alias("wins"))
    left = counted.select("format_id", F.expr("cast(array() AS array<string>)").alias("core"), "rest", "teams", "wins").checkpoint()
    total = left.groupBy("format_id").agg(F.sum("teams").alias("total"))
    total = total.select("format_id", F.greatest(F.lit(min_teams), F.ceil(F.col("total") / one_in)).alias("enough")).checkpoint()
    found, size = [], 0
    while not left.isEmpty():
        size += 1
        grown = left.select("format_id", "core", "rest", "teams", "wins", F.posexplode("rest").alias("at", "name")).select(
            "format_id", F.concat("core", F.array("name")).alias("core"), F.slice("rest", F.col("at") + 2, F.size("rest")).alias("rest"), "teams", "wins")
        frequent = (_merged(grown, "format_id", "core").join(total, "format_id")
                    .filter("teams >= enough").drop("enough").checkpoint())
        if size >= least_size:
            found.append(frequent.select("format_id", F.array_join("core", ",").alias("core"), F.lit(size).cast("long").alias("size"), "teams", "wins"))
        growing = grown.filter(F.size("rest") > 0).join(frequent.select("format_id", "core"), ["format_id", "core"], "left_semi")
        left = _merged(growing, "format_id", "core", "rest").checkpoint()
    out = spark.createDataFrame([], "format_id string, core string, size long, teams long, wins long")
    for part in found:
        out = out.unionByName(part)
    return out


def teams_of(results: DataFrame) -> DataFrame:
    """The teams (format_id, names, won) of replay results: one for each side that has a pokemon."""
    sides = F.explode(F.array(F.lit("p1"), F.lit("p2")))
    split = results.select("format_id", "roster", "winner", sides.alias("side"))
    names = F.array_distinct(F.transform(F.filter("roster", lambda m: m["side"] == F.col("side")), lambda m: m["pokemon"]))
    won = F.coalesce((F.col("side") == F.col("winner")).cast("long"), F.lit(0))
    return split.select("format_id", names.alias("names"), won.alias("won")).filter(F.size("names") > 0)
