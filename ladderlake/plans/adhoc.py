"""Ad-hoc Spark SQL over the warehouse tables registered as temporary views."""

from pyspark.sql import DataFrame, SparkSession

# A sample analyst question: usage rows and total raw count per format.
EXAMPLE_QUERY = """
SELECT u.format_id, f.tier, count(*) AS pokemon_rows, sum(u.raw_count) AS raw_total
FROM usage_stats u JOIN formats f ON u.format_id = f.format_id
GROUP BY u.format_id, f.tier
"""


def register_views(spark: SparkSession, tables: dict) -> None:
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def derived_tables(d) -> dict:
    from ..operators.discovery import dim_elo_tiers
    return {
        "formats": d.formats, "months": d.dim_months, "elo_tiers": dim_elo_tiers(d.spark),
        "discovered_sources": d.manifest, "usage_stats": d.usage_stats,
        "pokemon_details": d.chaos_table("pokemon_details"), "abilities": d.chaos_table("abilities"),
        "items": d.chaos_table("items"), "moves": d.chaos_table("moves"),
        "spreads": d.chaos_table("spreads"), "tera_types": d.chaos_table("tera_types"),
        "teammates": d.chaos_table("teammates"), "checks_counters": d.chaos_table("checks_counters"),
        "leads": d.leads, "metagame": d.metagame, "replays": d.replays, "replay_teams": d.replay_teams,
    }


def sql(spark: SparkSession, text: str, args: dict = None, distinct: bool = False) -> DataFrame:
    """Rows of a parameterised query (named `:markers`), or their distinct set."""
    df = spark.sql(text, args=args) if args else spark.sql(text)
    return df.distinct() if distinct else df
