"""Fixed schemas of the warehouse tables and of the raw zone."""

from pyspark.sql import types as T

S, L, D = T.StringType(), T.LongType(), T.DoubleType()

SNAPSHOT_KEY = ("month", "format_id", "elo_tier")


def _struct(*cols):
    return T.StructType([T.StructField(name, typ, True) for name, typ in cols])


_K = (("month", S), ("format_id", S), ("elo_tier", L))

TABLES = {
    "formats": _struct(("format_id", S), ("generation", L), ("tier", S), ("name", S)),
    "months": _struct(("month", S), ("total_battles", L)),
    "elo_tiers": _struct(("elo_tier", L)),
    "discovered_sources": _struct(*_K, ("source_type", S)),
    "usage_stats": _struct(*_K, ("pokemon", S), ("rank", L), ("usage_pct", D), ("raw_count", L),
                           ("raw_pct", D), ("real_count", L), ("real_pct", D)),
    "pokemon_details": _struct(*_K, ("pokemon", S), ("raw_count", L), ("avg_weight", D),
                               ("viability_ceiling", L)),
    "abilities": _struct(*_K, ("pokemon", S), ("ability", S), ("usage_pct", D)),
    "items": _struct(*_K, ("pokemon", S), ("item", S), ("usage_pct", D)),
    "moves": _struct(*_K, ("pokemon", S), ("move", S), ("usage_pct", D)),
    "spreads": _struct(*_K, ("pokemon", S), ("nature", S), ("hp", L), ("atk", L), ("def", L),
                       ("spa", L), ("spd", L), ("spe", L), ("spread_str", S), ("usage_pct", D)),
    "tera_types": _struct(*_K, ("pokemon", S), ("tera_type", S), ("usage_pct", D)),
    "teammates": _struct(*_K, ("pokemon1", S), ("pokemon2", S), ("usage_pct", D)),
    "checks_counters": _struct(*_K, ("pokemon", S), ("counter_pokemon", S), ("score", D),
                               ("ko_pct", D), ("switch_pct", D)),
    "leads": _struct(*_K, ("pokemon", S), ("rank", L), ("usage_pct", D), ("raw_count", L)),
    "metagame": _struct(*_K, ("playstyle", S), ("usage_pct", D)),
    "replays": _struct(("replay_id", S), ("format_id", S), ("rating", L), ("player1", S),
                       ("player2", S), ("uploadtime", L), ("month", S)),
    "replay_teams": _struct(("replay_id", S), ("side", S), ("pokemon", S), ("won", L)),
}

# Table name -> (key columns, partition columns) of the stored layout.
SNAPSHOT_TABLES = ("usage_stats", "pokemon_details", "abilities", "items", "moves", "spreads",
                   "tera_types", "teammates", "checks_counters", "leads", "metagame")
CHAOS_TABLES = ("abilities", "items", "moves", "spreads", "tera_types", "teammates",
                "checks_counters", "pokemon_details")
KEYS = {
    "formats": ("format_id",),
    "months": ("month",),
    "elo_tiers": ("elo_tier",),
    "discovered_sources": SNAPSHOT_KEY + ("source_type",),
    "usage_stats": SNAPSHOT_KEY + ("pokemon",),
    "pokemon_details": SNAPSHOT_KEY + ("pokemon",),
    "abilities": SNAPSHOT_KEY + ("pokemon", "ability"),
    "items": SNAPSHOT_KEY + ("pokemon", "item"),
    "moves": SNAPSHOT_KEY + ("pokemon", "move"),
    "spreads": SNAPSHOT_KEY + ("pokemon", "spread_str"),
    "tera_types": SNAPSHOT_KEY + ("pokemon", "tera_type"),
    "teammates": SNAPSHOT_KEY + ("pokemon1", "pokemon2"),
    "checks_counters": SNAPSHOT_KEY + ("pokemon", "counter_pokemon"),
    "leads": SNAPSHOT_KEY + ("pokemon",),
    "metagame": SNAPSHOT_KEY + ("playstyle",),
    "replays": ("replay_id",),
    "replay_teams": ("replay_id", "side", "pokemon"),
}

# Order in which table_counts reports the tables.
TABLE_ORDER = ("formats", "months", "elo_tiers", "discovered_sources", "usage_stats",
               "pokemon_details", "abilities", "items", "moves", "spreads", "tera_types",
               "teammates", "checks_counters", "leads", "metagame", "replays", "replay_teams")

# Raw zone: one table per landed source.
RAW_REPORT = _struct(("path", S), ("modified_at", T.TimestampType()), ("size_bytes", L),
                     ("body", S))
RAW_TABLES = {
    "listing_pages": _struct(("dir_path", S), ("page_no", L), ("fetched_at", T.TimestampType()),
                             ("html", S)),
    "usage_reports": RAW_REPORT,
    "leads_reports": RAW_REPORT,
    "metagame_reports": RAW_REPORT,
    "chaos_reports": RAW_REPORT,
    "replay_search": _struct(("format_id", S), ("page", L), ("fetched_at", T.TimestampType()),
                             ("body", S)),
    "replay_logs": _struct(("replay_id", S), ("format_id", S), ("fetched_at", T.TimestampType()),
                           ("log", S)),
}


def columns(table):
    return [f.name for f in TABLES[table].fields]
