"""Chaos JSON statistics to the eight per-pokemon tables.

`chaos_entries` parses each chosen document once into one row per pokemon entry
(`info` kept as a VARIANT); every section table then unnests one member of
`info`. The map of entries keeps document order and repeated keys, so "later
entry wins" rules can use the entry position.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import WORD, json_value, py_float, py_int, strip

K = ["month", "format_id", "elo_tier"]

# Section names inside a pokemon entry.
SECTIONS = {
    "abilities": "Abilities",
    "items": "Items",
    "moves": "Moves",
    "tera_types": "Tera Types",
    "spreads": "Spreads",
    "teammates": "Teammates",
    "checks_counters": "Checks and Counters",
}

# Spread key: nature, ':', then digits and slashes (matched at the start of the stripped key).
SPREAD_KEY = "^(" + WORD + "+):([\\d/]+)"


def _member(v, name: str, typ: str = "variant") -> Column:
    return F.expr(f"try_variant_get({v}, '$[\"{name}\"]', '{typ}')") if isinstance(v, str) else \
        F.try_variant_get(v, f'$["{name}"]', typ)


def is_object(v: Column) -> Column:
    return F.try_variant_get(v, "$", "struct<>").isNotNull()


def _is_number_type(t: Column) -> Column:
    return t.isin("BIGINT", "DOUBLE", "FLOAT", "BOOLEAN") | t.startswith("DECIMAL")


def weight(v: Column) -> Column:
    """A weight: a JSON number or boolean as double (true 1.0); anything else NULL."""
    return F.when(_is_number_type(F.schema_of_variant(v)), F.try_variant_get(v, "$", "double"))


def loose_number(v: Column) -> Column:
    """A number, boolean or numeric string as double; NULL otherwise."""
    t = F.schema_of_variant(v)
    return (F.when(_is_number_type(t), F.try_variant_get(v, "$", "double"))
            .when(t == "STRING", py_float(F.try_variant_get(v, "$", "string"))))


def whole_number(v: Column) -> Column:
    """A JSON number as a whole number (booleans 1/0); NULL for other types."""
    t = F.schema_of_variant(v)
    return F.when(_is_number_type(t), F.try_variant_get(v, "$", "bigint"))


def chaos_entries(docs: DataFrame) -> DataFrame:
    """One row per object-valued member of `data`: K, entry_pos, pokemon, info (variant).

    entry_pos is the position among the distinct keys of `data`; a repeated key
    takes its later value at its first position. Invalid JSON or a missing or
    non-object `data` gives no rows.
    """
    data = json_value("body", "struct<data:map<string,variant>>").getField("data")
    parsed = docs.select(*K, data.alias("data")).filter(F.col("data").isNotNull())
    keys = F.map_keys("data")
    distinct_keys = F.array_distinct(keys)
    n = F.size(keys)
    tagged = F.transform(
        F.map_entries("data"),
        lambda e, i: F.struct(
            (F.array_position(distinct_keys, e["key"]) - 1).cast("int").alias("entry_pos"),
            e["key"].alias("pokemon"),
            e["value"].alias("info"),
            ((n - F.array_position(F.reverse(keys), e["key"])) == i).alias("is_last")))
    kept = F.filter(tagged, lambda x: x["is_last"] & is_object(x["info"]))
    return (parsed.select(*K, F.inline(kept))
            .select(*K, "entry_pos", "pokemon", "info"))


def entries_as_json(entries: DataFrame) -> DataFrame:
    return entries.select(*K, "entry_pos", "pokemon", F.to_json("info").alias("info"))


def pokemon_details(entries: DataFrame) -> DataFrame:
    """Raw count and viability ceiling per entry; avg_weight is always NULL."""
    raw = _member("info", "Raw count")
    raw_t = F.schema_of_variant(raw)
    raw_count = (F.when(_is_number_type(raw_t), F.try_variant_get(raw, "$", "bigint"))
                 .when(raw_t == "STRING",
                       py_int(F.regexp_replace(F.try_variant_get(raw, "$", "string"), ",", ""))))
    vc = _member("info", "Viability Ceiling", "array<variant>")
    second = F.get(vc, 1)
    sec_t = F.schema_of_variant(second)
    viability = (F.when(F.size(vc) >= 2,
                        F.when(_is_number_type(sec_t), F.try_variant_get(second, "$", "bigint"))
                        .when(sec_t == "STRING", py_int(F.try_variant_get(second, "$", "string")))))
    return entries.select(*K, "pokemon", raw_count.alias("raw_count"),
                          F.lit(None).cast("double").alias("avg_weight"),
                          viability.alias("viability_ceiling"))


def section_members(entries: DataFrame, section: str) -> DataFrame:
    """(K, entry_pos, pokemon, key, value) for each member of an object-valued section."""
    m = _member("info", SECTIONS[section], "map<string,variant>")
    return entries.select(*K, "entry_pos", "pokemon", F.explode(m).alias("key", "value"))


def _weighted(entries: DataFrame, section: str, name: str) -> DataFrame:
    s = section_members(entries, section)
    return (s.select(*K, "pokemon", F.col("key").alias(name), weight(F.col("value")).alias("usage_pct"))
            .filter(F.col("usage_pct").isNotNull()))


def choices(entries: DataFrame, sections=("abilities", "items", "moves")) -> DataFrame:
    """The weighted members of several sections at once: K, pokemon, section, choice, usage_pct."""
    members = F.array(*[F.struct(F.lit(s).alias("section"), _member("info", SECTIONS[s], "map<string,variant>").alias("members")) for s in sections])
    return (entries.select(*K, "pokemon", F.inline(members)).select(*K, "pokemon", "section", F.explode("members").alias("choice", "value"))
            .select(*K, "pokemon", "section", "choice", weight(F.col("value")).alias("usage_pct")).filter(F.col("usage_pct").isNotNull()))


def abilities(entries: DataFrame) -> DataFrame:
    return _weighted(entries, "abilities", "ability")


def items(entries: DataFrame) -> DataFrame:
    return _weighted(entries, "items", "item")


def moves(entries: DataFrame) -> DataFrame:
    return _weighted(entries, "moves", "move")


def tera_types(entries: DataFrame) -> DataFrame:
    return _weighted(entries, "tera_types", "tera_type")


def spreads(entries: DataFrame) -> DataFrame:
    """Spread weights with the key split into a nature and six effort values."""
    s = _weighted(entries, "spreads", "spread_str")
    key = strip("spread_str")
    matched = key.rlike(SPREAD_KEY)
    pieces = F.split(F.regexp_extract(key, SPREAD_KEY, 2), "/", -1)

    def ev(i):
        return F.when(matched, F.coalesce(F.get(pieces, i).try_cast("bigint"), F.lit(0))) \
            .otherwise(F.lit(0)).cast("bigint")

    return s.select(*K, "pokemon",
                    F.when(matched, F.regexp_extract(key, SPREAD_KEY, 1)).alias("nature"),
                    ev(0).alias("hp"), ev(1).alias("atk"), ev(2).alias("def"),
                    ev(3).alias("spa"), ev(4).alias("spd"), ev(5).alias("spe"),
                    "spread_str", "usage_pct")


def teammate_candidates(entries: DataFrame) -> DataFrame:
    """Every listed teammate as (K, entry_pos, pokemon1, pokemon2, usage_pct), names ordered."""
    s = section_members(entries, "teammates")
    w = weight(F.col("value"))
    return (s.select(*K, "entry_pos",
                     F.least("pokemon", "key").alias("pokemon1"),
                     F.greatest("pokemon", "key").alias("pokemon2"),
                     w.alias("usage_pct"))
            .filter(F.col("usage_pct").isNotNull()))


def teammates(entries: DataFrame) -> DataFrame:
    """Undirected pairs; when both directions are listed the later entry's weight wins."""
    c = teammate_candidates(entries)
    return (c.groupBy(*K, "pokemon1", "pokemon2")
            .agg(F.max_by("usage_pct", "entry_pos").alias("usage_pct")))


def teammates_append(entries: DataFrame) -> DataFrame:
    """Every listed direction as its own row (append-only load, duplicates kept)."""
    return teammate_candidates(entries).drop("entry_pos")


def checks_counters(entries: DataFrame) -> DataFrame:
    """Counter rows: {n, p, d} objects (missing or unreadable 0) or bare numbers (score only)."""
    s = section_members(entries, "checks_counters")
    v = F.col("value")
    t = F.schema_of_variant(v)
    obj = t.startswith("OBJECT")
    num = _is_number_type(t)

    def field(name):
        return F.coalesce(loose_number(F.try_variant_get(v, f"$.{name}", "variant")), F.lit(0.0))

    return (s.filter(obj | num)
            .select(*K, "pokemon", F.col("key").alias("counter_pokemon"),
                    F.when(obj, field("n")).otherwise(F.try_variant_get(v, "$", "double"))
                    .alias("score"),
                    F.when(obj, field("p")).alias("ko_pct"),
                    F.when(obj, field("d")).alias("switch_pct")))


SECTION_TABLES = {
    "abilities": abilities,
    "items": items,
    "moves": moves,
    "tera_types": tera_types,
    "spreads": spreads,
    "teammates": teammates,
    "checks_counters": checks_counters,
    "pokemon_details": pokemon_details,
}


def _favourite_key(info_col: str, section: str) -> Column:
    """Key with the greatest weight in a section (ties: smallest key), computed within the row."""
    m = _member(info_col, SECTIONS[section], "map<string,variant>")
    weighted = F.filter(F.transform(F.map_entries(m), lambda e: F.struct(weight(e["value"]).alias("w"),
                                                                         e["key"].alias("k"))),
                        lambda x: x["w"].isNotNull())
    init = F.struct(F.lit(None).cast("double").alias("w"), F.lit(None).cast("string").alias("k"))
    best = F.aggregate(weighted, init, lambda acc, x: F.when(
        acc["w"].isNull() | (x["w"] > acc["w"]) | ((x["w"] == acc["w"]) & (x["k"] < acc["k"])),
        x).otherwise(acc))
    return best["k"]


def _counter_rows(info_col: str) -> Column:
    m = _member(info_col, SECTIONS["checks_counters"], "map<string,variant>")
    kinds = F.transform(F.map_values(m), lambda v: F.schema_of_variant(v))
    return F.size(F.filter(kinds, lambda t: t.startswith("OBJECT") | _is_number_type(t))).cast("bigint")


def entry_favourites(entries: DataFrame) -> DataFrame:
    """Per entry: favourite ability, item, move and tera type, and its number of counter rows.

    Computed inside each entry's row, so the profile needs no per-section explode,
    aggregation or join.
    """
    return entries.select(*K, "pokemon",
                          _favourite_key("info", "abilities").alias("top_ability"),
                          _favourite_key("info", "items").alias("top_item"),
                          _favourite_key("info", "moves").alias("top_move"),
                          _favourite_key("info", "tera_types").alias("top_tera_type"),
                          F.coalesce(_counter_rows("info"), F.lit(0).cast("bigint")).alias("counters"))
