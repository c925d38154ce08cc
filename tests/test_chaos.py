"""Golden case for the chaos JSON tables."""

import datetime as dt
import json

from ladderlake.operators import chaos as C
from ladderlake.schemas import RAW_REPORT
from ladderlake.sources.reports import scan_reports

from .conftest import rows

DOC = """{"info": {}, "data": {
  "Zeta": {
    "Raw count": "1,500", "Viability Ceiling": [900, 88, 80, 70],
    "Abilities": {"swift": 10.5, "text": "5", "flag": true},
    "Items": {"orb": 3, "none": null}, "Moves": {"": 2, "jab": 0}, "Tera Types": {"fire": 4},
    "Spreads": {"Jolly:0/252/0/0/4/252": 6, "Calm:252//4": 2, "Bold:1/2/3/4/5/6/7": 1, "Other": 0.5,
                " Sassy:4/4x": 1},
    "Teammates": {"Alpha": 7, "Zeta": 1},
    "Checks and Counters": {"Alpha": {"n": 20, "p": 0.5}, "Mid": 3, "Old": [1, 2, 3],
                            "Str": {"n": "7", "p": "x", "d": null}, "Text": "9"}},
  "Broken": 7,
  "Alpha": {"Raw count": 80, "Viability Ceiling": [5], "Items": [1], "Teammates": {"Zeta": 5}},
  "Twice": {"Raw count": 1},
  "Twice": {"Raw count": 2}
}}"""


def entries(spark, body=DOC):
    f = spark.createDataFrame([("chaos/2024-01/gen9ou-0.json", dt.datetime(2024, 2, 1), 1, body)],
                              RAW_REPORT)
    return C.chaos_entries(scan_reports(f, "chaos"))


def test_entries_positions(spark):
    e = entries(spark)
    got = rows(e.select("pokemon", "entry_pos"))
    assert got == [("Alpha", 2), ("Twice", 3), ("Zeta", 0)]
    twice = C.entries_as_json(e).filter("pokemon = 'Twice'").first()["info"]
    assert json.loads(twice) == {"Raw count": 2}


def test_invalid_documents_give_nothing(spark):
    for body in ['{"data": [1]}', "not json", '{"info": {}}', '{"data": {"A": 1}}', ""]:
        assert entries(spark, body).count() == 0


def test_section_tables(spark):
    e = entries(spark)
    assert rows(C.pokemon_details(e).select("pokemon", "raw_count", "avg_weight",
                                            "viability_ceiling")) == [
        ("Alpha", 80, None, None), ("Twice", 2, None, None), ("Zeta", 1500, None, 88)]
    assert rows(C.abilities(e).select("ability", "usage_pct")) == [("flag", 1.0), ("swift", 10.5)]
    assert rows(C.items(e).select("item", "usage_pct")) == [("orb", 3.0)]
    assert rows(C.moves(e).select("move", "usage_pct")) == [("", 2.0), ("jab", 0.0)]
    assert rows(C.tera_types(e).select("tera_type", "usage_pct")) == [("fire", 4.0)]
    assert rows(C.spreads(e).select("nature", "hp", "atk", "def", "spa", "spd", "spe",
                                    "spread_str", "usage_pct")) == rows(spark.createDataFrame([
        ("Jolly", 0, 252, 0, 0, 4, 252, "Jolly:0/252/0/0/4/252", 6.0),
        ("Calm", 252, 0, 4, 0, 0, 0, "Calm:252//4", 2.0),
        ("Bold", 1, 2, 3, 4, 5, 6, "Bold:1/2/3/4/5/6/7", 1.0),
        (None, 0, 0, 0, 0, 0, 0, "Other", 0.5),
        ("Sassy", 4, 4, 0, 0, 0, 0, " Sassy:4/4x", 1.0),
    ], "n string, a long, b long, c long, d long, e long, f long, s string, w double"))
    # Alpha (later in the document) decides the Alpha-Zeta weight; the self pair stays.
    assert rows(C.teammates(e).select("pokemon1", "pokemon2", "usage_pct")) == [
        ("Alpha", "Zeta", 5.0), ("Zeta", "Zeta", 1.0)]
    assert rows(C.teammates_append(e).select("pokemon1", "pokemon2", "usage_pct")) == [
        ("Alpha", "Zeta", 5.0), ("Alpha", "Zeta", 7.0), ("Zeta", "Zeta", 1.0)]
    assert rows(C.checks_counters(e).select("counter_pokemon", "score", "ko_pct", "switch_pct")) == [
        ("Alpha", 20.0, 0.5, 0.0), ("Mid", 3.0, None, None), ("Str", 7.0, 0.0, 0.0)]
