"""Golden case for discovery over saved directory listings."""

import datetime as dt

from ladderlake.operators import discovery as D
from ladderlake.schemas import RAW_TABLES

from .conftest import rows

ROOT = "\n".join([
    '<a href="2022-10/">too early</a>',
    '<a href="2022-11/">kept</a>',
    '<a href="2023-09-extra/">suffix, skipped</a>',
    '<a href="2024-01/">kept</a> <a href="2024-02/">second on its line, skipped</a>',
])
MONTH = "\n".join([
    '<a href="chaos/">chaos/</a>',
    '<a href="gen9ou-0.txt">a</a>',
    '<a href="gen9ou-0.txt.gz">same key</a>',
    '<a href="gen9a-b-1825.txt">hyphen in the format</a>',
    '<a href="gen9ou-1234.txt">tier not allowed</a>',
    '<a href="gen9ou-top.txt">tier not a number</a> <a href="gen9zz-0.json">skipped line</a>',
    '<a href="gen8ou-0.txt">wrong prefix</a>',
    '<a href="gen9uu-1500.json">chaos link on the month page</a>',
])
CHAOS = '<a href="gen9uu-1500.json">x</a>\n<a href="gen9ou-0.json.gz">y</a>'
LEADS = '<a href="gen9ou-0.txt">x</a>'


def pages(spark):
    t = dt.datetime(2024, 2, 1)
    data = [("", 1, t, ROOT), ("", 1, t, ROOT), ("2024-01/", 1, t, MONTH),
            ("2024-01/chaos/", 1, t, CHAOS), ("2024-01/leads/", 1, t, LEADS),
            ("2022-10/", 1, t, '<a href="gen9ou-0.txt">x</a>')]
    return spark.createDataFrame(data, RAW_TABLES["listing_pages"])


def test_months(spark):
    assert rows(D.discover_months(pages(spark))) == [("2022-11",), ("2024-01",)]


def test_manifest_and_formats(spark):
    p = pages(spark)
    m = D.source_manifest(p)
    assert rows(m.select("source_type", "format_id", "elo_tier")) == [
        ("chaos", "gen9ou", 0), ("chaos", "gen9uu", 1500),
        ("usage", "gen9a-b", 1825), ("usage", "gen9ou", 0)]
    assert rows(D.dim_formats(m)) == [("gen9a-b", 9, "a-b", None), ("gen9ou", 9, "ou", None)]


def test_subdirectory_gate_is_case_insensitive(spark):
    t = dt.datetime(2024, 2, 1)
    p = spark.createDataFrame([("", 1, t, '<a href="2024-01/">x</a>'),
                               ("2024-01/", 1, t, '<a href="leads/">LEADS/</a>'),
                               ("2024-01/leads/", 1, t, LEADS),
                               ("2024-01/metagame/", 1, t, LEADS)], RAW_TABLES["listing_pages"])
    months = D.discover_months(p)
    assert rows(D.discover_leads(p, months)) == [("2024-01", "gen9ou", 0)]
    assert D.discover_metagame(p, months).count() == 0


def test_month_totals_take_greatest_snapshot(spark):
    t = spark.createDataFrame([("2024-01", "gen9ou", 0, 10), ("2024-01", "gen9uu", 0, 0),
                               ("2024-01", "gen9ou", 1825, 30), ("2024-02", "gen9ou", 0, None)],
                              "month string, format_id string, elo_tier long, total_battles long")
    months = spark.createDataFrame([("2024-01",), ("2024-02",)], "month string")
    assert rows(D.dim_months(months, t)) == [("2024-01", 30), ("2024-02", None)]
