"""Golden cases for the text report parsers, built from small hand-written files."""

import datetime as dt

from ladderlake.operators import reports as P
from ladderlake.schemas import RAW_REPORT
from ladderlake.sources.reports import scan_reports

from .conftest import rows

T0 = dt.datetime(2024, 2, 1)


def files(spark, kind, entries):
    """entries: (path, modified_at, body)."""
    data = [(p, t, len(b.encode()), b) for p, t, b in entries]
    return scan_reports(spark.createDataFrame(data, RAW_REPORT), kind)


USAGE = "\r\n".join([
    " Total battles: 1,200",
    " Total battles: 1200",
    " | 9    | Early   | 1.0%    | 1     | 1.0%  | 1     | 1.0%  |",
    " + ---- + ------- + ------- + ----- + ----- + ----- + ----- +",
    " | Rank | Pokemon | Usage % | Raw   | %     | Real  | %     |",
    " + ---- + ------- + ------- + ----- + ----- + ----- + ----- +",
    " | 1    | Zeta    | 40.5%   | 1,500 | 31.2% | 1,100 | 30.0% |",
    " | 2    | Alpha   | n/a     | ?     | 2.5%  | 70    | 2.0%  |",
    " | x    | BadRank | 1.0%    | 1     | 1.0%  | 1     | 1.0%  |",
    " | 3    | Short   | 1.0%    |",
    " | 4    | Mid     | 5.0%    | 10    | 1.0%  | 9     | 1.0%  |",
    " | 5    | Mid     | 6.0%    | 11    | 2.0%  | 8     | 3.0%  |",
    " | 6    | Seven   | 2.0%    | 3     | 1.0%  | 2",
    " | 7    | Flabébé | 0.5%    | 2     | 0.1%  | 1     | 0.1%  |",
])


def test_usage_rows_and_total(spark):
    docs = files(spark, "usage", [("usage/2024-01/gen9ou-0.txt", T0, USAGE)])
    got = rows(P.usage_stats(docs).drop("month", "format_id", "elo_tier"))
    assert got == rows(spark.createDataFrame([
        ("Alpha", 2, 0.0, 0, 2.5, 70, 2.0),
        ("Flabébé", 7, 0.5, 2, 0.1, 1, 0.1),
        ("Mid", 5, 6.0, 11, 2.0, 8, 3.0),
        ("Seven", 6, 2.0, 3, 1.0, 2, 0.0),
        ("Zeta", 1, 40.5, 1500, 31.2, 1100, 30.0),
    ], "pokemon string, rank long, a double, b long, c double, d long, e double"))
    # The last matching line wins and only its leading digits count.
    assert P.battle_totals(docs).first()["total_battles"] == 1200
    first_only = files(spark, "usage", [("usage/2024-01/gen9ou-0.txt", T0, " Total battles: 1,234")])
    assert P.battle_totals(first_only).first()["total_battles"] == 1


def test_usage_needs_a_header(spark):
    docs = files(spark, "usage", [("usage/2024-01/gen9ou-0.txt", T0,
                                   " | 1 | Zeta | 40.5% | 1 | 1% | 1 | 1% |")])
    assert P.usage_stats(docs).count() == 0
    assert P.battle_totals(docs).first()["total_battles"] is None


def test_leads_short_row_still_counts(spark):
    body = "\n".join([" | Rank | Pokemon | Usage % | Raw   | %    |",
                      " | 1    | Zeta    | 12.5%   | 2,000 | 9.9% |",
                      " | 2    | Alpha   | 3.0%    |"])
    docs = files(spark, "leads", [("leads/2024-01/gen9ou-0.txt", T0, body)])
    got = rows(P.leads(docs).select("pokemon", "rank", "usage_pct", "raw_count"))
    assert got == [("Alpha", 2, 3.0, 0), ("Zeta", 1, 12.5, 2000)]


def test_metagame_dot_leaders(spark):
    body = "\n".join(["offense..........38.5%", "semi-stall ...... 4.25%", "trick room...1%",
                      " indented........9.0%", "twodots..3.0%", "balance 35.0%", "bad...1.2.3%",
                      "offense....40%", " Stalliness (mean: -0.070, 1 = 1.74%)", " -2.0|####"])
    docs = files(spark, "metagame", [("metagame/2024-01/gen9ou-0.txt", T0, body)])
    got = rows(P.metagame(docs).select("playstyle", "usage_pct"))
    assert got == [("offense", 40.0), ("semi-stall", 4.25), ("trick room", 1.0)]


def test_file_choice_rules(spark):
    later = dt.datetime(2024, 3, 1)
    docs = files(spark, "usage", [
        ("usage/2024-01/gen9ou-0.txt.gz", later, "gz"),
        ("usage/2024-01/gen9ou-0.txt", T0, "old"),
        ("usage/2024-01/gen9ou-0.txt", later, "new"),
        ("usage/2024-01/gen9ou-0.txt", None, "unknown time"),
        ("usage/2024-01/gen9a-b-1825.txt", None, "hyphen"),
        ("usage/2024-01/gen9ou-top.txt", T0, "not a tier"),
        ("Usage/2024-01/gen9ou-0.txt", T0, "case matters"),
        ("usage/2024-1/gen9ou-0.txt", T0, "bad month"),
    ])
    got = rows(docs.select("format_id", "elo_tier", "path", "body"))
    assert got == [("gen9a-b", 1825, "usage/2024-01/gen9a-b-1825.txt", "hyphen"),
                   ("gen9ou", 0, "usage/2024-01/gen9ou-0.txt", "new")]
