"""Golden case for replays: search pages, logs, rosters and winners."""

import datetime as dt

from ladderlake.operators import replays as R
from ladderlake.schemas import RAW_TABLES

from .conftest import rows, srt

PAGE1 = ('[{"id": "r1", "rating": 1500, "players": ["Ann", "Bo"], "uploadtime": 1777593599},'
         ' {"id": "r2", "rating": 1499}, {"id": "r3", "rating": null}, {"rating": 1900},'
         ' {"id": "r4", "rating": 1700}, {"id": "r5", "rating": 1700}, {"id": "r6", "rating": 1700},'
         ' 7, {"id": 8, "rating": 1800, "players": ["a"], "uploadtime": null}]')
R1 = "\n".join(["|player|p1|Ann|1", "|player|p2|Bo|2", "|switch|p1a: Zeta|Zeta, M|100/100",
                "|switch|p2a: Nick (shiny)|Alpha, F|100/100", "|switch|p1b: Mid, L50|Mid|100/100",
                "|switch|p1a: Zeta|Zeta, M|50/100", "|drag|p2a: Dragged|Dragged|100/100",
                "|switch|p3a: Third|Third|100/100", "|win|Bo", "|player|p2|"])
T = dt.datetime(2026, 5, 1)


def search(spark):
    data = [("gen9ou", 1, T, PAGE1), ("gen9ou", 2, T, "[]"), ("gen9ou", 3, T, '[{"id": "late", "rating": 2000}]'),
            ("gen9uu", 1, T, '[{"id": "u1", "rating": 1600}]'), ("gen9uu", 3, T, '[{"id": "u3", "rating": 1600}]'),
            ("gen9xx", 1, T, '{"error": "x"}')]
    return spark.createDataFrame(data, RAW_TABLES["replay_search"])


def logs(spark, r1=R1):
    data = [("r1", "gen9ou", T, r1), ("r5", "gen9ou", T, "|win|Ann"),
            ("r6", "gen9ou", T, "|switch|p1a: Solo"), ("r6", "gen9ou", T - dt.timedelta(days=1), "")]
    return spark.createDataFrame(data, RAW_TABLES["replay_logs"])


def test_hits_stop_at_first_empty_or_missing_page(spark):
    h = R.replay_hits(search(spark))
    assert rows(h.select("format_id", "page", "replay_id")) == srt([
        ("gen9ou", 1, None), ("gen9ou", 1, None), ("gen9ou", 1, "r1"), ("gen9ou", 1, "r2"),
        ("gen9ou", 1, "r3"), ("gen9ou", 1, "r4"), ("gen9ou", 1, "r5"), ("gen9ou", 1, "r6"),
        ("gen9uu", 1, "u1")])
    odd = h.filter("pos = 8").first()
    assert odd["players"] == ["a"] and odd["uploadtime"] is None and odd["rating"] == 1800
    assert h.filter("replay_id = 'r2'").first()["uploadtime"] == 0
    assert rows(R.rated_replays(h).filter("format_id = 'gen9ou'").select("replay_id")) == [
        ("r1",), ("r4",), ("r5",), ("r6",)]


def test_replays_and_teams(spark):
    rated = R.rated_replays(R.replay_hits(search(spark)))
    res = R.replay_results(rated, R.parsed_logs(logs(spark)))
    assert rows(R.replays(res)) == [("r1", "gen9ou", 1500, "Ann", "Bo", 1777593599, "2026-04"),
                                    ("r6", "gen9ou", 1700, "", "", 0, "")]
    assert rows(R.replay_teams(res)) == [("r1", "p1", "Mid", 0), ("r1", "p1", "Zeta", 0),
                                         ("r1", "p2", "Nick", 1), ("r6", "p1", "Solo", 0)]


def test_event_based_rosters_and_winners_agree(spark):
    ev = R.replay_events(logs(spark))
    assert rows(R.replay_rosters(ev)) == [("r1", "p1", "Mid", 4), ("r1", "p1", "Zeta", 2),
                                          ("r1", "p2", "Nick", 3), ("r6", "p1", "Solo", 0)]
    assert rows(R.replay_winners(ev)) == srt([("r1", "p2"), ("r5", None), ("r6", None)])


def test_nobody_wins_after_the_name_is_cleared(spark):
    swapped = R1.replace("|win|Bo\n|player|p2|", "|player|p2|\n|win|Bo")
    res = R.parsed_logs(logs(spark, swapped)).filter("replay_id = 'r1'").first()
    assert res["winner"] is None


def test_month_ignores_session_zone(spark):
    df = spark.createDataFrame([(1777593599,), (0,), (None,), (-5,)], "t long")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        got = [r[0] for r in df.select(R.replay_month(df["t"])).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got == ["2026-04", "", "", "1969-12"]


def test_player_lists(spark):
    page = ('[{"id": "a", "rating": 1600, "players": []}, {"id": "b", "rating": 1600, "players": ["x", 1]},'
            ' {"id": "c", "rating": 1600, "players": ["x", null]}, {"id": "d", "rating": 1600, "players": "x"}]')
    df = spark.createDataFrame([("gen9ou", 1, T, page)], RAW_TABLES["replay_search"])
    got = {r["replay_id"]: r["players"] for r in R.replay_hits(df).collect()}
    assert got == {"a": [], "b": None, "c": None, "d": None}


def test_event_lines_fold_like_every_line(spark, sf001):
    """Cutting out the event lines first folds every log exactly as splitting every line."""
    from pyspark.sql import functions as F

    from ladderlake.functions.text import lines

    landed = spark.read.parquet(f"{sf001}/replay_logs.parquet")
    # Made-up logs: text before the first '|', CR-only and CR LF breaks, a U+2028 inside a
    # line, a switch line without a target, NULL and empty logs.
    odd = [("o1", "|switch|p1a: A|A, L50\r\n|player|p1|Ann\r|player|p2|Bob\n|win|Bob"),
           ("o2", "x|switch|p1a: B|B |switch|p2a: C|C\n|switchy|p1a: D|D\n|switch\n|win"),
           ("o3", None), ("o4", ""),
           ("o5", "a|player|p1|Ann\n\u2028|switch|p2a: Q|Q\n|player|p2|Bo|b\n z |win|Ann\r\n\r"
                  "|switch|p1a: Z (shiny)|Z")]
    made = spark.createDataFrame([(i, "f", T, text) for i, text in odd], RAW_TABLES["replay_logs"])
    all_logs = landed.unionByName(made)

    def folded(parts):
        return all_logs.select("replay_id", "fetched_at", R.log_roster(parts).alias("roster"),
                               R.log_winner(parts).alias("winner"))

    every_line = folded(F.transform(lines(F.col("log")), R._parts))
    events = folded(R.split_events(F.col("log")))
    assert every_line.exceptAll(events).count() == 0
    assert events.exceptAll(every_line).count() == 0
    got = {r["replay_id"]: (r["roster"], r["winner"]) for r in events.filter("replay_id like 'o%'").collect()}
    assert got["o1"] == ([("p1", "A")], "p2")
    assert got["o2"] == ([("p1", "B")], None)
    assert got["o5"] == ([("p2", "Q"), ("p1", "Z")], "p1")
