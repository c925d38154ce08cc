"""Team cores, move usage, build changes, forecasts and rejected lines against plain versions. All rows are made up."""

import datetime as dt
import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from ladderlake import jobs
from ladderlake.operators import analytics as N
from ladderlake.operators import cores
from ladderlake.operators import forecast
from ladderlake.operators import replays as R
from ladderlake.operators import reports as P
from ladderlake.schemas import RAW_TABLES

from .conftest import rows, srt


def test_cores_of_every_size(spark):
    draw = random.Random(4)
    teams = [("big" if i % 4 else "small", sorted(draw.sample("ABCDEFGHI", draw.randrange(1, 8))), i % 2) for i in range(120)]
    teams += [("big", list("LMNOPQRSTU"), 1)] * 9 + [("tiny", list("XYZ"), 0)] * 2
    expected = []
    for name in {t[0] for t in teams}:
        held, wins = Counter(), Counter()
        mine = [t for t in teams if t[0] == name]
        for _, names, won in mine:
            for n in range(3, len(names) + 1):
                for core in combinations(names, n):
                    held[core] += 1
                    wins[core] += won
        expected += [(name, ",".join(c), len(c), n, wins[c]) for c, n in held.items() if n >= 3 and n * 12 >= len(mine)]
    frame = spark.createDataFrame([(f, draw.sample(n, len(n)), w) for f, n, w in teams], "format_id string, names array<string>, won long")
    assert rows(cores.team_cores(frame, 3, 12)) == srt(expected) and any(r[2] == 10 for r in expected)
    assert cores.team_cores(frame.limit(0)).count() == 0


def test_teams_of_both_sides(spark):
    results = [("f", [("p1", "A"), ("p1", "B"), ("p2", "C")], "p2"), ("f", [("p1", "A")], None)]
    frame = spark.createDataFrame(results, "format_id string, roster array<struct<side:string,pokemon:string>>, winner string")
    assert sorted((r.names, r.won) for r in cores.teams_of(frame).collect()) == [(["A"], 0), (["A", "B"], 0), (["C"], 1)]


def plain_moves(log):
    slots, uses = {}, []
    for line in log.replace("\r\n", "\n").replace("\r", "\n").split("\n"):
        f = line.split("|")
        if len(f) < 3 or f[1] not in ("switch", "drag", "move") or ": " not in f[2]:
            continue
        slot = f[2].split(": ")[0]
        if f[1] == "move":
            if len(f) > 3 and f[3].strip() and slots.get(slot):
                uses.append((slot[:2], slots[slot], f[3].strip()))
        else:
            slots[slot] = f[3].split(",")[0].strip() if len(f) > 3 else None
    return uses


def test_moves_belong_to_the_species_in_the_slot(spark):
    draw = random.Random(6)
    kinds = ["|switch|p1a: Nick|Aro, L50|100", "|switch|p2a: Bel|Bel|100", "|drag|p1a: Zed|Bel, M|9", "|move|p1a: Nick|Ember|p2a: Bel", "|move|p2a: Bel| Surf ", "|move|p2a: Bel||x",
             "|move|p1b: Other|Ember", "|switch|p1a: Gone", "|move|p1a", "|move|Nick|Ember", "|switch|p2a: Bel|  ,x", "|c|p1|move|p1a: Nick|Ember", "x|move|p1a: Nick|Ice", "|win|someone", "|-move|p1a: N|Ember"]
    logs = [(f"r{i}", dt.datetime(2025, 1, 1 + i % 3), draw.choice(["\n", "\r\n", "\r"]).join(draw.choice(kinds) for _ in range(draw.randrange(30)))) for i in range(80)]
    logs += [("r1", dt.datetime(2026, 1, 1), kinds[0] + "\n" + kinds[3]), ("unrated", dt.datetime(2025, 1, 1), kinds[0] + "\n" + kinds[3])]
    results = [(f"r{i}", "even" if i % 2 else "odd", (None, "p1", "p2")[i % 3]) for i in range(80)]
    latest, expected = {r: log for r, _, log in logs}, defaultdict(lambda: [0, 0, 0])
    for replay, format_id, winner in results:
        for (side, pokemon, move), n in Counter(plain_moves(latest[replay])).items():
            sums = expected[format_id, pokemon, move]
            sums[0], sums[1], sums[2] = sums[0] + n, sums[1] + 1, sums[2] + (side == winner)
    got = R.replay_move_usage(spark.createDataFrame(results, "replay_id string, format_id string, winner string"),
                              spark.createDataFrame(logs, "replay_id string, fetched_at timestamp, log string"))
    assert rows(got) == srt((*k, *v) for k, v in expected.items())


def test_build_changes_across_gaps(spark):
    draw = random.Random(8)
    data = [(m, "f", 0, p, s, c, draw.choice([0.0, 1.0, 2.0, 5.0])) for p in "AB" for s in ("items", "moves") for m in ("2025-01", "2025-02", "2025-06", "2025-07")
            for c in ("", "a", "b", "é") if draw.random() < 0.6]
    shares = defaultdict(dict)
    for m, _, _, p, s, c, w in data:
        total = sum(x[6] for x in data if (x[0], x[3], x[4]) == (m, p, s))
        if total:
            shares[p, s, m][c] = w / total
    expected = {}
    for p, s, m in shares:
        earlier = [x for x in shares if x[:2] == (p, s) and x[2] < m]
        if earlier:
            then, now = shares[max(earlier)], shares[p, s, m]
            change = {c: round(now.get(c, 0) - then.get(c, 0), 9) for c in then | now}
            up, down = max(change.values()), min(change.values())
            best = lambda v: min(c for c in change if change[c] == v)
            expected[m, p, s] = (max(earlier)[2], pytest.approx(sum(map(abs, change.values())) / 2), best(up) if up > 0 else None, best(down) if down < 0 else None)
    frame = spark.createDataFrame(data, "month string, format_id string, elo_tier long, pokemon string, section string, choice string, usage_pct double")
    got = {(r.month, r.pokemon, r.section): (r.prev_month, r["shift"], r.top_gain, r.top_loss) for r in N.build_changes(frame).collect()}
    assert got == expected and len(got) > 5


def test_forecast_beats_last_month(spark):
    draw = random.Random(9)
    level = {p: draw.uniform(-3, 3) for p in range(40)}
    data = [(f"2025-{m:02}", "f", t, f"P{p}", 2.7 ** (level[p] + draw.gauss(0, 0.7))) for m in range(1, 13) for t in (0, 1500) for p in level]
    usage = spark.createDataFrame(data, "month string, format_id string, elo_tier long, pokemon string, usage_pct double")
    real = {(t, p): x for m, _, t, p, x in data if m == "2025-12"}
    got = forecast.usage_forecast(usage, "2025-12").collect()
    assert {r.month for r in got} == {"2025-12"} and len(got) == len(real)
    error = lambda column: sum(abs(r[column] - real[r.elo_tier, r.pokemon]) for r in got)
    assert error("forecast_pct") < 0.9 * error("last_usage_pct")
    single = forecast.usage_forecast(usage.filter("month = '2025-12'")).collect()
    assert {r.month for r in single} == {"2026-01"} and all(abs(r.forecast_pct - r.last_usage_pct) < 1e-9 for r in single)


HEAD = " | Rank | Pokemon | Usage % | Raw | % | Real | % |"
USAGE = [(" | 9 | Early | 1% | 1 | 1% | 1 | 1% |", "early"), (" | x | Early | 1% | 1 | 1% | 1 | 1% |", 0), ("no bar", 0), (HEAD, 0), (" + ---- +", 0), ("+ ---- | +", 0),
         (" | 1 | Aro | 1% | 1,000 | 1% | 0 | 0% |", "repeated"), (" | 2 | Aro | 1% | 1 | 1% | 1 | 1% |", None), (" | 3 | Bel | 1% | ? | 1% | 1 | 1% |", "number"),
         (" | 4 | Cyd | 1% | 1 | 1% | 1", "number"), (" | 5 | Few | 1%", "fields"), (" | top | Aro | 1% | 1 | 1% | 1 | 1% |", "rank"), (HEAD, 0), (" | 6 | Bel | n/a | 1 | 1% | 1 | 1% |", "number")]


def test_every_reason_for_a_rejected_line(spark):
    def judged(kind, *bodies):
        docs = spark.createDataFrame([("2025-06", f"f{i}", 0, b) for i, b in enumerate(bodies)], "month string, format_id string, elo_tier long, body string")
        return rows(P.judged_lines(docs, kind), "format_id", "line_no", "line", "reason"), docs

    marked = [(i, line, "repeated" if i == 8 else reason) for i, (line, reason) in enumerate(USAGE) if reason != 0]
    got, docs = judged("usage", "\r\n".join(line for line, _ in USAGE), USAGE[0][0])
    assert got == srt([("f0", *x) for x in marked] + [("f1", 0, USAGE[0][0], "early")])
    # Lines that load are as many as the rows of the table.
    assert P.usage_stats(docs).count() == sum(r[3] in (None, "number") for r in got)
    got, _ = judged("leads", HEAD + "\n | 1 | Aro | 5% | 3 | 1% |\n | 2 | Bel | 5%\n | 2 | Bel | 5% | |")
    assert [r[3] for r in got] == [None, "fields", "number"]
    got, _ = judged("metagame", "rain....1%\nrain.....2%\n sun....3%\nfog...1.2.3%\nStalliness 3\nhail 4% \n")
    assert [(r[1], r[3]) for r in got] == [(0, "repeated"), (1, None), (2, "share"), (3, "share"), (5, "share")]


def with_later_months(spark, root, target):
    """The tables of `root`, in which one snapshot of chaos reports landed in several months; those reports are made-up copies."""
    for name in RAW_TABLES:
        table = spark.read.parquet(f"{root}/{name}.parquet")
        if name == "chaos_reports":
            # The listings of all months name this snapshot.
            table = table.unionByName(table.withColumn("path", F.regexp_replace("path", "[^/]+$", "gen9kaka-1500.json")))
        table.write.parquet(f"{target}/{name}.parquet")
    return target


def test_jobs_over_all_tables(spark, data_dir, scratch):
    for root in (with_later_months(spark, f"{data_dir}/{name}", f"{scratch}/{name}") for name in ("sf0.01", "odd")):
        # Few battles were collected here, so that no core need recur.
        assert jobs.team_cores(spark, root).columns == ["format_id", "core", "size", "teams", "wins"]
        for job in (jobs.replay_move_usage, jobs.build_changes, jobs.usage_forecast, jobs.rejected_report_lines):
            assert job(spark, root).count() > 0, job.__name__
