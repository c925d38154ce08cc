"""Counters, player strength, turning points and substitutes against plain versions. All rows are made up."""

import datetime as dt
import math
import random
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from ladderlake import jobs
from ladderlake.operators import replays as R
from ladderlake.operators import strength, substitutes, turning

from .conftest import rows, srt


def plain_encounters(log):
    """Every pair of slots is followed on its own."""
    species, faced = {}, {}
    out = []

    def end(slot, how):
        for pair in [p for p in faced if slot in p]:
            a, b = pair
            names = faced.pop(pair)
            out.append((names[0], names[1], how if a == slot else ""))
            out.append((names[1], names[0], how if b == slot else ""))
        species.pop(slot, None)

    for line in log.split("\n"):
        f = line.split("|")
        if len(f) < 3 or f[1] not in ("switch", "drag", "faint", "-damage") or ": " not in f[2]:
            continue
        slot = f[2].split(": ")[0]
        if f[1] == "faint" or f[1] == "-damage" and len(f) > 3 and f[3].replace("/", " ").split(" ")[0] == "0":
            end(slot, "ko")
        elif f[1] in ("switch", "drag"):
            end(slot, "switch" if f[1] == "switch" else "")
            name = f[3].split(",")[0].strip() if len(f) > 3 else ""
            if name:
                species[slot] = name
                for other, theirs in species.items():
                    if other[1] != slot[1] and theirs != name:
                        faced[slot, other] = (name, theirs)
    for slot in list(species):
        end(slot, "")
    return out


def test_encounters_end_by_knock_out_or_switch(spark):
    draw = random.Random(3)
    kinds = [f"|{tag}|{slot}: Nick|{name}|100" for tag in ("switch", "drag") for slot in ("p1a", "p1b", "p2a", "p2b") for name in ("Aro, L50", "Bel", "Cyd", "")]
    kinds += [f"|{line}" for s in ("p1a", "p1b", "p2a") for line in (f"faint|{s}: N", f"-damage|{s}: N|0 fnt", f"-damage|{s}: N|0/100", f"-damage|{s}: N|0.5/100", f"-damage|{s}: N|50/100", f"-damage|{s}: N")]
    logs = [(f"r{i}", dt.datetime(2025, 1, 1), "\n".join(draw.choice(kinds) for _ in range(draw.randrange(60)))) for i in range(60)]
    results = [(f"r{i}", ("2025-01", "")[i % 2], "f") for i in range(60)]
    seen = defaultdict(list)
    for (_, month, format_id), (_, _, log) in zip(results, logs):
        for a, b, how in plain_encounters(log):
            seen[month, format_id, a, b].append(how)
    expected = [(*k, float(len(v)), v.count("ko") / len(v), v.count("switch") / len(v)) for k, v in seen.items()]
    got = rows(R.replay_counters(spark.createDataFrame(results, "replay_id string, month string, format_id string"),
                                 spark.createDataFrame([*logs, ("r1", dt.datetime(2024, 1, 1), "\n".join(kinds))], "replay_id string, fetched_at timestamp, log string")))
    assert got == srt(expected) and any(x[5] for x in got) and any(x[6] for x in got)
    assert all(x[4] == next(y[4] for y in got if y[:4] == (*x[:2], x[3], x[2])) for x in got)


def test_strengths_explain_the_wins(spark):
    draw = random.Random(5)
    games = [("big", *draw.sample([f"P{i}" for i in range(30)], 2), draw.choice(["p1", "p1", "p2"])) for _ in range(400)]
    # One player meets everybody, and one has won very often.
    games += [("big", "hot", f"P{i % 30}", draw.choice(["p1", "p2"])) for i in range(150)] + [("small", "ace", "prey", "p1")] * 60
    games += [("small", "", "prey", "p1"), ("small", "ace", "ace", "p1"), ("small", "ace", "prey", None), ("empty", None, "prey", "p2")]
    frame = spark.createDataFrame(games, "format_id string, player1 string, player2 string, winner string")
    got = {(r.format_id, r.player): r for r in strength.player_strength(frame, 1e-6).collect()}
    played = [g for g in games if g[3] and g[1] and g[2] and g[1] != g[2]]
    assert set(got) == {(g[0], p) for g in played for p in g[1:3]}
    for (format_id, player), r in got.items():
        mine = [g for g in played if g[0] == format_id and player in g[1:3]]
        wins = sum(g[1 if g[3] == "p1" else 2] == player for g in mine)
        others = [got[format_id, g[2] if g[1] == player else g[1]].strength for g in mine]
        assert (r.games, r.wins) == (len(mine), wins)
        assert sum(r.strength / (r.strength + t) for t in others) + 2 * r.strength / (r.strength + 1) == pytest.approx(wins + 1, abs=1e-5)
    assert strength.player_strength(frame.limit(0)).count() == 0


def test_turning_points_by_trying_every_day(spark):
    draw = random.Random(7)
    results = []
    for i in range(150):
        day = draw.choice([3, 4, 7, 8, 9, 20])
        roster = [(s, p) for s in ("p1", "p2") for p in "ABCD" if draw.random() < (0.8 if (p == "A") == (day > 7) else 0.3)]
        results.append(("f", day * 86400 + draw.randrange(86400), roster))
    results += [("one day", 86400, [("p1", "A")]), ("f", 0, [("p1", "Z")]), ("f", None, [("p1", "Z")])]
    teams = [(up // 86400, {p for s, p in roster if s == side}) for f, up, roster in results if f == "f" and up for side in {s for s, _ in roster}]

    def fit(part, p):
        k, n = sum(p in t for _, t in part), len(part)
        return sum(x * math.log(x / n) for x in (k, n - k) if x), 100 * k / n

    expected = []
    for p in "ABCD":
        splits = []
        for day in sorted({d for d, _ in teams})[1:]:
            (a, before), (b, after) = fit([t for t in teams if t[0] < day], p), fit([t for t in teams if t[0] >= day], p)
            splits.append((-round(a + b - fit(teams, p)[0], 6), day, before, after))
        gain, day, before, after = min(splits)
        expected.append(("f", p, dt.date(1970, 1, 1) + dt.timedelta(day), pytest.approx(before), pytest.approx(after), pytest.approx(-gain, abs=2e-6)))
    frame = spark.createDataFrame(results, "format_id string, uploadtime long, roster array<struct<side:string,pokemon:string>>")
    assert rows(turning.usage_turning_points(frame)) == expected


def test_substitutes_by_comparing_all_pairs(spark):
    draw = random.Random(8)
    data = [(m, "f", 0, p, move, draw.choice([0.0, 1.0, 2.0, 1e200])) for m in ("2025-01", "2025-02") for p in "ABCDEFGé" for move in ("", "a", "b", "c", "d") if draw.random() < 0.5]
    # Twins tie, and a pokemon alone with its move has no substitute.
    data += [("2025-01", "f", 0, p, move, w * 3 if p == "Y" else w) for p in "XY" for move, w in (("a", 1.0), ("b", 2.0))] + [("2025-01", "f", 0, "Lone", "own", 1.0)]
    held = defaultdict(dict)
    for m, _, _, p, move, w in data:
        if w > 0:
            held[m, p][move] = w
    expected = []
    for (m, p), mine in held.items():
        norm = lambda x: math.hypot(*x.values())
        alike = [(-round(sum(mine[c] / norm(mine) * (theirs[c] / norm(theirs)) for c in mine.keys() & theirs.keys()), 9), q)
                 for (n, q), theirs in held.items() if n == m and q != p]
        expected += [(m, "f", 0, p, q, pytest.approx(-x, abs=2e-9), i) for i, (x, q) in enumerate(sorted(alike)[:3], 1) if x < 0]
    got = substitutes.pokemon_substitutes(spark.createDataFrame(data, "month string, format_id string, elo_tier long, pokemon string, move string, usage_pct double"), 3)
    order = lambda x: (x[0], x[3], x[6])
    assert sorted(map(tuple, got.collect()), key=order) == sorted(expected, key=order)


def test_jobs_over_all_tables(spark, data_dir):
    for root in (f"{data_dir}/sf0.01", f"{data_dir}/odd"):
        for job in (jobs.replay_counters, jobs.player_strength, jobs.usage_turning_points, jobs.pokemon_substitutes):
            assert job(spark, root).count() > 0, job.__name__


def test_a_worker_unpacks_few_logs_at_a_time():
    # Made-up logs, more than a worker may hold at once.
    n = 2 * R.LOGS + 5
    logs = pa.RecordBatch.from_pydict({"replay_id": [str(i) for i in range(n)], "fetched_at": [None] * n, "log": ["|switch|p1a: A|Abc, L50|1\n|move|p1a: A|Hit|x"] * n})
    sizes, counts = zip(*((b.num_rows, b.column(2).to_pylist()) for b in R.counted_logs([logs], R.moves_used, ["side", "pokemon", "move"])))
    assert sizes == (R.LOGS, R.LOGS, 5)
    assert all(c == [{"side": "p1", "pokemon": "Abc", "move": "Hit", "n": 1}] for part in counts for c in part)
