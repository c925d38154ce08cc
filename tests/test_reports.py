"""Reports checked against brute-force pandas / Python versions over the same tables."""

import math
import re
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from ladderlake.operators import analytics as N
from ladderlake.operators import battles as B
from ladderlake.operators import graphs as G
from ladderlake.operators import reports as P
from ladderlake.plans.derived import Derived
from ladderlake.sources.raw import RawZone

from .conftest import rows, srt


@pytest.fixture(scope="module")
def d(spark, sf001):
    return Derived(RawZone(spark, sf001))


@pytest.fixture(scope="module")
def replay_frames(d):
    reps = d.replays.toPandas()
    teams = d.replay_teams.toPandas()
    winners = d.results.select("replay_id", "winner").toPandas()
    return reps, teams, winners


def test_top_usage_matches_sort(d):
    u = d.usage_stats.toPandas()
    snap = u[(u.month == "2026-06") & (u.format_id == "gen9ou") & (u.elo_tier == 0)]
    exp = snap.sort_values(["usage_pct", "pokemon"], ascending=[False, True]).head(10)
    got = N.top_usage(d.usage_stats).orderBy("position").collect()
    assert [r["pokemon"] for r in got] == list(exp.pokemon)
    assert [r["position"] for r in got] == list(range(1, len(exp) + 1))


def test_top_usage_by_snapshot(d):
    u = d.usage_stats.toPandas().sort_values(["usage_pct", "pokemon"], ascending=[False, True])
    exp = []
    for k, g in u.groupby(["month", "format_id", "elo_tier"]):
        for i, r in enumerate(g.head(10).itertuples(), 1):
            exp.append((k[0], k[1], int(k[2]), i, r.pokemon))
    got = rows(N.top_usage_by_snapshot(d.usage_stats), "month", "format_id", "elo_tier", "position",
               "pokemon")
    assert got == srt(exp)


def test_usage_trend_previous_month(d):
    u = d.usage_stats.toPandas()
    exp = []
    for _, g in u.groupby(["format_id", "elo_tier", "pokemon"]):
        g = g.sort_values("month")
        prev = None
        for r in g.itertuples():
            exp.append((r.month, r.format_id, r.pokemon, prev.month if prev is not None else None,
                        None if prev is None else prev.rank - r.rank))
            prev = r
    got = rows(N.usage_trend(d.usage_stats), "month", "format_id", "pokemon", "prev_month", "rank_change")
    assert got == srt(exp)


def test_win_rates_and_matchups(replay_frames, d):
    reps, teams, _ = replay_frames
    t = teams.merge(reps[["replay_id", "format_id"]], on="replay_id")
    agg = defaultdict(lambda: [0, 0])
    for r in t.itertuples():
        agg[(r.format_id, r.pokemon)][0] += 1
        agg[(r.format_id, r.pokemon)][1] += r.won
    got = {(r[0], r[1]): (r[2], r[3]) for r in
           B.replay_win_rates(B.side_rows(d.replays, d.replay_teams)).collect()}
    assert got == {k: tuple(v) for k, v in agg.items()}
    m = defaultdict(lambda: [0, 0])
    for rid, g in t.groupby("replay_id"):
        if g.won.max() != 1:
            continue
        for a in g.itertuples():
            for b in g.itertuples():
                if a.side != b.side and a.pokemon != b.pokemon:
                    m[(a.format_id, a.pokemon, b.pokemon)][0] += 1
                    m[(a.format_id, a.pokemon, b.pokemon)][1] += a.won
    for lineups in (d.lineups, B.replay_lineups(d.replays, d.replay_teams)):
        got = {(r[0], r[1], r[2]): (r[3], r[4]) for r in B.matchup_win_rates(lineups).collect()}
        assert got == {k: tuple(v) for k, v in m.items()}


def test_teammate_pairs(replay_frames, d):
    reps, teams, _ = replay_frames
    t = teams.merge(reps[["replay_id", "format_id"]], on="replay_id")
    m = defaultdict(lambda: [0, 0])
    for _, g in t.groupby(["replay_id", "side"]):
        names = sorted(set(g.pokemon))
        won = int(g.won.max())
        fmt = g.format_id.iloc[0]
        for i, a in enumerate(names):
            for b in names[i + 1:]:
                m[(fmt, a, b)][0] += 1
                m[(fmt, a, b)][1] += won
    for lineups in (d.lineups, B.replay_lineups(d.replays, d.replay_teams)):
        got = {(r[0], r[1], r[2]): (r[3], r[4]) for r in B.replay_teammate_pairs(lineups).collect()}
        assert got == {k: tuple(v) for k, v in m.items()}


def test_player_and_format_activity(replay_frames, d):
    reps, _, winners = replay_frames
    r = reps.merge(winners, on="replay_id", how="left")
    per = defaultdict(lambda: {"ids": set(), "wins": set(), "ups": [], "ratings": [], "formats": set()})
    for x in r.itertuples():
        for side, name in (("p1", x.player1), ("p2", x.player2)):
            if not name:
                continue
            p = per[name]
            p["ids"].add(x.replay_id)
            if x.winner == side:
                p["wins"].add(x.replay_id)
            if x.uploadtime and x.uploadtime > 0:
                p["ups"].append(int(x.uploadtime))
            p["ratings"].append(x.rating)
            p["formats"].add(x.format_id)
    got = {g["player"]: g for g in B.player_activity(B.with_winners(d.replays, d.results)).collect()}
    assert set(got) == set(per)
    for name, p in per.items():
        g = got[name]
        assert (g["battles"], g["wins"], g["formats"]) == (len(p["ids"]), len(p["wins"]), len(p["formats"]))
        assert g["first_upload"] == (min(p["ups"]) if p["ups"] else None)
        assert g["max_rating"] == max(p["ratings"])
    fa = {(x["format_id"], x["month"]): x for x in B.format_activity(d.results).collect()}
    for (fmt, month), g in r.groupby(["format_id", "month"]):
        names = {n for n in list(g.player1) + list(g.player2) if n}
        x = fa[(fmt, month)]
        assert (x["battles"], x["players"], x["decided"]) == (len(g), len(names), int(g.winner.notna().sum()))
        assert math.isclose(x["avg_rating"], g.rating.mean())


def test_sketches_within_bounds(replay_frames, d):
    reps, teams, _ = replay_frames
    for x in B.replay_rating_quantiles(d.replays).collect():
        ratings = np.sort(reps[reps.format_id == x["format_id"]].rating.to_numpy())
        n = len(ratings)
        assert x["n"] == n
        for q, v in ((0.5, x["p50"]), (0.9, x["p90"]), (0.99, x["p99"])):
            assert v in ratings
            assert (ratings <= v).sum() >= (q - 0.01) * n
            assert (ratings < v).sum() <= (q + 0.01) * n
    for x in B.distinct_players_approx(d.replays).collect():
        g = reps[(reps.format_id == x["format_id"]) & (reps.month == x["month"])]
        exact = len({n for n in list(g.player1) + list(g.player2) if n})
        assert abs(x["players"] - exact) <= (1 if exact < 20 else 0.05 * exact)
    t = teams.merge(reps[["replay_id", "format_id"]], on="replay_id")
    got = {(x[0], x[1]): x[2] for x in B.frequent_pokemon_approx(d.sides).collect()}
    for fmt, g in t.groupby("format_id"):
        total = len(g)
        for name, f in g.pokemon.value_counts().items():
            if f >= 0.01 * total:
                assert f - 0.005 * total <= got[(fmt, name)] <= f
            if f < 0.005 * total:
                assert (fmt, name) not in got


def test_teammate_clusters_match_bfs(d):
    tm = d.chaos_table("teammates").toPandas()
    s = tm[(tm.month == "2026-06") & (tm.format_id == "gen9ou") & (tm.elo_tier == 0)]
    for min_weight in (2000.0, 3500.0):
        nodes = set(s.pokemon1) | set(s.pokemon2)
        adj = defaultdict(set)
        for r in s.itertuples():
            if r.pokemon1 != r.pokemon2 and r.usage_pct >= min_weight:
                adj[r.pokemon1].add(r.pokemon2)
                adj[r.pokemon2].add(r.pokemon1)
        label = {}
        for n in nodes:
            seen, todo = {n}, [n]
            while todo:
                for m in adj[todo.pop()]:
                    if m not in seen:
                        seen.add(m)
                        todo.append(m)
            label[n] = (min(seen), len(seen))
        got = {r[0]: (r[1], r[2]) for r in
               G.teammate_clusters(d.chaos_table("teammates"), min_weight=min_weight).collect()}
        assert got == label


def test_rounds_tell_the_planner_their_real_size(spark, capsys):
    sums = spark.range(100).withColumn("x", F.lit(1.0))
    for _ in range(6):
        sums = G._cut(sums.join(sums.withColumnRenamed("x", "y"), "id").select("id", (F.col("x") + F.col("y")).alias("x")))
    sums.explain("cost")
    assert re.search(r"sizeInBytes=[\d.]+ (B|KiB)\b", capsys.readouterr().out)
    assert sums.agg(F.count("id"), F.min("x"), F.max("x")).first() == (100, 64.0, 64.0)


def test_counter_rank_solves_the_equation(d):
    c = d.chaos_table("checks_counters").toPandas()
    s = c[(c.month == "2026-06") & (c.format_id == "gen9ou") & (c.elo_tier == 0) & (c.score > 0)
          & (c.pokemon != c.counter_pokemon)]
    names = sorted(set(s.pokemon) | set(s.counter_pokemon))
    idx = {n: i for i, n in enumerate(names)}
    n, dmp = len(names), 0.85
    w = np.zeros((n, n))
    for r in s.itertuples():
        w[idx[r.pokemon], idx[r.counter_pokemon]] += r.score
    out = w.sum(axis=1)
    m = np.zeros((n, n))
    for u in range(n):
        m[:, u] = w[u] / out[u] if out[u] > 0 else 1.0 / n
    exact = np.linalg.solve(np.eye(n) - dmp * m, np.full(n, (1 - dmp) / n))
    got = {r[0]: r[1] for r in G.counter_rank(d.chaos_table("checks_counters")).collect()}
    assert set(got) == set(names)
    for name in names:
        assert abs(got[name] - exact[idx[name]]) < 1e-9
    assert abs(sum(got.values()) - 1.0) < 1e-9


def test_counter_replay_agreement(spark, replay_frames, d):
    reps, teams, _ = replay_frames
    counters = d.chaos_table("checks_counters")
    pick = (counters.filter(F.col("pokemon") != F.col("counter_pokemon"))
            .orderBy("month", "format_id", "elo_tier", "pokemon", "counter_pokemon").first())
    fmt, month, prey, counter = pick["format_id"], pick["month"], pick["pokemon"], pick["counter_pokemon"]
    # Made-up replays that pit the counter against the pokemon: each side wins once, one is undecided.
    made = [("made1", [("p1", counter, 1), ("p2", prey, 0)]), ("made2", [("p1", prey, 1), ("p2", counter, 0)]),
            ("made3", [("p1", counter, 0), ("p2", prey, 0)])]
    lineups = d.lineups.unionByName(spark.createDataFrame(
        [(rid, fmt, month, team) for rid, team in made], d.lineups.schema))
    t = teams.merge(reps[["replay_id", "format_id", "month"]], on="replay_id")
    t = pd.concat([t, pd.DataFrame([(rid, side, name, won, fmt, month) for rid, team in made
                                    for side, name, won in team], columns=t.columns)])
    h2h = defaultdict(lambda: [0, 0])
    for _, g in t.groupby("replay_id"):
        if g.won.max() != 1:
            continue
        for a in g.itertuples():
            for b in g.itertuples():
                if a.side != b.side and a.pokemon != b.pokemon:
                    h2h[(a.format_id, a.month, a.pokemon, b.pokemon)][0] += 1
                    h2h[(a.format_id, a.month, a.pokemon, b.pokemon)][1] += a.won
    got = B.counter_replay_agreement(counters, lineups).toPandas()
    assert len(got) == counters.count()
    met = 0
    for r in got.itertuples():
        games, wins = h2h.get((r.format_id, r.month, r.counter_pokemon, r.pokemon), (0, 0))
        assert (r.games, r.counter_wins) == (games, wins)
        if games:
            met += 1
            assert math.isclose(r.counter_win_rate, wins / games)
        else:
            assert r.counter_win_rate is None or math.isnan(r.counter_win_rate)
    assert met > 0
    tables = B.counter_replay_agreement(counters, B.replay_lineups(d.replays, d.replay_teams))
    assert rows(tables) == rows(B.counter_replay_agreement(counters, d.lineups))


def test_the_header_is_looked_for_once_for_a_report(spark):
    docs = spark.createDataFrame([("2024-01", "gen9ou", 0, "x")], "month string, format_id string, elo_tier long, body string")
    for parsed in (P.usage_stats(docs), P.leads(docs), P.judged_lines(docs, "usage")):
        plan = parsed._jdf.queryExecution().optimizedPlan().toString()
        assert "transform(" in plan and "transform(" not in plan[:plan.index("Generate")]
