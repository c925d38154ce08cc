"""Dashboard datasets, sinks and the win model, against brute-force versions."""

import json
import os

import pytest
from pyspark.sql import functions as F

from ladderlake.operators import analytics as N
from ladderlake.operators import battles as B
from ladderlake.operators import model as M
from ladderlake.plans import export as E
from ladderlake.plans.derived import Derived
from ladderlake.schemas import TABLES
from ladderlake.sources.raw import RawZone

from .conftest import rows, srt

SNAP = ("2026-06", "gen9ou", 0)


@pytest.fixture(scope="module")
def d(spark, sf001):
    return Derived(RawZone(spark, sf001))


def _snap(pdf):
    return pdf[(pdf.month == SNAP[0]) & (pdf.format_id == SNAP[1]) & (pdf.elo_tier == SNAP[2])]


def test_top_teammates_items_and_breakdown(d):
    u = _snap(d.usage_stats.toPandas())
    lead = u.sort_values(["rank", "pokemon"]).pokemon.iloc[0]
    tm = _snap(d.chaos_table("teammates").toPandas())
    exp = tm[tm.pokemon1 == lead].sort_values(["usage_pct", "pokemon2"], ascending=[False, True]).head(10)
    got = N.top_teammates(d.chaos_table("teammates"), d.usage_stats).orderBy("position").collect()
    assert [r["pokemon2"] for r in got] == list(exp.pokemon2)
    it = _snap(d.chaos_table("items").toPandas())
    exp = it[it.pokemon == lead].sort_values(["usage_pct", "item"], ascending=[False, True]).head(10)
    got = N.top_items(d.chaos_table("items"), d.usage_stats).orderBy("position").collect()
    assert [r["item"] for r in got] == list(exp.item)
    mg = _snap(d.metagame.toPandas()).sort_values(["usage_pct", "playstyle"], ascending=[False, True])
    got = N.metagame_breakdown(d.metagame).orderBy("position").collect()
    assert [r["playstyle"] for r in got] == list(mg.playstyle)


def test_metagame_evolution_fills_zeros(d):
    m = d.metagame.toPandas()
    exp = []
    for (fmt, tier), g in m.groupby(["format_id", "elo_tier"]):
        shares = {(r.month, r.playstyle): r.usage_pct for r in g.itertuples()}
        for month in set(g.month):
            for style in set(g.playstyle):
                exp.append((month, fmt, int(tier), style, shares.get((month, style), 0.0)))
    assert rows(N.metagame_evolution(d.metagame)) == srt(exp)


def test_teammate_network_and_choices(d):
    tm = d.chaos_table("teammates").toPandas()
    edges = {}
    for r in tm.itertuples():
        if r.pokemon1 != r.pokemon2:
            k = (r.month, r.format_id, r.elo_tier)
            edges.setdefault(k + (r.pokemon1,), []).append((r.pokemon2, r.usage_pct))
            edges.setdefault(k + (r.pokemon2,), []).append((r.pokemon1, r.usage_pct))
    exp = []
    for key, lst in edges.items():
        ranked = sorted(lst, key=lambda x: (-x[1], x[0]))
        for i, (p, w) in enumerate(ranked, 1):
            exp.append(key + (p, len(lst), i))
    got = rows(N.teammate_network(d.chaos_table("teammates")), "month", "format_id", "elo_tier",
               "pokemon", "partner", "degree", "partner_rank")
    assert got == srt(exp)
    mv = d.chaos_table("moves").toPandas()
    totals = mv.groupby(["month", "format_id", "elo_tier", "pokemon"]).usage_pct.sum()
    for r in N.choice_distribution(d.chaos_table("moves"), "move").collect():
        t = totals[(r["month"], r["format_id"], r["elo_tier"], r["pokemon"])]
        assert (r["share"] is None) if t == 0 else abs(r["share"] - r["weight"] / t) < 1e-12


def test_counter_heatmap_grid(d):
    c = _snap(d.chaos_table("checks_counters").toPandas())
    top = (c.groupby("counter_pokemon").size().reset_index(name="n")
           .sort_values(["n", "counter_pokemon"], ascending=[False, True]).head(10).counter_pokemon)
    vals = {(r.pokemon, r.counter_pokemon): (None if r.ko_pct != r.ko_pct else r.ko_pct)
            for r in c.itertuples()}
    exp = [(p, k, vals.get((p, k))) for p in set(c.pokemon) for k in top]
    got = rows(N.counter_heatmap(d.chaos_table("checks_counters")))
    assert got == srt(exp)


def test_profile_comparison_and_leads(d):
    prof = {tuple(r[:4]): r for r in N.pokemon_profile(
        d.chaos_table("pokemon_details"), d.usage_stats, d.chaos_table("abilities"),
        d.chaos_table("items"), d.chaos_table("moves"), d.chaos_table("tera_types"),
        d.chaos_table("checks_counters")).collect()}
    it = d.chaos_table("items").toPandas()
    for k, g in it.groupby(["month", "format_id", "elo_tier", "pokemon"]):
        best = g.sort_values(["usage_pct", "item"], ascending=[False, True]).item.iloc[0]
        assert prof[k]["top_item"] == best
    assert len(prof) == d.chaos_table("pokemon_details").count()
    from ladderlake.operators import chaos as C
    one_pass = N.pokemon_profile_from_entries(C.entry_favourites(d.entries), d.usage_stats)
    assert rows(one_pass) == srt([tuple(r) for r in prof.values()])
    u = d.usage_stats.toPandas()
    lo = u[u.elo_tier == 0].set_index(["month", "format_id", "pokemon"])
    hi = u[u.elo_tier == 1825].set_index(["month", "format_id", "pokemon"])
    keys = set(lo.index) | set(hi.index)
    got = {tuple(r[:3]): r for r in N.elo_comparison(d.usage_stats).collect()}
    assert set(got) == keys
    for k in keys & set(hi.index) & set(lo.index):
        assert got[k]["rank_shift"] == lo.loc[k]["rank"] - hi.loc[k]["rank"]
    lv = N.lead_vs_usage(d.usage_stats, d.leads)
    assert lv.count() == d.usage_stats.join(d.leads, ["month", "format_id", "elo_tier", "pokemon"]).count()


def test_replay_vs_ladder(d):
    reps = d.replays.toPandas()
    reps = reps[reps.month != ""]
    teams = d.replay_teams.toPandas().merge(reps[["replay_id", "format_id", "month"]], on="replay_id")
    battles = reps.groupby(["format_id", "month"]).size()
    sides = teams.groupby(["format_id", "month", "pokemon"]).size()
    for lineups in (d.lineups, B.replay_lineups(d.replays, d.replay_teams)):
        got = {(r[0], r[1], r[2]): r for r in B.replay_vs_ladder_usage(lineups, d.usage_stats).collect()}
        assert set(got) == set(sides.index)
        for k, n in sides.items():
            assert got[k]["sides"] == n and got[k]["battles"] == battles[(k[0], k[1])]
            assert abs(got[k]["replay_pct"] - 100.0 * n / (2 * battles[(k[0], k[1])])) < 1e-9


def test_csv_round_trip_keeps_quotes_breaks_and_empties(spark, scratch):
    # Made-up rows with awkward text for the sink.
    data = [("2024-01", "gen9ou", 0, 'Mr. "Mime", Jr', 1, 1.5, 2, 0.5, 3, 0.25),
            ("2024-01", "gen9ou", 0, "line\nbreak", 2, 1.0, 1, 1.0, 1, 1.0),
            ("2024-01", "gen9ou", 0, "", 3, 0.0, 0, 0.0, 0, 0.0),
            ("2024-01", "gen9ou", 0, None, 4, 0.0, 0, 0.0, 0, 0.0),
            ("2024-01", "gen9uu", 0, "other format", 1, 0.0, 0, 0.0, 0, 0.0)]
    df = spark.createDataFrame(data, TABLES["usage_stats"])
    out = os.path.join(scratch, "csv")
    E.export_csv(df, "gen9ou", out)
    back = E.read_csv(spark, out, df.schema)
    assert rows(back) == rows(df.filter("format_id = 'gen9ou'"))
    text = "".join(open(os.path.join(out, f), encoding="utf-8").read()
                   for f in sorted(os.listdir(out)) if f.endswith(".csv"))
    assert text.startswith("month,format_id,elo_tier,pokemon,")
    assert '"Mr. ""Mime"", Jr"' in text and '"line\nbreak"' in text and ',"",' in text


def test_jsonl_writes_nulls(spark, scratch):
    df = spark.createDataFrame([("r1", "gen9ou", 1500, "Ann", None, 0, "")], TABLES["replays"])
    out = os.path.join(scratch, "jsonl")
    E.export_jsonl(df, out)
    lines = [json.loads(line) for f in os.listdir(out) if f.endswith(".json")
             for line in open(os.path.join(out, f), encoding="utf-8")]
    assert lines == [{"replay_id": "r1", "format_id": "gen9ou", "rating": 1500, "player1": "Ann",
                      "player2": None, "uploadtime": 0, "month": ""}]
    assert rows(E.read_jsonl(spark, out, df.schema)) == rows(df)


def test_win_model_beats_guessing_on_held_out_replays(spark):
    # Made-up battles where one pokemon decides the result, to check the model learns it.
    import random
    rnd = random.Random(7)
    pool = [f"Mon{i}" for i in range(30)]
    data = []
    for i in range(3000):
        a, b = rnd.sample(pool, 3), rnd.sample(pool, 3)
        if "Mon0" in a and "Mon0" in b:
            continue
        winner = "p1" if "Mon0" in a else ("p2" if "Mon0" in b else rnd.choice(["p1", "p2"]))
        roster = [("p1", x) for x in a] + [("p2", x) for x in b]
        data.append((f"r{i}", "gen9ou", 1600, roster, winner))
    results = spark.createDataFrame(
        data, "replay_id string, format_id string, rating long, "
              "roster array<struct<side:string,pokemon:string>>, winner string")
    pred = M.replay_win_model(results).toPandas()
    acc = (pred.winner == pred.predicted).mean()
    base = max((pred.winner == "p1").mean(), (pred.winner == "p2").mean())
    assert len(pred) > 300 and acc > base + 0.1


def test_spread_natures(d):
    sp = d.chaos_table("spreads").toPandas()
    exp = []
    for k, g in sp.groupby(["month", "format_id", "elo_tier", "pokemon"], dropna=False):
        total = g.usage_pct.sum()
        for nature, h in g.groupby(g.nature.fillna("<none>")):
            w = h.usage_pct.sum()
            exp.append((k[0], k[1], int(k[2]), k[3], None if nature == "<none>" else nature, len(h),
                        round(w, 6), None if total == 0 else round(w / total, 9)))
    got = [tuple(r[:6]) + (round(r[6], 6), None if r[7] is None else round(r[7], 9))
           for r in N.spread_natures(d.chaos_table("spreads")).collect()]
    assert srt(got) == srt(exp)
