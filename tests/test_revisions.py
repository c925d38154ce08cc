"""Rules that keep odd but valid input, and writes that change one table only. All rows are made up."""

import datetime as dt

import pytest

from ladderlake.functions.text import allow_repeated_keys
from ladderlake.operators import audit as A
from ladderlake.operators import battles as B
from ladderlake.operators import chaos as C
from ladderlake.operators import graphs as G
from ladderlake.operators import replays as R
from ladderlake.plans import adhoc as Q
from ladderlake.plans import export as E
from ladderlake.plans.warehouse import Warehouse
from ladderlake.sources.raw import LandedFiles
from ladderlake.sources.reports import scan_reports

from .conftest import rows, srt

NOW = dt.datetime(2025, 7, 1)


@pytest.mark.parametrize("body, found", [
    ('{"data":{"Aro":{"Items":{"x":1},"Items":{"y":2}},"Bel":{}}}', [("Aro", '{"Items":{"y":2}}'), ("Bel", "{}")]),
    ('{"data":{"Aro":{}}} xyz', []), ('{"data":{"Aro":{}}}}', []), ("{'data':{'Aro':{}}}", []), ('{"data":[1]}', []), ("", [])])
def test_chaos_documents_are_whole_json(spark, body, found):
    allow_repeated_keys(spark)
    docs = spark.createDataFrame([("2025-06", "gen9ou", 0, body)], "month string, format_id string, elo_tier long, body string")
    assert rows(C.entries_as_json(C.chaos_entries(docs)), "pokemon", "info") == found


@pytest.mark.parametrize("body, hits", [('[{"id":"a","id":"b"}]', 2), ('[{"id":"a"}] x', 0), ("[{'id':'a'}]", 0), ('{"error":1}', 0), ("[]", 0)])
def test_search_pages_are_whole_json(spark, body, hits):
    allow_repeated_keys(spark)
    pages = [("gen9ou", 1, NOW, body), ("gen9ou", 2, NOW, '[{"id":"c"}]')]
    got = R.replay_hits(spark.createDataFrame(pages, "format_id string, page long, fetched_at timestamp, body string"))
    assert [r[0] for r in rows(got, "replay_id")] == ["b", "c"][:hits]


def test_padded_names_survive_csv(spark, scratch):
    table = spark.createDataFrame([("gen9ou", " Lead", "Trail "), ("gen9ou", "", None), ("other", "x", "y")], "format_id string, a string, b string")
    E.export_csv(table, "gen9ou", f"{scratch}/csv")
    assert rows(E.read_csv(spark, f"{scratch}/csv", table.schema)) == srt([("gen9ou", " Lead", "Trail "), ("gen9ou", "", None)])


def test_truncate_empties_one_table(spark, scratch):
    wh = Warehouse(spark, f"{scratch}/wh")
    one = spark.createDataFrame([("2025-06", "gen9ou", 0, "rain", 3.0)], "month string, format_id string, elo_tier long, playstyle string, usage_pct double")
    stored = [c for c in wh.read("metagame").columns]
    wh.append("metagame", one.toDF(*[c if c in stored else stored[i] for i, c in enumerate(one.columns)]))
    assert wh.read("metagame").count() == 1
    wh.truncate("metagame")
    assert wh.read("metagame").count() == 0 and wh.read("metagame").columns == stored


def test_many_nicknames_in_one_format(spark):
    sides = spark.createDataFrame([("f", "Aro")] * 40 + [("f", f"nick{i}") for i in range(400)], "format_id string, pokemon string")
    assert rows(B.frequent_pokemon_approx(sides, 0.05)) == [("f", "Aro", 40)]


def test_unfinished_ranks_are_an_error(spark):
    edges = spark.createDataFrame([("a", "b", 1.0), ("b", "c", 1.0), ("c", "a", 1.0), ("c", "b", 5.0)], "src string, dst string, w double")
    with pytest.raises(RuntimeError):
        G.weighted_pagerank(edges, 0.999, max_checks=1, rounds_per_check=1)


def test_missing_sources_name_both_paths(spark):
    manifest = spark.createDataFrame([("usage", "2025-06", "gen9ou", 0), ("usage", "2025-06", "gen9ou", 1500)], "source_type string, month string, format_id string, elo_tier long")
    files = spark.createDataFrame([("usage/2025-06/gen9ou-0.txt.gz", NOW, 1, "x")], "path string, modified_at timestamp, size_bytes long, body string")
    got = [r.asDict() for r in A.missing_sources(manifest, {"usage": files}).collect()]
    assert len(got) == 1 and got[0]["elo_tier"] == 1500 and "usage/2025-06/gen9ou-1500.txt.gz" in got[0].values()


def test_sql_with_arguments_and_distinct_rows(spark):
    spark.createDataFrame([(1, "a"), (1, "a"), (2, "b")], "n int, x string").createOrReplaceTempView("made_up_rows")
    text = "SELECT x FROM made_up_rows WHERE n < :top"
    assert Q.sql(spark, text, {"top": 2}).count() == 2 and Q.sql(spark, text, {"top": 2}, distinct=True).count() == 1


def test_landed_files_plain_and_compressed(spark, scratch):
    import gzip
    import os

    os.makedirs(f"{scratch}/usage/2025-06")
    with gzip.open(f"{scratch}/usage/2025-06/gen9ou-0.txt.gz", "wt") as f:
        f.write("packed")
    with gzip.open(f"{scratch}/usage/2025-06/gen9ou-1500.txt.gz", "wt") as f:
        f.write("packed")
    with open(f"{scratch}/usage/2025-06/gen9ou-0.txt", "w") as f:
        f.write("plain")
    assert rows(scan_reports(LandedFiles(spark, scratch).reports("usage"), "usage"), "elo_tier", "body") == [(0, "plain"), (1500, "packed")]
