"""Append-only report tables: chosen loads, untouched files, stops, compaction, real files and streams. All rows are made up."""

import datetime as dt
import gzip
import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from ladderlake import jobs
from ladderlake.operators import chaos as C
from ladderlake.operators import reports as P
from ladderlake.plans.loads import KIND_TABLES, RECORDS, ReportLoads
from ladderlake.schemas import RAW_REPORT, columns
from ladderlake.sources.raw import LandedFiles
from ladderlake.sources.reports import scan_reports

from .conftest import rows

HEAD = " | Rank | Pokemon | Usage % | Raw | % | Real | % |\n"
DAY = dt.datetime(2025, 7, 1)


def usage(*shares):
    return HEAD + "\n".join(f" | {i} | P{i} | {x}% | {i} | 1% | 1 | 1% |" for i, x in enumerate(shares, 1))


FILES = {
    "usage": [("usage/2025-06/gen9ou-0.txt", DAY, usage(40, 30)), ("usage/2025-06/gen9ou-0.txt", DAY + dt.timedelta(1), usage(50)),
              ("usage/2025-06/gen9ou-0.txt.gz", DAY + dt.timedelta(9), usage(1, 2, 3)), ("usage/2025-05/gen9ou-0.txt", None, usage(7)),
              ("usage/2025-05/gen9ou-0.txt", None, usage(8, 9)), ("usage/2025-04/gen9ou-0.txt", DAY, usage(5)),
              ("usage/2025-04/gen9ou-0.txt", DAY + dt.timedelta(1), ""), ("usage/2025-03/gen9ou-0.txt.gz", DAY, usage(6)), ("usage/readme", DAY, usage(6))],
    "leads": [("leads/2025-06/gen9ou-0.txt", DAY, HEAD + " | 1 | P1 | 9% | 3 | 1% |")],
    "metagame": [("metagame/2025-06/gen9ou-0.txt", DAY, " rain....1%\nrain....2.5%\nsun......3%")],
    "chaos": [("chaos/2025-06/gen9ou-0.json", DAY, '{"data":{"Aro":{"Raw count":3,"Items":{"x":1,"y":2},"Teammates":{"Bel":4}},"Bel":{"Teammates":{"Aro":5}}}}'),
              ("chaos/2025-06/gen9ou-0.json", DAY + dt.timedelta(2), '{"data":{"Bel":{"Raw count":"1,200","Moves":{"m":1.5}}}}'),
              ("chaos/2025-05/gen9ou-0.json", DAY, '{"data":{"Aro":{}}},"more":{"y":1}')],
}


def landed(spark, kind, part=slice(None)):
    return spark.createDataFrame([(p, t, len(b), b) for p, t, b in FILES[kind][part]], RAW_REPORT)


def defined(spark, table, files=None):
    """A table by its defining query over the chosen copies."""
    kind = next(k for k, tables in KIND_TABLES.items() if table in tables)
    docs = scan_reports(files if files is not None else landed(spark, kind), kind)
    if kind == "chaos":
        return rows(C.SECTION_TABLES[table](C.chaos_entries(docs)).select(*columns(table)))
    return rows(getattr(P, table)(docs).select(*columns(table)))


def stored_files(root):
    return {p: p.stat().st_mtime_ns for p in Path(root).rglob("*.parquet")}


def test_loads_only_add_files_and_readers_see_the_chosen_copy(spark, scratch):
    loads = ReportLoads(spark, scratch)
    # The last files come first, and everything comes twice.
    for kind in FILES:
        for part in (slice(1, None), slice(None)):
            before = stored_files(scratch)
            loads.append(kind, landed(spark, kind, part))
            assert before.items() <= stored_files(scratch).items()
    tables = ["usage_stats", "leads", "metagame", "pokemon_details", "moves"]
    seen = {t: rows(loads.read(t)) for t in tables}
    assert seen == {t: defined(spark, t) for t in tables}
    assert [r[0] for r in rows(loads.read("usage_stats").filter("month = '2025-04'"))] == []
    counts = {(r.table_name, r.month): (r.loads, r.appended_rows) for r in loads.appended_rows().collect()}
    assert counts["usage_stats", "2025-06"] == (3, 6) and counts["usage_stats", "2025-04"] == (2, 1) and counts["moves", "2025-06"] == (2, 1) and counts["moves", "2025-05"] == (1, 0)
    before = stored_files(scratch)
    loads.compact()
    assert {t: rows(loads.read(t)) for t in tables} == seen
    assert sum(loads._stored(t).filter("load_id IS NOT NULL").count() for t in RECORDS.values()) == 8
    assert loads._stored("usage_stats").filter("load_id IS NOT NULL").count() == loads.read("usage_stats").count()
    # A month without superseded loads keeps its files.
    kept = [p for p in before if "usage_stats/month=2025-03" in str(p)]
    assert kept and all(stored_files(scratch).get(p) == before[p] for p in kept)
    again = stored_files(scratch)
    loads.compact()
    assert stored_files(scratch) == again


def test_a_stopped_load_is_repeated_without_doubles(spark, scratch, monkeypatch):
    loads, write = ReportLoads(spark, scratch), ReportLoads._write

    def stopping(self, table, df, mode="append"):
        if table in ("spreads", "_chaos_loads"):
            raise InterruptedError(table)
        write(self, table, df, mode)

    monkeypatch.setattr(ReportLoads, "_write", stopping)
    with pytest.raises(InterruptedError):
        loads.append("chaos", landed(spark, "chaos"))
    monkeypatch.setattr(ReportLoads, "_write", write)
    assert loads._stored("moves").count() == 1 and loads.read("moves").count() == 0
    loads.append("chaos", landed(spark, "chaos"))
    assert loads._stored("moves").count() == 2 and rows(loads.read("moves")) == defined(spark, "moves")
    loads.compact()
    assert loads._stored("moves").count() == 1


def test_a_folder_of_real_files(spark, scratch):
    kept = {}
    for kind in FILES:
        for path, landed_at, body in FILES[kind]:
            kept[path] = max(kept.get(path, (dt.datetime.min, "")), (landed_at or dt.datetime.min, body))
    # Made up: an empty plain file next to a compressed one that has rows.
    kept |= {"leads/2025-01/gen9ou-0.txt": (DAY, ""), "leads/2025-01/gen9ou-0.txt.gz": (DAY, HEAD + " | 1 | P1 | 9% | 3 | 1% |")}
    for path, (_, body) in kept.items():
        os.makedirs(os.path.dirname(f"{scratch}/raw/{path}"), exist_ok=True)
        Path(f"{scratch}/raw/{path}").write_bytes(gzip.compress(body.encode()) if path.endswith(".gz") else body.encode())
    got = {(r.table_name, r.month): (r.row_count, r.total) for r in jobs.load_landed_files(spark, f"{scratch}/raw").collect()}
    assert got["usage_stats", "2025-06"] == (1, 50.0) and got["usage_stats", "2025-05"] == (2, 17.0) and got["usage_stats", "2025-03"] == (1, 6.0)
    assert got["pokemon_details", "2025-06"] == (1, 1200.0) and got["leads", "2025-06"] == (1, 9.0) and got["metagame", "2025-06"] == (2, 5.5)
    assert not {("leads", "2025-01"), ("usage_stats", "2025-04"), ("pokemon_details", "2025-05")} & got.keys()
    assert LandedFiles(spark, f"{scratch}/none").reports("usage").count() == 0


def test_streams_keep_all_tables_in_step(spark, scratch):
    from ladderlake.streaming.arrival import reports_on_arrival
    loads, sources = ReportLoads(spark, f"{scratch}/store"), {k: f"{scratch}/{k}" for k in ("chaos", "leads")}
    for k in sources:
        landed(spark, k, slice(0, 1)).coalesce(1).write.parquet(sources[k])
    run = lambda: reports_on_arrival(spark, sources, loads, f"{scratch}/checkpoint", max_files_per_trigger=1)
    run()
    assert rows(loads.read("items")) == defined(spark, "items", landed(spark, "chaos", slice(0, 1))) and loads.read("items").count() == 2
    landed(spark, "chaos", slice(1, None)).coalesce(1).write.mode("append").parquet(sources["chaos"])
    for _ in range(2):
        run()
        for t in ("items", "moves", "teammates", "pokemon_details"):
            assert rows(loads.read(t)) == defined(spark, t)
    assert loads.read("items").count() == 0 and loads.read("leads").count() == 1
    assert [loads._stored(RECORDS[k]).count() for k in ("chaos", "leads")] == [3, 1]


@pytest.mark.parametrize("body, found", [('{"data":{"A":{}}},"more":{"y":1}', 0), ('{"data":{"A":{}}}', 1), ('{"data":{"A":{}}},{"data":{}}', 0), ('{"data":{"A":{}}}],[1', 0)])
def test_a_body_cannot_add_members(spark, body, found):
    docs = spark.createDataFrame([("2025-06", "gen9ou", 0, body)], "month string, format_id string, elo_tier long, body string")
    assert C.chaos_entries(docs).count() == found
    assert docs.select(F.col("body")).count() == 1
