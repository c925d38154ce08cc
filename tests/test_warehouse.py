"""Warehouse loads: idempotent reruns, healing after a stop, reloads and streaming."""

import os

import pytest
from pyspark.sql import functions as F

from ladderlake.operators.chaos import SECTION_TABLES
from ladderlake.plans import ingest as I
from ladderlake.plans.derived import Derived
from ladderlake.plans.warehouse import Warehouse
from ladderlake.schemas import TABLE_ORDER, columns
from ladderlake.sources.raw import RawZone
from ladderlake.streaming import arrival as S

from .conftest import rows


def snapshot(wh):
    return {t: rows(wh.read(t)) for t in TABLE_ORDER}


@pytest.fixture(scope="module")
def loaded(spark, sf001, tmp_path_factory):
    wh = Warehouse(spark, str(tmp_path_factory.mktemp("wh")))
    raw = RawZone(spark, sf001)
    I.ingest_all(wh, raw)
    return wh, raw


def test_tables_equal_their_definitions(spark, loaded):
    wh, raw = loaded
    d = Derived(raw)
    assert rows(wh.read("usage_stats")) == rows(d.usage_stats)
    assert rows(wh.read("teammates")) == rows(d.chaos_table("teammates"))
    assert rows(wh.read("spreads")) == rows(d.chaos_table("spreads"))
    assert rows(wh.read("leads")) == rows(d.leads)
    assert rows(wh.read("metagame")) == rows(d.metagame)
    assert rows(wh.read("replays")) == rows(d.replays)
    assert rows(wh.read("replay_teams")) == rows(d.replay_teams)
    assert rows(wh.read("months")) == rows(d.dim_months)
    assert rows(wh.read("formats")) == rows(d.formats)
    assert wh.read("elo_tiers").count() == 6
    counts = {r["table_name"]: r["row_count"] for r in wh.table_counts().collect()}
    assert set(counts) == set(TABLE_ORDER) and counts["usage_stats"] == d.usage_stats.count()


def test_second_run_changes_nothing(spark, loaded):
    wh, raw = loaded
    before = snapshot(wh)
    I.ingest_all(wh, raw)
    assert snapshot(wh) == before


class Stop(Exception):
    pass


def test_rerun_after_a_stop_heals(spark, sf001, tmp_path, monkeypatch):
    raw = RawZone(spark, sf001)
    whole = Warehouse(spark, str(tmp_path / "whole"))
    I.ingest_all(whole, raw)
    broken = Warehouse(spark, str(tmp_path / "broken"))
    real_overwrite = Warehouse.overwrite_partitions

    def failing(self, table, df):
        # The job dies when it reaches the chaos marker table and the month totals.
        if table in ("pokemon_details", "months"):
            raise Stop(table)
        return real_overwrite(self, table, df)

    monkeypatch.setattr(Warehouse, "overwrite_partitions", failing)
    with pytest.raises(Stop):
        I.ingest_all(broken, raw)
    with pytest.raises(Stop):
        I.ingest_chaos(broken, raw)
    monkeypatch.setattr(Warehouse, "overwrite_partitions", real_overwrite)
    assert broken.read("pokemon_details").count() == 0
    assert broken.read("abilities").count() > 0
    I.ingest_all(broken, raw)
    assert snapshot(broken) == snapshot(whole)


def test_reload_revised_snapshot(spark, tmp_path):
    import datetime as dt
    from ladderlake.operators.reports import usage_stats
    from ladderlake.schemas import RAW_REPORT
    from ladderlake.sources.reports import scan_reports
    head = " | Rank | Pokemon | Usage % | Raw | % | Real | % |\n"
    old = head + " | 1 | Zeta | 40% | 1 | 1% | 1 | 1% |\n | 2 | Gone | 1% | 1 | 1% | 1 | 1% |"
    new = head + " | 1 | Zeta | 50% | 1 | 1% | 1 | 1% |"
    t1, t2 = dt.datetime(2024, 2, 1), dt.datetime(2024, 3, 1)
    files = spark.createDataFrame([
        ("usage/2024-01/gen9ou-0.txt", t1, 1, old), ("usage/2024-01/gen9ou-0.txt", t2, 1, new),
        ("usage/2024-01/gen9uu-0.txt", t1, 1, old), ("usage/2024-01/gen9zz-0.txt", t1, 1, old),
        ("usage/2024-01/gen9zz-0.txt", t2, 1, "no rows any more")], RAW_REPORT)

    class Fixed(RawZone):
        def reports(self, kind):
            return files

    wh = Warehouse(spark, str(tmp_path / "wh"))
    wh.ensure_tables()
    earliest = files.filter(F.col("modified_at") == t1)
    wh.overwrite_partitions("usage_stats", usage_stats(scan_reports(earliest, "usage")))
    out = I.reload_revised_snapshots(wh, Fixed(spark, "unused"))
    assert rows(out.select("format_id", "pokemon", "usage_pct")) == [
        ("gen9ou", "Zeta", 50.0), ("gen9uu", "Gone", 1.0), ("gen9uu", "Zeta", 40.0)]


def test_streaming_loads_match_batch(spark, sf001, tmp_path):
    raw = RawZone(spark, sf001)
    d = Derived(raw)
    wh = Warehouse(spark, str(tmp_path / "wh"))
    got = S.ingest_on_arrival(spark, os.path.join(sf001, "usage_reports.parquet*"), wh,
                              str(tmp_path / "ck"))
    assert rows(got) == rows(d.usage_all)
    # Restarting from the checkpoint reads nothing new and changes nothing.
    again = S.ingest_on_arrival(spark, os.path.join(sf001, "usage_reports.parquet*"), wh,
                                str(tmp_path / "ck"))
    assert rows(again) == rows(d.usage_all)
    teams = S.replays_on_arrival(spark, os.path.join(sf001, "replay_logs.parquet*"),
                                 raw.replay_search(), Warehouse(spark, str(tmp_path / "wh2")),
                                 str(tmp_path / "ck2"))
    from ladderlake.operators import replays as R
    assert rows(teams) == rows(R.replay_teams(d.results_all))
    assert columns("replay_teams") == teams.columns


def test_a_load_is_one_folder_however_many_snapshots_it_brings(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    wh.ensure_tables(("metagame",))
    schema = "month string, format_id string, elo_tier long, playstyle string, usage_pct double"
    first = [(f"2024-{m:02}", f, 0, "rain", 1.0) for m in range(1, 13) for f in ("gen9ou", "gen9uu")]
    wh.overwrite_partitions("metagame", spark.createDataFrame(first, schema))
    wh.overwrite_partitions("metagame", spark.createDataFrame([("2025-01", "gen9ou", 0, "sun", 2.0)], schema))
    folder = wh.location("metagame")
    assert len([d for d in os.listdir(folder) if os.path.isdir(os.path.join(folder, d))]) == 2
    # A stored snapshot that comes again loses its old rows; the others keep theirs.
    wh.overwrite_partitions("metagame", spark.createDataFrame([("2024-01", "gen9ou", 0, "hail", 3.0)], schema))
    expected = spark.createDataFrame([*first[1:], ("2025-01", "gen9ou", 0, "sun", 2.0), ("2024-01", "gen9ou", 0, "hail", 3.0)], schema)
    assert rows(wh.read("metagame"), *expected.columns) == rows(expected)


def test_a_chaos_table_is_rebuilt_without_the_others(spark, sf001, scratch, monkeypatch):
    wh, raw = Warehouse(spark, scratch), RawZone(spark, sf001)
    expected = Derived(raw).chaos_table("moves")
    # What the table held before is made up.
    wh.append("moves", spark.createDataFrame([("2025-01", "f", 0, "Aro", "Old", 1.0)], wh.stored_schema("moves")))
    written, write = [], Warehouse._writer
    monkeypatch.setattr(Warehouse, "_writer", lambda self, table, df, mode: written.append(table) or write(self, table, df, mode))
    assert rows(I.rebuild_table(wh, raw, "moves")) == rows(expected.select(*wh.read("moves").columns)) != []
    assert [t for t in written if t in SECTION_TABLES] == ["moves"]
