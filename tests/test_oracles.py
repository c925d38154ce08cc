"""Spark jobs against independent DuckDB statements over the same raw tables."""

import math
import os

import duckdb
import pytest

from ladderlake import jobs
from ladderlake.operators import audit, discovery, reports
from ladderlake.sources import listings
from ladderlake.sources import reports as sources

from .conftest import rows

RAW_TABLES = ["listing_pages", "usage_reports", "leads_reports", "metagame_reports",
              "chaos_reports", "replay_search", "replay_logs"]

CASES = [
    ("scan_listings", listings.SCAN_LISTINGS_SQL),
    ("discover_months", discovery.DISCOVER_MONTHS_SQL),
    ("revised_files", audit.REVISED_FILES_SQL),
    ("battle_totals", reports.BATTLE_TOTALS_SQL),
    ("usage_stats", reports.USAGE_STATS_SQL),
    ("leads", reports.LEADS_SQL),
    ("metagame", reports.METAGAME_SQL),
    ("scan_reports", sources.SCAN_REPORTS_SQL),
    ("resolve_raw_files", sources.RESOLVE_RAW_FILES_SQL),
]


def _duck(root, sql):
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, res.fetchall()


def _norm(t):
    return tuple(round(x, 9) if isinstance(x, float) and not math.isnan(x) else x for x in t)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb(spark, data_dir, folder, name, sql):
    root = os.path.join(data_dir, folder)
    cols, expected = _duck(root, sql)
    got = rows(getattr(jobs, name)(spark, root), *cols)
    exp = sorted((tuple(r) for r in expected), key=lambda t: tuple((x is None, str(x)) for x in t))
    assert [_norm(r) for r in got] == [_norm(r) for r in exp]
