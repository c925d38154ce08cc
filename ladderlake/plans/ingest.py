"""Incremental, idempotent loads from the raw zone into the warehouse.

Each load works on the snapshots the manifest lists and the target table does
not hold yet (`pending_sources`). Files are resolved, pruned to those pending
snapshots before parsing, parsed with the operators and written with dynamic
partition overwrite, so a rerun (or a rerun after a stop) ends in the same
state as one uninterrupted run.
"""

import logging

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators import chaos as C
from ..operators import discovery as D
from ..operators import replays as R
from ..operators import reports as P
from ..operators.audit import pending_sources
from ..session import new_scratch_dir, scratch_root
from ..settings import ALLOWED_TIERS, FIRST_MONTH
from ..sources.raw import RawZone
from ..sources.reports import scan_reports, with_snapshot
from .warehouse import USAGE_TOTALS, Warehouse, in_parallel

log = logging.getLogger(__name__)
K = ["month", "format_id", "elo_tier"]


def discover_sources(wh: Warehouse, raw: RawZone, months=None, first_month=FIRST_MONTH,
                     tiers=ALLOWED_TIERS) -> DataFrame:
    """Writes the manifest and the format, month and tier dimensions; adds only absent rows.

    An explicit list of months replaces the months found on the root listing.
    """
    pages = raw.listing_pages()
    if months is None:
        month_df = D.discover_months(pages, first_month)
    else:
        month_df = wh.spark.createDataFrame([(m,) for m in months], "month string")
    manifest = D.source_manifest(pages, month_df, tiers)
    in_parallel(
        lambda: wh.insert_if_absent("discovered_sources", manifest),
        lambda: wh.insert_if_absent("months", month_df.select(
            "month", F.lit(None).cast("bigint").alias("total_battles"))),
        lambda: wh.insert_if_absent("elo_tiers", D.dim_elo_tiers(wh.spark, tiers)))
    stored = wh.read("discovered_sources")
    wh.insert_if_absent("formats", D.dim_formats(stored))
    return stored


def _pending_docs(wh, raw, kind, target, format_id):
    """Chosen files of the pending snapshots of one kind, or None when nothing is pending.

    One small aggregate both tells whether anything is pending and counts the
    pending snapshots that have no landed file, which are reported.
    """
    manifest = wh.read("discovered_sources")
    pending = pending_sources(manifest, wh.loaded_snapshots(target), kind, format_id)
    scratch_root(wh.spark)
    pending = pending.checkpoint()
    landed = (with_snapshot(raw.reports(kind).select("path"), kind).select(*K).distinct()
              .withColumn("_landed", F.lit(True)))
    stats = (pending.join(landed, K, "left")
             .agg(F.count(F.lit(1)).alias("pending"),
                  F.count_if(F.col("_landed").isNull()).alias("missing")).first())
    if stats["pending"] == 0:
        return None
    if stats["missing"]:
        log.warning("%d %s snapshots listed in the manifest have no landed file", stats["missing"], kind)
    return scan_reports(raw.reports(kind), kind, pending)


def _refresh_month_totals(wh: Warehouse):
    """Sets months.total_battles from all loaded usage snapshots (greatest format, tier wins)."""
    loaded = wh.loaded_snapshots("usage_stats")
    totals = wh.read(USAGE_TOTALS).join(loaded, K, "left_semi")
    best = D.month_totals(totals).withColumnRenamed("total_battles", "new_total")
    months = wh.read("months")
    changed = (months.join(best, "month")
               .filter(~F.col("new_total").eqNullSafe(F.col("total_battles")))
               .select("month", F.col("new_total").alias("total_battles")))
    wh.overwrite_partitions("months", changed)


def ingest_usage(wh: Warehouse, raw: RawZone, format_id: str = None) -> DataFrame:
    """Loads pending usage snapshots into usage_stats and records month battle totals."""
    docs = _pending_docs(wh, raw, "usage", "usage_stats", format_id)
    if docs is None:
        _refresh_month_totals(wh)
        return wh.read("usage_stats")
    docs = docs.persist(StorageLevel.MEMORY_AND_DISK)
    rows = P.usage_stats(docs)
    totals = P.battle_totals(docs).join(rows.select(*K).distinct(), K, "left_semi")
    # Totals first, facts second, months last: each step can be repeated safely.
    wh.overwrite_partitions(USAGE_TOTALS, totals)
    wh.overwrite_partitions("usage_stats", rows)
    docs.unpersist()
    _refresh_month_totals(wh)
    return wh.read("usage_stats")


def ingest_chaos(wh: Warehouse, raw: RawZone, format_id: str = None) -> DataFrame:
    """Loads pending chaos snapshots into the eight chaos tables; pokemon_details last."""
    docs = _pending_docs(wh, raw, "chaos", "pokemon_details", format_id)
    if docs is None:
        return wh.read("pokemon_details")
    entries = C.chaos_entries(docs).persist(StorageLevel.MEMORY_AND_DISK)
    sections = [t for t in C.SECTION_TABLES if t != "pokemon_details"]
    in_parallel(*[(lambda t=t: wh.overwrite_partitions(t, C.SECTION_TABLES[t](entries)))
                  for t in sections])
    # The marker table goes last: a snapshot counts as loaded only once all eight are written.
    wh.overwrite_partitions("pokemon_details", C.pokemon_details(entries))
    entries.unpersist()
    return wh.read("pokemon_details")


def ingest_leads(wh: Warehouse, raw: RawZone, format_id: str = None) -> DataFrame:
    docs = _pending_docs(wh, raw, "leads", "leads", format_id)
    if docs is not None:
        wh.overwrite_partitions("leads", P.leads(docs))
    return wh.read("leads")


def ingest_metagame(wh: Warehouse, raw: RawZone, format_id: str = None) -> DataFrame:
    docs = _pending_docs(wh, raw, "metagame", "metagame", format_id)
    if docs is not None:
        wh.overwrite_partitions("metagame", P.metagame(docs))
    return wh.read("metagame")


def ingest_replays(wh: Warehouse, raw: RawZone, format_id: str = None, pages: int = None) -> DataFrame:
    """Collects rated replays of the manifest's usage formats; upserts replays and their teams."""
    manifest = wh.read("discovered_sources")
    formats = collected_formats(manifest, format_id)
    hits = R.replay_hits(raw.replay_search())
    if pages is not None:
        hits = hits.filter(F.col("page") <= pages)
    rated = R.rated_replays(hits).join(formats, "format_id", "left_semi")
    parsed = R.parsed_logs(raw.replay_logs()).join(rated.select("replay_id").distinct(),
                                                   "replay_id", "left_semi")
    results = R.replay_results(rated, parsed).persist(StorageLevel.MEMORY_AND_DISK)
    wh.upsert("replay_teams", R.replay_teams(results))
    wh.upsert("replays", R.replays(results))
    results.unpersist()
    return wh.read("replays")


def collected_formats(manifest: DataFrame, format_id: str = None) -> DataFrame:
    """Formats whose replays are collected: those with a usage source in the manifest."""
    m = manifest.filter(F.col("source_type") == "usage")
    if format_id:
        m = m.filter(F.col("format_id") == format_id)
    return m.select("format_id").distinct()


def ingest_all(wh: Warehouse, raw: RawZone, format_id: str = None, skip_discover: bool = False,
               pages: int = None) -> DataFrame:
    """Discovery and the five loads in order; returns the row count of every table."""
    wh.ensure_tables()
    if not skip_discover:
        discover_sources(wh, raw)
    ingest_usage(wh, raw, format_id)
    ingest_chaos(wh, raw, format_id)
    ingest_leads(wh, raw, format_id)
    ingest_metagame(wh, raw, format_id)
    ingest_replays(wh, raw, format_id, pages)
    return wh.table_counts()


def ingest_table(wh: Warehouse, raw: RawZone, table: str, format_id: str = None) -> DataFrame:
    """Runs discovery and only the load that fills `table`; returns the table."""
    wh.ensure_tables()
    discover_sources(wh, raw)
    if table in ("months", "usage_stats"):
        ingest_usage(wh, raw, format_id if table != "months" else None)
    elif table in C.SECTION_TABLES:
        ingest_chaos(wh, raw, format_id)
    elif table == "leads":
        ingest_leads(wh, raw, format_id)
    elif table == "metagame":
        ingest_metagame(wh, raw, format_id)
    elif table in ("replays", "replay_teams"):
        ingest_replays(wh, raw, format_id)
    return wh.read(table)


def rebuild_table(wh: Warehouse, raw: RawZone, table: str) -> DataFrame:
    """Replaces a table's content by what the loads write to it from an empty warehouse.

    The new content is built in a scratch warehouse, so whatever the table and its markers held
    before doesn't matter, no other table changes, and a stop leaves the old content in place.
    """
    fresh = Warehouse(wh.spark, new_scratch_dir(wh.spark, f"rebuild-{table}"))
    if table in C.SECTION_TABLES:
        # One chaos table needs no other: its rows go straight to their place.
        discover_sources(fresh, raw)
        docs = _pending_docs(fresh, raw, "chaos", table, None)
        content = fresh.read(table) if docs is None else C.SECTION_TABLES[table](C.chaos_entries(docs))
    else:
        content = ingest_table(fresh, raw, table)
    wh.rewrite(table, content)
    return wh.read(table)


def reload_revised_snapshots(wh: Warehouse, raw: RawZone) -> DataFrame:
    """Reloads usage snapshots whose chosen path landed again with a different body.

    All stored rows of each revised snapshot are replaced by the rows of its
    latest copy (none if that copy has no table rows); other snapshots stay.
    """
    files = raw.reports("usage")
    chosen = scan_reports(files, "usage")
    bodies = (files.join(chosen.select("path", *K), "path")
              .groupBy(*K).agg(F.count_distinct(F.sha2("body", 256)).alias("n")))
    revised = bodies.filter(F.col("n") > 1).select(*K)
    docs = chosen.join(revised, K, "left_semi")
    wh.replace_snapshots("usage_stats", P.usage_stats(docs), revised)
    return wh.read("usage_stats")


def append_teammates(wh: Warehouse, raw: RawZone) -> DataFrame:
    """Append-only teammate load: every listed direction becomes its own row."""
    entries = C.chaos_entries(scan_reports(raw.reports("chaos"), "chaos"))
    wh.append("teammates", C.teammates_append(entries))
    return wh.read("teammates")
