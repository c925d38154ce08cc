"""Audits of the raw zone against the source manifest."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..settings import KIND_EXTENSION
from ..sources.reports import with_snapshot

K = ["month", "format_id", "elo_tier"]


def _union(parts):
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def pending_sources(manifest: DataFrame, loaded: DataFrame, kind: str = "usage",
                    format_id: str = None) -> DataFrame:
    """Manifest snapshots of one kind (optionally one format) with no row in the target yet."""
    m = manifest.filter(F.col("source_type") == kind)
    if format_id:
        m = m.filter(F.col("format_id") == format_id)
    return m.select(*K).distinct().join(loaded.select(*K).distinct(), K, "left_anti")


def plain_path(kind_col, month, fmt, tier) -> F.Column:
    ext = F.when(kind_col == "chaos", F.lit("json")).otherwise(F.lit("txt"))
    return F.concat(kind_col, F.lit("/"), month, F.lit("/"), fmt, F.lit("-"),
                    tier.cast("string"), F.lit("."), ext)


def missing_sources(manifest: DataFrame, files_by_kind: dict) -> DataFrame:
    """Manifest entries whose kind has no landed file naming the snapshot, with both paths."""
    landed = _union([with_snapshot(f.select("path"), kind).select("kind", *K).distinct()
                     for kind, f in files_by_kind.items()])
    m = manifest.select("source_type", *K).distinct()
    miss = m.join(landed.withColumnRenamed("kind", "source_type"), ["source_type", *K], "left_anti")
    pp = plain_path(F.col("source_type"), F.col("month"), F.col("format_id"), F.col("elo_tier"))
    return miss.select("source_type", *K, pp.alias("plain_path"),
                       F.concat(pp, F.lit(".gz")).alias("gz_path"))


def raw_zone_audit(manifest: DataFrame, files_by_kind: dict, chosen: DataFrame) -> DataFrame:
    """Listed, landed, repeated, revised, compressed-only and empty snapshots per kind.

    `chosen` is the union of scan_reports over the kinds (kind, K, body).
    """
    stats = _union([
        with_snapshot(f, kind).groupBy("kind", *K).agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct(F.sha2("body", 256)).alias("distinct_bodies"),
            F.max((~F.col("is_gz")).cast("int")).cast("boolean").alias("has_plain"),
            F.max(F.col("is_gz").cast("int")).cast("boolean").alias("has_gz"))
        for kind, f in files_by_kind.items()])
    listed = (manifest.select(F.col("source_type").alias("kind"), *K).distinct()
              .withColumn("in_manifest", F.lit(True)))
    empty = chosen.select("kind", *K, (F.col("body") == "").alias("empty"))
    j = listed.join(stats, ["kind", *K], "full").join(empty, ["kind", *K], "left")
    return j.select("kind", *K,
                    F.coalesce("in_manifest", F.lit(False)).alias("in_manifest"),
                    F.coalesce("copies", F.lit(0)).cast("bigint").alias("copies"),
                    F.coalesce("distinct_bodies", F.lit(0)).cast("bigint").alias("distinct_bodies"),
                    F.coalesce("has_plain", F.lit(False)).alias("has_plain"),
                    F.coalesce("has_gz", F.lit(False)).alias("has_gz"),
                    "empty")


def revised_files(files_by_kind: dict) -> DataFrame:
    """Paths landed more than once with different bodies, per report kind."""
    return _union([
        f.groupBy("path").agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct(F.sha2("body", 256)).alias("distinct_bodies"),
            F.min("modified_at").alias("first_landed"),
            F.max("modified_at").alias("last_landed"))
        .filter(F.col("distinct_bodies") > 1)
        .select(F.lit(kind).alias("kind"), "path", "copies", "distinct_bodies",
                "first_landed", "last_landed")
        for kind, f in files_by_kind.items()])


def snapshot_coverage(manifest: DataFrame, usage: DataFrame, details: DataFrame,
                      leads: DataFrame, metagame: DataFrame) -> DataFrame:
    """Rows each kind contributed per manifest snapshot: NULL if unlisted, 0 if listed but empty."""
    snaps = manifest.select(*K).distinct()
    out = snaps
    for kind, rows, name in (("usage", usage, "usage_rows"), ("chaos", details, "chaos_entries"),
                             ("leads", leads, "leads_rows"), ("metagame", metagame, "metagame_rows")):
        listed = manifest.filter(F.col("source_type") == kind).select(*K).distinct() \
            .withColumn("_l_" + kind, F.lit(True))
        counts = rows.groupBy(*K).agg(F.count(F.lit(1)).alias("_c_" + kind))
        out = out.join(listed, K, "left").join(counts, K, "left") \
            .withColumn(name, F.when(F.col("_l_" + kind), F.coalesce("_c_" + kind, F.lit(0)))
                        .cast("bigint")) \
            .drop("_l_" + kind, "_c_" + kind)
    return out


__all__ = ["pending_sources", "missing_sources", "raw_zone_audit", "revised_files",
           "snapshot_coverage", "plain_path", "KIND_EXTENSION"]


# Reference SQL (DuckDB) of revised_files, used by the tests as an independent statement.
REVISED_FILES_SQL = """
SELECT kind, path, count(*) AS copies, count(DISTINCT body) AS distinct_bodies,
       min(modified_at) AS first_landed, max(modified_at) AS last_landed
FROM (SELECT 'usage' AS kind, path, modified_at, body FROM usage_reports
      UNION ALL SELECT 'leads', path, modified_at, body FROM leads_reports
      UNION ALL SELECT 'metagame', path, modified_at, body FROM metagame_reports
      UNION ALL SELECT 'chaos', path, modified_at, body FROM chaos_reports)
GROUP BY kind, path
HAVING count(DISTINCT body) > 1
"""
