"""Snapshot resolution of landed report files.

A path names a snapshot (month, format_id, elo_tier) when it reads
`KIND/yyyy-MM/FORMAT-TIER.EXT[.gz]`; the snapshot key comes from the path only.
Per path the latest landing wins (unknown times are oldest, then the greater
body), and per snapshot the plain file wins over its `.gz` twin.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..settings import KIND_EXTENSION

K = ["month", "format_id", "elo_tier"]


def path_pattern(kind: str) -> str:
    """Regex of a snapshot path of one kind; groups: month, format, tier, '.gz'."""
    ext = KIND_EXTENSION[kind]
    return rf"^{kind}/(\d{{4}}-\d{{2}})/([^/]+)-(\d+)\.{ext}(\.gz)?$"


def with_snapshot(files: DataFrame, kind: str) -> DataFrame:
    """Adds kind, the snapshot key and is_gz to landed files whose path names a snapshot."""
    pat = path_pattern(kind)
    p = F.col("path")
    return (files.filter(p.rlike(pat))
            .withColumn("kind", F.lit(kind))
            .withColumn("month", F.regexp_extract(p, pat, 1))
            .withColumn("format_id", F.regexp_extract(p, pat, 2))
            .withColumn("elo_tier", F.regexp_extract(p, pat, 3).try_cast("bigint"))
            .withColumn("is_gz", F.regexp_extract(p, pat, 4) != "")
            .filter(F.col("elo_tier").isNotNull()))


def choice_order():
    """Order of landed copies of one snapshot, best first."""
    return [F.col("is_gz").asc(), F.col("modified_at").desc_nulls_last(), F.col("body").desc()]


def scan_reports(files: DataFrame, kind: str, snapshots: DataFrame = None) -> DataFrame:
    """One row per snapshot of one kind with the chosen path and its body.

    Columns: kind, month, format_id, elo_tier, path, body (plus modified_at).
    Copies of one snapshot are few, so the window is over a tiny group; the
    single shuffle is keyed by the snapshot. With `snapshots` (month, format_id,
    elo_tier), only their files take part, so no other body is shuffled.
    """
    snap = with_snapshot(files, kind)
    if snapshots is not None:
        snap = snap.join(snapshots.select(*K), K, "left_semi")
    w = Window.partitionBy("kind", *K).orderBy(*choice_order())
    return (snap.withColumn("_rn", F.row_number().over(w))
            .filter("_rn = 1")
            .select("kind", *K, "path", "modified_at", "body"))


def resolve_raw_files(files_by_kind: dict) -> DataFrame:
    """Chosen path, its landing time and the number of copies per (kind, snapshot).

    Copies that tie in kind of file and time differ at most in their body, so
    bodies are not read.
    """
    parts = []
    for kind, files in files_by_kind.items():
        snap = with_snapshot(files.select("path", "modified_at"), kind)
        best = F.struct((~F.col("is_gz")).alias("plain"), F.col("modified_at").isNotNull().alias("dated"), "modified_at", "path")
        parts.append(snap.groupBy("kind", *K).agg(F.max(best).alias("best"), F.count(F.lit(1)).alias("copies"))
                     .select("kind", *K, "best.path", "best.modified_at", "copies"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _chosen_sql(kind: str) -> str:
    ext = "json" if kind == "chaos" else "txt"
    pat = f"'^{kind}/(\\d{{4}}-\\d{{2}})/([^/]+)-(\\d+)\\.{ext}(\\.gz)?$'"
    return f"""
    SELECT '{kind}' AS kind, month, format_id, elo_tier, path, modified_at, copies, body FROM (
      SELECT *, row_number() OVER (PARTITION BY month, format_id, elo_tier
                                   ORDER BY is_gz, modified_at DESC NULLS LAST, body DESC) AS rn,
                count(*) OVER (PARTITION BY month, format_id, elo_tier) AS copies
      FROM (SELECT regexp_extract(path, {pat}, 1) AS month, regexp_extract(path, {pat}, 2) AS format_id,
                   TRY_CAST(regexp_extract(path, {pat}, 3) AS BIGINT) AS elo_tier,
                   regexp_extract(path, {pat}, 4) <> '' AS is_gz, path, modified_at, body
            FROM {kind}_reports WHERE regexp_full_match(path, {pat})))
    WHERE rn = 1 AND elo_tier IS NOT NULL"""


# Reference SQL (DuckDB) of scan_reports (kind usage) and resolve_raw_files, used by the tests.
SCAN_REPORTS_SQL = f"""
SELECT kind, month, format_id, elo_tier, path, body FROM ({_chosen_sql("usage")})
"""

RESOLVE_RAW_FILES_SQL = "\nUNION ALL\n".join(
    f"SELECT kind, month, format_id, elo_tier, path, modified_at, copies FROM ({_chosen_sql(k)})"
    for k in ("usage", "leads", "metagame", "chaos"))
