"""Discovery: report months and snapshots from saved directory listings.

Listings are read line by line; on each line only the leftmost match of a link
pattern counts. The month bound and the allowed tiers are parameters.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import lines, py_int
from ..settings import ALLOWED_TIERS, FIRST_MONTH, FORMAT_PREFIX, GENERATION

K = ["month", "format_id", "elo_tier"]

# Link patterns of the listing pages.
MONTH_LINK = r'<a href="(\d{4}-\d{2})/'
USAGE_LINK = r'<a href="(' + FORMAT_PREFIX + r'[^"]+)\.txt(\.gz)?">'
CHAOS_LINK = r'<a href="(' + FORMAT_PREFIX + r'[^"]+)-(\d+)\.json(\.gz)?">'
TEXT_LINK = r'<a href="(' + FORMAT_PREFIX + r'[^"]+)-(\d+)\.txt(\.gz)?">'


def _lines(pages: DataFrame) -> DataFrame:
    return pages.select("dir_path", "html", F.explode(lines("html")).alias("line"))


def discover_months(pages: DataFrame, first_month: str = FIRST_MONTH) -> DataFrame:
    """Month links of the root listing (all pages and fetches), at or after first_month."""
    root = _lines(pages.filter(F.col("dir_path") == ""))
    m = F.regexp_extract("line", MONTH_LINK, 1)
    return (root.select(m.alias("month"))
            .filter((F.col("month") != "") & (F.col("month") >= first_month))
            .distinct())


def _month_rows(pages: DataFrame, months: DataFrame, suffix: str) -> DataFrame:
    """Listing rows of 'M/' + suffix for discovered months M, with their month."""
    pat = r"^(\d{4}-\d{2})/" + suffix.replace("/", r"/") + "$"
    rows = (pages.filter(F.col("dir_path").rlike(pat))
            .withColumn("month", F.regexp_extract("dir_path", pat, 1)))
    return rows.join(months, "month", "left_semi")


def _tier_ok(tiers):
    return F.col("elo_tier").isin(list(tiers))


def _month_page_links(pages, months, tiers):
    """Per month-page line: usage link (if any), whether it is skipped, and its chaos link."""
    rows = _month_rows(pages, months, "")
    ls = rows.select("month", F.explode(lines("html")).alias("line"))
    name = F.regexp_extract("line", USAGE_LINK, 1)
    split = F.regexp_extract(name, r"^(.*)-([^-]*)$", 0) != ""
    fmt = F.regexp_extract(name, r"^(.*)-([^-]*)$", 1)
    tier = py_int(F.regexp_extract(name, r"^(.*)-([^-]*)$", 2))
    return ls.select("month", "line",
                     (F.col("line").rlike(USAGE_LINK) & split).alias("has_usage"),
                     fmt.alias("u_format"), tier.alias("u_tier"))


def discover_usage(pages: DataFrame, months: DataFrame, tiers=ALLOWED_TIERS) -> DataFrame:
    """Usage snapshots linked from each discovered month page, allowed tiers only."""
    links = _month_page_links(pages, months, tiers)
    return (links.filter(F.col("has_usage") & F.col("u_tier").isNotNull())
            .select("month", F.col("u_format").alias("format_id"), F.col("u_tier").alias("elo_tier"))
            .filter(_tier_ok(tiers))
            .distinct())


def _link_rows(ls: DataFrame, pattern: str, tiers) -> DataFrame:
    return (ls.filter(F.col("line").rlike(pattern))
            .select("month",
                    F.regexp_extract("line", pattern, 1).alias("format_id"),
                    F.regexp_extract("line", pattern, 2).try_cast("bigint").alias("elo_tier"))
            .filter(_tier_ok(tiers)))


def _gated_subdir(pages, months, subdir, tiers, pattern):
    """Links in 'M/subdir/' listings of months whose 'M/' rows mention 'subdir/'."""
    month_rows = _month_rows(pages, months, "")
    gate = (month_rows.filter(F.lower("html").contains(subdir + "/")).select("month").distinct())
    sub = _month_rows(pages, months, subdir + "/").join(gate, "month", "left_semi")
    ls = sub.select("month", F.explode(lines("html")).alias("line"))
    return _link_rows(ls, pattern, tiers)


def discover_chaos(pages: DataFrame, months: DataFrame, tiers=ALLOWED_TIERS) -> DataFrame:
    """Chaos snapshots from month pages (lines not skipped) and gated chaos listings."""
    links = _month_page_links(pages, months, tiers)
    kept = links.filter(~(F.col("has_usage") & F.col("u_tier").isNull())).select("month", "line")
    on_month = _link_rows(kept, CHAOS_LINK, tiers)
    in_sub = _gated_subdir(pages, months, "chaos", tiers, CHAOS_LINK)
    return on_month.unionByName(in_sub).distinct()


def discover_leads(pages: DataFrame, months: DataFrame, tiers=ALLOWED_TIERS) -> DataFrame:
    return _gated_subdir(pages, months, "leads", tiers, TEXT_LINK).distinct()


def discover_metagame(pages: DataFrame, months: DataFrame, tiers=ALLOWED_TIERS) -> DataFrame:
    return _gated_subdir(pages, months, "metagame", tiers, TEXT_LINK).distinct()


def source_manifest(pages: DataFrame, months: DataFrame = None, tiers=ALLOWED_TIERS,
                    first_month: str = FIRST_MONTH) -> DataFrame:
    """The manifest: distinct (K, source_type) of every kind. No format filter applies."""
    if months is None:
        months = discover_months(pages, first_month)
    parts = [
        discover_usage(pages, months, tiers).withColumn("source_type", F.lit("usage")),
        discover_chaos(pages, months, tiers).withColumn("source_type", F.lit("chaos")),
        discover_leads(pages, months, tiers).withColumn("source_type", F.lit("leads")),
        discover_metagame(pages, months, tiers).withColumn("source_type", F.lit("metagame")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("source_type", *K).distinct()


def dim_formats(manifest: DataFrame, kinds=("usage",)) -> DataFrame:
    """Formats with a source of the given kinds; generation 9, tier without the prefix."""
    f = manifest.filter(F.col("source_type").isin(list(kinds))).select("format_id").distinct()
    return f.select("format_id", F.lit(GENERATION).cast("bigint").alias("generation"),
                    F.replace("format_id", F.lit(FORMAT_PREFIX), F.lit("")).alias("tier"),
                    F.lit(None).cast("string").alias("name"))


def month_totals(loaded_totals: DataFrame) -> DataFrame:
    """Per month, the non-zero battle total of the greatest (format_id, elo_tier) snapshot.

    Input: (month, format_id, elo_tier, total_battles) of loaded usage snapshots.
    """
    ok = loaded_totals.filter(F.col("total_battles").isNotNull() & (F.col("total_battles") != 0))
    return (ok.groupBy("month")
            .agg(F.max_by("total_battles", F.struct("format_id", "elo_tier")).alias("total_battles")))


def dim_months(months: DataFrame, loaded_totals: DataFrame) -> DataFrame:
    """One row per discovered month with its battle total (NULL when none was loaded)."""
    return months.select("month").distinct().join(month_totals(loaded_totals), "month", "left")


def dim_elo_tiers(spark: SparkSession, tiers=ALLOWED_TIERS) -> DataFrame:
    return spark.createDataFrame([(int(t),) for t in tiers], "elo_tier bigint")


# Reference SQL (DuckDB) of discover_months, used by the tests as an independent statement.
DISCOVER_MONTHS_SQL = """
SELECT DISTINCT m AS month FROM (
  SELECT regexp_extract(line, '<a href="(\\d{4}-\\d{2})/', 1) AS m
  FROM (SELECT unnest(regexp_split_to_array(html, '\\r\\n|\\r|\\n')) AS line
        FROM listing_pages WHERE dir_path = '')
) WHERE m <> '' AND m >= '2022-11'
"""
