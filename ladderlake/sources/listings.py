"""Saved directory listings as (month, subdir, page) rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def scan_listings(pages: DataFrame) -> DataFrame:
    """One row per distinct listing row: month and subdir from dir_path, page, time, html."""
    parts = F.split(F.col("dir_path"), "/", -1)
    month = F.when(F.col("dir_path") == "", F.lit(None).cast("string")).otherwise(F.get(parts, 0))
    subdir = F.nullif(F.get(parts, 1), F.lit(""))
    return (pages.select("dir_path", "page_no", "fetched_at", "html").distinct()
            .select(month.alias("month"), subdir.alias("subdir"), "page_no", "fetched_at", "html"))


# Reference SQL (DuckDB) of scan_listings, used by the tests as an independent statement.
SCAN_LISTINGS_SQL = """
SELECT DISTINCT
  CASE WHEN dir_path = '' THEN NULL ELSE split_part(dir_path, '/', 1) END AS month,
  NULLIF(split_part(dir_path, '/', 2), '') AS subdir,
  page_no, fetched_at, html
FROM listing_pages
"""
