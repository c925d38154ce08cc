"""The raw zone: files and fetches exactly as they landed, before any parsing.

Two physical layouts are supported and give identical DataFrames:

* a folder of Parquet tables (`listing_pages.parquet`, `usage_reports.parquet`, ...),
  one row per landing, as produced by a crawler that stores bodies in a table;
* a folder of landed files (`usage/2024-01/gen9ou-0.txt[.gz]`, ...), read with
  the whole-text reader; gzip is decompressed by the reader.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from ..functions.text import allow_repeated_keys
from ..schemas import RAW_REPORT, RAW_TABLES
from ..settings import REPORT_KINDS

REPORT_TABLE = {kind: f"{kind}_reports" for kind in REPORT_KINDS}


class RawZone:
    """Access to the landed raw tables under one root folder (or URI)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        allow_repeated_keys(spark)

    def table(self, name: str) -> DataFrame:
        schema = RAW_TABLES[name]
        df = self.spark.read.parquet(f"{self.root}/{name}.parquet")
        return df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])

    def reports(self, kind: str) -> DataFrame:
        """Landed files of one report kind: path, modified_at, size_bytes, body."""
        return self.table(REPORT_TABLE[kind])

    def listing_pages(self) -> DataFrame:
        return self.table("listing_pages")

    def replay_search(self) -> DataFrame:
        return self.table("replay_search")

    def replay_logs(self) -> DataFrame:
        return self.table("replay_logs")


class LandedFiles(RawZone):
    """Raw zone kept as plain files: `{kind}/{month}/{format}-{tier}.{ext}[.gz]`.

    Listings, search pages and logs still come from tables under the same root.
    """

    def reports(self, kind: str) -> DataFrame:
        """Files of one kind, read as UTF-8 and unpacked if they end in '.gz'.

        Spark's reader passes over empty files. Where a snapshot has a plain file, its compressed twin
        is therefore left out here by name, so that an empty plain file still wins. Only names are listed.
        """
        try:
            df = self.spark.read.text(f"{self.root}/{kind}/*/*", wholetext=True)
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], RAW_REPORT)
        tail = rf"({kind}/[^/]+/[^/]+)$"
        names = {"/".join(path.split("/")[-3:]) for path in df.inputFiles()}
        twins = sorted(name for name in names if name.endswith(".gz") and name[:-3] in names)
        files = df.select(
            F.regexp_extract(F.col("_metadata.file_path"), tail, 1).alias("path"),
            F.col("_metadata.file_modification_time").alias("modified_at"),
            F.col("_metadata.file_size").alias("size_bytes"),
            F.col("value").alias("body"))
        if not twins:
            return files
        return files.join(self.spark.createDataFrame([(x,) for x in twins], "path string"), "path", "left_anti")
