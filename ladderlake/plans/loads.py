"""Report tables that only grow: every landed file is a load of its own, and readers see the chosen one.

A load appends the rows of its file to the tables of its kind and is then recorded with the file's path
and landing time, also when it has no rows. Rows whose load was never recorded, left by a run that
stopped, are invisible, so the run can simply be repeated. On reading, the recorded load that holds the
preferred copy of each snapshot counts, whatever the order of arrival; nothing stored earlier is changed
by a new, revised or emptied file.

One load of each kind may run at a time. `compact` drops loads that no reader sees. It replaces the folders of months that hold such loads and is
the only step that rewrites anything; run it while no load runs.
"""

import uuid
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.text import allow_repeated_keys
from ..operators import chaos as C
from ..operators import reports as P
from ..schemas import TABLES, columns
from ..settings import REPORT_KINDS
from ..sources.reports import with_snapshot
from .warehouse import in_parallel, read_or_empty

K = ["month", "format_id", "elo_tier"]

# The tables that each kind of report fills.
KIND_TABLES = {"usage": ("usage_stats",), "leads": ("leads",), "metagame": ("metagame",), "chaos": tuple(C.SECTION_TABLES)}

# The measure that sums up a table's rows.
MEASURES = {"pokemon_details": "raw_count", "checks_counters": "score"}

# The recorded loads of each kind stand apart, so that loads of different kinds can run side by side.
RECORDS = {kind: f"_{kind}_loads" for kind in REPORT_KINDS}
RECORD_SCHEMA = T.StructType([
    T.StructField("load_id", T.StringType()), T.StructField("batch", T.StringType()), T.StructField("format_id", T.StringType()),
    T.StructField("elo_tier", T.LongType()), T.StructField("is_gz", T.BooleanType()), T.StructField("modified_at", T.TimestampType()),
    # Kept to decide between copies that landed at the same time; read for nothing else.
    T.StructField("body", T.StringType()), T.StructField("month", T.StringType())])
ROW_KEY = ["load_id", "batch"]


def _parsed(kind: str, docs: DataFrame) -> dict[str, DataFrame]:
    """The rows that each load gives by itself, by table.

    The parsers work by snapshot. The load travels inside the month, so several loads of one snapshot
    are parsed side by side.
    """
    apart = docs.withColumn("month", F.struct("month", *ROW_KEY))
    if kind == "chaos":
        apart = C.chaos_entries(apart).persist(StorageLevel.MEMORY_AND_DISK)
        found = {t: parse(apart) for t, parse in C.SECTION_TABLES.items()}
    else:
        found = {kind if kind != "usage" else "usage_stats": {"usage": P.usage_stats, "leads": P.leads, "metagame": P.metagame}[kind](apart)}
    return {t: rows.select("month.*", *[c for c in rows.columns if c != "month"]) for t, rows in found.items()}


class ReportLoads:
    """The eleven report tables under one root folder, filled by appending."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        allow_repeated_keys(spark)

    def _stored(self, table: str) -> DataFrame:
        schema = RECORD_SCHEMA if table in RECORDS.values() else T.StructType([*[T.StructField(c, T.StringType()) for c in ROW_KEY], *TABLES[table].fields])
        return read_or_empty(self.spark, f"{self.root}/{table}", schema)

    def _write(self, table: str, df: DataFrame, mode: str = "append") -> None:
        (df.hint("rebalance", "month").write.mode(mode).option("partitionOverwriteMode", "dynamic")
         .partitionBy("month").parquet(f"{self.root}/{table}"))

    def append(self, kind: str, files: DataFrame) -> None:
        """Appends each landed file of one kind that names a snapshot and is not recorded yet."""
        told = F.concat_ws("\n", "path", F.coalesce(F.unix_micros("modified_at").cast("string"), F.lit("-")), "body")
        known = self._stored(RECORDS[kind]).select("load_id")
        new = (with_snapshot(files, kind).withColumn("load_id", F.sha2(told, 256)).dropDuplicates(["load_id"])
               .join(known, "load_id", "left_anti").withColumn("batch", F.lit(uuid.uuid4().hex)).persist(StorageLevel.MEMORY_AND_DISK))
        in_parallel(*[(lambda t=t, rows=rows: self._write(t, rows)) for t, rows in _parsed(kind, new).items()])
        # Recorded last: a run that stops before leaves rows that nobody sees.
        self._write(RECORDS[kind], new.select(*RECORD_SCHEMA.fieldNames()))
        new.unpersist()

    def chosen(self, kind: str) -> DataFrame:
        """The load (K, load_id, batch) that readers see of each snapshot: plain files first, then the latest."""
        loads = self._stored(RECORDS[kind])
        rank = F.struct((~F.col("is_gz")).alias("plain"), F.col("modified_at").isNotNull().alias("dated"), "modified_at")
        named = loads.select(*K, *ROW_KEY, rank.alias("rank"))
        first = named.groupBy(*K).agg(F.max("rank").alias("rank"))
        best = named.join(first, [*K, "rank"])
        single = best.groupBy(*K).agg(F.max(F.struct(*ROW_KEY)).alias("load"), F.count(F.lit(1)).alias("n"))
        tied = single.filter("n > 1").select(*K)
        single = single.filter("n = 1").select(*K, "load.*")
        if tied.isEmpty():
            return single
        bodies = best.join(tied, K, "left_semi").join(loads.select(*ROW_KEY, "body"), ROW_KEY)
        return single.unionByName(bodies.groupBy(*K).agg(F.max_by(F.struct(*ROW_KEY), "body").alias("load")).select(*K, "load.*"))

    def read(self, table: str, chosen: DataFrame = None) -> DataFrame:
        """A table as its snapshots' chosen loads give it; pass those to look at several tables of a kind."""
        if chosen is None:
            chosen = self.chosen(next(k for k, tables in KIND_TABLES.items() if table in tables))
        return self._stored(table).join(chosen.select(*ROW_KEY), ROW_KEY, "left_semi").select(*columns(table))

    def compact(self) -> None:
        """Drops the rows and records of all loads that readers don't see."""
        for kind, tables in KIND_TABLES.items():
            chosen = self.chosen(kind).select(*ROW_KEY)
            in_parallel(*[(lambda t=t: self._keep(t, self._stored(t), chosen)) for t in tables])
            self._keep(RECORDS[kind], self._stored(RECORDS[kind]), chosen)

    def _keep(self, table: str, stored: DataFrame, chosen: DataFrame) -> None:
        # Only months with something to drop are written. Spark leaves a folder that gets no rows as it
        # is, so a month whose chosen loads are all empty keeps one row that belongs to no load.
        stale = stored.join(chosen, ROW_KEY, "left_anti").filter("load_id IS NOT NULL").select("month").distinct()
        kept = stored.join(stale, "month", "left_semi").join(chosen, ROW_KEY, "left_semi")
        bare = stale.join(kept.select("month").distinct(), "month", "left_anti")
        self._write(table, kept.unionByName(bare, allowMissingColumns=True).select(*stored.columns), "overwrite")

    def appended_rows(self) -> DataFrame:
        """(table_name, K, loads, appended_rows): the recorded loads of each snapshot and their stored rows."""
        parts = []
        for kind, tables in KIND_TABLES.items():
            recorded = self._stored(RECORDS[kind]).select(*K, *ROW_KEY)
            for table in tables:
                rows = self._stored(table).groupBy(*ROW_KEY).agg(F.count(F.lit(1)).alias("rows"))
                parts.append(recorded.join(rows, ROW_KEY, "left").groupBy(*K)
                             .agg(F.count(F.lit(1)).alias("loads"), F.coalesce(F.sum("rows"), F.lit(0)).alias("appended_rows"))
                             .select(F.lit(table).alias("table_name"), *K, "loads", "appended_rows"))
        return reduce(DataFrame.unionByName, parts)

    def summary(self, kinds=REPORT_KINDS) -> DataFrame:
        """(table_name, K, row_count, total) for each snapshot with rows; total sums the table's measure, NULL as 0."""
        parts = []
        for table, chosen in ((t, c) for k in kinds for c in [self.chosen(k)] for t in KIND_TABLES[k]):
            measure = F.coalesce(F.col(MEASURES.get(table, "usage_pct")).cast("double"), F.lit(0.0))
            parts.append(self.read(table, chosen).groupBy(*K).agg(F.count(F.lit(1)).alias("row_count"), F.sum(measure).alias("total"))
                         .select(F.lit(table).alias("table_name"), *K, "row_count", "total"))
        return reduce(DataFrame.unionByName, parts)
