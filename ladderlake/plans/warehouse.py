"""The warehouse: 17 typed Parquet tables under one root folder.

Layout and write rules, chosen so that every load is idempotent and a run that
stops part-way heals when it is run again:

* snapshot facts keep the rows of each load in one folder, however many snapshots
  it brings, and the folder appears in one move; a load that brings stored
  snapshots again replaces exactly their rows;
* `months` is partitioned by month so a battle total is updated in place;
* `formats`, `elo_tiers` and `discovered_sources` only ever gain absent keys;
* `replays` and `replay_teams` are partitioned by a hash bucket of replay_id,
  so an upsert rewrites only the buckets it touches.

Parquet has no row-level delete. When a snapshot is replaced, or a snapshot or
bucket must become empty, the table is rewritten into a fresh folder and the table's pointer (an
append-only `_versions` table) is moved to it; nothing is deleted.
"""

import threading
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from ..schemas import KEYS, SNAPSHOT_KEY, SNAPSHOT_TABLES, TABLE_ORDER, TABLES, columns
from ..settings import REPLAY_BUCKETS

K = list(SNAPSHOT_KEY)

# Internal tables: (schema, partition columns).
USAGE_TOTALS = "_usage_totals"
_S, _L, _B, _TS = T.StringType(), T.LongType(), T.BooleanType(), T.TimestampType()


def _schema(*cols):
    return T.StructType([T.StructField(n, t) for n, t in cols])


_ROSTER = T.ArrayType(_schema(("side", _S), ("pokemon", _S)))
INTERNAL = {
    # The battle total of every loaded usage snapshot.
    USAGE_TOTALS: (_schema(("total_battles", _L), ("month", _S), ("format_id", _S),
                           ("elo_tier", _L)), ["load"]),
    # The copy chosen so far for each usage snapshot, for loads on arrival.
    "_usage_chosen": (_schema(("format_id", _S), ("elo_tier", _L), ("path", _S), ("is_gz", _B),
                              ("modified_at", _TS), ("body", _S), ("month", _S)), ["month"]),
    # The latest folded log of each replay seen so far, for loads on arrival.
    "_log_state": (_schema(("replay_id", _S), ("fetched_at", _TS), ("empty", _B),
                           ("roster", _ROSTER), ("winner", _S), ("bucket", T.IntegerType())),
                   ["bucket"]),
}
_VERSIONS = "_versions"
_VERSIONS_SCHEMA = "table_name string, location string, created_at timestamp"


def _has_snapshots(table: str) -> bool:
    return table in SNAPSHOT_TABLES or table == USAGE_TOTALS


def _partitioning(table: str):
    if _has_snapshots(table):
        return ["load"]
    if table in INTERNAL:
        return INTERNAL[table][1]
    if table == "months":
        return ["month"]
    if table in ("replays", "replay_teams"):
        return ["bucket"]
    return []


def _only_missing(error: AnalysisException) -> None:
    """Passes over the error that a path doesn't exist (yet) and raises any other."""
    if error.getCondition() != "PATH_NOT_FOUND":
        raise error


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A Parquet table, or no rows where nothing was written yet."""
    try:
        return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())
    except AnalysisException as e:
        _only_missing(e)
        return spark.createDataFrame([], schema)


def in_parallel(*tasks, max_workers=8):
    """Runs independent writes as concurrent Spark jobs; re-raises the first failure."""
    if len(tasks) <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=min(max_workers, len(tasks))) as pool:
        futures = [pool.submit(t) for t in tasks]
        return [f.result() for f in futures]


def replay_bucket(replay_id, buckets=REPLAY_BUCKETS):
    return F.pmod(F.xxhash64(replay_id), F.lit(buckets)).cast("int")


class Warehouse:
    def __init__(self, spark: SparkSession, root: str, replay_buckets: int = REPLAY_BUCKETS):
        self.spark = spark
        self.root = root.rstrip("/")
        self.replay_buckets = replay_buckets
        self._locations = None
        # Tables are written side by side, and each write may move its table's pointer.
        self._pointers = threading.Lock()

    # -- locations ------------------------------------------------------------------
    def _read_versions(self):
        try:
            v = self.spark.read.schema(_VERSIONS_SCHEMA).parquet(f"{self.root}/{_VERSIONS}")
            latest = v.groupBy("table_name").agg(F.max_by("location", "created_at").alias("loc"))
            return {r["table_name"]: r["loc"] for r in latest.collect()}
        except AnalysisException as e:
            _only_missing(e)
            return {}

    def location(self, table: str) -> str:
        with self._pointers:
            if self._locations is None:
                self._locations = self._read_versions()
            name = self._locations.get(table, table)
        return f"{self.root}/{name}"

    def _switch(self, table: str, name: str):
        row = self.spark.createDataFrame([(table, name)], "table_name string, location string")
        with self._pointers:
            row.select("table_name", "location", F.current_timestamp().alias("created_at")) \
                .write.mode("append").parquet(f"{self.root}/{_VERSIONS}")
            self._locations = None

    # -- schema -----------------------------------------------------------------------
    def stored_schema(self, table: str) -> T.StructType:
        if table in INTERNAL:
            return INTERNAL[table][0]
        s = TABLES[table]
        if table in ("replays", "replay_teams"):
            s = T.StructType(s.fields + [T.StructField("bucket", T.IntegerType())])
        return s

    def _stored_columns(self, table):
        return [f.name for f in self.stored_schema(table).fields]

    def _conform(self, table: str, df: DataFrame) -> DataFrame:
        if table in ("replays", "replay_teams", "_log_state") and "bucket" not in df.columns:
            df = df.withColumn("bucket", replay_bucket(F.col("replay_id"), self.replay_buckets))
        return df.select(*[F.col(f.name).cast(f.dataType) for f in self.stored_schema(table).fields])

    # -- reads ------------------------------------------------------------------------
    def exists(self, table: str) -> bool:
        try:
            self.spark.read.schema(self.stored_schema(table)).parquet(self.location(table))
            return True
        except AnalysisException as e:
            _only_missing(e)
            return False

    def read_stored(self, table: str) -> DataFrame:
        """The stored rows; a table that was never written reads as empty."""
        return read_or_empty(self.spark, self.location(table), self.stored_schema(table))

    def read(self, table: str) -> DataFrame:
        cols = columns(table) if table in TABLES else self._stored_columns(table)
        return self.read_stored(table).select(*cols)

    def loaded_snapshots(self, table: str) -> DataFrame:
        return self.read_stored(table).select(*K).distinct()

    # -- writes -----------------------------------------------------------------------
    def _writer(self, table, df, mode):
        df = self._conform(table, df)
        parts = _partitioning(table)
        if parts:
            # Cluster each partition's (or snapshot's) rows into few files; adaptive execution splits
            # one that is much larger than the rest instead of giving it one task.
            df = df.hint("rebalance", *(K if _has_snapshots(table) else parts))
            if _has_snapshots(table):
                df = df.withColumn("load", F.lit(f"load-{uuid.uuid4().hex[:12]}"))
            return df.write.mode(mode).partitionBy(*parts)
        return df.write.mode(mode)

    def ensure_tables(self, tables=TABLE_ORDER + (USAGE_TOTALS,)):
        """Creates every absent table empty, with its fixed schema."""
        def create(t):
            empty = self.spark.createDataFrame([], self.stored_schema(t))
            self._writer(t, empty, "append").parquet(self.location(t))

        in_parallel(*[(lambda t=t: create(t)) for t in tables if not self.exists(t)])

    def truncate(self, table: str):
        """Empties a table and keeps its schema."""
        self.rewrite(table, self.spark.createDataFrame([], self.stored_schema(table)))

    def append(self, table: str, df: DataFrame):
        """Appends rows as they are, duplicates kept."""
        self._writer(table, df, "append").parquet(self.location(table))

    def insert_if_absent(self, table: str, df: DataFrame, key=None):
        """Adds rows whose key is not stored yet; stored rows win."""
        key = list(key or _key(table))
        new = df.dropDuplicates(key).join(self.read_stored(table).select(*key), key, "left_anti")
        self.append(table, new)

    def overwrite_partitions(self, table: str, df: DataFrame):
        """Replaces exactly the partitions, or snapshots, that df has rows for."""
        if _has_snapshots(table) and not self.read_stored(table).isEmpty():
            brought = df.select(*K).distinct()
            if not self.loaded_snapshots(table).join(brought, K, "left_semi").isEmpty():
                kept = self.read_stored(table).join(brought, K, "left_anti")
                self.rewrite(table, kept.unionByName(self._conform(table, df)))
                return
        (self._writer(table, df, "overwrite").option("partitionOverwriteMode", "dynamic")
         .parquet(self.location(table)))

    def rewrite(self, table: str, df: DataFrame):
        """Writes df as the table's complete new content in a fresh folder, then switches to it."""
        name = f"{table}__{uuid.uuid4().hex[:12]}"
        self._writer(table, df, "errorifexists").parquet(f"{self.root}/{name}")
        self._switch(table, name)

    def replace_snapshots(self, table: str, rows: DataFrame, snapshots: DataFrame):
        """Makes each snapshot in `snapshots` hold exactly its rows in `rows` (maybe none)."""
        snaps = snapshots.select(*K).distinct()
        stored = self.loaded_snapshots(table)
        emptied = (snaps.join(rows.select(*K).distinct(), K, "left_anti")
                   .join(stored, K, "left_semi"))
        if emptied.isEmpty():
            self.overwrite_partitions(table, rows)
        else:
            kept = self.read_stored(table).join(snaps, K, "left_anti")
            self.rewrite(table, kept.unionByName(self._conform(table, rows)))

    def upsert(self, table: str, rows: DataFrame, key=None):
        """Replaces stored rows with the same key and adds the rest (one row per key in rows)."""
        key = list(key or _key(table))
        new = self._conform(table, rows)
        parts = _partitioning(table)
        old = self.read_stored(table)
        if parts:
            touched = new.select(*parts).distinct()
            old = old.join(touched, parts, "left_semi")
        merged = old.join(new.select(*key), key, "left_anti").unionByName(new)
        if parts:
            self.overwrite_partitions(table, merged)
        else:
            self.rewrite(table, merged)

    def replace_groups(self, table: str, rows: DataFrame, groups: DataFrame,
                       group_key=("replay_id",)):
        """Replaces every stored row of each group (a replay) by its rows in `rows`, maybe none.

        Only the replay buckets that the groups fall in are rewritten.
        """
        gk = list(group_key)
        groups = groups.select(*gk).distinct()
        bucket = replay_bucket(F.col("replay_id"), self.replay_buckets).alias("bucket")
        buckets = groups.select(bucket).distinct()
        old = (self.read_stored(table).join(buckets, "bucket", "left_semi")
               .join(groups, gk, "left_anti"))
        merged = old.unionByName(self._conform(table, rows))
        emptied = buckets.join(merged.select("bucket").distinct(), "bucket", "left_anti")
        if emptied.isEmpty():
            self.overwrite_partitions(table, merged)
        else:
            untouched = self.read_stored(table).join(buckets, "bucket", "left_anti")
            self.rewrite(table, untouched.unionByName(merged))

    # -- reports ----------------------------------------------------------------------
    def table_counts(self, tables=TABLE_ORDER) -> DataFrame:
        """Row count of every table, empty tables reporting 0."""
        parts = [self.read_stored(t).agg(F.count(F.lit(1)).alias("row_count"))
                 .select(F.lit(t).alias("table_name"), "row_count") for t in tables]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out


def _key(table):
    return KEYS[table]
