"""Structured Streaming loads: usage reports and battle logs as they land.

Both streams run `foreachBatch` micro-batches with a file-source checkpoint, so
a restart resumes after the last committed batch. Each batch is merged into a
small state table (the best copy seen so far per snapshot, the latest folded log
per replay) and only the snapshots or replays it touches are rewritten. The
merge takes a maximum under a fixed order, so arrival order does not matter and
replaying a batch after a failure changes nothing.
"""

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import replays as R
from ..operators import reports as P
from ..plans.loads import ReportLoads
from ..plans.warehouse import Warehouse
from ..schemas import RAW_TABLES
from ..sources.reports import choice_order, with_snapshot

K = ["month", "format_id", "elo_tier"]


def _merge_usage_batch(wh: Warehouse, batch: DataFrame):
    arrived = with_snapshot(batch, "usage").select(*K, "path", "is_gz", "modified_at", "body")
    arrived = arrived.persist(StorageLevel.MEMORY_AND_DISK)
    touched = arrived.select(*K).distinct()
    current = wh.read_stored("_usage_chosen").join(touched, K, "left_semi").select(*arrived.columns)
    w = Window.partitionBy(*K).orderBy(*choice_order())
    best = (current.unionByName(arrived).withColumn("_rn", F.row_number().over(w))
            .filter("_rn = 1").drop("_rn"))
    best = best.persist(StorageLevel.MEMORY_AND_DISK)
    wh.replace_snapshots("usage_stats", P.usage_stats(best), touched)
    months = touched.select("month").distinct()
    kept = (wh.read_stored("_usage_chosen").join(months, "month", "left_semi")
            .join(touched, K, "left_anti"))
    wh.overwrite_partitions("_usage_chosen", kept.unionByName(best.select(*kept.columns)))
    best.unpersist()
    arrived.unpersist()


def ingest_on_arrival(spark: SparkSession, source: str, wh: Warehouse, checkpoint: str,
                      max_files_per_trigger: int = None) -> DataFrame:
    """Follows landed usage files (a Parquet path or glob) until caught up; returns usage_stats."""
    wh.ensure_tables(("usage_stats", "_usage_chosen"))
    reader = spark.readStream.schema(RAW_TABLES["usage_reports"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    q = (reader.parquet(source).writeStream
         .foreachBatch(lambda df, _id: _merge_usage_batch(wh, df))
         .option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return wh.read("usage_stats")


def reports_on_arrival(spark: SparkSession, sources: dict[str, str], loads: ReportLoads, checkpoint: str,
                       max_files_per_trigger: int = None) -> ReportLoads:
    """Follows landed files of several kinds ({kind: Parquet path or glob}) until caught up.

    Each kind is a stream with a checkpoint of its own. A batch appends its files as loads, and readers of
    all tables of the kind see the newest copy at once. A batch that is repeated after a stop finds its
    files recorded or its rows unrecorded, so nothing is lost or stored twice.
    """
    streams = []
    for kind, source in sources.items():
        reader = spark.readStream.schema(RAW_TABLES[f"{kind}_reports"])
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        streams.append(reader.parquet(source).writeStream
                       .foreachBatch(lambda df, _id, kind=kind: loads.append(kind, df))
                       .option("checkpointLocation", f"{checkpoint}/{kind}")
                       .trigger(availableNow=True).start())
    for stream in streams:
        stream.awaitTermination()
    return loads


def _merge_log_batch(wh: Warehouse, batch: DataFrame, rated_ids: DataFrame):
    latest = R.latest_folded(R.fold_logs(batch))
    latest = latest.persist(StorageLevel.MEMORY_AND_DISK)
    ids = latest.select("replay_id")
    current = (wh.read_stored("_log_state").join(ids, "replay_id", "left_semi")
               .select(*latest.columns))
    best = R.latest_folded(current.unionByName(latest))
    best = best.persist(StorageLevel.MEMORY_AND_DISK)
    kept = best.filter(~F.col("empty")).join(rated_ids, "replay_id", "left_semi")
    teams = R.replay_teams(kept)
    wh.replace_groups("replay_teams", teams, ids)
    wh.upsert("_log_state", best, key=["replay_id"])
    best.unpersist()
    latest.unpersist()


def replays_on_arrival(spark: SparkSession, source: str, search: DataFrame, wh: Warehouse,
                       checkpoint: str, max_files_per_trigger: int = None) -> DataFrame:
    """Follows fetched battle logs (a Parquet path or glob); maintains replay_teams."""
    wh.ensure_tables(("replay_teams", "_log_state"))
    rated_ids = R.rated_replays(R.replay_hits(search)).select("replay_id").distinct() \
        .persist(StorageLevel.MEMORY_AND_DISK)
    reader = spark.readStream.schema(RAW_TABLES["replay_logs"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    q = (reader.parquet(source).writeStream
         .foreachBatch(lambda df, _id: _merge_log_batch(wh, df, rated_ids))
         .option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()
    rated_ids.unpersist()
    return wh.read("replay_teams")
