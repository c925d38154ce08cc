"""Session and scratch-location helpers.

Intermediate tables (fresh warehouses, streaming checkpoints, lineage cuts) live
under the shared folder named by `spark.checkpoint.dir`. A cluster sets it; only
when it is unset (a laptop or a test) does `scratch_root` choose a local folder.
"""

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(app_name="ladderlake", master=None, shuffle_partitions=None) -> SparkSession:
    """A session with adaptive execution and a UTC session zone."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def scratch_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set to a local one only when unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        configured = tempfile.mkdtemp(prefix="ladderlake-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def new_scratch_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder name under the shared checkpoint folder (not created here)."""
    return f"{scratch_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"
