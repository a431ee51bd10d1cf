"""Spark session helpers and the shared working folder for jobs that store results.

Jobs that write tables (model builds, snapshots, quarantine tables, exports and
stream checkpoints) need a folder every executor can reach. On a cluster that is
the folder named by ``spark.checkpoint.dir``; the library reads it from the
session and never invents a machine-local folder there. Only a local session
without the setting gets a fresh temporary folder, which is what tests use.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

WAREHOUSE_CONF = "spark.tariffwise.warehouse"


def local_session(app_name: str = "tariffwise", cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session configured the way the jobs expect."""
    return session_on(f"local[{cores}]", {"spark.sql.shuffle.partitions": str(shuffle_partitions)}, app_name)


def session_on(master: str, settings: dict[str, str], app_name: str = "tariffwise") -> SparkSession:
    """A session on any master (UTC, adaptive execution, no UI); the caller's settings come first."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        # Pages and workbooks can be large; smaller Arrow batches bound Python worker memory.
        .config("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
        .config("spark.ui.enabled", "false")
    )
    for name, value in settings.items():
        builder = builder.config(name, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    master = spark.sparkContext.master or ""
    return master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set to a fresh local folder only in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    folder = tempfile.mkdtemp(prefix="tariffwise-checkpoints-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def warehouse_dir(spark: SparkSession) -> str:
    """Root folder for stored tables: ``spark.tariffwise.warehouse`` or a folder beside the checkpoints."""
    configured = spark.conf.get(WAREHOUSE_CONF, None)
    if configured:
        return configured.rstrip("/")
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = checkpoint_dir(spark)
    return root.rstrip("/") + "/tariffwise-warehouse"


def run_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the warehouse for one run of a job (streams, staged batches)."""
    return f"{warehouse_dir(spark)}/{purpose}/run-{uuid.uuid4().hex[:12]}"


def dealt_out(df: DataFrame, column: str) -> DataFrame:
    """Rows dealt out by a column over the session's number of shuffle partitions, none of them merged.

    For rows that take long for their size, as files do: merged by size, they would make about one task
    for each core, and most cores would wait for the slowest.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), column)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write df once to a new folder and return a scan of it.

    Later steps read the table instead of computing df again, and lost executors cost only the
    tasks they were running. The folder lies in the session's shared working folder.
    """
    path = run_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
