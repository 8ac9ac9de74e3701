"""Spark session defaults and the shared work folder.

Jobs that store tables (the incremental report, CSV exports, streaming sinks
and checkpoints) write below the cluster's shared checkpoint folder, taken from
the session setting ``spark.checkpoint.dir``.  Only when that setting is absent,
and the session runs on one machine, is a private folder created and registered.

Results that a job uses more than once are written there too, so they outlive any
executor.  ``scratch`` deletes them when the work they served is done.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Sides whose measured size stays below this are broadcast; larger ones
    # fall back to a shuffled join.
    "spark.sql.autoBroadcastJoinThreshold": str(32 * 1024 * 1024),
    "spark.sql.adaptive.autoBroadcastJoinThreshold": str(32 * 1024 * 1024),
    # The report's joins keep nearly every row, so a filter built ahead of one only costs a pass.
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "false",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

#: Whether Spark deletes a query's shuffle files when the query ends, not when its plan is garbage.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build_session(master: str = "local[*]", app: str = "pnlforge",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """A session with the settings the jobs assume (UTC clock, AQE on)."""
    builder = SparkSession.builder.master(master).appName(app)
    conf = dict(SESSION_DEFAULTS)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for stored tables, from ``spark.checkpoint.dir``.

    When the session names none, a local session gets a private folder, which is
    registered as the checkpoint folder so that later calls agree.  On a cluster
    that is an error: executors would not see each other's files.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local["):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="pnlforge-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, not yet existing folder below the checkpoint root."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


_scratch: list[list[str]] = []


@contextmanager
def scratch(spark: SparkSession) -> Iterator[None]:
    """Delete the tables that ``stored`` writes inside this block when it ends.

    Results of the block must be written or collected before that.
    """
    made: list[str] = []
    _scratch.append(made)
    try:
        yield
    finally:
        _scratch.remove(made)
        for folder in made:
            path = spark._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def stored(df: DataFrame, purpose: str, hand_on: bool = False) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and return the written table.

    Later steps then start from files that outlive any executor, and read only
    the columns they need.  What the write shuffled is deleted once it is done, so
    a job of many steps needs the disk of its largest one.  With ``hand_on`` the
    table outlives the innermost ``scratch`` block and belongs to the one around it.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, purpose)
    owners = _scratch[:-1] if hand_on else _scratch
    if owners:
        owners[-1].append(path)
    before = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)
