"""Session helpers: a tuned local session and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def build_session(app_name: str = "txnrisk", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Return a session configured the way the jobs expect.

    Times are read as UTC wall clock, adaptive execution re-plans shuffles at
    run time (partition coalescing and skew-join splitting), Arrow moves
    data between the JVM and pandas-based steps, and checkpoints of
    intermediate results are cleaned up when no longer referenced.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true")
               # Checkpoint files of intermediate results are deleted by Spark
               # once nothing refers to them any more.
               .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The folder all executors share, as named by ``spark.checkpoint.dir``.

    Saved models, staged files, stream checkpoints and written tables live
    below it.  When the setting is absent on a local master a fresh temporary
    folder is taken; on a cluster the setting is required, because a
    machine-local folder would not be visible to the executors.
    """
    sc = spark.sparkContext
    conf_dir = sc.getConf().get("spark.checkpoint.dir", None)
    if conf_dir:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(conf_dir)
        return conf_dir.rstrip("/")
    # A folder set on the context (for example by a test) has a random
    # child appended by Spark; its parent is the folder that was named.
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/").rsplit("/", 1)[0]
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    local = tempfile.mkdtemp(prefix="txnrisk-")
    sc.setCheckpointDir(local)
    return local


def cut_lineage(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` into the shared folder, computing it only once.

    A reliable checkpoint recomputes its input when writing; persisting
    first lets the write read the cached blocks.  The cache is released once
    the checkpoint files exist, and later reads come from those files, so a
    lost executor costs a re-read rather than a recomputation.
    """
    shared_dir(df.sparkSession)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    out = cached.checkpoint(eager=True)
    cached.unpersist()
    return out


def written_table(df: DataFrame) -> DataFrame:
    """Write ``df`` to a new folder below the shared one and read it back.

    Unlike a checkpoint, the files tell Spark how large the table is, which
    decides whether a join broadcasts it.
    """
    path = f"{shared_dir(df.sparkSession)}/txnrisk-tables/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
