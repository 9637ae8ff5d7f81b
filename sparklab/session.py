"""Session construction and shared working folders."""

from __future__ import annotations

import os
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "sparklab", **conf: str) -> SparkSession:
    """A session with the settings the jobs assume: AQE with skew handling,
    UTC time zone and Arrow transfer for the few Pandas UDFs."""
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.streaming.stateStore.providerClass",  # keeps endless state on disk, not in the JVM's heap
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    )
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting names distributed storage every executor can
    reach.  When it is unset (a bare local session) a folder under the SQL
    warehouse is used and registered as the checkpoint folder, so
    ``DataFrame.checkpoint`` works as well.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root and not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = warehouse.rstrip("/") + "/_sparklab_checkpoints"
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, under the shared checkpoint root.

    Each call names a new folder, so jobs never overwrite each other's files
    and never remove anything they did not write in the same run.
    """
    return f"{checkpoint_root(spark)}/sparklab/{name}-{uuid.uuid4().hex[:12]}"


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """The rows, written once to a fresh folder of :func:`work_dir`; cuts the
    lineage and survives lost executors.  The shuffle files of the write leave
    the disk as soon as it ends."""
    spark, path, key = df.sparkSession, work_dir(df.sparkSession, name), "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(key, None)
    spark.conf.set(key, "true")
    try:
        df.write.parquet(path)
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def old_shuffles_freed(spark: SparkSession, seconds: float = 15) -> Iterator[None]:
    """Keeps the disk of a long iterative fit free of past iterations.

    Spark removes the shuffle files of data that nothing refers to any more,
    but only learns of such data when the JVM collects garbage, which one with
    a large heap may not do for half an hour.  So it is asked to every few
    ``seconds`` while the body runs."""
    over, jvm = threading.Event(), spark.sparkContext._jvm

    def ask() -> None:
        while not over.wait(seconds):
            jvm.System.gc()

    asking = threading.Thread(target=ask, daemon=True)
    asking.start()
    try:
        yield
    finally:
        over.set()
        asking.join()
