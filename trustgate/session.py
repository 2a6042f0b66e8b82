"""Session helpers: a configured SparkSession and the shared work folder."""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Session settings every trustgate job relies on: UTC days, ANSI arithmetic and
# adaptive execution (runtime broadcast decisions, partition coalescing and
# skew-join splitting).
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Streaming state (first deliveries, seen order ids) grows with the history:
    # keep it in RocksDB on local disk rather than on the JVM heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Save a batch's changes instead of the whole state, and look up no keys just to count them.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "trustgate", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a SparkSession with trustgate's settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_conf(spark)
    return spark


def apply_conf(spark: SparkSession) -> None:
    """Apply the runtime-settable part of DEFAULT_CONF to an existing session."""
    for key, value in DEFAULT_CONF.items():
        if key.startswith("spark.ui."):
            continue
        spark.conf.set(key, value)


def work_root(spark: SparkSession) -> str:
    """Return the shared folder for checkpoints and job outputs.

    It is the cluster's ``spark.checkpoint.dir``. Only when a local session names
    none is a fresh local folder created and registered; on a cluster that is an
    error, as executors would write to their own disks.
    """
    configured = spark.sparkContext.getCheckpointDir() or spark.conf.get(
        "spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local") or master.startswith("local-cluster"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    local = tempfile.mkdtemp(prefix="trustgate-")
    spark.sparkContext.setCheckpointDir(local)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared folder and read back, for several consumers."""
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(work_root(df.sparkSession))
    return df.checkpoint()


def checkpointed_without_shuffles(df: DataFrame) -> DataFrame:
    """Like ``checkpointed``, and removes the shuffle files of ``df`` as soon as it is written.

    Otherwise they stay on the executors' disks until the driver collects its garbage, beside
    those of the jobs that follow. For results that are large to compute and needed only once written.
    """
    conf, key = df.sparkSession.conf, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = conf.get(key, "false")
    conf.set(key, "true")
    try:
        df = df.select("*")  # a plan keeps the setting that it was made under
    finally:
        conf.set(key, before)
    return checkpointed(df)


def ship_package(spark: SparkSession) -> None:
    """Make ``trustgate`` importable in Python workers (as ``--py-files`` would).

    Needed only by operators that run Python per group; done once per session.
    """
    sc = spark.sparkContext
    if getattr(sc, "_trustgate_shipped", False):
        return
    package = os.path.dirname(os.path.abspath(__file__))
    folder = tempfile.mkdtemp(prefix="trustgate-code-")
    archive = shutil.make_archive(os.path.join(folder, "trustgate"), "zip",
                                  root_dir=os.path.dirname(package),
                                  base_dir=os.path.basename(package))
    sc.addPyFile(archive)
    sc._trustgate_shipped = True


def new_work_dir(spark: SparkSession, name: str) -> str:
    """Return a fresh, unused folder below the work root for one job run."""
    return os.path.join(work_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")
