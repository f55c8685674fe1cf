"""Session construction and the shared locations jobs write to."""

from __future__ import annotations

import hashlib
import logging
import os

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

# Settings every job relies on: adaptive execution (runtime coalescing and
# skew-join splitting), streaming state on disk rather than in executor memory,
# no console progress bars and no web UI.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(master: str | None = None, app_name: str = "basketlens",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the library's defaults; ``conf`` overrides them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from ``spark.checkpoint.dir``; the session's checkpoint directory is
    set from it when Spark has not set one yet.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            return current
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for checkpoints")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def default_warehouse() -> str:
    """The warehouse folder that Spark takes when none is named."""
    return f"{os.getcwd()}/spark-warehouse"


def warehouse_root(spark: SparkSession) -> str:
    """The folder for tables: the session's warehouse folder (``spark.sql.warehouse.dir``).

    Spark's default lies in the working directory.  Executors of a cluster that do
    not share it write there unseen, and tables stay empty without any error.  So a
    cluster that names no warehouse keeps its tables in its shared checkpoint folder
    (``spark.checkpoint.dir``); without that one the default is used, with a warning.
    """
    root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    master = spark.sparkContext.master
    if root.removeprefix("file:") != default_warehouse() or master == "local" or master.startswith("local["):
        return root
    shared = spark.conf.get("spark.checkpoint.dir", None)
    if shared:
        return f"{shared.rstrip('/')}/warehouse"
    log.warning("spark.sql.warehouse.dir is not set; all executors have to share %s", root)
    return root


def dataset_tag(path: str) -> str:
    """A short stable tag naming the tables derived from one input folder."""
    return hashlib.sha1(path.rstrip("/").encode()).hexdigest()[:10]
