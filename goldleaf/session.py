"""Session set-up and the shared work folder.

Jobs write bronze, silver and gold folders, stream checkpoints and lineage
cuts under one shared root.  On a cluster that root is the folder named by
``spark.checkpoint.dir`` (shared storage every executor can reach).  Only a
session that leaves it unset, such as a local test session, gets a private
folder chosen here.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

UTC = "UTC"


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "goldleaf") -> SparkSession:
    """A local session configured the way the jobs expect (UTC, AQE, no UI)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", UTC)
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.caseSensitive", "false")
        # Lineage cuts for key numbering are checkpoints; drop their files once unused.
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .getOrCreate()
    )


def use_utc(spark: SparkSession) -> None:
    """All landed timestamps are UTC; day boundaries are computed in UTC."""
    if spark.conf.get("spark.sql.session.timeZone", None) != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)


def file_stream(spark: SparkSession, schema: StructType) -> DataStreamReader:
    """A reader of new files in a folder, however old they are.

    By default Spark skips files dated a week or more before the newest one it
    has seen, so late deliveries would be lost.
    """
    return spark.readStream.schema(schema).option("maxFileAge", "36500d")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Reads ``spark.checkpoint.dir`` from the session.  When it is unset (a
    local session), a private folder is created and set as the checkpoint
    directory, so that ``DataFrame.checkpoint`` works as well.  On a cluster
    it must be set.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() if hasattr(sc, "getCheckpointDir") else None
    if not current:
        current = spark.conf.get("spark.checkpoint.dir", None)
        if current:
            sc.setCheckpointDir(current)
    if not current:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        current = tempfile.mkdtemp(prefix="goldleaf-")
        sc.setCheckpointDir(current)
    return current.rstrip("/")


def new_run_root(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder under the shared root for one job run."""
    root = checkpoint_root(spark)
    path = f"{root}/runs/{label}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.replace("file:", ""), exist_ok=True)
    return path
