"""Session helpers: building a session, shared work folders, shipping the package."""

from __future__ import annotations

import os
import tempfile
import threading
import uuid
import zipfile

from pyspark.sql import SparkSession

_ship_lock = threading.Lock()
_shipped: set[str] = set()


def build_session(master: str | None = None, app: str = "skyframes",
                  shuffle_partitions: int | None = None, **conf: str) -> SparkSession:
    """Create (or reuse) a session with the settings this library relies on.

    The master is taken from the environment unless given, so the same code runs
    on a cluster and in local mode. Timestamps are handled in UTC.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        # Rows here are small but costly (parsing, matching, pixels): let adaptive
        # coalescing stop at smaller partitions so small inputs still use every core.
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64KB",
        # Frames are large rows (a 1024x540 frame is about 1 MB encoded): keep Parquet
        # reader and Arrow batches to a few hundred rows so a batch stays in memory.
        "spark.sql.parquet.columnarReaderBatchSize": "512",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "256",
    }
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """Shared folder for intermediate tables and stream checkpoints.

    This is the session's checkpoint folder (``spark.checkpoint.dir``), which a
    cluster points at storage every executor sees. When none is set, a session on
    one machine gets a fresh local folder; on a cluster that is an error, because
    other machines would not see the files.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if not current:
        current = spark.conf.get("spark.checkpoint.dir", None)
        if current:
            sc.setCheckpointDir(current)
            current = sc.getCheckpointDir()
    if not current:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="skyframes-"))
        current = sc.getCheckpointDir()
    return current


def fresh_path(spark: SparkSession, purpose: str) -> str:
    """A new, unused path under the shared work folder."""
    base = work_dir(spark).rstrip("/")
    return f"{base}/{purpose}-{uuid.uuid4().hex}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python code can open a local path."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per context).

    Pixel and model stages run Python on executors; the package travels as a
    zip through ``addPyFile``, Spark's own distribution mechanism.
    """
    sc = spark.sparkContext
    key = sc.applicationId
    with _ship_lock:
        if key in _shipped:
            return
        pkg_dir = os.path.dirname(os.path.abspath(__file__))
        out_dir = tempfile.mkdtemp(prefix="skyframes-pkg-")
        archive = os.path.join(out_dir, "skyframes.zip")
        with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
            for root, _dirs, files in os.walk(pkg_dir):
                if "__pycache__" in root:
                    continue
                for name in files:
                    if name.endswith((".py", ".sql")):
                        full = os.path.join(root, name)
                        rel = os.path.relpath(full, os.path.dirname(pkg_dir))
                        zf.write(full, rel)
        sc.addPyFile(archive)
        _shipped.add(key)
