"""Session settings and the shared work folder.

The jobs pin the session time zone to UTC (every key such as ``20250302_12`` is
a UTC hour) and rely on adaptive execution to coalesce small shuffles and split
skewed join partitions.  Intermediate tables and job outputs go below the
folder the cluster names in ``spark.checkpoint.dir``; only a local session
without that setting gets a private temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession

#: Settings every job relies on.  They are safe to apply to a shared session.
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Per-account caps reach thousands of posts; below this, tasks drop rows before the shuffle.
    "spark.sql.optimizer.windowGroupLimitThreshold": "10000",
}


def build_session(master: str = "local[*]", app_name: str = "topicvote",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """A session for local runs and tests; clusters pass their own settings."""
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.driver.memory", "8g"))
    for key, value in {**JOB_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the job settings to an existing session and give its workers this package (idempotent)."""
    for key, value in JOB_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    ship_package(spark)
    return spark


def ship_package(spark: SparkSession) -> None:
    """Send this package's source to the Python workers, once per application.

    Functions that run on the workers import the package, which need not be
    installed there.  Spark distributes the archive itself.
    """
    context = spark.sparkContext
    if getattr(context, "_topicvote_shipped", False):
        return
    package = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(os.path.realpath(tempfile.mkdtemp(prefix="topicvote-")), "topicvote.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as out:
        for folder, _, files in os.walk(package):
            for name in sorted(files):
                if name.endswith(".py"):
                    path = os.path.join(folder, name)
                    out.write(path, os.path.relpath(path, os.path.dirname(package)))
    context.addPyFile(archive)
    context._topicvote_shipped = True


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder, created for local sessions where unset."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="topicvote-ckpt-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, not yet existing folder for one run of one job, below the checkpoint root.

    Writers create it; a run never reuses another run's folder.
    """
    root = checkpoint_root(spark)
    parent = os.path.join(_local_path(root), "topicvote")
    if _is_local(root):
        os.makedirs(parent, exist_ok=True)
    return os.path.join(parent, f"{name}-{uuid.uuid4().hex[:12]}")


def keep(frame: DataFrame, name: str) -> DataFrame:
    """Write a step's result to a new work folder and read it from there."""
    path = work_dir(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def _is_local(path: str) -> bool:
    return path.startswith("file:") or "://" not in path


def _local_path(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path
