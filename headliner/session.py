"""Spark session settings and the shared work folder for written tables."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings every job relies on: UTC rendering, adaptive execution (runtime
# broadcast of small sides, skew splitting, partition coalescing) and Arrow
# batches for the few pandas steps.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "headliner",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's defaults.

    On a cluster pass master=None and let spark-submit decide; set
    ``spark.checkpoint.dir`` to a shared folder there.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; a fresh local one only in local mode.

    On a cluster the folder must be shared, so it is never invented here.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs on a cluster")
    local = tempfile.mkdtemp(prefix="headliner-ckpt-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession) -> str:
    """Root folder for tables that jobs write (stores, indexes, reports).

    ``headliner.work.dir`` wins when set; otherwise a ``headliner`` folder
    beside the checkpoint folder of the session.
    """
    configured = spark.conf.get("headliner.work.dir", None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/headliner"


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, under the work folder."""
    return f"{work_dir(spark)}/{name}/run-{uuid.uuid4().hex[:12]}"


@contextmanager
def open_folders(spark: SparkSession, n: int) -> Iterator[None]:
    """Within it, a task that writes to up to ``n`` partition folders keeps a file open in each.

    Otherwise it would first sort all its rows by folder, and hold them for that.
    """
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(n))
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write one small text file atomically: write a temporary name, then rename."""
    jvm = spark._jvm
    conf = spark._jsc.hadoopConfiguration()
    target = jvm.org.apache.hadoop.fs.Path(path)
    fs = target.getFileSystem(conf)
    tmp = jvm.org.apache.hadoop.fs.Path(f"{path}.tmp-{uuid.uuid4().hex[:8]}")
    out = fs.create(tmp, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if not fs.rename(tmp, target):
        raise RuntimeError(f"could not publish {path}: it exists already")


def publish(spark: SparkSession, root: str, build_path: str) -> None:
    """Make ``build_path`` the current build under ``root``.

    Each publication adds a new, time-ordered pointer file, so readers switch
    from one complete build to the next in one step and nothing is replaced.
    """
    import time
    name = f"{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
    write_text_file(spark, f"{root}/_published/{name}", build_path)


def published_builds(spark: SparkSession, root: str) -> list[str]:
    """All builds ever published under ``root``, for tables that grow by one folder at a time."""
    if not path_exists(spark, f"{root}/_published"):
        return []
    rows = spark.read.text(f"{root}/_published/*").where("NOT contains(_metadata.file_name, '.tmp-')")
    return sorted(r["value"] for r in rows.collect())


def current_build(spark: SparkSession, root: str) -> str | None:
    """The most recently published build under ``root``, or None."""
    jvm = spark._jvm
    folder = jvm.org.apache.hadoop.fs.Path(f"{root}/_published")
    fs = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(folder):
        return None
    names = sorted(st.getPath().getName() for st in fs.listStatus(folder)
                   if ".tmp-" not in st.getPath().getName())
    if not names:
        return None
    return read_text_file(spark, f"{root}/_published/{names[-1]}")


def read_text_file(spark: SparkSession, path: str) -> str | None:
    if not path_exists(spark, path):
        return None
    return "\n".join(r.value for r in spark.read.text(path).collect())


def local_path(path: str) -> str:
    """Strip a file: scheme so that Python file APIs can use a local path."""
    return path[len("file:"):] if path.startswith("file:") else path


__all__ = ["build_session", "checkpoint_dir", "work_dir", "run_dir", "open_folders", "path_exists",
           "write_text_file", "read_text_file", "publish", "published_builds", "current_build", "local_path",
           "SESSION_DEFAULTS"]
