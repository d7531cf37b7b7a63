"""Session set-up and the shared work folder.

Jobs that write tables (archives, result sinks, stream checkpoints, models)
put them under the cluster's shared checkpoint folder, read from the session
(``spark.checkpoint.dir``). A machine-local folder is only used when the
session runs in local mode and no folder is configured.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "moodline",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs rely on.

    UTC session time, AQE with skew-join splitting and partition coalescing,
    Arrow transfer for the few pandas steps, and no web UI.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for tables and checkpoints.

    Taken from the session's checkpoint folder. If none is set and the
    session runs in local mode, a fresh folder under the system temp area is
    made and registered as the checkpoint folder; on a cluster an unset
    folder is an error, because executors could not share a local path.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get(CHECKPOINT_CONF, None)
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_CONF} to a folder every executor can reach")
    folder = tempfile.mkdtemp(prefix="moodline-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the shared folder for one run of a job."""
    base = shared_dir(spark)
    path = f"{base}/{label}-{uuid.uuid4().hex[:12]}"
    if path.startswith("file:"):
        os.makedirs(path[len("file:"):], exist_ok=True)
    elif path.startswith("/"):
        os.makedirs(path, exist_ok=True)
    return path


def _file(spark: SparkSession, path: str):
    """``path`` and its file system (local, HDFS, object store)."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found, found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists."""
    found, fs = _file(spark, path)
    return bool(fs.exists(found))


def make_folder(spark: SparkSession, path: str) -> None:
    """Make the folder ``path`` unless it exists."""
    found, fs = _file(spark, path)
    fs.mkdirs(found)


def names_in(spark: SparkSession, folder: str) -> list[str]:
    """Names of what is in ``folder``; none if it does not exist."""
    found, fs = _file(spark, folder)
    return [f.getPath().getName() for f in fs.listStatus(found)] if fs.exists(found) else []


def read_small_file(spark: SparkSession, path: str) -> str | None:
    """The text of a small file, None if it does not exist."""
    found, fs = _file(spark, path)
    if not fs.exists(found):
        return None
    stream = fs.open(found)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def write_small_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file whole or not at all; an existing one stays as it is."""
    found, fs = _file(spark, path)
    part, _ = _file(spark, f"{path}.{uuid.uuid4().hex}.part")
    stream = fs.create(part, False)
    stream.write(bytearray(text.encode()))
    stream.close()
    if not fs.exists(found):
        fs.rename(part, found)
