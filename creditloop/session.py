"""Session helpers: shared working folders and settings the jobs rely on."""

from __future__ import annotations

import os
import threading
import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Stage folders written by ``materialize`` in this process, oldest first.
_staged: list[str] = []
_staged_lock = threading.Lock()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Jobs that keep state between runs (registries, logs, stream checkpoints)
    write below this folder, so every executor can reach it.  On a cluster it
    must be set on the session; only a local session falls back to a fresh
    folder of its own.  The path keeps its scheme, which may name another file
    system than the cluster's default.
    """
    path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
        if path:
            spark.sparkContext.setCheckpointDir(path)
    if not path and spark.sparkContext.master.startswith("local"):
        # A local session runs on one machine, so a local folder is shared by all its tasks.
        import tempfile

        path = tempfile.mkdtemp(prefix="creditloop-")
        spark.sparkContext.setCheckpointDir(path)
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder every executor can reach"
        )
    return path


def new_work_dir(spark: SparkSession, kind: str) -> str:
    """A fresh, uniquely named folder below the shared folder for one run."""
    base = shared_dir(spark)
    # getCheckpointDir returns a per-application subfolder; keep runs beside it.
    path = os.path.join(base, f"{kind}-{uuid.uuid4().hex[:12]}")
    return path


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def materialize(df):
    """Write ``df`` as Parquet below the shared checkpoint folder and read it back.

    Used for aggregates that several branches of a job read: they are computed
    once in a single job, later stages see their real size (so small ones are
    broadcast by adaptive execution), and a lost executor re-reads the files
    instead of recomputing the scan.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, "stage")
    with _staged_lock:
        _staged.append(path)
    df.write.parquet(path)
    return spark.read.parquet(path)


def _delete_staged(spark: SparkSession, paths: list[str]) -> None:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    for path in paths:
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        hpath.getFileSystem(conf).delete(hpath, True)


def drop_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder from ``new_work_dir`` that its own run no longer reads."""
    _delete_staged(spark, [path])


def drop_staged(spark: SparkSession) -> int:
    """Delete every stage folder ``materialize`` wrote in this process.

    Results that read a stage folder stay lazy until an action runs, so call
    this only after they have been collected or written.  Returns how many
    folders were removed.
    """
    with _staged_lock:
        paths = list(_staged)
        _staged.clear()
    _delete_staged(spark, paths)
    return len(paths)


@contextmanager
def staged(spark: SparkSession):
    """Remove the stage folders written inside the block when it ends.

    ``with staged(spark): drift_report(...).write.parquet(out)`` leaves only
    ``out`` behind.  Folders staged before the block began stay; those staged
    while it ran, by any thread of the job, go.
    """
    with _staged_lock:
        before = set(_staged)
    try:
        yield
    finally:
        with _staged_lock:
            mine = [p for p in _staged if p not in before]
            _staged[:] = [p for p in _staged if p in before]
        _delete_staged(spark, mine)


class Scratch:
    """Parquet tables that one run of a job keeps below the shared folder.

    Every run has a folder of its own, so concurrent jobs never touch each
    other's tables.  ``keep`` writes a table and reads it back, which cuts the
    lineage: after the loss of an executor, Spark reads the files again.
    ``drop`` removes a table that later steps no longer read; ``staged`` removes the rest
    with the other folders written in its block.
    """

    def __init__(self, spark: SparkSession, kind: str = "job"):
        self.spark = spark
        self.path = new_work_dir(spark, kind)
        self._kept: dict[str, str] = {}

    def keep(self, df, name: str):
        path = f"{self.path}/{name}-{uuid.uuid4().hex[:8]}"
        with _staged_lock:
            _staged.append(path)
        df.write.parquet(path)
        self._kept[name] = path
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, *names: str) -> None:
        paths = [self._kept.pop(name) for name in names]
        with _staged_lock:
            _staged[:] = [p for p in _staged if p not in paths]
        _delete_staged(self.spark, paths)
