"""Session settings the jobs rely on: the shared checkpoint folder."""

from __future__ import annotations

import os
import tempfile
import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

_CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

#: Folders that `materialize` wrote in this process, by the frame that reads them.
_written: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (`spark.checkpoint.dir`).

    When the setting is absent on a local session (tests, a laptop), a fresh
    folder is created and set; on a cluster the setting is required, since a
    machine-local folder is not visible to every executor.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
    path = tempfile.mkdtemp(prefix="flatstar-checkpoints-")
    spark.conf.set("spark.checkpoint.dir", path)
    sc.setCheckpointDir(path)
    return path


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the checkpoint root for one run's outputs."""
    root = checkpoint_root(spark)
    return os.path.join(root.rstrip("/"), "flatstar", f"{purpose}-{uuid.uuid4().hex}")


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` as Parquet under the shared checkpoint folder and read it back.

    Used where a job reads one expensive intermediate many times. The read-back
    frame has no lineage to recompute: a lost executor re-reads the files. One
    write job computes the plan once (an RDD checkpoint would compute it twice
    unless cached), and the files keep types and column statistics. Spark
    deletes the write's shuffle files when it ends, since nothing reads them again.
    The files themselves go when the application ends, or earlier by `discard`.
    """
    spark = df.sparkSession
    path = scratch_dir(spark, "materialized")
    before = spark.conf.get(_CLEAN_UP)
    spark.conf.set(_CLEAN_UP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_CLEAN_UP, before)
    result = spark.read.parquet(path)
    _written[result] = path
    files, target = _file_system(spark, path)
    files.deleteOnExit(target)
    return result


def _file_system(spark: SparkSession, path: str):
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()), target


def discard(*frames: DataFrame) -> None:
    """Delete the files behind frames that `materialize` returned, once nothing will read them again."""
    for df in frames:
        files, target = _file_system(df.sparkSession, _written.pop(df))
        files.delete(target, True)
