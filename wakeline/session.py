"""Where jobs put the files they write: the shared folder the cluster names in spark.checkpoint.dir."""

from __future__ import annotations

import atexit
import tempfile
import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

_copies: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_left: set[str] = set()  # paths of all copies not yet removed, also of those whose DataFrame is gone


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder.

    On a cluster this must be a shared folder (``spark.checkpoint.dir``); executors can be lost, so
    nothing is written to a machine-local folder there. Only a local-mode session without a setting
    gets a fresh local folder of its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return sc.getCheckpointDir() or current
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running wakeline jobs on a cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="wakeline-"))
    return sc.getCheckpointDir()


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the checkpoint root for one job's tables and stream state."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Writes ``df`` once as Parquet under the shared checkpoint folder and returns it read back.

    This cuts the lineage like ``checkpoint()`` but in a single columnar write job (a reliable RDD
    checkpoint computes its input a second time to write it), and the copy survives lost executors.
    ``discard`` removes the copy; a copy whose write fails is removed at once.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, name)
    try:
        df.write.option("compression", "zstd").parquet(path)
    except BaseException:
        _delete(spark, path)
        raise
    copy = spark.read.schema(df.schema).parquet(path)
    _copies[copy] = path
    _left.add(path)
    return copy


def discard(*copies: DataFrame) -> None:
    """Removes the files of ``materialize`` results that no unfinished query needs any more."""
    for copy in copies:
        if path := _copies.pop(copy, None):
            _delete(copy.sparkSession, path)


def _discard_all() -> None:
    """Removes the copies that are still there when the process ends, if the session still runs."""
    if spark := SparkSession.getActiveSession():
        for path in list(_left):
            _delete(spark, path)


atexit.register(_discard_all)


def _delete(spark: SparkSession, path: str) -> None:
    _left.discard(path)
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
