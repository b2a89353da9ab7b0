"""Where jobs keep intermediate tables, checkpoints and published output.

Jobs that write (snapshots, stream checkpoints, published tables) place
their folders under the shared checkpoint folder the cluster names in
``spark.checkpoint.dir``. On a local session without that setting (tests,
a laptop) a fresh temporary folder is created and registered instead; on a
cluster the setting is required, since a machine-local folder would not be
visible to other executors.

Results of one run get a new folder (:func:`work_path`). What a job carries from run to
run, such as store versions and stream progress, has a lasting one (:func:`state_path`).
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set up on local sessions if missing."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        sc.setCheckpointDir(conf)
        return sc.getCheckpointDir() or conf
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    path = tempfile.mkdtemp(prefix="rentlens-")
    sc.setCheckpointDir(path)
    return sc.getCheckpointDir() or path


def work_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared folder for one run of a job."""
    base = shared_dir(spark)
    return os.path.join(base, "rentlens", f"{name}-{uuid.uuid4().hex[:12]}")


def state_path(spark: SparkSession, name: str, root: str, start: str | None = None) -> str:
    """The folder in which job ``name`` over the tables in ``root`` keeps its state between runs.

    It lies directly under ``spark.checkpoint.dir``, so later sessions find it; without that
    setting it lasts as long as the session. ``start`` is the path of a table that the state
    begins with: once that table is replaced, the job starts over in another folder. Only one
    run of a job may use its folder at a time.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or shared_dir(spark)
    key = root.rstrip("/")
    if start is not None:
        hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(start)
        fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        key += f" {fs.getFileStatus(hadoop_path).getModificationTime()}"
    return os.path.join(base, "rentlens", "state", f"{name}-{hashlib.sha256(key.encode()).hexdigest()[:16]}")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked of the file system that holds it (local, HDFS, S3, ...)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))
