"""Where jobs keep state that must outlive a task: checkpoints, tables and published results.

Everything goes under the session's checkpoint directory (`spark.checkpoint.dir`),
which on a cluster names a folder that every executor and the driver share. A
local session without one gets a fresh temporary folder; a cluster session
without one is an error, because a machine-local folder would not survive the
loss of an executor.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up from `spark.checkpoint.dir` if needed."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="stoplens-"))
    else:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the whole cluster")
    return sc.getCheckpointDir().rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared folder, for one run of one job."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex}"


def lasting_dir(spark: SparkSession) -> str:
    """The folder that was configured for checkpoints, where later applications find what this one leaves.

    Spark itself works in a new folder below it in every application.
    """
    return shared_dir(spark).rpartition("/")[0]


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at `path`, in any store that Spark reads."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark._jsc.hadoopConfiguration()).exists(found)


def finished_folders(spark: SparkSession, pattern: str) -> list[str]:
    """Folders matching `pattern` whose write has finished."""
    marks = spark._jvm.org.apache.hadoop.fs.Path(f"{pattern}/_SUCCESS")
    found = marks.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(marks)
    return [status.getPath().getParent().toString() for status in found or []]
