"""Session settings and the shared output folder.

Jobs that land tables, models or streaming progress write below the folder the
cluster names in ``spark.checkpoint.dir``, so that every executor and a
restarted driver see the same files.
"""

from __future__ import annotations

import hashlib
import re
import time
import uuid

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app: str = "flowlens", conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs rely on.

    Times are handled in UTC; adaptive execution coalesces small shuffle
    partitions and splits skewed join partitions at run time.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_DEFAULTS, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, as set in ``spark.checkpoint.dir``."""
    value = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not value:
        value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if not value:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs that write need a shared folder")
    return value.rstrip("/")


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage with a reliable checkpoint in the shared folder.

    For small intermediate tables (one row per window) that several actions
    read: later actions read the checkpoint instead of recomputing the
    packet aggregation, and a lost executor cannot force a recompute.
    """
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir(df.sparkSession))
    return df.checkpoint(eager=True)


def job_dir(spark: SparkSession, job: str, *inputs: str) -> str:
    """A stable folder for one job over given inputs, below the shared folder.

    Streaming jobs keep their progress here, so a restarted query resumes
    where it stopped instead of starting over.
    """
    tag = hashlib.sha1("\0".join(inputs).encode()).hexdigest()[:12] if inputs else "default"
    return f"{shared_dir(spark)}/flowlens/{job}/{tag}"


def run_dir(spark: SparkSession, job: str, *inputs: str) -> str:
    """A new folder for one run of a batch job, below the job's folder.

    Every run writes its tables to a folder of its own, named by start time,
    so no run replaces or deletes what an earlier run wrote.
    """
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{job_dir(spark, job, *inputs)}/run-{stamp}-{uuid.uuid4().hex[:8]}"


def finished_writes(spark: SparkSession, pattern: str) -> list[str]:
    """Folders matching ``pattern`` whose write finished, by name; those of stopped writes are left out."""
    done = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{pattern}/_SUCCESS")
    found = done.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(done)
    return sorted(str(f.getPath().getParent().toString()) for f in found or [])


def filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system that holds a path as Spark names it, and the path within."""
    uri = re.sub(r"^s3[an]:", "s3:", re.sub(r"^file:/(?!/)", "file:///", uri))
    return fs.FileSystem.from_uri(uri)
