"""Spark session defaults and the shared working folder of the jobs."""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

# Settings every job relies on: UTC time stamps, adaptive execution (runtime
# join choice, skew splitting, partition coalescing) and last-key-wins JSON.
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def build_session(master: str | None = None, app_name: str = "vitrina",
                  shuffle_partitions: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the job defaults.

    On a cluster leave ``master`` unset so spark-submit decides.  The Spark UI
    is off: jobs are batch runs, not interactive sessions.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(JOB_CONF)
    conf["spark.ui.enabled"] = "false"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def apply_job_conf(spark: SparkSession) -> None:
    """Set the SQL options the jobs need on an existing session."""
    for key, value in JOB_CONF.items():
        spark.conf.set(key, value)


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints, models and written tables.

    It is the session's ``spark.checkpoint.dir``.  Jobs never fall back to a
    machine-local temporary folder: on a cluster that folder would not be
    visible to other executors, and a lost executor would lose it.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path and spark.sparkContext.master.startswith("local"):
        # Local mode runs on one machine, so its own disk is the shared folder.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="vitrina-shared-"))
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(HDFS, S3, a cluster file system) before running this job")
    return path.rstrip("/")


def job_dir(spark: SparkSession, job: str, *keys: str) -> str:
    """A folder under the shared folder for one job and one input.

    ``keys`` (such as the input folder) are hashed, so two inputs never share
    state while reruns on the same input find their earlier state.
    """
    digest = hashlib.sha1("\x00".join(keys).encode("utf-8")).hexdigest()[:12]
    return os.path.join(shared_dir(spark), "vitrina", job, digest)
