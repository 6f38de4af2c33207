"""Spark session settings for billing jobs and the shared work folder."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Settings every billing job relies on: wall-clock timestamps in UTC,
# adaptive execution (partition coalescing and skew-join splitting), and the
# legacy Java charsets that the Windows-1251 export files need.
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.legacy.javaCharsets": "true",
}

# Settings fixed when the session starts.  Call-site capture for DataFrame
# error messages costs several JVM round trips per column expression while
# plans are built.
STATIC_CONF = {
    "spark.ui.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(master: str | None = None, shuffle_partitions: int | None = None,
                  app_name: str = "billprep", extra: dict | None = None) -> SparkSession:
    """Create or fetch a session with the billing settings applied."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    conf = dict(JOB_CONF)
    conf.update(STATIC_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        b = b.config(k, v)
    spark = b.getOrCreate()
    apply_job_conf(spark)
    return spark


def apply_job_conf(spark: SparkSession) -> None:
    """Apply the runtime SQL settings of ``JOB_CONF`` to an existing session."""
    for k, v in JOB_CONF.items():
        spark.conf.set(k, v)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs write their state, checkpoints and export files below it, never to
    a machine-local folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for job state")
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder below the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/billprep/{label}-{uuid.uuid4().hex[:12]}"


def side_by_side(spark: SparkSession, *actions: Callable[[], None]) -> None:
    """Run independent Spark jobs at the same time; the first failure is raised."""
    with ThreadPoolExecutor(len(actions)) as pool:
        for done in [pool.submit(inheritable_thread_target(spark)(a)) for a in actions]:
            done.result()
