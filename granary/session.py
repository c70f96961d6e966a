"""Session settings and the shared working folder.

Jobs that persist intermediate tables, models or stream checkpoints write
under the folder that the cluster names in ``spark.checkpoint.dir``.  That
folder must be on shared storage (HDFS, object store) so that any executor
and a restarted driver can read it.  Only on a local master, where no such
setting exists yet, do we create a private folder ourselves.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

#: Settings every job expects: adaptive execution re-plans joins and
#: partition counts at run time and splits skewed shuffle partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(app_name: str = "granary", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder.config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared folder for lineage cuts and job outputs.

    Reads ``spark.checkpoint.dir`` (or the directory already set on the
    SparkContext).  On a local master with nothing set, a private folder is
    created and registered; on a cluster a missing setting is an error,
    because a machine-local folder is invisible to other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(for example an HDFS or object-store path) before running jobs")
    folder = tempfile.mkdtemp(prefix="granary-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def job_dir(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """A fresh folder for one run of one job under the checkpoint root."""
    run_id = run_id or uuid.uuid4().hex[:12]
    return os.path.join(checkpoint_root(spark), "granary", job, run_id)


def shared_dir(spark: SparkSession, name: str) -> str:
    """A stable folder shared by all runs and sessions (append-only logs, saved models).

    Spark gives each session a folder of its own under the configured one, so
    what must last goes beside those.
    """
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    return os.path.join(configured or checkpoint_root(spark), "granary", name)
