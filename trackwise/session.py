"""Session settings and the shared work folder.

Jobs that write intermediate tables, stream checkpoints or snapshot versions
put them under the folder the cluster names in ``spark.checkpoint.dir``. That
folder must be on shared storage (HDFS, object store), so that a lost
executor's work can be recomputed or resumed elsewhere.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import SparkSession

#: Settings every job expects: UTC session zone (all stored times are
#: zoneless wall times), adaptive execution with skew-join splitting, and
#: Arrow for the few pandas steps.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def build_session(app: str = "trackwise", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with :data:`DEFAULT_CONF` plus ``conf``."""
    b = SparkSession.builder.appName(app)
    if master:
        b = b.master(master)
    for k, v in {**DEFAULT_CONF, **(conf or {})}.items():
        b = b.config(k, v)
    return b.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder of this session, or None if unset."""
    d = spark.sparkContext.getCheckpointDir()
    if d:
        return d
    d = spark.conf.get("spark.checkpoint.dir", None)
    return d or None


def shared_dir(spark: SparkSession, *parts: str) -> str:
    """A path under the session's shared checkpoint folder.

    Raises if the session names none: a job must not fall back to a
    machine-local folder that other executors cannot see.
    """
    base = checkpoint_dir(spark)
    if not base:
        raise RuntimeError("set spark.checkpoint.dir (or SparkContext.setCheckpointDir) to a "
                           "shared folder before running jobs that write intermediate data")
    return posixpath.join(base.rstrip("/"), *parts)
