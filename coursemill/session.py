"""Session settings and shared storage locations.

Jobs read and write only through paths handed to them or through folders
derived from the session's own settings, so that on a cluster everything
lands on shared storage:

* ``coursemill.output.dir`` -- where jobs publish files and tables; defaults
  to a ``coursemill`` folder under ``spark.sql.warehouse.dir``, or to
  ``coursemill-output`` under ``spark.checkpoint.dir`` on a cluster whose
  warehouse was not set;
* ``spark.checkpoint.dir``  -- where lineage is cut and streaming checkpoints
  live; defaults to a ``_coursemill_work`` folder under the warehouse.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "coursemill.output.dir"

# Settings the jobs are tuned for; applied by build_session and safe to set
# on an existing cluster session as well.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(app_name: str = "coursemill", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(RECOMMENDED_CONF)
    settings["spark.ui.enabled"] = "false"
    settings["spark.ui.showConsoleProgress"] = "false"
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _no_trailing_slash(path: str) -> str:
    return path.rstrip("/")


def _on_this_machine_only(spark: SparkSession, path: str) -> bool:
    """Whether a warehouse folder was left at its default, under the driver's working folder, on a cluster."""
    master = spark.sparkContext.master
    default = f"{spark._jvm.System.getProperty('user.dir')}/spark-warehouse"
    return master != "local" and not master.startswith("local[") and path.removeprefix("file:") == default


def warehouse_dir(spark: SparkSession) -> str:
    """The warehouse folder; on a cluster it must have been set, as the default is on the driver's machine."""
    path = _no_trailing_slash(spark.conf.get("spark.sql.warehouse.dir"))
    if _on_this_machine_only(spark, path):
        raise ValueError("set spark.checkpoint.dir or spark.sql.warehouse.dir to a folder that all machines share")
    return path


def _checkpoint_dir(spark: SparkSession) -> str | None:
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    return _no_trailing_slash(configured) if configured else None


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs publish their files and tables."""
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return _no_trailing_slash(configured)
    checkpoints = _checkpoint_dir(spark)
    if checkpoints and _on_this_machine_only(spark, _no_trailing_slash(spark.conf.get("spark.sql.warehouse.dir"))):
        return checkpoints + "/coursemill-output"
    return warehouse_dir(spark) + "/coursemill"


def work_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and staged intermediate tables."""
    checkpoints = _checkpoint_dir(spark)
    return checkpoints + "/coursemill" if checkpoints else warehouse_dir(spark) + "/_coursemill_work"


def input_tag(*paths: str) -> str:
    """Short stable tag naming a set of inputs, used to namespace state folders."""
    digest = hashlib.sha1("\n".join(os.path.normpath(p) for p in paths).encode()).hexdigest()
    return digest[:12]


def parallelism(spark: SparkSession) -> int:
    """Task count for Python-heavy stages: at least the cluster's cores."""
    shuffle = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(spark.sparkContext.defaultParallelism, shuffle)
