"""Spark session settings and the shared working folder."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import SparkSession

# Version of the layout of job folders; a new layout never resumes from
# checkpoints or tables written in an older one.
LAYOUT_VERSION = 3

# Optional session setting that keeps the job folders of one deployment (or
# one test run) apart from others sharing the same checkpoint folder.
NAMESPACE_CONF = "spark.rulegrove.namespace"


def build_session(master: str | None = None, app_name: str = "rulegrove",
                  shuffle_partitions: int | None = None,
                  checkpoint_dir: str | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on.

    Adaptive execution coalesces the small shuffles of tree growth and splits
    skewed partitions; the session time zone is UTC because batch ids are
    computed from epoch seconds.  ``checkpoint_dir`` is used only when the
    session has no ``spark.checkpoint.dir`` yet (local runs); a cluster's
    setting always wins.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    if checkpoint_dir and not checkpoint_root(spark, required=False):
        spark.conf.set("spark.checkpoint.dir", checkpoint_dir)
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def checkpoint_root(spark: SparkSession, required: bool = True) -> str | None:
    """The shared folder for job tables, streaming checkpoints and lineage cuts.

    It is ``spark.checkpoint.dir`` when the cluster names one.  Otherwise a
    local session uses a folder below its warehouse directory; on a cluster,
    where the driver's own disk is of no use to executors, the setting is
    required.  With ``required=False`` nothing is chosen and None is
    returned when no folder is configured.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root and required:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = f"{warehouse.rstrip('/')}/rulegrove-work"
    if root and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def job_dir(spark: SparkSession, job: str, *inputs: str) -> str:
    """A stable folder for one job over the given inputs.

    The same job over the same inputs maps to the same folder, so a rerun
    resumes from its checkpoint and rewrites the same tables instead of
    starting a second copy.  ``spark.rulegrove.namespace``, when set, puts
    the folders of one deployment or test run apart.
    """
    key = "\0".join([str(LAYOUT_VERSION), *(p if ":/" in p else os.path.abspath(p) for p in inputs)])
    digest = hashlib.sha1(key.encode()).hexdigest()[:12]
    namespace = spark.conf.get(NAMESPACE_CONF, None)
    root = checkpoint_root(spark).rstrip("/")
    if namespace:
        root = f"{root}/{namespace}"
    return f"{root}/rulegrove/{job}/{digest}"
