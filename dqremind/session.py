"""Session helpers: building a local session and finding the shared work folder."""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app_name: str = "dq-reminders") -> SparkSession:
    """A local session for tests and single-machine runs.

    On a cluster, build the session the cluster's way instead; the library
    itself sets no session options.
    """
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that write intermediate or output tables without an explicit
    location put them below this folder, which every executor can reach.
    A session of one local process that names none gets a temporary folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local["):
        root = tempfile.mkdtemp(prefix="dq-reminders-")
        spark.sparkContext.setCheckpointDir(root)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder shared by all executors"
        )
    return root.rstrip("/")


def work_folder(spark: SparkSession, job: str, key: str) -> str:
    """The folder of ``job`` run over input ``key``, for calls that name no output folder.

    Within a session, the same job over the same input reuses its folder. A job whose state
    should outlive the session, such as a scheduled run, needs an output folder of its own.
    """
    token = hashlib.sha1(key.encode("utf-8")).hexdigest()[:12]
    return os.path.join(checkpoint_root(spark), "dq-reminders", spark.sparkContext.applicationId, job, token)
