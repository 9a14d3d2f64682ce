"""Session settings every job relies on."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

UTC = "UTC"


def use_utc(spark: SparkSession) -> None:
    """Fix the session time zone to UTC.

    Hour buckets, calendar parts, fact keys and wall-clock casts all depend on
    the session zone; the warehouse defines them in UTC.
    """
    if spark.conf.get("spark.sql.session.timeZone") != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for written tables, stream checkpoints and stores.

    Uses the folder the cluster names in ``spark.checkpoint.dir`` (or the one
    set with ``SparkContext.setCheckpointDir``). Only a local-mode session
    without one gets a fresh temporary folder; a cluster session must name one.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; a cluster needs a shared folder for "
            "written tables and checkpoints"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="hearthwatch-"))
    return sc.getCheckpointDir().rstrip("/")


def lasting_dir(spark: SparkSession) -> str:
    """The shared folder for what later applications read again: stored tables and stream progress.

    This is ``spark.checkpoint.dir`` itself; Spark keeps each application's own
    checkpoints in a new folder below it, which :func:`shared_dir` returns.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    return configured.rstrip("/") if configured else shared_dir(spark)
