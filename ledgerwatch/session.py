"""Session helpers: a local session for scripts and tests, and the shared
checkpoint folder used to cut lineage.

Jobs never create a session themselves; callers pass one in. The checkpoint
folder is read from the session (``spark.checkpoint.dir`` or the context's
checkpoint directory). Only a local-mode session without one gets a fresh
folder of its own, because a machine-local folder is not shared storage on a
cluster.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

LOCAL_CONF = {
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(cores: int | str = "*", app_name: str = "ledgerwatch", **conf: str) -> SparkSession:
    """Start (or reuse) a local-mode session with settings sized for one machine."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app_name)
    for key, value in {**LOCAL_CONF, **conf}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's shared checkpoint folder, setting one up in local mode.

    On a cluster the folder must be configured (``spark.checkpoint.dir``), since
    a temporary folder on the driver is not visible to executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage before running jobs on a cluster"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerwatch-checkpoints-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the checkpoint folder for job outputs."""
    base = checkpoint_dir(spark)
    return os.path.join(base, f"{name}-{uuid.uuid4().hex}")


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the checkpoint folder and return a DataFrame reading it back.

    This cuts the lineage, so later actions and lost executors never recompute
    the plan that produced it.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Like :func:`materialize`, as compressed Parquet: for tables with a row for most rows of the input."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
