"""Where jobs keep checkpoints, stream state and intermediate tables.

Everything goes under the cluster's shared checkpoint folder (``spark.checkpoint.dir``), so
that lost executors or a restarted driver find the same files. Only a local-mode session
without that setting gets a fresh private folder, which is then registered on the session.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set up for local mode when missing."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None) \
        or spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="sparktab-"))
    else:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return sc.getCheckpointDir().rstrip("/")


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder for one run of a job under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and continue from the written copy.

    Used for compact intermediate tables that several branches of a plan read, so the large
    input behind them is scanned once; the copy survives lost executors.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
