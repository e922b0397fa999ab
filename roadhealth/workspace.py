"""Where jobs write intermediate and silver output when the caller names no folder.

A cluster names a shared, reliable folder in ``spark.checkpoint.dir``; jobs create their own fresh
sub-folder there and never write to machine-local temporary folders.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def _is_local(spark: SparkSession) -> bool:
    try:
        return spark.sparkContext.master.startswith("local")
    except Exception:
        return False


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    A session running in local mode that names none gets a fresh folder under /tmp; on a cluster the
    folder must be configured, since a machine-local folder is not shared by the executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if not root and _is_local(spark):
        root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        spark.conf.set("spark.checkpoint.dir", root)
        spark.sparkContext.setCheckpointDir(root)
    if not root:
        raise RuntimeError(
            "no shared folder configured: set spark.checkpoint.dir (or call "
            "SparkContext.setCheckpointDir) to a folder every executor can reach"
        )
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, name: str) -> str:
    """A fresh, unused folder under the shared checkpoint folder for one run of a job."""
    return f"{checkpoint_root(spark)}/roadhealth/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet into a fresh folder under the shared checkpoint folder and read it back.

    This cuts the lineage of ``df``: later jobs read the written rows instead of recomputing them, and
    may overwrite tables that ``df`` was computed from. Unlike ``DataFrame.checkpoint``, the plan runs
    once and the rows are stored in a columnar format.
    """
    path = new_run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
