"""Where tables and checkpoints are written.

Stored tables are Parquet folders under a shared work folder.  The work
folder is the one the cluster names in ``spark.checkpoint.dir``; it is read
from the session, so every executor sees the same place.  Only a local
session without that setting gets a private folder of its own.
Tables that persist between runs are in :mod:`starloom.sources.catalog`.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and stored tables.

    Uses ``spark.checkpoint.dir`` and makes sure DataFrame checkpoints go
    there too.  A local session without the setting gets a private folder;
    a cluster session without it is an error, because a folder on the
    driver's disk would be invisible to executors.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="starloom-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` usable in this session."""
    work_root(spark)


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, empty folder for the tables of one run of a job."""
    return f"{work_root(spark)}/starloom/{name}-{uuid.uuid4().hex[:12]}"


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new Parquet folder and return the stored rows.

    The stored rows are read with the schema just written, so reading them
    back costs no footer-inference job.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
