"""Shared folders for job outputs and stream checkpoints.

Jobs that write tables or checkpoints place them under the shared folder the
cluster names in ``spark.checkpoint.dir``. The setting is read from the
session; nothing here falls back to a machine-local folder.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def materialize(df: DataFrame) -> DataFrame:
    """Writes an aggregated table once to the checkpoint folder and reads it from there.

    A plan that reads the same aggregate in several branches would otherwise
    rescan and re-aggregate its source for each branch, since column pruning
    makes the branches differ and their shuffles cannot be shared.
    """
    return df.checkpoint(eager=True)


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``; each run gets its own."""
    return f"{shared_root(spark)}/playlens/{job}/{uuid.uuid4().hex}"


def place_of(spark: SparkSession, job: str, folder: str) -> str:
    """The lasting folder of ``job`` for the tables in ``folder``: every run finds the same."""
    # Not the checkpoint folder of this session, which Spark names anew each time.
    root = (spark.conf.get("spark.checkpoint.dir", None) or shared_root(spark)).rstrip("/")
    return f"{root}/playlens-{job}/{hashlib.sha256(folder.rstrip('/').encode()).hexdigest()[:32]}"
