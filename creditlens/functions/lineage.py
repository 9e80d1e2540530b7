"""Intermediate results that survive the loss of executors."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Folder of ``spark.checkpoint.dir``, which driver and executors share.

    A local session may leave the setting out and then gets a new temporary folder; a cluster may not, as its executors
    could not read each other's files.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if not folder:
            if not context.master.startswith("local"):
                raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
            folder = tempfile.mkdtemp(prefix="creditlens-checkpoints-")
        context.setCheckpointDir(folder)
    return context.getCheckpointDir()


def shared_folder(spark: SparkSession) -> str:
    """Where tables are stored for later runs: ``spark.checkpoint.dir`` itself, not this session's folder below it."""
    return (spark.conf.get("spark.checkpoint.dir", None) or ensure_checkpoint_dir(spark)).rstrip("/")


def materialised(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once and keep them in the shared checkpoint folder.

    Use it for results that several later steps read: a lost executor then costs one read, not the whole computation.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()
