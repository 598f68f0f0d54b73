"""Intermediate results that survive the loss of an executor."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerlens.session import checkpoint_root


def settle(frame: DataFrame) -> DataFrame:
    """Compute ``frame`` once and cut its lineage with a checkpoint in the shared folder.

    The folder is the one that ``spark.checkpoint.dir`` names; the setting belongs to the
    cluster, and without it this raises an error.
    """
    context = frame.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(checkpoint_root(frame.sparkSession))
    return frame.checkpoint()


def read_table(spark, path: str, name: str) -> DataFrame:
    """The Parquet table ``name`` stored under ``path``."""
    return spark.read.parquet(f"{path}/{name}.parquet")
