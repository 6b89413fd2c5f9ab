"""Cutting the lineage of a stage that several outputs reuse."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame

from marketlake.config import ensure_checkpoint_dir


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` into the session's checkpoint folder.

    A reliable checkpoint survives the loss of executors. Without a
    configured ``spark.checkpoint.dir`` the frame is persisted (memory and
    disk) instead, which lost executors recompute from lineage.
    """
    if ensure_checkpoint_dir(df.sparkSession):
        return df.checkpoint(eager=True)
    return df.persist(StorageLevel.MEMORY_AND_DISK)
