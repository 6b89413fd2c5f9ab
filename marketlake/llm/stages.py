"""Intermediate tables of the text jobs."""

from __future__ import annotations

import ctypes
import re
import sys
import uuid
from collections.abc import Callable, Iterator
from functools import wraps

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.config import output_root

# Rows of a small table that may be sent to every executor.
BROADCAST_ROWS = 10_000


# Bytes of rows that a Python worker is handed at a time.
BATCH_BYTES = 4 << 20

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def bound_batches(df: DataFrame) -> DataFrame:
    """``df``, after lowering the session's limit for a batch of rows to ``BATCH_BYTES``.

    Texts are long rows; Spark's own limits allow batches that take several
    times the memory of all else in a worker.
    """
    conf = df.sparkSession.conf
    held = re.fullmatch(r"(\d+)b?", conf.get(_BATCH_SETTING))
    if not held or not 0 < int(held[1]) <= BATCH_BYTES:
        conf.set(_BATCH_SETTING, str(BATCH_BYTES))
    return df


def release_memory() -> None:
    """Give freed memory back to the system."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()
    # The C library keeps what was freed below anything still in use, unless it is told to trim; only glibc can be.
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None) if sys.platform == "linux" else None
    if trim:
        trim(0)


def frugal(work: Callable[[Iterator], Iterator]):
    """``work`` over a task's batches, giving memory back to the system when it ends.

    Spark reuses its Python workers, more of them than run at a time, and their
    allocators keep what earlier tasks have freed.
    """

    @wraps(work)
    def run(batches):
        yield from work(batches)
        release_memory()

    return run


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once as a table in the shared output folder and read back.

    This cuts the lineage, and what was written survives lost executors.
    """
    folder = f"{output_root(df.sparkSession)}/stages/{uuid.uuid4().hex}"
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def lookup(df: DataFrame) -> DataFrame:
    """A stored table of few, short rows, such as one per source, to join a large table with.

    It is broadcast if it has ``BROADCAST_ROWS`` rows at most; a larger one is
    left to the planner.
    """
    return F.broadcast(df) if df.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS else df


def unused_name(df: DataFrame, name: str) -> str:
    """A column name that ``df`` does not have, for a column that an operator adds and drops again."""
    taken = {column.lower() for column in df.columns}
    while (name := f"_{name}").lower() in taken:
        pass
    return name


def set_aside(df: DataFrame, names: tuple[str, ...]) -> tuple[DataFrame, dict[str, str]]:
    """``df`` with those of the named columns that it has under other names, and what to rename back afterwards."""
    back = {}
    for column in df.columns:
        if column.lower() in names:
            free = unused_name(df, column)
            while free.lower() in names:
                free = f"_{free}"
            df, back[free] = df.withColumnRenamed(column, free), column
    return df, back
