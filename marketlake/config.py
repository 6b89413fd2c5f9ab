"""Defaults shared by the jobs, and where jobs may write."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import SparkSession

# Run date used by the named queries when the caller gives none.
DEFAULT_AS_OF = dt.date(2026, 1, 1)

# Value of DATA_SOURCE in end-of-day rows unless the caller passes another.
DEFAULT_DATA_SOURCE = "BLOOMBERG"

# Base of the disclosure notice URLs; the decimal disclosure index follows it.
DEFAULT_NOTICE_BASE = "https://notices.example/tr/Bildirim/"

# Address of the search page for an ISIN.
DEFAULT_SEARCH_URL = 'https://search.example/search?q="{}"+kupon'

# A notice page with fewer tables than this has the single-coupon layout.
SCHEDULE_TABLE_COUNT = 10

# Position (1-based, document order) of the cash-flow table on schedule pages.
CASHFLOW_TABLE_POSITION = 6

OUTPUT_DIR_CONF = "spark.marketlake.output.dir"


def output_root(spark: SparkSession) -> str:
    """Folder under which the named queries write their tables.

    Taken from ``spark.marketlake.output.dir``, else from the shared
    ``spark.checkpoint.dir`` of the cluster. Only a local session may fall
    back to a fresh temporary folder.
    """
    conf = spark.conf
    root = conf.get(OUTPUT_DIR_CONF, None)
    if root:
        return root.rstrip("/")
    ckpt = conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if ckpt:
        return ckpt.rstrip("/") + "/marketlake-output"
    if spark.sparkContext.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="marketlake-")
        conf.set(OUTPUT_DIR_CONF, root)
        return root
    raise RuntimeError(
        f"set {OUTPUT_DIR_CONF} or spark.checkpoint.dir to a folder every executor can reach"
    )


def ensure_checkpoint_dir(spark: SparkSession) -> bool:
    """Make the configured ``spark.checkpoint.dir`` the checkpoint folder.

    Returns False when the session names none, in which case callers persist
    instead of checkpointing.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir():
        return True
    ckpt = spark.conf.get("spark.checkpoint.dir", None)
    if ckpt:
        sc.setCheckpointDir(ckpt)
        return True
    return False


def build_session(app_name: str = "marketlake", master: str | None = None) -> SparkSession:
    """A session configured for these jobs: adaptive execution, skew joins, UTC."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .getOrCreate()
    )
