"""Loading the landed input tables by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

INPUT_TABLES = (
    "disclosure_feed",
    "page_snapshots",
    "price_requests",
    "price_bars",
    "holidays",
    "ipo_store",
)


def load_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``{tables_dir}/{name}.parquet``; filters and projections reach the scan."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
