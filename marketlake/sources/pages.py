"""Crawled page snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def page_fetches(pages: DataFrame) -> DataFrame:
    """One row per URL and fetch time, and whether the page of that fetch can be used.

    A page is usable when its fetch has status 200 and a body. When several
    fetches share their time, it is usable only if all of them are 200 with
    the same body.
    """
    grouped = pages.groupBy("url", "fetched_at").agg(
        F.count(F.lit(1)).alias("_n"),
        F.min("kind").alias("kind"),
        F.min("status").alias("_status_lo"),
        F.max("status").alias("_status_hi"),
        F.count("status").alias("_n_status"),
        F.min("html").alias("_html_lo"),
        F.max("html").alias("_html_hi"),
        F.count("html").alias("_n_html"),
    )
    same_status = (F.col("_status_lo") == F.col("_status_hi")) & (F.col("_n_status") == F.col("_n"))
    usable = (
        same_status
        & (F.col("_status_lo") == 200)
        & (F.col("_n_html") == F.col("_n"))
        & (F.col("_html_lo") == F.col("_html_hi"))
    )
    return grouped.select(
        "url",
        "kind",
        "fetched_at",
        F.when(same_status, F.col("_status_lo")).alias("status"),
        F.when(usable, F.col("_html_lo")).alias("html"),
        F.coalesce(usable, F.lit(False)).alias("usable"),
    )


def latest_page_snapshots(pages: DataFrame, kind: str | None = None) -> DataFrame:
    """The latest fetch of every URL and whether that page can be used.

    An older good fetch never stands in for a failed latest one.
    """
    if kind is not None:
        pages = pages.filter(F.col("kind") == kind)
    latest = Window.partitionBy("url").orderBy(F.col("fetched_at").desc())
    top = pages.withColumn("_rank", F.rank().over(latest)).filter(F.col("_rank") == 1)
    return page_fetches(top)
