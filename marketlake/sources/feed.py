"""The landed disclosure feed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

BASIC_SCHEMA = T.StructType(
    [
        T.StructField("disclosureIndex", T.LongType()),
        T.StructField("publishDate", T.StringType()),
        T.StructField("companyName", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("summary", T.StringType()),
        T.StructField("stockCodes", T.StringType()),
    ]
)

# Landed JSON arrays of feed records, each with its ``basic`` part.
FEED_JSON_SCHEMA = T.StructType([T.StructField("basic", BASIC_SCHEMA)])


def read_feed_json(spark: SparkSession, path: str, landed_at: dt.datetime) -> DataFrame:
    """Landed feed responses (JSON arrays of records) as ``basic`` + ``landed_at`` rows.

    Only the ``basic`` part of each record is read; an unreadable file fails
    the job.
    """
    df = spark.read.schema(FEED_JSON_SCHEMA).option("multiLine", True).option("mode", "FAILFAST").json(path)
    return df.select("basic", F.lit(landed_at).cast("timestamp").alias("landed_at"))


def flatten_feed(feed: DataFrame) -> DataFrame:
    """Every landed copy of every disclosure as a flat row, text as landed."""
    return feed.select(
        F.col("basic.disclosureIndex").alias("disclosure_index"),
        F.col("basic.publishDate").alias("publish_date"),
        F.col("basic.companyName").alias("company_name"),
        F.col("basic.title").alias("title"),
        F.col("basic.summary").alias("summary"),
        F.col("basic.stockCodes").alias("stock_codes"),
        "landed_at",
    )


def read_disclosure_feed(feed: DataFrame) -> DataFrame:
    """One row per disclosure, from its most recently landed copy.

    A disclosure lands up to several times; the copy with the greatest
    ``landed_at`` wins (equal latest copies are interchangeable). Text is
    kept exactly as landed.
    """
    latest = Window.partitionBy("disclosure_index").orderBy(F.col("landed_at").desc())
    return (
        flatten_feed(feed)
        .withColumn("_rank", F.row_number().over(latest))
        .filter(F.col("_rank") == 1)
        .drop("_rank")
    )
