"""Downloaded daily price bars and the holiday calendar."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

BAR_COLUMNS = ("symbol", "bar_date", "open", "high", "low", "close", "adj_close", "volume", "fetched_at")

PRICE_BAR_SCHEMA = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("bar_date", T.DateType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("adj_close", T.DoubleType()),
        T.StructField("volume", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)


def load_price_bars(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Landed bars in Parquet or CSV (with a header), with the declared schema."""
    reader = spark.read.schema(PRICE_BAR_SCHEMA)
    if fmt == "csv":
        reader = reader.option("header", True)
    return reader.format(fmt).load(path)


def read_price_bars(bars: DataFrame) -> DataFrame:
    """Current bars: for each (symbol, bar_date), the rows of the latest download.

    Rows equal in every column count once. ``duplicate`` is true when the
    latest download holds two or more different rows for the pair; all of
    them are kept. The rank filter is planned as a partial group limit before
    the shuffle, so repeated downloads are thinned out map-side.
    """
    pair = Window.partitionBy("symbol", "bar_date")
    latest = pair.orderBy(F.col("fetched_at").desc())
    current = (
        bars.select(*BAR_COLUMNS)
        .withColumn("_rank", F.rank().over(latest))
        .filter(F.col("_rank") == 1)
        .drop("_rank")
        .dropDuplicates()
    )
    return current.withColumn("duplicate", F.count(F.lit(1)).over(pair) > 1)


def read_holiday_calendar(holidays: DataFrame) -> DataFrame:
    """Distinct holiday dates; half-day eves count as holidays."""
    return holidays.select("holiday_date").filter(F.col("holiday_date").isNotNull()).distinct()


def read_holiday_csv(spark: SparkSession, path: str) -> DataFrame:
    """A holiday sheet exported as CSV whose header is ``# holiday_date``."""
    raw = spark.read.option("header", True).csv(path)
    return raw.select(F.to_date(F.col("`# holiday_date`")).alias("holiday_date"))
