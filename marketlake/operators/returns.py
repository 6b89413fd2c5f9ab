"""Reports over price series: restated prices, risk figures and what offerings have earned."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.text import WHITE_SPACE_CLASS

# Values of a bar that end-of-day rows show, and all that tells two bars of one download apart.
SHOWN_VALUES = ("open", "high", "low", "adj_close")
_ALL_VALUES = (*SHOWN_VALUES, "close", "volume")

# Share of the worst days that the value at risk leaves out: one in so many.
RISK_DAYS = 100

MONTHS = ("Ocak", "Şubat", "Mart", "Nisan", "Mayıs", "Haziran", "Temmuz", "Ağustos", "Eylül", "Ekim", "Kasım", "Aralık")


def restated_bars(bars: DataFrame) -> DataFrame:
    """Bars whose first download shows other values than their latest one.

    Equal rows of a download count once, and a download that still holds several
    is passed over. Returns sym_key, bar_date, first (the values of the first
    download) and the times of both downloads. The landed bars are exchanged once.
    """
    values = F.struct(*_ALL_VALUES)
    downloads = (
        bars.repartition("symbol", "bar_date")
        .groupBy("symbol", "bar_date", "fetched_at")
        .agg(F.min(values).alias("values"), F.max(values).alias("_other"))
        .filter(F.col("values").eqNullSafe(F.col("_other")))
    )
    versions = downloads.groupBy("symbol", "bar_date").agg(
        F.min_by("values", "fetched_at").alias("first"),
        F.max_by("values", "fetched_at").alias("last"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
    )
    same = F.lit(True)
    for name in SHOWN_VALUES:
        same = same & F.col(f"first.{name}").eqNullSafe(F.col(f"last.{name}"))
    return versions.filter(~same).select(F.upper("symbol").alias("sym_key"), "bar_date", "first", "first_fetched_at", "last_fetched_at")


def restated_prices(filled: DataFrame, restated: DataFrame) -> DataFrame:
    """Filled business days whose bar was restated, with the values first downloaded and the present ones.

    A series takes each date from one symbol only, whatever its case, so the
    upper-case symbol and the date name the bar.
    """
    bars = restated.withColumnRenamed("bar_date", "_bar_date")
    joined = filled.join(bars, (F.col("symbol") == F.col("sym_key")) & (F.col("bar_date") == F.col("_bar_date")))
    shown = (("OPEN", "open"), ("HIGH", "high"), ("LOW", "low"), ("CLOSE", "adj_close"))
    return joined.select(
        "request_id",
        F.col("record_date").alias("RECORD_DATE"),
        F.col("asset_name").alias("ASSET_NAME"),
        "bar_date",
        *[F.col(f"first.{column}").alias(f"FIRST_{name}") for name, column in shown],
        *[F.col(column).alias(f"PRICE_{name}") for name, column in shown],
        "first_fetched_at",
        "last_fetched_at",
    )


def _positive(value: Column) -> Column:
    """A number above zero that is neither infinite nor NaN (which counts as larger than infinity)."""
    return F.coalesce((value > 0) & (value < float("inf")), F.lit(False))


def price_risk(eod: DataFrame) -> DataFrame:
    """Volatility, one-day value at risk at 99 % and worst drawdown of each request's end-of-day series.

    Closes that are no positive finite number are left out. A series without any keeps a row of NULLs.
    """
    priced = eod.select("request_id", "ASSET_NAME", "CURRENCY_CODE", "RECORD_DATE", F.col("PRICE_CLOSE").alias("price"), _positive(F.col("PRICE_CLOSE")).alias("usable"))
    in_order = Window.partitionBy("request_id", "usable").orderBy("RECORD_DATE")
    by_return = Window.partitionBy("request_id", "usable").orderBy(F.col("gain").asc_nulls_last())
    steps = (
        priced.withColumn("gain", F.when(F.col("usable"), F.col("price") / F.lag("price").over(in_order) - 1))
        .withColumn("fall", F.when(F.col("usable"), 1 - F.col("price") / F.max("price").over(in_order)))
        .withColumn("place", F.row_number().over(by_return))
        .withColumn("returns", F.count("gain").over(Window.partitionBy("request_id", "usable")))
    )
    day = F.when(F.col("usable"), F.col("RECORD_DATE"))
    return steps.groupBy("request_id", "ASSET_NAME", "CURRENCY_CODE").agg(
        F.min(day).alias("first_date"),
        F.max(day).alias("last_date"),
        F.count("gain").alias("n_returns"),
        F.stddev_samp("gain").alias("volatility"),
        F.max(F.when(F.col("place") == F.ceil(F.col("returns") / RISK_DAYS), 0.0 - F.col("gain"))).alias("value_at_risk"),
        F.max("fall").alias("max_drawdown"),
    )


def listing_day(text: Column) -> Column:
    """The date that begins a listing date in prose, such as ``4 Temmuz 2024``; NULL if there is none."""
    space = WHITE_SPACE_CLASS
    pattern = rf"(?s)^{space}*([0-9]{{1,2}}){space}+({'|'.join(MONTHS)}){space}+([0-9]{{4}})({space}.*)?$"
    part = lambda group: F.regexp_extract(text, pattern, group)
    month = F.array_position(F.array(*[F.lit(name) for name in MONTHS]), part(2)).cast("string")
    return F.when(text.rlike(pattern), F.try_to_date(F.concat_ws(".", part(1), month, part(3)), "d.M.yyyy"))


def ipo_returns(registry: DataFrame, current_bars: DataFrame, as_of: dt.date) -> DataFrame:
    """What each listed offering has earned on its first trading day and up to ``as_of``.

    ``current_bars`` holds one version of each bar. Bars from before the listing,
    ambiguous ones and those without positive prices are passed over; the total
    return follows the adjusted prices. Returns are NULL without bars or offer price.
    """
    listed = registry.select("code", "issuer", "offer_price", listing_day(F.col("listing_date")).alias("listing_day")).filter("listing_day IS NOT NULL")
    usable = current_bars.filter(~F.col("duplicate") & _positive(F.col("close")) & _positive(F.col("adj_close")) & (F.col("bar_date") < F.lit(as_of)))
    traded = listed.select("code", "listing_day").join(usable, (F.concat("code", F.lit(".IS")) == F.col("symbol")) & (F.col("bar_date") >= F.col("listing_day")))
    prices = F.struct("close", "adj_close")
    ends = traded.groupBy("code").agg(
        F.min("bar_date").alias("first_day"), F.max("bar_date").alias("last_day"), F.min_by(prices, "bar_date").alias("first"), F.max_by(prices, "bar_date").alias("last")
    )
    first = F.when(_positive(F.col("offer_price")), F.col("first.close") / F.col("offer_price") - 1)
    return listed.join(ends, "code", "left").select(
        "code", "issuer", "offer_price", "listing_day", "first_day", "last_day",
        first.alias("first_return"), ((1 + first) * F.col("last.adj_close") / F.col("first.adj_close") - 1).alias("total_return"),
    )
