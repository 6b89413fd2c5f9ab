"""Times at which records were valid, from tables that keep every landed version.

A span lasts from ``valid_from`` until just before ``valid_to``, which is NULL
while the span has not ended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def spans(rows: DataFrame, keys: list[str], time: str, values: list[str]) -> DataFrame:
    """The longest spans over which each key has the same ``values``; NULL equals NULL.

    ``rows`` has one row per key and ``time``, whose values hold from then on; a
    NULL time comes first. Rows that change nothing are dropped month by month
    before the changes of a key meet, so a key that lands again and again is
    spread over many tasks.
    """
    now = F.struct(*values)
    for parts in ([*keys, F.date_trunc("month", time)], keys):
        order = Window.partitionBy(*parts).orderBy(time)
        rows = rows.withColumn("_before", F.lag(now).over(order)).filter(~F.col("_before").eqNullSafe(now)).drop("_before")
    return rows.select(*keys, F.col(time).alias("valid_from"), F.lead(time).over(order).alias("valid_to"), *values)


def other_span(rows: DataFrame) -> DataFrame:
    """``rows`` with its span under the names that ``common_time`` expects of the second side of a join."""
    return rows.withColumnsRenamed({"valid_from": "_from", "valid_to": "_to"})


def common_time(joined: DataFrame) -> DataFrame:
    """Joined rows with the time that the spans of both sides share; without such a time they go.

    A second side without a match limits nothing.
    """
    shared = {"valid_from": F.greatest("valid_from", "_from"), "valid_to": F.least("valid_to", "_to")}
    return joined.withColumns(shared).filter("valid_to IS NULL OR valid_from < valid_to").drop("_from", "_to")


def merge_spans(rows: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """One row for spans of a key that follow each other without a gap and have the same ``values``."""
    order = Window.partitionBy(*keys).orderBy("valid_from")
    before = F.lag(F.struct(F.col("valid_to").alias("valid_from"), *values)).over(order)
    begins = rows.withColumn("_begins", (~before.eqNullSafe(F.struct("valid_from", *values))).cast("int"))
    merged = begins.withColumn("_span", F.sum("_begins").over(order)).groupBy(*keys, "_span").agg(
        F.max_by("valid_to", "valid_from").alias("valid_to"), F.min("valid_from").alias("valid_from"), F.first(F.struct(*values)).alias("_values")
    )
    return merged.select(*keys, "valid_from", "valid_to", "_values.*")


def hint_spans(hits: DataFrame) -> DataFrame:
    """The coupon-rate hint of every ISIN over time, beginning with none.

    ``hits`` are the rated results of search pages, with the span of their page.
    Of all pages that are valid at a time, the smallest (result_pos, url) counts.
    Every page of an ISIN is carried on to the times at which another one changes,
    so the work grows with changes times pages of an ISIN, not with pairs of changes.
    """
    first = hits.groupBy("isin", "url", "valid_from", "valid_to").agg(F.min(F.struct("result_pos", "url", "rate")).alias("hit"))
    point = lambda time, hit: F.struct(F.col(time).alias("at"), hit.alias("hit"))
    ends = F.explode(F.array(point("valid_from", F.col("hit")), point("valid_to", F.when(F.lit(False), F.col("hit")))))
    changes = (
        first.select("isin", "url", ends.alias("_end")).select("isin", "url", "_end.*").filter("at IS NOT NULL")
        .groupBy("isin", "url", "at").agg(F.struct(F.max("hit").alias("hit")).alias("state"))
    )
    times = changes.select("isin", "at").distinct().join(changes.select("isin", "url").distinct(), "isin")
    latest = F.last("state", ignorenulls=True).over(Window.partitionBy("isin", "url").orderBy("at"))
    states = times.join(changes, ["isin", "url", "at"], "left").withColumn("state", latest)
    hints = states.groupBy("isin", "at").agg(F.min("state.hit").alias("hit")).select("isin", "at", F.col("hit.rate").alias("hint"))
    none_yet = hits.select("isin", F.lit(None).cast("timestamp").alias("at"), F.lit(None).cast("double").alias("hint")).distinct()
    return spans(hints.unionByName(none_yet), ["isin"], "at", ["hint"])
