"""The stored offering registry: ``{code: [attributes, url]}`` JSON entries.

A store is a folder of versions, ``{path}/version=N/``, each a complete copy
of the registry written as one JSON entry per line. Writing never touches
an existing version, so earlier versions stay readable and a reader always
sees a whole version.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake.functions.numbers import parse_json_integer, parse_json_number
from marketlake.operators.ipos import LABEL_OF, REGISTRY_COLUMNS, REGISTRY_LABELS, extra_labels

REGISTRY_SCHEMA = T.StructType(
    [
        T.StructField("code", T.StringType()),
        T.StructField("offer_dates", T.StringType()),
        T.StructField("offer_price", T.DoubleType()),
        T.StructField("distribution", T.StringType()),
        T.StructField("shares", T.LongType()),
        T.StructField("market", T.StringType()),
        T.StructField("listing_date", T.StringType()),
        T.StructField("issuer", T.StringType()),
        T.StructField("extra", T.MapType(T.StringType(), T.StringType())),
        T.StructField("url", T.StringType()),
    ]
)

_VERSION_DIR = re.compile(r"version=(\d+)")


def read_ipo_registry(entries: DataFrame) -> DataFrame:
    """Typed registry rows from a column ``entry_json`` of stored entries.

    Each entry is an object ``{code: [attributes, url]}``; attribute labels
    map to columns and any other label goes to ``extra``. The stored price
    and share count are JSON numbers; a bare NaN gives NULL. Text is kept
    exactly, newlines included.
    """
    outer = F.from_json(F.col("entry_json"), "map<string,array<string>>")
    exploded = entries.select(F.explode(outer).alias("code", "_entry"))
    attrs = exploded.select(
        "code",
        F.from_json(F.col("_entry")[0], "map<string,string>").alias("attributes"),
        F.col("_entry")[1].alias("url"),
    )
    a = F.col("attributes")

    def label(column: str):
        return F.try_element_at(a, F.lit(LABEL_OF[column]))

    return attrs.select(
        "code",
        label("offer_dates").alias("offer_dates"),
        parse_json_number(label("offer_price")).alias("offer_price"),
        label("distribution").alias("distribution"),
        parse_json_integer(label("shares")).alias("shares"),
        label("market").alias("market"),
        label("listing_date").alias("listing_date"),
        label("issuer").alias("issuer"),
        F.coalesce(extra_labels(a), F.create_map().cast("map<string,string>")).alias("extra"),
        "url",
    )


def _inside(json):
    """A JSON array or object without its brackets."""
    return F.substring(json, F.lit(2), F.length(json) - 2)


def _json_scalar(c):
    """A JSON literal for one string value (``null`` for NULL)."""
    return _inside(F.to_json(F.array(c)))


def registry_entries(registry: DataFrame) -> DataFrame:
    """One ``entry_json`` line per row: ``{code: [attributes, url]}``.

    Typed values are written as JSON numbers, absent values are left out,
    ``extra`` labels are stored as attributes, and non-ASCII letters are not
    escaped.
    """
    known = F.to_json(F.struct(*[F.col(c).alias(label) for c, label in REGISTRY_LABELS]))
    extra = F.to_json(F.coalesce(F.col("extra"), F.create_map().cast("map<string,string>")))
    known_body = _inside(known)
    extra_body = _inside(extra)
    body = F.concat_ws(",", F.when(known_body != "", known_body), F.when(extra_body != "", extra_body))
    entry = F.concat(
        F.lit("{"), _json_scalar(F.col("code")), F.lit(": [{"), body, F.lit("}, "), _json_scalar(F.col("url")), F.lit("]}")
    )
    return registry.select(entry.alias("entry_json"))


def _version_folders(spark: SparkSession, path: str) -> tuple[list[int], list[int]]:
    """(all version numbers, committed version numbers) found under ``path``.

    A version is committed once its write has finished (its ``_SUCCESS``
    marker exists). Only the folder listing is read, through the session's
    Hadoop file system.
    """
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return [], []
    found, committed = [], []
    for status in fs.listStatus(root):
        match = _VERSION_DIR.fullmatch(status.getPath().getName())
        if match and status.isDirectory():
            found.append(int(match.group(1)))
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                committed.append(int(match.group(1)))
    return sorted(found), sorted(committed)


def store_versions(spark: SparkSession, path: str) -> list[int]:
    """Committed version numbers in a store folder (empty when there is none).

    A write that failed half-way leaves an uncommitted folder, which is
    never read.
    """
    return _version_folders(spark, path)[1]


def read_registry_store(spark: SparkSession, path: str, version: int | None = None) -> DataFrame:
    """The registry of one stored version (the latest by default); empty if none."""
    versions = store_versions(spark, path)
    if version is None and not versions:
        return spark.createDataFrame([], REGISTRY_SCHEMA)
    chosen = versions[-1] if version is None else version
    lines = spark.read.text(f"{path.rstrip('/')}/version={chosen}").withColumnRenamed("value", "entry_json")
    return read_ipo_registry(lines)


def write_ipo_registry(registry: DataFrame, path: str) -> int:
    """Write ``registry`` as a new version of the store; returns its number.

    The new version takes the number after every folder present, committed
    or not, so no existing version folder is ever touched.
    """
    spark = registry.sparkSession
    found, _ = _version_folders(spark, path)
    version = found[-1] + 1 if found else 1
    registry_entries(registry.select(*REGISTRY_COLUMNS)).write.mode("errorifexists").text(
        f"{path.rstrip('/')}/version={version}"
    )
    return version
