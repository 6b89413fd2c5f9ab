"""Keeping the offering registry current as page snapshots land.

Each micro-batch of newly landed snapshots triggers one registry update over
all pages landed so far (a company page may land after its listing entry):
new offers are merged into the latest stored version and pending dates are
refreshed, and the result is written as a new version. Only the pages of the
batch are parsed. What was read from earlier ones is kept in a table beside the
store, to which every batch adds its rows. Keeping, merging and refreshing are
idempotent, so a batch replayed after a failure writes a version with the same
rows; with its checkpoint the stream restarts where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from marketlake.plans.ipos import PARSED_PAGE_SCHEMA, ParsedIpoPlan, parse_ipo_pages
from marketlake.sources.registry import read_registry_store, registry_entries, store_versions, write_ipo_registry

PAGE_SNAPSHOT_SCHEMA = T.StructType(
    [
        T.StructField("url", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("html", T.StringType()),
    ]
)


def landing_of(spark: SparkSession, table: str) -> tuple[str, str | None]:
    """(folder, file name filter) to stream a table from.

    A table stored as a folder of part files is streamed itself. Spark streams
    folders only, so a table of one file is read through the folder it is in.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.getFileStatus(path).isDirectory():
        return table, None
    return path.getParent().toString(), path.getName()


def ipo_registry_stream(
    spark: SparkSession,
    pages_path: str,
    store_path: str,
    checkpoint_path: str,
    initial_entries: DataFrame | None = None,
    path_glob: str | None = None,
    available_now: bool = True,
    parsed_path: str | None = None,
) -> StreamingQuery:
    """Start the registry stream over a landing folder of page snapshots (Parquet).

    ``initial_entries`` (an ``entry_json`` column) seeds the registry when
    the store holds no version yet. ``path_glob`` limits the files read from
    the landing folder. ``parsed_path`` is the table of what was read from the
    pages, by default ``store_path`` with ``_pages`` at its end; it belongs to
    the checkpoint, so a new checkpoint starts with a new one. Returns the
    running ``StreamingQuery``.
    """
    parsed_pages = parsed_path or f"{store_path.rstrip('/')}_pages"

    def update(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        if store_versions(spark, store_path):
            stored = registry_entries(read_registry_store(spark, store_path))
        elif initial_entries is not None:
            stored = initial_entries.select("entry_json")
        else:
            stored = spark.createDataFrame([], "entry_json string")
        parse_ipo_pages(batch).write.mode("append").parquet(parsed_pages)
        plan = ParsedIpoPlan(spark.read.schema(PARSED_PAGE_SCHEMA).parquet(parsed_pages), stored)
        write_ipo_registry(plan.registry, store_path)

    reader = spark.readStream.schema(PAGE_SNAPSHOT_SCHEMA)
    if path_glob:
        reader = reader.option("pathGlobFilter", path_glob)
    writer = reader.parquet(pages_path).writeStream.foreachBatch(update).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
