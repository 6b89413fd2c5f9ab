"""Web archives (WARC): writing, normalising whole-file gzip streams, and reading by offset.

Archives are often one gzip stream per file, which can only be read from its
start. The normaliser inflates each such file once and writes every record as a
gzip member of its own. A member's header tells its length and its record, in
an extra field that other readers skip. So the sidecar index of all offsets is
made without inflating anything, and single records can be read by it.

Pages are exchanged once, to form files of even size. Which of them only repeat
another page is found before, from ids and digests.

All files go through Spark's own readers and writers, which reach any store
the cluster uses. Spark's text writer ends every row with a fixed separator.
For the raw archives that is the record separator of the format. For the
normalised ones it is a zero byte: a gzip member ends with the length of its
data, highest byte last, which is zero below 16 MiB. A longer record is
followed by an empty member, which ends in zeros.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import struct
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.stages import stored

RECORD_END = "\r\n\r\n"

# Payload bytes per archive file, about; a file is read back in one piece.
FILE_BYTES = 16 << 20

_READ_BYTES = 1 << 20
_EMPTY_MEMBER = gzip.compress(b"", mtime=0)

# Start of a member with an extra field, whose parts are the length of the member and the id of its record.
_HEAD = struct.Struct("<4s6xH2sHQ2sH")
_MAGIC = b"\x1f\x8b\x08\x04"

INDEX_SCHEMA = "file string, offset long, length long, record_id string"
RECORD_SCHEMA = "record_id string, record_type string, refers_to string, target_uri string, payload_digest string, payload_bytes long, payload binary"
_RECORD_COLUMNS = ["record_id", "record_type", "refers_to", "target_uri", "payload_digest", "payload_bytes", "payload"]


def base32_sha1(payload: Column) -> Column:
    """The SHA-1 of a binary column in upper-case base 32, as archives write it.

    Five hexadecimal digits are four base-32 digits, and 40 divide evenly.
    """
    digits = F.sha1(payload)
    groups = [F.lpad(F.conv(F.substring(digits, 5 * place + 1, 5), 16, 32), 4, "0") for place in range(8)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def find_revisits(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """(page_id, payload_digest, refers_to) of the pages whose payload a page with a larger id repeats.

    Payloads of fewer than ``min_bytes`` bytes are left alone. Only ids and digests are exchanged.
    """
    payload = F.coalesce("html", F.lit(""))
    slim = pages.filter(F.octet_length(payload) >= min_bytes).select("page_id", base32_sha1(payload.cast("binary")).alias("payload_digest"))
    slim = stored(slim.filter("page_id IS NOT NULL"))
    newest = slim.groupBy("payload_digest").agg(F.max("page_id").alias("refers_to"), F.min("page_id").alias("oldest")).filter("oldest < refers_to")
    return slim.join(newest.drop("oldest"), "payload_digest").filter("page_id < refers_to").distinct()


def mark_revisits(pages: DataFrame, min_bytes: int = 0, files: int | None = None) -> DataFrame:
    """``pages`` (page_id, url, html) as records: payload_digest, payload_bytes, record_type and refers_to.

    Of pages with equal payloads of at least ``min_bytes`` bytes, the one with
    the largest page_id is the response and the others revisit it. Repeated
    rows of that page are responses too, and so is a page without an id. A null
    html is an empty payload. With ``files`` the records are dealt to that many
    partitions.
    """
    html = F.coalesce("html", F.lit(""))
    sized = pages.select("page_id", F.coalesce("url", F.lit("")).alias("url"), html.alias("html"), base32_sha1(html.cast("binary")).alias("payload_digest"), F.octet_length(html).cast("long").alias("payload_bytes"))
    revisits = find_revisits(pages, min_bytes)
    if files:
        sized, revisits = (rows.repartition(files, "page_id", "payload_digest") for rows in (sized, revisits))
    revisit = F.col("refers_to").isNotNull()
    return sized.join(revisits, ["page_id", "payload_digest"], "left").select(
        "page_id", "url", "html", "payload_digest", "payload_bytes", F.when(revisit, "revisit").otherwise("response").alias("record_type"), "refers_to"
    )


def record_text(kind: Column, record_id: Column, uri: Column, digest: Column, size: Column, refers_to: Column, payload: Column) -> Column:
    """A record: header lines, an empty line and the payload; a revisit has no payload.

    ``Payload-Length`` is an extension field that tells a revisit's full size.
    Line ends inside an address are written as spaces.
    """
    body = F.when(kind == "revisit", F.lit("")).otherwise(payload)
    fields = [
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), kind),
        F.concat(F.lit("WARC-Record-ID: <urn:page:"), F.coalesce(record_id, F.lit("")), F.lit(">")),
        F.concat(F.lit("WARC-Target-URI: "), F.translate(uri, "\r\n", "  ")),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), digest),
        F.concat(F.lit("Payload-Length: "), size.cast("string")),
        F.concat(F.lit("WARC-Refers-To: <urn:page:"), refers_to, F.lit(">")),
        F.concat(F.lit("Content-Length: "), F.octet_length(body).cast("string")),
    ]
    return F.concat(F.concat_ws("\r\n", *fields), F.lit(RECORD_END), body)


def write_archives(pages: DataFrame, folder: str, min_bytes: int = 0, file_bytes: int = FILE_BYTES) -> None:
    """Write ``pages`` as the records of :func:`mark_revisits` to a new ``folder``, each file one gzip stream."""
    total = pages.agg(F.sum(F.octet_length("html"))).first()[0] or 0
    records = mark_revisits(pages, min_bytes, max(1, -(-total // file_bytes)))
    text = record_text(F.col("record_type"), F.col("page_id").cast("string"), F.col("url"), F.col("payload_digest"), F.col("payload_bytes"), F.col("refers_to").cast("string"), F.col("html"))
    records.select(text.alias("value")).write.option("lineSep", RECORD_END).option("compression", "gzip").text(folder)


def parse_head(head: bytes) -> dict[bytes, bytes]:
    """Header fields of a record by lower-case name."""
    fields = (line.partition(b":") for line in head.split(b"\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in fields}


def _inflated(stream: bytes) -> Iterator[bytes]:
    """The contents of a gzip file in pieces, whether it is one stream or many members."""
    inflater = zlib.decompressobj(31)
    for start in range(0, len(stream), _READ_BYTES):
        piece = stream[start : start + _READ_BYTES]
        while piece:
            yield inflater.decompress(piece, 4 * _READ_BYTES)
            piece = inflater.unconsumed_tail
            if inflater.eof:
                piece, inflater = inflater.unused_data, zlib.decompressobj(31)
    yield inflater.flush()


def inflate_records(stream: bytes) -> Iterator[tuple[dict[bytes, bytes], bytes]]:
    """(header fields, whole record) of each record of a gzip file, inflated once from start to end."""
    held, separator = bytearray(), RECORD_END.encode()
    for piece in _inflated(stream):
        held += piece
        start = 0
        while (head_end := held.find(separator, start)) >= 0:
            fields = parse_head(bytes(held[start:head_end]))
            end = head_end + len(separator) + int(fields[b"content-length"]) + len(separator)
            if end > len(held):
                break
            yield fields, bytes(held[start:end])
            start = end
        del held[:start]
    if held:
        raise ValueError("the archive ends inside a record")


def record_member(record: bytes, record_id: bytes) -> bytes:
    """A record as a gzip member that names its length and its record, and ends in a zero byte."""
    packer = zlib.compressobj(6, zlib.DEFLATED, -15)
    body = packer.compress(record) + packer.flush() + struct.pack("<II", zlib.crc32(record), len(record) & 0xFFFFFFFF)
    if body[-1]:
        body += _EMPTY_MEMBER
    length = _HEAD.size + len(record_id) + len(body)
    return _HEAD.pack(_MAGIC, _HEAD.size - 12 + len(record_id), b"WL", 8, length, b"WI", len(record_id)) + record_id + body


def members_of(content: bytes) -> Iterator[tuple[int, int, bytes]]:
    """(offset, length, record id) of every member of a normalised archive, read from the headers alone."""
    offset = 0
    while offset < len(content):
        magic, _, _, _, length, _, id_bytes = _HEAD.unpack_from(content, offset)
        if magic != _MAGIC:
            raise ValueError("the archive has no lengths of its members")
        yield offset, length, content[offset + _HEAD.size : offset + _HEAD.size + id_bytes]
        offset += length


def normalise_archives(spark: SparkSession, raw_folder: str, folder: str, index_folder: str) -> DataFrame:
    """Rewrite the archives of ``raw_folder`` with one gzip member per record, and index the members.

    Both other folders must be new. Returns the index: file (name), offset and
    length of the member, and record_id.
    """

    def members(batches):
        for batch in batches:
            for content in batch["content"]:
                held, size = [], 0
                for fields, record in inflate_records(content):
                    # The text writer puts the last byte of every member.
                    held.append(record_member(record, fields[b"warc-record-id"])[:-1])
                    size += len(held[-1])
                    if size >= _READ_BYTES:
                        yield pd.DataFrame({"member": held})
                        held, size = [], 0
                yield pd.DataFrame({"member": held}, dtype=object)

    def offsets(batches):
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                rows = [(path.rsplit("/", 1)[-1], offset, length, record_id.decode()) for offset, length, record_id in members_of(content)]
                yield pd.DataFrame(rows, columns=["file", "offset", "length", "record_id"])

    files = spark.read.format("binaryFile").load(raw_folder).select("content")
    files.mapInPandas(members, "member binary").select(F.col("member").cast("string").alias("value")).write.option("lineSep", "\0").text(folder)
    archives = spark.read.format("binaryFile").load(folder).select("path", "content")
    archives.mapInPandas(offsets, INDEX_SCHEMA).write.parquet(index_folder)
    return spark.read.schema(INDEX_SCHEMA).parquet(index_folder)


def _read_record(member: bytes) -> tuple:
    record = gzip.decompress(member)
    head, _, rest = record.partition(RECORD_END.encode())
    fields, payload = parse_head(head), rest[: -len(RECORD_END)]
    revisit = fields[b"warc-type"] == b"revisit"
    digest = fields[b"warc-payload-digest"].removeprefix(b"sha1:") if revisit else base64.b32encode(hashlib.sha1(payload).digest())
    return (
        fields[b"warc-record-id"].decode(), fields[b"warc-type"].decode(), fields.get(b"warc-refers-to", b"").decode() or None,
        fields[b"warc-target-uri"].decode(), digest.decode(), int(fields[b"payload-length"]) if revisit else len(payload), payload,
    )


def read_records(spark: SparkSession, folder: str, index: DataFrame | None = None) -> DataFrame:
    """The records of the archives in ``folder``, each inflated on its own; with an ``index``, only those that it lists.

    Returns record_id, record_type, refers_to, target_uri, payload_digest
    (recomputed where the record has a payload), payload_bytes (of the full
    payload, also for revisits) and payload.
    """
    files = spark.read.format("binaryFile").load(folder).select("path", "content")
    if index is not None:
        places = index.groupBy("file").agg(F.collect_list(F.struct("offset", "length")).alias("places"))
        files = files.withColumn("file", F.element_at(F.split("path", "/"), -1)).join(places, "file").select("content", "places")

    def read(batches):
        for batch in batches:
            wanted = batch["places"] if index_given else [None] * len(batch)
            for content, places in zip(batch["content"], wanted):
                spots = members_of(content) if places is None else ((place["offset"], place["length"], None) for place in places)
                rows, size = [], 0
                for offset, length, _ in spots:
                    rows.append(_read_record(content[offset : offset + length]))
                    size += len(rows[-1][-1])
                    if size >= _READ_BYTES or len(rows) == 1000:
                        yield pd.DataFrame(rows, columns=_RECORD_COLUMNS)
                        rows, size = [], 0
                yield pd.DataFrame(rows, columns=_RECORD_COLUMNS)

    index_given = index is not None
    return files.mapInPandas(read, RECORD_SCHEMA)


def archive_pages(pages: DataFrame, folder: str, min_bytes: int = 0) -> DataFrame:
    """Write ``pages`` as archives below the new ``folder``, normalise them and read them back.

    Returns per row of ``pages``: page_id, payload_bytes, payload_digest,
    record_type and refers_to (see :func:`mark_revisits`); without pages there
    are none. The folder then holds ``raw`` (one stream per file), ``archives``
    (a member per record) and ``index``.
    """
    spark, folder = pages.sparkSession, folder.rstrip("/")
    write_archives(pages.select("page_id", "url", "html"), f"{folder}/raw", min_bytes)
    normalise_archives(spark, f"{folder}/raw", f"{folder}/archives", f"{folder}/index")
    number = lambda column: F.regexp_extract(column, r"<urn:page:(-?\d+)>", 1).try_cast("long")
    return read_records(spark, f"{folder}/archives").select(
        number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", number("refers_to").alias("refers_to")
    )
