"""Removing long passages that stand in several places of a corpus, found by sorting suffixes.

One suffix array over the whole corpus would need one task. Instead every
window of ``width`` bytes is dealt by its anchor, the group of bytes in it with
the smallest hash: equal windows have equal anchors, so each task sorts the
suffixes of the stretches around its own anchors (:mod:`suffix_array`). A first
pass over the anchors alone leaves out those that occur once, and with them
almost all text that is not repeated. Equal stretches are sorted once and count
with the number of their places, which stay behind until it is known what repeats.

A phrase that many documents hold, each with other text around it, is an anchor
with more stretches than one task should sort. Their windows get an anchor for
each half, then for each quarter and so on, until the stretches around one
choice of anchors are few. Again those that occur once are left out.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from marketlake.llm.shared_keys import REPEATED, contains, document_slices, found_values, group_starts, shared_keys
from marketlake.llm.stages import frugal, lookup, stored, unused_name
from marketlake.llm.suffix_array import repeated_windows
from marketlake.llm.texts import scramble

# Bytes of a repeated passage.
PASSAGE_BYTES = 400

# Bytes of an anchor.
_ANCHOR_BYTES = 32
_MIX = [np.uint64(odd) for odd in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5)]

# Windows whose anchors are looked for at a time, and bytes whose suffixes are sorted together, about.
_STEP = 1 << 19
_SORT_BYTES = 1 << 20

# Bytes of distinct stretches around one anchor from which on its windows get more anchors.
_CROWDED_BYTES = 2 << 20

def _words_at(data: bytes) -> np.ndarray:
    """The eight bytes from every position on as one number."""
    out = np.zeros(max(0, len(data) - 7), np.uint64)
    for offset in range(min(8, len(out))):
        count = (len(data) - offset) // 8
        out[offset::8] = np.frombuffer(data, "<u8", count, offset)
    return out


def _smallest_within(values: np.ndarray, span: int) -> np.ndarray:
    """The smallest of each run of ``span`` neighbouring values."""
    count = len(values) - span + 1
    rows = -(-len(values) // span)
    table = np.full(rows * span, np.iinfo(np.uint64).max, np.uint64)
    table[: len(values)] = values
    table = table.reshape(rows, span)
    ahead = np.minimum.accumulate(table, axis=1).ravel()
    behind = np.minimum.accumulate(table[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:count], ahead[span - 1 : span - 1 + count])


def window_anchors(texts: list[bytes], width: int, parts: int = 1) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(start, anchor position, anchor hash) of every window inside a text, in the joined texts, step by step.

    With several ``parts`` each of them has an anchor; the positions are added
    up, and as none of them ever moves back, the sum changes whenever one does.
    """
    joined = b"".join(texts)
    lengths = np.array([len(text) for text in texts], np.int64)
    end_of = np.repeat(np.cumsum(lengths), lengths)
    span = width // parts
    for first in range(0, max(0, len(joined) - width + 1), _STEP):
        words = _words_at(joined[first : first + _STEP + width - 1])
        count = len(words) - _ANCHOR_BYTES + 8
        hashes = scramble(sum(words[8 * part : 8 * part + count] * mix for part, mix in enumerate(_MIX)))
        # Of equal hashes the first counts, so that a window's anchor depends on its bytes alone.
        keyed = (hashes & np.uint64(0xFFFFFFFF00000000)) | np.arange(count, dtype=np.uint64)
        anchors = (_smallest_within(keyed, span - _ANCHOR_BYTES + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
        windows = count - width + _ANCHOR_BYTES
        positions, keys = np.zeros(windows, np.int64), np.zeros(windows, np.uint64)
        for part in range(parts):
            own = anchors[part * span : part * span + windows]
            positions += first + own
            keys = hashes[own] if parts == 1 else scramble(keys * _MIX[0] + hashes[own])
        starts = first + np.arange(windows)
        inside = starts + width <= end_of[starts]
        yield starts[inside], positions[inside], keys[inside]


def _anchor_keys(width: int):
    def keys_of(rows: pd.DataFrame):
        texts = list(rows["text"])
        positions, keys = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
        for _, anchors, hashes in window_anchors(texts, width):
            new = group_starts(anchors)
            positions.append(anchors[new])
            keys.append(hashes[new])
        positions, first = np.unique(np.concatenate(positions), return_index=True)
        ends = np.cumsum([len(text) for text in texts])
        return np.concatenate(keys)[first], np.searchsorted(ends, positions, side="right"), None

    return keys_of


def _runs(texts: list[bytes], width: int, parts: int, repeated: np.ndarray | None = None) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(first start, last start, anchor hash) of each run of windows with the same anchors, of the ``repeated`` ones if given."""
    for starts, anchors, hashes in window_anchors(texts, width, parts):
        if repeated is not None:
            open_ = contains(repeated, hashes)
            starts, anchors, hashes = starts[open_], anchors[open_], hashes[open_]
        if len(starts):
            # A run ends where an anchor changes or a window is left out.
            first = np.flatnonzero(np.r_[True, (anchors[1:] != anchors[:-1]) | (np.diff(starts) != 1)])
            yield starts[first], starts[np.r_[first[1:], len(starts)] - 1], hashes[first]


def _stretches(width: int, parts: int = 1):
    """Rows of anchor, stretch (bytes) and its places (documents and offsets) for all windows with a repeated anchor.

    The texts are documents, or stretches that already have places.
    """

    def cut(batches):
        for rows in document_slices(batches):
            texts = list(rows["text"])
            lengths = np.array([len(text) for text in texts], np.int64)
            begins, joined = np.cumsum(lengths) - lengths, b"".join(texts)
            own = [np.frombuffer(held, np.int64).reshape(-1, 2) for held in rows["places"]] if "places" in rows else np.column_stack([rows["doc_id"].to_numpy(np.int64), np.zeros_like(begins)])[:, None]
            repeated = np.unique(np.concatenate([found_values(found) for found in rows["found"]]))
            held: dict[tuple[int, bytes], list[np.ndarray]] = {}
            for first, last, hashes in _runs(texts, width, parts, repeated):
                owners = np.searchsorted(begins, first, side="right") - 1
                for a, b, key, owner in zip(first.tolist(), last.tolist(), hashes.astype(np.int64).tolist(), owners.tolist()):
                    held.setdefault((key, joined[a : b + width]), []).append(own[owner] + (0, a - int(begins[owner])))
            places = [np.concatenate(at) for at in held.values()]
            first = [tuple(at[np.lexsort((at[:, 1], at[:, 0]))[0]].tolist()) for at in places]
            yield pd.DataFrame({
                "anchor": np.array([key for key, _ in held], np.int64), "stretch": [text for _, text in held], "places": [at.tobytes() for at in places],
                "first_doc": np.array([doc for doc, _ in first], np.int64), "first_at": np.array([at for _, at in first], np.int64),
            })

    return cut


def _split_keys(width: int, parts: int):
    def keys_of(rows: pd.DataFrame):
        texts = list(rows["text"])
        ends = np.cumsum([len(text) for text in texts])
        # A stretch with several places holds each of its windows more than once.
        times = np.where(rows["places"].map(len) > 16, 2, 1)
        keys, owners = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for first, _, hashes in _runs(texts, width, parts):
            owner = np.searchsorted(ends, first, side="right")
            keys.append(np.repeat(hashes, times[owner]))
            owners.append(np.repeat(owner, times[owner]))
        return np.concatenate(keys), np.concatenate(owners), None

    return keys_of


def _split_stretches(stretches: DataFrame, width: int, parts: int) -> DataFrame:
    """``stretches`` dealt again by an anchor for each part of a window, without those that then occur once."""
    rows = stored(stretches.select(F.monotonically_increasing_id().alias("doc_id"), F.col("stretch").alias("text"), "places"))
    repeated = shared_keys(rows, _split_keys(width, parts), REPEATED, exact=True)
    return rows.join(repeated, "doc_id").mapInPandas(frugal(_stretches(width, parts)), _STRETCHES)


def _covered_ranges(texts: list[bytes], marks: np.ndarray, width: int) -> list[bytes | None]:
    """For each text the byte ranges that windows at the marked starts in the joined texts cover; None if there are none."""
    marked = np.flatnonzero(marks)
    first = np.flatnonzero(np.r_[True, np.diff(marked) != 1]) if len(marked) else marked
    last = np.r_[first[1:], len(marked)] - 1 if len(marked) else marked
    lengths = np.array([len(text) for text in texts], np.int64)
    begins = np.cumsum(lengths) - lengths
    owner = np.searchsorted(begins, marked[first], side="right") - 1
    ranges = np.column_stack([marked[first] - begins[owner], marked[last] - begins[owner] + width])
    cuts = np.searchsorted(owner, np.arange(len(texts) + 1))
    return [ranges[a:b].tobytes() if b > a else None for a, b in zip(cuts, cuts[1:])]


def _sort_suffixes(width: int, keep_first: bool):
    """Sort the suffixes of distinct stretches, which come in anchor order, in groups of whole anchors."""

    def sort(batches):
        texts, rows, size, current = [], [], 0, None

        def settled():
            found = pd.DataFrame(rows, columns=["name", "times", "first_doc", "first_at"])
            times, firsts = found.pop("times").to_numpy(np.int64), found[["first_doc", "first_at"]].to_numpy(np.int64)
            marked, leading = repeated_windows(texts, times, width, firsts) if keep_first else (repeated_windows(texts, times, width), None)
            found["ranges"] = _covered_ranges(texts, marked, width)
            found["ranges_at_first"] = _covered_ranges(texts, marked & ~leading, width) if keep_first else None
            return found[found["ranges"].notna()]

        for batch in batches:
            for anchor, stretch, *row in batch[["anchor", "stretch", "name", "times", "first_doc", "first_at"]].itertuples(index=False):
                if anchor != current and size >= _SORT_BYTES:
                    yield settled()
                    texts, rows, size = [], [], 0
                current = anchor
                texts.append(stretch)
                rows.append(row)
                size += len(stretch)
        if texts:
            yield settled()

    return sort


def _place_ranges(keep_first: bool):
    """Ranges of stretches at each of their places, gathered by document."""

    def place(batches):
        for batch in batches:
            docs, ranges = [np.zeros(0, np.int64)], [np.zeros((0, 2), np.int64)]

            def put(at: np.ndarray, found: bytes | None):
                inside = np.frombuffer(found or b"", np.int64).reshape(-1, 2)
                docs.append(np.repeat(at[:, 0], len(inside)))
                ranges.append((at[:, None, 1:] + inside).reshape(-1, 2))

            for row in batch.itertuples():
                at = np.frombuffer(row.places, np.int64).reshape(-1, 2)
                first = (at == (row.first_doc, row.first_at)).all(axis=1) & keep_first
                put(at[~first], row.ranges)
                put(at[first], row.ranges_at_first)
            docs, ranges = np.concatenate(docs), np.concatenate(ranges)
            order = np.argsort(docs, kind="stable")
            docs, ranges = docs[order], ranges[order]
            starts = group_starts(docs)
            yield pd.DataFrame({"doc_id": docs[starts], "ranges": [ranges[a:b].tobytes() for a, b in zip(starts, [*starts[1:], len(docs)])]})

    return place


_STRETCHES = "anchor long, stretch binary, places binary, first_doc long, first_at long"
_CUT_TYPE = StructType([*(StructField(name, LongType()) for name in ("n_bytes", "n_removed", "n_spans")), StructField("kept", BinaryType())])


def _without(text: bytes, found, whole_characters: bool) -> tuple[int, int, int, bytes]:
    """Size of a text, bytes and gaps that taking out the given ranges makes, and what is left."""
    if found is None or not text:
        return len(text), 0, 0, text
    ranges, data = np.frombuffer(b"".join(found), np.int64).reshape(-1, 2), np.frombuffer(text, np.uint8)
    steps = np.bincount(ranges[:, 0], minlength=len(text) + 1) - np.bincount(ranges[:, 1], minlength=len(text) + 1)
    gone = np.cumsum(steps)[:-1] > 0
    if whole_characters:
        first = np.flatnonzero((data & 0xC0) != 0x80)
        gone = np.repeat(np.logical_or.reduceat(gone, first), np.diff(np.r_[first, len(text)]))
    return len(text), int(gone.sum()), int(np.count_nonzero(gone & ~np.r_[False, gone[:-1]])), data[~gone].tobytes()


def crowded_anchors(stretches: DataFrame, limit: int) -> DataFrame:
    """Anchors whose distinct stretches have more than ``limit`` bytes together."""
    distinct = stretches.select("anchor", F.octet_length("stretch").alias("size"), F.xxhash64("stretch").alias("hash")).distinct()
    return distinct.groupBy("anchor").agg(F.sum("size").alias("size")).filter(F.col("size") > limit).select("anchor")


def remove_passages(docs: DataFrame, width: int = PASSAGE_BYTES, whole_characters: bool = False, sort_bytes: int = _CROWDED_BYTES, keep_first: bool = False) -> DataFrame:
    """``docs`` with n_bytes, n_removed, n_spans (maximal removed runs) and kept (binary).

    Every byte of a text is removed that a repeated string of ``width`` bytes
    covers. A string is repeated if it also starts anywhere else, in the same
    document or another; all its places are removed, with ``keep_first`` all but
    the first (smallest doc_id, then offset). Texts are taken as UTF-8
    bytes and repeats are judged on the input, not on what is left. ``width`` is
    64 at least. With ``whole_characters`` a character goes if one of its bytes
    does, so that the rest is valid text. Stretches around one anchor are sorted
    together up to ``sort_bytes``, which does not change the result.

    All rows and other columns are kept; columns of the result names are
    replaced. A null text is empty, a row without doc_id is left whole and
    compared with nothing, and rows that repeat a doc_id are expected to repeat
    its text.
    """
    ranges = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    texts = docs.select("doc_id", text.alias("text"))
    anchors = stored(shared_keys(texts, _anchor_keys(width), REPEATED, exact=True))
    stretches = stored(texts.join(anchors, "doc_id").mapInPandas(frugal(_stretches(width)), _STRETCHES))
    parts, ready = 1, []
    while 2 * parts * _ANCHOR_BYTES <= width and not (crowded := stored(crowded_anchors(stretches, sort_bytes))).isEmpty():
        ready.append(stretches.join(lookup(crowded), "anchor", "left_anti"))
        parts *= 2
        stretches = stored(_split_stretches(stretches.join(lookup(crowded), "anchor", "left_semi"), width, parts))
    every, name = reduce(DataFrame.unionByName, [*ready, stretches]), F.unhex(F.sha2("stretch", 256)).alias("name")
    distinct = every.groupBy("anchor", "stretch").agg(F.sum(F.floor(F.octet_length("places") / 16)).alias("times"), F.min(F.struct("first_doc", "first_at")).alias("first"))
    distinct = distinct.select("anchor", "stretch", name, "times", "first.*")
    repeated = distinct.repartition(ranges, "anchor").sortWithinPartitions("anchor").mapInPandas(frugal(_sort_suffixes(width, keep_first)), "name binary, first_doc long, first_at long, ranges binary, ranges_at_first binary")
    found = every.select(name, "places").join(repeated, "name").drop("name").mapInPandas(frugal(_place_ranges(keep_first)), "doc_id long, ranges binary")
    doc, held = unused_name(docs, "doc"), unused_name(docs, "held")
    repeats = stored(found.groupBy(F.col("doc_id").alias(doc)).agg(F.collect_list("ranges").alias(held)))

    @F.pandas_udf(_CUT_TYPE)
    def cut(texts: pd.Series, found: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([_without(*row, whole_characters) for row in zip(texts, found)], columns=_CUT_TYPE.names)

    joined = docs.drop(*_CUT_TYPE.names).join(repeats, F.col("doc_id") == F.col(doc), "left")
    done = unused_name(joined, "cut")
    # Declared nondeterministic, the function is not run a second time for filters on its results.
    return joined.withColumn(done, cut.asNondeterministic()(text, F.col(held))).select("*", f"{done}.*").drop(doc, held, done)
