"""Finding the keys that several documents share, with most of the work before the shuffle.

Jobs that compare every position of every text make about as many hash keys as
there are words. Exchanging them as rows would cost several times the input.
Here each task turns a slice of documents into sorted key arrays and sends one
row per slice and key range; what is found goes back in one row per range and
group of documents. A key that a third of all documents share reaches its range
a few times per slice at most, not once per document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.stages import bound_batches, frugal

# Bytes of text per slice, and documents (their places are 15-bit numbers).
SLICE_BYTES = 4 << 20
SLICE_DOCS = 30_000

# Key ranges for each of Spark's shuffle partitions. All keys of a range are sorted in memory.
RANGES_PER_PARTITION = 2

# What is reported of a key that several documents hold:
SHARED = "shared"  # all of them
FLAGGED = "flagged"  # all of them, if one has flagged the key
LATER = "later"  # all but the one with the smallest id
REPEATED = "repeated"  # all of them, and also a document that holds the key twice

# Bits of the keys that ``SHARED`` compares: a reported key is doubled and stays below the mark.
_SHARED_BITS = 62

# Marks, among the reported values, the number of distinct keys of a document.
COUNT_MARK = np.uint64(1 << 63)

# rows of a slice -> keys, position of each key's row, flags or None
KeysOf = Callable[[pd.DataFrame], tuple[np.ndarray, np.ndarray, np.ndarray | None]]

_FLAG = np.uint16(1 << 15)


def document_slices(batches: Iterator[pd.DataFrame], column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pd.DataFrame]:
    """Rows with a binary column in slices of about ``limit`` bytes."""
    for batch in batches:
        ends = np.cumsum([len(value) for value in batch[column]], dtype=np.int64)
        part = ends // limit + np.arange(len(batch)) // SLICE_DOCS
        for _, rows in batch.groupby(part, sort=False):
            yield rows.reset_index(drop=True)


def key_bits(docs: DataFrame) -> int:
    """Bits that tell the keys of a corpus apart up to one chance match in some thousand.

    Like the number of shuffle partitions, the number of keys they tell apart grows with the input.
    """
    return 32 + int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")).bit_length()


def _pack(values: np.ndarray, ascending: bool) -> bytes:
    """Values with equal bytes side by side, ascending ones as differences, which the exchange compresses well."""
    held = np.diff(values, prepend=values.dtype.type(0)) if ascending else np.ascontiguousarray(values)
    return held.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def _unpack(packed: bytes, dtype, ascending: bool) -> np.ndarray:
    planes = np.frombuffer(packed, np.uint8).reshape(np.dtype(dtype).itemsize, -1)
    held = np.ascontiguousarray(planes.T).view(dtype).ravel()
    return np.cumsum(held, dtype=dtype) if ascending else held


def group_starts(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values starts."""
    return np.flatnonzero(np.r_[True, values[1:] != values[:-1]]) if len(values) else np.zeros(0, np.int64)


class _Groups:
    """Entries (key, document, flag) in key order, grouped by key."""

    def __init__(self, keys: np.ndarray, docs: np.ndarray, flags: np.ndarray, few: int):
        order = np.lexsort((docs, keys)) if few > 1 else np.argsort(keys, kind="stable")
        self.keys, self.docs, self.flags = keys[order], docs[order], flags[order]
        del keys, docs, flags, order
        if few > 1:  # a document counts once
            new = np.r_[True, (self.keys[1:] != self.keys[:-1]) | (self.docs[1:] != self.docs[:-1])][: len(self.keys)]
            self.keys, self.docs, self.flags = self.keys[new], self.docs[new], self.flags[new]
        self.starts = group_starts(self.keys)
        self.sizes = np.diff(np.r_[self.starts, len(self.keys)])
        if len(self.starts):
            self.lowest = np.minimum.reduceat(self.docs, self.starts)
            self.several = np.maximum.reduceat(self.docs, self.starts) != self.lowest
            self.flagged = np.logical_or.reduceat(self.flags, self.starts)
            self.crowded = self.sizes > few

    def reported(self, rule: str, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(documents, keys, smallest ids) that the rule reports of the chosen groups."""
        several = (self.several | (self.sizes > 1)) if rule == REPEATED else self.several
        found = np.repeat(several & chosen, self.sizes)
        firsts = np.repeat(self.lowest, self.sizes)
        if rule == LATER:
            found &= self.docs > firsts
        keys = self.keys << np.uint64(1) | np.repeat(self.crowded | self.flagged, self.sizes) if rule == SHARED else self.keys
        return self.docs[found], keys[found], firsts[found]

    def thinned(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The entries with one, of the smallest document, for each crowded key."""
        stays = np.repeat(~self.crowded, self.sizes)
        stays[self.starts] = True
        docs, flags = self.docs.copy(), self.flags.copy()
        docs[self.starts[self.crowded]] = self.lowest[self.crowded]
        flags[self.starts[self.crowded]] = self.flagged[self.crowded]
        return self.keys[stays], docs[stays], flags[stays]


def shared_keys(
    docs: DataFrame, keys_of: KeysOf, rule: str, exact: bool = False, few: int = 1, column: str = "text", firsts: bool = False
) -> DataFrame:
    """Keys that documents share: one row per document with doc_id and found (see :func:`found_values`).

    ``docs`` has doc_id (rows without one are ignored; rows with the same one
    are one document), ``column`` (binary, not null), by whose length slices are
    cut, and what else ``keys_of`` reads. Unless ``exact``, only the first
    :func:`key_bits` bits of the keys are compared and reported, which suits a
    filter; ``SHARED``, whose keys are counted, always takes 62 bits. With ``firsts`` the smallest ids that share a key with the document
    are reported instead of the keys.

    For ``SHARED``, a reported key is doubled, plus 1 if more than ``few``
    documents hold it, and a document's number of distinct keys is reported
    with ``COUNT_MARK``, also if it shares none.
    """
    groups_of_docs = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranges = RANGES_PER_PARTITION * groups_of_docs
    bits = _SHARED_BITS if rule == SHARED else 64 if exact else key_bits(docs)
    bounds = np.array([-(-(number << bits) // ranges) for number in range(ranges)], np.uint64)

    def replies(docs: np.ndarray, values: np.ndarray) -> pd.DataFrame:
        """One row per group of documents."""
        target = docs % groups_of_docs
        order = np.lexsort((values, docs, target))
        docs, values, target = docs[order], values[order], target[order]
        starts = group_starts(target)
        ends = np.r_[starts[1:], len(target)]
        return pd.DataFrame({
            "place": target[starts].astype(np.int32),
            "docs": [_pack(docs[a:b], True) for a, b in zip(starts, ends)],
            "keys": [_pack(values[a:b], False) for a, b in zip(starts, ends)],
            "members": None,
        })

    def deal(batches):
        for rows in document_slices(batches, column):
            ids, place = np.unique(rows["doc_id"].to_numpy(np.int64), return_inverse=True)
            keys, owners, flags = keys_of(rows)
            keys = keys >> np.uint64(64 - bits)
            flags = np.zeros(len(keys), bool) if flags is None else flags
            groups = _Groups(keys, place[owners], flags, few)
            if rule == SHARED:
                counts = np.bincount(groups.docs, minlength=len(ids)).astype(np.uint64)
                yield replies(ids, counts | COUNT_MARK)
            if not len(groups.keys):
                continue
            # Within a slice a match counts as flagged: filters are followed by an exact step.
            found, values, lowest = groups.reported(rule, groups.crowded)
            if len(found):
                yield replies(ids[found], ids[lowest].astype(np.uint64) if firsts else values)
            if rule == SHARED:
                groups.flagged |= groups.crowded
            keys, owners, flags = groups.thinned()
            cuts = np.r_[np.searchsorted(keys, bounds), len(keys)]
            full = np.flatnonzero(cuts[1:] > cuts[:-1])
            rows = []
            for r in full:
                here = slice(cuts[r], cuts[r + 1])
                present = np.flatnonzero(np.bincount(owners[here], minlength=len(ids)))
                members = np.searchsorted(present, owners[here]).astype(np.uint16) | flags[here] * _FLAG
                rows.append((r, _pack(ids[present], True), _pack(keys[here], True), _pack(members, False)))
            yield pd.DataFrame(rows, columns=["place", "docs", "keys", "members"]).astype({"place": np.int32})

    def gather(batches):
        keys, owners, flags = [], [], []
        for batch in batches:
            ready = batch["members"].isna()
            if ready.any():
                yield batch[ready]
            for row in batch[~ready].itertuples():
                members = _unpack(row.members, np.uint16, False)
                keys.append(_unpack(row.keys, np.uint64, True))
                owners.append(_unpack(row.docs, np.int64, True)[members & ~_FLAG])
                flags.append(members >= _FLAG)
        if keys:
            groups = _Groups(np.concatenate(keys), np.concatenate(owners), np.concatenate(flags), few)
            found, values, lowest = groups.reported(rule, groups.flagged if rule == FLAGGED else np.ones(len(groups.starts), bool))
            if len(found):
                yield replies(found, lowest.astype(np.uint64) if firsts else values)

    def collect(batches):
        docs, values = [], []
        for batch in batches:
            for row in batch.itertuples():
                docs.append(_unpack(row.docs, np.int64, True))
                values.append(_unpack(row.keys, np.uint64, False))
        if docs:
            docs, values = np.concatenate(docs), np.concatenate(values)
            order = np.lexsort((values, docs))
            docs, values = docs[order], values[order]
            starts = group_starts(docs)
            ends = np.r_[starts[1:], len(docs)]
            for at in range(0, len(starts), 5000):
                part = slice(at, at + 5000)
                yield pd.DataFrame({"doc_id": docs[starts[part]], "found": [np.unique(values[a:b]).tobytes() for a, b in zip(starts[part], ends[part])]})

    schema = "place int, docs binary, keys binary, members binary"
    dealt = bound_batches(docs).filter(F.col("doc_id").isNotNull()).mapInPandas(frugal(deal), schema)
    gathered = dealt.repartitionById(ranges, "place").mapInPandas(frugal(gather), schema)
    return gathered.repartitionById(groups_of_docs, "place").mapInPandas(frugal(collect), "doc_id long, found binary")


def found_values(found: bytes | None) -> np.ndarray:
    """Ascending distinct values of a ``found`` column; none for null."""
    return np.frombuffer(found or b"", np.uint64)


def contains(ascending: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Which of ``values`` are among the ascending ones."""
    if not len(ascending):
        return np.zeros(len(values), bool)
    place = np.minimum(np.searchsorted(ascending, values), len(ascending) - 1)
    return ascending[place] == values
