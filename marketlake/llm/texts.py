"""Words, lines and hashes of texts, shared by the text operators.

Texts reach the Python workers as UTF-8 bytes. A word is a run of bytes that
are neither the space nor one of tab, line feed, vertical tab, form feed and
carriage return, which is how ``bytes.split()`` cuts.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

# The word pattern for Spark's regular expressions.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Texts are handled in slices of about this many bytes, which bounds the
# memory that their words take in a worker.
SLICE_BYTES = 4 << 20

# Most times its size that a packed text may grow again, which bounds what a batch of packed texts takes in a worker.
_MOST_GROWTH = 8

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def slices(texts: Iterable[bytes | None], limit: int = SLICE_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """(position of the first text, texts) in slices of about ``limit`` bytes; null counts as empty."""
    start, held, size = 0, [], 0
    for position, text in enumerate(texts):
        held.append(text or b"")
        size += len(held[-1])
        if size >= limit:
            yield start, held
            start, held, size = position + 1, [], 0
    if held:
        yield start, held


def _pack(text: bytes) -> bytes:
    packed = zlib.compress(text, 1)
    return packed if len(packed) * _MOST_GROWTH >= len(text) else zlib.compress(text, 0)


@F.pandas_udf(BinaryType())
def packed(texts: pd.Series) -> pd.Series:
    """Texts, given as UTF-8 bytes, compressed one by one for a shuffle; null counts as empty."""
    return pd.Series([_pack(text or b"") for text in texts], dtype=object)


@F.pandas_udf(StringType())
def unpacked(texts: pd.Series) -> pd.Series:
    """The texts that ``packed`` compressed; null stays null."""
    return pd.Series([None if text is None else zlib.decompress(text).decode() for text in texts], dtype=object)


def scramble(values: np.ndarray) -> np.ndarray:
    """A one-to-one mapping of 64-bit values that spreads every input bit over all output bits."""
    values = values.astype(np.uint64, copy=True)
    values ^= values >> np.uint64(33)
    values *= np.uint64(0xFF51AFD7ED558CCD)
    values ^= values >> np.uint64(33)
    values *= np.uint64(0xC4CEB9FE1A85EC53)
    values ^= values >> np.uint64(33)
    return values


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each word."""
    if not words:
        return np.zeros(0, np.uint64)
    held = np.empty(len(words), object)
    held[:] = words
    return pd.util.hash_array(held, categorize=False)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of each run of ``width`` consecutive values, in order; one value fewer per extra width."""
    count = max(0, len(hashes) - width + 1)
    out = np.zeros(count, np.uint64)
    for offset in range(width):
        out = out * _ODD_MULTIPLIER + hashes[offset : offset + count]
    return scramble(out)


def words_of(texts: list[bytes]) -> tuple[list[bytes], np.ndarray]:
    """All words of the texts one after another, and the number of words in each text."""
    words: list[bytes] = []
    counts = np.zeros(len(texts), np.int64)
    for position, text in enumerate(texts):
        cut = text.split()
        counts[position] = len(cut)
        words += cut
    return words, counts


def windows_within(counts: np.ndarray, width: int) -> np.ndarray:
    """Marks the windows over the joined words of several texts that lie inside one text."""
    total = int(counts.sum())
    ends = np.repeat(np.cumsum(counts), counts)
    starts = np.arange(max(0, total - width + 1))
    return starts + width <= ends[: len(starts)]
