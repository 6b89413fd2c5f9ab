"""Document fingerprints from Lempel-Ziv phrases.

A text is parsed into phrases as a dictionary compressor does: each phrase is
the shortest piece that the dictionary does not hold yet, and joins it. Texts
that compress well together share many phrases. The fingerprint is the
minimum-hash signature of the phrase set: the phrase hashes are dealt into
``SLOTS`` slots and each slot keeps its smallest one. The share of equal slots
estimates the Jaccard similarity of the phrase sets.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from marketlake.llm.stages import bound_batches
from marketlake.llm.texts import scramble, slices, word_hashes

# Slots of a fingerprint; the estimate's standard error is about 0.5 / sqrt(SLOTS).
SLOTS = 64

# Hexadecimal digits per slot. Different phrases agree by chance once in 65,536.
_SLOT_DIGITS = 4


def phrases(text: bytes) -> list[bytes]:
    """Distinct dictionary phrases of a text, in order; a piece left at the end is none."""
    seen: set[bytes] = set()
    found, start = [], 0
    for end in range(1, len(text) + 1):
        piece = text[start:end]
        if piece not in seen:
            seen.add(piece)
            found.append(piece)
            start = end
    return found


def signature(parsed: list[bytes]) -> str:
    """Fingerprint of a phrase list: the low digits of each slot's smallest hash; ``-`` marks empty slots."""
    hashes = scramble(word_hashes(parsed))
    smallest = np.full(SLOTS, np.iinfo(np.uint64).max, np.uint64)
    np.minimum.at(smallest, (hashes % np.uint64(SLOTS)).astype(np.int64), hashes // np.uint64(SLOTS))
    return "".join("-" * _SLOT_DIGITS if value == np.iinfo(np.uint64).max else f"{int(value) & 0xFFFF:04x}" for value in smallest)


@F.pandas_udf(StringType())
def fingerprint_text(texts: pd.Series) -> pd.Series:
    """Fingerprints of texts given as UTF-8 bytes; null counts as empty."""
    return pd.Series([signature(phrases(text)) for _, held in slices(texts) for text in held], dtype=object)


def fingerprint(docs: DataFrame, columns: dict[str, str]) -> DataFrame:
    """``docs`` with a fingerprint column for each named text column (result name: text column).

    Equal texts have equal fingerprints. Every row is kept; columns of the
    result names are replaced.
    """
    return bound_batches(docs).withColumns({name: fingerprint_text(F.col(text).cast("binary")) for name, text in columns.items()})


def likeness(one: Column, other: Column) -> Column:
    """Share of agreeing slots, from 0 to 1, among those that either fingerprint fills.

    Two empty texts are alike (1); null stays null.
    """
    slot = lambda text, place: F.substring(text, place * _SLOT_DIGITS + 1, F.lit(_SLOT_DIGITS))
    empty, places = F.lit("-" * _SLOT_DIGITS), F.sequence(F.lit(0), F.lit(SLOTS - 1))
    filled = F.filter(places, lambda place: (slot(one, place) != empty) | (slot(other, place) != empty))
    equal = F.filter(filled, lambda place: slot(one, place) == slot(other, place))
    return F.when(one.isNotNull() & other.isNotNull(), F.when(F.size(filled) == 0, 1.0).otherwise(F.size(equal) / F.size(filled)))
