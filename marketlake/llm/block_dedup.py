"""Removing word sequences that an earlier document already holds.

The corpus is indexed by fixed blocks: each document is cut into
non-overlapping blocks of ``width // 2 + 1`` words. A repeat of ``width`` words
always covers one whole block of the document it comes from, wherever it
stands in the other. So every document probes the index with every rolling
window of a block's length, and the hits are extended to exact repeats of
``width`` words: the windows around a hit are compared in full. Runs of such
windows make up the maximal repeats.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.shared_keys import FLAGGED, LATER, contains, document_slices, found_values, key_bits, shared_keys
from marketlake.llm.stages import stored
from marketlake.llm.texts import window_hashes, windows_within, word_hashes, words_of

# Words of a repeat that is removed.
REPEAT_WORDS = 13


def covered(starts: np.ndarray, width: int, total: int) -> np.ndarray:
    """Marks the ``width`` places from each start on."""
    steps = np.zeros(total + width + 1, np.int64)
    steps[: total + 1] = np.bincount(starts, minlength=total + 1)
    steps[width:] -= steps[:-width].copy() if width else 0
    return np.cumsum(steps)[:total] > 0


def _block_keys(width: int):
    """Rolling windows of a block's length; those where a block of the index starts are flagged."""

    def keys_of(rows: pd.DataFrame):
        words, counts = words_of(list(rows["text"]))
        owner = np.repeat(np.arange(len(rows)), counts)
        inside = np.flatnonzero(windows_within(counts, width))
        offset = inside - np.repeat(np.cumsum(counts) - counts, counts)[inside]
        return window_hashes(word_hashes(words), width)[inside], owner[inside], offset % width == 0

    return keys_of


def _repeat_keys(width: int, block: int, bits: int):
    """Windows of ``width`` words that hold a block which was hit."""

    def keys_of(rows: pd.DataFrame):
        words, counts = words_of(list(rows["text"]))
        hashes, ends = word_hashes(words), np.cumsum(counts)
        keys, owners = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for place, (end, count, found) in enumerate(zip(ends, counts, rows["found"])):
            own = hashes[end - count : end]
            hit = np.flatnonzero(contains(found_values(found), window_hashes(own, block) >> np.uint64(64 - bits)))
            # A window that starts up to width - block words before the block holds it.
            slack = width - block
            near = np.flatnonzero(covered(hit, slack + 1, count + slack)[slack : slack + max(0, count - width + 1)])
            keys.append(window_hashes(own, width)[near])
            owners.append(np.full(len(near), place))
        return np.concatenate(keys), np.concatenate(owners), None

    return keys_of


def remove_repeats(docs: DataFrame, width: int = REPEAT_WORDS) -> DataFrame:
    """``docs`` (doc_id, text) with each word removed that lies in a repeat from a document with a smaller doc_id.

    A repeat is a run of ``width`` words of one document that also starts in
    the other. Repeats are judged on the input texts, not on what is left.
    Returns doc_id, n_words, n_removed and kept_text (the kept words joined by
    one space), one row per input row; other columns are ignored. Rows with the
    same doc_id are no earlier documents of each other, a row without doc_id is
    compared with nothing, and null texts are empty.
    """
    block = width // 2 + 1
    bits = key_bits(docs)
    texts = docs.select("doc_id", F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text"))
    hits = stored(shared_keys(texts, _block_keys(block), FLAGGED))
    repeats = stored(shared_keys(texts.join(hits, "doc_id"), _repeat_keys(width, block, bits), LATER, exact=True))

    def cut(batches):
        for rows in document_slices(batches):
            out = []
            for doc_id, text, found in zip(rows["doc_id"], rows["text"], rows["found"]):
                words = text.split()
                total = len(words)
                if found is not None:
                    starts = np.flatnonzero(contains(found_values(found), window_hashes(word_hashes(words), width)))
                    words = [words[place] for place in np.flatnonzero(~covered(starts, width, total))]
                out.append((doc_id, total, total - len(words), b" ".join(words).decode()))
            yield pd.DataFrame(out, columns=["doc_id", "n_words", "n_removed", "kept_text"]).astype({"doc_id": "Int64"})

    return texts.join(repeats, "doc_id", "left").mapInPandas(cut, "doc_id long, n_words long, n_removed long, kept_text string")
