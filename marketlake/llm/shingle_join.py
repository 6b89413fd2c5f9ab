"""Joining documents whose word n-grams overlap (Jaccard similarity), and the groups that the links form.

The overlap counts are a sparse matrix product: documents by n-grams, times its
transpose. It is computed in blocks, and most of it is never touched:

* An n-gram of one document alone adds to no overlap. Only the shared ones are
  kept, and a document that has too few of them for its size is settled.
* Two similar documents share one of the rarest n-grams of each, whose number
  follows from the size and the similarity. Documents connected by such n-grams
  form a candidate group; different groups have no links between them.
* A large group is cut by document size, as similar documents have similar
  sizes, and then by hash, so that every task multiplies two bounded blocks.
* Inside a pair of blocks a product row is skipped once its document and all
  that are left are connected. A group of copies costs one row.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.components import connected_components
from marketlake.llm.shared_keys import COUNT_MARK, REPEATED, SHARED, found_values, shared_keys
from marketlake.llm.stages import stored, unused_name
from marketlake.llm.texts import scramble, window_hashes, windows_within, word_hashes, words_of

# Words of a shingle, and the similarity in percent from which on documents are linked.
SHINGLE_WORDS = 4
SIMILAR_PERCENT = 85

# Documents per slice that may share an n-gram before it counts as frequent.
_FEW = 15

# Entries (document, n-gram) of a block, about.
BLOCK_ENTRIES = 500_000

_CROWDED = np.uint64(1)


def _shingle_keys(width: int):
    """Hashes of the shingles of every text; a text with fewer words is one shingle as a whole."""

    def keys_of(rows: pd.DataFrame):
        words, counts = words_of([text.lower() for text in rows["text"]])
        hashes = word_hashes(words)
        owner = np.repeat(np.arange(len(rows)), counts)
        inside = np.flatnonzero(windows_within(counts, width))
        keys, owners = [window_hashes(hashes, width)[inside]], [owner[inside]]
        begins = np.cumsum(counts) - counts
        for length in range(1, width):
            short = np.flatnonzero(counts == length)
            at = begins[short]
            keys.append(scramble(window_hashes(hashes, length)[at] + np.uint64(length)) if len(short) else hashes[:0])
            owners.append(short)
        return np.concatenate(keys), np.concatenate(owners), None

    return keys_of


def _least_overlap(size: np.ndarray | int, percent: int):
    """Shingles that a document of this size shares with any document it is linked to, at least."""
    return -(-size * percent // 100)


def _shortlist(percent: int):
    """Documents with enough shared shingles, these shingles, and the rarest of them that a link must touch."""

    def pick(batches):
        for batch in batches:
            out = []
            for doc_id, found in zip(batch["doc_id"], batch["found"]):
                values = found_values(found)
                size = int(values[-1] ^ COUNT_MARK)
                shared = values[:-1]
                # Shingles of no other document are the rarest; they come first and match nothing.
                rarest = size - _least_overlap(size, percent) + 1 - (size - len(shared))
                if rarest <= 0 or not len(shared):
                    out.append((doc_id, size, None, None))
                    continue
                keys = shared >> _CROWDED
                order = np.lexsort((keys, shared & _CROWDED))
                out.append((doc_id, size, keys.tobytes(), scramble(keys[order[:rarest]]).tobytes()))
            yield pd.DataFrame(out, columns=["doc_id", "size", "shared", "rarest"])

    return pick


def _given_keys(rows: pd.DataFrame):
    keys = [np.frombuffer(held, np.uint64) for held in rows["rarest"]]
    return np.concatenate(keys), np.repeat(np.arange(len(rows)), [len(k) for k in keys]), None


def link_similar(sizes: np.ndarray, sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each document, the position of the first one that links connect it to.

    ``sets`` holds the distinct shared shingles of each document, ``sizes`` the
    numbers of all its shingles. Every pair is either multiplied out or already
    connected.
    """
    count = len(sets)
    group, left = np.arange(count), np.ones(count, bool)
    keys = np.concatenate(sets)
    rows = np.repeat(np.arange(count), [len(held) for held in sets])
    order = np.argsort(keys, kind="stable")
    column = np.empty(len(keys), np.int64)
    column[order] = np.cumsum(np.r_[False, np.diff(keys[order]) != 0][: len(keys)])
    column_size = np.bincount(column)
    column_start = np.cumsum(column_size) - column_size
    holders, row_end = rows[order], np.cumsum([len(held) for held in sets])
    while True:
        open_ = np.flatnonzero(left)
        sizes_of_groups = np.bincount(group[open_], minlength=count)
        largest = int(sizes_of_groups.argmax())
        outside = open_[group[open_] != largest]
        if not len(outside):
            return group
        row = outside[0]
        left[row] = False
        columns = column[row_end[row] - len(sets[row]) : row_end[row]]
        lengths = column_size[columns]
        entry = np.repeat(column_start[columns] - (np.cumsum(lengths) - lengths), lengths) + np.arange(lengths.sum())
        overlap = np.bincount(holders[entry], minlength=count)
        overlap[row] = sizes[row]
        linked = 100 * overlap >= percent * (sizes[row] + sizes - overlap)
        merged = np.unique(group[linked])
        group[np.isin(group, merged)] = merged[0]


def _blocks(documents: DataFrame, percent: int, entries: int) -> DataFrame:
    """``documents`` (doc_id, size, candidates, n_shared) dealt to pairs of blocks: doc_id and pair.

    A group of candidates below ``entries`` is one block. The classes of a
    larger one are a bit wider than the ratio of sizes that a link allows, so
    links stay within a class or join neighbours.
    """
    width = -math.log(percent / 100) * 1.001 + 1e-9
    totals = documents.groupBy("candidates").agg(F.sum("n_shared").alias("total"), F.count("*").alias("members")).filter("members > 1")
    classed = documents.join(totals, "candidates").withColumn(
        "class", F.when(F.col("total") > entries, F.floor(F.log(F.col("size").cast("double")) / width)).otherwise(F.lit(0))
    )
    parts = classed.groupBy("candidates", "class").agg(F.ceil(F.sum("n_shared") / entries).alias("parts"))
    blocks = parts.select("candidates", "class", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1)).alias("part"))
    one, other = blocks.alias("one"), blocks.alias("other")
    near = (F.col("one.candidates") == F.col("other.candidates")) & (F.col("other.class") - F.col("one.class")).isin(0, 1)
    ordered = F.struct("one.class", "one.part") <= F.struct("other.class", "other.part")
    pairs = one.join(other, near & ordered).select(
        F.col("one.candidates").alias("candidates"),
        F.explode(F.array_distinct(F.array(F.struct("one.class", "one.part"), F.struct("other.class", "other.part")))).alias("block"),
        F.struct("one.candidates", "one.class", "one.part", F.col("other.class").alias("class_2"), F.col("other.part").alias("part_2")).alias("pair"),
    )
    placed = classed.join(parts, ["candidates", "class"]).withColumn("block", F.struct("class", F.pmod(F.xxhash64("doc_id"), "parts").alias("part")))
    return placed.join(pairs, ["candidates", "block"]).select("doc_id", "pair")


def join_similar(docs: DataFrame, width: int = SHINGLE_WORDS, percent: int = SIMILAR_PERCENT, entries: int = BLOCK_ENTRIES) -> DataFrame:
    """``docs`` with n_shingles and component_id, the smallest doc_id that links lead to.

    A document's set holds its distinct runs of ``width`` words, with A to Z in
    lower case; fewer words are one run. Two documents are linked when their
    sets' intersection has at least ``percent`` % of the size of their union. A
    text without words, also null, has an empty set and is linked with nothing.
    Rows that repeat a doc_id are one document and expected to repeat its text;
    a row without doc_id has no component and null sizes. All rows and other
    columns are kept; columns of the result names are replaced.
    """
    texts = docs.select("doc_id", F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text"))
    shared = shared_keys(texts, _shingle_keys(width), SHARED, few=_FEW)
    listed = stored(shared.mapInPandas(_shortlist(percent), "doc_id long, size long, shared binary, rarest binary"))

    # Of documents with the same set only the first is compared.
    open_ = listed.filter(F.col("shared").isNotNull())
    same_set = F.sha2(F.concat("shared", F.col("size").cast("string").cast("binary")), 256)
    whole = F.octet_length("shared") / 8 == F.col("size")
    twins = open_.filter(whole).groupBy(same_set.alias("set")).agg(F.min("doc_id").alias("first"))
    copies = stored(open_.filter(whole).select("doc_id", same_set.alias("set")).join(twins, "set").filter("doc_id > first").select("doc_id", "first"))

    touching = shared_keys(open_.select("doc_id", "rarest"), _given_keys, REPEATED, column="rarest", firsts=True)
    met = touching.mapInPandas(_meetings, "a long, b long")
    candidates = connected_components(met).withColumnsRenamed({"node": "doc_id", "component": "candidates"})
    compared = open_.join(copies, "doc_id", "left_anti").join(candidates, "doc_id")
    sized = compared.select("doc_id", "size", "candidates", (F.octet_length("shared") / 8).cast("long").alias("n_shared"))
    blocks = _blocks(stored(sized), percent, entries)

    def multiply(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("doc_id", ignore_index=True)
        ids = rows["doc_id"].to_numpy(np.int64)
        first = ids[link_similar(rows["size"].to_numpy(np.int64), [np.frombuffer(held, np.uint64) for held in rows["shared"]], percent)]
        return pd.DataFrame({"a": ids, "b": first})[ids != first]

    links = open_.select("doc_id", "size", "shared").join(blocks, "doc_id").groupBy("pair").applyInPandas(multiply, "a long, b long")
    groups = connected_components(links.union(copies))
    doc = unused_name(docs, "doc")
    result = listed.select("doc_id", "size").join(groups, F.col("doc_id") == F.col("node"), "left").select(
        F.col("doc_id").alias(doc), F.col("size").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id")
    )
    kept = docs.drop("n_shingles", "component_id")
    return kept.join(result, F.col("doc_id") == F.col(doc), "left").drop(doc)


def _meetings(batches):
    """Pairs of each document with the smallest ones that share a key with it."""
    for batch in batches:
        values = [found_values(found).astype(np.int64) for found in batch["found"]]
        yield pd.DataFrame({"a": np.repeat(batch["doc_id"].to_numpy(np.int64), [len(held) for held in values]), "b": np.concatenate([*values, np.zeros(0, np.int64)])})
