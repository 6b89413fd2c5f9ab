"""Near copies by SimHash: 64-bit fingerprints of texts, and the groups that close ones form.

Every run of words votes on each bit with the bits of its hash, so texts that
share most of their runs have fingerprints that differ in few bits.

Fingerprints are compared in blocks that lie in memory as bit planes: one
number holds the same bit of 64 fingerprints. The differing bits of 64 pairs
are added up at once by carry-save counters of a few planes, and a group of 64
is left as soon as all its distances are above the radius.

Which blocks meet follows from the radius. If the bits are cut into more bands
than may differ, two close fingerprints agree in some of the bands as a whole.
Each selection of bands deals all fingerprints into buckets, and the number of
bits that it takes grows with the number of fingerprints, so that buckets keep
their size. A bucket that is larger still, of near copies of one text, is cut
into blocks, and every pair of its blocks is a group of its own.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.components import connected_components
from marketlake.llm.stages import bound_batches, lookup, stored, unused_name
from marketlake.llm.texts import slices

BITS = 64

# Words of a run that votes, and the seed of its hash.
SHINGLE_WORDS = 4
HASH_SEED = 42

# Bits in which linked fingerprints may differ.
RADIUS = 4

# Fingerprints of a bucket on average, at most, and of a block.
BUCKET_PRINTS = 2_000
BLOCK_PRINTS = 4_000

# Runs whose hashes are held at a time, fingerprints that are compared with a block at a time, and planes between two looks at the counters.
_STEP = 1 << 16
_ROWS = 256
_LOOK = 8

_ALL = np.uint64(0xFFFFFFFFFFFFFFFF)


def fingerprint(text: bytes, width: int = SHINGLE_WORDS) -> int:
    """The fingerprint of a text: a bit is set if it is set in more than half of the hashes of its runs of words.

    A to Z count as lower case. Fewer words than ``width`` are one run, and a text without words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = memoryview(b" ".join(words))
    ends = np.cumsum([len(word) + 1 for word in words]) - 1
    starts = np.r_[0, ends[:-1] + 1]
    width = min(width, len(words))
    runs = len(words) - width + 1
    votes = np.zeros(BITS, np.int64)
    for at in range(0, runs, _STEP):
        spans = zip(starts[at : min(at + _STEP, runs)].tolist(), ends[at + width - 1 : at + width - 1 + _STEP].tolist())
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in spans], "<u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > runs, bitorder="little").view("<u8")[0])


def add_fingerprints(docs: DataFrame, width: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` with ``fingerprint``, a 64-bit number held as a long; a null text counts as empty.

    All rows and other columns are kept; a column of that name is replaced.
    """

    @F.pandas_udf("long")
    def printed(texts: pd.Series) -> pd.Series:
        values = [fingerprint(text, width) for _, held in slices(texts) for text in held]
        return pd.Series(np.array(values, np.uint64).view(np.int64))

    return bound_batches(docs).withColumn("fingerprint", printed(F.col("text").cast("binary")))


def bit_planes(prints: np.ndarray) -> np.ndarray:
    """Plane by plane the bits of the fingerprints, 64 of them in a number; the last number is filled up with zeros."""
    padded = np.zeros(-(-len(prints) // 64) * 64, np.uint64)
    padded[: len(prints)] = prints
    bits = np.unpackbits(padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view(np.uint64)


def close_pairs(rows: np.ndarray, planes: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """(position in ``rows``, position in the planes) of all fingerprints that differ in at most ``radius`` bits.

    The counters of a pair start so that they overflow at ``radius`` + 1. The filling of the last planes counts as zeros.
    """
    levels = radius.bit_length()
    start = (1 << levels) - 1 - radius
    # First every row meets every number of a plane, later only those that are left.
    row, word = np.s_[:, None], np.s_[None, :]
    over = np.zeros((len(rows), planes.shape[1]), np.uint64)
    counters = [np.full(over.shape, _ALL if start >> level & 1 else 0, np.uint64) for level in range(levels)]
    for bit in range(BITS):
        mine = np.where(rows >> np.uint64(bit) & np.uint64(1), _ALL, np.uint64(0))
        carry = planes[bit][word] ^ mine[row]
        for counter in counters:
            held = counter & carry
            counter ^= carry
            carry = held
        over |= carry
        if bit % _LOOK == _LOOK - 1:
            open_ = np.nonzero(over != _ALL)
            if 2 * len(open_[0]) < over.size:
                row, word = open_ if over.ndim == 2 else (row[open_], word[open_])
                over, counters = over[open_], [counter[open_] for counter in counters]
            if not over.size:
                break
    if over.ndim == 2:
        row, word = (place.ravel() for place in np.indices(over.shape))
    near = np.unpackbits((~over).reshape(-1, 1).view(np.uint8), axis=1, bitorder="little")
    group, lane = np.nonzero(near)
    return row[group], 64 * word[group] + lane


def link_block(one: np.ndarray, other: np.ndarray | None, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links (positions in ``one`` followed by ``other``) that connect whatever the close pairs of both blocks connect.

    Without ``other``, the pairs inside ``one``. There are fewer links than fingerprints.
    """
    against = one if other is None else other
    shift = 0 if other is None else len(one)
    planes = bit_planes(against)
    group = np.arange(shift + len(against))
    links = []
    for first in range(0, len(one), _ROWS):
        word = first // 64 if other is None else 0
        a, b = close_pairs(one[first : first + _ROWS], planes[:, word:], radius)
        a, b = a + first, b + 64 * word
        inside = b < len(against)
        a, b = a[inside], b[inside] + shift
        while len(open_ := np.flatnonzero(group[a] != group[b])):
            # Everything that is close to one fingerprint joins its group.
            a, b = a[open_], b[open_]
            joined = np.unique(group[b[a == a[0]]])
            links.append(np.column_stack([np.full(len(joined), group[a[0]]), joined]))
            group[np.isin(group, joined)] = group[a[0]]
    found = np.concatenate([*links, np.zeros((0, 2), np.int64)])
    return found[:, 0], found[:, 1]


def band_masks(count: int, radius: int = RADIUS, bucket: int = BUCKET_PRINTS) -> list[int]:
    """Bits of which close fingerprints agree in at least one selection.

    Each selection has as many bits as spread ``count`` fingerprints over buckets of about ``bucket``.
    """
    wanted = max(0, -(-count // bucket) - 1).bit_length()
    for bands in range(radius + 1, BITS + 1):
        cuts = [BITS * band // bands for band in range(bands + 1)]
        held = [list(range(a, b)) for a, b in zip(cuts, cuts[1:])]
        chosen = [[bit for band in some for bit in band] for some in combinations(held, bands - radius)]
        if min(map(len, chosen)) >= wanted or bands == BITS:
            return sorted({sum(1 << bit for bit in bits[:wanted]) for bits in chosen})
    raise ValueError("the radius must be below the number of bits")


def _pairs_of_blocks(prints: DataFrame, radius: int, bucket: int, block: int) -> DataFrame:
    """``prints`` (node, fingerprint) dealt to pairs of blocks: mask, bucket, one, other, part, node and fingerprint."""
    signed = [mask - (1 << BITS) if mask >> (BITS - 1) else mask for mask in band_masks(prints.count(), radius, bucket)]
    masks = F.array(*[F.lit(mask).cast("long") for mask in signed])
    dealt = prints.select("node", "fingerprint", F.explode(masks).alias("mask"))
    dealt = dealt.withColumn("bucket", F.col("mask").bitwiseAND(F.col("fingerprint")))
    large = stored(dealt.groupBy("mask", "bucket").agg(F.ceil(F.count("*") / block).alias("parts")).filter("parts > 1"))
    placed = dealt.join(lookup(large), ["mask", "bucket"], "left").withColumn("parts", F.coalesce("parts", F.lit(1).cast("long")))
    placed = placed.withColumn("part", F.pmod(F.xxhash64("fingerprint"), "parts"))
    partners = placed.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("with"))
    return partners.select("mask", "bucket", F.least("part", "with").alias("one"), F.greatest("part", "with").alias("other"), "part", "node", "fingerprint")


def link_fingerprints(prints: DataFrame, radius: int = RADIUS, bucket: int = BUCKET_PRINTS, block: int = BLOCK_PRINTS) -> DataFrame:
    """``prints`` (doc_id, fingerprint and any other columns) with component_id, the smallest doc_id that links lead to.

    Fingerprints that differ in at most ``radius`` bits are linked, so equal ones
    always are. A row without doc_id links nothing and has no component; rows that
    repeat a doc_id count as texts of their own. All rows and other columns are
    kept; a column named component_id is replaced. ``prints`` is stored once,
    so leave out columns that are not needed, such as the text. ``bucket`` and
    ``block`` bound the work of a task and do not change the result.
    """
    prints = stored(prints.drop("component_id"))
    nodes = stored(prints.filter("doc_id IS NOT NULL AND fingerprint IS NOT NULL").groupBy("fingerprint").agg(F.min("doc_id").alias("node")))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["part", "fingerprint"], ignore_index=True)
        values, ids = rows["fingerprint"].to_numpy(np.int64).view(np.uint64), rows["node"].to_numpy(np.int64)
        if rows["one"].iat[0] == rows["other"].iat[0]:
            a, b = link_block(values, None, radius)
        else:
            cut = int((rows["part"] == rows["one"]).sum())
            a, b = link_block(values[:cut], values[cut:], radius)
        return pd.DataFrame({"a": ids[a], "b": ids[b]})

    links = _pairs_of_blocks(nodes, radius, bucket, block).groupBy("mask", "bucket", "one", "other").applyInPandas(compare, "a long, b long")
    groups = connected_components(links)
    owner, found = unused_name(prints, "print"), unused_name(prints, "found")
    result = nodes.join(groups, "node", "left").select(F.col("fingerprint").alias(owner), F.coalesce("component", "node").alias(found))
    component = F.when(F.col("doc_id").isNotNull(), F.col(found)).alias("component_id")
    return prints.join(result, F.col("fingerprint") == F.col(owner), "left").select(*prints.columns, component)
