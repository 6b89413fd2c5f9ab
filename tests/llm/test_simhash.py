"""SimHash fingerprints and their groups against direct versions, on rows made for the tests."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash

from marketlake.llm.simhash import add_fingerprints, band_masks, bit_planes, close_pairs, link_fingerprints, link_block

SCHEMA = "doc_id long, text string, _print string, component string"


def direct_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
    runs = [" ".join(words[at : at + 4]) for at in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(run.encode(), 42) for run in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes))


def direct_groups(prints: dict[int, int], radius: int) -> dict[int, int]:
    group = {doc: doc for doc in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            low = min(group[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= radius)
            changed |= low < group[a]
            group[a] = min(low, group[a])
    return group


def scattered(seed: int, count: int) -> np.ndarray:
    """Random fingerprints, half of them a few bits away from another."""
    draw = np.random.default_rng(seed)
    values = draw.integers(0, 2**64, count, dtype=np.uint64)
    for at in range(count // 2, count):
        values[at] = values[draw.integers(0, at)]
        for bit in draw.choice(64, draw.integers(0, 7), replace=False):
            values[at] ^= np.uint64(1) << np.uint64(bit)
    return values


@pytest.mark.parametrize("radius", [0, 1, 3, 4, 7])
def test_pairs_within_the_radius_are_found(radius):
    values = scattered(radius, 300)
    a, b = close_pairs(values, bit_planes(values), radius)
    inside = b < len(values)
    distances = np.bitwise_count(values[:, None] ^ values[None, :])
    assert set(zip(a[inside].tolist(), b[inside].tolist())) == set(zip(*(axis.tolist() for axis in np.nonzero(distances <= radius))))


def test_links_of_two_blocks_connect_what_their_pairs_connect():
    values = scattered(9, 700)
    one, other = values[::2], values[1::2]
    a, b = link_block(one, other, 4)
    joined = np.concatenate([one, other])
    direct = {(x, len(one) + y) for x, y in zip(*np.nonzero(np.bitwise_count(one[:, None] ^ other[None, :]) <= 4))}

    def groups(pairs):
        group = list(range(len(joined)))
        for x, y in pairs:
            low, high = sorted((group[x], group[y]))
            group = [low if held == high else held for held in group]
        return group

    assert groups(zip(a.tolist(), b.tolist())) == groups(direct)
    assert len(a) < len(joined)


@pytest.mark.parametrize("count", [1, 5_000, 300_000, 10**8])
def test_close_fingerprints_agree_in_some_selection_of_bits(count):
    masks = band_masks(count, 4)
    draw = random.Random(count)
    for _ in range(2000):
        changed = sum(1 << bit for bit in draw.sample(range(64), 4))
        assert any(not changed & mask for mask in masks)


def test_near_copies_of_texts_form_groups(spark):
    draw = random.Random(3)
    words = ["Alpha", "beta", "Straße", "漢字", "x", "delta9"]
    texts = [None, "", " \n", "one", "ONE", "one two three", "É é"]
    for _ in range(40):
        text = [draw.choice(words) + str(draw.randrange(50)) for _ in range(draw.randrange(1, 400))]
        texts += [" ".join(text), "\t".join(text).upper(), " ".join(text + ["end"])]
    texts.append("long " * 300_000)
    rows = [(number * 3 - 9, text, "kept", "kept") for number, text in enumerate(texts)]
    prints = {doc: direct_fingerprint(text) for doc, text, *_ in rows}
    groups = direct_groups(prints, 4)
    rows += [rows[5], (None, "one", "kept", None)]  # a repeated row and one without an id
    for limits in ({}, {"bucket": 8, "block": 5}):
        found = link_fingerprints(add_fingerprints(spark.createDataFrame(rows, SCHEMA)).drop("text"), **limits).collect()
        assert len(found) == len(rows)
        assert {row.doc_id: (row.fingerprint % 2**64, row.component_id) for row in found if row.doc_id is not None} == {doc: (prints[doc], groups[doc]) for doc in prints}
        assert all(row._print == "kept" for row in found)
        assert [row.component_id for row in found if row.doc_id is None] == [None]
    assert len(set(groups.values())) < len(groups) - 40


def test_no_documents_give_no_groups(spark):
    empty = link_fingerprints(add_fingerprints(spark.createDataFrame([], SCHEMA)))
    assert empty.collect() == [] and "component_id" in empty.columns
