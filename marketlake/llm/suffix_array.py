"""Sorted suffixes of texts by two-stage sorting, and the windows that stand in several places.

Only suffixes that are smaller than their successor (the suffix one byte later)
are sorted directly. The rest are induced: a scan over the buckets of first
bytes, in ascending order, puts the predecessor of every suffix it meets at the
next free place of its own bucket.
"""

from __future__ import annotations

import numpy as np


def _next_marked(marked: np.ndarray) -> np.ndarray:
    """For each position, the first marked one from it on; the length if there is none."""
    places = np.where(marked, np.arange(len(marked)), len(marked))
    return np.minimum.accumulate(places[::-1])[::-1]


def sorted_windows(texts: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
    """The windows of ``width`` bytes of all texts in the order of their suffixes.

    Returns the start of each window in the joined texts, and for each whether
    its common prefix with the window before reaches ``width``. Suffixes end
    with their text and are ordered by their first ``width`` bytes at least.
    """
    joined = b"".join(texts)
    total = len(joined)
    data = np.frombuffer(joined, np.uint8)
    lengths = np.array([len(text) for text in texts], np.int64)
    ends = np.cumsum(lengths)
    end_of = np.repeat(ends, lengths)
    places = np.arange(total)
    if not total:
        return places, np.zeros(0, bool)

    # A suffix is smaller than its successor if the next different byte is larger; the end of a text is smallest.
    step = np.zeros(total, np.int64)
    step[:-1] = np.sign(data[1:].astype(np.int64) - data[:-1])
    step[ends[lengths > 0] - 1] = -1
    small = step[_next_marked(step != 0)] > 0

    # What is ordered: every start of a window, and what its order derives from, up to the next small suffix.
    starts = places + width <= end_of
    last_start = np.maximum(end_of - width, 0)
    reach = np.minimum(np.r_[_next_marked(small), total][last_start], end_of)
    wanted = (places <= reach) & (end_of - (ends - lengths).repeat(lengths) >= width)

    # Suffixes that start with the same two bytes are sorted at a time, which bounds the copies that are compared.
    direct = np.flatnonzero(small & wanted)
    pairs = data[direct].astype(np.int64) << 8 | data[direct + 1]
    order = np.argsort(pairs, kind="stable")
    direct, pairs = direct[order], pairs[order]
    cuts = np.flatnonzero(np.r_[True, pairs[1:] != pairs[:-1]]) if len(pairs) else []
    for a, b in zip(cuts, [*cuts[1:], len(pairs)]):
        same = direct[a:b]
        spelled = [joined[start:stop] for start, stop in zip(same.tolist(), np.minimum(same + width, end_of[same]).tolist())]
        direct[a:b] = same[sorted(range(b - a), key=spelled.__getitem__)]
    direct_starts = np.searchsorted(data[direct], np.arange(257))

    large = wanted & ~small
    first_of_text = np.zeros(total + 1, bool)
    first_of_text[ends - lengths] = True
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]

    def induce(met: np.ndarray, beyond: int) -> np.ndarray:
        """Deal the large predecessors of the met suffixes to their buckets; returns those of bucket ``beyond``."""
        before = met[~first_of_text[met]] - 1
        before = before[large[before]]
        firsts = data[before]
        order = np.argsort(firsts, kind="stable")
        before, firsts = before[order], firsts[order]
        cuts = np.flatnonzero(np.r_[True, firsts[1:] != firsts[:-1]]) if len(firsts) else []
        same = before[:0]
        for a, b in zip(cuts, [*cuts[1:], len(firsts)]):
            if firsts[a] == beyond:
                same = before[a:b]
            else:
                waiting[firsts[a]].append(before[a:b])
        return same

    # The empty suffixes at the ends of the texts come first of all.
    tails = ends[(lengths >= width)] - 1
    tails = tails[large[tails]]
    for first in np.unique(data[tails]):
        waiting[first].append(tails[data[tails] == first])
    ordered = []
    for first in range(256):
        wave = np.concatenate([*waiting[first], places[:0]])
        while len(wave):
            ordered.append(wave)
            wave = induce(wave, first)
        own = direct[direct_starts[first] : direct_starts[first + 1]]
        ordered.append(own)
        induce(own, -1)
    ordered = np.concatenate(ordered)
    ordered = ordered[starts[ordered]]
    listed = ordered.tolist()
    reaches = [joined[a : a + width] == joined[b : b + width] for a, b in zip(listed, listed[1:])]
    return ordered, np.array([False, *reaches][: len(listed)], bool)


def repeated_windows(texts: list[bytes], places: np.ndarray, width: int, firsts: np.ndarray | None = None) -> np.ndarray | tuple[np.ndarray, np.ndarray]:
    """Marks, over the joined texts, the starts of windows that stand in two places or more.

    ``places`` tells in how many places each text stands. With ``firsts``, the
    first place of each text as (document, offset), a second result marks the
    repeated windows that stand nowhere before their text's first place.
    """
    ordered, reaches = sorted_windows(texts, width)
    marked = np.zeros(sum(map(len, texts)), bool)
    leading = marked.copy()
    if len(ordered):
        groups = np.flatnonzero(~reaches)
        counts = np.repeat(places, [len(text) for text in texts])[ordered]
        several = np.add.reduceat(counts, groups) > 1
        sizes = np.diff(np.r_[groups, len(ordered)])
        ordered, sizes = ordered[np.repeat(several, sizes)], sizes[several]
        marked[ordered] = True
        if firsts is not None and len(ordered):
            ends = np.cumsum([len(text) for text in texts])
            owner = np.searchsorted(ends, ordered, side="right")
            offset = firsts[owner, 1] + ordered - np.r_[0, ends[:-1]][owner]
            rank = np.empty(len(ordered), np.int64)
            rank[np.lexsort((offset, firsts[owner, 0]))] = np.arange(len(ordered))
            leading[ordered] = rank == np.repeat(np.minimum.reduceat(rank, np.cumsum(sizes) - sizes), sizes)
    return marked if firsts is None else (marked, leading)
