"""The trie of conversations against a direct version, on turns made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from marketlake.llm import prefix_trie as tries

SCHEMA = "conv_id long, turn long, role string, text string, held string"


def direct_nodes(rows, extra_ids=()) -> list[tuple]:
    turns = defaultdict(list, {conv_id: [] for conv_id in extra_ids})
    for conv_id, turn, role, text, _ in rows:
        if conv_id is not None:
            turns[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    whole = {conv_id: tuple((role, text) for _, _, role, text in sorted(held)) for conv_id, held in turns.items()}
    members, ends = defaultdict(list), defaultdict(list)
    for conv_id, path in sorted(whole.items()):
        ends[path].append(conv_id)
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv_id)
    out = []
    for path, held in members.items():
        below = [node for node in members if node[: len(path)] == path]
        inner = {node[:-1] for node in members if node}
        out.append((
            held[0], len(path), members[path[:-1]][0] if path else None, len(held), sum(len(node) == len(path) + 1 for node in below),
            sum(node not in inner for node in below), sum((len(members[node]) - 1) * len(node[-1][1].encode()) for node in below if node),
            hashlib.sha256(",".join(map(str, ends[path])).encode()).hexdigest(),
        ))
    return sorted(out, key=str)


def made_up_turns(seed: int) -> list[tuple]:
    draw = random.Random(seed)
    texts = ["hi", "ünï", "", None, "a longer answer", "ok"]
    rows = []
    for conv_id in range(-3, 120):
        for turn in range(draw.randrange(1, 7)):
            rows.append((conv_id, turn or None, ["user", "assistant", None][turn % 3 if turn else 0], texts[0] if not turn else draw.choice(texts), None))
    return rows + [(None, 1, "user", "hi", None)]


@pytest.mark.parametrize("shard_turns, piece_ids", [(100_000, 50_000), (7, 3)])
def test_nodes_equal_a_direct_version(spark, shard_turns, piece_ids):
    rows = made_up_turns(shard_turns)
    rows += [(1000 + number, turn, "user", "the same", None) for number in range(40) for turn in range(2)]  # equal conversations
    extra = spark.createDataFrame([(5000,), (5001,), (3,), (None,)], "conv_id long")
    found = tries.prefix_trie(spark.createDataFrame(rows, SCHEMA), extra, shard_turns, piece_ids)
    assert sorted(map(tuple, found.collect()), key=str) == direct_nodes(rows, [5000, 5001, 3])


def test_a_long_conversation_is_one_branch(spark):
    rows = [(conv_id, turn, "user", str(turn), None) for conv_id in (1, 2) for turn in range(3000)] + [(2, 3000, "user", "more", None)]
    found = {row.depth: row for row in tries.prefix_trie(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(found) == 3002 and found[0].saved_tokens == sum(len(str(turn)) for turn in range(3000))
    assert (found[3000].n_convs, found[3001].n_convs, found[0].n_leaves) == (2, 1, 1)


def test_no_conversations_have_no_nodes(spark):
    assert tries.prefix_trie(spark.createDataFrame([], SCHEMA)).collect() == []


def test_every_node_has_its_own_place_in_the_double_array():
    draw = random.Random(2)
    paths = sorted({tuple(draw.randrange(30) for _ in range(draw.randrange(1, 6))) for _ in range(3000)})
    parents, turns = tries.trie_of(paths)
    base, check = tries.pack_double_array(parents, turns)
    seen = {(): 0}
    for path in paths:
        for depth in range(len(path)):
            place = int(base[seen[path[:depth]]] + path[depth])
            assert check[place] == seen[path[:depth]]
            seen[path[: depth + 1]] = place
    assert len(set(seen.values())) == len(seen) == len(parents) + 1
    assert np.count_nonzero(check >= 0) == len(seen) and len(base) < 3 * len(seen)
