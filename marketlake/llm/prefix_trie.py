"""How conversations branch: a trie of their common beginnings, with totals for every node.

Conversations are sorted by their turns, so those with a common beginning stand
side by side, and each shard of the order is a trie of its own. In a shard the
distinct turns get dense numbers and the trie is packed into a double array:
the child of node s for turn c is at BASE[s] + c, and CHECK there holds s. All
conversations of a shard walk through it at once, turn by turn, and CHECK leads
their totals back up.

A node that a shard shares with its neighbours lies on the way to its first or
its last conversation. Only these few are merged across shards; the others
are complete. A subtree's totals go up the merged nodes in steps that double in
length, so that long conversations take few rounds.

Equal conversations are one from the start: their ids are sorted, joined and
checksummed in pieces, whatever their number.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.stages import lookup, stored

# Turns of a shard, about; longer conversations make larger shards.
SHARD_TURNS = 100_000

# Bytes that stand for a turn's role and text.
_TURN_BYTES = 16

# Ids of equal conversations that are joined to one piece of text.
PIECE_IDS = 50_000

# Bytes of turns and number of ids that a table of pieces holds, about.
_TABLE_SIZE = 1 << 20

# Free places at which siblings are tried before they go to the end of the arrays, and places that are looked at for them.
_TRIES = 16
_WINDOW = 1024

_PATHS = "path binary, sizes binary, first long, members long, ids binary"
_NODES = "key binary, up binary, depth long, conv_id long, up_conv_id long, n_convs long, n_children long, n_leaves long, saved long, size long, ends string"


def turn_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """(conv_id, path, sizes): for each conversation the checksums of its turns in order, and the bytes of their texts."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    whole = F.concat(F.octet_length(role).cast("string"), F.lit(" "), role, text)
    held = F.struct("turn", F.substring(F.sha2(whole, 256), 1, 2 * _TURN_BYTES).alias("checksum"), F.lpad(F.hex(F.octet_length(text).cast("long")), 16, "0").alias("size"))
    rows = turns.filter("conv_id IS NOT NULL").select("conv_id", held.alias("held"))
    if conversations is not None:
        rows = rows.unionByName(conversations.filter("conv_id IS NOT NULL").select("conv_id"), allowMissingColumns=True)
    ordered = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("held")).alias("held"))
    return ordered.select("conv_id", *[F.unhex(F.concat_ws("", f"held.{part}")).alias(name) for part, name in (("checksum", "path"), ("size", "sizes"))])


def _join_ids(most: int):
    """Pieces of the ids of equal conversations, which come sorted by path and id."""

    def join(batches):
        path, sizes, ids, pieces, size = None, None, [], [], 0

        def table() -> pd.DataFrame:
            return pd.DataFrame(pieces, columns=["path", "sizes", "first", "members", "ids"])

        def piece() -> tuple:
            return path, sizes, ids[0], len(ids), ",".join(map(str, ids)).encode()

        for batch in batches:
            for conv_id, next_path, next_sizes in zip(batch["conv_id"], batch["path"], batch["sizes"]):
                if ids and (next_path != path or len(ids) == most):
                    pieces.append(piece())
                    size += len(path) + len(ids)
                    ids = []
                    if size >= _TABLE_SIZE:
                        yield table()
                        pieces, size = [], 0
                path, sizes = next_path, next_sizes
                ids.append(conv_id)
        if ids:
            pieces.append(piece())
        yield table()

    return join


def _distinct_paths(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[bytes, bytes, int, int, str]]:
    """(path, sizes, smallest id, members, checksum of the ids) of each distinct conversation, from pieces in order."""
    now = None
    for batch in batches:
        for path, sizes, first, members, ids in batch.itertuples(index=False):
            if now is not None and path == now[0]:
                now[3] += members
                now[4].update(b"," + ids)
                continue
            if now is not None:
                yield *now[:4], now[4].hexdigest()
            now = [path, sizes, first, members, hashlib.sha256(ids)]
    if now is not None:
        yield *now[:4], now[4].hexdigest()


def trie_of(paths: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """(parent, turn) of every node but the root, which is node 0; ``paths`` are distinct and sorted by common beginnings."""
    parents, turns, way, last = [], [], [0], []
    for path in paths:
        same = 0
        while same < min(len(path), len(last)) and path[same] == last[same]:
            same += 1
        del way[same + 1 :]
        for turn in path[same:]:
            parents.append(way[-1])
            turns.append(turn)
            way.append(len(parents))
        last = path
    return np.array(parents, np.int64), np.array(turns, np.int64)


def pack_double_array(parents: np.ndarray, turns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """BASE and CHECK of a trie (see :func:`trie_of`); the root is at place 0, and CHECK is -1 at free places.

    The largest families are placed first. One that finds no gap soon goes to
    the end, and single children fill the gaps.
    """
    order = np.lexsort((turns, parents))
    starts = np.flatnonzero(np.r_[True, np.diff(parents[order]) != 0][: len(order)])
    families = sorted(np.split(order, starts[1:]), key=len, reverse=True) if len(order) else []
    check = np.full(len(parents) + 2, -1, np.int64)
    check[0] = 0
    place = np.zeros(len(parents) + 1, np.int64)
    gap = end = 1
    for family in families:
        offsets = turns[family] - turns[family[0]]
        while gap < end and check[gap] != -1:
            gap += 1
        start = gap if len(family) == 1 else end
        if len(family) > 1:
            for free in (np.flatnonzero(check[gap : gap + _WINDOW] == -1)[:_TRIES] + gap).tolist():
                spots = free + offsets
                if (check[spots[spots < len(check)]] == -1).all():
                    start = free
                    break
        spots = start + offsets
        if spots[-1] >= len(check):
            check = np.r_[check, np.full(spots[-1] + 1, -1, np.int64)]
        check[spots] = 0
        end = max(end, int(spots[-1]) + 1)
        place[family + 1] = spots
    base = np.zeros(end, np.int64)
    check = check[:end]
    check[place[1:]] = place[parents]
    base[place[parents]] = place[1:] - turns
    return base, check


def _key(above: bytes, turn: bytes) -> bytes:
    """Names a node of any shard by its parent's name and its turn."""
    return hashlib.sha256(above + turn).digest()[:_TURN_BYTES]


def _shard_nodes(shard: list[tuple[bytes, bytes, int, int, str]]) -> pd.DataFrame:
    """Every node of the trie of some distinct, sorted conversations, with its totals inside the shard.

    Nodes on the way to the first and the last conversation are shared: they have
    a key, and their totals leave out themselves and other shared nodes.
    """
    number: dict[bytes, int] = {}
    cut = [[path[at : at + _TURN_BYTES] for at in range(0, len(path), _TURN_BYTES)] for path, *_ in shard]
    paths = [[number.setdefault(turn, len(number)) for turn in turns] for turns in cut]
    base, check = pack_double_array(*trie_of(paths))

    lengths = np.array([len(path) for path in paths], np.int64)
    begins, codes = np.cumsum(lengths) - lengths, np.array([turn for path in paths for turn in path], np.int64)
    sizes = np.frombuffer(b"".join(sizes for _, sizes, *_ in shard), ">i8").astype(np.int64)
    first, members = (np.array([row[field] for row in shard], np.int64) for field in (2, 3))
    depth, size, n_convs = (np.zeros(len(base), np.int64) for _ in range(3))
    conv_id = np.full(len(base), np.iinfo(np.int64).max)
    conv_id[0], n_convs[0] = first.min(), members.sum()
    state, walking, levels = np.zeros(len(paths), np.int64), np.arange(len(paths)), []
    while len(walking := walking[lengths[walking] > len(levels)]):
        at = begins[walking] + len(levels)
        here = base[state[walking]] + codes[at]
        state[walking] = here
        np.add.at(n_convs, here, members[walking])
        np.minimum.at(conv_id, here, first[walking])
        size[here] = sizes[at]
        levels.append(np.unique(here))
        depth[here] = len(levels)

    keys: dict[int, bytes] = {0: b""}
    ups: dict[int, bytes] = {}
    for turns, path in ((cut[0], paths[0]), (cut[-1], paths[-1])):
        above = 0
        for turn, code in zip(turns, path):
            here = int(base[above] + code)
            ups[here] = keys[above]
            keys[here] = _key(keys[above], turn)
            above = here
    complete = check >= 0
    complete[list(keys)] = False
    nodes = np.flatnonzero(complete)
    n_children = np.bincount(check[nodes], minlength=len(base))
    leaves, saved = (complete & (n_children == 0)).astype(np.int64), np.where(complete, (n_convs - 1) * size, 0)
    for level in reversed(levels):
        level = level[complete[level]]
        np.add.at(leaves, check[level], leaves[level])
        np.add.at(saved, check[level], saved[level])

    ends = np.full(len(base), None, object)
    ends[state] = [row[4] for row in shard]
    rows = np.r_[list(keys), nodes].astype(np.int64)
    inside = complete[rows] & complete[check[rows]]
    return pd.DataFrame({
        "key": [keys.get(row) for row in rows.tolist()],
        "up": [ups.get(row) if row in keys else keys.get(above) for row, above in zip(rows.tolist(), check[rows].tolist())],
        "depth": depth[rows], "conv_id": conv_id[rows], "up_conv_id": pd.array(conv_id[check[rows]], "Int64").copy(),
        "n_convs": n_convs[rows], "n_children": n_children[rows], "n_leaves": leaves[rows], "saved": saved[rows], "size": size[rows], "ends": ends[rows],
    }).assign(up_conv_id=lambda held: held["up_conv_id"].where(inside))


def _tries(most: int):
    """The nodes of each shard of the distinct conversations, which come in pieces in order."""

    def build(batches):
        shard, turns = [], 0
        for row in _distinct_paths(batches):
            shard.append(row)
            turns += len(row[0]) // _TURN_BYTES
            if turns >= most:
                yield _shard_nodes(shard)
                shard, turns = [], 0
        if shard:
            yield _shard_nodes(shard)

    return build


def _subtree_totals(nodes: DataFrame) -> DataFrame:
    """(key, n_leaves, saved) summed over the node and all below it, for ``nodes`` (key, up, n_leaves, saved).

    In each round a node hands what it has gathered to an ancestor twice as far up as before.
    """
    nodes = stored(nodes)
    while not nodes.filter("up IS NOT NULL").isEmpty():
        below = nodes.filter("up IS NOT NULL").groupBy(F.col("up").alias("key")).agg(F.sum("n_leaves").alias("more_leaves"), F.sum("saved").alias("more_saved"))
        above = nodes.select(F.col("key").alias("up"), F.col("up").alias("next_up"))
        gathered = nodes.join(below, "key", "left").join(above, "up", "left")
        more = [(F.col(name) + F.coalesce(extra, F.lit(0))).alias(name) for name, extra in (("n_leaves", "more_leaves"), ("saved", "more_saved"))]
        nodes = stored(gathered.select("key", F.col("next_up").alias("up"), *more))
    return nodes.drop("up")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, shard_turns: int = SHARD_TURNS, piece_ids: int = PIECE_IDS) -> DataFrame:
    """The nodes of the trie of all conversations: one row for each distinct beginning, the empty one included.

    ``turns`` has conv_id, turn, role and text. A conversation's turns are
    ordered by ``turn``, null first, and equal numbers by a checksum of role and
    text; null roles and texts are empty. ``conversations`` (conv_id) may add
    conversations without turns. Rows without conv_id are left out, and without
    any conversation there are no nodes. ``shard_turns`` and ``piece_ids`` bound
    what a task holds and do not change the result. Returned are, per node:

    * conv_id, the smallest id among the conversations that begin so, depth, the
      number of turns, and parent_conv_id, the conv_id of the node above;
    * n_convs, these conversations, n_children, and n_leaves, the nodes without
      children at or below this one;
    * saved_tokens: for this node and all below, the bytes of the last text for
      every conversation but one, which is what a shared cache saves;
    * ends_sha256: of the ids that end here, in ascending order with commas between.
    """
    ranges = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    paths = stored(turn_paths(turns, conversations))
    by_id = paths.repartitionByRange(ranges, "path", "conv_id").sortWithinPartitions("path", "conv_id")
    pieces = stored(by_id.select("conv_id", "path", "sizes").mapInPandas(_join_ids(piece_ids), _PATHS))
    in_order = pieces.repartitionByRange(ranges, "path").sortWithinPartitions("path", "first")
    nodes = stored(in_order.mapInPandas(_tries(shard_turns), _NODES))

    sums = [F.sum(name).alias(name) for name in ("n_convs", "n_children", "n_leaves", "saved")]
    same = [F.max(name).alias(name) for name in ("up", "depth", "size", "ends")]
    shared = stored(nodes.filter("key IS NOT NULL").groupBy("key").agg(F.min("conv_id").alias("conv_id"), *sums, *same))
    children = shared.filter("up IS NOT NULL").groupBy(F.col("up").alias("key")).agg(F.count("*").alias("shared_children"))
    counted = shared.join(children, "key", "left").withColumn("n_children", F.col("n_children") + F.coalesce("shared_children", F.lit(0)))
    own = counted.select(
        "key", "up", (F.col("n_leaves") + (F.col("n_children") == 0).cast("long")).alias("n_leaves"), (F.col("saved") + (F.col("n_convs") - 1) * F.col("size")).alias("saved")
    )
    merged = counted.drop("n_leaves", "saved").join(_subtree_totals(own), "key").withColumn("up_conv_id", F.lit(None).cast("long"))
    columns = ["up", "depth", "conv_id", "up_conv_id", "n_convs", "n_children", "n_leaves", "saved", "ends"]
    above = lookup(stored(shared.select(F.col("key").alias("up"), F.col("conv_id").alias("shared_up"))))
    every = nodes.filter("key IS NULL").select(*columns).union(merged.select(*columns)).join(above, "up", "left")
    return every.select(
        "conv_id", "depth", F.coalesce("up_conv_id", "shared_up").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves",
        F.col("saved").alias("saved_tokens"), F.coalesce("ends", F.sha2(F.lit(b""), 256)).alias("ends_sha256"),
    )
