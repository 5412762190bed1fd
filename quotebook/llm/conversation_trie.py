"""Prefix trie of conversations: which openings are shared, and what sharing them saves.

Every distinct sequence of first turns is a node. Turns are replaced by 16-byte codes,
so a conversation becomes a short binary path whose order is that of its turns. Equal
paths are merged first, then dealt to shards by range. A shard numbers its distinct
turns and inserts its paths into a ternary search tree, the middle one of each range
before the two halves, which keeps the tree balanced. One pass from the youngest node
to the oldest adds up members, leaves and savings.

Only nodes on a shard's first or last path can reach into its neighbours. A shard knows
how many turns its first path shares with the path before it and leaves out what that
path has counted, so the parts of such a node simply add up.
"""

from __future__ import annotations

import hashlib
from collections import deque
from collections.abc import Iterator
from itertools import groupby, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotebook.llm.words import slices

CODE_BYTES = 16
NOTHING_ENDS = hashlib.sha256(b"").hexdigest()
NODES = (
    "key binary, parent_key binary, conv_id long, depth long, parent_conv_id long, n_convs long, "
    "n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
)


def conversation_paths(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    id_column: str = "conv_id",
    turn_column: str = "turn",
    role_column: str = "role",
    text_column: str = "text",
) -> DataFrame:
    """One row for each conversation: id, path (16 bytes a turn) and sizes (code points a turn).

    conversations may name further ids, whose paths are empty if they have no turns.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in (role_column, text_column))
    code = F.left(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"), 256), F.lit(32))
    steps = turns.select(
        F.col(id_column).cast("long").alias("id"),
        F.struct(F.col(turn_column).alias("turn"), code.alias("code"), F.length(text).alias("size")).alias("step"),
    )
    if conversations is not None:
        ids = conversations.select(F.col(id_column).cast("long").alias("id"))
        steps = steps.unionByName(ids, allowMissingColumns=True)
    ordered = steps.where("id is not null").groupBy("id").agg(F.sort_array(F.collect_list("step")).alias("steps"))
    return ordered.select(
        "id", F.unhex(F.array_join("steps.code", "")).alias("path"), F.col("steps.size").alias("sizes")
    )


def _end_digests(paths: DataFrame) -> DataFrame:
    """The SHA-256 of each path's ids, in order and comma-joined; only one group's hash is held at a time."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, state = None, None
        for batch in batches:
            done = []
            for now, run in groupby(zip(*(c.to_pylist() for c in batch.columns)), lambda row: row[0]):
                ids = ",".join(str(i) for _, i in run).encode()
                if now == key:
                    state.update(b"," + ids)
                    continue
                if state:
                    done.append((key, state.hexdigest()))
                key, state = now, hashlib.sha256(ids)
            yield _digest_rows(done)
        if state:
            yield _digest_rows([(key, state.hexdigest())])

    keyed = paths.select(F.sha2("path", 256).alias("path_key"), "id")
    return keyed.repartition("path_key").sortWithinPartitions("path_key", "id").mapInArrow(
        digest, "path_key string, ends_sha256 string"
    )


def _digest_rows(rows: list[tuple[str, str]]) -> pa.RecordBatch:
    return pa.record_batch([pa.array([r[i] for r in rows], pa.string()) for i in (0, 1)], ["path_key", "ends_sha256"])


def _shared_turns(a: bytes | None, b: bytes | None) -> int:
    """How many first turns two paths share; -1 if there is no other path."""
    if a is None or b is None:
        return -1
    n = min(len(a), len(b))
    differ = np.flatnonzero(np.frombuffer(a[:n], np.uint8) != np.frombuffer(b[:n], np.uint8))
    return int(differ[0] if len(differ) else n) // CODE_BYTES


def _middle_first(n: int) -> Iterator[int]:
    """The numbers below n, the middle of each range before its halves."""
    ranges = deque([(0, n)])
    while ranges:
        a, b = ranges.popleft()
        if a < b:
            yield (a + b) // 2
            ranges += [(a, (a + b) // 2), ((a + b) // 2 + 1, b)]


class _Tree:
    """A ternary search tree: nodes have a first child, and siblings with smaller and larger turns."""

    def __init__(self):
        self.turn, self.size, self.parent, self.depth = [-1], [0], [-1], [0]
        self.child, self.low, self.high = [0], [0], [0]

    def _grow(self, turn: int, size: int, parent: int) -> int:
        for column, value in (
            (self.turn, turn), (self.size, size), (self.parent, parent), (self.depth, self.depth[parent] + 1),
            (self.child, 0), (self.low, 0), (self.high, 0),
        ):
            column.append(value)
        return len(self.turn) - 1

    def insert(self, turns: list[int], sizes: list[int]) -> int:
        """The node of a sequence of turns, made if it is new."""
        node = 0
        for turn, size in zip(turns, sizes):
            links, at = self.child, node
            while links[at]:
                at = links[at]
                if turn == self.turn[at]:
                    break
                links = self.low if turn < self.turn[at] else self.high
            else:
                links[at] = self._grow(turn, size, node)
                at = links[at]
            node = at
        return node

    def path(self, node: int) -> list[int]:
        """The nodes from the root to a node."""
        nodes = []
        while node >= 0:
            nodes.append(node)
            node = self.parent[node]
        return nodes[::-1]


def _turn_numbers(paths: pa.Array) -> tuple[list[int], np.ndarray]:
    """Each turn's place among the distinct turns, and where each path's turns begin."""
    joined = b"".join(paths.to_pylist())
    codes = pa.Array.from_buffers(pa.binary(CODE_BYTES), len(joined) // CODE_BYTES, [None, pa.py_buffer(joined)])
    coded = codes.dictionary_encode()
    rank = np.empty(len(coded.dictionary), np.int64)
    rank[pc.sort_indices(coded.dictionary.cast(pa.binary())).to_numpy()] = np.arange(len(rank))
    lengths = pc.binary_length(paths).to_numpy() // CODE_BYTES
    return rank[coded.indices.to_numpy()].tolist(), np.concatenate([[0], np.cumsum(lengths)])


def _shard_nodes(shard: pa.RecordBatch, shared: int, shared_next: int, continued: bool) -> pa.RecordBatch:
    """A shard's nodes; those that reach into other shards get a key, and their children a parent_key.

    shared and shared_next are the turns that the first path shares with the path before
    the shard and the last one with the path after it; continued says whether that next
    path goes on where the last one ends.
    """
    tree, turns = _Tree(), None
    turns, first = _turn_numbers(shard.column("path"))
    sizes, n = shard.column("sizes").to_pylist(), shard.num_rows
    end = [0] * n
    for i in _middle_first(n):
        end[i] = tree.insert(turns[first[i] : first[i + 1]], sizes[i])
    nodes = len(tree.turn)
    members, least = [0] * nodes, [np.iinfo(np.int64).max] * nodes
    ends = [None] * nodes
    for node, count, conv, digest in zip(end, *(shard.column(c).to_pylist() for c in ("n", "least", "ends_sha256"))):
        members[node], least[node], ends[node] = count, conv, digest

    counted, keys = [False] * nodes, [None] * nodes
    for which, reach in ((0, shared), (n - 1, shared_next)):
        digest = hashlib.sha256()
        data = shard.column("path")[which].as_py()
        for depth, node in enumerate(tree.path(end[which])[: reach + 1]):
            digest.update(data[(depth - 1) * CODE_BYTES : depth * CODE_BYTES] if depth else b"")
            keys[node] = digest.copy().digest()
            counted[node] |= which == 0 and depth <= shared

    children, leaves, saved = [0] * nodes, [0] * nodes, [0] * nodes
    for node in range(nodes - 1, -1, -1):
        if not tree.child[node] and not (continued and node == end[-1]):
            leaves[node] = 1
        saved[node] += (members[node] - (not counted[node])) * tree.size[node]
        above = tree.parent[node]
        if above >= 0:
            members[above] += members[node]
            least[above] = min(least[above], least[node])
            leaves[above] += leaves[node]
            saved[above] += saved[node]
            children[above] += not counted[node]
    above_keys = [keys[p] if p >= 0 else None for p in tree.parent]
    above_ids = [least[p] if p >= 0 and keys[p] is None else None for p in tree.parent]
    columns = [keys, above_keys, least, tree.depth, above_ids, members, children, leaves, saved, ends]
    types = [pa.binary()] * 2 + [pa.int64()] * 7 + [pa.string()]
    names = [c.split()[0] for c in NODES.split(", ")]
    return pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], names)


def _shard_borders(shards: DataFrame) -> dict[int, tuple[int, int, bool]]:
    """Each shard's shared, shared_next and continued: three small numbers a shard."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                (shard, _shared_turns(before, low), _shared_turns(high, after), after is not None and after.startswith(high))
                for shard, low, high, before, after in zip(*(c.to_pylist() for c in batch.columns))
            ]
            yield pa.record_batch(
                [pa.array([r[i] for r in rows], t) for i, t in enumerate([pa.int64()] * 3 + [pa.bool_()])],
                ["shard", "shared", "shared_next", "continued"],
            )

    order = Window.orderBy("shard")
    ends = shards.groupBy("shard").agg(F.min("path").alias("low"), F.max("path").alias("high"))
    beside = ends.select("shard", "low", "high", F.lag("high").over(order), F.lead("low").over(order))
    rows = beside.mapInArrow(compare, "shard long, shared long, shared_next long, continued boolean").collect()
    return {row[0]: tuple(row[1:]) for row in rows}


def build_trie(paths: DataFrame) -> DataFrame:
    """The nodes of the prefix trie over conversation_paths.

    Returns one row for each node: conv_id (the smallest member), depth, parent_conv_id
    (the parent's conv_id, NULL for the root), n_convs (members: conversations that start
    with the node's turns), n_children, n_leaves (childless nodes in its subtree),
    saved_tokens (over its subtree, what each node's last text would take up again for
    every member but one, in code points) and ends_sha256 (of the ids of the conversations
    that end here, ascending and comma-joined).

    NULL roles and texts count as empty, turns without a number come first, and turns with
    equal numbers are ordered by their codes. Rows without an id belong to no conversation.
    No conversations give no nodes. One task holds a single conversation's codes, 20 bytes
    a turn, but never all conversations that share an opening.
    """
    paths = paths.checkpoint()
    distinct = paths.groupBy("path", "sizes").agg(F.count("*").alias("n"), F.min("id").alias("least"))
    shards = (
        distinct.withColumn("path_key", F.sha2("path", 256))
        .join(_end_digests(paths), "path_key")
        .drop("path_key")
        .repartitionByRange("path")
        .sortWithinPartitions("path")
        .withColumn("shard", F.spark_partition_id().cast("long"))
        .checkpoint()
    )
    borders = _shard_borders(shards)

    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (part for batch in batches for part in slices(batch, "path"))
        part, before = next(parts, None), None
        while part is not None:
            after = next(parts, None)
            shared, shared_next, continued = borders[part.column("shard")[0].as_py()]
            last = part.column("path")[-1].as_py()
            if before is not None:
                shared = _shared_turns(before, part.column("path")[0].as_py())
            if after is not None:
                following = after.column("path")[0].as_py()
                shared_next, continued = _shared_turns(last, following), following.startswith(last)
            yield _shard_nodes(part, shared, shared_next, continued)
            part, before = after, last

    nodes = shards.mapInArrow(grow, NODES).checkpoint()
    merged = nodes.where("key is not null").groupBy("key", "depth").agg(
        F.first("parent_key").alias("parent_key"),
        F.min("conv_id").alias("conv_id"),
        F.max("parent_conv_id").alias("parent_conv_id"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")],
        F.max("ends_sha256").alias("ends_sha256"),
    )
    every = nodes.where("key is null").unionByName(merged)
    above = merged.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("above"))
    linked = every.where("parent_key is not null").join(above, "parent_key").withColumn("parent_conv_id", F.col("above"))
    return (
        every.where("parent_key is null")
        .unionByName(linked.drop("above"))
        .select(
            "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
            F.coalesce("ends_sha256", F.lit(NOTHING_ENDS)).alias("ends_sha256"),
        )
    )
