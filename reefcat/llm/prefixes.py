"""The tree of shared beginnings of conversations, for planning which prompts to keep cached.

Conversations are sorted by their turns, so those that begin alike stand together. What a conversation shares
with the one before it is its *overlap*, in turns. The conversations that begin with some turns are an interval
in which no overlap is shorter. A sparse table of overlap minima finds both ends of any such interval by binary
search, independently of all others, and sums over the interval give what a node of the tree has below it.

The order is cut into blocks of limited size. An interval inside one block is complete. Those that reach a
block's edge, at most two for each depth, have a partial row per block, and these are put together afterwards.
"""

from __future__ import annotations

import hashlib
import os.path
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reefcat.llm.staging import staged
from reefcat.operators.common import ship_to_executors
from reefcat.session import work_root

ship_to_executors(__name__)

# Bytes that stand for one turn in a conversation's sort key.
TURN = 16

_NODES = (
    "prefix binary, above binary, depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, "
    "n_leaves long, saved_tokens long, ends_sha256 string, ends binary, part int, block int"
)
_NODE_TYPES = {
    "prefix": pa.binary(), "above": pa.binary(), "ends_sha256": pa.string(), "ends": pa.binary(), "part": pa.int32(), "block": pa.int32(),
}
_SUMS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None, block_rows: int = 100_000, block_turns: int = 1_000_000) -> DataFrame:
    """One row for each distinct sequence of first turns, from the root (no turn) on.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Members of a node are the conversations that begin with
    its turns. Returns ``conv_id`` (the smallest member), ``depth`` (number of turns), ``parent_conv_id`` (that of the node one
    turn shorter), ``n_convs`` (members), ``n_children``, ``n_leaves`` (nodes below or equal that have no child), ``saved_tokens``
    (characters that are processed once instead of once per member, in this node and all below it) and
    ``ends_sha256`` (a hash of the members that have no further turn: their ids in order, with commas between).

    Turns are ordered by ``turn`` (null first); ties by role and a checksum of the text. Repeated rows are repeated turns.
    Null roles and texts count as empty, and rows without a conversation id are left out. ``conversations`` (``conv_id``)
    adds conversations that have no turns. No conversations give no rows. A task holds the checksums (16 bytes a turn) of
    up to ``block_rows`` conversations and about ``block_turns`` turns, never texts, and one conversation at least.
    """
    work_root(turns.sparkSession)
    order = _sorted_conversations(turns, conversations).checkpoint()
    first_last = order.select(F.spark_partition_id().alias("part"), "key").groupBy("part").agg(F.min("key").alias("first"), F.max("key").alias("last"))
    edges = sorted(first_last.collect())
    shared = [-1, *(_overlap(a.last, b.first) for a, b in zip(edges[:-1], edges[1:], strict=True)), -1]
    around = {e.part: (shared[i], shared[i + 1]) for i, e in enumerate(edges)}
    known = order.sparkSession.sparkContext.broadcast(around)
    rows = order.withColumn("part", F.spark_partition_id()).mapInArrow(
        partial(_nodes, around=known, block_rows=block_rows, block_turns=block_turns), _NODES
    )
    rows = staged(rows, "prefixes")
    pieces = rows.where("prefix is not null").repartition("prefix").sortWithinPartitions("prefix", "part", "block")
    joined = staged(pieces.mapInArrow(_joined, _NODES), "shared-prefixes")
    nodes = rows.where("prefix is null").unionByName(joined)
    columns = ["conv_id", "depth", "parent_conv_id", *_SUMS, "ends_sha256"]
    parents = joined.select(F.col("prefix").alias("above"), F.col("conv_id").alias("parent_conv_id"))
    outer = nodes.where("above is not null").drop("parent_conv_id").join(parents, "above")
    return nodes.where("above is null").select(columns).unionByName(outer.select(columns))


def _sorted_conversations(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """``conv_id``, ``key`` (the checksums of its turns, one after another) and ``chars`` of each turn, in order of the keys."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    checksum = F.md5(F.concat_ws(":", F.octet_length(role).cast("string"), role, text).cast("binary"))
    turn = F.struct("turn", role.alias("role"), checksum.alias("checksum"), F.length(text).alias("chars"))
    rows = turns.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"), turn.alias("turn"))
    found = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("turns")).select(
        "conv_id", F.unhex(F.array_join("turns.checksum", "")).alias("key"), F.col("turns.chars").alias("chars")
    )
    if conversations is not None:
        ids = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
        found = ids.join(found, "conv_id", "full").select(
            "conv_id", F.coalesce("key", F.lit(b"")).alias("key"), F.coalesce("chars", F.array().cast("array<int>")).alias("chars")
        )
    # The id is part of the order, so equal conversations can be dealt over many tasks.
    return found.repartitionByRange("key", "conv_id").sortWithinPartitions("key", "conv_id")


def _overlap(a: bytes, b: bytes) -> int:
    return len(os.path.commonprefix([bytes(a), bytes(b)])) // TURN


def _nodes(batches: Iterator[pa.RecordBatch], around: Broadcast, block_rows: int, block_turns: int) -> Iterator[pa.RecordBatch]:
    """The nodes of one partition, block by block."""
    held: list[pa.RecordBatch] = []
    block, before, rows, turns = 0, None, 0, 0
    for batch in batches:
        upto = np.concatenate([[0], np.cumsum(pc.list_value_length(batch.column("chars")).to_numpy(zero_copy_only=False))])
        start = 0
        while start < len(batch):
            if before is None:
                part = batch.column("part")[0].as_py()
                before, last = around.value[part]
            if rows >= block_rows or turns >= block_turns:
                after = _overlap(held[-1].column("key")[-1].as_py(), batch.column("key")[start].as_py())
                yield _Block(held, before, after).nodes(part, block)
                held, block, before, rows, turns = [], block + 1, after, 0, 0
            fitting = int(np.searchsorted(upto, upto[start] + block_turns - turns))
            end = min(len(batch), start + block_rows - rows, max(fitting, start + 1))
            held.append(batch[start:end])
            rows, turns, start = rows + end - start, turns + int(upto[end] - upto[start]), end
    if held:
        yield _Block(held, before, last).nodes(part, block)


class _Minima:
    """A sparse table: the minima of all runs whose length is a power of two."""

    def __init__(self, values: np.ndarray) -> None:
        self.levels = [values]
        while 2 << (len(self.levels) - 1) <= len(values):
            last, half = self.levels[-1], 1 << (len(self.levels) - 1)
            self.levels.append(np.minimum(last[:-half], last[half:]))

    def least(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """The minimum from each ``first`` to its ``last``, both included."""
        out = np.empty(len(first), self.levels[0].dtype)
        level = np.frexp((last - first + 1).astype(np.float64))[1] - 1
        for k, values in enumerate(self.levels):
            at = np.flatnonzero(level == k)
            out[at] = np.minimum(values[first[at]], values[last[at] - (1 << k) + 1])
        return out

    def reach(self, rows: np.ndarray, depths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How far up and down from each row no value between neighbours is below its depth."""
        top, bottom, n = rows.copy(), rows.copy(), len(self.levels[0])
        for k in reversed(range(len(self.levels))):
            step, values = 1 << k, self.levels[k]
            at = np.flatnonzero(top - step >= 0)
            at = at[values[top[at] - step + 1] >= depths[at]]
            top[at] -= step
            at = np.flatnonzero(bottom + step < n)
            at = at[values[bottom[at] + 1] >= depths[at]]
            bottom[at] += step
        return top, bottom


class _Block:
    """Consecutive conversations of the order, and what the first and last share with their neighbours outside."""

    def __init__(self, batches: list[pa.RecordBatch], before: int, after: int) -> None:
        table = pa.Table.from_batches(batches).combine_chunks()
        self.before, self.after = before, after
        self.ids = table.column("conv_id").to_numpy()
        self.keys = table.column("key").to_pylist()
        self.turns = np.array([len(k) for k in self.keys], np.int64) // TURN
        self.begins = np.concatenate([[0], np.cumsum(self.turns)])
        chars = np.concatenate([[], *(c.flatten().to_numpy(zero_copy_only=False) for c in table.column("chars").chunks)]).astype(np.int64)
        self.chars = np.concatenate([[0], np.cumsum(chars)])
        marks = np.frombuffer(b"".join(self.keys), np.uint64).reshape(-1, 2)
        self.overlaps = np.concatenate([[before], self._overlaps(marks)])

    def _overlaps(self, marks: np.ndarray) -> np.ndarray:
        """The number of first turns that each conversation shares with the one before it."""
        common = np.minimum(self.turns[:-1], self.turns[1:])
        place = np.arange(int(common.sum())) - np.repeat(np.cumsum(common) - common, common)
        above, below = (marks[np.repeat(b, common) + place] for b in (self.begins[:-2], self.begins[1:-1]))
        differ = np.flatnonzero((above != below).any(axis=1))
        out = common.copy()
        np.minimum.at(out, np.repeat(np.arange(len(common)), common)[differ], place[differ])
        return out

    def _chars_to(self, rows: np.ndarray, depths: np.ndarray) -> np.ndarray:
        """Characters in the first turns of conversations."""
        return self.chars[self.begins[rows] + np.maximum(depths, 0)] - self.chars[self.begins[rows]]

    def _prefixes(self, row: int) -> list[bytes]:
        """A name for each prefix of a conversation, the empty one first."""
        key, digest = self.keys[row], hashlib.md5(usedforsecurity=False)
        names = [digest.digest()]
        for at in range(0, len(key), TURN):
            digest.update(key[at : at + TURN])
            names.append(digest.digest())
        return names

    def nodes(self, part: int, block: int) -> pa.RecordBatch:
        n, overlaps, turns = len(self.ids), self.overlaps, self.turns
        # Candidates: each prefix at the conversation that is the first of the block to have it.
        known = np.concatenate([[-1], overlaps[1:]])
        rows = np.repeat(np.arange(n), turns - known)
        depths = np.arange(len(rows)) - np.repeat(np.cumsum(turns - known) - turns - 1, turns - known)
        minima, least_ids = _Minima(overlaps), _Minima(self.ids)
        first, last = minima.reach(rows, depths)
        up_first, up_last = minima.reach(rows, depths - 1)

        def outside(first: np.ndarray, last: np.ndarray, depths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            return (first == 0) & (self.before >= depths), (last == n - 1) & (self.after >= depths)

        begun, continued = outside(first, last, depths)
        shared_before = np.where(overlaps >= 0, self._chars_to(np.arange(n), overlaps), 0)
        sums = np.concatenate([[0], np.cumsum(shared_before)])
        later = np.where(begun, first, first + 1)  # members that aren't the first of all
        saved = sums[last + 1] - sums[later] - (last + 1 - later) * self._chars_to(rows, depths - 1)
        leaves = np.concatenate([[0], np.cumsum(np.append(overlaps[1:], self.after) < turns)])
        branches = np.flatnonzero((turns > overlaps) & (overlaps >= 0))
        branches = np.sort(overlaps[branches] * n + branches)
        children = np.searchsorted(branches, depths * n + last, "right") - np.searchsorted(branches, depths * n + later) + (~begun & (turns[first] > depths))

        out = {
            "depth": depths, "conv_id": least_ids.least(first, last), "parent_conv_id": least_ids.least(up_first, up_last),
            "n_convs": last - first + 1, "n_children": children, "n_leaves": leaves[last + 1] - leaves[first], "saved_tokens": saved,
        }
        names = {0: self._prefixes(0), n - 1: self._prefixes(n - 1)}

        def named(begun: np.ndarray, continued: np.ndarray, depths: np.ndarray) -> list[bytes | None]:
            found: list[bytes | None] = [None] * len(depths)
            for i in np.flatnonzero(begun | continued):
                found[i] = names[0 if begun[i] else n - 1][depths[i]]
            return found

        out["prefix"] = named(begun, continued, depths)
        above = [None if d == 0 else name for d, name in zip(depths, named(*outside(up_first, up_last, depths - 1), depths - 1), strict=True)]
        out["above"] = above
        # Conversations that end at a node are its first members, all alike.
        fresh = np.append(np.flatnonzero(np.concatenate([[True], (overlaps[1:] != turns[1:]) | (turns[:-1] != turns[1:])])), n)
        ends = np.where(turns[rows] == depths, fresh[np.searchsorted(fresh, rows, "right")], rows)
        texts = [",".join(map(str, self.ids[a:b].tolist())).encode() for a, b in zip(rows, ends, strict=True)]
        out["ends"] = [t if p is not None else None for t, p in zip(texts, out["prefix"], strict=True)]
        out["ends_sha256"] = [hashlib.sha256(t).hexdigest() if p is None else None for t, p in zip(texts, out["prefix"], strict=True)]
        batch = _batch(out | {"part": [part] * len(rows), "block": [block] * len(rows)})
        root = depths == 0
        if root.any():
            parents = pa.array(np.where(root, 0, out["parent_conv_id"]), pa.int64(), mask=root)
            batch = batch.set_column(batch.schema.get_field_index("parent_conv_id"), "parent_conv_id", parents)
        return batch


def _batch(columns: dict) -> pa.RecordBatch:
    names = [c.split()[0] for c in _NODES.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(columns[c], _NODE_TYPES.get(c, pa.int64())) for c in names], names)


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for the partial rows of a node, which come in the order of its members."""
    node, digest, some = None, None, False
    for batch in batches:
        done = []
        for row in batch.to_pylist():
            if node is None or row["prefix"] != node["prefix"]:
                if node is not None:
                    done.append(node | {"ends_sha256": digest.hexdigest()})
                node, digest, some = row | {"ends": None}, hashlib.sha256(), False
            else:
                node["conv_id"] = min(node["conv_id"], row["conv_id"])
                for column in _SUMS:
                    node[column] += row[column]
            if row["ends"]:
                digest.update(b"," * some + row["ends"])
                some = True
        if done:
            yield _batch({c: [r[c] for r in done] for c in done[0]})
    if node is not None:
        yield _batch({c: [v] for c, v in (node | {"ends_sha256": digest.hexdigest()}).items()})
