"""The trie of all conversations: which share their first turns, and what a prefix cache would save.

A node stands for a distinct sequence of first turns. Conversations are
sorted by their turns (as 16-byte digests), so the members of a node are
neighbours. Only the number of first turns that each conversation shares with
the one before it is needed: in a sparse table of range minima over these
numbers, every candidate prefix finds where its members begin and end by two
binary searches of its own. What a node counts (leaves, children, bytes) is a
sum over its members, taken from running totals.

Tasks work through sorted blocks. Nodes that lie within a block are finished
there; those that reach a border are summed over blocks, so a first turn that a
third of all conversations share costs one row for each block.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeforge.llm.tasks import broadcast_if_small, map_batches, stored
from lakeforge.plans.workspace import shared_root

#: Bytes of a turn's digest.
WIDTH = 16


@dataclass
class Trie:
    """``nodes`` has one row for each node. ``ends`` lists the conversations that end at a node, in ascending parts of bounded size."""

    nodes: DataFrame
    ends: DataFrame


class RangeMinima:
    """Minima of all ranges of a power-of-two size."""

    def __init__(self, values: np.ndarray):
        self.n, self.levels = len(values), [values]
        while 2 << len(self.levels) - 1 <= self.n:
            half, last = 1 << len(self.levels) - 1, self.levels[-1]
            self.levels.append(np.minimum(last[:-half], last[half:]))

    def least(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The minimum of each range, which must not be empty."""
        level = np.frexp(end - begin)[1] - 1
        out = np.empty(len(begin), self.levels[0].dtype)
        for k in np.unique(level):
            at = level == k
            out[at] = np.minimum(self.levels[k][begin[at]], self.levels[k][end[at] - (1 << k)])
        return out

    def extent(self, place: np.ndarray, bound: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The widest ``begin``, ``end`` around each place such that all values after ``begin`` and before ``end`` are at least ``bound``."""
        begin, end = place.copy(), place + 1
        for k in reversed(range(len(self.levels))):
            size = 1 << k
            fits = end + size <= self.n
            fits[fits] = self.levels[k][end[fits]] >= bound[fits]
            end[fits] += size
        for k in reversed(range(len(self.levels))):
            size = 1 << k
            fits = begin >= size
            fits[fits] = self.levels[k][begin[fits] - size + 1] >= bound[fits]
            begin[fits] -= size
        return begin, end


def prefix_trie(talks: DataFrame, *, id_col: str = "conv_id", turns_col: str = "turns") -> Trie:
    """Build the trie of conversations, given as an array of ``role``, ``text`` for each id.

    ``nodes``: ``conv_id`` (the smallest member, which with ``depth`` names the
    node), ``depth``, ``parent_conv_id`` (null for the root), ``n_convs``,
    ``n_children``, ``n_leaves``, and ``saved_bytes``: text bytes of last turns
    that a prefix cache spares in the node's subtree. ``ends``: ``conv_id``,
    ``depth``, ``ids``.

    Null roles and texts are empty; a null or empty array is a conversation
    without turns, a member of the root only. Rows without an id take no part,
    and of rows that repeat an id one counts. Without rows there are no nodes.
    """
    turn = lambda t: F.concat(F.octet_length(F.coalesce(t["role"], F.lit(""))).cast("string"), F.lit(":"), F.coalesce(t["role"], F.lit("")), F.coalesce(t["text"], F.lit("")))
    turns = F.coalesce(F.col(turns_col), F.expr("array()"))
    rows = talks.select(
        F.col(id_col).cast("long").alias("id"), F.unhex(F.array_join(F.transform(turns, lambda t: F.md5(turn(t))), "")).alias("path"),
        F.transform(turns, lambda t: F.octet_length(F.coalesce(t["text"], F.lit("")))).cast("array<int>").alias("sizes"),
    ).where("id IS NOT NULL").groupBy("id").agg(F.min(F.struct("path", "sizes")).alias("talk")).select("id", "talk.*")
    shared_root(talks.sparkSession)
    ordered = rows.repartitionByRange("path", "id").sortWithinPartitions("path", "id").checkpoint()

    borders, before, last = {}, (-1, -1), None
    for part in sorted(map_batches(ordered.select("path"), _edges, "part int, first binary, last binary").collect()):
        if last is not None:
            before = (_common(last, part.first), len(last) // WIDTH)
        borders[part.part], last = before, part.last
    pieces = stored(map_batches(ordered, _pieces(borders), (
        "conv_id long, depth int, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_bytes long, node binary, parent binary, ids array<long>")), "prefixes")

    counts = ["n_convs", "n_children", "n_leaves", "saved_bytes"]
    wide = stored(pieces.where("node IS NOT NULL").groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.first("parent").alias("parent"), *(F.sum(c).alias(c) for c in counts)), "wide-prefixes")
    names = broadcast_if_small(wide.select(F.col("node").alias("wide_node"), F.col("conv_id").alias("wide_conv_id")))
    whole = pieces.where("node IS NULL").select("conv_id", "depth", "parent_conv_id", *counts, "parent").unionByName(
        wide.select("conv_id", "depth", F.lit(None).cast("long").alias("parent_conv_id"), *counts, "parent"))
    nodes = whole.join(names, F.col("parent") == F.col("wide_node"), "left").select(
        "conv_id", "depth", F.coalesce("wide_conv_id", "parent_conv_id").alias("parent_conv_id"), *counts)
    ends = pieces.where("size(ids) > 0").join(names, F.col("node") == F.col("wide_node"), "left").select(
        F.coalesce("wide_conv_id", "conv_id").alias("conv_id"), "depth", "ids")
    return Trie(nodes, ends)


def _edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The first and the last path of a task's rows."""
    first = last = None
    for batch in batches:
        if len(batch):
            first = batch["path"][0].as_py() if first is None else first
            last = batch["path"][-1].as_py()
    if first is not None:
        yield pa.RecordBatch.from_pydict({"part": pa.array([TaskContext.get().partitionId()], pa.int32()), "first": pa.array([first]), "last": pa.array([last])})


def _common(a: bytes, b: bytes) -> int:
    """How many first turns two paths share."""
    n = min(len(a), len(b)) // WIDTH
    differ = np.flatnonzero((np.frombuffer(a, np.uint64, 2 * n) != np.frombuffer(b, np.uint64, 2 * n)))
    return int(differ[0]) // 2 if len(differ) else n


def _pieces(borders: dict[int, tuple[int, int]]):
    """Nodes of each block of sorted conversations. ``borders``: turns shared with the row before each task's first, and that row's turns."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before, last = borders.get(TaskContext.get().partitionId()), None
        for batch in batches:
            if len(batch):
                first = batch["path"][0].as_py()
                if last is not None:
                    before = (_common(last, first), len(last) // WIDTH)
                last = batch["path"][-1].as_py()
                yield _block(batch, *before, _prefix_names(first), _prefix_names(last))
    return run


def _prefix_names(path: bytes) -> np.ndarray:
    """A digest of the first 0, 1, 2, … turns."""
    state, names = hashlib.blake2b(digest_size=WIDTH), []
    for at in range(0, len(path) + 1, WIDTH):
        names.append(state.digest())
        state.update(path[at:at + WIDTH])
    return np.array([*names, None], object)[:-1]


def _shared_turns(keys: np.ndarray, begins: np.ndarray, turns: np.ndarray) -> np.ndarray:
    """How many first turns each row but the first shares with the row before it."""
    both = np.minimum(turns[1:], turns[:-1])
    shared, filled = both.copy(), np.flatnonzero(both)
    if len(filled):
        row = np.repeat(filled, both[filled])
        at = np.cumsum(both[filled]) - both[filled]
        place = np.arange(len(row)) - np.repeat(at, both[filled])
        same = (keys[begins[row] + place] == keys[begins[row + 1] + place]).all(axis=1)
        shared[filled] = np.minimum.reduceat(np.where(same, both[row], place), at)
    return shared


def _block(batch: pa.RecordBatch, shared_before: int, turns_before: int, first_names: np.ndarray, last_names: np.ndarray) -> pa.RecordBatch:
    """The nodes that have members in a block, with sums over these. Those that may have members elsewhere carry a digest as ``node``."""
    ids, n = batch["id"].to_numpy(), len(batch)
    turns = pc.binary_length(batch["path"]).to_numpy().astype(np.int64) // WIDTH
    keys = np.frombuffer(b"".join(batch["path"].to_pylist()), np.uint64).reshape(-1, 2)
    ends = np.cumsum(turns)
    begins = ends - turns
    shared = np.append(shared_before, _shared_turns(keys, begins, turns))
    previous = np.append(turns_before, turns[:-1])

    total = lambda values: np.append(0, np.cumsum(values))
    size = total(batch["sizes"].flatten().to_numpy().astype(np.int64))
    first_turns = lambda row, k: size[begins[row] + np.maximum(k, 0)] - size[begins[row]]
    every = np.arange(n)
    fresh = turns > shared
    members_size = total(first_turns(every, turns))
    nodes_size = total(first_turns(every, turns) - first_turns(every, shared))
    leaves = total(fresh.astype(np.int64) - (fresh & (previous == shared)))

    # Candidates: of each row the prefixes that the row before does not have, and all of the first row.
    least = np.append(0, shared[1:] + 1)
    number = turns + 1 - least
    row = np.repeat(every, number)
    depth = np.arange(len(row)) - np.repeat(np.cumsum(number) - number, number) + np.repeat(least, number)
    table, smallest = RangeMinima(shared), RangeMinima(ids)

    def members(depth: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Where members begin and end, whether they go on before the block, and the node's digest if they may lie elsewhere."""
        begin, end = table.extent(row, depth)
        older = (begin == 0) & (depth <= shared_before)
        name = np.full(len(row), None, object)
        name[older] = first_names[depth[older]]
        name[end == n] = last_names[depth[end == n]]
        return begin, end, older, name

    begin, end, older, node = members(depth)
    after = begin + ~older  # the first member of a new node counts in full, below
    own = first_turns(begin, turns[begin]) - first_turns(begin, depth - 1)
    saved = members_size[end] - members_size[begin] - (end - begin) * first_turns(begin, depth - 1) - (nodes_size[end] - nodes_size[after]) - np.where(older, 0, own)
    branches = np.sort((shared * (n + 1) + every)[fresh & (shared >= 0)])
    children = np.searchsorted(branches, depth * (n + 1) + end) - np.searchsorted(branches, depth * (n + 1) + after) + (~older & (turns[begin] > depth))

    parent_begin, parent_end, _, parent = members(np.maximum(depth - 1, 0))
    is_root = depth == 0
    parent[is_root] = None
    starts = np.flatnonzero(fresh | (every == 0))
    copies = np.zeros(n, np.int64)
    copies[starts] = np.diff(np.append(starts, n))
    listed = total(np.where(depth == turns[row], copies[row], 0))
    return pa.RecordBatch.from_pydict({
        "conv_id": smallest.least(begin, end), "depth": pa.array(depth, pa.int32()), "parent_conv_id": pa.array(smallest.least(parent_begin, parent_end), mask=is_root),
        "n_convs": end - begin, "n_children": children, "n_leaves": leaves[end] - leaves[after] + ~older, "saved_bytes": saved,
        "node": pa.array(node, pa.binary()), "parent": pa.array(parent, pa.binary()), "ids": pa.ListArray.from_arrays(pa.array(listed, pa.int32()), pa.array(ids))})


def end_digests(ends: DataFrame) -> DataFrame:
    """``conv_id``, ``depth``, ``ends_sha256``: a hash of each node's comma-joined ids, read part after part."""
    ordered = ends.repartition("conv_id", "depth").sortWithinPartitions("conv_id", "depth", F.col("ids")[0])
    return map_batches(ordered, _hashed, "conv_id long, depth int, ends_sha256 string")


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current, state = None, None
    for batch in batches:
        done = []
        for *node, ids in zip(*(batch[c].to_pylist() for c in ("conv_id", "depth", "ids")), strict=True):
            text = ",".join(map(str, ids)).encode()
            if node == current:
                state.update(b"," + text)
                continue
            if current:
                done.append((*current, state.hexdigest()))
            current, state = node, hashlib.sha256(text)
        yield _digest_rows(done)
    if current:
        yield _digest_rows([(*current, state.hexdigest())])


def _digest_rows(rows: list[tuple]) -> pa.RecordBatch:
    schema = pa.schema([("conv_id", pa.int64()), ("depth", pa.int32()), ("ends_sha256", pa.string())])
    return pa.RecordBatch.from_pylist([dict(zip(schema.names, r, strict=True)) for r in rows], schema)


def trie_digests(talks: DataFrame) -> DataFrame:
    """All nodes with a hash of the conversations that end there."""
    trie = prefix_trie(talks)
    found = trie.nodes.join(end_digests(trie.ends), ["conv_id", "depth"], "left")
    return found.select(
        "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves", F.col("saved_bytes").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
