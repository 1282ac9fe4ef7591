"""The tree of shared beginnings of conversations, and the tokens that sharing them saves.

Conversations are sorted by their turns, so those with a common beginning
stand together. From the lengths of the beginnings shared by neighbours, each
beginning finds its first and last conversation by two independent binary
searches over a sparse table of range minima. Blocks of the sorted order are
handled apart, each with vectorised searches. Only beginnings that reach
across the border of a block are put together afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pundi.llm.batches import split_words
from pundi.operators.joins import broadcast_if_small
from pundi.session import ensure_checkpoint_dir

DIGEST_BYTES = 16
#: Ids written to one row of a beginning that spans blocks; a hash over many ids is fed row by row.
IDS_PER_ROW = 1000
#: Beginnings that span blocks, up to which their first ids are sent to every task.
MAX_BROADCAST_ROWS = 200_000
NODE = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
SUMS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
SHARES = pa.schema([("key", pa.binary()), ("parent_key", pa.binary()), ("place", pa.int64()), ("ids", pa.string()),
                    ("conv_id", pa.int64()), ("depth", pa.int64()), ("parent_conv_id", pa.int64()),
                    *((name, pa.int64()) for name in SUMS), ("ends_sha256", pa.string())])


def collect_turns(rows: DataFrame) -> DataFrame:
    """``conv_id`` and its ``turns`` in order, each a digest of role and text and the text's number of words.

    ``rows`` has ``conv_id``, ``turn``, ``role`` and ``text``. Null roles and
    texts are empty, a null ``turn`` comes first, and turns with equal
    numbers stand in a fixed order. Rows without ``conv_id`` belong to no
    conversation.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests, words = [], []
            for role, text in zip(*(batch.column(name).to_pylist() for name in ("role", "text"))):
                role = (role or "").encode()
                digests.append(hashlib.blake2b(b"%d:%b%b" % (len(role), role, (text or "").encode()), digest_size=DIGEST_BYTES).digest())
                words.append(len(split_words(text)))
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), batch.column("turn"), pa.array(digests, pa.binary()),
                                              pa.array(words, pa.int64())], names=["conv_id", "turn", "digest", "words"])

    short = (rows.filter(F.col("conv_id").isNotNull())
             .select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), "role", "text")
             .mapInArrow(digest, "conv_id long, turn long, digest binary, words long"))
    in_order = F.sort_array(F.collect_list(F.struct("turn", "digest", "words")))
    return short.groupBy("conv_id").agg(in_order.alias("turns")).select(
        "conv_id", F.transform("turns", lambda turn: F.struct(turn["digest"].alias("digest"), turn["words"].alias("words"))).alias("turns"))


class SparseTable:
    """Minima over all stretches of a power of two of an array."""

    def __init__(self, values: np.ndarray):
        self.levels = [values]
        while 2 << len(self.levels) - 1 <= len(values):
            below, half = self.levels[-1], 1 << len(self.levels) - 1
            self.levels.append(np.minimum(below[:-half], below[half:]))

    def minimum(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Minimum from each ``first`` to each ``last``, both included."""
        level = np.frexp(last - first + 1)[1] - 1
        found = np.empty(len(first), self.levels[0].dtype)
        for k in np.unique(level):
            rows = level == k
            found[rows] = np.minimum(self.levels[k][first[rows]], self.levels[k][last[rows] - (1 << k) + 1])
        return found

    def last_at_least(self, position: np.ndarray, bound: np.ndarray) -> np.ndarray:
        """Binary search to the right: how far all values after ``position`` stay at or above ``bound``."""
        position = position.copy()
        for k in range(len(self.levels) - 1, -1, -1):
            level = self.levels[k]
            ahead = np.minimum(position + 1, len(level) - 1)
            position[(position + 1 < len(level)) & (level[ahead] >= bound)] += 1 << k
        return position

    def first_at_least(self, position: np.ndarray, bound: np.ndarray) -> np.ndarray:
        """Binary search to the left: from where all values up to ``position`` stay at or above ``bound``, less one."""
        position = position.copy()
        for k in range(len(self.levels) - 1, -1, -1):
            start = position - (1 << k) + 1
            position[(start >= 1) & (self.levels[k][np.maximum(start, 0)] >= bound)] -= 1 << k
        return position


def shared_turns(one: list, other: list) -> int:
    """Number of turns that two conversations share from the start."""
    return next((k for k, (a, b) in enumerate(zip(one, other)) if a != b), min(len(one), len(other)))


def beginning_keys(digests: np.ndarray) -> list[bytes]:
    """A key for every beginning of a conversation, from the empty one to the whole."""
    chain = hashlib.blake2b(digest_size=DIGEST_BYTES)
    keys = [chain.digest()]
    for digest in digests:
        chain.update(digest.tobytes())
        keys.append(chain.copy().digest())
    return keys


def hash_ids(ids: np.ndarray) -> str:
    return hashlib.sha256(",".join(map(str, ids.tolist())).encode()).hexdigest()


def block_nodes(batch: pa.RecordBatch, before: int, after: int, order: int) -> Iterator[pa.RecordBatch]:
    """The nodes of one block of sorted conversations.

    ``before`` and ``after`` are the turns that its first and last
    conversation share with their neighbours in other blocks, -1 if there is
    none. Nodes that these neighbours belong to as well have a ``key`` and
    this block's share of their figures; ``parent_key`` names a parent of
    that kind. Every quantity is a sum over positions, so shares add up.
    """
    ids, turns = batch.column("conv_id").to_numpy(), batch.column("turns")
    n, size = len(ids), np.diff(turns.offsets.to_numpy())
    flat = turns.flatten()
    digests = np.frombuffer(b"".join(flat.field("digest").to_pylist()), "V%d" % DIGEST_BYTES)
    halves = digests.view("<u8").reshape(-1, 2)
    first_turn = np.cumsum(size) - size

    # Turns shared with the conversation before: the number of leading equal turns.
    row = np.repeat(np.arange(n), size)
    depth = np.arange(len(row)) - first_turn[row]
    has_other = (row > 0) & (depth < size[row - 1])
    other = np.where(has_other, first_turn[row - 1] + depth, 0)
    equal = has_other & (halves == halves[other]).all(1)
    shared = np.minimum(size, np.r_[0, size[:-1]])
    np.minimum.at(shared, row[~equal], depth[~equal])
    shared = np.r_[before, shared[1:], after]

    # Every beginning of every conversation, from depth 0, looks for its first and last conversation.
    row = np.repeat(np.arange(n), size + 1)
    top = np.cumsum(size + 1) - size - 1
    depth = np.arange(len(row)) - top[row]
    minima = SparseTable(shared[:n])
    left, right = minima.first_at_least(row, depth), minima.last_at_least(row, depth)
    words = np.zeros(len(row), np.int64)
    words[depth > 0] = flat.field("words").to_numpy()
    words = np.cumsum(words)
    words -= words[top[row]]  # words of the turns up to this depth

    new = depth > shared[row]  # no conversation before, in any block, begins like this
    inner = new & (depth > 0)
    parent = np.where(depth > 0, top[left[np.maximum(np.arange(len(row)) - 1, 0)]] + depth - 1, 0)
    children = np.bincount(parent[inner], minlength=len(row))
    leaf = np.r_[0, np.cumsum(shared[1:] < size)]
    total = words[top + size]
    seen = np.clip(shared[:n], 0, size)
    all_words, new_words = np.r_[0, np.cumsum(total)], np.r_[0, np.cumsum(total - words[top + seen])]

    node = np.flatnonzero(left == row)
    row, depth, right, parent = row[node], depth[node], right[node], parent[node]
    above = np.maximum(depth - 1, 0)
    saved = (all_words[right + 1] - all_words[row] - (right - row + 1) * words[top[row] + above]
             - (new_words[right + 1] - new_words[row + 1]) - total[row] + words[top[row] + np.maximum(above, seen[row])])
    conv_id = SparseTable(ids).minimum(row, right)
    is_open = ((row == 0) & (before >= depth)) | ((right == n - 1) & (after >= depth))
    place = np.zeros(len(top) + len(flat), np.int64)
    place[node] = np.arange(len(node))
    parent = place[parent]
    # Conversations that end at a node stand first among its members and are all equal.
    equal_to_last = np.r_[False, (shared[1:n] == size[1:]) & (size[1:] == size[:-1])]
    run_end = np.r_[np.flatnonzero(~equal_to_last)[1:], n]
    ends = np.where(size[row] == depth, run_end[np.cumsum(~equal_to_last)[row] - 1], row)

    keys = {0: beginning_keys(digests[:size[0]]), n - 1: beginning_keys(digests[first_turn[-1]:])} if is_open.any() else {}
    def key(k: int) -> bytes:
        return keys[0 if row[k] == 0 else n - 1][depth[k]]

    no_ids = hash_ids(ids[:0])
    inside = np.flatnonzero(~is_open)
    has_parent = depth > 0
    known = has_parent & ~is_open[parent]
    yield pa.RecordBatch.from_pydict({
        "key": pa.nulls(len(inside), pa.binary()),
        "parent_key": pa.array([key(parent[k]) if has_parent[k] and not known[k] else None for k in inside], pa.binary()),
        "place": pa.array(np.full(len(inside), order)), "ids": pa.nulls(len(inside), pa.string()),
        "conv_id": conv_id[inside], "depth": depth[inside],
        "parent_conv_id": pa.array(conv_id[parent[inside]], mask=~known[inside]),
        "n_convs": (right - row + 1)[inside], "n_children": children[node][inside],
        "n_leaves": (leaf[right + 1] - leaf[row])[inside], "saved_tokens": saved[inside],
        "ends_sha256": [hash_ids(ids[row[k]:ends[k]]) if ends[k] > row[k] else no_ids for k in inside]}, schema=SHARES)
    shares = []
    for k in np.flatnonzero(is_open):
        share = {"key": key(k), "parent_key": key(parent[k]) if depth[k] else None, "conv_id": conv_id[k], "depth": depth[k],
                 "n_convs": right[k] - row[k] + 1, "n_children": children[node[k]], "n_leaves": leaf[right[k] + 1] - leaf[row[k]],
                 "saved_tokens": saved[k]}
        ended = ids[row[k]:ends[k]].tolist()
        for start in range(0, max(len(ended), 1), IDS_PER_ROW):
            shares.append(share | {"place": order + start, "ids": ",".join(map(str, ended[start:start + IDS_PER_ROW]))})
            share = share | dict.fromkeys(SUMS, 0)
    if shares:
        yield pa.RecordBatch.from_pylist(shares, schema=SHARES)


def add_shares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One node from its shares, which arrive by key and place; ids go into the hash as they come."""
    rows = (row for batch in batches for row in batch.to_pylist())
    for _, shares in groupby(rows, lambda row: row["key"]):
        node, digest, separator = None, hashlib.sha256(), ""
        for share in shares:
            if node is None:
                node = share
            else:
                node |= {name: node[name] + share[name] for name in SUMS} | {"conv_id": min(node["conv_id"], share["conv_id"])}
            if share["ids"]:
                digest.update((separator + share["ids"]).encode())
                separator = ","
        yield pa.RecordBatch.from_pylist([node | {"ids": None, "ends_sha256": digest.hexdigest()}], schema=SHARES)


def prefix_nodes(conversations: DataFrame) -> DataFrame:
    """One row for every distinct beginning of ``conversations`` (``conv_id`` and ``turns``, as from :func:`collect_turns`).

    A node stands for the first ``depth`` turns of its members and is named
    by the smallest ``conv_id`` among them; ``parent_conv_id`` names the
    beginning one turn shorter. ``n_convs`` counts members, ``n_children``
    the distinct next turns and ``n_leaves`` the nodes without any in the
    subtree. ``saved_tokens`` is the number of words that are stored once
    instead of once a conversation in the subtree. ``ends_sha256`` is the
    hash of the ids that end here, in ascending order.

    Conversations without turns are members of the root; no conversations
    give no root. Equal conversations count each. A conversation with a null
    id is left out, one with null turns has none; other columns are ignored.
    The driver receives two conversations of each partition.
    """
    ensure_checkpoint_dir(conversations.sparkSession)
    turns = F.coalesce("turns", F.array().cast(conversations.schema["turns"].dataType))
    ordered = (conversations.filter(F.col("conv_id").isNotNull()).select("conv_id", turns.alias("turns"))
               .orderBy(F.col("turns.digest"), "conv_id").checkpoint())
    borders = (ordered.groupBy(F.spark_partition_id().alias("part"))
               .agg(F.min("turns.digest").alias("first"), F.max("turns.digest").alias("last")).orderBy("part"))
    before, after, earlier = {}, {}, None
    for border in borders.toLocalIterator():
        if earlier:
            before[border["part"]] = after[earlier["part"]] = shared_turns(earlier["last"], border["first"])
        earlier = border

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        held, order, common = None, part << 40, before.get(part, -1)
        for batch in batches:
            if not batch.num_rows:
                continue
            if held is not None:
                last, first = (one.column("turns")[k].values.field("digest").to_pylist() for one, k in ((held, -1), (batch, 0)))
                following = shared_turns(last, first)
                yield from block_nodes(held, common, following, order)
                common, order = following, order + held.num_rows
            held = batch
        if held is not None:
            yield from block_nodes(held, common, after.get(part, -1), order)

    nodes = ordered.mapInArrow(blocks, f"key binary, parent_key binary, place long, ids string, {NODE}").checkpoint()
    across = (nodes.filter(F.col("key").isNotNull()).repartition("key").sortWithinPartitions("key", "place")
              .mapInArrow(add_shares, nodes.schema).checkpoint())
    parents = across.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("first_id"))
    inside = nodes.filter(F.col("key").isNull())
    columns = [column.split()[0] for column in NODE.split(", ")]
    found = (inside.filter(F.col("parent_key").isNotNull()).unionByName(across)
             .join(broadcast_if_small(parents, MAX_BROADCAST_ROWS), "parent_key", "left").withColumn("parent_conv_id", F.col("first_id")))
    return inside.filter(F.col("parent_key").isNull()).select(*columns).unionByName(found.select(*columns))
