"""Near-duplicate documents by SimHash fingerprints and a Gray-order hierarchical index.

Fingerprints within a few bits of each other are linked, without exception.
The index has three parts:

* Its top nodes are masked bit patterns. The 64 bits are cut into
  ``max_bits + 2`` segments; fingerprints that differ in at most ``max_bits``
  bits agree on at least two whole segments, so every linked pair meets below
  a top node that fixes two segments. Top nodes are spread over the cluster.
* Below a top node, fingerprints are sorted by their rank in the reflected
  Gray code and grouped in runs. Bits that a run shares are factored into its
  node; runs of runs share fewer bits and form the upper nodes.
* A search adds up the differences to the shared bits on its way down and
  leaves a whole group as soon as they exceed the limit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pundi.llm.batches import free_name, group_bounds, read_table, whole_groups
from pundi.llm.blocks import GROUP, deal_pairs
from pundi.operators.components import components
from pundi.session import ensure_checkpoint_dir

SEED = 42
FANOUT = 16
#: Rows of a block; a group of two blocks is compared in one task.
BLOCK = 2048
#: bit k of byte value v, for every v
BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprint(text: str | None, shingle_words: int = 4) -> int:
    """64-bit SimHash over the XXH64 of every word shingle; a text without words has fingerprint zero."""
    words = text.encode().lower().split() if text else []
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words]) - 1
    starts = np.append(0, ends[:-1] + 1).tolist()
    ends = ends[shingle_words - 1:].tolist() or [len(joined)]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[start:end], SEED) for start, end in zip(starts, ends)], "<u8")
    spots = hashes.view(np.uint8).reshape(-1, 8) + np.arange(0, 2048, 256)
    counts = (np.bincount(spots.ravel(), minlength=2048).reshape(8, 256) @ BYTE_BITS).ravel()
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Position of each 64-bit code in the reflected Gray code."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class GrayIndex:
    """Hierarchy over Gray-sorted codes; each node holds the bits its codes share beyond its parent's."""

    def __init__(self, codes: np.ndarray):
        self.order = np.argsort(gray_rank(codes), kind="stable")
        all_set = any_set = codes[self.order]
        shared = [np.full(len(codes), ~np.uint64(0))]
        values = [all_set]
        while len(all_set) > FANOUT:
            starts = np.arange(0, len(all_set), FANOUT)
            all_set = np.bitwise_and.reduceat(all_set, starts)
            any_set = np.bitwise_or.reduceat(any_set, starts)
            shared.append(~(all_set ^ any_set))
            values.append(all_set)
        own = [mask & ~np.repeat(upper, FANOUT)[:len(mask)] for mask, upper in zip(shared, shared[1:])]
        self.levels = list(zip(values, [*own, shared[-1]]))[::-1]

    def search(self, queries: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (query, code) of positions that differ in at most ``max_bits`` bits."""
        n_top = len(self.levels[0][0])
        query = np.repeat(np.arange(len(queries)), n_top)
        node = np.tile(np.arange(n_top), len(queries))
        spent = np.zeros(len(query), np.int64)
        for depth, (values, own) in enumerate(self.levels):
            if depth:
                query, spent = np.repeat(query, FANOUT), np.repeat(spent, FANOUT)
                node = (node[:, None] * FANOUT + np.arange(FANOUT)).ravel()
                there = node < len(values)
                query, spent, node = query[there], spent[there], node[there]
            spent = spent + np.bitwise_count((queries[query] ^ values[node]) & own[node])
            near = spent <= max_bits
            query, node, spent = query[near], node[near], spent[near]
        return query, self.order[node]


def join_sets(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge, in place, the sets of ``a[i]`` and ``b[i]``; ``root`` names each member's set."""
    while True:
        apart = root[a] != root[b]
        if not apart.any():
            return
        a, b = a[apart], b[apart]
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        goal = np.arange(len(root))
        np.minimum.at(goal, high, low)
        while (goal[goal] != goal).any():
            goal = goal[goal]
        root[:] = goal[root]


def group_links(codes: np.ndarray, side: np.ndarray, max_bits: int) -> np.ndarray:
    """For each code of a group the position of a code it is connected to, itself if none."""
    root = np.arange(len(codes))
    crossing = bool(side.any())
    targets = np.flatnonzero(side == 1) if crossing else root.copy()
    sources = np.flatnonzero(side == 0)
    if len(targets) and len(sources):
        index = GrayIndex(codes[targets])
        for start in range(0, len(sources), 256):
            chunk = sources[start:start + 256]
            query, found = index.search(codes[chunk], max_bits)
            join_sets(root, chunk[query], targets[found])
    return root


def fingerprint_links(codes: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints within ``max_bits`` bits of each other.

    ``codes`` has one row per distinct ``fingerprint`` (long). Within a group
    only links that connect something new are returned, so their number
    follows the number of fingerprints, not of pairs.
    """
    edges = np.linspace(0, 64, max_bits + 3).astype(int)
    segments = [(int(low), int(high - low)) for low, high in zip(edges, edges[1:])]
    parts = [F.shiftrightunsigned("fingerprint", low).bitwiseAND(F.lit((1 << width) - 1)) for low, width in segments]
    top_nodes = [
        F.shiftleft(parts[first], segments[second][1]).bitwiseOR(parts[second]).bitwiseOR(F.lit(number << 40))
        for number, (first, second) in enumerate(combinations(range(len(segments)), 2))]
    below = codes.select("fingerprint", F.explode(F.array(*top_nodes)).alias("bucket"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, GROUP):
            fingerprints = table.column("fingerprint").to_numpy()
            codes, side = fingerprints.view(np.uint64), table.column("side").to_numpy()
            bounds = group_bounds(table, GROUP)
            root = np.arange(len(codes))
            small = np.diff(bounds) <= FANOUT
            group = np.repeat(np.arange(len(small)), np.diff(bounds))
            alone = np.repeat(small, np.diff(bounds))
            for step in range(1, FANOUT):  # a group that fits one run needs no upper nodes
                near = (group[step:] == group[:-step]) & alone[step:]
                near[near] = np.bitwise_count(codes[step:][near] ^ codes[:-step][near]) <= max_bits
                a = np.flatnonzero(near)
                join_sets(root, a, a + step)
            for start, end in zip(bounds[:-1][~small], bounds[1:][~small]):
                root[start:end] = start + group_links(codes[start:end], side[start:end], max_bits)
            linked = root != np.arange(len(root))
            yield pa.RecordBatch.from_arrays(
                [pa.array(fingerprints[linked]), pa.array(fingerprints[root[linked]])], names=["a", "b"])

    return deal_pairs(below, "fingerprint", BLOCK, []).mapInArrow(run, "a long, b long")


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """Groups of documents connected by fingerprints that differ in at most ``max_bits`` bits.

    Returns ``doc_id``, ``fingerprint`` (long) and ``component_id``, the
    smallest id of the group, for every row. Null and empty texts have
    fingerprint zero and are linked like any other. Repeated rows share a
    group, null ids are kept (a group without any id has a null
    ``component_id``), other columns are ignored, no rows give no rows.
    """
    id_type = docs.schema[id_column].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = [fingerprint(text.as_py(), shingle_words) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.array(codes, np.uint64).view(np.int64))],
                names=["doc_id", "fingerprint"])

    ensure_checkpoint_dir(docs.sparkSession)
    marked = (docs.select(id_column, text_column)
              .mapInArrow(run, f"doc_id {id_type}, fingerprint long").checkpoint())
    codes = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("smallest")).checkpoint()
    joined = components(fingerprint_links(codes.select("fingerprint"), max_bits))
    of_code = (codes.join(joined, codes["fingerprint"] == joined["node"], "left")
               .select("fingerprint", "smallest", F.coalesce("component", "fingerprint").alias("component")))
    of_component = of_code.groupBy("component").agg(F.min("smallest").alias("component_id"))
    named = of_code.join(of_component, "component").select("fingerprint", "component_id")
    return marked.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_of_each(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                     shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """The rows of ``docs`` left when one document of each group of near-duplicates stays.

    The one with the smallest id stays, with all its columns. An id with
    several texts stands for as many documents. Of rows that repeat both id
    and text one stays; rows without an id stay unless an equal text without
    id was there before.
    """
    key = free_name(docs, "document")
    named = F.struct(F.col(id_column).isNull().alias("unnamed"), F.col(id_column).alias("id"), F.xxhash64(text_column).alias("digest"))
    keyed = docs.withColumn(key, named)
    gone = (near_duplicates(keyed, key, text_column, shingle_words, max_bits)
            .filter("doc_id <> component_id and not doc_id.unnamed").select("doc_id").distinct())
    return keyed.join(gone, keyed[key] == gone["doc_id"], "left_anti").dropDuplicates([key]).drop(key)


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document: 4-word shingles, at most 4 differing bits."""
    return near_duplicates(read_table(spark, folder, "documents")).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
