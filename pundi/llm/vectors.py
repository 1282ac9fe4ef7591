"""Near-duplicate vectors through a pivot-permutation index.

Reference vectors, the pivots, are drawn from the data and lie well apart, so
that a dense group shares its pivots however large it is. What all vectors
have in common is taken off first, or they would all be near the same pivots.
Each vector is described by its nearest pivots in order, and stored in their
inverted lists. Vectors that share a list and at least a minimum number of
pivots are candidates; their cosine decides. A pair is judged only in the
list of the lowest pivot that both share, so each link counts once. Long
lists are split by the next pivot that both share.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pundi.llm.batches import group_bounds, read_table, whole_groups
from pundi.llm.blocks import GROUP, deal_pairs
from pundi.llm.simhash import join_sets
from pundi.operators.components import components
from pundi.operators.joins import broadcast_if_small
from pundi.session import ensure_checkpoint_dir

#: Rows of a block; a group of two blocks is compared in one task.
BLOCK = 1024
#: Vectors to a pivot, and the bounds of the number of pivots.
PER_PIVOT, MIN_PIVOTS, MAX_PIVOTS = 50, 32, 4096
#: Rows from which an inverted list counts as long.
LONG_LIST = 16 * BLOCK


def unit(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length one; scaling by the largest component first avoids overflow."""
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """A list column whose rows have equal length as a matrix."""
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return flat.flatten().to_numpy(zero_copy_only=False).reshape(len(flat), -1)


def choose_pivots(drawn: np.ndarray, min_cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Pivots from drawn unit vectors, and the centre that vectors are seen from.

    Vectors linked to a common one lie at most twice the angle of
    ``min_cosine`` apart. None of the pivots are that close, so such vectors
    don't get several pivots whose order differs from member to member. Where
    even unrelated vectors are nearly that close, 0.6 of the closeness of a
    link is the limit instead. Both are measured from the centre.
    """
    centre = drawn.mean(0)
    usual = max(0.0, (len(drawn) * centre @ centre - 1) / max(1, len(drawn) - 1))
    link = max(0.0, (min_cosine - usual) / max(1 - usual, 1e-9))
    seen = drawn - centre
    seen = seen[np.linalg.norm(seen, axis=1) > 1e-6]
    if not len(seen):
        return np.ones((1, drawn.shape[1])), centre
    seen = unit(seen)
    kept = np.zeros(len(seen), bool)
    for k, closeness in enumerate(seen @ seen.T):
        kept[k] = not (closeness[kept] >= max(2 * link ** 2 - 1, 0.6 * link)).any()
    return seen[kept], centre


def nearest_pivots(vectors: np.ndarray, pivots: np.ndarray, nearest: int) -> np.ndarray:
    """Positions of each vector's nearest pivots, nearest first."""
    nearest = min(nearest, len(pivots))
    found = np.empty((len(vectors), nearest), np.int32)
    for first in range(0, len(vectors), BLOCK):
        closeness = vectors[first:first + BLOCK] @ pivots.T
        top = np.argpartition(-closeness, nearest - 1, axis=1)[:, :nearest]
        order = np.argsort(-np.take_along_axis(closeness, top, 1), axis=1, kind="stable")
        found[first:first + BLOCK] = np.take_along_axis(top, order, 1)
    return found


def split_long(lists: DataFrame, n_seconds: int) -> DataFrame:
    """``lists`` with a column ``second``: the next shared pivot that a long list is split by, or null.

    ``ranked`` holds a vector's pivots in ascending order, of which the first
    ``n_seconds`` can be the second one of a pair. A list is only split where
    that leaves fewer pairs to compare, which it doesn't inside a dense group.
    """
    seconds = F.filter(F.slice("ranked", 1, n_seconds), lambda pivot: pivot > F.col("pivot"))
    long = lists.groupBy("bucket").agg(F.count("*").alias("size")).filter(F.col("size") > LONG_LIST)
    split = (lists.select("bucket", seconds.alias("seconds")).join(long, "bucket")
             .select("bucket", "size", F.explode("seconds").alias("second")).groupBy("bucket", "size", "second").count()
             .groupBy("bucket", "size").agg(F.sum(F.col("count").cast("double") ** 2).alias("pairs"))
             .filter(F.col("pairs") < F.col("size").cast("double") ** 2).select("bucket", F.lit(True).alias("split")))
    return (lists.join(broadcast_if_small(split.checkpoint(), 200_000), "bucket", "left")
            .withColumn("second", F.explode(F.when(F.col("split"), seconds).otherwise(F.array(F.lit(None).cast("int")))))
            .withColumn("bucket", F.when(F.col("split"), F.xxhash64("kind", "pivot", "second")).otherwise(F.col("bucket")))
            .drop("split"))


def judge_group(vectors: np.ndarray, prefixes: np.ndarray, pivot: int, n_below: int, weights: np.ndarray,
                side: np.ndarray, label: np.ndarray, min_shared: int, min_cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Links of one group: for each vector the number of vectors linked here, and one it is connected to.

    Pairs judged here share ``n_below`` pivots below ``pivot``; all others belong to another group.
    """
    size = len(vectors)
    known, place = np.unique(prefixes, return_inverse=True)
    holds = np.zeros((size, len(known)), np.float32)
    holds[np.arange(size)[:, None], place.reshape(prefixes.shape)] = 1
    below = holds[:, known < pivot]
    crossing, links, root = bool(side.any()), np.zeros(size, np.int64), np.arange(size)
    for first in range(0, size, 256):
        rows = slice(first, first + 256)
        near = (holds[rows] @ holds.T >= min_shared) & (below[rows] @ below.T == n_below) & (label[rows, None] == label)
        near &= vectors[rows] @ vectors.T >= min_cosine
        if crossing:
            near &= side[rows, None] != side
        near[np.arange(near.shape[0]), np.arange(first, first + near.shape[0])] = False
        links[rows] = near @ weights
        a, b = np.nonzero(near)
        join_sets(root, a + first, b)
    return links, root


def link_vectors(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
                 label_column: str = "label", min_cosine: float = 0.93, nearest: int = 12,
                 min_shared: int = 3) -> DataFrame:
    """Links between vectors of equal label whose cosine is at least ``min_cosine``.

    Returns ``vec_id``, ``n_links`` (other vectors linked directly) and
    ``component_id`` (smallest id connected, the own one included) for every
    row. Equal vectors of a label are compared once and counted as often as
    they occur. Vectors that are null, zero, of unlike length, or hold null
    or non-finite components, and those with a null label or id, link with
    nothing. Other columns are ignored and no rows give no rows.

    Pivots are drawn by a hash of the ids, one for every ``PER_PIVOT``
    vectors within fixed bounds, and those close to another are dropped;
    every vector is indexed.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    def broken(x: Column) -> Column:
        return x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))

    rows = vectors.select(F.col(id_column).alias("vec_id"), F.col(label_column).alias("label"),
                          F.col(vector_column).cast("array<double>").alias("vector"))
    usable = rows.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull()
                         & ~F.exists("vector", broken) & F.exists("vector", lambda x: x != 0))
    distinct = (usable.groupBy("label", "vector").agg(F.min("vec_id").cast("long").alias("first_id"), F.count("*").alias("copies"))
                .withColumn("kind", F.xxhash64("label", F.size("vector"))).checkpoint())
    n_pivots = min(MAX_PIVOTS, max(MIN_PIVOTS, distinct.count() // PER_PIVOT))
    drawn = [row[0] for row in distinct.orderBy(F.xxhash64("first_id"), "first_id").limit(n_pivots).select("vector").collect()]
    width = max(map(len, drawn), default=1)
    pivots, centre = choose_pivots(unit(np.array([x + [0.0] * (width - len(x)) for x in drawn] or [[1.0]])), min_cosine)
    min_shared = min(min_shared, len(pivots))
    n_lists = min(nearest, len(pivots)) - min_shared + 1  # the lowest shared pivot is among each vector's lowest ones

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("vector")
            padded = np.zeros((len(column), width))
            for row, vector in enumerate(column):
                values = vector.values.to_numpy()[:width]
                padded[row, :len(values)] = values
            padded[~padded.any(1), 0] = 1  # all components lie beyond the pivots' width
            found = nearest_pivots(unit(padded) - centre, pivots, nearest)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(list(found), pa.list_(pa.int32()))],
                names=[*batch.schema.names, "pivots"])

    described = distinct.select("first_id", "copies", "kind", "vector").mapInArrow(
        describe, "first_id long, copies long, kind long, vector array<double>, pivots array<int>").checkpoint()
    lists = (described.withColumn("ranked", F.sort_array("pivots"))
             .withColumn("pivot", F.explode(F.slice("ranked", 1, n_lists)))
             .withColumn("bucket", F.xxhash64("kind", "pivot")))
    lists = split_long(lists, n_lists + 1) if min_shared > 1 else lists.withColumn("second", F.lit(None).cast("int"))
    lists = lists.withColumn("n_below", F.col("second").isNotNull().cast("int")).withColumn(
        "pivot", F.coalesce("second", "pivot")).drop("ranked", "second")

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, GROUP):
            bounds = group_bounds(table, GROUP)
            for start, end in zip(bounds[:-1], bounds[1:]):
                if end - start < 2:
                    continue
                group = table.slice(start, end - start)
                column = {name: group.column(name).to_numpy() for name in ("first_id", "copies", "kind", "pivot", "n_below", "side")}
                links, root = judge_group(
                    unit(matrix(group.column("vector"))), matrix(group.column("pivots")), column["pivot"][0],
                    column["n_below"][0], column["copies"], column["side"], column["kind"], min_shared, min_cosine)
                linked = links > 0
                if linked.any():
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(column["first_id"][linked]), pa.array(column["first_id"][root[linked]]),
                         pa.array(links[linked])], names=["a", "b", "n_links"])

    links = deal_pairs(lists, "first_id", BLOCK, []).mapInArrow(judge, "a long, b long, n_links long").checkpoint()
    counts = links.groupBy(F.col("a").alias("first_id")).agg(F.sum("n_links").alias("n_links"))
    joined = components(links.select("a", "b")).withColumnRenamed("node", "first_id")
    classes = (distinct.join(counts, "first_id", "left").join(joined, "first_id", "left")
               .select("label", "vector", (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                       F.coalesce("component", "first_id").alias("component_id")))
    ids = rows.withColumn("label", F.when(F.col("vec_id").isNotNull(), F.col("label")))
    return ids.join(classes, ["label", "vector"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").cast("long").alias("component_id"))


def embedding_links(spark: SparkSession, folder: str) -> DataFrame:
    """Links, group and verdict of every embedding; the vector with the smallest id of a group is kept."""
    return link_vectors(read_table(spark, folder, "embeddings")).select(
        "*", F.col("vec_id").eqNullSafe(F.col("component_id")).alias("kept"))
