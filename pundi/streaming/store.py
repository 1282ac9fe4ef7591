"""A result kept in Parquet while micro-batches add to it.

Each micro-batch either writes its rows as one part of a log or, every so
many batches, folds the log and the last snapshot into a new snapshot. Parts
are numbered in a circle and snapshots alternate between two folders, so the
number of files stays bounded however long the stream runs. A batch only
replaces the part that it writes itself, and reads parts of earlier batches
only; repeating it after a failure therefore gives the same result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

BATCH = "batch_id"
# Columns that a stored row has besides its own.
PART = [StructField(BATCH, LongType()), StructField("part", StringType())]


def _valid(parts: DataFrame) -> DataFrame:
    # Rows of the newest snapshot and of the log parts written after it.
    is_snapshot = F.col("part").startswith("snapshot")
    newest = parts.where(is_snapshot).agg(F.max(BATCH).alias("n")).first()["n"]
    newest = -1 if newest is None else newest
    return parts.where((is_snapshot & (F.col(BATCH) == newest)) | (~is_snapshot & (F.col(BATCH) > newest)))


def read_rows(spark: SparkSession, output: str, before: int | None = None, only: Column | None = None,
              schema: StructType | None = None) -> DataFrame:
    """The rows of the newest snapshot and of all batches since, with their ``batch_id``.

    ``before`` leaves out that batch and later ones, as they are when a batch
    is repeated. ``only`` is a condition on the column by which the parts are
    divided; folders that don't meet it are not read. Divided parts without rows hold
    no files that tell the ``schema`` of the rows, so it must be given.
    """
    parts = (spark.read.schema(StructType([*schema, *PART])) if schema else spark.read).parquet(output)
    parts = parts if only is None else parts.where(only)
    return _valid(parts if before is None else parts.where(F.col(BATCH) < before)).drop("part")


def add_batch(batch: DataFrame, batch_id: int, output: str, merge: Callable[[DataFrame], DataFrame],
              every: int, divide_by: str | None = None) -> None:
    """Add the rows of one micro-batch to ``output``; each ``every``-th batch writes a snapshot.

    ``merge`` reduces rows of several batches (with their ``batch_id``) to
    one row per key and keeps every key; with ``every`` = 1 the complete
    result is written after each batch. Each part is divided into folders by
    the column ``divide_by``.
    """
    rows = batch.withColumn(BATCH, F.lit(batch_id).cast("long"))
    part = f"log-{batch_id % every}"
    if batch_id % every == every - 1:
        part = f"snapshot-{batch_id // every % 2}"
        if batch_id > 0:
            reader = batch.sparkSession.read.schema(StructType([*batch.schema, *PART]))
            earlier = reader.parquet(output).where((F.col("part") != part) & (F.col(BATCH) < batch_id))
            rows = rows.unionByName(_valid(earlier).drop("part"))
        rows = merge(rows).withColumn(BATCH, F.lit(batch_id).cast("long"))
    if divide_by:
        rows = rows.hint("rebalance", divide_by)
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
    (writer.partitionBy(divide_by) if divide_by else writer).parquet(f"{output.rstrip('/')}/part={part}")
