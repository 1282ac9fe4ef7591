"""Rows dealt by entity before they grow, so a report per entity is written without moving its rows again.

A report row carries names and repeats its document's texts, so it is several
times larger than the rows it is made from. Reports written to one folder per
entity therefore deal their documents by entity first; expanding, joining and
grouping then happen where the rows are written.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Column with a row's part of its entity, and the documents and lines in one part at most, about:
# a part is handled by one task and becomes one file.
PART = "_part"
ROWS_PER_PART = 250_000


def part_counts(*tables: DataFrame) -> DataFrame:
    """``(source_id, _parts)``: how many parts the rows of each entity in ``tables`` are dealt over."""
    rows = reduce(DataFrame.unionAll, [table.select("source_id") for table in tables])
    return rows.groupBy("source_id").agg(
        F.ceil(F.count(F.lit(1)) / F.lit(ROWS_PER_PART)).cast("int").alias("_parts"))


def deal_by_entity(df: DataFrame, counts: DataFrame, spread: Column) -> DataFrame:
    """``df`` with the column ``_part``, each part of an entity brought to one task.

    ``spread`` is a hash: rows of one entity with the same hash share a part.
    ``counts`` comes from :func:`part_counts` and has one row per entity.
    """
    part = F.pmod(spread, F.coalesce("_parts", F.lit(1))).cast("int")
    dealt = df.join(F.broadcast(counts), "source_id", "left").withColumn(PART, part).drop("_parts")
    return dealt.repartition("source_id", PART)


def part_of(df: DataFrame) -> list[str]:
    """``_part`` if ``df`` was dealt by entity, nothing otherwise."""
    return [PART] if PART in df.columns else []
