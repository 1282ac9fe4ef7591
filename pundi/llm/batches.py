"""Small helpers shared by the text operators: table access, words and whole groups of sorted rows."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` of a folder holding one ``<name>.parquet`` per table."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def held_out(folds: int, fold: int) -> Column:
    """Whether a document belongs to the fold kept out of learning, by the CRC-32 of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold, F.lit(False))


def free_name(frame: DataFrame, wish: str) -> str:
    """``wish``, lengthened until no column of ``frame`` has that name (names ignore case)."""
    taken = {c.lower() for c in frame.columns}
    while wish.lower() in taken:
        wish += "_"
    return wish


def split_words(text: str | None) -> list[bytes]:
    """Maximal runs of characters other than space, tab, newline, vertical tab, form feed and return."""
    return text.encode().split() if text else []


def whole_groups(batches: Iterable[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Regroup sorted batches so that rows with equal ``keys`` always arrive in one table.

    Only the last, unfinished group is held back, so memory is bounded by
    one batch plus the largest group. Keys hold no nulls.
    """
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        changes = np.zeros(batch.num_rows, bool)
        for key in keys:
            column = batch.column(key).to_numpy(zero_copy_only=False)
            changes[1:] |= column[1:] != column[:-1]
            if len(held) > 1:
                changes[0] |= held[-2].column(key)[-1].as_py() != batch.column(key)[0].as_py()
        starts = np.flatnonzero(changes)
        if len(starts):
            cut = int(starts[-1])
            done = [*held[:-1], batch.slice(0, cut)]
            yield pa.Table.from_batches(done)
            held = [batch.slice(cut)]
    if held:
        yield pa.Table.from_batches(held)


def group_bounds(table: pa.Table, keys: list[str]) -> np.ndarray:
    """Start of every run of equal keys in a sorted table, with the number of rows at the end."""
    changes = np.ones(table.num_rows, bool)
    if table.num_rows:
        changes[1:] = False
        for key in keys:
            column = table.column(key).to_numpy()
            changes[1:] |= column[1:] != column[:-1]
    return np.append(np.flatnonzero(changes), table.num_rows)
