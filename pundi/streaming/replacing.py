"""Totals over documents that may be sent again, corrected or withdrawn.

The stored documents say what each had added to the totals. When some are
replaced, that is taken back and what they add now is added, so the totals
change by the difference and nothing else is computed again. Documents are
stored in buckets of their key; a batch reads the buckets of its own
documents only.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pundi.operators.documents import JOURNAL_KEY
from pundi.streaming import store

BUCKETS = 64
SNAPSHOT_EVERY = 50
BUCKET = "bucket"


def newest_documents(rows: DataFrame) -> DataFrame:
    """One row per document: its content as of the last batch that changed it."""
    return rows.groupBy(*JOURNAL_KEY, BUCKET).agg(F.max_by("content", store.BATCH).alias("content"))


def replace_documents(incoming: DataFrame, batch_id: int, output: str, effects: Callable[[DataFrame, int], DataFrame],
                      totals: Callable[[DataFrame], DataFrame], snapshot_every: int = SNAPSHOT_EVERY) -> None:
    """Replace stored documents by those ``incoming`` whose ``content`` is greater, and carry the totals forward.

    ``effects`` gives what documents add to the totals, times a sign;
    ``totals`` adds effects up per key. Batches are numbered from 0. A batch
    reads earlier ones only and replaces nothing but its own part, so it may
    be repeated after a failure.
    """
    spark, root = incoming.sparkSession, output.rstrip("/")
    documents, latest = f"{root}/documents", f"{root}/changed"
    incoming = incoming.select(*JOURNAL_KEY, F.pmod(F.xxhash64(*JOURNAL_KEY), F.lit(BUCKETS)).cast("int").alias(BUCKET), "content")
    # Written once and read back, as the changed documents are needed several times.
    incoming.write.mode("overwrite").parquet(latest)
    rows = spark.read.schema(incoming.schema).parquet(latest).withColumn("earlier", F.lit(None).cast(incoming.schema["content"].dataType))
    if batch_id > 0:
        touched = [row[BUCKET] for row in rows.select(BUCKET).distinct().collect()]
        stored = newest_documents(store.read_rows(spark, documents, batch_id, F.col(BUCKET).isin(touched), incoming.schema))
        rows = rows.unionByName(stored.withColumnRenamed("content", "earlier"), allowMissingColumns=True)
    both = (rows.groupBy(*JOURNAL_KEY, BUCKET).agg(F.max("content").alias("content"), F.max("earlier").alias("earlier"))
            .where(F.col("content").isNotNull() & (F.col("earlier").isNull() | (F.col("content") > F.col("earlier")))))
    both.write.mode("overwrite").parquet(f"{root}/replaced")
    both = spark.read.schema(both.schema).parquet(f"{root}/replaced")
    before = both.where(F.col("earlier").isNotNull()).select(*JOURNAL_KEY, F.col("earlier").alias("content"))
    change = effects(both, 1).unionByName(effects(before, -1))
    store.add_batch(change, batch_id, f"{root}/totals", totals, every=1)
    store.add_batch(both.drop("earlier"), batch_id, documents, newest_documents, snapshot_every, divide_by=BUCKET)


def stored_totals(spark: SparkSession, output: str) -> DataFrame:
    """The totals after the last batch, with those that came to nothing."""
    return store.read_rows(spark, f"{output.rstrip('/')}/totals")
