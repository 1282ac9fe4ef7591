"""Deal rows that share a bucket into groups of bounded size without losing a pair.

Buckets of any size occur: a third of all rows may share one. A bucket of up
to ``size`` rows is one group. A larger one is cut into blocks, and every two
of its blocks meet in a group of their own, so groups stay small, are spread
over the cluster, and together still see each pair exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Columns that name a group; ``side`` is 0 in the first block and 1 in the second.
GROUP = ["bucket", "first_block", "second_block"]


def deal_pairs(rows: DataFrame, id_column: str, size: int, order: list[str]) -> DataFrame:
    """``rows`` with the columns of ``GROUP`` and ``side``, grouped and sorted within partitions.

    ``rows`` has a long ``bucket``. Within a group whose blocks differ, only
    pairs of opposite ``side`` are new.
    """
    large = (rows.groupBy("bucket").count().filter(F.col("count") > size)
             .select("bucket", F.ceil(F.col("count") / size).cast("int").alias("n_blocks")))
    own = F.pmod(F.xxhash64(id_column), F.col("n_blocks")).cast("int")
    dealt = (rows.join(large, "bucket", "left").withColumn("n_blocks", F.coalesce("n_blocks", F.lit(1)))
             .withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)))
             .withColumn("first_block", F.least("own", "other"))
             .withColumn("second_block", F.greatest("own", "other"))
             .withColumn("side", (F.col("own") > F.col("other")).cast("int"))
             .drop("n_blocks", "own", "other"))
    return dealt.repartition(*GROUP).sortWithinPartitions(*GROUP, *order)
