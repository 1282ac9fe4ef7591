"""Running totals over groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pundi.functions import money
from pundi.session import ensure_checkpoint_dir


def running_total(df: DataFrame, group: list[str], order: str, value: str, name: str, total_name: str) -> DataFrame:
    """Add ``name``, the sum of ``value`` up to and including each row, and ``total_name``, that of the whole group.

    Rows of a ``group`` stand in the order of ``order``, which must be unique
    in it. The rows are sorted over the cluster, so a large group is spread
    over many tasks: each task adds up its own stretch, and only the sums of
    stretches, one per task and group, are added up across tasks.
    """
    ensure_checkpoint_dir(df.sparkSession)
    ordered = df.orderBy(*group, order).withColumn("_part", F.spark_partition_id()).checkpoint()
    stretches = ordered.groupBy(*group, "_part").agg(F.sum(value).alias("_sum"))
    earlier = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = stretches.select(*group, "_part", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"),
                              money(F.sum("_sum").over(Window.partitionBy(*group))).alias(total_name))
    within = Window.partitionBy("_part", *group).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = ordered.withColumn("_within", F.sum(value).over(within))
    return (summed.join(starts, [*group, "_part"])
            .select(*df.columns, money(F.col("_before") + F.col("_within")).alias(name), total_name))
