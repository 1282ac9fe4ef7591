"""Join helpers: null-safe lookups and outer joins that spread NULL keys.

A lookup is sent to every task only where its measured size allows it.
Otherwise Spark chooses the join: a broadcast under
``spark.sql.autoBroadcastJoinThreshold`` or decided by adaptive execution
from measured sizes, else a sort-merge join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Number of buckets over which rows with a NULL join key are spread. Such rows
# can never match, but a hash partitioner would send all of them to one task.
NULL_KEY_SPREAD = 512


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """``df`` marked for broadcast if it has at most ``max_rows`` rows, else unchanged.

    The check counts at most ``max_rows + 1`` rows, so it stays cheap even
    when the table turns out large; a larger table is left to Spark's own
    choice (a shuffle join, or a broadcast chosen by adaptive execution from
    measured sizes).
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def lookup(df: DataFrame, dim: DataFrame, keys: list[str], null_safe: bool = True,
           broadcast: bool = False) -> DataFrame:
    """Left join ``dim`` onto ``df`` on ``keys``, adding the other columns of ``dim``.

    With ``null_safe`` a NULL key matches a NULL key, as an in-memory join
    of collected tables does; otherwise NULL matches nothing. ``dim`` must be
    unique on ``keys`` so that rows of ``df`` are never repeated. With
    ``broadcast`` the lookup is sent to every task, so ``df`` is not
    shuffled and a key shared by many rows (or NULL on many rows) cannot
    overload one task; callers set it only for lookups of checked size.
    """
    if not null_safe:
        return df.join(F.broadcast(dim) if broadcast else dim, keys, "left")
    renamed = dim.select(*[F.col(k).alias(f"_lk_{k}") for k in keys],
                         *[c for c in dim.columns if c not in keys])
    if broadcast:
        renamed = F.broadcast(renamed)
    cond = reduce(lambda a, b: a & b,
                  [df[k].eqNullSafe(renamed[f"_lk_{k}"]) for k in keys])
    return df.join(renamed, cond, "left").drop(*[f"_lk_{k}" for k in keys])


def _all_present(df: DataFrame, keys: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [df[k].isNotNull() for k in keys])


def spread_outer_join(left: DataFrame, right: DataFrame, keys: list[str],
                      how: str = "left") -> DataFrame:
    """``left.join(right, keys, how)`` for ``how`` in ``left`` or ``left_anti``.

    Equality is exact and NULL matches nothing. Left rows with a NULL key get a
    salt drawn from a hash of the row, so a key column that is NULL on a large
    share of rows does not pile up in one shuffle partition; matching rows have
    salt 0 on both sides and join as usual.
    """
    if how not in ("left", "left_anti"):
        raise ValueError(f"unsupported join type {how}")
    salt = F.when(_all_present(left, keys), F.lit(0)).otherwise(
        F.pmod(F.xxhash64(*[F.col(c) for c in left.columns]), F.lit(NULL_KEY_SPREAD)))
    salted_left = left.withColumn("_null_salt", salt.cast("int"))
    salted_right = right.where(_all_present(right, keys)).withColumn("_null_salt", F.lit(0))
    joined = salted_left.join(salted_right, [*keys, "_null_salt"], how)
    return joined.drop("_null_salt")
