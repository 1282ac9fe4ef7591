"""The set of finance tables a report reads, as lazy, validated DataFrames."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import reduce
from operator import add

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pundi.sources.schemas import REQUIRED, validate


class Ledger:
    """Finance tables of one or many entity databases.

    Tables are loaded on first use, validated against their required columns
    and cached as DataFrame objects (not as data), so a report touches only
    the tables it needs and Spark prunes columns and pushes filters into each
    scan. Landed copies keep the same names, so the same class reads raw
    extracts and partitioned landings alike.
    """

    def __init__(self, spark: SparkSession, loader: Callable[[str], DataFrame]):
        self.spark = spark
        self._loader = loader
        self._frames: dict[str, DataFrame] = {}
        self._small: dict[tuple[str, int], bool] = {}

    @classmethod
    def parquet(cls, spark: SparkSession, path: str) -> "Ledger":
        """Tables stored as ``<path>/<table>.parquet`` (a file or a folder)."""
        root = path.rstrip("/")

        def load(name: str) -> DataFrame:
            df = spark.read.parquet(f"{root}/{name}.parquet")
            return canonical_order(df, name)

        return cls(spark, load)

    @classmethod
    def from_frames(cls, spark: SparkSession, frames: Mapping[str, DataFrame]) -> "Ledger":
        """Tables given as DataFrames, for example read over JDBC."""
        return cls(spark, lambda name: frames[name])

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = validate(self._loader(name), name)
        return self._frames[name]

    def has_at_most(self, name: str, max_rows: int, max_text: int = 256 << 20) -> bool:
        """Whether table ``name`` holds at most ``max_rows`` rows and ``max_text`` bytes of text (measured once, bounded)."""
        key = (name, max_rows)
        if key not in self._small:
            rows = self.table(name).limit(max_rows + 1)
            text = [F.coalesce(F.octet_length(c), F.lit(0)) for c, kind in rows.dtypes if kind == "string"]
            n_rows, size = rows.agg(F.count(F.lit(1)), F.coalesce(F.sum(reduce(add, text, F.lit(0))), F.lit(0))).first()
            self._small[key] = n_rows <= max_rows and size <= max_text
        return self._small[key]

    def with_table(self, name: str, df: DataFrame) -> "Ledger":
        """A ledger that reads ``df`` for ``name`` and this ledger's tables otherwise."""
        parent = self
        return Ledger(self.spark, lambda n: df if n == name else parent.table(n))

    def __getattr__(self, name: str) -> DataFrame:
        if name in REQUIRED:
            return self.table(name)
        raise AttributeError(name)


def canonical_order(df: DataFrame, name: str) -> DataFrame:
    """Put the required columns of ``name`` first, in their source order."""
    # A landing partitioned by source_id and tahun moves those columns last;
    # restore the source order so column positions match the extracts.
    first = [c for c, _ in REQUIRED[name] if c in df.columns]
    if df.columns[: len(first)] == first or not set(first) <= set(df.columns):
        return df
    wanted = [c for c, _ in REQUIRED[name]]
    rest = [c for c in df.columns if c not in wanted]
    return df.select(*wanted, *rest)
