"""Landing: validate the twelve finance tables and store them partitioned.

Every report reads the same few fact tables, so they are landed once as
Parquet partitioned by ``source_id`` and ``tahun``. The fiscal-year filters
of the reports then prune whole folders, a rerun for some entities reads
only their partitions, and the landing cuts the lineage back to the
original extracts (JDBC reads or raw files).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from pundi.session import new_shared_folder
from pundi.sources.ledger import Ledger, canonical_order
from pundi.sources.schemas import REQUIRED, TABLES

PARTITION_COLUMNS = ["source_id", "tahun"]


def partition_columns(df: DataFrame) -> list[str]:
    """The landing partition columns present in ``df``."""
    return [c for c in PARTITION_COLUMNS if c in df.columns]


def land_tables(ledger: Ledger, root: str, tables: list[str] | None = None) -> dict[str, str]:
    """Write each validated table to ``<root>/<table>.parquet``; return the paths.

    Tables are validated before anything is written, so a missing or
    mistyped required column fails the whole run. Rows and columns are
    kept unchanged, repeats included. Rows are rebalanced on the partition
    columns before writing: adaptive execution gathers each entity-year into
    few files, splits a large entity-year over several tasks and files, and
    merges small ones, so no task writes a file for every entity.
    """
    names = tables or TABLES
    frames = {name: ledger.table(name) for name in names}
    paths = {}
    for name, df in frames.items():
        parts = partition_columns(df)
        path = f"{root.rstrip('/')}/{name}.parquet"
        if parts:
            df.hint("rebalance", *parts).write.mode("overwrite").partitionBy(*parts).parquet(path)
        else:
            df.write.mode("overwrite").parquet(path)
        paths[name] = path
    return paths


def read_landed(spark: SparkSession, path: str, table: str | None = None) -> DataFrame:
    """Read a landed table with ``source_id`` as text and ``tahun`` as an integer.

    Partition values are stored in folder names; their types are fixed here
    rather than inferred, so a numeric-looking ``source_id`` keeps its
    leading zeros. A table landed without rows has no files to read a
    schema from; with ``table`` given it reads as empty with the table's
    required columns. A missing folder is an error.
    """
    try:
        inferred = spark.read.parquet(path).schema
    except AnalysisException as error:
        if table is None or error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return spark.createDataFrame([], ", ".join(f"{c} {t}" for c, t in REQUIRED[table]))
    fixed = StructType([
        StructField(f.name, StringType(), True) if f.name == "source_id"
        else StructField(f.name, IntegerType(), True) if f.name == "tahun"
        else f
        for f in inferred.fields])
    return spark.read.schema(fixed).parquet(path)


def landed_ledger(spark: SparkSession, root: str) -> Ledger:
    """A ledger over tables landed by :func:`land_tables`."""
    base = root.rstrip("/")
    return Ledger(spark, lambda name: canonical_order(read_landed(spark, f"{base}/{name}.parquet", name), name))


def row_counts(ledger: Ledger, tables: list[str] | None = None) -> DataFrame:
    """``(tabel, source_id, n_rows)`` of each table; lookups without ``source_id`` give NULL."""
    parts = []
    for name in tables or TABLES:
        df = ledger.table(name)
        sid = F.col("source_id") if "source_id" in df.columns else F.lit(None).cast("string")
        parts.append(df.groupBy(sid.alias("source_id")).agg(F.count(F.lit(1)).alias("n_rows"))
                     .select(F.lit(name).alias("tabel"), "source_id", "n_rows"))
    return reduce(DataFrame.unionByName, parts)


def source_landing(spark: SparkSession, path: str) -> DataFrame:
    """Validate and land the twelve tables of ``path``; count the landed rows.

    The landing goes to a new folder below the session's shared folder; the
    counts are read back from the landed copy, so they check the landing.
    """
    root = new_shared_folder(spark, "landing")
    land_tables(Ledger.parquet(spark, path), root)
    return row_counts(landed_ledger(spark, root))


_COUNT_SQL = "SELECT '{t}' AS tabel, {sid} AS source_id, count(*) AS n_rows FROM {t} GROUP BY ALL"
_LOOKUPS = {"ref_rek90", "ref_rek_mapping", "ref_kode"}

SOURCE_LANDING_SQL = " UNION ALL ".join(
    _COUNT_SQL.format(t=t, sid="NULL::VARCHAR" if t in _LOOKUPS else "source_id") for t in TABLES)
