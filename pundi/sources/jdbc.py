"""Reading the finance tables of many entity databases over JDBC.

Each entity keeps its own database with the same tables. One Spark job reads
all of them: every table is read from every database in parallel
partitions, tagged with ``source_id`` and unioned, so the reports run once
over all entities instead of once per database.

Tables that grow are split with ``predicates``: one WHERE clause per
partition, each a hash bucket, so the database serves the buckets in parallel
and no partition holds a whole table. Lookups are read in one partition.
Filters and column pruning that Spark derives from the reports reach the
database as part of each partition's query.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pundi.sources.database_layout import report_table
from pundi.sources.ledger import Ledger
from pundi.sources.schemas import ACCT, LEGACY, TABLES, UNIT

# Columns whose hash deals the rows of each growing table into buckets.
SPLIT_COLUMNS = {
    "ta_jurnalsemuaak": ["no_bukti"],
    "ta_jurnalsemuaak_rinc": ["no_bukti"],
    "ta_saldo_awalak": [*UNIT, *ACCT],
    "ta_rask_arsip": [*UNIT, *LEGACY],
    "ta_sp2d": ["no_spm"],
    "ta_spm": ["no_spm"],
    "ta_spm_rinc": ["no_spm"],
    "ta_spp": ["no_spp"],
    "ta_spp_rinc": ["no_spp"],
    "ta_spp_kontrak": ["no_spp"],
    "ta_sts": ["no_sts"],
    "ta_sts_rinc": ["no_sts"],
    "ta_kontrak": ["no_kontrak"],
    "ta_kontrak_addendum": ["no_kontrak"],
}
DEFAULT_BUCKETS = 16
# Hash function of a text, by dialect.
HASHES = {"sqlserver": "CHECKSUM", "postgresql": "hashtext"}


def hash_bucket_predicates(columns: list[str], buckets: int, dialect: str = "sqlserver") -> list[str]:
    """WHERE clauses splitting a table into ``buckets`` disjoint parts by a hash of ``columns``.

    The columns are joined to one text first, in which NULL is empty. The
    hash is never NULL, so every row is in exactly one part.
    """
    if buckets < 1:
        raise ValueError("buckets must be at least 1")
    if dialect not in HASHES:
        raise ValueError(f"no hash expression for dialect {dialect!r}")
    text = ", '|', ".join([*columns, "''"])
    return [f"ABS(CAST({HASHES[dialect]}(CONCAT({text})) AS BIGINT)) % {buckets} = {i}" for i in range(buckets)]


def read_table(spark: SparkSession, url: str, table: str, properties: Mapping[str, str],
               predicates: list[str] | None = None, fetch_size: int = 10000) -> DataFrame:
    """One table of one database; ``predicates`` give one partition each."""
    props = {"fetchsize": str(fetch_size), **properties}
    if predicates:
        return spark.read.jdbc(url, table, predicates=predicates, properties=props)
    return spark.read.jdbc(url, table, properties=props)


def read_entity_table(spark: SparkSession, databases: Mapping[str, str], table: str,
                      properties: Mapping[str, str], buckets: int = DEFAULT_BUCKETS,
                      dialect: str = "sqlserver") -> DataFrame:
    """``table`` of every entity database, tagged with ``source_id`` and unioned.

    ``databases`` maps each ``source_id`` to its JDBC URL.
    """
    split = SPLIT_COLUMNS.get(table)
    predicates = hash_bucket_predicates(split, buckets, dialect) if split and buckets > 1 else None
    parts = []
    for source_id, url in databases.items():
        df = read_table(spark, url, table, properties, predicates)
        parts.append(df.select(F.lit(source_id).alias("source_id"),
                               *[F.col(c) for c in df.columns if c != "source_id"]))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def jdbc_ledger(spark: SparkSession, databases: Mapping[str, str], properties: Mapping[str, str],
                buckets: int = DEFAULT_BUCKETS, dialect: str = "sqlserver") -> Ledger:
    """A ledger over the databases' own tables, ``databases`` mapping each ``source_id`` to its JDBC URL.

    Chart, crosswalk and code lists come from every database and keep their
    ``source_id``, so each entity is reported by its own lookups.
    """
    if not databases:
        raise ValueError("no databases given")

    @cache
    def read(table: str) -> DataFrame:
        return read_entity_table(spark, databases, table, properties, buckets, dialect)

    def load(name: str) -> DataFrame:
        if name not in TABLES:
            raise KeyError(name)
        return report_table(read, name)

    return Ledger(spark, load)
