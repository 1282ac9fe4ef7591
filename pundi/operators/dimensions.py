"""Dimensions: fiscal context per entity, the flattened chart, unit and code names."""

from __future__ import annotations

from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pundi.functions import entity_folder, entity_label
from pundi.operators.joins import lookup
from pundi.sources.ledger import Ledger
from pundi.sources.schemas import ACCT, CONTRA, CONTRA_NAMES, LEGACY, NAMES, UNIT

# Code lists in ref_kode, by the name of their `jenis`.
JOURNAL_TYPES = "jurnal"
PAYMENT_TYPES = "jenis_spm"
INVOICE_TYPES = "jenis_tagihan"


def fiscal_context(ta_pemda: DataFrame) -> DataFrame:
    """Current fiscal year, entity name, label and folder per source database.

    The year is the greatest non-NULL ``tahun``; among several names for that
    year the smallest in binary order wins, so the result never depends on
    row order. One row per entity: small enough for Spark to broadcast.
    """
    years = ta_pemda.where(F.col("tahun").isNotNull())
    latest = years.groupBy("source_id").agg(
        F.max("tahun").alias("tahun"),
        F.min_by("nm_pemda", F.struct((-F.col("tahun")).alias("t"), F.col("nm_pemda"))).alias("nm_pemda"),
    )
    label = entity_label(F.col("nm_pemda"))
    return latest.select("source_id", "tahun", "nm_pemda", label.alias("entitas"),
                         entity_folder(label).alias("entity_dir"))


# Tables of fiscal years made from `ta_pemda`, with their offset, and the distinct current years
# of each `ta_pemda` already fetched: several inputs of a report need them.
_MADE_FROM: WeakKeyDictionary[DataFrame, tuple[DataFrame, int]] = WeakKeyDictionary()
_FETCHED: WeakKeyDictionary[DataFrame, list[int]] = WeakKeyDictionary()


def current_years(ta_pemda: DataFrame, offset: int = 0) -> DataFrame:
    """``(source_id, tahun)`` of each entity's fiscal year plus ``offset``."""
    ctx = fiscal_context(ta_pemda)
    years = ctx.select("source_id", (F.col("tahun") + F.lit(offset)).alias("tahun"))
    _MADE_FROM[years] = ta_pemda, offset
    return years


def distinct_years(years: DataFrame) -> list[int]:
    """The few distinct years of a table from :func:`current_years`, fetched once per ``ta_pemda``."""
    ta_pemda, offset = _MADE_FROM[years]
    if ta_pemda not in _FETCHED:
        _FETCHED[ta_pemda] = sorted(row["tahun"] for row in fiscal_context(ta_pemda).select("tahun").distinct().collect())
    return [year + offset for year in _FETCHED[ta_pemda]]


def in_years(df: DataFrame, years: DataFrame) -> DataFrame:
    """Rows of ``df`` whose ``(source_id, tahun)`` is one of ``years``.

    The few distinct years are fetched first and filter the scan as
    literals, so a copy partitioned by year only reads those folders; the
    join then picks each entity's own year.
    """
    wanted = distinct_years(years)
    return df.where(F.col("tahun").isin(wanted)).join(years, ["source_id", "tahun"], "left_semi")


def owner(lookup_table: DataFrame) -> list[str]:
    """``source_id`` if the lookup holds each entity's own rows, nothing if all entities share it."""
    return ["source_id"] if "source_id" in lookup_table.columns else []


def account_dimension(ref_rek90: DataFrame) -> DataFrame:
    """Flattened chart: one row per level-6 account with all six level names.

    Each level is a node of ``ref_rek90`` keyed by its code prefix; a missing
    ancestor leaves its name NULL. ``saldonorm`` comes from the level-3 node.
    A chart with ``source_id`` is flattened for each entity.
    """
    own = owner(ref_rek90)
    leaf = ref_rek90.where(F.col("tingkat") == 6).select(*own, *ACCT, F.col("nm_rek90").alias("nm_rek90_6"))
    for level in range(1, 6):
        extra = [F.col("saldonorm")] if level == 3 else []
        node = ref_rek90.where(F.col("tingkat") == level).select(
            *own, *ACCT[:level], F.col("nm_rek90").alias(f"nm_rek90_{level}"), *extra)
        leaf = leaf.join(node, [*own, *ACCT[:level]], "left")
    return leaf.select(*own, *ACCT, *NAMES, "saldonorm")


def with_unit_names(df: DataFrame, ref_unit: DataFrame, broadcast: bool = False) -> DataFrame:
    """Add ``kd_unit90`` and ``nm_unit``; NULL keys match NULL keys."""
    units = ref_unit.select("source_id", *UNIT, "kd_unit90", "nm_unit")
    return lookup(df, units, ["source_id", *UNIT], broadcast=broadcast)


def with_account_names(df: DataFrame, dimension: DataFrame, normal_as: str | None = "saldonorm",
                       broadcast: bool = False) -> DataFrame:
    """Add ``nm_rek90_1..6`` (and the normal side) for the row's ACCT, NULL-safe."""
    key = [*owner(dimension), *ACCT]
    cols = [*key, *NAMES] + ([F.col("saldonorm").alias(normal_as)] if normal_as else [])
    return lookup(df, dimension.select(*cols), key, broadcast=broadcast)


def with_contra_names(df: DataFrame, dimension: DataFrame, normal_as: str = "normal_y",
                      broadcast: bool = False) -> DataFrame:
    """Add ``nm_lwn_1..6`` and the normal side of the contra account, NULL-safe."""
    own = owner(dimension)
    renamed = dimension.select(
        *own, *[F.col(a).alias(c) for a, c in zip(ACCT, CONTRA)],
        *[F.col(n).alias(c) for n, c in zip(NAMES, CONTRA_NAMES)],
        F.col("saldonorm").alias(normal_as))
    return lookup(df, renamed, [*own, *CONTRA], broadcast=broadcast)


# Rows up to which a lookup table is broadcast to every task. The chart,
# crosswalk and code lists have a fixed size; the unit list grows with the
# number of entities (about 45 units each), so its bound is checked too.
MAX_BROADCAST_ROWS = {"ref_rek90": 1_000_000, "ref_rek_mapping": 1_000_000, "ref_kode": 100_000,
                      "ref_unit": 500_000}


def broadcastable(ledger: Ledger, name: str) -> bool:
    """Whether lookup table ``name`` is small enough to broadcast (a bounded count, cached)."""
    return ledger.has_at_most(name, MAX_BROADCAST_ROWS[name])


def with_code_names(df: DataFrame, ledger: Ledger, jenis: str, code_col: str, name_col: str) -> DataFrame:
    """Add the name of ``code_col`` from one code list; NULL matches nothing."""
    codes = code_names(ledger.ref_kode, jenis, code_col, name_col)
    return lookup(df, codes, [*owner(codes), code_col], null_safe=False, broadcast=broadcastable(ledger, "ref_kode"))


def crosswalk(ledger: Ledger) -> DataFrame:
    """Legacy-to-current account rows, marked for broadcast when small."""
    rows = ledger.ref_rek_mapping
    rows = rows.select(*owner(rows), *LEGACY, *ACCT)
    return F.broadcast(rows) if broadcastable(ledger, "ref_rek_mapping") else rows


def code_names(ref_kode: DataFrame, jenis: str, code_col: str, name_col: str) -> DataFrame:
    """One code list of ``ref_kode`` as ``(code_col, name_col)``, per entity if it has ``source_id``."""
    return (ref_kode.where(F.col("jenis") == F.lit(jenis))
            .select(*owner(ref_kode), F.col("kode").alias(code_col), F.col("nama").alias(name_col)))
