"""Transaction registers and the shared document inputs behind them.

Registers cover all years. Payment and deposit documents carry their detail
lines as a nested list, which is exploded once and translated to current
accounts through the fixed-size crosswalk; names are joined only after any
aggregation, so each lookup probes one row per output row.

With ``by_entity`` a register's documents are dealt by entity before they are
expanded, so its rows come out where they can be written to entity folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pundi.operators import (
    account_dimension,
    broadcastable,
    crosswalk,
    current_years,
    deal_by_entity,
    fiscal_context,
    flatten_lines,
    in_years,
    journal_pairs,
    journal_pairs_by_entity,
    part_counts,
    part_of,
    with_account_names,
    with_code_names,
    with_contra_names,
    with_unit_names,
)
from pundi.operators.dimensions import INVOICE_TYPES, JOURNAL_TYPES, PAYMENT_TYPES
from pundi.functions import strip_punctuation
from pundi.plans.balances import ACCOUNT_DIMENSION_SQL, FISCAL_YEAR_SQL
from pundi.sources import Ledger
from pundi.sources.schemas import ACCT, CONTRA, CONTRA_NAMES, MONEY, NAMES, UNIT


def _named(df: DataFrame, ledger: Ledger, accounts: bool = True) -> DataFrame:
    out = with_unit_names(df, ledger.ref_unit, broadcast=broadcastable(ledger, "ref_unit"))
    if accounts:
        out = with_account_names(out, account_dimension(ledger.ref_rek90), normal_as=None,
                                 broadcast=broadcastable(ledger, "ref_rek90"))
    return out


# ---------------------------------------------------------------------------
# Shared inputs

PAYMENT_LINE_COLUMNS = ["source_id", "tahun", "no_spm", "no_sp2d", *UNIT, "kd_sub", "jn_spm", "no_kontrak"]
DEPOSIT_LINE_COLUMNS = ["source_id", "tahun", "no_sts", *UNIT, "tgl_sts"]


def payment_lines_frame(ledger: Ledger) -> DataFrame:
    """Payment documents flattened to one row per detail line and mapped account."""
    return flatten_lines(ledger.ta_spm, crosswalk(ledger), PAYMENT_LINE_COLUMNS)


def deposit_lines_frame(ledger: Ledger) -> DataFrame:
    """Deposit slips flattened to one row per detail line and mapped account."""
    return flatten_lines(ledger.ta_sts, crosswalk(ledger), DEPOSIT_LINE_COLUMNS)


def journal_lines_with_headers_frame(ledger: Ledger) -> DataFrame:
    """Journal headers joined to their lines, all years and types."""
    return journal_pairs(ledger.ta_jurnalsemuaak, ledger.ta_jurnalsemuaak_rinc)


# ---------------------------------------------------------------------------
# Registers


def _documents(documents: DataFrame, by_entity: bool, grouped_by: list[str] | None = None) -> DataFrame:
    # Documents alike in `grouped_by` stay together, so they can be grouped where they are.
    if not by_entity:
        return documents
    if grouped_by is None:
        return documents.hint("rebalance", "source_id")
    return deal_by_entity(documents, part_counts(documents), F.xxhash64(*grouped_by))


DISBURSEMENT_GROUP = ["source_id", *UNIT, "no_sp2d", "tgl_sp2d", *ACCT, "no_spm", "tgl_spm", "jn_spm",
                      "uraian", "nm_penerima", "bank_penerima", "rek_penerima", "npwp"]


def disbursement_register_frame(ledger: Ledger, by_entity: bool = False) -> DataFrame:
    """Disbursed payment orders per unit, account and document, amounts summed.

    ``nilai`` stays NULL when no line has an amount. Bank account numbers are
    cleaned after grouping, so two rows may look alike.
    """
    keep = [c for c in DISBURSEMENT_GROUP if c not in ACCT]
    disbursed = _documents(ledger.ta_spm.where(F.col("no_sp2d").isNotNull()), by_entity, keep)
    lines = flatten_lines(disbursed, crosswalk(ledger), [*keep, *part_of(disbursed)])
    grouped = lines.groupBy(*DISBURSEMENT_GROUP, *part_of(disbursed)).agg(F.sum("nilai").cast(MONEY).alias("nilai"))
    cleaned = grouped.withColumn("rek_penerima", strip_punctuation(F.col("rek_penerima")))
    named = _named(with_code_names(cleaned, ledger, PAYMENT_TYPES, "jn_spm", "nm_jn_spm"), ledger)
    return named.select("source_id", *UNIT, "kd_unit90", "nm_unit", "no_sp2d", "tgl_sp2d", *ACCT, *NAMES,
                        "no_spm", "tgl_spm", "nm_jn_spm", "uraian", "nm_penerima", "bank_penerima",
                        "rek_penerima", "npwp", "nilai")


def deposit_register_frame(ledger: Ledger, by_entity: bool = False) -> DataFrame:
    """Deposit slips per unit, account and slip; lines without an amount dropped."""
    keep = ["source_id", *UNIT, "no_sts", "tgl_sts", "keterangan"]
    slips = _documents(ledger.ta_sts, by_entity, keep)
    keep = [*keep, *part_of(slips)]
    lines = flatten_lines(slips, crosswalk(ledger), keep).where(F.col("nilai").isNotNull())
    grouped = lines.groupBy(*keep, *ACCT).agg(F.sum("nilai").cast(MONEY).alias("nilai"))
    named = _named(grouped, ledger)
    return named.select("source_id", *UNIT, "kd_unit90", "nm_unit", "no_sts", "tgl_sts", *ACCT, *NAMES,
                        "keterangan", "nilai")


CONTRACT_PAYMENT_COLUMNS = ["source_id", *UNIT, "no_kontrak", "no_spp", "tgl_spp", "uraian", "no_spj",
                            "no_tagihan", "tgl_tagihan", "jns_tagihan", "realisasi_fisik", "nm_penerima",
                            "alamat_penerima", "bank_penerima", "rek_penerima", "npwp"]


def contract_payments_frame(ledger: Ledger, by_entity: bool = False) -> DataFrame:
    """Payment requests made against contracts, one row per line and account."""
    docs = _documents(ledger.ta_spm.where(F.col("no_kontrak").isNotNull()), by_entity)
    lines = flatten_lines(docs, crosswalk(ledger), CONTRACT_PAYMENT_COLUMNS)
    lines = lines.withColumn("rek_penerima", strip_punctuation(F.col("rek_penerima")))
    named = _named(with_code_names(lines, ledger, INVOICE_TYPES, "jns_tagihan", "nm_tagihan"), ledger)
    return named.select("source_id", *UNIT, "kd_unit90", "nm_unit", *ACCT, *NAMES, "no_kontrak", "no_spp",
                        "tgl_spp", "uraian", "no_spj", "no_tagihan", "tgl_tagihan", "nm_tagihan",
                        "realisasi_fisik", "nm_penerima", "alamat_penerima", "bank_penerima",
                        "rek_penerima", "npwp", "nilai")


CONTRACT_FIELDS = ["keperluan", "waktu", "nilai"]


def contract_register_frame(ledger: Ledger, by_entity: bool = False) -> DataFrame:
    """Each contract once per addendum, the addendum's values overriding the base.

    Every addendum falls back to the base contract field by field, never to
    another addendum; a contract without addenda gives one row.
    """
    kontrak = _documents(ledger.ta_kontrak, by_entity)
    exploded = kontrak.select("*", F.explode_outer("addendum").alias("_add"))
    add = F.col("_add")
    overridden = [F.coalesce(add[c], F.col(c)).alias(c) for c in CONTRACT_FIELDS]
    rows = exploded.select(
        "source_id", "tahun", *UNIT, "no_kontrak", "tgl_kontrak",
        add["no_addendum"].alias("no_addendum"), add["tgl_addendum"].alias("tgl_addendum"),
        *overridden, "nm_perusahaan", "bentuk", "alamat", "nm_pemilik", "npwp", "nm_bank", "nm_rekening",
        strip_punctuation(F.col("no_rekening")).alias("no_rekening"))
    named = _named(rows, ledger, accounts=False)
    return named.select("source_id", "tahun", *UNIT, "kd_unit90", "nm_unit", "no_kontrak", "tgl_kontrak",
                        "no_addendum", "tgl_addendum", "keperluan", "waktu", "nm_perusahaan", "bentuk",
                        "alamat", "nm_pemilik", "npwp", "nm_bank", "nm_rekening", "no_rekening", "nilai")


def journal_register_frame(ledger: Ledger, by_entity: bool = False) -> DataFrame:
    """Every journal line of the current fiscal year with all names attached.

    No journal-type or posting filter; headers without lines are kept.
    """
    years = current_years(ledger.ta_pemda)
    joined = journal_pairs_by_entity if by_entity else journal_pairs
    pairs = joined(in_years(ledger.ta_jurnalsemuaak, years), in_years(ledger.ta_jurnalsemuaak_rinc, years))
    dimension = account_dimension(ledger.ref_rek90)
    small_chart = broadcastable(ledger, "ref_rek90")
    named = with_unit_names(with_code_names(pairs, ledger, JOURNAL_TYPES, "kd_jurnal", "nm_jurnal"), ledger.ref_unit,
                            broadcast=broadcastable(ledger, "ref_unit"))
    named = with_account_names(named, dimension, normal_as="normal_x", broadcast=small_chart)
    named = with_contra_names(named, dimension, normal_as="normal_y", broadcast=small_chart)
    return named.select("source_id", "tahun", *UNIT, "kd_unit90", "nm_unit", "no_bukti", "tgl_bukti",
                        "no_bku", "keterangan", "nm_jurnal", *ACCT, *NAMES, "normal_x", "debet", "kredit",
                        *CONTRA, *CONTRA_NAMES, "normal_y")


# ---------------------------------------------------------------------------
# Queries over a folder of tables


def fiscal_context_query(spark: SparkSession, path: str) -> DataFrame:
    """Current fiscal year, entity name, label and folder per source database."""
    return fiscal_context(Ledger.parquet(spark, path).ta_pemda)


def account_dimension_query(spark: SparkSession, path: str) -> DataFrame:
    """The flattened six-level chart of accounts."""
    return account_dimension(Ledger.parquet(spark, path).ref_rek90)


def journal_lines_with_headers(spark: SparkSession, path: str) -> DataFrame:
    """Journal headers joined to their lines, all years and types."""
    return journal_lines_with_headers_frame(Ledger.parquet(spark, path))


def payment_lines(spark: SparkSession, path: str) -> DataFrame:
    """Payment documents flattened to lines and mapped accounts."""
    return payment_lines_frame(Ledger.parquet(spark, path))


def deposit_lines(spark: SparkSession, path: str) -> DataFrame:
    """Deposit slips flattened to lines and mapped accounts."""
    return deposit_lines_frame(Ledger.parquet(spark, path))


def disbursement_register(spark: SparkSession, path: str) -> DataFrame:
    """The disbursement register."""
    return disbursement_register_frame(Ledger.parquet(spark, path))


def deposit_register(spark: SparkSession, path: str) -> DataFrame:
    """The deposit register."""
    return deposit_register_frame(Ledger.parquet(spark, path))


def contract_payments(spark: SparkSession, path: str) -> DataFrame:
    """Contract payment lines."""
    return contract_payments_frame(Ledger.parquet(spark, path))


def contract_register(spark: SparkSession, path: str) -> DataFrame:
    """The contract register."""
    return contract_register_frame(Ledger.parquet(spark, path))


def journal_register(spark: SparkSession, path: str) -> DataFrame:
    """The journal register of the current fiscal year."""
    return journal_register_frame(Ledger.parquet(spark, path))


# ---------------------------------------------------------------------------
# Each register stated independently in SQL (DuckDB), for tests.

_ACCT_SQL = ["kd_rek90_1", "kd_rek90_2", "kd_rek90_3", "kd_rek90_4", "kd_rek90_5", "kd_rek90_6"]
_UNIT_SQL = ["kd_urusan", "kd_bidang", "kd_unit"]


def _cols_sql(alias: str, cols: list[str]) -> str:
    return ", ".join(f"{alias}.{c}" for c in cols)


def _nullsafe_sql(a: str, b: str, cols: list[str]) -> str:
    return " AND ".join(f"{a}.{c} IS NOT DISTINCT FROM {b}.{c}" for c in cols)


def _flat_lines_sql(table: str, where: str = "TRUE") -> str:
    """Documents with one row per detail line (one all-NULL line when none) and mapped account."""
    legacy = ", ".join(f"struct_extract(d._r, 'kd_rek_{i}') AS kd_rek_{i}" for i in range(1, 6))
    join = " AND ".join(f"m.kd_rek_{i} = x.kd_rek_{i}" for i in range(1, 6))
    return f"""
SELECT x.*, {_cols_sql('m', _ACCT_SQL)}
FROM (SELECT d.* EXCLUDE (_r, rincian), {legacy}, struct_extract(d._r, 'nilai') AS nilai
      FROM (SELECT t.*, unnest(CASE WHEN t.rincian IS NULL OR len(t.rincian) = 0 THEN [NULL]
                                    ELSE t.rincian END) AS _r
            FROM {table} t WHERE {where}) d) x
LEFT JOIN ref_rek_mapping m ON {join}
"""


_UNIT_JOIN = f"LEFT JOIN ref_unit u ON u.source_id = g.source_id AND {_nullsafe_sql('u', 'g', _UNIT_SQL)}"
_DIM_JOIN = f"LEFT JOIN ({ACCOUNT_DIMENSION_SQL}) a ON {_nullsafe_sql('a', 'g', _ACCT_SQL)}"
_NAMES_SQL = ", ".join(f"a.nm_rek90_{i}" for i in range(1, 7))

FISCAL_CONTEXT_SQL = f"""
WITH latest AS (
  SELECT p.source_id, y.ta AS tahun, min(p.nm_pemda) AS nm_pemda
  FROM ta_pemda p JOIN ({FISCAL_YEAR_SQL}) y ON p.source_id = y.source_id AND p.tahun = y.ta
  GROUP BY ALL),
labelled AS (
  SELECT *, CASE WHEN strpos(nm_pemda, ' ') > 0
                 THEN lower(substr(nm_pemda, strpos(nm_pemda, ' ') + 1)) END AS entitas
  FROM latest)
SELECT source_id, tahun, nm_pemda, entitas, replace(entitas, ' ', '_') AS entity_dir FROM labelled
"""

JOURNAL_LINES_WITH_HEADERS_SQL = f"""
SELECT h.source_id, h.tahun, h.no_bukti, h.kd_urusan, h.kd_bidang, h.kd_unit, h.tgl_bukti, h.no_bku,
       h.keterangan, h.kd_jurnal, h.posting, h.posting_skpkd, {_cols_sql('l', _ACCT_SQL)},
       l.kd_lwn_1, l.kd_lwn_2, l.kd_lwn_3, l.kd_lwn_4, l.kd_lwn_5, l.kd_lwn_6, l.debet, l.kredit
FROM ta_jurnalsemuaak h
LEFT JOIN ta_jurnalsemuaak_rinc l
  ON h.source_id = l.source_id AND h.tahun = l.tahun AND h.no_bukti = l.no_bukti
"""

PAYMENT_LINES_SQL = f"""
SELECT source_id, tahun, no_spm, no_sp2d, kd_urusan, kd_bidang, kd_unit, kd_sub, jn_spm, no_kontrak,
       kd_rek_1, kd_rek_2, kd_rek_3, kd_rek_4, kd_rek_5, {', '.join(_ACCT_SQL)}, nilai
FROM ({_flat_lines_sql('ta_spm')})
"""

DEPOSIT_LINES_SQL = f"""
SELECT source_id, tahun, no_sts, kd_urusan, kd_bidang, kd_unit, tgl_sts,
       kd_rek_1, kd_rek_2, kd_rek_3, kd_rek_4, kd_rek_5, {', '.join(_ACCT_SQL)}, nilai
FROM ({_flat_lines_sql('ta_sts')})
"""

DISBURSEMENT_REGISTER_SQL = f"""
WITH g AS (
  SELECT source_id, kd_urusan, kd_bidang, kd_unit, no_sp2d, tgl_sp2d, {', '.join(_ACCT_SQL)}, no_spm,
         tgl_spm, jn_spm, uraian, nm_penerima, bank_penerima, rek_penerima, npwp,
         sum(nilai)::DECIMAL(38,4) AS nilai
  FROM ({_flat_lines_sql('ta_spm', 't.no_sp2d IS NOT NULL')})
  GROUP BY ALL)
SELECT g.source_id, {_cols_sql('g', _UNIT_SQL)}, u.kd_unit90, u.nm_unit, g.no_sp2d, g.tgl_sp2d,
       {_cols_sql('g', _ACCT_SQL)}, {_NAMES_SQL}, g.no_spm, g.tgl_spm, k.nama AS nm_jn_spm, g.uraian,
       g.nm_penerima, g.bank_penerima, regexp_replace(g.rek_penerima, '\\p{{P}}', '', 'g') AS rek_penerima,
       g.npwp, g.nilai
FROM g {_UNIT_JOIN} {_DIM_JOIN}
LEFT JOIN ref_kode k ON k.jenis = 'jenis_spm' AND k.kode = g.jn_spm
"""

DEPOSIT_REGISTER_SQL = f"""
WITH g AS (
  SELECT source_id, kd_urusan, kd_bidang, kd_unit, no_sts, tgl_sts, keterangan, {', '.join(_ACCT_SQL)},
         sum(nilai)::DECIMAL(38,4) AS nilai
  FROM ({_flat_lines_sql('ta_sts')})
  WHERE nilai IS NOT NULL
  GROUP BY ALL)
SELECT g.source_id, {_cols_sql('g', _UNIT_SQL)}, u.kd_unit90, u.nm_unit, g.no_sts, g.tgl_sts,
       {_cols_sql('g', _ACCT_SQL)}, {_NAMES_SQL}, g.keterangan, g.nilai
FROM g {_UNIT_JOIN} {_DIM_JOIN}
"""

CONTRACT_PAYMENTS_SQL = f"""
WITH g AS ({_flat_lines_sql('ta_spm', 't.no_kontrak IS NOT NULL')})
SELECT g.source_id, {_cols_sql('g', _UNIT_SQL)}, u.kd_unit90, u.nm_unit, {_cols_sql('g', _ACCT_SQL)},
       {_NAMES_SQL}, g.no_kontrak, g.no_spp, g.tgl_spp, g.uraian, g.no_spj, g.no_tagihan, g.tgl_tagihan,
       k.nama AS nm_tagihan, g.realisasi_fisik, g.nm_penerima, g.alamat_penerima, g.bank_penerima,
       regexp_replace(g.rek_penerima, '\\p{{P}}', '', 'g') AS rek_penerima, g.npwp, g.nilai
FROM g {_UNIT_JOIN} {_DIM_JOIN}
LEFT JOIN ref_kode k ON k.jenis = 'jenis_tagihan' AND k.kode = g.jns_tagihan
"""

CONTRACT_REGISTER_SQL = f"""
WITH g AS (
  SELECT t.*, unnest(CASE WHEN t.addendum IS NULL OR len(t.addendum) = 0 THEN [NULL]
                          ELSE t.addendum END) AS _a
  FROM ta_kontrak t)
SELECT g.source_id, g.tahun, {_cols_sql('g', _UNIT_SQL)}, u.kd_unit90, u.nm_unit, g.no_kontrak,
       g.tgl_kontrak, struct_extract(g._a, 'no_addendum') AS no_addendum,
       struct_extract(g._a, 'tgl_addendum') AS tgl_addendum,
       coalesce(struct_extract(g._a, 'keperluan'), g.keperluan) AS keperluan,
       coalesce(struct_extract(g._a, 'waktu'), g.waktu) AS waktu,
       g.nm_perusahaan, g.bentuk, g.alamat, g.nm_pemilik, g.npwp, g.nm_bank, g.nm_rekening,
       regexp_replace(g.no_rekening, '\\p{{P}}', '', 'g') AS no_rekening,
       coalesce(struct_extract(g._a, 'nilai'), g.nilai) AS nilai
FROM g {_UNIT_JOIN}
"""

_CONTRA_JOIN = " AND ".join(f"c.kd_rek90_{i} IS NOT DISTINCT FROM g.kd_lwn_{i}" for i in range(1, 7))

JOURNAL_REGISTER_SQL = f"""
WITH g AS (
  SELECT j.* FROM ({JOURNAL_LINES_WITH_HEADERS_SQL}) j
  JOIN ({FISCAL_YEAR_SQL}) y ON y.source_id = j.source_id AND j.tahun = y.ta)
SELECT g.source_id, g.tahun, {_cols_sql('g', _UNIT_SQL)}, u.kd_unit90, u.nm_unit, g.no_bukti, g.tgl_bukti,
       g.no_bku, g.keterangan, k.nama AS nm_jurnal, {_cols_sql('g', _ACCT_SQL)}, {_NAMES_SQL},
       a.saldonorm AS normal_x, g.debet, g.kredit,
       g.kd_lwn_1, g.kd_lwn_2, g.kd_lwn_3, g.kd_lwn_4, g.kd_lwn_5, g.kd_lwn_6,
       c.nm_rek90_1 AS nm_lwn_1, c.nm_rek90_2 AS nm_lwn_2, c.nm_rek90_3 AS nm_lwn_3,
       c.nm_rek90_4 AS nm_lwn_4, c.nm_rek90_5 AS nm_lwn_5, c.nm_rek90_6 AS nm_lwn_6,
       c.saldonorm AS normal_y
FROM g {_UNIT_JOIN} {_DIM_JOIN}
LEFT JOIN ({ACCOUNT_DIMENSION_SQL}) c ON {_CONTRA_JOIN}
LEFT JOIN ref_kode k ON k.jenis = 'jurnal' AND k.kode = g.kd_jurnal
"""
