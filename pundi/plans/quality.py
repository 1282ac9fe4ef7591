"""Data-quality checks on the finance extracts.

The reports above keep dirty rows as they are (repeated headers, orphan
lines, accounts missing from the chart, unmapped legacy codes, odd side
flags); these checks list them so they can be fixed at the source. Checks
that count references aggregate first and compare with the (small) lookup
afterwards, so the anti join moves one row per distinct key.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pundi.functions import money, signed_towards, total, zero
from pundi.operators import broadcastable, owner, spread_outer_join
from pundi.operators.documents import JOURNAL_KEY
from pundi.plans.balances import movement_rows
from pundi.sources import Ledger
from pundi.sources.schemas import ACCT, CONTRA, LEGACY, UNIT

FIRST_FISCAL_YEAR = 2019
LAST_FISCAL_YEAR = 2023
BALANCE_SHEET_CLASSES = (1, 2, 3)
COUNTS = ["n_budget", "n_payment", "n_deposit"]


def unbalanced_journal_documents_frame(ledger: Ledger) -> DataFrame:
    """Journal documents whose total debit differs from their total credit."""
    lines = ledger.ta_jurnalsemuaak_rinc.where(F.col("no_bukti").isNotNull())
    docs = lines.groupBy(*JOURNAL_KEY).agg(
        F.count(F.lit(1)).alias("n_lines"), total("debet").alias("debet"), total("kredit").alias("kredit"))
    return (docs.withColumn("selisih", money(F.col("debet") - F.col("kredit")))
            .where(F.col("selisih") != 0))


def orphan_journal_lines_frame(ledger: Ledger) -> DataFrame:
    """Journal lines that match no journal header."""
    headers = ledger.ta_jurnalsemuaak.select(*JOURNAL_KEY)
    return spread_outer_join(ledger.ta_jurnalsemuaak_rinc, headers, JOURNAL_KEY, "left_anti")


def journal_headers_without_lines_frame(ledger: Ledger) -> DataFrame:
    """Journal headers that have no lines."""
    lines = ledger.ta_jurnalsemuaak_rinc.select(*JOURNAL_KEY)
    return spread_outer_join(ledger.ta_jurnalsemuaak, lines, JOURNAL_KEY, "left_anti")


def duplicate_journal_headers_frame(ledger: Ledger) -> DataFrame:
    """Header keys stored more than once, and whether the copies are identical.

    Rows are first grouped on all their columns (NULL equal to NULL), so each
    key is then left with one row per distinct variant.
    """
    headers = ledger.ta_jurnalsemuaak.where(F.col("no_bukti").isNotNull())
    variants = headers.groupBy(*headers.columns).agg(F.count(F.lit(1)).alias("copies"))
    per_key = variants.groupBy(*JOURNAL_KEY).agg(
        F.sum("copies").alias("n_rows"), F.count(F.lit(1)).alias("n_variants"))
    return per_key.where(F.col("n_rows") > 1).select(
        *JOURNAL_KEY, F.col("n_rows").cast("bigint").alias("n_rows"),
        (F.col("n_variants") == 1).alias("identical"))


def unlabelled_accounts_frame(ledger: Ledger) -> DataFrame:
    """Accounts used by lines, contra accounts or opening balances but absent from the chart."""
    lines = ledger.ta_jurnalsemuaak_rinc
    some_contra = reduce(lambda a, b: a | b, [F.col(c).isNotNull() for c in CONTRA])
    refs = (lines.select("source_id", *ACCT, F.lit(1).alias("n_lines"), F.lit(0).alias("n_contra"),
                         F.lit(0).alias("n_opening"))
            .unionByName(lines.where(some_contra).select(
                "source_id", *[F.col(c).alias(a) for c, a in zip(CONTRA, ACCT)],
                F.lit(0).alias("n_lines"), F.lit(1).alias("n_contra"), F.lit(0).alias("n_opening")))
            .unionByName(ledger.ta_saldo_awalak.select(
                "source_id", *ACCT, F.lit(0).alias("n_lines"), F.lit(0).alias("n_contra"),
                F.lit(1).alias("n_opening"))))
    counts = refs.groupBy("source_id", *ACCT).agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ("n_lines", "n_contra", "n_opening")])
    key = [*owner(ledger.ref_rek90), *ACCT]
    chart = ledger.ref_rek90.where(F.col("tingkat") == 6).select(*key)
    if broadcastable(ledger, "ref_rek90"):
        chart = F.broadcast(chart)
    return counts.join(chart, key, "left_anti").select(*counts.columns)


def unmapped_legacy_codes_frame(ledger: Ledger) -> DataFrame:
    """Legacy codes used by budgets, payments or deposits that have no crosswalk row."""

    def elements(docs: DataFrame, kind: str) -> DataFrame:
        lines = docs.select("source_id", F.explode("rincian").alias("_l"))
        return lines.select("source_id", *[F.col("_l")[c].alias(c) for c in LEGACY],
                            *[F.lit(1 if k == kind else 0).alias(k) for k in COUNTS])

    budget = ledger.ta_rask_arsip.select("source_id", *LEGACY,
                                         *[F.lit(1 if k == "n_budget" else 0).alias(k) for k in COUNTS])
    refs = budget.unionByName(elements(ledger.ta_spm, "n_payment")).unionByName(
        elements(ledger.ta_sts, "n_deposit"))
    counts = refs.groupBy("source_id", *LEGACY).agg(*[F.sum(k).cast("bigint").alias(k) for k in COUNTS])
    key = [*owner(ledger.ref_rek_mapping), *LEGACY]
    mapped = ledger.ref_rek_mapping.select(*key)
    if broadcastable(ledger, "ref_rek_mapping"):
        mapped = F.broadcast(mapped)
    return counts.join(mapped, key, "left_anti").select(*counts.columns)


UNIT_SOURCES = ["ta_jurnalsemuaak", "ta_saldo_awalak", "ta_rask_arsip", "ta_spm", "ta_sts", "ta_kontrak"]


def units_missing_from_reference_frame(ledger: Ledger) -> DataFrame:
    """Organisation units used by facts but missing from their entity's unit list."""
    refs = None
    for name in UNIT_SOURCES:
        part = ledger.table(name).select("source_id", *UNIT)
        refs = part if refs is None else refs.unionByName(part)
    counts = refs.groupBy("source_id", *UNIT).agg(F.count(F.lit(1)).alias("n_rows"))
    units = ledger.ref_unit.select("source_id", *UNIT)
    if broadcastable(ledger, "ref_unit"):
        units = F.broadcast(units)
    return counts.join(units, ["source_id", *UNIT], "left_anti").select(*counts.columns)


def late_dated_journal_entries_frame(ledger: Ledger) -> DataFrame:
    """Journal headers dated in a calendar year after their fiscal year."""
    headers = ledger.ta_jurnalsemuaak
    year_end = F.make_date(F.col("tahun"), F.lit(12), F.lit(31))
    late = headers.where(F.year("tgl_bukti") > F.col("tahun"))
    return late.select("source_id", "tahun", "no_bukti", *UNIT, "tgl_bukti", "kd_jurnal",
                       F.datediff(F.to_date("tgl_bukti"), year_end).cast("int").alias("days_late"))


def invalid_side_flags_frame(ledger: Ledger) -> DataFrame:
    """Opening balance rows whose side flag is not exactly ``D`` or ``K``."""
    saldo = ledger.ta_saldo_awalak
    d_k = F.col("d_k")
    bad = d_k.isNull() | ~d_k.isin("D", "K")
    return saldo.where(bad).select("source_id", "tahun", *UNIT, *ACCT, "d_k", "saldo")


def opening_balance_reconciliation_frame(ledger: Ledger, first_year: int = FIRST_FISCAL_YEAR,
                                         last_year: int = LAST_FISCAL_YEAR) -> DataFrame:
    """Roll-forward check of balance-sheet accounts, year by year.

    For year y the stored balance of year y - 1, plus the movements of y,
    should equal the stored balance of year y (assets debit-positive,
    liabilities and equity credit-positive). All inputs of all years are
    unioned and aggregated once per entity, year, unit and account.
    """
    sheet = F.col("kd_rek90_1").isin(*BALANCE_SHEET_CLASSES)
    key = ["source_id", "tahun", *UNIT, *ACCT]
    towards = F.when(F.col("kd_rek90_1") == 1, F.lit("D")).otherwise(F.lit("K"))
    saldo = ledger.ta_saldo_awalak.where(sheet)
    net = F.when(towards == "D", signed_towards(F.col("d_k"), F.col("saldo"), "D")).otherwise(
        signed_towards(F.col("d_k"), F.col("saldo"), "K"))
    null = F.lit(None).cast("decimal(19,4)")
    measures = ["prior", "stored", "debet", "kredit"]

    def shaped(df, values):
        return df.select(*key, *[values.get(m, null).alias(m) for m in measures])

    prior = shaped(saldo.withColumn("tahun", F.col("tahun") + 1), {"prior": net})
    stored = shaped(saldo, {"stored": net})
    moves = movement_rows(ledger, None).where(sheet)
    moved = shaped(moves, {"debet": F.col("debet"), "kredit": F.col("kredit")})
    rows = prior.unionByName(stored).unionByName(moved).where(
        F.col("tahun").between(first_year, last_year))
    agg = rows.groupBy(*key).agg(*[total(m).alias(m) for m in measures])
    flow = F.when(F.col("kd_rek90_1") == 1, F.col("debet") - F.col("kredit")).otherwise(
        F.col("kredit") - F.col("debet"))
    expected = money(F.col("prior") + flow)
    out = agg.select(*key, "prior", "debet", "kredit", expected.alias("expected"), "stored")
    out = out.withColumn("selisih", money(F.col("stored") - F.col("expected")))
    return out.where(F.col("selisih") != zero())


# ---------------------------------------------------------------------------
# Queries over a folder of tables


def unbalanced_journal_documents(spark: SparkSession, path: str) -> DataFrame:
    """Documents whose debit and credit totals differ."""
    return unbalanced_journal_documents_frame(Ledger.parquet(spark, path))


def orphan_journal_lines(spark: SparkSession, path: str) -> DataFrame:
    """Journal lines without a header."""
    return orphan_journal_lines_frame(Ledger.parquet(spark, path))


def journal_headers_without_lines(spark: SparkSession, path: str) -> DataFrame:
    """Journal headers without lines."""
    return journal_headers_without_lines_frame(Ledger.parquet(spark, path))


def duplicate_journal_headers(spark: SparkSession, path: str) -> DataFrame:
    """Header keys stored more than once."""
    return duplicate_journal_headers_frame(Ledger.parquet(spark, path))


def unlabelled_accounts(spark: SparkSession, path: str) -> DataFrame:
    """Accounts missing from the chart."""
    return unlabelled_accounts_frame(Ledger.parquet(spark, path))


def unmapped_legacy_codes(spark: SparkSession, path: str) -> DataFrame:
    """Legacy codes missing from the crosswalk."""
    return unmapped_legacy_codes_frame(Ledger.parquet(spark, path))


def units_missing_from_reference(spark: SparkSession, path: str) -> DataFrame:
    """Units missing from their entity's unit list."""
    return units_missing_from_reference_frame(Ledger.parquet(spark, path))


def late_dated_journal_entries(spark: SparkSession, path: str) -> DataFrame:
    """Headers dated after the end of their fiscal year."""
    return late_dated_journal_entries_frame(Ledger.parquet(spark, path))


def invalid_side_flags(spark: SparkSession, path: str) -> DataFrame:
    """Opening balances with an invalid side flag."""
    return invalid_side_flags_frame(Ledger.parquet(spark, path))


def opening_balance_reconciliation(spark: SparkSession, path: str) -> DataFrame:
    """Year-by-year roll-forward check of balance-sheet accounts."""
    return opening_balance_reconciliation_frame(Ledger.parquet(spark, path))


# ---------------------------------------------------------------------------
# The same results stated in SQL (DuckDB), for tests.

_ACCT_SQL = "kd_rek90_1, kd_rek90_2, kd_rek90_3, kd_rek90_4, kd_rek90_5, kd_rek90_6"
_KEY_JOIN = "l.source_id = h.source_id AND l.tahun = h.tahun AND l.no_bukti = h.no_bukti"

UNBALANCED_JOURNAL_DOCUMENTS_SQL = """
SELECT source_id, tahun, no_bukti, count(*) AS n_lines,
       coalesce(sum(debet), 0)::DECIMAL(38,4) AS debet, coalesce(sum(kredit), 0)::DECIMAL(38,4) AS kredit,
       (coalesce(sum(debet), 0) - coalesce(sum(kredit), 0))::DECIMAL(38,4) AS selisih
FROM ta_jurnalsemuaak_rinc WHERE no_bukti IS NOT NULL
GROUP BY ALL HAVING coalesce(sum(debet), 0) <> coalesce(sum(kredit), 0)
"""

ORPHAN_JOURNAL_LINES_SQL = f"""
SELECT l.* FROM ta_jurnalsemuaak_rinc l
WHERE NOT EXISTS (SELECT 1 FROM ta_jurnalsemuaak h WHERE {_KEY_JOIN})
"""

JOURNAL_HEADERS_WITHOUT_LINES_SQL = f"""
SELECT h.* FROM ta_jurnalsemuaak h
WHERE NOT EXISTS (SELECT 1 FROM ta_jurnalsemuaak_rinc l WHERE {_KEY_JOIN})
"""

DUPLICATE_JOURNAL_HEADERS_SQL = """
SELECT source_id, tahun, no_bukti, count(*) AS n_rows,
       count(DISTINCT (kd_urusan, kd_bidang, kd_unit, tgl_bukti, no_bku, keterangan, kd_jurnal, posting,
                       posting_skpkd)) = 1 AS identical
FROM ta_jurnalsemuaak WHERE no_bukti IS NOT NULL
GROUP BY ALL HAVING count(*) > 1
"""

UNLABELLED_ACCOUNTS_SQL = f"""
WITH refs AS (
  SELECT source_id, {_ACCT_SQL}, 1 AS n_lines, 0 AS n_contra, 0 AS n_opening FROM ta_jurnalsemuaak_rinc
  UNION ALL
  SELECT source_id, kd_lwn_1, kd_lwn_2, kd_lwn_3, kd_lwn_4, kd_lwn_5, kd_lwn_6, 0, 1, 0
  FROM ta_jurnalsemuaak_rinc
  WHERE NOT (kd_lwn_1 IS NULL AND kd_lwn_2 IS NULL AND kd_lwn_3 IS NULL AND kd_lwn_4 IS NULL
             AND kd_lwn_5 IS NULL AND kd_lwn_6 IS NULL)
  UNION ALL
  SELECT source_id, {_ACCT_SQL}, 0, 0, 1 FROM ta_saldo_awalak),
c AS (
  SELECT source_id, {_ACCT_SQL}, sum(n_lines)::BIGINT AS n_lines, sum(n_contra)::BIGINT AS n_contra,
         sum(n_opening)::BIGINT AS n_opening
  FROM refs GROUP BY ALL)
SELECT c.* FROM c
WHERE NOT EXISTS (
  SELECT 1 FROM ref_rek90 r WHERE r.tingkat = 6 AND r.kd_rek90_1 = c.kd_rek90_1 AND r.kd_rek90_2 = c.kd_rek90_2
    AND r.kd_rek90_3 = c.kd_rek90_3 AND r.kd_rek90_4 = c.kd_rek90_4 AND r.kd_rek90_5 = c.kd_rek90_5
    AND r.kd_rek90_6 = c.kd_rek90_6)
"""

_LEGACY_SQL = "kd_rek_1, kd_rek_2, kd_rek_3, kd_rek_4, kd_rek_5"
_ELEMENT_SQL = ", ".join(f"struct_extract(e, 'kd_rek_{i}') AS kd_rek_{i}" for i in range(1, 6))

UNMAPPED_LEGACY_CODES_SQL = f"""
WITH refs AS (
  SELECT source_id, {_LEGACY_SQL}, 1 AS n_budget, 0 AS n_payment, 0 AS n_deposit FROM ta_rask_arsip
  UNION ALL
  SELECT source_id, {_ELEMENT_SQL}, 0, 1, 0 FROM (SELECT source_id, unnest(rincian) AS e FROM ta_spm)
  UNION ALL
  SELECT source_id, {_ELEMENT_SQL}, 0, 0, 1 FROM (SELECT source_id, unnest(rincian) AS e FROM ta_sts)),
c AS (
  SELECT source_id, {_LEGACY_SQL}, sum(n_budget)::BIGINT AS n_budget, sum(n_payment)::BIGINT AS n_payment,
         sum(n_deposit)::BIGINT AS n_deposit
  FROM refs GROUP BY ALL)
SELECT c.* FROM c
WHERE NOT EXISTS (
  SELECT 1 FROM ref_rek_mapping m WHERE m.kd_rek_1 = c.kd_rek_1 AND m.kd_rek_2 = c.kd_rek_2
    AND m.kd_rek_3 = c.kd_rek_3 AND m.kd_rek_4 = c.kd_rek_4 AND m.kd_rek_5 = c.kd_rek_5)
"""

UNITS_MISSING_FROM_REFERENCE_SQL = """
WITH refs AS (
  SELECT source_id, kd_urusan, kd_bidang, kd_unit FROM ta_jurnalsemuaak
  UNION ALL SELECT source_id, kd_urusan, kd_bidang, kd_unit FROM ta_saldo_awalak
  UNION ALL SELECT source_id, kd_urusan, kd_bidang, kd_unit FROM ta_rask_arsip
  UNION ALL SELECT source_id, kd_urusan, kd_bidang, kd_unit FROM ta_spm
  UNION ALL SELECT source_id, kd_urusan, kd_bidang, kd_unit FROM ta_sts
  UNION ALL SELECT source_id, kd_urusan, kd_bidang, kd_unit FROM ta_kontrak),
c AS (SELECT source_id, kd_urusan, kd_bidang, kd_unit, count(*) AS n_rows FROM refs GROUP BY ALL)
SELECT c.* FROM c
WHERE NOT EXISTS (
  SELECT 1 FROM ref_unit u WHERE u.source_id = c.source_id AND u.kd_urusan = c.kd_urusan
    AND u.kd_bidang = c.kd_bidang AND u.kd_unit = c.kd_unit)
"""

LATE_DATED_JOURNAL_ENTRIES_SQL = """
SELECT source_id, tahun, no_bukti, kd_urusan, kd_bidang, kd_unit, tgl_bukti, kd_jurnal,
       date_diff('day', make_date(tahun, 12, 31), tgl_bukti::DATE)::INTEGER AS days_late
FROM ta_jurnalsemuaak WHERE year(tgl_bukti) > tahun
"""

INVALID_SIDE_FLAGS_SQL = """
SELECT * FROM ta_saldo_awalak WHERE d_k IS NULL OR d_k NOT IN ('D', 'K')
"""

_NET_SQL = """CASE WHEN kd_rek90_1 = 1
     THEN CASE WHEN d_k = 'D' THEN saldo WHEN d_k IS NOT NULL THEN -saldo END
     ELSE CASE WHEN d_k = 'K' THEN saldo WHEN d_k IS NOT NULL THEN -saldo END END"""
_RKEY = f"source_id, tahun, kd_urusan, kd_bidang, kd_unit, {_ACCT_SQL}"
_RSAME = " AND ".join(f"k.{c} IS NOT DISTINCT FROM {{a}}.{c}" for c in _RKEY.split(", "))

OPENING_BALANCE_RECONCILIATION_SQL = f"""
WITH prior AS (
  SELECT source_id, tahun + 1 AS tahun, kd_urusan, kd_bidang, kd_unit, {_ACCT_SQL},
         coalesce(sum({_NET_SQL}), 0) AS prior
  FROM ta_saldo_awalak WHERE kd_rek90_1 IN (1, 2, 3) GROUP BY ALL),
stored AS (
  SELECT {_RKEY}, coalesce(sum({_NET_SQL}), 0) AS stored
  FROM ta_saldo_awalak WHERE kd_rek90_1 IN (1, 2, 3) GROUP BY ALL),
mv AS (
  SELECT h.source_id, h.tahun, h.kd_urusan, h.kd_bidang, h.kd_unit, l.kd_rek90_1, l.kd_rek90_2,
         l.kd_rek90_3, l.kd_rek90_4, l.kd_rek90_5, l.kd_rek90_6,
         coalesce(sum(l.debet), 0) AS debet, coalesce(sum(l.kredit), 0) AS kredit
  FROM ta_jurnalsemuaak h JOIN ta_jurnalsemuaak_rinc l ON {_KEY_JOIN}
  WHERE h.kd_jurnal IS NOT NULL AND h.kd_jurnal <> 8 AND l.kd_rek90_1 IN (1, 2, 3)
  GROUP BY ALL),
keys AS (
  SELECT {_RKEY} FROM prior UNION SELECT {_RKEY} FROM stored UNION SELECT {_RKEY} FROM mv),
r AS (
  SELECT k.*, coalesce(p.prior, 0) AS prior, coalesce(m.debet, 0) AS debet, coalesce(m.kredit, 0) AS kredit,
         coalesce(s.stored, 0) AS stored
  FROM keys k
  LEFT JOIN prior p ON {_RSAME.format(a='p')}
  LEFT JOIN stored s ON {_RSAME.format(a='s')}
  LEFT JOIN mv m ON {_RSAME.format(a='m')}
  WHERE k.tahun BETWEEN 2019 AND 2023),
e AS (
  SELECT *, CASE WHEN kd_rek90_1 = 1 THEN prior + debet - kredit ELSE prior - debet + kredit END AS expected
  FROM r)
SELECT {_RKEY}, prior::DECIMAL(38,4) AS prior, debet::DECIMAL(38,4) AS debet, kredit::DECIMAL(38,4) AS kredit,
       expected::DECIMAL(38,4) AS expected, stored::DECIMAL(38,4) AS stored,
       (stored - expected)::DECIMAL(38,4) AS selisih
FROM e WHERE stored - expected <> 0
"""
