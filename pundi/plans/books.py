"""Books and controls: general ledger, cash flow, budget control and reconciliations.

Each view unions its inputs as rows of one shape and aggregates them once, so
an account or budget line found on one side only needs no outer join, and hot
accounts are summed map-side before the shuffle. The running balance of the
general ledger goes over days, never over single journal lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pundi.functions import money, net_towards, total
from pundi.operators import current_years, fiscal_context, journal_line_pairs, owner, without_closing_journals
from pundi.plans import balances
from pundi.plans.analytics import BUDGET_LINE, CASH_ACCOUNT_PREFIX, EXPENDITURE_CLASS
from pundi.plans.balances import (
    BALANCE_RULES,
    BUDGET_REPORTS,
    FINAL_BUDGET_REVISION,
    KEY,
    OPENING_BALANCES_SQL,
    TRIAL_BALANCE_SQL,
    balance_base,
    movement_rows,
    opening_rows,
)
from pundi.plans.registers import DEPOSIT_LINES_SQL, PAYMENT_LINES_SQL, deposit_lines_frame, payment_lines_frame
from pundi.sources import Ledger
from pundi.sources.schemas import ACCT, LEGACY, UNIT

REVENUE_CLASS = 4
CONTRA_LEVEL_3 = ["kd_lwn_1", "kd_lwn_2", "kd_lwn_3"]


def general_ledger_frame(ledger: Ledger) -> DataFrame:
    """Daily movements and running balance of every account per unit.

    The prior-year opening balance enters as a row before the first day, so
    the balance of an account's last day is its closing in the trial balance.
    Days without journal lines have no row.
    """
    none = F.lit(None).cast("decimal(19,4)")
    moved = movement_rows(ledger, current_years(ledger.ta_pemda), ("tgl_bukti",)).select(
        *KEY, F.to_date("tgl_bukti").alias("tanggal"), "debet", "kredit", none.alias("opening"), F.lit(1).alias("lines"))
    opening = opening_rows(ledger, current_years(ledger.ta_pemda, -1)).select(
        *KEY, F.lit(None).cast("date").alias("tanggal"), none.alias("debet"), none.alias("kredit"),
        F.col("opening_d").alias("opening"), F.lit(0).alias("lines"))
    days = moved.unionByName(opening).groupBy(*KEY, "tanggal").agg(
        total("debet").alias("debet"), total("kredit").alias("kredit"), total("opening").alias("opening"),
        F.max("lines").alias("lines"))
    so_far = (Window.partitionBy(*KEY).orderBy(F.col("tanggal").asc_nulls_first())
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    balance = F.sum(money(F.col("opening") + F.col("debet") - F.col("kredit"))).over(so_far)
    return (days.withColumn("saldo", money(balance)).where(F.col("lines") == 1)
            .select(*KEY, "tanggal", "debet", "kredit", "saldo"))


def cash_flow_statement_frame(ledger: Ledger) -> DataFrame:
    """Cash received and paid per entity and year, by level-3 contra account."""
    cash = [F.col(c) == code for c, code in zip(ACCT, CASH_ACCOUNT_PREFIX)]
    lines = ledger.ta_jurnalsemuaak_rinc.where(cash[0] & cash[1] & cash[2])
    headers = without_closing_journals(ledger.ta_jurnalsemuaak)
    flows = journal_line_pairs(headers, lines).groupBy("source_id", "tahun", *CONTRA_LEVEL_3).agg(
        total("debet").alias("masuk"), total("kredit").alias("keluar"))
    own = owner(ledger.ref_rek90)
    names = ledger.ref_rek90.where(F.col("tingkat") == 3).select(
        *own, *[F.col(a).alias(c) for a, c in zip(ACCT, CONTRA_LEVEL_3)], F.col("nm_rek90").alias("nm_lwn_3"))
    return flows.join(names, [*own, *CONTRA_LEVEL_3], "left").select(
        "source_id", "tahun", *CONTRA_LEVEL_3, "nm_lwn_3", "masuk", "keluar",
        money(F.col("masuk") - F.col("keluar")).alias("neto"))


def budget_availability_frame(ledger: Ledger) -> DataFrame:
    """What disbursed and pending payment orders leave of each expenditure budget line."""
    none = F.lit(None).cast("decimal(19,4)")
    budget = ledger.ta_rask_arsip.where(F.col("kd_perubahan") == FINAL_BUDGET_REVISION).select(
        *BUDGET_LINE, F.col("total").alias("anggaran"), none.alias("cair"), none.alias("proses"))
    paid = F.col("no_sp2d").isNotNull()
    payments = ledger.ta_spm.where(F.col("no_spm").isNotNull()).select("source_id", "tahun", *UNIT, "kd_sub", "no_sp2d", F.explode("rincian").alias("x"))
    spent = payments.select(
        "source_id", "tahun", *UNIT, "kd_sub", *[F.col("x")[c].alias(c) for c in LEGACY], none.alias("anggaran"),
        F.when(paid, F.col("x")["nilai"]).alias("cair"), F.when(~paid, F.col("x")["nilai"]).alias("proses"))
    lines = budget.unionByName(spent).where(F.col("kd_rek_1") == EXPENDITURE_CLASS).groupBy(*BUDGET_LINE).agg(
        *[total(c).alias(c) for c in ("anggaran", "cair", "proses")])
    return lines.withColumn("sisa", money(F.col("anggaran") - F.col("cair") - F.col("proses")))


def document_ledger_reconciliation_frame(ledger: Ledger) -> DataFrame:
    """Units and accounts whose booked revenue or expenditure differs from its documents."""
    account_class = F.col("kd_rek90_1")
    amount = (F.when(account_class == REVENUE_CLASS, net_towards(F.col("d"), F.col("k"), "K"))
              .otherwise(net_towards(F.col("d"), F.col("k"), "D")))
    zero_if_null = [F.coalesce(c, F.lit(0).cast("decimal(19,4)")).alias(a) for c, a in (("debet", "d"), ("kredit", "k"))]
    none = F.lit(None).cast("decimal(20,4)")
    key = ["source_id", "tahun", *UNIT, *ACCT]
    booked = (movement_rows(ledger, None).where(account_class.isin(REVENUE_CLASS, EXPENDITURE_CLASS))
              .select(*key, *zero_if_null).select(*key, amount.alias("buku"), none.alias("dokumen")))
    deposits = deposit_lines_frame(ledger).where(account_class == REVENUE_CLASS)
    payments = payment_lines_frame(ledger).where((account_class == EXPENDITURE_CLASS) & F.col("no_sp2d").isNotNull())
    documents = deposits.select(*key, "nilai").unionByName(payments.select(*key, "nilai")).select(
        *key, none.alias("buku"), F.col("nilai").cast("decimal(20,4)").alias("dokumen"))
    both = booked.unionByName(documents).groupBy(*key).agg(total("buku").alias("buku"), total("dokumen").alias("dokumen"))
    return both.withColumn("selisih", money(F.col("dokumen") - F.col("buku"))).where(F.col("selisih") != 0)


def entity_report_summary_frame(ledger: Ledger) -> DataFrame:
    """Rows and totals of the twelve balance reports per entity, against the trial balance.

    The reports cover disjoint accounts, so one pass over the shared
    aggregate serves all twelve; entities without rows in a report get zeros.
    """
    laporan, closing, trial = (F.lit(None).cast(t) for t in ("string", "decimal(38,4)", "decimal(38,4)"))
    for name, rule in BALANCE_RULES.items():
        inside = rule.slice() if rule.budget else rule.slice() & (F.col("in_ledger") == 1)
        net = net_towards(F.col("debet"), F.col("kredit"), rule.closing_side)
        own = F.col("opening_d" if rule.opening_side == "D" else "opening_k")
        from_trial = F.col("opening_d") if rule.closing_side == "D" else -F.col("opening_d")
        laporan = F.when(inside, F.lit(name)).otherwise(laporan)
        closing = F.when(inside, money(own + net if rule.carry_opening else net)).otherwise(closing)
        trial = F.when(inside, money(from_trial + net if rule.carry_opening else net)).otherwise(trial)
    found = (balance_base(ledger, include_budget=True)
             .select("source_id", laporan.alias("laporan"), closing.alias("saldo_akhir"), trial.alias("neraca"), "anggaran")
             .where(F.col("laporan").isNotNull()).groupBy("source_id", "laporan")
             .agg(F.count(F.lit(1)).alias("n_rows"), *[total(c).alias(c) for c in ("saldo_akhir", "anggaran", "neraca")]))
    every = fiscal_context(ledger.ta_pemda).select(
        "source_id", F.explode(F.array(*[F.lit(name) for name in BALANCE_RULES])).alias("laporan"))
    filled = every.join(found, ["source_id", "laporan"], "left").na.fill(0, ["n_rows"])
    amount = {c: F.coalesce(F.col(c), F.lit(0).cast("decimal(38,4)")) for c in ("saldo_akhir", "anggaran", "neraca")}
    return filled.select(
        "source_id", "laporan", "n_rows", amount["saldo_akhir"].alias("saldo_akhir"),
        F.when(F.col("laporan").isin(BUDGET_REPORTS), amount["anggaran"]).alias("anggaran"),
        amount["neraca"].alias("neraca"), money(amount["saldo_akhir"] - amount["neraca"]).alias("selisih"))


# ---------------------------------------------------------------------------
# The views over a folder of tables


def general_ledger(spark: SparkSession, path: str) -> DataFrame:
    """General ledger of each entity's current fiscal year."""
    return general_ledger_frame(Ledger.parquet(spark, path))


def cash_flow_statement(spark: SparkSession, path: str) -> DataFrame:
    """Cash flow statement of every entity and year."""
    return cash_flow_statement_frame(Ledger.parquet(spark, path))


def budget_availability(spark: SparkSession, path: str) -> DataFrame:
    """Budget left on every expenditure budget line."""
    return budget_availability_frame(Ledger.parquet(spark, path))


def document_ledger_reconciliation(spark: SparkSession, path: str) -> DataFrame:
    """Differences between the journal and the documents behind it."""
    return document_ledger_reconciliation_frame(Ledger.parquet(spark, path))


def entity_report_summary(spark: SparkSession, path: str) -> DataFrame:
    """Totals of each balance report per entity, checked against the trial balance."""
    return entity_report_summary_frame(Ledger.parquet(spark, path))


# ---------------------------------------------------------------------------
# The same results stated in SQL (DuckDB), for tests.

_UNIT_SQL, _ACCT_SQL = ", ".join(UNIT), ", ".join(ACCT)
_PAIRS_SQL = """
SELECT h.source_id, h.tahun, h.kd_urusan, h.kd_bidang, h.kd_unit, h.tgl_bukti, l.* EXCLUDE (source_id, tahun, no_bukti)
FROM ta_jurnalsemuaak h
JOIN ta_jurnalsemuaak_rinc l ON h.source_id = l.source_id AND h.tahun = l.tahun AND h.no_bukti = l.no_bukti
WHERE h.kd_jurnal IS NOT NULL AND h.kd_jurnal <> 8
"""

GENERAL_LEDGER_SQL = f"""
WITH days AS (
  SELECT {", ".join("p." + c for c in KEY)}, p.tgl_bukti::DATE AS tanggal,
         coalesce(sum(debet), 0)::DECIMAL(38,4) AS debet, coalesce(sum(kredit), 0)::DECIMAL(38,4) AS kredit
  FROM ({_PAIRS_SQL}) p
  JOIN (SELECT source_id, max(tahun) AS ta FROM ta_pemda GROUP BY source_id) y ON y.source_id = p.source_id AND y.ta = p.tahun
  GROUP BY ALL)
SELECT d.*, (coalesce(o.opening_d, 0) + sum(d.debet - d.kredit) OVER (
         PARTITION BY {", ".join("d." + c for c in KEY)} ORDER BY d.tanggal NULLS FIRST))::DECIMAL(38,4) AS saldo
FROM days d LEFT JOIN ({OPENING_BALANCES_SQL}) o
  ON {" AND ".join(f"o.{c} IS NOT DISTINCT FROM d.{c}" for c in KEY)}
"""

CASH_FLOW_STATEMENT_SQL = f"""
SELECT p.source_id, p.tahun, p.kd_lwn_1, p.kd_lwn_2, p.kd_lwn_3, r.nm_rek90 AS nm_lwn_3,
       coalesce(sum(debet), 0)::DECIMAL(38,4) AS masuk, coalesce(sum(kredit), 0)::DECIMAL(38,4) AS keluar,
       (coalesce(sum(debet), 0) - coalesce(sum(kredit), 0))::DECIMAL(38,4) AS neto
FROM ({_PAIRS_SQL}) p
LEFT JOIN (SELECT * FROM ref_rek90 WHERE tingkat = 3) r
  ON r.kd_rek90_1 = p.kd_lwn_1 AND r.kd_rek90_2 = p.kd_lwn_2 AND r.kd_rek90_3 = p.kd_lwn_3
WHERE p.kd_rek90_1 = 1 AND p.kd_rek90_2 = 1 AND p.kd_rek90_3 = 1
GROUP BY ALL
"""

_LINE_SQL = ", ".join(BUDGET_LINE)

BUDGET_AVAILABILITY_SQL = f"""
WITH rows AS (
  SELECT {_LINE_SQL}, total AS anggaran, 0 AS cair, 0 AS proses FROM ta_rask_arsip WHERE kd_perubahan = 6
  UNION ALL
  SELECT source_id, tahun, {_UNIT_SQL}, kd_sub, x.kd_rek_1, x.kd_rek_2, x.kd_rek_3, x.kd_rek_4, x.kd_rek_5, 0,
         CASE WHEN no_sp2d IS NOT NULL THEN x.nilai END, CASE WHEN no_sp2d IS NULL THEN x.nilai END
  FROM (SELECT *, unnest(rincian) AS x FROM ta_spm)),
sums AS (
  SELECT {_LINE_SQL}, coalesce(sum(anggaran), 0)::DECIMAL(38,4) AS anggaran,
         coalesce(sum(cair), 0)::DECIMAL(38,4) AS cair, coalesce(sum(proses), 0)::DECIMAL(38,4) AS proses
  FROM rows WHERE kd_rek_1 = 5 GROUP BY ALL)
SELECT *, (anggaran - cair - proses)::DECIMAL(38,4) AS sisa FROM sums
"""

DOCUMENT_LEDGER_RECONCILIATION_SQL = f"""
WITH rows AS (
  SELECT source_id, tahun, {_UNIT_SQL}, {_ACCT_SQL},
         (coalesce(debet, 0) - coalesce(kredit, 0)) * CASE WHEN kd_rek90_1 = 4 THEN -1 ELSE 1 END AS buku, 0 AS dokumen
  FROM ({_PAIRS_SQL}) WHERE kd_rek90_1 IN (4, 5)
  UNION ALL
  SELECT source_id, tahun, {_UNIT_SQL}, {_ACCT_SQL}, 0, nilai FROM ({DEPOSIT_LINES_SQL}) WHERE kd_rek90_1 = 4
  UNION ALL
  SELECT source_id, tahun, {_UNIT_SQL}, {_ACCT_SQL}, 0, nilai FROM ({PAYMENT_LINES_SQL})
  WHERE kd_rek90_1 = 5 AND no_sp2d IS NOT NULL),
sums AS (
  SELECT source_id, tahun, {_UNIT_SQL}, {_ACCT_SQL}, coalesce(sum(buku), 0)::DECIMAL(38,4) AS buku,
         coalesce(sum(dokumen), 0)::DECIMAL(38,4) AS dokumen
  FROM rows GROUP BY ALL)
SELECT *, (dokumen - buku)::DECIMAL(38,4) AS selisih FROM sums WHERE dokumen <> buku
"""


def _summary_sql(name: str) -> str:
    rule = BALANCE_RULES[name]
    report = getattr(balances, f"{name.upper()}_SQL")
    if rule.carry_opening:
        neraca = "closing" if rule.closing_side == "D" else "-closing"
    else:
        neraca = "debet - kredit" if rule.closing_side == "D" else "kredit - debet"
    anggaran = "coalesce(sum(anggaran), 0)" if rule.budget else "NULL"
    return f"""
SELECT y.source_id, '{name}' AS laporan, coalesce(r.n_rows, 0)::BIGINT AS n_rows,
       coalesce(r.saldo_akhir, 0)::DECIMAL(38,4) AS saldo_akhir,
       {"coalesce(r.anggaran, 0)" if rule.budget else "NULL"}::DECIMAL(38,4) AS anggaran,
       coalesce(t.neraca, 0)::DECIMAL(38,4) AS neraca,
       (coalesce(r.saldo_akhir, 0) - coalesce(t.neraca, 0))::DECIMAL(38,4) AS selisih
FROM (SELECT DISTINCT source_id FROM ta_pemda WHERE tahun IS NOT NULL) y
LEFT JOIN (SELECT source_id, count(*) AS n_rows, sum(saldo_akhir) AS saldo_akhir, {anggaran} AS anggaran
           FROM ({report}) GROUP BY source_id) r ON r.source_id = y.source_id
LEFT JOIN (SELECT source_id, sum({neraca}) AS neraca FROM ({TRIAL_BALANCE_SQL}) b
           WHERE {rule.slice_sql("b")} GROUP BY source_id) t ON t.source_id = y.source_id
"""


ENTITY_REPORT_SUMMARY_SQL = " UNION ALL ".join(_summary_sql(name) for name in BALANCE_RULES)
