"""Management views over journals, payments, budgets and contracts.

Each view is one declarative plan: filters reach the Parquet scans, amounts
of nested payment lines are summed in place with a higher-order function
instead of exploding the lines, aggregates run map-side before the shuffle,
and windows only ever run over already-aggregated rows (months of one
entity-year, revisions of one budget line, the payees of one entity-year
with Spark's per-partition group limit in front of the top-k window).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pundi.functions import any_true, calendar_month, lines_total, money, strip_punctuation, total, zero
from pundi.operators import journal_line_pairs, spread_outer_join, without_closing_journals
from pundi.operators.documents import JOURNAL_KEY
from pundi.sources import Ledger
from pundi.sources.schemas import LEGACY, UNIT

EXPENDITURE_CLASS = 5
CASH_ACCOUNT_PREFIX = (1, 1, 1)
TOP_PAYEES = 10
DUPLICATE_WINDOW_DAYS = 30


def _valid_pairs(ledger: Ledger, line_filter: F.Column | None = None) -> DataFrame:
    """Header-line pairs of any year whose header is not a closing or untyped journal."""
    headers = without_closing_journals(ledger.ta_jurnalsemuaak)
    lines = ledger.ta_jurnalsemuaak_rinc
    if line_filter is not None:
        lines = lines.where(line_filter)
    return journal_line_pairs(headers, lines)


def monthly_unit_spending_frame(ledger: Ledger) -> DataFrame:
    """Net expenditure (class 5) per unit and calendar month of the document date."""
    pairs = _valid_pairs(ledger, F.col("kd_rek90_1") == EXPENDITURE_CLASS)
    return (pairs.groupBy("source_id", "tahun", *UNIT, calendar_month(F.col("tgl_bukti")).alias("bulan"))
            .agg(money(total("debet") - total("kredit")).alias("belanja")))


def monthly_cash_position_frame(ledger: Ledger) -> DataFrame:
    """Monthly net cash movement and running cash position per entity and year."""
    k1, k2, k3 = CASH_ACCOUNT_PREFIX
    cash = (F.col("kd_rek90_1") == k1) & (F.col("kd_rek90_2") == k2) & (F.col("kd_rek90_3") == k3)
    pairs = _valid_pairs(ledger, cash).where(F.col("tgl_bukti").isNotNull())
    monthly = (pairs.groupBy("source_id", "tahun", calendar_month(F.col("tgl_bukti")).alias("bulan"))
               .agg(money(total("debet") - total("kredit")).alias("net")))
    running = (Window.partitionBy("source_id", "tahun").orderBy("bulan")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return monthly.withColumn("kumulatif", money(F.sum("net").over(running)))


def _disbursed(ledger: Ledger) -> DataFrame:
    return ledger.ta_spm.where(F.col("no_sp2d").isNotNull())


def contract_payment_progress_frame(ledger: Ledger) -> DataFrame:
    """Per contract: value, number of addenda, amount disbursed and the remainder."""
    paid = (_disbursed(ledger).where(F.col("no_kontrak").isNotNull())
            .groupBy("source_id", "no_kontrak")
            .agg(total(lines_total(F.col("rincian"))).alias("dibayar")))
    addenda = F.when(F.col("addendum").isNull(), F.lit(0)).otherwise(F.size("addendum"))
    contracts = ledger.ta_kontrak.select("source_id", "tahun", "no_kontrak", "nilai",
                                         addenda.cast("int").alias("n_addendum"))
    joined = contracts.join(paid, ["source_id", "no_kontrak"], "left")
    dibayar = F.coalesce(F.col("dibayar"), zero())
    return joined.select("source_id", "tahun", "no_kontrak", "nilai", "n_addendum",
                         money(dibayar).alias("dibayar"), money(F.col("nilai") - dibayar).alias("sisa"))


def pending_payment_orders_frame(ledger: Ledger) -> DataFrame:
    """Payment orders not yet disbursed, counted and summed per unit."""
    pending = ledger.ta_spm.where(F.col("no_sp2d").isNull() & F.col("no_spm").isNotNull())
    return pending.groupBy("source_id", *UNIT).agg(
        F.count_distinct("tahun", "no_spm").alias("n_documents"),
        total(lines_total(F.col("rincian"))).alias("nilai"),
        F.min("tgl_spm").alias("oldest"))


def _payees(ledger: Ledger) -> DataFrame:
    return _disbursed(ledger).withColumn("rekening", strip_punctuation(F.col("rek_penerima")))


def payee_totals_frame(ledger: Ledger) -> DataFrame:
    """Disbursed totals per cleaned payee bank account."""
    return _payees(ledger).groupBy("source_id", "rekening").agg(
        F.count_distinct("tahun", "no_spm").alias("n_documents"),
        F.count_distinct("nm_penerima").alias("n_names"),
        total(lines_total(F.col("rincian"))).alias("nilai"))


def top_payees_frame(ledger: Ledger, k: int = TOP_PAYEES) -> DataFrame:
    """The ``k`` payee accounts receiving the most per entity and fiscal year."""
    per_payee = (_payees(ledger).where(F.col("rekening").isNotNull())
                 .groupBy("source_id", "tahun", "rekening")
                 .agg(total(lines_total(F.col("rincian"))).alias("nilai")))
    order = Window.partitionBy("source_id", "tahun").orderBy(F.col("nilai").desc(), F.col("rekening"))
    ranked = per_payee.withColumn("peringkat", F.row_number().over(order))
    return ranked.where(F.col("peringkat") <= k).select(
        "source_id", "tahun", F.col("peringkat").cast("int").alias("peringkat"), "rekening", "nilai")


BUDGET_LINE = ["source_id", "tahun", *UNIT, "kd_sub", *LEGACY]


def budget_revision_history_frame(ledger: Ledger) -> DataFrame:
    """Each budget line in every revision, with the change from the previous one."""
    per_revision = (ledger.ta_rask_arsip.groupBy(*BUDGET_LINE, "kd_perubahan")
                    .agg(total("total").alias("total")))
    previous = F.lag("total").over(Window.partitionBy(*BUDGET_LINE).orderBy("kd_perubahan"))
    return per_revision.withColumn("selisih", money(F.col("total") - previous))


def posting_status_summary_frame(ledger: Ledger) -> DataFrame:
    """Posted and unposted documents and debit amounts per entity and year.

    Lines are summed per document first, so the join with the headers moves
    one row per document rather than one per line.
    """
    per_document = (ledger.ta_jurnalsemuaak_rinc.groupBy(*JOURNAL_KEY)
                    .agg(F.sum("debet").alias("doc_debet")))
    headers = ledger.ta_jurnalsemuaak.select(
        *JOURNAL_KEY, any_true(F.col("posting"), F.col("posting_skpkd")).alias("posted"))
    joined = spread_outer_join(headers, per_document, JOURNAL_KEY, "left")
    posted = F.col("posted")
    return joined.groupBy("source_id", "tahun").agg(
        F.count(F.when(posted, 1)).alias("n_posted"),
        F.count(F.when(~posted, 1)).alias("n_unposted"),
        total(F.when(posted, F.col("doc_debet"))).alias("debet_posted"),
        total(F.when(~posted, F.col("doc_debet"))).alias("debet_unposted"))


def consolidated_level3_totals_frame(ledger: Ledger) -> DataFrame:
    """Journal totals per year and level-3 account across all entities."""
    return _valid_pairs(ledger).groupBy("tahun", "kd_rek90_1", "kd_rek90_2", "kd_rek90_3").agg(
        total("debet").alias("debet"), total("kredit").alias("kredit"),
        F.count_distinct("source_id").alias("n_sources"))


def duplicate_payment_candidates_frame(ledger: Ledger, days: int = DUPLICATE_WINDOW_DAYS) -> DataFrame:
    """Pairs of disbursements to the same cleaned account, same amount, close in time.

    A band join: each document falls in a time bucket ``days + 1`` wide, one
    side is repeated into the neighbouring buckets, and the equi-join on
    entity, account, amount and bucket finds every pair exactly once; the
    exact day difference is checked afterwards. Candidate pairs are limited
    to documents a few weeks apart, never all documents of one payee.
    """
    # Stored copies of a document may differ; one with a date is preferred.
    doc = F.struct(F.col("tgl_sp2d").isNull().alias("undated"), F.col("tgl_sp2d"), strip_punctuation(F.col("rek_penerima")).alias("rekening"),
                   lines_total(F.col("rincian")).alias("nilai"))
    docs = (_disbursed(ledger).groupBy("source_id", "tahun", "no_spm").agg(F.min(doc).alias("d"))
            .select("source_id", "tahun", "no_spm", "d.*")
            .where(F.col("rekening").isNotNull() & F.col("tgl_sp2d").isNotNull())
            .withColumn("day", F.datediff(F.to_date("tgl_sp2d"), F.lit("1970-01-01").cast("date")))
            .withColumn("bucket", F.floor(F.col("day") / F.lit(days + 1))))
    a = docs.select("source_id", "rekening", "nilai", "bucket",
                    F.col("tahun").alias("tahun_a"), F.col("no_spm").alias("no_spm_a"),
                    F.col("day").alias("day_a"))
    b = docs.select("source_id", "rekening", "nilai",
                    F.explode(F.array(F.col("bucket") - 1, F.col("bucket"), F.col("bucket") + 1)).alias("bucket"),
                    F.col("tahun").alias("tahun_b"), F.col("no_spm").alias("no_spm_b"),
                    F.col("day").alias("day_b"))
    pairs = a.join(b, ["source_id", "rekening", "nilai", "bucket"])
    hari = F.abs(F.col("day_b") - F.col("day_a"))
    ordered = ((F.col("tahun_a") < F.col("tahun_b"))
               | ((F.col("tahun_a") == F.col("tahun_b")) & (F.col("no_spm_a") < F.col("no_spm_b"))))
    return pairs.where(ordered & (hari <= days)).select(
        "source_id", "rekening", money("nilai").alias("nilai"), "tahun_a", "no_spm_a", "tahun_b", "no_spm_b",
        hari.cast("int").alias("hari"))


def distinct_payees_approx_frame(ledger: Ledger, relative_error: float = 0.01) -> DataFrame:
    """Approximate number of distinct payee accounts per entity and year (HyperLogLog++)."""
    return _payees(ledger).groupBy("source_id", "tahun").agg(
        F.approx_count_distinct("rekening", rsd=relative_error).alias("n_payees"))


def journal_amount_quantiles_frame(ledger: Ledger, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of non-zero line amounts per class."""
    lines = ledger.ta_jurnalsemuaak_rinc
    amounts = lines.select("kd_rek90_1", F.explode(F.array("debet", "kredit")).alias("amount"))
    amounts = amounts.where(F.col("amount").isNotNull() & (F.col("amount") != 0))
    q = F.percentile_approx(F.col("amount").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return amounts.groupBy("kd_rek90_1").agg(q.alias("q")).select(
        "kd_rek90_1", F.col("q")[0].alias("q50"), F.col("q")[1].alias("q90"), F.col("q")[2].alias("q99"))


# ---------------------------------------------------------------------------
# Queries over a folder of tables


def monthly_unit_spending(spark: SparkSession, path: str) -> DataFrame:
    """Net expenditure per unit and calendar month."""
    return monthly_unit_spending_frame(Ledger.parquet(spark, path))


def monthly_cash_position(spark: SparkSession, path: str) -> DataFrame:
    """Monthly and running cash position per entity and year."""
    return monthly_cash_position_frame(Ledger.parquet(spark, path))


def contract_payment_progress(spark: SparkSession, path: str) -> DataFrame:
    """Contract value, addenda, amount disbursed and remainder."""
    return contract_payment_progress_frame(Ledger.parquet(spark, path))


def pending_payment_orders(spark: SparkSession, path: str) -> DataFrame:
    """Undisbursed payment orders per unit."""
    return pending_payment_orders_frame(Ledger.parquet(spark, path))


def payee_totals(spark: SparkSession, path: str) -> DataFrame:
    """Disbursed totals per payee bank account."""
    return payee_totals_frame(Ledger.parquet(spark, path))


def top_payees(spark: SparkSession, path: str) -> DataFrame:
    """Top ten payee accounts per entity and year."""
    return top_payees_frame(Ledger.parquet(spark, path))


def budget_revision_history(spark: SparkSession, path: str) -> DataFrame:
    """Budget lines across revisions with the change per revision."""
    return budget_revision_history_frame(Ledger.parquet(spark, path))


def posting_status_summary(spark: SparkSession, path: str) -> DataFrame:
    """Posted and unposted documents and amounts per entity and year."""
    return posting_status_summary_frame(Ledger.parquet(spark, path))


def consolidated_level3_totals(spark: SparkSession, path: str) -> DataFrame:
    """Journal totals per year and level-3 account over all entities."""
    return consolidated_level3_totals_frame(Ledger.parquet(spark, path))


def duplicate_payment_candidates(spark: SparkSession, path: str) -> DataFrame:
    """Possible duplicate disbursements."""
    return duplicate_payment_candidates_frame(Ledger.parquet(spark, path))


def distinct_payees_approx(spark: SparkSession, path: str) -> DataFrame:
    """Approximate distinct payee accounts per entity and year."""
    return distinct_payees_approx_frame(Ledger.parquet(spark, path))


def journal_amount_quantiles(spark: SparkSession, path: str) -> DataFrame:
    """Approximate quantiles of line amounts per account class."""
    return journal_amount_quantiles_frame(Ledger.parquet(spark, path))


# ---------------------------------------------------------------------------
# The same results stated in SQL (DuckDB), for tests. The approximate views have none; their
# tests compare with exact counts and ranks instead.

_PAIRS_SQL = """
SELECT h.source_id, h.tahun, h.kd_urusan, h.kd_bidang, h.kd_unit, h.tgl_bukti, l.*
       EXCLUDE (source_id, tahun, no_bukti)
FROM ta_jurnalsemuaak h
JOIN ta_jurnalsemuaak_rinc l
  ON h.source_id = l.source_id AND h.tahun = l.tahun AND h.no_bukti = l.no_bukti
WHERE h.kd_jurnal IS NOT NULL AND h.kd_jurnal <> 8
"""

_DOC_TOTAL_SQL = "coalesce(list_sum([coalesce(x.nilai, 0) for x in coalesce(rincian, [])]), 0)"
_CLEAN_SQL = "regexp_replace(rek_penerima, '\\p{P}', '', 'g')"

MONTHLY_UNIT_SPENDING_SQL = f"""
SELECT source_id, tahun, kd_urusan, kd_bidang, kd_unit, strftime(tgl_bukti, '%Y-%m') AS bulan,
       (coalesce(sum(debet), 0) - coalesce(sum(kredit), 0))::DECIMAL(38,4) AS belanja
FROM ({_PAIRS_SQL}) WHERE kd_rek90_1 = 5 GROUP BY ALL
"""

MONTHLY_CASH_POSITION_SQL = f"""
WITH m AS (
  SELECT source_id, tahun, strftime(tgl_bukti, '%Y-%m') AS bulan,
         (coalesce(sum(debet), 0) - coalesce(sum(kredit), 0))::DECIMAL(38,4) AS net
  FROM ({_PAIRS_SQL})
  WHERE kd_rek90_1 = 1 AND kd_rek90_2 = 1 AND kd_rek90_3 = 1 AND tgl_bukti IS NOT NULL
  GROUP BY ALL)
SELECT a.source_id, a.tahun, a.bulan, a.net, sum(b.net)::DECIMAL(38,4) AS kumulatif
FROM m a JOIN m b ON a.source_id = b.source_id AND a.tahun = b.tahun AND b.bulan <= a.bulan
GROUP BY a.source_id, a.tahun, a.bulan, a.net
"""

CONTRACT_PAYMENT_PROGRESS_SQL = f"""
WITH paid AS (
  SELECT source_id, no_kontrak, sum({_DOC_TOTAL_SQL})::DECIMAL(38,4) AS dibayar
  FROM ta_spm WHERE no_sp2d IS NOT NULL AND no_kontrak IS NOT NULL GROUP BY ALL)
SELECT k.source_id, k.tahun, k.no_kontrak, k.nilai, coalesce(len(k.addendum), 0)::INTEGER AS n_addendum,
       coalesce(p.dibayar, 0)::DECIMAL(38,4) AS dibayar,
       (k.nilai - coalesce(p.dibayar, 0))::DECIMAL(38,4) AS sisa
FROM ta_kontrak k LEFT JOIN paid p ON p.source_id = k.source_id AND p.no_kontrak = k.no_kontrak
"""

PENDING_PAYMENT_ORDERS_SQL = f"""
SELECT source_id, kd_urusan, kd_bidang, kd_unit, count(DISTINCT (tahun, no_spm)) AS n_documents,
       coalesce(sum({_DOC_TOTAL_SQL}), 0)::DECIMAL(38,4) AS nilai, min(tgl_spm) AS oldest
FROM ta_spm WHERE no_sp2d IS NULL GROUP BY ALL
"""

PAYEE_TOTALS_SQL = f"""
SELECT source_id, {_CLEAN_SQL} AS rekening, count(DISTINCT (tahun, no_spm)) AS n_documents,
       count(DISTINCT nm_penerima) AS n_names,
       coalesce(sum({_DOC_TOTAL_SQL}), 0)::DECIMAL(38,4) AS nilai
FROM ta_spm WHERE no_sp2d IS NOT NULL GROUP BY ALL
"""

TOP_PAYEES_SQL = f"""
WITH p AS (
  SELECT source_id, tahun, {_CLEAN_SQL} AS rekening,
         coalesce(sum({_DOC_TOTAL_SQL}), 0)::DECIMAL(38,4) AS nilai
  FROM ta_spm WHERE no_sp2d IS NOT NULL AND {_CLEAN_SQL} IS NOT NULL GROUP BY ALL),
r AS (
  SELECT *, row_number() OVER (PARTITION BY source_id, tahun ORDER BY nilai DESC, rekening) AS peringkat
  FROM p)
SELECT source_id, tahun, peringkat::INTEGER AS peringkat, rekening, nilai FROM r WHERE peringkat <= 10
"""

BUDGET_REVISION_HISTORY_SQL = """
WITH t AS (
  SELECT source_id, tahun, kd_urusan, kd_bidang, kd_unit, kd_sub, kd_rek_1, kd_rek_2, kd_rek_3, kd_rek_4,
         kd_rek_5, kd_perubahan, coalesce(sum(total), 0)::DECIMAL(38,4) AS total
  FROM ta_rask_arsip GROUP BY ALL)
SELECT a.*, (a.total - (
  SELECT b.total FROM t b
  WHERE b.source_id IS NOT DISTINCT FROM a.source_id AND b.tahun IS NOT DISTINCT FROM a.tahun
    AND b.kd_urusan IS NOT DISTINCT FROM a.kd_urusan AND b.kd_bidang IS NOT DISTINCT FROM a.kd_bidang
    AND b.kd_unit IS NOT DISTINCT FROM a.kd_unit AND b.kd_sub IS NOT DISTINCT FROM a.kd_sub
    AND b.kd_rek_1 IS NOT DISTINCT FROM a.kd_rek_1 AND b.kd_rek_2 IS NOT DISTINCT FROM a.kd_rek_2
    AND b.kd_rek_3 IS NOT DISTINCT FROM a.kd_rek_3 AND b.kd_rek_4 IS NOT DISTINCT FROM a.kd_rek_4
    AND b.kd_rek_5 IS NOT DISTINCT FROM a.kd_rek_5 AND b.kd_perubahan < a.kd_perubahan
  ORDER BY b.kd_perubahan DESC LIMIT 1))::DECIMAL(38,4) AS selisih
FROM t a
"""

POSTING_STATUS_SUMMARY_SQL = """
WITH h AS (
  SELECT source_id, tahun, no_bukti, (posting IS TRUE OR posting_skpkd IS TRUE) AS posted
  FROM ta_jurnalsemuaak),
n AS (
  SELECT source_id, tahun, count(*) FILTER (WHERE posted) AS n_posted,
         count(*) FILTER (WHERE NOT posted) AS n_unposted
  FROM h GROUP BY ALL),
d AS (
  SELECT h.source_id, h.tahun,
         coalesce(sum(l.debet) FILTER (WHERE h.posted), 0)::DECIMAL(38,4) AS debet_posted,
         coalesce(sum(l.debet) FILTER (WHERE NOT h.posted), 0)::DECIMAL(38,4) AS debet_unposted
  FROM h JOIN ta_jurnalsemuaak_rinc l
    ON h.source_id = l.source_id AND h.tahun = l.tahun AND h.no_bukti = l.no_bukti
  GROUP BY ALL)
SELECT n.source_id, n.tahun, n.n_posted, n.n_unposted,
       coalesce(d.debet_posted, 0)::DECIMAL(38,4) AS debet_posted,
       coalesce(d.debet_unposted, 0)::DECIMAL(38,4) AS debet_unposted
FROM n LEFT JOIN d ON n.source_id = d.source_id AND n.tahun IS NOT DISTINCT FROM d.tahun
"""

CONSOLIDATED_LEVEL3_TOTALS_SQL = f"""
SELECT tahun, kd_rek90_1, kd_rek90_2, kd_rek90_3,
       coalesce(sum(debet), 0)::DECIMAL(38,4) AS debet, coalesce(sum(kredit), 0)::DECIMAL(38,4) AS kredit,
       count(DISTINCT source_id) AS n_sources
FROM ({_PAIRS_SQL}) GROUP BY ALL
"""

DUPLICATE_PAYMENT_CANDIDATES_SQL = f"""
WITH docs AS (
  SELECT DISTINCT ON (source_id, tahun, no_spm) source_id, tahun, no_spm, tgl_sp2d,
         {_CLEAN_SQL} AS rekening, {_DOC_TOTAL_SQL}::DECIMAL(38,4) AS nilai
  FROM ta_spm WHERE no_sp2d IS NOT NULL
  ORDER BY source_id, tahun, no_spm, tgl_sp2d NULLS LAST, rekening NULLS FIRST, nilai NULLS FIRST)
SELECT a.source_id, a.rekening, a.nilai, a.tahun AS tahun_a, a.no_spm AS no_spm_a,
       b.tahun AS tahun_b, b.no_spm AS no_spm_b,
       abs(date_diff('day', a.tgl_sp2d::DATE, b.tgl_sp2d::DATE))::INTEGER AS hari
FROM docs a JOIN docs b
  ON a.source_id = b.source_id AND a.rekening = b.rekening AND a.nilai = b.nilai
 AND (a.tahun < b.tahun OR (a.tahun = b.tahun AND a.no_spm < b.no_spm))
WHERE a.tgl_sp2d IS NOT NULL AND b.tgl_sp2d IS NOT NULL
  AND abs(date_diff('day', a.tgl_sp2d::DATE, b.tgl_sp2d::DATE)) <= 30
"""
