"""Posted-journal summaries per level-3 account, all years.

Only posted documents count (either posting flag true) and closing journals
are left out. The level-3 name and normal side come from the flattened
chart by plain equality on the line's account; the chart has a fixed size
and is broadcast by Spark. One aggregate per summary, with map-side partial
aggregation before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pundi.functions import any_true, money, normal_side_balance, rupiah, total
from pundi.operators import account_dimension, broadcastable, journal_line_pairs, owner, without_closing_journals
from pundi.plans.balances import ACCOUNT_DIMENSION_SQL
from pundi.sources import Ledger
from pundi.sources.schemas import ACCT

GROUP = ["source_id", "kd_rek90_1", "kd_rek90_2", "kd_rek90_3", "nm_rek90_3", "saldonorm"]
BUDGET_CLASSES = (4, 6)
OPERATING_FROM_CLASS = 7


def posted_lines(ledger: Ledger, classes: F.Column | None = None) -> DataFrame:
    """Posted journal lines of any year, with the level-3 name and normal side."""
    headers = without_closing_journals(ledger.ta_jurnalsemuaak).where(
        any_true(F.col("posting"), F.col("posting_skpkd")))
    lines = ledger.ta_jurnalsemuaak_rinc
    if classes is not None:
        lines = lines.where(classes)
    pairs = journal_line_pairs(headers.select("source_id", "tahun", "no_bukti"), lines)
    key = [*owner(ledger.ref_rek90), *ACCT]
    level3 = account_dimension(ledger.ref_rek90).select(*key, "nm_rek90_3", "saldonorm")
    if broadcastable(ledger, "ref_rek90"):
        level3 = F.broadcast(level3)
    return pairs.join(level3, key, "left")


def posted_summary_frame(ledger: Ledger, classes: F.Column) -> DataFrame:
    """Debit, credit and normal-side balance per level-3 account of ``classes``."""
    grouped = posted_lines(ledger, classes).groupBy(*GROUP).agg(
        total("debet").alias("debet"), total("kredit").alias("kredit"))
    saldo = normal_side_balance(F.col("saldonorm"), F.col("debet"), F.col("kredit"))
    return grouped.withColumn("saldo", money(saldo))


def _budget_classes() -> F.Column:
    low, high = BUDGET_CLASSES
    return F.col("kd_rek90_1").between(low, high)


def _operating_classes() -> F.Column:
    return F.col("kd_rek90_1") >= OPERATING_FROM_CLASS


def posted_budget_summary_frame(ledger: Ledger) -> DataFrame:
    return posted_summary_frame(ledger, _budget_classes())


def posted_operating_summary_frame(ledger: Ledger) -> DataFrame:
    return posted_summary_frame(ledger, _operating_classes())


def posted_summary_formatted_frame(ledger: Ledger) -> DataFrame:
    """Both summaries with amounts also shown as rupiah text."""
    both = posted_summary_frame(ledger, _budget_classes() | _operating_classes())
    return both.select("*", *[rupiah(F.col(c)).alias(f"{c}_rp") for c in ("debet", "kredit", "saldo")])


def posted_budget_summary(spark: SparkSession, path: str) -> DataFrame:
    """Posted totals per level-3 account of the budget classes 4 to 6."""
    return posted_budget_summary_frame(Ledger.parquet(spark, path))


def posted_operating_summary(spark: SparkSession, path: str) -> DataFrame:
    """Posted totals per level-3 account of the operating classes 7 and above."""
    return posted_operating_summary_frame(Ledger.parquet(spark, path))


def posted_summary_formatted(spark: SparkSession, path: str) -> DataFrame:
    """Posted summaries with rupiah-formatted amounts."""
    return posted_summary_formatted_frame(Ledger.parquet(spark, path))


# ---------------------------------------------------------------------------
# The same results stated in SQL (DuckDB), for tests.


def _posted_sql(where: str) -> str:
    return f"""
WITH g AS (
  SELECT l.source_id, l.kd_rek90_1, l.kd_rek90_2, l.kd_rek90_3, a.nm_rek90_3, a.saldonorm,
         coalesce(sum(l.debet), 0)::DECIMAL(38,4) AS debet,
         coalesce(sum(l.kredit), 0)::DECIMAL(38,4) AS kredit
  FROM ta_jurnalsemuaak h
  JOIN ta_jurnalsemuaak_rinc l
    ON h.source_id = l.source_id AND h.tahun = l.tahun AND h.no_bukti = l.no_bukti
  LEFT JOIN ({ACCOUNT_DIMENSION_SQL}) a
    ON a.kd_rek90_1 = l.kd_rek90_1 AND a.kd_rek90_2 = l.kd_rek90_2 AND a.kd_rek90_3 = l.kd_rek90_3
   AND a.kd_rek90_4 = l.kd_rek90_4 AND a.kd_rek90_5 = l.kd_rek90_5 AND a.kd_rek90_6 = l.kd_rek90_6
  WHERE (h.posting IS TRUE OR h.posting_skpkd IS TRUE)
    AND h.kd_jurnal IS NOT NULL AND h.kd_jurnal <> 8 AND ({where})
  GROUP BY ALL)
SELECT *, (CASE WHEN saldonorm = 'D' THEN debet - kredit
                WHEN saldonorm = 'K' THEN kredit - debet END)::DECIMAL(38,4) AS saldo
FROM g
"""


POSTED_BUDGET_SUMMARY_SQL = _posted_sql("l.kd_rek90_1 BETWEEN 4 AND 6")
POSTED_OPERATING_SUMMARY_SQL = _posted_sql("l.kd_rek90_1 > 6")


def _rupiah_sql(c: str) -> str:
    r = f"round({c}, 2)"
    return (f"CASE WHEN {c} IS NOT NULL THEN (CASE WHEN {r} < 0 THEN '-' ELSE '' END) || 'Rp' || "
            f"format('{{:,.2f}}', abs({r})::DOUBLE) END AS {c}_rp")


POSTED_SUMMARY_FORMATTED_SQL = f"""
SELECT *, {_rupiah_sql('debet')}, {_rupiah_sql('kredit')}, {_rupiah_sql('saldo')}
FROM ({_posted_sql('l.kd_rek90_1 >= 4')})
"""
