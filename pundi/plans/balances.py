"""Account balances: movements, opening balances, budget and the twelve reports.

Every balance report is the same plan with different constants, so the
reports are rows of ``BALANCE_RULES`` rather than twelve functions. A report
unions three inputs of the entity's current fiscal year (journal movements,
prior-year opening balances and, for budget reports, the final budget),
aggregates them once per unit and account, computes the closing balance and
only then joins the unit and account names.

Plan shape: the account slice is a filter on grouping keys, so Catalyst
pushes it below the aggregate and the union into every Parquet scan; the
fiscal-year restriction is a semi join with one row per entity, which Spark
broadcasts; the header/line join is the only large shuffle, and the
aggregate runs map-side first, so a hot account (the treasury cash account
is on a tenth of all lines) is collapsed before the shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pundi.functions import money, net_towards, signed_towards, total
from pundi.operators import (
    account_dimension,
    broadcastable,
    crosswalk,
    current_years,
    in_years,
    journal_line_pairs,
    owner,
    with_account_names,
    with_unit_names,
    without_closing_journals,
)
from pundi.sources import Ledger
from pundi.sources.schemas import ACCT, LEGACY, NAMES, UNIT

KEY = ["source_id", *UNIT, *ACCT]
FINAL_BUDGET_REVISION = 6


@dataclass(frozen=True)
class BalanceRule:
    """Constants of one balance report.

    ``group_op``/``group_value`` restrict ``kd_rek90_2`` within the class;
    ``opening_side`` is the side the prior-year balance is netted towards;
    ``closing_side`` gives the direction of the net movement (``'D'`` is
    debit minus credit); ``carry_opening`` adds the opening balance to it.
    """

    name: str
    csv_name: str
    account_class: int
    group_op: str | None
    group_value: int | None
    opening_side: str
    closing_side: str
    carry_opening: bool
    budget: bool

    def slice(self):
        cond = F.col("kd_rek90_1") == F.lit(self.account_class)
        g = F.col("kd_rek90_2")
        if self.group_op == "=":
            cond = cond & (g == F.lit(self.group_value))
        elif self.group_op == "<":
            cond = cond & (g < F.lit(self.group_value))
        return cond

    def slice_sql(self, alias: str) -> str:
        cond = f"{alias}.kd_rek90_1 = {self.account_class}"
        if self.group_op:
            cond += f" AND {alias}.kd_rek90_2 {self.group_op} {self.group_value}"
        return cond


# The twelve balance reports: name, CSV file name, account class, group
# restriction, opening side, closing direction, whether the opening balance is
# carried into the closing balance, and whether the final budget is shown.
# Financing receipts and prior-year surplus net their opening balance towards
# the debit side but their closing balance towards the credit side.
BALANCE_RULES: dict[str, BalanceRule] = {r.name: r for r in [
    BalanceRule("balance_assets", "nrc_aset", 1, None, None, "D", "D", True, False),
    BalanceRule("balance_liabilities", "nrc_kewajiban", 2, None, None, "K", "K", True, False),
    BalanceRule("balance_equity", "nrc_ekuitas", 3, None, None, "K", "K", True, False),
    BalanceRule("budget_revenue", "lra_pendapatan", 4, None, None, "K", "K", False, True),
    BalanceRule("budget_expenditure", "lra_belanja", 5, None, None, "D", "D", False, True),
    BalanceRule("budget_financing_in", "lra_biaya_terima", 6, "=", 1, "D", "K", False, True),
    BalanceRule("budget_financing_out", "lra_biaya_keluar", 6, "=", 2, "D", "D", False, True),
    BalanceRule("budget_financing_surplus", "lra_silpa", 6, "=", 3, "D", "K", False, True),
    BalanceRule("operating_revenue", "lo_pendapatan", 7, "<", 4, "K", "K", False, False),
    BalanceRule("operating_surplus", "lo_surplus", 7, "=", 4, "K", "K", False, False),
    BalanceRule("operating_expense", "lo_beban", 8, "<", 5, "D", "D", False, False),
    BalanceRule("operating_deficit", "lo_defisit", 8, "=", 5, "D", "D", False, False),
]}

BUDGET_REPORTS = [name for name, rule in BALANCE_RULES.items() if rule.budget]


# ---------------------------------------------------------------------------
# Inputs, as unaggregated rows


def movement_rows(ledger: Ledger, years: DataFrame | None, header_columns: tuple[str, ...] = ()) -> DataFrame:
    """Journal line amounts with their header's unit, closing journals excluded.

    ``header_columns`` names further columns to take from the header.

    ``years`` restricts ``(source_id, tahun)``; both sides are filtered before
    the join so only the wanted years are shuffled. Headers without lines add
    nothing; every header-line pair counts.
    """
    headers = without_closing_journals(ledger.ta_jurnalsemuaak).select(
        "source_id", "tahun", "no_bukti", *UNIT, *header_columns)
    lines = ledger.ta_jurnalsemuaak_rinc
    if years is not None:
        headers, lines = in_years(headers, years), in_years(lines, years)
    pairs = journal_line_pairs(headers, lines)
    return pairs.select("source_id", "tahun", *UNIT, *ACCT, *header_columns, "debet", "kredit")


def opening_rows(ledger: Ledger, years: DataFrame | None) -> DataFrame:
    """Opening balance rows signed towards the debit and the credit side."""
    saldo = ledger.ta_saldo_awalak
    if years is not None:
        saldo = in_years(saldo, years)
    d_k, amount = F.col("d_k"), F.col("saldo")
    return saldo.select("source_id", "tahun", *UNIT, *ACCT,
                        signed_towards(d_k, amount, "D").alias("opening_d"),
                        signed_towards(d_k, amount, "K").alias("opening_k"))


def budget_rows(ledger: Ledger, years: DataFrame | None,
                revision: int = FINAL_BUDGET_REVISION) -> DataFrame:
    """Budget lines of one revision, translated to current accounts.

    Each line pairs with every crosswalk row of its legacy code: unmapped
    lines drop out, a code mapped to two accounts counts for both.
    """
    rask = ledger.ta_rask_arsip.where(F.col("kd_perubahan") == F.lit(revision))
    if years is not None:
        rask = in_years(rask, years)
    accounts = crosswalk(ledger)
    return rask.join(accounts, [*owner(accounts), *LEGACY]).select("source_id", "tahun", *UNIT, *ACCT,
                                               F.col("total").alias("anggaran"))


# ---------------------------------------------------------------------------
# Aggregated inputs


def journal_movements_frame(ledger: Ledger) -> DataFrame:
    """Debit and credit totals per unit and account of each current fiscal year."""
    rows = movement_rows(ledger, current_years(ledger.ta_pemda))
    return rows.groupBy(*KEY).agg(total("debet").alias("debet"), total("kredit").alias("kredit"))


def opening_balances_frame(ledger: Ledger) -> DataFrame:
    """Prior-year opening balances netted towards the debit and the credit side."""
    rows = opening_rows(ledger, current_years(ledger.ta_pemda, -1))
    return rows.groupBy(*KEY).agg(total("opening_d").alias("opening_d"),
                                  total("opening_k").alias("opening_k"))


def budget_totals_frame(ledger: Ledger) -> DataFrame:
    """Final-revision budget per unit and current account of each fiscal year."""
    rows = budget_rows(ledger, current_years(ledger.ta_pemda))
    return rows.groupBy(*KEY).agg(total("anggaran").alias("anggaran"))


_MEASURES = ["debet", "kredit", "opening_d", "opening_k", "anggaran"]


def balance_base(ledger: Ledger, include_budget: bool) -> DataFrame:
    """All measures per unit and account, from one union and one aggregate.

    ``in_ledger`` is 1 for keys found in the journal or the opening
    balances; budget-only keys have 0 and appear only in budget reports.
    """
    ta = current_years(ledger.ta_pemda)
    prior = current_years(ledger.ta_pemda, -1)
    null = F.lit(None).cast("decimal(19,4)")

    def shaped(df, present, flag):
        return df.select(*KEY, *[F.col(m) if m in present else null.alias(m) for m in _MEASURES],
                         F.lit(flag).alias("in_ledger"))

    rows = shaped(movement_rows(ledger, ta), {"debet", "kredit"}, 1).unionByName(
        shaped(opening_rows(ledger, prior), {"opening_d", "opening_k"}, 1))
    if include_budget:
        rows = rows.unionByName(shaped(budget_rows(ledger, ta), {"anggaran"}, 0))
    return rows.groupBy(*KEY).agg(*[total(m).alias(m) for m in _MEASURES],
                                  F.max("in_ledger").alias("in_ledger"))


def balance_report_frame(ledger: Ledger, rule: BalanceRule, base: DataFrame | None = None,
                         dimension: DataFrame | None = None) -> DataFrame:
    """One balance report; ``base`` and ``dimension`` may be shared across reports."""
    if base is None:
        base = balance_base(ledger, include_budget=rule.budget)
    if dimension is None:
        dimension = account_dimension(ledger.ref_rek90)
    rows = base.where(rule.slice())
    if not rule.budget:
        rows = rows.where(F.col("in_ledger") == 1)
    opening = F.col("opening_d" if rule.opening_side == "D" else "opening_k")
    net = net_towards(F.col("debet"), F.col("kredit"), rule.closing_side)
    closing = opening + net if rule.carry_opening else net
    measures = ([money("anggaran").alias("anggaran")] if rule.budget else []) + [
        money(opening).alias("saldo_thn_lalu"), money("debet").alias("debet"),
        money("kredit").alias("kredit"), money(closing).alias("saldo_akhir")]
    balances = rows.select(*KEY, *measures)
    named = with_account_names(
        with_unit_names(balances, ledger.ref_unit, broadcast=broadcastable(ledger, "ref_unit")),
        dimension, broadcast=broadcastable(ledger, "ref_rek90"))
    return named.select("source_id", *UNIT, "kd_unit90", "nm_unit", *ACCT, *NAMES, "saldonorm",
                        *[c for c in balances.columns if c not in KEY])


def trial_balance_frame(ledger: Ledger) -> DataFrame:
    """Opening, movements and closing of every account, debit-positive."""
    base = balance_base(ledger, include_budget=False)
    opening = F.col("opening_d")
    return base.select(*KEY, money(opening).alias("opening"), money("debet").alias("debet"),
                       money("kredit").alias("kredit"),
                       money(opening + F.col("debet") - F.col("kredit")).alias("closing"))


def budget_realisation_rate_frame(ledger: Ledger) -> DataFrame:
    """Budget against realisation for the five budget reports, with a percentage.

    The reports cover disjoint accounts, so one pass over the shared
    aggregate names each row's report.
    """
    laporan, realisasi = F.lit(None).cast("string"), F.lit(None)
    for name in BUDGET_REPORTS:
        rule = BALANCE_RULES[name]
        laporan = F.when(rule.slice(), F.lit(name)).otherwise(laporan)
        realisasi = F.when(rule.slice(), net_towards(F.col("debet"), F.col("kredit"), rule.closing_side)).otherwise(realisasi)
    slices = reduce(or_, (BALANCE_RULES[name].slice() for name in BUDGET_REPORTS))
    rows = balance_base(ledger, include_budget=True).where(slices).select(
        laporan.alias("laporan"), *KEY, money("anggaran").alias("anggaran"), money(realisasi).alias("realisasi"))
    persen = F.when(F.col("anggaran") != 0,
                    F.lit(100.0) * F.col("realisasi").cast("double") / F.col("anggaran").cast("double"))
    return rows.withColumn("persen", persen)


def balance_sheet_equation_frame(ledger: Ledger) -> DataFrame:
    """Per entity: closing assets against closing liabilities plus equity.

    The three balance-sheet reports summed per entity from the shared
    aggregate; ``selisih`` is assets minus liabilities minus equity, which
    is 0 for a balanced ledger.
    """
    base = balance_base(ledger, include_budget=False)
    parts = {}
    for name in ["balance_assets", "balance_liabilities", "balance_equity"]:
        rule = BALANCE_RULES[name]
        opening = F.col("opening_d" if rule.opening_side == "D" else "opening_k")
        closing = opening + net_towards(F.col("debet"), F.col("kredit"), rule.closing_side)
        parts[name] = F.when(rule.slice(), closing)
    totals = base.groupBy("source_id").agg(
        total(parts["balance_assets"]).alias("aset"),
        total(parts["balance_liabilities"]).alias("kewajiban"),
        total(parts["balance_equity"]).alias("ekuitas"))
    return totals.withColumn("selisih", money(F.col("aset") - F.col("kewajiban") - F.col("ekuitas")))


# ---------------------------------------------------------------------------
# Queries over a folder of tables


def journal_movements(spark: SparkSession, path: str) -> DataFrame:
    """Debit and credit totals per unit and account of each current fiscal year."""
    return journal_movements_frame(Ledger.parquet(spark, path))


def opening_balances(spark: SparkSession, path: str) -> DataFrame:
    """Prior-year opening balances per unit and account, netted both ways."""
    return opening_balances_frame(Ledger.parquet(spark, path))


def budget_totals(spark: SparkSession, path: str) -> DataFrame:
    """Final-revision budget per unit and current account."""
    return budget_totals_frame(Ledger.parquet(spark, path))


def balance_sheet_equation(spark: SparkSession, path: str) -> DataFrame:
    """Assets against liabilities plus equity per entity for the current fiscal year."""
    return balance_sheet_equation_frame(Ledger.parquet(spark, path))


def trial_balance(spark: SparkSession, path: str) -> DataFrame:
    """Trial balance of every account per unit for the current fiscal year."""
    return trial_balance_frame(Ledger.parquet(spark, path))


def budget_realisation_rate(spark: SparkSession, path: str) -> DataFrame:
    """Budget, realisation and realisation percentage for the budget reports."""
    return budget_realisation_rate_frame(Ledger.parquet(spark, path))


def balance_assets_frame_for(ledger: Ledger) -> DataFrame:
    """The balance-sheet assets report over ``ledger``."""
    return balance_report_frame(ledger, BALANCE_RULES["balance_assets"])


def _report(name: str):
    def run(spark: SparkSession, path: str) -> DataFrame:
        return balance_report_frame(Ledger.parquet(spark, path), BALANCE_RULES[name])
    run.__name__ = name
    run.__doc__ = f"The {name.replace('_', ' ')} report of each entity's current fiscal year."
    return run


balance_assets = _report("balance_assets")
balance_liabilities = _report("balance_liabilities")
balance_equity = _report("balance_equity")
budget_revenue = _report("budget_revenue")
budget_expenditure = _report("budget_expenditure")
budget_financing_in = _report("budget_financing_in")
budget_financing_out = _report("budget_financing_out")
budget_financing_surplus = _report("budget_financing_surplus")
operating_revenue = _report("operating_revenue")
operating_surplus = _report("operating_surplus")
operating_expense = _report("operating_expense")
operating_deficit = _report("operating_deficit")


# ---------------------------------------------------------------------------
# The same results stated in SQL (DuckDB, tables registered as views under their names), used
# by the tests as an independent statement of each result. It is written in
# the full-join form: each input aggregated on its own, then aligned on the
# union of keys with NULL-safe equality.

_SQL_UNIT = "kd_urusan, kd_bidang, kd_unit"
_SQL_ACCT = "kd_rek90_1, kd_rek90_2, kd_rek90_3, kd_rek90_4, kd_rek90_5, kd_rek90_6"
_SQL_KEY = f"source_id, {_SQL_UNIT}, {_SQL_ACCT}"


def _same(cols: str, a: str, b: str) -> str:
    return " AND ".join(f"{a}.{c.strip()} IS NOT DISTINCT FROM {b}.{c.strip()}" for c in cols.split(","))


FISCAL_YEAR_SQL = """
SELECT source_id, max(tahun) AS ta FROM ta_pemda WHERE tahun IS NOT NULL GROUP BY source_id
"""

ACCOUNT_DIMENSION_SQL = """
SELECT l6.kd_rek90_1, l6.kd_rek90_2, l6.kd_rek90_3, l6.kd_rek90_4, l6.kd_rek90_5, l6.kd_rek90_6,
       l1.nm_rek90 AS nm_rek90_1, l2.nm_rek90 AS nm_rek90_2, l3.nm_rek90 AS nm_rek90_3,
       l4.nm_rek90 AS nm_rek90_4, l5.nm_rek90 AS nm_rek90_5, l6.nm_rek90 AS nm_rek90_6,
       l3.saldonorm
FROM (SELECT * FROM ref_rek90 WHERE tingkat = 6) l6
LEFT JOIN (SELECT * FROM ref_rek90 WHERE tingkat = 1) l1 ON l1.kd_rek90_1 = l6.kd_rek90_1
LEFT JOIN (SELECT * FROM ref_rek90 WHERE tingkat = 2) l2
  ON l2.kd_rek90_1 = l6.kd_rek90_1 AND l2.kd_rek90_2 = l6.kd_rek90_2
LEFT JOIN (SELECT * FROM ref_rek90 WHERE tingkat = 3) l3
  ON l3.kd_rek90_1 = l6.kd_rek90_1 AND l3.kd_rek90_2 = l6.kd_rek90_2 AND l3.kd_rek90_3 = l6.kd_rek90_3
LEFT JOIN (SELECT * FROM ref_rek90 WHERE tingkat = 4) l4
  ON l4.kd_rek90_1 = l6.kd_rek90_1 AND l4.kd_rek90_2 = l6.kd_rek90_2 AND l4.kd_rek90_3 = l6.kd_rek90_3
 AND l4.kd_rek90_4 = l6.kd_rek90_4
LEFT JOIN (SELECT * FROM ref_rek90 WHERE tingkat = 5) l5
  ON l5.kd_rek90_1 = l6.kd_rek90_1 AND l5.kd_rek90_2 = l6.kd_rek90_2 AND l5.kd_rek90_3 = l6.kd_rek90_3
 AND l5.kd_rek90_4 = l6.kd_rek90_4 AND l5.kd_rek90_5 = l6.kd_rek90_5
"""


def _movements_sql(where: str = "TRUE") -> str:
    return f"""
SELECT h.source_id, h.kd_urusan, h.kd_bidang, h.kd_unit,
       l.kd_rek90_1, l.kd_rek90_2, l.kd_rek90_3, l.kd_rek90_4, l.kd_rek90_5, l.kd_rek90_6,
       coalesce(sum(l.debet), 0)::DECIMAL(38,4) AS debet,
       coalesce(sum(l.kredit), 0)::DECIMAL(38,4) AS kredit
FROM ta_jurnalsemuaak h
JOIN ta_jurnalsemuaak_rinc l
  ON h.source_id = l.source_id AND h.tahun = l.tahun AND h.no_bukti = l.no_bukti
JOIN ({FISCAL_YEAR_SQL}) ctx ON ctx.source_id = h.source_id AND h.tahun = ctx.ta
WHERE h.kd_jurnal IS NOT NULL AND h.kd_jurnal <> 8 AND {where}
GROUP BY ALL
"""


def _opening_sql(where: str = "TRUE") -> str:
    return f"""
SELECT s.source_id, s.kd_urusan, s.kd_bidang, s.kd_unit,
       s.kd_rek90_1, s.kd_rek90_2, s.kd_rek90_3, s.kd_rek90_4, s.kd_rek90_5, s.kd_rek90_6,
       (coalesce(sum(CASE WHEN d_k = 'D' THEN saldo END), 0)
        - coalesce(sum(CASE WHEN d_k = 'K' THEN saldo END), 0)
        - coalesce(sum(CASE WHEN d_k NOT IN ('D', 'K') THEN saldo END), 0))::DECIMAL(38,4) AS opening_d,
       (coalesce(sum(CASE WHEN d_k = 'K' THEN saldo END), 0)
        - coalesce(sum(CASE WHEN d_k = 'D' THEN saldo END), 0)
        - coalesce(sum(CASE WHEN d_k NOT IN ('D', 'K') THEN saldo END), 0))::DECIMAL(38,4) AS opening_k
FROM ta_saldo_awalak s
JOIN ({FISCAL_YEAR_SQL}) ctx ON ctx.source_id = s.source_id AND s.tahun = ctx.ta - 1
WHERE {where}
GROUP BY ALL
"""


def _budget_sql(where: str = "TRUE") -> str:
    return f"""
SELECT r.source_id, r.kd_urusan, r.kd_bidang, r.kd_unit,
       m.kd_rek90_1, m.kd_rek90_2, m.kd_rek90_3, m.kd_rek90_4, m.kd_rek90_5, m.kd_rek90_6,
       coalesce(sum(r.total), 0)::DECIMAL(38,4) AS anggaran
FROM ta_rask_arsip r
JOIN ({FISCAL_YEAR_SQL}) ctx ON ctx.source_id = r.source_id AND r.tahun = ctx.ta
JOIN ref_rek_mapping m
  ON m.kd_rek_1 = r.kd_rek_1 AND m.kd_rek_2 = r.kd_rek_2 AND m.kd_rek_3 = r.kd_rek_3
 AND m.kd_rek_4 = r.kd_rek_4 AND m.kd_rek_5 = r.kd_rek_5
WHERE r.kd_perubahan = 6 AND {where}
GROUP BY ALL
"""


JOURNAL_MOVEMENTS_SQL = _movements_sql()
OPENING_BALANCES_SQL = _opening_sql()
BUDGET_TOTALS_SQL = _budget_sql()


def _aligned_sql(parts: dict[str, str]) -> str:
    """Union of the keys of ``parts`` with each part's measures joined NULL-safely."""
    keys = " UNION ".join(f"SELECT {_SQL_KEY} FROM ({sql})" for sql in parts.values())
    joins = "\n".join(f"LEFT JOIN ({sql}) {alias} ON {_same(_SQL_KEY, 'k', alias)}"
                      for alias, sql in parts.items())
    return f"FROM ({keys}) k\n{joins}"


def _balance_sql(rule: BalanceRule) -> str:
    parts = {"mv": _movements_sql(rule.slice_sql("l")), "op": _opening_sql(rule.slice_sql("s"))}
    if rule.budget:
        parts["bu"] = _budget_sql(rule.slice_sql("m"))
    opening = f"coalesce(op.opening_{rule.opening_side.lower()}, 0)"
    d, k = "coalesce(mv.debet, 0)", "coalesce(mv.kredit, 0)"
    net = f"({d} - {k})" if rule.closing_side == "D" else f"({k} - {d})"
    closing = f"{opening} + {net}" if rule.carry_opening else net
    budget = "coalesce(bu.anggaran, 0)::DECIMAL(38,4) AS anggaran," if rule.budget else ""
    return f"""
SELECT k.source_id, k.kd_urusan, k.kd_bidang, k.kd_unit, u.kd_unit90, u.nm_unit,
       k.kd_rek90_1, k.kd_rek90_2, k.kd_rek90_3, k.kd_rek90_4, k.kd_rek90_5, k.kd_rek90_6,
       a.nm_rek90_1, a.nm_rek90_2, a.nm_rek90_3, a.nm_rek90_4, a.nm_rek90_5, a.nm_rek90_6,
       a.saldonorm, {budget}
       {opening}::DECIMAL(38,4) AS saldo_thn_lalu,
       {d}::DECIMAL(38,4) AS debet, {k}::DECIMAL(38,4) AS kredit,
       ({closing})::DECIMAL(38,4) AS saldo_akhir
{_aligned_sql(parts)}
LEFT JOIN ref_unit u ON {_same('source_id, ' + _SQL_UNIT, 'k', 'u')}
LEFT JOIN ({ACCOUNT_DIMENSION_SQL}) a ON {_same(_SQL_ACCT, 'k', 'a')}
"""


BALANCE_ASSETS_SQL = _balance_sql(BALANCE_RULES["balance_assets"])
BALANCE_LIABILITIES_SQL = _balance_sql(BALANCE_RULES["balance_liabilities"])
BALANCE_EQUITY_SQL = _balance_sql(BALANCE_RULES["balance_equity"])
BUDGET_REVENUE_SQL = _balance_sql(BALANCE_RULES["budget_revenue"])
BUDGET_EXPENDITURE_SQL = _balance_sql(BALANCE_RULES["budget_expenditure"])
BUDGET_FINANCING_IN_SQL = _balance_sql(BALANCE_RULES["budget_financing_in"])
BUDGET_FINANCING_OUT_SQL = _balance_sql(BALANCE_RULES["budget_financing_out"])
BUDGET_FINANCING_SURPLUS_SQL = _balance_sql(BALANCE_RULES["budget_financing_surplus"])
OPERATING_REVENUE_SQL = _balance_sql(BALANCE_RULES["operating_revenue"])
OPERATING_SURPLUS_SQL = _balance_sql(BALANCE_RULES["operating_surplus"])
OPERATING_EXPENSE_SQL = _balance_sql(BALANCE_RULES["operating_expense"])
OPERATING_DEFICIT_SQL = _balance_sql(BALANCE_RULES["operating_deficit"])

TRIAL_BALANCE_SQL = f"""
SELECT k.source_id, k.kd_urusan, k.kd_bidang, k.kd_unit,
       k.kd_rek90_1, k.kd_rek90_2, k.kd_rek90_3, k.kd_rek90_4, k.kd_rek90_5, k.kd_rek90_6,
       coalesce(op.opening_d, 0)::DECIMAL(38,4) AS opening,
       coalesce(mv.debet, 0)::DECIMAL(38,4) AS debet,
       coalesce(mv.kredit, 0)::DECIMAL(38,4) AS kredit,
       (coalesce(op.opening_d, 0) + coalesce(mv.debet, 0) - coalesce(mv.kredit, 0))::DECIMAL(38,4) AS closing
{_aligned_sql({"mv": JOURNAL_MOVEMENTS_SQL, "op": OPENING_BALANCES_SQL})}
"""


def _realisation_sql() -> str:
    parts = []
    for name in BUDGET_REPORTS:
        parts.append(f"""
SELECT '{name}' AS laporan, source_id, kd_urusan, kd_bidang, kd_unit,
       kd_rek90_1, kd_rek90_2, kd_rek90_3, kd_rek90_4, kd_rek90_5, kd_rek90_6,
       anggaran, saldo_akhir AS realisasi,
       CASE WHEN anggaran <> 0 THEN 100.0 * saldo_akhir::DOUBLE / anggaran::DOUBLE END AS persen
FROM ({_balance_sql(BALANCE_RULES[name])})""")
    return " UNION ALL ".join(parts)


BUDGET_REALISATION_RATE_SQL = _realisation_sql()

BALANCE_SHEET_EQUATION_SQL = f"""
WITH a AS (SELECT source_id, sum(saldo_akhir) AS s FROM ({BALANCE_ASSETS_SQL}) GROUP BY ALL),
l AS (SELECT source_id, sum(saldo_akhir) AS s FROM ({BALANCE_LIABILITIES_SQL}) GROUP BY ALL),
e AS (SELECT source_id, sum(saldo_akhir) AS s FROM ({BALANCE_EQUITY_SQL}) GROUP BY ALL),
k AS (SELECT source_id FROM ({_movements_sql()}) UNION SELECT source_id FROM ({_opening_sql()}))
SELECT k.source_id, coalesce(a.s, 0)::DECIMAL(38,4) AS aset, coalesce(l.s, 0)::DECIMAL(38,4) AS kewajiban,
       coalesce(e.s, 0)::DECIMAL(38,4) AS ekuitas,
       (coalesce(a.s, 0) - coalesce(l.s, 0) - coalesce(e.s, 0))::DECIMAL(38,4) AS selisih
FROM k LEFT JOIN a ON a.source_id = k.source_id LEFT JOIN l ON l.source_id = k.source_id
LEFT JOIN e ON e.source_id = k.source_id
"""
