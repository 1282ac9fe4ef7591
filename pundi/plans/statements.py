"""Statements built on the trial balance: subtotals at every account level, and changes in equity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pundi.functions import money, net_towards, total
from pundi.operators import broadcastable, lookup, owner
from pundi.plans.balances import BALANCE_RULES, TRIAL_BALANCE_SQL, balance_base, trial_balance_frame
from pundi.sources import Ledger
from pundi.sources.schemas import ACCT, UNIT

MEASURES = ["opening", "debet", "kredit", "closing"]
#: Scopes of a statement and the columns that tell their rows apart.
SCOPES = {"unit": ["source_id", *UNIT], "entitas": ["source_id"], "gabungan": []}


def statement_rollup_frame(ledger: Ledger) -> DataFrame:
    """The trial balance added up per unit, per entity and over all, at account levels 1 to 6.

    One aggregate with a grouping set for each scope and level. Which columns
    a row was grouped by is read from its grouping id, so a NULL unit is not
    taken for a subtotal.
    """
    columns = ["source_id", *UNIT, *ACCT]
    sets = {(scope, level): [*keys, *ACCT[:level]] for scope, keys in SCOPES.items() for level in range(1, 7)}
    ids = {key: sum(1 << len(columns) - 1 - k for k, c in enumerate(columns) if c not in wanted) for key, wanted in sets.items()}
    grouped = (trial_balance_frame(ledger).groupingSets([[F.col(c) for c in wanted] for wanted in sets.values()], *columns)
               .agg(F.grouping_id().alias("grouped_by"), *[total(c).alias(c) for c in MEASURES]))
    names = F.create_map(*[F.lit(x) for (scope, level), k in ids.items() for x in (k, f"{scope}:{level}")])
    kind = F.split(names[F.col("grouped_by")], ":")
    rows = grouped.select(kind[0].alias("lingkup"), "source_id", *UNIT, kind[1].cast("int").alias("tingkat"), *ACCT, *MEASURES)
    own = owner(ledger.ref_rek90)
    nodes = ledger.ref_rek90.groupBy(*own, "tingkat", *ACCT).agg(F.min("nm_rek90").alias("nm_rek90"))
    named = lookup(rows, nodes, [*own, "tingkat", *ACCT], broadcast=broadcastable(ledger, "ref_rek90"))
    return named.select("lingkup", "source_id", *UNIT, "tingkat", *ACCT, "nm_rek90", *MEASURES)


def equity_changes_frame(ledger: Ledger) -> DataFrame:
    """Opening equity, the year's result, direct corrections and closing equity per unit."""
    def closing(name: str):
        rule = BALANCE_RULES[name]
        return F.when(rule.slice(), net_towards(F.col("debet"), F.col("kredit"), rule.closing_side))

    equity = BALANCE_RULES["balance_equity"].slice()
    income, costs = (F.coalesce(*map(closing, names)) for names in (
        ("operating_revenue", "operating_surplus"), ("operating_expense", "operating_deficit")))
    rows = balance_base(ledger, include_budget=False).select(
        "source_id", *UNIT, F.when(equity, F.col("opening_k")).alias("ekuitas_awal"), income.alias("pendapatan"),
        costs.alias("beban"), closing("balance_equity").alias("koreksi"), equity.alias("is_equity"))
    units = (rows.where(F.col("is_equity") | F.col("pendapatan").isNotNull() | F.col("beban").isNotNull())
             .groupBy("source_id", *UNIT).agg(*[total(c).alias(c) for c in ("ekuitas_awal", "pendapatan", "beban", "koreksi")]))
    result = F.col("pendapatan") - F.col("beban")
    return units.select("source_id", *UNIT, "ekuitas_awal", "pendapatan", "beban", money(result).alias("hasil"), "koreksi",
                        money(F.col("ekuitas_awal") + result + F.col("koreksi")).alias("ekuitas_akhir"))


def statement_rollup(spark: SparkSession, path: str) -> DataFrame:
    """Financial statement with subtotals at all six account levels."""
    return statement_rollup_frame(Ledger.parquet(spark, path))


def equity_changes_statement(spark: SparkSession, path: str) -> DataFrame:
    """Statement of changes in equity per unit."""
    return equity_changes_frame(Ledger.parquet(spark, path))


def _level_sql(scope: str, level: int) -> str:
    keys = SCOPES[scope]
    shown = [c if c in keys else f"NULL AS {c}" for c in ["source_id", *UNIT]]
    codes = [c if k < level else f"NULL AS {c}" for k, c in enumerate(ACCT)]
    return (f"SELECT '{scope}' AS lingkup, {', '.join(shown)}, {level} AS tingkat, {', '.join(codes)}, "
            + ", ".join(f"sum({c})::DECIMAL(38,4) AS {c}" for c in MEASURES)
            + f" FROM balance GROUP BY {', '.join([*keys, *ACCT[:level]])}")


STATEMENT_ROLLUP_SQL = f"""
WITH balance AS ({TRIAL_BALANCE_SQL}),
levels AS ({" UNION ALL ".join(_level_sql(scope, level) for scope in SCOPES for level in range(1, 7))}),
nodes AS (SELECT DISTINCT tingkat, {", ".join(ACCT)}, nm_rek90 FROM ref_rek90)
SELECT l.lingkup, l.source_id, {", ".join("l." + c for c in UNIT)}, l.tingkat, {", ".join("l." + c for c in ACCT)}, n.nm_rek90,
       {", ".join("l." + c for c in MEASURES)}
FROM levels l LEFT JOIN nodes n ON n.tingkat = l.tingkat
 AND {" AND ".join(f"n.{c} IS NOT DISTINCT FROM l.{c}" for c in ACCT)}
"""


def _equity_sql() -> str:
    from pundi.plans import balances

    parts = {"balance_equity": "saldo_thn_lalu, kredit - debet, 0, 0", "operating_revenue": "0, 0, saldo_akhir, 0",
             "operating_surplus": "0, 0, saldo_akhir, 0", "operating_expense": "0, 0, 0, saldo_akhir",
             "operating_deficit": "0, 0, 0, saldo_akhir"}
    rows = " UNION ALL ".join(f"SELECT source_id, {', '.join(UNIT)}, {values} FROM ({getattr(balances, name.upper() + '_SQL')})"
                              for name, values in parts.items())
    return f"""
WITH rows(source_id, {", ".join(UNIT)}, awal, koreksi, pendapatan, beban) AS ({rows})
SELECT source_id, {", ".join(UNIT)}, sum(awal)::DECIMAL(38,4) AS ekuitas_awal, sum(pendapatan)::DECIMAL(38,4) AS pendapatan,
       sum(beban)::DECIMAL(38,4) AS beban, (sum(pendapatan) - sum(beban))::DECIMAL(38,4) AS hasil,
       sum(koreksi)::DECIMAL(38,4) AS koreksi,
       (sum(awal) + sum(pendapatan) - sum(beban) + sum(koreksi))::DECIMAL(38,4) AS ekuitas_akhir
FROM rows GROUP BY source_id, {", ".join(UNIT)}
"""


EQUITY_CHANGES_SQL = _equity_sql()
