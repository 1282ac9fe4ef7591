"""pundi: regional-government accounting reports on Apache Spark.

Journals, opening balances, budgets, payment documents, deposit slips and
contracts of many government entities are read as DataFrames (Parquet or
JDBC), and balance-sheet, budget-realisation and operating-statement
balances, transaction registers, posted-journal summaries and data-quality
checks are computed as distributed DataFrame plans with exact decimals.

Every per-entity table carries ``source_id``, the database a row came from,
so one job covers all entities at once.
"""

from pundi.sources.ledger import Ledger

__all__ = ["Ledger"]
