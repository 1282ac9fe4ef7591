"""The journal stored in buckets, so that headers meet their lines without a shuffle.

Headers and lines are written as tables bucketed and sorted by their common
key. Every later join on that key reads matching buckets side by side; only
what is grouped by other columns still moves.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from pundi.operators.documents import JOURNAL_KEY
from pundi.plans.balances import journal_movements_frame
from pundi.session import new_shared_folder
from pundi.sources.ledger import Ledger

JOURNAL_TABLES = ("ta_jurnalsemuaak", "ta_jurnalsemuaak_rinc")


def store_journal(ledger: Ledger, root: str, prefix: str, buckets: int = 200) -> dict[str, str]:
    """Write headers and lines below ``root``; return the catalog names ``<prefix>_<table>``.

    ``buckets`` should give files of some hundred megabytes. Rows without a
    document number belong to no document and would share one bucket, so the
    stored tables leave them out.
    """
    names = {}
    for table in JOURNAL_TABLES:
        names[table] = f"{prefix}_{table}"
        (ledger.table(table).dropna(subset=JOURNAL_KEY).repartition(buckets, *JOURNAL_KEY)
         .write.bucketBy(buckets, *JOURNAL_KEY).sortBy(*JOURNAL_KEY)
         .option("path", f"{root.rstrip('/')}/{table}").saveAsTable(names[table]))
    return names


def bucketed_ledger(ledger: Ledger, names: dict[str, str]) -> Ledger:
    """``ledger`` with its journal read from the bucketed tables ``names``."""
    for table, name in names.items():
        ledger = ledger.with_table(table, ledger.spark.table(name))
    return ledger


def bucketed_journal_movements(spark: SparkSession, path: str) -> DataFrame:
    """Store the journal in buckets and total the current year's movements from there."""
    ledger = Ledger.parquet(spark, path)
    names = store_journal(ledger, new_shared_folder(spark, "journal"), f"journal_{uuid.uuid4().hex}",
                          int(spark.conf.get("spark.sql.shuffle.partitions")))
    return journal_movements_frame(bucketed_ledger(ledger, names))
