"""Keeping a stored trial balance current as journal documents and opening balances change.

Each journal document and each opening balance is stored with what it adds to
the balance and with a fingerprint of the rows behind it. A refresh compares
fingerprints, which takes one pass over the tables without a join, and works
out only the documents that are new, changed or gone. Their effect is merged
by :mod:`pundi.streaming.replacing`: keys that they don't touch keep their
figures, and a repeated refresh finds nothing to do.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pundi.functions import money, signed_towards, total
from pundi.operators import current_years, in_years, journal_line_pairs, without_closing_journals
from pundi.operators.documents import JOURNAL_KEY
from pundi.sources import Ledger
from pundi.sources.schemas import ACCT, UNIT
from pundi.streaming import store
from pundi.streaming.replacing import newest_documents, replace_documents, stored_totals

KEY = ["source_id", "tahun", *UNIT, *ACCT]
MEASURES = ["opening", "debet", "kredit"]
AMOUNT = "decimal(38,4)"


def _journal(number: str = "no_bukti") -> Column:
    return F.concat(F.lit("journal "), F.col(number)).alias("no_bukti")


def _opening() -> Column:
    """Opening balances count as documents of their own, one per unit and account."""
    return F.concat(F.lit("opening "), F.concat_ws(".", *[F.coalesce(F.col(c).cast("string"), F.lit("-")) for c in [*UNIT, *ACCT]])).alias("no_bukti")


def fingerprints(ledger: Ledger) -> DataFrame:
    """A fingerprint of the rows behind every document; copies of a row change it too."""
    headers, lines, opening = ledger.ta_jurnalsemuaak, ledger.ta_jurnalsemuaak_rinc, ledger.ta_saldo_awalak
    parts = [headers.select("source_id", "tahun", _journal(), F.xxhash64(F.lit("header"), *UNIT, "kd_jurnal").alias("hash")),
             lines.select("source_id", "tahun", _journal(), F.xxhash64(F.lit("line"), *ACCT, "debet", "kredit").alias("hash")),
             opening.select("source_id", (F.col("tahun") + 1).alias("tahun"), _opening(), F.xxhash64("d_k", "saldo").alias("hash"))]
    rows = reduce(DataFrame.unionByName, parts).dropna(subset=JOURNAL_KEY)
    return rows.groupBy(*JOURNAL_KEY).agg(F.concat_ws(":", F.count(F.lit(1)), F.sum(F.col("hash").cast("decimal(38,0)"))).alias("fingerprint"))


def document_entries(ledger: Ledger, wanted: DataFrame) -> DataFrame:
    """What the documents ``wanted`` add to the trial balance, as a list of ``entries`` each."""
    of_journals = wanted.where(F.col("no_bukti").startswith("journal ")).select(
        "source_id", "tahun", F.expr("substring(no_bukti, 9)").alias("no_bukti"))
    headers, lines = (df.join(of_journals, JOURNAL_KEY, "left_semi") for df in (ledger.ta_jurnalsemuaak, ledger.ta_jurnalsemuaak_rinc))
    none = F.lit(None).cast("decimal(19,4)")
    moved = journal_line_pairs(without_closing_journals(headers).select(*JOURNAL_KEY, *UNIT), lines).select(
        "source_id", "tahun", _journal(), *UNIT, *ACCT, none.alias("opening"), "debet", "kredit")
    opened = ledger.ta_saldo_awalak.select(
        "source_id", (F.col("tahun") + 1).alias("tahun"), _opening(), *UNIT, *ACCT,
        signed_towards(F.col("d_k"), F.col("saldo"), "D").alias("opening"), none.alias("debet"), none.alias("kredit")
    ).join(wanted, JOURNAL_KEY, "left_semi")
    per_key = moved.unionByName(opened).groupBy(*JOURNAL_KEY, *UNIT, *ACCT).agg(
        *[total(c).alias(c) for c in MEASURES], F.count(F.lit(1)).alias("n_rows"))
    return per_key.groupBy(*JOURNAL_KEY).agg(F.collect_list(F.struct(*UNIT, *ACCT, *MEASURES, "n_rows")).alias("entries"))


def entry_effects(documents: DataFrame, sign: int) -> DataFrame:
    """What documents add to the balance (``sign`` 1) or had added before (-1)."""
    entries = documents.select("source_id", "tahun", F.explode("content.entries").alias("x"))
    return entries.select("source_id", "tahun", *[F.col(f"x.{c}") for c in [*UNIT, *ACCT]],
                          *[(F.col(f"x.{c}") * sign).cast(AMOUNT).alias(c) for c in MEASURES], (F.col("x.n_rows") * sign).alias("n_rows"))


def balance_totals(effects: DataFrame) -> DataFrame:
    """Effects summed per year, unit and account; keys without rows behind them stay with 0 rows."""
    return effects.groupBy(*KEY).agg(*[total(c).alias(c) for c in MEASURES], F.sum("n_rows").alias("n_rows"))


def changed_documents(ledger: Ledger, output: str, run: int) -> DataFrame:
    """Documents that are new, changed or gone since the runs before ``run``, with their ``fingerprint`` now."""
    now = fingerprints(ledger)
    if run == 0:
        return now
    kept = store.read_rows(ledger.spark, f"{output.rstrip('/')}/documents", run)
    # Only the fingerprints are read, not the entries.
    before = newest_documents(kept.withColumn("content", F.col("content.fingerprint"))).select(*JOURNAL_KEY, F.col("content").alias("stored"))
    return now.join(before, JOURNAL_KEY, "full").where(~F.col("fingerprint").eqNullSafe(F.col("stored"))).drop("stored")


def refresh_trial_balance(ledger: Ledger, output: str, run: int) -> None:
    """Merge what changed in ``ledger`` into the balance stored below ``output``; runs are numbered from 0.

    A run may be repeated after a failure. All fiscal years are kept.
    """
    changed = changed_documents(ledger, output, run)
    changed.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(f"{output.rstrip('/')}/differing")
    changed = ledger.spark.read.schema(changed.schema).parquet(f"{output.rstrip('/')}/differing")
    # The run comes first, so that the newer content is the greater one.
    content = F.struct(F.lit(run).alias("run"), "fingerprint", "entries")
    documents = changed.join(document_entries(ledger, changed), JOURNAL_KEY, "left").select(*JOURNAL_KEY, content.alias("content"))
    replace_documents(documents, run, output, entry_effects, balance_totals)


def read_balance(spark: SparkSession, output: str, ta_pemda: DataFrame) -> DataFrame:
    """The stored trial balance of each entity's current fiscal year."""
    rows = in_years(stored_totals(spark, output).where(F.col("n_rows") > 0), current_years(ta_pemda))
    return rows.select("source_id", *UNIT, *ACCT, *MEASURES, money(F.col("opening") + F.col("debet") - F.col("kredit")).alias("closing"))
