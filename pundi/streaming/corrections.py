"""Journal totals kept current while documents are sent, corrected and withdrawn.

Entities send each document with a version number, and only the greatest
counts, however late or often it arrives. What a replaced version had added
is taken back by :mod:`pundi.streaming.replacing`, so a repeated batch gives
the same result and a restart counts nothing twice. Deliveries come as a
stream or in numbered waves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pundi.functions import money, total
from pundi.operators import without_closing_journals
from pundi.operators.documents import JOURNAL_KEY
from pundi.session import new_shared_folder
from pundi.sources.schemas import ACCT, UNIT
from pundi.streaming import store
from pundi.streaming.replacing import SNAPSHOT_EVERY, replace_documents, stored_totals

KEY = ["source_id", "tahun", *UNIT, *ACCT]
MEASURES = ["debet", "kredit", "n_documents"]
WITHDRAWN = "hapus"


def latest_versions(deliveries: DataFrame) -> DataFrame:
    """Content of each document's greatest version (a streaming aggregate when streamed)."""
    content = F.struct("versi", "aksi", "kd_jurnal", *UNIT, "rincian")
    return deliveries.groupBy(*JOURNAL_KEY).agg(F.max(content).alias("content"))


def document_effects(documents: DataFrame, sign: int) -> DataFrame:
    """What documents add to the totals (``sign`` 1) or took part in before (-1)."""
    valid = without_closing_journals(documents.select(*JOURNAL_KEY, "content.*")).where(
        ~F.col("aksi").eqNullSafe(WITHDRAWN))
    lines = valid.select(*JOURNAL_KEY, *UNIT, F.explode("rincian").alias("x")).select(
        *JOURNAL_KEY, *UNIT, *[F.col("x")[c].alias(c) for c in (*ACCT, "debet", "kredit")])
    per_document = lines.groupBy(*KEY, "no_bukti").agg(total("debet").alias("debet"), total("kredit").alias("kredit"))
    return per_document.select(*KEY, *[(F.col(c) * sign).cast("decimal(38,4)").alias(c) for c in ("debet", "kredit")],
                               F.lit(sign).cast("long").alias("n_documents"))


def journal_totals(effects: DataFrame) -> DataFrame:
    """Effects summed per year, unit and account; keys whose documents all left stay with 0 documents."""
    return effects.groupBy(*KEY).agg(total("debet").alias("debet"), total("kredit").alias("kredit"),
                                     F.sum("n_documents").alias("n_documents"))


def start_corrections(deliveries: DataFrame, output: str, checkpoint: str, available_now: bool = False,
                      processing_time: str | None = None, snapshot_every: int = SNAPSHOT_EVERY) -> StreamingQuery:
    """Start the query over the streaming DataFrame ``deliveries``; results go below ``output``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        replace_documents(batch, batch_id, output, document_effects, journal_totals, snapshot_every)

    writer = (latest_versions(deliveries).writeStream
              .foreachBatch(write)
              .option("checkpointLocation", checkpoint)
              .outputMode("update"))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def current_totals(spark: SparkSession, output: str) -> DataFrame:
    """The totals so far, without keys that no document backs any more."""
    return stored_totals(spark, output).where(F.col("n_documents") > 0).select(*KEY, *MEASURES)


# ---------------------------------------------------------------------------
# Deliveries in numbered waves


def add_wave(deliveries: DataFrame, wave: int, output: str) -> DataFrame:
    """Add one wave of deliveries to the totals below ``output``; return what it changed, key by key.

    Waves are numbered from 0. A wave delivered again changes nothing.
    ``closing`` is the balance of a changed key after the wave.
    """
    replace_documents(latest_versions(deliveries), wave, output, document_effects, journal_totals)
    spark, totals = deliveries.sparkSession, f"{output.rstrip('/')}/totals"
    now = F.col(store.BATCH) == wave
    states = spark.read.parquet(totals).where(F.col(store.BATCH).isin(wave, wave - 1))
    changes = states.groupBy(*KEY).agg(
        *[F.sum(F.when(now, F.col(c)).otherwise(-F.col(c))).alias(c) for c in MEASURES],
        total(F.when(now, F.col("debet") - F.col("kredit"))).alias("closing"))
    changed = (F.col("debet") != 0) | (F.col("kredit") != 0) | (F.col("n_documents") != 0)
    return changes.where(changed).select(*KEY, money("debet").alias("debet"), money("kredit").alias("kredit"), "n_documents", "closing")


def trial_balance_changes(spark: SparkSession, path: str) -> DataFrame:
    """What each arrival wave changed in the stored trial balance."""
    deliveries = spark.read.parquet(f"{path.rstrip('/')}/ta_jurnal_kiriman.parquet")
    root = new_shared_folder(spark, "waves")
    waves = sorted(row["gelombang"] for row in deliveries.select("gelombang").distinct().collect())
    for number, wave in enumerate(waves):
        changes = add_wave(deliveries.where(F.col("gelombang") == wave), number, f"{root}/balance")
        changes.select(F.lit(wave).alias("gelombang"), "*").write.mode("overwrite").parquet(f"{root}/changes/wave={number}")
    return spark.read.parquet(f"{root}/changes").drop("wave")


TRIAL_BALANCE_CHANGES_SQL = f"""
WITH waves AS (SELECT DISTINCT gelombang FROM ta_jurnal_kiriman),
newest AS (
  SELECT * FROM (SELECT w.gelombang AS wave, d.*, row_number() OVER (PARTITION BY w.gelombang, source_id, tahun, no_bukti ORDER BY versi DESC) AS n
                 FROM waves w JOIN ta_jurnal_kiriman d ON d.gelombang <= w.gelombang)
  WHERE n = 1 AND aksi IS DISTINCT FROM 'hapus' AND kd_jurnal <> 8),
balance AS (
  SELECT wave, source_id, tahun, {", ".join(UNIT)}, {", ".join(f"x.{c}" for c in ACCT)}, coalesce(sum(x.debet), 0) AS debet,
         coalesce(sum(x.kredit), 0) AS kredit, count(DISTINCT no_bukti) AS n_documents
  FROM (SELECT *, unnest(rincian) AS x FROM newest) GROUP BY ALL),
steps AS (
  SELECT wave, {", ".join(KEY)}, debet, kredit, n_documents, debet - kredit AS closing FROM balance
  UNION ALL
  SELECT (SELECT min(gelombang) FROM waves WHERE gelombang > wave), {", ".join(KEY)}, -debet, -kredit, -n_documents, 0 FROM balance)
SELECT wave AS gelombang, {", ".join(KEY)}, sum(debet)::DECIMAL(38,4) AS debet, sum(kredit)::DECIMAL(38,4) AS kredit,
       sum(n_documents)::BIGINT AS n_documents, sum(closing)::DECIMAL(38,4) AS closing
FROM steps WHERE wave IS NOT NULL GROUP BY ALL HAVING sum(debet) <> 0 OR sum(kredit) <> 0 OR sum(n_documents) <> 0
"""
