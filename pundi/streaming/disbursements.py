"""Daily disbursed totals kept current while payment documents arrive as a stream.

A streaming aggregate keeps, per entity, day, year and document number, the
running number of stored rows and their amount. In update mode each
micro-batch receives only the documents it changed, with their new running
values, and adds them to a log that is folded into a snapshot every
``SNAPSHOT_EVERY`` batches. The daily totals take each document's latest
values and sum them per day, so a document counts once however many copies
arrive, while every copy's amount counts.

No watermark is set, so late documents for earlier days still count; the
state holds one small row per document and day. The checkpoint holds offsets
and state, so a restart counts no row twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pundi.functions import lines_total, money, total
from pundi.streaming import store

DOCUMENT = ["source_id", "tanggal", "tahun", "no_spm"]
SNAPSHOT_EVERY = 50


def disbursed_documents(payments: DataFrame) -> DataFrame:
    """Disbursed rows with their day and the amount of their lines."""
    disbursed = payments.where(F.col("no_sp2d").isNotNull() & F.col("tgl_sp2d").isNotNull())
    return disbursed.select("source_id", F.to_date("tgl_sp2d").alias("tanggal"), "tahun", "no_spm",
                            lines_total(F.col("rincian")).alias("nilai"))


def document_totals(payments: DataFrame) -> DataFrame:
    """Running amount per document and day (a streaming aggregate when streamed)."""
    return disbursed_documents(payments).groupBy(*DOCUMENT).agg(total("nilai").alias("nilai"))


def latest_totals(rows: DataFrame) -> DataFrame:
    """Each document's values of the last batch that changed it."""
    return rows.groupBy(*DOCUMENT).agg(F.max_by("nilai", store.BATCH).alias("nilai"))


def start_disbursements(payments: DataFrame, output: str, checkpoint: str,
                        available_now: bool = False, processing_time: str | None = None,
                        snapshot_every: int = SNAPSHOT_EVERY) -> StreamingQuery:
    """Start the query over the streaming DataFrame ``payments``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        store.add_batch(batch, batch_id, output, latest_totals, snapshot_every)

    writer = (document_totals(payments).writeStream
              .foreachBatch(write)
              .option("checkpointLocation", checkpoint)
              .outputMode("update"))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def daily_totals(documents: DataFrame) -> DataFrame:
    """Per entity and day: distinct documents and the amount of every row."""
    return documents.groupBy("source_id", "tanggal").agg(
        F.count(F.lit(1)).alias("n_documents"), money(total("nilai")).alias("nilai"))


def current_daily_totals(spark: SparkSession, output: str) -> DataFrame:
    """The daily totals so far, from each document's latest values."""
    return daily_totals(latest_totals(store.read_rows(spark, output)))
