"""Journal movements kept current while headers and lines arrive as streams.

Both streams are read by one query. Everything that arrived is stored in
Parquet, in buckets of the document key. Each micro-batch joins its own
headers and lines with each other and with the stored ones of its buckets, so
every header-line pair is counted once, in the micro-batch in which its later
half arrives. The new pairs are added to the table of totals per year, unit
and account, which is written anew.

Nothing is kept in a state store, so a long journal takes disk space and no
memory. All fiscal years are kept and the current one is chosen on reading, so
an entity that moves on to a new year needs no new stream. Batches read what
earlier ones stored and replace only their own part, so a restart counts no
line twice. Nothing expires: journals are corrected long after their date, and
any line still has to meet its header.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pundi.functions import total
from pundi.operators import current_years, in_years, without_closing_journals
from pundi.operators.documents import JOURNAL_KEY
from pundi.sources.schemas import ACCT, UNIT
from pundi.streaming import store
from pundi.streaming.replacing import BUCKET, BUCKETS, SNAPSHOT_EVERY

KEY = ["source_id", *UNIT, *ACCT]
AMOUNTS = ["debet", "kredit"]
COPIES = "n_headers"


def journal_parts(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Headers and lines of every year as rows of one table, closing journals excluded.

    Lines have no ``n_headers``; rows without a whole document key match nothing and are left out.
    """
    h = without_closing_journals(headers).select(*JOURNAL_KEY, *UNIT, F.lit(1).cast("long").alias(COPIES))
    ln = lines.select(*JOURNAL_KEY, *ACCT, *[F.col(c).cast("decimal(38,4)").alias(c) for c in AMOUNTS])
    parts = h.unionByName(ln, allowMissingColumns=True).dropna(subset=JOURNAL_KEY)
    return parts.withColumn(BUCKET, F.pmod(F.xxhash64(*JOURNAL_KEY), F.lit(BUCKETS)).cast("int"))


def summed_parts(rows: DataFrame) -> DataFrame:
    """Copies of a header counted, and lines summed per account, for each document."""
    is_header = F.col(COPIES).isNotNull().alias("is_header")
    return rows.groupBy(*JOURNAL_KEY, BUCKET, *UNIT, *ACCT, is_header).agg(
        F.sum(COPIES).alias(COPIES), *[total(c).alias(c) for c in AMOUNTS]).drop("is_header")


def new_pairs(arrived: DataFrame, earlier: DataFrame | None) -> DataFrame:
    """Header-line pairs of which at least one half is among ``arrived``."""
    rows = arrived.withColumn("is_new", F.lit(True))
    if earlier is not None:
        rows = rows.unionByName(earlier.select(*arrived.columns, F.lit(False).alias("is_new")))
    h = rows.where(F.col(COPIES).isNotNull()).select(*JOURNAL_KEY, *UNIT, COPIES, F.col("is_new").alias("new_header"))
    ln = rows.where(F.col(COPIES).isNull()).select(*JOURNAL_KEY, *ACCT, *AMOUNTS, "is_new")
    return h.join(ln, JOURNAL_KEY).where(F.col("new_header") | F.col("is_new")).select(
        "tahun", *KEY, *[(F.col(c) * F.col(COPIES)).cast("decimal(38,4)").alias(c) for c in AMOUNTS])


def movement_totals(rows: DataFrame) -> DataFrame:
    """Debit and credit totals per year, unit and account."""
    return rows.groupBy("tahun", *KEY).agg(*[total(c).alias(c) for c in AMOUNTS])


def add_parts(batch: DataFrame, batch_id: int, output: str) -> None:
    """Add the headers and lines of one micro-batch to what is stored below ``output``."""
    documents, earlier = f"{output.rstrip('/')}/documents", None
    if batch_id > 0:
        touched = [row[BUCKET] for row in batch.select(BUCKET).distinct().collect()]
        earlier = store.read_rows(batch.sparkSession, documents, batch_id, F.col(BUCKET).isin(touched), batch.schema)
    store.add_batch(new_pairs(batch, earlier), batch_id, f"{output.rstrip('/')}/totals", movement_totals, every=1)
    store.add_batch(batch, batch_id, documents, summed_parts, SNAPSHOT_EVERY, divide_by=BUCKET)


def start_movements(headers: DataFrame, lines: DataFrame, output: str, checkpoint: str,
                    available_now: bool = False, processing_time: str | None = None) -> StreamingQuery:
    """Start the query; each micro-batch writes the complete totals below ``output``."""
    writer = (journal_parts(headers, lines).writeStream
              .foreachBatch(lambda batch, batch_id: add_parts(batch, batch_id, output))
              .option("checkpointLocation", checkpoint)
              .outputMode("append"))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def current_movements(spark: SparkSession, output: str, ta_pemda: DataFrame) -> DataFrame:
    """The movements so far of each entity's current fiscal year."""
    totals = in_years(store.read_rows(spark, f"{output.rstrip('/')}/totals"), current_years(ta_pemda))
    return totals.select(*KEY, *AMOUNTS)
