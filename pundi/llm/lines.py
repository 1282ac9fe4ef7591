"""Drop boilerplate lines by how many of a site's pages carry them.

Pages are grouped by host. A line found on more than a given share of its
host's pages is boilerplate there, whatever its frequency elsewhere. Copies
of a page count once, so a copied article doesn't turn its own sentences
into boilerplate. Only hashes of lines are shuffled for the counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pundi.llm.batches import free_name, read_table
from pundi.session import ensure_checkpoint_dir

#: Boilerplate lines up to this number are sent to every task (40 bytes each); beyond it the texts are shuffled.
BROADCAST_LINES = 200_000


def line_hash(line: Column) -> Column:
    """Key of a line; blank lines have none."""
    return F.when(F.trim(line) != "", F.xxhash64(F.trim(line), F.length(F.trim(line))))


def boilerplate_lines(docs: DataFrame, host_column: str, text_column: str, max_share: float,
                      min_pages: int) -> DataFrame:
    """One row per host with boilerplate: ``host`` and the ``hashes`` of those lines.

    A host has at most (lines per page) / ``max_share`` such lines, so the
    array stays short however large the host is.
    """
    pages = docs.select(F.col(host_column).alias("host"), F.xxhash64(text_column).alias("page"),
                        F.split(text_column, "\n").alias("lines")).filter(F.col("lines").isNotNull())
    per_host = pages.groupBy("host").agg(F.count_distinct("page").alias("n_pages"))
    per_line = (pages.select("host", "page", F.explode(F.transform("lines", line_hash)).alias("line"))
                .filter(F.col("line").isNotNull())
                .groupBy("host", "line").agg(F.count_distinct("page").alias("n_found"))
                .filter(F.col("n_found") >= min_pages))
    return (per_line.join(per_host, per_line["host"].eqNullSafe(per_host["host"]))
            .filter(F.col("n_found") > max_share * F.col("n_pages"))
            .groupBy(per_line["host"]).agg(F.collect_list("line").alias("hashes")))


def drop_boilerplate(docs: DataFrame, host_column: str = "source", text_column: str = "text",
                     max_share: float = 0.05, min_pages: int = 5) -> DataFrame:
    """``docs`` with boilerplate lines removed from the texts; all rows and other columns stay.

    A line goes if more than ``max_share`` of its host's distinct pages, and
    at least ``min_pages``, carry it. Lines are compared without surrounding
    spaces; blank lines always stay. Pages with a null host form a host of
    their own, a null text stays null, and an empty table stays empty.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    found = boilerplate_lines(docs, host_column, text_column, max_share, min_pages).checkpoint()
    host, hashes = free_name(docs, "boilerplate_host"), free_name(docs, "boilerplate_hashes")
    sites = found.select(F.col("host").alias(host), F.col("hashes").alias(hashes))
    if (found.agg(F.sum(F.size("hashes") + 1)).first()[0] or 0) <= BROADCAST_LINES:
        sites = F.broadcast(sites)
    kept = F.array_join(F.filter(F.split(text_column, "\n"), lambda line: ~F.coalesce(
        F.array_contains(F.col(hashes), line_hash(line)), F.lit(False))), "\n")
    cleaned = F.when(F.col(hashes).isNull(), F.col(text_column)).otherwise(kept)
    return (docs.join(sites, docs[host_column].eqNullSafe(sites[host]), "left")
            .select(*(cleaned.alias(c) if c == text_column else docs[c] for c in docs.columns)))


def site_line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without its source's boilerplate lines, with the number of characters removed."""
    docs = read_table(spark, folder, "documents").select(
        "doc_id", "source", "text", F.coalesce(F.length("text"), F.lit(0)).alias("n_before"))
    return drop_boilerplate(docs).select(
        "doc_id", "source", "text",
        (F.col("n_before") - F.coalesce(F.length("text"), F.lit(0))).cast("long").alias("n_removed_chars"))
