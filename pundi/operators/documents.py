"""Header/detail documents: journal pairs and flattened payment or deposit lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pundi.operators.dimensions import owner
from pundi.operators.joins import spread_outer_join
from pundi.operators.parts import PART, deal_by_entity, part_counts
from pundi.sources.schemas import ACCT, CONTRA, LEGACY

JOURNAL_KEY = ["source_id", "tahun", "no_bukti"]
CLOSING_JOURNAL = 8
LINE_MEASURES = [*ACCT, *CONTRA, "debet", "kredit"]


def journal_pairs(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Journal headers joined to their lines on ``source_id, tahun, no_bukti``.

    Exact equality: NULL matches nothing, case and spaces matter, and every
    matching header-line pair is a row, so a copy stored twice counts twice.
    A header without lines gives one row with NULL line columns; lines
    without a header are left out. Columns: the header's, then ACCT,
    ``kd_lwn_1..6``, ``debet`` and ``kredit``.
    """
    detail = lines.select(*JOURNAL_KEY, *LINE_MEASURES)
    return spread_outer_join(headers, detail, JOURNAL_KEY, "left")


def journal_pairs_by_entity(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """The rows of :func:`journal_pairs`, joined where each entity's part of them is to be written.

    Headers without a document number match nothing and are spread over their entity's parts.
    """
    counts = part_counts(headers, lines)
    number = F.xxhash64("no_bukti")
    detail = deal_by_entity(lines.select(*JOURNAL_KEY, *LINE_MEASURES).where(F.col("no_bukti").isNotNull()), counts, number)
    spread = F.when(F.col("no_bukti").isNotNull(), number).otherwise(F.xxhash64(*headers.columns))
    return deal_by_entity(headers, counts, spread).join(detail, [*JOURNAL_KEY, PART], "left").drop(PART)


def without_closing_journals(headers: DataFrame) -> DataFrame:
    """Headers of any journal type except the closing journal; NULL types dropped."""
    kd = F.col("kd_jurnal")
    return headers.where(kd.isNotNull() & (kd != F.lit(CLOSING_JOURNAL)))


def journal_line_pairs(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Header-line pairs that have a line (an inner join on the exact key)."""
    return headers.join(lines.select(*JOURNAL_KEY, *LINE_MEASURES), JOURNAL_KEY)


def flatten_lines(documents: DataFrame, crosswalk: DataFrame, keep: list[str]) -> DataFrame:
    """One row per detail line of ``rincian`` and per crosswalk row of its code.

    A line whose legacy code has no crosswalk row keeps NULL ACCT; a document
    with an empty or NULL ``rincian`` gives one row with NULL LEGACY, ACCT and
    ``nilai``. A code mapped to two accounts counts in full for each, and a
    crosswalk row stored twice counts twice. The crosswalk is joined on the
    exact legacy code (NULL matches nothing); ``crosswalk`` holds LEGACY and
    ACCT, and ``source_id`` if each entity has its own, as from
    :func:`pundi.operators.dimensions.crosswalk`.
    """
    exploded = documents.select(*keep, F.explode_outer("rincian").alias("_line"))
    lines = exploded.select(*keep, *[F.col("_line")[c].alias(c) for c in LEGACY],
                            F.col("_line")["nilai"].alias("nilai"))
    return lines.join(crosswalk, [*owner(crosswalk), *LEGACY], "left").select(*keep, *LEGACY, *ACCT, "nilai")
