"""Documents and lookups as the entity databases keep them, brought together.

The databases hold document headers, detail lines and links apart, and each
has its own chart of accounts and crosswalk. The tables read here carry the
rows of all databases, tagged with ``source_id``: ``asal_dokumen`` (headers),
``asal_rincian`` (lines, ``bagian`` 'baris', and links, 'tautan') and
``asal_rekening`` (chart nodes, ``jenis`` 'akun', and crosswalk rows,
'pemetaan').
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pundi.functions import money, strip_punctuation, total
from pundi.operators.components import components
from pundi.operators.joins import lookup, spread_outer_join
from pundi.session import ensure_checkpoint_dir, new_shared_folder
from pundi.sources.schemas import ACCT, LEGACY, NAMES, UNIT

DOCUMENT = ["jenis", "source_id", "tahun", "nomor"]
LINE, LINK = "baris", "tautan"


def _table(spark: SparkSession, path: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{path.rstrip('/')}/{name}.parquet")


def _complete(columns: list[str]) -> Column:
    """Whether none of ``columns`` is NULL (a NULL in a key equals nothing)."""
    return ~F.greatest(*[F.col(c).isNull() for c in columns])


# ---------------------------------------------------------------------------
# Nested documents


def import_documents(headers: DataFrame, details: DataFrame, root: str) -> None:
    """Write ``<root>/documents``, one folder per ``jenis``, and ``<root>/unmatched``.

    A document row is a header with the lists ``lines`` and ``links``. A
    header stored several times gives as many rows, numbered from 0 in
    ``copy``; each holds the lists. ``unmatched`` holds the lines and links
    that belong to no header. Rows whose key holds a NULL belong to nothing,
    so they are never gathered in one task.
    """
    ensure_checkpoint_dir(headers.sparkSession)
    h = headers.select(*DOCUMENT, F.struct(*[c for c in headers.columns if c not in DOCUMENT]).alias("header"))
    d = details.select(*DOCUMENT, "bagian", F.struct(*[c for c in details.columns if c not in DOCUMENT]).alias("detail"))
    header_type, detail_type = (df.schema[name].dataType for df, name in ((h, "header"), (d, "detail")))
    rows = h.select("*", F.lit(None).cast("string").alias("bagian"), F.lit(None).cast(detail_type).alias("detail")).unionByName(
        d.withColumn("header", F.lit(None).cast(header_type)))
    grouped = rows.where(_complete(DOCUMENT)).groupBy(*DOCUMENT).agg(
        F.collect_list("header").alias("headers"),
        F.collect_list(F.when(F.col("bagian") == LINE, F.col("detail"))).alias("lines"),
        F.collect_list(F.when(F.col("bagian") == LINK, F.col("detail"))).alias("links")).checkpoint()
    none = F.array().cast(grouped.schema["lines"].dataType)
    documents = grouped.select(*DOCUMENT, F.posexplode("headers").alias("copy", "header"), "lines", "links").unionByName(
        h.where(~_complete(DOCUMENT)).select(*DOCUMENT, F.lit(0).alias("copy"), "header", none.alias("lines"), none.alias("links")))
    (documents.select(*DOCUMENT, "copy", "header.*", "lines", "links")
     .write.partitionBy("jenis").parquet(f"{root}/documents"))
    without = grouped.where(F.size("headers") == 0).select(*DOCUMENT, F.explode(F.concat("lines", "links")).alias("detail"))
    unmatched = without.unionByName(d.where(~_complete(DOCUMENT)).select(*DOCUMENT, "detail"))
    unmatched.select(*DOCUMENT, "detail.*").write.parquet(f"{root}/unmatched")


def imported_rows(spark: SparkSession, root: str) -> DataFrame:
    """Stored headers, lines and links, and the lines' amount, of every document key below ``root``."""
    first = F.col("copy") == 0
    amount = F.aggregate("lines", F.lit(0).cast("decimal(38,4)"),
                         lambda done, x: (done + F.coalesce(x["nilai"], F.lit(0))).cast("decimal(38,4)"))
    documents = spark.read.parquet(f"{root}/documents").select(
        *DOCUMENT, F.lit(1).alias("headers"), F.when(first, F.size("lines")).otherwise(0).alias("lines"),
        F.when(first, F.size("links")).otherwise(0).alias("links"), F.when(first, amount).alias("nilai"))
    is_line = F.col("bagian") == LINE
    unmatched = spark.read.parquet(f"{root}/unmatched").select(
        *DOCUMENT, F.lit(0).alias("headers"), is_line.cast("int").alias("lines"),
        (F.col("bagian") == LINK).cast("int").alias("links"), F.when(is_line, money("nilai")).alias("nilai"))
    return documents.unionByName(unmatched).groupBy(*DOCUMENT).agg(
        *[F.sum(c).alias(f"n_{c}") for c in ("headers", "lines", "links")], total("nilai").alias("nilai"))


def source_layout_import(spark: SparkSession, path: str) -> DataFrame:
    """Nest the databases' documents and count what was written, per document key."""
    root = new_shared_folder(spark, "documents")
    import_documents(_table(spark, path, "asal_dokumen"), _table(spark, path, "asal_rincian"), root)
    return imported_rows(spark, root)


SOURCE_LAYOUT_IMPORT_SQL = """
SELECT jenis, source_id, tahun, nomor, sum(h)::BIGINT AS n_headers, sum(l)::BIGINT AS n_lines,
       sum(t)::BIGINT AS n_links, coalesce(sum(nilai), 0)::DECIMAL(38,4) AS nilai
FROM (SELECT jenis, source_id, tahun, nomor, 1 AS h, 0 AS l, 0 AS t, NULL AS nilai FROM asal_dokumen
      UNION ALL
      SELECT jenis, source_id, tahun, nomor, 0, (bagian = 'baris')::INT, (bagian = 'tautan')::INT,
             CASE WHEN bagian = 'baris' THEN nilai END FROM asal_rincian)
GROUP BY ALL
"""


# ---------------------------------------------------------------------------
# Each entity's own chart


def own_account_names(accounts: DataFrame) -> DataFrame:
    """Level names of every level-6 account of each database's own chart, one row per account."""
    nodes = accounts.where(F.col("jenis") == "akun")
    chart = nodes.where(F.col("tingkat") == 6).groupBy("source_id", *ACCT).agg(F.min("nama").alias(NAMES[5]))
    for level in range(5, 0, -1):
        below = [F.col(c).isNull() for c in ACCT[level:]]
        node = (nodes.where((F.col("tingkat") == level) & F.least(*below, F.lit(True)))
                .groupBy("source_id", *ACCT[:level]).agg(F.min("nama").alias(NAMES[level - 1])))
        chart = chart.join(node, ["source_id", *ACCT[:level]], "left")
    return chart.select("source_id", *ACCT, *NAMES)


def disbursed_by_account(headers: DataFrame, details: DataFrame, accounts: DataFrame) -> DataFrame:
    """Disbursed amounts per unit and account, each entity by its own crosswalk and chart.

    Every match counts: a repeated row counts again and a line mapped to two
    accounts counts in full for both. Amounts are summed per legacy code
    before the crosswalk, which keeps that join small.
    """
    key = DOCUMENT[1:]
    orders = details.where(F.col("jenis") == "spm")
    disbursements = orders.where(F.col("bagian") == LINK).select(*key)
    lines = orders.where(F.col("bagian") == LINE).select(*key, *LEGACY, "nilai")
    documents = headers.where((F.col("jenis") == "spm") & _complete(key)).select(*key, *UNIT)
    paid = spread_outer_join(disbursements, spread_outer_join(documents, lines, key), key)
    by_code = paid.groupBy("source_id", *UNIT, *LEGACY).agg(F.sum("nilai").alias("nilai"))
    mapping = accounts.where(F.col("jenis") == "pemetaan").select("source_id", *LEGACY, *ACCT)
    sums = (by_code.join(mapping, ["source_id", *LEGACY], "left").groupBy("source_id", *UNIT, *ACCT)
            .agg(money(F.sum("nilai")).alias("nilai")))
    named = lookup(sums, own_account_names(accounts), ["source_id", *ACCT], null_safe=False)
    return named.select("source_id", *UNIT, *ACCT, *NAMES, "nilai")


def disbursements_by_own_chart(spark: SparkSession, path: str) -> DataFrame:
    """Disbursed amounts straight from the databases' own tables."""
    return disbursed_by_account(*[_table(spark, path, t) for t in ("asal_dokumen", "asal_rincian", "asal_rekening")])


def _node_sql(level: int) -> str:
    same = " AND ".join(f"n{level}.{c} = g.{c}" for c in ["source_id", *ACCT[:level]])
    below = "".join(f" AND {c} IS NULL" for c in ACCT[level:])
    return (f"LEFT JOIN (SELECT DISTINCT source_id, {', '.join(ACCT)}, nama FROM asal_rekening "
            f"WHERE jenis = 'akun' AND tingkat = {level}{below}) n{level} ON {same}")


DISBURSEMENTS_BY_OWN_CHART_SQL = f"""
WITH g AS (
  SELECT t.source_id, d.kd_urusan, d.kd_bidang, d.kd_unit, {", ".join("m." + c for c in ACCT)},
         sum(b.nilai)::DECIMAL(38,4) AS nilai
  FROM (SELECT * FROM asal_rincian WHERE jenis = 'spm' AND bagian = 'tautan') t
  LEFT JOIN (SELECT * FROM asal_dokumen WHERE jenis = 'spm') d
    ON d.source_id = t.source_id AND d.tahun = t.tahun AND d.nomor = t.nomor
  LEFT JOIN (SELECT * FROM asal_rincian WHERE jenis = 'spm' AND bagian = 'baris') b
    ON b.source_id = d.source_id AND b.tahun = d.tahun AND b.nomor = d.nomor
  LEFT JOIN (SELECT * FROM asal_rekening WHERE jenis = 'pemetaan') m
    ON m.source_id = b.source_id AND {" AND ".join(f"m.{c} = b.{c}" for c in LEGACY)}
  GROUP BY ALL)
SELECT g.source_id, g.kd_urusan, g.kd_bidang, g.kd_unit, {", ".join("g." + c for c in ACCT)},
       {", ".join(f"CASE WHEN n6.source_id IS NOT NULL THEN n{i}.nama END AS nm_rek90_{i}" for i in range(1, 7))}, g.nilai
FROM g {" ".join(_node_sql(i) for i in range(1, 7))}
"""


# ---------------------------------------------------------------------------
# Differences between the databases' lookups


def conflicting_codes(accounts: DataFrame) -> DataFrame:
    """Accounts and legacy codes that not all databases define, or not alike.

    A database's definition of a code is the set of its distinct rows; the
    number of databases enters as a scalar subquery.
    """
    is_node = F.col("jenis") == "akun"
    code = F.when(is_node, F.concat_ws(".", *ACCT)).otherwise(F.concat_ws(".", *LEGACY))
    no_text, no_code = F.lit(None).cast("string"), F.lit(None).cast("int")
    meaning = F.struct(*[F.when(is_node, F.col(c)).otherwise(no_text).alias(c) for c in ("nama", "saldonorm")],
                       *[F.when(is_node, no_code).otherwise(F.col(c)).alias(c) for c in ACCT])
    per_source = (accounts.where(F.col("jenis").isin("akun", "pemetaan"))
                  .groupBy("jenis", code.alias("kode"), "source_id").agg(F.sort_array(F.collect_set(meaning)).alias("meaning")))
    n_databases = accounts.select(F.count_distinct("source_id")).scalar()
    return (per_source.groupBy("jenis", "kode")
            .agg(F.count("source_id").alias("n_sources"), F.count_distinct("meaning").alias("n_versions"))
            .where((F.col("n_versions") > 1) | (F.col("n_sources") < n_databases)))


def lookup_conflicts(spark: SparkSession, path: str) -> DataFrame:
    """Codes to settle between the databases before their figures are consolidated."""
    return conflicting_codes(_table(spark, path, "asal_rekening"))


LOOKUP_CONFLICTS_SQL = f"""
WITH meanings AS (
  SELECT DISTINCT source_id, jenis, concat_ws('.', {", ".join(ACCT)}) AS kode,
         concat_ws('|', coalesce('n' || nama, '-'), coalesce('s' || saldonorm, '-')) AS meaning
  FROM asal_rekening WHERE jenis = 'akun'
  UNION ALL
  SELECT DISTINCT source_id, jenis, concat_ws('.', {", ".join(LEGACY)}),
         concat_ws('|', {", ".join(f"coalesce({c}::VARCHAR, '-')" for c in ACCT)})
  FROM asal_rekening WHERE jenis = 'pemetaan'),
per_source AS (
  SELECT source_id, jenis, kode, string_agg(meaning, '##' ORDER BY meaning) AS meaning FROM meanings GROUP BY ALL)
SELECT jenis, kode, count(*) AS n_sources, count(DISTINCT meaning) AS n_versions FROM per_source GROUP BY ALL
HAVING count(DISTINCT meaning) > 1 OR count(*) < (SELECT count(DISTINCT source_id) FROM asal_rekening)
"""


# ---------------------------------------------------------------------------
# Payees behind several accounts


def identity_groups(documents: DataFrame) -> DataFrame:
    """Bank accounts and tax numbers that belong to one payee, through chains of any length.

    Two identifiers on one document belong together. Documents are first
    reduced to their distinct pairs of identifiers, so a payee with many
    documents costs no more than one with few.
    """
    def identifier(kind: str, column: str) -> Column:
        text = strip_punctuation(F.col(column))
        return F.when(text != "", F.concat(F.lit(f"{kind}:"), text)).alias(kind)

    ensure_checkpoint_dir(documents.sparkSession)
    pairs = (documents.select(identifier("rekening", "rek_penerima"), identifier("npwp", "npwp"))
             .groupBy("rekening", "npwp").agg(F.count(F.lit(1)).alias("n_rows")).checkpoint())
    found = (pairs.select(F.explode(F.array("rekening", "npwp")).alias("node"), "n_rows").where(F.col("node").isNotNull())
             .groupBy("node").agg(F.sum("n_rows").alias("n_rows")))
    linked = components(pairs.where(_complete(["rekening", "npwp"])).select(F.col("rekening").alias("a"), F.col("npwp").alias("b")))
    sizes = linked.groupBy("component").agg(F.count(F.lit(1)).alias("n_members"))
    grouped = found.join(linked.join(sizes, "component"), "node", "left")
    return grouped.select(F.substring_index("node", ":", 1).alias("jenis"),
                          F.expr("substring(node, instr(node, ':') + 1)").alias("nomor"),
                          F.coalesce("component", "node").alias("kelompok"),
                          F.coalesce("n_members", F.lit(1)).cast("bigint").alias("n_members"), "n_rows")


def payee_identity_groups(spark: SparkSession, path: str) -> DataFrame:
    """Payees that are one party behind several bank accounts and tax numbers."""
    return identity_groups(_table(spark, path, "asal_dokumen"))
