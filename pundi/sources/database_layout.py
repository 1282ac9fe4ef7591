"""The report tables, put together from the tables of the entity databases.

The databases keep document headers, lines and links apart, each level of the
chart of accounts in its own table, and one table per code list. The reports
read twelve tables instead, with lines nested in their document.
:func:`report_table` builds each of them with the joins that the databases'
keys call for. Every lookup stays with its entity: two entities may name an
account differently or map a legacy code to different accounts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pundi.operators.joins import spread_outer_join
from pundi.sources.schemas import ACCT, LEGACY, REQUIRED, UNIT

Read = Callable[[str], DataFrame]

#: Code lists: the databases' table, its code and name columns, by the list's name in ``ref_kode``.
CODE_LISTS = {"jurnal": ("ref_jurnal", "kd_jurnal", "nm_jurnal"),
              "jenis_spm": ("ref_jenis_spm", "jn_spm", "nm_jn_spm"),
              "jenis_tagihan": ("ref_jenis_tagihan", "jns_tagihan", "nm_tagihan")}
LINE = [*LEGACY, "nilai"]


def nest_details(documents: DataFrame, details: DataFrame, keys: list[str], name: str,
                 fields: list[str]) -> DataFrame:
    """Attach each document's detail rows as a list column ``name``.

    Details are grouped per document (a few hundred rows at most) before the
    join, so the join moves one row per document. Equality is exact: details
    whose key holds a NULL belong to no document and are left out before the
    grouping; a document without details gets a NULL list.
    """
    key = ["source_id", *[k for k in keys if k != "source_id"]]
    nested = details.dropna(subset=key).groupBy(*key).agg(F.collect_list(F.struct(*fields)).alias(name))
    return spread_outer_join(documents, nested, key)


def shared_columns(headers: DataFrame, details: DataFrame) -> list[str]:
    """Columns that tie details to their header: all that both tables have."""
    return [c for c in headers.columns if c in details.columns]


def payment_documents(read: Read) -> DataFrame:
    """Payment orders with their disbursements, and the requests made against contracts.

    An order has one row per disbursement, or one without; a disbursement
    whose order is missing keeps its own columns only. The databases don't
    say which request an order pays, so a request has its own row, without
    ``no_spm``. Its header must agree with its lines in unit and sub-unit.
    """
    orders, lines, key = read("ta_spm"), read("ta_spm_rinc"), ["source_id", "tahun", "no_spm"]
    orders = nest_details(orders, lines, shared_columns(orders, lines), "rincian", LINE)
    paid = read("ta_sp2d").select(*key, "no_sp2d", "tgl_sp2d")
    rows = spread_outer_join(paid, orders, key).unionByName(
        spread_outer_join(orders, paid, key, "left_anti"), allowMissingColumns=True)

    part = ["source_id", "tahun", "no_spp", *UNIT, "kd_sub"]
    requests = read("ta_spp_rinc").groupBy(*part).agg(F.collect_list(F.struct(*LINE)).alias("rincian"))
    against = spread_outer_join(read("ta_spp_kontrak").select(*part[:3], "no_kontrak"), requests, part[:3])
    return rows.unionByName(spread_outer_join(against, read("ta_spp"), part), allowMissingColumns=True)


def chart(read: Read) -> DataFrame:
    """The nodes of all six levels of every entity's chart of accounts."""
    nodes = None
    for level in range(1, 7):
        table = read(f"ref_rek90_{level}")
        side = F.col("saldonorm") if "saldonorm" in table.columns else F.lit(None).cast("string")
        below = [F.lit(None).cast("int").alias(c) for c in ACCT[level:]]
        part = table.select("source_id", F.lit(level).alias("tingkat"), *ACCT[:level], *below,
                            F.col(f"nm_rek90_{level}").alias("nm_rek90"), side.alias("saldonorm"))
        nodes = part if nodes is None else nodes.unionByName(part)
    return nodes


def code_lists(read: Read) -> DataFrame:
    """The code lists of every entity in one table."""
    lists = None
    for kind, (table, code, name) in CODE_LISTS.items():
        part = read(table).select("source_id", F.lit(kind).alias("jenis"), F.col(code).alias("kode"), F.col(name).alias("nama"))
        lists = part if lists is None else lists.unionByName(part)
    return lists


def report_table(read: Read, name: str) -> DataFrame:
    """The table ``name`` of the reports; ``read`` gives a table of all databases with ``source_id``.

    Required columns get the types that the reports expect; those that the
    databases lack are NULL. Further columns are kept.
    """
    if name == "ta_spm":
        table = payment_documents(read)
    elif name == "ta_sts":
        table, lines = read("ta_sts"), read("ta_sts_rinc")
        table = nest_details(table, lines, shared_columns(table, lines), "rincian", LINE)
    elif name == "ta_kontrak":
        table = nest_details(read("ta_kontrak"), read("ta_kontrak_addendum"), ["tahun", "no_kontrak"], "addendum",
                             ["no_addendum", "tgl_addendum", "keperluan", "waktu", "nilai"])
    elif name == "ref_rek90":
        table = chart(read)
    elif name == "ref_kode":
        table = code_lists(read)
    else:
        table = read(name)
    required = dict(REQUIRED[name])
    return table.select(*[(F.col(c) if c in table.columns else F.lit(None)).cast(kind).alias(c) for c, kind in required.items()],
                        *[c for c in table.columns if c not in required])
