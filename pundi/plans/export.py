"""Export of the seventeen reports as CSV, one folder per entity.

All entities are exported by one distributed write per report, partitioned
by ``source_id``, instead of one run per database. The twelve balance reports share one aggregate of the journal,
opening balances and budget, which is checkpointed once and then only
filtered and labelled per report. Rows are brought together by entity while
they are still small: the aggregate once for all balance reports, a
register's documents before they are expanded and named.

Files follow the conventions of the existing CSV consumers: a header row,
``NA`` for NULL, quotes doubled inside quoted text, ISO 8601 timestamps,
text written exactly (no trimming) and the entity label ``entitas`` as the
last column. Unit codes and ``source_id`` are not written as columns:
the entity is the folder, and rows show the unit's own code and name.

A rerun replaces exactly the folders of the entities it covers: folders are
overwritten partition by partition, and an entity whose report became
empty gets a header-only file in place of its old rows. Folders carry the
entity's id, not its name, so a renamed entity keeps its folder.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from pundi.operators import broadcast_if_small, broadcastable, fiscal_context
from pundi.operators.dimensions import MAX_BROADCAST_ROWS, account_dimension
from pundi.plans import registers
from pundi.plans.balances import BALANCE_RULES, balance_base, balance_report_frame
from pundi.session import ensure_checkpoint_dir, new_shared_folder
from pundi.sources import Ledger
from pundi.sources.schemas import PER_ENTITY, UNIT

# Options of every CSV file written.
CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "NA",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss'Z'",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ssXXX",
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
    "lineSep": "\n",
}

# CSV file name of each report, in export order.
CSV_NAMES = {
    **{name: rule.csv_name for name, rule in BALANCE_RULES.items()},
    "disbursement_register": "sp2d",
    "deposit_register": "sts",
    "contract_payments": "kontrak_bayar",
    "contract_register": "kontrak_daftar",
    "journal_register": "jurnal",
}

# Columns of the frames that are not written: the entity is the folder and
# units are shown by their own code and name.
NOT_WRITTEN = {"source_id", *UNIT}
NOT_WRITTEN_BY_REPORT = {"contract_register": {"tahun"}}
# Column names whose CSV header keeps the dotted form of the source reports.
CSV_HEADER_NAMES = {"normal_x": "normal.x", "normal_y": "normal.y"}

# Entities at most for which the entity context is broadcast to the writes.
MAX_BROADCAST_ENTITIES = 200_000
PARTITIONS = ["source_id"]


def only_sources(ledger: Ledger, sources: Iterable[str] | None) -> Ledger:
    """The ledger restricted to the entities ``sources`` (all when None)."""
    if sources is None:
        return ledger
    wanted = sorted(set(sources))
    out = ledger
    for name in PER_ENTITY:
        out = out.with_table(name, ledger.table(name).where(F.col("source_id").isin(wanted)))
    return out


def small_lookups(ledger: Ledger) -> bool:
    """Whether names are added without a shuffle, so rows dealt by entity stay where they are."""
    return all(broadcastable(ledger, name) for name in MAX_BROADCAST_ROWS)


def report_frames(ledger: Ledger, by_entity: bool = False) -> dict[str, Callable[[], DataFrame]]:
    """Builders of the seventeen report frames over ``ledger``.

    The balance reports share one checkpointed aggregate and one chart. With
    ``by_entity`` the rows of an entity come in few partitions.
    """
    shared: dict[str, DataFrame] = {}

    def base() -> DataFrame:
        if "base" not in shared:
            ensure_checkpoint_dir(ledger.spark)
            rows = balance_base(ledger, include_budget=True)
            shared["base"] = (rows.hint("rebalance", *PARTITIONS) if by_entity else rows).checkpoint(eager=True)
            shared["chart"] = account_dimension(ledger.ref_rek90)
        return shared["base"]

    def balance(name: str) -> Callable[[], DataFrame]:
        return lambda: balance_report_frame(ledger, BALANCE_RULES[name], base=base(),
                                            dimension=shared["chart"])

    builders = {name: balance(name) for name in BALANCE_RULES}
    builders.update({
        "disbursement_register": lambda: registers.disbursement_register_frame(ledger, by_entity),
        "deposit_register": lambda: registers.deposit_register_frame(ledger, by_entity),
        "contract_payments": lambda: registers.contract_payments_frame(ledger, by_entity),
        "contract_register": lambda: registers.contract_register_frame(ledger, by_entity),
        "journal_register": lambda: registers.journal_register_frame(ledger, by_entity),
    })
    return builders


def csv_columns(report: str, columns: list[str]) -> list[str]:
    """Columns of ``report`` written to its CSV file, in order, before ``entitas``."""
    hidden = NOT_WRITTEN | NOT_WRITTEN_BY_REPORT.get(report, set())
    return [c for c in columns if c not in hidden]


def csv_layout(report: str, df: DataFrame, context: DataFrame) -> DataFrame:
    """The rows of ``df`` as written: CSV columns, ``entitas`` last, then the folder columns."""
    labelled = df.join(context, "source_id", "left")
    cols = [F.col(c).alias(CSV_HEADER_NAMES.get(c, c)) for c in csv_columns(report, df.columns)]
    return labelled.select(*cols, "entitas", *PARTITIONS)


def write_report_csv(report: str, df: DataFrame, context: DataFrame, root: str, by_entity: bool = False) -> set[str]:
    """Write one report for every entity in ``df`` below ``<root>/<csv name>``.

    Only the entity folders present in ``df`` are replaced. Unless ``df``
    comes ``by_entity``, its rows are rebalanced on the entity folder first,
    so each entity gets few files and a large entity is split over several tasks. Returns the entities
    that received rows, observed during the write itself (a set of at most
    one id per entity, no second pass over the report).
    """
    path = f"{root.rstrip('/')}/{CSV_NAMES[report]}"
    written = Observation(f"written_{report}")
    layout = csv_layout(report, df, context)
    if not by_entity:
        layout = layout.hint("rebalance", *PARTITIONS)
    (layout.observe(written, F.collect_set("source_id").alias("sources"))
     .write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .options(**CSV_OPTIONS).partitionBy(*PARTITIONS).csv(path))
    return set(written.get.get("sources") or [])


def entity_context(ledger: Ledger) -> DataFrame:
    """``(source_id, entitas)`` of each entity, broadcast when small."""
    ctx = fiscal_context(ledger.ta_pemda).select("source_id", "entitas")
    return broadcast_if_small(ctx, MAX_BROADCAST_ENTITIES)


def export_reports(ledger: Ledger, root: str, sources: Iterable[str] | None = None,
                   reports: Iterable[str] | None = None) -> dict[str, list[str]]:
    """Compute and write the reports of ``sources`` (all entities when None).

    Folders of other entities are left as they are; every folder of the
    covered entities is replaced, with a header-only file for a report that
    has no rows for an entity. Returns the frame columns of each report.
    """
    spark = ledger.spark
    scoped = only_sources(ledger, sources)
    context = entity_context(scoped)
    by_entity = small_lookups(scoped)
    builders = report_frames(scoped, by_entity)
    columns, present = {}, set()
    for report in (list(reports) if reports is not None else list(CSV_NAMES)):
        frame = builders[report]()
        columns[report] = frame.columns
        present |= {(report, sid) for sid in write_report_csv(report, frame, context, root, by_entity)}
    _fill_empty_folders(spark, context, root, columns, present)
    return columns


def _fill_empty_folders(spark: SparkSession, context: DataFrame, root: str,
                        columns: dict[str, list[str]], present: set[tuple[str, str]]) -> None:
    # Entities covered by the run that received no rows of a report get a
    # header-only file, replacing whatever an earlier run left: the column
    # names are written as one row per entity, in one write per report.
    # Only the entity list is collected.
    entities = [row["source_id"] for row in context.select("source_id").collect()]
    for report, cols in columns.items():
        schema = csv_schema(report, cols)
        header = [name for name in schema.names if name not in PARTITIONS]
        emptied = [(*header, source_id) for source_id in entities if (report, source_id) not in present]
        if emptied:
            (spark.createDataFrame(emptied, schema).write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic")
             .options(**{**CSV_OPTIONS, "header": "false"})
             .partitionBy(*PARTITIONS).csv(f"{root.rstrip('/')}/{CSV_NAMES[report]}"))


def csv_schema(report: str, columns: list[str]) -> StructType:
    """All-text schema of a written report, with its folder columns."""
    names = [CSV_HEADER_NAMES.get(c, c) for c in csv_columns(report, columns)] + ["entitas", *PARTITIONS]
    return StructType([StructField(n, StringType(), True) for n in names])


def report_text(spark: SparkSession, root: str, report: str, columns: list[str]) -> DataFrame:
    """The CSV files of one report read back as text, ``NA`` kept as written."""
    path = f"{root.rstrip('/')}/{CSV_NAMES[report]}"
    return (spark.read.schema(csv_schema(report, columns))
            .options(header="true", quote='"', escape='"', multiLine="true")
            .csv(path))


def report_manifest(spark: SparkSession, root: str, columns: dict[str, list[str]]) -> DataFrame:
    """``(laporan, source_id, n_rows)`` of the written files of each report."""
    parts = [report_text(spark, root, report, cols)
             .groupBy("source_id").agg(F.count(F.lit(1)).alias("n_rows"))
             .select(F.lit(CSV_NAMES[report]).alias("laporan"), "source_id", "n_rows")
             for report, cols in columns.items()]
    return reduce(DataFrame.unionByName, parts)


def report_export(spark: SparkSession, path: str) -> DataFrame:
    """Export the seventeen reports of every entity; return the manifest of written rows.

    The files go to a new folder below the session's shared folder.
    """
    root = new_shared_folder(spark, "export")
    columns = export_reports(Ledger.parquet(spark, path), root)
    return report_manifest(spark, root, columns)


def report_export_rerun(spark: SparkSession, path: str) -> DataFrame:
    """Export every entity, then rerun every second one over the same folder.

    The rerun replaces the files of its entities rather than adding to them
    and leaves the others alone, so the manifest equals that of a single run.
    """
    root = new_shared_folder(spark, "export")
    ledger = Ledger.parquet(spark, path)
    columns = export_reports(ledger, root)
    entities = sorted(row["source_id"] for row in ledger.ta_pemda.select("source_id").distinct().collect())
    export_reports(ledger, root, sources=entities[::2])
    return report_manifest(spark, root, columns)


def report_csv_writer(spark: SparkSession, path: str) -> DataFrame:
    """Write the journal register as CSV and return the written text.

    The journal register carries every kind of value the writer must get
    right: NULLs, timestamps, free text with quotes, commas and line breaks,
    and the dotted column names of the contra-account normal side.
    """
    root = new_shared_folder(spark, "csv")
    ledger = Ledger.parquet(spark, path)
    by_entity = small_lookups(ledger)
    frame = registers.journal_register_frame(ledger, by_entity)
    write_report_csv("journal_register", frame, entity_context(ledger), root, by_entity)
    return report_text(spark, root, "journal_register", frame.columns)
