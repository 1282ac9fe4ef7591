"""Schema validation, landing partitioned by entity and year, and the JDBC helpers."""

import os
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import functions as F

from pundi.sources import Ledger, SchemaError, validate
from pundi.sources.database_layout import nest_details
from pundi.sources.jdbc import hash_bucket_predicates
from pundi.sources.landing import land_tables, landed_ledger, row_counts
from tests.helpers import UNIT_1, data_dir, write_tables


def test_missing_required_column_fails(spark):
    df = spark.createDataFrame([("keu_x", 2022)], "source_id string, tahun int")
    with pytest.raises(SchemaError, match="nm_pemda"):
        validate(df, "ta_pemda")


def test_mistyped_required_column_fails(spark):
    df = spark.createDataFrame([("keu_x", "2022", "Kota")], "source_id string, tahun string, nm_pemda string")
    with pytest.raises(SchemaError, match="tahun"):
        validate(df, "ta_pemda")


def test_extra_columns_are_kept(spark):
    df = spark.createDataFrame([("keu_x", 2022, "Kota", "Ibu")],
                               "source_id string, tahun int, nm_pemda string, nm_ibukota string")
    assert validate(df, "ta_pemda").columns[-1] == "nm_ibukota"


def test_landing_keeps_rows_and_partitions_by_entity_and_year(spark, tmp_path):
    # Numeric-looking entity ids must keep their leading zeros.
    rows = {"ta_pemda": [{"source_id": "007", "tahun": 2021, "nm_pemda": "Kota A"},
                         {"source_id": "007", "tahun": None, "nm_pemda": "Kota A"},
                         {"source_id": "008", "tahun": 2022, "nm_pemda": "Kota B"}],
            "ta_sts": [{"source_id": "007", "tahun": 2021, "no_sts": "S", **UNIT_1, "keterangan": "k",
                        "rincian": [{"kd_rek_1": 1, "kd_rek_2": 1, "kd_rek_3": 1, "kd_rek_4": 1, "kd_rek_5": 1,
                                     "nilai": Decimal("1.5")}]}] * 2}
    folder = write_tables(spark, str(tmp_path / "tables"), rows)
    root = str(tmp_path / "landed")
    land_tables(Ledger.parquet(spark, folder), root)
    assert os.path.isdir(os.path.join(root, "ta_pemda.parquet", "source_id=007", "tahun=2021"))
    landed = landed_ledger(spark, root)
    counts = {(r.tabel, r.source_id): r.n_rows for r in row_counts(landed).collect()}
    assert counts[("ta_pemda", "007")] == 2 and counts[("ta_pemda", "008")] == 1
    assert counts[("ta_sts", "007")] == 2
    assert ("ref_kode", None) not in counts
    pemda = landed.ta_pemda
    assert pemda.columns[:3] == ["source_id", "tahun", "nm_pemda"]
    got = sorted(((r.source_id, r.tahun) for r in pemda.collect()), key=lambda t: (t[0], t[1] or 0))
    assert got == [("007", None), ("007", 2021), ("008", 2022)]
    sts = landed.ta_sts.first()
    assert sts.rincian[0].nilai == Decimal("1.5")


def test_landed_tables_give_the_same_report(spark, tmp_path):
    from pundi.plans.balances import balance_assets_frame_for

    folder = data_dir("sf0.001")
    root = str(tmp_path / "landed")
    land_tables(Ledger.parquet(spark, folder), root)
    direct = balance_assets_frame_for(Ledger.parquet(spark, folder)).collect()
    landed = balance_assets_frame_for(landed_ledger(spark, root)).collect()
    assert sorted(map(tuple, direct)) == sorted(map(tuple, landed))


@pytest.mark.parametrize("dialect", ["sqlserver", "postgresql"])
@pytest.mark.parametrize("columns", [["no_bukti"], ["kd_unit", "no_bukti"]])
def test_hash_buckets_hold_every_row_once(dialect, columns):
    con = duckdb.connect()
    # Stand-ins for the databases' hash functions; like CHECKSUM they give a number for NULL too.
    for name in ("CHECKSUM", "hashtext"):
        con.execute(f"CREATE MACRO {name}(x) AS CAST(coalesce(hash(x), 7) % 4294967296 AS BIGINT) - 2147483648")
    con.execute("CREATE TABLE t AS SELECT CASE WHEN i % 3 > 0 THEN 'B' || i END AS no_bukti, nullif(i % 5, 0) AS kd_unit FROM range(300) r(i)")
    clauses = hash_bucket_predicates(columns, 4, dialect)
    found = [con.execute(f"SELECT count(*) FROM t WHERE {clause}").fetchone()[0] for clause in clauses]
    assert len(found) == 4 and sum(found) == 300 and min(found) > 0
    with pytest.raises(ValueError):
        hash_bucket_predicates(columns, 0, dialect)


def test_nest_details_builds_line_lists(spark):
    docs = spark.createDataFrame([("a", 2022, "M1"), ("a", 2022, "M2")], "source_id string, tahun int, no_spm string")
    lines = spark.createDataFrame([("a", 2022, "M1", 1, Decimal(2)), ("a", 2022, "M1", 2, Decimal(3))],
                                  "source_id string, tahun int, no_spm string, kd_rek_1 int, nilai decimal(19,4)")
    out = {r.no_spm: r.rincian for r in nest_details(docs, lines, ["tahun", "no_spm"], "rincian",
                                                      ["kd_rek_1", "nilai"]).collect()}
    assert sorted(x.nilai for x in out["M1"]) == [2, 3]
    assert out["M2"] is None


def test_missing_landing_fails_and_empty_table_reads_as_empty(spark, tmp_path):
    folder = write_tables(spark, str(tmp_path / "tables"), {"ta_pemda": [{"source_id": "007", "tahun": 2021, "nm_pemda": "Kota A"}]})
    root = str(tmp_path / "landed")
    land_tables(Ledger.parquet(spark, folder), root)
    assert landed_ledger(spark, root).ta_jurnalsemuaak.count() == 0
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        landed_ledger(spark, str(tmp_path / "nowhere")).ta_jurnalsemuaak


def test_fiscal_year_prunes_landed_folders(spark, tmp_path, odd):
    from pundi.plans.balances import journal_movements

    root = str(tmp_path / "landed")
    land_tables(Ledger.parquet(spark, odd), root)
    plan = journal_movements(spark, root)._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.split("\n") if "PartitionFilters" in line and "debet" in line]
    assert scans and all("tahun" in line.split("PartitionFilters")[1].split("PushedFilters")[0] and (
        " IN " in line or "= 20" in line) for line in scans)


def test_lookups_with_much_text_are_not_broadcast(spark):
    units = spark.createDataFrame([("a", 1, 1, k, None, "x" * 1000) for k in range(50)],
                                  "source_id string, kd_urusan int, kd_bidang int, kd_unit int, kd_unit90 string, nm_unit string")
    assert Ledger.from_frames(spark, {"ref_unit": units}).has_at_most("ref_unit", 50)
    assert not Ledger.from_frames(spark, {"ref_unit": units}).has_at_most("ref_unit", 49)
    assert not Ledger.from_frames(spark, {"ref_unit": units}).has_at_most("ref_unit", 50, max_text=49_000)
