"""CSV export: file conventions, one folder per entity, and reruns for some entities."""

import csv
import datetime as dt
import glob
import os
import re
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from pundi.operators import parts
from pundi.plans import export, registers
from pundi.sources import Ledger
from tests.helpers import UNIT_1, acct, chart_rows, write_tables

ENTITIES = {"keu_a": "Pemerintah Kota Alpha", "keu_b": "Pemerintah Kabupaten Beta Raya"}
CASH = (1, 1, 1, 3, 1, 1)


def _rows(with_contract_a=True, b_amount=100):
    rows = {name: [] for name in ["ta_pemda", "ref_unit", "ta_jurnalsemuaak", "ta_jurnalsemuaak_rinc",
                                  "ta_kontrak"]}
    rows["ref_rek90"] = chart_rows([CASH])
    for sid, name in ENTITIES.items():
        rows["ta_pemda"].append({"source_id": sid, "tahun": 2022, "nm_pemda": name})
        rows["ref_unit"].append({"source_id": sid, **UNIT_1, "kd_unit90": None, "nm_unit": "Dinas"})
        # Made-up description with a quote, a comma and a line break.
        rows["ta_jurnalsemuaak"].append({
            "source_id": sid, "tahun": 2022, "no_bukti": "J-1", **UNIT_1, "kd_jurnal": 1,
            "tgl_bukti": dt.datetime(2022, 3, 4, 5, 6, 7), "keterangan": 'a"b,c\nbaris dua',
            "posting": True})
        amount = Decimal(b_amount if sid == "keu_b" else 50)
        rows["ta_jurnalsemuaak_rinc"].append({"source_id": sid, "tahun": 2022, "no_bukti": "J-1", **acct(CASH),
                                              "debet": amount, "kredit": Decimal(0)})
        if sid != "keu_a" or with_contract_a:
            rows["ta_kontrak"].append({
                "source_id": sid, "tahun": 2022, "no_kontrak": f"K-{sid}", **UNIT_1, "kd_sub": 1,
                "tgl_kontrak": dt.datetime(2022, 1, 2), "keperluan": "  spasi  ", "waktu": "30 hari",
                "nilai": Decimal("1000.5"), "nm_perusahaan": "CV Contoh", "bentuk": "CV", "alamat": "Jl. 1",
                "nm_pemilik": "Pemilik", "npwp": "01.234", "nm_bank": "Bank", "nm_rekening": "Rek",
                "no_rekening": "12-34.5 +6", "addendum": None})
    return rows


def _csv_rows(root, report, sid):
    files = glob.glob(os.path.join(root, export.CSV_NAMES[report], f"source_id={sid}", "*.csv"))
    out = []
    for path in sorted(files):
        with open(path, newline="", encoding="utf-8") as fh:
            out.append(list(csv.reader(fh)))
    return out


SOME = ["journal_register", "contract_register", "balance_assets"]


@pytest.fixture(scope="module")
def exported(spark, tmp_path_factory):
    tmp = tmp_path_factory.mktemp("export")
    tables = write_tables(spark, str(tmp / "tables"), _rows())
    root = str(tmp / "out")
    export.export_reports(Ledger.parquet(spark, tables), root)
    return root


def test_entity_folders(exported):
    for sid in ENTITIES:
        assert os.path.isdir(os.path.join(exported, "jurnal", f"source_id={sid}"))
    assert sorted(os.listdir(exported)) == sorted(export.CSV_NAMES.values())


def test_csv_conventions(exported):
    [rows] = _csv_rows(exported, "journal_register", "keu_a")
    header, line = rows[0], rows[1]
    assert header[-1] == "entitas" and "normal.x" in header and "normal.y" in header
    assert "source_id" not in header and "kd_unit" not in header
    value = dict(zip(header, line))
    assert value["keterangan"] == 'a"b,c\nbaris dua'
    assert value["kd_unit90"] == "NA"
    assert value["tgl_bukti"] == "2022-03-04T05:06:07Z"
    assert value["entitas"] == "kota alpha"
    assert value["debet"] == "50.0000"
    raw = open(glob.glob(os.path.join(exported, "jurnal", "source_id=keu_a", "*.csv"))[0]).read()
    assert '"a""b,c\nbaris dua"' in raw


def test_text_is_not_trimmed_and_accounts_are_cleaned(exported):
    [rows] = _csv_rows(exported, "contract_register", "keu_b")
    value = dict(zip(rows[0], rows[1]))
    assert value["keperluan"] == "  spasi  "
    assert value["no_rekening"] == "12345 +6"
    assert "tahun" not in rows[0]


def test_rerun_replaces_exactly_the_covered_entities(spark, tmp_path):
    first = write_tables(spark, str(tmp_path / "first"), _rows())
    root = str(tmp_path / "out")
    export.export_reports(Ledger.parquet(spark, first), root, reports=SOME)
    before_b = _csv_rows(root, "journal_register", "keu_b")
    rows = _rows(with_contract_a=False, b_amount=999)
    rows["ta_pemda"][0]["nm_pemda"] = "Pemerintah Kota Baru"
    changed = write_tables(spark, str(tmp_path / "changed"), rows)
    export.export_reports(Ledger.parquet(spark, changed), root, sources=["keu_a"], reports=SOME)
    # Entity B was not rerun: its files keep the old amounts.
    assert _csv_rows(root, "journal_register", "keu_b") == before_b
    # Entity A was renamed: its rows are there once, under the new name.
    [renamed] = _csv_rows(root, "journal_register", "keu_a")
    assert [row[-1] for row in renamed] == ["entitas", "kota baru"]
    # Entity A's contract register became empty: one header-only file remains.
    assert [len(f) for f in _csv_rows(root, "contract_register", "keu_a")] == [1]
    assert len(_csv_rows(root, "contract_register", "keu_b")[0]) == 2
    # A rerun with unchanged input gives the same content, in one file set.
    again = _csv_rows(root, "journal_register", "keu_a")
    export.export_reports(Ledger.parquet(spark, changed), root, sources=["keu_a"], reports=SOME)
    assert _csv_rows(root, "journal_register", "keu_a") == again


REGISTERS = ["disbursement_register", "deposit_register", "contract_payments", "contract_register", "journal_register"]


def _documents():
    """Made-up documents, stored twice or without a number here and there, of one large and one small entity."""
    rows = _rows()
    rows["ta_spm"], rows["ta_sts"] = [], []
    rows["ref_rek_mapping"] = [{**{f"kd_rek_{i}": 1 for i in range(1, 6)}, **acct(CASH)}]
    lines = [{**{f"kd_rek_{i}": 1 for i in range(1, 6)}, "nilai": Decimal(n)} for n in (1, 2)]
    for sid, n_documents in (("keu_a", 12), ("keu_b", 2)):
        for n in [0, *range(n_documents)]:
            number = None if n % 4 == 3 else f"N-{n}"
            key = {"source_id": sid, "tahun": 2022, **UNIT_1}
            rows["ta_jurnalsemuaak"].append({**key, "no_bukti": number, "kd_jurnal": 1, "keterangan": f"teks {n}"})
            rows["ta_jurnalsemuaak_rinc"] += [{"source_id": sid, "tahun": 2022, "no_bukti": number, **acct(CASH),
                                               "debet": Decimal(n), "kredit": Decimal(0)}] * 2
            rows["ta_spm"].append({
                **key, "kd_sub": 1, "no_spm": f"M-{n}", "no_spp": f"P-{n}", "no_sp2d": f"D-{n}", "no_kontrak": number,
                "tgl_spp": dt.datetime(2022, 1, 2), "jn_spm": 4, "uraian": "uraian", "rincian": lines})
            rows["ta_sts"].append({**key, "no_sts": number, "keterangan": "setoran", "rincian": lines})
    return rows


def test_registers_move_documents_once_and_before_they_are_named(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(parts, "ROWS_PER_PART", 5)
    ledger = Ledger.parquet(spark, write_tables(spark, str(tmp_path / "tables"), _documents()))
    plain, dealt = export.report_frames(ledger), export.report_frames(ledger, by_entity=True)
    for report in REGISTERS:
        frame = dealt[report]()
        assert Counter(frame.collect()) == Counter(plain[report]().collect())
        plan = export.csv_layout(report, frame, export.entity_context(ledger))._jdf.queryExecution().executedPlan().toString()
        # Only lists with one row per entity are shuffled besides.
        shuffles = [kind for kind in re.findall(r"- Exchange (.+?), \[plan_id", plan)
                    if not re.fullmatch(r"hashpartitioning\(source_id#\d+, \d+\), ENSURE_REQUIREMENTS", kind)]
        assert len(shuffles) == (2 if report == "journal_register" else 1), shuffles


def test_entities_dealt_over_several_parts_are_written_whole(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(parts, "ROWS_PER_PART", 5)
    ledger = Ledger.parquet(spark, write_tables(spark, str(tmp_path / "tables"), _documents()))
    root = str(tmp_path / "out")
    columns = export.export_reports(ledger, root, reports=["journal_register"])["journal_register"]
    text = export.report_text(spark, root, "journal_register", columns)
    numbers = registers.journal_register_frame(ledger).select("source_id", F.coalesce("no_bukti", F.lit("NA")), "keterangan")
    assert Counter(text.select("source_id", "no_bukti", "keterangan").collect()) == Counter(numbers.collect())
