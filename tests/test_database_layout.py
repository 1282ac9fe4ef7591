"""Reports straight from the entity databases' own tables, each entity with its own lookups."""

from decimal import Decimal

import pytest

from pundi.plans import balances, registers
from pundi.sources import Ledger
from pundi.sources.database_layout import report_table
from pundi.sources.schemas import TABLES

UNIT = "kd_urusan int, kd_bidang int, kd_unit int"
LEGACY = ", ".join(f"kd_rek_{i} int" for i in range(1, 6))
ACCT = ", ".join(f"kd_rek90_{i} int" for i in range(1, 7))
CONTRA = ", ".join(f"kd_lwn_{i} int" for i in range(1, 7))
U, CODE, CASH, OTHER = (1, 1, 1), (5, 1, 1, 1, 1), (1, 1, 1, 1, 1, 1), (1, 1, 1, 1, 1, 2)

# Two made-up databases, "a" and "b", with the tables they keep. Their charts
# name the same account differently, and only "a" has two accounts for a legacy code.
DATABASES = {
    "ta_pemda": ("tahun int, nm_pemda string", [("a", 2022, "Kota A"), ("b", 2022, "Kota B")]),
    "ref_unit": (f"{UNIT}, kd_unit90 string, nm_unit string", [("a", *U, "1.01", "Dinas A"), ("b", *U, "1.01", "Dinas B")]),
    "ref_rek_mapping": (f"{LEGACY}, {ACCT}", [("a", *CODE, *CASH), ("a", *CODE, *OTHER), ("b", *CODE, *CASH)]),
    "ref_jenis_spm": ("jn_spm int, nm_jn_spm string", [("a", 1, "UP"), ("b", 1, "LS")]),
    "ref_jenis_tagihan": ("jns_tagihan int, nm_tagihan string", [("b", 1, "Termin")]),
    "ref_jurnal": ("kd_jurnal int, nm_jurnal string", [("a", 1, "Umum A"), ("b", 1, "Umum B")]),
    "ta_jurnalsemuaak": (f"tahun int, no_bukti string, {UNIT}, tgl_bukti timestamp_ntz, no_bku int, keterangan string, "
                         "kd_jurnal int, posting boolean, posting_skpkd boolean",
                         [(s, 2022, "J1", *U, None, 1, "x", 1, True, False) for s in "ab"]),
    "ta_jurnalsemuaak_rinc": (f"tahun int, no_bukti string, {ACCT}, {CONTRA}, debet decimal(19,4), kredit decimal(19,4)",
                              [(s, 2022, "J1", *CASH, *CASH, Decimal(9), Decimal(0)) for s in "ab"]),
    "ta_saldo_awalak": (f"tahun int, {UNIT}, {ACCT}, d_k string, saldo decimal(19,4)", []),
    "ta_rask_arsip": (f"tahun int, kd_perubahan int, {UNIT}, kd_sub int, {LEGACY}, total decimal(19,4)", []),
    "ta_sp2d": ("tahun int, no_sp2d string, no_spm string, tgl_sp2d timestamp_ntz",
                [("a", 2022, "D1", "M1", None), ("a", 2022, "D2", "M1", None), ("b", 2022, "D1", "M1", None), ("b", 2022, "D9", None, None)]),
    "ta_spm": (f"tahun int, no_spm string, {UNIT}, tgl_spm timestamp_ntz, jn_spm int, uraian string, nm_penerima string, "
               "bank_penerima string, rek_penerima string, npwp string",
               [(s, 2022, number, *U, None, 1, "pay", "CV", "Bank", "1-2", None) for s in "ab" for number in ("M1", "M2", None)]),
    "ta_spm_rinc": (f"tahun int, no_spm string, {LEGACY}, nilai decimal(19,4)",
                    [(s, 2022, number, *CODE, Decimal(5)) for s in "ab" for number in ("M1", "M1", "M2", None)]),
    "ta_spp": (f"tahun int, no_spp string, {UNIT}, kd_sub int, tgl_spp timestamp_ntz, uraian string, no_spj string, "
               "no_tagihan string, tgl_tagihan timestamp_ntz, jns_tagihan int, realisasi_fisik decimal(5,2), nm_penerima string, "
               "alamat_penerima string, bank_penerima string, rek_penerima string, npwp string",
               [("b", 2022, "P1", *U, 1, None, "request", None, None, None, 1, None, "CV", None, None, "3.4", None)]),
    "ta_spp_rinc": (f"tahun int, no_spp string, {UNIT}, kd_sub int, {LEGACY}, nilai decimal(19,4)",
                    [("b", 2022, "P1", *U, 1, *CODE, Decimal(3)), ("b", 2022, "P1", *U, 2, *CODE, Decimal(4))]),
    "ta_spp_kontrak": ("tahun int, no_spp string, no_kontrak string", [("b", 2022, "P1", "K1"), ("b", 2022, "P2", "K1")]),
    "ta_sts": (f"tahun int, no_sts string, {UNIT}, tgl_sts timestamp_ntz, keterangan string", [("a", 2022, "S1", *U, None, "in")]),
    "ta_sts_rinc": (f"tahun int, no_sts string, {LEGACY}, nilai decimal(19,4)", [("a", 2022, "S1", *CODE, Decimal(2))]),
    "ta_kontrak": (f"tahun int, no_kontrak string, {UNIT}, tgl_kontrak timestamp_ntz, keperluan string, waktu string, "
                   "nilai decimal(19,4), nm_perusahaan string, bentuk string, alamat string, nm_pemilik string, npwp string, "
                   "nm_bank string, nm_rekening string, no_rekening string",
                   [("b", 2022, "K1", *U, None, "road", "90", Decimal(100), *[None] * 8)]),
    "ta_kontrak_addendum": ("tahun int, no_kontrak string, no_addendum string, tgl_addendum timestamp_ntz, keperluan string, "
                            "waktu string, nilai decimal(19,4)", [("b", 2022, "K1", "A1", None, None, "120", None)]),
}
for _level in range(1, 7):
    _codes = ", ".join(f"kd_rek90_{i} int" for i in range(1, _level + 1))
    DATABASES[f"ref_rek90_{_level}"] = (
        f"{_codes}, nm_rek90_{_level} string" + (", saldonorm string" if _level == 3 else ""),
        [(s, *CASH[:_level], f"{s.upper()}{_level}", *(["D" if s == "a" else "K"] if _level == 3 else [])) for s in "ab"])


@pytest.fixture(scope="module")
def ledger(spark):
    frames = {name: spark.createDataFrame(rows, f"source_id string, {columns}") for name, (columns, rows) in DATABASES.items()}
    return Ledger(spark, lambda name: report_table(frames.__getitem__, name))


def test_all_report_tables_have_the_required_columns(ledger):
    for name in TABLES:
        assert ledger.table(name).columns[0]


def test_each_entity_has_its_own_names(ledger):
    rows = {r.source_id: (r.nm_unit, r.nm_rek90_1, r.nm_rek90_6, r.saldonorm, r.saldo_akhir)
            for r in balances.balance_assets_frame_for(ledger).collect()}
    assert rows == {"a": ("Dinas A", "A1", "A6", "D", 9), "b": ("Dinas B", "B1", "B6", "K", 9)}
    journal = {(r.source_id, r.nm_jurnal, r.nm_lwn_6, r.normal_y) for r in registers.journal_register_frame(ledger).collect()}
    assert journal == {("a", "Umum A", "A6", "D"), ("b", "Umum B", "B6", "K")}


def test_disbursements_follow_each_entity_s_crosswalk(ledger):
    rows = sorted((r.source_id, r.no_sp2d, r.kd_rek90_6 or 0, r.nm_jn_spm or "", r.rek_penerima or "", r.nilai or 0)
                  for r in registers.disbursement_register_frame(ledger).collect())
    # Each disbursement of an order takes all its lines; "a" maps the code to two accounts; one has no order.
    assert rows == [("a", "D1", 1, "UP", "12", 10), ("a", "D1", 2, "UP", "12", 10), ("a", "D2", 1, "UP", "12", 10),
                    ("a", "D2", 2, "UP", "12", 10), ("b", "D1", 1, "LS", "12", 10), ("b", "D9", 0, "", "", 0)]


def test_contract_payments_take_the_request_whose_sub_unit_agrees(ledger):
    rows = sorted((r.no_spp, r.nilai or 0, r.uraian or "", r.nm_tagihan or "") for r in registers.contract_payments_frame(ledger).collect())
    assert rows == [("P1", 3, "request", "Termin"), ("P1", 4, "", ""), ("P2", 0, "", "")]


def test_deposits_and_contracts(ledger):
    assert {(r.no_sts, r.kd_rek90_6, r.nilai) for r in registers.deposit_register_frame(ledger).collect()} == {("S1", 1, 2), ("S1", 2, 2)}
    contract = registers.contract_register_frame(ledger).first()
    assert (contract.no_addendum, contract.keperluan, contract.waktu, contract.nilai) == ("A1", "road", "120", 100)
