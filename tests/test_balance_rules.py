"""The twelve balance rules on a hand-computed ledger, and their edge cases.

One unit, fiscal year 2021, one account in each report's slice. Every account
has a debit of 100 and a credit of 30 in the year, opening balances of D 50,
K 20 and 7 with no side, and a final budget of 500; entries of other years,
journal types, revisions and sides must be ignored.
"""

from decimal import Decimal

import pytest

from pundi.plans import balances
from tests.helpers import UNIT_1, acct, chart_rows, legacy, rows_of, write_tables

# One account per report: (report, account codes, legacy code mapped to it).
ACCOUNTS = {
    "balance_assets": (1, 1, 1, 1, 1, 1),
    "balance_liabilities": (2, 1, 1, 1, 1, 1),
    "balance_equity": (3, 1, 1, 1, 1, 1),
    "budget_revenue": (4, 1, 1, 1, 1, 1),
    "budget_expenditure": (5, 1, 1, 1, 1, 1),
    "budget_financing_in": (6, 1, 1, 1, 1, 1),
    "budget_financing_out": (6, 2, 1, 1, 1, 1),
    "budget_financing_surplus": (6, 3, 1, 1, 1, 1),
    "operating_revenue": (7, 1, 1, 1, 1, 1),
    "operating_surplus": (7, 4, 1, 1, 1, 1),
    "operating_expense": (8, 1, 1, 1, 1, 1),
    "operating_deficit": (8, 5, 1, 1, 1, 1),
}
LEGACY = {name: (i + 1, 1, 1, 1, 1) for i, name in enumerate(ACCOUNTS)}

# (anggaran, saldo_thn_lalu, saldo_akhir) by report; None where there is no budget column.
EXPECTED = {
    "balance_assets": (None, 30, 100),
    "balance_liabilities": (None, -30, -100),
    "balance_equity": (None, -30, -100),
    "budget_revenue": (500, -30, -70),
    "budget_expenditure": (500, 30, 70),
    "budget_financing_in": (500, 30, -70),
    "budget_financing_out": (500, 30, 70),
    "budget_financing_surplus": (500, 30, -70),
    "operating_revenue": (None, -30, -70),
    "operating_surplus": (None, -30, -70),
    "operating_expense": (None, 30, 70),
    "operating_deficit": (None, 30, 70),
}

SID = "keu_test"


def _golden_rows():
    headers, lines, opening, budget, mapping = [], [], [], [], []
    docs = [("B1", 2021, 1, "in"), ("B8", 2021, 8, "closing"), ("BN", 2021, None, "untyped"),
            ("B0", 2020, 1, "last year")]
    for no, year, kind, note in docs:
        headers.append({"source_id": SID, "tahun": year, "no_bukti": no, **UNIT_1, "kd_jurnal": kind,
                        "keterangan": note, "posting": True})
    for name, codes in ACCOUNTS.items():
        a = acct(codes)
        lines.append({"source_id": SID, "tahun": 2021, "no_bukti": "B1", **a,
                      "debet": Decimal(100), "kredit": Decimal(0)})
        lines.append({"source_id": SID, "tahun": 2021, "no_bukti": "B1", **a,
                      "debet": Decimal(0), "kredit": Decimal(30)})
        for no, year in [("B8", 2021), ("BN", 2021), ("B0", 2020)]:
            lines.append({"source_id": SID, "tahun": year, "no_bukti": no, **a,
                          "debet": Decimal(999), "kredit": Decimal(0)})
        for side, amount, year in [("D", 50, 2020), ("K", 20, 2020), (None, 7, 2020), ("D", 999, 2021)]:
            opening.append({"source_id": SID, "tahun": year, **UNIT_1, **a, "d_k": side,
                            "saldo": Decimal(amount)})
        lg = legacy(LEGACY[name])
        mapping.append({**lg, **a})
        for rev, amount in [(6, 500), (7, 900)]:
            budget.append({"source_id": SID, "tahun": 2021, "kd_perubahan": rev, **UNIT_1, "kd_sub": 1,
                           **lg, "total": Decimal(amount)})
    return {
        "ta_pemda": [{"source_id": SID, "tahun": 2020, "nm_pemda": "Pemerintah Kota Contoh"},
                     {"source_id": SID, "tahun": 2021, "nm_pemda": "Pemerintah Kota Contoh"}],
        "ref_unit": [{"source_id": SID, **UNIT_1, "kd_unit90": "1.01.01", "nm_unit": "Dinas Contoh"}],
        "ref_rek90": chart_rows(ACCOUNTS.values()),
        "ref_rek_mapping": mapping,
        "ta_jurnalsemuaak": headers,
        "ta_jurnalsemuaak_rinc": lines,
        "ta_saldo_awalak": opening,
        "ta_rask_arsip": budget,
    }


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("golden")), _golden_rows())


@pytest.mark.parametrize("report", sorted(ACCOUNTS))
def test_balance_rule(spark, golden, report):
    rows = rows_of(getattr(balances, report)(spark, golden))
    assert len(rows) == 1, rows
    row = rows[0]
    budget, opening, closing = EXPECTED[report]
    assert row["debet"] == 100 and row["kredit"] == 30
    assert row["saldo_thn_lalu"] == opening
    assert row["saldo_akhir"] == closing
    if budget is None:
        assert "anggaran" not in row
    else:
        assert row["anggaran"] == budget
    assert row["nm_unit"] == "Dinas Contoh"
    assert row["nm_rek90_6"] == "Akun " + ".".join(map(str, ACCOUNTS[report]))


def test_slices_are_disjoint(spark, golden):
    keys = []
    for report in ACCOUNTS:
        keys += [tuple(r[f"kd_rek90_{i}"] for i in range(1, 7))
                 for r in rows_of(getattr(balances, report)(spark, golden))]
    assert len(keys) == len(set(keys)) == len(ACCOUNTS)


def test_report_columns(spark, golden):
    plain = getattr(balances, "balance_assets")(spark, golden).columns
    budget = getattr(balances, "budget_revenue")(spark, golden).columns
    assert plain[-4:] == ["saldo_thn_lalu", "debet", "kredit", "saldo_akhir"]
    assert budget[-5:] == ["anggaran", "saldo_thn_lalu", "debet", "kredit", "saldo_akhir"]
    assert plain[:6] == ["source_id", "kd_urusan", "kd_bidang", "kd_unit", "kd_unit90", "nm_unit"]


def test_budget_without_final_revision_is_zero(spark, tmp_path):
    rows = _golden_rows()
    rows["ta_rask_arsip"] = [r for r in rows["ta_rask_arsip"] if r["kd_perubahan"] != 6]
    folder = write_tables(spark, str(tmp_path), rows)
    out = rows_of(balances.budget_revenue(spark, folder))
    assert [r["anggaran"] for r in out] == [0]


def test_budget_only_key_appears_with_zero_measures(spark, tmp_path):
    rows = _golden_rows()
    other = (5, 2, 1, 1, 1, 1)
    rows["ref_rek_mapping"].append({**legacy((9, 9, 9, 9, 9)), **acct(other)})
    rows["ta_rask_arsip"].append({"source_id": SID, "tahun": 2021, "kd_perubahan": 6, **UNIT_1, "kd_sub": 1,
                                  **legacy((9, 9, 9, 9, 9)), "total": Decimal(10)})
    folder = write_tables(spark, str(tmp_path), rows)
    out = {r["kd_rek90_2"]: r for r in rows_of(balances.budget_expenditure(spark, folder))}
    assert out[2]["anggaran"] == 10 and out[2]["debet"] == 0 and out[2]["saldo_akhir"] == 0
    assert out[2]["nm_rek90_6"] is None
    assert all(r["kd_rek90_2"] != 2 for r in rows_of(balances.balance_assets(spark, folder)))


def test_one_legacy_code_mapped_to_two_accounts_counts_for_each(spark, tmp_path):
    rows = _golden_rows()
    twin = (5, 1, 1, 1, 1, 2)
    rows["ref_rek_mapping"].append({**legacy(LEGACY["budget_expenditure"]), **acct(twin)})
    folder = write_tables(spark, str(tmp_path), rows)
    out = rows_of(balances.budget_totals(spark, folder), ["kd_rek90_6"])
    spending = [r for r in out if r["kd_rek90_1"] == 5]
    assert [(r["kd_rek90_6"], r["anggaran"]) for r in spending] == [(1, 500), (2, 500)]


def test_null_unit_keys_meet_in_one_row(spark, tmp_path):
    rows = _golden_rows()
    no_unit = {"kd_urusan": 1, "kd_bidang": 1, "kd_unit": None}
    a = acct(ACCOUNTS["balance_assets"])
    rows["ta_jurnalsemuaak"].append({"source_id": SID, "tahun": 2021, "no_bukti": "BX", **no_unit,
                                     "kd_jurnal": 1, "keterangan": "x"})
    rows["ta_jurnalsemuaak_rinc"].append({"source_id": SID, "tahun": 2021, "no_bukti": "BX", **a,
                                          "debet": Decimal(5), "kredit": Decimal(0)})
    rows["ta_saldo_awalak"].append({"source_id": SID, "tahun": 2020, **no_unit, **a, "d_k": "D",
                                    "saldo": Decimal(3)})
    folder = write_tables(spark, str(tmp_path), rows)
    out = [r for r in rows_of(balances.balance_assets(spark, folder)) if r["kd_unit"] is None]
    assert len(out) == 1
    assert (out[0]["saldo_thn_lalu"], out[0]["debet"], out[0]["saldo_akhir"]) == (3, 5, 8)
    assert out[0]["nm_unit"] is None


def test_side_flags_compare_exactly(spark, tmp_path):
    rows = _golden_rows()
    a = acct(ACCOUNTS["balance_assets"])
    for flag in ["d", "K "]:
        rows["ta_saldo_awalak"].append({"source_id": SID, "tahun": 2020, **UNIT_1, **a, "d_k": flag,
                                        "saldo": Decimal(1)})
    folder = write_tables(spark, str(tmp_path), rows)
    out = rows_of(balances.opening_balances(spark, folder))
    assets = [r for r in out if r["kd_rek90_1"] == 1][0]
    # D 50 - K 20 - other flags 2; towards K: 20 - 50 - 2.
    assert (assets["opening_d"], assets["opening_k"]) == (28, -32)
