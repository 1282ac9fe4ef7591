"""Streams fed in waves, with restarts, end equal to the batch results."""

import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import functions as F

from pundi.plans.balances import journal_movements_frame, trial_balance_frame
from pundi.sources import Ledger
from pundi.streaming import corrections, disbursements, movements, refresh, store
from tests.helpers import UNIT_1, acct, legacy, rows_of, table_schema, write_tables

SID = "keu_s"
KEY = ["source_id", "kd_urusan", "kd_bidang", "kd_unit", *[f"kd_rek90_{i}" for i in range(1, 7)]]


def _journal():
    headers = [
        {"source_id": SID, "tahun": 2022, "no_bukti": "A", **UNIT_1, "kd_jurnal": 1, "keterangan": "a"},
        {"source_id": SID, "tahun": 2022, "no_bukti": "A", **UNIT_1, "kd_jurnal": 1, "keterangan": "a"},
        {"source_id": SID, "tahun": 2022, "no_bukti": "B", "kd_urusan": 2, "kd_bidang": 1, "kd_unit": 1,
         "kd_jurnal": 1, "keterangan": "b"},
        {"source_id": SID, "tahun": 2022, "no_bukti": "C", **UNIT_1, "kd_jurnal": 8, "keterangan": "closing"},
        {"source_id": SID, "tahun": 2021, "no_bukti": "A", **UNIT_1, "kd_jurnal": 1, "keterangan": "old"},
    ]
    lines = []
    for no, d, k in [("A", 10, 0), ("A", 0, 4), ("B", 7, 0), ("B", None, 3), ("C", 99, 0), ("a", 5, 0)]:
        lines.append({"source_id": SID, "tahun": 2022, "no_bukti": no, **acct((1, 1, 1, 3, 1, 1)),
                      "debet": None if d is None else Decimal(d), "kredit": Decimal(k)})
    lines.append({"source_id": SID, "tahun": 2021, "no_bukti": "A", **acct((5, 1, 1, 1, 1, 1)),
                  "debet": Decimal(1), "kredit": Decimal(0)})
    return {
        "ta_pemda": [{"source_id": SID, "tahun": 2022, "nm_pemda": "Pemerintah Kota S"}],
        "ta_jurnalsemuaak": headers,
        "ta_jurnalsemuaak_rinc": lines,
    }


def _frame(spark, name, rows):
    return spark.createDataFrame([tuple(r.get(c.split(" ")[0]) for c in table_schema(name).split(", "))
                                  for r in rows], table_schema(name))


def test_stream_of_headers_and_lines_equals_batch(spark, tmp_path, monkeypatch):
    data = _journal()
    folder = write_tables(spark, str(tmp_path / "tables"), data)
    expected = rows_of(journal_movements_frame(Ledger.parquet(spark, folder)), KEY)
    h_in, l_in = str(tmp_path / "in" / "h"), str(tmp_path / "in" / "l")
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    headers = data["ta_jurnalsemuaak"]
    lines = data["ta_jurnalsemuaak_rinc"]
    ta_pemda = _frame(spark, "ta_pemda", data["ta_pemda"])
    # Lines first, their headers one wave later; the last wave repeats nothing.
    waves = [([], lines[:3]), (headers[:2], lines[3:]), (headers[2:], []), ([], [])]
    for new_headers, new_lines in waves:
        _frame(spark, "ta_jurnalsemuaak_rinc", new_lines).write.mode("append").parquet(l_in)
        _frame(spark, "ta_jurnalsemuaak", new_headers).write.mode("append").parquet(h_in)
        schema_h = _frame(spark, "ta_jurnalsemuaak", []).schema
        schema_l = _frame(spark, "ta_jurnalsemuaak_rinc", []).schema
        query = movements.start_movements(spark.readStream.schema(schema_h).parquet(h_in),
                                          spark.readStream.schema(schema_l).parquet(l_in),
                                          out, ckpt, available_now=True)
        query.awaitTermination()
        # No state store, whose memory would grow with the journal.
        assert query.lastProgress is None or query.lastProgress["stateOperators"] == []
    got = rows_of(movements.current_movements(spark, out, ta_pemda), KEY)
    assert got == expected
    # A batch repeated after a failure, and a snapshot of the stored parts, count nothing twice.
    monkeypatch.setattr(movements, "SNAPSHOT_EVERY", 2)
    for batch_id in [0, 1, 1, 2]:
        frames = [_frame(spark, name, rows) for name, rows in zip(["ta_jurnalsemuaak", "ta_jurnalsemuaak_rinc"], waves[batch_id])]
        movements.add_parts(movements.journal_parts(*frames), batch_id, f"{out}-repeated")
    assert rows_of(movements.current_movements(spark, f"{out}-repeated", ta_pemda), KEY) == expected
    # Header A is stored twice, so its lines count twice: 2 * (10 - 4).
    unit1 = [r for r in got if r["kd_urusan"] == 1][0]
    assert (unit1["debet"], unit1["kredit"]) == (20, 8)
    # Documents of another year are there when the entity's fiscal year changes.
    data["ta_pemda"][0]["tahun"] = 2021
    other_year = Ledger.parquet(spark, write_tables(spark, str(tmp_path / "other"), data))
    assert rows_of(movements.current_movements(spark, out, other_year.ta_pemda), KEY) == rows_of(
        journal_movements_frame(other_year), KEY)


def test_store_survives_repeated_batches_and_snapshots(spark, tmp_path):
    out = str(tmp_path / "store")

    def merge(rows):
        return rows.groupBy("k").agg(F.max_by("v", store.BATCH).alias("v"))

    for batch_id in [0, 1, 1, 2, 2, 3, 4, 5, 5, 6, 7, 7, 8]:
        changed = spark.createDataFrame([(batch_id % 4, batch_id), (100 + batch_id, batch_id)], "k long, v long")
        store.add_batch(changed, batch_id, out, merge, every=3)
        want = {b % 4: b for b in range(batch_id + 1)} | {100 + b: b for b in range(batch_id + 1)}
        assert {r.k: r.v for r in merge(store.read_rows(spark, out)).collect()} == want
    assert len([name for name in os.listdir(out) if name.startswith("part=")]) == 4


def test_replaced_and_withdrawn_versions_are_taken_back(spark, tmp_path):
    item = "struct<" + ",".join(f"kd_rek90_{i}:int" for i in range(1, 7)) + ",debet:decimal(19,4),kredit:decimal(19,4)>"
    schema = ("source_id string, tahun int, no_bukti string, versi int, aksi string, kd_urusan int, kd_bidang int, "
              f"kd_unit int, kd_jurnal int, rincian array<{item}>")

    def sent(no, version, action, amount):
        return (SID, 2022, no, version, action, 1, 1, 1, 1, [(1, 1, 1, 3, 1, 1, Decimal(amount), None)] if amount else None)

    waves = [([sent("A", 1, "simpan", 5), sent("B", 2, "simpan", 3)], (8, 2)),
             ([sent("A", 2, "simpan", 7), sent("B", 1, "simpan", 99)], (10, 2)),
             ([sent("A", 2, "simpan", 7), sent("B", 3, "hapus", 0)], (7, 1)),
             ([sent("A", 3, "hapus", 0)], None)]
    incoming, out, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    for rows, expected in waves:
        spark.createDataFrame(rows, schema).write.mode("append").parquet(incoming)
        corrections.start_corrections(spark.readStream.schema(schema).parquet(incoming), out, ckpt, available_now=True,
                                      snapshot_every=2).awaitTermination()
        got = [(r.debet, r.n_documents) for r in corrections.current_totals(spark, out).collect()]
        assert got == ([expected] if expected else [])


def test_disbursement_stream_counts_documents_once_and_every_copy(spark, tmp_path):
    day = dt.datetime(2022, 5, 1, 10)
    line = [{**legacy((1, 1, 1, 1, 1)), "nilai": Decimal(5)}]
    base = {"source_id": SID, "tahun": 2022, "no_spp": "P", "no_sp2d": "S", **UNIT_1, "kd_sub": 1,
            "jn_spm": 1, "uraian": "u", "tgl_spp": day}
    docs = [
        {**base, "no_spm": "M1", "tgl_sp2d": day, "rincian": line},
        {**base, "no_spm": "M1", "tgl_sp2d": day, "rincian": line},
        {**base, "no_spm": "M2", "tgl_sp2d": day, "rincian": None},
        {**base, "no_spm": "M3", "tgl_sp2d": day - dt.timedelta(days=40), "rincian": line},
        {**base, "no_spm": "M4", "no_sp2d": None, "tgl_sp2d": day, "rincian": line},
    ]
    incoming, out, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    schema = _frame(spark, "ta_spm", []).schema
    for wave in [docs[:1], docs[1:3], docs[3:], []]:
        _frame(spark, "ta_spm", wave).write.mode("append").parquet(incoming)
        disbursements.start_disbursements(spark.readStream.schema(schema).parquet(incoming), out, ckpt,
                                          available_now=True).awaitTermination()
    got = {(r["tanggal"].isoformat(), r["n_documents"], r["nilai"])
           for r in rows_of(disbursements.current_daily_totals(spark, out))}
    assert got == {("2022-05-01", 2, Decimal("10.0000")), ("2022-03-22", 1, Decimal("5.0000"))}


def test_refresh_merges_changed_documents_only(spark, tmp_path):
    data = _journal()
    other = "keu_t"
    data["ta_pemda"].append({"source_id": other, "tahun": 2022, "nm_pemda": "Pemerintah Kota T"})
    data["ta_saldo_awalak"] = [{"source_id": other, "tahun": 2021, **UNIT_1, **acct((1, 1, 1, 3, 1, 1)),
                                "d_k": "D", "saldo": Decimal(3)}]
    store = str(tmp_path / "store")

    def run(number, folder):
        ledger = Ledger.parquet(spark, write_tables(spark, str(tmp_path / folder), data))
        changed = {(r.source_id, r.tahun, r.no_bukti) for r in refresh.changed_documents(ledger, store, number).collect()}
        for _ in range(2):  # A run repeated after a failure gives the same.
            refresh.refresh_trial_balance(ledger, store, number)
            got = refresh.read_balance(spark, store, ledger.ta_pemda)
            assert rows_of(got, KEY) == rows_of(trial_balance_frame(ledger).select(*got.columns), KEY)
        return changed, {r["source_id"] for r in rows_of(got, KEY)}

    assert run(0, "full")[1] == {SID, other}
    assert run(1, "again")[0] == set()
    # Entity T loses its only input; one line of document B changes, one copy of header A goes.
    data["ta_saldo_awalak"] = []
    data["ta_jurnalsemuaak_rinc"][2]["debet"] = Decimal(8)
    data["ta_jurnalsemuaak"].pop(0)
    changed, left = run(2, "changed")
    assert changed == {(SID, 2022, "journal A"), (SID, 2022, "journal B"), (other, 2022, "opening 1.1.1.1.1.1.3.1.1")}
    assert left == {SID}
    assert run(3, "at last")[0] == set()


def test_a_wave_delivered_again_changes_nothing(spark, tmp_path):
    schema = ("source_id string, tahun int, no_bukti string, versi int, aksi string, kd_urusan int, kd_bidang int, kd_unit int, "
              "kd_jurnal int, rincian array<struct<" + ",".join(f"kd_rek90_{i}:int" for i in range(1, 7))
              + ",debet:decimal(19,4),kredit:decimal(19,4)>>")

    def wave(number, *versions):
        rows = [(SID, 2022, "A", version, "simpan", 1, 1, 1, 1, [(1, 1, 1, 3, 1, 1, Decimal(amount), None)]) for version, amount in versions]
        changes = corrections.add_wave(spark.createDataFrame(rows, schema), number, str(tmp_path / "out"))
        return [(r.debet, r.n_documents, r.closing) for r in changes.collect()]

    assert wave(0, (2, 5)) == [(5, 1, 5)]
    # An older version that arrives late changes nothing, nor does the same version again.
    assert wave(1, (1, 9)) == [] and wave(2, (2, 5)) == []
    assert wave(3, (3, 7), (2, 5)) == [(2, 0, 7)] and wave(3, (3, 7), (2, 5)) == [(2, 0, 7)]
    assert [r.debet for r in corrections.current_totals(spark, str(tmp_path / "out")).collect()] == [7]
