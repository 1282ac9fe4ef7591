"""Required columns and types of the twelve finance tables.

Table and column names are those of the source finance databases; they are
the contract with existing data and with consumers of the exported CSV files.
Extra columns are allowed and kept; a missing or mistyped required column
fails the run before any data is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import DecimalType

UNIT = ["kd_urusan", "kd_bidang", "kd_unit"]
ACCT = [f"kd_rek90_{i}" for i in range(1, 7)]
NAMES = [f"nm_rek90_{i}" for i in range(1, 7)]
LEGACY = [f"kd_rek_{i}" for i in range(1, 6)]
CONTRA = [f"kd_lwn_{i}" for i in range(1, 7)]
CONTRA_NAMES = [f"nm_lwn_{i}" for i in range(1, 7)]

# Money in the source databases and in every summed output.
SOURCE_MONEY = DecimalType(19, 4)
MONEY = DecimalType(38, 4)

_INT = "int"
_STR = "string"
_TS = "timestamp_ntz"
_BOOL = "boolean"
_MONEY = "decimal(19,4)"
_LINES = "array<struct<kd_rek_1:int,kd_rek_2:int,kd_rek_3:int,kd_rek_4:int,kd_rek_5:int,nilai:decimal(19,4)>>"
_ADDENDA = ("array<struct<no_addendum:string,tgl_addendum:timestamp_ntz,keperluan:string,"
            "waktu:string,nilai:decimal(19,4)>>")


def _cols(names, kind):
    return [(n, kind) for n in names]


REQUIRED: dict[str, list[tuple[str, str]]] = {
    "ta_pemda": [("source_id", _STR), ("tahun", _INT), ("nm_pemda", _STR)],
    "ref_unit": [("source_id", _STR), *_cols(UNIT, _INT), ("kd_unit90", _STR), ("nm_unit", _STR)],
    "ref_rek90": [("tingkat", _INT), *_cols(ACCT, _INT), ("nm_rek90", _STR), ("saldonorm", _STR)],
    "ref_rek_mapping": [*_cols(LEGACY, _INT), *_cols(ACCT, _INT)],
    "ref_kode": [("jenis", _STR), ("kode", _INT), ("nama", _STR)],
    "ta_jurnalsemuaak": [
        ("source_id", _STR), ("tahun", _INT), ("no_bukti", _STR), *_cols(UNIT, _INT),
        ("tgl_bukti", _TS), ("no_bku", _INT), ("keterangan", _STR), ("kd_jurnal", _INT),
        ("posting", _BOOL), ("posting_skpkd", _BOOL)],
    "ta_jurnalsemuaak_rinc": [
        ("source_id", _STR), ("tahun", _INT), ("no_bukti", _STR), *_cols(ACCT, _INT),
        *_cols(CONTRA, _INT), ("debet", _MONEY), ("kredit", _MONEY)],
    "ta_saldo_awalak": [
        ("source_id", _STR), ("tahun", _INT), *_cols(UNIT, _INT), *_cols(ACCT, _INT),
        ("d_k", _STR), ("saldo", _MONEY)],
    "ta_rask_arsip": [
        ("source_id", _STR), ("tahun", _INT), ("kd_perubahan", _INT), *_cols(UNIT, _INT),
        ("kd_sub", _INT), *_cols(LEGACY, _INT), ("total", _MONEY)],
    "ta_spm": [
        ("source_id", _STR), ("tahun", _INT), ("no_spm", _STR), ("no_spp", _STR),
        ("no_sp2d", _STR), *_cols(UNIT, _INT), ("kd_sub", _INT), ("tgl_spp", _TS),
        ("tgl_spm", _TS), ("tgl_sp2d", _TS), ("jn_spm", _INT), ("jns_tagihan", _INT),
        ("no_kontrak", _STR), ("no_spj", _STR), ("no_tagihan", _STR), ("tgl_tagihan", _TS),
        ("realisasi_fisik", "decimal(5,2)"), ("uraian", _STR), ("nm_penerima", _STR),
        ("alamat_penerima", _STR), ("bank_penerima", _STR), ("rek_penerima", _STR),
        ("npwp", _STR), ("rincian", _LINES)],
    "ta_sts": [
        ("source_id", _STR), ("tahun", _INT), ("no_sts", _STR), *_cols(UNIT, _INT),
        ("tgl_sts", _TS), ("keterangan", _STR), ("rincian", _LINES)],
    "ta_kontrak": [
        ("source_id", _STR), ("tahun", _INT), ("no_kontrak", _STR), *_cols(UNIT, _INT),
        ("kd_sub", _INT), ("tgl_kontrak", _TS), ("keperluan", _STR), ("waktu", _STR),
        ("nilai", _MONEY), ("nm_perusahaan", _STR), ("bentuk", _STR), ("alamat", _STR),
        ("nm_pemilik", _STR), ("npwp", _STR), ("nm_bank", _STR), ("nm_rekening", _STR),
        ("no_rekening", _STR), ("addendum", _ADDENDA)],
}

TABLES = list(REQUIRED)

# Tables whose rows belong to one entity database; the rest are shared lookups.
PER_ENTITY = [t for t, cols in REQUIRED.items() if cols[0][0] == "source_id"]


class SchemaError(ValueError):
    """A table lacks a required column or stores it with another type."""


def _type_name(kind: str) -> str:
    # Parquet files written by other engines may carry zone-aware timestamps;
    # both kinds hold wall-clock dates in these tables, so both are accepted.
    return kind.replace("timestamp_ntz", "timestamp").replace(" ", "")


def validate(df: DataFrame, table: str) -> DataFrame:
    """Check ``df`` against the required columns of ``table``; return it unchanged."""
    fields = {f.name: f.dataType for f in df.schema.fields}
    missing = [name for name, _ in REQUIRED[table] if name not in fields]
    if missing:
        raise SchemaError(f"{table}: missing required columns {missing}")
    wrong = [
        f"{name} is {fields[name].simpleString()}, expected {kind}"
        for name, kind in REQUIRED[table]
        if _type_name(fields[name].simpleString()) != _type_name(kind)
    ]
    if wrong:
        raise SchemaError(f"{table}: " + "; ".join(wrong))
    return df
