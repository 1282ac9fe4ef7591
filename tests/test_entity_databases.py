"""Documents and payees of the entity databases, on small made-up rows."""

from decimal import Decimal

from pundi.sources import entity_databases


def test_payees_are_grouped_through_chains(spark):
    # Made-up account and tax numbers.
    rows = [("1-1", "9.9"), ("11", "88"), ("22", "8-8"), ("33", "-"), (None, None), ("22", None), ("99", None)]
    found = {(r.jenis, r.nomor): (r.kelompok, r.n_members, r.n_rows) for r in entity_databases.identity_groups(
        spark.createDataFrame(rows, "rek_penerima string, npwp string")).collect()}
    one = ("npwp:88", 4)
    assert found == {("rekening", "11"): (*one, 2), ("rekening", "22"): (*one, 2), ("npwp", "99"): (*one, 1),
                     ("npwp", "88"): (*one, 2), ("rekening", "33"): ("rekening:33", 1, 1),
                     ("rekening", "99"): ("rekening:99", 1, 1)}


def test_documents_are_nested_and_strays_set_aside(spark, tmp_path):
    headers = spark.createDataFrame([("spm", "a", 2022, "1", "x"), ("spm", "a", 2022, "1", "x"), ("sts", "a", 2022, None, "y")],
                                    "jenis string, source_id string, tahun int, nomor string, uraian string")
    details = spark.createDataFrame(
        [("spm", "a", 2022, "1", "baris", Decimal(5)), ("spm", "a", 2022, "1", "tautan", None),
         ("spm", "a", 2022, "1 ", "baris", Decimal(7)), ("sts", "a", 2022, None, "baris", Decimal(2))],
        "jenis string, source_id string, tahun int, nomor string, bagian string, nilai decimal(19,4)")
    root = str(tmp_path / "documents")
    entity_databases.import_documents(headers, details, root)
    nested = sorted((r.jenis, r.copy, len(r.lines), len(r.links)) for r in spark.read.parquet(f"{root}/documents").collect())
    assert nested == [("spm", 0, 1, 1), ("spm", 1, 1, 1), ("sts", 0, 0, 0)]
    assert {r.nilai for r in spark.read.parquet(f"{root}/unmatched").collect()} == {Decimal(7), Decimal(2)}
    counts = {(r.jenis, r.nomor): (r.n_headers, r.n_lines, r.n_links, r.nilai)
              for r in entity_databases.imported_rows(spark, root).collect()}
    assert counts == {("spm", "1"): (2, 1, 1, 5), ("spm", "1 "): (0, 1, 0, 7), ("sts", None): (1, 1, 0, 2)}
