"""Column expressions: cleaning, labels, currency text and side signs."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from pundi.functions import entity_folder, entity_label, rupiah, signed_towards, strip_punctuation


def _one(spark, expr, value, kind="string"):
    df = spark.createDataFrame([(value,)], f"v {kind}")
    return df.select(expr(F.col("v")).alias("out")).first()["out"]


@pytest.mark.parametrize("raw, clean", [
    ("001-2.3/4_ +5", "001234 +5"),
    ("12.34$56", "1234$56"),
    ("'0012' \"34\"", "0012 34"),
    ("tanpa", "tanpa"),
    (None, None),
])
def test_strip_punctuation_keeps_spaces_and_symbols(spark, raw, clean):
    assert _one(spark, strip_punctuation, raw) == clean


@pytest.mark.parametrize("name, label, folder", [
    ("Pemerintah Kabupaten Contoh", "kabupaten contoh", "kabupaten_contoh"),
    ("PEMERINTAH KOTA  BARU", "kota  baru", "kota__baru"),
    ("Contoh", None, None),
    (" Awal Spasi", "awal spasi", "awal_spasi"),
])
def test_entity_label_and_folder(spark, name, label, folder):
    assert _one(spark, entity_label, name) == label
    assert _one(spark, lambda c: entity_folder(entity_label(c)), name) == folder


@pytest.mark.parametrize("amount, text", [
    ("1234.5", "Rp1,234.50"),
    ("-1234.5", "-Rp1,234.50"),
    ("0", "Rp0.00"),
    ("0.005", "Rp0.01"),
    ("-0.005", "-Rp0.01"),
    ("2.345", "Rp2.35"),
    ("-0.004", "Rp0.00"),
    ("1234567.891", "Rp1,234,567.89"),
    (None, None),
])
def test_rupiah_rounds_half_away_from_zero(spark, amount, text):
    value = None if amount is None else Decimal(amount)
    assert _one(spark, rupiah, value, "decimal(38,4)") == text


def test_signed_towards_keeps_null_flag_null(spark):
    df = spark.createDataFrame([("D", Decimal(5)), ("K", Decimal(5)), ("d", Decimal(5)), (None, Decimal(5))],
                               "d_k string, saldo decimal(19,4)")
    out = [r[0] for r in df.select(signed_towards(F.col("d_k"), F.col("saldo"), "D")).collect()]
    assert out == [5, -5, -5, None]
