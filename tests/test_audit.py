"""Audit operators on small made-up rows, and approximate views against exact figures."""

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F

from pundi.functions import strip_punctuation
from pundi.operators.running import running_total
from pundi.plans import analytics, audit, export, registers
from pundi.sources import Ledger, bucketed
from tests.helpers import UNIT_1, data_dir, duckdb_rows


def test_headers_and_lines_meet_without_a_shuffle(spark, tmp_path):
    ledger = Ledger.parquet(spark, data_dir("sf0.001"))
    names = bucketed.store_journal(ledger, str(tmp_path), "journal_test", 4)
    stored = bucketed.bucketed_ledger(ledger, names)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        pairs = stored.ta_jurnalsemuaak.join(stored.ta_jurnalsemuaak_rinc, ["source_id", "tahun", "no_bukti"])
        plain = ledger.ta_jurnalsemuaak.join(ledger.ta_jurnalsemuaak_rinc, ["source_id", "tahun", "no_bukti"])
        plans = [df._jdf.queryExecution().executedPlan().toString() for df in (pairs, plain)]
        assert "Exchange" not in plans[0] and "Exchange" in plans[1]
        assert pairs.count() == plain.count() > 0
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        for name in names.values():
            spark.sql(f"DROP TABLE {name}")


def test_running_totals_of_a_group_over_many_partitions(spark):
    draw = random.Random(4)
    rows = [("big" if k % 3 else f"g{k % 7}", f"{k:04}", Decimal(draw.randint(-5, 20))) for k in range(900)]
    df = spark.createDataFrame(rows, "g string, k string, v decimal(19,4)").repartition(7)
    got = {(r.g, r.k): (r.s, r.t) for r in running_total(df, ["g"], "k", "v", "s", "t").collect()}
    sums, totals = {}, {}
    for g, k, v in sorted(rows):
        totals[g] = totals.get(g, 0) + v
        sums[g, k] = totals[g]
    assert got == {key: (value, totals[key[0]]) for key, value in sums.items()}


def test_circles_equal_mutual_reach():
    draw = random.Random(1)
    for _ in range(300):
        accounts = [f"1.{k}" for k in range(draw.randint(2, 12))]
        moves = list({tuple(draw.sample(accounts, 2)) for _ in range(draw.randint(1, 20))})
        reach = {a: {a} for a in accounts}
        for _ in accounts:
            for giver, taker in moves:
                for found in reach.values():
                    if giver in found:
                        found.add(taker)
        groups = {a: [b for b in accounts if b in reach[a] and a in reach[b]] for a in accounts}
        # Codes are compared as numbers: 1.9 comes before 1.10.
        expected = {a: min(g, key=lambda x: int(x[2:])) for a, g in groups.items() if len(g) > 1}
        assert audit.circles(moves) == expected


def test_a_long_chain_of_postings_is_no_deep_recursion():
    chain = [(f"1.{k}", f"1.{k + 1}") for k in range(5000)]
    assert audit.circles(chain) == {} and len(audit.circles([*chain, ("1.5000", "1.0")])) == 5001


def test_repaired_lines_and_those_set_aside(spark, tmp_path):
    headers = spark.createDataFrame([("a", 1, "X1"), ("a", 1, "Y"), ("a", 1, "y "), (None, 1, "Z")], "source_id string, tahun int, no_bukti string")
    lines = [("a", 1, "x1  "), ("a", 1, "X1"), ("a", 1, "Y "), ("a", 1, None), ("b", 1, "X1"), (None, 1, "Z")]
    lines = spark.createDataFrame([(*line, Decimal(1), None, k) for k, line in enumerate(lines)],
                                  "source_id string, tahun int, no_bukti string, debet decimal(19,4), kredit decimal(19,4), other int")
    audit.repair_numbers(headers, lines, f"{tmp_path}/out")
    found = {r.other: (r.place, r.no_bukti, r.no_bukti_asal, r.status) for r in spark.read.parquet(f"{tmp_path}/out").collect()}
    assert found == {0: ("lines", "X1", "x1  ", "diperbaiki"), 1: ("lines", "X1", "X1", "tepat"), 2: ("set_aside", None, "Y ", "ganda"),
                     3: ("set_aside", None, None, "yatim"), 4: ("set_aside", None, "X1", "yatim"), 5: ("set_aside", None, "Z", "yatim")}


def test_bursts_end_after_thirty_days(spark):
    days = [0, 30, 61, 61, 200]
    headers = spark.createDataFrame([("spm", "a", 1, f"M{k}", "1-2") for k in range(5)],
                                    "jenis string, source_id string, tahun int, nomor string, rek_penerima string")
    start = dt.datetime(2022, 1, 1, 12)
    details = spark.createDataFrame(
        [("spm", "a", 1, f"M{k}", "tautan", "D", start + dt.timedelta(days=day), None) for k, day in enumerate(days)]
        + [("spm", "a", 1, f"M{k}", "baris", None, None, Decimal(k)) for k in range(5)],
        "jenis string, source_id string, tahun int, nomor string, bagian string, no_lain string, tanggal timestamp, nilai decimal(19,4)")
    found = sorted((r.mulai.isoformat(), r.selesai.isoformat(), r.n_payments, r.nilai) for r in audit.find_payment_bursts(headers, details).collect())
    assert found == [("2022-01-01", "2022-01-31", 2, 1), ("2022-03-03", "2022-03-03", 2, 5)]


def test_payees_of_every_span_are_close_to_exact(spark, sf001):
    paid = Ledger.parquet(spark, sf001).ta_spm.where("no_sp2d IS NOT NULL AND tgl_sp2d IS NOT NULL").select(
        "source_id", F.trunc("tgl_sp2d", "month").alias("m"), strip_punctuation(F.col("rek_penerima")).alias("r")).distinct().collect()
    months = {}
    for row in paid:
        months.setdefault(row.source_id, {}).setdefault(row.m, set()).update({row.r} - {None})
    found = audit.payees_by_period(spark, sf001).collect()
    assert len(found) == sum(len(m) * (len(m) + 1) // 2 for m in months.values())
    for row in found:
        exact = len(set().union(*(payees for month, payees in months[row.source_id].items() if row.bulan_awal <= month <= row.bulan_akhir)))
        assert abs(row.n_payees - exact) <= -(-exact * 5 // 100)


def test_approximate_payees_and_quantiles(spark, sf001):
    exact = dict(((s, t), n) for s, t, n in duckdb_rows(r"""
        SELECT source_id, tahun, count(DISTINCT regexp_replace(rek_penerima, '\p{P}', '', 'g')) FROM ta_spm
        WHERE no_sp2d IS NOT NULL GROUP BY ALL""", sf001)[1])
    found = analytics.distinct_payees_approx(spark, sf001)
    assert {tuple(row[:2]) for row in found.collect()} == set(exact)
    assert all(abs(row[2] - exact[tuple(row[:2])]) <= max(1, exact[tuple(row[:2])] * 0.05) for row in found.collect())
    for row in analytics.journal_amount_quantiles(spark, sf001).collect():
        for share, quantile in zip((0.5, 0.9, 0.99), row[1:]):
            below, up_to, n = duckdb_rows(f"""
                SELECT count(*) FILTER (a < {quantile!r}), count(*) FILTER (a <= {quantile!r}), count(*)
                FROM (SELECT unnest([debet, kredit])::DOUBLE AS a FROM ta_jurnalsemuaak_rinc WHERE kd_rek90_1 = {row[0]}) WHERE a <> 0""", sf001)[1][0]
            assert below / n - 0.001 <= share <= up_to / n + 0.001


def test_csv_text_of_a_report(spark, sf001):
    text, report = export.report_csv_writer(spark, sf001), registers.journal_register(spark, sf001)
    assert text.count() == report.count()
    for written, value in [("no_bukti = 'NA'", "no_bukti IS NULL"), ("keterangan LIKE '%\"%'", "keterangan LIKE '%\"%'"),
                           ("tgl_bukti LIKE '____-__-__T%'", "tgl_bukti IS NOT NULL"), ("debet = '0.0000'", "debet = 0")]:
        assert text.where(written).count() == report.where(value).count()


def test_alike_names_are_compared_without_a_table_of_candidates(spark):
    names = ["Toko Maju Jaya", "toko  maju jaya", "Toko Maju Jayaa", "Toko Maju Raya", "CV Abadi", "CV Abadi.", "ab"]
    payments = spark.createDataFrame([("a", 1, f"M{k}", "S", name) for k, name in enumerate(names)],
                                     "source_id string, tahun int, no_spm string, no_sp2d string, nm_penerima string")
    found = audit.alike_names(payments)
    assert sorted((r.nama_a, r.nama_b, r.n_a, r.n_b) for r in found.collect()) == [
        ("cv abadi", "cv abadi.", 1, 1), ("toko maju jaya", "toko maju jayaa", 2, 1)]
    # Pairs are joined once and not deduplicated, so no task holds all pairs that share a trigram.
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join") == 1 and "Aggregate" not in plan
