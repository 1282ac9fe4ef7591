"""Audit work: misspelt document numbers, payment samples, split orders, alike payees and circular postings."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pundi.functions import lines_total, money, strip_punctuation, total, zero
from pundi.operators import spread_outer_join
from pundi.operators.documents import JOURNAL_KEY
from pundi.operators.running import running_total
from pundi.session import ensure_checkpoint_dir, new_shared_folder
from pundi.sources import Ledger
from pundi.sources.schemas import ACCT, CONTRA

# ---------------------------------------------------------------------------
# Lines whose document number is not written as their header's

EXACT, REPAIRED, AMBIGUOUS, ORPHAN = "tepat", "diperbaiki", "ganda", "yatim"


def header_numbers(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """``status`` and header's number ``no_bukti_baru`` for every distinct document key of ``lines``.

    Numbers that agree once letter case and trailing spaces are ignored
    belong together if only one header fits. Only distinct numbers are
    compared, so a document with many lines costs no more than a short one.
    """
    folded = F.lower(F.rtrim("no_bukti")).alias("folded")
    known = headers.dropna(subset=JOURNAL_KEY).select(*JOURNAL_KEY).distinct()
    candidates = known.groupBy("source_id", "tahun", folded).agg(
        F.count(F.lit(1)).alias("n_candidates"), F.min("no_bukti").alias("candidate"))
    keys = lines.select(*JOURNAL_KEY).distinct().withColumn("folded", folded)
    found = spread_outer_join(spread_outer_join(keys, known.withColumn("exact", F.lit(True)), JOURNAL_KEY),
                              candidates, ["source_id", "tahun", "folded"])
    status = (F.when(F.col("exact"), EXACT).when(F.col("n_candidates") == 1, REPAIRED)
              .when(F.col("n_candidates") > 1, AMBIGUOUS).otherwise(ORPHAN))
    number = F.when(F.col("exact"), F.col("no_bukti")).when(F.col("n_candidates") == 1, F.col("candidate"))
    return found.select(*JOURNAL_KEY, status.alias("status"), number.alias("no_bukti_baru"))


def repair_numbers(headers: DataFrame, lines: DataFrame, root: str) -> None:
    """Write ``<root>/lines``, under their header's number, and ``<root>/set_aside``, the lines without a clear header.

    Both hold all columns of the lines, the number as it was stored in
    ``no_bukti_asal``, and the ``status``.
    """
    found = header_numbers(headers, lines)
    columns = [F.col("no_bukti_baru").alias("no_bukti") if c == "no_bukti" else F.col(c) for c in lines.columns]
    numbered = spread_outer_join(lines, found.dropna(subset=JOURNAL_KEY), JOURNAL_KEY)
    rows = numbered.select(*columns, F.col("no_bukti").alias("no_bukti_asal"), F.coalesce("status", F.lit(ORPHAN)).alias("status"))
    rows.withColumn("place", F.when(F.col("no_bukti").isNotNull(), "lines").otherwise("set_aside")).write.partitionBy("place").parquet(root)


def repaired_keys(spark: SparkSession, root: str) -> DataFrame:
    """Number and amounts of the lines written below ``root``, per document number as it was stored."""
    return spark.read.parquet(root).groupBy(
        "source_id", "tahun", F.col("no_bukti_asal").alias("stored"), "status", F.col("no_bukti").alias("no_bukti_baru")).agg(
        F.count(F.lit(1)).alias("n_lines"), total("debet").alias("debet"), total("kredit").alias("kredit")).select(
        "source_id", "tahun", F.col("stored").alias("no_bukti"), "status", "no_bukti_baru", "n_lines", "debet", "kredit")


def journal_number_repair(spark: SparkSession, path: str) -> DataFrame:
    """Bring journal lines back to their header and report what was done, per document number."""
    ledger, root = Ledger.parquet(spark, path), new_shared_folder(spark, "journal-numbers")
    repair_numbers(ledger.ta_jurnalsemuaak, ledger.ta_jurnalsemuaak_rinc, root)
    return repaired_keys(spark, root)


JOURNAL_NUMBER_REPAIR_SQL = """
WITH known AS (SELECT DISTINCT source_id, tahun, no_bukti, lower(rtrim(no_bukti, ' ')) AS folded FROM ta_jurnalsemuaak
               WHERE no_bukti IS NOT NULL),
lines AS (SELECT source_id, tahun, no_bukti, count(*) AS n_lines, coalesce(sum(debet), 0)::DECIMAL(38,4) AS debet,
                 coalesce(sum(kredit), 0)::DECIMAL(38,4) AS kredit FROM ta_jurnalsemuaak_rinc GROUP BY ALL),
fits AS (SELECT source_id, tahun, folded, count(*) AS n, min(no_bukti) AS candidate FROM known GROUP BY ALL)
SELECT l.source_id, l.tahun, l.no_bukti,
       CASE WHEN k.no_bukti IS NOT NULL THEN 'tepat' WHEN f.n = 1 THEN 'diperbaiki' WHEN f.n > 1 THEN 'ganda' ELSE 'yatim' END AS status,
       CASE WHEN k.no_bukti IS NOT NULL THEN l.no_bukti WHEN f.n = 1 THEN f.candidate END AS no_bukti_baru,
       l.n_lines, l.debet, l.kredit
FROM lines l LEFT JOIN known k ON k.source_id = l.source_id AND k.tahun = l.tahun AND k.no_bukti = l.no_bukti
LEFT JOIN fits f ON f.source_id = l.source_id AND f.tahun = l.tahun AND f.folded = lower(rtrim(l.no_bukti, ' '))
"""

# ---------------------------------------------------------------------------
# Monetary-unit sample

HITS = 100


def monetary_unit_sample(payments: DataFrame, hits: int = HITS) -> DataFrame:
    """Payments drawn in proportion to their amount, ``hits`` per entity and fiscal year.

    The hits lie evenly on the running total of the documents in the order of
    their number, half a step from either end, so every document worth a
    whole step is drawn.
    """
    rows = payments.where(F.col("no_sp2d").isNotNull()).distinct()
    documents = (rows.groupBy("source_id", "tahun", "no_spm").agg(total(lines_total(F.col("rincian"))).alias("nilai"))
                 .where(F.col("nilai") > 0))
    summed = running_total(documents, ["source_id", "tahun"], "no_spm", "nilai", "kumulatif", "_total")

    def hits_up_to(amount: Column) -> Column:
        # Hit k lies at (2k - 1) * total / (2 * hits); whole numbers keep the comparison exact.
        return F.floor((amount * (2 * hits) + F.col("_total")) / (2 * F.col("_total")))

    steps = {"last": F.col("kumulatif"), "before": F.col("kumulatif") - F.col("nilai")}
    counted = summed.select("*", *[hits_up_to(amount).alias(f"_{name}") for name, amount in steps.items()])
    # A quotient may be rounded at the last digit, so the neighbouring hit is checked by multiplication.
    for name, amount in steps.items():
        n = F.col(f"_{name}").cast("decimal(10,0)")
        reached = [(2 * (n + k) - 1) * F.col("_total") <= amount * (2 * hits) for k in (0, 1)]
        counted = counted.withColumn(f"_{name}", F.when(reached[1], n + 1).when(reached[0], n).otherwise(n - 1))
    return (counted.withColumn("n_hits", (F.col("_last") - F.col("_before")).cast("long")).where(F.col("n_hits") > 0)
            .select("source_id", "tahun", "no_spm", "nilai", "kumulatif", "n_hits"))


def audit_payment_sample(spark: SparkSession, path: str) -> DataFrame:
    """The auditor's sample of payments."""
    return monetary_unit_sample(Ledger.parquet(spark, path).ta_spm)


AUDIT_PAYMENT_SAMPLE_SQL = """
WITH rows AS (SELECT DISTINCT * FROM ta_spm WHERE no_sp2d IS NOT NULL),
documents AS (
  SELECT source_id, tahun, no_spm, sum(list_sum([coalesce(x.nilai, 0) for x in coalesce(rincian, [])]))::DECIMAL(38,4) AS nilai
  FROM rows GROUP BY ALL HAVING sum(list_sum([coalesce(x.nilai, 0) for x in coalesce(rincian, [])])) > 0),
summed AS (SELECT *, sum(nilai) OVER (PARTITION BY source_id, tahun ORDER BY no_spm)::DECIMAL(38,4) AS kumulatif,
                  sum(nilai) OVER (PARTITION BY source_id, tahun) AS t FROM documents)
SELECT source_id, tahun, no_spm, nilai, kumulatif, count(*) AS n_hits
FROM summed, range(1, 101) r(k)
WHERE (kumulatif - nilai) * 200 < (2 * k - 1) * t AND (2 * k - 1) * t <= kumulatif * 200
GROUP BY ALL
"""

# ---------------------------------------------------------------------------
# Payments in quick succession

BURST_GAP_DAYS = 30


def find_payment_bursts(headers: DataFrame, details: DataFrame, gap_days: int = BURST_GAP_DAYS) -> DataFrame:
    """Runs of payments to one bank account, each at most ``gap_days`` after the one before.

    Session windows run over the distinct days of an account, so an account
    paid a million times a day costs no more than one paid once a day.
    """
    key = ["source_id", "tahun", "nomor"]
    orders = headers.where(F.col("jenis") == "spm").withColumn("rekening", strip_punctuation(F.col("rek_penerima")))
    orders = orders.where(F.col("rekening") != "").select(*key, "rekening").distinct()
    details = details.where(F.col("jenis") == "spm")
    payments = (details.where((F.col("bagian") == "tautan") & F.col("tanggal").isNotNull())
                .select(*key, "no_lain", F.to_date("tanggal").alias("hari")).distinct().join(orders, key))
    days = payments.groupBy("rekening", "hari").agg(F.count(F.lit(1)).alias("n_payments"))
    # Half a day more than the gap: sessions may or may not merge when one ends as the next begins.
    session = F.session_window(F.col("hari").cast("timestamp"), f"{gap_days * 24 + 12} hours")
    bursts = (days.groupBy("rekening", session.alias("session"))
              .agg(F.min("hari").alias("mulai"), F.max("hari").alias("selesai"), F.sum("n_payments").alias("n_payments"))
              .where(F.col("n_payments") > 1).drop("session"))
    amounts = details.where(F.col("bagian") == "baris").groupBy(*key).agg(F.sum("nilai").alias("nilai"))
    # Several payments of one order in a burst take its amount once.
    inside = (F.col("p.rekening") == F.col("b.rekening")) & F.col("p.hari").between(F.col("b.mulai"), F.col("b.selesai"))
    members = (payments.alias("p").join(bursts.alias("b"), inside)
               .select("b.*", *[F.col(f"p.{c}") for c in key]).distinct())
    paid = spread_outer_join(members, amounts, key)
    return paid.groupBy("rekening", "mulai", "selesai", "n_payments").agg(
        F.count_distinct("source_id").alias("n_sources"), total("nilai").alias("nilai")).select(
        "rekening", "mulai", "selesai", "n_payments", "n_sources", "nilai")


def payment_bursts(spark: SparkSession, path: str) -> DataFrame:
    """Payments to one bank account in quick succession, as a sign of split orders."""
    return find_payment_bursts(*[spark.read.parquet(f"{path.rstrip('/')}/{t}.parquet") for t in ("asal_dokumen", "asal_rincian")])


PAYMENT_BURSTS_SQL = r"""
WITH orders AS (SELECT DISTINCT source_id, tahun, nomor, regexp_replace(rek_penerima, '\p{P}', '', 'g') AS rekening
                FROM asal_dokumen WHERE jenis = 'spm' AND regexp_replace(rek_penerima, '\p{P}', '', 'g') <> ''),
payments AS (SELECT rekening, p.* FROM (SELECT DISTINCT source_id, tahun, nomor, no_lain, tanggal::DATE AS hari FROM asal_rincian
                                        WHERE jenis = 'spm' AND bagian = 'tautan' AND tanggal IS NOT NULL) p
             JOIN orders USING (source_id, tahun, nomor)),
marked AS (SELECT *, coalesce(hari - lag(hari) OVER (PARTITION BY rekening ORDER BY hari) > 30, true) AS starts FROM payments),
runs AS (SELECT *, sum(starts::INT) OVER (PARTITION BY rekening ORDER BY hari) AS run FROM marked),
bursts AS (SELECT rekening, run, min(hari) AS mulai, max(hari) AS selesai, count(*) AS n_payments, count(DISTINCT source_id) AS n_sources
           FROM runs GROUP BY ALL HAVING count(*) > 1),
amounts AS (SELECT source_id, tahun, nomor, sum(nilai) AS nilai FROM asal_rincian WHERE jenis = 'spm' AND bagian = 'baris' GROUP BY ALL)
SELECT b.rekening, b.mulai, b.selesai, b.n_payments, b.n_sources, coalesce(sum(a.nilai), 0)::DECIMAL(38,4) AS nilai
FROM bursts b JOIN (SELECT DISTINCT rekening, run, source_id, tahun, nomor FROM runs) r USING (rekening, run)
LEFT JOIN amounts a USING (source_id, tahun, nomor) GROUP BY ALL
"""

# ---------------------------------------------------------------------------
# Payee names spelled differently

#: Names are alike if they share at least this part of their trigrams, in tenths.
ALIKE_TENTHS = 7


def alike_names(payments: DataFrame, tenths: int = ALIKE_TENTHS) -> DataFrame:
    """Pairs of payee names that share at least ``tenths`` tenths of their distinct trigrams.

    A similarity join with prefix filtering: a name's trigrams are ordered
    from rare to common, and two names so alike must share one among the
    first few. Only names that do are compared, so common trigrams, such as
    those of a company's legal form, bring no names together.
    """
    ensure_checkpoint_dir(payments.sparkSession)
    name = F.trim(F.regexp_replace(F.lower("nm_penerima"), " +", " "))
    names = (payments.where(F.col("no_sp2d").isNotNull() & F.col("nm_penerima").isNotNull())
             .groupBy(name.alias("nama")).agg(F.count_distinct("source_id", "tahun", "no_spm").alias("n")))
    starts = F.sequence(F.lit(1), F.length("nama") - 2)
    grams = (names.where(F.length("nama") >= 3)
             .select("nama", "n", F.explode(F.array_distinct(F.transform(starts, lambda i: F.substr("nama", i, F.lit(3))))).alias("gram")))
    common = grams.groupBy("gram").agg(F.count(F.lit(1)).alias("names"))
    rare_first = F.sort_array(F.collect_list(F.struct("names", "gram")))
    profiles = (grams.join(common, "gram").groupBy("nama", "n").agg(rare_first.alias("grams"))
                .select("nama", "n", F.col("grams.gram").alias("grams"), F.size("grams").alias("size")).checkpoint())
    # At least ceil(tenths / 10 * size) trigrams are shared, so one is among the first size + 1 less that many.
    first = F.slice("grams", F.lit(1), (F.col("size") - F.ceil(F.col("size") * tenths / 10) + 1).cast("int"))
    # A given number of partitions is kept: few names make many pairs, so their bytes don't tell the work.
    partitions = int(payments.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keyed = profiles.select(F.posexplode(first).alias("place", "gram"), "nama", "n", "grams", "size").repartition(partitions, "gram")
    a, b = (keyed.select("gram", *[F.col(c).alias(f"{c}_{end}") for c in ("place", "nama", "n", "grams", "size")]) for end in "ab")
    # What both have left from the first shared trigram on bounds what they share.
    most = F.least(F.col("size_a") - F.col("place_a"), F.col("size_b") - F.col("place_b"))
    may_do = most * 10 >= (F.col("size_a") + F.col("size_b") - most) * tenths
    common_grams = F.array_intersect("grams_a", "grams_b")
    shared = F.size(common_grams)
    either = F.col("size_a") + F.col("size_b") - shared
    # Each pair is taken at its rarest shared trigram only, so none is found twice.
    alike = (shared * 10 >= either * tenths) & (common_grams[0] == F.col("gram"))
    pairs = a.join(b.withColumnRenamed("gram", "gram_b"), (F.col("gram") == F.col("gram_b")) & (F.col("nama_a") < F.col("nama_b")) & may_do & alike)
    return pairs.select("nama_a", "nama_b", (shared / either).alias("kemiripan"), "n_a", "n_b")


def similar_payee_names(spark: SparkSession, path: str) -> DataFrame:
    """Payee names that are probably one name spelled differently."""
    return alike_names(Ledger.parquet(spark, path).ta_spm)


SIMILAR_PAYEE_NAMES_SQL = """
WITH names AS (
  SELECT trim(regexp_replace(lower(nm_penerima), ' +', ' ', 'g'), ' ') AS nama, count(DISTINCT (source_id, tahun, no_spm)) AS n
  FROM ta_spm WHERE no_sp2d IS NOT NULL AND nm_penerima IS NOT NULL GROUP BY ALL),
grams AS (SELECT DISTINCT nama, substr(nama, i, 3) AS gram FROM (SELECT nama, unnest(range(1, length(nama) - 1)) AS i FROM names)),
sizes AS (SELECT nama, count(*) AS size FROM grams GROUP BY ALL),
shared AS (SELECT a.nama AS nama_a, b.nama AS nama_b, count(*) AS k FROM grams a JOIN grams b ON a.gram = b.gram AND a.nama < b.nama GROUP BY ALL)
SELECT nama_a, nama_b, k / (x.size + y.size - k) AS kemiripan, p.n AS n_a, q.n AS n_b
FROM shared JOIN sizes x ON x.nama = nama_a JOIN sizes y ON y.nama = nama_b JOIN names p ON p.nama = nama_a JOIN names q ON q.nama = nama_b
WHERE k * 10 >= (x.size + y.size - k) * 7
"""

# ---------------------------------------------------------------------------
# Money posted in a circle


def circles(moves: list[tuple[str, str]]) -> dict[str, str]:
    """Accounts from which money leads back to themselves, each with the smallest account of its circle.

    Strongly connected components by two searches: the first orders accounts
    by when it is done with them, the second goes against the moves in that order.
    """
    ahead: dict[str, list[str]] = {}
    back: dict[str, list[str]] = {}
    for giver, taker in moves:
        ahead.setdefault(giver, []).append(taker)
        back.setdefault(taker, []).append(giver)
    done: dict[str, None] = {}
    seen: set[str] = set()
    for start in ahead:
        path = [(start, iter(ahead[start]))] if start not in seen else []
        seen.add(start)
        while path:
            account, takers = path[-1]
            further = next((taker for taker in takers if taker not in seen), None)
            if further is None:
                done[account] = None
                path.pop()
            else:
                seen.add(further)
                path.append((further, iter(ahead.get(further, ()))))
    groups: dict[str, str] = {}
    placed: set[str] = set()
    for start in reversed(done):
        if start in placed:
            continue
        placed.add(start)
        members = [start]
        for account in members:
            new = {giver for giver in back.get(account, ())} - placed
            placed |= new
            members.extend(new)
        if len(members) > 1:
            smallest = min(members, key=lambda account: tuple(map(int, account.split("."))))
            groups.update(dict.fromkeys(members, smallest))
    return groups


def find_circular_postings(lines: DataFrame) -> DataFrame:
    """Accounts that share a circle of postings with others, per journal document.

    Moves are summed per pair of accounts first, which bounds the moves of a
    document by its accounts. Documents in which fewer than two accounts both
    give and take hold no circle and go no further.
    """
    netto = F.coalesce("debet", zero()) - F.coalesce("kredit", zero())
    account, contra = (F.concat_ws(".", *columns) for columns in (ACCT, CONTRA))
    complete = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in [*ACCT, *CONTRA, *JOURNAL_KEY]])
    moves = (lines.where(complete & (netto != 0) & (account != contra))
             .groupBy(*JOURNAL_KEY, F.when(netto > 0, contra).otherwise(account).alias("giver"),
                      F.when(netto > 0, account).otherwise(contra).alias("taker")).agg(money(F.sum(F.abs(netto))).alias("nilai")))
    documents = (moves.groupBy(*JOURNAL_KEY).agg(F.collect_list(F.struct("giver", "taker", "nilai")).alias("moves"))
                 .where(F.size(F.array_intersect("moves.giver", "moves.taker")) > 1))

    def group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.map_(pa.string(), pa.string())
        for batch in batches:
            found = [list(circles([(move["giver"], move["taker"]) for move in document]).items())
                     for document in batch.column("moves").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, kind)], names=[*batch.schema.names, "groups"])

    kinds = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in documents.schema)
    grouped = documents.mapInArrow(group, f"{kinds}, groups map<string, string>").where(F.size("groups") > 0)
    inside = grouped.select(*JOURNAL_KEY, "groups", F.explode("moves").alias("move")).where(
        F.col("groups")[F.col("move.giver")] == F.col("groups")[F.col("move.taker")])
    sides = F.array(F.struct(F.col("move.taker").alias("account"), F.col("move.nilai").alias("masuk"), zero().alias("keluar")),
                    F.struct(F.col("move.giver").alias("account"), zero().alias("masuk"), F.col("move.nilai").alias("keluar")))
    totals = (inside.select(*JOURNAL_KEY, F.explode(sides).alias("side"), "groups")
              .select(*JOURNAL_KEY, "side.*", F.col("groups")[F.col("side.account")].alias("kelompok"))
              .groupBy(*JOURNAL_KEY, "account", "kelompok").agg(total("masuk").alias("masuk"), total("keluar").alias("keluar")))
    members = F.count(F.lit(1)).over(Window.partitionBy(*JOURNAL_KEY, "kelompok"))
    codes = F.split("account", r"\.")
    return totals.select(*JOURNAL_KEY, *[codes[k].cast("int").alias(c) for k, c in enumerate(ACCT)], "kelompok",
                         members.alias("n_accounts"), "masuk", "keluar")


def circular_postings(spark: SparkSession, path: str) -> DataFrame:
    """Journal documents that post money in a circle."""
    return find_circular_postings(Ledger.parquet(spark, path).ta_jurnalsemuaak_rinc)


_ACCOUNT = f"[{', '.join(ACCT)}]"
_CONTRA_ACCOUNT = f"[{', '.join(CONTRA)}]"
CIRCULAR_POSTINGS_SQL = f"""
WITH RECURSIVE amounts AS (
  SELECT source_id, tahun, no_bukti, coalesce(debet, 0) - coalesce(kredit, 0) AS netto, {_ACCOUNT} AS a, {_CONTRA_ACCOUNT} AS b
  FROM ta_jurnalsemuaak_rinc WHERE no_bukti IS NOT NULL AND {" AND ".join(f"{c} IS NOT NULL" for c in CONTRA)}),
moves AS (SELECT source_id, tahun, no_bukti, CASE WHEN netto > 0 THEN b ELSE a END AS giver, CASE WHEN netto > 0 THEN a ELSE b END AS taker,
                 sum(abs(netto)) AS nilai FROM amounts WHERE netto <> 0 AND a <> b GROUP BY ALL),
reach AS (SELECT source_id, tahun, no_bukti, giver, taker FROM moves
          UNION SELECT r.source_id, r.tahun, r.no_bukti, r.giver, m.taker FROM reach r JOIN moves m
          ON m.source_id = r.source_id AND m.tahun = r.tahun AND m.no_bukti = r.no_bukti AND m.giver = r.taker),
pairs AS (SELECT r.* FROM reach r JOIN reach s USING (source_id, tahun, no_bukti) WHERE r.giver = s.taker AND r.taker = s.giver),
circles AS (SELECT source_id, tahun, no_bukti, giver AS account, min(taker) AS first, count(DISTINCT taker) AS n
            FROM pairs GROUP BY ALL HAVING count(DISTINCT taker) > 1),
inside AS (SELECT m.* FROM moves m JOIN pairs p USING (source_id, tahun, no_bukti, giver, taker))
SELECT c.source_id, c.tahun, c.no_bukti, {", ".join(f"c.account[{k}] AS {name}" for k, name in enumerate(ACCT, 1))},
       array_to_string(c.first, '.') AS kelompok, c.n AS n_accounts,
       (SELECT sum(nilai) FROM inside i WHERE i.source_id = c.source_id AND i.tahun = c.tahun AND i.no_bukti = c.no_bukti
        AND i.taker = c.account)::DECIMAL(38,4) AS masuk,
       (SELECT sum(nilai) FROM inside i WHERE i.source_id = c.source_id AND i.tahun = c.tahun AND i.no_bukti = c.no_bukti
        AND i.giver = c.account)::DECIMAL(38,4) AS keluar
FROM circles c
"""

# ---------------------------------------------------------------------------
# Distinct payees over any span of months

#: Logarithm of the registers of a summary: the estimate's standard error is about 0.8%.
SUMMARY_SIZE = 14


def store_payee_months(payments: DataFrame, root: str) -> None:
    """Write one summary of the distinct payee accounts per entity and calendar month to ``root``."""
    paid = payments.where(F.col("no_sp2d").isNotNull() & F.col("tgl_sp2d").isNotNull())
    summary = F.hll_sketch_agg(strip_punctuation(F.col("rek_penerima")), SUMMARY_SIZE)
    (paid.groupBy("source_id", F.trunc("tgl_sp2d", "month").alias("bulan")).agg(summary.alias("payees"))
     .write.parquet(root))


def payees_in_spans(months: DataFrame) -> DataFrame:
    """Distinct payee accounts of every span of stored months, from their summaries alone.

    From each first month the summaries of later months are merged one after
    another, so a span costs one merge, however long it is.
    """
    starts = months.select("source_id", F.col("bulan").alias("bulan_awal"))
    later = starts.join(months, "source_id").where(F.col("bulan") >= F.col("bulan_awal"))
    so_far = Window.partitionBy("source_id", "bulan_awal").orderBy("bulan").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    merged = later.withColumn("merged", F.hll_union_agg("payees").over(so_far))
    return merged.select("source_id", "bulan_awal", F.col("bulan").alias("bulan_akhir"), F.hll_sketch_estimate("merged").alias("n_payees"))


def payees_by_period(spark: SparkSession, path: str) -> DataFrame:
    """Approximate number of distinct payee accounts per entity over any span of months."""
    root = new_shared_folder(spark, "payee-months")
    store_payee_months(Ledger.parquet(spark, path).ta_spm, root)
    return payees_in_spans(spark.read.parquet(root))
