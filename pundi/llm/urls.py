"""Judge page addresses by domain rules and, where none fits, by the words in them.

Host names often run words together. A unigram Viterbi search splits them
into the most likely words, and multinomial naive Bayes weighs the words of
host and path. It learns from addresses that name an unwanted topic
outright, set apart by dots or hyphens, and so also recognises run-together
names and words that keep such company.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from math import log

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pundi.llm.batches import read_table
from pundi.operators.joins import broadcast_if_small
from pundi.session import ensure_checkpoint_dir

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Domain and path prefix with the verdict; the longest rule that fits an address wins.
RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow",
         "net/es/": "block", "net/fr/": "block"}
#: Words that mark an address as unwanted when they stand alone in the host name.
UNWANTED = ("adult", "ads", "bets", "betting", "casino", "gambling", "malware", "pills", "poker", "porn", "sex", "spam",
            "viagra", "warez", "xxx")
MAX_WORD = 24
#: Scored runs of letters, and unwanted addresses' letters, up to which they are sent to every task.
MAX_BROADCAST_RUNS = 200_000


def address_parts(url: Column) -> tuple[Column, Column]:
    """Lower-cased host and path of an address; both empty without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substr(url, F.instr(url, "://") + 3)).otherwise("")
    return (F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), UPPER, LOWER),
            F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1))


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule for the host or one of its parent domains whose path starts the address's path."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda rule: (len(rule), rule)):
        domain, slash, prefix = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + prefix)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


@dataclass(frozen=True)
class WordSplitter:
    """Most likely split of a run of letters into words, by word counts."""

    counts: dict[str, int]
    total: int = field(default=0)

    def cost(self, word: str) -> float:
        """Negative log-probability; unknown words get rarer tenfold with every letter."""
        count = self.counts.get(word)
        return log(self.total + 1) - log(count) if count else log(self.total + 1) + len(word) * log(10)

    def split(self, letters: str) -> list[str]:
        """Viterbi search; time grows with the length of the run."""
        best = [(0.0, 0)]
        for end in range(1, len(letters) + 1):
            best.append(min((best[start][0] + self.cost(letters[start:end]), start)
                            for start in range(max(0, end - MAX_WORD), end)))
        words, end = [], len(letters)
        while end:
            words.append(letters[best[end][1]:end])
            end = best[end][1]
        return words[::-1]


def word_counts(pages: DataFrame) -> DataFrame:
    """``word`` and ``count`` in the pages' text and in hyphenated host names."""
    text = F.split(F.lower(F.regexp_replace(F.coalesce("html", F.lit("")), "<[^>]*>", " ")), "[^a-z]+")
    names = F.flatten(F.transform(F.filter(F.split("host", r"\."), lambda name: name.contains("-")),
                                  lambda name: F.split(name, "[^a-z]+")))
    return (pages.select(F.explode(F.concat(text, names)).alias("word"))
            .filter(F.length("word").between(2, MAX_WORD)).groupBy("word").count())


def split_runs(runs: DataFrame, counts: DataFrame, unwanted: tuple[str, ...]) -> DataFrame:
    """``runs`` with their most likely ``words``.

    Only the counts of words that occur within a run travel with it, so the
    dictionary may be of any size. Unwanted words are known even if no text holds them.
    """
    total = counts.agg(F.coalesce(F.sum("count"), F.lit(0))).first()[0]
    given = runs.sparkSession.createDataFrame([(word, max(1, total // 1_000_000)) for word in unwanted], "word string, count long")
    known = counts.unionByName(given).groupBy("word").agg(F.sum("count").alias("count"))
    total += len(unwanted) * max(1, total // 1_000_000)

    starts = F.sequence(F.lit(1), F.length("run"))
    lengths = F.sequence(F.lit(1), F.lit(MAX_WORD))
    parts = F.array_distinct(F.flatten(F.transform(starts, lambda start: F.transform(lengths, lambda n: F.substr("run", start, n)))))
    inside = (runs.select("run", F.explode(parts).alias("word")).join(known, "word")
              .groupBy("run").agg(F.collect_list(F.struct("word", "count")).alias("known")))

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [WordSplitter({word["word"]: word["count"] for word in known or ()}, total).split(run)
                     for run, known in zip(*(batch.column(name).to_pylist() for name in ("run", "known")))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(words, pa.list_(pa.string()))],
                                             names=[*batch.schema.names[:-1], "words"])

    return runs.join(inside, "run", "left").select("run", "bad", "good", "known").mapInArrow(
        split, "run string, bad long, good long, words array<string>")


def unwanted_names(names: DataFrame, counts: DataFrame, unwanted: tuple[str, ...]) -> DataFrame:
    """The ``names`` that naive Bayes finds likelier among unwanted addresses.

    ``names`` holds the distinct runs of letters in addresses, joined by
    spaces, whether they are ``marked`` by an unwanted word, and their number ``n``.
    """
    def of_kind(marked: bool) -> Column:
        return F.coalesce(F.sum(F.when(F.col("marked") == marked, F.col("n"))), F.lit(0))

    pages = names.agg(of_kind(True), of_kind(False)).first()
    held = names.filter("names <> ''").select("names", "marked", "n", F.explode(F.split("names", " ")).alias("run"))
    runs = split_runs(held.groupBy("run").agg(of_kind(True).alias("bad"), of_kind(False).alias("good")), counts, unwanted).checkpoint()
    words = (runs.select("bad", "good", F.explode("words").alias("word")).groupBy("word")
             .agg(F.sum("bad").alias("bad"), F.sum("good").alias("good")))
    n_words, *totals = words.agg(F.count("*"), *(F.coalesce(F.sum(c), F.lit(0)) for c in ("bad", "good"))).first()
    odds = sum(sign * F.log((F.col(c) + 1) / float(total + n_words + 1)) for sign, c, total in zip((1, -1), ("bad", "good"), totals))
    scores = (runs.select("run", F.explode("words").alias("word")).join(words.select("word", odds.alias("odds")), "word")
              .groupBy("run").agg(F.sum("odds").alias("odds")))
    prior = log(pages[0] + 1) - log(pages[1] + 1)
    scored = held.select("names", "marked", "run").join(broadcast_if_small(scores.checkpoint(), MAX_BROADCAST_RUNS), "run")
    # An address counts once, marked or not, as its names say which; sums are rounded, as their order may change.
    return (scored.groupBy("names", "marked").agg(F.round(F.sum("odds") + prior, 9).alias("odds"))
            .filter("odds > 0").select("names").distinct())


def judge_urls(pages: DataFrame, rules: dict[str, str] = RULES, unwanted: tuple[str, ...] = UNWANTED,
               id_column: str = "page_id") -> DataFrame:
    """``page_id``, ``host``, ``path``, the ``rule`` that fits (or null) and the ``verdict`` on every row.

    ``pages`` has ``url`` and ``html``. An address is blocked without a rule
    if naive Bayes finds it likelier among unwanted ones; all words count.
    Addresses without words, null ones included, are allowed. Repeated rows
    are judged alike, null ids are kept, other columns are ignored and no
    rows give no rows.
    """
    ensure_checkpoint_dir(pages.sparkSession)
    host, path = (F.coalesce(part, F.lit("")) for part in address_parts(F.col("url")))
    parts = pages.select(F.col(id_column).alias("page_id"), "html", host.alias("host"), path.alias("path"))

    def runs(text: Column) -> Column:
        return F.regexp_extract_all(F.lower(text), F.lit("[a-z]+"), 0)

    named = parts.withColumn("names", F.array_join(F.concat(runs(F.col("host")), runs(F.col("path"))), " "))
    marked = F.arrays_overlap(runs(F.col("host")), F.array(*map(F.lit, unwanted)))
    names = named.groupBy("names", marked.alias("marked")).agg(F.count("*").alias("n")).checkpoint()
    blocked = unwanted_names(names, word_counts(parts), unwanted).withColumn("blocked", F.lit(True)).checkpoint()
    rule = fitting_rule(F.col("host"), F.col("path"), rules)
    by_rule = F.lit(None).cast("string")
    for name, verdict in rules.items():
        by_rule = F.when(F.col("rule") == name, verdict).otherwise(by_rule)
    return named.drop("html").join(broadcast_if_small(blocked, MAX_BROADCAST_RUNS), "names", "left").withColumn("rule", rule).select(
        "page_id", "host", "path", "rule",
        F.coalesce(by_rule, F.when(F.col("blocked"), "block").otherwise("allow")).alias("verdict"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on the address of every page."""
    return judge_urls(read_table(spark, folder, "pages"))
