"""Mix documents so that the domains' token totals meet target weights.

A document may belong to several domains in part. A classifier learned from
a table of labelled documents gives each document a posterior over domains,
and the tokens of a document count towards each domain by that posterior.
Document rates (how often a document is used) start at one and are fitted by
projected gradient descent on the squared distance between expected totals
and targets. Everything runs as DataFrame operations; the driver only sees a
bounded vocabulary and one total per domain.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from math import log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pundi.llm.batches import free_name, read_table
from pundi.session import ensure_checkpoint_dir

TARGETS = {"plain": 0.98, "toxic": 0.02}


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` names it."""
    return F.transform(F.array(value), body)[0]


def words_of(text: Column) -> Column:
    """Lower-cased words of a text, without white space and ASCII punctuation."""
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\s\p{Punct}]+"), lambda word: word != "")


@dataclass(frozen=True)
class DomainModel:
    """Bernoulli naive Bayes over a small vocabulary: a base score for each domain, and what each word adds."""

    domains: tuple[str, ...]
    base: tuple[float, ...]
    words: tuple[str, ...]
    weights: tuple[tuple[float, ...], ...]

    def posteriors(self, words: Column) -> Column:
        """Array of the domains' posteriors, in the order of ``domains``."""
        known = F.array(*map(F.lit, self.words)) if self.words else F.array().cast("array<string>")
        found = F.array_intersect(words, known)
        tables = [F.map_from_arrays(known, F.array(*map(F.lit, weights)).cast("array<double>")) for weights in self.weights]
        scores = bind(found, lambda present: F.array(*(
            F.aggregate(present, F.lit(base), lambda total, word: total + F.element_at(table, word))
            for base, table in zip(self.base, tables))))
        odds = bind(scores, lambda all_: bind(F.array_max(all_), lambda top: F.transform(all_, lambda x: F.exp(x - top))))
        return bind(odds, lambda all_: bind(F.aggregate(all_, F.lit(0.0), lambda total, x: total + x), lambda total:
                                            F.transform(all_, lambda x: F.round(x / total, 6))))


def fit_domains(docs: DataFrame, labelled: DataFrame, domains: tuple[str, ...], id_column: str, text_column: str,
                max_labelled: int = 20_000, vocabulary: int = 500, min_surprise: float = 6.0) -> DomainModel:
    """Learn the classifier from at most ``max_labelled`` labelled documents.

    ``labelled`` has ``doc_id`` and ``domain``. The vocabulary is the words
    found in more documents of a domain than its share explains, by
    ``min_surprise`` standard deviations; the most surprising come first.
    """
    picked = (labelled.filter(F.col("domain").isin(*domains) & F.col("doc_id").isNotNull())
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled))
    texts = docs.select(F.col(id_column).alias("doc_id"), words_of(F.col(text_column)).alias("words"))
    known = texts.join(F.broadcast(picked), "doc_id").select("domain", F.array_distinct("words").alias("words"))
    counted = (known.select("domain", F.explode(F.concat(F.array(F.lit("")), "words")).alias("word"))
               .groupBy("word").pivot("domain", list(domains)).count().na.fill(0).checkpoint())
    sizes = counted.filter("word = ''").first()
    n_docs = [sizes[domain] if sizes else 0 for domain in domains]
    total = max(sum(n_docs), 1)
    found = sum((F.col(domain) for domain in domains), F.lit(0))
    surprise = F.greatest(*((F.col(domain) - found * (n / total)) / F.sqrt(found * (n / total) + 1)
                            for domain, n in zip(domains, n_docs)), F.lit(0.0))
    top = (counted.filter("word <> ''").withColumn("surprise", surprise).filter(F.col("surprise") > min_surprise)
           .orderBy(F.desc("surprise"), "word").limit(vocabulary).collect())
    base, weights = [], []
    for domain, n in zip(domains, n_docs):
        shares = [(row[domain] + 0.1) / (n + 0.2) for row in top]
        base.append(log((n + 0.5) / (total + 0.5 * len(domains))) + sum(log(1 - share) for share in shares))
        weights.append(tuple(log(share / (1 - share)) for share in shares))
    return DomainModel(domains, tuple(base), tuple(row["word"] for row in top), tuple(weights))


def rate_of(posteriors: Column, steps: list[list[float]], max_rate: float) -> Column:
    """A document's rate after the given gradient steps, each kept within 0 and ``max_rate``."""
    rate = F.lit(min(1.0, max_rate))
    for step in steps:
        change = sum((posteriors[k] * weight for k, weight in enumerate(step)), F.lit(0.0))
        rate = F.least(F.lit(max_rate), F.greatest(F.lit(0.0), rate - change))
    return rate


def fit_rates(members: DataFrame, targets: list[float], max_rate: float, max_steps: int = 12,
              tolerance: float = 1e-3) -> list[list[float]]:
    """Gradient steps towards the target shares; ``members`` has ``posteriors`` and ``n_tokens``.

    The target totals add up to the largest mix that the scarcest domain
    allows, and never to more than the last step left. Dividing each
    domain's error by its tokens makes a full step safe.
    """
    tokens = [F.sum(F.col("n_tokens") * F.col("posteriors")[k]) for k in range(len(targets))]
    available = [value or 0.0 for value in members.agg(*tokens).first()]
    size = min([sum(available), *(has * max_rate / share for has, share in zip(available, targets) if share > 0)])
    steps: list[list[float]] = []
    while len(steps) < max_steps:
        used = F.col("n_tokens") * rate_of(F.col("posteriors"), steps, max_rate)
        totals = members.agg(*(F.sum(used * F.col("posteriors")[k]) for k in range(len(targets)))).first()
        size = min(size, sum(now or 0.0 for now in totals))
        step = [((now or 0.0) - share * size) / max(has, 1.0)
                for now, share, has in zip(totals, targets, available)]
        if steps and max(abs(a - b) for a, b in zip(step, steps[-1])) < tolerance:
            break
        steps.append(step)
        if max(map(abs, step)) < tolerance:
            break
    return steps


def document_rates(docs: DataFrame, labelled: DataFrame, targets: dict[str, float], id_column: str = "doc_id",
                   text_column: str = "text", max_rate: float = 1.0) -> Column:
    """Column over ``docs`` with ``n_tokens``, ``posteriors`` (in the order of ``targets``) and ``rate``.

    The target of a domain is its share of the mix. Rates stay within 0 and
    ``max_rate``, so where a domain has too few tokens the others are thinned
    out until the shares are met. Null and empty texts have no
    tokens and get the posteriors of a text without known words. With no
    labelled documents all domains are equally likely.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    model = fit_domains(docs, labelled, tuple(targets), id_column, text_column)

    def facts(steps: list[list[float]]) -> Column:
        return bind(words_of(F.col(text_column)), lambda words: bind(model.posteriors(words), lambda posteriors: F.struct(
            F.size(words).cast("long").alias("n_tokens"), posteriors.alias("posteriors"),
            rate_of(posteriors, steps, max_rate).alias("rate"))))

    members = (docs.select(facts([]).alias("facts")).groupBy("facts.posteriors")
               .agg(F.sum("facts.n_tokens").alias("n_tokens")).checkpoint())
    return facts(fit_rates(members, list(targets.values()), max_rate))


def copies_of(rate: Column, id_column: str, digest: Column) -> Column:
    """Whole number of uses with mean ``rate``; the fraction is drawn from a hash of id and text digest."""
    drawn = F.pmod(F.xxhash64(F.col(id_column), digest), F.lit(1 << 30)) / float(1 << 30)
    return F.floor(rate + drawn).cast("int")


def mix(docs: DataFrame, labelled: DataFrame, targets: dict[str, float], id_column: str = "doc_id",
        text_column: str = "text", max_rate: float = 1.0) -> DataFrame:
    """``docs`` with every row repeated, kept or left out by its rate; columns stay as they were.

    Rows that repeat share a draw. Nulls and empty tables: see ``document_rates``.
    """
    facts = document_rates(docs, labelled, targets, id_column, text_column, max_rate)
    turn = free_name(docs, "turn")
    uses = copies_of(facts["rate"], id_column, F.xxhash64(text_column))
    return docs.withColumn(turn, F.explode(F.array_repeat(F.lit(1), uses))).drop(turn)


def toxicity_domains(spark: SparkSession, folder: str) -> DataFrame:
    """Documents labelled as toxic or plain: ``doc_id`` and ``domain``."""
    return read_table(spark, folder, "labels").filter("toxic is not null").select(
        "doc_id", F.when(F.col("toxic") == 1, "toxic").otherwise("plain").alias("domain"))


def document_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens, domain posteriors, rate and number of uses of every document, towards 2% toxic tokens."""
    docs = read_table(spark, folder, "documents")
    facts = document_rates(docs, toxicity_domains(spark, folder), TARGETS)
    return docs.select("doc_id", F.xxhash64("text").alias("digest"), facts.alias("facts")).select(
        "doc_id", "facts.n_tokens", *(F.col("facts.posteriors")[k].alias(f"p_{name}") for k, name in enumerate(TARGETS)),
        "facts.rate", copies_of(F.col("facts.rate"), "doc_id", F.col("digest")).alias("n_uses"))
