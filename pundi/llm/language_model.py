"""Score documents with a causal self-attention language model and a word unigram model.

Words and their counts are gathered from all documents that may be learnt
from. The counts of subword tokens follow from them and decide which tokens
the attention model tells apart; the remaining ones share a class and are
told apart by their counts. The attention weights are fitted on all distinct
texts: in each round every task trains on its own share, and the mean of the
tasks' weights starts the next round. Every document is then scored over its
whole text.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil, log10

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pundi.llm import attention
from pundi.llm.batches import held_out, read_table
from pundi.llm.packing import default_ranks_file, load_encoder
from pundi.session import ensure_checkpoint_dir

#: Token classes of the attention model, the shared one included.
CLASSES = 1024
#: Words whose counts every task holds; the counts of all others are joined.
FREQUENT_WORDS = 200_000
#: Longest frequent word in bytes, so that the held counts have a size bound.
LONGEST_FREQUENT = 64
#: Learning rate of each training round; a pass over the texts is dealt over all rounds.
RATES = (0.01,) * 6 + (0.003,) * 3 + (0.001,)
#: Windows of a training step, those shuffled together, and the least a task should hold.
STEP, SHUFFLED, TASK = 256, 16_384, 50_000


def lower_words(text: str | None) -> list[bytes]:
    """Words of a text with A-Z lower-cased."""
    return text.encode().lower().split() if text else []


def count_words(docs: DataFrame, text_column: str) -> DataFrame:
    """``word`` and ``n`` over all texts; tasks add up their words before anything is shuffled."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch.column(0):
                seen.update(lower_words(text.as_py()))
                if len(seen) > 500_000:
                    yield from rows(seen)
                    seen.clear()
        yield from rows(seen)

    def rows(seen: Counter[bytes]) -> Iterator[pa.RecordBatch]:
        yield from pa.table({"word": pa.array(seen.keys(), pa.binary()), "n": pa.array(seen.values(), pa.int64())}
                            ).to_batches(max_chunksize=50_000)

    return docs.select(text_column).mapInArrow(run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


class Subwords:
    """Token ids of words, each with the space before it, and an id for the end of a text."""

    def __init__(self, ranks_file: str):
        self.encoder = load_encoder(ranks_file)
        self.end = self.encoder.max_token_value + 1

    def encode(self, words: list[bytes]) -> np.ndarray:
        """Ids of a text's words, without the end."""
        return self.encoder.encode_to_numpy((b" " + b" ".join(words)).decode(), disallowed_special=()) if words \
            else np.zeros(0, np.uint32)


def count_subwords(words: DataFrame, ranks_file: str) -> np.ndarray:
    """How often each token id occurs in the counted words; the end of texts is not among them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        subwords = Subwords(ranks_file)
        counts = np.zeros(subwords.end, np.int64)
        for batch in batches:
            for word, n in zip(batch.column("word").to_pylist(), batch.column("n").to_pylist()):
                for token in subwords.encoder.encode_ordinary(" " + word.decode()):
                    counts[token] += n
        found = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts[found])], names=["token", "n"])

    rows = words.mapInArrow(run, "token long, n long").groupBy("token").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(Subwords(ranks_file).end, np.int64)
    for row in rows:
        counts[row["token"]] = row["n"]
    return counts


@dataclass(frozen=True)
class LanguageModel:
    """Attention weights with the class of each token and its log-probability within the class."""

    weights: attention.Weights
    class_of: np.ndarray
    within: np.ndarray
    ranks_file: str

    def score_many(self, texts: Iterator[list[bytes]], subwords: Subwords) -> Iterator[float]:
        """Log10 probability of each text, given as words; windows of several texts share a batch."""
        held, sizes, known = [], [], []
        n_held = 0
        for words in texts:
            tokens = np.append(subwords.encode(words), subwords.end)
            held.append(attention.windows(self.class_of[tokens], len(self.weights["token"]) - 2))
            sizes.append(len(held[-1][0]))
            known.append(float(self.within[tokens].sum()))
            n_held += sizes[-1]
            if n_held >= 16 * attention.BATCH:
                yield from self._totals(held, sizes, known)
                held, sizes, known, n_held = [], [], [], 0
        if held:
            yield from self._totals(held, sizes, known)

    def _totals(self, held: list, sizes: list[int], known: list[float]) -> list[float]:
        inputs, targets = (np.concatenate(part) for part in zip(*held))
        chances = [attention.log_chances(self.weights, inputs[k:k + attention.BATCH], targets[k:k + attention.BATCH])
                   .reshape(-1, attention.STRIDE).sum(1, dtype=np.float64) for k in range(0, len(inputs), attention.BATCH)]
        sums = np.add.reduceat(np.concatenate(chances), np.append(0, np.cumsum(sizes)[:-1]))
        return ((sums + known) / np.log(10)).tolist()


def training_steps(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Inputs and targets of about ``STEP`` windows each, from texts given as classes."""
    random = np.random.default_rng(1)

    def shuffled(held: list) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        inputs, targets = (np.concatenate(part) for part in zip(*held))
        for rows in np.array_split(random.permutation(len(inputs)), ceil(len(inputs) / STEP)):
            yield inputs[rows], targets[rows]

    held, n_held = [], 0
    for batch in batches:
        for classes in batch.column(0).to_pylist():
            held.append(attention.windows(np.frombuffer(classes, "<i2"), CLASSES))
            n_held += len(held[-1][0])
            if n_held >= SHUFFLED:
                yield from shuffled(held)
                held, n_held = [], 0
    if held:
        yield from shuffled(held)


def train_round(texts: DataFrame, weights: attention.Weights, rate: float) -> attention.Weights:
    """Mean of the weights that the tasks reach from ``weights``, each counted by its steps; Spark adds them up."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        learnt, n_steps = attention.train(weights, training_steps(batches), rate)
        if n_steps:
            values = np.concatenate([[1.0], *(value.ravel() for value in learnt.values())]) * n_steps
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(values))), pa.array(values)], names=["place", "total"])

    sums = texts.mapInArrow(run, "place long, total double").groupBy("place").agg(F.sum("total").alias("total")).toArrow()
    if not len(sums):
        return weights
    totals = sums.column("total").to_numpy()[np.argsort(sums.column("place").to_numpy())]
    ends = np.cumsum([value.size for value in weights.values()])
    parts = np.split((totals[1:] / totals[0]).astype(np.float32), ends[:-1])
    return {name: part.reshape(value.shape) for (name, value), part in zip(weights.items(), parts)}


def fit(docs: DataFrame, words: DataFrame, n_docs: int, ranks_file: str, text_column: str,
        min_windows: int = 384_000) -> LanguageModel:
    """Classes from all counted words; attention weights from every distinct text.

    Texts are used once, or as often as it takes to train on ``min_windows``
    windows. The driver only receives the mean weights of each round.
    """
    counts = np.append(count_subwords(words, ranks_file), n_docs)
    order = np.argsort(-counts, kind="stable")
    class_of = np.full(len(counts), CLASSES - 1, np.int64)
    class_of[order[:CLASSES - 1]] = np.arange(CLASSES - 1)
    if class_of[-1] == CLASSES - 1:  # the end always has a class of its own
        class_of[order[CLASSES - 2]], class_of[-1] = CLASSES - 1, CLASSES - 2
    shared = class_of == CLASSES - 1
    within = np.where(shared, np.log((counts + 1) / (counts + 1)[shared].sum()), 0)
    weights = attention.new_weights(np.bincount(class_of, counts, CLASSES))

    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        subwords = Subwords(ranks_file)
        for batch in batches:
            known = [class_of[np.append(subwords.encode(lower_words(text.as_py())), subwords.end)].astype("<i2").tobytes()
                     for text in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array(known, pa.binary())], names=["classes"])

    texts = (docs.select(text_column).distinct().mapInArrow(classify, "classes binary")
             .withColumn("part", F.pmod(F.xxhash64("classes"), F.lit(len(RATES)))).checkpoint())
    n_windows = texts.agg(F.sum(F.ceil(F.length("classes") / (2 * attention.STRIDE)))).first()[0]
    if n_windows:
        passes = ceil(min_windows / n_windows)
        texts = texts.coalesce(ceil(n_windows / TASK))
        for turn, rate in enumerate(RATES):  # the parts turn * passes to (turn + 1) * passes - 1, counted round and round
            before, after = (F.floor((F.lit(end * passes - 1) - F.col("part")) / len(RATES)) for end in (turn, turn + 1))
            chosen = texts.withColumn("uses", (after - before).cast("int")).filter("uses > 0")
            weights = train_round(chosen.select("classes", F.explode(F.array_repeat(F.lit(1), F.col("uses"))))
                                  .select("classes"), weights, rate)
    return LanguageModel(weights, class_of, within, ranks_file)


def score_texts(docs: DataFrame, training: DataFrame, ranks_file: str, id_column: str = "doc_id",
                text_column: str = "text") -> DataFrame:
    """Log10 probability of every text in ``docs`` under models learnt from ``training``.

    Returns ``doc_id``, ``n_tokens`` (words and one end), ``n_known`` (those
    seen in training), ``train_tokens``, ``base_score`` (add-one unigram
    model over words) and ``score`` (attention model). Null and empty texts
    hold only the end. Repeated rows score alike, null ids are kept, other
    columns are ignored and no rows give no rows.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    counts = count_words(training, text_column).checkpoint()
    n_docs = training.count()
    n_words, n_types = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    total = n_words + n_docs
    unseen = log10(total + n_types + (n_docs > 0) + 1)
    frequent = {bytes(row["word"]): log10(row["n"] + 1) for row in counts.filter(F.length("word") <= LONGEST_FREQUENT)
                .orderBy(F.desc("n"), "word").limit(FREQUENT_WORDS).toLocalIterator()}
    model = fit(training, counts, n_docs, ranks_file, text_column)
    shared = docs.sparkSession.sparkContext.broadcast(frequent)
    id_type = docs.schema[id_column].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        logs = shared.value
        subwords, first = Subwords(model.ranks_file), TaskContext.get().partitionId() << 33
        for batch in batches:
            facts = []

            def texts() -> Iterator[list[bytes]]:
                for text in batch.column(1):
                    words = lower_words(text.as_py())
                    found = list(map(logs.get, words))
                    rare = [word for word, log in zip(words, found) if log is None] if None in found else []
                    facts.append((len(words), sum(filter(None, found)), rare))
                    yield words

            scores = list(model.score_many(texts(), subwords))
            n_words, known, rare = zip(*facts) if facts else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(first, first + len(facts)), pa.int64()), batch.column(0), pa.array(n_words, pa.int64()),
                 pa.array(known, pa.float64()), pa.array(rare, pa.list_(pa.binary())), pa.array(scores, pa.float64())],
                names=["row", "doc_id", "n_words", "known", "rare", "score"])
            first += len(facts)

    scored = docs.select(id_column, text_column).mapInArrow(
        run, f"row long, doc_id {id_type}, n_words long, known double, rare array<binary>, score double").checkpoint()
    rest = (scored.select("row", F.explode("rare").alias("word")).join(counts, "word")
            .groupBy("row").agg(F.count("*").alias("n_found"), F.sum(F.log10(F.col("n") + 1)).alias("rest")))
    n_tokens = F.col("n_words") + 1
    return scored.join(rest, "row", "left").select(
        "doc_id", n_tokens.alias("n_tokens"),
        (F.col("n_words") - F.size("rare") + F.coalesce("n_found", F.lit(0)) + int(n_docs > 0)).cast("long").alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("known") + F.coalesce("rest", F.lit(0.0)) + log10(n_docs + 1) - n_tokens * unseen).alias("base_score"),
        "score")


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Both scores of every document; a seventh of the documents is never learnt from."""
    docs = read_table(spark, folder, "documents")
    scored = score_texts(docs, docs.filter(~held_out(7, 2)), default_ranks_file())
    return scored.select("doc_id", held_out(7, 2).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")
