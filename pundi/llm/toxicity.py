"""Toxicity scores from subword embeddings.

A text is cut into spans of a few words. Every span is the average of the
embeddings of its words' character n-grams, and a linear softmax turns it
into a probability; embeddings and softmax are trained together. Misspelt
and inflected forms share most n-grams with the words seen in training, so
they land near them. A document is as toxic as its worst span, which keeps
one insult visible in a long text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pundi.llm.batches import held_out, read_table

NGRAMS = range(3, 7)
BUCKET_BITS = 18
SPAN_WORDS = 8
SPACE = 32


def span_ngrams(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Hashed character n-grams of a text, and the span each belongs to.

    N-grams run over UTF-8 bytes with A-Z lower-cased and may include the
    space before or after their word.
    """
    words = text.encode().lower().split() if text else []
    data = np.frombuffer(b" " + b" ".join(words) + b" ", np.uint8)
    breaks = np.cumsum(data == SPACE)
    codes, hashed = data.astype(np.uint64), np.zeros(len(data), np.uint64)
    buckets, spans = [], []
    for n in range(1, NGRAMS.stop):
        if len(data) < n:
            break
        hashed = hashed[:len(data) - n + 1] * np.uint64(0x100000001B3) + codes[n - 1:]
        if n in NGRAMS:
            inside = np.flatnonzero(breaks[n - 2:len(breaks) - 1] == breaks[:len(hashed)])
            mixed = (hashed[inside] + np.uint64(n)) * np.uint64(0x9E3779B97F4A7C15)
            buckets.append((mixed >> np.uint64(64 - BUCKET_BITS)).astype(np.int64))
            spans.append((breaks[inside] - 1) // SPAN_WORDS)
    if not buckets:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate(buckets), np.concatenate(spans)


@dataclass(frozen=True)
class ToxicityModel:
    """What each n-gram adds to a span's log-odds, before averaging, and the log-odds of an empty span."""

    ngram_scores: np.ndarray
    bias: float

    def span_odds(self, text: str | None) -> np.ndarray:
        """Log-odds of every span; a text without words has one, the bias."""
        buckets, spans = span_ngrams(text)
        if not len(buckets):
            return np.array([self.bias])
        found = np.bincount(spans)
        return np.bincount(spans, self.ngram_scores[buckets]) / np.maximum(found, 1) + self.bias

    def score(self, text: str | None) -> float:
        """Probability that the worst span of the text is toxic."""
        return float(1 / (1 + np.exp(-np.clip(self.span_odds(text).max(), -50, 50))))


def train(texts: list[str | None], toxic: list[int], dimensions: int = 8, steps: int = 1200, batch: int = 256,
          rate: float = 0.5, seed: int = 1) -> ToxicityModel:
    """Fit embeddings and softmax by AdaGrad on batches of as many toxic as plain spans.

    At first every span carries its document's label. From the second
    quarter on, each document is represented by its worst span under the
    current model, as in scoring: plain documents must not have a single
    suspicious span, and toxic ones need only one.
    """
    random = np.random.default_rng(seed)
    found = [(span_ngrams(text), label) for text, label in zip(texts, toxic)]
    found = [(buckets.astype(np.int32), spans, label) for (buckets, spans), label in found if len(buckets)]
    if len({label for *_, label in found}) < 2:
        share = (sum(toxic) + 1) / (len(toxic) + 2)
        return ToxicityModel(np.zeros(1 << BUCKET_BITS, np.float32), float(np.log(share / (1 - share))))
    ids, lengths, owners = [], [], []
    for document, (buckets, spans, _) in enumerate(found):
        ids.append(buckets[np.argsort(spans, kind="stable")])
        n = np.bincount(spans)
        lengths.append(n[n > 0])
        owners.append(np.full(len(lengths[-1]), document))
    labels = np.array([label for *_, label in found])
    found.clear()
    ids, lengths, owners = np.concatenate(ids), np.concatenate(lengths), np.concatenate(owners)
    starts = np.append(0, np.cumsum(lengths))
    pools = [np.flatnonzero(labels[owners] == label) for label in (0, 1)]
    embeddings = np.zeros((1 << BUCKET_BITS, dimensions), np.float32)
    softmax, bias = random.normal(0, 0.1, (2, dimensions)), np.zeros(2)
    seen = [np.full(len(embeddings), 1e-6, np.float32), np.full_like(softmax, 1e-6), np.full_like(bias, 1e-6)]
    truth = np.repeat([0, 1], batch // 2)
    for step in range(steps):
        if step >= steps // 4 and step % 100 == 0:
            odds = span_means(embeddings @ (softmax[1] - softmax[0]).astype(np.float32), ids, starts)
            by_document = np.lexsort((odds, owners))
            worst = by_document[np.append(np.flatnonzero(np.diff(owners[by_document])), len(owners) - 1)]
            pools = [worst[labels == label] for label in (0, 1)]
        rows = np.concatenate([random.choice(pool, batch // 2) for pool in pools])
        n = lengths[rows]
        firsts = np.append(0, np.cumsum(n)[:-1])
        grams = ids[np.repeat(starts[rows] - firsts, n) + np.arange(n.sum())]
        hidden = np.add.reduceat(embeddings[grams], firsts, axis=0) / n[:, None]
        scores = hidden @ softmax.T + bias
        chance = np.exp(scores - scores.max(1, keepdims=True))
        chance /= chance.sum(1, keepdims=True)
        chance[np.arange(len(rows)), truth] -= 1
        chance /= len(rows)
        pulls = np.repeat(chance @ softmax / n[:, None], n, axis=0)
        touched, inverse = np.unique(grams, return_inverse=True)
        change = np.stack([np.bincount(inverse, pulls[:, k]) for k in range(dimensions)], 1).astype(np.float32)
        seen[0][touched] += (change ** 2).mean(1)
        embeddings[touched] -= rate * change / np.sqrt(seen[0][touched])[:, None]
        for value, slope, total in ((softmax, chance.T @ hidden, seen[1]), (bias, chance.sum(0), seen[2])):
            total += slope ** 2
            value -= 0.1 * rate * slope / np.sqrt(total)
    return ToxicityModel((embeddings @ (softmax[1] - softmax[0])).astype(np.float32), float(bias[1] - bias[0]))


def span_means(scores: np.ndarray, ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Mean score of each span's n-grams, computed a slice of spans at a time to save memory."""
    means = [np.add.reduceat(scores[ids[starts[first]:starts[last]]], starts[first:last] - starts[first])
             for first in range(0, len(starts) - 1, 4096) for last in [min(first + 4096, len(starts) - 1)]]
    return np.concatenate(means) / np.diff(starts)


def fit(docs: DataFrame, labelled: DataFrame, id_column: str = "doc_id", text_column: str = "text",
        max_toxic: int = 1200, max_plain: int = 2000, max_chars: int = 20_000) -> ToxicityModel:
    """Train on a sample of labelled documents, bounded by rows of each label and by characters of a text.

    ``labelled`` has ``doc_id`` and ``toxic`` (0 or 1; others are ignored).
    One task trains the model; the driver only receives the result.
    """
    picked = None
    for label, most in ((1, max_toxic), (0, max_plain)):
        rows = (labelled.filter((F.col("toxic") == label) & F.col("doc_id").isNotNull())
                .select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
        picked = rows if picked is None else picked.union(rows)
    texts = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    sample = (texts.filter(F.length("text") <= max_chars).join(F.broadcast(picked), "doc_id")
              .select("doc_id", "text", F.col("toxic").cast("int")).repartition(1).sortWithinPartitions("doc_id", "text")
              .select("text", "toxic"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches, schema=pa.schema([("text", pa.string()), ("toxic", pa.int32())])).to_pydict()
        model = train(rows["text"], rows["toxic"])
        yield pa.RecordBatch.from_arrays(
            [pa.array([model.ngram_scores.tobytes()]), pa.array([model.bias])], names=["ngram_scores", "bias"])

    found = sample.mapInArrow(run, "ngram_scores binary, bias double").collect()
    if not found:
        return ToxicityModel(np.zeros(1 << BUCKET_BITS, np.float32), 0.0)
    return ToxicityModel(np.frombuffer(found[0]["ngram_scores"], np.float32), found[0]["bias"])


def score_documents(docs: DataFrame, model: ToxicityModel, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """``doc_id`` and toxicity ``score`` (0 to 1) of every row, over the whole text.

    Null and empty texts get the score of a text without evidence. Repeated
    rows score alike, null ids are kept, other columns are ignored and an
    empty table gives no rows.
    """
    id_type = docs.schema[id_column].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [model.score(text.as_py()) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())],
                                             names=["doc_id", "score"])

    return docs.select(id_column, text_column).mapInArrow(run, f"doc_id {id_type}, score double")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a third of the documents is never learnt from."""
    docs = read_table(spark, folder, "documents")
    model = fit(docs, read_table(spark, folder, "labels").filter(~held_out(3, 1)))
    return score_documents(docs, model).select(
        "doc_id", held_out(3, 1).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
