"""Quality rules for documents, run as a short-circuit cascade.

Each rule is timed on a bounded sample and its share of rejections counted
there; rules then run in the order of rejections per second. A document
leaves the cascade at its first failed rule, so costly rules only see what
cheap, selective ones let through. The order changes the cost, never the
verdict.
"""

from __future__ import annotations

import time
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pundi.llm.batches import read_table, split_words

SPACES = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"


class Measures:
    """Counts of one text, each computed when first asked for."""

    def __init__(self, text: str | None):
        self.text = text or ""

    @cached_property
    def words(self) -> list[bytes]:
        return split_words(self.text)

    @property
    def n_words(self) -> int:
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        return len(self.text) - sum(map(self.text.count, SPACES))

    @cached_property
    def n_symbols(self) -> int:
        return sum(map(self.text.count, SYMBOLS))

    @cached_property
    def n_dup_lines(self) -> int:
        lines = [line for line in self.text.split("\n") if line.strip(SPACES)]
        return len(lines) - len(set(lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """Words inside any three-word window that occurs at least twice."""
        words = self.words
        windows = list(zip(words, words[1:], words[2:]))
        if len(set(windows)) == len(windows):
            return 0
        found, covered, end = Counter(windows), 0, 0
        for start, window in enumerate(windows):
            if found[window] > 1:
                covered += start + 3 - max(start, end)
                end = start + 3
        return covered

    @cached_property
    def n_capitals(self) -> int:
        """Words of two or more letters without a lower-case one."""
        return sum(map(str.isupper, self.text.split()))


@dataclass(frozen=True)
class Rule:
    """A named test that holds for texts to reject."""

    name: str
    rejects: Callable[[Measures], bool]


BASE_RULES = (
    Rule("too_few_words", lambda m: m.n_words < 50),
    Rule("repeated_windows", lambda m: 100 * m.n_repeat_words > 50 * m.n_words),
)
RULES = (
    *BASE_RULES,
    Rule("symbols", lambda m: 10 * m.n_symbols > m.n_words),
    Rule("repeated_lines", lambda m: 2 * m.n_dup_lines > m.text.count("\n") + 1),
    Rule("word_length", lambda m: not 2 * m.n_words <= m.word_chars <= 25 * m.n_words),
    Rule("capitals", lambda m: 2 * m.n_capitals > m.n_words),
)


def order_rules(texts: list[str | None], rules: tuple[Rule, ...] = RULES) -> tuple[Rule, ...]:
    """Rules by rejections per second on the sample, highest first; the given order breaks ties."""
    gains = []
    for rule in rules:
        began = time.perf_counter()
        rejected = sum(rule.rejects(Measures(text)) for text in texts)
        gains.append(rejected / max(time.perf_counter() - began, 1e-9))
    return tuple(rule for _, _, rule in sorted(
        (-gain, place, rule) for place, (gain, rule) in enumerate(zip(gains, rules))))


def first_rejection(measures: Measures, rules: tuple[Rule, ...]) -> str | None:
    """Name of the first rule that rejects the text, or None if all accept it."""
    return next((rule.name for rule in rules if rule.rejects(measures)), None)


def sample_texts(docs: DataFrame, text_column: str, rows: int, max_chars: int = 50_000) -> list[str | None]:
    """Up to ``rows`` texts of at most ``max_chars`` to time rules on; which ones they are affects speed only."""
    short = F.coalesce(F.length(text_column), F.lit(0)) <= max_chars
    return [row[0] for row in docs.select(text_column).filter(short).limit(rows).collect()]


def judge(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
          rules: tuple[Rule, ...] = RULES, counts: tuple[str, ...] = (), sample_rows: int = 300) -> DataFrame:
    """The verdict on every document: ``doc_id``, the named ``counts``, ``rejected_by`` (null if kept).

    ``rejected_by`` is the first rule that failed in the order chosen. Null
    and empty texts have no words. Repeated rows are judged alike, null ids
    are kept, other columns are ignored and an empty table gives no rows.
    """
    ordered = order_rules(sample_texts(docs, text_column, sample_rows), rules)
    id_type = docs.schema[id_column].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            verdicts, found = [], [[] for _ in counts]
            for text in batch.column(1):
                measures = Measures(text.as_py())
                verdicts.append(first_rejection(measures, ordered))
                for column, name in zip(found, counts):
                    column.append(getattr(measures, name))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(column, pa.int64()) for column in found),
                 pa.array(verdicts, pa.string())], names=["doc_id", *counts, "rejected_by"])

    return docs.select(id_column, text_column).mapInArrow(
        run, ", ".join([f"doc_id {id_type}", *(f"{name} long" for name in counts), "rejected_by string"]))


def keep_good(docs: DataFrame, text_column: str = "text", rules: tuple[Rule, ...] = RULES,
              sample_rows: int = 300) -> DataFrame:
    """The rows of ``docs`` that every rule accepts, with all their columns as they were.

    Null and empty texts have no words and are judged like other short ones.
    Rows that repeat stay or go together, and an empty table stays empty.
    """
    ordered = order_rules(sample_texts(docs, text_column, sample_rows), rules)
    place = docs.columns.index(text_column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(
                [first_rejection(Measures(text.as_py()), ordered) is None for text in batch.column(place)],
                pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of every document; ``base_failed`` marks short and self-repeating texts."""
    judged = judge(read_table(spark, folder, "documents"),
                   counts=("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        ((F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))).alias("base_failed"),
        F.col("rejected_by").isNull().alias("kept"))
