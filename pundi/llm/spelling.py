"""Group spelling variants: words that one inserted, deleted or replaced letter turns into each other.

Such words have almost the same letters. A word's letters, counted, are a
binary vector with one place for each letter's first, second, ... occurrence;
one edit changes at most two places. The places are dealt into parts, and a
word is signed once for each choice of parts that two changes can leave
alone. Words within one edit therefore share a signature, an equi-join brings
them together, and their edit distance decides.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pundi.llm.blocks import GROUP, deal_pairs
from pundi.session import ensure_checkpoint_dir

#: Runs of letters without and with accents, after A-Z became lower-case.
WORD = re.compile("[a-zÀ-ÿ]+")
#: Places that one edit changes, and the parts into which places are dealt.
CHANGES, PARTS = 2, 4
#: Words of a block; a group of two blocks is compared in one task.
BLOCK = 1024


def count_words(docs: DataFrame, text_column: str, min_length: int, min_count: int) -> DataFrame:
    """``word`` and its number of occurrences ``n`` in all texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = Counter()
            for text in batch.column(0):
                seen.update(WORD.findall((text.as_py() or "").encode().lower().decode()))
            kept = {word: n for word, n in seen.items() if len(word) >= min_length}
            yield pa.RecordBatch.from_arrays([pa.array(kept.keys(), pa.string()), pa.array(kept.values(), pa.int64())],
                                             names=["word", "n"])

    return (docs.select(text_column).mapInArrow(count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= min_count))


def signatures(word: str, min_length: int) -> list[str]:
    """Texts of which two words within one edit share at least one.

    One edit also leaves the first half of the shortest allowed word alone or
    the rest of it at the end, so each signature is given with either end.
    This splits the words made of few common letters, which share signatures
    in great numbers.
    """
    parts: list[list[str]] = [[] for _ in range(PARTS)]
    seen: Counter[str] = Counter()
    for letter in sorted(word):
        parts[(ord(letter) + seen[letter]) % PARTS].append(letter)
        seen[letter] += 1
    half = min_length // 2
    ends = (f"<{word[:half]}", f">{word[-(min_length - half):]}")
    return [f"{','.join(map(str, chosen))}:{'|'.join(''.join(parts[part]) for part in chosen)}{end}"
            for chosen in combinations(range(PARTS), PARTS - CHANGES) for end in ends]


def near_words(words: DataFrame, min_length: int) -> DataFrame:
    """Pairs ``a``, ``b`` of different ``words`` within one edit, with their counts ``n_a`` and ``n_b``, each once."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [signatures(word, min_length) for word in batch.column("word").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.list_(pa.string()))],
                                             names=[*batch.schema.names, "signatures"])

    signed = (words.mapInArrow(sign, "word string, n long, signatures array<string>")
              .select("word", "n", F.explode("signatures").alias("signature"))
              .select("word", "n", F.xxhash64("signature").alias("bucket")))
    dealt = deal_pairs(signed, "word", BLOCK, [])
    a, b = (dealt.select(*GROUP, F.col("side").alias(f"side_{end}"), F.col("word").alias(end), F.col("n").alias(f"n_{end}"))
            for end in "ab")
    new = (F.col("first_block") == F.col("second_block")) | (F.col("side_a") != F.col("side_b"))
    return (a.join(b, GROUP).filter((F.col("a") < F.col("b")) & new & (F.levenshtein("a", "b", 1) == 1))
            .select("a", "n_a", "b", "n_b").distinct())


def final_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the end of the chain of forms that starts at ``word``.

    Each round follows twice as many steps. Counts grow along a chain, so it has an end.
    """
    reached = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        further = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = reached.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint()
        reached = moved.drop("moved")
        if moved.filter("moved").isEmpty():
            return reached


def group_spellings(docs: DataFrame, text_column: str = "text", min_length: int = 7, min_count: int = 2,
                    min_ratio: int = 10) -> DataFrame:
    """Every word of the texts with the more common word that it is probably a misspelling of.

    Words are runs of letters, A-Z in lower case, of at least ``min_length``
    characters and ``min_count`` occurrences ``n``. ``n_near`` counts the
    words within one edit. ``form`` is the most common of them (among equals
    the first in code-point order) if it occurs at least ``min_ratio`` times
    as often, else null; ``form_n`` is its count. ``root`` follows forms to
    the last and is the word itself if it has none.

    Null and empty texts have no words, repeated rows count again, other
    columns are ignored and no rows give no rows.
    """
    if min_length < 2 or min_ratio < 2:
        raise ValueError("min_length and min_ratio must be at least 2")
    ensure_checkpoint_dir(docs.sparkSession)
    words = count_words(docs, text_column, min_length, min_count).checkpoint()
    pairs = near_words(words, min_length)
    ends = [F.struct(F.col(word).alias("word"), F.struct((-F.col(f"n_{other}")).alias("n"), F.col(other).alias("word")).alias("near"))
            for word, other in ("ab", "ba")]
    near = (pairs.select(F.explode(F.array(*ends)).alias("end")).select("end.*")
            .groupBy("word").agg(F.count("*").alias("n_near"), F.min("near").alias("first")))
    common = -F.col("first.n") >= min_ratio * F.col("n")
    formed = (words.join(near, "word", "left")
              .select("word", F.when(common, F.col("first.word")).alias("form"), "n",
                      F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                      F.when(common, -F.col("first.n")).alias("form_n")).checkpoint())
    roots = final_forms(formed.filter(F.col("form").isNotNull()))
    return formed.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
