"""Spelling groups against a comparison of all pairs of words."""

import random
import re
from collections import Counter

from pundi.llm import spelling
from pundi.llm.spelling import group_spellings, signatures


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return False
    same = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[same + (len(a) == len(b)):] == b[same + 1:]


def compared(texts: list, min_length: int) -> set[tuple]:
    """Every word with its form, found by comparing it with all others."""
    counts = Counter(word for text in texts for word in re.findall("[a-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))
    counts = {word: n for word, n in counts.items() if n >= 2 and len(word) >= min_length}
    near = {word: sorted((-counts[other], other) for other in counts if one_edit(word, other)) for word in counts}
    form = {word: found[0][1] for word, found in near.items() if found and -found[0][0] >= 10 * counts[word]}

    def root(word):
        return root(form[word]) if word in form else word

    return {(word, form.get(word), root(word), n, len(near[word]), counts.get(form.get(word))) for word, n in counts.items()}


def texts(seed: int) -> list[str]:
    """Made-up words over few letters, so that many are near each other and share signatures."""
    draw = random.Random(seed)
    words = ["".join(draw.choices("abÉé", k=draw.randint(5, 9))) for _ in range(60)]
    common = [word for k, word in enumerate(words) for _ in range(1 + (k % 4 == 0) * 40)]
    out = []
    for _ in range(400):
        row = draw.choices(common, k=10)
        k = draw.randrange(10)
        at = draw.randrange(len(row[k]))
        row[k] = row[k][:at] + draw.choice(["", "a", "b", "ab"]) + row[k][at + 1:]
        out.append(draw.choice([" ", "-", "1"]).join(row))
    return [*out, None, "", "Running RUNNING runnning runnning " + "running " * 30]


def test_groups_equal_a_comparison_of_all_pairs(spark, monkeypatch):
    rows = texts(5)
    docs = spark.createDataFrame([(text, k) for k, text in enumerate(rows)], "text string, word int")
    expected = compared(rows, 7)
    assert len(expected) > 50 and sum(bool(form) for _, form, *_ in expected) > 10
    assert {tuple(row) for row in group_spellings(docs).collect()} == expected
    # Groups of words with one signature may be of any size: tiny blocks give the same result.
    monkeypatch.setattr(spelling, "BLOCK", 3)
    assert {tuple(row) for row in group_spellings(docs).collect()} == expected


def test_chains_of_forms(spark):
    # Each spelling is ten times as common as the one before it.
    counts = {"mississipi": 2, "mississippi": 20, "mississippis": 200, "mississippise": 2000}
    docs = spark.createDataFrame([(" ".join([word] * n),) for word, n in counts.items()], "text string")
    found = {row["word"]: (row["form"], row["root"]) for row in group_spellings(docs).collect()}
    assert found["mississipi"] == ("mississippi", "mississippise") and found["mississippise"] == (None, "mississippise")


def test_words_within_one_edit_share_a_signature():
    draw = random.Random(2)
    for _ in range(3000):
        word = "".join(draw.choices("abcdeé", k=draw.randint(7, 12)))
        at = draw.randrange(len(word))
        other = draw.choice([word[:at] + "f" + word[at:], word[:at] + "f" + word[at + 1:]])
        assert not set(signatures(word, 7)).isdisjoint(signatures(other, 7))


def test_no_words(spark):
    assert group_spellings(spark.createDataFrame([], "text string")).collect() == []
    assert group_spellings(spark.createDataFrame([(None,), ("short words only",)], "text string")).collect() == []
