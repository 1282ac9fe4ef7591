"""Credential findings against plain patterns and entropies computed anew for every window."""

import random
import re
from collections import Counter
from hashlib import sha256
from math import log2

import pytest

from pundi.llm.credentials import ALLOWED, CLASSES, WINDOW, document_credentials, random_spans, scan_credentials

# All credentials here are made up for the tests.
RANDOM_KEY = "q7Zk2VxP9mLr4TnB8wYc3HdJ"


def findings(spark, texts, **options):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return {row["doc_id"]: [tuple(found) for found in row["found"]] for row in scan_credentials(docs, **options).collect()}


def test_forms(spark):
    texts = ['é PASSWORD = "abcdefghijkl" token:short api_key=x', "AKIA1234567890ABCD AKIA12 secret=token=abcdefghijk",
             "ab 0123456789abcdef, 0123456789ABCDEF", None, ""]
    assert findings(spark, texts) == {
        0: [("assign", 2, 26)], 1: [("access", 0, 18), ("assign", 26, 50)], 2: [("hex", 3, 19)], 3: [], 4: []}


def test_a_failed_match_takes_its_text(spark):
    # The value of "token" is the short word "secret", so that word is no name of its own.
    assert findings(spark, ["token:secret:abcdefghijklmnop"]) == {0: []}


def test_random_strings_without_a_known_form(spark):
    found = findings(spark, [f"key {RANDOM_KEY}.", f"password={RANDOM_KEY}", f"x/{RANDOM_KEY}EXAMPLE", "z" * 5000 + "1",
                             "123e4567-e89b-42d3-a456-426614174000", "Donaudampfschifffahrtsgesellschaft"])
    assert found == {0: [("entropy", 4, 28)], 1: [("assign", 0, 33)], 2: [], 3: [], 4: [], 5: []}
    assert findings(spark, [RANDOM_KEY], allowed=(RANDOM_KEY,)) == {0: []}
    assert findings(spark, [RANDOM_KEY + "-EXAMPLE"], allowed=())[0][0][0] == "entropy"


def test_windows_equal_entropies_computed_anew():
    draw = random.Random(3)
    for _ in range(200):
        text = "".join(draw.choices(draw.choice(["ab1", "0123456789abcdef", "abcdefghijklmnopqrstuvwxyz0123456789"]), k=draw.randint(1, 60)))
        covered = set()
        for start in range(len(text) - WINDOW + 1):
            shares = [k / WINDOW for k in Counter(text[start:start + WINDOW]).values()]
            if -sum(share * log2(share) for share in shares) >= 3.2 - 1e-9:
                covered |= set(range(start, start + WINDOW))
        assert {k for start, end in random_spans(text, 3.2) for k in range(start, end)} == covered


def test_classes_and_allowed_patterns_compile():
    assert all(re.compile(pattern) for pattern in ALLOWED) and [kind.min_entropy for kind in CLASSES] == [3.0, 3.5, 3.7]


def test_digest_columns(spark, tmp_path):
    docs = [(1, "token = 0123456789abcdef", 0), (1, "token = 0123456789abcdef", 0), (None, RANDOM_KEY, 1), (3, None, 2)]
    spark.createDataFrame(docs, "doc_id long, text string, found int").write.parquet(f"{tmp_path}/documents.parquet")
    rows = document_credentials(spark, str(tmp_path)).collect()
    by_id = {row["doc_id"]: row for row in rows}
    assert len(rows) == 4
    assert (by_id[1]["n_assign"], by_id[1]["n_access"], by_id[1]["n_hex"]) == (1, 0, 1)
    assert by_id[1]["spans"] == "assign:0:24,hex:8:24"
    assert by_id[1]["base_sha256"] == sha256(b"assign:0:24,hex:8:24").hexdigest()
    assert by_id[None]["spans"] == "entropy:0:24" and by_id[None]["n_hex"] == 0
    assert by_id[3]["spans"] == "" and by_id[3]["base_sha256"] == by_id[None]["base_sha256"]


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_tables_without_text(spark, rows):
    assert len(scan_credentials(spark.createDataFrame(rows, "doc_id long, text string")).collect()) == len(rows)
