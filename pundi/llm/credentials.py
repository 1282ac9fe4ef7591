"""Find credentials that texts give away: by their form, and by how random they look.

Passwords and keys that follow a known form are found by patterns. Others are
found by entropy: strings of letters, digits and a few signs are scanned with
a sliding window, and a window whose characters are spread as evenly as in a
random string of its character class is part of a secret. Strings that are
known to be harmless are left out.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from math import log2

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pundi.llm.batches import read_table

#: Kinds of findings, in the order in which those with the same start are listed.
KINDS = ("assign", "access", "hex", "entropy")
#: A value given to a name such as ``password``; the value is the second group.
ASSIGNED = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                      re.ASCII | re.IGNORECASE)
NAMES = (b"passw", b"secret", b"token", b"api")
MIN_ASSIGNED = 12
#: An access key id and a hexadecimal string, each with its least length.
ACCESS_KEY = re.compile("AKIA[A-Z0-9]{14,}")
HEX = re.compile("[0-9a-f]{16,}")


@dataclass(frozen=True)
class CharacterClass:
    """Characters that a string may hold, and the bits a character from which a window counts as random."""

    characters: re.Pattern
    min_entropy: float


#: From narrow to wide; a string belongs to the first class that holds all its characters. Each
#: bound lies two standard deviations below the mean of random strings of 20 characters.
CLASSES = (CharacterClass(re.compile("[0-9a-f]+|[0-9A-F]+"), 3.0),
           CharacterClass(re.compile("[0-9a-z]+|[0-9A-Z]+"), 3.5),
           CharacterClass(re.compile("[0-9A-Za-z+/_=-]+"), 3.7))
WINDOW = 20
CANDIDATE = re.compile("[0-9A-Za-z+/_=-]{%d,}" % WINDOW)
#: Harmless strings: without a digit or without a letter, UUIDs, checksums that name their method, placeholders.
ALLOWED = (r"[^0-9]+", r"[^A-Za-z]+", r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}", r"sha(1|256|384|512)-.+",
           r"(?i:.*(example|placeholder|changeme|dummy|abcdefgh|12345678).*)")
#: What a character that occurs k times in a window takes from its entropy, times the window's length.
#: While the window moves it holds one character more.
LOSS = [0.0, *(k * log2(k) for k in range(1, WINDOW + 2))]


def random_spans(text: str, min_entropy: float) -> list[tuple[int, int]]:
    """Stretches of ``text`` covered by windows with at least ``min_entropy`` bits a character.

    Counts and entropy change by one character on either side as the window moves.
    """
    most_loss = (log2(WINDOW) - min_entropy) * WINDOW + 1e-9
    counts: dict[str, int] = {}
    loss, spans = 0.0, []
    for end, char in enumerate(text, 1):
        count = counts.get(char, 0)
        loss += LOSS[count + 1] - LOSS[count]
        counts[char] = count + 1
        start = end - WINDOW
        if start > 0:
            left = text[start - 1]
            loss += LOSS[counts[left] - 1] - LOSS[counts[left]]
            counts[left] -= 1
        if start >= 0 and loss <= most_loss:
            if spans and start <= spans[-1][1]:
                spans[-1] = (spans[-1][0], end)
            else:
                spans.append((start, end))
    return spans


def find_credentials(text: str | None, allowed: re.Pattern) -> list[tuple[str, int, int]]:
    """Kind, start and end (in characters, end exclusive) of every finding, in order."""
    if not text:
        return []
    lower = text.encode().lower()
    found = [("assign", *match.span()) for match in (ASSIGNED.finditer(text) if any(name in lower for name in NAMES) else ())
             if len(match[2]) >= MIN_ASSIGNED]
    found += [("access", *match.span()) for match in ACCESS_KEY.finditer(text)]
    found += [("hex", *match.span()) for match in HEX.finditer(text)]
    by_form = list(found)
    for match in CANDIDATE.finditer(text):
        if allowed.fullmatch(match[0]):
            continue
        kind = next(kind for kind in CLASSES if kind.characters.fullmatch(match[0]))
        for start, end in random_spans(match[0], kind.min_entropy):
            start, end = start + match.start(), end + match.start()
            if not any(first <= start and end <= last for _, first, last in by_form):
                found.append(("entropy", start, end))
    return sorted(found, key=lambda finding: (finding[1], KINDS.index(finding[0])))


def scan_credentials(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                     allowed: tuple[str, ...] = ALLOWED) -> DataFrame:
    """``doc_id`` and ``found``, a list of ``kind``, ``start`` and ``end``, for every document.

    Kinds are ``assign`` (a value given to a name such as password),
    ``access`` (access key ids), ``hex`` and ``entropy``. A string that one of
    the patterns ``allowed`` matches as a whole is no finding by entropy, nor
    is a part of another finding.

    Null and empty texts have an empty list. Repeated rows are scanned alike,
    null ids are kept, other columns are ignored and no rows give no rows.
    """
    harmless = "|".join(f"(?:{pattern})" for pattern in allowed) or "(?!)"
    spans = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pattern = re.compile(harmless)
        for batch in batches:
            found = [[dict(zip(("kind", "start", "end"), finding)) for finding in find_credentials(text.as_py(), pattern)]
                     for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, spans)], names=["doc_id", "found"])

    id_type = docs.schema[id_column].dataType.simpleString()
    return docs.select(F.col(id_column), F.col(text_column)).mapInArrow(
        scan, f"doc_id {id_type}, found array<struct<kind: string, start: long, end: long>>")


def document_credentials(spark: SparkSession, folder: str) -> DataFrame:
    """Number of findings of each form, a digest of them and all findings of every document."""
    found = scan_credentials(read_table(spark, folder, "documents"))

    def listed(spans):
        return F.concat_ws(",", F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])))

    def number(kind):
        return F.size(F.filter("found", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")

    by_form = F.filter("found", lambda x: x["kind"] != "entropy")
    return found.select("doc_id", number("assign"), number("access"), number("hex"), F.sha2(listed(by_form), 256).alias("base_sha256"),
                        listed(F.col("found")).alias("spans"), number("entropy"))
