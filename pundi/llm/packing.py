"""Pack tokenised documents into training sequences of a fixed length.

Bounded-space online best fit: every task keeps a fixed number of open
sequences in a bitset keyed by their free space. A piece goes to the open
sequence it fills best; when none has room and the bound is reached, the
fullest one closes. One pass over the documents, no shuffle, and memory that
does not depend on the number of documents.
"""

from __future__ import annotations

import base64
import os
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pundi.llm.batches import read_table

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Strings that are one token wherever they occur in a text, with their ids.
WHOLE_TOKENS = {"<|endoftext|>": 50256}
SEPARATOR = 0
#: Pieces wait for about this many tokens and are then placed longest first, so short ones fill gaps.
LOOKAHEAD_TOKENS = 2_000_000


def load_encoder(ranks_file: str):
    """Byte-level BPE encoder from a file of base64 tokens and ranks."""
    import tiktoken

    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=WHOLE_TOKENS)


class OpenSequences:
    """At most ``bound`` unfinished sequences, found by free space through a bitset."""

    def __init__(self, capacity: int, bound: int, first_id: int):
        self.capacity, self.bound, self.next_id = capacity, bound, first_id
        self.by_free: defaultdict[int, list[int]] = defaultdict(list)
        self.free_bits = 0
        self.n_open = 0

    def _take(self, free: int) -> int:
        sequence = self.by_free[free].pop()
        if not self.by_free[free]:
            self.free_bits &= ~(1 << free)
        self.n_open -= 1
        return sequence

    def place(self, length: int) -> tuple[int, int]:
        """Sequence and offset for a piece of ``length`` tokens."""
        fitting = self.free_bits >> length
        if fitting:
            free = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(free)
        else:
            free, sequence = self.capacity, self.next_id
            self.next_id += 1
            if self.n_open == self.bound and length < self.capacity:
                self._take((self.free_bits & -self.free_bits).bit_length() - 1)
        if free > length:
            self.by_free[free - length].append(sequence)
            self.free_bits |= 1 << (free - length)
            self.n_open += 1
        return sequence, self.capacity - free


def piece_lengths(n_tokens: int, capacity: int) -> list[int]:
    """Lengths of a document's pieces: full ones, led by the remainder if there is one."""
    full, rest = divmod(n_tokens, capacity)
    return [rest] * (rest > 0) + [capacity] * full


def pack(docs: DataFrame, ranks_file: str, id_column: str = "doc_id", text_column: str = "text",
         capacity: int = 2048, open_sequences: int = 4096) -> DataFrame:
    """Place every document's tokens, ended by token 0, into sequences of ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, ``piece`` (from 0), ``start``
    (tokens of the document before it), ``length``, ``ids`` (little-endian
    unsigned 32-bit token ids), ``sequence_id`` and ``offset`` within the
    sequence. Documents longer than a sequence are cut; others stay whole.

    A null or empty text is one separator token. Rows that repeat are packed
    as often as they occur, null ids are kept, other columns are ignored and
    an empty table gives no rows. Sequences never span tasks.
    """
    id_type = docs.schema[id_column].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder(ranks_file)
        bins = OpenSequences(capacity, open_sequences, TaskContext.get().partitionId() << 33)
        for batch in batches:
            held, n_held = [], 0
            for row, text in enumerate(batch.column(1)):
                tokens = np.append(np.asarray(encoder.encode(text.as_py() or "", allowed_special="all"), "<u4"),
                                   np.uint32(SEPARATOR))
                held.append((row, tokens))
                n_held += len(tokens)
                if n_held >= LOOKAHEAD_TOKENS:
                    yield place(bins, batch, held)
                    held, n_held = [], 0
            if held:
                yield place(bins, batch, held)

    def place(bins: OpenSequences, batch: pa.RecordBatch, held: list[tuple]) -> pa.RecordBatch:
        rows, ids = [], []
        for row, tokens in held:
            start = 0
            for piece, length in enumerate(piece_lengths(len(tokens), capacity)):
                rows.append((row, piece, start, length))
                ids.append(tokens[start:start + length].tobytes())
                start += length
        row, piece, start, length = np.array(rows, np.int64).T
        spots = np.empty((len(rows), 2), np.int64)
        for k in np.argsort(-length, kind="stable"):
            spots[k] = bins.place(int(length[k]))
        return pa.RecordBatch.from_arrays(
            [batch.column(0).take(pa.array(row)), pa.array(piece.astype(np.int32)), pa.array(start),
             pa.array(length), pa.array(ids, pa.binary()), pa.array(spots[:, 0]), pa.array(spots[:, 1])],
            names=["doc_id", "piece", "start", "length", "ids", "sequence_id", "offset"])

    return docs.select(F.col(id_column), F.col(text_column)).mapInArrow(
        run, f"doc_id {id_type}, piece int, start long, length long, ids binary, sequence_id long, offset long")


def default_ranks_file() -> str:
    """The 50k byte-level BPE ranks in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document packed into sequences of 2048 tokens, with a checksum of each piece's ids."""
    packed = pack(read_table(spark, folder, "documents"), default_ranks_file())
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "sequence_id", "offset")
