"""Pack tokenised documents into fixed-length training sequences.

Each task packs the documents of its partition with bounded-space online best
fit: a fixed number of sequences stay open, a piece goes where it leaves the
least free space, and when a new sequence is needed while all places are taken,
the fullest one closes. Nothing is shuffled, and a task holds only the free
space and fill of its open sequences.
"""

import json
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from barflow.llm.words import read_documents

SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
END_ID = 2
SEQUENCE_LENGTH = 1024
OPEN_SEQUENCES = 512

PIECES = (
    "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, "
    "sequence_id bigint, offset bigint"
)


def byte_level_encoding(tokenizer_json: str) -> tiktoken.Encoding:
    """The byte-level BPE stored in a tokenizer's JSON text.

    Such files write each byte as a printable character: printable Latin-1
    bytes as themselves, the rest counted upwards from code point 256. Merges
    are numbered in the order of their ids, so the ids serve as ranks.
    """
    tokenizer = json.loads(tokenizer_json)
    vocabulary = tokenizer["model"]["vocab"]
    special = {token["content"]: token["id"] for token in tokenizer["added_tokens"]}
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    ranks = {
        bytes(byte_of[c] for c in token): number
        for token, number in vocabulary.items()
        if all(c in byte_of for c in token) and token not in special
    }
    return tiktoken.Encoding(
        "byte-level", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special
    )


class OpenSequences:
    """At most ``places`` open sequences; bit f of ``free`` is set if one has f free tokens."""

    def __init__(self, length: int, places: int, first_id: int):
        self.length, self.places, self.next_id = length, places, first_id
        self.free = 0
        self.by_free: list[list[int]] = [[] for _ in range(length + 1)]
        self.count = 0

    def _take(self, free: int) -> int:
        sequences = self.by_free[free]
        sequence = sequences.pop()
        if not sequences:
            self.free ^= 1 << free
        self.count -= 1
        return sequence

    def place(self, size: int) -> tuple[int, int]:
        """Put a piece of ``size`` tokens in a sequence: its id and the piece's offset."""
        fitting = self.free >> size
        if fitting:
            free = size + (fitting & -fitting).bit_length() - 1
            sequence = self._take(free)
        else:
            free, sequence = self.length, self.next_id
            self.next_id += 1
        left = free - size
        if left:
            if self.count == self.places:
                self._take((self.free & -self.free).bit_length() - 1)
            self.by_free[left].append(sequence)
            self.free |= 1 << left
            self.count += 1
        return sequence, self.length - free


def piece_bounds(size: int, length: int) -> list[int]:
    """Where a document of ``size`` tokens is cut: only its first piece may be short."""
    return [0, *range(size % length or length, size + 1, length)] if size else [0]


def pack_documents(
    docs: DataFrame,
    tokenizer_json: str,
    sequence_length: int = SEQUENCE_LENGTH,
    open_sequences: int = OPEN_SEQUENCES,
    end_id: int = END_ID,
) -> DataFrame:
    """Place every document of ``docs`` (doc_id, text) in sequences; one row per piece.

    A document is its token ids and ``end_id``. One longer than a sequence is
    cut into pieces; others stay whole. A null or empty text is just the end
    id, repeated rows are packed each time, and other columns are ignored.
    A special token's string in a text gets that token's id.
    """

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoding = byte_level_encoding(tokenizer_json)
        sequences = OpenSequences(
            sequence_length, open_sequences, TaskContext.get().partitionId() << 40
        )
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = np.array([*encoding.encode(text or "", allowed_special="all"), end_id], "<u4")
                bounds = piece_bounds(len(ids), sequence_length)
                for piece, (start, stop) in enumerate(zip(bounds, bounds[1:])):
                    checksum = zlib.crc32(ids[start:stop].tobytes())
                    place = sequences.place(stop - start)
                    rows.append((doc_id, piece, start, stop - start, checksum, *place))
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in PIECES.split(", ")])

    return docs.select("doc_id", "text").mapInPandas(pack, PIECES)


def read_tokenizer(path: str | None = None) -> str:
    """The tokenizer's JSON text; by default the byte-level one in TOKENIZER_DIR.

    It is read on the driver and travels to the tasks with their code, since
    the folder need not exist on the executors.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")) as file:
        return file.read()


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens."""
    return pack_documents(read_documents(spark, tables_dir), read_tokenizer())
