"""Reading documents and splitting their texts into words.

A word is a longest run of bytes other than the ASCII white space 0x09-0x0D and
0x20. Tasks work on UTF-8 bytes, so splitting and lower-casing touch ASCII only.
"""

import re
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from barflow.sources.tables import table_path

# Words are hashed in blocks of about this size, which stay in the processor's cache.
BLOCK_BYTES = 1 << 19
# Texts whose words are all held in memory at once.
PIECE_CHARS = 1 << 22


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "documents"))


def split_words(text: str | None) -> list[bytes]:
    """The words of ``text``, unchanged; a null text has none."""
    return text.encode().split() if text else []


def lower_words(text: str | None) -> list[bytes]:
    """The words of ``text`` with A-Z lower-cased and all else unchanged."""
    return text.encode().lower().split() if text else []


def mixed(values: np.ndarray) -> np.ndarray:
    """``values`` (unsigned, 64 bits) spread evenly over all 64-bit numbers, one to one."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _place_factors(count: int) -> np.ndarray:
    return mixed(np.arange(1, count + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


FACTORS = _place_factors(256)
SPACES = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
NEXT_SPACE = re.compile(rb"[\x20\x09-\x0D]")


def _hash_block(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each word of ``data`` starts, and its hash: a sum over bytes times factors of places."""
    inside = ~SPACES[data]
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    starts, lengths = edges[::2], edges[1::2] - edges[::2]
    if not len(starts):
        return starts, np.zeros(0, np.uint64)
    first = np.cumsum(lengths) - lengths
    places = np.arange(int(lengths.sum())) - np.repeat(first, lengths)
    longest = int(lengths.max())
    factors = FACTORS if longest <= len(FACTORS) else _place_factors(longest)
    terms = factors[places] * (data[inside].astype(np.uint64) + np.uint64(1))
    return starts, mixed(np.add.reduceat(terms, first))


def hash_words(texts: Iterable[str | None], lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words of ``texts`` in order, and the number of words of each text."""
    parts = [text.encode() if text else b"" for text in texts]
    ends = np.cumsum([len(part) + 1 for part in parts], dtype=np.int64)
    joined = b"\n".join([*parts, b""])
    joined = joined.lower() if lower else joined
    data = np.frombuffer(joined, np.uint8)
    starts, hashes, start = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)], 0
    while start < len(data):
        space = NEXT_SPACE.search(joined, start + BLOCK_BYTES)
        stop = space.end() if space else len(data)
        found, values = _hash_block(data[start:stop])
        starts.append(found + start)
        hashes.append(values)
        start = stop
    before = np.searchsorted(np.concatenate(starts), ends)
    return np.concatenate(hashes), np.diff(before, prepend=0)


# An odd multiplier, so that a window's hash depends on the order of its words.
WINDOW_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash for each window of ``size`` consecutive word hashes, in order."""
    count = max(0, len(hashes) - size + 1)
    found = np.zeros(count, np.uint64)
    for shift in range(size if count else 0):
        found = found * WINDOW_MULTIPLIER + hashes[shift : shift + count]
    return found


def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Batches cut so that each piece's texts, if more than one, have a bounded size together."""
    for batch in batches:
        chars = np.cumsum([len(text or "") for text in batch["text"]])
        part = chars // PIECE_CHARS
        for start, stop in pairwise([0, *(np.flatnonzero(np.diff(part)) + 1), len(batch)]):
            yield batch.iloc[start:stop].reset_index(drop=True)
