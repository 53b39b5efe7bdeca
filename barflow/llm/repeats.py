"""Remove passages that occur earlier in the corpus, wherever they start.

Texts are parsed by recompression: in each round, runs of equal symbols and
then pairs of symbols become new symbols, named by what they stand for. Names
are hashes, so they agree between all tasks. Equal passages get equal symbols
except near their ends, since each symbol depends only on a few words around
it. A passage can only be a repeat if the symbols inside it are; the few places
where they are get compared word for word.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import BinaryType

from barflow.llm.storage import stored
from barflow.llm.words import hash_words, mixed, read_documents, split_words, window_hashes

WINDOW_WORDS = 20
# More rounds make symbols longer and fewer, but leave fewer whole ones in a window.
ROUNDS = 2
# Texts are parsed together up to about this size.
BLOCK_CHARS = 1 << 20
RUN, PAIR = np.uint64(0xA24BAED4963EE407), np.uint64(0x9FB21C651E98DF25)


class Parse:
    """Symbols over a text: their names, and the words [low, high) on which each depends."""

    def __init__(self, words: np.ndarray):
        self.names = words
        self.low = np.arange(len(words))
        self.high = self.low + 1

    def _merge(self, first: np.ndarray, names: np.ndarray, low: np.ndarray, high: np.ndarray):
        """Join each symbol where ``first`` is false to the one before it."""
        starts = np.flatnonzero(first)
        self.names = names[starts]
        self.low = np.minimum.reduceat(low, starts)
        self.high = np.maximum.reduceat(high, starts)

    def compress_runs(self) -> None:
        names, low, high = self.names, self.low, self.high
        first = np.append(True, names[1:] != names[:-1])
        lengths = np.diff(np.append(np.flatnonzero(first), len(names))).astype(np.uint64)
        run = np.repeat(lengths, lengths.astype(np.int64))
        named = np.where(run > 1, mixed(names * RUN + run), names)
        # Where a run ends depends on the symbols next to it.
        low = np.where(first, np.append(low[0] - 1, low[:-1]), low)
        last = np.append(first[1:], True)
        high = np.where(last, np.append(high[1:], high[-1] + 1), high)
        self._merge(first, named, low, high)

    def compress_pairs(self, round_: int) -> None:
        """Join left symbols to right ones after them; a bit of the name tells which is which."""
        names, low, high = self.names, self.low, self.high
        right = (mixed(names + np.uint64(round_)) & np.uint64(1)).astype(bool)
        second = np.append(False, right[1:] & ~right[:-1])
        after = np.append(second[1:], False)
        named = np.where(after, mixed(names * PAIR + np.append(names[1:], names[:1])), names)
        # A symbol left single depends on the neighbour that it could have joined.
        low = np.where(right & ~second, np.append(low[0] - 1, low[:-1]), low)
        high = np.where(~right & ~after, np.append(high[1:], high[-1] + 1), high)
        self._merge(~second, named, low, high)


def anchors(words: np.ndarray, size: int) -> np.ndarray:
    """A key for each window of ``size`` words, which all equal windows share.

    It is the hash of the words on which one of the symbols inside the window
    depends, the smallest such hash. A window without a whole symbol, as in
    long runs of one word, has the hash of all its words.
    """
    parse = Parse(words)
    for round_ in range(ROUNDS):
        parse.compress_runs()
        parse.compress_pairs(round_)
    inside = (parse.low >= 0) & (parse.high <= len(words)) & (parse.high - parse.low <= size)
    low, high = parse.low[inside], parse.high[inside]
    keys = np.zeros(len(low), np.uint64)
    for step in range(size):
        left = np.flatnonzero(high - low > step)
        keys[left] = mixed(keys[left] * RUN + words[low[left] + step])
    starts = np.arange(len(words) - size + 1)
    none = np.uint64(2**64 - 1)
    best = np.full(len(starts), none)
    # Both ends grow from symbol to symbol, so those in a window follow one another.
    symbol = np.searchsorted(low, starts)
    left = np.flatnonzero(symbol < len(low))
    while len(left):
        left = left[high[symbol[left]] <= left + size]
        best[left] = np.minimum(best[left], keys[symbol[left]])
        symbol[left] += 1
        left = left[symbol[left] < len(low)]
    return np.where(best == none, window_hashes(words, size), best)


def text_blocks(texts: pd.Series) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Word hashes of texts in blocks: the first text's place, the words and where each text starts.

    Texts are set apart by numbers that equal no other word of the block.
    """
    first, texts = 0, list(texts)
    while first < len(texts):
        last, chars = first, 0
        while last < len(texts) and (last == first or chars < BLOCK_CHARS):
            chars += len(texts[last] or "")
            last += 1
        hashes, counts = hash_words(texts[first:last])
        starts = np.cumsum(np.append(1, counts + 1))
        words = np.empty(int(starts[-1]), np.uint64)
        is_word = np.ones(len(words), bool)
        is_word[starts - 1] = False
        words[is_word] = hashes
        words[starts - 1] = mixed(np.arange(len(starts), dtype=np.uint64) + PAIR)
        yield first, words, starts
        first = last


def text_windows(starts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The windows of a block that lie within one text: their places, and which text it is."""
    counts = np.maximum(np.diff(starts) - size, 0)
    text = np.repeat(np.arange(len(counts)), counts)
    first = np.repeat(np.cumsum(counts) - counts, counts)
    return starts[text] + np.arange(len(text)) - first, text


@pandas_udf(BinaryType())
def compressed(texts: pd.Series) -> pd.Series:
    """Texts as they are shuffled, at about a third of their size."""
    squeeze = zstandard.ZstdCompressor(level=1).compress
    return texts.map(lambda text: None if text is None else squeeze(text.encode()))


def restored(texts: pd.Series) -> pd.Series:
    expand = zstandard.ZstdDecompressor().decompress
    return texts.map(lambda text: None if text is None else expand(text).decode())


def _signed(hashes: np.ndarray) -> np.ndarray:
    return hashes.view(np.int64)


def find_anchors(docs: DataFrame, size: int) -> DataFrame:
    """(key, version) for each anchor of each text; ``docs`` has version and text."""

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            versions = batch["version"].to_numpy(np.int64)
            for first, words, starts in text_blocks(batch["text"]):
                places, text = text_windows(starts, size)
                if not len(places):
                    continue
                keys = anchors(words, size)[places]
                # Neighbouring windows mostly share their anchor.
                new = np.append(True, (keys[1:] != keys[:-1]) | (text[1:] != text[:-1]))
                yield pd.DataFrame(
                    {"key": _signed(keys[new]), "version": versions[first + text[new]]}
                )

    return docs.select("version", "text").mapInPandas(find, "key bigint, version bigint")


def find_windows(docs: DataFrame, size: int) -> DataFrame:
    """(hash, doc_id) of those windows of ``docs`` whose anchor is in ``keys``, once for each text."""

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for first, words, starts in text_blocks(restored(batch["packed"])):
                places, text = text_windows(starts, size)
                if not len(places):
                    continue
                keys, hashes = anchors(words, size)[places], window_hashes(words, size)[places]
                cuts = np.searchsorted(text, np.arange(len(starts)))
                for i, (start, stop) in enumerate(zip(cuts, cuts[1:]), first):
                    near = np.isin(_signed(keys[start:stop]), batch["keys"].iloc[i])
                    found = _signed(np.unique(hashes[start:stop][near]))
                    yield pd.DataFrame({"hash": found, "doc_id": batch["doc_id"].iloc[i]})

    return docs.select("doc_id", "packed", "keys").mapInPandas(find, "hash bigint, doc_id bigint")


def kept_words(text: str | None, repeated: np.ndarray, size: int) -> tuple[int, int, str]:
    """The number of words of ``text``, of those removed, and the others joined by spaces.

    ``repeated`` has hashes of windows that occur in earlier documents.
    """
    words = split_words(text)
    windows = window_hashes(hash_words([text])[0], size)
    later = np.ones(len(windows), bool)
    later[np.unique(windows, return_index=True)[1]] = False
    starts = np.flatnonzero(later | np.isin(windows, repeated))
    covered = np.zeros(len(words) + 1, np.int64)
    covered[starts] += 1
    covered[starts + size] -= 1
    removed = np.cumsum(covered[:-1]) > 0
    kept = b" ".join(word for word, gone in zip(words, removed.tolist()) if not gone)
    return len(words), int(removed.sum()), kept.decode()


def drop_repeats(docs: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """(doc_id, n_words, n_removed, text) with ``docs``' texts rid of repeated passages.

    A word goes if a window of ``size`` words around it also starts earlier:
    in a document with a smaller doc_id, or further up. Kept words are joined
    by single spaces. A null text has no words. Repeated rows come back as
    often as given, and rows that share a doc_id don't count as earlier.
    """
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("version"))
    # Copies of a text go as a whole, so only the first one is looked into.
    firsts = docs.groupBy("version").agg(F.min("doc_id").alias("first"))
    found = find_anchors(docs, size)
    shared = found.groupBy("key").agg(F.min("version").alias("a"), F.max("version").alias("b"))
    near = found.join(shared.filter("a <> b").select("key"), "key", "left_semi")
    near = near.groupBy("version").agg(F.collect_set("key").alias("keys"))
    near = near.join(firsts, "version").withColumnRenamed("first", "doc_id")
    packed = docs.select("doc_id", "version", compressed("text").alias("packed"))
    windows = stored(find_windows(packed.join(near, ["doc_id", "version"]), size), "windows")
    earliest = windows.groupBy("hash").agg(F.min("doc_id").alias("earliest"))
    repeated = windows.join(earliest, "hash").filter("earliest < doc_id").groupBy("doc_id")
    repeated = repeated.agg(F.collect_set("hash").alias("repeated"))

    def drop(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            columns = batch["doc_id"], restored(batch["packed"]), batch["is_copy"], batch["repeated"]
            for doc_id, text, is_copy, hashes in zip(*columns):
                if is_copy and len(words := split_words(text)) >= size:
                    rows.append((doc_id, len(words), len(words), ""))
                else:
                    known = np.array([] if hashes is None else hashes, np.int64).view(np.uint64)
                    rows.append((doc_id, *kept_words(text, known, size)))
            yield pd.DataFrame(rows, columns=["doc_id", "n_words", "n_removed", "text"])

    copies = docs.select("doc_id", "version").distinct().join(firsts, "version")
    copies = copies.select("doc_id", "version", (F.col("first") < F.col("doc_id")).alias("is_copy"))
    plans = copies.join(repeated, "doc_id", "left")
    plans = plans.withColumnsRenamed({"doc_id": "id", "version": "text_version"})
    same = F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("version") == F.col("text_version"))
    return (
        packed.join(plans, same)
        .select("doc_id", "packed", "is_copy", "repeated")
        .mapInPandas(drop, "doc_id bigint, n_words bigint, n_removed bigint, text string")
    )


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rid all documents of passages of 20 words or more that occur earlier."""
    kept = drop_repeats(read_documents(spark, tables_dir))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
