"""Align two tokenizers' tokens of the same text, and see which ids go together.

Both tokenizers cut the same bytes, so their tokens are compared by where they
end. Most stretches agree token by token: there the ends stay equal at a
constant shift between the two indexes, and exponentially growing probes jump
over them. Where the ends differ, tokens are gathered one by one up to the next
common end, which closes a group and sets the new shift.
"""

import hashlib
import os
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain
from typing import NamedTuple

import numpy as np
import pandas as pd
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barflow.llm.packing import byte_level_encoding, read_tokenizer
from barflow.llm.storage import stored
from barflow.llm.words import pieces, read_documents

BYTE_PIECE = re.compile(r"<0x([0-9A-F]{2})>")
# Words whose ids a task remembers.
MAX_KNOWN_WORDS = 400_000


# How many tokens the first probe of a stretch compares.
FIRST_PROBE = 4


def align(a_ends: list[int], b_ends: list[int]) -> tuple[list[int], list[int]]:
    """Group tokens that cover the same bytes: how many tokens of each side there are up to each group's end.

    The arguments are the tokens' end offsets, which rise to the same last one.
    """
    a_groups: list[int] = []
    b_groups: list[int] = []
    a, shift, size = 0, 0, len(a_ends)
    while a < size:
        start, step = a, FIRST_PROBE
        while a < size and a_ends[a : a + step] == b_ends[a + shift : a + shift + step]:
            a += step
            step *= 2
        while step > 1:
            step //= 2
            if a_ends[a : a + step] == b_ends[a + shift : a + shift + step]:
                a += step
        a = min(a, size)
        b = a + shift
        a_groups += range(start + 1, a + 1)
        b_groups += range(start + shift + 1, b + 1)
        if a < size:
            a_end, b_end = a_ends[a], b_ends[b]
            while a_end != b_end:
                if a_end < b_end:
                    a += 1
                    a_end = a_ends[a]
                else:
                    b += 1
                    b_end = b_ends[b]
            a, b = a + 1, b + 1
            a_groups.append(a)
            b_groups.append(b)
            shift = b - a
    return a_groups, b_groups


def named(ids: Iterable[int]) -> np.ndarray:
    """Each id three times in a row as text, followed by a comma, a bar and a semicolon."""
    return np.array([f"{i}{mark}".encode() for i in ids for mark in ",|;"])


def written(groups: tuple[list[int], list[int]], a_ids: np.ndarray, b_ids: np.ndarray, names: np.ndarray) -> bytes:
    """The groups' ids as ``a1,a2|b1;a3|b2,b3``.

    ``names`` is of `named`.
    """
    a_stops, b_stops = np.array(groups, np.int64)
    a_sizes, b_sizes = np.diff(a_stops, prepend=0), np.diff(b_stops, prepend=0)
    marks = np.empty(len(a_ids) + len(b_ids), np.int64)
    marks[np.arange(len(a_ids)) + np.repeat(b_stops - b_sizes, a_sizes)] = 3 * a_ids
    marks[np.arange(len(b_ids)) + np.repeat(a_stops, b_sizes)] = 3 * b_ids
    marks[a_stops + b_stops - b_sizes - 1] += 1
    marks[a_stops + b_stops - 1] += 2
    return names[marks].tobytes().translate(None, b"\0")[:-1]


def overlaps(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of tokens that share bytes: one pair ends wherever a token of either side does."""
    ending = np.zeros((2, 1 + max([0, *a_ends[-1:]])), bool)
    ending[0, a_ends] = ending[1, b_ends] = True
    places = np.flatnonzero(ending[0] | ending[1])
    a_before, b_before = (np.cumsum(ending, axis=1) - ending)[:, places]
    return a_before, b_before


@dataclass(frozen=True)
class TokenizerPair:
    """A byte-level BPE as its JSON text, and a sentencepiece model as its file's bytes."""

    byte_level: str
    sentencepiece: bytes


def read_tokenizers(folder: str | None = None) -> TokenizerPair:
    """The two tokenizers in ``folder``, by default the one that TOKENIZER_DIR names.

    They are read on the driver, since the folder need not exist on the executors.
    """
    folder = folder or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as model:
        return TokenizerPair(read_tokenizer(os.path.join(folder, "byte_bpe_50k.json")), model.read())


class Tokens(NamedTuple):
    """A text's token ids, and the byte offset at which each token ends."""

    ids: np.ndarray
    ends: np.ndarray


class PairEncoder:
    """Encodes texts with both tokenizers, as far as their tokens give back the text's bytes."""

    def __init__(self, tokenizers: TokenizerPair):
        self.a = byte_level_encoding(tokenizers.byte_level)
        self.b = sentencepiece.SentencePieceProcessor(model_proto=tokenizers.sentencepiece)
        names = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [
            bytes.fromhex(m[1]) if (m := BYTE_PIECE.fullmatch(name)) else name.replace("▁", " ").encode()
            for name in names
        ]
        self.a_sizes = np.zeros(self.a.max_token_value + 1, np.int64)
        for token in self.a.token_byte_values():
            self.a_sizes[self.a.encode_single_token(token)] = len(token)
        self.b_sizes = np.array([len(piece) for piece in self.b_bytes])

        ids = range(max(len(self.a_sizes), len(self.b_sizes)))
        self.names = named(ids)
        # If no piece goes on after a space, texts are put together from the ids of their words.
        self.by_word = not any(re.search(rb"[^ ] ", piece) for piece in self.b_bytes)
        self.known: dict[str, tuple[int, ...]] = {}
        self.changed: set[str] = set()

    def learn_words(self, texts: Iterable[str | None]) -> None:
        """Encode the words of ``texts`` that are new, all at once."""
        if len(self.known) > MAX_KNOWN_WORDS:
            self.known, self.changed = {}, set()
        new = list({word for text in texts if text for word in text.split(" ")}.difference(self.known))
        for word, ids in zip(new, self.b.encode(new, num_threads=1)):
            self.known[word] = tuple(ids)
            if not self._gives_back(ids, word):
                self.changed.add(word)

    def _gives_back(self, b: list[int], text: str) -> bool:
        return b"".join(map(self.b_bytes.__getitem__, b)) == f" {text}".encode()

    def _encode_b(self, text: str) -> Iterable[int]:
        """Ids of ``text``, whose words are known if single spaces part them; none if it is changed."""
        if self.by_word and "  " not in text and text[0] != " " != text[-1]:
            words = text.split(" ")
            same = not self.changed or self.changed.isdisjoint(words)
            return chain.from_iterable(map(self.known.__getitem__, words)) if same else []
        b = self.b.encode(text)
        return b if self._gives_back(b, text) else []

    def encode(self, text: str | None) -> tuple[Tokens, Tokens]:
        """A space and ``text`` by each tokenizer; no tokens if the text is empty or changed."""
        if text:
            a = self._located(self.a.encode_ordinary(f" {text}"), self.a_sizes)
            b = self._located(self._encode_b(text), self.b_sizes)
            # The byte-level tokens are parts of the text, so they can only miss some of it.
            if len(b.ends) and a.ends[-1] == b.ends[-1] == len(text.encode()) + 1:
                return a, b
        return self._located([], self.a_sizes), self._located([], self.b_sizes)

    def _located(self, ids: Iterable[int], sizes: np.ndarray) -> Tokens:
        found = np.fromiter(ids, np.int64)
        return Tokens(found, np.cumsum(sizes[found]))


ALIGNED = (
    "piece bigint, doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, "
    "groups_sha256 string, a_ids array<int>, b_ids array<int>, times array<int>"
)


def align_texts(docs: DataFrame, tokenizers: TokenizerPair) -> DataFrame:
    """Each text's tokens by both tokenizers, aligned; one row per row of ``docs`` (doc_id, text).

    ``a_ids``, ``b_ids`` and ``times`` list each different pair of linked ids
    and how often the text has it. ``piece`` is shared by texts of a bounded
    size together. A null or empty text has no tokens, nor has one that the
    tokenizers don't give back unchanged: its numbers are 0, its checksum ''.
    """

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = PairEncoder(tokenizers)
        first = TaskContext.get().partitionId() << 32
        for number, piece in enumerate(pieces(batches)):
            encoder.learn_words(piece["text"])
            found = []
            for doc_id, text in zip(piece["doc_id"], piece["text"]):
                a, b = encoder.encode(text)
                groups = written(align(a.ends.tolist(), b.ends.tolist()), a.ids, b.ids, encoder.names)
                a_linked, b_linked = overlaps(a.ends, b.ends)
                links = a.ids[a_linked] << 32 | b.ids[b_linked]
                pairs, times = np.unique(links, return_counts=True)
                digest = hashlib.sha256(groups).hexdigest() if groups else ""
                a_ids, b_ids = (pairs >> 32).astype(np.int32), pairs.astype(np.int32)
                # Each further token of a group brings one link more.
                sizes = len(a.ids), len(b.ids)
                counts = (*sizes, sum(sizes) - len(links), len(links))
                found.append((first + number, doc_id, *counts, digest, a_ids, b_ids, times.astype(np.int32)))
            yield pd.DataFrame(found, columns=[column.split()[0] for column in ALIGNED.split(", ")])

    return docs.select("doc_id", "text").mapInPandas(rows, ALIGNED)


def rate_links(aligned: DataFrame) -> DataFrame:
    """How common each text's links are in the whole corpus; one row per row of ``aligned``.

    An id pair's count is the number of texts that link it. ``n_best`` counts
    a text's links to whose first id no other id is linked in more texts, and
    ``count_sum`` adds up the counts of all its links. Each piece of texts asks
    once for every pair that it has.
    """
    pair = ["a_id", "b_id"]
    linked = aligned.select("piece", F.expr("inline(arrays_zip(a_ids, b_ids))")).toDF("piece", *pair)
    asked = stored(linked.groupBy("piece", *pair).agg(F.count("*").alias("texts")), "linked-ids")
    counts = asked.groupBy(*pair).agg(F.sum("texts").alias("count"))
    best = F.col("count") == F.max("count").over(Window.partitionBy("a_id"))
    answers = asked.select("piece", *pair).join(counts.withColumn("best", best), pair)

    def add_up(texts: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        known = answers["a_id"].to_numpy(np.int64) << 32 | answers["b_id"].to_numpy(np.int64)
        order = np.argsort(known)
        known, count = known[order], answers["count"].to_numpy(np.int64)[order]
        best = answers["best"].to_numpy(np.int64)[order]
        n_best, count_sum = [], []
        for a, b, times in zip(texts["a_ids"], texts["b_ids"], texts["times"]):
            at = np.searchsorted(known, np.asarray(a, np.int64) << 32 | np.asarray(b, np.int64))
            n_best.append(int(best[at] @ times) if len(at) else 0)
            count_sum.append(int(count[at] @ times) if len(at) else 0)
        return texts.assign(n_best=n_best, count_sum=count_sum)[names]

    names = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    schema = ", ".join(f"{name} {'string' if name == 'groups_sha256' else 'bigint'}" for name in names)
    return aligned.groupBy("piece").cogroup(answers.groupBy("piece")).applyInPandas(add_up, schema)


def document_alignments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's tokens by two tokenizers, aligned, and how common its links are."""
    return rate_links(stored(align_texts(read_documents(spark, tables_dir), read_tokenizers()), "aligned"))
