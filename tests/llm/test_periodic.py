"""Runs of repeated words against a scan of every period."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from barflow.llm import periodic
from barflow.llm.words import hash_words


def scanned(words):
    """(start, length, period) of all runs, found by comparing the text with itself at every shift."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            if end > start and length >= max(6, 4 * period):
                found.setdefault((start, length), period)
            start = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def invented(rng):
    letters, words = "abcde"[: rng.randint(1, 4)], []
    for _ in range(rng.randint(0, 12)):
        words += [rng.choice(letters) for _ in range(rng.randint(1, 6))] * rng.choice([1, 1, 2, 4, 5, 7])
    return " ".join(words)


@pytest.mark.parametrize("seed", range(5))
def test_runs_match_a_scan(seed):
    rng = random.Random(seed)
    for _ in range(200):
        texts = [invented(rng) for _ in range(rng.randint(0, 4))]
        words, counts = hash_words(texts)
        found = periodic.find_runs(words, np.repeat(np.arange(len(counts)), counts))
        starts = (np.cumsum(counts) - counts).tolist()
        expected = [(s + first, n, p) for text, first in zip(texts, starts) for s, n, p in scanned(text.split())]
        assert found == sorted(expected)


def test_one_word_over_and_over():
    words, counts = hash_words(["x " + "a " * 100_000])
    assert periodic.find_runs(words, np.repeat([0], counts)) == [(1, 100_000, 1)]


def test_collapsed_documents(docs, no_docs, rows):
    found = periodic.collapse_runs(docs).collect()
    assert Counter(r.doc_id for r in found) == Counter(row[0] for row in rows)
    texts = {row[0]: re.findall(r"[^\x20\x09-\x0D]+", row[1] or "") for row in rows}
    for r in found:
        runs = scanned(texts[r.doc_id])
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert [tuple(run) for run in r.runs] == runs
        assert r.collapsed == " ".join(w for i, w in enumerate(texts[r.doc_id]) if i not in gone)
    assert any(r.runs for r in found)
    assert periodic.summarize_runs(periodic.collapse_runs(no_docs)).count() == 0


def test_most_repeated_run(spark):
    docs = spark.createDataFrame([(1, "a b " * 4 + "x " * 8 + "c d " * 8), (2, None)], "doc_id bigint, text string")
    most, none = periodic.summarize_runs(periodic.collapse_runs(docs)).orderBy("doc_id").collect()
    assert (most.n_runs, most.start, most.length, most.period, most.exponent_milli) == (3, 8, 8, 1, 8000)
    assert (none.n_runs, none.start, none.exponent_milli) == (0, None, None)
    assert none.runs_sha256 == none.collapsed_sha256
