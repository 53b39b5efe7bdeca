"""Token alignment against a plain comparison of all end offsets."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from barflow.llm import alignment


def plain_groups(a_ends, b_ends):
    """(a start, a end, b start, b end) between the offsets at which both sides end."""
    groups, a, b = [], 0, 0
    for end in sorted(set(a_ends) & set(b_ends)):
        groups.append((a, a_ends.index(end) + 1, b, b_ends.index(end) + 1))
        a, b = groups[-1][1], groups[-1][3]
    return groups


@pytest.mark.parametrize("share", [0.0, 0.5, 0.9, 0.99, 1.0])
def test_groups_end_where_both_tokens_do(share):
    rng = random.Random(int(share * 100))
    names = alignment.named(range(400))
    for size in [1, 2, 3, 7, 64, 300]:
        both = [i for i in range(1, size) if rng.random() < share] + [size]
        a_ends, b_ends = (sorted({*both, *(i for i in range(1, size) if rng.random() < 0.3)}) for _ in "ab")
        a_ids, b_ids = np.arange(len(a_ends)), np.arange(len(b_ends))
        groups = plain_groups(a_ends, b_ends)
        expected = ";".join(
            ",".join(map(str, range(a, a_end))) + "|" + ",".join(map(str, range(b, b_end)))
            for a, a_end, b, b_end in groups
        )
        assert alignment.written(alignment.align(a_ends, b_ends), a_ids, b_ids, names).decode() == expected
        pairs = list(zip(*alignment.overlaps(np.array(a_ends), np.array(b_ends))))
        a_starts, b_starts = [0, *a_ends], [0, *b_ends]
        assert pairs == [
            (i, j)
            for i in a_ids
            for j in b_ids
            if max(a_starts[i], b_starts[j]) < min(a_ends[i], b_ends[j])
        ]


@pytest.fixture(scope="module")
def tokenizers():
    return alignment.read_tokenizers()


def test_words_give_the_ids_of_the_whole_text(tokenizers):
    encoder = alignment.PairEncoder(tokenizers)
    texts = ["Über uns:  two  spaces", " lead", "trail ", "a\nb\r\n c\t d", "naïve 東京 🙂 <|endoftext|> <s>", "x" * 5000]
    encoder.learn_words(texts)
    for text in texts:
        a, b = (tokens.ids.tolist() for tokens in encoder.encode(text))
        assert b == encoder.b.encode(text) and a == encoder.a.encode_ordinary(" " + text)
        assert b"".join(encoder.b_bytes[i] for i in b) == f" {text}".encode()


def test_links_are_counted_over_all_documents(docs, no_docs, rows, tokenizers):
    encoder = alignment.PairEncoder(tokenizers)
    expected, links, texts_with = [], [], Counter()
    for doc_id, text, *_ in rows:
        encoder.learn_words([text])
        (a, a_ends), (b, b_ends) = ((t.ids.tolist(), t.ends.tolist()) for t in encoder.encode(text))
        groups = plain_groups(a_ends, b_ends)
        pairs = [(a[i], b[j]) for i, j in zip(*alignment.overlaps(np.array(a_ends), np.array(b_ends)))] if a else []
        text = ";".join(",".join(map(str, a[i:k])) + "|" + ",".join(map(str, b[j:m])) for i, k, j, m in groups)
        digest = hashlib.sha256(text.encode()).hexdigest() if a else ""
        expected.append((doc_id, len(a), len(b), len(groups), len(pairs), digest))
        links.append(pairs)
        texts_with.update(set(pairs))
    best = {}
    for (a, _), count in texts_with.items():
        best[a] = max(count, best.get(a, 0))
    full = [
        (*row[:5], sum(texts_with[p] == best[p[0]] for p in pairs), sum(texts_with[p] for p in pairs), row[5])
        for row, pairs in zip(expected, links)
    ]
    found = alignment.rate_links(alignment.align_texts(docs, tokenizers)).collect()
    assert Counter(map(tuple, found)) == Counter(full)
    assert alignment.rate_links(alignment.align_texts(no_docs, tokenizers)).count() == 0
