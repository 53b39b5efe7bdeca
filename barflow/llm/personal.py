"""Find personal data: e-mail addresses, IP addresses, card and phone numbers.

Patterns find what is written out in full. A skip-chain conditional random
field then judges what they leave open, such as a phone number without its
country code: its nodes are all mentions of a text in order, neighbours are
linked, and so is each mention with the one before it that repeats its digits
or its name. Loopy message passing carries labels along these links, so that a
number found in one place is found where it is repeated in another form.
"""

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.llm.samples import sample_texts
from barflow.llm.words import read_documents

KINDS = ("email", "ip", "card", "phone")
# Labels of mentions: 0 is none of the kinds, 1 to 4 are KINDS.
LABELS = len(KINDS) + 1

EMAIL_NAME = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
EMAIL_HOST = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match starts where a run of digits does, so looking behind changes nothing
# but saves trying each digit of a long run.
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGIT = re.compile("[0-9]")
# What may be a mention though no pattern above accepts it.
OPEN_NUMBER = re.compile(r"(?<![\w=.-])\(?[0-9](?:[ ().-]{0,2}[0-9]){6,18}(?![\w=-])")
OPEN_NAME = re.compile(r"(?<![^\s<(])[\w.%+-]{1,64}(?:@| ?[\[(]at[\])] ?)[\w.-]{1,64}")

# The model is fitted on a bounded sample: this many texts, and this much of each.
SAMPLE_TEXTS = 4_000
SAMPLE_CHARS = 20_000
FIT_STEPS = 400
ROUNDS = 10
MIN_BELIEF = 0.9
# The weight, in observed pairs, of the assumption that repeats keep their label.
PRIOR_PAIRS = 20.0

Span = tuple[int, int, int]


def digits_of(part: str) -> str:
    return "".join(c for c in part if "0" <= c <= "9")


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in EMAIL_NAME:
            start -= 1
        host = EMAIL_HOST.match(text, at) if start < at else None
        if host:
            end = host.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def pattern_spans(text: str) -> list[Span]:
    """(label, start, end) of what the patterns accept, by label, then start."""
    found = [(1, *span) for span in _emails(text)]
    if not DIGIT.search(text):
        return found
    for m in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in m[0].split(".")):
            found.append((2, *m.span()))
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 16:
            digits = digits_of(m[0])
            if 16 <= len(digits) <= 19 and passes_luhn(digits):
                found.append((3, *m.span()))
    for m in PHONE.finditer(text):
        if 8 <= len(digits_of(m[0])) <= 15:
            found.append((4, *m.span()))
    return found


def open_mentions(text: str, known: list[Span]) -> list[Span]:
    """Possible mentions, labelled 0, that touch none of the ``known`` spans."""
    found = []
    if DIGIT.search(text):
        found += [m.span() for m in OPEN_NUMBER.finditer(text)]
    if "@" in text or "(at)" in text or "[at]" in text:
        found += [m.span() for m in OPEN_NAME.finditer(text)]
    if not found:
        return []
    taken = bytearray(len(text))
    for _, start, end in known:
        taken[start:end] = b"\1" * (end - start)
    free = []
    for start, end in found:
        if 1 not in taken[start:end]:
            taken[start:end] = b"\1" * (end - start)
            free.append((0, start, end))
    return free


def features(part: str) -> list[float]:
    """What a mention looks like, without the marks by which the patterns know it."""
    digits = digits_of(part)
    groups = re.findall("[0-9]+", part)
    octets = len(groups) == 4 and part.count(".") == 3 and all(len(g) < 4 for g in groups)
    long = len(digits) >= 16
    return [
        1.0,
        "@" in part,
        "@" in part and "." in part.partition("@")[2],
        octets,
        octets and all(int(g) <= 255 for g in groups),
        long,
        long and passes_luhn(digits),
        8 <= len(digits) <= 15,
        "(" in part,
        len(groups) in (3, 4) and not long,
    ]


def repeat_key(part: str) -> str:
    """Mentions with equal keys count as repeats: the same name, or the same last eight digits."""
    if "@" in part or "at" in part:
        return re.split(r"@| ?[\[(]at[\])] ?", part)[0].lower()
    return digits_of(part)[-8:]


def links(parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of neighbours, and pairs of a mention with the last one that it repeats."""
    last: dict[str, int] = {}
    skips = []
    for i, key in enumerate(map(repeat_key, parts)):
        if key in last:
            skips.append((last[key], i))
        last[key] = i
    chain = np.array(list(pairwise(range(len(parts)))), np.int64).reshape(-1, 2)
    return chain, np.array(skips, np.int64).reshape(-1, 2)


@dataclass
class Field:
    """Log potentials: of a label by features, of neighbours' and of repeats' labels."""

    weights: np.ndarray
    chain: np.ndarray
    skip: np.ndarray


def _softmax(scores: np.ndarray) -> np.ndarray:
    shares = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return shares / shares.sum(axis=-1, keepdims=True)


def _pair_potentials(pairs: list[tuple[int, int]], shares: np.ndarray, same: float) -> np.ndarray:
    """How much more often labels meet than by chance; ``same`` is the prior weight of equal ones."""
    chance = np.outer(shares, shares)
    counts = PRIOR_PAIRS * (same * np.diag(shares) + (1 - same) * chance)
    for a, b in pairs:
        counts[a, b] += 1
        counts[b, a] += 1
    return np.log(counts / counts.sum() / chance)


def fit_field(texts: list[str]) -> Field:
    """Fit each kind of potential by itself, taking the patterns' verdicts as labels."""
    rows, labels, near, repeats = [np.eye(10)[0]], [0], [], []
    for text in texts:
        known = pattern_spans(text)
        spans = sorted(known + open_mentions(text, known), key=lambda s: s[1:])
        parts = [text[start:end] for _, start, end in spans]
        rows += map(features, parts)
        labels += [label for label, _, _ in spans]
        chain, skips = links(parts)
        near += [(spans[a][0], spans[b][0]) for a, b in chain]
        repeats += [(spans[a][0], spans[b][0]) for a, b in skips]
    x, y = np.array(rows, np.float64), np.eye(LABELS)[labels]
    weights = np.zeros((x.shape[1], LABELS))
    for _ in range(FIT_STEPS):
        weights += x.T @ (y - _softmax(x @ weights)) / len(x) - 1e-4 * weights
    shares = (y.sum(axis=0) + 1) / (len(y) + LABELS)
    return Field(
        weights, _pair_potentials(near, shares, 0.0), _pair_potentials(repeats, shares, 0.99)
    )


def beliefs(field: Field, parts: list[str], labels: np.ndarray) -> np.ndarray:
    """Each mention's chances of having each label, given those ``labels`` that aren't 0."""
    own = np.array([features(part) for part in parts], np.float64) @ field.weights
    known = labels > 0
    own[known] = np.where(np.eye(LABELS, dtype=bool)[labels[known]], 0.0, -50.0)
    chain, skips = links(parts)
    pairs = np.concatenate([chain, skips])
    source, target = np.concatenate([pairs, pairs[:, ::-1]]).T
    potentials = np.concatenate([
        np.repeat(field.chain[None], len(chain), 0), np.repeat(field.skip[None], len(skips), 0)
    ])
    potentials = np.exp(np.concatenate([potentials, potentials]))
    back = np.roll(np.arange(len(source)), len(pairs))
    messages = np.zeros((len(source), LABELS))
    for _ in range(ROUNDS):
        total = own.copy()
        np.add.at(total, target, messages)
        sent = _softmax(total[source] - messages[back])
        messages = np.log(np.einsum("ei,eij->ej", sent, potentials))
        messages -= messages.max(axis=1, keepdims=True)
    np.add.at(own, target, messages)
    return _softmax(own)


def all_spans(text: str, known: list[Span], field: Field) -> list[Span]:
    """``known`` and what the field adds to it, by label, then start."""
    free = open_mentions(text, known)
    if not free:
        return known
    spans = sorted(known + free, key=lambda s: s[1:])
    labels = np.array([label for label, _, _ in spans])
    chances = beliefs(field, [text[start:end] for _, start, end in spans], labels)
    best = chances.argmax(axis=1)
    sure = (labels == 0) & (best > 0) & (chances.max(axis=1) >= MIN_BELIEF)
    return sorted(known + [(int(best[i]), *spans[i][1:]) for i in np.flatnonzero(sure)])


def written(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[label - 1]}:{start}:{end}" for label, start, end in spans)


def find_personal_data(docs: DataFrame, field: Field) -> DataFrame:
    """The personal data in each text of ``docs`` (doc_id, text), one row per document.

    The counts and ``base_sha256`` are of what the patterns find. ``spans`` has
    the field's finds too, as kind:start:end in code points, end exclusive. A
    null text counts as empty, and repeated rows come back as often as given.
    """

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                known = pattern_spans(text or "")
                counts = [sum(label == k for label, _, _ in known) for k in range(1, LABELS)]
                digest = hashlib.sha256(written(known).encode()).hexdigest()
                spans = written(all_spans(text or "", known, field))
                rows.append((doc_id, *counts, digest, spans))
            yield pd.DataFrame(rows, columns=names)

    names = ["doc_id", *(f"n_{kind}" for kind in KINDS), "base_sha256", "spans"]
    types = ["bigint"] * LABELS + ["string"] * 2
    schema = ", ".join(f"{name} {kind}" for name, kind in zip(names, types))
    return docs.select("doc_id", "text").mapInPandas(find, schema)


def learn_field(docs: DataFrame, texts: int = SAMPLE_TEXTS) -> Field:
    """Fit the field on a bounded sample of ``docs``."""
    sample = sample_texts(docs, texts)
    start = F.left("text", F.lit(SAMPLE_CHARS)).alias("text")
    return fit_field([row.text for row in sample.orderBy("doc_id", "text").select(start).collect()])


def document_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in all documents."""
    docs = read_documents(spark, tables_dir)
    return find_personal_data(docs, learn_field(docs))
