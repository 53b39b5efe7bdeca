"""Each operator against a plain version of itself, over rows with odd values."""

import math
import re
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from barflow.llm import (
    fingerprints,
    language,
    mixing,
    packing,
    personal,
    quality,
    repeats,
    samples,
    simhash,
)


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def personal_data(docs):
    return personal.find_personal_data(docs, personal.learn_field(docs))


def languages(docs):
    return docs.select("doc_id", language.language_of(language.learn_dictionaries(docs))(F.col("text")))


def test_repeats_match_a_scan(docs, rows):
    size, first, expected = 20, {}, {}
    for doc_id, text in sorted({(r[0], r[1]) for r in rows if r[0] is not None}, key=lambda r: r[0]):
        words = words_of(text)
        gone = [False] * len(words)
        for k in range(len(words) - size + 1):
            window = tuple(words[k : k + size])
            if first.setdefault(window, (doc_id, k)) < (doc_id, k):
                gone[k : k + size] = [True] * size
        expected[doc_id] = (len(words), sum(gone), " ".join(w for w, g in zip(words, gone) if not g))
    found = {r[0]: tuple(r[1:]) for r in repeats.drop_repeats(docs).collect() if r[0] is not None}
    assert found == expected
    assert expected[68][1] > 40 and expected[60][1] == expected[60][0]


@pytest.mark.parametrize("kinds", [1, 2, 5, 500])
def test_equal_windows_share_their_anchor(kinds):
    rng = np.random.default_rng(kinds)
    words = rng.integers(0, kinds, 2000).astype(np.uint64) * np.uint64(7919)
    for start in range(0, 1800, 150):
        words[start : start + 60] = words[100:160]
    anchors, keys = repeats.anchors(words, 20), {}
    for i, anchor in enumerate(anchors.tolist()):
        assert keys.setdefault(words[i : i + 20].tobytes(), anchor) == anchor


def plain_fingerprint(text):
    words = words_of("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    shingles = [" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_match_the_definition(docs, rows):
    expected = Counter((row[0], f"{plain_fingerprint(row[1]):016x}") for row in rows)
    found = simhash.near_duplicates(docs).select("doc_id", "fingerprint").collect()
    assert Counter(map(tuple, found)) == expected


@pytest.mark.parametrize("paired", [2, 64])
def test_links_join_all_close_prints(spark, monkeypatch, paired):
    """Also where buckets are too large to compare all pairs."""
    monkeypatch.setattr(simhash, "PAIRED_BUCKET", paired)
    rng = np.random.default_rng(3)
    prints = set(rng.integers(0, 2**63, 20).tolist())
    for value in list(prints):
        prints |= {value ^ (1 << int(a)) ^ (1 << int(b)) for a, b in rng.integers(0, 63, (6, 2))}
    prints = sorted(prints)
    frame = spark.createDataFrame(list(zip(prints, range(len(prints)))), "print bigint, node bigint")
    group = list(range(len(prints)))
    for i, a in enumerate(prints):
        for j, b in enumerate(prints):
            if (a ^ b).bit_count() <= 2 and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    links = simhash.linked_prints(frame)
    roots = {r.node: r.root for r in simhash.component_roots(links).collect()}
    assert [roots.get(i, i) for i in range(len(prints))] == group


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_language_of_unseen_texts(docs, rows):
    known = docs.filter("doc_id % 5 <> 0")
    predict = language.language_of(language.learn_dictionaries(known))
    held = docs.filter("doc_id % 5 = 0 and doc_id < 60").select("lang", predict("text").alias("found"))
    hits = [r.lang == r.found.lang for r in held.collect()]
    assert sum(hits) >= 0.9 * len(hits)
    empty = docs.filter("doc_id in (62, 63, 64)").select(predict("text").alias("found")).collect()
    assert {tuple(r.found) for r in empty} == {("und", 0.0)}


def test_cutoffs_keep_good_texts(spark):
    """Bad texts are full of symbols; a cutoff must part them from nearly all good ones."""
    good = [("en", True, 100, 0) for _ in range(2000)] + [("fr", True, 100, 0)] * 5
    bad = [("en", False, 100, 60) for _ in range(200)] + [("fr", False, 100, 60)] * 5
    counts = spark.createDataFrame(good + bad, "stratum string, good boolean, word_chars int, n_symbols int")
    zero = ["n_dup_lines", "n_repeat_words", "n_capital_words"]
    counts = counts.selectExpr("*", "50 n_words", "1 n_lines", "50 n_distinct_words", *(f"0 {c}" for c in zero))
    cutoffs = quality.choose_cutoffs(counts)
    assert set(cutoffs) == {("en", "symbols")}
    verdict = counts.select("stratum", "good", quality.rule_verdict(cutoffs).alias("kept")).distinct()
    assert {tuple(r) for r in verdict.collect()} == {
        ("en", True, True), ("en", False, False), ("fr", True, True), ("fr", False, True)
    }


def test_texts_without_words_pass_shared_rules(spark):
    """Also where several languages have a cutoff for the same measure."""
    cutoffs = {(lang, rule): 0.2 for lang in ("de", "en", "fr") for rule in quality.RULES}
    rows = [("en", 0, 0), ("de", 0, 3), ("fr", 50, 1), ("fr", 50, 40)]
    counts = spark.createDataFrame(rows, "stratum string, word_chars int, n_symbols int").checkpoint()
    same = ["n_words", "n_lines", "n_distinct_words"]
    counts = counts.selectExpr("*", *(f"int(word_chars / 5) {c}" for c in same), "0 n_dup_lines", "0 n_capital_words")
    found = counts.checkpoint().select("n_symbols", quality.rule_verdict(cutoffs).alias("kept")).collect()
    assert {tuple(r) for r in found} == {(0, True), (3, True), (1, True), (40, False)}


def test_chance_of_few_rejections():
    assert quality.rejects_too_many_chance(0, 10, 0.1) == pytest.approx(0.9**10)
    assert quality.rejects_too_many_chance(10, 10, 0.1) == pytest.approx(1)


def test_rates_reach_their_targets(docs, no_docs):
    weights = {"en": 0.4, "de": 0.6}
    members, domains, steps = mixing.document_mix(docs, docs, "lang", weights)
    rated = members.withColumn("rate", mixing._rate(F.col("shares"), steps, 1.0, 4.0))
    assert rated.filter("rate < 1 or rate > 4").count() == 0
    mixed = mixing.mix(docs, docs, "lang", weights)
    assert mixed.columns == docs.columns
    assert docs.exceptAll(mixed).count() == 0
    assert mixing.mix(no_docs, no_docs).count() == 0


def test_rates_solve_the_least_squares(spark):
    rows = [([1.0, 0.0], 600), ([0.0, 1.0], 300), ([0.5, 0.5], 100)]
    members = spark.createDataFrame(rows, "shares array<double>, n_tokens bigint")
    steps = mixing.fit_rates(members, [0.5, 0.5])
    rate = mixing._rate(F.col("shares"), steps, 1.0, 4.0)
    sums = members.select(*(F.sum(rate * F.col("n_tokens") * F.col("shares")[k]) for k in (0, 1))).first()
    assert sums[0] / sum(sums) == pytest.approx(0.5, abs=0.01)


def test_scarce_domains_reach_their_targets(spark):
    rows = [([1.0, 0.0, 0.0], 9000), ([0.0, 1.0, 0.0], 300), ([0.0, 0.0, 1.0], 700)]
    members = spark.createDataFrame(rows, "shares array<double>, n_tokens bigint")
    targets = [0.64, 0.18, 0.18]
    rate = mixing._rate(F.col("shares"), mixing.fit_rates(members, targets), mixing.MIN_RATE, mixing.MAX_RATE)
    sums = members.select(*(F.sum(rate * F.col("n_tokens") * F.col("shares")[k]) for k in range(3))).first()
    assert [s / sum(sums) for s in sums] == pytest.approx(targets, abs=0.005)


def test_packing_loses_nothing(docs, rows):
    tokenizer = packing.read_tokenizer()
    encoding = packing.byte_level_encoding(tokenizer)
    pieces = packing.pack_documents(docs, tokenizer, sequence_length=64, open_sequences=4).collect()
    tokens = Counter()
    for doc_id, text, *_ in rows:
        tokens[doc_id] += len(encoding.encode_ordinary(text or "")) + 1
    found = Counter()
    places = defaultdict(list)
    for piece in pieces:
        found[piece.doc_id] += piece.length
        places[piece.sequence_id].append((piece.offset, piece.length))
    assert found == tokens
    for held in places.values():
        held.sort()
        ends = [offset + length for offset, length in held]
        assert [offset for offset, _ in held] == [0, *ends[:-1]] and ends[-1] <= 64


def test_samples_are_cut_down_in_each_partition(docs):
    ids = samples.sampled_ids(docs, 4000)
    plan = ids._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan and "Window" not in plan
    ranked = samples.sample_labelled(docs.withColumn("label", F.lit(1)), "label", 20)
    found = samples.sample_texts(docs, 20)
    assert sorted(map(tuple, found.collect())) == sorted((r.doc_id, r.text) for r in ranked.collect())


def test_personal_data_in_other_forms():
    """The numbers and addresses are made up for the test."""
    known = ["+1 (269) 555-3212 and ann.b@mail.example.com or 10.20.30.40"] * 50
    field = personal.fit_field(known + ["order 1234567890123456 of 2024-01-05"] * 50)
    text = "call +1 (269) 555-3212, later (269) 555-3212"
    spans = personal.all_spans(text, personal.pattern_spans(text), field)
    assert personal.written(spans) == "phone:5:22,phone:30:44"
    text = "order 1234567890123456 of 2024-01-05, version 300.1.2.3"
    assert personal.all_spans(text, personal.pattern_spans(text), field) == []


def test_fingerprints_tell_texts_apart(docs):
    found = {r.doc_id: r for r in fingerprints.edited_fingerprints(docs).collect()}
    assert found[14].fingerprint == found[60].fingerprint != found[6].fingerprint
    assert all(0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1 for r in found.values())


def test_every_telling_term_counts(spark):
    """Leaving out any one term changes the fingerprint of a short text, but not all of it."""
    words = [f"word{i}" for i in range(12)]
    texts = [words] + [words[:i] + words[i + 1 :] for i in range(12)]
    frame = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "key int, text string")
    frame = frame.select("key", fingerprints.text_terms(F.col("text")).alias("terms"))
    prints = fingerprints.imatch(frame, frame, 1000)
    whole = prints.filter("key = 0").select(F.col("hashes").alias("whole"))
    near = prints.filter("key > 0").crossJoin(whole).select(fingerprints.likeness("hashes", "whole")).collect()
    assert len(near) == 12 and all(0 < r[0] < 1 for r in near)


def written_bytes(spark):
    folder = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))
    return sum(path.stat().st_size for path in folder.parent.rglob("*") if path.is_file())


def test_edited_fingerprints_keep_no_terms_on_disk(spark):
    """Random words: fingerprints are those of the edited texts' terms, and take less room than the texts."""
    rng = np.random.default_rng(11)
    texts = [" ".join(f"w{n}" for n in rng.integers(0, 60_000, 3000)) for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").checkpoint()
    before = written_bytes(spark)
    found = {r.doc_id: r.edited_fingerprint for r in fingerprints.edited_fingerprints(docs).collect()}
    assert written_bytes(spark) - before < sum(map(len, texts))
    edited = [t[: len(t) - len(t) // 3] + texts[i - 1][: len(t) // 3] for i, t in enumerate(texts)]
    counted, edited = (
        spark.createDataFrame(list(enumerate(rows)), "key bigint, text string").select(
            "key", fingerprints.text_terms(F.col("text")).alias("terms")
        )
        for rows in (texts, edited)
    )
    prints = fingerprints.imatch(edited, counted, len(texts))
    expected = prints.select("key", fingerprints.written(F.col("hashes"), F.lit(0))).collect()
    assert found == dict(map(tuple, expected))
