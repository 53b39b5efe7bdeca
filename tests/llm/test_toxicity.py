"""Toxicity scores on invented texts, and the term automaton against plain edit distances."""

import random
from collections import Counter
from functools import cache

import pytest

from barflow.llm import toxicity


def distance(a, b):
    @cache
    def edits(i, j):
        if not i or not j:
            return i + j
        return min(edits(i - 1, j) + 1, edits(i, j - 1) + 1, edits(i - 1, j - 1) + (a[i - 1] != b[j - 1]))

    return edits(len(a), len(b))


@pytest.mark.parametrize("max_edits", [0, 1, 2])
def test_automaton_finds_the_nearest_term(max_edits):
    rng = random.Random(max_edits)
    made_up = lambda: "".join(rng.choice("abc") for _ in range(rng.randint(1, 8)))
    terms = sorted({made_up() for _ in range(25)})
    automaton = toxicity.TermAutomaton(terms, max_edits)
    for _ in range(600):
        word = made_up() + rng.choice(["", "", "x"])
        near = [(distance(word, term), term) for term in terms]
        allowed = [(e, t) for e, t in near if e <= (max_edits if len(t) >= toxicity.MIN_MISSPELT_CHARS else 0)]
        assert automaton.match(word) == min(allowed, default=None)


@pytest.fixture(scope="module")
def labelled(spark):
    """Invented texts: insults, the same words in quotes, and harmless ones."""
    rng = random.Random(3)
    plain = "river stone house green over water light field road tree".split()
    rows = []
    for i in range(900):
        words = [rng.choice(plain) for _ in range(30)]
        if i % 3 == 0:
            words[10:10] = ["you", rng.choice(["grumbler", "nitwit", "blockhead"])]
        elif i % 9 == 1:
            words[10:10] = ["witness", "said", '"' + rng.choice(["grumbler", "nitwit", "blockhead"]) + '"', "yesterday"]
        rows.append((i, " ".join(words), i % 3 == 0))
    return spark.createDataFrame(rows, "doc_id bigint, text string, toxic boolean").repartition(3).cache()


def test_quotes_and_misspellings(spark, labelled):
    model = toxicity.learn_toxicity(labelled)
    assert set(model.terms) >= {"grumbler", "nitwit", "blockhead"}
    filler = "river stone house green over water light field road tree " * 2
    texts = {
        "abuse": filler + "you nitwit " + filler,
        "misspelt": filler + "you bl0ckhead grumblr " + filler,
        "quoted": filler + 'witness said "nitwit" yesterday ' + filler,
        "harmless": filler * 2,
        "empty": "",
        "null": None,
    }
    docs = spark.createDataFrame(list(texts.items()), "name string, text string")
    found = {r.name: r.found for r in docs.select("name", toxicity.toxicity_of(model)("text").alias("found")).collect()}
    assert found["misspelt"].terms == ["blockhead", "grumbler"]
    high, low = {"abuse", "misspelt"}, {"quoted", "harmless", "empty", "null"}
    assert {name for name, result in found.items() if result.score >= 0.5} == high
    assert all(found[name].terms == [] for name in low - {"quoted"})


def test_without_labels_nothing_is_toxic(docs, rows, labelled):
    model = toxicity.learn_toxicity(labelled.limit(0))
    scored = docs.select("doc_id", toxicity.toxicity_of(model)("text").alias("found")).collect()
    assert Counter(r.doc_id for r in scored) == Counter(row[0] for row in rows)
    assert all(r.found.score < 0.5 for r in scored)


def test_held_out_accuracy(spark, data_root):
    found = toxicity.document_toxicity(spark, f"{data_root}/sf0.1")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet").select("doc_id", "toxic")
    counts = Counter((r.toxic, r.predicted) for r in found.filter("held_out").join(labels, "doc_id").collect())
    assert counts[1, 1] >= 0.75 * (counts[1, 0] + counts[1, 1])
    assert counts[0, 1] <= 0.01 * (counts[0, 0] + counts[0, 1])
