"""Score texts for toxicity by a lexicon that labelled texts teach.

Words that are far more frequent in toxic texts form the lexicon, held as a
trie. A Levenshtein automaton runs along the trie, so that misspelled terms
are found too. The words around a find then tell abuse from quotation: it
counts for less inside quotation marks, and near words that labelled clean texts have
there. A logistic regression weighs all this up into one score.
"""

import math
import re
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.llm.words import read_documents
from barflow.sources.tables import table_path

# The model is fitted on about this many labelled texts.
SAMPLE_TEXTS = 20_000
LEXICON_TERMS = 2_000
CONTEXT_WORDS = 2_000
# How many standard errors a term's log odds must lie above 0, and a context word's off 0.
MIN_TERM_Z = 3.2
MIN_CONTEXT_Z = 3.0
MIN_TERM_CHARS = 4
# Terms of at least so many letters are found with one edit.
MIN_MISSPELT_CHARS = 5
# A find's context: so many words before it and after it.
REACH = 6

OPEN_QUOTE = re.compile(r"""(?:^|[\s(])["“„«‘][^"”“»]*$""")
CLOSE_QUOTE = re.compile(r"""^[^"“„«]*[”"“»’](?:$|[\s).,;:!?])""")
# What may stand around a word without being part of it.
MARKS = string.punctuation + "“”„«»‘’…¿¡–—"


class State(dict):
    """Trie nodes that a word's letters so far lead to, each with the edits it took.

    It maps the next letter to the next state, worked out when first asked for.
    """

    def __init__(self, automaton: "TermAutomaton", nodes: dict[int, int]):
        self.automaton, self.nodes = automaton, nodes
        found = [(edits, automaton.term_at[n]) for n, edits in nodes.items() if n in automaton.term_at]
        exact_enough = [(e, t) for e, t in found if e == 0 or len(t) >= MIN_MISSPELT_CHARS]
        self.match = min(exact_enough, default=None)

    def __missing__(self, letter: str) -> "State":
        self[letter] = state = self.automaton.after(self.nodes, letter)
        return state


class TermAutomaton:
    """Finds the term of a lexicon that a word equals but for ``max_edits`` edits."""

    def __init__(self, terms: list[str], max_edits: int = 1):
        self.max_edits = max_edits
        self.children: list[dict[str, int]] = [{}]
        self.term_at: dict[int, str] = {}
        for term in terms:
            node = 0
            for letter in term:
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                node = self.children[node][letter]
            self.term_at[node] = term
        self.letters = {letter for children in self.children for letter in children}
        self.states: dict[frozenset, State] = {}
        self.start = self._state({0: 0})

    def _state(self, nodes: dict[int, int]) -> State:
        """The state of ``nodes`` and of those that skipping a term's letters leads to."""
        todo = list(nodes)
        for node in todo:
            edits = nodes[node] + 1
            for child in self.children[node].values() if edits <= self.max_edits else ():
                if edits < nodes.get(child, self.max_edits + 1):
                    nodes[child] = edits
                    todo.append(child)
        key = frozenset(nodes.items())
        if key not in self.states:
            self.states[key] = State(self, nodes)
        return self.states[key]

    def after(self, nodes: dict[int, int], letter: str) -> State:
        reached: dict[int, int] = {}
        for node, edits in nodes.items():
            steps = [(child, edits + (own != letter)) for own, child in self.children[node].items()]
            for to, cost in [*steps, (node, edits + 1)]:
                if cost <= min(self.max_edits, reached.get(to, self.max_edits)):
                    reached[to] = cost
        return self._state(reached)

    def match(self, word: str) -> tuple[int, str] | None:
        """Edits and term of the nearest term (on a tie the first by alphabet), or None."""
        state = self.start
        for letter in word:
            # Letters that no term has all lead to the same state.
            state = state[letter if letter in self.letters else ""]
            if not state.nodes:
                return None
        return state.match


class Matches(dict):
    """Words as they stand in a text, mapped to their term; each is matched once."""

    def __init__(self, automaton: TermAutomaton):
        self.automaton = automaton

    def __missing__(self, word: str) -> tuple[int, str] | None:
        self[word] = found = self.automaton.match(word.strip(MARKS))
        return found


@dataclass
class Find:
    """A term in a text: where, with how many edits, among which words."""

    term: str
    edits: int
    quoted: bool
    around: list[str]


def find_terms(text: str | None, matches: Matches) -> tuple[list[Find], int]:
    """All terms in ``text``, misspelled ones included, and its number of words."""
    words = (text or "").lower().split()
    found = []
    for place in [i for i, word in enumerate(words) if matches[word]]:
        edits, term = matches[words[place]]
        before = words[max(0, place - REACH) : place]
        after = words[place + 1 : place + 1 + REACH]
        quoted = OPEN_QUOTE.search(" ".join([*before, words[place]])) and CLOSE_QUOTE.search(
            " ".join([words[place].lstrip("\"“„«‘"), *after])
        )
        around = [word.strip(MARKS) for word in before + after]
        found.append(Find(term, edits, bool(quoted), around))
    return found, len(words)


@dataclass
class ToxicityModel:
    """Log odds of terms and of words around them, and the weights of a text's features."""

    terms: dict[str, float]
    context: dict[str, float]
    weights: np.ndarray

    def features(self, found: list[Find], words: int) -> list[float]:
        """Sums over the finds: exact ones, misspelled ones, quoted ones and their context."""
        sums = [0.0] * 4
        for find in found:
            weight = self.terms[find.term]
            sums[1 if find.edits else 0] += weight
            sums[2] += weight * find.quoted
            sums[3] += sum(self.context.get(word, 0.0) for word in find.around)
        return [1.0, *(total / math.sqrt(words + 10) for total in sums)]

    def score(self, found: list[Find], words: int) -> float:
        z = float(np.dot(self.weights, self.features(found, words)))
        return 1 / (1 + math.exp(-max(-500.0, min(500.0, z))))


def telling_words(words: DataFrame, min_z: float, most: int, both_ways: bool) -> dict[str, float]:
    """The log odds of those ``words`` that tell toxic texts from clean ones, ``most`` at most.

    ``words`` has a row (word, toxic) for each text that has the word, and a row with a null
    word for each text. With ``both_ways``, words that speak for clean texts count as well.
    """
    counts = words.groupBy("word").agg(
        F.count_if("toxic").cast("double").alias("bad"), F.count_if(~F.col("toxic")).cast("double").alias("good")
    )
    texts = counts.filter("word is null").first()
    if texts is None:
        return {}
    odds = F.log((F.col("bad") + 0.5) / (texts.bad + 1)) - F.log((F.col("good") + 0.5) / (texts.good + 1))
    error = F.sqrt(1 / (F.col("bad") + 0.5) + 1 / (F.col("good") + 0.5))
    rated = counts.filter("word is not null").select("word", odds.alias("odds"), (odds / error).alias("z"))
    strength = F.abs("z") if both_ways else F.col("z")
    best = rated.filter(strength >= min_z).orderBy(strength.desc(), "word").limit(most)
    return {row.word: row.odds for row in best.collect()}


def _word_rows(texts: DataFrame, words_in) -> DataFrame:
    """A row (word, toxic) for each different word that ``words_in`` gives for a text, and one with null."""

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        find = words_in()
        for batch in batches:
            sets = [[None, *sorted(find(text))] for text in batch["text"]]
            toxic = np.repeat(batch["toxic"].to_numpy(bool), [len(words) for words in sets])
            yield pd.DataFrame({"word": [w for words in sets for w in words], "toxic": toxic})

    return texts.mapInPandas(rows, "word string, toxic boolean")


def long_words(text: str) -> set[str]:
    """The different words of ``text`` that are long enough to be a term."""
    words = {word.strip(MARKS) for word in text.lower().split()}
    return {word for word in words if len(word) >= MIN_TERM_CHARS}


def _fit(features: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Weights of a logistic regression by Newton's method, drawn slightly towards 0."""
    weights = np.zeros(features.shape[1])
    for _ in range(30):
        chance = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
        slope = features.T @ (toxic - chance) - 0.1 * weights
        curve = (features * (chance * (1 - chance))[:, None]).T @ features + 0.1 * np.eye(len(weights))
        weights += np.linalg.solve(curve, slope)
    return weights


def learn_toxicity(labelled: DataFrame) -> ToxicityModel:
    """Fit a model on ``labelled`` (text, toxic), which should be a bounded sample.

    Rows with a null in either column are left out. Two thirds of the texts
    teach the terms and their context, the rest how much they count,
    so that terms which fit the first by chance get little weight.
    """
    known = labelled.select("text", F.col("toxic").cast("boolean").alias("toxic")).dropna()
    first = F.xxhash64("text") % 3 != 0
    teaching, weighing = known.filter(first), known.filter(~first)

    terms = telling_words(_word_rows(teaching, lambda: long_words), MIN_TERM_Z, LEXICON_TERMS, both_ways=False)

    def words_around():
        matches = Matches(TermAutomaton(list(terms)))
        return lambda text: {w for find in find_terms(text, matches)[0] for w in find.around if w}

    context = telling_words(_word_rows(teaching, words_around), MIN_CONTEXT_Z, CONTEXT_WORDS, both_ways=True)
    model = ToxicityModel(terms, context, np.zeros(5))

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        matches = Matches(TermAutomaton(list(terms)))
        for batch in batches:
            rows = [model.features(*find_terms(text, matches)) for text in batch["text"]]
            yield pd.DataFrame({"features": rows, "toxic": batch["toxic"]})

    rows = weighing.mapInPandas(features, "features array<double>, toxic boolean").collect()
    # One more clean text without terms keeps scores low where there are no labels.
    x = np.array([model.features([], 0), *(row.features for row in rows)], np.float64)
    model.weights = _fit(x, np.array([False, *(row.toxic for row in rows)], np.float64))
    return model


def toxicity_of(model: ToxicityModel):
    """A column function: a text's toxicity ``score`` from 0 to 1 and the ``terms`` found in it.

    A null or empty text has no terms, and the score of a text without any.
    """

    @F.pandas_udf("score double, terms array<string>")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        automaton = TermAutomaton(list(model.terms))
        for batch in texts:
            matches = Matches(automaton)
            found = [find_terms(text, matches) for text in batch]
            yield pd.DataFrame({
                "score": [model.score(*f) for f in found],
                "terms": [sorted({find.term for find in finds}) for finds, _ in found],
            })

    return score


def sample_labels(labels: DataFrame, texts: int = SAMPLE_TEXTS) -> DataFrame:
    """About ``texts`` rows of ``labels``, chosen by their hashed doc_id, or all if there are fewer."""
    share = texts / max(texts, labels.count())
    return labels.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))


def in_fold(doc_id: str, folds: int, fold: int) -> Column:
    """Whether a document lies in ``fold``, by the checksum of its id."""
    return F.crc32(F.col(doc_id).cast("string")) % folds == fold


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of every document, learnt from labelled ones outside the held-out fifth."""
    docs = read_documents(spark, tables_dir)
    labels = spark.read.parquet(table_path(tables_dir, "labels")).select("doc_id", "toxic").dropna()
    # The sample is bounded, so it can be broadcast.
    sample = F.broadcast(sample_labels(labels.filter(~in_fold("doc_id", 5, 0))))
    model = learn_toxicity(docs.select("doc_id", "text").join(sample, "doc_id"))
    scored = docs.select(
        "doc_id", in_fold("doc_id", 5, 0).alias("held_out"), toxicity_of(model)(F.col("text")).alias("found")
    )
    return scored.select(
        "doc_id", "held_out", "found.score", (F.col("found.score") >= 0.5).cast("int").alias("predicted"), "found.terms"
    )
