"""Mix documents so that each domain gets its target share of tokens.

Which domain a document belongs to is a matter of degree: naive Bayes over
telling words, learnt from labelled documents, gives it a share in each. The
rates at which documents are repeated then solve a least-squares problem with
bounds: the tokens that the domains can expect should match their targets.
"""

import logging
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.llm.samples import sample_labelled
from barflow.llm.words import read_documents

LOGGER = logging.getLogger(__name__)

TARGET_WEIGHTS = {"en": 0.5, "de": 0.18, "fr": 0.18, "es": 0.14}

# The classifier's sample is bounded: this many labelled texts per domain.
SAMPLE_TEXTS = 400
MARKERS = 100

# No document is dropped. Scarce domains are repeated as often as their targets ask for.
MIN_RATE = 1.0
MAX_RATE = math.inf
TOLERANCE = 0.001
# A domain whose share of tokens is further than this from its target is warned of.
MISSED = 0.01
MAX_STEPS = 40


@dataclass
class Domains:
    """A learnt classifier: each domain's markers, and ``log_shares[i][j]`` for
    how the markers found in texts of domain i are spread over all domains j."""

    names: list[str]
    markers: list[list[str]]
    log_priors: list[float]
    log_shares: list[list[float]]


def _words() -> Column:
    return F.split(F.coalesce("text", F.lit("")), r"[ \t-\r]+").alias("words")


def _markers_found(markers: list[list[str]]) -> Column:
    """How many different markers of each domain are among ``words``."""
    return F.array(*(F.size(F.array_intersect("words", F.lit(own))) for own in markers))


def learn_domains(
    labelled: DataFrame,
    domain: str,
    names: list[str],
    sample_texts: int = SAMPLE_TEXTS,
    markers: int = MARKERS,
) -> Domains:
    """Learn to tell ``names``, values of column ``domain``, apart by words.

    A domain's markers are the words that occur in a larger share of its texts
    than of any other's, those with the largest lead first. Domains without a
    labelled text are left out.
    """
    sample = sample_labelled(labelled.filter(F.col(domain).isin(names)), domain, sample_texts)
    sample = sample.select("label", _words()).checkpoint()
    texts = {row.label: row["count"] for row in sample.groupBy("label").count().collect()}
    names = [name for name in names if name in texts]
    if not names:
        return Domains([], [], [], [])
    held = sample.select("label", F.explode(F.array_distinct("words")).alias("word"))
    shares = [F.count_if(F.col("label") == name) / texts[name] for name in names]
    words = held.filter("word <> ''").groupBy("word").agg(F.array(*shares).alias("shares"))
    chosen = []
    for i in range(len(names)):
        others = [F.col("shares")[j] for j in range(len(names)) if j != i] or [F.lit(0.0)]
        lead = F.col("shares")[i] - F.greatest(*others, F.lit(0.0))
        best = words.select("word", lead.alias("lead")).filter("lead > 0")
        best = best.orderBy(F.desc("lead"), "word").limit(markers)
        chosen.append([row.word for row in best.collect()])
    found = sample.select("label", _markers_found(chosen).alias("found")).groupBy("label")
    sums = found.agg(*(F.sum(F.col("found")[j]).alias(f"n{j}") for j in range(len(names))))
    counts = {row.label: [row[f"n{j}"] + 1 for j in range(len(names))] for row in sums.collect()}
    return Domains(
        names,
        chosen,
        [math.log(texts[name] / sum(texts.values())) for name in names],
        [[math.log(n / sum(counts[name])) for n in counts[name]] for name in names],
    )


def _dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x)


def _doubles(values: list[float]) -> Column:
    return F.array(*map(F.lit, values)).cast("array<double>")


def memberships(domains: Domains) -> Column:
    """Shares in each domain by the markers ``found``, in hundredths; they add up to about 1."""
    logs = F.array(
        *(
            F.struct(F.lit(prior).alias("prior"), _doubles(shares).alias("shares"))
            for prior, shares in zip(domains.log_priors, domains.log_shares)
        )
    )
    # Nested transforms name each step's result, so that none is computed twice.
    scores = F.transform(
        F.array("found"),
        lambda found: F.transform(logs, lambda d: d["prior"] + _dot(found, d["shares"])),
    )
    likely = F.transform(scores, lambda s: F.transform(s, lambda x: F.exp(x - F.array_max(s))))
    total = lambda values: F.aggregate(values, F.lit(0.0), lambda a, b: a + b)
    return F.transform(likely, lambda s: F.transform(s, lambda x: F.round(x / total(s), 2)))[0]


def with_shares(docs: DataFrame, domains: Domains, key: Column) -> DataFrame:
    """``key`` of each row of ``docs`` with n_tokens, the number of words, and ``shares``."""
    found = docs.select(key.alias("key"), _words()).select(
        "key",
        F.size(F.array_remove("words", "")).cast("bigint").alias("n_tokens"),
        _markers_found(domains.markers).alias("found"),
    )
    shares = memberships(domains) if domains.names else _doubles([])
    return found.select("key", "n_tokens", shares.alias("shares"))


def _rate(shares: Column, steps: list[list[float]], low: float, high: float) -> Column:
    """The rate after ``steps`` of projected gradient descent from 1."""
    if not steps:
        return F.lit(1.0)
    return F.aggregate(
        F.array(*map(_doubles, steps)),
        F.lit(1.0),
        lambda rate, step: F.greatest(F.lit(low), F.least(F.lit(high), rate - _dot(shares, step))),
    )


def fit_rates(
    members: DataFrame,
    targets: list[float],
    low: float = MIN_RATE,
    high: float = MAX_RATE,
) -> list[list[float]]:
    """The descent's steps, from which `_rate` gives the rate of any document.

    ``members`` has shares and n_tokens. The total is as small as it can be
    while no domain has to shrink. Documents with equal shares have equal
    rates, so the descent runs over one row for each kind of share. A domain's
    gap is taken relative to its present tokens: then the matrix of the
    quadratic form has row sums of 1, and a step of length 1 never overshoots.
    """
    size = len(targets)
    kinds = members.groupBy("shares").agg(F.sum("n_tokens").alias("n_tokens")).checkpoint()

    def tokens(steps: list[list[float]]) -> list[float]:
        weight = F.col("n_tokens") * _rate(F.col("shares"), steps, low, high)
        sums = kinds.agg(*(F.sum(weight * F.col("shares")[k]) for k in range(size))).first()
        return [value or 0.0 for value in sums]

    present = tokens([]) if size else []
    if not any(present):
        return []
    total = max(now / target for now, target in zip(present, targets))
    steps: list[list[float]] = []
    before, reached = None, present
    while len(steps) < MAX_STEPS and before != reached:
        gaps = [(r - total * t) / max(p, 1.0) for r, t, p in zip(reached, targets, present)]
        steps.append(gaps)
        before, reached = reached, tokens(steps)
        if all(abs(r - b) <= TOLERANCE * p for r, b, p in zip(reached, before, present)):
            break
    for k, (r, target) in enumerate(zip(reached, targets)):
        share = r / sum(reached)
        level = logging.INFO if abs(share - target) <= MISSED else logging.WARNING
        LOGGER.log(level, "domain %d has %.4f of the tokens; its target is %.4f", k, share, target)
    return steps


def _copies(rate: Column, key: str) -> Column:
    """``rate`` rounded up or down at random, so that it is right on average."""
    chance = F.pmod(F.xxhash64(key), F.lit(1_000_003)) / 1_000_003
    return F.floor(rate + chance).cast("int")


def document_mix(
    docs: DataFrame,
    labelled: DataFrame,
    domain: str,
    weights: dict[str, float],
    max_rate: float = MAX_RATE,
) -> tuple[DataFrame, Domains, list[list[float]]]:
    """(doc_id, n_tokens, shares) of all ``docs``, the classifier and the descent's steps."""
    domains = learn_domains(labelled, domain, [name for name, w in weights.items() if w > 0])
    members = with_shares(docs, domains, F.col("doc_id")).checkpoint()
    members = members.withColumnRenamed("key", "doc_id")
    total = sum(weights[name] for name in domains.names)
    steps = fit_rates(members, [weights[name] / total for name in domains.names], high=max_rate)
    return members, domains, steps


def mix(
    docs: DataFrame,
    labelled: DataFrame,
    domain: str = "lang",
    weights: dict[str, float] = TARGET_WEIGHTS,
    max_rate: float = MAX_RATE,
) -> DataFrame:
    """``docs`` with documents of scarce domains repeated, towards the ``weights``.

    ``labelled`` has doc_id, text and the column ``domain``, of which a bounded
    sample is used. Every row is kept at least once, and repeated ``max_rate``
    times at most; a bound can keep scarce domains from their weights. A null or empty text has
    the average share in each domain. Without any labelled text, ``docs``
    comes back as it is. All columns are passed on.
    """
    _, domains, steps = document_mix(docs, labelled, domain, weights, max_rate)
    if not steps:
        return docs
    rows = with_shares(docs, domains, F.struct(*docs.columns))
    copies = _copies(_rate(F.col("shares"), steps, MIN_RATE, max_rate), "key.doc_id")
    return rows.select("key", F.explode(F.sequence(F.lit(1), copies))).select("key.*")


def document_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often to repeat each document so that languages reach their target weights.

    ``shares`` has the document's part in each language.
    """
    docs = read_documents(spark, tables_dir)
    members, domains, steps = document_mix(docs, docs, "lang", TARGET_WEIGHTS)
    rate = _rate(F.col("shares"), steps, MIN_RATE, MAX_RATE)
    names = F.array(*map(F.lit, domains.names)).cast("array<string>")
    return members.select("doc_id", "n_tokens", "shares", rate.alias("rate")).select(
        "doc_id",
        "n_tokens",
        F.map_from_arrays(names, "shares").alias("shares"),
        "rate",
        _copies(F.col("rate"), "doc_id").alias("copies"),
    )
