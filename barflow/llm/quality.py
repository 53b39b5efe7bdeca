"""Filter documents by quality rules whose cutoffs limit the share of good ones lost.

Each rule looks at one measure of a text and rejects it above a cutoff. The
cutoffs are chosen on labelled documents, separately in each stratum, here the
document's language. A cutoff is admitted only if an exact binomial test shows
that it rejects no more than the allowed share of good documents there.
"""

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from barflow.llm.words import hash_words, read_documents, window_hashes
from barflow.sources.tables import table_path

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 5

COUNTS = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
    "n_repeat_words bigint, n_lines bigint, n_capital_words bigint, n_distinct_words bigint"
)
NAMES = [column.split()[0] for column in COUNTS.split(", ")]


def text_counts(text: str | None, ids: np.ndarray) -> tuple[int, ...]:
    """The counts named in ``COUNTS``, given the words' hashes; all are 0 for a null text."""
    raw = (text or "").encode()
    words = raw.split()
    if not words:
        return (0, 0, sum(map((text or "").count, SYMBOLS)), 0, 0, 0, 0, 0)
    windows = window_hashes(ids, REPEAT_WINDOW)
    _, place, count = np.unique(windows, return_inverse=True, return_counts=True)
    covered = np.zeros(len(words) + 1, np.int64)
    repeated = np.flatnonzero(count[place] > 1)
    np.add.at(covered, repeated, 1)
    np.add.at(covered, repeated + REPEAT_WINDOW, -1)
    lines = [line for line in raw.split(b"\n") if line.split(None, 1)]
    # Bytes 0x80-0xBF continue a code point that an earlier byte began.
    continued = len(raw) - len(text)
    return (
        len(words),
        sum(map(len, words)) - continued,
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        int((np.cumsum(covered[:-1]) > 0).sum()),
        len(lines),
        sum(map(bytes.isupper, words)),
        len(np.unique(ids)),
    )


def count_texts(text: Column) -> Column:
    """A struct of the counts in ``COUNTS`` for a text column."""

    @pandas_udf(COUNTS)
    def counts(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            hashes, numbers = hash_words(batch)
            each = np.split(hashes, np.cumsum(numbers)[:-1])
            yield pd.DataFrame(map(text_counts, batch, each), columns=NAMES)

    return counts(text)


# Each rule's measure as SQL over the counts, null for a text without words, and the cutoffs it may take.
RULES = {
    "symbols": ("try_divide(n_symbols, word_chars)", (0.01, 0.02, 0.05, 0.1, 0.2)),
    "repeated_lines": ("try_divide(n_dup_lines, n_lines)", (0.2, 0.3, 0.4, 0.5, 0.6)),
    "capitals": ("try_divide(n_capital_words, n_words)", (0.05, 0.1, 0.2, 0.3, 0.5)),
    "recurring_words": ("1 - try_divide(n_distinct_words, n_words)", (0.45, 0.5, 0.55, 0.6, 0.7)),
}
MAX_GOOD_LOSS = 0.05
ERROR_CHANCE = 0.05
# A good document lost weighs as much as this many bad ones caught.
GOOD_WEIGHT = 20

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20


def rejects_too_many_chance(rejected: int, total: int, share: float) -> float:
    """The chance of at most ``rejected`` among ``total`` if ``share`` of all were rejected."""

    def exactly(k: int) -> float:
        ways = math.lgamma(total + 1) - math.lgamma(k + 1) - math.lgamma(total - k + 1)
        return math.exp(ways + k * math.log(share) + (total - k) * math.log1p(-share))

    return min(1.0, math.fsum(map(exactly, range(min(rejected, total) + 1))))


def choose_cutoffs(
    labelled: DataFrame,
    max_good_loss: float = MAX_GOOD_LOSS,
    error_chance: float = ERROR_CHANCE,
) -> dict[tuple[str, str], float]:
    """Admitted cutoffs by (stratum, rule).

    ``labelled`` has stratum, good (boolean) and the counts. With probability
    1 - ``error_chance``, all cutoffs together reject at most ``max_good_loss``
    of the good documents of every stratum: the loss is shared out among the
    rules, and the chance among all cutoffs tried (Bonferroni). Of those
    admitted, a rule takes the one that best parts bad from good. A stratum
    with too few labels to prove anything gets no cutoff.
    """
    tried = [(rule, cutoff) for rule, (_, cutoffs) in RULES.items() for cutoff in cutoffs]
    over = [
        F.count_if(F.expr(f"{RULES[rule][0]} > {cutoff}")).alias(f"over_{i}")
        for i, (rule, cutoff) in enumerate(tried)
    ]
    usable = labelled.filter("stratum is not null and good is not null and n_words > 0")
    counted = usable.groupBy("stratum", "good").agg(F.count("*").alias("total"), *over)
    strata: dict[str, dict[bool, tuple]] = {}
    for row in counted.collect():
        strata.setdefault(row.stratum, {})[row.good] = row
    share = max_good_loss / len(RULES)
    chance = error_chance / max(1, len(tried) * len(strata))
    chosen: dict[tuple[str, str], tuple[float, float]] = {}
    for stratum, rows in strata.items():
        if len(rows) < 2:
            continue
        good, bad = rows[True], rows[False]
        for i, (rule, cutoff) in enumerate(tried):
            lost, caught = good[f"over_{i}"], bad[f"over_{i}"]
            gain = caught / bad.total - GOOD_WEIGHT * lost / good.total
            if gain <= chosen.get((stratum, rule), (0.0, 0.0))[0]:
                continue
            if rejects_too_many_chance(lost, good.total, share) <= chance:
                chosen[stratum, rule] = gain, cutoff
    return {key: cutoff for key, (_, cutoff) in chosen.items()}


def rule_verdict(cutoffs: dict[tuple[str, str], float]) -> Column:
    """Whether a row with stratum and counts passes the cutoffs of its stratum."""
    broken = [
        (F.col("stratum") == stratum) & F.expr(f"{RULES[rule][0]} > {cutoff}")
        for (stratum, rule), cutoff in sorted(cutoffs.items())
    ]
    failed = F.lit(False)
    for one in broken:
        failed = failed | F.coalesce(one, F.lit(False))
    return ~failed


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict for every document, with cutoffs learnt from the labels table.

    A null text has no words and fails. Documents whose language is null are
    held to the basic limits only.
    """
    docs = read_documents(spark, tables_dir)
    counts = docs.select(
        "doc_id", F.col("lang").alias("stratum"), count_texts(F.col("text")).alias("counts")
    )
    counts = counts.select("doc_id", "stratum", "counts.*").checkpoint()
    labels = spark.read.parquet(table_path(tables_dir, "labels"))
    good = labels.select("doc_id", (F.col("quality") == 1).alias("good"))
    cutoffs = choose_cutoffs(counts.join(good, "doc_id"))
    repeats = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")
    base_failed = (F.col("n_words") < MIN_WORDS) | repeats
    return counts.select(
        "doc_id",
        *NAMES[:5],
        base_failed.alias("base_failed"),
        (~base_failed & rule_verdict(cutoffs)).alias("kept"),
    )
