"""Find stretches of a text that repeat the same few words over and over, and collapse them.

A run of period q is a stretch whose words equal those q places on. Its start
and the place q words later then begin with the same words, but for the first
q: a maximal pair, which differs in the word before and in the word after.
The pairs are read off the tree of intervals of suffixes with a common prefix,
from the longest prefix up. Each interval lists its suffixes by place, with the
word to their left as class. When two lists merge, only neighbours of different
classes need a look: were there a nearer suffix with the same prefix,
the run's period would be shorter.
"""

from bisect import bisect, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barflow.llm.words import hash_words, mixed, pieces, split_words

# A run has its period at least MIN_REPEATS (3 or more) times, and at least MIN_WORDS words.
MIN_REPEATS = 4
MIN_WORDS = 6

Run = tuple[int, int, int]


def sorted_suffixes(words: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes of several texts in order, and each one's number of words shared with the one before.

    ``words`` has a hash for each word, ``text`` the number of its text.
    Prefix doubling: round k sorts what is still tied by its first 2**k words.
    The ranks of all rounds then tell how far two neighbours agree.
    """
    size = len(words)
    ends = np.searchsorted(text, text, "right")
    keys = mixed(words ^ mixed(text.astype(np.uint64)))
    rank, open_places, levels = np.zeros(size, np.int64), np.arange(size), []
    while len(open_places):
        order = np.argsort(keys, kind="stable")
        ordered, groups = keys[order], rank[open_places[order]]
        new = np.concatenate([[True], ordered[1:] != ordered[:-1]])
        # A tied group's ranks begin at its old rank, so all others keep theirs.
        group_start = np.maximum.accumulate(np.where(np.diff(groups, prepend=-1) != 0, np.arange(len(order)), 0))
        first = np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))
        rank = rank.copy()
        rank[open_places[order]] = groups + first - group_start
        levels.append(rank.astype(np.int32))
        alone = new & np.append(new[1:], True)
        open_places = open_places[np.sort(order[~alone])]
        ahead = open_places + (1 << (len(levels) - 1))
        inside = ahead < ends[open_places]
        following = np.where(inside, rank[np.minimum(ahead, size - 1)] + 1, 0)
        keys = rank[open_places] * (size + 1) + following
    order = np.argsort(rank)
    shared = np.zeros(size, np.int64)
    tied = np.flatnonzero(levels[0][order[1:]] == levels[0][order[:-1]]) + 1 if size else order
    a, b = order[tied - 1], order[tied]
    for k in reversed(range(len(levels))):
        inside = (a < size) & (b < size)
        same = inside & (levels[k][np.minimum(a, size - 1)] == levels[k][np.minimum(b, size - 1)])
        a, b = a + (same << k), b + (same << k)
    shared[tied] = b - order[tied]
    return order, shared


def find_runs(words: np.ndarray, text: np.ndarray) -> list[Run]:
    """All runs as (start, length, period), sorted; ``words`` and ``text`` as for `sorted_suffixes`."""
    order, shared = sorted_suffixes(words, text)
    # No run leaves its pair fewer common words than this.
    least = min(max(MIN_WORDS - q, (MIN_REPEATS - 1) * q) for q in range(1, MIN_WORDS + 1))
    shared[shared < least] = 0
    useful = (shared > 0) | np.append(shared[1:] > 0, False)
    left = np.roll(words, 1).tolist()
    for start in np.flatnonzero(np.diff(text, prepend=-1)):
        left[start] = None
    periods: dict[tuple[int, int], int] = {}

    def merge(a: list[int], b: list[int], common: int) -> list[int]:
        """Join two lists of places whose suffixes share ``common`` words, noting runs."""
        few, many = (a, b) if len(a) < len(b) else (b, a)
        reach = common // (MIN_REPEATS - 1)
        for place in few:
            at = bisect(many, place)
            for other in many[max(0, at - 1) : at + 1]:
                period = abs(place - other)
                if period <= reach and common + period >= MIN_WORDS and left[place] != left[other]:
                    run = min(place, other), common + period
                    periods[run] = min(period, periods.get(run, period))
        if len(few) == 1:
            insort(many, few[0])
        else:
            many += few
            many.sort()
        return many

    waiting: list[tuple[int, list[int]]] = []
    current: list[int] = []
    for place, common in zip(order[useful].tolist() + [-1], shared[useful].tolist() + [0]):
        while waiting and waiting[-1][0] >= common:
            value, places = waiting.pop()
            current = merge(places, current, value)
        if common:
            waiting.append((common, current))
        current = [place]
    return sorted((start, length, period) for (start, length), period in periods.items())


def collapse(words: list[bytes], runs: list[Run]) -> str:
    """``words`` joined by spaces, with only the first period of each run."""
    keep = np.ones(len(words), bool)
    for start, length, period in runs:
        keep[start + period : start + length] = False
    return b" ".join(words if keep.all() else [words[i] for i in np.flatnonzero(keep)]).decode()


def collapse_runs(docs: DataFrame) -> DataFrame:
    """The runs of words in each text of ``docs`` (doc_id, text), and the text without their repeats.

    ``runs`` lists (start, length, period), counted in words, by start and
    then period. ``collapsed`` keeps each run's first period only. A null or
    empty text has no words and no runs. Repeated rows come back as often as
    given, and other columns are ignored.
    """

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for piece in pieces(batches):
            words, counts = hash_words(piece["text"])
            runs: list[list[Run]] = [[] for _ in counts]
            first = np.cumsum(counts) - counts
            for start, length, period in find_runs(words, np.repeat(np.arange(len(counts)), counts)):
                text = int(np.searchsorted(first, start, "right")) - 1
                runs[text].append((start - int(first[text]), length, period))
            collapsed = [collapse(split_words(text), found) for text, found in zip(piece["text"], runs)]
            yield pd.DataFrame({"doc_id": piece["doc_id"], "runs": runs, "collapsed": collapsed})

    runs = "array<struct<start: bigint, length: bigint, period: bigint>>"
    return docs.select("doc_id", "text").mapInPandas(find, f"doc_id bigint, runs {runs}, collapsed string")


def summarize_runs(found: DataFrame) -> DataFrame:
    """Per row of `collapse_runs`: how many runs, the one repeated most, and checksums.

    The most repeated run has the greatest length by period; on a tie the
    first one counts. Its four columns are null where there is no run.
    """
    best = F.expr("""aggregate(runs, cast(null as struct<start: bigint, length: bigint, period: bigint>),
        (best, run) -> if(best is null or run.length * best.period > best.length * run.period, run, best))""")
    lines = F.expr("array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\n')), '')")
    return found.withColumn("best", best).select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        "best.start",
        "best.length",
        "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
