"""Summary rounding, latest-row selection, resampling, watch-list cleaning and bar gaps."""

import datetime as dt

from pyspark.sql import Row

from barflow.operators import bars as B
from barflow.operators.quality import bar_gaps
from barflow.operators.summary import summarize
from barflow.schemas import BAR

UTC = dt.timezone.utc


def frame(spark, rows):
    return spark.createDataFrame([Row(*r) for r in rows], BAR).withColumnRenamed("timestamp", "ts")


def test_summary_skips_nulls_and_rounds_after_aggregating(spark):
    ts = dt.datetime(2024, 3, 4, 14, tzinfo=UTC)
    df = frame(
        spark,
        [
            ("A", ts, 1.0, 2.00004, 1.00006, 1.00005, None),
            ("A", ts, 1.0, 2.0, 1.0, None, None),
            ("A", ts, 1.0, 2.0, 1.0, 1.00006, None),
            ("B", ts, 1.0, 1.0, 1.0, 3.0, 7),
        ],
    )
    out = {r.ticker: r for r in summarize(df).collect()}
    assert out["A"].avg_close == 1.0001
    assert out["A"].max_high == 2.0
    assert out["A"].min_low == 1.0
    assert out["A"].total_volume is None
    assert out["B"].total_volume == 7


def test_keep_latest_breaks_ties_deterministically(spark):
    df = spark.createDataFrame([("k", 1, "a"), ("k", 2, "b"), ("k", 2, "c"), ("j", None, "x")], "key string, v int, p string")
    out = {r.key: (r.v, r.p) for r in B.keep_latest(df, ["key"], ["v"]).collect()}
    assert out == {"k": (2, "c"), "j": (None, "x")}


def test_resample_open_close_and_null_close(spark):
    base = dt.datetime(2024, 3, 4, 14, 0, tzinfo=UTC)
    rows = [
        ("A", base + dt.timedelta(minutes=m), float(m), float(m) + 1, float(m) - 1, None if m == 4 else float(m), m)
        for m in range(7)
    ]
    out = {r.bar_start.minute: r for r in B.resample(frame(spark, rows), 5).collect()}
    assert out[0].open == 0.0 and out[0].close is None and out[0].bars == 5 and out[0].volume == 10
    assert out[5].open == 5.0 and out[5].close == 6.0 and out[5].high == 7.0 and out[5].low == 4.0


def test_watchlist_members_are_trimmed_and_upper_cased(spark):
    wl = spark.createDataFrame(
        [("core", " brk.b\t", None, None), ("core", "BRK.B", None, None), ("core", None, None, None), ("Core", "x", None, None)],
        "list_name string, ticker string, added_at timestamp, note string",
    )
    got = sorted(tuple(r) for r in B.watchlist_members(wl).collect())
    assert got == [("Core", "X"), ("core", "BRK.B")]


def _dated(spark, rows):
    return spark.createDataFrame(
        rows, "ticker string, exchange string, session_date date, ts timestamp"
    )


def test_bar_gaps_counts_each_minute_once(spark):
    day = dt.date(2024, 3, 4)
    at = lambda m, s=0: dt.datetime(2024, 3, 4, 14, tzinfo=UTC) + dt.timedelta(minutes=m, seconds=s)
    rows = [
        ("A", "X", day, at(0)),
        ("A", "X", day, at(0)),  # a reload of the same bar
        ("A", "X", day, at(1, 30)),  # off the minute: marks minute 1
        ("A", "X", day, at(5)),
        ("A", "X", day, at(7)),
        ("B", "X", day, at(3)),  # a one-bar session
    ]
    out = {r.ticker: r for r in bar_gaps(_dated(spark, rows)).collect()}
    a = out["A"]
    assert (a.first_bar, a.last_bar) == (at(0).replace(tzinfo=None), at(7).replace(tzinfo=None))
    assert (a.bars, a.missing_minutes, a.gaps, a.longest_gap_minutes) == (4, 4, 2, 3)
    b = out["B"]
    assert (b.bars, b.missing_minutes, b.gaps, b.longest_gap_minutes) == (1, 0, 0, 0)


def test_bar_gaps_against_brute_force(spark):
    import random

    rnd = random.Random(7)
    base = dt.datetime(2024, 3, 4, tzinfo=UTC)
    rows = []
    for ticker in ("A", "B", "C"):
        for day in range(3):
            for _ in range(rnd.randint(1, 40)):
                ts = base + dt.timedelta(days=day, minutes=rnd.randint(0, 90), seconds=rnd.choice((0, 0, 59)))
                rows.append((ticker, "X", (base + dt.timedelta(days=day)).date(), ts))
    got = {(r.ticker, r.session_date): (r.bars, r.missing_minutes, r.gaps, r.longest_gap_minutes)
           for r in bar_gaps(_dated(spark, rows)).collect()}
    want = {}
    for key in {(t, d) for t, _, d, _ in rows}:
        mins = sorted({int(ts.timestamp()) // 60 for t, _, d, ts in rows if (t, d) == key})
        holes = [b - a - 1 for a, b in zip(mins, mins[1:])]
        want[key] = (len(mins), mins[-1] - mins[0] + 1 - len(mins), sum(h > 0 for h in holes), max(holes, default=0))
    assert got == want
