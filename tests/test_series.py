"""Joins by time, filled minutes, adjusted prices and indicators on small rows built here."""

import datetime as dt
from math import isclose

import pytest
from pyspark.sql import functions as F

from barflow import schemas
from barflow.operators import series


def at(text):
    return dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)


def wall(row):
    return row.ts.replace(tzinfo=None).strftime("%m-%d %H:%M")


BARS = "ticker string, ts timestamp, open double, high double, low double, close double, volume bigint"


def bar(ticker, time, close, volume=1):
    return ticker, at(time), close, close, close, close, volume


def test_a_bar_never_describes_its_own_minute(spark):
    bars = [bar("A", "2024-03-11 13:59:00", 10.0), bar("A", "2024-03-11 14:00:00", 0.0), bar("A", "2024-03-11 14:01:00", None)]
    times = ["13:59:59", "14:00:00", "14:00:30", "14:01:00", "14:59:30", "15:00:00", "15:00:01"]
    trades = [(i, "A", at(f"2024-03-11 {time}"), 11.0) for i, time in enumerate(times)] + [(9, "B", at("2024-03-11 14:02:00"), 1.0)]
    found = series.with_last_bar(
        spark.createDataFrame(trades, "trade_id bigint, ticker string, ts timestamp, price double"),
        spark.createDataFrame(bars, BARS),
    )
    rows = {r.trade_id: (r.bar_close, r.deviation_pct) for r in found.collect()}
    first, second, none = (10.0, 10.0), (0.0, None), (None, None)
    assert [rows[i] for i in range(7)] == [none, first, first, second, second, second, none]
    assert rows[9] == none


@pytest.fixture(scope="module")
def new_york(spark):
    listings = spark.createDataFrame(
        [("A", "NYX", "America/New_York"), ("B", "NYX", "America/New_York")], "ticker string, exchange string, tz string"
    )
    return listings, spark.createDataFrame([("NYX", 570, 573)], schemas.TRADING_HOURS)


def test_grid_crosses_a_clock_change_and_a_session_without_bars(spark, new_york):
    bars = [
        bar("A", "2024-03-07 14:31:00", 5.0),
        bar("A", "2024-03-07 14:32:00", None),
        bar("A", "2024-03-07 14:33:00", 99.0),  # after the close
        bar("A", "2024-03-11 13:31:00", 6.0),
        bar("B", "2024-03-08 14:30:00", 7.0),
        bar("C", "2024-03-08 14:30:00", 8.0),  # not listed
    ]
    rows = series.minute_grid(spark.createDataFrame(bars, BARS), *new_york).orderBy("ticker", "ts").collect()
    assert [(r.ticker, wall(r), r.close, r.filled) for r in rows] == [
        ("A", "03-07 14:30", None, True),
        ("A", "03-07 14:31", 5.0, False),
        ("A", "03-07 14:32", None, False),
        ("A", "03-08 14:30", 5.0, True),
        ("A", "03-08 14:31", 5.0, True),
        ("A", "03-08 14:32", 5.0, True),
        ("A", "03-11 13:30", 5.0, True),
        ("A", "03-11 13:31", 6.0, False),
        ("A", "03-11 13:32", 6.0, True),
        ("B", "03-08 14:30", 7.0, False),
        ("B", "03-08 14:31", 7.0, True),
        ("B", "03-08 14:32", 7.0, True),
    ]


def test_split_and_dividend_on_one_date(spark, new_york):
    bars = [bar("A", f"2024-03-{day:02} 15:00:00", close, 3) for day, close in ((4, 100.0), (5, 50.0), (6, 52.0))]
    events = [("A", dt.date(2024, 3, 5), 2.0, 10.0), ("A", dt.date(2024, 3, 6), None, 5.0)]
    found = series.adjusted_history(
        spark.createDataFrame(bars, BARS).withColumnRenamed("ts", "timestamp"),
        spark.createDataFrame(events, "ticker string, session_date date, split_ratio double, dividend double"),
        new_york[0],
    )
    rows = [(r.close, r.volume, r.adj_close, r.split_factor) for r in found.orderBy("timestamp").collect()]
    assert rows == [(50.0, 6, pytest.approx(50.0 * 0.9 * 0.9), 2.0), (50.0, 3, pytest.approx(45.0), 1.0), (52.0, 3, 52.0, 1.0)]


def plain_indicators(closes):
    """Day by day, as the definitions read."""
    rows, state = [], {}

    def average(name, value, days):
        k = 2 / (days + 1)
        state[name] = k * value + (1 - k) * state[name] if name in state else value
        return state[name]

    changes = [b - a for a, b in zip(closes, closes[1:])]
    for day, close in enumerate(closes, 1):
        short, long = average("12", close, 12), average("26", close, 26)
        signal = average("signal", short - long, 9)
        sma = sum(closes[day - 20 : day]) / 20 if day >= 20 else None
        if day == 15:
            gain, loss = (sum(max(sign * c, 0) for c in changes[:14]) / 14 for sign in (1, -1))
        elif day > 15:
            gain, loss = ((13 * old + max(sign * changes[day - 2], 0)) / 14 for old, sign in ((gain, 1), (loss, -1)))
        rsi = 100 * gain / (gain + loss) if day >= 15 and gain + loss else None
        rows.append((close, sma, short, long, short - long, signal, rsi))
    return rows


def test_indicators_match_a_plain_loop(spark):
    closes = {"A": [20 + (i * 7 % 11) / 4 for i in range(40)], "B": [5.0] * 21, "C": [1.0, 2.0]}
    start = dt.date(2024, 1, 1)
    rows = [(t, start + dt.timedelta(i), c) for t, values in closes.items() for i, c in enumerate(values)]
    daily = spark.createDataFrame(rows, "ticker string, session_date date, close double").orderBy(F.rand(1))
    found = series.technical_indicators(daily).orderBy("ticker", "session_date").collect()
    expected = [row for values in closes.values() for row in plain_indicators(values)]
    for got, want in zip(found, expected, strict=True):
        for a, b in zip(got[2:], want, strict=True):
            assert a is b is None or isclose(a, b, abs_tol=1e-9)


def test_peers_are_the_same_however_tickers_are_split(spark):
    # C moves against A and B, D never moves, and E shares too few starts.
    moves = {"A": [1.0, 2.0, 4.0, 3.0], "B": [2.0, 4.0, 8.0, 6.0], "C": [-1.0, -2.0, -4.0, -3.0], "D": [1.0] * 4, "E": [1.0, 2.0]}
    rows = [(t, at(f"2024-03-11 1{i}:00:00"), x) for t, values in moves.items() for i, x in enumerate(values)]
    returns = spark.createDataFrame(rows, "ticker string, start timestamp, change double")
    expected = {("A", 1, "B", 1.0), ("A", 2, "C", -1.0), ("B", 1, "A", 1.0), ("B", 2, "C", -1.0), ("C", 1, "A", -1.0), ("C", 2, "B", -1.0)}
    for block_tickers in (1, 2, 50):
        found = series.closest_peers(returns, 2, 3, block_tickers).collect()
        assert {(r.ticker, r.rank, r.peer, r.correlation) for r in found} == expected
        assert {r.shared for r in found} == {4}
    assert series.closest_peers(returns.limit(0), 2, 3).count() == 0
