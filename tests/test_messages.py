"""Decoding, validation and encoding of bar messages, against a plain-Python decoder."""

import datetime as dt
import json
import math

import pytest
from pyspark.sql import functions as F

from barflow.functions.messages import is_object, parsed_value
from barflow.functions.times import local_offset_text, parse_offset_text
from barflow.operators import messages as M
from barflow.schemas import BAR_MESSAGES

# Made-up message values for the test, each exercising one rule.
VALUES = [
    None,
    b"",
    b"not json",
    b'{"ticker": "AB", "timestamp": "2024-03-11 09:30:00-04:00", "open": 1.5, "hi',
    b"[1, 2]",
    b'{"timestamp": "2024-03-11 09:30:00-04:00", "close": 1.0}',
    b'{"ticker": null, "timestamp": "2024-03-11 09:30:00-04:00", "close": 1.0}',
    b'{"ticker": 7, "timestamp": "2024-03-11 09:30:00-04:00", "close": 1.0}',
    b'{"ticker": "AB", "timestamp": "2024-03-11 09:30:00-04:00", "open": 1.0}',
    b'{"ticker": "AB", "timestamp": "n/a", "close": 1.0}',
    b'{"ticker": "AB", "close": 1.0}',
    b'{"ticker": "AB", "timestamp": "2024-03-11 09:30:00-04:00", "close": "1.0"}',
    b'{"ticker": "AB", "timestamp": "2024-03-11 09:30:00-04:00", "close": 1.0, "volume": 1.5}',
    b'{"ticker": "AB", "timestamp": "2024-03-11 09:30:00-04:00", "close": 1.0, "volume": "3"}',
    b'{"ticker": "AB", "timestamp": "2024-03-11 09:30:00-04:00", "close": NaN, "volume": 3}',
    b'{"ticker": "AB", "timestamp": "2024-03-11 09:30:00-04:00", "close": null}',
    b'{"ticker": "0005.HK", "timestamp": "2024-03-11 09:30:00+08:00", "open": 2, "high": 3.25, "low": 1e1, "close": 2.5, "volume": 100, "extra": "' + b"x" * 5000 + b'"}',
    b'{"Ticker": "AB", "timestamp": "2024-03-11 09:30:00-04:00", "close": 1.0}',
]


def _instant(text):
    try:
        return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S%z").astimezone(dt.timezone.utc).replace(tzinfo=None)
    except (TypeError, ValueError):
        return None


def _is_number(v):
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def expected_reason(value):
    """The first rule a message value breaks, or None when it is a bar."""
    if value is None:
        return "null_value"
    if value == b"":
        return "empty_value"
    try:
        obj = json.loads(value.decode("utf-8"))
    except ValueError:
        return "bad_json"
    if not isinstance(obj, dict):
        return "bad_json"
    if "ticker" not in obj:
        return "no_ticker"
    if not isinstance(obj["ticker"], str):
        return "null_ticker"
    if "close" not in obj:
        return "no_close"
    if not isinstance(obj.get("timestamp"), str) or _instant(obj["timestamp"]) is None:
        return "bad_timestamp"
    for p in ("open", "high", "low", "close"):
        if p in obj and obj[p] is not None and not _is_number(obj[p]):
            return "bad_price"
    v = obj.get("volume")
    if v is not None and not (_is_number(v) and float(v).is_integer()):
        return "bad_volume"
    return None


def expected_close(value):
    try:
        obj = json.loads(value.decode("utf-8"))
    except (ValueError, AttributeError):
        return None
    c = obj.get("close") if isinstance(obj, dict) else None
    return None if c is None or not _is_number(c) or math.isnan(c) else float(c)


@pytest.fixture()
def messages(spark):
    ts = dt.datetime(2024, 3, 11, 14, tzinfo=dt.timezone.utc)
    rows = [("bars.live", 0, i, b"AB", v, ts) for i, v in enumerate(VALUES)]
    return spark.createDataFrame(rows, BAR_MESSAGES)


def test_reasons_match_plain_python(messages):
    got = {r.offset: r.reason for r in M.classify(messages).collect()}
    assert got == {i: expected_reason(v) for i, v in enumerate(VALUES)}


def test_decode_fields(messages):
    got = {r.offset: r for r in M.decode(messages).collect()}
    for i, v in enumerate(VALUES):
        if expected_reason(v) in ("null_value", "empty_value", "bad_json"):
            assert got[i].parsed is False and got[i].ticker is None and got[i].close is None
    assert got[14].close is None and got[14].volume == 3
    assert got[12].volume is None
    hk = got[16]
    assert (hk.ticker, hk.open, hk.high, hk.low, hk.close, hk.volume) == ("0005.HK", 2.0, 3.25, 10.0, 2.5, 100)
    assert hk.timestamp.replace(tzinfo=None) == dt.datetime(2024, 3, 11, 1, 30)
    for i, v in enumerate(VALUES):
        if expected_reason(v) is None:
            assert got[i].close == expected_close(v)


def test_encode_then_decode_gives_the_bars_back(spark):
    rows = [
        ("AB", dt.datetime(2024, 3, 10, 6, 59, tzinfo=dt.timezone.utc), 1.0, 2.0, 0.5, None, None, "America/New_York"),
        ("AB", dt.datetime(2024, 3, 10, 7, 0, tzinfo=dt.timezone.utc), 1.0, 2.0, 0.5, 1.25, 10**12, "America/New_York"),
        ("7203.T", dt.datetime(2024, 3, 10, 0, 0, tzinfo=dt.timezone.utc), 1e7, 1e7, 1e7, 1e7, 0, "Asia/Tokyo"),
        ("X", dt.datetime(2024, 3, 31, 1, 0, tzinfo=dt.timezone.utc), float("nan"), 1.0, 1.0, 1.0, 5, "UTC"),
    ]
    df = spark.createDataFrame(rows, "ticker string, ts timestamp, open double, high double, low double, close double, volume bigint, tz string")
    listings = df.select("ticker", "tz").distinct()
    encoded = M.encode(df.drop("tz"), listings)
    back = {(r.ticker, r.timestamp): r for r in M.decode_keyed(encoded).collect()}
    for t, ts, o, h, lo, c, v, _ in rows:
        r = back[(t, ts.replace(tzinfo=None))]
        assert r.key == t and r.high == h and r.low == lo and r.close == c and r.volume == v
        assert (r.open is None) if (o != o) else (r.open == o)
    described = M.describe_encoded(encoded).collect()
    assert {r.fields for r in described} == {7}
    texts = {r.ticker + r.timestamp[-6:] for r in described}
    assert "X+00:00" in texts and "7203.T+09:00" in texts


def test_offset_text_round_trips_across_clock_changes(spark):
    instants = [dt.datetime(2024, 3, 10, 6, 30, tzinfo=dt.timezone.utc) + dt.timedelta(minutes=15 * i) for i in range(12)]
    zones = ["America/New_York", "Europe/London", "Australia/Sydney", "UTC", "Asia/Kolkata"]
    df = spark.createDataFrame([(ts, z) for ts in instants for z in zones], "ts timestamp, tz string")
    out = df.select("ts", "tz", local_offset_text("ts", "tz").alias("txt")).withColumn("back", parse_offset_text("txt"))
    for r in out.collect():
        assert r.back == r.ts
        assert not r.txt.endswith("Z")


# Deliberately malformed values, made up for the test.
@pytest.mark.parametrize(
    "value, accepted",
    [
        ('{"a": 1}', True),
        (' {"a": "x, NaN, y", "b": NaN} ', True),
        ('{"a": 1} junk', False),
        ('{"a": 1}{"a": 1}', False),
        ('{"a": 1},{"a": 1}', False),
        ('{"a": 1}]', False),
        ('{"a": 1, "a": 2}', False),
        ("[1]", False),
    ],
)
def test_a_value_is_one_object(spark, value, accepted):
    row = spark.createDataFrame([(value,)], "value string").select(is_object(parsed_value("value"))).first()
    assert row[0] == accepted


@pytest.mark.parametrize(
    "text", ["2024-03-11T09:30:00-04:00", "2024-03-11 09:30:00.000-04:00", "2024-03-11 09:30:00-0400"]
)
def test_time_spellings(spark, text):
    frame = spark.createDataFrame([(text,), ("2024-03-11 09:30:00",)], "text string")
    instants = [r[0] for r in frame.select(F.unix_seconds(parse_offset_text("text"))).collect()]
    assert instants == [1710163800, None]


def test_known_faults_are_repaired(spark):
    def value(ticker, volume, close="1.5"):
        return f'{{{ticker}"timestamp":"2024-03-11T10:00:00-04:00","close":{close},"volume":{volume}}}'.encode()

    # Faulty messages, made up for the test, each with the (ticker, volume) of its bar if it can be repaired.
    cases = [
        (value("", "2.9"), ("KEY", 2)),
        (value('"ticker":null,', "-2.9"), ("KEY", -2)),
        (value('"ticker":7,', "NaN"), ("KEY", None)),
        (value('"ticker":"OWN",', "1.5"), ("OWN", 1)),
        (value('"ticker":"OWN",', "1e30"), None),
        (value('"ticker":"OWN",', '"5"'), None),
        (value("", "1", close='"1"'), None),
        (b"[1]", None),
        (b"", None),
        (None, None),
    ]
    rows = [("t", 0, i, b"KEY", value, None, "") for i, (value, _) in enumerate(cases)]
    held = "topic string, partition int, offset bigint, key binary, value binary, msg_ts timestamp, reason string"
    found = {r.offset: (r.ticker, r.volume) if r.replayed else None for r in M.repaired(spark.createDataFrame(rows, held)).collect()}
    assert found == dict(enumerate(bar for _, bar in cases))
