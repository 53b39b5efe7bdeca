"""The price-change stream: each bar emitted once, after its predecessor is final.

Hand-built bars check the log trigger by trigger against a brute-force
computation of the changes; the message tables check that the stream ends
in the daily batch's answer however the input is split.
"""

import math
import time
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from barflow import schemas
from barflow.session import new_run_dir
from barflow.streaming.changes import ChangeLog

T0 = datetime(2024, 4, 1, 13, 30)


def bar(ticker, minutes, close, volume=100, open_=None):
    return (ticker, T0 + timedelta(minutes=minutes), open_, close + 1.0, close - 1.0, close, volume)


def frame(spark, rows):
    return spark.createDataFrame(rows, schemas.BAR)


def round4(x):
    return float(Decimal(repr(x)).quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP))


def brute_force(rows):
    """Price changes by sorting each ticker's bars in bar order and looking one back."""

    def key(r):
        return tuple((v is not None, v if v is not None else 0) for v in (r[1], r[6], r[5], r[2], r[3], r[4]))

    out = []
    for t in sorted({r[0] for r in rows}):
        prev = None
        for r in sorted((r for r in rows if r[0] == t), key=key):
            pc = prev[5] if prev else None
            change = None if pc is None or r[5] is None else round4(r[5] - pc)
            pct = None if change is None or pc == 0 else round4(change / pc * 100.0)
            out.append((*r, pc, change, pct))
            prev = r
    return out


def assert_rows_equal(got, want):
    def norm(r):
        return tuple(
            (v is None, "" if v is None else (round(v, 9) if isinstance(v, float) else v)) for v in r
        )

    got_rows = sorted((tuple(r) for r in got), key=norm)
    want_rows = sorted(want, key=norm)
    assert len(got_rows) == len(want_rows)
    for g, w in zip(got_rows, want_rows):
        for a, b in zip(g, w):
            if isinstance(a, float) and isinstance(b, float):
                assert math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-12), (g, w)
            else:
                assert a == b, (g, w)


def emitted_rows(spark, log):
    return [tuple(r) for r in log.emitted(spark).select(*schemas.DETAILED_COLUMNS).collect()]


# Made-up bars for the test: three triggers of two tickers, with an
# out-of-order bar inside the lateness bound, a repeated bar, a NULL open
# and a NULL close, a zero close, and one bar far behind the watermark.
TRIGGERS = [
    [bar("AAA", 0, 10.0), bar("AAA", 2, 10.5), bar("BBB", 0, 50.0), bar("AAA", 60, 11.0)],
    [bar("AAA", 30, 10.75), bar("AAA", 30, 10.75), bar("BBB", 20, 0.0), bar("BBB", 90, 51.0, open_=50.0)],
    [bar("AAA", 1, 9.99), bar("BBB", 61, 52.0), bar("AAA", 120, 12.0), ("BBB", T0 + timedelta(minutes=95), None, 1.0, 1.0, None, 5)],
]


@pytest.fixture()
def log(spark):
    return ChangeLog(new_run_dir(spark, "changes"), lateness=timedelta(minutes=45))


def test_log_emits_each_bar_once_and_matches_brute_force(spark, log):
    for b, rows in enumerate(TRIGGERS):
        log.write_batch(frame(spark, rows), b)
    log.close(spark)

    late = [tuple(r) for r in log.late(spark).collect()]
    # The watermark after trigger 1 is 90 - 45 = 45 minutes, so AAA at minute 1 is late.
    assert late == [TRIGGERS[2][0]]
    on_time = [r for rows in TRIGGERS for r in rows if r not in late]
    assert_rows_equal(emitted_rows(spark, log), brute_force(on_time))


def test_rows_wait_for_the_watermark(spark, log):
    for b, rows in enumerate(TRIGGERS):
        log.write_batch(frame(spark, rows), b)
    marks = {r["batch"]: r for r in log.marks(spark).collect()}
    # Trigger 0 emits nothing; trigger 1 emits what trigger 0's watermark (15 min) passed.
    assert marks[0]["emitted_rows"] == 0
    assert marks[1]["emitted_rows"] == 3  # AAA 0 and 2, BBB 0
    emitted = log.emitted(spark).where(F.col("timestamp") >= F.lit(T0 + timedelta(minutes=15)))
    # Trigger 2 emits up to trigger 1's watermark (45 min): AAA 30 twice and BBB 20.
    assert emitted.count() == 3
    assert marks[2]["emitted_rows"] == 3


def test_replayed_trigger_lands_once(spark, log):
    for b, rows in enumerate(TRIGGERS):
        log.write_batch(frame(spark, rows), b)
        log.write_batch(frame(spark, rows), b)
    log.close(spark)
    on_time = [r for rows in TRIGGERS for r in rows if r != TRIGGERS[2][0]]
    assert_rows_equal(emitted_rows(spark, log), brute_force(on_time))


def test_closed_log_takes_no_more_triggers(spark, log):
    log.write_batch(frame(spark, TRIGGERS[0]), 0)
    log.close(spark)
    log.close(spark)
    assert log.emitted(spark).count() == len(TRIGGERS[0])
    with pytest.raises(RuntimeError):
        log.write_batch(frame(spark, TRIGGERS[1]), 2)


def test_empty_and_unopened_logs(spark, log):
    assert log.emitted(spark).count() == 0
    log.write_batch(frame(spark, []), 0)
    log.close(spark)
    assert log.emitted(spark).count() == 0
    assert log.late(spark).count() == 0


@pytest.fixture(params=["sf0.001", "odd"])
def tables_dir(request, data_root):
    return f"{data_root}/{request.param}"


def sorted_rows(df):
    return sorted(
        (tuple(r) for r in df.select(*schemas.DETAILED_COLUMNS).collect()),
        key=lambda r: tuple((v is None, "" if v is None else v) for v in r),
    )
