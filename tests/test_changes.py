"""Golden cases for previous close, price change and percent change."""

import datetime as dt

from pyspark.sql import Row
from pyspark.sql import functions as F

from barflow.operators.changes import changes_in_range, with_prev_close, with_price_changes
from barflow.schemas import BAR

UTC = dt.timezone.utc


def t(day, hour, minute=0):
    return dt.datetime(2024, 3, day, hour, minute, tzinfo=UTC)


def bars(spark, rows):
    return spark.createDataFrame([Row(*r) for r in rows], BAR).withColumnRenamed("timestamp", "ts")


def by_key(df):
    return {(r.ticker, r.ts.replace(tzinfo=None), r.volume, r.close): r for r in df.collect()}


def test_double_rounding_and_first_row(spark):
    df = bars(spark, [("A", t(4, 14), 2.0, 2.0, 2.0, 2.0, 10), ("A", t(4, 15), 2.0, 2.1, 2.0, 2.00126, 11)])
    out = {r.volume: r for r in with_price_changes(df).collect()}
    assert out[10].prev_close is None and out[10].price_change is None and out[10].price_change_pct is None
    assert out[11].prev_close == 2.0
    assert out[11].price_change == 0.0013
    assert out[11].price_change_pct == 0.065


def test_null_close_is_not_skipped_and_zero_divisor_is_null(spark):
    df = bars(
        spark,
        [
            ("A", t(4, 14), 1.0, 1.0, 0.0, 0.0, 1),
            ("A", t(4, 15), 1.0, 1.0, 1.0, 1.5, 2),
            ("A", t(4, 16), 1.0, 1.0, 1.0, None, 3),
            ("A", t(4, 17), 1.0, 1.0, 1.0, 2.0, 4),
        ],
    )
    out = {r.volume: r for r in with_price_changes(df).collect()}
    assert out[2].prev_close == 0.0 and out[2].price_change == 1.5 and out[2].price_change_pct is None
    assert out[3].prev_close == 1.5 and out[3].price_change is None
    assert out[4].prev_close is None and out[4].price_change is None


def test_previous_row_crosses_days_and_gaps(spark):
    df = bars(
        spark,
        [
            ("A", t(4, 20), 1.0, 1.0, 1.0, 10.0, 1),
            ("A", t(7, 14), 1.0, 1.0, 1.0, 11.0, 2),
            ("B", t(5, 14), 1.0, 1.0, 1.0, 5.0, 3),
            ("A", t(7, 15), 1.0, 1.0, 1.0, 12.0, 4),
        ],
    )
    out = {r.volume: r for r in with_price_changes(df).collect()}
    assert out[2].prev_close == 10.0
    assert out[4].prev_close == 11.0
    assert out[3].prev_close is None


def test_ties_on_time_break_by_volume_then_close(spark):
    df = bars(
        spark,
        [
            ("A", t(4, 14), 1.0, 1.0, 1.0, 3.0, 5),
            ("A", t(4, 14), 1.0, 1.0, 1.0, 4.0, 5),
            ("A", t(4, 14), 1.0, 1.0, 1.0, 9.0, 2),
            ("A", t(4, 14), 1.0, 1.0, 1.0, None, 5),
        ],
    )
    rows = {(r.volume, r.close): r.prev_close for r in with_price_changes(df).collect()}
    assert rows[(2, 9.0)] is None
    assert rows[(5, None)] == 9.0
    assert rows[(5, 3.0)] is None
    assert rows[(5, 4.0)] == 3.0


def test_repeated_bars_give_zero_change(spark):
    row = ("A", t(4, 14), 1.0, 1.0, 1.0, 7.25, 5)
    out = with_price_changes(bars(spark, [row, row])).collect()
    assert sorted([r.price_change for r in out], key=lambda v: (v is None, v)) == [0.0, None]


def test_range_seeds_first_bar_with_last_earlier_bar(spark):
    df = bars(
        spark,
        [
            ("A", t(4, 14), 1.0, 1.0, 1.0, 10.0, 1),
            ("A", t(6, 14), 1.0, 1.0, 1.0, 12.0, 2),
            ("A", t(6, 15), 1.0, 1.0, 1.0, 13.0, 3),
            ("B", t(6, 15), 1.0, 1.0, 1.0, 4.0, 4),
            ("A", t(9, 15), 1.0, 1.0, 1.0, 14.0, 5),
        ],
    )
    out = {r.volume: r for r in changes_in_range(df, t(5, 0), t(8, 0)).collect()}
    assert set(out) == {2, 3, 4}
    assert out[2].prev_close == 10.0 and out[2].price_change == 2.0
    assert out[3].prev_close == 12.0
    assert out[4].prev_close is None


def test_result_ignores_input_partitioning(spark):
    rows = [("A", t(4 + i % 3, 10 + i % 7, i % 60), 1.0, 1.0, 1.0, float(i % 11), i) for i in range(300)]
    one = by_key(with_price_changes(bars(spark, rows).coalesce(1)))
    many = by_key(with_price_changes(bars(spark, rows).repartition(7)))
    assert {k: v.prev_close for k, v in one.items()} == {k: v.prev_close for k, v in many.items()}


def test_many_rows_without_a_time_are_split(spark):
    """They are compared in order of volume, over as many tasks as there are ranges of it."""
    rows = [("A", None, volume, float((volume or 0) % 97)) for volume in [*range(0, 5000, 7), None]]
    frame = spark.createDataFrame(rows, "ticker string, ts timestamp, volume bigint, close double")
    bars = frame.withColumns({name: F.lit(1.0) for name in ("open", "high", "low")}).repartition(4)
    found = with_prev_close(bars).orderBy(F.col("volume").asc_nulls_first()).collect()
    assert [r.prev_close for r in found] == [None, *(r.close for r in found[:-1])]
