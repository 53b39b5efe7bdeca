"""Operators over individual trades."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barflow.functions.times import MICROS_PER_MINUTE, floor_to_minutes, utc_date
from barflow.operators.bars import with_session_date


def unique_trades(ticks: DataFrame) -> DataFrame:
    """One row per trade: rows sharing a trade_id are exact copies of each other.

    Because copies agree in every column, ``distinct`` gives one row per
    trade_id, and it plans as a hash aggregate (``dropDuplicates`` on a key
    would keep the other columns with a sort-based ``first``). The shuffle
    hashes whole rows, so it spreads evenly even when one ticker is hot.
    """
    return ticks.distinct()


def _trade_bar():
    order = F.struct("ts", "trade_id")
    return [
        F.min_by("price", order).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", order).alias("close"),
        F.sum("size").cast("bigint").alias("volume"),
        F.count(F.lit(1)).alias("trades"),
    ]


def minute_bars(trades: DataFrame) -> DataFrame:
    """One-minute bars per ticker from unique trades, by trade time (UTC minute)."""
    return (
        trades.withColumn("minute", floor_to_minutes("ts", 1))
        .groupBy("ticker", "minute")
        .agg(*_trade_bar())
    )


def corrected_minutes(trades: DataFrame, late: DataFrame, minutes: int = 10) -> DataFrame:
    """The bars of those minutes that ``late`` trades belong to, with and without the late ones.

    ``trades`` has every trade once, ``late`` those received over ``minutes``
    after they were made. Only trades of the minutes to correct are read past the join.
    """
    minute = floor_to_minutes("ts", 1)
    touched = late.select("ticker", minute.alias("minute")).distinct()
    in_time = received_within(trades, minutes)
    order = F.struct("ts", "trade_id")
    return (
        trades.withColumn("minute", minute)
        .join(touched, ["ticker", "minute"], "left_semi")
        .groupBy("ticker", "minute")
        .agg(
            *_trade_bar(),
            F.count_if(~in_time).alias("late_trades"),
            F.sum(F.when(~in_time, F.col("size"))).cast("bigint").alias("late_volume"),
            F.max_by("price", F.when(in_time, order)).alias("live_close"),
            F.sum(F.when(in_time, F.col("size"))).cast("bigint").alias("live_volume"),
        )
    )


def trade_daily_bars(trades: DataFrame, listings: DataFrame) -> DataFrame:
    """One bar per listed ticker and exchange-local trading date."""
    return (
        with_session_date(trades, listings)
        .groupBy("ticker", "session_date")
        .agg(*_trade_bar())
    )


def daily_vwap(trades: DataFrame, listings: DataFrame) -> DataFrame:
    """Volume-weighted average price, volume and trade count per ticker and session."""
    return (
        with_session_date(trades, listings)
        .groupBy("ticker", "session_date")
        .agg(
            F.sum(F.col("price") * F.col("size")).alias("_pv"),
            F.sum("size").cast("bigint").alias("volume"),
            F.count(F.lit(1)).alias("trades"),
        )
        .select(
            "ticker",
            "session_date",
            F.try_divide(F.col("_pv"), F.col("volume").cast("double")).alias("vwap"),
            "volume",
            "trades",
        )
    )


def venue_share(trades: DataFrame) -> DataFrame:
    """Per ticker and venue: trades, volume and share of the ticker's volume.

    The share's window runs over the aggregated (ticker, venue) rows only.
    """
    per_venue = trades.groupBy("ticker", "venue").agg(
        F.count(F.lit(1)).alias("trades"), F.sum("size").cast("bigint").alias("volume")
    )
    total = F.sum("volume").over(Window.partitionBy("ticker"))
    return per_venue.withColumn(
        "share", F.try_divide(F.col("volume").cast("double"), total.cast("double"))
    )


def delay_micros(later="received_at", earlier="ts"):
    return F.unix_micros(F.col(later)) - F.unix_micros(F.col(earlier))


def late_ticks(trades: DataFrame, late_after_seconds: int = 60) -> DataFrame:
    """Per ticker and UTC trade date: trades, late ones, late ones flagged Z, max delay."""
    delay = delay_micros()
    late = delay > F.lit(late_after_seconds * 1_000_000)
    return (
        trades.withColumn("trade_date", utc_date("ts"))
        .groupBy("ticker", "trade_date")
        .agg(
            F.count(F.lit(1)).alias("trades"),
            F.count_if(late).alias("late"),
            F.count_if(late & (F.col("conditions") == "Z")).alias("late_flagged"),
            F.floor(F.max(delay) / F.lit(1000)).cast("bigint").alias("max_delay_ms"),
        )
    )


def received_within(trades: DataFrame, minutes: int = 10):
    """Condition: the trade was received at most ``minutes`` after its trade time."""
    return delay_micros() <= F.lit(minutes * MICROS_PER_MINUTE)
