"""Jobs over individual trades: bars, volume-weighted prices, venues and delays.

Every job first reduces rows sharing a trade_id to one trade. That shuffle is
keyed by trade_id, which spreads evenly even when one ticker holds a large
share of all trades; the per-(ticker, minute/day) aggregates after it combine
map-side, so a hot ticker costs one partial row per task and key.
"""

from pyspark.sql import DataFrame, SparkSession

from barflow.operators import quality as Q
from barflow.operators import ticks as T
from barflow.plans import store as store_plans
from barflow.sources.tables import listings_dim, read_table


def _trades(spark, tables_dir):
    return T.unique_trades(read_table(spark, tables_dir, "trade_ticks"))


def tick_minute_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-minute bars per ticker from unique trades, by trade time."""
    return T.minute_bars(_trades(spark, tables_dir))


def tick_daily_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One bar per listed ticker and exchange-local trading date."""
    return T.trade_daily_bars(_trades(spark, tables_dir), listings_dim(spark, tables_dir, "ticker", "tz"))


def daily_vwap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Volume-weighted average price per listed ticker and trading date."""
    return T.daily_vwap(_trades(spark, tables_dir), listings_dim(spark, tables_dir, "ticker", "tz"))


# A stored close further than this from the day's VWAP flags the session.
DEFAULT_VWAP_TOLERANCE_PCT = 2.0


def vwap_vs_close(
    spark: SparkSession, tables_dir: str, tolerance_pct: float = DEFAULT_VWAP_TOLERANCE_PCT
) -> DataFrame:
    """Per ticker and session: the trades' VWAP against the stored daily bar's close.

    Sessions the two feeds disagree on, or that only one feed has, are flagged.
    """
    return Q.vwap_against_close(
        daily_vwap(spark, tables_dir), store_plans.store_daily_bars(spark, tables_dir), tolerance_pct
    )


def venue_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ticker and venue: trades, volume and share of the ticker's volume."""
    return T.venue_share(_trades(spark, tables_dir))


def late_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ticker and UTC trade date: trades, late ones and the largest delay."""
    return T.late_ticks(_trades(spark, tables_dir))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the jobs above.

_UNIQUE_SQL = "(SELECT DISTINCT ON (trade_id) * FROM trade_ticks)"

TICK_MINUTE_BARS_SQL = f"""
SELECT ticker, date_trunc('minute', ts) AS minute,
       arg_min(price, (ts, trade_id)) AS open, max(price) AS high, min(price) AS low,
       arg_max(price, (ts, trade_id)) AS close, CAST(sum(size) AS BIGINT) AS volume,
       count(*) AS trades
FROM {_UNIQUE_SQL} GROUP BY ALL
"""

TICK_DAILY_BARS_SQL = f"""
SELECT t.ticker, CAST(timezone(l.tz, t.ts) AS DATE) AS session_date,
       arg_min(t.price, (t.ts, t.trade_id)) AS open, max(t.price) AS high, min(t.price) AS low,
       arg_max(t.price, (t.ts, t.trade_id)) AS close, CAST(sum(t.size) AS BIGINT) AS volume,
       count(*) AS trades
FROM {_UNIQUE_SQL} t JOIN listings l USING (ticker) GROUP BY ALL
"""

DAILY_VWAP_SQL = f"""
SELECT t.ticker, CAST(timezone(l.tz, t.ts) AS DATE) AS session_date,
       sum(t.price * t.size) / sum(t.size) AS vwap, CAST(sum(t.size) AS BIGINT) AS volume,
       count(*) AS trades
FROM {_UNIQUE_SQL} t JOIN listings l USING (ticker) GROUP BY ALL
"""

VWAP_VS_CLOSE_SQL = f"""
SELECT ticker, session_date, t.vwap, t.volume AS trade_volume, t.trades, b.close, b.volume AS bar_volume,
       (b.close - t.vwap) / nullif(t.vwap, 0) * 100 AS close_vs_vwap_pct,
       coalesce(abs((b.close - t.vwap) / nullif(t.vwap, 0) * 100) > {DEFAULT_VWAP_TOLERANCE_PCT}, true)
           AS disagrees
FROM ({DAILY_VWAP_SQL}) t FULL OUTER JOIN ({store_plans.DAILY_BARS_SQL}) b USING (ticker, session_date)
"""

VENUE_SHARE_SQL = f"""
SELECT ticker, venue, trades, volume, volume / sum(volume) OVER (PARTITION BY ticker) AS share
FROM (SELECT ticker, venue, count(*) AS trades, CAST(sum(size) AS BIGINT) AS volume
      FROM {_UNIQUE_SQL} GROUP BY ALL)
"""

LATE_TICKS_SQL = f"""
SELECT ticker, CAST(timezone('UTC', ts) AS DATE) AS trade_date, count(*) AS trades,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(ts) > 60000000) AS late,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(ts) > 60000000
                        AND conditions = 'Z') AS late_flagged,
       CAST(floor(max(epoch_us(received_at) - epoch_us(ts)) / 1000) AS BIGINT) AS max_delay_ms
FROM {_UNIQUE_SQL} GROUP BY ALL
"""
