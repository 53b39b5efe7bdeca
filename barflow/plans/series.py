"""Jobs that put several feeds together into series per ticker."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow import schemas
from barflow.functions.numeric import nan_to_null
from barflow.operators import bars as B
from barflow.operators import changes as C
from barflow.operators import series as S
from barflow.operators import ticks as T
from barflow.plans import store as store_plans
from barflow.plans import ticks as tick_plans
from barflow.plans import vendor as vendor_plans
from barflow.sources.tables import listings_dim, read_table

MAX_AGE_MINUTES = 60
SURGE_FACTOR = 3.0
SURGE_MINUTES = 30
SURGE_SESSIONS = 20
PEERS = 10
PEER_INTERVAL_MINUTES = 30
MIN_SHARED_INTERVALS = 30


def _stored(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.dedupe_store(read_table(spark, tables_dir, "bar_store"))


def trade_market_context(
    spark: SparkSession, tables_dir: str, max_age_minutes: int = MAX_AGE_MINUTES
) -> DataFrame:
    """Every trade beside the last bar completed before it, to judge its price."""
    trades = T.unique_trades(read_table(spark, tables_dir, "trade_ticks"))
    return S.with_last_bar(trades, _stored(spark, tables_dir), max_age_minutes)


def minute_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored bars laid on every minute of their trading sessions, gaps filled."""
    return S.minute_grid(
        _stored(spark, tables_dir),
        listings_dim(spark, tables_dir, "ticker", "exchange", "tz"),
        read_table(spark, tables_dir, "trading_hours"),
    )


def technical_indicators(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chart indicators over each ticker's daily closes, from its trades."""
    return S.technical_indicators(tick_plans.tick_daily_bars(spark, tables_dir))


def adjusted_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored and vendor bars as one history, adjusted for splits and dividends."""
    listings = listings_dim(spark, tables_dir, "ticker", "tz")
    prices = [nan_to_null(p).alias(p) for p in schemas.PRICE_FIELDS]
    stored = _stored(spark, tables_dir).select("ticker", F.col("ts").alias("timestamp"), *prices, "volume")
    history = S.merged_history(stored, vendor_plans.vendor_latest_pull(spark, tables_dir))
    events = S.daily_events(read_table(spark, tables_dir, "vendor_history"), listings)
    return S.adjusted_history(history, events, listings)


def watchlist_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each watch list has performed, free of splits and dividends."""
    return S.list_performance(
        adjusted_history(spark, tables_dir),
        B.watchlist_members(read_table(spark, tables_dir, "watchlists")),
        listings_dim(spark, tables_dir, "ticker", "tz"),
    )


def volume_surges(
    spark: SparkSession,
    tables_dir: str,
    factor: float = SURGE_FACTOR,
    interval_minutes: int = SURGE_MINUTES,
    sessions: int = SURGE_SESSIONS,
) -> DataFrame:
    """Times at which a ticker traded far more than usual at that time of its session."""
    return S.volume_surges(
        T.unique_trades(read_table(spark, tables_dir, "trade_ticks")),
        listings_dim(spark, tables_dir, "ticker", "exchange", "tz"),
        read_table(spark, tables_dir, "trading_hours"),
        factor,
        interval_minutes,
        sessions,
    )


def ticker_correlations(
    spark: SparkSession,
    tables_dir: str,
    k: int = PEERS,
    interval_minutes: int = PEER_INTERVAL_MINUTES,
    min_shared: int = MIN_SHARED_INTERVALS,
) -> DataFrame:
    """For each ticker, the others whose price moves with it most closely during the day."""
    return S.closest_peers(S.interval_returns(minute_grid(spark, tables_dir), interval_minutes), k, min_shared)


def market_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many tickers rose or fell per date, by sector, by exchange and overall."""
    daily = store_plans.store_daily_bars(spark, tables_dir)
    listings = listings_dim(spark, tables_dir, "ticker", "exchange", "sector")
    return S.market_overview(daily, C.daily_close_changes(daily), listings)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the jobs above.

TRADE_MARKET_CONTEXT_SQL = f"""
SELECT t.trade_id, t.ticker, t.ts, t.price, b.ts AS bar_ts, b.close AS bar_close,
       (t.price - b.close) / nullif(b.close, 0) * 100 AS deviation_pct
FROM (SELECT DISTINCT ON (trade_id) * FROM trade_ticks) t
LEFT JOIN ({store_plans.DEDUPE_SQL}) b
  ON b.ticker = t.ticker AND b.close IS NOT NULL AND b.ts + INTERVAL 1 MINUTE <= t.ts
 AND b.ts >= t.ts - INTERVAL {MAX_AGE_MINUTES} MINUTE
QUALIFY row_number() OVER (PARTITION BY t.trade_id ORDER BY b.ts DESC NULLS LAST) = 1
"""

MINUTE_GRID_SQL = f"""
WITH b AS (
  SELECT d.*, exchange, CAST(timezone(tz, ts) AS DATE) AS session_date
  FROM ({store_plans.DEDUPE_SQL}) d JOIN listings USING (ticker) JOIN trading_hours USING (exchange)
  WHERE epoch_us(ts) % 60000000 = 0
    AND date_part('hour', timezone(tz, ts)) * 60 + date_part('minute', timezone(tz, ts)) >= open_minute
    AND date_part('hour', timezone(tz, ts)) * 60 + date_part('minute', timezone(tz, ts)) < close_minute),
grid AS (
  SELECT s.ticker, c.session_date, timezone(l.tz, c.session_date + to_minutes(m.minute)) AS ts
  FROM (SELECT ticker, min(session_date) AS first, max(session_date) AS last FROM b GROUP BY ticker) s
  JOIN listings l USING (ticker)
  JOIN trading_hours h USING (exchange)
  JOIN (SELECT DISTINCT exchange, session_date FROM b) c
    ON c.exchange = l.exchange AND c.session_date BETWEEN s.first AND s.last
  JOIN (SELECT CAST(range AS INTEGER) AS minute FROM range(1440)) m
    ON m.minute >= h.open_minute AND m.minute < h.close_minute),
g AS (
  SELECT grid.*, b.open, b.high, b.low, b.close, b.volume, b.ticker IS NULL AS filled,
         last_value(b.close IGNORE NULLS) OVER (PARTITION BY grid.ticker ORDER BY grid.ts) AS known
  FROM grid LEFT JOIN b ON b.ticker = grid.ticker AND b.ts = grid.ts)
SELECT ticker, session_date, ts, if(filled, known, open) AS open, if(filled, known, high) AS high,
       if(filled, known, low) AS low, if(filled, known, close) AS close, if(filled, 0, volume) AS volume, filled
FROM g
"""

ADJUSTED_HISTORY_SQL = f"""
WITH bars AS (
  SELECT h.*, CAST(timezone(tz, timestamp) AS DATE) AS day
  FROM (SELECT * FROM ({vendor_plans.VENDOR_LATEST_PULL_SQL})
        UNION ALL
        SELECT ticker, ts, open, high, low, close, volume FROM ({store_plans.DEDUPE_SQL}) s
        WHERE NOT EXISTS (SELECT 1 FROM vendor_history v WHERE v.ticker = s.ticker AND v.bar_start = s.ts)) h
  JOIN listings USING (ticker)),
events AS (
  SELECT ticker, CAST(timezone(tz, bar_start) AS DATE) AS day, fetched_at, split_ratio, dividend
  FROM vendor_history JOIN listings USING (ticker)),
splits AS (
  SELECT ticker, day, max_by(split_ratio, (fetched_at, split_ratio)) AS ratio FROM events
  WHERE split_ratio > 0 AND CAST(split_ratio AS VARCHAR) <> 'nan' GROUP BY ALL),
dividends AS (
  SELECT e.ticker, e.day, coalesce(1 - e.paid / nullif(
           (SELECT max_by(b.close, b.timestamp) FROM bars b
            WHERE b.ticker = e.ticker AND b.day < e.day AND b.close IS NOT NULL), 0), 1) AS kept
  FROM (SELECT ticker, day, max_by(dividend, (fetched_at, dividend)) AS paid FROM events
        WHERE dividend > 0 AND CAST(dividend AS VARCHAR) <> 'nan' GROUP BY ALL) e),
days AS (
  SELECT d.ticker, d.day,
         coalesce((SELECT product(ratio) FROM splits s WHERE s.ticker = d.ticker AND s.day > d.day), 1) AS f,
         coalesce((SELECT product(kept) FROM dividends v WHERE v.ticker = d.ticker AND v.day > d.day), 1) AS k
  FROM (SELECT DISTINCT ticker, day FROM bars) d)
SELECT ticker, timestamp, open / f AS open, high / f AS high, low / f AS low, close / f AS close,
       CAST(round(volume * f) AS BIGINT) AS volume, close / f * k AS adj_close, f AS split_factor
FROM bars JOIN days USING (ticker, day)
"""

MARKET_OVERVIEW_SQL = f"""
SELECT CASE WHEN grouping(exchange) = 1 THEN 'market' WHEN grouping(sector) = 1 THEN 'exchange' ELSE 'sector' END
         AS level,
       session_date, exchange, sector, count(*) AS tickers,
       count(*) FILTER (WHERE price_change_pct > 0) AS advancers,
       count(*) FILTER (WHERE price_change_pct < 0) AS decliners,
       count(*) FILTER (WHERE price_change_pct = 0) AS unchanged,
       avg(price_change_pct) AS avg_change_pct, CAST(sum(volume) AS BIGINT) AS volume
FROM ({store_plans.DAILY_CHANGES_SQL}) c JOIN ({store_plans.DAILY_BARS_SQL}) d USING (ticker, session_date)
JOIN listings USING (ticker)
GROUP BY GROUPING SETS ((session_date, exchange, sector), (session_date, exchange), (session_date))
"""

WATCHLIST_PERFORMANCE_SQL = f"""
WITH closes AS (
  SELECT ticker, CAST(timezone(tz, timestamp) AS DATE) AS session_date, max_by(adj_close, timestamp) AS close
  FROM ({ADJUSTED_HISTORY_SQL}) JOIN listings USING (ticker)
  WHERE adj_close > 0 AND CAST(adj_close AS VARCHAR) <> 'nan' GROUP BY ALL),
returns AS (
  SELECT *, close / lag(close) OVER (PARTITION BY ticker ORDER BY session_date) - 1 AS gain FROM closes),
dates AS (
  SELECT list_name, session_date, count(*) AS members, avg(gain) AS gain
  FROM {store_plans.MEMBERS_SQL} JOIN returns USING (ticker) WHERE gain IS NOT NULL GROUP BY ALL),
levels AS (
  SELECT *, 100 * product(1 + gain) OVER (PARTITION BY list_name ORDER BY session_date) AS index_level FROM dates)
SELECT list_name, session_date, members, gain * 100 AS return_pct, index_level,
       (1 - index_level / greatest(100, max(index_level) OVER (PARTITION BY list_name ORDER BY session_date))) * 100
         AS drawdown_pct
FROM levels
"""

VOLUME_SURGES_SQL = f"""
WITH t AS (
  SELECT ticker, exchange, tz, open_minute, size, timezone(tz, ts) AS local,
         date_part('hour', timezone(tz, ts)) * 60 + date_part('minute', timezone(tz, ts)) AS minute
  FROM (SELECT DISTINCT ON (trade_id) * FROM trade_ticks)
  JOIN listings USING (ticker) JOIN trading_hours USING (exchange)
  WHERE minute >= open_minute AND minute < close_minute),
v AS (
  SELECT ticker, exchange, tz, open_minute, CAST(local AS DATE) AS session_date,
         (minute - open_minute) // {SURGE_MINUTES} AS place, CAST(sum(size) AS BIGINT) AS volume
  FROM t GROUP BY ALL),
c AS (
  SELECT exchange, session_date, row_number() OVER (PARTITION BY exchange ORDER BY session_date) AS session
  FROM (SELECT DISTINCT exchange, session_date FROM v)),
n AS (SELECT v.*, session, min(session) OVER (PARTITION BY ticker) AS first FROM v JOIN c USING (exchange, session_date)),
u AS (
  SELECT n.*, coalesce((SELECT sum(p.volume) FROM n p WHERE p.ticker = n.ticker AND p.place = n.place
                        AND p.session BETWEEN n.session - {SURGE_SESSIONS} AND n.session - 1), 0)
              / {SURGE_SESSIONS} AS usual_volume
  FROM n WHERE session - first >= {SURGE_SESSIONS})
SELECT ticker, session_date,
       timezone(tz, session_date + to_minutes(CAST(open_minute + place * {SURGE_MINUTES} AS INTEGER))) AS interval_start,
       volume, usual_volume, volume / nullif(usual_volume, 0) AS ratio
FROM u WHERE volume >= {SURGE_FACTOR} * usual_volume
"""

TICKER_CORRELATIONS_SQL = f"""
WITH minutes AS (
  SELECT ticker, session_date, ts, close,
         (row_number() OVER (PARTITION BY ticker, session_date ORDER BY ts) - 1) // {PEER_INTERVAL_MINUTES} AS i
  FROM ({MINUTE_GRID_SQL})
), prices AS (
  SELECT ticker, session_date, i, min(ts) AS start, last(close ORDER BY ts) AS last_close,
         CASE WHEN CAST(last_close AS VARCHAR) <> 'nan' AND last_close <> 0 THEN last_close END AS price
  FROM minutes GROUP BY ticker, session_date, i
), changes AS (
  SELECT ticker, start, price / lag(price) OVER (PARTITION BY ticker, session_date ORDER BY i) - 1 AS change
  FROM prices QUALIFY change IS NOT NULL
), pairs AS (
  SELECT a.ticker, b.ticker AS peer, round(corr(a.change, b.change), 6) AS correlation, count(*) AS shared
  FROM changes a JOIN changes b USING (start) WHERE a.ticker <> b.ticker
  GROUP BY a.ticker, b.ticker
  HAVING count(*) >= {MIN_SHARED_INTERVALS} AND min(a.change) < max(a.change) AND min(b.change) < max(b.change)
)
SELECT ticker, row_number() OVER (PARTITION BY ticker ORDER BY correlation DESC, peer) AS rank, peer, correlation, shared
FROM pairs QUALIFY rank <= {PEERS}
"""
