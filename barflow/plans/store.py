"""Jobs over the curated bar store (and the listings and watch lists beside it)."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barflow.operators import bars as B
from barflow.operators import changes as C
from barflow.operators.quality import bar_gaps as _bar_gaps
from barflow.operators.quality import exchange_daily_volume as _exchange_daily_volume
from barflow.operators.quality import load_audit as _load_audit
from barflow.operators.summary import summarize
from barflow.functions.numeric import nan_to_null
from barflow.session import new_run_dir
from barflow.sources.lake import read_raw
from barflow.sources.tables import listings_dim, read_table, table_path

UTC = dt.timezone.utc

# Default parameters of the parameterised jobs.
DEFAULT_RANGE_START = dt.datetime(2024, 2, 20, tzinfo=UTC)
DEFAULT_RANGE_END = dt.datetime(2024, 3, 1, tzinfo=UTC)
DEFAULT_AS_OF = dt.datetime(2024, 2, 20, tzinfo=UTC)
DEFAULT_WATCHLIST = "core us"
DEFAULT_INTERVAL_MINUTES = 5
DEFAULT_TOP_K = 10


def _store(spark, tables_dir):
    return read_table(spark, tables_dir, "bar_store")


def store_prev_close(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored bar with the close of its ticker's preceding bar."""
    bars = _store(spark, tables_dir).select("ticker", "ts", "volume", "close", "open", "high", "low")
    return C.with_prev_close(bars).select("ticker", "ts", "volume", "close", "prev_close")


def _store_changes(spark, tables_dir):
    bars = _store(spark, tables_dir).select("ticker", "ts", "open", "high", "low", "close", "volume")
    return C.with_price_changes(bars)


def store_price_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored bar's change from the previous close, four places."""
    return _store_changes(spark, tables_dir).select(
        "ticker", "ts", "close", "prev_close", "price_change"
    )


def store_price_change_pct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored bar's change and percent change from the previous close."""
    return _store_changes(spark, tables_dir).select(
        "ticker", "ts", "close", "prev_close", "price_change", "price_change_pct"
    )


def store_detailed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The detailed dataset of the bar store: every bar with its three changes."""
    return _store_changes(spark, tables_dir).withColumnRenamed("ts", "timestamp")


def store_changes_in_range(
    spark: SparkSession,
    tables_dir: str,
    start=DEFAULT_RANGE_START,
    end=DEFAULT_RANGE_END,
) -> DataFrame:
    """Price changes of bars in ``[start, end)``, first bars compared with the bar before."""
    bars = _store(spark, tables_dir).select("ticker", "ts", "open", "high", "low", "close", "volume")
    return C.changes_in_range(bars, start, end).select(
        "ticker", "ts", "close", "prev_close", "price_change", "price_change_pct"
    )


def store_enriched_detailed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored bars' price changes with the listing's name, exchange, currency and sector."""
    listings = listings_dim(spark, tables_dir, "ticker", "name", "exchange", "currency", "sector")
    return (
        store_price_change_pct(spark, tables_dir)
        .join(listings, "ticker", "left")
        .select(
            "ticker", "ts", "close", "prev_close", "price_change", "price_change_pct",
            "name", "exchange", "currency", "sector",
        )
    )


def store_ticker_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ticker: exact average close, highest high, lowest low, total volume."""
    return summarize(_store(spark, tables_dir))


def store_latest_bar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last stored bar of each ticker."""
    return B.latest_bar(_store(spark, tables_dir))


def store_dedupe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The bar store without reloaded repeats: one row per (ticker, ts)."""
    return B.dedupe_store(_store(spark, tables_dir))


def store_as_of(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The bar store as it stood at ``as_of``."""
    return B.store_as_of(_store(spark, tables_dir), as_of)


def store_resample(
    spark: SparkSession, tables_dir: str, minutes: int = DEFAULT_INTERVAL_MINUTES
) -> DataFrame:
    """Stored minute bars combined into ``minutes``-long bars."""
    return B.resample(B.dedupe_store(_store(spark, tables_dir)), minutes)


def store_daily_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One daily bar per listed ticker and exchange-local trading date."""
    listings = listings_dim(spark, tables_dir, "ticker", "tz")
    return B.daily_bars(B.dedupe_store(_store(spark, tables_dir)), listings)


def store_daily_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day-to-day close changes from daily bars."""
    return C.daily_close_changes(store_daily_bars(spark, tables_dir))


def store_top_movers(spark: SparkSession, tables_dir: str, k: int = DEFAULT_TOP_K) -> DataFrame:
    """On each exchange's latest trading date, the ``k`` largest percent rises."""
    listings = listings_dim(spark, tables_dir, "ticker", "exchange")
    daily = store_daily_changes(spark, tables_dir).join(listings, "ticker")
    latest = daily.groupBy("exchange").agg(F.max("session_date").alias("_last"))
    moves = (
        daily.join(latest, "exchange")
        .where((F.col("session_date") == F.col("_last")) & F.col("price_change_pct").isNotNull())
    )
    w = Window.partitionBy("exchange").orderBy(F.col("price_change_pct").desc(), F.col("ticker"))
    return (
        moves.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("exchange", "rank", "ticker", "session_date", "price_change_pct")
    )


def store_exchange_daily_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per exchange and local date: tickers traded, bars and total volume."""
    listings = listings_dim(spark, tables_dir, "ticker", "tz", "exchange")
    deduped = B.dedupe_store(_store(spark, tables_dir))
    dated = (
        deduped.join(listings, "ticker")
        .withColumn("session_date", B.local_date("ts", "tz"))
    )
    return _exchange_daily_volume(dated)


def store_bar_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per listed ticker and local session: minutes inside the session's bar span with no bar.

    Reloaded repeats need no deduplication first: each session keeps a set
    of bar minutes, so a repeat adds nothing.
    """
    listings = listings_dim(spark, tables_dir, "ticker", "tz", "exchange")
    dated = (
        _store(spark, tables_dir)
        .select("ticker", "ts")
        .join(listings, "ticker")
        .withColumn("session_date", B.local_date("ts", "tz"))
    )
    return _bar_gaps(dated)


def store_latest_session(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each listed ticker's bars from its latest local trading date."""
    listings = listings_dim(spark, tables_dir, "ticker", "tz")
    return B.latest_session(_store(spark, tables_dir), listings)


def store_load_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run date: rows, tickers, reloads and load times."""
    return _load_audit(_store(spark, tables_dir))


def store_watchlist_filter(
    spark: SparkSession, tables_dir: str, list_name: str = DEFAULT_WATCHLIST
) -> DataFrame:
    """Stored bars of one watch list's tickers."""
    return B.watchlist_filter(
        _store(spark, tables_dir), read_table(spark, tables_dir, "watchlists"), list_name
    )


def store_watchlist_latest_closes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every watch list, each member's latest stored close."""
    return B.watchlist_latest_closes(
        _store(spark, tables_dir), read_table(spark, tables_dir, "watchlists")
    )


def watchlist_unknown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Watch-list entries that do not name a listed ticker exactly, with the problem."""
    return B.watchlist_unknown(
        read_table(spark, tables_dir, "watchlists"),
        read_table(spark, tables_dir, "listings").select("ticker"),
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, tables as views under their own names) stating what
# the jobs above return; the test suite checks each job against it.

_BAR_ORDER_SQL = (
    "ts, volume NULLS FIRST, close NULLS FIRST, open NULLS FIRST, "
    "high NULLS FIRST, low NULLS FIRST"
)

PREV_CLOSE_SQL = f"""
SELECT ticker, ts, volume, close,
       lag(close) OVER (PARTITION BY ticker ORDER BY {_BAR_ORDER_SQL}) AS prev_close
FROM bar_store
"""

PRICE_CHANGES_SQL = f"""
SELECT ticker, ts, close, prev_close, price_change,
       round(price_change / nullif(prev_close, 0) * 100, 4) AS price_change_pct
FROM (SELECT *, round(close - prev_close, 4) AS price_change
      FROM (SELECT *, lag(close) OVER (PARTITION BY ticker ORDER BY {_BAR_ORDER_SQL}) AS prev_close
            FROM bar_store))
"""

PRICE_CHANGE_SQL = (
    f"SELECT ticker, ts, close, prev_close, price_change FROM ({PRICE_CHANGES_SQL})"
)

DETAILED_RANGE_SQL = f"""
SELECT * FROM ({PRICE_CHANGES_SQL})
WHERE ts >= TIMESTAMPTZ '{DEFAULT_RANGE_START.isoformat()}'
  AND ts < TIMESTAMPTZ '{DEFAULT_RANGE_END.isoformat()}'
"""

ENRICHED_DETAILED_SQL = f"""
SELECT c.*, l.name, l.exchange, l.currency, l.sector
FROM ({PRICE_CHANGES_SQL}) c LEFT JOIN listings l USING (ticker)
"""

# The mean is taken exactly on prices scaled to integers of 1e-9, then
# rounded half up by integer division (prices are not negative).
TICKER_SUMMARY_SQL = """
SELECT ticker,
       CAST((2 * s + n * 100000) // (2 * n * 100000) AS DOUBLE) / 10000 AS avg_close,
       max_high, min_low, total_volume
FROM (SELECT ticker,
             sum(CAST(round(close * 1e9) AS HUGEINT)) AS s,
             CAST(count(close) AS HUGEINT) AS n,
             round(max(high), 4) AS max_high, round(min(low), 4) AS min_low,
             CAST(sum(volume) AS BIGINT) AS total_volume
      FROM bar_store GROUP BY ticker)
"""

DEDUPE_SQL = """
SELECT ticker, ts, open, high, low, close, volume, run_date, loaded_at FROM bar_store
QUALIFY row_number() OVER (PARTITION BY ticker, ts ORDER BY loaded_at DESC, run_date DESC) = 1
"""

STORE_AS_OF_SQL = f"""
SELECT ticker, ts, open, high, low, close, volume, run_date, loaded_at FROM bar_store
WHERE loaded_at <= TIMESTAMPTZ '{DEFAULT_AS_OF.isoformat()}'
QUALIFY row_number() OVER (PARTITION BY ticker, ts ORDER BY loaded_at DESC, run_date DESC) = 1
"""

LATEST_BAR_SQL = """
SELECT ticker, ts, open, high, low, close, volume FROM bar_store
QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY ts DESC, loaded_at DESC) = 1
"""

_DEDUPED_SQL = """
(SELECT * FROM bar_store
 QUALIFY row_number() OVER (PARTITION BY ticker, ts ORDER BY loaded_at DESC, run_date DESC) = 1)
"""

RESAMPLE_SQL = f"""
SELECT ticker, to_timestamp(floor(epoch(ts) / 300) * 300) AS bar_start,
       arg_min_null(open, ts) AS open, max(high) AS high, min(low) AS low,
       arg_max_null(close, ts) AS close, CAST(sum(volume) AS BIGINT) AS volume, count(*) AS bars
FROM {_DEDUPED_SQL} GROUP BY ALL
"""

DAILY_BARS_SQL = f"""
SELECT d.ticker, CAST(timezone(l.tz, d.ts) AS DATE) AS session_date,
       arg_min_null(d.open, d.ts) AS open, max(d.high) AS high, min(d.low) AS low,
       arg_max_null(d.close, d.ts) AS close, CAST(sum(d.volume) AS BIGINT) AS volume,
       count(*) AS bars
FROM {_DEDUPED_SQL} d JOIN listings l USING (ticker) GROUP BY ALL
"""

DAILY_CHANGES_SQL = f"""
SELECT ticker, session_date, close, prev_close, price_change,
       round(price_change / nullif(prev_close, 0) * 100, 4) AS price_change_pct
FROM (SELECT *, round(close - prev_close, 4) AS price_change
      FROM (SELECT ticker, session_date, close,
                   lag(close) OVER (PARTITION BY ticker ORDER BY session_date) AS prev_close
            FROM ({DAILY_BARS_SQL})))
"""

TOP_MOVERS_SQL = f"""
SELECT exchange, CAST(rank AS INTEGER) AS rank, ticker, session_date, price_change_pct
FROM (SELECT l.exchange, c.ticker, c.session_date, c.price_change_pct,
             row_number() OVER (PARTITION BY l.exchange
                                ORDER BY c.price_change_pct DESC, c.ticker) AS rank
      FROM ({DAILY_CHANGES_SQL}) c JOIN listings l USING (ticker)
      WHERE c.session_date = (SELECT max(c2.session_date)
                              FROM ({DAILY_CHANGES_SQL}) c2 JOIN listings l2 USING (ticker)
                              WHERE l2.exchange = l.exchange)
        AND c.price_change_pct IS NOT NULL)
WHERE rank <= {DEFAULT_TOP_K}
"""

EXCHANGE_DAILY_VOLUME_SQL = f"""
SELECT l.exchange, CAST(timezone(l.tz, d.ts) AS DATE) AS session_date,
       count(DISTINCT d.ticker) AS tickers, count(*) AS bars,
       CAST(sum(d.volume) AS BIGINT) AS volume
FROM {_DEDUPED_SQL} d JOIN listings l USING (ticker) GROUP BY ALL
"""

BAR_GAPS_SQL = """
WITH m AS (
  SELECT DISTINCT s.ticker, l.exchange, CAST(timezone(l.tz, s.ts) AS DATE) AS session_date,
         CAST(floor(epoch_us(s.ts) / 60000000) AS BIGINT) AS minute
  FROM bar_store s JOIN listings l USING (ticker)),
g AS (
  SELECT *, minute - lag(minute) OVER (PARTITION BY ticker, session_date ORDER BY minute) - 1 AS hole
  FROM m)
SELECT ticker, exchange, session_date,
       to_timestamp(min(minute) * 60) AS first_bar, to_timestamp(max(minute) * 60) AS last_bar,
       count(*) AS bars, max(minute) - min(minute) + 1 - count(*) AS missing_minutes,
       count(*) FILTER (WHERE hole > 0) AS gaps, coalesce(max(hole), 0) AS longest_gap_minutes
FROM g GROUP BY ticker, exchange, session_date
"""

LATEST_SESSION_SQL = """
SELECT ticker, ts, open, high, low, close, volume, session_date
FROM (SELECT s.*, CAST(timezone(l.tz, s.ts) AS DATE) AS session_date
      FROM bar_store s JOIN listings l USING (ticker))
QUALIFY session_date = max(session_date) OVER (PARTITION BY ticker)
"""

LOAD_AUDIT_SQL = """
SELECT run_date, count(*) AS rows, count(DISTINCT ticker) AS tickers,
       count(*) FILTER (WHERE run_date > first_run) AS reloaded,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM (SELECT *, min(run_date) OVER (PARTITION BY ticker, ts) AS first_run FROM bar_store)
GROUP BY run_date
"""

MEMBERS_SQL = """
(SELECT DISTINCT list_name, upper(trim(ticker, ' ' || chr(9) || chr(10) || chr(13) || chr(160))) AS ticker
 FROM watchlists WHERE ticker IS NOT NULL)
"""

WATCHLIST_FILTER_SQL = f"""
SELECT * FROM bar_store
WHERE ticker IN (SELECT ticker FROM {MEMBERS_SQL} WHERE list_name = '{DEFAULT_WATCHLIST}')
"""

WATCHLIST_LATEST_CLOSES_SQL = f"""
SELECT m.list_name, m.ticker, b.ts, b.close
FROM {MEMBERS_SQL} m JOIN ({LATEST_BAR_SQL}) b USING (ticker)
"""

WATCHLIST_UNKNOWN_SQL = f"""
SELECT list_name, ticker,
       CASE WHEN ticker IS NULL THEN 'null_ticker'
            WHEN upper(trim(ticker, ' ' || chr(9) || chr(10) || chr(13) || chr(160)))
                 IN (SELECT ticker FROM listings) THEN 'needs_cleaning'
            ELSE 'not_listed' END AS problem
FROM (SELECT DISTINCT list_name, ticker FROM watchlists)
WHERE ticker IS NULL OR ticker NOT IN (SELECT ticker FROM listings)
"""


def bar_store_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the landed raw bars into the bar store, write it, and read it back.

    The merged store goes to a new folder, so a rerun over the same input
    writes the same rows and changes nothing else.
    """
    raw = read_raw(spark, table_path(tables_dir, "landed_bars"))
    landed_bars = raw.where(F.col("timestamp").isNotNull()).select(
        "ticker",
        F.col("timestamp").alias("ts"),
        *[nan_to_null(p).alias(p) for p in ("open", "high", "low", "close")],
        "volume",
    )
    out = new_run_dir(spark, "merged-store")
    B.merge_landed(_store(spark, tables_dir), landed_bars).write.mode("overwrite").parquet(out)
    return spark.read.schema(MERGED_STORE_SCHEMA).parquet(out)


MERGED_STORE_SCHEMA = (
    "ticker string, ts timestamp, open double, high double, low double, close double, "
    "volume bigint, origin string"
)

BAR_STORE_MERGE_SQL = """
WITH landed AS (
  SELECT ticker, try_strptime(timestamp, '%Y-%m-%d %H:%M:%S%z') AS ts,
         CASE WHEN CAST(open AS VARCHAR) <> 'nan' THEN open END AS open,
         CASE WHEN CAST(high AS VARCHAR) <> 'nan' THEN high END AS high,
         CASE WHEN CAST(low AS VARCHAR) <> 'nan' THEN low END AS low,
         CASE WHEN CAST(close AS VARCHAR) <> 'nan' THEN close END AS close, volume
  FROM landed_bars),
best AS (
  SELECT ticker, ts, open, high, low, close, volume, 'landed' AS origin FROM landed
  WHERE ts IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY ticker, ts
                             ORDER BY volume DESC NULLS LAST, close DESC NULLS LAST, open DESC NULLS LAST,
                                      high DESC NULLS LAST, low DESC NULLS LAST) = 1)
SELECT * FROM best
UNION ALL
SELECT ticker, ts, open, high, low, close, volume, 'store' AS origin FROM bar_store s
WHERE NOT EXISTS (SELECT 1 FROM best b WHERE b.ticker = s.ticker AND b.ts = s.ts)
QUALIFY row_number() OVER (PARTITION BY ticker, ts ORDER BY loaded_at DESC, run_date DESC) = 1
"""
