"""Jobs over vendor pulls: normalization and resolving repeated pulls."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.functions.times import local_date
from barflow.operators import bars as B
from barflow.operators import messages as M
from barflow.session import new_run_dir
from barflow.sources import topics
from barflow.sources.tables import read_table


def normalize_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vendor row as a bar, repeated pulls included."""
    return B.normalize_vendor(read_table(spark, tables_dir, "vendor_history"))


def vendor_latest_pull(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One final bar per (ticker, bar time): the latest pull's version."""
    return B.vendor_final_bars(read_table(spark, tables_dir, "vendor_history"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the jobs above.


def _clean(x):
    return f"CASE WHEN CAST({x} AS VARCHAR) <> 'nan' THEN {x} END"


_NORMALIZED_COLUMNS_SQL = f"""
ticker, bar_start AS timestamp, {_clean('open_px')} AS open, {_clean('high_px')} AS high,
{_clean('low_px')} AS low, {_clean('close_px')} AS close,
CASE WHEN CAST(volume_raw AS VARCHAR) <> 'nan' THEN CAST(trunc(volume_raw) AS BIGINT) END AS volume
"""

NORMALIZE_BARS_SQL = f"SELECT {_NORMALIZED_COLUMNS_SQL} FROM vendor_history"

VENDOR_LATEST_PULL_SQL = f"""
SELECT {_NORMALIZED_COLUMNS_SQL} FROM vendor_history
QUALIFY row_number() OVER (PARTITION BY ticker, bar_start
                           ORDER BY fetched_at DESC,
                                    CASE WHEN CAST(volume_raw AS VARCHAR) = 'nan' THEN 1 ELSE 0 END DESC,
                                    volume_raw DESC NULLS LAST) = 1
"""


def latest_vendor_session(vendor: DataFrame, listings: DataFrame) -> DataFrame:
    """Each listed ticker's rows of its latest local session date, from that date's last pull.

    Both "latest" choices are small aggregates joined back, so no ticker's
    rows gather in one task. Each holds at most one row per listed ticker.
    """
    dated = vendor.join(listings.select("ticker", "tz"), "ticker").withColumn(
        "session_date", local_date("bar_start", "tz")
    )
    last_date = dated.groupBy("ticker").agg(F.max("session_date").alias("session_date"))
    on_last = dated.join(last_date, ["ticker", "session_date"])
    last_pull = on_last.groupBy("ticker", "session_date").agg(F.max("fetched_at").alias("fetched_at"))
    return on_last.join(last_pull, ["ticker", "session_date", "fetched_at"])


def vendor_backfill(spark: SparkSession, tables_dir: str, tickers: list[str] | None = None) -> DataFrame:
    """Publish the latest vendor session of ``tickers`` (all listed when None) to the daily topic.

    Returns the published messages read back, by their decoded parts.
    """
    listings = read_table(spark, tables_dir, "listings").select("ticker", "tz")
    if tickers is not None:
        listings = listings.where(F.col("ticker").isin(list(tickers)))
    session = latest_vendor_session(read_table(spark, tables_dir, "vendor_history"), listings)
    bars = B.normalize_vendor(session)
    daily = topics.file_topic(new_run_dir(spark, "topic"), "bars.daily")
    topics.publish(M.encode(bars, listings, ts_col="timestamp"), daily)
    return M.describe_encoded(topics.read_topic(spark, daily)).drop("fields")


VENDOR_BACKFILL_SQL = f"""
WITH dated AS (
  SELECT v.*, l.tz, CAST(timezone(l.tz, v.bar_start) AS DATE) AS session_date
  FROM vendor_history v JOIN listings l USING (ticker)),
last_day AS (SELECT * FROM dated QUALIFY session_date = max(session_date) OVER (PARTITION BY ticker)),
last_pull AS (SELECT * FROM last_day QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY ticker))
SELECT ticker AS key, ticker,
       strftime(timezone(tz, bar_start), '%Y-%m-%d %H:%M:%S')
         || CASE WHEN off < 0 THEN '-' ELSE '+' END
         || lpad(CAST(abs(off) // 60 AS VARCHAR), 2, '0') || ':'
         || lpad(CAST(abs(off) % 60 AS VARCHAR), 2, '0') AS timestamp,
       {_clean('open_px')} AS open, {_clean('high_px')} AS high, {_clean('low_px')} AS low,
       {_clean('close_px')} AS close,
       CASE WHEN CAST(volume_raw AS VARCHAR) <> 'nan' THEN CAST(trunc(volume_raw) AS BIGINT) END AS volume
FROM (SELECT *, CAST((epoch(timezone(tz, bar_start)) - epoch(bar_start)) // 60 AS BIGINT) AS off
      FROM last_pull)
"""
