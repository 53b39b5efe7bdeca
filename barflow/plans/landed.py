"""Jobs over the landed raw table: scans, audits and the daily batch.

The raw table is the directory the landing stream writes: small Parquet
files of bars whose time is exchange-local text with its offset.
"""

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from barflow import schemas
from barflow.functions.numeric import nan_to_null
from barflow.functions.times import parse_offset_text, utc_date
from barflow.operators import changes as C
from barflow.operators import quality as Q
from barflow.operators.summary import summarize
from barflow.session import new_run_dir
from barflow.sources import lake
from barflow.sources.tables import read_table, table_path

DEFAULT_RUN_DATE = dt.date(2024, 3, 15)
DEFAULT_LATE_MINUTES = 10


def _landed(spark, tables_dir):
    return read_table(spark, tables_dir, "landed_bars")


def raw_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed row as a typed bar: time text read as an instant, values as stored."""
    return lake.read_raw(spark, table_path(tables_dir, "landed_bars"))


def record_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The number of landed rows a batch run reads, repeats included."""
    return Q.record_count(_landed(spark, tables_dir))


def file_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per landed file."""
    return Q.file_row_counts(_landed(spark, tables_dir))


def bar_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ticker, landed rows breaking each price and volume rule."""
    return Q.bar_quality_report(_landed(spark, tables_dir))


def bar_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed bars that arrived more than once, with their distinct versions."""
    return Q.bar_revisions(_landed(spark, tables_dir))


def late_arrivals(
    spark: SparkSession, tables_dir: str, threshold_minutes: int = DEFAULT_LATE_MINUTES
) -> DataFrame:
    """Landed rows whose file landed more than ``threshold_minutes`` after the bar began."""
    return Q.late_arrivals(_landed(spark, tables_dir), threshold_minutes * 60)


def compact_raw(raw: DataFrame, out_root: str) -> str:
    """Rewrite landed rows under ``out_root``, one ``bar_date=`` directory per UTC bar date.

    Every row is kept, repeats included; rows with an unparsable time go to
    the NULL date. The rebalance hint lets adaptive execution split a date
    that holds a large share of rows over several writers and pack small
    dates together, so files come out near the advisory partition size.
    """
    (
        raw.withColumn("bar_date", Q.raw_partition_date("timestamp"))
        .hint("rebalance", "bar_date")
        .write.mode("errorifexists")
        .partitionBy("bar_date")
        .parquet(out_root)
    )
    return out_root


def read_compacted(spark: SparkSession, root: str) -> DataFrame:
    schema = schemas.extended(schemas.LANDED_BARS, ("bar_date", DateType()))
    return spark.read.schema(schema).option("basePath", root).parquet(root)


def raw_compaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compact the landed rows by bar date, then report rows and tickers per written date."""
    root = compact_raw(_landed(spark, tables_dir), new_run_dir(spark, "compacted"))
    return (
        read_compacted(spark, root)
        .groupBy("bar_date")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("ticker").alias("tickers"))
    )


def detailed_from_bars(bars: DataFrame) -> DataFrame:
    """Typed bars (``timestamp`` an instant) to the detailed dataset's rows.

    NaN prices count as NULL; the previous close follows the bar order of
    ``barflow.operators.changes``.
    """
    clean = bars.select(
        "ticker",
        "timestamp",
        *[nan_to_null(p).alias(p) for p in schemas.PRICE_FIELDS],
        "volume",
    )
    return C.with_price_changes(clean, ts_col="timestamp").select(*schemas.DETAILED_COLUMNS)


def run_daily_batch(raw: DataFrame, processed_root: str, run_date) -> dict:
    """Write ``run_date``'s detailed and summary datasets from typed raw bars.

    The run date labels the output; every run covers all history. The raw
    row count is observed during the detailed write instead of a separate
    scan. The summary is aggregated from the detailed dataset just written
    (five columns, already cleaned) rather than from a second raw scan, so
    both datasets hold exactly the same rows.
    """
    seen = Observation("raw_rows")
    detailed = detailed_from_bars(raw).observe(seen, F.count(F.lit(1)).alias("rows"))
    detailed_path = lake.write_detailed(detailed, processed_root, run_date)
    written = lake.read_detailed(raw.sparkSession, processed_root, run_date)
    summary_path = lake.write_summary(summarize(written), processed_root, run_date)
    return {
        "raw_rows": seen.get["rows"],
        "detailed": detailed_path,
        "summary": summary_path,
    }


def daily_batch(spark: SparkSession, tables_dir: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Run the daily batch over the landed rows and return the detailed dataset written."""
    root = new_run_dir(spark, "processed")
    run_daily_batch(raw_scan(spark, tables_dir), root, run_date)
    return lake.read_detailed(spark, root, run_date)


def processed_scan(spark: SparkSession, tables_dir: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Run the daily batch for ``run_date``, then read its detailed dataset back from the lake."""
    root = new_run_dir(spark, "processed")
    run_daily_batch(raw_scan(spark, tables_dir), root, run_date)
    return lake.read_detailed(spark, root, run_date)


def _store_bars(spark, tables_dir):
    return read_table(spark, tables_dir, "bar_store").select(
        "ticker", F.col("ts").alias("timestamp"), *schemas.PRICE_FIELDS, "volume"
    )


def detailed_sink(spark: SparkSession, tables_dir: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Write the stored bars' detailed dataset under ``run_date`` and read it back."""
    root = new_run_dir(spark, "processed")
    lake.write_detailed(detailed_from_bars(_store_bars(spark, tables_dir)), root, run_date)
    return lake.read_detailed(spark, root, run_date)


def summary_sink(spark: SparkSession, tables_dir: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Write the stored bars' summary under ``run_date`` and read it back."""
    root = new_run_dir(spark, "processed")
    bars = read_table(spark, tables_dir, "bar_store")
    lake.write_summary(summarize(bars), root, run_date)
    return lake.read_summary(spark, root, run_date)


def output_check(spark: SparkSession, tables_dir: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Write a run date's datasets from the bar store and report whether they agree."""
    from barflow.operators.checks import check_output

    root = new_run_dir(spark, "processed")
    lake.write_detailed(detailed_from_bars(_store_bars(spark, tables_dir)), root, run_date)
    lake.write_summary(summarize(read_table(spark, tables_dir, "bar_store")), root, run_date)
    return check_output(
        lake.read_detailed_or_none(spark, root, run_date),
        lake.read_summary_or_none(spark, root, run_date),
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the jobs above.



def _isnan_sql(x):
    """NaN test that does not depend on how the engine pushes float filters down."""
    return f"(CAST({x} AS VARCHAR) = 'nan')"


_INSTANT_SQL = "try_strptime(timestamp, '%Y-%m-%d %H:%M:%S%z')"

RAW_SCAN_SQL = f"""
SELECT ticker, {_INSTANT_SQL} AS timestamp, open, high, low, close, volume FROM landed_bars
"""

RECORD_COUNT_SQL = "SELECT count(*) AS rows FROM landed_bars"

FILE_ROW_COUNTS_SQL = "SELECT source_file, count(*) AS rows FROM landed_bars GROUP BY source_file"


def _lt_sql(a, b):
    return f"coalesce(NOT {_isnan_sql(a)} AND NOT {_isnan_sql(b)} AND {a} < {b}, false)"


BAR_QUALITY_REPORT_SQL = f"""
SELECT ticker, count(*) AS rows,
       count(*) FILTER (WHERE {_INSTANT_SQL} IS NULL
                        OR open IS NULL OR {_isnan_sql('open')} OR high IS NULL OR {_isnan_sql('high')}
                        OR low IS NULL OR {_isnan_sql('low')} OR close IS NULL OR {_isnan_sql('close')}
                        OR volume IS NULL) AS missing,
       count(*) FILTER (WHERE {_lt_sql('high', 'low')}) AS high_below_low,
       count(*) FILTER (WHERE {_lt_sql('high', 'close')} OR {_lt_sql('close', 'low')}) AS close_out_of_range,
       count(*) FILTER (WHERE coalesce(open = 0 OR high = 0 OR low = 0 OR close = 0, false)) AS zero_price,
       count(*) FILTER (WHERE coalesce(volume < 0, false)) AS negative_volume,
       CAST(count(*) - count(DISTINCT (timestamp, open, high, low, close, volume)) AS BIGINT) AS repeated
FROM landed_bars GROUP BY ticker
"""

BAR_REVISIONS_SQL = f"""
SELECT ticker, instant AS timestamp, count(*) AS copies,
       count(DISTINCT (open, high, low, close, volume)) AS versions,
       max(volume) AS final_volume
FROM (SELECT *, {_INSTANT_SQL} AS instant FROM landed_bars)
WHERE instant IS NOT NULL
GROUP BY ticker, instant HAVING count(*) > 1
"""

LATE_ARRIVALS_SQL = f"""
SELECT ticker, instant AS timestamp, source_file, delay_seconds
FROM (SELECT ticker, source_file, {_INSTANT_SQL} AS instant,
             CAST(epoch(try_strptime(regexp_extract(source_file, 'stock_data_(\\d{{8}}_\\d{{6}})\\.parquet$', 1) || '+0000',
                                     '%Y%m%d_%H%M%S%z')) - epoch({_INSTANT_SQL}) AS BIGINT) AS delay_seconds
      FROM landed_bars)
WHERE delay_seconds > {DEFAULT_LATE_MINUTES * 60}
"""

RAW_COMPACTION_SQL = f"""
SELECT CAST(timezone('UTC', {_INSTANT_SQL}) AS DATE) AS bar_date, count(*) AS rows,
       count(DISTINCT ticker) AS tickers
FROM landed_bars GROUP BY ALL
"""

_DETAILED_ORDER_SQL = (
    "instant NULLS FIRST, volume NULLS FIRST, close NULLS FIRST, open NULLS FIRST, "
    "high NULLS FIRST, low NULLS FIRST"
)


def detailed_sql(bars_sql: str) -> str:
    """Price changes over ``bars_sql`` (bar columns, the time as ``instant``), as in the daily batch."""
    return f"""
SELECT ticker, instant AS timestamp, open, high, low, close, volume, prev_close, price_change,
       round(price_change / nullif(prev_close, 0) * 100, 4) AS price_change_pct
FROM (SELECT *, round(close - prev_close, 4) AS price_change
      FROM (SELECT *, lag(close) OVER (PARTITION BY ticker ORDER BY {_DETAILED_ORDER_SQL}) AS prev_close
            FROM ({bars_sql})))
"""


DAILY_BATCH_SQL = detailed_sql(
    f"""SELECT ticker, {_INSTANT_SQL} AS instant,
              CASE WHEN NOT {_isnan_sql('open')} THEN open END AS open,
              CASE WHEN NOT {_isnan_sql('high')} THEN high END AS high,
              CASE WHEN NOT {_isnan_sql('low')} THEN low END AS low,
              CASE WHEN NOT {_isnan_sql('close')} THEN close END AS close, volume
       FROM landed_bars"""
)

DETAILED_SINK_SQL = detailed_sql(
    "SELECT ticker, ts AS instant, open, high, low, close, volume FROM bar_store"
)

OUTPUT_CHECK_SQL = """
SELECT (SELECT count(*) FROM bar_store) AS detailed_rows,
       (SELECT count(DISTINCT ticker) FROM bar_store) AS summary_rows,
       true AS same_tickers, true AS same_volume, true AS passed
"""
