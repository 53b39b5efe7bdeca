"""Warehouse loads and the end-to-end pipeline.

A load reads one run date's datasets from the lake, checks them, then
appends them to the warehouse tables in one distributed insert per table.
A failed check loads nothing.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow import schemas
from barflow.operators.checks import check_output, require_passed
from barflow.plans import landed
from barflow.plans import store as store_sql
from barflow.plans import streams as streams_sql
from barflow.plans.streams import read_landed
from barflow.session import new_run_dir
from barflow.sources import lake
from barflow.sources.incremental import IncrementalWarehouse
from barflow.sources.tables import read_table, read_table_stream
from barflow.sources.warehouse import RunTaggedWarehouse, Warehouse, load_report
from barflow.streaming import pipelines as P


def new_warehouse(spark: SparkSession, kind: type[Warehouse] = Warehouse) -> Warehouse:
    """An empty warehouse database of its own, below the shared run folder."""
    return kind(spark, f"barflow_{uuid.uuid4().hex[:12]}", new_run_dir(spark, "warehouse"))


def load_run(warehouse: Warehouse, processed_root: str, run_date) -> dict:
    """Check ``run_date``'s datasets, then append both to the warehouse.

    Raises ``OutputCheckFailed`` (and loads nothing) when a dataset is
    missing or the two disagree.
    """
    spark = warehouse.spark
    detailed = lake.read_detailed_or_none(spark, processed_root, run_date)
    summary = lake.read_summary_or_none(spark, processed_root, run_date)
    report = require_passed(check_output(detailed, summary))
    warehouse.ensure_tables()
    warehouse.load_detailed(detailed)
    warehouse.load_summary(summary)
    return report


def _loaded_view(table: DataFrame, columns: list[str]) -> DataFrame:
    return table.select(*columns, F.col("loaded_at").isNotNull().alias("has_loaded_at"))


def warehouse_load(spark: SparkSession, tables_dir: str, run_date=landed.DEFAULT_RUN_DATE) -> DataFrame:
    """Run the daily batch over the landed rows, load it, and report both tables."""
    root = new_run_dir(spark, "processed")
    landed.run_daily_batch(landed.raw_scan(spark, tables_dir), root, run_date)
    wh = new_warehouse(spark)
    load_run(wh, root, run_date)
    return load_report("stock_data", wh.read("stock_data")).unionByName(
        load_report("stock_summary", wh.read("stock_summary"))
    )


def warehouse_load_detailed(spark: SparkSession, tables_dir: str, run_date=landed.DEFAULT_RUN_DATE) -> DataFrame:
    """Write the stored bars' detailed dataset, append it to stock_data, return the table."""
    detailed = landed.detailed_sink(spark, tables_dir, run_date)
    wh = new_warehouse(spark)
    wh.ensure_tables()
    wh.load_detailed(detailed)
    return _loaded_view(wh.read("stock_data"), schemas.DETAILED_COLUMNS)


def warehouse_load_summary(spark: SparkSession, tables_dir: str, run_date=landed.DEFAULT_RUN_DATE) -> DataFrame:
    """Write the stored bars' summary, append it to stock_summary, return the table."""
    summary = landed.summary_sink(spark, tables_dir, run_date)
    wh = new_warehouse(spark)
    wh.ensure_tables()
    wh.load_summary(summary)
    return _loaded_view(wh.read("stock_summary"), schemas.SUMMARY_COLUMNS)


def warehouse_replace_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every run's bars tagged with its run date twice; report rows per run."""
    bars = read_table(spark, tables_dir, "bar_store").select(
        "ticker", F.col("ts").alias("timestamp"), "open", "high", "low", "close", "volume", "run_date"
    )
    wh = new_warehouse(spark, RunTaggedWarehouse)
    wh.ensure_tables()
    wh.replace_runs(bars)
    wh.replace_runs(bars)
    return (
        wh.read("stock_data")
        .groupBy("run_date")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("ticker").alias("tickers"))
    )


def load_runs(warehouse: IncrementalWarehouse, store: DataFrame) -> None:
    """Load the bar store's runs one after another, oldest first."""
    warehouse.ensure_tables()
    bars = store.withColumnRenamed("ts", "timestamp")
    for row in bars.select("run_date").distinct().orderBy("run_date").collect():
        warehouse.load_run(bars.where(F.col("run_date") == row.run_date))


def incremental_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The warehouse's bars with their price changes, after loading each run's bars only."""
    wh = new_warehouse(spark, IncrementalWarehouse)
    load_runs(wh, read_table(spark, tables_dir, "bar_store"))
    return wh.read("stock_data").drop("bar_date")


def end_to_end(spark: SparkSession, tables_dir: str, run_date=landed.DEFAULT_RUN_DATE) -> DataFrame:
    """Land bar messages, build the dated datasets, check and load them; return stock_summary."""
    raw, bad = new_run_dir(spark, "raw"), new_run_dir(spark, "quarantine")
    ckpt = new_run_dir(spark, "ingest-ckpt")
    for query in (
        P.land(read_table_stream(spark, tables_dir, "bar_messages"), raw, f"{ckpt}/land"),
        P.quarantine(read_table_stream(spark, tables_dir, "bar_messages"), bad, f"{ckpt}/quarantine"),
    ):
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    root = new_run_dir(spark, "processed")
    landed.run_daily_batch(read_landed(spark, raw), root, run_date)
    wh = new_warehouse(spark)
    load_run(wh, root, run_date)
    return _loaded_view(wh.read("stock_summary"), schemas.SUMMARY_COLUMNS)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the jobs above.

WAREHOUSE_LOAD_SQL = """
SELECT 'stock_data' AS table_name, count(*) AS rows, count(DISTINCT ticker) AS tickers,
       count(*) FILTER (WHERE ticker IS NULL) AS null_tickers, 0 AS null_loaded_at
FROM landed_bars
UNION ALL
SELECT 'stock_summary', count(*), count(ticker), count(*) FILTER (WHERE ticker IS NULL), 0
FROM (SELECT DISTINCT ticker FROM landed_bars)
"""

WAREHOUSE_REPLACE_RUN_SQL = """
SELECT run_date, count(*) AS rows, count(DISTINCT ticker) AS tickers FROM bar_store GROUP BY run_date
"""

WAREHOUSE_LOAD_DETAILED_SQL = f"SELECT *, true AS has_loaded_at FROM ({landed.DETAILED_SINK_SQL})"

WAREHOUSE_LOAD_SUMMARY_SQL = f"""
SELECT *, true AS has_loaded_at FROM ({store_sql.TICKER_SUMMARY_SQL})
"""

END_TO_END_SQL = f"SELECT *, true AS has_loaded_at FROM ({streams_sql.STREAM_TICKER_SUMMARY_SQL})"

INCREMENTAL_WAREHOUSE_SQL = """
SELECT ticker, ts AS timestamp, open, high, low, close, volume, prev_close, price_change,
       round(price_change / nullif(prev_close, 0) * 100, 4) AS price_change_pct, run_date
FROM (SELECT *, round(close - prev_close, 4) AS price_change
      FROM (SELECT *, lag(close) OVER (PARTITION BY ticker ORDER BY ts) AS prev_close
            FROM (SELECT * FROM bar_store
                  QUALIFY row_number() OVER (
                      PARTITION BY ticker, ts
                      ORDER BY run_date DESC, loaded_at DESC, volume DESC NULLS LAST, close DESC NULLS LAST,
                               open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST) = 1)))
"""
