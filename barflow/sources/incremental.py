"""Warehouse tables kept current run by run, without loading earlier history again.

``stock_data`` is partitioned by the bars' UTC date. A run rewrites only the
dates it has bars of, and those whose first bar follows a bar that the run
changed. What a load must know of all other dates is in ``ticker_days``: one
row per ticker and date with its last bar and its part of the summary, some
hundred times smaller than the bars.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barflow import schemas
from barflow.functions.numeric import EXACT_DECIMAL, nan_to_null, round4
from barflow.functions.times import utc_date
from barflow.operators.bars import keep_latest
from barflow.operators.changes import TIE_BREAKERS, with_price_changes
from barflow.session import new_run_dir
from barflow.sources.warehouse import Warehouse

CURRENT_DDL = """
    ticker VARCHAR(10), timestamp TIMESTAMP, open DOUBLE, high DOUBLE, low DOUBLE,
    close DOUBLE, volume BIGINT, prev_close DOUBLE, price_change DOUBLE,
    price_change_pct DOUBLE, run_date DATE, bar_date DATE
"""
DAYS_DDL = """
    ticker STRING, last_time TIMESTAMP, last_close DOUBLE, before_close DOUBLE, close_sum DECIMAL(38,18),
    closes BIGINT, max_high DOUBLE, min_low DOUBLE, total_volume BIGINT, bar_date DATE
"""
SUMMARY_DDL = """
    ticker VARCHAR(10), avg_close DOUBLE, max_high DOUBLE, min_low DOUBLE, total_volume BIGINT
"""
KEYS = ["ticker", "timestamp"]


def latest_versions(bars: DataFrame) -> DataFrame:
    """One row per bar: of the latest run date, then load, then the greatest values."""
    return keep_latest(bars, KEYS, ["run_date", "loaded_at", *TIE_BREAKERS])


def summarize_days(bars: DataFrame) -> DataFrame:
    """Per ticker and date: the last bar, the close before the first one, and sums for the summary."""
    return bars.groupBy("ticker", "bar_date").agg(
        F.max("timestamp").alias("last_time"),
        F.max_by("close", "timestamp").alias("last_close"),
        F.min_by("prev_close", "timestamp").alias("before_close"),
        F.sum(F.col("close").cast(EXACT_DECIMAL)).alias("close_sum"),
        F.count("close").alias("closes"),
        F.max("high").alias("max_high"),
        F.min("low").alias("min_low"),
        F.sum("volume").alias("total_volume"),
    )


class IncrementalWarehouse(Warehouse):
    """``stock_data`` with one row per bar and its price change, and ``stock_summary`` over them."""

    def ensure_tables(self) -> None:
        where = f" LOCATION '{self.location}'" if self.location else ""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}`{where}")
        for name, columns in (("stock_data", CURRENT_DDL), ("ticker_days", DAYS_DDL)):
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {self.table(name)} ({columns}) USING parquet PARTITIONED BY (bar_date)"
            )
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.table('stock_summary')} ({SUMMARY_DDL}) USING parquet")

    def _replace(self, name: str, rows: DataFrame) -> None:
        """Write ``rows``, replacing exactly the dates that they have."""
        columns = self.read(name).columns
        self.replace_partitions(name, rows.select(*columns).hint("rebalance", "bar_date"))

    def load_run(self, bars: DataFrame) -> None:
        """Load one run's ``bars`` (bar columns, run_date and loaded_at) over what earlier runs loaded.

        Runs may come late or again: a bar keeps the values of its latest run
        date. A crash leaves tables that loading the same run again completes,
        as ``ticker_days``, by which a load finds bars to correct, is written last.
        """
        prices = [nan_to_null(p).alias(p) for p in schemas.PRICE_FIELDS]
        incoming = bars.select(*KEYS, *prices, "volume", "run_date", "loaded_at", utc_date("timestamp").alias("bar_date"))
        dates = [row.bar_date for row in incoming.select("bar_date").distinct().collect()]
        if not dates:
            return
        # A stored row has no load time, so a reload of the same run replaces it.
        current = self.read("stock_data").withColumn("loaded_at", F.lit(None).cast("timestamp"))
        stored = current.where(F.col("bar_date").isin(dates)).select(*incoming.columns)
        path = new_run_dir(self.spark, "merged-bars")
        latest_versions(stored.unionByName(incoming)).write.parquet(path)
        merged = self.spark.read.parquet(path)

        days = self.read("ticker_days")
        edge = ["ticker", "bar_date", "last_time", "last_close", "before_close"]
        new_days = summarize_days(merged.withColumn("prev_close", F.lit(None).cast("double"))).select(*edge)
        in_order = Window.partitionBy("ticker").orderBy("bar_date")
        edges = (
            days.where(~F.col("bar_date").isin(dates)).select(*edge).unionByName(new_days)
            .withColumn("earlier_date", F.lag("bar_date").over(in_order))
            .withColumn("earlier_time", F.lag("last_time").over(in_order))
            .withColumn("earlier_close", F.lag("last_close").over(in_order))
        )
        outdated = ~F.col("earlier_close").eqNullSafe(F.col("before_close")) & ~F.col("bar_date").isin(dates)
        following = [row.bar_date for row in edges.where(outdated).select("bar_date").distinct().collect()]
        rewritten = [*dates, *following]
        followers = current.where(F.col("bar_date").isin(following)).select(*incoming.columns)
        seeds = edges.where(F.col("bar_date").isin(rewritten) & ~F.col("earlier_date").isin(rewritten)).select(
            "ticker", F.col("earlier_time").alias("timestamp"), F.col("earlier_close").alias("close")
        )
        # Each rewritten date's first bars are compared with the last ones before it.
        rows = merged.unionByName(followers).unionByName(seeds, allowMissingColumns=True)
        changes = with_price_changes(rows, "timestamp").where(F.col("bar_date").isNotNull())
        self._replace("stock_data", changes)
        self._replace("ticker_days", summarize_days(self.read("stock_data").where(F.col("bar_date").isin(rewritten))))
        self.summarize()

    def summarize(self) -> None:
        """Write ``stock_summary`` anew from the sums per day."""
        summary = self.read("ticker_days").groupBy("ticker").agg(
            F.round(F.sum("close_sum") / F.sum("closes"), 4).cast("double").alias("avg_close"),
            round4(F.max("max_high")).alias("max_high"),
            round4(F.min("min_low")).alias("min_low"),
            F.sum("total_volume").cast("bigint").alias("total_volume"),
        )
        summary.write.mode("overwrite").insertInto(self.table("stock_summary"))
