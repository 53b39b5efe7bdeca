"""Warehouse tables ``stock_data`` and ``stock_summary`` as Spark catalog tables.

Both are created if absent with typed columns: ``ticker`` is
``VARCHAR(10)`` (a longer ticker fails the whole insert, which then appends
nothing) and ``loaded_at`` defaults to the load time. Loads are by column
name: columns the dataset lacks load as NULL, extra ones are dropped, and
each load is one distributed insert.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow import schemas

DETAILED_DDL = """
    ticker VARCHAR(10), timestamp TIMESTAMP, open DOUBLE, high DOUBLE, low DOUBLE,
    close DOUBLE, volume BIGINT, prev_close DOUBLE, price_change DOUBLE,
    price_change_pct DOUBLE, loaded_at TIMESTAMP DEFAULT current_timestamp()
"""

SUMMARY_DDL = """
    ticker VARCHAR(10), avg_close DOUBLE, max_high DOUBLE, min_low DOUBLE,
    total_volume BIGINT, loaded_at TIMESTAMP DEFAULT current_timestamp()
"""

RUN_DETAILED_DDL = """
    ticker STRING, timestamp TIMESTAMP, open DOUBLE, high DOUBLE, low DOUBLE,
    close DOUBLE, volume BIGINT, run_date DATE
"""


class Warehouse:
    """The two load targets in database ``database`` of the session catalog.

    ``location`` places the database's files; on a cluster it must be
    shared storage every executor reaches.
    """

    def __init__(self, spark: SparkSession, database: str, location: str | None = None):
        self.spark = spark
        self.database = database
        self.location = location

    def table(self, name: str) -> str:
        return f"`{self.database}`.`{name}`"

    def ensure_tables(self) -> None:
        """Create the database and both tables if they do not exist yet."""
        where = f" LOCATION '{self.location}'" if self.location else ""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}`{where}")
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.table('stock_data')} ({DETAILED_DDL}) USING parquet"
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.table('stock_summary')} ({SUMMARY_DDL}) USING parquet"
        )

    def _append(self, name: str, rows: DataFrame, columns: list[str], types: dict) -> None:
        present = set(rows.columns)
        projected = rows.select(
            *[
                F.col(c).cast(types[c]).alias(c) if c in present else F.lit(None).cast(types[c]).alias(c)
                for c in columns
            ]
        )
        self.spark.sql(
            f"INSERT INTO {self.table(name)} ({', '.join(f'`{c}`' for c in columns)}) "
            "SELECT * FROM {rows}",
            rows=projected,
        )

    def load_detailed(self, detailed: DataFrame) -> None:
        """Append a detailed dataset to stock_data by column name."""
        types = {f.name: f.dataType for f in schemas.DETAILED.fields}
        self._append("stock_data", detailed, schemas.DETAILED_COLUMNS, types)

    def load_summary(self, summary: DataFrame) -> None:
        """Append a summary dataset to stock_summary by column name."""
        types = {f.name: f.dataType for f in schemas.SUMMARY.fields}
        self._append("stock_summary", summary, schemas.SUMMARY_COLUMNS, types)

    def read(self, name: str) -> DataFrame:
        return self.spark.table(self.table(name))

    def replace_partitions(self, name: str, rows: DataFrame) -> None:
        """Write ``rows`` (the table's columns in order), replacing only the partitions they have."""
        # Inserts into catalog tables take the overwrite mode from the session,
        # not from writer options; it is set for this insert only.
        key = "spark.sql.sources.partitionOverwriteMode"
        before = self.spark.conf.get(key)
        self.spark.conf.set(key, "dynamic")
        try:
            rows.write.mode("overwrite").insertInto(self.table(name))
        finally:
            self.spark.conf.set(key, before)


class RunTaggedWarehouse(Warehouse):
    """``stock_data`` with each bar's run date, partitioned by it.

    A load replaces exactly the run dates it carries, so reloading a run
    never doubles its rows or touches another run. It takes every bar of a
    run, so tickers may have any length here.
    """

    def ensure_tables(self) -> None:
        where = f" LOCATION '{self.location}'" if self.location else ""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}`{where}")
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.table('stock_data')} ({RUN_DETAILED_DDL}) "
            "USING parquet PARTITIONED BY (run_date)"
        )

    def replace_runs(self, bars: DataFrame) -> None:
        """Load bars tagged with ``run_date``, replacing those run dates' rows only."""
        self.replace_partitions("stock_data", bars.select(*schemas.BAR_COLUMNS, "run_date"))


def load_report(table_name: str, loaded: DataFrame) -> DataFrame:
    """One row describing a loaded table: rows, distinct tickers and NULL counts."""
    return loaded.agg(
        F.lit(table_name).alias("table_name"),
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("ticker").alias("tickers"),
        F.count_if(F.col("ticker").isNull()).alias("null_tickers"),
        F.count_if(F.col("loaded_at").isNull()).alias("null_loaded_at"),
    )
