"""Loading run by run gives the same tables as loading everything at once."""

import datetime as dt
import random
import uuid

import duckdb
import pytest

from barflow import schemas
from barflow.operators.summary import summarize
from barflow.plans import warehouse
from barflow.sources.incremental import IncrementalWarehouse
from tests.oracle import assert_same, spark_rows

START = dt.datetime(2024, 3, 4, 9, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def store():
    """Invented bars of five days in three runs; the later runs also bring late and corrected ones."""
    rng, rows = random.Random(4), []
    for run, days in enumerate([(0, 1), (0, 1, 2, 3), (1, 3, 4)]):
        for day in days:
            for ticker in "AB" if day != 3 else "A":
                for minute in rng.sample(range(8), 4):
                    close = rng.choice([None, 0.0, round(rng.uniform(9, 11), 3)])
                    time = START + dt.timedelta(days=day, minutes=minute)
                    values = (close, 11.0, 9.0, close, rng.choice([None, 5]))
                    rows.append((ticker, time, *values, (START + dt.timedelta(days=run)).date(), START))
    return rows


@pytest.fixture()
def tables(spark, scratch):
    fresh = IncrementalWarehouse(spark, f"incremental_{uuid.uuid4().hex[:8]}", scratch)
    fresh.ensure_tables()
    return fresh


def bars_of(spark, rows):
    return spark.createDataFrame(rows, schemas.BAR_STORE).withColumnRenamed("ts", "timestamp")


def test_runs_one_by_one(spark, tables, store, scratch):
    def load(run):
        tables.load_run(bars_of(spark, [row for row in store if row[7] == run]))

    def first_day_files():
        return tables.read("stock_data").where("bar_date = date'2024-03-04'").inputFiles()

    first, second, third = sorted({row[7] for row in store})
    load(first)
    load(second)
    files = first_day_files()
    load(third)
    assert first_day_files() == files
    load(first)
    load(third)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    spark.createDataFrame(store, schemas.BAR_STORE).write.parquet(f"{scratch}-store")
    con.execute(f"CREATE VIEW bar_store AS SELECT * FROM read_parquet('{scratch}-store/*.parquet')")
    current = tables.read("stock_data").drop("bar_date")
    assert_same(current, con, warehouse.INCREMENTAL_WAREHOUSE_SQL)
    assert sorted(spark_rows(tables.read("stock_summary"))) == sorted(spark_rows(summarize(current)))


def test_a_late_bar_corrects_the_one_after_it(spark, tables):
    def load(run, day, close):
        time, date = START + dt.timedelta(days=day), dt.date(2024, 3, 10 + run)
        tables.load_run(bars_of(spark, [("A", time, close, close, close, close, 1, date, START)]))

    load(0, 0, 10.0)
    load(1, 2, 12.0)
    load(2, 1, 11.5)
    rows = tables.read("stock_data").orderBy("timestamp").collect()
    assert [(r.close, r.prev_close, r.price_change) for r in rows] == [(10.0, None, None), (11.5, 10.0, 1.5), (12.0, 11.5, 0.5)]


def test_a_long_ticker_fails_the_load(spark, tables):
    row = ("TOOLONGNAME", START, 1.0, 1.0, 1.0, 1.0, 1, START.date(), START)
    with pytest.raises(Exception, match="EXCEED_LIMIT_LENGTH|length limitation"):
        tables.load_run(bars_of(spark, [row]))
