"""Dated datasets in the lake, the output check and the warehouse loads."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from barflow import schemas
from barflow.operators.checks import OutputCheckFailed, check_output, require_passed
from barflow.plans.warehouse import load_run, new_warehouse
from barflow.sources.warehouse import RunTaggedWarehouse

UTC = dt.timezone.utc
D1, D2 = dt.date(2024, 3, 1), dt.date(2024, 3, 2)


def detailed_rows(spark, tickers):
    ts = dt.datetime(2024, 3, 1, 14, tzinfo=UTC)
    rows = [(t, ts, 1.0, 1.0, 1.0, 1.0, 5, None, None, None) for t in tickers]
    return spark.createDataFrame(rows, schemas.DETAILED)


def test_check_fails_on_missing_or_inconsistent_datasets(spark, scratch):
    det = detailed_rows(spark, ["A", "B"])
    summ = spark.createDataFrame([("A", 1.0, 1.0, 1.0, 5)], schemas.SUMMARY)
    row = check_output(det, summ).first()
    assert row.detailed_rows == 2 and row.summary_rows == 1 and not row.same_tickers and not row.passed
    assert check_output(det, None).first().summary_rows == 0
    with pytest.raises(OutputCheckFailed):
        require_passed(check_output(None, summ))


def test_loads_append_by_name_and_long_tickers_fail_whole(spark):
    wh = new_warehouse(spark)
    wh.ensure_tables()
    wh.ensure_tables()
    det = detailed_rows(spark, ["A", "B"]).drop("prev_close").withColumn("extra", F.lit(1))
    wh.load_detailed(det)
    wh.load_detailed(det)
    table = wh.read("stock_data")
    assert table.count() == 4
    assert table.where("prev_close IS NULL AND loaded_at IS NOT NULL").count() == 4
    with pytest.raises(Exception):
        wh.load_detailed(detailed_rows(spark, ["OK", "X" * 11]))
    assert wh.read("stock_data").count() == 4


def test_replacing_a_run_never_doubles_or_touches_others(spark):
    wh = new_warehouse(spark, RunTaggedWarehouse)
    wh.ensure_tables()
    ts = dt.datetime(2024, 3, 1, 14, tzinfo=UTC)
    bars = spark.createDataFrame(
        [("A", ts, 1.0, 1.0, 1.0, 1.0, 1, D1), ("B", ts, 1.0, 1.0, 1.0, 1.0, 1, D2)],
        "ticker string, timestamp timestamp, open double, high double, low double, close double, volume bigint, run_date date",
    )
    wh.replace_runs(bars)
    wh.replace_runs(bars.where(F.col("run_date") == D1))
    wh.replace_runs(bars.where(F.col("run_date") == D1))
    got = sorted((r.run_date, r.ticker) for r in wh.read("stock_data").collect())
    assert got == [(D1, "A"), (D2, "B")]


def test_replacing_a_run_takes_long_tickers(spark):
    wh = new_warehouse(spark, RunTaggedWarehouse)
    wh.ensure_tables()
    rows = detailed_rows(spark, ["OK", "ABCDE-PR.WI"]).withColumn("run_date", F.lit(D1))
    wh.replace_runs(rows)
    wh.replace_runs(rows)
    assert sorted(r.ticker for r in wh.read("stock_data").collect()) == ["ABCDE-PR.WI", "OK"]


def test_tables_are_created_once_with_typed_columns(spark):
    wh = new_warehouse(spark)
    wh.ensure_tables()
    wh.ensure_tables()
    cols = {
        r.col_name: r.data_type
        for r in spark.sql(f"DESCRIBE TABLE {wh.table('stock_data')}").collect()
        if r.col_name and not r.col_name.startswith("#")
    }
    assert cols["ticker"] == "varchar(10)"
    assert cols["timestamp"] == "timestamp" and cols["volume"] == "bigint" and cols["loaded_at"] == "timestamp"
    summary_cols = [f.name for f in wh.read("stock_summary").schema.fields]
    assert summary_cols == [*schemas.SUMMARY_COLUMNS, "loaded_at"]


def test_missing_datasets_fail_the_check(spark):
    assert check_output(None, None).first().passed is False
