"""Intermediate tables in the cluster's shared folder."""

from pyspark.sql import DataFrame

from barflow.session import new_run_dir


def stored(table: DataFrame, purpose: str) -> DataFrame:
    """``table`` written as Parquet and read again: compact, and safe from lost executors."""
    path = new_run_dir(table.sparkSession, purpose)
    table.write.parquet(path)
    return table.sparkSession.read.parquet(path)
