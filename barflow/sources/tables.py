"""Readers for the input tables, one Parquet dataset per table name."""

from pyspark.sql import DataFrame, SparkSession

from barflow import schemas


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` below ``tables_dir`` with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(tables_dir, name))


def read_table_stream(
    spark: SparkSession, tables_dir: str, name: str, files_per_trigger: int | None = None
) -> DataFrame:
    """Read table ``name`` as a file stream over ``tables_dir``.

    The table may be one file or a folder of part files; all that is there is
    new on the first trigger. A file stream takes only folders and patterns,
    and the bracket makes a pattern of the table's name.
    """
    reader = spark.readStream.schema(schemas.TABLES[name])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(f"{tables_dir.rstrip('/')}/{name}[.]parquet")


def listings_dim(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """The listings master projected to ``columns``; Spark broadcasts it if its size allows."""
    return read_table(spark, tables_dir, "listings").select(*columns)
