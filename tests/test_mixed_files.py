"""Files that store a column by different types, read as one table."""

from pyspark.sql.types import LongType, StringType, StructField, StructType

from barflow.sources.mixed import read_mixed, volume_types

BARS = StructType([StructField("source_file", StringType()), StructField("volume", LongType())])


def test_every_file_is_read_by_the_types_it_stores(spark, scratch):
    large = 2**53 + 1  # no double holds it
    files = {
        "whole": spark.createDataFrame([("a", large), ("a", 1)], BARS),
        "doubles": spark.createDataFrame([("b", 5.0), ("b", None), ("b", float("nan")), ("c", None)], "source_file string, volume double"),
        "lacking": spark.createDataFrame([("d", 1)], "source_file string, extra int").select("source_file", "extra"),
    }
    for name, rows in files.items():
        rows.coalesce(1).write.parquet(f"{scratch}/{name}")
    table = read_mixed(spark, f"{scratch}/*", BARS)
    assert table.drop("stored").schema == BARS
    found = {tuple(row) for row in volume_types(table).collect()}
    assert found == {
        ("a", 2, "bigint", True, large + 1),
        ("b", 3, "double", False, 5),
        ("c", 1, "double", False, None),
        ("d", 1, None, None, None),
    }
