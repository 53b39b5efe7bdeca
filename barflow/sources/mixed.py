"""Parquet files whose column types differ from file to file, read as one typed table.

A writer that infers types stores a column of whole numbers as doubles once one
of them is missing. Spark reads a folder by one schema and fails on such files,
so files are grouped by the types they store, and each group is read by its own.
"""

import io
import json
from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import DataType, DoubleType, FloatType, IntegralType, StructField, StructType

from barflow.functions.numeric import whole_volume

MAGIC = b"PAR1"
# The footer's length in bytes stands before the closing magic, lowest byte first.
FOOTER = """
    substring(content, -8 - int(conv(concat_ws('', transform(sequence(-5, -8, -1),
        at -> hex(substring(content, at, 1)))), 16, 10)))"""


def stored_types(spark: SparkSession, folder: str) -> DataFrame:
    """Each Parquet file below ``folder`` as (path, types): a JSON object of Spark type names by column."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for files in batches:
            schemas = [pq.read_schema(io.BytesIO(MAGIC + footer)) for footer in files["footer"]]
            types = [json.dumps({f.name: from_arrow_type(f.type).simpleString() for f in s}) for s in schemas]
            yield pd.DataFrame({"path": files["path"], "types": types})

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(folder)
    return files.select("path", F.expr(FOOTER).alias("footer")).mapInPandas(read, "path string, types string")


def _as_declared(name: str, stored: DataType, declared: DataType) -> Column:
    if isinstance(stored, (DoubleType, FloatType)) and isinstance(declared, IntegralType):
        return whole_volume(name).try_cast(declared).alias(name)
    return F.col(name).try_cast(declared).alias(name)


def read_mixed(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """All rows below ``folder`` in ``schema``'s columns, and ``stored``, a map of their files' types by column.

    Doubles read as whole numbers lose their fraction, and NaN becomes NULL, as
    does any value that the declared type can't hold. A column that a file lacks
    is NULL and not in ``stored``.
    The driver holds the files' paths, as it does whenever Spark lists a folder.
    """
    groups = defaultdict(list)
    for path, types in stored_types(spark, folder).toLocalIterator():
        types = json.loads(types)
        groups[tuple((f.name, types.get(f.name)) for f in schema)].append(path)
    by_column = DataType.fromDDL("map<string,string>")
    table = spark.createDataFrame([], StructType([*schema, StructField("stored", by_column)]))
    for types, paths in groups.items():
        held = {name: kind for name, kind in types if kind}
        found = StructType(
            [StructField(f.name, DataType.fromDDL(held[f.name]) if f.name in held else f.dataType) for f in schema]
        )
        stored = F.lit(json.dumps(held))
        rows = spark.read.schema(found).parquet(*paths)
        columns = [_as_declared(f.name, found[f.name].dataType, f.dataType) for f in schema]
        table = table.union(rows.select(*columns, F.from_json(stored, by_column)))
    return table


def volume_types(bars: DataFrame) -> DataFrame:
    """Per source file of landed ``bars``, of `read_mixed`, the type its volumes were stored as, and their sum."""
    stored = F.max(F.col("stored")["volume"])
    return bars.groupBy("source_file").agg(
        F.count("*").alias("rows"),
        stored.alias("stored_type"),
        (stored == "bigint").alias("conforms"),
        F.sum("volume").alias("total_volume"),
    )
