"""A keyed table that streams update, trigger by trigger (merge on read).

Parquet has no MERGE, so each trigger's rows are written into their own
``batch=<id>`` directory. A trigger replayed after a failure overwrites its
own directory, so every trigger lands exactly once. Readers resolve each key
to its latest version with one partial aggregate (``max`` of a struct),
which combines map-side: a hot key costs one row per task. ``compact``
rewrites the resolved rows into a new root when the log grows long.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructField, StructType

from barflow.operators.bars import keep_latest

BATCH = "batch"


@dataclass(frozen=True)
class KeyedTable:
    """Rows keyed by ``keys``; among versions of a key the greatest ``version`` wins.

    ``version`` columns are compared in order, then the trigger number, so a
    later trigger wins ties (and is the only order when ``version`` is empty).
    """

    path: str
    keys: tuple
    version: tuple = ()

    def batch_path(self, batch_id: int) -> str:
        return f"{self.path.rstrip('/')}/{BATCH}={batch_id}"

    def write_batch(self, rows: DataFrame, batch_id: int) -> None:
        """Write one trigger's rows, replacing any earlier attempt of the same trigger."""
        latest = keep_latest(rows, list(self.keys), list(self.version)) if self.version else rows
        latest.write.mode("overwrite").parquet(self.batch_path(batch_id))

    def read(self, spark: SparkSession, schema: StructType, stored: StructType | None = None) -> DataFrame:
        """The table's current rows: one per key, in ``schema``'s columns.

        ``stored`` is the schema of the written rows when it holds more
        columns than the result (such as the version columns).
        """
        stored = stored or schema
        full = StructType(list(stored.fields) + [StructField(BATCH, LongType(), True)])
        log = spark.read.schema(full).option("basePath", self.path).parquet(self.path)
        return keep_latest(log, list(self.keys), [*self.version, BATCH]).select(
            *schema.fieldNames()
        )

    def compact(self, spark: SparkSession, schema: StructType, new_path: str) -> "KeyedTable":
        """Write the resolved rows as the first trigger of a new table at ``new_path``."""
        fresh = KeyedTable(new_path, self.keys, self.version)
        self.read(spark, schema).write.mode("errorifexists").parquet(fresh.batch_path(0))
        return fresh


def upsert_writer(table: KeyedTable):
    """A ``foreachBatch`` function merging each trigger into ``table``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        table.write_batch(batch, batch_id)

    return write
