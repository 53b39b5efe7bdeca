"""Bar-to-bar price changes over a stream, each row emitted once and final.

A bar's change depends on the ticker's preceding bar, which is only known
once no earlier bar can still arrive. The stream therefore holds bars until
an event-time watermark passes them: after a trigger that has seen bars up
to time ``M``, every later bar is promised to be at or after
``M - lateness``. Bars before that watermark are final and are emitted on the
next trigger; a bar that arrives behind the watermark breaks the promise and
is kept aside as late instead of revising rows already emitted.

The log lives in one folder, written by ``foreachBatch``:

- ``staged/batch=<b>/late=<bool>``: trigger ``b``'s input bars, written once.
- ``emitted/batch=<b>``: the rows trigger ``b`` made final, with their changes.
- ``last/batch=<b>``: each ticker's last emitted bar (one row per ticker), the
  seed for its next emitted bar.
- ``marks/batch=<b>``: one row per trigger: running maximum bar time,
  watermark, the bound below which rows are emitted, and which folders hold
  the current seeds. A trigger counts only once its mark is written.

Every input row is written once to ``staged`` and read back once when it
becomes final (files of older triggers are skipped by their time range), so
the work per trigger grows with that trigger's input and the bars it makes
final, not with the whole history. A replayed trigger overwrites its own
folders, so each trigger lands exactly once.

When the input has ended, ``close`` emits every bar still held, as one more
entry of the log; the emitted rows are then exactly the batch computation of
price changes over all bars that were on time.
"""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    LongType,
    StructField,
    StructType,
)

from barflow import schemas
from barflow.operators import changes as C

MARK = StructType(
    [
        StructField("batch", LongType(), False),
        StructField("max_us", LongType(), True),
        StructField("watermark_us", LongType(), True),
        StructField("emitted_below_us", LongType(), True),
        StructField("batch_max_us", LongType(), True),
        StructField("last_batch", LongType(), True),
        StructField("input_rows", LongType(), False),
        StructField("late_rows", LongType(), False),
        StructField("emitted_rows", LongType(), False),
        StructField("closed", BooleanType(), False),
    ]
)

STAGED = schemas.extended(schemas.BAR, ("late", BooleanType()))

# The state before the first trigger.
_NO_MARK = {f.name: None for f in MARK.fields} | {"closed": False}


# Bar times are compared as microseconds since the epoch, independent of time zones.
def _ts_us():
    return F.unix_micros(F.col("timestamp"))


@dataclass(frozen=True)
class ChangeLog:
    """The folder of a price-change stream and its lateness bound.

    Without a bound, all bars are held until ``close``, so none can come too late.
    """

    path: str
    lateness: timedelta | None = None

    def _dir(self, part: str, batch: int | None = None) -> str:
        root = f"{self.path.rstrip('/')}/{part}"
        return root if batch is None else f"{root}/batch={batch}"

    # -- marks ------------------------------------------------------------

    def marks(self, spark: SparkSession) -> DataFrame | None:
        """Every committed trigger's mark, or None before the first one."""
        try:
            return spark.read.schema(MARK).parquet(self._dir("marks"))
        except AnalysisException:
            return None

    def _latest_mark(self, spark: SparkSession, before: int | None = None):
        marks = self.marks(spark)
        if marks is None:
            return None
        if before is not None:
            marks = marks.where(F.col("batch") < before)
        rows = marks.orderBy(F.col("batch").desc()).limit(1).collect()
        return rows[0] if rows else None

    def _write_mark(self, spark: SparkSession, **values) -> None:
        row = tuple(values[f.name] for f in MARK.fields)
        spark.createDataFrame([row], MARK).coalesce(1).write.mode("overwrite").parquet(
            self._dir("marks", values["batch"])
        )

    # -- one step of the log ----------------------------------------------

    def _held_since(self, spark: SparkSession, before: int, lo_us) -> DataFrame | None:
        """On-time staged bars of committed triggers before ``before`` that may reach ``lo_us``."""
        marks = self.marks(spark)
        if marks is None:
            return None
        marks = marks.where((F.col("batch") < before) & F.col("batch_max_us").isNotNull())
        if lo_us is not None:
            marks = marks.where(F.col("batch_max_us") >= F.lit(lo_us))
        batches = [r["batch"] for r in marks.select("batch").collect()]
        if not batches:
            return None
        staged = (
            spark.read.schema(STAGED)
            .option("basePath", self._dir("staged"))
            .parquet(*[f"{self._dir('staged', b)}/late=false" for b in batches])
        )
        return staged.select(*schemas.BAR_COLUMNS)

    def _emit(self, spark: SparkSession, batch: int, prev, hi_us) -> tuple[int, int | None]:
        """Emit held bars from the previous bound up to ``hi_us`` (None: all) as ``batch``.

        Returns the number of rows emitted and the trigger whose ``last``
        folder holds the seeds from now on.
        """
        last_batch = prev["last_batch"]
        lo_us = prev["emitted_below_us"]
        held = self._held_since(spark, batch, lo_us)
        if held is None:
            return 0, last_batch
        cond = F.lit(True) if lo_us is None else _ts_us() >= F.lit(lo_us)
        if hi_us is not None:
            cond = cond & (_ts_us() < F.lit(hi_us))
        final = held.where(cond).withColumn("_seed", F.lit(False))
        if last_batch is not None:
            seeds = spark.read.schema(schemas.BAR).parquet(self._dir("last", last_batch))
            final = final.unionByName(seeds.withColumn("_seed", F.lit(True)))
        seen = Observation(f"emitted_{batch}")
        emitted = (
            C.with_price_changes(final, ts_col="timestamp")
            .where(~F.col("_seed"))
            .select(*schemas.DETAILED_COLUMNS)
            .observe(seen, F.count(F.lit(1)).alias("rows"))
        )
        emitted.write.mode("overwrite").parquet(self._dir("emitted", batch))
        rows = int(seen.get["rows"])
        if rows == 0:
            return 0, last_batch

        # Each ticker's last emitted bar, from the earlier seeds and this step's rows.
        bars = (
            spark.read.schema(schemas.DETAILED)
            .parquet(self._dir("emitted", batch))
            .select(*schemas.BAR_COLUMNS)
        )
        if last_batch is not None:
            bars = bars.unionByName(
                spark.read.schema(schemas.BAR).parquet(self._dir("last", last_batch))
            )
        order = F.struct(*C.bar_order("timestamp"))
        last = bars.groupBy("ticker").agg(
            F.max_by(F.struct(*schemas.BAR_COLUMNS), order).alias("_b")
        )
        last.select("_b.*").write.mode("overwrite").parquet(self._dir("last", batch))
        return rows, batch

    def write_batch(self, bars: DataFrame, batch: int) -> None:
        """Stage one trigger's bars and emit the held bars the last watermark made final.

        A bar without a time cannot be placed in the order and counts as late.
        """
        spark = bars.sparkSession
        prev = self._latest_mark(spark, before=batch) or _NO_MARK
        if prev["closed"]:
            raise RuntimeError(f"price-change log {self.path} was closed; start a new one")
        hi_us = prev["watermark_us"]
        late = _ts_us().isNull() if hi_us is None else F.coalesce(_ts_us() < F.lit(hi_us), F.lit(True))

        seen = Observation(f"staged_{batch}")
        staged = (
            bars.select(*schemas.BAR_COLUMNS)
            .withColumn("late", late)
            .observe(
                seen,
                F.count(F.lit(1)).alias("rows"),
                F.count_if(F.col("late")).alias("late"),
                F.max(F.when(~F.col("late"), _ts_us())).alias("max_us"),
            )
        )
        staged.write.mode("overwrite").partitionBy("late").parquet(self._dir("staged", batch))
        got = seen.get

        if hi_us is None:
            emitted, last_batch = 0, prev["last_batch"]
        else:
            emitted, last_batch = self._emit(spark, batch, prev, hi_us)

        batch_max = got["max_us"]
        max_us = max([t for t in (prev["max_us"], batch_max) if t is not None], default=None)
        self._write_mark(
            spark,
            batch=batch,
            max_us=max_us,
            watermark_us=None if None in (max_us, self.lateness) else max_us - self.lateness_us,
            emitted_below_us=hi_us if hi_us is not None else prev["emitted_below_us"],
            batch_max_us=batch_max,
            last_batch=last_batch,
            input_rows=int(got["rows"]),
            late_rows=int(got["late"] or 0),
            emitted_rows=emitted,
            closed=False,
        )

    @property
    def lateness_us(self) -> int:
        return int(self.lateness / timedelta(microseconds=1))

    def close(self, spark: SparkSession) -> None:
        """At end of input, emit every bar still held and close the log."""
        prev = self._latest_mark(spark)
        if prev is not None and prev["closed"]:
            return
        prev = prev or _NO_MARK
        batch = 0 if prev["batch"] is None else prev["batch"] + 1
        emitted, last_batch = self._emit(spark, batch, prev, None)
        self._write_mark(
            spark,
            batch=batch,
            max_us=prev["max_us"],
            watermark_us=None,
            emitted_below_us=None,
            batch_max_us=None,
            last_batch=last_batch,
            input_rows=0,
            late_rows=0,
            emitted_rows=emitted,
            closed=True,
        )

    # -- readers ----------------------------------------------------------

    def emitted(self, spark: SparkSession) -> DataFrame:
        """Every emitted row of committed triggers, with its price changes."""
        return self._committed(spark, "emitted", schemas.DETAILED, "emitted_rows")

    def late(self, spark: SparkSession) -> DataFrame:
        """Bars that arrived behind the watermark and were not emitted."""
        rows = self._committed(spark, "staged", STAGED, "late_rows")
        return rows.where(F.col("late")).select(*schemas.BAR_COLUMNS)

    def _committed(self, spark, part, schema, count_col) -> DataFrame:
        marks = self.marks(spark)
        batches = (
            []
            if marks is None
            else [r["batch"] for r in marks.where(F.col(count_col) > 0).select("batch").collect()]
        )
        if not batches:
            return spark.createDataFrame([], schema)
        return (
            spark.read.schema(schema)
            .option("basePath", self._dir(part))
            .parquet(*[self._dir(part, b) for b in batches])
            .select(*schema.fieldNames())
        )


def changes_writer(log: ChangeLog):
    """A ``foreachBatch`` function appending each trigger to ``log``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        log.write_batch(batch, batch_id)

    return write
