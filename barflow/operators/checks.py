"""Consistency checks between the dated detailed and summary datasets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class OutputCheckFailed(RuntimeError):
    """The datasets of a run date are missing or disagree; they must not be loaded."""


def check_output(detailed: DataFrame | None, summary: DataFrame | None) -> DataFrame:
    """One row: row counts, same ticker set, same volume per ticker, and ``passed``.

    A missing dataset is passed as ``None`` and counts 0 rows. Both sides are
    first reduced to one row per ticker (partial aggregates), so the full
    outer join that compares them is over tickers, not bars.
    """
    spark = SparkSession.active()
    empty = "ticker string, volume bigint"
    per_detailed = (
        detailed.groupBy("ticker").agg(
            F.count(F.lit(1)).alias("_d_rows"), F.sum("volume").cast("bigint").alias("_d_vol")
        )
        if detailed is not None
        else spark.createDataFrame([], empty).selectExpr(
            "ticker", "CAST(0 AS BIGINT) AS _d_rows", "volume AS _d_vol"
        )
    )
    per_summary = (
        summary.groupBy("ticker").agg(
            F.count(F.lit(1)).alias("_s_rows"), F.sum("total_volume").cast("bigint").alias("_s_vol")
        )
        if summary is not None
        else spark.createDataFrame([], empty).selectExpr(
            "ticker", "CAST(0 AS BIGINT) AS _s_rows", "volume AS _s_vol"
        )
    )
    both = per_detailed.join(per_summary, per_detailed["ticker"].eqNullSafe(per_summary["ticker"]), "full")
    in_both = F.col("_d_rows").isNotNull() & F.col("_s_rows").isNotNull()
    return both.agg(
        F.coalesce(F.sum("_d_rows"), F.lit(0)).cast("bigint").alias("detailed_rows"),
        F.coalesce(F.sum("_s_rows"), F.lit(0)).cast("bigint").alias("summary_rows"),
        F.coalesce(F.bool_and(in_both), F.lit(True)).alias("same_tickers"),
        F.coalesce(
            F.bool_and(~in_both | F.col("_d_vol").eqNullSafe(F.col("_s_vol"))), F.lit(True)
        ).alias("same_volume"),
    ).withColumn(
        "passed",
        (F.col("detailed_rows") > 0)
        & (F.col("summary_rows") > 0)
        & F.col("same_tickers")
        & F.col("same_volume"),
    )


def require_passed(report: DataFrame) -> dict:
    """Evaluate a one-row check report; raise ``OutputCheckFailed`` unless it passed."""
    row = report.first().asDict()
    if not row["passed"]:
        raise OutputCheckFailed(f"output check failed: {row}")
    return row
