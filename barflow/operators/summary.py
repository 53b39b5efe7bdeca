"""Per-ticker summary of bars."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barflow.functions.numeric import exact_mean4, round4


def summarize(bars: DataFrame, ticker_col: str = "ticker") -> DataFrame:
    """One row per ticker: exact mean close, highest high, lowest low, total volume.

    Each measure skips NULLs on its own and is rounded after aggregating;
    ``total_volume`` is not rounded and is NULL when every volume is. Prices
    must be NaN-free (NaN is a value to ``max``). A partial aggregate runs
    before the shuffle, so a hot ticker costs one row per task.
    """
    return bars.groupBy(ticker_col).agg(
        exact_mean4("close").alias("avg_close"),
        round4(F.max("high")).alias("max_high"),
        round4(F.min("low")).alias("min_low"),
        F.sum("volume").cast("bigint").alias("total_volume"),
    )
