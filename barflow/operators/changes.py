"""Bar-to-bar price changes: previous close, change and percent change.

Skew design: a ticker's whole history must not land in one task (one ticker
may hold a third of all rows). The previous close is therefore taken in two
levels: a window over ``(ticker, UTC day)`` orders each day's bars, and each
day's first bar gets the last close of the ticker's preceding day from a
small per-day table. That table is joined in as a "carry" row that sorts
before the day's bars, so the bars themselves are shuffled exactly once and
no join against the full table is needed.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barflow.functions.numeric import round4
from barflow.functions.times import day_bucket

# Order within a ticker after the bar time: a deterministic tie-breaker for
# republished and revised bars that share a time. Ascending, NULLs first.
TIE_BREAKERS = ("volume", "close", "open", "high", "low")


# Width of the ranges of volume that rows without a time are split by.
VOLUME_RANGE = 1_000


def bar_order(ts_col: str) -> list[str]:
    return [ts_col, *TIE_BREAKERS]


def with_prev_close(
    bars: DataFrame, ts_col: str = "ts", ticker_col: str = "ticker"
) -> DataFrame:
    """Add ``prev_close``: the close of the ticker's preceding row in bar order.

    It crosses gaps and day boundaries, is NULL for a ticker's first row and
    is NULL when the preceding close is NULL (a NULL close is not skipped).
    Rows with a NULL time sort first within their ticker.
    """
    order = bar_order(ts_col)
    # Rows without a time are ordered by volume, so ranges of volume split them.
    volume_range = F.when(F.col(ts_col).isNull(), F.floor(F.col("volume") / F.lit(VOLUME_RANGE)))
    keyed = bars.withColumn("_day", day_bucket(ts_col)).withColumn("_range", volume_range)
    parts = ["_day", "_range"]

    day_last = keyed.groupBy(ticker_col, *parts).agg(
        F.max_by("close", F.struct(*order)).alias("_last_close"),
        F.lit(True).alias("_has"),
    )
    by_day = Window.partitionBy(ticker_col).orderBy(*[F.col(c).asc_nulls_first() for c in parts])
    carries = (
        day_last.select(
            ticker_col,
            *parts,
            F.lag("_last_close").over(by_day).alias("_carry_close"),
            F.lag("_has").over(by_day).alias("_has_prev"),
        )
        # A preceding day with a NULL last close carries nothing, which
        # gives the same NULL as a carry row would.
        .where(F.col("_carry_close").isNotNull())
        .select(ticker_col, *parts, "_carry_close", F.lit(True).alias("_is_carry"))
    )

    rows = keyed.withColumn("_is_carry", F.lit(False)).withColumn(
        "_carry_close", F.lit(None).cast("double")
    )
    both = rows.unionByName(carries, allowMissingColumns=True)
    w = Window.partitionBy(ticker_col, *parts).orderBy(
        F.col("_is_carry").desc(), *[F.col(c).asc_nulls_first() for c in order]
    )
    carried_close = F.when(F.col("_is_carry"), F.col("_carry_close")).otherwise(F.col("close"))
    return (
        both.withColumn("prev_close", F.lag(carried_close).over(w))
        .where(~F.col("_is_carry"))
        .drop(*parts, "_is_carry", "_carry_close")
    )


def price_change(close="close", prev_close="prev_close"):
    """Close minus previous close, rounded half away from zero to four places."""
    return round4(F.col(close) - F.col(prev_close))


def price_change_pct(change="price_change", prev_close="prev_close"):
    """The already rounded change as a percent of the previous close, four places.

    Division by zero gives NULL instead of failing the job.
    """
    return round4(F.try_divide(F.col(change), F.col(prev_close)) * F.lit(100.0))


def with_price_changes(
    bars: DataFrame, ts_col: str = "ts", ticker_col: str = "ticker"
) -> DataFrame:
    """Add ``prev_close``, ``price_change`` and ``price_change_pct`` to every row."""
    return (
        with_prev_close(bars, ts_col, ticker_col)
        .withColumn("price_change", price_change())
        .withColumn("price_change_pct", price_change_pct())
    )


def changes_in_range(
    bars: DataFrame, start, end, ts_col: str = "ts", ticker_col: str = "ticker"
) -> DataFrame:
    """Price changes of the rows with ``start <= ts < end``, as if computed over all rows.

    Only the rows in range are windowed; each ticker is seeded with its last
    bar before ``start`` (a partial aggregate over the earlier rows), so a
    ticker's first row in range compares with that bar, not with NULL.
    """
    start, end = F.lit(start).cast("timestamp"), F.lit(end).cast("timestamp")
    order = bar_order(ts_col)
    in_range = bars.where((F.col(ts_col) >= start) & (F.col(ts_col) < end))
    seed = (
        bars.where(F.col(ts_col) < start)
        .groupBy(ticker_col)
        .agg(F.max_by(F.struct(*bars.columns), F.struct(*order)).alias("_s"))
        .select("_s.*")
        .withColumn("_seed", F.lit(True))
    )
    both = in_range.withColumn("_seed", F.lit(False)).unionByName(seed)
    return (
        with_price_changes(both, ts_col, ticker_col).where(~F.col("_seed")).drop("_seed")
    )


def daily_close_changes(daily: DataFrame) -> DataFrame:
    """Session-to-session close changes over daily bars (one row per ticker and date).

    The window runs over daily bars, a handful of rows per ticker per year.
    """
    w = Window.partitionBy("ticker").orderBy("session_date")
    return (
        daily.select("ticker", "session_date", "close")
        .withColumn("prev_close", F.lag("close").over(w))
        .withColumn("price_change", price_change())
        .withColumn("price_change_pct", price_change_pct())
    )
