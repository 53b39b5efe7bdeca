"""Data-quality and audit reports over the landed, stored and message tables."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barflow.functions.times import parse_offset_text, utc_date


def _is_nan_or_null(c):
    return F.col(c).isNull() | F.isnan(F.col(c))


def _lt(a, b):
    """``a < b`` only when both are real numbers (NULL or NaN never breaks a rule)."""
    return F.coalesce((F.col(a) < F.col(b)) & ~F.isnan(F.col(a)) & ~F.isnan(F.col(b)), F.lit(False))


def bar_quality_report(landed: DataFrame) -> DataFrame:
    """Per ticker: rows, and rows breaking each price or volume rule.

    Every rule depends only on the bar's values, so rows are first grouped by
    (ticker, values) with a count; the per-ticker totals then weigh each
    distinct bar by its count, and ``repeated`` is count minus one.
    """
    values = ["timestamp", "open", "high", "low", "close", "volume"]
    tuples = landed.groupBy("ticker", *values).agg(F.count(F.lit(1)).alias("n"))
    prices = ["open", "high", "low", "close"]
    missing = parse_offset_text("timestamp").isNull() | F.col("volume").isNull()
    zero = F.lit(False)
    for p in prices:
        missing = missing | _is_nan_or_null(p)
        zero = zero | F.coalesce(F.col(p) == 0, F.lit(False))

    def weighted(cond):
        return F.sum(F.when(cond, F.col("n")).otherwise(0)).cast("bigint")

    return tuples.groupBy("ticker").agg(
        F.sum("n").cast("bigint").alias("rows"),
        weighted(missing).alias("missing"),
        weighted(_lt("high", "low")).alias("high_below_low"),
        weighted(_lt("high", "close") | _lt("close", "low")).alias("close_out_of_range"),
        weighted(zero).alias("zero_price"),
        weighted(F.coalesce(F.col("volume") < 0, F.lit(False))).alias("negative_volume"),
        F.sum(F.col("n") - 1).cast("bigint").alias("repeated"),
    )


def bar_revisions(landed: DataFrame) -> DataFrame:
    """Landed bars that arrived more than once, with their number of distinct versions.

    Grouping treats NaN as equal to NaN and NULL as equal to NULL.
    """
    keyed = landed.withColumn("_instant", parse_offset_text("timestamp")).where(
        F.col("_instant").isNotNull()
    )
    versions = keyed.groupBy("ticker", "_instant", "open", "high", "low", "close", "volume").agg(
        F.count(F.lit(1)).alias("n")
    )
    return (
        versions.groupBy("ticker", "_instant")
        .agg(
            F.sum("n").cast("bigint").alias("copies"),
            F.count(F.lit(1)).alias("versions"),
            F.max("volume").alias("final_volume"),
        )
        .where(F.col("copies") > 1)
        .select(
            "ticker",
            F.col("_instant").alias("timestamp"),
            "copies",
            "versions",
            "final_volume",
        )
    )


# Landed file names carry their UTC flush time: realtime/stock_data_YYYYMMDD_HHMMSS.parquet
_LANDED_NAME = r"stock_data_(\d{8}_\d{6})\.parquet$"


def landing_time(source_file="source_file"):
    """The UTC instant encoded in a landed file's name; NULL if the name has none."""
    stamp = F.regexp_extract(F.col(source_file), _LANDED_NAME, 1)
    return F.when(
        stamp != "",
        F.try_to_timestamp(F.concat(stamp, F.lit("+00:00")), F.lit("yyyyMMdd_HHmmssXXX")),
    )


def late_arrivals(landed: DataFrame, threshold_seconds: int = 600) -> DataFrame:
    """Landed rows whose file was written more than ``threshold_seconds`` after the bar began."""
    instant = parse_offset_text("timestamp")
    delay = F.unix_seconds(landing_time()) - F.unix_seconds(instant)
    return (
        landed.select(
            "ticker",
            instant.alias("timestamp"),
            "source_file",
            delay.cast("bigint").alias("delay_seconds"),
        )
        .where(F.col("delay_seconds") > threshold_seconds)
    )


def file_row_counts(landed: DataFrame) -> DataFrame:
    """Rows per landed file, repeats included."""
    return landed.groupBy("source_file").agg(F.count(F.lit(1)).alias("rows"))


def record_count(df: DataFrame) -> DataFrame:
    """One row: the number of rows, nothing filtered."""
    return df.agg(F.count(F.lit(1)).alias("rows"))


def partition_progress(messages: DataFrame) -> DataFrame:
    """Per topic partition: messages, offset range, missing offsets, publish-time span."""
    return messages.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        (F.max("offset") - F.min("offset") + 1 - F.count_distinct("offset")).alias("missing"),
        F.min("msg_ts").alias("first_msg_ts"),
        F.max("msg_ts").alias("last_msg_ts"),
    )


def load_audit(store: DataFrame) -> DataFrame:
    """Per run date: rows, tickers, reloads of bars loaded by an earlier run, load times.

    A bar's first run date comes from a window over (ticker, ts), which holds
    one bar's few loads, so the shuffle spreads evenly.
    """
    first_run = F.min("run_date").over(Window.partitionBy("ticker", "ts"))
    return (
        store.withColumn("_first_run", first_run)
        .groupBy("run_date")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("ticker").alias("tickers"),
            F.count_if(F.col("run_date") > F.col("_first_run")).alias("reloaded"),
            F.min("loaded_at").alias("first_loaded_at"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
    )


def exchange_daily_volume(dated: DataFrame) -> DataFrame:
    """Per exchange and session date: distinct tickers, bars and total volume.

    ``dated`` holds deduplicated bars with ``exchange`` and ``session_date``.
    """
    return dated.groupBy("exchange", "session_date").agg(
        F.count_distinct("ticker").alias("tickers"),
        F.count(F.lit(1)).alias("bars"),
        F.sum("volume").cast("bigint").alias("volume"),
    )


def raw_partition_date(timestamp_text="timestamp"):
    """UTC date of a landed bar's instant; NULL when the text is unparsable."""
    return utc_date(parse_offset_text(timestamp_text))


def vwap_against_close(vwap: DataFrame, daily: DataFrame, tolerance_pct: float) -> DataFrame:
    """Per ticker and session: the trade feed's VWAP beside the stored daily bar's close.

    Both inputs hold one row per (ticker, session_date), so the full outer
    join is between two small aggregates that are already partitioned on the
    join keys. A session found on only one side counts as a disagreement, as
    does a close more than ``tolerance_pct`` percent from the VWAP.
    """
    t = vwap.select(
        "ticker", "session_date", "vwap", F.col("volume").alias("trade_volume"), "trades"
    )
    b = daily.select("ticker", "session_date", "close", F.col("volume").alias("bar_volume"))
    pct = F.try_divide(F.col("close") - F.col("vwap"), F.col("vwap")) * F.lit(100.0)
    return (
        t.join(b, ["ticker", "session_date"], "full_outer")
        .withColumn("close_vs_vwap_pct", pct)
        .withColumn(
            "disagrees",
            F.coalesce(F.abs(F.col("close_vs_vwap_pct")) > F.lit(float(tolerance_pct)), F.lit(True)),
        )
        .select(
            "ticker", "session_date", "vwap", "trade_volume", "trades", "close", "bar_volume",
            "close_vs_vwap_pct", "disagrees",
        )
    )


def bar_gaps(dated: DataFrame, ts_col: str = "ts") -> DataFrame:
    """Per ticker and session: the minutes between its first and last bar that have no bar.

    ``dated`` holds bars with ``ticker``, ``exchange`` and ``session_date``.
    Repeated bars (reloads) count once, and a bar marks the minute it starts
    in. ``missing_minutes`` is the span from the first to the last bar's
    minute, less the minutes with a bar; ``gaps`` is the number of holes and
    ``longest_gap_minutes`` the widest.

    One aggregate does the work. A session's distinct bar minutes are
    gathered into one sorted array, and the holes are read off neighbouring
    elements. The set cannot exceed the minutes of one local day (1,500 on
    a clock-change day), so the array is bounded however many rows a
    ticker holds, and a hot ticker is spread over its sessions. Partial
    aggregation removes repeated minutes before the shuffle.
    """
    minute = F.floor(F.unix_micros(F.col(ts_col)) / F.lit(60_000_000))
    mins = F.array_sort(F.collect_set(minute))
    steps = F.zip_with(
        F.slice("_mins", 2, F.size("_mins")),
        F.slice("_mins", 1, F.size("_mins") - 1),
        lambda later, earlier: later - earlier - F.lit(1),
    )
    first = F.element_at("_mins", 1)
    last = F.element_at("_mins", -1)
    return (
        dated.groupBy("ticker", "exchange", "session_date")
        .agg(mins.alias("_mins"))
        .select(
            "ticker",
            "exchange",
            "session_date",
            F.timestamp_seconds(first * F.lit(60)).alias("first_bar"),
            F.timestamp_seconds(last * F.lit(60)).alias("last_bar"),
            F.size("_mins").cast("bigint").alias("bars"),
            (last - first + F.lit(1) - F.size("_mins")).cast("bigint").alias("missing_minutes"),
            F.size(F.filter(steps, lambda s: s > 0)).cast("bigint").alias("gaps"),
            F.coalesce(F.array_max(steps), F.lit(0)).cast("bigint").alias("longest_gap_minutes"),
        )
    )
