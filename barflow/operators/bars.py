"""Operators over one-minute bars: versions, latest rows, sessions, resampling."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barflow.functions.numeric import nan_to_null, whole_volume
from barflow.functions.times import floor_to_minutes, local_date

BAR_VALUES = ["open", "high", "low", "close", "volume"]


def keep_latest(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One row per ``keys``: the row greatest in ``order`` (NULL lowest).

    Ties on ``order`` fall to the remaining columns, so the pick is
    deterministic. This is a hash aggregate of ``max(struct)``, which combines
    map-side before the shuffle: a hot key costs one row per task, unlike a
    ranking window that sorts the whole key in one task. It works on streams.
    """
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.max(F.struct(*[F.col(c) for c in order + rest])).alias("_latest")
    return (
        df.groupBy(*keys)
        .agg(packed)
        .select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in order + rest])
        .select(*df.columns)
    )


def dedupe_store(store: DataFrame) -> DataFrame:
    """One bar_store row per (ticker, ts): the latest load, then the latest run date."""
    return keep_latest(store, ["ticker", "ts"], ["loaded_at", "run_date"])


def store_as_of(store: DataFrame, as_of) -> DataFrame:
    """The store as it stood at ``as_of``: loads after it are ignored."""
    return dedupe_store(store.where(F.col("loaded_at") <= F.lit(as_of).cast("timestamp")))


def latest_bar(store: DataFrame) -> DataFrame:
    """Each ticker's bar with the greatest ts; on a tie the latest load wins."""
    return keep_latest(
        store.select("ticker", "ts", "loaded_at", *BAR_VALUES), ["ticker"], ["ts", "loaded_at"]
    ).select("ticker", "ts", *BAR_VALUES)


def normalize_vendor(vendor: DataFrame) -> DataFrame:
    """Vendor rows to bars: plain price names, NaN as NULL, whole-number volume.

    Vendor-only columns (dividend, split ratio, fetch time) are dropped.
    """
    return vendor.select(
        "ticker",
        F.col("bar_start").alias("timestamp"),
        nan_to_null("open_px").alias("open"),
        nan_to_null("high_px").alias("high"),
        nan_to_null("low_px").alias("low"),
        nan_to_null("close_px").alias("close"),
        whole_volume("volume_raw").alias("volume"),
    )


def vendor_final_bars(vendor: DataFrame) -> DataFrame:
    """One bar per (ticker, bar_start): the latest pull's version, then the larger volume.

    A bar still forming in an intraday pull is replaced by the full pull's.
    """
    latest = keep_latest(
        vendor.select(
            "ticker", "bar_start", "fetched_at", "volume_raw",
            "open_px", "high_px", "low_px", "close_px",
        ),
        ["ticker", "bar_start"],
        ["fetched_at", "volume_raw"],
    )
    return normalize_vendor(latest)


def with_session_date(df: DataFrame, listings: DataFrame, ts_col: str = "ts") -> DataFrame:
    """Join each row to its listing's zone and add ``session_date``, the local date.

    Unlisted tickers are dropped. ``listings`` needs ``ticker`` and ``tz``.
    """
    return (
        df.join(listings.select("ticker", "tz"), "ticker")
        .withColumn("session_date", local_date(ts_col, "tz"))
        .drop("tz")
    )


def latest_session(store: DataFrame, listings: DataFrame) -> DataFrame:
    """Each listed ticker's rows from its latest exchange-local trading date.

    The latest date per ticker is a small partial aggregate joined back, so no
    ticker's history is sorted in one task. It has at most one row per listed
    ticker, so Spark can broadcast it where its size allows.
    """
    dated = with_session_date(store, listings)
    last = dated.groupBy("ticker").agg(F.max("session_date").alias("_last"))
    return (
        dated.join(last, "ticker")
        .where(F.col("session_date") == F.col("_last"))
        .select("ticker", "ts", *BAR_VALUES, "session_date")
    )


def _ohlcv(ts_col: str):
    return [
        F.min_by("open", F.col(ts_col)).alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", F.col(ts_col)).alias("close"),
        F.sum("volume").cast("bigint").alias("volume"),
        F.count(F.lit(1)).alias("bars"),
    ]


def resample(bars: DataFrame, minutes: int = 5, ts_col: str = "ts") -> DataFrame:
    """Fixed-interval bars from one-minute bars with unique (ticker, ts).

    Intervals are ``[start, start + minutes)`` counted from midnight UTC; the
    interval length must divide a day. Open is the earliest bar's open and
    close the latest bar's close, NULL included.
    """
    if minutes <= 0 or (24 * 60) % minutes:
        raise ValueError("interval must be a positive number of minutes dividing a day")
    return (
        bars.withColumn("bar_start", floor_to_minutes(ts_col, minutes))
        .groupBy("ticker", "bar_start")
        .agg(*_ohlcv(ts_col))
    )


def daily_bars(bars: DataFrame, listings: DataFrame, ts_col: str = "ts") -> DataFrame:
    """One bar per listed ticker and exchange-local trading date."""
    return (
        with_session_date(bars, listings, ts_col)
        .groupBy("ticker", "session_date")
        .agg(*_ohlcv(ts_col))
    )


def clean_ticker(c) -> "F.Column":
    """A user-typed ticker trimmed of white space (Unicode included) and upper-cased."""
    c = F.col(c) if isinstance(c, str) else c
    return F.upper(F.regexp_replace(c, r"(?U)^\s+|\s+$", ""))


def watchlist_members(watchlists: DataFrame) -> DataFrame:
    """Distinct (list_name, ticker) memberships with cleaned, non-NULL tickers."""
    return (
        watchlists.where(F.col("ticker").isNotNull())
        .select("list_name", clean_ticker("ticker").alias("ticker"))
        .distinct()
    )


def watchlist_filter(store: DataFrame, watchlists: DataFrame, list_name: str) -> DataFrame:
    """Stored bars of the tickers on watch list ``list_name`` (matched exactly)."""
    members = (
        watchlist_members(watchlists.where(F.col("list_name") == F.lit(list_name)))
        .select("ticker")
        .distinct()
    )
    return store.join(members, "ticker", "left_semi")


def watchlist_latest_closes(store: DataFrame, watchlists: DataFrame) -> DataFrame:
    """For every watch list, each member ticker's latest stored close."""
    latest = latest_bar(store).select("ticker", "ts", "close")
    return watchlist_members(watchlists).join(latest, "ticker").select(
        "list_name", "ticker", "ts", "close"
    )


def watchlist_unknown(watchlists: DataFrame, listings: DataFrame) -> DataFrame:
    """Watch-list entries that are NULL or not exactly a listed ticker, with the problem."""
    listed = listings.select("ticker").distinct()
    entries = watchlists.select("list_name", "ticker").distinct()
    # A NULL ticker matches nothing, so the anti join keeps it.
    unmatched = entries.join(listed, "ticker", "left_anti")
    cleaned = listed.select(F.col("ticker").alias("_clean"), F.lit(True).alias("_fixable"))
    return (
        unmatched.join(cleaned, clean_ticker("ticker") == F.col("_clean"), "left")
        .select(
            "list_name",
            "ticker",
            F.when(F.col("ticker").isNull(), "null_ticker")
            .when(F.col("_fixable"), "needs_cleaning")
            .otherwise("not_listed")
            .alias("problem"),
        )
    )


def merge_landed(store: DataFrame, landed_bars: DataFrame) -> DataFrame:
    """The bar store with landed bars merged in: one row per (ticker, ts).

    ``landed_bars`` holds typed bars (``ticker, ts``, prices, volume). For a
    key with landed rows, the landed version with the greatest volume (NULL
    lowest), then close, wins; other keys keep the store's latest load.
    Both sides go through one aggregate keyed by (ticker, ts): a landed row
    always outranks a stored one, so no join is needed.
    """
    values = ["open", "high", "low", "close", "volume"]
    landed_side = landed_bars.select(
        "ticker", "ts",
        F.lit(1).alias("_rank"),
        F.col("volume").alias("_v"),
        F.col("close").alias("_c"),
        F.lit(None).cast("timestamp").alias("_l"),
        *values,
        F.lit("landed").alias("origin"),
    )
    store_side = store.select(
        "ticker", "ts",
        F.lit(0).alias("_rank"),
        F.lit(None).cast("bigint").alias("_v"),
        F.lit(None).cast("double").alias("_c"),
        F.col("loaded_at").alias("_l"),
        *values,
        F.lit("store").alias("origin"),
    )
    merged = keep_latest(
        landed_side.unionByName(store_side), ["ticker", "ts"], ["_rank", "_v", "_c", "_l"]
    )
    return merged.select("ticker", "ts", *values, "origin")
