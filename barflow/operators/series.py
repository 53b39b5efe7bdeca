"""Price series per ticker: joins by time, regular minutes, adjusted prices and chart indicators."""

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barflow import schemas
from barflow.functions.numeric import nan_to_null
from barflow.functions.times import MICROS_PER_DAY, MICROS_PER_MINUTE, local_date, local_wall_micros
from barflow.operators.bars import BAR_VALUES, keep_latest, with_session_date


def with_last_bar(trades: DataFrame, bars: DataFrame, max_age_minutes: int = 60) -> DataFrame:
    """Each trade beside its ticker's last bar that had ended by then and began at most so long before.

    ``bars`` has one row per (ticker, ts) with a close. Time is cut into spans
    of the greatest age, and each bar also counts for the span after the one
    it ends in. So no trade looks further than its own span, and a hot
    ticker's trades spread over their hours.
    """
    width = max_age_minutes * MICROS_PER_MINUTE
    ended = F.unix_micros("ts") + MICROS_PER_MINUTE
    span = F.floor(ended / F.lit(width))
    known = bars.where(F.col("close").isNotNull()).select(
        "ticker",
        F.explode(F.array(span, span + 1)).alias("span"),
        ended.alias("at"),
        F.lit(False).alias("is_trade"),
        F.struct("ts", "close").alias("bar"),
    )
    asked = trades.select(
        "ticker",
        F.floor(F.unix_micros("ts") / F.lit(width)).alias("span"),
        F.unix_micros("ts").alias("at"),
        F.lit(True).alias("is_trade"),
        F.struct("trade_id", "ts", "price").alias("trade"),
    )
    # At equal times the bar comes first: it has just ended.
    so_far = Window.partitionBy("ticker", "span").orderBy("at", "is_trade")
    both = known.unionByName(asked, allowMissingColumns=True)
    last = both.withColumn("bar", F.last("bar", ignorenulls=True).over(so_far)).where("is_trade")
    recent = F.col("at") - F.unix_micros("bar.ts") <= width
    return (
        last.withColumn("bar", F.when(recent, F.col("bar")))
        .select(
            "trade.trade_id",
            "ticker",
            "trade.ts",
            "trade.price",
            F.col("bar.ts").alias("bar_ts"),
            F.col("bar.close").alias("bar_close"),
        )
        .withColumn("deviation_pct", F.try_divide(F.col("price") - F.col("bar_close"), F.col("bar_close")) * 100)
    )


def minute_grid(bars: DataFrame, listings: DataFrame, trading_hours: DataFrame) -> DataFrame:
    """Every minute of each ticker's trading sessions, with its bar or the last close before it.

    A session exists where any ticker of the exchange has a bar in trading
    hours. A ticker's grid runs from its first such session to its last.
    ``bars`` has one row per (ticker, ts); those outside trading hours, off
    the full minute or of unlisted tickers are left out. Closes are carried from session to
    session in a table of one row each, so no task sorts a ticker's whole history.
    """
    hours = ["exchange", "tz", "open_minute", "close_minute"]
    markets = listings.select("ticker", "exchange", "tz").join(trading_hours, "exchange")
    wall = local_wall_micros("ts", "tz")
    minute = F.pmod(wall, F.lit(MICROS_PER_DAY)) / MICROS_PER_MINUTE
    inside = (
        bars.join(markets.select("ticker", *hours), "ticker")
        .where((minute >= F.col("open_minute")) & (minute < F.col("close_minute")) & (minute == F.floor(minute)))
        .withColumn("session_date", local_date("ts", "tz"))
    )
    last_close = F.max_by("close", F.when(F.col("close").isNotNull(), F.col("ts"))).alias("last_close")
    own_sessions = inside.groupBy("ticker", *hours, "session_date").agg(last_close)
    calendar = own_sessions.select("exchange", "session_date").distinct()
    spans = own_sessions.groupBy("ticker", *hours).agg(
        F.min("session_date").alias("first_date"), F.max("session_date").alias("last_date")
    )
    before = Window.partitionBy("ticker").orderBy("session_date").rowsBetween(Window.unboundedPreceding, -1)
    sessions = (
        spans.join(calendar, "exchange")
        .where(F.col("session_date").between(F.col("first_date"), F.col("last_date")))
        .join(own_sessions.select("ticker", "session_date", "last_close"), ["ticker", "session_date"], "left")
        .withColumn("carried", F.last("last_close", ignorenulls=True).over(before))
    )
    local = F.unix_date("session_date") * F.lit(MICROS_PER_DAY) + F.col("minute").cast("bigint") * MICROS_PER_MINUTE
    minutes = sessions.withColumn(
        "minute", F.explode(F.sequence("open_minute", F.col("close_minute") - 1))
    ).select("ticker", "session_date", "carried", F.to_utc_timestamp(F.timestamp_micros(local), F.col("tz")).alias("ts"))
    found = inside.select("ticker", "ts", *BAR_VALUES, F.lit(False).alias("filled"))
    so_far = Window.partitionBy("ticker", "session_date").orderBy("ts")
    known = F.coalesce(F.last("close", ignorenulls=True).over(so_far), "carried")
    filled = F.col("filled").isNull()
    return (
        minutes.join(found, ["ticker", "ts"], "left")
        .withColumn("known", known)
        .select(
            "ticker",
            "session_date",
            "ts",
            *[F.when(filled, F.col("known")).otherwise(F.col(p)).alias(p) for p in schemas.PRICE_FIELDS],
            F.when(filled, F.lit(0)).otherwise(F.col("volume")).alias("volume"),
            filled.alias("filled"),
        )
    )


INDICATORS = (
    "ticker string, session_date date, close double, sma_20 double, ema_12 double, ema_26 double, "
    "macd double, macd_signal double, rsi_14 double"
)


def _indicators(days: pd.DataFrame) -> pd.DataFrame:
    days = days.sort_values("session_date")
    close = days["close"]

    def exponential(values: pd.Series, span: int) -> pd.Series:
        return values.ewm(span=span, adjust=False).mean()

    def smoothed(changes: pd.Series) -> pd.Series:
        # The mean of the first 14 changes stands for them; later ones count for a 14th each.
        first = changes.rolling(14).mean()[14:15]
        return pd.concat([first, changes[15:]]).ewm(alpha=1 / 14, adjust=False).mean()

    change = close.diff()
    gain, loss = smoothed(change.clip(lower=0)), smoothed(-change.clip(upper=0))
    macd = exponential(close, 12) - exponential(close, 26)
    return days.assign(
        sma_20=close.rolling(20).mean(),
        ema_12=exponential(close, 12),
        ema_26=exponential(close, 26),
        macd=macd,
        macd_signal=exponential(macd, 9),
        rsi_14=(100 * gain / (gain + loss)).reindex(days.index),
    )


def technical_indicators(daily: DataFrame) -> DataFrame:
    """Moving averages, MACD and relative strength over each ticker's daily closes.

    ``daily`` has one row per (ticker, session_date) with a close. Each value
    needs the one before, so a ticker's days, of which there are some 250 a year, go through one
    pandas function. Values are NULL until there are enough days for them.
    """
    found = daily.select("ticker", "session_date", "close").groupBy("ticker").applyInPandas(_indicators, INDICATORS)
    late = ["sma_20", "rsi_14"]
    return found.select(*[nan_to_null(c).alias(c) if c in late else F.col(c) for c in found.columns])


def merged_history(stored: DataFrame, vendor_bars: DataFrame) -> DataFrame:
    """Stored bars and the vendor's as one history; where both have a bar, the vendor's counts."""
    ranked = stored.withColumn("source", F.lit(0)).unionByName(vendor_bars.withColumn("source", F.lit(1)))
    return keep_latest(ranked, ["ticker", "timestamp"], ["source"]).drop("source")


def daily_events(vendor: DataFrame, listings: DataFrame) -> DataFrame:
    """Each ticker's split ratio and dividend per local date; the latest pull's greatest value counts."""

    def latest(value: str):
        return F.max(F.when(F.col(value) > 0, F.struct("fetched_at", value)))[value].alias(value)

    events = vendor.select(
        "ticker", "bar_start", "fetched_at", *[nan_to_null(c).alias(c) for c in ("split_ratio", "dividend")]
    ).where("split_ratio > 0 or dividend > 0")
    dated = with_session_date(events, listings, "bar_start")
    return dated.groupBy("ticker", "session_date").agg(latest("split_ratio"), latest("dividend"))


def adjusted_history(bars: DataFrame, events: DataFrame, listings: DataFrame) -> DataFrame:
    """``bars`` without the jumps that splits and dividends cause, for each listed ticker.

    Prices before a split are divided by its ratio and volumes multiplied by
    it. ``adj_close`` also loses each later dividend's share of the last close
    before it. The factors are worked out on a table of one row per ticker and
    date, from the newest date back.
    """
    dated = with_session_date(bars, listings, "timestamp")
    last_close = F.max_by("close", F.when(F.col("close").isNotNull(), F.col("timestamp"))).alias("last_close")
    days = dated.groupBy("ticker", "session_date").agg(last_close).join(events, ["ticker", "session_date"], "full")
    by_date = Window.partitionBy("ticker").orderBy("session_date")
    earlier = by_date.rowsBetween(Window.unboundedPreceding, -1)
    later = by_date.rowsBetween(1, Window.unboundedFollowing)
    paid = F.try_divide(F.col("dividend"), F.last("last_close", ignorenulls=True).over(earlier))
    factors = days.withColumn("kept", 1 - F.coalesce(paid, F.lit(0.0))).select(
        "ticker",
        "session_date",
        F.coalesce(F.product("split_ratio").over(later), F.lit(1.0)).alias("split_factor"),
        F.coalesce(F.product("kept").over(later), F.lit(1.0)).alias("kept"),
    )
    adjusted = dated.join(factors, ["ticker", "session_date"])
    return adjusted.select(
        "ticker",
        "timestamp",
        *[(F.col(p) / F.col("split_factor")).alias(p) for p in schemas.PRICE_FIELDS],
        F.round(F.col("volume") * F.col("split_factor")).cast("bigint").alias("volume"),
        (F.col("close") / F.col("split_factor") * F.col("kept")).alias("adj_close"),
        "split_factor",
    )


def market_overview(daily: DataFrame, changes: DataFrame, listings: DataFrame) -> DataFrame:
    """Per date, how many tickers rose or fell and what traded: by sector, by exchange and overall.

    ``level`` tells a group without a known sector from an exchange's total.
    """
    key = ["ticker", "session_date"]
    rows = daily.select(*key, "volume").join(changes.select(*key, "price_change_pct"), key)
    rows = rows.join(listings.select("ticker", "exchange", "sector"), "ticker")
    date, exchange, sector = F.col("session_date"), F.col("exchange"), F.col("sector")
    grouped = rows.groupingSets([[date, exchange, sector], [date, exchange], [date]], date, exchange, sector)
    level = F.when(F.grouping("exchange") == 1, "market").when(F.grouping("sector") == 1, "exchange").otherwise("sector")
    change = F.col("price_change_pct")
    return grouped.agg(
        level.alias("level"),
        F.count(F.lit(1)).alias("tickers"),
        F.count_if(change > 0).alias("advancers"),
        F.count_if(change < 0).alias("decliners"),
        F.count_if(change == 0).alias("unchanged"),
        F.avg(change).alias("avg_change_pct"),
        F.sum("volume").cast("bigint").alias("volume"),
    ).select(
        "level", "session_date", "exchange", "sector", "tickers", "advancers", "decliners", "unchanged",
        "avg_change_pct", "volume",
    )


def list_performance(history: DataFrame, members: DataFrame, listings: DataFrame) -> DataFrame:
    """Each watch list as an equally weighted index, and how far it is below its peak.

    ``history`` is of `adjusted_history`, ``members`` has distinct (list_name, ticker). A
    member's return is that of its last adjusted close of a date over the one of the date
    before that has one. The index starts at 100.
    """
    price = F.col("adj_close")
    counted = F.when((price > 0) & ~F.isnan(price), F.col("timestamp"))
    closes = (
        with_session_date(history, listings, "timestamp")
        .groupBy("ticker", "session_date")
        .agg(F.max_by("adj_close", counted).alias("close"))
        .where(F.col("close").isNotNull())
    )
    before = F.lag("close").over(Window.partitionBy("ticker").orderBy("session_date"))
    returns = closes.withColumn("return", F.col("close") / before - 1).where(F.col("return").isNotNull())
    per_date = members.join(returns, "ticker").groupBy("list_name", "session_date").agg(
        F.count(F.lit(1)).alias("members"), F.avg("return").alias("mean_return")
    )
    so_far = Window.partitionBy("list_name").orderBy("session_date").rowsBetween(Window.unboundedPreceding, 0)
    level = per_date.withColumn("index_level", 100 * F.product(1 + F.col("mean_return")).over(so_far))
    peak = F.greatest(F.lit(100.0), F.max("index_level").over(so_far))
    return level.select(
        "list_name",
        "session_date",
        "members",
        (F.col("mean_return") * 100).alias("return_pct"),
        "index_level",
        ((peak - F.col("index_level")) / peak * 100).alias("drawdown_pct"),
    )


def volume_surges(
    trades: DataFrame,
    listings: DataFrame,
    trading_hours: DataFrame,
    factor: float = 3.0,
    interval_minutes: int = 30,
    sessions: int = 20,
) -> DataFrame:
    """Intervals in which a ticker traded ``factor`` times what it usually does at that time of day.

    Usual is the mean over the exchange's preceding ``sessions``, in which an interval without
    trades counts as 0; a ticker needs that many since its first trade. ``trades`` are unique.
    Trades are summed up per interval before any window sees them.
    """
    markets = listings.select("ticker", "exchange", "tz").join(trading_hours, "exchange")
    minute = F.pmod(local_wall_micros("ts", "tz"), F.lit(MICROS_PER_DAY)) / MICROS_PER_MINUTE
    place = F.floor((minute - F.col("open_minute")) / interval_minutes)
    traded = (
        trades.join(markets, "ticker")
        .where((minute >= F.col("open_minute")) & (minute < F.col("close_minute")))
        .withColumns({"session_date": local_date("ts", "tz"), "place": place})
        .groupBy("ticker", "exchange", "tz", "open_minute", "session_date", "place")
        .agg(F.sum("size").cast("bigint").alias("volume"))
    )
    in_order = Window.partitionBy("exchange").orderBy("session_date")
    calendar = traded.select("exchange", "session_date").distinct().withColumn("session", F.row_number().over(in_order))
    numbered = traded.join(calendar, ["exchange", "session_date"])
    first = numbered.groupBy("ticker").agg(F.min("session").alias("first_session"))
    preceding = Window.partitionBy("ticker", "place").orderBy("session").rangeBetween(-sessions, -1)
    usual = F.coalesce(F.sum("volume").over(preceding), F.lit(0)) / sessions
    start = F.unix_date("session_date") * F.lit(MICROS_PER_DAY) + (
        F.col("open_minute") + F.col("place") * interval_minutes
    ).cast("bigint") * MICROS_PER_MINUTE
    return (
        numbered.withColumn("usual_volume", usual)
        .join(first, "ticker")
        .where(F.col("session") - F.col("first_session") >= sessions)
        .where(F.col("volume") >= factor * F.col("usual_volume"))
        .select(
            "ticker",
            "session_date",
            F.to_utc_timestamp(F.timestamp_micros(start), F.col("tz")).alias("interval_start"),
            "volume",
            "usual_volume",
            F.try_divide(F.col("volume"), F.col("usual_volume")).alias("ratio"),
        )
    )


def interval_returns(grid: DataFrame, interval_minutes: int) -> DataFrame:
    """Each ticker's price change from interval to interval within its sessions: ticker, start, change.

    ``grid`` is of `minute_grid`. An interval's price is its last minute's
    close. A price that is NULL, NaN or 0 has no change before or after it.
    """
    session = ["ticker", "session_date"]
    minute = F.row_number().over(Window.partitionBy(*session).orderBy("ts")) - 1
    price = F.max_by("close", "ts")
    prices = (
        grid.select(*session, "ts", "close", F.floor(minute / interval_minutes).alias("interval"))
        .groupBy(*session, "interval")
        .agg(F.min("ts").alias("start"), F.when(~F.isnan(price) & (price != 0), price).alias("price"))
    )
    before = F.lag("price").over(Window.partitionBy(*session).orderBy("interval"))
    changes = prices.select("ticker", "start", (F.col("price") / before - 1).alias("change"))
    return changes.where(F.col("change").isNotNull())


def _correlate(blocks: tuple[int, int], rows: pd.DataFrame, min_shared: int) -> pd.DataFrame:
    """Compare the tickers of two blocks, or all those of one with each other."""
    changes = rows.pivot(index="start", columns="ticker", values="change")
    ours, theirs = (rows.loc[rows["block"] == block, "ticker"].unique() for block in blocks)
    found = []
    for ticker in ours:
        held = changes[changes[ticker].notna()]
        both = held[theirs].notna()
        peers = [peer for peer in theirs[both.sum() >= min_shared] if peer != ticker]
        other = held[peers]
        own = both[peers].astype(float).where(both[peers]).mul(held[ticker], axis=0)
        varied = (own.min() != own.max()) & (other.min() != other.max())
        own_part, other_part = own - own.mean(), other - other.mean()
        spread = ((own_part**2).sum() * (other_part**2).sum()) ** 0.5
        pairs = pd.DataFrame(
            {
                "ticker": ticker,
                "peer": peers,
                "correlation": ((own_part * other_part).sum() / spread).to_numpy(),
                "shared": both[peers].sum().to_numpy(),
            }
        )
        found.append(pairs[varied.to_numpy()])
    if not found:
        return pd.DataFrame(columns=["ticker", "peer", "correlation", "shared"])
    # Joined text columns are in several chunks, which Spark doesn't take.
    pairs = pd.concat(found).astype({"ticker": object, "peer": object})
    if blocks[0] == blocks[1]:
        return pairs
    return pd.concat([pairs, pairs.rename(columns={"ticker": "peer", "peer": "ticker"})[pairs.columns]])


def closest_peers(returns: DataFrame, k: int, min_shared: int, block_tickers: int = 50) -> DataFrame:
    """For each ticker, the ``k`` others whose changes correlate with its own most closely.

    ``returns`` is of `interval_returns`. Tickers are spread over blocks of
    about ``block_tickers``, and each two blocks are compared by one task, so
    changes travel once per block and not once per pair. Pairs that share
    fewer than ``min_shared`` starts, or one of which never varies there, are
    left out. Ties go to the peer that comes first.
    """
    blocks = -(-returns.select("ticker").distinct().count() // block_tickers)
    if not blocks:
        return returns.sparkSession.createDataFrame([], PEERS)
    block = F.pmod(F.xxhash64("ticker"), F.lit(blocks))
    spread = returns.withColumn("block", block).withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    pairs = spread.groupBy(F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")).applyInPandas(
        lambda blocks, rows: _correlate(blocks, rows, min_shared), "ticker string, peer string, correlation double, shared bigint"
    )
    rounded = pairs.withColumn("correlation", F.round("correlation", 6))
    rank = F.row_number().over(Window.partitionBy("ticker").orderBy(F.desc("correlation"), "peer"))
    return rounded.withColumn("rank", rank).where(F.col("rank") <= k).select("ticker", "rank", "peer", "correlation", "shared")


PEERS = "ticker string, rank int, peer string, correlation double, shared bigint"
