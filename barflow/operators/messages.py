"""Operators over broker messages: decode, validate, split and encode bars."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barflow.functions import messages as M
from barflow.functions.numeric import nan_to_null
from barflow.functions.times import local_offset_text


def _with_fields(messages: DataFrame) -> DataFrame:
    """Parse each value once and expose every field's raw VARIANT as ``_f_<name>``."""
    parsed = messages.withColumn("_v", M.parsed_value("value"))
    return parsed.select(
        "*", *[M.field(F.col("_v"), f).alias(f"_f_{f}") for f in M.FIELDS]
    )


def _fields(df: DataFrame) -> dict:
    return {f: F.col(f"_f_{f}") for f in M.FIELDS}


def _bar_columns(fields: dict):
    return [
        M.ticker_value(fields["ticker"]).alias("ticker"),
        M.timestamp_value(fields["timestamp"]).alias("timestamp"),
        *[M.price_value(fields[p]).alias(p) for p in M.PRICES],
        M.volume_value(fields["volume"]).alias("volume"),
    ]


def decode(messages: DataFrame) -> DataFrame:
    """One row per message: position, typed bar fields and whether the value parsed.

    A field takes its value only when present with the right JSON type, else
    NULL; NaN prices are NULL. ``parsed`` is true for a well-formed JSON object.
    """
    df = _with_fields(messages)
    f = _fields(df)
    return df.select(
        "topic", "partition", "offset", *_bar_columns(f), M.is_object(F.col("_v")).alias("parsed")
    )


def classify(messages: DataFrame) -> DataFrame:
    """Messages with their decoded bar columns and ``reason`` (NULL when accepted)."""
    df = _with_fields(messages)
    f = _fields(df)
    keep = [c for c in messages.columns if c not in ("key", "value")]
    return df.select(
        *keep,
        *_bar_columns(f),
        M.reject_reason(F.col("value"), F.col("_v"), f).alias("reason"),
    )


def _counted(classified: DataFrame, name: str) -> DataFrame:
    """Observe accepted and rejected counts as metric ``name`` before filtering.

    The observation also keeps the filter on ``reason`` above the projection
    that computes it. Pushed below, the filter would inline the parsed value
    once per field it touches and parse every message many times over.
    """
    return classified.observe(
        name,
        F.count_if(F.col("reason").isNull()).alias("accepted"),
        F.count_if(F.col("reason").isNotNull()).alias("rejected"),
    )


def accepted_bars(messages: DataFrame, keep: tuple = ()) -> DataFrame:
    """Bars of the accepted messages, plus any ``keep`` message columns."""
    return _counted(classify(messages), "accepted_messages").where(F.col("reason").isNull()).select(
        "ticker", "timestamp", "open", "high", "low", "close", "volume", *keep
    )


def rejects(messages: DataFrame) -> DataFrame:
    """Rejected messages with the first reason that applies."""
    return (
        _counted(classify(messages), "rejected_messages")
        .where(F.col("reason").isNotNull())
        .select("topic", "partition", "offset", "reason")
    )


def outcomes(messages: DataFrame) -> DataFrame:
    """Message counts per topic and outcome (``accepted`` or a reject reason)."""
    return (
        classify(messages)
        .select("topic", F.coalesce(F.col("reason"), F.lit("accepted")).alias("outcome"))
        .groupBy("topic", "outcome")
        .agg(F.count(F.lit(1)).alias("messages"))
    )


def encode(bars: DataFrame, listings: DataFrame | None = None, ts_col: str = "ts") -> DataFrame:
    """Bars to messages: ``key`` the UTF-8 ticker, ``value`` the bar as JSON.

    The bar time is written as local text with its offset in the listing's
    zone (UTC for unlisted tickers or without ``listings``). NULL values are
    written as JSON null; NaN prices are written as null too.
    """
    if listings is not None:
        bars = bars.join(listings.select("ticker", "tz"), "ticker", "left")
        tz = F.coalesce(F.col("tz"), F.lit("UTC"))
    else:
        tz = F.lit("UTC")
    return bars.select(
        F.encode(F.col("ticker"), "UTF-8").alias("key"),
        M.encode_value(
            F.col("ticker"),
            local_offset_text(F.col(ts_col), tz),
            nan_to_null("open"),
            nan_to_null("high"),
            nan_to_null("low"),
            nan_to_null("close"),
            F.col("volume"),
        ).alias("value"),
    )


def describe_encoded(messages: DataFrame) -> DataFrame:
    """Encoded messages by their parts: key text, the seven values and the field count."""
    df = messages.withColumn("_v", M.parsed_value("value"))
    f = {name: M.field(F.col("_v"), name) for name in M.FIELDS}
    return df.select(
        F.col("key").cast("string").alias("key"),
        M.ticker_value(f["ticker"]).alias("ticker"),
        F.try_variant_get(f["timestamp"], "$", "string").alias("timestamp"),
        *[M.price_value(f[p]).alias(p) for p in M.PRICES],
        M.volume_value(f["volume"]).alias("volume"),
        F.size(F.json_object_keys(F.col("value").cast("string"))).alias("fields"),
    )


def decode_keyed(messages: DataFrame) -> DataFrame:
    """Messages without positions decoded to their key text and bar fields."""
    df = _with_fields(messages)
    return df.select(F.col("key").cast("string").alias("key"), *_bar_columns(_fields(df)))


def with_reason(messages: DataFrame) -> DataFrame:
    """Every message column plus ``reason`` (NULL when accepted)."""
    df = _with_fields(messages)
    return df.select(*messages.columns, M.reject_reason(F.col("value"), F.col("_v"), _fields(df)).alias("reason"))


def repaired(messages: DataFrame) -> DataFrame:
    """Every message column, the bar that the message holds after its repair, and whether it holds one.

    ``replayed`` is false, and the bar's columns are NULL, if a fault is left.
    """
    df = _with_fields(messages)
    fields = M.repaired_fields("key", _fields(df))
    fault = M.reject_reason(F.col("value"), F.col("_v"), fields)
    bars = df.select(*messages.columns, *_bar_columns(fields), fault.isNull().alias("replayed"))
    bars = bars.observe("repaired_messages", F.count_if("replayed").alias("replayed"))
    columns = [F.when(F.col("replayed"), F.col(name)).alias(name) for name in M.FIELDS]
    return bars.select(*messages.columns, *columns, "replayed")
