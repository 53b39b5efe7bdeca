"""Declared schemas for every table and dataset the library reads or writes.

Readers always pass a schema: inference per file drifts (an all-digit ticker
directory would come back as an integer) and costs a footer read per file.
"""

from pyspark.sql.types import (
    BinaryType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


PRICE_FIELDS = ("open", "high", "low", "close")

LISTINGS = _struct(
    ("ticker", StringType()),
    ("name", StringType()),
    ("exchange", StringType()),
    ("tz", StringType()),
    ("currency", StringType()),
    ("sector", StringType()),
    ("lot_size", IntegerType()),
    ("listed_on", DateType()),
    ("delisted_on", DateType()),
)

WATCHLISTS = _struct(
    ("list_name", StringType()),
    ("ticker", StringType()),
    ("added_at", TimestampType()),
    ("note", StringType()),
)

TRADING_HOURS = _struct(
    ("exchange", StringType()),
    ("open_minute", IntegerType()),
    ("close_minute", IntegerType()),
)

# Raw bars as the landing consumer wrote them: the bar time is exchange-local
# text with its UTC offset.
LANDED_BARS = _struct(
    ("ticker", StringType()),
    ("timestamp", StringType()),
    ("open", DoubleType()),
    ("high", DoubleType()),
    ("low", DoubleType()),
    ("close", DoubleType()),
    ("volume", LongType()),
    ("source_file", StringType()),
)

BAR_STORE = _struct(
    ("ticker", StringType()),
    ("ts", TimestampType()),
    ("open", DoubleType()),
    ("high", DoubleType()),
    ("low", DoubleType()),
    ("close", DoubleType()),
    ("volume", LongType()),
    ("run_date", DateType()),
    ("loaded_at", TimestampType()),
)

VENDOR_HISTORY = _struct(
    ("ticker", StringType()),
    ("bar_start", TimestampType()),
    ("open_px", DoubleType()),
    ("high_px", DoubleType()),
    ("low_px", DoubleType()),
    ("close_px", DoubleType()),
    ("volume_raw", DoubleType()),
    ("dividend", DoubleType()),
    ("split_ratio", DoubleType()),
    ("fetched_at", TimestampType()),
)

# Broker messages with the columns a Kafka source delivers.
BAR_MESSAGES = _struct(
    ("topic", StringType()),
    ("partition", IntegerType()),
    ("offset", LongType()),
    ("key", BinaryType()),
    ("value", BinaryType()),
    ("msg_ts", TimestampType()),
)

TRADE_TICKS = _struct(
    ("trade_id", LongType()),
    ("ticker", StringType()),
    ("ts", TimestampType()),
    ("price", DoubleType()),
    ("size", LongType()),
    ("venue", StringType()),
    ("conditions", StringType()),
    ("received_at", TimestampType()),
)

TABLES = {
    "listings": LISTINGS,
    "watchlists": WATCHLISTS,
    "trading_hours": TRADING_HOURS,
    "landed_bars": LANDED_BARS,
    "bar_store": BAR_STORE,
    "vendor_history": VENDOR_HISTORY,
    "bar_messages": BAR_MESSAGES,
    "trade_ticks": TRADE_TICKS,
}

# A bar: the wire record with its time parsed to an instant.
BAR = _struct(
    ("ticker", StringType()),
    ("timestamp", TimestampType()),
    ("open", DoubleType()),
    ("high", DoubleType()),
    ("low", DoubleType()),
    ("close", DoubleType()),
    ("volume", LongType()),
)
BAR_COLUMNS = [f.name for f in BAR.fields]

DETAILED = StructType(
    BAR.fields
    + [
        StructField("prev_close", DoubleType(), True),
        StructField("price_change", DoubleType(), True),
        StructField("price_change_pct", DoubleType(), True),
    ]
)
DETAILED_COLUMNS = [f.name for f in DETAILED.fields]

SUMMARY = _struct(
    ("ticker", StringType()),
    ("avg_close", DoubleType()),
    ("max_high", DoubleType()),
    ("min_low", DoubleType()),
    ("total_volume", LongType()),
)
SUMMARY_COLUMNS = [f.name for f in SUMMARY.fields]


def extended(schema: StructType, *fields) -> StructType:
    """A copy of ``schema`` with nullable ``(name, type)`` columns appended."""
    return StructType(list(schema.fields) + list(_struct(*fields).fields))


TICK_BARS = _struct(
    ("ticker", StringType()),
    ("minute", TimestampType()),
    ("open", DoubleType()),
    ("high", DoubleType()),
    ("low", DoubleType()),
    ("close", DoubleType()),
    ("volume", LongType()),
    ("trades", LongType()),
)

ALERTS = _struct(
    ("ticker", StringType()),
    ("timestamp", TimestampType()),
    ("close", DoubleType()),
    ("from_time", TimestampType()),
    ("from_close", DoubleType()),
    ("change_pct", DoubleType()),
)

FEED_HOURS = _struct(
    ("topic", StringType()),
    ("hour", TimestampType()),
    ("messages", LongType()),
    ("rejected", LongType()),
    ("tickers", LongType()),
    ("max_delay", DoubleType()),
    ("p95_delay", DoubleType()),
)
