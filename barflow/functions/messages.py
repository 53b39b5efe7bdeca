"""Bar messages: JSON value decoding, validation reasons and encoding.

A message value is UTF-8 JSON with the fields ``ticker, timestamp, open, high,
low, close, volume``. Decoding goes through Spark's VARIANT type so that each
field's JSON type is known exactly (a quoted number is not a number, ``2`` and
``1.5`` differ), while staying a JVM-side expression.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from barflow.functions.times import parse_offset_text

FIELDS = ("ticker", "timestamp", "open", "high", "low", "close", "volume")
PRICES = ("open", "high", "low", "close")

# Reasons a message cannot become a bar, in the order they are tested.
REJECT_REASONS = (
    "null_value",
    "empty_value",
    "bad_json",
    "no_ticker",
    "null_ticker",
    "no_close",
    "bad_timestamp",
    "bad_price",
    "bad_volume",
)

# Producers write a float NaN as a bare token, which strict JSON rejects. It
# is rewritten to a marker string before parsing and read back as NaN. The
# marker starts with U+0000, which JSON text can only hold escaped, so no
# real string value can equal it.
_NAN_MARK = "\u0000NaN"
_NAN_MARK_JSON = '"\\\\u0000NaN"'  # the regex replacement text for "\u0000NaN"
# Only a token after a key's closing quote and colon counts: within a text, the
# quote would be escaped.
_BARE_NAN = r'(?<=[^\\]"\s{0,8}:\s{0,8})-?NaN(?=\s*[,}])'


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parsed_value(value) -> Column:
    """The message value as a VARIANT; NULL unless it is one well-formed JSON value.

    The parser ignores what follows a value, so the text is parsed as the only
    element of a list with a field after it, which anything left over breaks.
    """
    text = _col(value).cast("string")
    # The pattern is slow, and few values hold the token at all.
    marked = F.regexp_replace(text, _BARE_NAN, F.lit(_NAN_MARK_JSON))
    guarded = F.when(F.contains(text, F.lit("NaN")), marked).otherwise(text)
    wrapped = F.try_parse_json(F.concat(F.lit('{"value":['), guarded, F.lit('],"end":0}')))
    whole = F.try_variant_get(wrapped, "$.end", "int").isNotNull()
    alone = F.try_variant_get(wrapped, "$.value[1]", "variant").isNull()
    return F.when(whole & alone, F.try_variant_get(wrapped, "$.value[0]", "variant"))


def is_object(v) -> Column:
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def field(v, name: str) -> Column:
    """The raw VARIANT of field ``name``; SQL NULL when the key is absent."""
    return F.try_variant_get(v, f"$.{name}", "variant")


def _kind(fv: Column) -> Column:
    return F.schema_of_variant(fv)


def _is_number(fv: Column) -> Column:
    k = _kind(fv)
    return (
        k.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")
        | k.startswith("DECIMAL(")
    )


def _is_nan_mark(fv: Column) -> Column:
    return (_kind(fv) == "STRING") & (F.try_variant_get(fv, "$", "string") == _NAN_MARK)


def price_value(fv: Column) -> Column:
    """A JSON number as double, NaN and null as NULL, anything else NULL."""
    d = F.try_variant_get(fv, "$", "double")
    return F.when(_is_number(fv) & ~F.isnan(d), d)


def price_ok(fv: Column) -> Column:
    """Absent, null, NaN or a number."""
    return fv.isNull() | F.is_variant_null(fv) | _is_nan_mark(fv) | _is_number(fv)


def volume_value(fv: Column) -> Column:
    """A whole JSON number as bigint; NULL for null, fractions or other types."""
    d = F.try_variant_get(fv, "$", "double")
    n = F.try_variant_get(fv, "$", "bigint")
    return F.when(_is_number(fv) & (F.floor(d) == d), n)


def volume_ok(fv: Column) -> Column:
    """Absent, null or a whole number that fits 64 bits."""
    return fv.isNull() | F.is_variant_null(fv) | volume_value(fv).isNotNull()


def ticker_value(fv: Column) -> Column:
    return F.when(_kind(fv) == "STRING", F.try_variant_get(fv, "$", "string"))


def timestamp_value(fv: Column) -> Column:
    return F.when(
        _kind(fv) == "STRING", parse_offset_text(F.try_variant_get(fv, "$", "string"))
    )


def reject_reason(value, v, fields: dict) -> Column:
    """First reason the message cannot become a bar, or NULL when it is accepted.

    ``v`` is ``parsed_value(value)`` and ``fields`` maps each field name to
    ``field(v, name)``; callers compute those once and reuse them.
    """
    value = _col(value)
    bad_price = F.lit(False)
    for p in PRICES:
        bad_price = bad_price | ~price_ok(fields[p])
    ticker = fields["ticker"]
    return (
        F.when(value.isNull(), F.lit("null_value"))
        .when(F.length(value) == 0, F.lit("empty_value"))
        .when(~is_object(v), F.lit("bad_json"))
        .when(ticker.isNull(), F.lit("no_ticker"))
        .when(ticker_value(ticker).isNull(), F.lit("null_ticker"))
        .when(fields["close"].isNull(), F.lit("no_close"))
        .when(timestamp_value(fields["timestamp"]).isNull(), F.lit("bad_timestamp"))
        .when(bad_price, F.lit("bad_price"))
        .when(~volume_ok(fields["volume"]), F.lit("bad_volume"))
    )


def repaired_fields(key, fields: dict) -> dict:
    """``fields`` without the faults that have one known remedy.

    A ticker that isn't text becomes the message's ``key``, which names it as
    well. A volume loses its fraction; NaN counts as absent.
    """
    ticker, volume = fields["ticker"], fields["volume"]
    whole = F.try_variant_get(volume, "$", "bigint")
    return fields | {
        "ticker": F.when(ticker_value(ticker).isNotNull(), ticker).otherwise(
            _col(key).cast("string").cast("variant")
        ),
        "volume": F.when(_is_nan_mark(volume), F.lit(None).cast("variant"))
        .when(_is_number(volume) & whole.isNotNull(), whole.cast("variant"))
        .otherwise(volume),
    }


def encode_value(ticker, timestamp_text, open_, high, low, close, volume) -> Column:
    """The seven-field JSON object of a bar as UTF-8 bytes; NULLs written as null."""
    obj = F.struct(
        _col(ticker).alias("ticker"),
        _col(timestamp_text).alias("timestamp"),
        _col(open_).cast("double").alias("open"),
        _col(high).cast("double").alias("high"),
        _col(low).cast("double").alias("low"),
        _col(close).cast("double").alias("close"),
        _col(volume).cast("bigint").alias("volume"),
    )
    return F.encode(F.to_json(obj, {"ignoreNullFields": "false"}), "UTF-8")
